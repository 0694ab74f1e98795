"""Rebuild a lost window totals table from the state store in its job's checkpoint.

The job writes only updated windows, and old trades may be past the topic's retention period.
In that case the state store is the only other complete copy of the totals.
"""

from pyspark.sql import DataFrame, SparkSession

from flowtally.plans.trades.totals import start_window_totals
from flowtally.sources.tables import stream_table
from flowtally.streaming.replay import Replay
from flowtally.streaming.state import last_committed_batch, read_window_state
from flowtally.streaming.tables import KeyedTable


def restore_window_totals(
    spark: SparkSession, checkpoint: str, output: str
) -> DataFrame:
    """Restore the totals from a stopped job's checkpoint to a table that the job can resume writing to.

    A job with a watermark evicts closed windows from its state, so only open windows are restored.
    """
    batch_id = last_committed_batch(spark, checkpoint)
    if batch_id is None:
        raise FileNotFoundError(f"no batch has been committed in {checkpoint}")
    totals = read_window_state(spark, checkpoint, batch_id, ["buy", "sell", "trades"])
    table = KeyedTable(
        spark, output, totals.columns[: totals.columns.index("window_end")]
    )
    if not table.is_new():
        raise FileExistsError(f"{output} already holds a table")
    table.upsert(totals, batch_id)
    return table.read()


def window_totals_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery by running the window totals job and rebuilding its table from the checkpoint."""
    replay = Replay(spark, "totals_to_restore")
    replay.run(start_window_totals, stream_table(spark, data_dir, "trade_messages"))
    return restore_window_totals(
        spark, replay.spec.checkpoint, str(replay.folder / "restored")
    )
