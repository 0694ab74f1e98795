"""Per-batch progress monitoring for streaming jobs that are processing a backlog."""

from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    substring_index,
    try_element_at,
)

from flowtally.functions.times import week_start
from flowtally.plans.invoices.flatten import start_topic_flatten
from flowtally.plans.trades.totals import start_window_totals
from flowtally.plans.words.counts import start_word_table
from flowtally.sources.tables import read_for_parsing
from flowtally.streaming.progress import ProgressLog
from flowtally.streaming.replay import PeriodFeed, Replay
from flowtally.streaming.supervisor import supervise
from flowtally.workspace import new_workspace

_start_bounded_totals = partial(start_window_totals, watermark="1 hour")

# Stream name -> (archived table, arrival time column, job).
_MONITORED_STREAMS = {
    "trade_window_totals": ("trade_messages", "msg_time", _start_bounded_totals),
    "invoice_topic_flatten": ("invoice_messages", "msg_time", start_topic_flatten),
    "word_count_table": ("text_lines", "received_at", start_word_table),
}


def with_backlog(progress: DataFrame, source_row_counts: dict[str, int]) -> DataFrame:
    """Fill in ``backlog_rows`` for file-based streams, given each source's total row count."""
    row_count_map = map_from_arrays(
        lit(list(source_row_counts)), lit(list(source_row_counts.values()))
    )
    rows_read = F.sum("input_rows").over(
        Window.partitionBy("stream_name").orderBy("batch_id")
    )
    rows_remaining = try_element_at(row_count_map, "stream_name") - rows_read
    return progress.withColumn("backlog_rows", coalesce("backlog_rows", rows_remaining))


def stream_progress_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay three streams in weekly batches and report input, rates, backlog, state size and dropped rows."""
    schedules, source_row_counts = [], {}
    for name, (table, arrival_col, job) in _MONITORED_STREAMS.items():
        replay = Replay(spark, name)
        source_df = read_for_parsing(spark, data_dir, table)
        feed = PeriodFeed(
            source_df, week_start(col(arrival_col)), replay.folder / "source"
        )
        schedules.append(map(partial(replay.starter, job), feed.releases()))
        source_row_counts[replay.spec.name] = source_df.count()

    progress_log = ProgressLog(spark, str(new_workspace(spark, "progress")))
    for starters in zip_longest(*schedules):
        active_starters = {
            name: start for name, start in zip(_MONITORED_STREAMS, starters) if start
        }
        supervise(spark, active_starters, progress=progress_log)
    job_name = substring_index("stream_name", "-", 1)
    return (
        with_backlog(progress_log.read(), source_row_counts)
        .withColumn("stream_name", job_name)
        .drop("run_id")
    )
