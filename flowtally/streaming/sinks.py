"""Streaming sinks. Each sink function starts the query and returns its handle."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import KeyedTable, SnapshotTable

CONSOLE = "console"


def write_to_console(
    rows: DataFrame, spec: StreamSpec, mode: str = "append"
) -> StreamingQuery:
    """Print every batch. Rows are collected to the driver, so this only suits small volumes."""
    writer = rows.writeStream.format("console").options(
        numRows=spec.console_rows, truncate=False
    )
    return spec.start(rows.sparkSession, writer.outputMode(mode))


def append_files(
    rows: DataFrame,
    output: str,
    spec: StreamSpec,
    file_format: str,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append files to a folder. Output is exactly-once for consumers that read it through Spark."""
    if output == CONSOLE:
        return write_to_console(rows, spec)
    writer = (
        rows.writeStream.format(file_format)
        .option("path", output)
        .partitionBy(*partition_by)
    )
    return spec.start(rows.sparkSession, writer)


def for_each_batch(
    rows: DataFrame,
    spec: StreamSpec,
    write_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` with each batch and its id. A batch may be replayed after a crash."""
    writer = rows.writeStream.outputMode(mode).foreachBatch(write_batch)
    return spec.start(rows.sparkSession, writer)


def upsert_changes(
    aggregated_df: DataFrame,
    output: str,
    spec: StreamSpec,
    keys: Sequence[str],
    keep_changes: bool = False,
) -> StreamingQuery:
    """Upsert the aggregate rows updated by each batch into a ``KeyedTable``."""
    if output == CONSOLE:
        return write_to_console(aggregated_df, spec, "update")
    table = KeyedTable(
        aggregated_df.sparkSession, output, keys, keep_changes=keep_changes
    )
    table.declare(aggregated_df.schema)
    return for_each_batch(aggregated_df, spec, table.upsert, "update")


def replace_snapshots(
    aggregated_df: DataFrame,
    output: str,
    spec: StreamSpec,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Overwrite a ``SnapshotTable`` with the complete aggregation result after each batch.

    ``finish`` applies operations that streaming does not support, such as window functions.
    """

    def print_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            finish(batch_df).show(spec.console_rows, truncate=False)

    if output == CONSOLE and finish is None:
        return write_to_console(aggregated_df, spec, "complete")
    if output == CONSOLE:
        return for_each_batch(aggregated_df, spec, print_batch, "complete")

    table = SnapshotTable(aggregated_df.sparkSession, output)
    if finish is None:
        table.declare(aggregated_df.schema)
        return for_each_batch(aggregated_df, spec, table.replace, "complete")

    def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.replace(finish(batch_df), batch_id)

    table.declare(finish(aggregated_df).schema)
    return for_each_batch(aggregated_df, spec, write_snapshot, "complete")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
