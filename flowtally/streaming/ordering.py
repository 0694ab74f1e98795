"""Process a topic's rows in log-time order even when its partitions advance at different rates."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from flowtally.streaming.sinks import cached, for_each_batch
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import SnapshotTable


def for_each_ordered_batch(
    messages_df: DataFrame,
    rows_df: DataFrame,
    location: str,
    spec: StreamSpec,
    write_batch: Callable[[DataFrame, int], None],
    warmup_interval: str,
) -> StreamingQuery:
    """Pass ``rows_df``, derived from ``messages_df``, to ``write_batch`` in time-ordered batches.

    A row is buffered in a table at ``location`` until every partition has passed its ``msg_time``,
    or until the stream has caught up with the topic, so an idle partition does not block for long.
    A partition is only discovered by its first message. To allow time to discover them all, no rows
    are emitted until log time has advanced by ``warmup_interval``, unless the stream has caught up.
    """
    buffer_table = SnapshotTable(messages_df.sparkSession, location)

    def emit_ready_rows(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            buffered_df = buffer_table.read(before=batch_id)
            ranges_df, has_new_range = _merge_time_ranges(batch_df, buffered_df)
            has_caught_up = not has_new_range and not batch_df.count()
            is_ready = (
                lit(True)
                if has_caught_up
                else _is_before_low_watermark(ranges_df, warmup_interval)
            )
            pending_df = batch_df.unionByName(buffered_df).filter(isnull("last"))
            write_batch(pending_df.filter(is_ready).select(*rows_df.columns), batch_id)
            buffer_table.replace(
                pending_df.filter(~is_ready).unionByName(ranges_df, True), batch_id
            )

    combined_df = rows_df.unionByName(
        _track_partition_time_ranges(messages_df), allowMissingColumns=True
    )
    buffer_table.declare(combined_df.schema)
    return for_each_batch(combined_df, spec, emit_ready_rows, "update")


def _track_partition_time_ranges(messages_df: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` log time of each partition's recent messages.

    The watermark is on processing time, so it advances with every batch. Spark then runs one extra,
    empty batch as soon as the topic has no new data, which signals that the stream has caught up.
    """
    watermarked_df = messages_df.withColumn("now", current_timestamp()).withWatermark(
        "now", "1 minute"
    )
    return (
        watermarked_df.groupBy("msg_partition", window("now", "1 minute"))
        .agg(F.min("msg_time").alias("first"), F.max("msg_time").alias("last"))
        .drop("window")
    )


def _merge_time_ranges(
    batch_df: DataFrame, buffered_df: DataFrame
) -> tuple[DataFrame, bool]:
    """Return each partition's time range over all batches, and whether this batch has any ranges.

    Each input has at most one range per topic partition, regardless of its row count. The ranges
    are collected in one pass, so using them does not rescan either input.
    """
    combined_df = batch_df.withColumn("is_new", lit(True)).unionByName(
        buffered_df, allowMissingColumns=True
    )
    ranges_df = combined_df.filter(isnotnull("last")).select(
        "msg_partition", "first", "last", "is_new"
    )
    collected_ranges = ranges_df.toArrow()
    merged_df = (
        batch_df.sparkSession.createDataFrame(collected_ranges, ranges_df.schema)
        .coalesce(1)
        .groupBy("msg_partition")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return merged_df, any(collected_ranges["is_new"].to_pylist())


def _is_before_low_watermark(ranges_df: DataFrame, warmup_interval: str) -> Column:
    is_warmed_up = F.max("last") >= F.min("first") + expr(f"INTERVAL {warmup_interval}")
    low_watermark = ranges_df.agg(
        when(is_warmed_up, F.min("last")).cast("string")
    ).first()[0]
    return coalesce(
        col("msg_time") < lit(low_watermark).cast("timestamp_ntz"), lit(False)
    )
