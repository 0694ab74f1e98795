"""Time-based aggregation: tumbling and sliding windows, sessions and trailing windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    unix_date,
    when,
    window,
)
from pyspark.sql.types import TimestampType

from flowtally.functions.times import from_instant, seconds_between, to_instant


def totals_by_window(
    df: DataFrame,
    time_col: str,
    aggs: Sequence[Column],
    *,
    width: str,
    step: str | None = None,
    keys: Sequence[str] = (),
    watermark: str | None = None,
) -> DataFrame:
    """Compute ``aggs`` per key and event-time window ``[window_start, window_end)``.

    Windows are epoch-aligned and slide by ``step``, or tumble by default. With a ``watermark``, a
    stream evicts a window's state and drops its late rows once the maximum event time is that far
    past the window end. Without one, late rows are never dropped.
    """
    if watermark:
        df = df.withColumn(time_col, to_instant(col(time_col))).withWatermark(
            time_col, watermark
        )
    return with_window_bounds(
        df.groupBy(*keys, window(time_col, width, step)).agg(*aggs)
    )


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Replace Spark's ``window`` struct with timezone-naive ``window_start`` and ``window_end``."""
    is_tz_aware = df.schema["window"].dataType["start"].dataType == TimestampType()

    def get_bound(side: str) -> Column:
        timestamp = col("window")[side]
        return (from_instant(timestamp) if is_tz_aware else timestamp).alias(
            f"window_{side}"
        )

    columns = df.columns
    index = columns.index("window")
    return df.select(
        *columns[:index], get_bound("start"), get_bound("end"), *columns[index + 1 :]
    )


def with_session_start(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Add ``session_start``, shared by a key's intervals that overlap or are within the gap.

    All of a key's intervals go to one task, so pre-aggregate events into intervals first.
    """
    key_window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = prev_max_end.isNull() | (
        seconds_between(prev_max_end, col(start_col)) > gap_seconds
    )
    marked_df = intervals_df.withColumn(
        "session_start", when(is_new_session, col(start_col))
    )
    return marked_df.withColumn(
        "session_start", F.max("session_start").over(key_window)
    )


def with_trailing_extremes(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    low_col: str,
    high_col: str,
    days: int,
) -> DataFrame:
    """Add ``earlier_low``, ``earlier_high`` and ``earlier_rows`` over the ``days`` before each row.

    Spark recomputes a sliding frame for every row. To avoid that, dates are bucketed into blocks
    of ``days``: a row's frame is then the tail of the previous block plus the head of its own, and
    both are running aggregates that take constant time per row.
    """
    epoch_day = unix_date(date_col)
    replicated_df = df.select(
        "*",
        pmod(epoch_day, lit(days)).alias("_offset"),
        explode(array(lit(0), lit(1))).alias("_blocks_ahead"),
    ).withColumn("_block", floor(epoch_day / days) + col("_blocks_ahead"))
    is_original = col("_blocks_ahead") == 0
    block_window = Window.partitionBy(*keys, "_block")
    head_window = block_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    tail_window = block_window.orderBy(desc("_offset")).rangeBetween(
        Window.unboundedPreceding, 0
    )

    def agg_head_and_tail(agg_func, name: str) -> tuple[Column, Column]:
        head_value = when(is_original, col(name))
        tail_value = when(~is_original, col(name))
        return agg_func(head_value).over(head_window), agg_func(tail_value).over(
            tail_window
        )

    head_count, tail_count = agg_head_and_tail(count, "_offset")
    trailing_aggs = {
        "earlier_low": least(*agg_head_and_tail(F.min, low_col)),
        "earlier_high": greatest(*agg_head_and_tail(F.max, high_col)),
        "earlier_rows": head_count + tail_count,
    }
    return (
        replicated_df.withColumns(trailing_aggs)
        .filter(is_original)
        .select(*df.columns, *trailing_aggs)
    )
