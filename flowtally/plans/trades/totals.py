"""Buy and sell totals per event-time window, updated incrementally as trades arrive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
    timestamp_add,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.times import hour_start, week_start
from flowtally.operators.codec import encode_json
from flowtally.operators.windows import totals_by_window
from flowtally.plans.trades.records import (
    TRADE_WINDOW_DURATION,
    side_totals,
    timed_trades,
    with_arrival_status,
)
from flowtally.sources.tables import read_for_parsing, stream_table
from flowtally.sources.topics import Topic, send_stream
from flowtally.streaming.progress import ACCEPTED, observe_status_counts
from flowtally.streaming.replay import PeriodFeed, Replay, run_replay
from flowtally.streaming.sinks import cached, for_each_batch, upsert_changes
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import KeyedTable

ROLLUP_KEYS = ("grain", "broker_code", "period_start")


def compute_window_totals(
    trades: DataFrame,
    keys: Sequence[str] = (),
    width: str = TRADE_WINDOW_DURATION,
    step: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Aggregate ``buy``, ``sell`` and ``trades`` per key and ``trade_time`` window."""
    return totals_by_window(
        trades,
        "trade_time",
        side_totals(),
        keys=keys,
        width=width,
        step=step,
        watermark=watermark,
    )


def start_window_totals(
    messages: DataFrame,
    output: str,
    spec: StreamSpec,
    *,
    keys: Sequence[str] = (),
    width: str = TRADE_WINDOW_DURATION,
    step: str | None = None,
    watermark: str | None = None,
    keep_changes: bool = False,
) -> StreamingQuery:
    """Maintain buy and sell totals per window and ``keys``, upserting the rows each batch updates.

    By default, late trades are never dropped and state is retained indefinitely. A ``watermark``
    bounds the state: trades that reached the log after that delay are dropped. Future-dated trades
    (event time after arrival time) are dropped too, since one could advance the watermark past all
    subsequent trades. Both counts are reported in each batch's progress metrics.
    """
    trades = timed_trades(messages)
    if watermark:
        classified = observe_status_counts(
            with_arrival_status(trades, watermark), col("verdict")
        )
        trades = classified.filter(col("verdict") == ACCEPTED)
    totals = compute_window_totals(trades, keys, width, step, watermark)
    return upsert_changes(totals, output, spec, [*keys, "window_start"], keep_changes)


def start_sliding_totals(
    messages: DataFrame,
    output: str,
    spec: StreamSpec,
    *,
    width_minutes: int = 60,
    step_minutes: int = 5,
) -> StreamingQuery:
    """Maintain market-wide sliding-window totals in the keyed table ``<output>/windows``.

    Each trade is aggregated into one time slice, regardless of how many windows contain it. Each
    batch then recomputes the windows that cover its updated slices, using those slices and their
    neighbours in ``<output>/slices``. Late trades are never dropped.
    """
    if not 0 < step_minutes <= width_minutes:
        raise ValueError("step_minutes must be above 0 and at most width_minutes")
    spark = messages.sparkSession
    slice_minutes = math.gcd(width_minutes, step_minutes)
    slices = KeyedTable(spark, f"{output}/slices", ["slice"])
    windows = KeyedTable(spark, f"{output}/windows", ["window_start"])
    offsets = sequence(
        lit(slice_minutes - width_minutes),
        lit(width_minutes - slice_minutes),
        lit(slice_minutes),
    )
    neighbours = transform(
        offsets, lambda offset: timestamp_add("MINUTE", offset, "slice")
    )
    sums = [F.sum(name).alias(name) for name in ("buy", "sell", "trades")]

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            slices.upsert(updates, batch_id)
            slices_to_read = updates.select(explode(neighbours).alias("slice"))
            window_totals = totals_by_window(
                slices.overlaid(updates, batch_id, slices_to_read),
                "slice",
                [*sums, bool_or(~col("stored")).alias("changed")],
                width=f"{width_minutes} minutes",
                step=f"{step_minutes} minutes",
            )
            windows.upsert(window_totals.filter("changed").drop("changed"), batch_id)

    totals = compute_window_totals(
        timed_trades(messages), width=f"{slice_minutes} minutes"
    )
    windows.declare(totals.schema)
    slice_totals = totals.drop("window_end").withColumnRenamed("window_start", "slice")
    return for_each_batch(slice_totals, spec, write_batch, "update")


def build_window_total_messages(messages: DataFrame) -> DataFrame:
    """Encode market-wide window totals as JSON messages, keyed by window for a compacted topic."""
    totals = compute_window_totals(timed_trades(messages))
    return encode_json(totals, "window_start", totals.columns)


def start_total_messages(
    messages: DataFrame, output: str | Topic, spec: StreamSpec
) -> StreamingQuery:
    """Publish the window totals updated by each batch to a topic."""
    return send_stream(build_window_total_messages(messages), output, spec, "update")


def roll_up(windows: DataFrame) -> DataFrame:
    """Roll up per-broker window totals to hourly, daily and weekly grains.

    ``changed`` flags the periods that contain a new or updated window (``stored`` is false).
    """
    start = col("window_start")
    periods = {
        "hour": hour_start(start),
        "day": start.cast("date"),
        "week": week_start(start),
    }
    grains = [
        struct(
            lit(grain).alias("grain"),
            period.cast("timestamp_ntz").alias("period_start"),
        )
        for grain, period in periods.items()
    ]
    return (
        windows.select("*", inline(array(*grains)))
        .groupBy(*ROLLUP_KEYS)
        .agg(
            F.sum("buy").alias("buy"),
            F.sum("sell").alias("sell"),
            count("*").alias("active_windows"),
            F.max("trades").alias("peak_trades"),
            bool_or(~col("stored")).alias("changed"),
        )
    )


def start_window_rollup(
    messages: DataFrame, output: str, spec: StreamSpec
) -> StreamingQuery:
    """Maintain hourly, daily and weekly broker rollups in the keyed table ``<output>/periods``.

    All three grains are aggregated from the same windows, stored in ``<output>/windows``, and
    written in one batch, so they are always consistent. A late trade rewrites only its own hour,
    day and week.
    """
    spark = messages.sparkSession
    windows = KeyedTable(
        spark, f"{output}/windows", ["broker_code", "week", "window_start"]
    )
    periods = KeyedTable(spark, f"{output}/periods", ROLLUP_KEYS)

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            windows.upsert(updates, batch_id)
            affected_weeks = windows.overlaid(
                updates, batch_id, updates.select("broker_code", "week")
            )
            periods.upsert(
                roll_up(affected_weeks).filter("changed").drop("changed"), batch_id
            )

    totals = compute_window_totals(timed_trades(messages), ["broker_code"]).drop(
        "window_end"
    )
    totals_with_week = totals.withColumn("week", week_start(col("window_start")))
    return for_each_batch(totals_with_week, spec, write_batch, "update")


def trade_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market-wide buy and sell totals per 15-minute window."""
    return _final_totals(spark, data_dir).drop("trades")


def broker_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker's buy and sell totals per 15-minute window."""
    return _final_totals(spark, data_dir, keys=["broker_code"])


def trade_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market-wide buy and sell totals per one-hour window, sliding every 5 minutes."""
    output = run_replay(
        start_sliding_totals, stream_table(spark, data_dir, "trade_messages")
    )
    return KeyedTable(spark, f"{output}/windows", ["window_start"]).read()


def trade_window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker's totals, active windows and peak trade count per hour, day and week."""
    output = run_replay(
        start_window_rollup, stream_table(spark, data_dir, "trade_messages")
    )
    return KeyedTable(spark, f"{output}/periods", ROLLUP_KEYS).read()


def trade_window_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of the window totals from running the job once per week of messages.

    It shows how late trades update windows that an earlier run had already emitted.
    """
    replay = Replay(spark, "window_upsert")
    messages = read_for_parsing(spark, data_dir, "trade_messages").select(
        "msg_time", "msg_value"
    )
    feed = PeriodFeed(messages, week_start(col("msg_time")), replay.folder / "topic")
    feed.run_per_period(replay, start_window_totals, keep_changes=True)

    latest_batch_id = F.max("batch_id").over(Window.partitionBy("window_start"))
    changes = KeyedTable(spark, replay.output, ["window_start"]).changes()
    return changes.select(
        feed.period_of(col("batch_id")).alias("batch_week"),
        "window_start",
        "buy",
        "sell",
        (col("batch_id") == latest_batch_id).alias("is_current"),
    )


def _final_totals(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ()
) -> DataFrame:
    messages = stream_table(spark, data_dir, "trade_messages")
    output = run_replay(start_window_totals, messages, keys=keys)
    return KeyedTable(spark, output, [*keys, "window_start"]).read()
