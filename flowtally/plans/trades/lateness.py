"""Late-arriving trades: profile candidate watermark delays and emit finalized window totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.numbers import sum_or_zero
from flowtally.functions.times import epoch_seconds
from flowtally.operators.running import with_previous_max
from flowtally.operators.windows import with_window_bounds
from flowtally.plans.trades.records import (
    BUY,
    SELL,
    TRADE_WINDOW_DURATION,
    side_amount,
    timed_trades,
    with_arrival_status,
)
from flowtally.plans.trades.totals import compute_window_totals
from flowtally.sources.tables import read_for_parsing, stream_table
from flowtally.sources.topics import MESSAGE_ID_COLUMNS
from flowtally.streaming.progress import ACCEPTED
from flowtally.streaming.replay import run_replay
from flowtally.streaming.sinks import append_files
from flowtally.streaming.spec import StreamSpec
from flowtally.workspace import materialize

CANDIDATE_DELAY_MINUTES = (0, 1, 5, 15, 60, 240, 1440)

_WINDOW_SECONDS = 15 * 60
_OFFSETS_PER_BLOCK = 2**14
_LEDGER_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, buy long, sell long, trades long, "
    "msg_partition long, msg_offset long, verdict string"
)


def start_closed_windows(
    messages: DataFrame, output: str, spec: StreamSpec, *, delay_minutes: int = 60
) -> StreamingQuery:
    """Append each window's totals once no accepted trade can change them, then evict its state.

    Lateness is measured against the message's log timestamp, so results do not depend on
    micro-batch boundaries and a misdated trade cannot advance the watermark. The output is
    partitioned by ``verdict``: closed windows go under ``accepted``, and each rejected trade gets
    its own row showing what was excluded from its window. Both are committed atomically.
    """
    classified = with_arrival_status(timed_trades(messages), f"{delay_minutes} minutes")
    is_accepted = col("verdict") == ACCEPTED
    closed_windows = compute_window_totals(
        classified.filter(is_accepted), watermark=f"{delay_minutes} minutes"
    )
    rejected = classified.filter(~is_accepted).select(
        window("trade_time", TRADE_WINDOW_DURATION),
        side_amount(BUY).alias("buy"),
        side_amount(SELL).alias("sell"),
        lit(1).alias("trades"),
        *MESSAGE_ID_COLUMNS,
        "verdict",
    )
    ledger = closed_windows.withColumn("verdict", lit(ACCEPTED)).unionByName(
        with_window_bounds(rejected), allowMissingColumns=True
    )
    return append_files(ledger, output, spec, "parquet", partition_by=["verdict"])


def read_closed_windows(spark: SparkSession, output: str) -> DataFrame:
    ledger = spark.read.schema(_LEDGER_SCHEMA).parquet(output)
    return ledger.filter(col("verdict") == ACCEPTED).drop(
        *MESSAGE_ID_COLUMNS, "verdict"
    )


def count_rejections(spark: SparkSession, output: str) -> DataFrame:
    """Count rejected trades per verdict and sum the amounts excluded from the window totals."""
    ledger = spark.read.schema(_LEDGER_SCHEMA).parquet(output)
    return (
        ledger.filter(col("verdict") != ACCEPTED)
        .groupBy("verdict")
        .agg(
            count("*").alias("trades"),
            sum_or_zero("buy").alias("buy"),
            sum_or_zero("sell").alias("sell"),
            count_distinct("window_start").alias("windows_affected"),
        )
    )


def compute_lateness_profile(
    trades: DataFrame, delays: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """Summarize the trades whose lateness exceeds each candidate delay, given in minutes.

    Lateness is how far a trade lags the maximum trade time at earlier offsets in its partition.
    Trades dated after their arrival are excluded, as they would make subsequent trades look late.
    """
    valid_trades = trades.filter(col("trade_time") <= col("msg_time")).select(
        *MESSAGE_ID_COLUMNS, "amount", epoch_seconds(col("trade_time")).alias("second")
    )
    trades_with_max_time = with_previous_max(
        materialize(valid_trades, "trade-times"),
        {"latest_second": col("second")},
        keys=["msg_partition"],
        block=floor(col("msg_offset") / _OFFSETS_PER_BLOCK),
        order=["msg_offset"],
    )
    window_aggs = [count("*").alias("trades")]
    delay_aggs = []
    for delay in delays:
        is_late = col("latest_second") - col("second") > 60 * delay
        count_col = f"count_{delay}"
        amount_col = f"amount_{delay}"
        window_aggs += [
            count_if(is_late).alias(count_col),
            F.sum(when(is_late, col("amount"))).alias(amount_col),
        ]
        delay_aggs.append(
            struct(
                lit(delay).alias("delay_minutes"),
                sum_or_zero(count_col).alias("late_trades"),
                sum_or_zero(amount_col).alias("late_amount"),
                count_if(col(count_col) > 0).alias("windows_affected"),
                try_divide(F.sum(count_col), F.sum("trades")).alias("late_share"),
            )
        )
    window_stats = trades_with_max_time.groupBy(
        floor(col("second") / _WINDOW_SECONDS)
    ).agg(*window_aggs)
    return window_stats.agg(array(*delay_aggs).alias("delays")).select(inline("delays"))


def trade_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-minute windows finalized under a one-hour watermark delay."""
    messages = stream_table(spark, data_dir, "trade_messages", at_once=True)
    output = run_replay(start_closed_windows, messages)
    return read_closed_windows(spark, output)


def trade_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trades excluded from the closed windows as over an hour late or future-dated."""
    messages = stream_table(spark, data_dir, "trade_messages", at_once=True)
    output = run_replay(start_closed_windows, messages)
    return count_rejections(spark, output)


def trade_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many trades each candidate watermark delay would drop, to help choose one."""
    return compute_lateness_profile(
        timed_trades(read_for_parsing(spark, data_dir, "trade_messages"))
    )
