"""Market analytics: top brokers, volume anomalies and trade size quantiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    hour,
    lit,
    median,
    minute,
    percentile_approx,
    weekday,
)
from pyspark.sql.streaming import StreamingQuery

from flowtally.operators.ranking import top_per_group
from flowtally.operators.windows import totals_by_window
from flowtally.plans.trades.records import (
    BUY,
    SELL,
    TRADE_WINDOW_DURATION,
    decode_trades,
    timed_trades,
)
from flowtally.plans.trades.totals import compute_window_totals
from flowtally.sources.tables import read_for_parsing, stream_table
from flowtally.streaming.replay import run_replay
from flowtally.streaming.sinks import upsert_changes
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import KeyedTable

BROKER_SIDE_KEYS = ("broker_code", "trade_type")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def rank_top_brokers(trades: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top brokers in each window by combined buy and sell turnover."""
    is_valid = col("trade_type").isin(BUY, SELL) & (col("amount") > 0)
    turnover = totals_by_window(
        trades.filter(is_valid & col("broker_code").isNotNull()),
        "trade_time",
        [F.sum("amount").alias("turnover")],
        width=TRADE_WINDOW_DURATION,
        keys=["broker_code"],
    )
    order = [desc("turnover"), "broker_code"]
    top_brokers = top_per_group(turnover, ["window_start"], order, top_n, "broker_rank")
    market_totals = turnover.groupBy("window_start").agg(
        F.sum("turnover").alias("market_turnover")
    )
    share = (col("turnover") / col("market_turnover")).alias("turnover_share")
    return top_brokers.join(market_totals, "window_start").select(
        "window_start", "broker_rank", "broker_code", "turnover", share
    )


def flag_volume_anomalies(
    window_totals: DataFrame, mad_threshold: float = 6.0
) -> DataFrame:
    """Flag windows with an unusually high ``trades`` count for their time of day and day type.

    The baseline is the median, computed separately for weekdays and weekends. The threshold is in
    median absolute deviations (MAD, with a floor of one trade), so outliers do not inflate it.
    Each baseline partition holds at most one window per day.
    """
    window_start = col("window_start")
    baseline_window = Window.partitionBy("minute_of_day", "is_weekend")
    deviation = col("trades") - col("usual_trades")
    return (
        window_totals.withColumn(
            "minute_of_day", 60 * hour(window_start) + minute(window_start)
        )
        .withColumn("is_weekend", weekday(window_start) >= 5)
        .withColumn("usual_trades", median("trades").over(baseline_window))
        .withColumn("usual_deviation", median(F.abs(deviation)).over(baseline_window))
        .withColumn(
            "is_burst",
            deviation > mad_threshold * greatest("usual_deviation", lit(1.0)),
        )
        .select("window_start", "trades", "usual_trades", "usual_deviation", "is_burst")
    )


def estimate_size_quantiles(trades: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute count, min, max and approximate ``QUANTILES`` of trade amounts per broker and side.

    The quantile sketch has a relative rank error of at most ``1 / accuracy``, and its size scales
    with ``accuracy`` rather than with the number of trades.
    """
    valid_trades = trades.filter(
        col("trade_type").isin(BUY, SELL) & col("amount").isNotNull()
    )
    summaries = valid_trades.groupBy(*BROKER_SIDE_KEYS).agg(
        count("*").alias("trades"),
        F.min("amount").alias("least_amount"),
        F.max("amount").alias("greatest_amount"),
        percentile_approx("amount", list(QUANTILES.values()), accuracy).alias(
            "estimates"
        ),
    )
    quantile_cols = {
        name: col("estimates")[index] for index, name in enumerate(QUANTILES)
    }
    return summaries.withColumns(quantile_cols).drop("estimates")


def start_size_quantiles(
    messages: DataFrame, output: str, spec: StreamSpec, *, accuracy: int = 1000
) -> StreamingQuery:
    """Upsert approximate trade size quantiles into a table keyed by broker and side."""
    quantiles = estimate_size_quantiles(decode_trades(messages), accuracy)
    return upsert_changes(quantiles, output, spec, BROKER_SIDE_KEYS)


def top_brokers_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three brokers with the highest turnover in each 15-minute window."""
    return rank_top_brokers(
        timed_trades(read_for_parsing(spark, data_dir, "trade_messages"))
    )


def trade_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every 15-minute window with its baseline trade count and anomaly flag."""
    trades = timed_trades(read_for_parsing(spark, data_dir, "trade_messages"))
    return flag_volume_anomalies(compute_window_totals(trades))


def approx_trade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and approximate quantiles of trade size per broker and side."""
    output = run_replay(
        start_size_quantiles, stream_table(spark, data_dir, "trade_messages")
    )
    return KeyedTable(spark, output, BROKER_SIDE_KEYS).read()
