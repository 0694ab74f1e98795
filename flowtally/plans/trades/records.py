"""Trade message decoding and the buy and sell aggregates shared by all trade jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.times import parse_time
from flowtally.operators.codec import decode_json, evaluate_once
from flowtally.schemas import TRADE_SCHEMA
from flowtally.sources.tables import stream_table
from flowtally.sources.topics import MESSAGE_ID_COLUMNS
from flowtally.streaming.progress import ACCEPTED, AHEAD, LATE
from flowtally.streaming.replay import run_replay
from flowtally.streaming.sinks import append_files
from flowtally.streaming.spec import StreamSpec

BUY = "BUY"
SELL = "SELL"
TRADE_WINDOW_DURATION = "15 minutes"
TRADE_COLUMNS = ("created_text", "trade_time", "trade_type", "amount", "broker_code")


def decode_trades(messages: DataFrame) -> DataFrame:
    """Add the ``TRADE_COLUMNS`` and the decoder's flags to every message."""
    trades = decode_json(messages, "msg_value", TRADE_SCHEMA).withColumnsRenamed(
        {"created_time": "created_text", "type": "trade_type"}
    )
    return evaluate_once(trades, "trade_time", parse_time(col("created_text")))


def timed_trades(messages: DataFrame) -> DataFrame:
    """Decode trades and keep those with a valid ``trade_time``."""
    return decode_trades(messages).filter(col("trade_time").isNotNull())


def with_arrival_status(trades: DataFrame, delay: str) -> DataFrame:
    """Add ``verdict``: whether a trade arrived within ``delay``, late, or before its event time."""
    status = (
        when(col("msg_time") < col("trade_time"), AHEAD)
        .when(col("msg_time") > col("trade_time") + expr(f"INTERVAL {delay}"), LATE)
        .otherwise(ACCEPTED)
    )
    return trades.withColumn("verdict", status)


def side_amount(side: str) -> Column:
    """Return the trade amount if the trade type is exactly ``side``, otherwise 0."""
    return when(col("trade_type") == side, col("amount")).otherwise(0)


def side_totals() -> list[Column]:
    """Return the aggregates ``buy``, ``sell`` and ``trades`` (the count of trades of any type)."""
    return [
        F.sum(side_amount(BUY)).alias("buy"),
        F.sum(side_amount(SELL)).alias("sell"),
        count("*").alias("trades"),
    ]


def start_trade_table(
    messages: DataFrame, output: str, spec: StreamSpec
) -> StreamingQuery:
    """Append every decoded trade message, with its partition and offset, to a Parquet table."""
    decoded = decode_trades(messages).select(
        *MESSAGE_ID_COLUMNS, "malformed", *TRADE_COLUMNS
    )
    return append_files(decoded, output, spec, "parquet")


def trade_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per trade message, including malformed messages."""
    output = run_replay(
        start_trade_table, stream_table(spark, data_dir, "trade_messages")
    )
    return spark.read.parquet(output)
