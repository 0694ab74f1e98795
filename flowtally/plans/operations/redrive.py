"""Repair and republish quarantined trades whose only error is the timestamp format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, regexp_replace
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from flowtally.functions.times import parse_time
from flowtally.operators.codec import decode_json, encode_json
from flowtally.plans.operations.quarantine import start_trade_screening
from flowtally.plans.trades.records import decode_trades
from flowtally.schemas import TRADE_SCHEMA, record
from flowtally.sources.tables import stream_table
from flowtally.sources.topics import FolderTopic, Topic, send_stream, stream_topic
from flowtally.streaming.replay import run_replay
from flowtally.streaming.spec import StreamSpec

# Regex replacements that normalise the timestamp formats some producers use
# (ISO 8601 in UTC, and dd/MM/yyyy) to yyyy-MM-dd HH:mm:ss.
TIMESTAMP_REWRITES = {
    r"^(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)Z?\z": "$1 $2",
    r"^(\d\d)/(\d\d)/(\d{4}) ": "$3-$2-$1 ",
}

# A repaired trade carries its source partition and offset for lineage. Other jobs ignore both fields.
REPAIRED_TRADE_SCHEMA = StructType(
    [*TRADE_SCHEMA, *record(SourcePartition=LongType(), SourceOffset=LongType())]
)


def repair_trades(messages: DataFrame) -> DataFrame:
    """Return a new message, with the original key, for each trade that ``TIMESTAMP_REWRITES`` fixes.

    Trades with a date but no time, an invalid date or any other error stay in quarantine.
    """
    time_text = col("created_text")
    for pattern, replacement in TIMESTAMP_REWRITES.items():
        time_text = regexp_replace(time_text, pattern, replacement)
    is_repairable = (
        isnull("trade_time") & ~col("mistyped") & parse_time(time_text).isNotNull()
    )
    fields = [
        time_text,
        "trade_type",
        "amount",
        "broker_code",
        "msg_partition",
        "msg_offset",
    ]
    repaired = decode_trades(messages).filter(is_repairable).select("msg_key", *fields)
    return encode_json(
        repaired.toDF("key", *REPAIRED_TRADE_SCHEMA.names),
        "key",
        REPAIRED_TRADE_SCHEMA.names,
    )


def start_redrive(
    messages: DataFrame, output: str | Topic, spec: StreamSpec
) -> StreamingQuery:
    """Consume the trade quarantine stream and publish the repaired trades to a topic."""
    return send_stream(repair_trades(messages), output, spec)


def trade_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive the trades quarantined for their timestamp format and return the repaired records."""
    validation_output = run_replay(
        start_trade_screening, stream_table(spark, data_dir, "trade_messages")
    )
    output = run_replay(
        start_redrive, stream_topic(spark, f"{validation_output}/quarantine")
    )
    return decode_json(
        FolderTopic(spark, output).read(), "msg_value", REPAIRED_TRADE_SCHEMA
    ).select(
        "source_partition",
        "source_offset",
        parse_time(col("created_time")).alias("trade_time"),
        col("type").alias("trade_type"),
        "amount",
        "broker_code",
    )
