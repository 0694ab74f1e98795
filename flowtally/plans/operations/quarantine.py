"""Validate topic messages and route invalid ones to a quarantine (dead-letter) table with a reason."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, octet_length, when
from pyspark.sql.streaming import StreamingQuery

from flowtally.plans.invoices.records import INVOICE_COLUMNS, decode_invoices
from flowtally.plans.trades.records import TRADE_COLUMNS, decode_trades
from flowtally.sources.tables import stream_table
from flowtally.sources.topics import LOG_ORDER_COLUMNS, MESSAGE_ID_COLUMNS
from flowtally.streaming.replay import Replay
from flowtally.streaming.sinks import for_each_batch
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.supervisor import supervise
from flowtally.streaming.tables import BatchLog


def start_invoice_screening(
    messages: DataFrame, output: str, spec: StreamSpec
) -> StreamingQuery:
    """Append decoded invoices to ``<output>/good`` and invalid messages to ``<output>/quarantine``."""
    return _start_validation_stream(
        decode_invoices(messages), INVOICE_COLUMNS, _quarantine_reason(), output, spec
    )


def start_trade_screening(
    messages: DataFrame, output: str, spec: StreamSpec
) -> StreamingQuery:
    """Append valid, timestamped trades to ``<output>/good`` and the rest to ``<output>/quarantine``."""
    reason = _quarantine_reason().when(isnull("trade_time"), "bad_time")
    return _start_validation_stream(
        decode_trades(messages), TRADE_COLUMNS, reason, output, spec
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined invoice and trade messages with their reason and payload size."""
    invoice_messages = stream_table(spark, data_dir, "invoice_messages")
    trade_messages = stream_table(spark, data_dir, "trade_messages")
    invoice_replay = Replay(spark, "invoice_screening")
    trade_replay = Replay(spark, "trade_screening")
    starters = {
        "invoice_screening": invoice_replay.starter(
            start_invoice_screening, invoice_messages
        ),
        "trade_screening": trade_replay.starter(start_trade_screening, trade_messages),
    }
    supervise(spark, starters)

    def read_quarantine(topic: str, replay: Replay) -> DataFrame:
        quarantined = BatchLog(spark, f"{replay.output}/quarantine").read()
        value_bytes = octet_length("msg_value").alias("value_bytes")
        return quarantined.select(
            lit(topic).alias("source_topic"), *MESSAGE_ID_COLUMNS, "reason", value_bytes
        )

    return read_quarantine("invoices", invoice_replay).union(
        read_quarantine("trades", trade_replay)
    )


def _quarantine_reason() -> Column:
    """Return the first validation failure of a decoded message, or null if it is valid."""
    is_blank = col("msg_value").isNull() | ~col("msg_value").cast("string").rlike(
        r"[^ \t\r\n]"
    )
    return (
        when(col("malformed") & is_blank, "empty")
        .when(col("malformed"), "malformed")
        .when(col("mistyped"), "wrong_type")
    )


def _start_validation_stream(
    decoded: DataFrame,
    columns: Sequence[str],
    reason: Column,
    output: str,
    spec: StreamSpec,
) -> StreamingQuery:
    is_invalid = col("reason").isNotNull()
    raw_if_invalid = [
        when(is_invalid, col(name)).alias(name) for name in ("msg_key", "msg_value")
    ]
    with_reason = decoded.withColumn("reason", reason)
    output_df = with_reason.select(
        *LOG_ORDER_COLUMNS, *raw_if_invalid, "reason", *columns
    )

    valid_table = BatchLog(decoded.sparkSession, f"{output}/good")
    valid_table.declare(output_df.select(*LOG_ORDER_COLUMNS, *columns).schema)
    quarantine_table = BatchLog(decoded.sparkSession, f"{output}/quarantine")
    quarantine_table.declare(output_df.drop(*columns).schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # This setting only affects the stream's own session. Concurrent file writers avoid a sort.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", 4)
        valid_table.append_diverting(batch, batch_id, is_invalid, quarantine_table)

    return for_each_batch(output_df, spec, write_batch)
