"""Ingest the invoice topic: decode, deduplicate and fan out messages."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, sha2, unhex, when
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.numbers import sum_or_zero
from flowtally.functions.times import to_instant
from flowtally.plans.invoices.records import (
    INVOICE_COLUMNS,
    decode_invoices,
    explode_line_items,
    log_date,
    with_wire_names,
)
from flowtally.plans.loyalty.notifications import (
    build_notification_messages,
    parse_notification,
)
from flowtally.sources.tables import stream_table
from flowtally.sources.topics import MESSAGE_ID_COLUMNS
from flowtally.streaming.replay import run_replay
from flowtally.streaming.sinks import append_files, cached, for_each_batch
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import BatchLog


def start_invoice_table(
    messages: DataFrame, output: str, spec: StreamSpec
) -> StreamingQuery:
    """Decode every invoice message and append it, with its partition and offset, to Parquet."""
    invoices = decode_invoices(messages).select(
        *MESSAGE_ID_COLUMNS, "malformed", *INVOICE_COLUMNS
    )
    return append_files(invoices, output, spec, "parquet")


def deduplicate_messages(messages: DataFrame, within: str | None = None) -> DataFrame:
    """Drop malformed messages and deduplicate the rest by value, with no time limit by default.

    Streaming state holds only each value's SHA-256. If set, ``within`` is the watermark delay on
    the message timestamp, after which state is evicted. Messages from a partition that lags the
    others by more than this delay are dropped as late data.

    Spark does not deduplicate a stream before the shuffle, so each task first deduplicates within
    each Arrow batch. This prevents a heavily duplicated message from skewing a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    well_formed = decode_invoices(messages, columns=()).filter(~col("malformed"))
    hashed = well_formed.select(
        *messages.columns, unhex(sha2("msg_value", 256)).alias("digest")
    )
    hashed = hashed.mapInArrow(deduplicate_batches, hashed.schema)
    if not within:
        return hashed.dropDuplicates(["digest"]).drop("digest")
    watermarked = hashed.withColumn(
        "logged", to_instant(hashed.msg_time)
    ).withWatermark("logged", within)
    return watermarked.dropDuplicatesWithinWatermark(["digest"]).select(
        *messages.columns
    )


def start_dedup(
    messages: DataFrame, output: str, spec: StreamSpec, *, within: str | None = None
) -> StreamingQuery:
    """Write deduplicated messages, unchanged, to a folder that downstream jobs read as a topic."""
    sink = BatchLog(messages.sparkSession, output)
    sink.declare(messages.schema)
    return for_each_batch(deduplicate_messages(messages, within), spec, sink.append)


class Fanout:
    """Sink for line items, loyalty notifications and quarantined messages under ``output``.

    Writes to each of the three subfolders are idempotent per batch, so retrying a partially
    written batch completes the missing outputs without creating duplicates.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.items = BatchLog(spark, f"{output}/items", "json")
        self.notifications = BatchLog(spark, f"{output}/notifications")
        self.quarantine = BatchLog(spark, f"{output}/quarantine")

    def write_batch(self, invoices: DataFrame, batch_id: int) -> None:
        with cached(invoices):
            well_formed = invoices.filter(~col("malformed"))
            malformed = invoices.filter("malformed").select(
                *MESSAGE_ID_COLUMNS, "log_date", "msg_value"
            )
            self.items.append(
                with_wire_names(explode_line_items(well_formed, ["log_date"])), batch_id
            )
            self.notifications.append(
                build_notification_messages(well_formed, keep=["log_date"]), batch_id
            )
            self.quarantine.append(malformed, batch_id)

    def balance(self) -> DataFrame:
        """Return the row count of each output and the total loyalty points per ``log_date``.

        The notification and quarantine counts sum to the number of input messages.
        """
        one = lit(1)
        points = parse_notification(col("value"))["loyalty_points"].alias(
            "loyalty_points"
        )
        items = self.items.read().select("log_date", one.alias("item_rows"))
        notifications = self.notifications.read().select(
            "log_date", one.alias("notifications"), points
        )
        quarantined = self.quarantine.read().select(
            "log_date", one.alias("quarantined")
        )
        measures = ("item_rows", "notifications", "quarantined", "loyalty_points")
        return (
            items.unionByName(notifications, allowMissingColumns=True)
            .unionByName(quarantined, allowMissingColumns=True)
            .groupBy("log_date")
            .agg(*[sum_or_zero(name).alias(name) for name in measures])
        )


def start_fanout(messages: DataFrame, output: str, spec: StreamSpec) -> StreamingQuery:
    """Write line items, notifications and quarantined messages in one pass over the topic."""
    malformed_payload = when(col("malformed"), col("msg_value")).alias("msg_value")
    invoices = decode_invoices(messages).select(
        *MESSAGE_ID_COLUMNS,
        log_date(),
        malformed_payload,
        "malformed",
        *INVOICE_COLUMNS,
    )
    return for_each_batch(
        invoices, spec, Fanout(messages.sparkSession, output).write_batch
    )


def invoice_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one decoded row per message, including malformed ones, with its line item count."""
    output = run_replay(
        start_invoice_table, stream_table(spark, data_dir, "invoice_messages")
    )
    item_count = array_size("invoice_line_items").alias("item_count")
    invoices = spark.read.parquet(output).select("*", "delivery_address.*", item_count)
    return invoices.drop("delivery_address", "invoice_line_items")


def invoice_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated invoices. Reissues are kept because their payloads differ."""
    output = run_replay(start_dedup, stream_table(spark, data_dir, "invoice_messages"))
    output_columns = [
        "invoice_number",
        "created_time",
        "store_id",
        "customer_card_no",
        "total_amount",
    ]
    return decode_invoices(BatchLog(spark, output).read(), output_columns).select(
        *output_columns
    )


def invoice_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals of line items, notifications, quarantined messages and loyalty points."""
    output = run_replay(start_fanout, stream_table(spark, data_dir, "invoice_messages"))
    return Fanout(spark, output).balance()
