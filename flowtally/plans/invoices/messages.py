"""Kafka-style message producers for invoices and line items, and an Avro line-item consumer."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    lower,
    parse_json,
    size,
    struct,
    variant_get,
)
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.numbers import sum_or_zero
from flowtally.operators.codec import decode_avro, encode_avro, encode_json
from flowtally.plans.invoices.records import (
    FLAT_ITEM_SCHEMA,
    INVOICE_COLUMNS,
    ITEM_SOURCE_COLUMNS,
    decode_invoices,
    explode_line_items,
    with_wire_names,
)
from flowtally.schemas import INVOICE_SCHEMA
from flowtally.sources.tables import read_table, stream_table
from flowtally.sources.topics import FolderTopic, Topic, send_stream
from flowtally.streaming.replay import run_replay
from flowtally.streaming.sinks import upsert_changes
from flowtally.streaming.spec import StreamSpec
from flowtally.workspace import new_workspace


def publish_invoices(invoices: DataFrame, topic: Topic) -> None:
    """Publish stored invoices in the original POS format so streaming jobs can replay history."""
    wire_invoices = invoices.select(
        struct(*INVOICE_COLUMNS).cast(INVOICE_SCHEMA).alias("invoice")
    )
    topic.send(
        encode_json(
            wire_invoices.select("invoice.*"), "InvoiceNumber", INVOICE_SCHEMA.names
        )
    )


def build_avro_item_messages(invoices: DataFrame) -> DataFrame:
    """Encode each line item as a ``FLAT_ITEM_SCHEMA`` Avro message, keyed by invoice number."""
    return encode_avro(with_wire_names(explode_line_items(invoices)), "InvoiceNumber")


def start_avro_items(
    messages: DataFrame, output: str | Topic, spec: StreamSpec
) -> StreamingQuery:
    """Stream the line items of invoice messages to a topic as Avro."""
    return send_stream(
        build_avro_item_messages(decode_invoices(messages, ITEM_SOURCE_COLUMNS)),
        output,
        spec,
    )


def compute_item_totals(items: DataFrame) -> DataFrame:
    """Aggregate units, revenue and latest sale time per item code."""
    return items.groupBy("item_code").agg(
        F.max("item_description").alias("item_description"),
        count("*").alias("messages"),
        sum_or_zero("item_qty").alias("units"),
        sum_or_zero("total_value").alias("revenue"),
        F.max("created_time").alias("last_sold"),
    )


def start_avro_item_totals(
    messages: DataFrame, output: str, spec: StreamSpec
) -> StreamingQuery:
    """Aggregate Avro line-item messages and upsert the totals into a table keyed by item code."""
    totals = compute_item_totals(decode_avro(messages, "msg_value", FLAT_ITEM_SCHEMA))
    return upsert_changes(totals, output, spec, ["item_code"])


def invoice_items_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the invoice topic and return the resulting Avro line-item messages, hex-encoded."""
    output = run_replay(
        start_avro_items, stream_table(spark, data_dir, "invoice_messages")
    )
    published = FolderTopic(spark, output).read()
    return published.select(
        col("msg_key").cast("string").alias("item_key"),
        lower(F.hex("msg_value")).alias("value_hex"),
    )


def invoice_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored invoices and return the JSON messages with selected fields parsed."""
    topic = FolderTopic(spark, str(new_workspace(spark, "published") / "invoices"))
    publish_invoices(read_table(spark, data_dir, "invoices"), topic)
    payload = col("msg_value").cast("string")
    published = topic.read().withColumn("content", parse_json(payload))
    get_field = partial(variant_get, "content")
    return published.select(
        col("msg_key").cast("string").alias("invoice_key"),
        payload.alias("payload"),
        size(get_field("$", "map<string, variant>")).alias("field_count"),
        get_field("$.TotalAmount", "double").alias("total_amount"),
        get_field("$.DeliveryAddress.AddressLine", "string").alias("address_line"),
        array_size(get_field("$.InvoiceLineItems", "array<variant>")).alias(
            "item_count"
        ),
    )
