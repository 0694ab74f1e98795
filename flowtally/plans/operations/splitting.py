"""Split a topic shared by the notification job and the Avro line-item job into separate tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.avro import from_avro, to_avro
from flowtally.functions.numbers import sum_or_zero
from flowtally.operators.codec import decode_json
from flowtally.plans.invoices.messages import start_avro_items
from flowtally.plans.invoices.records import FLAT_ITEM_SCHEMA
from flowtally.plans.loyalty.notifications import (
    NOTIFICATION_SCHEMA,
    start_notifications,
)
from flowtally.schemas import to_snake_case_schema
from flowtally.sources.tables import stream_table
from flowtally.sources.topics import MESSAGE_ID_COLUMNS, FolderTopic
from flowtally.streaming.replay import Replay, run_replay
from flowtally.streaming.sinks import for_each_batch
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.supervisor import supervise
from flowtally.streaming.tables import BatchLog
from flowtally.workspace import new_workspace

_LINEAGE_COLUMNS = (*MESSAGE_ID_COLUMNS, "msg_key")

# Columns of the target table for each message format.
_COLUMNS_BY_TABLE = {
    "notifications": (
        *_LINEAGE_COLUMNS,
        *to_snake_case_schema(NOTIFICATION_SCHEMA).names,
    ),
    "items": (*_LINEAGE_COLUMNS, "item.*"),
    "quarantine": (*_LINEAGE_COLUMNS, "msg_value"),
}


def with_format(messages: DataFrame) -> DataFrame:
    """Decode each value as JSON or Avro and add a ``format`` column naming its target table.

    Avro readers ignore trailing bytes, so a value is accepted as a single complete record only if
    re-encoding the decoded record reproduces the original bytes.
    """
    spark = messages.sparkSession
    value = col("msg_value")
    item = from_avro(spark, when(col("malformed"), value), FLAT_ITEM_SCHEMA)
    decoded = decode_json(
        messages.select(*_LINEAGE_COLUMNS, value), "msg_value", NOTIFICATION_SCHEMA
    )
    target_table = (
        when(~col("malformed"), "notifications")
        .when(to_avro(spark, col("item"), FLAT_ITEM_SCHEMA) == value, "items")
        .otherwise("quarantine")
    )
    output_cols = {
        "format": target_table,
        "item": col("item").cast(to_snake_case_schema(FLAT_ITEM_SCHEMA)),
    }
    return decoded.withColumn("item", item).withColumns(output_cols)


def start_topic_split(
    messages: DataFrame, output: str, spec: StreamSpec
) -> StreamingQuery:
    """Route messages by payload format to the notifications, items and quarantine tables."""
    decoded = with_format(messages)
    tables = {
        name: BatchLog(messages.sparkSession, f"{output}/{name}")
        for name in _COLUMNS_BY_TABLE
    }
    for name, table in tables.items():
        table.declare(decoded.select(*_COLUMNS_BY_TABLE[name]).schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # This session is private to the stream. One concurrent writer per table avoids a sort.
        batch.sparkSession.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", len(tables) + 1
        )
        BatchLog.append_routed(batch, batch_id, "format", tables)

    quarantined_value = when(col("format") == "quarantine", col("msg_value")).alias(
        "msg_value"
    )
    routed = decoded.select(
        "format", *_COLUMNS_BY_TABLE["notifications"], "item.*", quarantined_value
    )
    return for_each_batch(routed, spec, write_batch)


def shared_topic_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both jobs against one topic, split it by format and return totals per invoice number."""
    topic = FolderTopic(spark, str(new_workspace(spark, "shared") / "notifications"))
    writers = {}
    for name, job in (
        ("notifications", start_notifications),
        ("avro_items", start_avro_items),
    ):
        messages = stream_table(spark, data_dir, "invoice_messages")
        writers[name] = Replay(spark, name, topic.location).starter(job, messages)
    supervise(spark, writers)

    output = run_replay(start_topic_split, topic.stream())
    invoice_number = col("msg_key").cast("string").alias("invoice_number")
    one = lit(1)
    metrics_by_table = {
        "notifications": {
            "notifications": one,
            "notified_amount": col("total_amount"),
            "loyalty_points": col("loyalty_points"),
        },
        "items": {
            "item_messages": one,
            "item_units": col("item_qty"),
            "item_value": col("total_value"),
        },
    }
    notifications, items = (
        BatchLog(spark, f"{output}/{table}")
        .read()
        .withColumns(metrics)
        .select(invoice_number, *metrics)
        for table, metrics in metrics_by_table.items()
    )
    metric_names = "notifications item_messages notified_amount loyalty_points item_units item_value"
    combined = notifications.unionByName(items, allowMissingColumns=True)
    return combined.groupBy("invoice_number").agg(
        *[sum_or_zero(n).alias(n) for n in metric_names.split()]
    )
