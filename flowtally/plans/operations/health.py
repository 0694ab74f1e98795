"""Load and key skew metrics for topic partitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, octet_length, when

from flowtally.functions.numbers import sum_or_zero
from flowtally.sources.tables import read_table

TOPIC_PARTITION_KEYS = ("msg_topic", "msg_partition")


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Return one row of metrics per topic partition, without parsing message payloads.

    ``relative_load`` is a partition's message count divided by the mean for its topic. Each
    partition is read by one task, so the highest load determines the batch duration. Adding
    partitions helps only when ``busiest_key_share`` is low, because a hot key cannot be split.
    ``skipped_offsets`` counts offsets never delivered, e.g. due to compaction or aborted transactions.
    """
    message_count = col("messages")
    has_key = col("msg_key").isNotNull()
    key_stats = messages.groupBy(*TOPIC_PARTITION_KEYS, "msg_key").agg(
        count("*").alias("messages"),
        F.sum(octet_length("msg_value")).alias("value_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.max("msg_time").alias("last_logged"),
    )
    partition_stats = key_stats.groupBy(*TOPIC_PARTITION_KEYS).agg(
        F.sum(message_count).alias("messages"),
        sum_or_zero("value_bytes").alias("value_bytes"),
        (F.max("last_offset") - F.min("first_offset") + 1 - F.sum(message_count)).alias(
            "skipped_offsets"
        ),
        F.max("last_logged").alias("last_logged"),
        sum_or_zero(when(~has_key, message_count)).alias("keyless_messages"),
        (F.max(when(has_key, message_count).otherwise(0)) / F.sum(message_count)).alias(
            "busiest_key_share"
        ),
    )
    topic_mean = avg(message_count).over(Window.partitionBy("msg_topic"))
    return partition_stats.withColumn("relative_load", message_count / topic_mean)


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load, skipped offsets and key skew for each partition of the invoice and trade topics."""
    invoices = read_table(spark, data_dir, "invoice_messages")
    return compute_partition_health(
        invoices.union(read_table(spark, data_dir, "trade_messages"))
    )
