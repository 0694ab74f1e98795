"""Compact the flatten job's small JSON files into a Parquet table partitioned by sale date."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, date_sub, lit, when

from flowtally.functions.times import epoch_millis_to_date
from flowtally.plans.invoices.flatten import start_topic_flatten
from flowtally.plans.invoices.records import FLAT_ITEM_SCHEMA
from flowtally.schemas import to_snake_case_schema
from flowtally.sources.files import stream_files
from flowtally.sources.tables import read_for_parsing
from flowtally.streaming.replay import PeriodFeed, Replay
from flowtally.streaming.sinks import for_each_batch
from flowtally.streaming.spec import UNTIL_DRAINED, StreamSpec
from flowtally.streaming.tables import BatchLog


class CompactedItems:
    """Line item table with a few large files per ``sale_date`` partition.

    Compaction streams from the flatten job's log of committed files until all available input is
    processed, so each file is read exactly once. Late-arriving invoices add a file to their own
    partitions without rewriting existing files.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._table = BatchLog(spark, location, partition_by=["sale_date"])
        self._spec = StreamSpec(
            f"compact-{uuid4().hex}", f"{location}/_checkpoint", UNTIL_DRAINED
        )

    def compact(self, item_folder: str) -> None:
        """Compact the files that the flatten job has committed since the previous compaction."""
        raw_items = stream_files(
            self._spark,
            item_folder,
            "json",
            FLAT_ITEM_SCHEMA,
            recursiveFileLookup=False,
        )
        items = raw_items.select(*FLAT_ITEM_SCHEMA.names).toDF(
            *to_snake_case_schema(FLAT_ITEM_SCHEMA).names
        )
        dated_items = items.withColumn(
            "sale_date", epoch_millis_to_date(col("created_time"))
        )
        self._table.declare(dated_items.schema)
        for_each_batch(dated_items, self._spec, self._append).awaitTermination()

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")

    def _append(self, items: DataFrame, batch_id: int) -> None:
        """Append a batch, rebalanced so small partitions get one file and skewed ones are split."""
        self._table.append(items.hint("rebalance", "sale_date"), batch_id)


def invoice_items_compaction(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 3, 18)
) -> DataFrame:
    """Compact the data logged before ``cutoff_date``, then the rest, and summarize each sale date."""
    replay = Replay(spark, "flatten_to_compact")
    period = when(
        col("msg_time").cast("date") < cutoff_date, date_sub(lit(cutoff_date), 1)
    )
    messages = read_for_parsing(spark, data_dir, "invoice_messages")
    feed = PeriodFeed(messages, period.otherwise(cutoff_date), replay.folder / "topic")
    table = CompactedItems(spark, str(replay.folder / "compacted"))
    for stream in feed.releases():
        replay.run(start_topic_flatten, stream)
        table.compact(replay.output)
    return (
        table.read()
        .withColumn("file", col("_metadata.file_path"))
        .groupBy("sale_date")
        .agg(
            count("*").alias("item_rows"),
            count_distinct("invoice_number").alias("invoice_count"),
            F.sum("total_value").alias("total_value"),
            count_distinct("file").cast("int").alias("file_count"),
        )
    )
