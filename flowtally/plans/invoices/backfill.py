"""Backfill line items by replaying the invoice topic from a given position."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from flowtally.paths import SharedPath
from flowtally.plans.invoices.records import (
    INVOICE_COLUMNS,
    decode_invoices,
    explode_line_items,
    with_wire_names,
)
from flowtally.sources.tables import table_path
from flowtally.sources.topics import (
    EARLIEST,
    MESSAGE_ID_COLUMNS,
    FolderTopic,
    StartPosition,
    Topic,
)
from flowtally.streaming.replay import Replay
from flowtally.streaming.sinks import cached, for_each_batch
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import BatchLog


class Backfill:
    """Sink for JSON line items (``<output>/items``) and consumed offsets (``<output>/offsets``)."""

    def __init__(self, spark: SparkSession, output: str):
        self.items = BatchLog(spark, f"{output}/items", "json")
        self.offsets = BatchLog(spark, f"{output}/offsets")

    def write_batch(self, invoices: DataFrame, batch_id: int) -> None:
        with cached(invoices):
            self.items.append(
                with_wire_names(explode_line_items(invoices, MESSAGE_ID_COLUMNS)),
                batch_id,
            )
            offset_ranges = invoices.groupBy("msg_partition").agg(
                F.min("msg_offset").alias("start_offset"),
                (F.max("msg_offset") + 1).alias("next_offset"),
                count("*").alias("messages"),
            )
            self.offsets.append(offset_ranges, batch_id)

    def coverage(self) -> DataFrame:
        """Return the offset range consumed and the number of line items written per partition."""
        offset_ranges = (
            self.offsets.read()
            .groupBy("msg_partition")
            .agg(
                F.min("start_offset").alias("start_offset"),
                F.max("next_offset").alias("next_offset"),
                F.sum("messages").alias("messages"),
            )
        )
        item_counts = (
            self.items.read()
            .groupBy("msg_partition")
            .agg(count("*").alias("item_rows"))
        )
        return offset_ranges.join(item_counts, "msg_partition", "left").fillna(
            {"item_rows": 0}
        )


def start_backfill(
    topic: Topic,
    output: str,
    spec: StreamSpec,
    *,
    start: StartPosition = EARLIEST,
    batch_limit: int | None = None,
) -> StreamingQuery:
    """Backfill line items from the invoice topic, starting at a timestamp or at given offsets.

    The first run saves its start position in the checkpoint. Later runs resume from the checkpoint
    and ignore ``start``.
    """
    start_file = SharedPath(topic.spark, spec.checkpoint) / "start.json"
    if not start_file.exists():
        start_file.create_text(json.dumps(topic.resolve(start)))
    messages = topic.stream(json.loads(start_file.read_text()), batch_limit)
    invoices = decode_invoices(messages).select(*MESSAGE_ID_COLUMNS, *INVOICE_COLUMNS)
    return for_each_batch(invoices, spec, Backfill(topic.spark, output).write_batch)


def topic_replay_from_time(
    spark: SparkSession, data_dir: str, start: StartPosition = "2024-03-18 00:00:00"
) -> DataFrame:
    """Run a backfill from ``start`` and return offset ranges and row counts per topic partition."""
    topic = FolderTopic(spark, table_path(data_dir, "invoice_messages"))
    replay = Replay(spark, "backfill")
    replay.run(start_backfill, topic, start=start)
    return Backfill(spark, replay.output).coverage()
