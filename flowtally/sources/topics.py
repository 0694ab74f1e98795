"""Topics of key/value messages, backed by Kafka or by a folder that emulates it.

Both backends are read as ``schemas.MESSAGE_SCHEMA`` and written from ``key`` and ``value``
columns, so jobs work the same with either.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from urllib.parse import parse_qsl, urlsplit
from uuid import UUID, uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.times import from_instant
from flowtally.paths import SharedPath
from flowtally.schemas import MESSAGE_SCHEMA
from flowtally.sources.tables import stream_parquet
from flowtally.streaming.sinks import CONSOLE, for_each_batch, write_to_console
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import BatchLog, current_query_id

CONNECTOR = "kafka"
EARLIEST = "earliest"
MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")
LOG_ORDER_COLUMNS = ("msg_time", *MESSAGE_ID_COLUMNS)

# Where to start reading: EARLIEST, an ISO 8601 timestamp (UTC unless it specifies a time zone),
# or a mapping of partition to starting offset.
StartPosition = str | Mapping[int, int]

# Kafka's LogAppendTime timestamp type, meaning that the broker assigned the timestamp.
_LOG_APPEND_TIME = 1

# monotonically_increasing_id() stores the row number within a task in its lower 33 bits.
_OFFSETS_PER_BATCH = 2**33
# A topic partition id combines 40 bits of the writer id with the writing task's partition id.
_WRITERS, _TASKS_PER_WRITER = 2**40, 2**23


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires the spark-sql-kafka package."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def resolve(self, start: StartPosition) -> StartPosition:
        """Return ``start`` as is: the Kafka source resolves timestamps and checkpoints the offsets."""
        return start

    def read_options(
        self, start: StartPosition, batch_limit: int | None
    ) -> dict[str, str]:
        options = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        if start == EARLIEST:
            options["startingOffsets"] = EARLIEST
        elif isinstance(start, Mapping):
            options["startingOffsets"] = json.dumps({self.name: dict(start)})
        else:
            options["startingTimestamp"] = str(
                round(_parse_utc(start).timestamp() * 1000)
            )
            options["startingOffsetsByTimestampStrategy"] = "latest"
        if batch_limit is not None:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        return {**options, **self.options}

    def write_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }
        return {**options, **self.options}

    def read(self) -> DataFrame:
        options = self.read_options(EARLIEST, batch_limit=None)
        return from_kafka_records(self.spark.read.load(format=CONNECTOR, **options))

    def stream(
        self, start: StartPosition = EARLIEST, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream messages from ``start``, with at most ``batch_limit`` messages per batch."""
        options = self.read_options(start, batch_limit)
        return from_kafka_records(
            self.spark.readStream.load(format=CONNECTOR, **options)
        )

    def send(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        """Send a batch. Kafka cannot deduplicate replayed batches, so ``batch_id`` is unused."""
        writer = messages_df.select("key", "value").write.format(CONNECTOR)
        writer.options(**self.write_options()).mode("append").save()


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic: an archived log, or a folder with exactly-once batch writes."""

    spark: SparkSession
    location: str

    def create(self) -> None:
        """Initialize the topic so that consumers can start before the first message arrives."""
        BatchLog(self.spark, self.location).declare(MESSAGE_SCHEMA)

    def resolve(self, start: StartPosition) -> StartPosition:
        """Resolve a timestamp to each partition's first offset at or after it, or its end offset."""
        if start == EARLIEST or isinstance(start, Mapping):
            return start
        start_time = lit(_parse_utc(start).replace(tzinfo=None).isoformat()).cast(
            "timestamp_ntz"
        )
        first_offset = F.min(when(col("msg_time") >= start_time, col("msg_offset")))
        start_offset = coalesce(first_offset, F.max("msg_offset") + 1)
        return dict(self.read().groupBy("msg_partition").agg(start_offset).collect())

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.location, recursiveFileLookup=True
        )

    def stream(
        self, start: StartPosition = EARLIEST, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream messages from ``start``, with at most ``batch_limit`` files per batch."""
        messages_df = stream_parquet(
            self.spark, self.location, MESSAGE_SCHEMA, batch_limit
        )
        offsets = self.resolve(start)
        if offsets == EARLIEST or not offsets:
            return messages_df
        offsets_table = pa.table(
            {"msg_partition": [*map(int, offsets)], "_first": [*offsets.values()]}
        )
        return (
            messages_df.join(
                self.spark.createDataFrame(offsets_table), "msg_partition", "left"
            )
            .filter(col("_first").isNull() | (col("msg_offset") >= col("_first")))
            .select(*MESSAGE_SCHEMA.names)
        )

    def send(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch, unless this writer has already written that ``batch_id``.

        Each stream is a separate writer, as is each call without a ``batch_id``. Every writer has its
        own folder and topic partitions (one per task), so any number of writers can share the topic.
        """
        self.create()
        if batch_id is None:
            writer_id, batch_id = uuid4(), 0
        else:
            writer_id = UUID(current_query_id(self.spark) or "0" * 32)
        first_partition = writer_id.int % _WRITERS * _TASKS_PER_WRITER
        task_row_index = monotonically_increasing_id() % _OFFSETS_PER_BATCH
        records_df = messages_df.select(
            (task_row_index + batch_id * _OFFSETS_PER_BATCH).alias("msg_offset"),
            (spark_partition_id().cast("bigint") + first_partition).alias(
                "msg_partition"
            ),
            lit(SharedPath(self.spark, self.location).name).alias("msg_topic"),
            from_instant(current_timestamp()).alias("msg_time"),
            lit(_LOG_APPEND_TIME).alias("msg_time_type"),
            col("key").cast("binary").alias("msg_key"),
            col("value").cast("binary").alias("msg_value"),
        )
        BatchLog(self.spark, f"{self.location}/writer={writer_id}").append(
            records_df, batch_id
        )


Topic = KafkaTopic | FolderTopic


def is_kafka(location: str) -> bool:
    return location.startswith("kafka://")


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/topic[?option=value&...]`` or at a path."""
    if not is_kafka(location):
        return FolderTopic(spark, location)
    url = urlsplit(location)
    name = url.path.strip("/")
    if not url.netloc or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {location!r}")
    return KafkaTopic(spark, url.netloc, name, dict(parse_qsl(url.query)))


def stream_topic(
    spark: SparkSession,
    location: str,
    start: StartPosition = EARLIEST,
    batch_limit: int | None = None,
) -> DataFrame:
    return open_topic(spark, location).stream(start, batch_limit)


def send_stream(
    messages_df: DataFrame,
    output: str | Topic,
    spec: StreamSpec,
    mode: str = "append",
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that sends a stream of key/value messages to a topic.

    ``finish`` converts each batch to messages, using operations that streaming does not support.
    """

    def print_batch(batch_df: DataFrame, batch_id: int) -> None:
        finish(batch_df).show(spec.console_rows, truncate=False)

    def send_batch(batch_df: DataFrame, batch_id: int) -> None:
        topic.send(finish(batch_df) if finish else batch_df, batch_id)

    if output == CONSOLE and finish is None:
        return write_to_console(messages_df, spec, mode)
    if output == CONSOLE:
        return for_each_batch(messages_df, spec, print_batch, mode)
    topic = (
        open_topic(messages_df.sparkSession, output)
        if isinstance(output, str)
        else output
    )
    if isinstance(topic, FolderTopic):
        topic.create()
    return for_each_batch(messages_df, spec, send_batch, mode)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to ``schemas.MESSAGE_SCHEMA``."""
    return records_df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("msg_partition"),
        col("topic").alias("msg_topic"),
        from_instant(col("timestamp")).alias("msg_time"),
        col("timestampType").alias("msg_time_type"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def _parse_utc(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )
