"""A durable log of per-batch progress metrics for streaming queries."""

import logging
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    flatten,
    from_json,
    greatest,
    lag,
    lit,
    map_values,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.numbers import array_sum
from flowtally.functions.times import from_instant
from flowtally.paths import SharedPath

log = logging.getLogger(__name__)

# The statuses that a job can assign to a row based on its event time.
ARRIVAL_STATUSES = ACCEPTED, LATE, AHEAD, UNTIMED = (
    "accepted",
    "late",
    "ahead",
    "untimed",
)

# The fields of Spark's progress report that are read back from the log.
_PROGRESS_SCHEMA = """
    name string, runId string, batchId long, timestamp timestamp, batchDuration long,
    numInputRows long, inputRowsPerSecond double, processedRowsPerSecond double,
    sources array<struct<endOffset string, latestOffset string>>,
    stateOperators array<struct<
        numRowsTotal long, memoryUsedBytes long, numRowsDroppedByWatermark long>>,
    observedMetrics struct<verdicts map<string, long>>
"""


def observe_status_counts(df: DataFrame, status: Column) -> DataFrame:
    """Add observed metrics that count each batch's rows by ``ARRIVAL_STATUSES``. Rows are unchanged."""
    return df.observe(
        "verdicts", *[count_if(status == name).alias(name) for name in ARRIVAL_STATUSES]
    )


class ProgressLog:
    """Stores Spark's progress reports as JSON files in a folder.

    Reports are polled from each query. A listener would only receive them some time after the
    query has terminated, and PySpark listeners miss the start event of a query that has job tags.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = SharedPath(spark, folder)
        self._last_batch: dict[str, int] = {}

    def catch_up(self, query: StreamingQuery) -> None:
        """Record the batches completed since the last call. A query retains its last 100 reports."""
        last_id = self._last_batch.get(query.runId)
        latest_report = query.lastProgress
        if latest_report is None or latest_report.batchId == last_id:
            return
        completed = [
            report for report in query.recentProgress if "addBatch" in report.durationMs
        ]
        new_reports = [
            report
            for report in completed
            if last_id is None or report.batchId > last_id
        ]
        if not new_reports:
            return
        if last_id is not None and new_reports[0].batchId > last_id + 1:
            log.warning(
                "%s: %d batches went unrecorded",
                query.name,
                new_reports[0].batchId - last_id - 1,
            )
        (self._folder / f"{uuid4().hex}.json").create_text(
            "\n".join(report.json for report in new_reports)
        )
        self._last_batch[query.runId] = new_reports[-1].batchId

    def read(self) -> DataFrame:
        """Return one row per recorded batch.

        ``backlog_rows`` is the source's offset lag after the batch. Kafka reports it; files do not.
        Jobs that classify rows by event time count them before any aggregation: ``accepted_rows``
        and the three dropped-row counts add up to their valid input. ``updates_dropped`` counts
        partial aggregates of accepted rows that arrived behind the watermark because their partition
        lagged, and should be 0. ``unrecorded_batches`` is the number of batches missing between this
        batch and the previous recorded one.
        """
        reports_df = self._folder.spark.read.schema(_PROGRESS_SCHEMA).json(
            str(self._folder.make_folder())
        )
        status_counts = col("observedMetrics.verdicts")
        batch_window = Window.partitionBy("name").orderBy("batchId")
        batch_id_delta = col("batchId") - lag("batchId").over(batch_window)
        return reports_df.select(
            col("name").alias("stream_name"),
            col("runId").alias("run_id"),
            col("batchId").alias("batch_id"),
            from_instant(col("timestamp")).alias("started_at"),
            col("batchDuration").alias("duration_ms"),
            col("numInputRows").alias("input_rows"),
            col("inputRowsPerSecond").alias("input_rows_per_second"),
            col("processedRowsPerSecond").alias("processed_rows_per_second"),
            array_sum(transform("sources", _offset_lag), "bigint").alias(
                "backlog_rows"
            ),
            _sum_state_metric("numRowsTotal").alias("state_rows"),
            _sum_state_metric("memoryUsedBytes").alias("state_bytes"),
            status_counts[ACCEPTED].alias("accepted_rows"),
            *[
                coalesce(status_counts[s], lit(0)).alias(f"{s}_rows_dropped")
                for s in ARRIVAL_STATUSES[1:]
            ],
            _sum_state_metric("numRowsDroppedByWatermark").alias("updates_dropped"),
            greatest(batch_id_delta - 1, lit(0)).alias("unrecorded_batches"),
        )


def _sum_state_metric(field: str) -> Column:
    return coalesce(array_sum(col("stateOperators")[field], "bigint"), lit(0))


def _offset_lag(source: Column) -> Column:
    def sum_offsets(offsets_json: Column) -> Column:
        topic_offsets = map_values(
            from_json(offsets_json, "map<string, map<string, bigint>>")
        )
        return array_sum(
            flatten(transform(topic_offsets, lambda t: map_values(t))), "bigint"
        )

    return sum_offsets(source["latestOffset"]) - sum_offsets(source["endOffset"])
