"""Single entry point for starting streaming jobs by name and awaiting their termination."""

import threading
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from inspect import signature
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from flowtally.paths import SharedPath
from flowtally.plans.operations.registry import FOLDER, JOBS, KAFKA
from flowtally.sources.landing import restore_folder
from flowtally.sources.tables import table_path
from flowtally.sources.topics import is_kafka
from flowtally.streaming.progress import ProgressLog
from flowtally.streaming.sinks import CONSOLE
from flowtally.streaming.spec import (
    MAX_BATCH_ROWS,
    EVERY_MINUTE,
    UNTIL_DRAINED,
    StreamSpec,
)
from flowtally.streaming.supervisor import supervise
from flowtally.workspace import materialize, new_workspace


@dataclass(frozen=True)
class JobSettings:
    """Configuration for a job in ``JOBS``, including its source, output and checkpoint locations.

    ``source_options`` are passed to the job's reader and ``options`` to the job. ``name``
    distinguishes instances of the same job, such as window totals with different window sizes.
    """

    job: str
    source: str
    output: str
    checkpoint: str
    trigger: str = EVERY_MINUTE
    source_options: Mapping[str, Any] = field(default_factory=dict)
    options: Mapping[str, Any] = field(default_factory=dict)
    name: str | None = None
    console_rows: int = MAX_BATCH_ROWS

    @property
    def spec(self) -> StreamSpec:
        return StreamSpec(
            self.name or self.job, self.checkpoint, self.trigger, self.console_rows
        )

    @property
    def output_kind(self) -> str:
        if self.output == CONSOLE:
            return CONSOLE
        return KAFKA if is_kafka(self.output) else FOLDER

    @property
    def owns_output(self) -> bool:
        """Whether the output is a single-writer table. Topics and the console can be shared."""
        return self.output_kind == FOLDER and KAFKA not in JOBS[self.job].outputs


class SettingsError(ValueError):
    """Raised before any job starts if the settings are invalid or unsafe to run."""


def run_jobs(
    spark: SparkSession,
    jobs: Sequence[JobSettings],
    *,
    restarts: int = 0,
    stop: threading.Event | None = None,
    progress: ProgressLog | None = None,
) -> None:
    """Validate all settings, then run the jobs concurrently until they terminate or ``stop`` is set.

    Rerunning with the same settings is safe: each job resumes from its checkpoint.
    """
    for settings in jobs:
        _validate_job(settings)
    _validate_no_shared_resources(spark, jobs)
    for settings in jobs:
        _claim_folders(spark, settings)
    starters = {
        settings.spec.name: partial(_start_job, spark, settings) for settings in jobs
    }
    supervise(spark, starters, restarts=restarts, stop=stop, progress=progress)


def run_named_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven core jobs twice and return each job's output row count after each run.

    Published files are immutable, so an output is only recounted if its set of files has changed.
    """
    workspace = new_workspace(spark, "named-jobs")

    def build_settings(job_name: str, source: str, **source_options) -> JobSettings:
        output = str(workspace / job_name / "output")
        checkpoint = str(workspace / job_name / "checkpoint")
        return JobSettings(
            job_name, source, output, checkpoint, UNTIL_DRAINED, source_options
        )

    invoice_files = restore_folder(spark, data_dir, "invoice_file_lines")
    price_files = restore_folder(spark, data_dir, "price_file_lines")
    invoice_topic = table_path(data_dir, "invoice_messages")
    jobs = [
        build_settings("invoice_files_flatten", invoice_files, files_per_batch=None),
        build_settings("invoice_topic_flatten", invoice_topic),
        build_settings("loyalty_notifications", invoice_topic),
        build_settings("invoice_items_avro", invoice_topic),
        build_settings("trade_window_totals", table_path(data_dir, "trade_messages")),
        build_settings("yearly_price_spread", price_files, files_per_batch=None),
        build_settings("stream_word_count", table_path(data_dir, "text_lines")),
    ]

    def run_and_read_results() -> dict[str, DataFrame]:
        run_jobs(spark, jobs)
        return {job.job: JOBS[job.job].result(spark, job.output) for job in jobs}

    results = run_and_read_results()
    first_run_files = {
        job_name: set(df.inputFiles()) for job_name, df in results.items()
    }
    count_dfs = [
        df.agg(lit(job_name), F.count("*")) for job_name, df in results.items()
    ]
    first_run_counts = materialize(
        reduce(DataFrame.union, count_dfs).toDF("job_name", "result_rows"), "job-sizes"
    )

    rerun_count = col("result_rows")
    for job_name, df in run_and_read_results().items():
        if set(df.inputFiles()) != first_run_files[job_name]:
            rerun_count = when(col("job_name") == job_name, df.count()).otherwise(
                rerun_count
            )
    return first_run_counts.withColumn("rows_after_rerun", rerun_count)


def _start_job(spark: SparkSession, settings: JobSettings) -> StreamingQuery:
    job = JOBS[settings.job]
    source = job.read(spark, settings.source, **settings.source_options)
    return job.start(source, settings.output, settings.spec, **settings.options)


def _validate_job(settings: JobSettings) -> None:
    if settings.job not in JOBS:
        raise SettingsError(
            f"unknown job {settings.job!r}; choose from {', '.join(sorted(JOBS))}"
        )
    job = JOBS[settings.job]
    if settings.output_kind not in job.outputs:
        raise SettingsError(f"{settings.job} writes only to: {', '.join(job.outputs)}")
    try:
        signature(job.read).bind(None, settings.source, **settings.source_options)
        signature(job.start).bind(
            None, settings.output, settings.spec, **settings.options
        )
    except TypeError as error:
        raise SettingsError(f"{settings.job}: {error}") from None


def _validate_no_shared_resources(
    spark: SparkSession, jobs: Sequence[JobSettings]
) -> None:
    output_paths = [job.output for job in jobs if job.owns_output]
    exclusive_resources = {
        "name": [job.spec.name for job in jobs],
        "checkpoint": [SharedPath(spark, job.checkpoint).qualified() for job in jobs],
        "output": [SharedPath(spark, path).qualified() for path in output_paths],
    }
    for resource_type, values in exclusive_resources.items():
        for value, count in Counter(values).items():
            if count > 1:
                raise SettingsError(f"{count} jobs share the {resource_type} {value}")


def _claim_folders(spark: SparkSession, settings: JobSettings) -> None:
    """Record or verify which job owns the checkpoint and which checkpoint owns the output.

    With a different checkpoint, batch IDs would restart and the sink would skip them as duplicates.
    """
    checkpoint = SharedPath(spark, settings.checkpoint)
    owner = (checkpoint / "owner").keep_first(settings.spec.name)
    if owner != settings.spec.name:
        raise SettingsError(f"the checkpoint {checkpoint} belongs to {owner}")
    if settings.owns_output:
        checkpoint_id = (checkpoint / "identity").keep_first(uuid4().hex)
        if (SharedPath(spark, settings.output) / "_writer").keep_first(
            checkpoint_id
        ) != checkpoint_id:
            raise SettingsError(
                f"the output {settings.output} belongs to another checkpoint"
            )
