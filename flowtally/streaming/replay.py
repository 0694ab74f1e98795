"""Run streaming jobs over archived data, for backfills, reports and recovery drills."""

from collections.abc import Callable, Iterator
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, get, lit
from pyspark.sql.streaming import StreamingQuery

from flowtally.paths import SharedPath
from flowtally.session import limit_listing_parallelism, lasting_default
from flowtally.sources.files import stream_files
from flowtally.streaming.spec import UNTIL_DRAINED, StreamSpec
from flowtally.streaming.state import last_committed_batch
from flowtally.workspace import new_workspace

# A quarter of Spark's minimum split size, since a scan task only reads whole row groups.
_ROW_GROUP_BYTES = 1024 * 1024
# Compressed messages take several times this much memory once a task has decoded them.
_TASK_SIZE = "8m"


class Replay:
    """Runs one job until its input is drained, with a fresh output and checkpoint in the shared folder.

    The query is named ``<name>-<random suffix>``, so replays of the same job can run concurrently.
    """

    def __init__(self, spark: SparkSession, name: str, output: str | None = None):
        self.folder = new_workspace(spark, name)
        self.output = output or str(self.folder / "output")
        checkpoint = str(self.folder / "checkpoint")
        self.spec = StreamSpec(
            self.folder.name, checkpoint, UNTIL_DRAINED, light_checkpoint=True
        )

    def starter(
        self, job: Callable[..., StreamingQuery], source, **options
    ) -> Callable:
        """Return a callable that starts the job, for use with ``supervise``."""
        return partial(job, source, self.output, self.spec, **options)

    def run(
        self, job: Callable[..., StreamingQuery], source, **options
    ) -> StreamingQuery:
        """Run the job to completion. Running it again resumes from the checkpoint."""
        with limit_listing_parallelism(self.folder.spark):
            query = job(source, self.output, self.spec, **options)
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return query

    def forget_last_commit(self) -> None:
        """Delete the last commit from this replay's checkpoint to simulate a crash after the write."""
        batch_id = last_committed_batch(self.folder.spark, self.spec.checkpoint)
        if batch_id is not None:
            (self.folder / "checkpoint" / "commits" / str(batch_id)).remove()


def run_replay(
    job: Callable[..., StreamingQuery], stream_df: DataFrame, **options
) -> str:
    """Run a job once over all of a stream's available input and return the output path."""
    replay = Replay(stream_df.sparkSession, job.__name__.removeprefix("start_"))
    replay.run(job, stream_df, **options)
    return replay.output


class PeriodFeed:
    """Feeds a table to a stream one period at a time, oldest first.

    A job without a watermark processes each period as exactly one batch. A time-sorted table yields
    very few files per period, so they use small row groups that can be read on all cores.
    """

    def __init__(self, df: DataFrame, period_start: Column, folder: SharedPath):
        staging_dir = folder / "held"
        writer = df.withColumn("period", period_start).write.partitionBy("period")
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(str(staging_dir))
        self._periods = {
            date.fromisoformat(path.name.partition("=")[2]): path
            for path in staging_dir.glob("period=*")
        }
        self.released = (folder / "released").make_folder()
        self._stream = stream_files(
            df.sparkSession, str(self.released), "parquet", df.schema
        )

    def releases(self) -> Iterator[DataFrame]:
        """Move each period into the source folder and yield the stream. Yield once if there are none."""
        for start_date, path in self._periods.items():
            path.rename(self.released / start_date.isoformat())
            yield self._stream
        if not self._periods:
            yield self._stream

    def run_per_period(
        self, replay: Replay, job: Callable[..., StreamingQuery], **options
    ) -> None:
        """Run the job once per period, resuming from its checkpoint each time.

        Unless the session sets ``maxPartitionBytes``, a longer period gives more tasks, not larger ones.
        """
        with lasting_default(
            replay.folder.spark, "spark.sql.files.maxPartitionBytes", _TASK_SIZE
        ):
            for stream_df in self.releases():
                replay.run(job, stream_df, **options)

    def period_of(self, batch_id: Column) -> Column:
        """Return the start date of the period that a batch processed."""
        start_dates = array(*map(lit, self._periods)).cast("array<date>")
        return get(start_dates, batch_id.cast("int"))
