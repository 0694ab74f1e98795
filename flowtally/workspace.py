"""Scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flowtally.paths import SharedPath
from flowtally.session import is_local

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> SharedPath:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder, which is removed when Python exits.
    """
    location = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if location:
        return SharedPath(spark, location)
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return SharedPath(spark, f"file:{_local_temp_dir().name}")


def new_workspace(spark: SparkSession, purpose: str) -> SharedPath:
    """Return a unique path under the shared directory."""
    return get_shared_folder(spark) / f"{purpose}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back.

    This truncates the lineage, avoids recomputation in later steps and gives the planner accurate
    size statistics.
    """
    return _write_and_read(rows, new_workspace(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on exit so that streaming queries do not leak files."""
    with scratch_tables(rows.sparkSession, purpose) as materializer:
        yield materializer(rows)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results, which are all deleted on exit."""
    scratch_dir = new_workspace(spark, purpose)
    try:
        yield lambda rows: _write_and_read(rows, scratch_dir / uuid4().hex[:12])
    finally:
        scratch_dir.remove()


def _write_and_read(rows: DataFrame, path: SharedPath) -> DataFrame:
    rows.write.parquet(str(path), compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="flowtally-", ignore_cleanup_errors=True)
