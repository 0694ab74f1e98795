"""Readers for archived tables, each stored in the data folder as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowtally.paths import SharedPath
from flowtally.schemas import ARCHIVED_TABLE_SCHEMAS
from flowtally.session import get_shuffle_partitions
from flowtally.sources.files import stream_files

# Spark's minimum file split is 4 MiB, which takes seconds to parse when it holds compressed text.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 256 * 1024
_BATCH_BYTES_PER_TASK = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def is_archive(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(ARCHIVED_TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw text table, repartitioning a small one so that it is parsed on all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, at_once: bool = False
) -> DataFrame:
    """Stream a table, limiting the batch size so that a long replay commits incrementally.

    Archives are unordered, so jobs that rely on log order set ``at_once`` to read a single batch.
    """
    batch_bytes = _BATCH_BYTES_PER_TASK * get_shuffle_partitions(spark)
    rate_limit = {} if at_once else {"maxBytesPerTrigger": batch_bytes}
    return stream_parquet(
        spark, table_path(data_dir, name), ARCHIVED_TABLE_SCHEMAS[name], **rate_limit
    )


def stream_parquet(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    **options,
) -> DataFrame:
    """Stream an archived table, or all Parquet files that arrive under a folder."""
    # The file stream source rejects a single file path, but accepts a glob matching only that file.
    parent, separator, name = location.rstrip("/").rpartition("/")
    path = f"{parent}{separator}{{{name}}}" if is_archive(location) else location
    df = stream_files(spark, path, "parquet", schema, files_per_batch, **options)
    return repartition_if_small(df, location) if is_archive(location) else df


def repartition_if_small(df: DataFrame, location: str) -> DataFrame:
    """Repartition an archive only if it is so small that its scan would leave most cores idle."""
    size_bytes = SharedPath(df.sparkSession, location).size()
    target_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    scan_tasks = size_bytes // _MIN_SPLIT_BYTES + 1
    return df.repartition(target_tasks) if target_tasks >= 2 * scan_tasks else df
