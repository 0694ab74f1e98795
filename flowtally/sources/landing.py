"""Restore a landing folder from its archive table, which stores one row per line of each file.

Spark cannot control output file names, so each restored file is a partition directory named after
the original file. The readers in ``sources.files`` handle both layouts the same way.
"""

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, floor, lit

from flowtally.operators.running import with_row_numbers
from flowtally.paths import SharedPath
from flowtally.session import get_shuffle_partitions
from flowtally.sources.files import RESTORED_COLUMN, restored_partition_value
from flowtally.sources.tables import read_table
from flowtally.workspace import new_workspace, scratch_tables

LINES_PER_CHUNK = 2048

# Spark's placeholder for null in a partition directory name.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def restore_folder(spark: SparkSession, data_dir: str, table: str) -> str:
    """Restore an archived folder in chunks, for jobs that read it line by line in a single batch."""
    folder = new_workspace(spark, "landing")
    land_files(read_table(spark, data_dir, table), folder, LINES_PER_CHUNK)
    return str(folder)


def land_files(
    lines_df: DataFrame, folder: SharedPath, piece_lines: int | None = None
) -> None:
    """Append archived files to a folder, using one pass and one shuffle.

    By default each file is written whole by a single task. If ``piece_lines`` is set, chunks of that
    many line ids are distributed across tasks, and each task writes a part file for its chunks.
    """
    chunk_key = [] if piece_lines is None else [floor(col("line_id") / piece_lines)]
    sorted_df = (
        lines_df.repartition(
            get_shuffle_partitions(lines_df.sparkSession), "file_name", *chunk_key
        )
        .select(
            restored_partition_value(col("file_name")).alias(RESTORED_COLUMN),
            "line_id",
            "line_text",
        )
        .sortWithinPartitions(RESTORED_COLUMN, "line_id")
        .drop("line_id")
    )
    if mounted_path := folder.make_folder().mounted():
        _write_to_mounted_folder(sorted_df, mounted_path)
    else:
        writer = sorted_df.write.mode("append").partitionBy(RESTORED_COLUMN)
        writer.option("maxRecordsPerFile", 0).text(str(folder))


def file_names(lines_df: DataFrame) -> DataFrame:
    return lines_df.select("file_name").distinct()


def split_into_batches(
    lines_df: DataFrame, names_df: DataFrame, max_batches: int
) -> tuple[int, list[DataFrame]]:
    """Split an archive into at most ``max_batches`` batches, ordered by file name.

    Returns the number of files from ``names_df`` in each batch but the last, and each batch's lines.
    """
    with scratch_tables(lines_df.sparkSession, "file-names") as materialize:
        names_df = materialize(names_df)
        num_files = names_df.count()
        batch_size = max(1, -(-num_files // max_batches))
        row_number = col("place")
        ranked_df = with_row_numbers(names_df, ["file_name"], "place", materialize)
        boundaries = ranked_df.filter(
            (row_number % batch_size == 0) & (row_number < num_files)
        ).collect()
    upper_bounds = [
        row.file_name for row in sorted(boundaries, key=lambda row: row.place)
    ]
    batch_index = sum(
        ((col("file_name") > name).cast("int") for name in upper_bounds), lit(0)
    )
    return batch_size, [
        lines_df.filter(batch_index == i) for i in range(len(upper_bounds) + 1)
    ]


def _write_to_mounted_folder(sorted_df: DataFrame, folder: str) -> None:
    """Write the same output as Spark's text writer directly to a folder mounted on all executors.

    On a mounted file system, Hadoop spawns three ``chmod`` processes per file unless its native
    library is installed, which takes far longer than writing a small file. Each file is written
    atomically, and a retried task overwrites its own output. A task fails if it cannot access the
    folder.
    """
    write_id = uuid4().hex

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
        return zip(*(column.to_numpy(zero_copy_only=False) for column in batch.columns))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        for name, rows in groupby(
            chain.from_iterable(map(iter_rows, batches)), itemgetter(0)
        ):
            partition_dir = Path(
                folder, f"{RESTORED_COLUMN}={name or _NULL_PARTITION_VALUE}"
            )
            partition_dir.mkdir(exist_ok=True)
            temp_path = (
                partition_dir / f".draft-{task_context.taskAttemptId()}-{write_id}"
            )
            with temp_path.open("wb") as file:
                file.writelines(map(itemgetter(1), rows))
            temp_path.replace(
                partition_dir / f"part-{task_context.partitionId():05}-{write_id}.txt"
            )
        yield from ()

    line_bytes = concat(coalesce("line_text", lit("")), lit("\n")).cast("binary")
    write_df = sorted_df.withColumn("line_text", line_bytes).mapInArrow(
        write_partition, sorted_df.schema
    )
    write_df.write.format("noop").mode("append").save()
