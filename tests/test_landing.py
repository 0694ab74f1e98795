"""Test landing files on mounted storage. All lines, including malformed ones, are synthetic."""

from pathlib import Path

from pyspark import TaskContext
from pyspark.sql.functions import col

from flowtally.paths import SharedPath
from flowtally.schemas import FILE_LINE_SCHEMA
from flowtally.session import scoped_settings
from flowtally.sources.landing import land_files
from tests.builders import make_df


def read_part_files(folder: Path) -> list[tuple[str, bytes]]:
    return sorted(
        (path.parent.name, path.read_bytes()) for path in folder.glob("*/part-*")
    )


def test_writes_one_file_per_small_input_on_mounted_storage(spark, tmp_path):
    lines = [(line_id, f"{line_id // 2}.csv", "text") for line_id in range(40)]
    land_files(make_df(spark, FILE_LINE_SCHEMA, lines), SharedPath(spark, tmp_path))
    assert sum(path.is_file() for path in tmp_path.rglob("*")) == 20


def test_writes_identical_files_to_mounted_and_remote_storage(spark, tmp_path):
    file_names = ["a.csv", "_b c+%/é*.csv", "..", "", None]
    texts = [b"plain", b"", None, b"\xff\r", "é".encode(), b"plain"]
    lines = [(name, text) for name in file_names for text in texts]
    schema = "line_id long, file_name string, line_text binary"
    lines_df = make_df(
        spark, schema, [(line_id, *line) for line_id, line in enumerate(lines)]
    )
    lines_df = lines_df.withColumn("line_text", col("line_text").cast("string"))
    mounted_dir = tmp_path / "a b%20"
    remote_dir = tmp_path.parent / "remote" / tmp_path.name
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        for location in (
            f"file://{mounted_dir}",
            f"viewfs://remote/shared/{remote_dir.name}",
        ):
            for lines_per_chunk in (None, 2):
                land_files(lines_df, SharedPath(spark, location), lines_per_chunk)
    assert read_part_files(mounted_dir) == read_part_files(remote_dir)
    assert sum(
        content.count(b"\n") for _, content in read_part_files(mounted_dir)
    ) == 2 * len(lines)


def test_task_retries_do_not_duplicate_lines(spark, tmp_path, monkeypatch):
    lines_df = make_df(
        spark, FILE_LINE_SCHEMA, [(i, f"{i:02}", "text") for i in range(40)]
    )
    original_map_in_arrow = type(lines_df).mapInArrow

    def flaky_map_in_arrow(df, write_batches, schema):
        def write_then_fail_once(batches):
            yield from write_batches(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")

        return original_map_in_arrow(df, write_then_fail_once, schema)

    monkeypatch.setattr(type(lines_df), "mapInArrow", flaky_map_in_arrow)
    land_files(lines_df, SharedPath(spark, tmp_path))
    assert read_part_files(tmp_path) == [
        (f"restored=~{i:02}", b"text\n") for i in range(40)
    ]
