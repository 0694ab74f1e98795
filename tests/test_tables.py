"""Tests that tables commit each batch atomically and exactly once."""

import pytest
from pyspark.sql.functions import col, isnull, raise_error

from flowtally.paths import SharedPath
from flowtally.streaming.tables import BatchLog, KeyedTable, SnapshotTable, read_output
from flowtally.workspace import materialized, new_workspace, get_shared_folder
from tests.builders import make_df
from tests.comparison import assert_same_rows


def pairs(spark, *rows):
    return make_df(spark, "key string, value int", rows)


def make_failing_df(spark):
    return (
        pairs(spark, ("a", 9)).repartition(2).filter(isnull(raise_error("disk full")))
    )


def test_batch_log_skips_already_committed_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "json")
    log.append(pairs(spark, ("a", 1)), 0)
    log.append(pairs(spark, ("a", 2)), 0)
    log.append(pairs(spark), 1)
    assert log.next_batch_id() == 2
    assert_same_rows(read_output(spark, str(tmp_path)), [("a", 1, 0)])
    assert_same_rows(spark.read.json(str(tmp_path)), [("a", 1, 0)])


def test_append_diverting_writes_only_to_logs_missing_the_batch(spark, tmp_path):
    df = pairs(spark, ("a", 1), ("b", -1), ("c", None))
    main_log, diverted_log = (
        BatchLog(spark, str(tmp_path / name)) for name in ("kept", "diverted")
    )
    main_log.append(df.filter("key != 'b'"), 0)
    diverted_log.declare(df.select("key").schema)
    for batch_id in (0, 1):
        main_log.append_diverting(df, batch_id, col("value") < 0, diverted_log)
    assert_same_rows(
        main_log.read(), [("a", 1, 0), ("c", None, 0), ("a", 1, 1), ("c", None, 1)]
    )
    assert_same_rows(diverted_log.read(), [("b", 0), ("b", 1)])


def test_failed_writes_leave_tables_unchanged(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path / "snapshot"))
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), ["key"])
    for table, write in (
        (snapshot_table, snapshot_table.replace),
        (keyed_table, keyed_table.upsert),
    ):
        write(pairs(spark, ("a", 1)), 0)
        with pytest.raises(Exception, match="disk full"):
            write(make_failing_df(spark), 1)
        assert_same_rows(table.read(), [("a", 1)])
        write(pairs(spark, ("a", 2)), 1)
        assert_same_rows(table.read(), [("a", 2)])


def test_snapshot_removes_only_old_versions_from_current_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(pairs(spark, ("earlier run", 0)))
    table = SnapshotTable(spark, str(tmp_path))
    for value in (1, 2, 3):
        table.replace(pairs(spark, ("a", value)))
    assert BatchLog(spark, str(tmp_path)).batch_ids() == [0, 2, 3]
    assert_same_rows(read_output(spark, str(tmp_path)), [("a", 3)])


def test_keyed_table_matches_reference_dict_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("flowtally.streaming.tables.COMPACT_EVERY", 2)
    batches = [
        {"a": [1, 1], None: [2]},
        {"a": [3], "b": [4]},
        {None: [], "c": [5]},
        {},
        {"a": [], None: [6]},
        {"a": [7]},
    ]
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected_state = {}

    def to_rows(values_by_key: dict) -> list[tuple]:
        return [
            (key, value) for key, values in values_by_key.items() for value in values
        ]

    for batch_id, batch in enumerate(batches):
        changes = [(*row, False) for row in to_rows(batch)]
        changes += [(key, None, True) for key, values in batch.items() if not values]
        for _ in range(2):
            changes_df = make_df(spark, "key string, value int, gone boolean", changes)
            table.upsert(changes_df, batch_id, delete_flag="gone")
        assert_same_rows(table.read(before=batch_id), to_rows(expected_state))
        expected_state |= batch
        assert_same_rows(read_output(spark, str(tmp_path)), to_rows(expected_state))
    assert BatchLog(spark, str(tmp_path / "changes")).batch_ids() == [4, 5]


def test_compaction_rewrites_only_changed_partitions_and_deletes_old_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("flowtally.streaming.tables.COMPACT_EVERY", 1)
    table = KeyedTable(spark, str(tmp_path), ["day"])
    for batch_id, day in enumerate([1, 2, 2, 2, 2]):
        df = spark.sql(f"SELECT date_from_unix_date({day}) AS day, {batch_id} AS n")
        table.upsert(df, batch_id)
    partitions = {
        str(path.relative_to(tmp_path / "base"))
        for path in tmp_path.glob("base/*/part=*")
    }
    assert partitions == {"batch_id=0/part=1", "batch_id=3/part=2", "batch_id=4/part=2"}
    assert BatchLog(spark, str(tmp_path / "base")).batch_ids() == [0, 3, 4]
    assert_same_rows(table.read().select("n"), [(0,), (4,)])


def test_keyed_table_rejects_mismatched_key_columns(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["key"]).declare(pairs(spark).schema)
    with pytest.raises(ValueError, match="is keyed by"):
        KeyedTable(spark, str(tmp_path), ["value"]).upsert(pairs(spark), 0)


def test_scratch_space_is_created_in_shared_folder_and_cleaned_up(spark):
    assert str(new_workspace(spark, "any").parent) == spark.conf.get(
        "spark.checkpoint.dir"
    )
    with materialized(pairs(spark, ("a", 1)), "short-lived") as df:
        assert_same_rows(df, [("a", 1)])
        assert get_shared_folder(spark).glob("short-lived-*")
    assert not get_shared_folder(spark).glob("short-lived-*")


def test_shared_path_does_not_overwrite_existing_file(spark, tmp_path):
    path = SharedPath(spark, tmp_path) / "note"
    assert [path.keep_first("é"), path.keep_first("other")] == ["é", "é"]
    with pytest.raises(FileExistsError):
        path.create_text("other")
