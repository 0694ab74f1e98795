"""Test that streaming jobs produce the same tables regardless of batch boundaries and crashes."""

from pathlib import Path
from random import Random

import pytest

from flowtally.paths import SharedPath
from flowtally.plans.operations.registry import JOBS
from flowtally.schemas import MESSAGE_SCHEMA, TEXT_LINE_SCHEMA
from flowtally.sources.landing import land_files
from flowtally.sources.tables import read_table, stream_parquet, table_path
from flowtally.sources.topics import LOG_ORDER_COLUMNS, FolderTopic
from flowtally.streaming.replay import Replay
from flowtally.streaming.tables import read_output
from tests.builders import ParquetLog, read_stored_rows
from tests.comparison import assert_same_rows
from tests.plain_python import avro_record, flatten_line_items

FILE_JOBS = {
    "invoice_files_flatten": "invoice_file_lines",
    "yearly_price_spread": "price_file_lines",
    "price_intake": "price_file_lines",
}

# The output of these jobs depends on micro-batch boundaries, so they are tested separately.
PER_BATCH_JOBS = {
    "invoice_inferred_load",
    "invoice_table_evolution",
    "trade_total_messages",
    "word_count_leaderboard",
}

# These jobs require messages to arrive in log order.
ORDERED_JOBS = {"trade_closed_windows", "broker_position_alerts"}

MULTI_TABLE_JOBS = {
    "invoice_fanout": ["items", "notifications", "quarantine"],
    "invoice_latest_upsert": ["invoices", "items"],
    "invoice_screening": ["good", "quarantine"],
    "trade_screening": ["good", "quarantine"],
    "shared_topic_split": ["notifications", "quarantine"],
    "broker_position_alerts": ["alerts", "positions"],
}


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - FILE_JOBS.keys() - PER_BATCH_JOBS)
)
def test_log_source_job_recovers_from_crash(spark, odd_dir, tmp_path_factory, name):
    schema, rows = get_job_input(name, odd_dir)
    log = ParquetLog(spark, tmp_path_factory.mktemp(name) / "log", schema)
    options = (
        {"history": table_path(odd_dir, "invoices")} if name.startswith("item_") else {}
    )

    def run(replay: Replay) -> None:
        if name == "invoice_backfill":
            replay.run(JOBS[name].start, FolderTopic(spark, log.location))
        else:
            replay.run(
                JOBS[name].start, stream_parquet(spark, log.location, schema), **options
            )

    interrupted = Replay(spark, name)
    chunk_size = len(rows) // 3
    for chunk in (rows[:chunk_size], rows[chunk_size : 2 * chunk_size]):
        log.add(chunk)
        run(interrupted)
    interrupted.forget_last_commit()
    log.add(rows[2 * chunk_size :])
    run(interrupted)

    baseline = Replay(spark, name)
    run(baseline)
    assert_same_tables(spark, name, interrupted, baseline)


@pytest.mark.parametrize("name", FILE_JOBS)
def test_file_source_job_recovers_from_crash(spark, odd_dir, tmp_path, name):
    job = JOBS[name]
    lines = read_table(spark, odd_dir, FILE_JOBS[name])
    in_first_load = lines.file_name < "_"
    interrupted = Replay(spark, name)
    baseline = Replay(spark, name)

    land_files(lines.filter(in_first_load), SharedPath(spark, tmp_path))
    interrupted.run(job.start, job.read(spark, str(tmp_path), files_per_batch=2))
    interrupted.forget_last_commit()
    land_files(lines.filter(~in_first_load), SharedPath(spark, tmp_path))
    interrupted.run(job.start, job.read(spark, str(tmp_path), files_per_batch=4))

    baseline.run(job.start, job.read(spark, str(tmp_path), files_per_batch=None))
    assert_same_tables(spark, name, interrupted, baseline)


@pytest.mark.parametrize(
    "name", ["loyalty_balances", "broker_sessions", "trade_round_trips"]
)
def test_job_recovers_from_crash_right_after_compaction(
    spark, odd_dir, log, monkeypatch, name
):
    monkeypatch.setattr("flowtally.streaming.tables.COMPACT_EVERY", 2)
    _, rows = get_job_input(name, odd_dir)
    interrupted = Replay(spark, name)
    baseline = Replay(spark, name)
    for chunk_index in range(4):
        log.add(rows[chunk_index::5])
    interrupted.run(JOBS[name].start, log.stream())
    interrupted.forget_last_commit()
    log.add(rows[4::5])
    interrupted.run(JOBS[name].start, log.stream())
    assert list(Path(interrupted.output).rglob("base/batch_id=3"))

    baseline.run(JOBS[name].start, stream_parquet(spark, log.location, MESSAGE_SCHEMA))
    assert_same_tables(spark, name, interrupted, baseline)


def get_job_input(name: str, data_dir: str) -> tuple:
    if "word" in name:
        return TEXT_LINE_SCHEMA, read_stored_rows(data_dir, "text_lines")
    if name == "avro_item_totals":
        items = flatten_line_items(read_stored_rows(data_dir, "invoices"))
        return MESSAGE_SCHEMA, [{"msg_value": avro_record(item)} for item in items]
    is_trade_job = "trade" in name or "broker" in name
    messages = read_stored_rows(
        data_dir, "trade_messages" if is_trade_job else "invoice_messages"
    )
    Random(1).shuffle(messages)
    if name in ORDERED_JOBS:
        messages.sort(
            key=lambda message: [message[column] for column in LOG_ORDER_COLUMNS]
        )
    return MESSAGE_SCHEMA, messages


def assert_same_tables(spark, name: str, interrupted: Replay, baseline: Replay) -> None:
    def read_tables(output: str) -> list:
        tables = [
            read_output(spark, f"{output}/{subdir}")
            for subdir in MULTI_TABLE_JOBS.get(name, [])
        ]
        return tables or [JOBS[name].result(spark, output)]

    def normalize(df):
        """Drop columns that depend on batching or arrival order; replace sketches with estimates."""
        if "sketch" in df.columns:
            return df.selectExpr("*", "hll_sketch_estimate(sketch)").drop("sketch")
        return (
            df.select("msg_value") if "msg_topic" in df.columns else df.drop("batch_id")
        )

    assert len(list(Path(interrupted.spec.checkpoint, "commits").glob("[0-9]"))) >= 3
    for actual, expected in zip(
        read_tables(interrupted.output), read_tables(baseline.output)
    ):
        expected_rows = normalize(expected).collect()
        assert expected_rows
        assert_same_rows(normalize(actual), expected_rows)
