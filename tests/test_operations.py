"""Tests for launching, supervising and monitoring jobs. Host names are fictitious."""

import json
import logging
import threading
from collections import Counter
from dataclasses import dataclass, field, replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, raise_error

from flowtally.cli import main
from flowtally.plans.catalog import get_equivalent_sql
from flowtally.plans.operations.delivery import (
    ROUTES,
    audit_delivery,
    run_delivery_routes,
)
from flowtally.plans.operations.jobs import (
    JobSettings,
    SettingsError,
    run_jobs,
    run_named_jobs,
)
from flowtally.plans.operations.monitor import stream_progress_monitor
from flowtally.plans.operations.registry import JOBS
from flowtally.session import scoped_settings
from flowtally.sources.topics import FolderTopic
from flowtally.streaming.progress import ProgressLog
from flowtally.streaming.sinks import for_each_batch
from flowtally.streaming.spec import UNTIL_DRAINED, NO_DELAY, StreamSpec
from flowtally.streaming.supervisor import StreamsFailed, supervise
from flowtally.streaming.tables import read_output
from tests.builders import at_time, invoice, item, read_stored_rows, trade
from tests.comparison import assert_same_rows, connect_duckdb


@dataclass(frozen=True)
class UnreliableTopic(FolderTopic):
    """A topic that, like a broker, does not deduplicate retried batches.

    The first send fails without writing. The second writes but is not acknowledged.
    """

    attempts: list = field(default_factory=list)

    def send(self, messages, batch_id=None):
        self.attempts.append(batch_id)
        if len(self.attempts) > 1:
            super().send(messages)
        if len(self.attempts) <= 2:
            raise ConnectionError("no acknowledgement")


@pytest.fixture
def totals(log, tmp_path) -> JobSettings:
    log.send(trade("10:00"))
    output = str(tmp_path / "output")
    checkpoint = str(tmp_path / "checkpoint")
    return JobSettings(
        "trade_window_totals", log.location, output, checkpoint, UNTIL_DRAINED
    )


def count_sql_rows(data_dir: str, report: str) -> int:
    with connect_duckdb(data_dir) as connection:
        return len(connection.sql(get_equivalent_sql(report)))


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_outputs_unchanged_by_rerun_are_read_once(spark, request, monkeypatch, tables):
    runs = []

    def run_and_record(spark, jobs):
        run_jobs(spark, jobs)
        runs.append(jobs)

    def fail_if_read_after_rerun(read_result, spark, output):
        df = read_result(spark, output)
        return df.filter(isnull(raise_error("read again"))) if len(runs) > 1 else df

    monkeypatch.setattr("flowtally.plans.operations.jobs.run_jobs", run_and_record)
    for name, job in JOBS.items():
        patched_job = job._replace(result=partial(fail_if_read_after_rerun, job.result))
        monkeypatch.setitem(JOBS, name, patched_job)
    rows = run_named_jobs(spark, request.getfixturevalue(tables)).collect()
    assert [len(jobs) for jobs in runs] == [7, 7] and len(rows) == 7
    assert all(first == second for _, first, second in rows)


def test_outputs_changed_by_rerun_are_recounted(spark, odd_dir, monkeypatch):
    def run_and_send_extra_message(spark, jobs):
        run_jobs(spark, jobs)
        for job in jobs:
            if not job.owns_output:
                FolderTopic(spark, job.output).send(
                    spark.sql("SELECT NULL AS key, '' AS value")
                )

    monkeypatch.setattr(
        "flowtally.plans.operations.jobs.run_jobs", run_and_send_extra_message
    )
    row_counts = run_named_jobs(spark, odd_dir)
    deltas = {
        job: second - first
        for job, first, second in row_counts.collect()
        if second != first
    }
    assert deltas == {"loyalty_notifications": 1, "invoice_items_avro": 1}
    assert dict(row_counts.dtypes)["rows_after_rerun"] == "bigint"


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"job": "no_such_job"}, "unknown job"),
        ({"options": {"colour": "red"}}, "colour"),
        ({"output": "kafka://broker:9092/totals"}, "writes only to"),
        ({}, "share the name"),
        ({"name": "other", "output": "console"}, "share the checkpoint"),
        ({"name": "other", "checkpoint": "elsewhere"}, "share the output"),
    ],
)
def test_invalid_settings_are_rejected_before_any_job_starts(
    spark, totals, change, complaint
):
    with pytest.raises(SettingsError, match=complaint):
        run_jobs(spark, [totals, replace(totals, **change)])
    assert not Path(totals.checkpoint).exists()


def test_checkpoint_and_output_ownership_persists_across_runs(spark, totals, tmp_path):
    run_jobs(spark, [totals])
    with pytest.raises(SettingsError, match="belongs to trade_window_totals"):
        run_jobs(spark, [replace(totals, job="trade_decode")])
    with pytest.raises(SettingsError, match="belongs to another checkpoint"):
        run_jobs(spark, [replace(totals, checkpoint=str(tmp_path / "new"))])


def test_jobs_and_manual_sends_share_a_folder_topic_without_loss(spark, log, tmp_path):
    log.send(invoice("1", item("A"), item("B")), invoice("2"))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    topic.send(spark.sql("SELECT 'first' AS key, 'by hand' AS value"))
    jobs = [
        JobSettings(
            job, log.location, topic.location, str(tmp_path / job), UNTIL_DRAINED
        )
        for job in ("loyalty_notifications", "invoice_items_avro")
    ]
    for _ in range(2):
        run_jobs(spark, jobs)
    offsets = topic.read().select("msg_partition", "msg_offset").collect()
    assert len(offsets) == len(set(offsets)) == 1 + 2 + 2


def test_failed_job_is_reported_without_stopping_other_jobs(
    spark, totals, tmp_path, caplog
):
    missing_paths = [
        str(tmp_path / name) for name in ("no-source", "typed", "typed-checkpoint")
    ]
    with caplog.at_level(logging.INFO, "flowtally"), pytest.raises(
        StreamsFailed
    ) as exc_info:
        run_jobs(spark, [JobSettings("trade_decode", *missing_paths), totals])
    assert list(exc_info.value.errors) == ["trade_decode"]
    assert read_output(spark, totals.output).first().buy == 100
    assert {"starting trade_window_totals", "trade_window_totals ended"} <= set(
        caplog.messages
    )


def test_graceful_stop_commits_in_flight_batch(spark, log, tmp_path):
    log.send(trade("10:00"))
    stop = threading.Event()
    spec = StreamSpec("slow", str(tmp_path / "checkpoint"), NO_DELAY)

    def write_slowly(batch, batch_id):
        stop.set()
        threading.Event().wait(1)

    supervise(
        spark,
        {"slow": lambda: for_each_batch(log.stream(), spec, write_slowly)},
        stop=stop,
    )
    assert (tmp_path / "checkpoint" / "commits" / "0").exists()
    assert spark.streams.active == []


def test_concurrently_started_streams_all_get_default_settings(spark, log, tmp_path):
    log.send(trade("10:00"))
    original_conf, providers = spark.conf.getAll, []

    def record_provider(batch, batch_id):
        providers.append(
            batch.sparkSession.conf.get("spark.sql.streaming.stateStore.providerClass")
        )

    def start_stream(index: int):
        threading.Event().wait(index / 50)
        spec = StreamSpec(f"stream{index}", f"{tmp_path}/{index}", UNTIL_DRAINED)
        return for_each_batch(log.stream(), spec, record_provider)

    supervise(spark, {str(index): partial(start_stream, index) for index in range(8)})
    assert [provider.rpartition(".")[2] for provider in providers] == [
        "RocksDBStateStoreProvider"
    ] * 8
    assert spark.conf.getAll == original_conf


def test_delivery_is_at_least_once_when_brokers_fail(spark, log, tmp_path):
    log.send(invoice("1", item("A"), item("B"), TotalAmount=20), trade("10:00"))
    log.send(invoice("2", item("C")), trade("10:01"))
    topics = dict.fromkeys(["invoices", "trades"], FolderTopic(spark, log.location))
    topics |= {name: UnreliableTopic(spark, str(tmp_path / name)) for name in ROUTES}
    checkpoints = str(tmp_path / "checkpoints")
    restarts = run_delivery_routes(
        spark,
        topics,
        checkpoints,
        trigger=UNTIL_DRAINED,
        batch_limit=1,
        pause_seconds=0,
    )
    assert restarts == dict.fromkeys(ROUTES, 2)
    assert_same_rows(
        audit_delivery(topics),
        [
            ("notifications", 4, 6, 0, 2),
            ("invoice_items", 3, 5, 0, 2),
            ("trade_totals", 1, 3, 0, 2),
        ],
    )


def test_audit_detects_missing_message(spark, log, tmp_path):
    log.send(invoice("1"))
    (tmp_path / "sent").mkdir()
    topics = {
        "invoices": FolderTopic(spark, log.location),
        "notifications": FolderTopic(spark, str(tmp_path / "sent")),
    }
    assert_same_rows(audit_delivery(topics), [("notifications", 1, 0, 1, 0)])


def test_monitor_accounts_for_every_row_of_tagged_jobs(spark, odd_dir, request):
    spark.sparkContext.addJobTag("watched")
    request.addfinalizer(spark.sparkContext.clearJobTags)
    tables = {
        "trade_window_totals": "trade_messages",
        "invoice_topic_flatten": "invoice_messages",
        "word_count_table": "text_lines",
    }
    backlog = Counter(
        {name: len(read_stored_rows(odd_dir, table)) for name, table in tables.items()}
    )
    state_rows = {}
    late_rows = Counter()
    trade_counts = Counter()
    for batch in stream_progress_monitor(spark, odd_dir).orderBy("batch_id").collect():
        backlog[batch.stream_name] -= batch.input_rows
        assert batch.backlog_rows == backlog[batch.stream_name]
        state_rows[batch.stream_name] = batch.state_rows
        late_rows[batch.stream_name] += batch.late_rows_dropped
        assert batch.updates_dropped == batch.unrecorded_batches == 0
        if batch.stream_name == "trade_window_totals":
            trade_counts.update(
                accepted=batch.accepted_rows or 0, late=batch.late_rows_dropped
            )
            trade_counts.update(ahead=batch.ahead_rows_dropped)
    with connect_duckdb(odd_dir) as connection:
        rejections = connection.sql(get_equivalent_sql("trade_rejections")).fetchall()
    rejected_counts = {reason: count for reason, count, *_ in rejections}
    assert trade_counts == {**rejected_counts, "accepted": trade_counts["accepted"]}
    assert trade_counts.total() == count_sql_rows(odd_dir, "timed_trades")
    assert backlog == Counter()
    assert state_rows["invoice_topic_flatten"] == 0
    assert (
        state_rows["word_count_table"]
        == count_sql_rows(odd_dir, "stream_word_count") - 1
    )
    assert late_rows["invoice_topic_flatten"] == late_rows["word_count_table"] == 0


def test_progress_log_detects_unrecorded_batches(spark, log, tmp_path, caplog):
    progress = ProgressLog(spark, str(tmp_path / "progress"))
    spec = StreamSpec("forgetful", str(tmp_path / "checkpoint"), NO_DELAY)
    with scoped_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        query = for_each_batch(log.stream(), spec, lambda batch, batch_id: None)
        try:
            for num_batches in (1, 4):
                for _ in range(num_batches):
                    log.send(trade("10:00"))
                query.processAllAvailable()
                progress.catch_up(query)
        finally:
            query.stop()
    recorded, missed = (
        progress.read().agg(F.count("*"), F.sum("unrecorded_batches")).first()
    )
    assert missed > 0 and recorded + missed == 5
    assert "went unrecorded" in caplog.text


def test_kafka_backlog_is_computed_from_offsets(spark, tmp_path):
    source = {
        "endOffset": {"t": {"0": 5, "1": 10}},
        "latestOffset": {"t": {"0": 25, "1": 11}},
    }
    (tmp_path / "report.json").write_text(
        json.dumps({"name": "n", "sources": [source]})
    )
    assert ProgressLog(spark, str(tmp_path)).read().first().backlog_rows == 21


class TestCommandLine:
    @pytest.fixture(autouse=True)
    def use_the_test_session(self, spark, monkeypatch):
        monkeypatch.setattr("flowtally.cli.build_session", lambda name: spark)

    def test_list(self, capsys):
        assert main(["list"]) == 0
        assert {"Jobs", "Tasks", "Reports"} <= set(capsys.readouterr().out.splitlines())

    def test_run_records_late_rows_and_show_reads_the_result(
        self, spark, log, tmp_path
    ):
        for event_time, log_time in (
            ("12:00", "12:00"),
            ("13:00", "13:00"),
            ("09:00", "13:01"),
        ):
            log.send(trade(event_time), logged=log_time)
        command = f"run trade_window_totals --source {log.location} --output {tmp_path}/totals"
        command += f" --checkpoint {tmp_path}/checkpoint --progress {tmp_path}/progress"
        command += ' --trigger until-drained --source-option batch_limit=1 --option keys=["amount"]'
        assert main([*command.split(), "--option", "watermark=1 hour"]) == 0
        assert (
            main(
                f"show trade_window_totals {tmp_path}/totals --save {tmp_path}/x".split()
            )
            == 0
        )

        saved = spark.read.parquet(f"{tmp_path}/x").select("amount", "window_start")
        assert_same_rows(saved, [(100, at_time("12:00")), (100, at_time("13:00"))])
        assert (
            main(f"progress {tmp_path}/progress --save {tmp_path}/batches".split()) == 0
        )
        progress = spark.read.parquet(f"{tmp_path}/batches")
        assert progress.agg(
            F.sum("input_rows"), F.sum("late_rows_dropped")
        ).first() == (3, 1)

    def test_stop_file_terminates_long_running_job(self, log, tmp_path):
        (tmp_path / "stop").touch()
        command = f"run trade_decode --source {log.location} --output {tmp_path}/typed"
        assert (
            main(
                f"{command} --checkpoint {tmp_path}/c --stop-file {tmp_path}/stop".split()
            )
            == 0
        )

    def test_exit_codes(self, log, tmp_path):
        log.send(trade("10:00"))
        job = {"job": "trade_decode", "source": log.location, "output": "console"}
        job |= {"checkpoint": str(tmp_path / "checkpoint"), "trigger": UNTIL_DRAINED}
        settings_path = tmp_path / "jobs.json"
        for overrides, exit_code in (
            ({}, 0),
            ({"source": str(tmp_path / "gone")}, 1),
            ({"typo": 1}, 2),
        ):
            settings_path.write_text(json.dumps([job | overrides]))
            assert main(["run-all", str(settings_path)]) == exit_code

    def test_report(self, odd_dir, capsys):
        command = f"report store_traffic_forecast {odd_dir} --option weeks=4 --option first_day="
        assert main(f"{command}yesterday".split()) == 2
        assert main(f"{command}2024-01-01".split()) == 0
        assert "2024-01-29" in capsys.readouterr().out

    def test_task(self, spark, odd_dir, tmp_path):
        command = f"task invoice_publish --source {odd_dir}/invoices.parquet --output {tmp_path}/topic"
        assert main([*command.split(), "--option", "typo=1"]) == 2
        assert main(command.split()) == 0
        published = read_output(spark, f"{tmp_path}/topic")
        assert published.count() == len(read_stored_rows(odd_dir, "invoices"))
