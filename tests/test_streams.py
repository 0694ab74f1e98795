"""Tests for streaming job behavior across micro-batches, using inputs small enough to verify by hand."""

import json
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, udf

from flowtally.plans.invoices.backfill import Backfill, start_backfill
from flowtally.plans.invoices.current import CurrentInvoices, start_current_invoices
from flowtally.plans.invoices.intake import Fanout, start_dedup, start_fanout
from flowtally.plans.invoices.item_prices import start_item_spread
from flowtally.plans.loyalty.balances import start_loyalty_balances
from flowtally.plans.trades.lateness import (
    count_rejections,
    read_closed_windows,
    start_closed_windows,
)
from flowtally.plans.trades.positions import (
    BrokerPositions,
    decode_alerts,
    start_broker_positions,
    start_position_alerts,
    start_running_net,
)
from flowtally.plans.trades.sessions import start_broker_sessions
from flowtally.plans.trades.totals import (
    start_sliding_totals,
    start_total_messages,
    start_window_totals,
)
from flowtally.plans.words.counts import start_leaderboard, start_word_count
from flowtally.schemas import ARCHIVED_TABLE_SCHEMAS, TEXT_LINE_SCHEMA
from flowtally.sources.topics import FolderTopic
from flowtally.streaming.replay import Replay, run_replay
from flowtally.streaming.sinks import CONSOLE
from flowtally.streaming.spec import MAX_BATCH_ROWS
from flowtally.streaming.tables import (
    BatchLog,
    WriterConflictError,
    KeyedTable,
    SnapshotTable,
    read_output,
)
from flowtally.workspace import materialized
from tests.builders import (
    ParquetLog,
    as_bytes,
    at_time,
    invoice,
    item,
    explain_plan,
    trade,
)
from tests.comparison import assert_same_rows


def test_batch_emits_only_updated_windows(spark, log):
    log.send(trade("10:00"), trade("10:14:59", "SELL", 40), trade("10:15"))
    log.send(trade("10:20", "CANCEL"))
    output = run_replay(start_window_totals, log.stream(), keep_changes=True)
    changes_df = KeyedTable(spark, output, ["window_start"]).changes()
    expected = [
        (0, at_time("10:00"), 100, 40),
        (0, at_time("10:15"), 100, 0),
        (1, at_time("10:15"), 100, 0),
    ]
    assert_same_rows(
        changes_df.select("batch_id", "window_start", "buy", "sell"), expected
    )


def test_late_trade_updates_only_sliding_windows_containing_it(spark, log):
    log.send(
        trade("10:01", amount=1), trade("10:22", amount=10), trade("10:36", amount=None)
    )
    log.send(trade("10:14:59", amount=100))
    output = run_replay(
        start_sliding_totals, log.stream(), width_minutes=15, step_minutes=10
    )
    changes_df = KeyedTable(spark, f"{output}/windows", ["window_start"]).changes()
    expected = [
        (0, at_time("09:50"), 1, 1),
        (0, at_time("10:00"), 1, 1),
        (0, at_time("10:10"), 10, 1),
        (0, at_time("10:20"), 10, 1),
        (0, at_time("10:30"), None, 1),
        (1, at_time("10:00"), 101, 2),
        (1, at_time("10:10"), 110, 2),
    ]
    assert_same_rows(
        changes_df.select("batch_id", "window_start", "buy", "trades"), expected
    )


def test_window_totals_are_republished_on_change(spark, log):
    log.send(trade("10:00"))
    log.send(trade("10:01"))
    messages_df = read_output(
        spark, run_replay(start_total_messages, log.stream())
    ).orderBy("msg_offset")
    totals = [
        (row.msg_key, json.loads(row.msg_value)["buy"]) for row in messages_df.collect()
    ]
    assert totals == [(b"2024-03-04 10:00:00", 100), (b"2024-03-04 10:00:00", 200)]


def test_late_trade_updates_running_net_of_all_later_windows(spark, log):
    log.send(
        trade("10:05", amount=800),
        trade("10:40", amount=900),
        trade("10:48", "SELL", 600),
    )
    log.send(trade("10:20", amount=800), trade("10:25", "SELL", 400))
    result_df = read_output(spark, run_replay(start_running_net, log.stream()))
    assert [row.net for row in result_df.orderBy("window_start").collect()] == [
        800,
        1200,
        2100,
        1500,
    ]


def test_late_trade_updates_only_later_windows_of_same_broker(spark, log):
    def make_trade(day: int, amount: int, broker: str = "ABC") -> dict:
        return trade("10:00", "BUY", amount, broker) | {
            "CreatedTime": f"2024-03-0{day} 10:00:00"
        }

    log.send(
        make_trade(1, 1),
        make_trade(2, 10),
        make_trade(6, 100),
        make_trade(7, 5, "other"),
    )
    log.send(make_trade(4, 1000))
    positions = BrokerPositions(spark, run_replay(start_broker_positions, log.stream()))
    changes_df = positions.windows.changes([1]).select(
        "broker_code", "trade_date", "net"
    )
    assert_same_rows(
        changes_df, [("ABC", date(2024, 3, 4), 1011), ("ABC", date(2024, 3, 6), 1111)]
    )


def test_running_net_supports_console_sink(spark, log, capsys):
    log.send(trade("10:05", amount=4321))
    start_running_net(
        log.stream(), CONSOLE, Replay(spark, "printed").spec
    ).awaitTermination()
    assert "4321" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job, mode", [(start_window_totals, "update"), (start_word_count, "complete")]
)
@pytest.mark.parametrize("limit", [MAX_BATCH_ROWS, 5])
def test_console_sink_respects_output_mode_and_row_limit(spark, log, job, mode, limit):
    log.send(
        *[trade(f"{hour:02}:{minute}") for hour in range(15) for minute in (10, 40)]
    )
    log.send(trade("20:00"))
    stream_df = log.stream().withColumn("line_text", concat(lit("word"), "msg_offset"))
    query = job(
        stream_df, CONSOLE, replace(Replay(spark, mode).spec, console_rows=limit)
    )
    query.awaitTermination()
    sinks = [progress.sink for progress in query.recentProgress]
    assert [sink.numOutputRows for sink in sinks] == [30, 1 if mode == "update" else 31]
    assert f"numRows={limit}, truncate=false" in query._jsq.explainInternal(False)


def test_closed_windows_are_written_once_and_evicted_from_state(spark, log):
    log.send(trade("10:05"), trade("23:00"), logged="10:06")
    log.send(trade("10:10"), trade("10:09"), logged="10:20")
    log.send(trade("10:25"), logged="10:25")
    replay = Replay(spark, "closed")
    query = replay.run(start_closed_windows, log.stream(), delay_minutes=10)
    closed_df = read_closed_windows(spark, replay.output)
    assert_same_rows(closed_df, [(at_time("10:00"), at_time("10:15"), 200, 0, 2)])
    rejections_df = count_rejections(spark, replay.output)
    assert_same_rows(rejections_df, [("ahead", 1, 100, 0, 1), ("late", 1, 100, 0, 1)])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_late_trade_merges_two_sessions(spark, log):
    log.send(trade("10:00"), trade("10:10"), trade("10:15:01"))
    log.send(trade("10:05", "SELL"), trade("09:59"))
    sessions_df = read_output(
        spark, run_replay(start_broker_sessions, log.stream(), gap_seconds=300)
    )
    merged_session = ("ABC", at_time("09:59"), at_time("10:10"), 4, 300, 100)
    assert_same_rows(
        sessions_df,
        [merged_session, ("ABC", at_time("10:15:01"), at_time("10:15:01"), 1, 100, 0)],
    )


def test_alert_fires_again_only_after_position_returns_within_limit(spark, log):
    log.send(
        trade("10:00", amount=50), trade("10:01", amount=1), trade("10:02", "SELL", 200)
    )
    log.send(trade("10:03", amount=149), trade("09:00", "SELL", 60), logged="23:30")
    output = run_replay(start_position_alerts, log.stream(), limit=50)
    alerts_df = decode_alerts(read_output(spark, f"{output}/alerts"))
    assert_same_rows(alerts_df.select("msg_offset", "net"), [(1, 51), (4, -60)])


def test_alerts_are_deferred_until_lagging_partition_catches_up(spark, log):
    log.send(trade("10:01", amount=11_000), logged="10:01")
    log.send(trade("10:00", "SELL", 5000), logged="10:00", partition=1)
    log.send(trade("12:01", amount=9000), trade("12:01", amount=1), logged="12:01")
    log.send(trade("12:00", "SELL", 5000), logged="12:00", partition=1)
    log.send("not a trade", logged="12:05")
    log.send("not a trade", logged="12:05", partition=1)
    output = run_replay(start_position_alerts, log.stream())
    messages_df = read_output(spark, f"{output}/alerts")
    assert_same_rows(
        decode_alerts(messages_df).select("msg_offset", "net"), [(3, 10_001)]
    )
    assert messages_df.first().batch_id == 5


def test_partition_ranges_are_stored_without_rescanning_batch(
    spark, log, monkeypatch, capsys
):
    plans = []
    original_replace = SnapshotTable.replace

    def capture_plan_and_replace(table, rows, batch_id):
        plans.append(explain_plan(rows, capsys))
        original_replace(table, rows, batch_id)

    monkeypatch.setattr(SnapshotTable, "replace", capture_plan_and_replace)
    log.send(trade("10:00"))
    run_replay(start_position_alerts, log.stream())
    # Only pending rows require a scan, and none are pending once the stream has caught up.
    assert [plan.count(") InMemoryTableScan") for plan in plans] == [1, 0]


def test_batch_without_log_times_does_not_end_wait_for_lagging_partition(spark, log):
    log.send(trade("10:01", amount=11_000), logged="10:01")
    log.add([{"msg_partition": 0, "msg_offset": 9}] * 2)
    log.send(trade("10:00", "SELL", 5000), logged="10:00", partition=None)
    output = run_replay(start_position_alerts, log.stream())
    assert read_output(spark, f"{output}/alerts").isEmpty()
    assert_same_rows(
        read_output(spark, f"{output}/positions").dropna().select("net"), [(6000,)]
    )


def test_alerts_and_positions_share_one_trade_aggregation(spark, log, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_read(net):
        read_count.add(1)
        return True

    @contextmanager
    def materialized_with_read_count(rows, purpose):
        with materialized(rows, purpose) as materialized_df:
            yield materialized_df.filter(count_read("net"))

    monkeypatch.setattr(
        "flowtally.plans.trades.positions.materialized", materialized_with_read_count
    )
    log.send(*[trade("10:00", amount=3000)] * 5, logged="10:00")
    log.send(*[trade("12:00", "SELL", 6000)] * 5, logged="12:00")
    output = run_replay(start_position_alerts, log.stream())
    alerts_df = decode_alerts(read_output(spark, f"{output}/alerts"))
    assert_same_rows(alerts_df.select("msg_offset", "net"), [(3, 12_000), (9, -15_000)])
    trade_count, opening_position_count = 10, 1
    assert read_count.value == 2 * (trade_count + opening_position_count)


def test_skewed_broker_position_is_correct_across_blocks_batches_and_malformed_trades(
    spark, log
):
    def make_message(
        offset: int, log_time: str | None, value: dict | str | None
    ) -> dict:
        metadata = {
            "msg_partition": 0,
            "msg_offset": offset,
            "msg_time": log_time and at_time(log_time),
        }
        return metadata | {"msg_value": as_bytes(value)}

    # The malformed messages are synthetic test data.
    malformed = [
        None,
        "broken",
        trade("10:00", broker=None),
        trade("10:00", amount=None),
    ]
    duplicate = make_message(0, "10:00", trade("10:00", amount=20))
    log.add(
        [
            duplicate,
            duplicate,
            *[make_message(n, "10:00", value) for n, value in enumerate(malformed, 1)],
        ]
    )
    log.add([make_message(5, None, trade("10:00", amount=70, broker=""))])
    alternating_trades = [trade("12:00", side, 11) for side in ("BUY", "SELL")] * 100
    log.add(
        make_message(offset, "12:00", value)
        for offset, value in enumerate(alternating_trades, 10)
    )
    output = run_replay(start_position_alerts, log.stream(), limit=50)

    alerts_df = decode_alerts(read_output(spark, f"{output}/alerts"))
    assert_same_rows(
        alerts_df.select("msg_offset", "net"), [(n, 51) for n in range(10, 210, 2)]
    )
    positions_df = read_output(spark, f"{output}/positions").dropna()
    assert_same_rows(positions_df.select("broker_code", "net"), [("ABC", 40), ("", 70)])


def test_multi_day_session_is_extended_across_batches(spark, log):
    def make_trade(day: int, hh_mm: str) -> dict:
        return trade(hh_mm) | {"CreatedTime": f"2024-03-0{day} {hh_mm}:00"}

    log.send(
        *[
            make_trade(day, hh_mm)
            for day in (1, 2, 3, 4)
            for hh_mm in ("04:00", "12:00", "20:00")
        ]
    )
    log.send(make_trade(5, "04:00"))
    log.send(make_trade(5, "12:00"), make_trade(7, "12:00"))
    sessions_df = read_output(
        spark, run_replay(start_broker_sessions, log.stream(), gap_seconds=8 * 3600)
    )
    assert_same_rows(
        sessions_df.select(F.day("first_trade"), "trades"), [(1, 14), (7, 1)]
    )


def test_table_rejects_conflicting_writer_instead_of_skipping_its_batches(
    spark, log, tmp_path
):
    log.send(invoice("1"))
    stream_output = run_replay(start_dedup, log.stream())
    batch_output = str(tmp_path / "filled")
    BatchLog(spark, batch_output).append(FolderTopic(spark, log.location).read(), 0)
    for output in (stream_output, batch_output):
        with pytest.raises(StreamingQueryException, match="belongs to another writer"):
            Replay(spark, "second", output).run(start_dedup, log.stream())
    with pytest.raises(WriterConflictError):
        BatchLog(spark, stream_output).append(
            FolderTopic(spark, log.location).read(), 1
        )


def test_reissued_invoice_moves_points_to_new_card(spark, log):
    first = invoice("1", CustomerCardNo="old", TotalAmount=100)
    second = invoice("2", CustomerCardNo="new", TotalAmount=50)
    log.send(first, second)
    log.send(
        second, {**first, "CustomerCardNo": "new", "TotalAmount": -25}, logged="23:30"
    )
    balances_df = read_output(
        spark, run_replay(start_loyalty_balances, log.stream()) + "/balances"
    )
    assert_same_rows(balances_df, [("new", 2, 0, 5)])


def test_reissued_invoice_replaces_all_line_items_unless_stale(spark, log):
    log.send(
        invoice("1", item("A"), item("B")), invoice("2", item("C")), logged="10:00"
    )
    log.send(invoice("1", item("D")), invoice("2"), logged="12:00")
    log.send(invoice("1", item("E")), logged="11:00")
    tables = CurrentInvoices(spark, run_replay(start_current_invoices, log.stream()))
    assert_same_rows(
        tables.items.read().select("invoice_number", "item_code"), [("1", "D")]
    )
    assert_same_rows(
        tables.summary().select("invoice_number", "deliveries"), [("1", 3), ("2", 2)]
    )


@pytest.mark.parametrize("within, offsets", [(None, [0, 2]), ("1 hour", [0, 2, 3])])
def test_deduplicates_indefinitely_or_within_watermark(spark, log, within, offsets):
    replay = Replay(spark, "dedup")
    log.send(invoice("1"), logged="10:00")
    log.send(invoice("1"), logged="10:59")
    log.send(invoice("2"), logged="13:00")
    replay.run(start_dedup, log.stream(), within=within)
    log.send(invoice("1"), logged="13:01")
    replay.run(start_dedup, log.stream(), within=within)
    assert_same_rows(
        read_output(spark, replay.output).select("msg_offset"), zip(offsets)
    )


def test_fanout_recovers_from_failure_between_output_writes(spark, log, monkeypatch):
    log.send(invoice("1", item("A"), item("B"), TotalAmount=50), "not an invoice")
    replay = Replay(spark, "fanout")
    original_append = BatchLog.append
    completed_writes = []

    def fail_after_first_append(table, rows, batch_id):
        if completed_writes:
            raise OSError("stopped between two outputs")
        completed_writes.append(original_append(table, rows, batch_id))

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(BatchLog, "append", fail_after_first_append)
        replay.run(start_fanout, log.stream())
    replay.run(start_fanout, log.stream())
    fanout = Fanout(spark, replay.output)
    assert_same_rows(fanout.balance(), [(date(2024, 3, 4), 2, 1, 1, 10)])
    assert fanout.quarantine.read().first().msg_value == b"not an invoice"


def test_backfill_resumes_from_checkpoint_ignoring_starting_offsets(spark, log):
    log.send(*[invoice("1", item("A"))] * 3)
    replay = Replay(spark, "backfill")
    topic = FolderTopic(spark, log.location)
    replay.run(start_backfill, topic, start={0: 2})
    log.send(invoice("2", item("A"), item("B")))
    replay.run(start_backfill, topic, start={0: 99})
    assert_same_rows(Backfill(spark, replay.output).coverage(), [(0, 2, 4, 2, 3)])


def test_item_spread_reads_history_only_once(spark, log, tmp_path):
    history = ParquetLog(
        spark, tmp_path / "history", ARCHIVED_TABLE_SCHEMAS["invoices"]
    )
    history.add(
        [
            {
                "created_time": 0,
                "invoice_line_items": [{"item_code": "A", "item_price": 5}],
            }
        ]
    )
    replay = Replay(spark, "item_spread")
    replay.run(start_item_spread, log.stream(), history=history.location)
    log.send(invoice("1", item("A", price=20.0), CreatedTime=0))
    replay.run(
        start_item_spread, log.stream(), history=str(tmp_path / "no longer there")
    )
    assert_same_rows(read_output(spark, replay.output), [("A", 1970, 5.0, 20.0, 300.0)])


def test_words_can_leave_and_reenter_leaderboard_across_crash_recovery(spark, tmp_path):
    lines = ParquetLog(spark, tmp_path / "lines", TEXT_LINE_SCHEMA)
    replay = Replay(spark, "leaderboard")
    lines.add([{"line_text": "a a a b b c"}])
    lines.add([{"line_text": "c c c"}])
    replay.run(start_leaderboard, lines.stream(), size=2)
    replay.forget_last_commit()
    lines.add([{"line_text": "b b c"}])
    replay.run(start_leaderboard, lines.stream(), size=2)
    leaderboards_df = read_output(spark, replay.output).orderBy("batch_id", "word_rank")
    top_words = [f"{row.word}{row.word_count}" for row in leaderboards_df.collect()]
    assert top_words == ["a3", "b2", "c4", "a3", "c5", "b4"]
