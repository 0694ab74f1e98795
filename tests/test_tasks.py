"""Tests that batch tasks keep their output tables correct across reruns."""

from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import array_size, col, desc

from flowtally.plans.invoices.compaction import CompactedItems, invoice_items_compaction
from flowtally.plans.invoices.flatten import start_topic_flatten
from flowtally.plans.invoices.records import read_item_files
from flowtally.plans.operations.tasks import TASKS
from flowtally.plans.prices.loading import PriceHistory
from flowtally.plans.trades.totals import start_window_totals
from flowtally.schemas import INVOICE_SCHEMA
from flowtally.sources.landing import restore_folder
from flowtally.sources.tables import read_table, table_path
from flowtally.streaming.replay import Replay
from flowtally.streaming.tables import read_output
from tests.builders import at_time, invoice, item, read_stored_rows, trade
from tests.comparison import assert_same_rows
from tests.plain_python import decode, flatten_line_items

DAY_MILLIS = 86_400_000


def test_compacted_date_partitions_contain_all_line_items(spark, data_dir):
    invoices = [
        decode(row["msg_value"], INVOICE_SCHEMA)
        for row in read_stored_rows(data_dir, "invoice_messages")
    ]
    items_by_date = defaultdict(list)
    for invoice_number, millis, *_, value in flatten_line_items(invoices):
        day = (
            None
            if millis is None
            else date(1970, 1, 1) + timedelta(millis // DAY_MILLIS)
        )
        items_by_date[day].append((invoice_number, value))
    expected = []
    for day, items in items_by_date.items():
        invoice_numbers = {invoice_number for invoice_number, _ in items} - {None}
        values = [value for _, value in items if value is not None]
        expected.append(
            (day, len(items), len(invoice_numbers), sum(values) if values else None)
        )
    result_df = invoice_items_compaction(spark, data_dir)
    assert_same_rows(result_df.drop("file_count"), expected)
    assert result_df.filter(~col("file_count").between(1, 2)).isEmpty()


@pytest.mark.parametrize("subfolder", ["", "log_date=2024-03-04"])
def test_compaction_processes_only_new_committed_files(spark, log, tmp_path, subfolder):
    created_times = [0, DAY_MILLIS, None, 1_700_000_000_000_000, -(10**14)]
    log.send(*[invoice("1", item("A"), CreatedTime=millis) for millis in created_times])
    replay = Replay(spark, "flatten")
    output = tmp_path / "compacted"
    replay.run(start_topic_flatten, log.stream(), by_log_date=bool(subfolder))
    TASKS["invoice_items_compaction"](spark, replay.output, str(output))
    initial_files = set(output.rglob("*.parquet"))

    log.send(invoice("late", item("B"), CreatedTime=0))
    replay.run(start_topic_flatten, log.stream(), by_log_date=bool(subfolder))
    Path(replay.output, subfolder, "part-uncommitted.json").write_text("{}")
    for _ in range(2):
        TASKS["invoice_items_compaction"](spark, replay.output, str(output))

    added_files = set(output.rglob("*.parquet")) ^ initial_files
    assert [path.parent.name for path in added_files] == ["sale_date=1970-01-01"]
    compacted_df = CompactedItems(spark, str(output)).read()
    assert compacted_df.select("sale_date").distinct().count() == len(created_times)
    assert_same_rows(
        compacted_df.drop("sale_date"), read_item_files(spark, replay.output)
    )


def test_validation_splits_invoices_into_valid_and_quarantined(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        TASKS["invoice_validation"](
            spark, table_path(odd_dir, "invoices"), str(tmp_path)
        )
    valid_df, quarantined_df = (
        read_output(spark, f"{tmp_path}/{name}") for name in ("sound", "quarantine")
    )
    assert quarantined_df.filter(array_size("broken_rules") == 0).isEmpty()
    assert_same_rows(
        valid_df.union(quarantined_df.drop("broken_rules")),
        read_table(spark, odd_dir, "invoices"),
    )


def test_price_load_is_idempotent(spark, odd_dir, tmp_path):
    folder = restore_folder(spark, odd_dir, "price_file_lines")
    first_run_rows = TASKS["price_csv_load"](spark, folder, str(tmp_path)).collect()
    TASKS["price_csv_load"](spark, folder, str(tmp_path))
    assert_same_rows(read_output(spark, str(tmp_path)), first_run_rows)


def test_price_merge_rerun_leaves_values_unchanged(spark, odd_dir, tmp_path):
    lines_path, history_path = (
        table_path(odd_dir, name) for name in ("price_file_lines", "daily_prices")
    )
    table = PriceHistory(spark, str(tmp_path))
    TASKS["price_history_merge"](spark, lines_path, str(tmp_path), history=history_path)
    prices = table.read().drop("merge_action").collect()
    quarantined = table.quarantined().collect()
    TASKS["price_history_merge"](spark, lines_path, str(tmp_path), history=history_path)

    assert_same_rows(table.read().drop("merge_action"), prices)
    assert_same_rows(
        table.read().select("merge_action").distinct(), [("kept",), ("unchanged",)]
    )
    assert_same_rows(table.quarantined(), quarantined)
    assert any(row.line_text.startswith("2023-02-30") for row in quarantined)


def test_price_merge_from_folder_keeps_last_line_per_key(spark, odd_dir, tmp_path):
    folder = tmp_path / "landing"
    header = "Date,Open,High,Low,Close,Adj Close,Volume,Name\n"
    folder.mkdir()
    (folder / "a.csv").write_text(
        header + "2023-01-02,,,,1,,,NEW\n2023-01-03,,,,2,,,NEW\n"
    )
    (folder / "b.csv").write_text(
        header + "2023-01-03,,,,3,,,NEW\n2023-01-03,,,,4,,,NEW\nbad\n"
    )
    (folder / "c.csv.tmp").write_text("2023-01-03,,,,5,,,NEW\n")
    output = str(tmp_path / "prices")
    history_path = table_path(odd_dir, "daily_prices")
    TASKS["price_history_merge"](spark, str(folder), output, history=history_path)
    table = PriceHistory(spark, output)
    assert_same_rows(
        table.read().filter("ticker = 'NEW'").select("close_price"), [(1.0,), (4.0,)]
    )
    assert_same_rows(table.quarantined().drop("line_id"), [("b.csv", "bad")])


def test_saved_models_score_cards_consistently_across_runs(spark, odd_dir, tmp_path):
    invoices_df = read_table(spark, odd_dir, "invoices")
    card_purchases_df = invoices_df.filter(
        "total_amount > 0 AND customer_card_no IS NOT NULL"
    )
    card_no = card_purchases_df.orderBy(desc("created_time")).first().customer_card_no
    invoices_df.filter(col("customer_card_no") == card_no).write.parquet(
        f"{tmp_path}/one_card"
    )
    for name in ("customer_segments", "prime_propensity"):
        TASKS[name](spark, table_path(odd_dir, "invoices"), f"{tmp_path}/{name}")
        all_card_rows = read_output(spark, f"{tmp_path}/{name}/cards").collect()
        TASKS[name](spark, f"{tmp_path}/one_card", f"{tmp_path}/{name}")
        single_card_df = read_output(spark, f"{tmp_path}/{name}/cards")
        assert_same_rows(
            single_card_df,
            [row for row in all_card_rows if row.customer_card_no == card_no],
        )


@pytest.mark.parametrize("watermark", [None, "1 day"])
def test_job_resumes_on_table_restored_from_checkpoint_state(
    spark, log, tmp_path, watermark
):
    replay = Replay(spark, "totals")
    options = {"keys": ["broker_code"], "watermark": watermark}
    log.send(trade("10:00"), trade("10:20", broker=None))
    log.send(trade("10:01", "SELL"))
    replay.run(start_window_totals, log.stream(), **options)
    with pytest.raises(FileExistsError):
        TASKS["window_totals_restore"](spark, replay.spec.checkpoint, replay.output)

    replay.output = str(tmp_path / "restored")
    TASKS["window_totals_restore"](spark, replay.spec.checkpoint, replay.output)
    log.send(trade("10:02"))
    replay.run(start_window_totals, log.stream(), **options)
    totals_df = read_output(spark, replay.output).drop("window_end")
    assert_same_rows(
        totals_df,
        [("ABC", at_time("10:00"), 200, 100, 3), (None, at_time("10:15"), 100, 0, 1)],
    )
