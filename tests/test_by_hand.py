"""Test reports on small tables against hand-computed results."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, unix_date

from flowtally.functions.times import epoch_millis_to_date, month_start, week_start
from flowtally.plans.catalog import reports
from flowtally.plans.invoices.revenue import start_window_revenue
from flowtally.schemas import ARCHIVED_TABLE_SCHEMAS
from flowtally.streaming.replay import Replay
from flowtally.streaming.tables import read_output
from tests.builders import make_arrow_table, as_bytes, at_time, make_df, invoice, trade
from tests.comparison import assert_same_rows

DAY_MILLIS = 86_400_000
EPOCH = date(1970, 1, 1)
NEW_YEAR = date(2023, 1, 1)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, **tables: list):
        for table, rows in tables.items():
            pq.write_table(
                make_arrow_table(rows, ARCHIVED_TABLE_SCHEMAS[table]),
                tmp_path / f"{table}.parquet",
            )
        return reports()[name](spark, str(tmp_path))

    return run_report


def logged(*values) -> list[dict]:
    """Build messages for one partition, timestamped a second apart a week after the trading day."""
    return [
        {
            "msg_topic": "topic",
            "msg_partition": 0,
            "msg_offset": offset,
            "msg_time": at_time("00:00") + timedelta(days=7, seconds=offset),
            "msg_value": as_bytes(value),
        }
        for offset, value in enumerate(values)
    ]


def make_close_rows(
    ticker: str, prices: list[float], first_day: date = NEW_YEAR
) -> list[dict]:
    days = [first_day + timedelta(day) for day in range(len(prices))]
    return [
        {"load_id": 1, "ticker": ticker, "price_date": day, "adj_close": price}
        for day, price in zip(days, prices)
    ]


def test_daily_tax(report):
    sale = {
        "store_id": "S",
        "created_time": 0,
        "total_amount": 80,
        "cgst": 2,
        "sgst": 2,
        "cess": 1,
    }
    refund = sale | {"total_amount": -40, "cgst": -1, "sgst": None}
    rows = [sale, sale, sale | {"pos_id": "other"}, refund, sale | {"created_time": -1}]
    expected = [
        ("S", EPOCH, 3, 1, 1, 120.0, 3.0, 4.0, 3.0),
        ("S", date(1969, 12, 31), 1, 0, 0, 80.0, 2.0, 2.0, 1.0),
    ]
    assert_same_rows(report("store_daily_tax", invoices=rows), expected)


def test_date_functions_handle_date_type_bounds(spark):
    days = [-(2**31) + 192, 9_100_000_000_000_000 // DAY_MILLIS, 2**31 - 1]
    millis = [day * DAY_MILLIS for day in days] + [2**31 * DAY_MILLIS, -(2**63)]
    date_col = epoch_millis_to_date(col("millis"))
    has_valid_starts = (month_start(date_col) <= date_col) & (
        week_start(date_col) <= date_col
    )
    dates_df = make_df(spark, "millis long", zip(millis)).select(
        unix_date(date_col), has_valid_starts
    )
    assert_same_rows(dates_df, [(day, True) for day in days] + [(None, None)] * 2)


def test_revenue_accepts_in_range_timestamps_and_counts_invalid_ones(spark, log):
    timestamps = [
        9_100_000_000_000_000,
        -9_100_000_000_000_000,
        2**63 // 1000,
        2**62,
        None,
    ]
    log.send(*[invoice("1", CreatedTime=millis) for millis in timestamps])
    replay = Replay(spark, "far_times")
    metrics = replay.run(
        start_window_revenue, log.stream()
    ).lastProgress.observedMetrics["verdicts"]
    assert read_output(spark, replay.output).count() == metrics["accepted"] == 2
    assert metrics["untimed"] == 3


def test_delivery_areas(report):
    def make_delivery(
        number: str, pin_code: str, quantity: int, delivery_type: str = "HOME-DELIVERY"
    ) -> dict:
        return {
            "invoice_number": number,
            "delivery_type": delivery_type,
            "delivery_address": {"state": "S", "city": "C", "pin_code": pin_code},
            "invoice_line_items": [
                {"item_qty": quantity, "total_value": 10 * quantity},
                None,
            ],
        }

    rows = [
        make_delivery("1", "a", 3),
        make_delivery("1", "b", -1),
        make_delivery("2", "a", 9, "TAKEAWAY"),
    ]
    totals = (2, 2, 20.0, 1)
    expected = [
        ("pin", "S", "C", "a", 1, 3, 30.0, 1),
        ("pin", "S", "C", "b", 1, -1, -10.0, 1),
    ]
    expected += [("city", "S", "C", None, *totals), ("state", "S", None, None, *totals)]
    expected += [("all", None, None, None, *totals)]
    assert_same_rows(report("delivery_area_rollup", invoices=rows), expected)


def test_channel_reconciliation(report):
    def make_invoices(*pairs: tuple) -> list[dict]:
        return [invoice(number, TotalAmount=amount) for number, amount in pairs]

    file_invoices = make_invoices(("1", 5), ("1", 7), ("2", 5), ("3", None))
    result_df = report(
        "invoice_channel_reconciliation",
        invoice_file_lines=[
            (i, "f", as_bytes(record).decode())
            for i, record in enumerate(file_invoices)
        ],
        invoice_messages=logged(
            *make_invoices(("1", 7.005), ("2", None), ("4", 1)), "broken"
        ),
    )
    expected = [("1", 2, 1, 7.0, 7.005, "agreed"), ("2", 1, 1, 5.0, None, "differs")]
    expected += [
        ("3", 1, 0, None, None, "files_only"),
        ("4", 0, 1, None, 1.0, "topic_only"),
    ]
    assert_same_rows(result_df, expected)


def test_revisions(report):
    messages = logged(*[invoice("1", TotalAmount=amount) for amount in (5, 5, None, 6)])
    timestamps = [message["msg_time"] for message in messages]
    expected = [
        ("1", 0, 2, *timestamps[1:3], 5.0, None),
        ("1", 0, 3, *timestamps[2:4], None, 6.0),
    ]
    assert_same_rows(report("invoice_revisions", invoice_messages=messages), expected)


def test_partition_health(report):
    messages = logged("ab", "c", None, "def")
    for message, key in zip(messages, (b"k", b"k", None, b"k")):
        message["msg_key"] = key
    messages[1]["msg_partition"] = 1
    expected = [
        ("topic", 0, 3, 5, 1, messages[3]["msg_time"], 1, 2 / 3, 1.5),
        ("topic", 1, 1, 1, 0, messages[1]["msg_time"], 0, 1.0, 0.5),
    ]
    result_df = report(
        "topic_partition_health", trade_messages=messages, invoice_messages=[]
    )
    assert_same_rows(result_df, expected)


PRICE_ROWS = [
    (1, "A", date(2023, 1, 2), 9, 99, 1, 9, 9, 100),
    (2, "A", date(2023, 1, 2), None, 12, 8, 10, 10, 5),
    (3, "A", date(2023, 1, 4), 14, 13, 0, 11, 11, 7),
    (4, "B", date(2023, 1, 3), 2, 2, 2, 2, 2, None),
]


def test_monthly_bars(report):
    expected = [
        ("A", NEW_YEAR, 14.0, 13.0, 0.0, 11.0, 12, 2),
        ("B", NEW_YEAR, *[2.0] * 4, None, 1),
    ]
    assert_same_rows(report("monthly_price_bars", daily_prices=PRICE_ROWS), expected)


def test_price_validation(report):
    expected = [
        ("A", 3, date(2023, 1, 2), date(2023, 1, 4), 1, 1, 1, 1, 1),
        ("B", 1, date(2023, 1, 3), date(2023, 1, 3), 0, 1, 0, 0, 0),
    ]
    assert_same_rows(report("price_validation", daily_prices=PRICE_ROWS), expected)


def test_yearly_risk(report):
    # The daily returns in 2023 are 0.5, -0.5 and 0.
    prices = make_close_rows("A", [100, 150, 75, 0, 75], first_day=date(2022, 12, 31))
    expected = [("A", 2022, 1, 0.0, None, 0.0), ("A", 2023, 3, -0.5, 0.5, 0.5)]
    assert_same_rows(report("price_yearly_risk", daily_prices=prices), expected)


def test_market_beta(report):
    # Ticker B has a constant price, so the market return is half of ticker A's return.
    prices = make_close_rows("A", [1, 2] * 10 + [1]) + make_close_rows("B", [5] * 21)
    expected = [("A", 20, 2.0, 0.0, 1.0), ("B", 20, 0.0, 0.0, None)]
    assert_same_rows(report("ticker_market_beta", daily_prices=prices), expected)


def test_lateness_profile(report):
    trades = [
        trade("12:00"),
        trade("11:55", amount=1),
        trade("10:00", amount=10),
        trade("12:00"),
    ]
    expected = [(delay, 2, 11, 2, 0.5) for delay in (0, 1)]
    expected += [(delay, 1, 10, 1, 0.25) for delay in (5, 15, 60)]
    expected += [(delay, 0, 0, 0, 0.0) for delay in (240, 1440)]
    assert_same_rows(
        report("trade_lateness_profile", trade_messages=logged(*trades)), expected
    )


def test_volume_anomalies(report):
    counts = {
        at_time("10:00") + timedelta(day): n
        for day, n in ((0, 1), (1, 2), (2, 9), (5, 9))
    }
    trades = [
        {"CreatedTime": str(time)}
        for time, count in counts.items()
        for _ in range(count)
    ]
    anomaly_stats = [
        (2.0, 1.0, False),
        (2.0, 1.0, False),
        (2.0, 1.0, True),
        (9.0, 0.0, False),
    ]
    expected = [
        (*window, *stats) for window, stats in zip(counts.items(), anomaly_stats)
    ]
    assert_same_rows(
        report("trade_volume_anomalies", trade_messages=logged(*trades)), expected
    )


def test_trending_words(report):
    texts = {0: "a a b b", 1: "a " * 6 + "b " * 5 + "c " * 5 + "d " * 4, 3: "e " * 9}
    lines = [
        (day, at_time("10:00") + timedelta(day), text) for day, text in texts.items()
    ]
    expected = [(date(2024, 3, 5), "a", 6, 2), (date(2024, 3, 5), "c", 5, 0)]
    assert_same_rows(report("trending_words", text_lines=lines), expected)
