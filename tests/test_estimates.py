"""Test that sketch estimates stay within their error bounds, compared with exact counts."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

from flowtally.plans.loyalty.activity import (
    active_cards,
    approx_active_cards,
    start_card_sketches,
)
from flowtally.plans.trades.market import (
    QUANTILES,
    approx_trade_quantiles,
    start_size_quantiles,
)
from flowtally.plans.words.trends import approx_frequent_words, start_frequent_words
from flowtally.schemas import INVOICE_SCHEMA, TEXT_LINE_SCHEMA, TRADE_SCHEMA
from flowtally.streaming.replay import run_replay
from flowtally.streaming.tables import read_output
from tests.builders import ParquetLog, invoice, read_stored_rows, trade
from tests.plain_python import decode


def test_active_cards(spark, data_dir):
    records = [
        decode(row["msg_value"], INVOICE_SCHEMA)
        for row in read_stored_rows(data_dir, "invoice_messages")
    ]
    visits = [
        (record["store_id"], record["created_time"], record["customer_card_no"])
        for record in records
    ]
    assert_card_bounds(approx_active_cards(spark, data_dir), visits)


def test_card_sketches_stay_small_and_accurate_at_high_cardinality(spark, log):
    rng = Random(1)
    visits = [("S", 0, f"card{rng.randrange(40_000)}") for _ in range(60_000)]
    for batch in (visits[:30_000], visits[30_000:]):
        log.send(
            *[
                invoice("1", StoreID=s, CreatedTime=t, CustomerCardNo=c)
                for s, t, c in batch
            ]
        )
    sketches_df = read_output(spark, run_replay(start_card_sketches, log.stream()))
    assert len(sketches_df.first().sketch) < 9000
    assert_card_bounds(active_cards(sketches_df), visits)


def test_trade_quantiles(spark, data_dir):
    records = [
        decode(row["msg_value"], TRADE_SCHEMA)
        for row in read_stored_rows(data_dir, "trade_messages")
    ]
    trades = [
        (record["broker_code"], record["type"], record["amount"]) for record in records
    ]
    assert_quantile_bounds(approx_trade_quantiles(spark, data_dir), trades)


def test_trade_quantiles_with_distribution_drift_across_batches(spark, log):
    for min_amount in (40_000, 0, 20_000):
        log.send(
            *[
                trade("10:00", amount=amount)
                for amount in range(min_amount, min_amount + 20_000)
            ]
        )
    estimates_df = read_output(spark, run_replay(start_size_quantiles, log.stream()))
    assert_quantile_bounds(
        estimates_df, [("ABC", "BUY", amount) for amount in range(60_000)]
    )


def test_frequent_words(spark, data_dir):
    lines = [row["line_text"] for row in read_stored_rows(data_dir, "text_lines")]
    assert_word_bounds(approx_frequent_words(spark, data_dir), lines)


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    log = ParquetLog(spark, tmp_path / "lines", TEXT_LINE_SCHEMA)
    lines = []
    for batch_id, burst_word in enumerate(["early", "middle", "late"]):
        rare_words = [f"w{batch_id}-{i}" for i in range(100_000)]
        words = rare_words + [burst_word] * 620 + ["steady"] * 207 + ["too-rare"] * 90
        Random(batch_id).shuffle(words)
        lines.append(" ".join(words))
        log.add([{"line_text": lines[-1]}])
    estimates_df = read_output(spark, run_replay(start_frequent_words, log.stream()))
    assert {row.word for row in estimates_df.collect()} == {
        "early",
        "middle",
        "late",
        "steady",
    }
    assert_word_bounds(estimates_df, lines)


def assert_card_bounds(estimates_df, visits: list[tuple]) -> None:
    cards_by_group = defaultdict(list)
    for store, millis, card in (visit for visit in visits if None not in visit):
        day = date(1970, 1, 1) + timedelta(days=millis // 86_400_000)
        week = day - timedelta(days=day.weekday())
        for group in ((store, week), (store, None), (None, week), (None, None)):
            cards_by_group[group].append(card)
    rows = estimates_df.collect()
    assert {row[:2]: row.messages for row in rows} == {
        key: len(cards_by_group[key]) for key in cards_by_group
    }
    for row in rows:
        exact_count = len(set(cards_by_group[row[:2]]))
        assert abs(row.active_cards - exact_count) <= max(0.05 * exact_count, 2)


def assert_quantile_bounds(estimates_df, trades: list[tuple]) -> None:
    amounts_by_group = defaultdict(list)
    for broker, side, amount in trades:
        if side in ("BUY", "SELL") and amount is not None:
            amounts_by_group[broker, side].append(amount)
    rows = estimates_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(amounts_by_group.keys())
    for row in rows:
        amounts = sorted(amounts_by_group[row[:2]])
        assert row[2:5] == (len(amounts), amounts[0], amounts[-1])
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(amounts)), 1)
            assert (
                row[name]
                in amounts[min_rank - 1 : math.ceil((quantile + 0.005) * len(amounts))]
            )


def assert_word_bounds(estimates_df, lines: list[str | None]) -> None:
    counts = Counter(word for line in lines for word in (line or "").split(" ") if word)
    total = counts.total()
    rows = estimates_df.collect()
    assert {word for word in counts if counts[word] >= 0.002 * total} <= {
        row.word for row in rows
    }
    for word, estimate, total_words in rows:
        assert total_words == total
        assert counts[word] >= 0.001 * total
        assert abs(estimate - counts[word]) <= 0.001 * total
