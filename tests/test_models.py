"""Check the invoice models against brute force, optimality conditions or held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from flowtally.paths import SharedPath
from flowtally.plans.invoices.baskets import frequent_item_sets
from flowtally.plans.invoices.traffic import (
    compute_daily_traffic,
    forecast_traffic,
    store_traffic_forecast,
)
from flowtally.plans.loyalty.propensity import prime_propensity, score_cards
from flowtally.plans.loyalty.recommendations import build_recommendations
from flowtally.plans.loyalty.segments import customer_segments, segment_cards
from flowtally.schemas import ARCHIVED_TABLE_SCHEMAS
from flowtally.sources.tables import read_table
from tests.builders import make_df, read_stored_rows
from tests.comparison import assert_same_rows
from tests.plain_python import find_frequent_itemsets

CUTOFF = date(2024, 2, 5)
FIRST_DAY = date(2023, 9, 4)


def sale_date(invoice: dict) -> date:
    return date(1970, 1, 1) + timedelta(days=invoice["created_time"] // 86_400_000)


def codes(invoice: dict) -> set[str]:
    return {
        item["item_code"] for item in invoice["invoice_line_items"] or [] if item
    } - {None}


def group_invoices_by(data_dir: str, key: str, *required: str) -> dict[str, list[dict]]:
    groups = defaultdict(list)
    for invoice in read_stored_rows(data_dir, "invoices"):
        if all(invoice[name] is not None for name in (key, *required)):
            groups[invoice[key]].append(invoice)
    return groups


def test_itemsets_match_brute_force_search(spark, data_dir):
    merged = [
        set().union(*map(codes, group))
        for group in group_invoices_by(data_dir, "invoice_number").values()
    ]
    baskets = [basket for basket in merged if basket]
    itemsets = find_frequent_itemsets(baskets, max(5, math.ceil(len(baskets) / 500)))
    support = {items: count / len(baskets) for items, count in itemsets.items()}
    expected = [
        (
            ",".join(items),
            len(items),
            count,
            support[items] / math.prod(support[(i,)] for i in items),
        )
        for items, count in itemsets.items()
        if len(items) > 1
    ]
    assert expected
    assert_same_rows(frequent_item_sets(spark, data_dir), expected)


def test_segments_are_compact_clusters_of_rfm_features(spark, data_dir):
    by_card = group_invoices_by(
        data_dir, "customer_card_no", "created_time", "total_amount"
    )
    sales = {
        card: [invoice for invoice in by_card[card] if invoice["total_amount"] > 0]
        for card in by_card
    }
    last_sale = {
        card: max(map(sale_date, invoices))
        for card, invoices in sales.items()
        if invoices
    }
    expected_features = [
        (
            card,
            len(sales[card]),
            sum(invoice["total_amount"] for invoice in sales[card]),
            recency.days,
        )
        for card, recency in (
            (card, max(last_sale.values()) - day) for card, day in last_sale.items()
        )
    ]
    result = customer_segments(spark, data_dir)
    assert_same_rows(result.drop("segment"), expected_features)

    rows = result.orderBy("spend", "customer_card_no").collect()
    log_features = np.log1p([row[1:4] for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def sq_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    indices = np.arange(len(rows))
    segments = np.array([row.segment for row in rows])
    spend_quintiles = 5 * indices // len(rows)
    assert set(segments) == set(range(5))
    assert (sq_distances(segments).argmin(axis=1) == segments).mean() >= 0.95
    assert (
        sq_distances(segments)[indices, segments].sum()
        <= sq_distances(spend_quintiles)[indices, spend_quintiles].sum()
    )


def test_propensity_minimises_regularised_log_loss(spark, data_dir):
    profiles = [
        (
            card,
            any(invoice["customer_type"] == "PRIME" for invoice in invoices),
            len(invoices),
            sum(invoice["delivery_type"] == "HOME-DELIVERY" for invoice in invoices)
            / len(invoices),
            sum(len(invoice["invoice_line_items"] or []) for invoice in invoices)
            / len(invoices),
        )
        for card, invoices in group_invoices_by(data_dir, "customer_card_no").items()
    ]
    result = prime_propensity(spark, data_dir)
    assert_same_rows(result.drop("probability"), profiles)

    label, purchases, delivery_share, avg_items, fitted = np.array(
        [row[1:] for row in result.collect()]
    ).T
    features = np.column_stack(
        [np.ones(len(label)), np.log(purchases), delivery_share, np.log1p(avg_items)]
    )
    logits = np.log(fitted / (1 - fitted))
    weights = np.linalg.lstsq(features, logits)[0]
    assert features @ weights == pytest.approx(logits, abs=1e-9)
    assert features.T @ (fitted - label) + [0, 1, 1, 1] * weights == pytest.approx(
        [0] * 4, abs=1e-7
    )


@pytest.mark.parametrize("customer_type, chance", [("PRIME", 1.0), ("NONPRIME", 0.0)])
def test_models_handle_cards_with_identical_features(
    spark, tmp_path, customer_type, chance
):
    common_fields = {
        "customer_type": customer_type,
        "created_time": 0,
        "total_amount": 5.0,
    }
    rows = [{"customer_card_no": card, **common_fields} for card in "abc"]
    invoices = make_df(spark, ARCHIVED_TABLE_SCHEMAS["invoices"], rows)
    base_dir = SharedPath(spark, tmp_path)
    assert {
        row.probability for row in score_cards(invoices, base_dir / "a").collect()
    } == {chance}
    assert {
        row.segment for row in segment_cards(invoices, base_dir / "b").collect()
    } == {0}


def test_recommendations_exclude_purchased_items_and_beat_popularity_baseline(
    spark, data_dir, tmp_path
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for card, invoices in group_invoices_by(
        data_dir, "customer_card_no", "created_time"
    ).items():
        for invoice in filter(codes, invoices):
            (train if sale_date(invoice) < CUTOFF else holdout)[card] |= codes(invoice)
    buyer_counts = Counter(code for purchased in train.values() for code in purchased)
    popular = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))

    table, report = build_recommendations(
        read_table(spark, data_dir, "invoices"), str(tmp_path), CUTOFF
    )
    recommended = defaultdict(list)
    for card, rank, code in table.orderBy("item_rank").collect():
        recommended[card].append(code)
        assert rank == len(recommended[card])
    assert recommended.keys() <= train.keys()

    hits = Counter()
    for card, purchased in train.items():
        candidates = [code for code in popular if code not in purchased]
        assert (
            len(set(recommended[card]) & set(candidates))
            == len(recommended[card])
            == len(candidates[:10])
        )
        hits["tastes"] += len(holdout[card].intersection(recommended[card]))
        hits["most_bought"] += len(holdout[card].intersection(candidates[:10]))
    assert dict(report.select("method", "hits").collect()) == hits
    assert len(train) < 500 or hits["tastes"] >= 1.2 * hits["most_bought"]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, sample_data, size):
    data_dir = str(sample_data / size)
    invoice_numbers = defaultdict(set)
    for store, invoices in group_invoices_by(
        data_dir, "store_id", "created_time", "invoice_number"
    ).items():
        for invoice in invoices:
            invoice_numbers[store, (sale_date(invoice) - FIRST_DAY).days].add(
                invoice["invoice_number"]
            )
    stores = sorted({store for store, day in invoice_numbers if 0 <= day < 168})
    traffic = np.array(
        [[len(invoice_numbers[store, day]) for day in range(182)] for store in stores]
    )
    train, actual = traffic[:, :168], traffic[:, 168:]

    rows = (
        store_traffic_forecast(spark, data_dir)
        .orderBy("store_id", "forecast_date")
        .collect()
    )
    assert [row.actual_invoices for row in rows] == actual.ravel().tolist()
    forecast = np.array([row.forecast_invoices for row in rows]).reshape(actual.shape)
    squared_error = ((forecast - actual) ** 2).sum()
    assert (forecast >= 0).all()
    assert squared_error <= ((np.tile(train[:, -7:], 2) - actual) ** 2).sum()
    if actual.sum() >= 2000:
        assert (
            squared_error
            <= 0.9 * ((train.mean(axis=1, keepdims=True) - actual) ** 2).sum()
        )


def test_forecast_does_not_leak_future_data(spark, odd_dir):
    traffic = compute_daily_traffic(read_table(spark, odd_dir, "invoices"))
    history = traffic.filter(col("sale_date") < FIRST_DAY + timedelta(weeks=24))
    assert_same_rows(
        *[forecast_traffic(df, FIRST_DAY, 24, 14) for df in (traffic, history)]
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("is_noisy", [False, True])
@pytest.mark.parametrize("opens, closes", [(165, 182), (140, 182), (0, 140), (0, 158)])
def test_forecast_adapts_to_store_opening_or_closing(spark, opens, closes, is_noisy):
    counts = (
        np.random.default_rng(1).poisson(100, (5, 182))
        if is_noisy
        else np.full((3, 182), 100)
    )
    counts[0, :opens] = counts[0, closes:] = 0
    rows = [
        (str(store), FIRST_DAY + timedelta(int(day)), counts[store, day])
        for store, day in np.argwhere(counts)
    ]
    traffic = make_df(spark, "store_id string, sale_date date, invoices long", rows)
    forecasts = sorted(forecast_traffic(traffic, FIRST_DAY, 24, 14).collect())
    forecast = np.reshape([row[2] for row in forecasts], (-1, 14))
    actual = counts[:, 168:]
    assert forecast[0].mean() == pytest.approx(100 if closes > 168 else 0, abs=12)
    seasonal_naive = np.tile(counts[:, 161:168], 2)
    assert ((forecast - actual) ** 2).sum() <= ((seasonal_naive - actual) ** 2).sum()
