"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from flowtally.plans.catalog import reports
from flowtally.plans.invoices.price_alerts import find_mispriced_items
from flowtally.plans.invoices.records import decode_invoices, explode_line_items
from flowtally.plans.trades.records import timed_trades
from flowtally.plans.trades.round_trips import match_legs
from flowtally.plans.trades.totals import compute_window_totals
from flowtally.session import scoped_settings
from flowtally.sources.tables import read_table
from flowtally.workspace import materialize
from tests.builders import make_df, explain_plan

FULL_PARSE_PATTERN = re.compile(
    r"from_json\(StructField\(body_\w+,ArrayType\(StructType\(\w+\((?!end_)"
)


def get_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a physical plan, from the scans up."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_flattening_parses_once_and_never_shuffles(spark, odd_dir, capsys):
    invoices = decode_invoices(read_table(spark, odd_dir, "invoice_messages"))
    plan = explain_plan(explode_line_items(invoices).filter("store_id = 'S1'"), capsys)
    assert len(FULL_PARSE_PATTERN.findall(plan)) == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<msg_value:binary>" in plan


def test_window_totals_parse_once_and_pre_aggregate_before_single_shuffle(
    spark, odd_dir, capsys
):
    trades = timed_trades(read_table(spark, odd_dir, "trade_messages"))
    plan = explain_plan(compute_window_totals(trades, ["broker_code"]), capsys)
    assert len(FULL_PARSE_PATTERN.findall(plan)) == 1
    operators = [
        name
        for name in get_plan_operators(plan)
        if name in ("HashAggregate", "Exchange")
    ]
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]


def test_top_items_prunes_unused_columns_and_nested_fields(spark, odd_dir, capsys):
    plan = explain_plan(reports()["top_items_per_store"](spark, odd_dir), capsys)
    assert (
        "item_qty" in plan
        and "item_description" not in plan
        and "delivery_address" not in plan
    )


@pytest.mark.parametrize(
    "name", ["top_items_per_store", "top_brokers_per_window", "yearly_spread_leaders"]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, odd_dir, capsys, name):
    plan = explain_plan(reports()[name](spark, odd_dir), capsys)
    assert re.search(r"row_number\(\), \d+, Partial", plan)


@pytest.mark.parametrize(
    "name", ["monthly_price_bars", "price_yearly_risk", "store_daily_tax"]
)
def test_duplicates_are_pre_aggregated_before_first_shuffle(
    spark, odd_dir, capsys, name
):
    operators = get_plan_operators(
        explain_plan(reports()[name](spark, odd_dir), capsys)
    )
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_loyalty_statement_avoids_joins_and_single_partition(spark, odd_dir, capsys):
    plan = explain_plan(reports()["loyalty_statement"](spark, odd_dir), capsys)
    assert "Join" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    "broadcast_bytes, join", [(1000, "BroadcastHashJoin"), (0, "_salt")]
)
def test_reference_prices_use_broadcast_or_salted_join(
    spark, capsys, broadcast_bytes, join
):
    rows = [(offset, "HOT", float(offset)) for offset in range(100)]
    sales = make_df(spark, "msg_offset long, item_code string, item_price double", rows)
    reference_prices = make_df(
        spark, "item_code string, usual_price double", [("HOT", 32.0), ("RARE", 1.0)]
    )
    mispriced = find_mispriced_items(sales, reference_prices, 3.0, broadcast_bytes)
    assert join in explain_plan(mispriced, capsys)
    assert sorted(row.item_price for row in mispriced.collect()) == [
        *range(11),
        97,
        98,
        99,
    ]


def test_leg_matching_distributes_a_hot_key_across_tasks(spark):
    legs = spark.range(200_000).selectExpr(
        "0 AS msg_partition",
        "id AS msg_offset",
        "'HOT' AS broker_code",
        "100 AS amount",
        "TIMESTAMP_NTZ '2024-03-04 10:00:00' AS trade_time",
        "id % 2 = 0 AS is_sale",
        "0 AS stretch",
    )
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with scoped_settings(spark, large_input_conf):
        matches = materialize(match_legs(materialize(legs, "legs"), 60), "matches")
    assert len(matches.inputFiles()) > 1
    assert matches.groupBy("sells").count().collect() == [(100_000, 100_000)]
