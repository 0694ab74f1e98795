"""Test the generic operators against plain Python reference results and under data skew."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, unix_micros, when

from flowtally.functions.numbers import parse_decimal, parse_whole
from flowtally.functions.times import (
    from_epoch_millis,
    from_instant,
    parse_time,
    to_instant,
)
from flowtally.operators.components import connected_components
from flowtally.operators.flatten import split_words
from flowtally.operators.itemsets import frequent_itemsets
from flowtally.operators.joins import lookup, null_safe_semi_join
from flowtally.operators.ranking import latest_per_key, with_stored_position
from flowtally.operators.running import (
    with_balanced_blocks,
    with_group_totals,
    with_previous_max,
    with_running_sums,
)
from flowtally.operators.spread import price_range
from flowtally.operators.windows import with_trailing_extremes
from flowtally.session import scoped_settings
from flowtally.workspace import materialize
from tests.builders import make_df, explain_plan
from tests.comparison import assert_same_rows
from tests.plain_python import find_frequent_itemsets


@pytest.mark.parametrize(
    "parse, kind, cases",
    [
        (
            parse_time,
            "string",
            {
                "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
                **dict.fromkeys(
                    ["2023-02-29 10:00:00", "2024-03-04 24:00:00", "2024-03-04"]
                ),
                **dict.fromkeys(
                    ["2024-03-04 10:00:60", "2024-03-04 10:00:00\n", "", None]
                ),
            },
        ),
        (
            parse_whole,
            "string",
            {"-7": -7, "+7": 7, "7.0": None, " 7": None, str(2**63): None},
        ),
        (
            parse_decimal,
            "string",
            {".5": 0.5, "1e3": 1000.0, "NaN": None, "1d": None, "": None},
        ),
        (
            from_epoch_millis,
            "long",
            {-1: datetime(1969, 12, 31, 23, 59, 59, 999000), 2**62: None},
        ),
    ],
)
def test_unparseable_values_become_null(spark, parse, kind, cases):
    df = make_df(spark, f"value {kind}", zip(cases))
    assert dict(df.select("value", parse(col("value"))).collect()) == cases


def test_timestamps_round_trip_across_dst_transitions(spark):
    times = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(2024, 11, 3, 1, 30),
        datetime(1, 1, 1),
    ]
    instant = to_instant(col("time"))
    df = make_df(spark, "time timestamp_ntz", zip(times))
    expected = [
        (time, (time - datetime(1970, 1, 1)) // timedelta.resolution) for time in times
    ]
    assert_same_rows(df.select(from_instant(instant), unix_micros(instant)), expected)


def test_split_words_splits_on_every_space(spark):
    lines = make_df(spark, "text string", zip(["a  b ", "", None, "c\td"]))
    assert_same_rows(split_words(lines, "text"), zip(["a", "", "b", "", "", "c\td"]))


def test_spread_is_computed_from_rounded_bounds(spark):
    prices = [("a", 114.760002, 120.0), ("a", 150.0, 177.199997), ("b", 1.005, 1.014)]
    prices += [("c", 0.004, 2.0), (None, None, 3.0)]
    df = make_df(spark, "key string, low double, high double", prices)
    expected = [("a", 114.76, 177.2, 54.0), ("b", 1.01, 1.01, 0.0)]
    expected += [("c", 0.0, 2.0, None), (None, None, 3.0, None)]
    assert_same_rows(price_range(df, ["key"], "low", "high"), expected)


@pytest.mark.parametrize("kind, value", [("long", 5), ("string", "five")])
def test_latest_per_key_preserves_null_keys_and_values(spark, kind, value):
    versions = [("a", 1, value), ("a", 2, None), (None, 2, value), (None, 1, None)]
    df = make_df(spark, f"key string, version int, value {kind}", versions)
    latest = latest_per_key(df, ["key"], ["version"], count_as="versions")
    assert_same_rows(latest, [("a", 2, None, 2), (None, 2, value, 2)])


def test_running_aggregates_carry_across_blocks(spark):
    rng = Random(1)
    seen = defaultdict(list)
    expected = []
    for position in range(600):
        key = rng.choice(["hot", "hot", "b", None])
        value = rng.choice([None, -5, position])
        value = None if position < 40 else value
        previous_max = max(seen[key], default=None)
        seen[key] += [] if value is None else [value]
        expected.append(
            (key, position, value, sum(seen[key]) if seen[key] else None, previous_max)
        )
    df = make_df(spark, "key string, position int, value int", expected)
    window_args = {
        "keys": ["key"],
        "block": floor(col("position") / 16),
        "order": ["position"],
    }
    summed = with_running_sums(df, {"total": col("value")}, **window_args)
    assert_same_rows(
        with_previous_max(summed, {"before": col("value")}, **window_args), expected
    )


def test_balanced_blocks_split_a_hot_key_with_identical_timestamps(spark):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id"))
    rows = spark.range(40_000).select(key.alias("key"), lit(0).alias("moment"), "id")
    blocks = materialize(
        with_balanced_blocks(rows, ["key"], ["moment", "id"]), "blocks"
    )
    assert blocks.groupBy("_block").count().agg(F.max("count")).first()[0] < 10_000

    numbered = with_running_sums(
        blocks, {"number": lit(1)}, keys=["key"], order=["moment", "id"]
    )
    rows = numbered.withColumn("task", spark_partition_id()).collect()
    assert all(row.number == (row.id // 2 + 1 if row.key == -1 else 1) for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 10_000


def test_group_totals_are_added_to_every_row(spark):
    df = make_df(
        spark, "key string, value int", [("a", 3), ("a", 1), ("a", None), (None, 7)]
    )
    totals = with_group_totals(
        df,
        ["key"],
        spread_by="value",
        sums={"total": "value"},
        minimums={"least": "value"},
    )
    assert_same_rows(
        totals, [("a", 3, 4, 1), ("a", 1, 4, 1), ("a", None, 4, 1), (None, 7, 7, 7)]
    )


def test_trailing_extremes_match_brute_force_window_scan(spark):
    rng = Random(2)
    values = {day: rng.randrange(50) for day in rng.sample(range(-40, 40), 35)}
    expected = []
    for day, value in values.items():
        window = [
            values[prior_day]
            for prior_day in range(day - 7, day)
            if prior_day in values
        ]
        extremes = min(window, default=None), max(window, default=None), len(window)
        expected.append(("k", date(1970, 1, 1) + timedelta(day), value, *extremes))
    df = make_df(spark, "key string, day date, value int", expected)
    assert_same_rows(
        with_trailing_extremes(df, ["key"], "day", "value", "value", 7), expected
    )


def test_stored_positions_are_consecutive_across_files(spark, tmp_path):
    ordered = spark.range(1000).repartitionByRange(12, "id").sortWithinPartitions("id")
    ordered.write.option("maxRecordsPerFile", 30).parquet(str(tmp_path / "sorted"))
    numbered = with_stored_position(
        spark.read.parquet(str(tmp_path / "sorted")), "position"
    )
    assert_same_rows(numbered, [(number, number + 1) for number in range(1000)])


def test_connected_components_of_long_chain_and_large_star(spark):
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    edges += [("star0", f"star{n}") for n in range(300)] + [("pair1", "pair2")] * 2
    Random(3).shuffle(edges)
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        components = connected_components(
            make_df(spark, "source string, target string", edges)
        ).collect()
    sizes = Counter((node[:4], component) for node, component in components)
    assert sorted(sizes.values()) == [2, 300, 301]
    assert all(component.startswith(prefix) for prefix, component in sizes)


def test_long_baskets_are_counted_exactly_outside_fp_trees(spark):
    rng = Random(4)
    baskets = [set(rng.sample("abcdefgh", 3)) for _ in range(80)] + [
        set("abcdefghij")
    ] * 2
    df = make_df(spark, "items array<string>", [(list(basket),) for basket in baskets])
    itemsets = frequent_itemsets(df, min_baskets=5).collect()
    assert {tuple(items): count for items, count in itemsets} == find_frequent_itemsets(
        baskets, 5
    )


def test_very_long_baskets_of_frequent_items_yield_only_frequent_itemsets(spark):
    codes = [f"code{number}" for number in range(1200)]
    rows = [(codes,)] * 3 + [([code],) for code in codes] * 2
    baskets = make_df(spark, "items array<string>", rows)
    assert_same_rows(
        frequent_itemsets(baskets, min_baskets=5), [([code], 5) for code in codes]
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_hot_key_is_salted_when_lookup_table_is_too_large_to_broadcast(
    spark, capsys, how
):
    df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, nullif(id % 100, 0), 1) AS key"
    )
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS value")
    salted = lookup(df, lookup_df, "key", spread_by="id", how=how, broadcast_bytes=100)
    assert "Broadcast" not in explain_plan(salted, capsys)
    assert_same_rows(salted, df.join(lookup_df, "key", how))
    assert_same_rows(lookup(df, lookup_df, "key", spread_by="id", how=how), salted)
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            size for _, size in salted.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 1.2 * sum(partition_sizes) / 8


def test_connected_components_over_multiple_salted_passes(spark):
    edges = [(node, node + 1) for node in range(60)] + [
        (100, node) for node in range(101, 160)
    ]
    edges_df = make_df(spark, "source int, target int", edges)
    components = connected_components(edges_df, edges_per_task=40, broadcast_bytes=0)
    summary = (
        components.groupBy("component")
        .agg(F.min("node"), F.count("*"))
        .drop("component")
    )
    assert_same_rows(summary, [(0, 61), (100, 60)])


@pytest.mark.parametrize(
    "limit, join", [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_semi_join_broadcasts_only_below_size_limit(spark, capsys, limit, join):
    days = [date(2024, 3, 4), date(2024, 3, 5), None]
    rows = [(key, day) for key in ("a", None) for day in days]
    table = materialize(make_df(spark, "key string, day date", rows), "lookup")
    join_keys = [("a", days[0]), (None, None)]
    matched = null_safe_semi_join(
        table, make_df(spark, table.schema, join_keys * 2), broadcast_bytes=limit
    )
    plan = explain_plan(matched, capsys)
    assert join in plan
    assert "Or(EqualTo(day,2024-03-04),IsNull(day))" in plan
    assert_same_rows(matched, join_keys)
