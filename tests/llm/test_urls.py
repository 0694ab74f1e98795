"""All hosts in this module are synthetic test data."""

import math
from random import Random

import pytest
from pyspark.sql.functions import col

from flowtally.llm.boosting import BoostingConfig, bin_features, fit_boosted_trees
from flowtally.llm.queries import URL_RULES
from flowtally.llm.urls import (
    apply_rules,
    fit_url_model,
    classify_urls,
    lexical_features,
    generate_seed_labels,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import uses_python_udf, with_conflicting_columns, words

LABELLED_URL_SCHEMA = "page_id long, url string, unwanted boolean"


def make_labelled_urls(seed: int) -> list[tuple[int, str, bool]]:
    rng, rows = Random(seed), []
    for page_id in range(600):
        host, *path = words(rng, 3)
        url_variants = [
            f"https://{host}.org/{'/'.join(path)}",
            f"https://www.{host}.com/{path[0]}/{rng.randrange(999)}?page=2",
            f"https://{host}.com/{path[0]}.html",
            f"http://{host[:3]}{rng.getrandbits(30)}.com/{path[0]}",
            f"https://{host}.org/go?a=1&b={path[0]}&c=3&d=4",
            f"https://{host}.top/{'/'.join(path)}",
        ]
        rows.append((page_id, url_variants[page_id % 6], page_id % 6 >= 3))
    return rows


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://example.net:80/": ("example.net:80", "/", None, None),
        "x://org/fr/a://b\nc#?": ("org", "/fr/a://b\nc", "org/fr/", "allow"),
        "://É.planet/": ("É.planet", "/", None, None),
        "example.com/de/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = with_conflicting_columns(
        make_df(spark, "url string", zip(cases)), "host", "path", "rule"
    )
    assert_same_rows(
        apply_rules(pages, URL_RULES),
        [(url, *expected) for url, expected in cases.items()],
    )


def test_extracts_lexical_features(spark):
    page = apply_rules(
        make_df(spark, "url string", [("http://aa-1.aa/x/y.html?p=1&q#r&s",)]), ()
    )
    features = page.withColumns(lexical_features()).first()
    assert (features.depth, features.parameters, features.extension_length) == (2, 2, 4)
    assert features.host_digits == pytest.approx(100 / 7)
    assert features.host_entropy == pytest.approx(10 * (math.log2(7) - 8 / 7))


def test_boosted_trees_learn_feature_interaction_probabilities(spark):
    def true_probability(x: int, y: int) -> float:
        return 0.9 if x > 1 and y > 0 else 0.2

    rows = [
        (x, y, i < 100 * true_probability(x, y))
        for x in range(4)
        for y in range(3)
        for i in range(100)
    ]
    train_df = make_df(spark, "x int, y int, label boolean", rows)
    train_df = train_df.select("*", bin_features([col("x"), col("y")]))
    model = fit_boosted_trees(
        train_df, "label", BoostingConfig(trees=6, depth=2, min_gain=0.01)
    )
    for x, y, predicted in (
        train_df.select("x", "y", model.probability()).distinct().collect()
    ):
        assert predicted == pytest.approx(true_probability(x, y), abs=0.02)


def test_classifies_unseen_hosts_by_lexical_features_and_suffix(spark):
    model = fit_url_model(
        make_df(spark, LABELLED_URL_SCHEMA, make_labelled_urls(1)),
        BoostingConfig(trees=4),
    )
    held_out_rows = make_labelled_urls(2)
    classified_df = classify_urls(
        make_df(spark, LABELLED_URL_SCHEMA, held_out_rows), model
    )
    assert not uses_python_udf(classified_df)
    is_correct = [
        (row.verdict == "block") == held_out_rows[row.page_id][2]
        for row in classified_df.collect()
    ]
    assert sum(is_correct) >= 0.98 * len(held_out_rows)


def test_generates_seed_labels(spark):
    urls = [
        "x://best-casino.org/fr/",
        "x://roads.org/fr/",
        "x://a.net/",
        "x://a.com/ads",
    ]
    labels = generate_seed_labels(
        make_df(spark, "url string", zip([*urls, None])), URL_RULES
    )
    assert_same_rows(labels, [(urls[0], True), (urls[1], False)])


def test_handles_edge_case_rows_with_uninformative_model(spark):
    rows = [(1, None, True)] * 2 + [
        (None, "", None),
        (2, "x://a.net/" + "é1" * 10**5, None),
    ]
    pages = with_conflicting_columns(
        make_df(spark, LABELLED_URL_SCHEMA, rows), "risk", "bins", "top", "verdict"
    )
    model = fit_url_model(pages)
    classified_df = classify_urls(pages, model, URL_RULES).select(
        "page_id", "verdict", "risk"
    )
    assert_same_rows(
        classified_df,
        [(1, "allow", 0.5)] * 2 + [(None, "allow", 0.5), (2, "block", 0.5)],
    )
    assert classify_urls(pages.limit(0), model).isEmpty()
