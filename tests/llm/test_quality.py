"""The low-quality texts in this module are synthetic test data."""

import re
from collections import Counter
from random import Random

import pytest

from flowtally.llm.quality import (
    LabelingRule,
    fit_label_model,
    score_quality,
    compute_text_metrics,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, prose, uses_python_udf, with_conflicting_columns

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference_counts(spark):
    rng = Random(1)
    fragments = [
        "a ",
        "b ",
        "a ",
        "b\n",
        "\n",
        "\r\n",
        "\v",
        "\u00a0",
        "\x85",
        "😀",
        "<#>",
        " \n",
    ]
    texts = [
        None,
        "",
        " ",
        "a a a a a",
        "a a a a a a",
        "a " * 100_000,
        prose(rng, 50_000) * 2,
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 200))) for _ in range(300)
    ]
    metrics_df = compute_text_metrics(
        with_conflicting_columns(documents(spark, texts), "words", "lines", "n_words")
    )
    assert not uses_python_udf(metrics_df)
    expected = [(i, *reference_counts(text)) for i, text in enumerate(texts)]
    assert_same_rows(metrics_df.select("doc_id", *COUNT_COLUMNS), expected)


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = Random(2)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.75, "d": 0.9, "e": 0.55}
    rows = []
    for true_label in rng.choices([1, -1], [0.7, 0.3], k=20_000):
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies.values()
        ]
        rows.append([vote * (rng.random() < 0.7) for vote in votes])
    votes = make_df(spark, ", ".join(f"{name} int" for name in accuracies), rows)
    rules = [LabelingRule(name, f"{name} < 0", f"{name} > 0") for name in accuracies]
    model = fit_label_model(votes, rules)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.classes[1] == pytest.approx(0.7, abs=0.02)


def test_rejects_low_quality_text_but_tolerates_one_failing_rule(spark):
    rng = Random(3)
    clean_texts = [prose(rng, rng.randint(20, 200)) for _ in range(200)]
    without_full_stops = prose(rng, 300).replace(".", "")
    low_quality_texts = [
        corrupt(prose(rng, 80))
        for corrupt in (
            lambda t: t.upper().replace(" ", "!! "),
            lambda t: t.replace(" ", "$$$ "),
        )
        for _ in range(15)
    ]
    boundary_texts = [
        "a b c d e f g h i",
        *("ka " * 10 + prose(rng, n) for n in (39, 40)),
    ]
    texts = [
        *clean_texts,
        without_full_stops,
        *low_quality_texts,
        None,
        *boundary_texts,
    ]
    scored_rows = sorted(
        score_quality(
            with_conflicting_columns(documents(spark, texts), "kept")
        ).collect()
    )
    assert [row.kept for row in scored_rows] == [True] * 201 + [False] * 33 + [True]
    assert [row.base_failed for row in scored_rows] == [False] * 231 + [True] * 3 + [
        False
    ]


def test_handles_duplicate_rows_and_empty_input(spark):
    duplicated_df = make_df(
        spark, "doc_id long, text string", [(None, prose(Random(4), 60))] * 2
    )
    assert_same_rows(
        score_quality(duplicated_df).select("doc_id", "kept"), [(None, True)] * 2
    )
    assert score_quality(duplicated_df.limit(0)).isEmpty()
