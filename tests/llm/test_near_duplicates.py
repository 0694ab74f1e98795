from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from flowtally.llm import near_duplicates, probminhash
from flowtally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    prose,
    with_conflicting_columns,
    replace_random_words,
    words,
)


def probability_jaccard(left: str, right: str, width: int = 5) -> Fraction:
    x, y = (
        Counter(zip(*[text.split()[i:] for i in range(width)]))
        for text in (left, right)
    )
    if max((x | y).values()) == 1:
        return Fraction(len(x & y), len(x | y))
    sums = [
        sum(max(Fraction(x[j], x[i]), Fraction(y[j], y[i])) for j in x | y)
        for i in x & y
    ]
    return sum(1 / total for total in sums)


def brute_force_clusters(texts: list[str]) -> list[tuple[int, int]]:
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if probability_jaccard(texts[i], texts[j]) >= Fraction(4, 5):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return list(enumerate(labels))


@pytest.mark.parametrize("seed", range(5))
def test_exact_and_estimated_similarity_match_probability_jaccard(seed):
    rng = Random(seed)
    texts = [" ".join(rng.choices(letters, k=60)) for letters in ("aaabcde", "abbbcdf")]
    shingles = probminhash.weighted_shingles(texts, 1)
    expected = float(probability_jaccard(*texts, width=1))
    assert probminhash.exact_similarity(shingles, 0, 1) == pytest.approx(expected)
    left_signature, right_signature = probminhash.compute_signatures(shingles, 8192)
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.02
    )


def test_signatures_are_independent_of_batching():
    rng = Random(1)
    texts = ["", "ka", prose(rng, 30), prose(rng, 40_000)]
    batched = probminhash.compute_signatures(
        probminhash.weighted_shingles(texts, 5), 144
    )
    unbatched = [
        probminhash.compute_signatures(probminhash.weighted_shingles([t], 5), 144)
        for t in texts
    ]
    assert np.array_equal(batched, np.concatenate(unbatched))


@pytest.mark.side_by_side
@pytest.mark.parametrize("block_bytes", [1 << 20, 5000])
def test_clusters_match_brute_force_for_any_block_size(spark, block_bytes):
    rng = Random(2)
    base, chain = words(rng, 120), [words(rng, 100)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 1))
    variants = [replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(70)]
    near_copies = [replace_random_words(rng, text, 1) for text in variants[:20]]
    texts = [
        " ".join(text) for text in variants + near_copies + chain + [chain[5]] * 40
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 10 < len({label for _, label in expected}) < 70
    clusters_df = duplicate_classes(
        documents(spark, texts), SimilarityConfig(block_bytes=block_bytes)
    )
    assert_same_rows(clusters_df, expected)


def test_texts_sharing_only_a_passage_skip_second_pass(spark, monkeypatch):
    rng = Random(4)
    grid_row_counts = []
    original_grid = near_duplicates._grid
    passage = prose(rng, 90)
    docs = documents(spark, [f"{passage} {prose(rng, 30)}" for _ in range(60)])
    monkeypatch.setattr(
        near_duplicates,
        "_grid",
        lambda df: grid_row_counts.append(df.count()) or original_grid(df),
    )
    assert_same_rows(
        duplicate_classes(docs, SimilarityConfig(block_bytes=5000)),
        enumerate(range(60)),
    )
    assert grid_row_counts == [0]


def test_deduplicates_edge_case_rows_and_pair_at_exact_threshold(spark):
    rng = Random(3)
    long_doc = words(rng, 200_000)
    boundary_doc = words(rng, 54)
    texts = [None, "", " \n", "Two words", "two\tWORDS ", "two words more"]
    texts += [
        " ".join(text) for text in (long_doc, replace_random_words(rng, long_doc, 100))
    ]
    texts += [
        " ".join(text) for text in (boundary_doc, boundary_doc[:44], boundary_doc[11:])
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "class_id", "row", "rank"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df, [(i, texts[i], *["clash"] * 3) for i in (0, 3, 5, 6, 8, 10)]
    )


def test_handles_empty_input(spark):
    assert duplicate_classes(documents(spark, [])).isEmpty()
