"""Document quality scoring with weak supervision, in plain Spark SQL.

Each labeling rule checks one text metric and votes good or bad, or abstains. No labels are needed:
expectation-maximisation (Dawid and Skene, 1979) estimates each rule's vote distribution on good and
bad documents from the rules' agreement across the corpus. Documents are then scored by their
posterior probability of being good, so a single rule's false positive does not filter one out.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    col,
    exp,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flowtally.llm.expressions import WORD_PATTERN, let, coalesce_empty, tokenize_words
from flowtally.workspace import materialize

BAD, ABSTAIN, GOOD = 0, 1, 2
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_WINDOW_WORDS = 5
# Prior vote distribution per class (bad, good). Priors carry a pseudo-count of _PRIOR_DOCUMENTS.
_PRIOR_VOTES = np.array([[0.5, 0.25, 0.25], [0.02, 0.18, 0.8]])
_PRIOR_CLASSES = np.array([0.2, 0.8])
_PRIOR_DOCUMENTS = 10
_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelingRule:
    """Two SQL predicates on ``compute_text_metrics`` columns. Abstains if neither is true."""

    name: str
    bad_if: str
    good_if: str

    def vote(self) -> Column:
        return (
            when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabelingRule("symbols", "n_symbols > 0.3 * n_words", "n_symbols < 0.05 * n_words"),
    LabelingRule("signs", "n_signs > 0.15 * word_chars", "n_signs < 0.08 * word_chars"),
    LabelingRule(
        "letters", "n_letters < 0.4 * word_chars", "n_letters > 0.9 * word_chars"
    ),
    LabelingRule(
        "capitals", "n_capitals > 0.4 * n_letters", "n_capitals < 0.15 * n_letters"
    ),
    LabelingRule(
        "odd_words", "n_odd_words > 0.25 * n_words", "n_odd_words < 0.1 * n_words"
    ),
    LabelingRule(
        "word_length",
        "word_chars not between 2.5 * n_words and 12 * n_words",
        "word_chars between 3.5 * n_words and 7 * n_words",
    ),
    LabelingRule(
        "variety",
        "n_distinct_words < pow(n_words, 0.7)",
        "n_distinct_words > pow(n_words, 0.8)",
    ),
    LabelingRule(
        "repeats", "n_repeat_words > 0.4 * n_words", "n_repeat_words < 0.1 * n_words"
    ),
    LabelingRule("echoes", "n_echoes > 0.3 * n_words", "n_echoes < 0.1 * n_words"),
    LabelingRule(
        "repeated_lines",
        "n_dup_lines > 0.4 * n_lines",
        "n_dup_lines = 0 and n_lines > 2",
    ),
    LabelingRule(
        "sentences", "n_words > 100 * (n_sentences + 1)", "n_words < 40 * n_sentences"
    ),
    LabelingRule("length", "n_words < 5", "n_words >= 50"),
)


@dataclass(frozen=True)
class LabelModel:
    """Class priors (bad, good) in ``classes`` and vote distributions in ``votes[rule, class]``."""

    rules: Sequence[LabelingRule]
    classes: np.ndarray
    votes: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy when it does not abstain."""
        joint = self.votes * self.classes[:, None]
        correct_prob = joint[:, 0, BAD] + joint[:, 1, GOOD]
        coverage = 1 - joint[:, :, ABSTAIN].sum(axis=1)
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(self.rules, correct_prob / coverage)
        }

    def probability(self) -> Column:
        """Return the posterior probability that a text is good, given its metric columns."""
        log_likelihood_ratios = np.log(self.votes[:, 1] / self.votes[:, 0]).tolist()
        log_odds = lit(float(np.log(self.classes[1] / self.classes[0])))
        for rule, weights in zip(self.rules, log_likelihood_ratios):
            log_odds += lit(weights)[rule.vote()]
        return 1 / (1 + exp(-log_odds))


def score_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the text metrics, ``base_failed``, ``quality`` and ``kept`` for each row.

    Texts with fewer than ``MIN_WORDS`` words (including null and empty ones) or more than
    ``MAX_REPEAT_PERCENT`` percent repeated words fail regardless of the votes. Other texts are kept
    if their ``quality`` probability is at least ``min_probability``. Duplicate rows are each counted
    and returned, null IDs pass through, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    metrics_df = materialize(compute_text_metrics(docs), "text-measures")
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored_df = metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "quality": fit_label_model(metrics_df, rules).probability(),
        }
    )
    return scored_df.withColumn(
        "kept", ~base_failed & (col("quality") >= min_probability)
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute count metrics over each full text, using row-level expressions to avoid a shuffle.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line,
    ``n_repeat_words`` words covered by a repeated 5-gram, ``n_echoes`` words equal to the previous
    word, and ``n_odd_words`` words that consist only of non-alphanumeric characters or end in two
    such characters other than ordinary punctuation.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized_df = docs.select(
        "doc_id", coalesce_empty("text").alias("text")
    ).withColumns(
        {
            "words": transform(tokenize_words(text), lambda word: xxhash64(word)),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    metrics = {
        "n_words": size(words),
        "word_chars": length(regexp_replace(text, r"\s+", "")),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_echoes": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_signs": count_matches(r"[\p{P}\p{S}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_odd_words": count_matches(
            r"(?:\s[^\s\p{L}\p{N}]++|[^\s\p{L}\p{M}\p{N}.,;:)\"']{2})(?!\S)"
        ),
        "n_sentences": count_matches(r"[.?。](?!\S)"),
    }
    return tokenized_df.select(
        "doc_id", *[expr.cast("long").alias(name) for name, expr in metrics.items()]
    )


def fit_label_model(
    metrics_df: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> LabelModel:
    """Fit the label model to the metrics of all texts with expectation-maximisation.

    Spark aggregates the corpus to one count per vote pattern, at most ``3 ** len(rules)`` rows.
    These counts are sufficient statistics, so every iteration is exact.
    """
    vote_patterns = (
        metrics_df.groupBy(array(*[rule.vote() for rule in rules])).count().collect()
    )
    vote_patterns.sort()
    counts = np.array([count for _, count in vote_patterns])
    one_hot = np.eye(3)[
        np.array([votes for votes, _ in vote_patterns], int).reshape(-1, len(rules))
    ]
    class_probs = _PRIOR_CLASSES
    vote_probs = np.tile(_PRIOR_VOTES, (len(rules), 1, 1))
    for _ in range(_MAX_ITERATIONS):
        joint = class_probs * np.exp(
            np.einsum("brv,rcv->bc", one_hot, np.log(vote_probs))
        )
        expected_counts = counts[:, None] * _normalize(joint)
        class_probs = _normalize(
            expected_counts.sum(axis=0) + _PRIOR_DOCUMENTS * _PRIOR_CLASSES
        )
        vote_counts = (
            np.einsum("brv,bc->rcv", one_hot, expected_counts)
            + _PRIOR_DOCUMENTS * _PRIOR_VOTES
        )
        prev_vote_probs = vote_probs
        vote_probs = _normalize(vote_counts)
        if np.abs(vote_probs - prev_vote_probs).max() < _CONVERGENCE_TOLERANCE:
            break
    return LabelModel(rules, class_probs, vote_probs)


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Windows are compared by 64-bit hash."""

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def key_at(index: Column) -> Column:
            return get(sorted_windows, index)["key"]

        duplicates = F.filter(
            sorted_windows,
            lambda window, i: window["key"].isin(key_at(i - 1), key_at(i + 1)),
        )
        return sort_array(duplicates["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(keys: Column) -> Column:
        indexed_windows = transform(
            keys, lambda key, i: struct(key.alias("key"), i.alias("start"))
        )
        has_repeats = size(array_distinct(keys)) < size(keys)
        starts = let(sort_array(indexed_windows), find_repeat_starts)
        return when(has_repeats, let(starts, count_covered_words)).otherwise(0)

    num_windows = greatest(size(words) - _WINDOW_WORDS + 1, lit(0))
    shifted = [
        F.slice(words, offset + 1, num_windows) for offset in range(_WINDOW_WORDS)
    ]
    return let(
        transform(arrays_zip(*shifted), lambda window: xxhash64(window)),
        count_from_hashes,
    )
