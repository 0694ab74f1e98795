"""Soft domain classification using naive Bayes over hashed words, in native Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    count,
    exp,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    log,
    pmod,
    sqrt,
    transform,
    when,
    xxhash64,
)

from flowtally.llm.expressions import let, coalesce_empty, tokenize_words
from flowtally.llm.tables import collect_bounded
from flowtally.operators.joins import lookup
from flowtally.workspace import materialize, materialized

MAX_DOMAINS = 256
UNKNOWN_DOMAIN = "unknown"

_NUM_BUCKETS = 1 << 16
# Weight of the cross-domain average when smoothing each domain's word distribution.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainModel:
    """A fitted model. ``evidence`` holds each word ``bucket``'s log likelihood per domain."""

    domains: tuple[str, ...]
    evidence: DataFrame


def fit_domain_model(labelled_docs: DataFrame) -> DomainModel:
    """Fit the model on all words of the rows with a non-null ``text`` and ``domain``.

    The prior is uniform, regardless of how much labelled data each domain has. If there are no
    labelled words, the model has the single domain ``unknown``.
    """
    words = labelled_docs.filter(isnotnull("domain")).select("domain", _explode_words())
    counts = words.filter(isnotnull("word")).groupBy("domain", _word_bucket()).count()
    with materialized(counts, "domain-words") as counts:
        totals = collect_bounded(
            counts.groupBy("domain").sum("count"), MAX_DOMAINS, "domains"
        )
        totals = dict(totals) or {UNKNOWN_DOMAIN: 1}
        frequencies = [
            F.sum(when(col("domain") == domain, col("count")).otherwise(0)) / total
            for domain, total in totals.items()
        ]
        by_bucket = counts.groupBy("bucket").agg(array(*frequencies).alias("shares"))
        smoothing_term = _SMOOTHING * _sum_array(col("shares")) / len(totals)
        log_likelihoods = transform(
            "shares", lambda freq: log((1 - _SMOOTHING) * freq + smoothing_term)
        )
        evidence = by_bucket.select(
            "bucket", log_likelihoods.cast("array<float>").alias("evidence")
        )
        return DomainModel(tuple(totals), materialize(evidence, "domain-model"))


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return the word count ``n_tokens`` and domain ``posterior`` per ``doc_id`` and ``source``.

    Words are far from independent, so the log likelihood of n words is divided by sqrt(n). This
    keeps the posterior of short and mixed texts spread over several domains. A text with no known
    words gets a uniform posterior, and duplicate rows count as one longer document.
    """
    words = docs.select("doc_id", "source", _explode_words()).withColumn(
        "bucket", _word_bucket()
    )
    word_scores = lookup(
        words.drop("word"), model.evidence, "bucket", spread_by="doc_id"
    )
    log_likelihoods = [
        coalesce(F.sum(col("evidence")[k]), lit(0.0)) for k in range(len(model.domains))
    ]
    doc_scores = word_scores.groupBy("doc_id", "source").agg(
        count("bucket").alias("n_tokens"), array(*log_likelihoods).alias("evidence")
    )
    max_score = array_max("evidence")
    temperature = sqrt(greatest("n_tokens", lit(1)))
    weights = transform(
        "evidence", lambda score: exp((score - max_score) / temperature)
    )
    posterior = let(
        _sum_array(weights),
        lambda total: transform(weights, lambda weight: weight / total),
    )
    return doc_scores.select(
        "doc_id", "source", "n_tokens", posterior.alias("posterior")
    )


def _explode_words() -> Column:
    return explode_outer(tokenize_words(coalesce_empty("text"))).alias("word")


def _word_bucket() -> Column:
    return when(isnotnull("word"), pmod(xxhash64("word"), lit(_NUM_BUCKETS))).alias(
        "bucket"
    )


def _sum_array(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
