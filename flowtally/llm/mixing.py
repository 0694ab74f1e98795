"""Resampling a corpus to target domain and source weights, in plain Spark SQL.

A document belongs to each domain in proportion to its posterior probability, and to exactly one
source. Every document gets a sampling rate, its expected number of copies. The rates minimise the
squared errors between the groups' expected and target token counts, each weighted by the inverse of
its group's size, subject to all rates being non-negative.

The minimum is found by projected gradient descent. The rates are never collected to the driver: each
step aggregates the expected tokens by group, then updates every rate from those totals. Per-source
updates are inlined as literals when there are few sources, and joined to the rows otherwise.
"""

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    zip_with,
)

from flowtally.llm.domains import DomainModel, domain_posteriors
from flowtally.llm.expressions import deterministic_uniform
from flowtally.llm.tables import job_steps
from flowtally.operators.joins import lookup
from flowtally.workspace import Materializer, materialize

log = logging.getLogger(__name__)

MAX_COLLECTED_SOURCES = 4096

TokenCounts = Mapping[str | None, float]
Weights = TokenCounts | Callable[[TokenCounts], TokenCounts]

_STEPS_PER_CHECKPOINT = 8
_GROUP_SCHEMA = pa.schema(
    {"facet": "string", "name": "string", "wanted": "double", "expected": "double"}
)


@dataclass(frozen=True)
class _TemperedWeights:
    exponent: float

    def __call__(self, tokens: TokenCounts) -> TokenCounts:
        return {name: size**self.exponent for name, size in tokens.items() if size >= 1}


def tempered_weights(exponent: float) -> Callable[[TokenCounts], TokenCounts]:
    """Return a function that weights each group by its token count raised to ``exponent``.

    An exponent of 1 keeps the current proportions, and 0 gives uniform weights.
    """
    return _TemperedWeights(exponent)


@dataclass(frozen=True)
class MixtureTargets:
    """Target weights, given by group name or as a function of the groups' current token counts.

    Weights are relative. A group without a weight has a target of zero, and the weight of an empty
    group is ignored. Sources are unconstrained if ``sources`` is None. ``tokens`` is the size of the
    mixture and defaults to the corpus size. ``max_rate`` caps the oversampling of small groups.
    Gradient descent stops when every group is within the relative ``tolerance`` of its target or has
    stalled, or after ``max_steps``. Any weight function other than ``tempered_weights`` runs on the
    driver with the token counts of all groups.
    """

    domains: Weights
    sources: Weights | None = None
    tokens: float | None = None
    max_rate: float = math.inf
    tolerance: float = 1e-3
    max_steps: int = 200


@dataclass(frozen=True)
class Mixture:
    """The sampling ``rate`` of each document, with ``expected`` and target (``wanted``) token counts.

    ``groups`` holds both counts per ``facet`` (domain or source) and ``name``; the two properties
    collect them to the driver. The counts differ when ``max_rate`` caps a group, when targets
    conflict, or when no documents distinguish the groups.
    """

    rates: DataFrame
    groups: DataFrame

    @property
    def wanted(self) -> dict[tuple[str, str | None], float]:
        return {
            (group.facet, group.name): group.wanted for group in self.groups.collect()
        }

    @property
    def expected(self) -> dict[tuple[str, str | None], float]:
        return {
            (group.facet, group.name): group.expected for group in self.groups.collect()
        }


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    targets: MixtureTargets,
    max_collected: int = MAX_COLLECTED_SOURCES,
) -> Mixture:
    """Fit sampling rates and add them to the ``domain_posteriors`` rows, one per id and source.

    A null source is treated as a separate source, and a text without words has rate 0. Identical
    documents get the same rate. Columns other than ``doc_id``, ``source`` and ``text`` are ignored.
    A warning is logged for each group that misses its target. With more than ``max_collected``
    sources, the per-source totals stay in a DataFrame; the result is the same either way.
    """
    with job_steps(docs.sparkSession, "mixing") as checkpoint:
        df, sources = (
            checkpoint(domain_posteriors(docs, model)).withColumn("rate", lit(1.0)),
            [],
        )
        if targets.sources is not None:
            sources_df = (
                df.select("source")
                .distinct()
                .orderBy("source")
                .limit(max_collected + 1)
            )
            sources = [row.source for row in sources_df.collect()]
        if len(sources) <= max_collected:
            df, groups = _fit_with_collected_sources(
                df, model, sources, targets, checkpoint
            )
        else:
            df, groups = _fit_with_joined_sources(df, model, targets, checkpoint)

        rate = when(col("n_tokens") > 0, col("rate")).otherwise(0.0)
        rates = materialize(df.withColumn("rate", rate), "mixing-rates")
    off_target_df = groups.filter(~_is_within_tolerance(targets)).select(
        "facet", "name", "wanted", "expected"
    )
    for group in off_target_df.toLocalIterator():
        log.warning(
            "%s %r misses its target: %.1f tokens wanted, %.1f expected", *group
        )
    return Mixture(rates, groups)


def with_copy_counts(rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies`` by stochastically rounding ``rate``, using a seeded hash of ``doc_id``."""
    return rates.withColumn(
        "copies", floor(col("rate") + deterministic_uniform("doc_id", seed))
    )


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Repeat each row of ``docs`` by its sampled copy count, adding a 1-based ``copy`` index."""
    join_key = struct("doc_id", "source").alias("key")
    copy_counts = (
        with_copy_counts(mixture.rates, seed)
        .filter("copies > 0")
        .select(join_key, "copies")
    )
    joined_df = (
        docs.drop("copy")
        .select(join_key, struct("*").alias("row"))
        .join(copy_counts, "key")
    )
    return joined_df.select("row.*", explode(sequence(lit(1), "copies")).alias("copy"))


def _fit_with_collected_sources(
    df: DataFrame,
    model: DomainModel,
    sources: list[str | None],
    targets: MixtureTargets,
    checkpoint: Materializer,
) -> tuple[DataFrame, DataFrame]:
    facets = {"domain": (model.domains, targets.domains)}
    source_index = lit(0)
    if targets.sources is not None:
        sources = [None, *(source for source in sources if source is not None)]
        facets["source"] = (sources, targets.sources)
        position = array_position(lit(sources).cast("array<string>"), col("source"))
        source_index = coalesce(position - 1, lit(0)).cast("int")
    df = df.withColumn("number", source_index)

    groups = [(facet, name) for facet, (names, _) in facets.items() for name in names]
    num_domains = len(model.domains)
    sizes = _expected_tokens(df, num_domains, len(groups))
    budget = sizes[:num_domains].sum() if targets.tokens is None else targets.tokens
    shares = map(
        _normalize_weights, *zip(*facets.values()), np.split(sizes, [num_domains])
    )
    target_tokens = budget * np.concatenate(list(shares))
    df, expected = _run_gradient_descent(
        df, sizes, target_tokens, num_domains, targets, checkpoint
    )
    summary = pa.table([*zip(*groups), target_tokens, expected], schema=_GROUP_SCHEMA)
    return df.drop("number"), df.sparkSession.createDataFrame(summary)


def _fit_with_joined_sources(
    df: DataFrame, model: DomainModel, targets: MixtureTargets, checkpoint: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Run the steps of ``_run_gradient_descent`` with the per-source totals in a DataFrame.

    Only the domain totals are collected to the driver.
    """
    domain_ids = range(len(model.domains))

    def sum_by_source(df: DataFrame) -> DataFrame:
        tokens = col("n_tokens") * col("rate")
        domain_tokens = array(
            *[F.sum(tokens * col("posterior")[k]) for k in domain_ids]
        )
        return df.groupBy("key").agg(
            F.sum(tokens).alias("expected"), domain_tokens.alias("parts")
        )

    def sum_by_domain(sources_df: DataFrame) -> np.ndarray:
        return np.array(
            sources_df.agg(*[F.sum(col("parts")[k]) for k in domain_ids]).first()
        )

    # Wrap the source in a struct to make the join key null-safe.
    df = df.withColumn("key", struct("source"))
    sources_df = checkpoint(sum_by_source(df))
    expected = sizes = sum_by_domain(sources_df)
    budget = float(sizes.sum() if targets.tokens is None else targets.tokens)
    target_tokens = budget * _normalize_weights(model.domains, targets.domains, sizes)
    scale = np.maximum(sizes, 1)
    sources_df = _with_shares(sources_df, targets.sources).withColumns(
        {"wanted": budget * col("share"), "scale": greatest("expected", lit(1.0))}
    )

    step_size = _step_size(has_sources=True)
    source_update = (
        step_size * (col("wanted") - col("expected")) / col("scale")
    ).alias("push")
    change = F.abs(col("expected") - col("previous"))
    is_unconverged = ~_is_within_tolerance(targets) & (
        change > targets.tolerance * col("scale") / 100
    )
    for _ in range(targets.max_steps):
        joined_df = lookup(
            df, sources_df.select("key", source_update), "key", spread_by="doc_id"
        )
        rate = _next_rate(
            (step_size * (target_tokens - expected) / scale).tolist(),
            joined_df.push,
            targets,
        )
        df = checkpoint(joined_df.withColumn("rate", rate).drop("push"))
        previous_df = sources_df.select(
            "key", "wanted", "scale", col("expected").alias("previous")
        )
        sources_df = checkpoint(sum_by_source(df).join(previous_df, "key"))
        previous = expected
        expected = sum_by_domain(sources_df)
        domains_converged = _has_converged(
            expected, previous, target_tokens, scale, targets
        )
        if domains_converged and sources_df.filter(is_unconverged).isEmpty():
            break

    summary = pa.table(
        [["domain"] * len(domain_ids), model.domains, target_tokens, expected],
        schema=_GROUP_SCHEMA,
    )
    groups = df.sparkSession.createDataFrame(summary).union(
        sources_df.select(lit("source"), "key.source", "wanted", "expected")
    )
    return df.drop("key"), materialize(groups, "mixing-groups")


def _with_shares(sources_df: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's normalised weight as ``share``; the DataFrame form of ``_normalize_weights``."""
    size = col("expected")
    if isinstance(weights, _TemperedWeights):
        weighted_df = sources_df.withColumn(
            "weight", F.pow(size, float(weights.exponent))
        )
    else:
        if callable(weights):
            weights = weights(dict(sources_df.select("key.source", size).collect()))
        _validate_weights(weights)
        columns = [
            pa.array(list(weights), "string"),
            pa.array(list(weights.values()), "double"),
        ]
        lookup_df = sources_df.sparkSession.createDataFrame(
            pa.table(columns, ["source", "weight"])
        )
        lookup_df = lookup_df.select(struct("source").alias("key"), "weight")
        weighted_df = sources_df.join(lookup_df, "key", "left")
    weight = coalesce(when(size >= 1, col("weight")), lit(0.0))
    return weighted_df.withColumn(
        "share", weight / (weighted_df.agg(F.sum(weight)).first()[0] or 1)
    )


def _validate_weights(weights: TokenCounts) -> None:
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")


def _normalize_weights(
    names: list[str | None], weights: Weights, sizes: np.ndarray
) -> np.ndarray:
    resolved_weights = (
        weights(dict(zip(names, sizes.tolist()))) if callable(weights) else weights
    )
    _validate_weights(resolved_weights)
    values = np.array([resolved_weights.get(name, 0.0) for name in names]) * (
        sizes >= 1
    )
    return values / (values.sum() or 1)


def _run_gradient_descent(
    df: DataFrame,
    sizes: np.ndarray,
    target_tokens: np.ndarray,
    num_domains: int,
    targets: MixtureTargets,
    checkpoint: Materializer,
) -> tuple[DataFrame, np.ndarray]:
    step_size = _step_size(len(sizes) > num_domains)
    scale = np.maximum(sizes, 1)
    expected = sizes
    for step in range(1, targets.max_steps + 1):
        updates = (step_size * (target_tokens - expected) / scale).tolist()
        source_update = lit(updates[num_domains:] or [0.0])[col("number")]
        df = df.withColumn(
            "rate", _next_rate(updates[:num_domains], source_update, targets)
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            df = checkpoint(df)
        previous = expected
        expected = _expected_tokens(df, num_domains, len(sizes))
        if _has_converged(expected, previous, target_tokens, scale, targets):
            break
    return df, expected


def _step_size(has_sources: bool) -> float:
    """Return a stable step size, given that token-weighted curvature is at most the number of facets."""
    return 2 / (2 + has_sources)


def _next_rate(
    domain_updates: list[float], source_update: Column, targets: MixtureTargets
) -> Column:
    weighted_updates = zip_with(
        "posterior", lit(domain_updates), lambda p, update: p * update
    )
    unclipped_rate = aggregate(
        weighted_updates, col("rate") + source_update, lambda acc, x: acc + x
    )
    return least(greatest(unclipped_rate, lit(0.0)), lit(float(targets.max_rate)))


def _is_within_tolerance(targets: MixtureTargets) -> Column:
    return F.abs(col("expected") - col("wanted")) <= targets.tolerance * col("wanted")


def _has_converged(
    expected: np.ndarray,
    previous: np.ndarray,
    target_tokens: np.ndarray,
    scale: np.ndarray,
    targets: MixtureTargets,
) -> bool:
    is_on_target = np.abs(expected - target_tokens) <= targets.tolerance * target_tokens
    is_stalled = np.abs(expected - previous) <= targets.tolerance * scale / 100
    return (is_on_target | is_stalled).all()


def _expected_tokens(df: DataFrame, num_domains: int, num_groups: int) -> np.ndarray:
    """Return the expected token count of each domain, followed by that of each source."""
    exploded_df = df.select(
        "number", "n_tokens", "rate", posexplode("posterior").alias("k", "p")
    )
    totals_df = exploded_df.groupBy("k", "number").agg(
        F.sum(col("n_tokens") * col("rate") * col("p"))
    )
    token_matrix = np.zeros((num_domains, max(num_groups - num_domains, 1)))
    for domain, source, tokens in totals_df.collect():
        token_matrix[domain, source] = tokens
    return np.concatenate([token_matrix.sum(axis=1), token_matrix.sum(axis=0)])[
        :num_groups
    ]
