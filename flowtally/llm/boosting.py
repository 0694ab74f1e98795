"""Gradient-boosted trees for binary classification, trained by aggregation and scored in SQL.

Each tree level takes one aggregation, which sums the log-loss gradients and Hessians by node,
feature and bin. Only these histograms, whose size is independent of the row count, are collected.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    log2,
    posexplode,
)

from flowtally.operators.logistic import probability
from flowtally.workspace import materialized

# Log-scale bins, 16 per power of two: each is about 4% wide, and small counts are binned exactly.
_BINS_PER_DOUBLING = 16

_Histogram = list[tuple[int, float, float]]


@dataclass(frozen=True)
class BoostingConfig:
    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    l2: float = 1.0
    min_gain: float = 0.5


@dataclass
class Tree:
    """Binary tree rooted at node 1. A ``(feature, bin)`` split at n sends higher bins to 2n + 1."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def node_sql(self) -> str:
        return self._sql(1, str)

    def value_sql(self) -> str:
        return self._sql(1, lambda node: f"{self.values[node]:.9e}D")

    def _sql(self, node: int, render_leaf) -> str:
        if node not in self.splits:
            return render_leaf(node)
        feature, threshold_bin = self.splits[node]
        left = self._sql(2 * node, render_leaf)
        right = self._sql(2 * node + 1, render_leaf)
        return f"if(bins[{feature}] <= {threshold_bin}, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble over the ``bins`` column, with ``start`` as the initial log-odds."""

    start: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        margin = sum((expr(tree.value_sql()) for tree in self.trees), lit(self.start))
        return probability(margin)


def bin_features(features: Sequence[Column]) -> Column:
    """Discretize non-negative features into the log-scale array column ``bins``."""
    bins = [
        F.round(_BINS_PER_DOUBLING * log2(1 + value)).cast("int") for value in features
    ]
    return array(*bins).alias("bins")


def fit_boosted_trees(
    train_df: DataFrame, label_col: str, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Train on all rows to predict boolean ``label_col`` from ``bins``; predict 0.5 if empty."""
    counts_df = train_df.groupBy("bins").agg(
        count(label_col).alias("size"), count_if(label_col).alias("positives")
    )
    with materialized(counts_df, "boosting-examples") as bin_counts_df:
        total, positives = (
            n or 0 for n in bin_counts_df.agg(F.sum("size"), F.sum("positives")).first()
        )
        model = BoostedTrees(math.log((positives + 0.5) / (total - positives + 0.5)))
        for _ in range(config.trees):
            prob = col("chance")
            gradients_df = bin_counts_df.withColumn(
                "chance", model.probability()
            ).select(
                "bins",
                (col("size") * prob - col("positives")).alias("gradient"),
                (col("size") * prob * (1 - prob)).alias("curvature"),
            )
            tree = _grow_tree(gradients_df, config)
            if not tree.splits:
                break
            model = BoostedTrees(model.start, (*model.trees, tree))
        return model


def _grow_tree(gradients_df: DataFrame, config: BoostingConfig) -> Tree:
    tree, active_nodes = Tree(), [1]
    for _ in range(config.depth):
        histograms = _build_histograms(gradients_df, tree, active_nodes)
        active_nodes = []
        for node, feature_histograms in histograms.items():
            gain, split, child_sums = _find_best_split(feature_histograms, config.l2)
            if gain <= config.min_gain:
                continue
            tree.splits[node] = split
            for child, (gradient, hessian) in enumerate(child_sums, start=2 * node):
                tree.values[child] = (
                    -config.learning_rate * gradient / (hessian + config.l2)
                )
                active_nodes.append(child)
        if not active_nodes:
            break
    return tree


def _build_histograms(
    gradients_df: DataFrame, tree: Tree, nodes: list[int]
) -> dict[int, dict[int, _Histogram]]:
    assigned_df = gradients_df.withColumn("node", expr(tree.node_sql())).filter(
        col("node").isin(nodes)
    )
    bin_stats_df = (
        assigned_df.select("*", posexplode("bins").alias("feature", "bin"))
        .groupBy("node", "feature", "bin")
        .agg(F.sum("gradient"), F.sum("curvature"))
    )
    histograms = defaultdict(lambda: defaultdict(list))
    for node, feature, *bin_stats in sorted(bin_stats_df.collect()):
        histograms[node][feature].append(tuple(bin_stats))
    return histograms


def _find_best_split(
    feature_histograms: dict[int, _Histogram], l2: float
) -> tuple[float, tuple, tuple]:
    """Return the best gain, its split and both child sums. Ties go to the first feature and bin."""

    def leaf_score(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + l2) / 2

    best = (0.0, (), ())
    for feature, histogram in feature_histograms.items():
        total = sum(stats[1] for stats in histogram), sum(
            stats[2] for stats in histogram
        )
        left = (0.0, 0.0)
        for threshold_bin, gradient, hessian in histogram[:-1]:
            left = (left[0] + gradient, left[1] + hessian)
            right = (total[0] - left[0], total[1] - left[1])
            gain = leaf_score(*left) + leaf_score(*right) - leaf_score(*total)
            # The tolerance keeps Spark's floating-point summation order from deciding ties.
            if gain > best[0] * (1 + 1e-9):
                best = (gain, (feature, threshold_bin), (left, right))
    return best
