"""Recommend new items to each loyalty card using collaborative filtering.

Spark's ALS fits non-negative latent factors (the ``taste`` column) to the card-item matrix.
Candidates are limited to the top items of each card's top factors, so the cost scales with the
number of purchases rather than cards times items. Factors and rankings stay in DataFrames throughout.
"""

import logging
from datetime import date
from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    unix_date,
)

from flowtally.operators.joins import lookup
from flowtally.operators.ranking import top_per_group
from flowtally.operators.running import with_row_numbers
from flowtally.plans.invoices.records import explode_item_fields
from flowtally.session import get_shuffle_partitions
from flowtally.sources.tables import read_table
from flowtally.streaming.tables import SnapshotTable
from flowtally.workspace import Materializer, new_workspace, scratch_tables

log = logging.getLogger(__name__)

CARD = "customer_card_no"
NUM_RECOMMENDATIONS = 10
NUM_FACTORS = 16
FACTORS_PER_CARD = 6
ITEMS_PER_FACTOR = 40

_PURCHASES_PER_BLOCK = 200_000


class PurchaseMatrix:
    """Card-item interaction matrix, with ``cards`` and ``items`` indexed by descending purchase count."""

    def __init__(self, purchases: DataFrame, materializer: Materializer):
        def build_index(key: str, id_col: str) -> DataFrame:
            counts = purchases.groupBy(key).count().withColumn("rarity", -col("count"))
            return materializer(
                with_row_numbers(counts, ["rarity", key], id_col, materializer).drop(
                    "rarity"
                )
            )

        self._store = materializer
        self.cards = build_index(CARD, "card")
        self.items = build_index("item_code", "item").drop("count")
        pairs = lookup(purchases, self.cards.drop("count"), CARD, spread_by="item_code")
        pairs = lookup(pairs, self.items, "item_code", spread_by="card")
        self.pairs = materializer(pairs.select("card", "item"))

    def most_bought(self) -> DataFrame:
        """Return the most popular items as zero-score candidates, enough to fill each card's list."""
        num_candidates = least(
            col("count") + NUM_RECOMMENDATIONS, lit(self.items.count())
        )
        item = explode(sequence(lit(1), num_candidates)).alias("item")
        return self.cards.select("card", item, lit(0.0).alias("score"))

    def by_taste(self) -> DataFrame:
        """Return ALS candidates, scored per latent factor as the card weight times the item weight."""
        num_pairs = self.pairs.count()
        if not num_pairs:
            return self.most_bought()
        num_blocks = min(
            get_shuffle_partitions(self.pairs.sparkSession),
            2 + num_pairs // _PURCHASES_PER_BLOCK,
        )
        model = ALS(
            rank=NUM_FACTORS,
            maxIter=8,
            regParam=0.3,
            alpha=3.0,
            implicitPrefs=True,
            nonnegative=True,
            userCol="card",
            numUserBlocks=num_blocks,
            numItemBlocks=num_blocks,
            seed=1,
        ).fit(self.pairs.withColumn("rating", lit(1.0)))

        def select_top_weights(
            factors: DataFrame, id_col: str, group_col: str, limit: int
        ) -> DataFrame:
            weights = factors.select(col("id").cast("long"), posexplode("features"))
            positive = weights.toDF(id_col, "taste", f"in_{id_col}").filter(
                f"in_{id_col} > 0"
            )
            order = [desc(f"in_{id_col}"), id_col, "taste"]
            return self._store(
                top_per_group(positive, [group_col], order, limit, "rank").drop("rank")
            )

        card_weights = select_top_weights(
            model.userFactors, "card", "card", FACTORS_PER_CARD
        )
        item_weights = select_top_weights(
            model.itemFactors, "item", "taste", ITEMS_PER_FACTOR
        )
        item_list = collect_list(struct("item", "in_item")).alias("shelf")
        items_by_factor = item_weights.groupBy("taste").agg(item_list)
        candidates = lookup(
            card_weights, items_by_factor, "taste", spread_by="card"
        ).select("*", inline("shelf"))
        return candidates.select(
            "card", "item", (col("in_card") * col("in_item")).alias("score")
        )

    def best_new(self, candidates: DataFrame) -> DataFrame:
        """Return each card's top candidates, excluding purchased items and breaking ties by popularity."""
        purchased = self.pairs.withColumn("score", lit(float("-inf")))
        scores = (
            candidates.union(purchased)
            .groupBy("card", "item")
            .agg(F.sum("score").alias("score"))
        )
        order = [desc("score"), "item"]
        top_items = top_per_group(
            scores.filter("score >= 0"),
            ["card"],
            order,
            NUM_RECOMMENDATIONS,
            "item_rank",
        )
        recommendations = lookup(top_items, self.items, "item", spread_by="card").join(
            self.cards, "card"
        )
        return recommendations.select(CARD, "item_rank", "item_code")


def count_hits(holdout: DataFrame, **methods: DataFrame) -> DataFrame:
    """Count each method's recommendations and how many of them appear in the holdout purchases."""
    labelled_dfs = [
        df.withColumn("method", lit(method)) for method, df in methods.items()
    ]
    return (
        reduce(DataFrame.union, labelled_dfs)
        .join(holdout.withColumn("bought", lit(True)), [CARD, "item_code"], "left")
        .groupBy("method")
        .agg(count("*").alias("suggestions"), count("bought").alias("hits"))
    )


def build_recommendations(
    invoices: DataFrame, output: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Train on the purchases before ``cutoff`` and evaluate on the remaining ones.

    Writes and returns the tables ``<output>/suggestions`` and ``<output>/hits``. The latter compares
    the model with a popularity baseline, which is also the fallback when a card has too few candidates.
    """
    spark = invoices.sparkSession
    suggestions = SnapshotTable(spark, f"{output}/suggestions")
    hits = SnapshotTable(spark, f"{output}/hits")
    is_before_cutoff = (
        col("created_time") < unix_date(lit(cutoff)).cast("bigint") * 86_400_000
    )
    with scratch_tables(spark, "purchases") as materializer:
        purchases = explode_item_fields(
            invoices, ["item_code"], keep=[CARD, is_before_cutoff.alias("is_early")]
        )
        purchases = materializer(purchases.dropna().distinct())
        matrix = PurchaseMatrix(
            purchases.filter("is_early").drop("is_early"), materializer
        )
        popular = matrix.most_bought()
        suggestions.replace(matrix.best_new(matrix.by_taste().union(popular)))
        methods = {
            "tastes": suggestions.read(),
            "most_bought": matrix.best_new(popular),
        }
        hits.replace(count_hits(purchases.filter("not is_early"), **methods))
    log.info(
        "hits after %s: %s",
        cutoff,
        dict(hits.read().select("method", "hits").collect()),
    )
    return suggestions.read(), hits.read()


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 5)
) -> DataFrame:
    """Recommend ten new items per card, training on the stored invoices before ``cutoff``."""
    output = str(new_workspace(spark, "recommendations"))
    suggestions, _ = build_recommendations(
        read_table(spark, data_dir, "invoices"), output, cutoff
    )
    return suggestions
