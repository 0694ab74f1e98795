"""Level-wise frequent itemset mining."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_size,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sort_array,
)

from flowtally.operators.joins import lookup
from flowtally.workspace import materialize, scratch_tables


def frequent_itemsets(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return each sorted itemset found in at least ``min_baskets`` baskets, with its support count.

    ``baskets`` must have an ``items`` array of distinct values. Each level keeps a projected
    database per frequent itemset: the suffixes (``rest``) of the baskets that contain it, with
    identical suffixes merged. Items that do not form a frequent extension are pruned from the
    suffixes, so an infrequent itemset is never extended, regardless of basket size.
    """
    items_type = baskets.schema["items"].dataType
    projected_df = baskets.select(
        array().cast(items_type).alias("items"),
        sort_array("items").alias("rest"),
        lit(1).alias("baskets"),
    )
    extended_itemset = array_append("items", col("item")).alias("items")
    with scratch_tables(baskets.sparkSession, "itemsets") as materialize_temp:
        levels = []
        while not levels or not projected_df.isEmpty():
            candidates = projected_df.select(
                "items", explode("rest").alias("item"), "baskets"
            )
            support_df = candidates.groupBy("items", "item").agg(
                F.sum("baskets").alias("baskets")
            )
            levels.append(
                materialize_temp(support_df.filter(col("baskets") >= min_baskets))
            )

            # Extensions per itemset are bounded by total item occurrences / minimum support.
            extensions = (
                levels[-1].groupBy("items").agg(collect_list("item").alias("frequent"))
            )
            extendable_df = extensions.filter(array_size("frequent") > 1)
            pruned_df = lookup(
                projected_df, extendable_df, "items", spread_by="rest", how="inner"
            ).select(
                "items", array_intersect("rest", "frequent").alias("rest"), "baskets"
            )
            suffix = F.slice("rest", col("place") + 2, array_size("rest")).alias("rest")
            projected_df = materialize_temp(
                pruned_df.select("*", posexplode("rest").alias("place", "item"))
                .filter(col("place") + 1 < array_size("rest"))
                .groupBy(extended_itemset, suffix)
                .agg(F.sum("baskets").alias("baskets"))
            )
        return materialize(
            reduce(DataFrame.union, levels).select(extended_itemset, "baskets"),
            "itemsets",
        )
