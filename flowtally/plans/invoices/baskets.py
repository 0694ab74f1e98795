"""Market basket analysis: find items that are frequently bought together."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_set,
    explode,
    product,
)

from flowtally.operators.itemsets import frequent_itemsets
from flowtally.plans.invoices.records import explode_item_fields
from flowtally.sources.tables import read_table
from flowtally.workspace import materialized


def invoice_baskets(invoices: DataFrame) -> DataFrame:
    """Collect the distinct item codes per invoice number. The catalogue size bounds each basket."""
    item_codes = explode_item_fields(
        invoices, ["item_code"], keep=["invoice_number"]
    ).dropna()
    return item_codes.groupBy("invoice_number").agg(
        collect_set("item_code").alias("items")
    )


def find_co_purchased_items(
    invoices: DataFrame, min_baskets: int = 5, support_divisor: int = 500
) -> DataFrame:
    """Return the frequent itemsets of two or more items.

    An itemset must occur in at least ``min_baskets`` baskets and have a support of at least
    ``1 / support_divisor``. ``lift`` is the ratio of its observed support to the support expected
    if its items were independent.
    """
    with materialized(invoice_baskets(invoices).select("items"), "baskets") as baskets:
        basket_count = baskets.count()
        itemsets = frequent_itemsets(
            baskets, max(min_baskets, math.ceil(basket_count / support_divisor))
        )

    set_size = array_size("items")
    support = col("baskets") / basket_count
    exploded = itemsets.withColumn("item", explode("items"))
    return (
        exploded.filter(set_size > 1)
        .join(
            exploded.filter(set_size == 1).select("item", support.alias("item_share")),
            "item",
        )
        .groupBy("items", "baskets")
        .agg(product("item_share").alias("expected_share"))
        .select(
            array_join("items", ",").alias("item_codes"),
            set_size.alias("set_size"),
            "baskets",
            (support / col("expected_share")).alias("lift"),
        )
    )


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets of two or more items in the stored invoices."""
    return find_co_purchased_items(read_table(spark, data_dir, "invoices"))
