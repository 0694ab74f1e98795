"""Households: groups of cards that are linked by delivery contact numbers and may pool points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, nullif

from flowtally.operators.components import connected_components
from flowtally.operators.running import with_group_totals
from flowtally.sources.tables import read_table
from flowtally.workspace import materialize


def assign_households(invoices: DataFrame) -> DataFrame:
    """Return each card with its household ID (the smallest card number) and household size.

    Cards sharing a contact number are linked to the smallest of them, the anchor, rather than
    pairwise. A placeholder number shared by many cards therefore adds only one edge per card.
    """
    card, anchor = col("card"), col("anchor")
    contact = nullif(col("delivery_address.contact_number"), lit("")).alias("contact")
    card_contacts = invoices.select(
        col("customer_card_no").alias("card"), contact
    ).dropna(subset="card")
    cards_with_anchors = with_group_totals(
        card_contacts.dropna().distinct(),
        ["contact"],
        spread_by="card",
        minimums={"anchor": "card"},
    )
    edges = materialize(cards_with_anchors.drop("contact"), "card-links")
    components = connected_components(
        edges.filter(card != anchor).toDF("source", "target")
    )

    cards = (
        edges.unionByName(card_contacts.select(card), allowMissingColumns=True)
        .groupBy(card)
        .agg(count_if(card == anchor).alias("anchored_contacts"))
        .join(components.toDF("card", "component"), "card", "left")
        .withColumn("component", coalesce("component", card))
    )
    cards_with_households = with_group_totals(
        materialize(cards, "card-components"),
        ["component"],
        spread_by="card",
        sums={"household_cards": lit(1), "household_contacts": "anchored_contacts"},
        minimums={"household_id": "card"},
    )
    return cards_with_households.select(
        card.alias("customer_card_no"),
        "household_id",
        "household_cards",
        "household_contacts",
    )


def card_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the household of every card in the stored invoices."""
    return assign_households(read_table(spark, data_dir, "invoices"))
