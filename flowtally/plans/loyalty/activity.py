"""Approximate distinct counts of active cards, using HyperLogLog to avoid storing card numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.times import epoch_millis_to_date, week_start
from flowtally.plans.invoices.records import decode_invoices
from flowtally.sources.tables import stream_table
from flowtally.streaming.replay import run_replay
from flowtally.streaming.sinks import upsert_changes
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import KeyedTable

STORE_WEEK_KEYS = ("store_id", "week_start")

# 2^13 HyperLogLog registers: at most 8 KiB per sketch, with a standard error of about 1.2%.
_HLL_PRECISION_BITS = 13


def build_card_sketches(invoices: DataFrame) -> DataFrame:
    """Count ``messages`` with a card and build an HLL ``sketch`` of the cards per store and week."""
    week = week_start(epoch_millis_to_date(col("created_time"))).alias("week_start")
    # Hash the card number first, because HLL sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_card_no"), _HLL_PRECISION_BITS)
    visits = invoices.select("store_id", week, "customer_card_no").dropna()
    return visits.groupBy(*STORE_WEEK_KEYS).agg(
        count("*").alias("messages"), sketch.alias("sketch")
    )


def start_card_sketches(
    messages: DataFrame, output: str, spec: StreamSpec
) -> StreamingQuery:
    """Upsert distinct-card sketches into a table keyed by store and week."""
    invoices = decode_invoices(
        messages, ["store_id", "created_time", "customer_card_no"]
    )
    return upsert_changes(build_card_sketches(invoices), output, spec, STORE_WEEK_KEYS)


def active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards over a store/week cube. Null keys mark subtotals and the grand total."""
    return sketches.cube(*STORE_WEEK_KEYS).agg(
        F.sum("messages").alias("messages"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("active_cards"),
    )


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cards in the invoice topic, by store and week."""
    output = run_replay(
        start_card_sketches, stream_table(spark, data_dir, "invoice_messages")
    )
    return active_cards(KeyedTable(spark, output, STORE_WEEK_KEYS).read())
