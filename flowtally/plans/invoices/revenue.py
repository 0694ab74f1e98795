"""Revenue aggregations by store and time, by delivery area and by item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    get,
    grouping,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    try_add,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.logic import any_of
from flowtally.functions.numbers import array_sum, sum_or_zero
from flowtally.functions.times import (
    epoch_millis_to_date,
    from_epoch_millis,
    month_start,
)
from flowtally.operators.ranking import top_per_group
from flowtally.operators.windows import totals_by_window
from flowtally.plans.invoices.audit import TAX_RATES
from flowtally.plans.invoices.records import (
    HOME_DELIVERY,
    decode_invoices,
    explode_item_fields,
)
from flowtally.sources.tables import read_table, stream_table
from flowtally.streaming.progress import ACCEPTED, UNTIMED, observe_status_counts
from flowtally.streaming.replay import run_replay
from flowtally.streaming.sinks import upsert_changes
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import KeyedTable

STORE_WINDOW_KEYS = ("store_id", "window_start")
AREA_COLUMNS = ("state", "city", "pin_code")


def compute_window_revenue(invoices: DataFrame, width: str = "15 minutes") -> DataFrame:
    """Aggregate revenue per store and creation-time window, split by payment method.

    Invoices whose time is null, or whose window would overflow the timestamp range, are counted as
    ``untimed``.
    """
    method = col("payment_method")
    amount = col("total_amount")
    payment_conditions = {
        "cash_amount": method == "CASH",
        "card_amount": method == "CARD",
        "other_amount": method.isNull() | ~method.isin("CASH", "CARD"),
    }
    aggregations = [
        count("*").alias("invoice_count"),
        *[
            sum_or_zero(when(condition, amount)).alias(name)
            for name, condition in payment_conditions.items()
        ],
    ]
    event_time = from_epoch_millis(col("created_time"))
    interval = expr(f"INTERVAL {width}")
    has_valid_window = (
        try_add(event_time, interval).isNotNull()
        & try_add(event_time, -interval).isNotNull()
    )
    sales = invoices.withColumn("sale_time", when(has_valid_window, event_time))
    observed_sales = observe_status_counts(
        sales, when(isnull("sale_time"), UNTIMED).otherwise(ACCEPTED)
    )
    return totals_by_window(
        observed_sales, "sale_time", aggregations, width=width, keys=["store_id"]
    )


def start_window_revenue(
    messages: DataFrame, output: str, spec: StreamSpec, *, width: str = "15 minutes"
) -> StreamingQuery:
    """Upsert revenue by payment method into a table keyed by store and window."""
    required_columns = ["store_id", "created_time", "payment_method", "total_amount"]
    revenue = compute_window_revenue(decode_invoices(messages, required_columns), width)
    return upsert_changes(revenue, output, spec, STORE_WINDOW_KEYS)


def compute_daily_tax(invoices: DataFrame) -> DataFrame:
    """Sum reported revenue and taxes per store and day, after removing exact duplicate invoices."""
    sale_date = epoch_millis_to_date(col("created_time")).alias("sale_date")
    row_hash = unhex(sha2(to_json(struct("*")), 256))
    return (
        invoices.select(row_hash, "store_id", sale_date, "total_amount", *TAX_RATES)
        .distinct()
        .groupBy("store_id", "sale_date")
        .agg(
            count("*").alias("invoice_count"),
            count_if(col("total_amount") < 0).alias("refunds"),
            count_if(any_of(map(isnull, TAX_RATES))).alias("untaxed_invoices"),
            *[sum_or_zero(name).alias(name) for name in ("total_amount", *TAX_RATES)],
        )
    )


def compute_area_totals(invoices: DataFrame) -> DataFrame:
    """Roll up home-delivered line items by postal code, city, state and grand total.

    ``area_level`` identifies the grouping level. Item arrays are summed without exploding them, so
    the four-level rollup expands invoice rows rather than line-item rows.
    """
    deliveries = invoices.filter(col("delivery_type") == HOME_DELIVERY).select(
        "invoice_number",
        *[f"delivery_address.{name}" for name in AREA_COLUMNS],
        array_size(array_compact("invoice_line_items")).alias("item_rows"),
        array_sum(col("invoice_line_items.item_qty"), "bigint").alias("units"),
        array_sum(col("invoice_line_items.total_value"), "double").alias("revenue"),
    )
    rollup_depth = sum(grouping(name) for name in AREA_COLUMNS)
    area_level = get(lit(["pin", "city", "state", "all"]), rollup_depth)
    return (
        deliveries.filter(col("item_rows") > 0)
        .rollup(*AREA_COLUMNS)
        .agg(
            area_level.alias("area_level"),
            F.sum("item_rows").alias("item_rows"),
            sum_or_zero("units").alias("units"),
            sum_or_zero("revenue").alias("revenue"),
            count_distinct("invoice_number").alias("invoice_count"),
        )
        .select(
            "area_level",
            *AREA_COLUMNS,
            "item_rows",
            "units",
            "revenue",
            "invoice_count",
        )
    )


def rank_best_sellers(invoices: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` items per store and month by units sold, net of refunds."""
    month = month_start(epoch_millis_to_date(col("created_time"))).alias("sale_month")
    group_keys = ["store_id", "sale_month"]
    sales = (
        explode_item_fields(
            invoices, ["item_code", "item_qty", "total_value"], keep=["store_id", month]
        )
        .dropna(subset=[*group_keys, "item_code", "item_qty"])
        .groupBy(*group_keys, "item_code")
        .agg(
            F.sum("item_qty").alias("units"),
            sum_or_zero("total_value").alias("revenue"),
        )
        .filter(col("units") > 0)
    )
    top_items = top_per_group(
        sales, group_keys, [desc("units"), "item_code"], top_n, "item_rank"
    )
    return top_items.select(*group_keys, "item_rank", "item_code", "units", "revenue")


def store_window_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the invoice topic and return cash, card and other revenue per store and 15-minute window."""
    output = run_replay(
        start_window_revenue, stream_table(spark, data_dir, "invoice_messages")
    )
    return KeyedTable(spark, output, STORE_WINDOW_KEYS).read()


def store_daily_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and the three tax totals per store and day, for tax reporting."""
    return compute_daily_tax(read_table(spark, data_dir, "invoices"))


def delivery_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home-delivery totals by postal code, city, state and overall."""
    return compute_area_totals(read_table(spark, data_dir, "invoices"))


def top_items_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling items per store and month."""
    return rank_best_sellers(read_table(spark, data_dir, "invoices"))
