"""Invoice data quality checks and reconciliation between the file and topic channels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    exists,
    explode,
    isnull,
    when,
)

from flowtally.functions.logic import any_of
from flowtally.functions.numbers import amounts_differ, array_sum
from flowtally.operators.ranking import latest_per_key
from flowtally.plans.invoices.records import HOME_DELIVERY, decode_invoices
from flowtally.sources.tables import read_for_parsing, read_table
from flowtally.sources.topics import LOG_ORDER_COLUMNS
from flowtally.streaming.tables import SnapshotTable
from flowtally.workspace import new_workspace

REQUIRED_FIELDS = ("invoice_number", "created_time", "store_id", "total_amount")

# Tax rates as a fraction of the invoice total.
TAX_RATES = {"cgst": 0.025, "sgst": 0.025, "cess": 0.00125}


def broken_rules() -> Column:
    """Return the names of the rules an invoice violates. Null comparisons are not violations."""
    items = col("invoice_line_items")
    total = col("total_amount")
    has_items = array_size(items) > 0
    non_null_item_count = array_size(array_compact(items))
    rules = {
        "missing_field": any_of(map(isnull, REQUIRED_FIELDS)),
        "no_items": items.isNull() | ~has_items,
        "item_count": has_items & (col("number_of_items") != non_null_item_count),
        "line_total": exists(
            items,
            lambda item: amounts_differ(
                item.total_value, item.item_price * item.item_qty
            ),
        ),
        "invoice_total": amounts_differ(
            total, array_sum(items["total_value"], "double")
        ),
        "tax": any_of(
            amounts_differ(col(tax), rate * total) for tax, rate in TAX_RATES.items()
        ),
        "no_address": (col("delivery_type") == HOME_DELIVERY)
        & isnull("delivery_address"),
    }
    return array_compact(
        array(*[when(is_violated, name) for name, is_violated in rules.items()])
    )


def validate_invoices(invoices: DataFrame, output: str) -> DataFrame:
    """Write valid invoices to ``<output>/sound`` and invalid ones to ``<output>/quarantine``.

    Returns the quarantined invoices, with their violations listed in ``broken_rules``.
    """
    spark = invoices.sparkSession
    validated = invoices.withColumn("broken_rules", broken_rules())
    is_valid = array_size("broken_rules") == 0
    SnapshotTable(spark, f"{output}/sound").replace(
        validated.filter(is_valid).drop("broken_rules")
    )
    quarantine = SnapshotTable(spark, f"{output}/quarantine")
    quarantine.replace(validated.filter(~is_valid))
    return quarantine.read()


def reconcile_channels(file_lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Check that each invoice number appears in both channels with the same latest amount."""
    file_amounts = _get_latest_amounts(file_lines, "line_text", ["line_id"], "file")
    topic_amounts = _get_latest_amounts(
        messages, "msg_value", LOG_ORDER_COLUMNS, "topic"
    )
    file_amount = col("file_amount")
    topic_amount = col("topic_amount")
    amounts_match = file_amount.eqNullSafe(topic_amount) | ~amounts_differ(
        file_amount, topic_amount
    )
    status = (
        when(col("topic_records") == 0, "files_only")
        .when(col("file_records") == 0, "topic_only")
        .when(amounts_match, "agreed")
        .otherwise("differs")
    )
    count_columns = ["file_records", "topic_records"]
    return (
        file_amounts.join(topic_amounts, "invoice_number", "full")
        .fillna(0, subset=count_columns)
        .select(
            "invoice_number",
            *count_columns,
            file_amount,
            topic_amount,
            status.alias("match_status"),
        )
    )


def invoice_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored invoices and return one row per rule violation."""
    output = str(new_workspace(spark, "validated-invoices"))
    invalid = validate_invoices(read_table(spark, data_dir, "invoices"), output)
    return invalid.select(
        "invoice_number", "store_id", explode("broken_rules").alias("rule_name")
    )


def invoice_channel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the invoices received as files with those received from the topic."""
    return reconcile_channels(
        read_for_parsing(spark, data_dir, "invoice_file_lines"),
        read_for_parsing(spark, data_dir, "invoice_messages"),
    )


def _get_latest_amounts(
    df: DataFrame, json_column: str, order_by: Sequence[str], channel: str
) -> DataFrame:
    invoices = decode_invoices(df, ["invoice_number", "total_amount"], json_column)
    amounts = invoices.filter(col("invoice_number").isNotNull()).select(
        "invoice_number", col("total_amount").alias(f"{channel}_amount"), *order_by
    )
    return latest_per_key(
        amounts, ["invoice_number"], order_by, f"{channel}_records"
    ).drop(*order_by)
