"""Detection of revisions: messages that change the amount of a previously sent invoice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from flowtally.operators.running import with_balanced_blocks, with_previous_max
from flowtally.plans.invoices.records import decode_invoices
from flowtally.sources.tables import read_for_parsing
from flowtally.sources.topics import LOG_ORDER_COLUMNS, MESSAGE_ID_COLUMNS
from flowtally.streaming.sinks import cached
from flowtally.workspace import materialize


def find_invoice_revisions(messages: DataFrame) -> DataFrame:
    """Return messages whose amount differs from the previous message for the same invoice number.

    The current-invoice and balance tables keep only the latest version, so this provides the audit
    trail of overwritten values. A resent older version also counts, since it reverts a revision.
    """
    invoices = decode_invoices(messages, ["invoice_number", "total_amount"])
    versions = invoices.select("invoice_number", *LOG_ORDER_COLUMNS, "total_amount")
    with cached(versions.dropna(subset="invoice_number")) as parsed:
        blocks = materialize(
            with_balanced_blocks(parsed, ["invoice_number"], LOG_ORDER_COLUMNS),
            "versions",
        )
    lag_columns = {"previous": struct(*LOG_ORDER_COLUMNS, "total_amount")}
    with_previous = with_previous_max(
        blocks, lag_columns, keys=["invoice_number"], order=LOG_ORDER_COLUMNS
    )
    previous = col("previous")
    is_revision = previous.isNotNull() & ~previous["total_amount"].eqNullSafe(
        col("total_amount")
    )
    return with_previous.filter(is_revision).select(
        "invoice_number",
        *MESSAGE_ID_COLUMNS,
        previous["msg_time"].alias("previous_time"),
        col("msg_time").alias("revised_time"),
        previous["total_amount"].alias("previous_amount"),
        col("total_amount").alias("revised_amount"),
    )


def invoice_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every amount change in the invoice topic, with the previous amount and timestamp."""
    return find_invoice_revisions(read_for_parsing(spark, data_dir, "invoice_messages"))
