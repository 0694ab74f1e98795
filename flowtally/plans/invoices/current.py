"""Upsert invoices into current-state tables, where a reissue replaces the previous version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, posexplode_outer
from pyspark.sql.streaming import StreamingQuery

from flowtally.operators.ranking import latest_per_key
from flowtally.plans.invoices.records import INVOICE_COLUMNS, decode_invoices
from flowtally.sources.tables import stream_table
from flowtally.sources.topics import LOG_ORDER_COLUMNS, MESSAGE_ID_COLUMNS
from flowtally.streaming.replay import run_replay
from flowtally.streaming.sinks import cached, for_each_batch
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import KeyedTable


class CurrentInvoices:
    """Sink for ``<output>/invoices`` and ``<output>/items``, both keyed by invoice number."""

    def __init__(self, spark: SparkSession, output: str):
        self.invoices = KeyedTable(spark, f"{output}/invoices", ["invoice_number"])
        self.items = KeyedTable(spark, f"{output}/items", ["invoice_number"])

    def write_batch(self, latest_invoices: DataFrame, batch_id: int) -> None:
        """Upsert invoices and replace their line items. An empty list deletes the stored items."""
        with cached(latest_invoices):
            exploded_items = posexplode_outer("invoice_line_items").alias(
                "position", "item"
            )
            items = latest_invoices.select("invoice_number", exploded_items).select(
                "invoice_number",
                "position",
                "item.*",
                isnull("position").alias("no_items"),
            )
            self.items.upsert(items, batch_id, delete_flag="no_items")
            self.invoices.upsert(latest_invoices.drop("invoice_line_items"), batch_id)

    def summary(self) -> DataFrame:
        """Return each invoice with its source message ID and its stored item and unit counts."""
        item_counts = (
            self.items.read()
            .groupBy("invoice_number")
            .agg(count("*").alias("item_rows"), F.sum("item_qty").alias("item_units"))
        )
        output_columns = [
            *MESSAGE_ID_COLUMNS,
            "store_id",
            "total_amount",
            "item_rows",
            "item_units",
            "deliveries",
        ]
        return (
            self.invoices.read()
            .join(item_counts, "invoice_number", "left")
            .fillna(0, subset=["item_rows", "item_units"])
            .select("invoice_number", *output_columns)
        )


def start_current_invoices(
    messages: DataFrame, output: str, spec: StreamSpec
) -> StreamingQuery:
    """Upsert each invoice's latest version and items by log order, regardless of batch order."""
    keyed_invoices = decode_invoices(messages).filter(col("invoice_number").isNotNull())
    latest_invoices = latest_per_key(
        keyed_invoices.select(*LOG_ORDER_COLUMNS, *INVOICE_COLUMNS),
        ["invoice_number"],
        LOG_ORDER_COLUMNS,
        "deliveries",
    )
    tables = CurrentInvoices(messages.sparkSession, output)
    return for_each_batch(latest_invoices, spec, tables.write_batch, "update")


def invoice_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each invoice in the topic, with its delivery count."""
    output = run_replay(
        start_current_invoices, stream_table(spark, data_dir, "invoice_messages")
    )
    return CurrentInvoices(spark, output).summary()
