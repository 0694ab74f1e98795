"""Store alerts for line items priced far above or below the item's usual price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from flowtally.operators.codec import encode_json
from flowtally.operators.joins import BROADCAST_BYTES, lookup
from flowtally.plans.invoices.records import decode_invoices, explode_item_fields
from flowtally.sources.tables import stream_table, table_path
from flowtally.sources.topics import MESSAGE_ID_COLUMNS, FolderTopic, send_stream
from flowtally.streaming.replay import run_replay
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import SnapshotTable

_ALERT_SCHEMA = """
    msg_partition long, msg_offset long, invoice_number string, store_id string,
    item_code string, item_price double, usual_price double
"""


def usual_prices(invoices: DataFrame) -> DataFrame:
    """Return each item's most frequent positive price, breaking ties by the lowest price."""
    sales = (
        explode_item_fields(invoices, ["item_code", "item_price"])
        .dropna()
        .filter("item_price > 0")
    )
    modal_price = min_by("item_price", struct(-col("count"), "item_price"))
    price_counts = sales.groupBy("item_code", "item_price").count()
    return price_counts.groupBy("item_code").agg(modal_price.alias("usual_price"))


def extract_item_sales(messages: DataFrame) -> DataFrame:
    """Extract each line item's code and price, with its message ID, invoice number and store."""
    invoices = decode_invoices(
        messages, ["invoice_number", "store_id", "invoice_line_items"]
    )
    id_columns = [*MESSAGE_ID_COLUMNS, "invoice_number", "store_id"]
    return explode_item_fields(invoices, ["item_code", "item_price"], keep=id_columns)


def find_mispriced_items(
    sales: DataFrame,
    reference_prices: DataFrame,
    factor: float,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return sales priced above ``factor`` or below ``1 / factor`` times the usual price."""
    enriched_sales = lookup(
        sales,
        reference_prices,
        "item_code",
        spread_by="msg_offset",
        how="inner",
        broadcast_bytes=broadcast_bytes,
    )
    ratio = col("item_price") / col("usual_price")
    return enriched_sales.filter(~ratio.between(1 / factor, factor))


def start_price_alerts(
    messages: DataFrame,
    output: str,
    spec: StreamSpec,
    *,
    history: str,
    factor: float = 3.0,
    alert_topic: str | None = None,
) -> StreamingQuery:
    """Publish a JSON alert, keyed by store, for every line item with an outlier price.

    The first run builds ``<output>/usual_prices`` from the Parquet invoice table at ``history``.
    The prices are broadcast if small enough; otherwise the join is salted so that best-selling
    items do not cause skew. Alerts are written to ``alert_topic``, which defaults to the folder
    ``<output>/alerts``. Items with no price history never trigger an alert.
    """
    spark = messages.sparkSession
    price_table = SnapshotTable(spark, f"{output}/usual_prices")
    if price_table.version() is None:
        price_table.replace(usual_prices(spark.read.parquet(history)))
    reference_prices = price_table.read()

    def build_alerts(sales: DataFrame) -> DataFrame:
        mispriced = find_mispriced_items(sales, reference_prices, factor)
        return encode_json(mispriced, "store_id", mispriced.columns)

    return send_stream(
        extract_item_sales(messages),
        alert_topic or f"{output}/alerts",
        spec,
        finish=build_alerts,
    )


def item_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice topic's line items priced above 3x or below 1/3 of the usual price."""
    messages = stream_table(spark, data_dir, "invoice_messages")
    output = run_replay(
        start_price_alerts, messages, history=table_path(data_dir, "invoices")
    )
    alert = from_json(col("msg_value").cast("string"), _ALERT_SCHEMA)
    return FolderTopic(spark, f"{output}/alerts").read().select(inline(array(alert)))
