"""Track each item's yearly sale price range across historical invoices and the live topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.times import epoch_millis_to_date
from flowtally.operators.spread import price_range
from flowtally.plans.invoices.records import decode_invoices, explode_item_fields
from flowtally.sources.tables import stream_table, table_path
from flowtally.streaming.replay import run_replay
from flowtally.streaming.sinks import cached, for_each_batch
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import KeyedTable

ITEM_YEAR_KEYS = ("item_code", "price_year")

# Streaming batch IDs start at 0, so -1 orders the historical load before every micro-batch.
_HISTORY_BATCH_ID = -1


def sale_prices(invoices: DataFrame) -> DataFrame:
    """Return item code, year and price for line items with non-null keys and a positive price."""
    year = F.year(epoch_millis_to_date(col("created_time"))).alias("price_year")
    sales = explode_item_fields(invoices, ["item_code", "item_price"], keep=[year])
    return sales.filter(col("item_price") > 0).dropna(subset=ITEM_YEAR_KEYS)


def item_spread(prices: DataFrame) -> DataFrame:
    return price_range(prices, ITEM_YEAR_KEYS, "item_price", "item_price")


def start_item_spread(
    messages: DataFrame, output: str, spec: StreamSpec, *, history: str | None = None
) -> StreamingQuery:
    """Upsert the minimum and maximum sale price into a table keyed by item and year.

    ``history`` is the path to a Parquet table of past invoices, read only to seed a new table.
    """
    spark = messages.sparkSession
    table = KeyedTable(spark, output, ITEM_YEAR_KEYS)
    if history is not None and table.is_new():
        table.upsert(
            item_spread(sale_prices(spark.read.parquet(history))), _HISTORY_BATCH_ID
        )

    def write_batch(prices: DataFrame, batch_id: int) -> None:
        with cached(item_spread(prices)) as batch_ranges:
            combined_ranges = table.with_stored(batch_ranges, batch_id)
            table.upsert(
                price_range(combined_ranges, ITEM_YEAR_KEYS, "lowest", "highest"),
                batch_id,
            )

    invoices = decode_invoices(messages, ["created_time", "invoice_line_items"])
    return for_each_batch(sale_prices(invoices), spec, write_batch)


def item_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale price range per item and year across stored invoices and the topic."""
    messages = stream_table(spark, data_dir, "invoice_messages")
    output = run_replay(
        start_item_spread, messages, history=table_path(data_dir, "invoices")
    )
    return KeyedTable(spark, output, ITEM_YEAR_KEYS).read()
