"""Ingest landed price files by full load, streaming backlog catch-up or merge into the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from flowtally.operators.ranking import latest_per_key
from flowtally.plans.prices.records import (
    PRICE_COLUMNS,
    PRICE_FILE_SUFFIX,
    TICKER_DAY_KEYS,
    parse_archived_lines,
    get_latest_prices,
    read_price_files,
    stream_price_files,
    cast_price_columns,
)
from flowtally.sources.landing import (
    file_names,
    land_files,
    restore_folder,
    split_into_batches,
)
from flowtally.sources.tables import read_for_parsing, read_table
from flowtally.streaming.replay import run_replay
from flowtally.streaming.sinks import cached, for_each_batch
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import BatchLog, KeyedTable, SnapshotTable
from flowtally.workspace import new_workspace

CATCHUP_BATCHES = 4

_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")


def load_price_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Overwrite the table at ``output`` with the typed rows from a folder's price files."""
    table = SnapshotTable(spark, output)
    table.replace(read_price_files(spark, folder).hint("rebalance"))
    return table.read()


def start_price_intake(
    prices: DataFrame, output: str, spec: StreamSpec
) -> StreamingQuery:
    """Append typed price rows to a table that records each row's source file and batch ID."""
    table = BatchLog(prices.sparkSession, output)
    table.declare(prices.schema)
    return for_each_batch(prices, spec, table.append)


class PriceHistory:
    """Merge target for price files, stored in ``<location>/prices`` and keyed by ticker and date.

    ``merge_action`` records the outcome of the last merge that included the key: ``inserted``,
    ``updated`` or ``unchanged``. Rows not included in any merge are marked ``kept``. Each merge is
    a single keyed-table batch, so a failed merge leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._prices = KeyedTable(spark, f"{location}/prices", TICKER_DAY_KEYS)
        self._quarantine = KeyedTable(
            spark, f"{location}/quarantine", ["file_name", "line_id"]
        )

    def fill(self, history: DataFrame) -> None:
        """Seed the table from previously loaded prices. No-op if the table already exists."""
        if self._prices.is_new():
            initial_prices = get_latest_prices(history).withColumn(
                "merge_action", lit("kept")
            )
            self._prices.upsert(initial_prices, batch_id=0)

    def merge(self, lines: DataFrame) -> None:
        """Upsert price file lines, quarantining those without a ticker or a parseable date."""
        has_key = col("ticker").isNotNull() & col("price_date").isNotNull()
        typed = cast_price_columns(
            parse_archived_lines(lines), "file_name", "line_id", "line_text"
        )
        with cached(
            typed.withColumn("line_text", when(~has_key, col("line_text")))
        ) as parsed:
            invalid_rows = parsed.filter(~has_key).select(
                "file_name", "line_id", "line_text"
            )
            self._quarantine.upsert(invalid_rows, self._quarantine.next_batch_id())
            valid_rows = parsed.filter(has_key).select(
                *TICKER_DAY_KEYS, *_VALUE_COLUMNS, "line_id"
            )
            incoming = latest_per_key(valid_rows, TICKER_DAY_KEYS, ["line_id"])
            self._prices.upsert(
                self._with_action(incoming), self._prices.next_batch_id()
            )

    def read(self) -> DataFrame:
        return self._prices.read()

    def quarantined(self) -> DataFrame:
        return self._quarantine.read()

    def _with_action(self, incoming: DataFrame) -> DataFrame:
        stored = self.read().select(
            *TICKER_DAY_KEYS, struct(*_VALUE_COLUMNS).alias("stored")
        )
        action = (
            when(col("stored").isNull(), "inserted")
            .when(col("stored") == struct(*_VALUE_COLUMNS), "unchanged")
            .otherwise("updated")
        )
        joined = incoming.join(stored, list(TICKER_DAY_KEYS), "left")
        return joined.select(
            *TICKER_DAY_KEYS, *_VALUE_COLUMNS, action.alias("merge_action")
        )


def price_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed price files and return every data line as a typed row."""
    folder = restore_folder(spark, data_dir, "price_file_lines")
    return load_price_files(spark, folder, str(new_workspace(spark, "price-table")))


def file_backlog_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog in four micro-batches and report which batch ingested each file."""
    lines = read_table(spark, data_dir, "price_file_lines")
    folder = new_workspace(spark, "backlog")
    backlog = file_names(lines).filter(col("file_name").endswith(PRICE_FILE_SUFFIX))
    files_per_batch, batches = split_into_batches(lines, backlog, CATCHUP_BATCHES)
    for batch in batches:
        land_files(batch, folder)
    output = run_replay(
        start_price_intake, stream_price_files(spark, str(folder), files_per_batch)
    )
    return (
        BatchLog(spark, output)
        .read()
        .groupBy("file_name", col("batch_id").cast("int").alias("batch_no"))
        .agg(count("*").alias("data_lines"), F.max("price_date").alias("last_date"))
    )


def price_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed files into the price history and return the result."""
    history = PriceHistory(spark, str(new_workspace(spark, "price-history")))
    history.fill(read_table(spark, data_dir, "daily_prices"))
    history.merge(read_for_parsing(spark, data_dir, "price_file_lines"))
    return history.read()
