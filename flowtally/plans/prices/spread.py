"""High-low spread of share prices per calendar year and over a rolling 52-week window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    min_by,
    struct,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from flowtally.operators.ranking import top_per_group, with_stored_position
from flowtally.operators.spread import price_range
from flowtally.operators.windows import with_trailing_extremes
from flowtally.plans.prices.records import (
    TICKER_DAY_KEYS,
    get_latest_prices,
    stream_price_files,
)
from flowtally.sources.landing import restore_folder
from flowtally.sources.tables import read_table
from flowtally.streaming.replay import run_replay
from flowtally.streaming.sinks import replace_snapshots
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import SnapshotTable

ONE_CENT = 0.01


def compute_yearly_spread(prices: DataFrame) -> DataFrame:
    """Compute the spread per ticker and year from a batch or streaming DataFrame."""
    keys = ["ticker", year("price_date").alias("price_year")]
    return price_range(prices, keys, "low_price", "high_price")


def sorted_descending(spread: DataFrame) -> DataFrame:
    return spread.orderBy(desc("ticker"), desc("price_year"))


def start_yearly_spread(
    prices: DataFrame, output: str, spec: StreamSpec
) -> StreamingQuery:
    """Write a full snapshot of yearly spreads after each micro-batch, sorted by ticker and year.

    Sorting in the streaming query would run the stateful aggregation twice, once just to sample it
    for range partitioning.
    """
    return replace_snapshots(
        compute_yearly_spread(prices), output, spec, finish=sorted_descending
    )


def rank_widest_spreads(prices: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's top tickers by spread, with the earliest dates of their low and high."""
    low = col("low_price")
    high = col("high_price")
    spread = price_range(
        prices.filter((low >= ONE_CENT) & (high >= ONE_CENT)),
        ["ticker", year("price_date").alias("price_year")],
        "low_price",
        "high_price",
        extra=[
            min_by("price_date", struct(low, "price_date")).alias("low_date"),
            min_by("price_date", struct(-high, "price_date")).alias("high_date"),
        ],
    )
    order = [desc("percent_change"), "ticker"]
    return top_per_group(spread, ["price_year"], order, top_n, "ticker_rank").select(
        "price_year",
        "ticker_rank",
        "ticker",
        "lowest",
        "highest",
        "low_date",
        "high_date",
        "percent_change",
    )


def compute_rolling_spread(prices: DataFrame, span_days: int = 52 * 7) -> DataFrame:
    """Compute each ticker's low, high and spread over the ``span_days`` ending on each date."""
    valid_prices = prices.filter((col("low_price") > 0) & (col("high_price") > 0))
    trailing_extremes = with_trailing_extremes(
        valid_prices, ["ticker"], "price_date", "low_price", "high_price", span_days - 1
    )
    lowest = least("low_price", "earlier_low")
    highest = greatest("high_price", "earlier_high")
    return trailing_extremes.select(
        *TICKER_DAY_KEYS,
        lowest.alias("lowest"),
        highest.alias("highest"),
        (col("earlier_rows") + 1).alias("trading_days"),
        ((highest / lowest - 1) * 100).alias("spread_percent"),
        coalesce(col("high_price") > col("earlier_high"), lit(False)).alias("new_high"),
    )


def yearly_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly spreads from the landed files, with each row's position in the output table."""
    folder = restore_folder(spark, data_dir, "price_file_lines")
    output = run_replay(
        start_yearly_spread, stream_price_files(spark, folder, files_per_batch=None)
    )
    return with_stored_position(SnapshotTable(spark, output).read(), "sort_position")


def yearly_price_spread_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly spreads over the full price history, including restated rows."""
    return sorted_descending(
        compute_yearly_spread(read_table(spark, data_dir, "daily_prices"))
    )


def yearly_spread_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tickers with the widest spread in each year."""
    return rank_widest_spreads(
        get_latest_prices(read_table(spark, data_dir, "daily_prices"))
    )


def price_rolling_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 52-week low, high and spread per ticker and trading day, flagging new highs."""
    return compute_rolling_spread(
        get_latest_prices(read_table(spark, data_dir, "daily_prices"))
    )
