"""Time series analytics per ticker: monthly bars, trend, risk and market beta.

All of these build on ``get_latest_prices``, which deduplicates to one row per ticker and date.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    lag,
    max_by,
    min_by,
    regr_intercept,
    regr_r2,
    regr_slope,
    stddev_samp,
    when,
    year,
)

from flowtally.functions.times import month_start
from flowtally.plans.prices.records import TICKER_DAY_KEYS, get_latest_prices
from flowtally.sources.tables import read_table
from flowtally.workspace import materialize

# Conventional spans, in trading days, for the fast and slow exponential moving averages.
TREND_SPANS = {"fast_average": 12, "slow_average": 26}


def compute_monthly_bars(prices: DataFrame) -> DataFrame:
    """Compute open, high, low, close and volume per ticker and month, ignoring nulls."""

    def date_if_not_null(col_name: str) -> Column:
        return when(F.col(col_name).isNotNull(), F.col("price_date"))

    return prices.groupBy(
        "ticker", month_start(F.col("price_date")).alias("price_month")
    ).agg(
        min_by("open_price", date_if_not_null("open_price")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", date_if_not_null("close_price")).alias("close_price"),
        F.sum("volume").alias("volume"),
        count("*").alias("trading_days"),
    )


def filter_valid_closes(prices: DataFrame) -> DataFrame:
    """Return the ticker, date and adjusted close for rows with a positive adjusted close."""
    return prices.where(F.col("adj_close") > 0).select(*TICKER_DAY_KEYS, "adj_close")


def with_daily_return(closes: DataFrame) -> DataFrame:
    """Add the return since the ticker's previous close, regardless of gaps (null for the first)."""
    previous_close = lag("adj_close").over(
        Window.partitionBy("ticker").orderBy("price_date")
    )
    return closes.withColumn("daily_return", F.col("adj_close") / previous_close - 1)


def with_exponential_averages(
    closes: DataFrame, spans: Mapping[str, int] = TREND_SPANS
) -> DataFrame:
    """Add exponential moving averages (EMAs) of the close with smoothing factor ``2 / (span + 1)``.

    An EMA depends on its own previous value, so it cannot be expressed as a window function.
    """

    def append_emas(table: pa.Table) -> pa.Table:
        table = table.sort_by("price_date")
        prices = table["adj_close"].to_pandas()
        for name, span in spans.items():
            table = table.append_column(
                name, pa.array(prices.ewm(span=span, adjust=False).mean())
            )
        return table

    schema = closes.withColumns(dict.fromkeys(spans, F.col("adj_close"))).schema
    return closes.groupBy("ticker").applyInArrow(append_emas, schema)


def compute_yearly_risk(closes: DataFrame) -> DataFrame:
    """Compute return, volatility of daily returns and maximum drawdown per ticker and year."""
    peak = F.max("adj_close").over(
        Window.partitionBy("ticker", "price_year").orderBy("price_date")
    )
    growth = max_by("adj_close", "price_date") / min_by("adj_close", "price_date")
    return (
        with_daily_return(closes)
        .withColumn("price_year", year("price_date"))
        .withColumn("drawdown", 1 - F.col("adj_close") / peak)
        .groupBy("ticker", "price_year")
        .agg(
            count("*").alias("trading_days"),
            (growth - 1).alias("year_return"),
            stddev_samp("daily_return").alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def compute_market_betas(closes: DataFrame, min_returns: int = 20) -> DataFrame:
    """Fit an OLS regression of each ticker's daily returns on the mean return of all tickers."""
    daily_returns = (
        with_daily_return(closes).select(*TICKER_DAY_KEYS, "daily_return").dropna()
    )
    returns = materialize(daily_returns, "daily-returns")
    mean_returns = returns.groupBy("price_date").agg(
        avg("daily_return").alias("market_return")
    )
    # Materialize so Spark knows the size and broadcasts it, avoiding a shuffle of returns by date.
    market_returns = materialize(mean_returns, "market-returns")

    regression_cols = (F.col("daily_return"), F.col("market_return"))
    ticker_varies, market_varies = (F.min(col) < F.max(col) for col in regression_cols)
    regressions = (
        returns.join(market_returns, "price_date")
        .groupBy("ticker")
        .agg(
            count("*").alias("return_days"),
            when(market_varies, regr_slope(*regression_cols)).alias("beta"),
            when(market_varies, regr_intercept(*regression_cols)).alias("alpha"),
            when(market_varies & ticker_varies, regr_r2(*regression_cols)).alias(
                "r_squared"
            ),
        )
    )
    return regressions.where(F.col("return_days") >= min_returns)


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly open, high, low, close and volume per ticker."""
    return compute_monthly_bars(_prices(spark, data_dir))


def price_trend_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fast and slow exponential moving averages over each ticker's full history."""
    return with_exponential_averages(filter_valid_closes(_prices(spark, data_dir)))


def price_yearly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return, volatility and maximum drawdown per ticker and year."""
    return compute_yearly_risk(filter_valid_closes(_prices(spark, data_dir)))


def ticker_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's beta, alpha and R-squared against the market's daily returns."""
    return compute_market_betas(filter_valid_closes(_prices(spark, data_dir)))


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_prices(read_table(spark, data_dir, "daily_prices"))
