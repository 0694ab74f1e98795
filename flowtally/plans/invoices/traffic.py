"""Forecasts of daily invoice counts per store.

A single store's daily counts are too noisy to estimate trend or weekly seasonality, so both are
fitted across the whole chain. The forecast is the product of the chain profile, the store's
recency-weighted level since opening, and a weekday correction that gains weight as the store
accumulates history.

The model is backtested with the last training week held out. If it performs much worse for a store
than the seasonal naive baseline typically does, for example because the store has closed or has
constant traffic, that store falls back to the baseline, which repeats its last week.
"""

from collections.abc import Callable
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_add,
    date_diff,
    floor,
    from_json,
    get,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from flowtally.functions.numbers import array_sum
from flowtally.functions.times import epoch_millis_to_date
from flowtally.sources.tables import read_table
from flowtally.workspace import materialize

# Half-life of the exponential decay weights used to estimate a store's level.
LEVEL_HALF_LIFE_DAYS = 84

# Invoice count at which a store's own weekday seasonality has the same weight as the chain's.
SEASONALITY_PRIOR_INVOICES = 2000

# Fall back to the seasonal naive forecast when the holdout error reaches this multiple of the
# typical seasonal naive error.
MISFIT_THRESHOLD = 2.0


def compute_daily_traffic(invoices: DataFrame) -> DataFrame:
    """Count distinct ``invoices`` per store and ``sale_date``. Days without sales are omitted."""
    sale_date = epoch_millis_to_date(col("created_time")).alias("sale_date")
    sales = invoices.select("store_id", sale_date, "invoice_number").dropna()
    invoice_count = count_distinct("invoice_number").alias("invoices")
    return sales.groupBy("store_id", "sale_date").agg(invoice_count)


def forecast_traffic(
    traffic: DataFrame, first_day: date, weeks: int, horizon_days: int
) -> DataFrame:
    """Train on ``weeks`` weeks starting at ``first_day`` and forecast the next ``horizon_days``."""
    train_days = 7 * weeks
    stores = _build_store_series(traffic, first_day, train_days)
    counts = col("counts")
    last_week = F.slice(counts, train_days - 6, 7)
    day_offsets = sequence(lit(0), lit(horizon_days - 1))
    forecast = transform(day_offsets, lambda day: last_week[day % 7])
    if weeks > 1:
        stores = _with_forecasts(stores, "tried", train_days - 7, 7)
        stores = _with_forecasts(stores, "modelled", train_days, horizon_days)
        is_poor_fit = _sum_squared_error(
            col("tried"), last_week
        ) >= MISFIT_THRESHOLD * _seasonal_naive_error(counts, weeks)
        forecast = when(is_poor_fit, forecast).otherwise(col("modelled"))
    return stores.select(
        "store_id", posexplode(forecast).alias("day", "forecast")
    ).select(
        "store_id",
        date_add(lit(first_day + timedelta(train_days)), "day").alias("forecast_date"),
        coalesce("forecast", lit(0.0)).alias("forecast_invoices"),
    )


def store_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 9, 4),
    weeks: int = 24,
    horizon_days: int = 14,
) -> DataFrame:
    """Return per-store forecasts and actuals after the training period (two weeks by default)."""
    traffic = materialize(
        compute_daily_traffic(read_table(spark, data_dir, "invoices")), "store-traffic"
    )
    actuals = traffic.toDF("store_id", "forecast_date", "actual_invoices")
    return (
        forecast_traffic(traffic, first_day, weeks, horizon_days)
        .join(actuals, ["store_id", "forecast_date"], "left")
        .fillna({"actual_invoices": 0})
        .select("store_id", "forecast_date", "actual_invoices", "forecast_invoices")
    )


def _build_store_series(
    traffic: DataFrame, first_day: date, train_days: int
) -> DataFrame:
    """Build each store's zero-filled daily ``counts`` and the index of the day it ``opened``."""
    indexed_traffic = traffic.withColumn("day", date_diff("sale_date", lit(first_day)))
    counts_by_day = map_from_entries(
        collect_list(struct("day", col("invoices").cast("double")))
    )
    stores = (
        indexed_traffic.filter(col("day").between(0, train_days - 1))
        .groupBy("store_id")
        .agg(F.min("day").alias("opened"), counts_by_day.alias("counts"))
    )
    all_days = sequence(lit(0), lit(train_days - 1))
    counts = transform(
        all_days, lambda d: coalesce(try_element_at("counts", d), lit(0.0))
    )
    return stores.withColumn("counts", counts)


def _fit_chain_profile(
    stores: DataFrame, train_days: int, horizon_days: int
) -> np.ndarray:
    """Return trend times weekday seasonality per open store, for the training and forecast days."""
    daily = stores.select(
        "opened",
        array_sum(F.slice("counts", 1, train_days), "double").alias("total"),
        posexplode(F.slice("counts", 1, train_days)).alias("day", "invoices"),
    )
    expected_invoices = F.sum(col("total") / (train_days - col("opened")))
    sums = np.zeros((2, train_days))
    by_day = (
        daily.filter("day >= opened")
        .groupBy("day")
        .agg(F.sum("invoices"), expected_invoices)
    )
    for day, *totals in by_day.collect():
        sums[:, day] = totals
    (actual, expected), by_weekday = sums, sums.reshape(2, -1, 7).sum(axis=1)
    weekday_factors = np.divide(*by_weekday, out=np.ones(7), where=by_weekday[1] > 0)
    seasonality = np.resize(weekday_factors, train_days + horizon_days)
    observed_days = np.flatnonzero(expected * seasonality[:train_days])
    if len(observed_days) < 14:
        return seasonality
    trend_coeffs = np.polyfit(
        observed_days,
        actual[observed_days] / (expected * seasonality[:train_days])[observed_days],
        deg=1,
    )
    return (
        np.maximum(np.polyval(trend_coeffs, np.arange(len(seasonality))), 0)
        * seasonality
    )


def _with_forecasts(
    stores: DataFrame, output_column: str, train_days: int, horizon_days: int
) -> DataFrame:
    """Add forecasts fitted on the first ``train_days``. They are null for stores not yet open."""
    chain_profile = _fit_chain_profile(stores, train_days, horizon_days)
    profile = from_json(lit(str(chain_profile.tolist())), "array<double>")
    counts = col("counts")
    open_days = F.filter(
        sequence(lit(0), lit(train_days - 1)), lambda day: day >= col("opened")
    )

    def weighted_sum(series: Column, weight_fn: Callable[[Column], Column]) -> Column:
        return array_sum(
            transform(open_days, lambda day: series[day] * weight_fn(day)), "double"
        )

    def recency_weight(day: Column) -> Column:
        return F.pow(lit(2), (day - train_days) / LEVEL_HALF_LIFE_DAYS)

    def forecast_day(day: Column) -> Column:
        def same_weekday(other_day: Column) -> Column:
            return (other_day % 7 == day % 7).cast("int")

        expected_share = try_divide(
            weighted_sum(profile, same_weekday), weighted_sum(profile, lambda _: lit(1))
        )
        implied_total = coalesce(
            try_divide(weighted_sum(counts, same_weekday), expected_share), col("total")
        )
        correction = (implied_total + SEASONALITY_PRIOR_INVOICES) / (
            col("total") + SEASONALITY_PRIOR_INVOICES
        )
        return col("level") * profile[day] * correction

    store_stats = {
        "level": try_divide(
            weighted_sum(counts, recency_weight), weighted_sum(profile, recency_weight)
        ),
        "total": weighted_sum(counts, lambda _: lit(1)),
    }
    future_days = sequence(lit(train_days), lit(train_days + horizon_days - 1))
    return stores.withColumns(store_stats).withColumn(
        output_column, transform(future_days, forecast_day)
    )


def _seasonal_naive_error(counts: Column, weeks: int) -> Column:
    """Return the median weekly seasonal naive error, or the mean of the last two weeks if lower."""

    def weekly_error(week: Column) -> Column:
        return _sum_squared_error(
            F.slice(counts, 7 * week + 1, 7), F.slice(counts, 7 * week - 6, 7)
        )

    first_week = least(floor(col("opened") / 7).cast("int") + 1, lit(weeks - 1))
    errors = transform(sequence(lit(weeks - 1), first_week, lit(-1)), weekly_error)
    median = get(sort_array(errors), ((size(errors) - 1) / 2).cast("int"))
    return least(median, (errors[0] + get(errors, 1)) / 2)


def _sum_squared_error(left: Column, right: Column) -> Column:
    return array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)), "double")
