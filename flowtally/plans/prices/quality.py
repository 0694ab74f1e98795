"""Data quality checks for the loaded price history and the raw price files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
    year,
)

from flowtally.functions.logic import any_of
from flowtally.functions.numbers import parse_decimal, parse_whole, sum_or_zero
from flowtally.functions.times import parse_date
from flowtally.operators.running import with_running_sums
from flowtally.plans.prices.records import (
    HEADER_TO_COLUMN,
    PRICE_COLUMNS,
    PRICE_FILE_SUFFIX,
    TICKER_DAY_KEYS,
    parse_archived_lines,
)
from flowtally.sources.tables import read_for_parsing, read_table

# Bit flags for the types that can be inferred from a non-null cell.
_INT = 1
_BIGINT = 2
_DECIMAL = 4
_DATE = 8
_TEXT = 16


def audit_price_history(history: DataFrame) -> DataFrame:
    """Count duplicate, incomplete and invalid rows and missing trading days per ticker.

    A day is missing if another ticker has it and it falls within this ticker's date range.
    Numbering the trading days reduces this to a subtraction and avoids joining tickers to all days.
    """
    below_low = least("high_price", "open_price", "close_price") < col("low_price")
    above_high = greatest("open_price", "close_price") > col("high_price")
    checks = {
        "incomplete_rows": any_of(
            map(isnull, ["price_date", "volume", *PRICE_COLUMNS])
        ),
        "non_positive_rows": least(*PRICE_COLUMNS) <= 0,
        "out_of_range_rows": below_low | above_high,
    }
    daily_stats = history.groupBy(*TICKER_DAY_KEYS).agg(
        count("*").alias("loads"),
        *[count_if(is_invalid).alias(name) for name, is_invalid in checks.items()],
    )
    duplicate_count = when(col("price_date").isNotNull(), col("loads") - 1)
    ticker_stats = daily_stats.groupBy("ticker").agg(
        F.sum("loads").alias("row_count"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        sum_or_zero(duplicate_count).alias("reloaded_rows"),
        *[F.sum(name).alias(name) for name in checks],
        count("price_date").alias("own_days"),
    )
    calendar = with_running_sums(
        history.select("price_date").dropna().distinct(),
        {"number": lit(1)},
        block=year("price_date"),
        order=["price_date"],
    )
    missing_days = col("last_number") - col("first_number") + 1 - col("own_days")
    return (
        ticker_stats.join(
            calendar.toDF("first_date", "first_number"), "first_date", "left"
        )
        .join(calendar.toDF("last_date", "last_number"), "last_date", "left")
        .select(
            *ticker_stats.columns, coalesce(missing_days, lit(0)).alias("missing_days")
        )
        .drop("own_days")
    )


def infer_file_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-null values, per archived file and column."""
    column_profiles = [
        struct(
            lit(header).alias("column_name"),
            _narrowest_type(bit_or(_infer_cell_type(col(header)))).alias(
                "inferred_type"
            ),
            count(header).alias("filled_cells"),
        )
        for header in HEADER_TO_COLUMN
    ]
    all_files = lines.filter(col("file_name").endswith(PRICE_FILE_SUFFIX)).select(
        "file_name"
    )
    return (
        parse_archived_lines(lines)
        .unionByName(all_files, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(array(*column_profiles).alias("columns"))
        .select("file_name", inline("columns"))
    )


def price_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for each ticker's price history."""
    return audit_price_history(read_table(spark, data_dir, "daily_prices"))


def price_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each price file's column types to identify files that would cause schema drift."""
    return infer_file_column_types(
        read_for_parsing(spark, data_dir, "price_file_lines")
    )


def _infer_cell_type(text: Column) -> Column:
    integer_flag = when(text.try_cast("int").isNotNull(), _INT).otherwise(_BIGINT)
    return (
        when(parse_whole(text).isNotNull(), integer_flag)
        .when(parse_decimal(text).isNotNull(), _DECIMAL)
        .when(parse_date(text).isNotNull(), _DATE)
        .when(text.isNotNull(), _TEXT)
    )


def _narrowest_type(type_flags: Column) -> Column:
    return (
        when(type_flags < _BIGINT, "int")
        .when(type_flags < _DECIMAL, "bigint")
        .when(type_flags < _DATE, "double")
        .when(type_flags == _DATE, "date")
        .otherwise("string")
    )
