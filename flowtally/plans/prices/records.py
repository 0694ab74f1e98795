"""Read daily share prices from CSV files, their archive and the loaded history.

Fields are read as strings and cast individually, so an unparseable value becomes null without
affecting the rest of the row.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, monotonically_increasing_id, struct
from pyspark.sql.types import StringType

from flowtally.functions.logic import all_of
from flowtally.functions.numbers import parse_decimal, parse_whole
from flowtally.functions.times import parse_date
from flowtally.operators.codec import evaluate_once
from flowtally.operators.ranking import latest_per_key
from flowtally.operators.running import with_row_numbers
from flowtally.schemas import DAILY_PRICE_SCHEMA, record
from flowtally.session import limit_listing_parallelism
from flowtally.sources.files import source_file_name, stream_files
from flowtally.workspace import Materializer

# Maps each CSV header field, in file order, to its output column name.
HEADER_TO_COLUMN = {
    "Date": "price_date",
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Adj Close": "adj_close",
    "Volume": "volume",
    "Name": "ticker",
}
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "adj_close")
TICKER_DAY_KEYS = ("ticker", "price_date")
PRICE_FILE_SUFFIX = ".csv"

_RAW_CSV_SCHEMA = record(**dict.fromkeys(HEADER_TO_COLUMN, StringType()))
_CSV_OPTIONS = {"escape": '"'}
_FILE_READ_OPTIONS = {"recursiveFileLookup": True, **_CSV_OPTIONS}
_PARSERS = {"date": parse_date, "double": parse_decimal, "bigint": parse_whole}


def read_price_files(
    spark: SparkSession, folder: str, infer: bool = False
) -> DataFrame:
    """Read a folder's price files into typed rows, each with its source ``file_name``.

    If ``infer`` is true, the input column order and types are inferred from the files.
    """
    if infer:
        raw_rows = _load_files(
            spark, folder, format="csv", header=True, inferSchema=True
        )
    else:
        raw_rows = _drop_header_rows(
            _load_files(spark, folder, format="csv", schema=_RAW_CSV_SCHEMA)
        )
    return cast_price_columns(raw_rows, source_file_name().alias("file_name"))


def stream_price_files(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = 3,
    infer: bool = False,
) -> DataFrame:
    """Streaming version of ``read_price_files``. Schema inference uses only existing files."""
    pattern = _glob_pattern(folder)
    if infer:
        raw_rows = stream_files(
            spark,
            pattern,
            "csv",
            None,
            files_per_batch,
            header=True,
            **_FILE_READ_OPTIONS,
        )
    else:
        lines = stream_files(
            spark,
            pattern,
            "csv",
            _RAW_CSV_SCHEMA,
            files_per_batch,
            **_FILE_READ_OPTIONS,
        )
        raw_rows = _drop_header_rows(lines)
    return cast_price_columns(raw_rows, source_file_name().alias("file_name"))


def archive_price_files(
    spark: SparkSession, folder: str, materializer: Materializer
) -> DataFrame:
    """Read a folder's price files into an archive of lines, numbered by file name and position."""
    lines = _load_files(spark, folder, format="text").select(
        source_file_name().alias("file_name"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "position"
        ),
        col("value").alias("line_text"),
    )
    return with_row_numbers(
        materializer(lines), ["file_name", "position"], "line_id", materializer
    ).drop("position")


def parse_archived_lines(lines: DataFrame) -> DataFrame:
    """Parse the data lines of archived price files into one string column per header field."""
    non_blank_lines = lines.filter(
        col("file_name").endswith(PRICE_FILE_SUFFIX)
        & col("line_text").rlike(r"[^\x00-\x20]")
    )
    parsed = evaluate_once(
        non_blank_lines,
        "cells",
        from_csv("line_text", _RAW_CSV_SCHEMA.toDDL(), _CSV_OPTIONS),
    )
    return _drop_header_rows(parsed.select(*lines.columns, "cells.*"))


def cast_price_columns(
    raw_rows: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Select ``passthrough_cols``, then the CSV fields renamed and cast to the history schema."""
    typed_cols = []
    for header, name in HEADER_TO_COLUMN.items():
        target_type = DAILY_PRICE_SCHEMA[name].dataType.simpleString()
        is_string = raw_rows.schema[header].dataType == StringType()
        if is_string and target_type in _PARSERS:
            typed_cols.append(_PARSERS[target_type](col(header)).alias(name))
        else:
            typed_cols.append(col(header).try_cast(target_type).alias(name))
    return raw_rows.select(*passthrough_cols, *typed_cols)


def get_latest_prices(history: DataFrame) -> DataFrame:
    """Deduplicate the history, keeping the most recently loaded row per ticker and date.

    The result has at most 366 rows per ticker and year, so windows can safely partition by ticker.
    """
    valid_rows = history.dropna(subset=TICKER_DAY_KEYS)
    return latest_per_key(valid_rows, TICKER_DAY_KEYS, ["load_id"]).drop("load_id")


def _glob_pattern(folder: str) -> str:
    return (
        folder
        if folder.endswith(PRICE_FILE_SUFFIX)
        else f"{folder.rstrip('/')}/*{PRICE_FILE_SUFFIX}"
    )


def _load_files(spark: SparkSession, folder: str, **options) -> DataFrame:
    with limit_listing_parallelism(spark):
        try:
            return spark.read.load(
                _glob_pattern(folder), **_FILE_READ_OPTIONS, **options
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            # Spark fails on a glob with no matches, but a folder without price files is valid.
            return spark.read.load(
                folder,
                pathGlobFilter=f"*{PRICE_FILE_SUFFIX}",
                **_FILE_READ_OPTIONS,
                **options,
            )


def _drop_header_rows(raw_rows: DataFrame) -> DataFrame:
    """Drop header rows by content, so headerless files and file splits do not lose a data row."""
    return raw_rows.filter(
        ~all_of(col(header).eqNullSafe(header) for header in HEADER_TO_COLUMN)
    )
