"""Deduplication, top-N selection and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, regexp_extract, row_number, struct
from pyspark.sql.types import NumericType

_MAX_BROADCAST_FILES = 200_000


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row for each key by ``order``, which must be non-null and free of ties.

    This is an aggregation, so it supports streaming and reduces hot keys before the shuffle.
    ``count_as`` names an extra column holding the number of input rows for the key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    count_aggs = [count("*").alias(count_as)] if count_as else []
    if len(order) == 1 and all(
        isinstance(df.schema[c].dataType, NumericType) for c in value_cols
    ):
        # Spark uses hash aggregation for numeric values, but sort-based aggregation for structs.
        latest_aggs = [max_by(name, order[0]).alias(name) for name in value_cols]
        return df.groupBy(*keys).agg(*latest_aggs, *count_aggs)
    latest_struct = max_by(struct(*value_cols), struct(*order)).alias("_last")
    latest_df = df.groupBy(*keys).agg(latest_struct, *count_aggs)
    return latest_df.select(
        *["_last.*" if name == "_last" else name for name in latest_df.columns]
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_as: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    Spark applies the limit before and after the shuffle, so no task receives a whole group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_as, rank).filter(col(rank_as) <= limit)


def with_stored_position(df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a Parquet table that Spark wrote from a sorted DataFrame.

    A row's position is its index within its file plus the row count of all preceding files. Only
    the per-file counts, one for each task of the sort, are shuffled to a single partition.
    """
    file_name = col("_metadata.file_name")
    indexed_df = df.select(
        "*",
        regexp_extract(file_name, r"^part-(\d+)", 1).cast("int").alias("_part"),
        file_name.alias("_file"),
        col("_metadata.row_index").alias("_index"),
    )
    file_counts = indexed_df.groupBy("_part", "_file").count()
    file_offset = F.sum("count").over(Window.orderBy("_part", "_file")) - col("count")
    offsets_df = file_counts.select("_file", file_offset.alias("_offset"))
    position = col("_offset") + col("_index") + 1
    strategy = "broadcast" if len(df.inputFiles()) <= _MAX_BROADCAST_FILES else "merge"
    indexed_df = indexed_df.join(offsets_df.hint(strategy), "_file")
    return indexed_df.select(*df.columns, position.alias(output_col))
