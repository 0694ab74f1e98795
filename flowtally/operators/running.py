"""Running and whole-group aggregates for groups that may be too large for one task.

A window function sends a whole group to one task. These operators split each group into blocks,
pre-aggregate each block to one row, run the window over those partial aggregates, and merge the
results back into the blocks. They read their input twice, so materialize expensive inputs first.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from flowtally.session import get_shuffle_partitions
from flowtally.workspace import Materializer


def with_balanced_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a ``_block`` ID that range-partitions the rows evenly, even with key or time skew.

    The range boundaries are sampled, so the result must be materialized before it is used.
    """
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order
    )
    return partitioned_df.withColumn("_block", spark_partition_id())


def with_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str, materializer: Materializer
) -> DataFrame:
    """Add global 1-based row numbers by ``order``, valid for the lifetime of ``materializer``."""
    blocks_df = materializer(with_balanced_blocks(df, (), order))
    return with_running_sums(blocks_df, {output_col: lit(1)}, order=order)


def with_running_sums(
    df: DataFrame,
    sums: Mapping[str, Column],
    *,
    order: Sequence[str],
    keys: Sequence[str] = (),
    block: Column | None = None,
    block_sums: DataFrame | None = None,
) -> DataFrame:
    """Add a cumulative sum per key for each of ``sums``, by ``order``, including the current row.

    Either ``df`` must come from ``with_balanced_blocks``, or ``block`` must be non-decreasing in
    ``order``, such as the week of a timestamp. Nulls are skipped, and an all-null sum is null.
    If ``block_sums`` supplies the ``sums`` per key and ``_block``, ``df`` is read only once.
    """
    return _accumulate_by_block(
        df, sums, F.sum, Window.currentRow, keys, block, order, block_sums
    )


def with_previous_max(
    df: DataFrame,
    maximums: Mapping[str, Column],
    *,
    order: Sequence[str],
    keys: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add each of ``maximums`` over the key's preceding rows; null for the key's first row."""
    return _accumulate_by_block(
        df, maximums, F.max, Window.currentRow - 1, keys, block, order
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    sums: Mapping[str, Column | str] | None = None,
    minimums: Mapping[str, Column | str] | None = None,
    salts: int = 4096,
) -> DataFrame:
    """Add group-level sums and minimums to every row.

    Each group is salted into ``salts`` blocks by the hash of column ``spread_by``.
    """
    measures = [(name, F.sum, value) for name, value in (sums or {}).items()]
    measures += [(name, F.min, value) for name, value in (minimums or {}).items()]
    # Wrapping the keys in a struct makes the join null-safe.
    salt = pmod(xxhash64(spread_by), lit(salts)).alias("_salt")
    salted_df = df.withColumn("_block", struct(*keys, salt))
    partial_aggs_df = salted_df.groupBy("_block").agg(
        *[agg_func(value).alias(name) for name, agg_func, value in measures]
    )
    group_window = Window.partitionBy(*[col("_block")[key] for key in keys])
    totals_df = partial_aggs_df.withColumns(
        {name: agg_func(name).over(group_window) for name, agg_func, _ in measures}
    )
    return salted_df.join(totals_df.hint("merge"), "_block").drop("_block")


def _accumulate_by_block(
    df: DataFrame,
    values: Mapping[str, Column],
    agg_func: Callable[[str], Column],
    frame_end: int,
    keys: Sequence[str],
    block: Column | None,
    order: Sequence[str],
    partial_aggs_df: DataFrame | None = None,
) -> DataFrame:
    """Compute running aggregates, seeding each block with a carry row from the key's prior blocks."""
    blocks_df = df.withColumns(
        {**values, "_block": col("_block") if block is None else block}
    )
    if partial_aggs_df is None:
        aggs = [agg_func(name).alias(name) for name in values]
        partial_aggs_df = blocks_df.groupBy(*keys, "_block").agg(*aggs)
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = partial_aggs_df.withColumns(
        {
            "_opening": lit(True),
            **{name: agg_func(name).over(preceding_blocks) for name in values},
        }
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(isnull("_opening"), *order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    seeded_df = blocks_df.unionByName(carry_df, allowMissingColumns=True)
    if block is None:
        # Each balanced block is sized for one task; hash partitioning would give some tasks several.
        seeded_df = seeded_df.repartitionById(
            get_shuffle_partitions(df.sparkSession), "_block"
        )
    return (
        seeded_df.withColumns(
            {name: agg_func(name).over(running_window) for name in values}
        )
        .filter(isnull("_opening"))
        .drop("_block", "_opening")
    )
