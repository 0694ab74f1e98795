"""Joins that choose their strategy from the measured input size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    date_from_unix_date,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    unix_date,
    xxhash64,
)

BROADCAST_BYTES = 32 * 1024 * 1024

_MAX_PUSHDOWN_DATES = 366
_NUM_SALTS = 4096


def with_join_hint(df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Measure ``df`` and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    return df.hint("broadcast" if _json_size_bytes(df) <= broadcast_bytes else "merge")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join a possibly skewed ``df`` with ``lookup_df``, which must have one row per key.

    A lookup table of at most ``broadcast_bytes`` is broadcast; a larger one uses ``salted_join``.
    Either side may be read twice, so materialize expensive inputs first.
    """
    if _json_size_bytes(lookup_df) <= broadcast_bytes:
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, [key], spread_by=spread_by, how=how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join with ``df`` salted by ``spread_by``, replicating lookup rows only to salts in use."""
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(_NUM_SALTS)))
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df.hint("merge"), keys)
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def null_safe_semi_join(
    df: DataFrame, keys_df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Left semi join ``df`` with ``keys_df`` on all ``keys_df`` columns, with null-safe equality.

    The distinct keys are broadcast if they total at most ``broadcast_bytes``, so a small batch can
    be looked up in a large table without shuffling the table. Otherwise both sides are shuffled.
    Date keys are also pushed down as a filter so that the scan can skip other dates.
    """
    join_key = struct(*keys_df.columns)
    date_cols = _date_columns(keys_df)
    distinct_keys = keys_df.distinct()
    size_agg = F.sum(octet_length(to_json(join_key)))
    date_aggs = [collect_set(unix_date(name)) for name in date_cols]
    size_bytes, *days_per_col = distinct_keys.agg(size_agg, *date_aggs).first()
    for name, days in zip(date_cols, days_per_col):
        if len(days) <= _MAX_PUSHDOWN_DATES:
            date_filter = col(name).isin(
                [date_from_unix_date(lit(day)) for day in days]
            )
            df = df.filter(date_filter | isnull(name))
    strategy = "broadcast" if (size_bytes or 0) <= broadcast_bytes else "merge"
    hinted_keys = distinct_keys.select(join_key.alias("_wanted")).hint(strategy)
    return df.join(hinted_keys, join_key == col("_wanted"), "left_semi")


def _date_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "date"]


def _json_size_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
