"""The spread between a group's lowest and highest price."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide


def price_range(
    df: DataFrame,
    keys: Sequence[Column | str],
    low_col: str,
    high_col: str,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return the ``lowest`` and ``highest`` price per key and the ``percent_change`` between them.

    Prices are rounded to two decimals and the percentage to a whole number. The percentage uses the
    rounded prices, so it can be reproduced from the output, and is null if the lowest price is 0.
    ``extra`` aggregates are computed in the same aggregation.
    """
    bounds_df = df.groupBy(*keys).agg(
        F.round(F.min(low_col), 2).alias("lowest"),
        F.round(F.max(high_col), 2).alias("highest"),
        *extra
    )
    percent_change = (try_divide("highest", "lowest") - 1) * 100
    return bounds_df.withColumn("percent_change", F.round(percent_change))
