"""Explode arrays and text into multiple rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, inline, split


def flatten(
    df: DataFrame, array_col: Column | str, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Explode an array of structs into rows of the ``keep`` columns followed by the struct fields.

    A null element produces a row of null fields; a null or empty array produces no rows.
    """
    return df.select(*keep, inline(array_col))


def split_words(
    df: DataFrame, text_col: str, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return one row per ``word``. Text is split on every space, so a word may be empty."""
    return df.select(*keep, explode(split(text_col, " ")).alias("word"))
