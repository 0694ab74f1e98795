"""Column expressions shared by the native Spark SQL operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    floor,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_empty(col_name: str) -> Column:
    return coalesce(col(col_name), lit(""))


def tokenize_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a nested lambda references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of an integer array.

    Appending to an array copies it, so a simple fold would be quadratic. This uses a Hillis-Steele
    scan instead, adding the array to itself shifted by 1, 2, 4, ... positions.
    """

    def add_shifted(sums: Column, level: Column) -> Column:
        zeros = array_repeat(lit(0), F.pow(lit(2), level).cast("int"))
        return zip_with(
            sums, F.slice(concat(zeros, sums), 1, size(sums)), lambda a, b: a + b
        )

    def scan(values: Column) -> Column:
        last_level = floor(log2(size(values) + 1))
        return aggregate(sequence(lit(0), last_level), values, add_shifted)

    return let(numbers, scan)


def deterministic_uniform(key: str, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(key, lit(seed)), 11) / float(1 << 53)
