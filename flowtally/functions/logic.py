"""Combine any number of boolean conditions using SQL null semantics."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)
