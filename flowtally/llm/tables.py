"""Corpus table schemas, and helpers for materializing job steps and broadcasting models."""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession

from flowtally.session import lasting_default
from flowtally.sources.tables import repartition_if_small, table_path
from flowtally.workspace import Materializer, scratch_tables

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    path = table_path(data_dir, table_name)
    return repartition_if_small(
        spark.read.schema(SCHEMAS[table_name]).parquet(path), path
    )


@contextmanager
def job_steps(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Like ``scratch_tables``, but delete each step's shuffle files as soon as its table is written.

    Peak disk usage is then that of the largest step rather than the sum of all steps.
    """
    cleanup_conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with lasting_default(spark, cleanup_conf_key, "true"), scratch_tables(
        spark, purpose
    ) as store:
        yield store


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a model's classes, raising if it exceeds ``max_rows``."""
    rows = df.orderBy(df.columns[0]).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"there are more than {max_rows} {description}")
    return rows


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model, using cloudpickle to include its class definitions."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
