"""Detect schema drift by tracking the fields and JSON types that POS terminals send over time.

A stream's schema is fixed at startup, so new fields are silently dropped and fields that change
type become null. This job reports both cases as they occur.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    from_json,
    get,
    instr,
    left,
    lit,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery

from flowtally.plans.invoices.records import decode_invoices
from flowtally.schemas import INVOICE_SCHEMA
from flowtally.sources.tables import stream_table
from flowtally.streaming.replay import run_replay
from flowtally.streaming.sinks import upsert_changes
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import KeyedTable

FIELD_KIND_KEYS = ("field_name", "value_kind")

# Maps the first character of a JSON value to its type. Any other character indicates a number.
_JSON_KIND_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def field_usage(messages: DataFrame) -> DataFrame:
    """Return the count, time range and ``declared`` flag per top-level field and JSON type."""
    well_formed = decode_invoices(messages, columns=()).filter(~col("malformed"))
    fields = from_json(col("msg_value").cast("string"), "map<string, variant>")
    return (
        well_formed.select("msg_time", explode(fields).alias("field_name", "value"))
        .groupBy("field_name", _json_value_kind(col("value")).alias("value_kind"))
        .agg(
            count("*").alias("occurrences"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn("declared", col("field_name").isin(INVOICE_SCHEMA.names))
    )


def start_field_usage(
    messages: DataFrame, output: str, spec: StreamSpec
) -> StreamingQuery:
    """Upsert the invoice topic's field usage into a table keyed by field name and JSON type."""
    return upsert_changes(field_usage(messages), output, spec, FIELD_KIND_KEYS)


def invoice_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and JSON types in the invoice topic, with first and last seen times."""
    output = run_replay(
        start_field_usage, stream_table(spark, data_dir, "invoice_messages")
    )
    return KeyedTable(spark, output, FIELD_KIND_KEYS).read()


def _json_value_kind(value: Column) -> Column:
    first_char = coalesce(left(to_json(value), lit(1)), lit("n"))
    return get(
        lit(["number", *_JSON_KIND_BY_FIRST_CHAR.values()]),
        instr(lit("".join(_JSON_KIND_BY_FIRST_CHAR)), first_char),
    )
