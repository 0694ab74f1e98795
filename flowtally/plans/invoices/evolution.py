"""Load the invoice topic into a table with schema evolution, adding columns for new fields."""

import json
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    bool_and,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from flowtally.functions.json_text import json_members
from flowtally.functions.logic import all_of
from flowtally.functions.numbers import parse_boolean, parse_decimal, parse_whole
from flowtally.functions.times import week_start
from flowtally.plans.invoices.records import INVOICE_COLUMNS, decode_invoices
from flowtally.schemas import INVOICE_SCHEMA, normalize_column_names, record
from flowtally.sources.tables import read_for_parsing
from flowtally.sources.topics import LOG_ORDER_COLUMNS
from flowtally.streaming.replay import PeriodFeed, Replay
from flowtally.streaming.sinks import cached, for_each_batch
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import BatchLog

MAX_ADDED_COLUMNS = 2000

_VERSION_FILE = "_added_fields.json"
_FIXED_COLUMNS = (*LOG_ORDER_COLUMNS, *INVOICE_COLUMNS, "rescued")

# Parsers for a JSON object member, narrowest type first. Each returns null on a type mismatch.
_PARSERS_BY_TYPE = {
    "boolean": lambda member: parse_boolean(member["json"]),
    "bigint": lambda member: parse_whole(member["json"]),
    "double": lambda member: parse_decimal(member["json"]),
    "string": lambda member: member["text"],
}


class AddedField(NamedTuple):
    name: str
    kind: str
    batch_id: int


class EvolvingTable:
    """Invoice table with a column for every top-level field that has had a non-null value.

    A new column's type is fixed to the narrowest type that fits its first batch. Later values that
    do not match are stored as null, with their JSON preserved in the ``rescued`` map column. Fields
    beyond the ``most_added`` column limit are also rescued, which guards against producers that use
    data as field names. Each batch is committed together with its schema version, so existing files
    are never rewritten.
    """

    def __init__(
        self, spark: SparkSession, location: str, most_added: int = MAX_ADDED_COLUMNS
    ):
        self._rows = BatchLog(spark, location)
        self._most_added = most_added

    def declare(self, invoices: DataFrame) -> None:
        self._rows.declare(_project_typed_columns(invoices, []).schema)

    def added_fields(self, before: int | None = None) -> list[AddedField]:
        """Return the added fields as of the latest batch, or the last batch before ``before``."""
        latest_batch_id = max(self._rows.batch_ids(before), default=None)
        fields_json = (
            "[]"
            if latest_batch_id is None
            else (self._rows.folder(latest_batch_id) / _VERSION_FILE).read_text()
        )
        return [AddedField(*field) for field in json.loads(fields_json)]

    def write_batch(self, invoices: DataFrame, batch_id: int) -> None:
        added_fields = self.added_fields(before=batch_id)
        with cached(invoices):
            new_fields = _infer_new_fields(
                invoices,
                [*INVOICE_SCHEMA.names, *(field.name for field in added_fields)],
            )
            fields_to_add = (
                new_fields.orderBy("name")
                .limit(self._most_added - len(added_fields))
                .collect()
            )
            added_fields += [
                AddedField(name, type_name, batch_id)
                for name, type_name in fields_to_add
            ]
            self._rows.append(
                _project_typed_columns(invoices, added_fields),
                batch_id,
                {_VERSION_FILE: json.dumps(added_fields)},
            )

    def read(self) -> DataFrame:
        """Read all rows with the latest schema. Columns added after a row was written are null."""
        fields_by_column = _assign_column_names(self.added_fields())
        column_types = {
            column: DataType.fromDDL(field.kind)
            for column, field in fields_by_column.items()
        }
        return self._rows.read(extra=record(**column_types))


def start_growing_table(
    messages: DataFrame,
    output: str,
    spec: StreamSpec,
    *,
    most_added: int = MAX_ADDED_COLUMNS
) -> StreamingQuery:
    """Append invoices to a table, adding columns for new fields and rescuing mismatched values."""
    well_formed = decode_invoices(messages).filter(~col("malformed"))
    members = F.filter(json_members(col("msg_value").cast("string")), _is_undecoded)
    members_by_name = map_from_entries(
        transform(members, lambda member: struct(member["name"], member))
    )
    invoices = well_formed.select(
        *LOG_ORDER_COLUMNS, *INVOICE_COLUMNS, members_by_name.alias("members")
    )
    table = EvolvingTable(messages.sparkSession, output, most_added)
    table.declare(invoices)
    return for_each_batch(invoices, spec, table.write_batch)


def read_growing_table(spark: SparkSession, output: str) -> DataFrame:
    return EvolvingTable(spark, output).read()


def invoice_table_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pilot invoices in weekly batches and summarize the resulting schema.

    Returns the week each field was added, its inferred type and its non-null and rescued row counts.
    """
    replay = Replay(spark, "table_evolution")
    messages = read_for_parsing(spark, data_dir, "invoice_pilot_messages")
    feed = PeriodFeed(messages, week_start(col("msg_time")), replay.folder / "topic")
    feed.run_per_period(replay, start_growing_table)

    table = EvolvingTable(spark, replay.output)
    declared_fields = {
        column: (name, None, None)
        for column, name in zip(INVOICE_COLUMNS, INVOICE_SCHEMA.names)
    }
    fields = declared_fields | _assign_column_names(table.added_fields())
    non_null_names = array(
        *[when(isnotnull(column), name) for column, (name, *_) in fields.items()]
    )
    invoices = table.read()
    count_dfs = [
        invoices.select(explode(names).alias("field_name"))
        .groupBy("field_name")
        .count()
        for names in (array_compact(non_null_names), map_keys("rescued"))
    ]
    arrow_types = {
        "field_name": pa.string(),
        "added_type": pa.string(),
        "batch_id": pa.int64(),
    }
    columns = [list(values) for values in zip(*fields.values())]
    field_stats = spark.createDataFrame(
        pa.table(columns, schema=pa.schema(arrow_types))
    )
    for name, count_df in zip(("filled", "lost"), count_dfs):
        field_stats = field_stats.join(
            count_df.toDF("field_name", name), "field_name", "left"
        )
    return field_stats.select(
        "field_name",
        feed.period_of(col("batch_id")).alias("added_week"),
        "added_type",
        coalesce("filled", lit(0)).alias("filled_rows"),
        coalesce("lost", lit(0)).alias("rescued_rows"),
    )


def _is_undecoded(member: Column) -> Column:
    """Check that no invoice column holds the member's value. Only such members need raw text."""
    return all_of(
        (member["name"] != name) | isnull(column)
        for name, column in zip(INVOICE_SCHEMA.names, INVOICE_COLUMNS)
    )


def _infer_new_fields(invoices: DataFrame, known_names: list[str]) -> DataFrame:
    members = invoices.select(explode("members").alias("name", "member"))
    candidate_types = [
        when(bool_and(parse(col("member")).isNotNull()), type_name)
        for type_name, parse in _PARSERS_BY_TYPE.items()
    ]
    return (
        members.filter(~col("name").isin(known_names))
        .groupBy("name")
        .agg(coalesce(*candidate_types))
    )


def _assign_column_names(added_fields: list[AddedField]) -> dict[str, AddedField]:
    names = normalize_column_names(
        [field.name for field in added_fields], taken=[*_FIXED_COLUMNS, "batch_id"]
    )
    return dict(zip(names, added_fields))


def _project_typed_columns(
    invoices: DataFrame, added_fields: list[AddedField]
) -> DataFrame:
    members = col("members")
    values = {
        name: col(column) for name, column in zip(INVOICE_SCHEMA.names, INVOICE_COLUMNS)
    }
    for name, type_name, _ in added_fields:
        values[name] = _PARSERS_BY_TYPE[type_name](try_element_at(members, lit(name)))
    parsed_names = array_compact(
        array(*[when(v.isNotNull(), name) for name, v in values.items()])
    )
    unparsed_names = array_except(map_keys(members), parsed_names)
    rescued = map_from_entries(
        transform(unparsed_names, lambda n: struct(n, members[n]["json"]))
    )
    added_columns = [
        values[field.name].alias(column)
        for column, field in _assign_column_names(added_fields).items()
    ]
    return invoices.select(
        *LOG_ORDER_COLUMNS, *INVOICE_COLUMNS, rescued.alias("rescued"), *added_columns
    )
