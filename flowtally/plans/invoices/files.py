"""Read JSON Lines invoice files from a landing folder and infer their schema."""

import json
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    lit,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from flowtally.functions.numbers import array_sum, parse_decimal, parse_whole
from flowtally.operators.codec import decode_json
from flowtally.operators.inference import (
    merge_schemas,
    field_paths,
    infer_json_schema,
    to_parquet_compatible,
)
from flowtally.paths import SharedPath
from flowtally.schemas import INVOICE_SCHEMA, record
from flowtally.sources.files import source_file_name, stream_files
from flowtally.sources.landing import restore_folder
from flowtally.sources.tables import read_for_parsing
from flowtally.streaming.replay import Replay
from flowtally.streaming.sinks import for_each_batch
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import BatchLog
from flowtally.workspace import new_workspace

_SCHEMA_FILE = "_inferred_schema.json"


@dataclass(frozen=True)
class InvoiceFolder:
    """Landing folder source that streams up to ``files_per_batch`` files per micro-batch."""

    spark: SparkSession
    folder: str
    files_per_batch: int | None = 1

    def inferred_schema(self, schema_path: SharedPath) -> StructType:
        """Load the saved schema, first inferring it from all landed files if it does not exist."""
        if not schema_path.exists():
            lines = self.spark.read.text(
                self.folder, lineSep="\n", recursiveFileLookup=True
            )
            save_inferred_schema(lines.toDF("line_text"), schema_path)
        return StructType.fromJson(json.loads(schema_path.read_text()))

    def stream(self, schema: StructType) -> DataFrame:
        lines = stream_files(
            self.spark,
            self.folder,
            "text",
            "value string",
            self.files_per_batch,
            lineSep="\n",
        )
        file_lines = lines.select(
            source_file_name().alias("file_name"), col("value").alias("_line")
        )
        return decode_json(file_lines, "_line", schema, reserved=["batch_id"]).drop(
            "_line"
        )


def stream_invoice_files(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = 1,
    inferred_schema: str | None = None,
) -> DataFrame:
    """Stream invoices from a landing folder, each with its source ``file_name``.

    Only declared fields are read by default. If ``inferred_schema`` is a schema file path, that
    schema's additional fields are merged in. If the file does not exist, the schema is inferred
    from the folder and saved there, so a restart uses the same types regardless of newer files.
    """
    files = InvoiceFolder(spark, folder, files_per_batch)
    if inferred_schema is None:
        return files.stream(INVOICE_SCHEMA)
    inferred = files.inferred_schema(SharedPath(spark, inferred_schema))
    return files.stream(merge_schemas(INVOICE_SCHEMA, inferred))


def start_inferred_load(
    files: InvoiceFolder, output: str, spec: StreamSpec
) -> StreamingQuery:
    """Append landed invoices to a table whose schema is inferred on the first run."""
    invoices = files.stream(_build_table_schema(files, output))
    well_formed = invoices.filter(~col("malformed")).drop("malformed", "mistyped")
    table = BatchLog(files.spark, output)
    table.declare(well_formed.schema)
    return for_each_batch(well_formed, spec, table.append)


def save_inferred_schema(lines: DataFrame, schema_path: SharedPath) -> StructType:
    """Infer the invoice schema from ``line_text`` and save it for use at stream startup."""
    schema = infer_json_schema(lines, "line_text")
    schema_path.create_text(schema.json())
    return schema


def compare_with_declared_schema(
    spark: SparkSession, inferred: StructType
) -> DataFrame:
    """Return one row per inferred field, flagging whether the declared schema includes it."""
    declared_fields = dict(field_paths(INVOICE_SCHEMA))
    inferred_fields = dict(field_paths(inferred))
    type_names = [
        data_type.simpleString().partition("<")[0]
        for data_type in inferred_fields.values()
    ]
    columns = {
        "field_path": pa.array(list(inferred_fields), pa.string()),
        "inferred_type": pa.array(type_names, pa.string()),
        "declared": pa.array(
            [path in declared_fields for path in inferred_fields], pa.bool_()
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def invoice_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the landed invoices and compare it with the declared schema."""
    lines = read_for_parsing(spark, data_dir, "invoice_file_lines")
    inferred = save_inferred_schema(
        lines, new_workspace(spark, "inference") / "invoice.json"
    )
    return compare_with_declared_schema(spark, inferred)


def invoice_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed invoices using an inferred schema and return each with its undeclared fields."""
    files = InvoiceFolder(
        spark, restore_folder(spark, data_dir, "invoice_file_lines"), None
    )
    replay = Replay(spark, "inferred_load")
    replay.run(start_inferred_load, files)
    invoices = BatchLog(spark, replay.output).read()
    schema = _build_table_schema(files, replay.output)
    columns_by_field = dict(zip(schema.names, map(col, invoices.columns[1:])))

    def serialize_field(name: str) -> Column:
        is_nested = name in columns_by_field and isinstance(
            schema[name].dataType, StructType | ArrayType
        )
        return (
            to_json(columns_by_field[name].cast(schema[name].dataType))
            if is_nested
            else cast_to_string(name)
        )

    def cast_to_string(name: str) -> Column:
        return columns_by_field.get(name, lit(None)).cast("string")

    def parse_quantity(item: Column) -> Column:
        quantity = from_json(item, "ItemQty string")["ItemQty"]
        number = parse_decimal(quantity)
        return coalesce(
            parse_whole(quantity), when(number % 1 == 0, number).try_cast("bigint")
        )

    items = from_json(serialize_field("InvoiceLineItems"), "array<string>")
    undeclared_names = [
        name for name in schema.names if name not in INVOICE_SCHEMA.names
    ]
    undeclared_values = struct(*map(columns_by_field.get, undeclared_names)).cast(
        StructType([schema[n] for n in undeclared_names])
    )
    non_null_names = [
        when(columns_by_field[name].isNotNull(), name)
        for name in sorted(undeclared_names)
    ]
    return invoices.select(
        "file_name",
        serialize_field("InvoiceNumber").alias("invoice_number"),
        parse_decimal(serialize_field("TotalAmount")).alias("total_amount"),
        parse_decimal(serialize_field("TaxableAmount")).alias("taxable_amount"),
        coalesce(array_sum(transform(items, parse_quantity), "bigint"), lit(0)).alias(
            "item_units"
        ),
        concat_ws(",", *non_null_names).alias("undeclared_fields"),
        to_json(undeclared_values).alias("undeclared_json"),
    )


def _build_table_schema(files: InvoiceFolder, output: str) -> StructType:
    """Build the schema with declared fields first, so they keep their column names on collision."""
    inferred = files.inferred_schema(SharedPath(files.spark, output) / _SCHEMA_FILE)
    fields = sorted(inferred, key=lambda field: field.name not in INVOICE_SCHEMA.names)
    return record(
        **{field.name: to_parquet_compatible(field.dataType) for field in fields}
    )
