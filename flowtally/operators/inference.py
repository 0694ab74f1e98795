"""Infer the schema of JSON records and compare it with a declared schema."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, schema_of_variant_agg, try_parse_json
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from flowtally.operators.codec import decode_json
from flowtally.schemas import record
from flowtally.session import scoped_settings

_INFERENCE_CONF = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def infer_json_schema(df: DataFrame, value_col: str) -> StructType:
    """Infer the narrowest schema that fits every JSON object in ``value_col``, without sampling.

    Integers are inferred as ``bigint`` and other numbers as ``double``. Mixed-type and all-null
    fields fall back to ``string``. Malformed records are ignored.
    """
    valid_df = decode_json(df.select(value_col), value_col, record()).filter(
        ~col("malformed")
    )
    schema_agg = schema_of_variant_agg(try_parse_json(col(value_col).cast("string")))
    with scoped_settings(df.sparkSession, _INFERENCE_CONF):
        variant_schema = valid_df.agg(schema_agg).first()[0]
    if not variant_schema.startswith("OBJECT"):
        return record()
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    return _normalize_inferred_type(DataType.fromDDL(ddl))


def field_paths(data_type: DataType, path: str = "") -> Iterator[tuple[str, DataType]]:
    """Yield each nested path and its type, using ``.`` for fields and ``[]`` for array elements."""
    if isinstance(data_type, StructType):
        prefix = f"{path}." if path else ""
        children = [(prefix + field.name, field.dataType) for field in data_type]
    elif isinstance(data_type, ArrayType):
        children = [(f"{path}[]", data_type.elementType)]
    else:
        children = []
    for child_path, child_type in children:
        yield child_path, child_type
        yield from field_paths(child_type, child_path)


def merge_schemas(declared: DataType, inferred: DataType | None) -> DataType:
    """Add new inferred fields to the declared type, widening ``int`` to ``bigint`` as inferred.

    Declared fields otherwise keep their type, so one bad value cannot turn a column into a string.
    """
    if isinstance(declared, StructType) and isinstance(inferred, StructType):
        inferred_types = {field.name: field.dataType for field in inferred}
        merged_types = {
            f.name: merge_schemas(f.dataType, inferred_types.pop(f.name, None))
            for f in declared
        }
        return record(
            **merged_types,
            **{
                name: to_parquet_compatible(data_type)
                for name, data_type in inferred_types.items()
            },
        )
    if isinstance(declared, ArrayType) and isinstance(inferred, ArrayType):
        return ArrayType(merge_schemas(declared.elementType, inferred.elementType))
    return inferred if (declared, inferred) == (IntegerType(), LongType()) else declared


def to_parquet_compatible(data_type: DataType) -> DataType:
    """Recursively replace empty structs, which Parquet cannot store, with strings."""
    if isinstance(data_type, StructType):
        return (
            record(**{f.name: to_parquet_compatible(f.dataType) for f in data_type})
            if data_type
            else StringType()
        )
    return (
        ArrayType(to_parquet_compatible(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else data_type
    )


def _normalize_inferred_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return record(
            **{
                field.name: _normalize_inferred_type(field.dataType)
                for field in data_type
            }
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_normalize_inferred_type(data_type.elementType))
    if isinstance(data_type, FractionalType):
        return DoubleType()
    return data_type if isinstance(data_type, LongType | BooleanType) else StringType()
