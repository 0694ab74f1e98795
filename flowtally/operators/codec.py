"""Deserialize message values into columns and serialize rows into key/value messages."""

from collections.abc import Sequence
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    is_valid_utf8,
    lit,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from flowtally.functions.avro import from_avro, to_avro
from flowtally.functions.json_text import json_elements, deduplicate_json_keys
from flowtally.schemas import record, to_snake_case_schema

# Envelope field names are randomized so that a producer's payload cannot collide with them.
_BODY, _END, _FAULT = (
    f"{name}_{uuid4().hex[:12]}" for name in ("body", "end", "fault")
)
_ERROR_FLAGS = ("malformed", "mistyped")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _FAULT,
}


def evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a projected expression into the filter. A filter cannot be pushed
    below a generator, so exploding a one-element array acts as an optimization barrier.
    """
    return df.withColumn(name, value).withColumn(name, explode_outer(array(name)))


def decode_json(
    df: DataFrame, value: str, schema: StructType, reserved: Sequence[str] = ()
) -> DataFrame:
    """Parse the JSON object in column ``value`` into snake_case columns and two error flags.

    ``malformed``: the value is null or not exactly one JSON object in UTF-8; all fields are null.
    ``mistyped``: a field's value does not match its type; only that field is null.
    A field name that collides with an existing column or ``reserved`` gets a trailing underscore.

    Spark's parser ignores trailing text and does not distinguish syntax errors from type errors.
    The text is therefore wrapped in an array and followed by an end marker, which is the second
    element only if there is no trailing text. A valid record is parsed once. A corrupt record gets
    a separate syntax check, since the parser may have skipped an error along with a field, and is
    then reparsed keeping only the last value of each duplicate key.
    """
    named = to_snake_case_schema(schema, taken=[*df.columns, *_ERROR_FLAGS, *reserved])
    envelope, payload = _build_decoder(value, schema, named)
    return evaluate_once(
        df.withColumn("_envelope", envelope), "_record", payload
    ).select(
        *df.columns,
        col("_record").isNull().alias("malformed"),
        col("_record")[_FAULT].isNotNull().alias("mistyped"),
        *[f"_record.{name}" for name in named.names],
    )


def encode_json(
    df: DataFrame, key: str, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Build messages whose ``value`` is a compact JSON object of the non-null ``fields``."""
    value = to_json(struct(*fields), {"ignoreNullFields": "true"})
    return df.select(col(key).cast("string").alias("key"), value.alias("value"), *keep)


def encode_avro(df: DataFrame, key: str) -> DataFrame:
    """Build messages whose ``value`` is the whole row serialized as an Avro record."""
    value = to_avro(df.sparkSession, struct(*df.columns), df.schema)
    return df.select(col(key).cast("string").alias("key"), value.alias("value"))


def decode_avro(df: DataFrame, value: str, schema: StructType) -> DataFrame:
    """Deserialize the Avro record in column ``value`` into snake_case columns."""
    payload = from_avro(df.sparkSession, col(value), schema).cast(
        to_snake_case_schema(schema)
    )
    return evaluate_once(df, "_record", payload).select(*df.columns, "_record.*")


@lru_cache(maxsize=64)
def _build_decoder(
    value: str, schema: StructType, named: StructType
) -> tuple[Column, Column]:
    """Build the ``_envelope`` and payload expressions. Cached because this takes many JVM calls."""
    text = col(value).cast("string")
    envelope = col("_envelope")
    wrapped_json = concat(lit(f'{{"{_BODY}":['), text, lit(f',{{"{_END}":true}}]}}'))
    parsed = get(envelope[_BODY], 0).cast(_add_string_field(named, _FAULT))
    corrupt_record = envelope[_FAULT]
    payload = when(
        corrupt_record.isNull(), when(_has_end_marker(envelope), parsed)
    ).when(
        _has_end_marker(_envelope(corrupt_record, record())),
        _reparse_object_arrays(text, schema, named),
    )
    return when(is_valid_utf8(text), _envelope(wrapped_json, schema)), payload


def _envelope(wrapped_json: Column, schema: StructType) -> Column:
    fields = {_BODY: ArrayType(_add_string_field(schema, _END)), _FAULT: StringType()}
    return from_json(wrapped_json, record(**fields), _STRICT_JSON_OPTIONS)


def _has_end_marker(envelope: Column) -> Column:
    return get(envelope[_BODY], 1)[_END].isNotNull()


def _reparse_object_arrays(
    text: Column, schema: StructType, named: StructType
) -> Column:
    """Reparse a record, nulling only the non-object elements in its arrays of structs.

    Spark would otherwise null the whole array if any element is not an object.
    """

    def parse_array(json_str: Column, name: str, element_type: StructType) -> Column:
        array_json = from_json(json_str, record(**{name: StringType()}))[name]
        is_array = from_json(json_str, record(**{name: ArrayType(StringType())}))[
            name
        ].isNotNull()
        return transform(
            json_elements(when(is_array, array_json)),
            lambda x: when(
                x.startswith("{"), from_json(x, element_type, _STRICT_JSON_OPTIONS)
            ),
        )

    def parse_record(json_str: Column) -> Column:
        parsed = from_json(
            json_str, _add_string_field(schema, _FAULT), _STRICT_JSON_OPTIONS
        )
        parsed = parsed.cast(_add_string_field(named, _FAULT))
        for field, output_field in zip(schema, named):
            element_type = getattr(field.dataType, "elementType", None)
            if isinstance(element_type, StructType):
                parsed_array = parse_array(json_str, field.name, element_type).cast(
                    output_field.dataType
                )
                parsed = parsed.withField(f"`{output_field.name}`", parsed_array)
        return parsed

    return transform(array(deduplicate_json_keys(text, schema)), parse_record)[0]


def _add_string_field(schema: StructType, name: str) -> StructType:
    return StructType(list(schema)).add(name, StringType())
