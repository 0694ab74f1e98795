"""Access JSON members as raw text, exposing details that Spark's typed parser discards."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    btrim,
    concat,
    from_json,
    lit,
    map_entries,
    map_values,
    replace,
    reverse,
    size,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StructType


def json_members(text: Column) -> Column:
    """Return the ``name``, ``text`` and ``json`` of each non-null member of a valid JSON object.

    ``text`` and ``json`` differ only for strings, where ``text`` is unquoted. For duplicate keys,
    the last occurrence is used.
    """

    def build_member(entry: Column, marked: Column) -> Column:
        json = _to_json_literal(entry["value"], marked).alias("json")
        return struct(entry["key"].alias("name"), entry["value"].alias("text"), json)

    def drop_duplicates_and_nulls(members: Column) -> Column:
        reversed_names = reverse(members["name"])

        def is_last(member: Column, index: Column) -> Column:
            return (
                array_position(reversed_names, member["name"]) == size(members) - index
            )

        return F.filter(
            members,
            lambda member, index: member["json"].isNotNull() & is_last(member, index),
        )

    parsed, marked = (
        from_json(col, "map<string, string>") for col in (text, _mark_strings(text))
    )
    members = zip_with(map_entries(parsed), map_values(marked), build_member)
    return transform(array(members), drop_duplicates_and_nulls)[0]


def deduplicate_json_keys(text: Column, data_type: DataType) -> Column:
    """Keep each key's last occurrence in valid JSON, in every object ``data_type`` declares."""

    def serialize_member(member: Column) -> Column:
        value = member["json"]
        for field in data_type:
            if isinstance(field.dataType, StructType | ArrayType):
                nested_json = deduplicate_json_keys(member["json"], field.dataType)
                value = when(member["name"] == field.name, nested_json).otherwise(value)
        return concat(_quote_json_string(member["name"]), lit(":"), value)

    def deduplicate_element(json: Column) -> Column:
        return deduplicate_json_keys(json, data_type.elementType)

    if isinstance(data_type, StructType):
        opening = "{"
        parts = transform(json_members(text), serialize_member)
        closing = "}"
    elif isinstance(data_type, ArrayType):
        opening = "["
        parts = transform(json_elements(text), deduplicate_element)
        closing = "]"
    else:
        return text
    rebuilt = concat(lit(opening), array_join(parts, ",", "null"), lit(closing))
    return when(text.rlike(rf"^\s*\{opening}"), rebuilt).otherwise(text)


def json_elements(text: Column) -> Column:
    """Return the JSON text of each element of a valid JSON array."""
    parsed, marked = (
        from_json(col, "array<string>") for col in (text, _mark_strings(text))
    )
    return zip_with(parsed, marked, _to_json_literal)


def _mark_strings(text: Column) -> Column:
    """Return JSON with the same structure in which all strings, and only those, end in a space."""
    escapes_removed = replace(replace(text, lit("\\\\")), lit('\\"'))
    return replace(escapes_removed, lit('"'), lit(' "'))


def _to_json_literal(value: Column, marked: Column) -> Column:
    return when(marked.endswith(" "), _quote_json_string(value)).otherwise(value)


def _quote_json_string(value: Column) -> Column:
    return btrim(to_json(array(value)), lit("[]"))
