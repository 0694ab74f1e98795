"""Simple, unoptimized reference implementations to test the library against."""

import json
import struct
from collections import Counter
from collections.abc import Iterable, Iterator
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.types import ArrayType, DataType, StructType

from flowtally.plans.invoices.records import FLAT_ITEM_SCHEMA
from flowtally.schemas import snake_case

_INTEGER_BITS = {"int": 32, "bigint": 64}


def parse_object(value: str | bytes | None) -> dict | None:
    """Parse a value as a JSON object, returning None if it is anything else."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        text = value.decode() if isinstance(value, bytes) else value
        parsed = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def decode(value: str | bytes | None, schema: StructType) -> dict:
    """Decode a JSON record into snake_case fields, using None for missing or mistyped values."""
    return _coerce_to_type(parse_object(value) or {}, schema)


def flatten_line_items(invoices: Iterable[dict]) -> Iterator[list]:
    for invoice in invoices:
        for item in invoice["invoice_line_items"] or []:
            fields = {**invoice, **(invoice["delivery_address"] or {}), **(item or {})}
            yield [fields.get(snake_case(name)) for name in FLAT_ITEM_SCHEMA.names]


def points(amount: float | None) -> int | None:
    if amount is None:
        return None
    rounded = int(Decimal(amount * 0.2).to_integral_value(ROUND_HALF_UP))
    return rounded if -(2**31) <= rounded < 2**31 else None


def avro_record(values: Iterable) -> bytes:
    """Encode values as a binary Avro record in which every field is a ``[type, null]`` union."""
    encoded = b""
    for value in values:
        if value is None:
            encoded += _encode_avro_long(1)
        elif isinstance(value, str):
            encoded += (
                _encode_avro_long(0)
                + _encode_avro_long(len(value.encode()))
                + value.encode()
            )
        elif isinstance(value, float):
            encoded += _encode_avro_long(0) + struct.pack("<d", value)
        else:
            encoded += _encode_avro_long(0) + _encode_avro_long(value)
    return encoded


def find_frequent_itemsets(baskets: list[set], threshold: int) -> dict[tuple, int]:
    """Map each sorted itemset found in at least ``threshold`` baskets to its support count."""
    support_counts = {}

    def extend_itemset(prefix: tuple, matching_baskets: list[set]) -> None:
        counts = Counter(item for basket in matching_baskets for item in basket)
        for item, count in counts.items():
            if count >= threshold and (not prefix or item > prefix[-1]):
                support_counts[(*prefix, item)] = count
                extend_itemset(
                    (*prefix, item),
                    [basket for basket in matching_baskets if item in basket],
                )

    extend_itemset((), baskets)
    return support_counts


def _encode_avro_long(number: int) -> bytes:
    remaining = 2 * number if number >= 0 else -2 * number - 1
    encoded = []
    while remaining > 127:
        remaining, low_bits = divmod(remaining, 128)
        encoded.append(low_bits + 128)
    return bytes([*encoded, remaining])


def _coerce_to_type(value, data_type: DataType):
    if value is None:
        return None
    if isinstance(data_type, StructType):
        if not isinstance(value, dict):
            return None
        return {
            snake_case(f.name): _coerce_to_type(value.get(f.name), f.dataType)
            for f in data_type
        }
    if isinstance(data_type, ArrayType):
        return (
            [_coerce_to_type(x, data_type.elementType) for x in value]
            if type(value) is list
            else None
        )
    if data_type.simpleString() == "string":
        compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        return value if isinstance(value, str) else compact_json
    if data_type.simpleString() == "double":
        return float(value) if type(value) in (int, float) else None
    bound = 2 ** (_INTEGER_BITS[data_type.simpleString()] - 1)
    return value if type(value) is int and -bound <= value < bound else None
