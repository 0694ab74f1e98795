"""Avro binary encoding of flat records whose fields are all nullable.

Uses Spark's built-in functions when the spark-avro package is on the classpath. Otherwise, falls
back to vectorized Arrow UDFs that read and write the same bytes.
"""

import json
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.avro import functions as spark_avro
from pyspark.sql.types import StructType

# Pickle the UDF helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps the supported Spark types to Avro type names.
_AVRO_TYPES = {"string": "string", "int": "int", "bigint": "long", "double": "double"}

# Encoded branch indices of a [type, "null"] union.
_VALUE_BRANCH = b"\x00"
_NULL_BRANCH = b"\x02"


def avro_schema(schema: StructType) -> str:
    """Return the JSON Avro schema that consumers need to read the encoded records."""
    fields = [
        {"name": name, "type": [avro_type, "null"]}
        for name, avro_type in _get_avro_types(schema).items()
    ]
    return json.dumps({"type": "record", "name": "topLevelRecord", "fields": fields})


def to_avro(spark: SparkSession, record: Column, schema: StructType) -> Column:
    """Serialize a struct of type ``schema`` as one Avro record, with no header or schema ID."""
    if has_spark_avro(spark):
        return spark_avro.to_avro(record, avro_schema(schema))
    avro_types = _get_avro_types(schema)
    return arrow_udf(lambda records: encode_records(records, avro_types), "binary")(
        record
    )


def from_avro(spark: SparkSession, value: Column, schema: StructType) -> Column:
    """Deserialize an Avro record into a struct. All fields of a corrupt record are null."""
    if has_spark_avro(spark):
        return spark_avro.from_avro(value, avro_schema(schema), {"mode": "PERMISSIVE"})
    avro_types = _get_avro_types(schema)
    raw_schema = ", ".join(
        f"`{name}` {'binary' if avro_type == 'string' else avro_type}"
        for name, avro_type in avro_types.items()
    )
    return arrow_udf(lambda values: decode_records(values, avro_types), raw_schema)(
        value
    ).cast(schema)


def has_spark_avro(spark: SparkSession) -> bool:
    try:
        spark.sql("SELECT to_avro(1)")
    except AnalysisException:
        return False
    return True


def encode_records(records: pa.StructArray, avro_types: dict[str, str]) -> pa.Array:
    """Encode a batch of records, given the Avro type of each field."""
    fields = [
        _encode_field(records.field(name), avro_type)
        for name, avro_type in avro_types.items()
    ]
    return pc.binary_join_element_wise(*fields, b"")


def decode_records(values: pa.Array, avro_types: dict[str, str]) -> pa.StructArray:
    """Decode a batch of records. Strings stay binary so invalid UTF-8 cannot fail the batch."""
    cursor = _BatchCursor(values)
    fields = [cursor.read_field(avro_type) for avro_type in avro_types.values()]
    return pa.StructArray.from_arrays(
        fields, list(avro_types), mask=pa.array(cursor.damaged)
    )


def _get_avro_types(schema: StructType) -> dict[str, str]:
    return {field.name: _AVRO_TYPES[field.dataType.simpleString()] for field in schema}


def _encode_field(column: pa.Array, avro_type: str) -> pa.Array:
    if avro_type == "string":
        parts = [_encode_varints(pc.binary_length(column)), column.cast(pa.binary())]
    elif avro_type == "double":
        little_endian = column.fill_null(0).to_numpy().astype("<f8")
        parts = [_binary_array(little_endian, np.full(len(column), 8))]
    else:
        parts = [_encode_varints(column)]
    encoded = pc.binary_join_element_wise(_VALUE_BRANCH, *parts, b"")
    return pc.if_else(column.is_valid(), encoded, _NULL_BRANCH)


def _encode_varints(column: pa.Array) -> pa.Array:
    """Encode zigzag varints: seven bits per byte, with the high bit set on all but the last."""
    values = column.fill_null(0).to_numpy().astype(np.int64)
    zigzag = ((values << 1) ^ (values >> 63)).view(np.uint64)
    shifts = np.arange(0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    shifted = zigzag[:, None] >> shifts
    has_more = shifted > 0x7F
    varint_bytes = np.where(has_more, shifted | 0x80, shifted).astype(np.uint8)
    lengths = has_more.sum(axis=1) + 1
    return _binary_array(
        varint_bytes[np.arange(len(shifts)) < lengths[:, None]], lengths
    )


def _binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


class _BatchCursor:
    """Tracks a read position for each record in a batch. Reads advance only ``active`` records."""

    def __init__(self, values: pa.Array):
        values = values.fill_null(b"").cast(pa.large_binary())
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        self._data = np.append(np.frombuffer(data, np.uint8), np.zeros(8, np.uint8))
        self._position = bounds[:-1]
        self._end = bounds[1:]
        self.damaged = np.zeros(len(values), bool)

    def read_field(self, avro_type: str) -> pa.Array:
        branch = self._varint(~self.damaged)
        self.damaged |= (branch != 0) & (branch != 1)
        has_value = (branch == 0) & ~self.damaged
        if avro_type == "string":
            return pc.if_else(has_value, self._bytes(self._varint(has_value)), None)
        if avro_type == "double":
            raw_bytes = self._data[self._advance(8 * has_value)[:, None] + np.arange(8)]
            return pa.array(raw_bytes.view("<f8").ravel(), mask=~has_value)
        int64_values = self._varint(has_value)
        values = int64_values.astype(np.int32 if avro_type == "int" else np.int64)
        self.damaged |= values != int64_values
        return pa.array(values, mask=~has_value)

    def _varint(self, active: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(active), np.uint64)
        for shift in range(0, 70, 7):
            byte = np.where(active, self._data[self._advance(1 * active)], 0).astype(
                np.uint64
            )
            zigzag |= (byte & 0x7F) << np.uint64(shift)
            active = (byte > 0x7F) & ~self.damaged
            if not active.any():
                break
        self.damaged |= active
        return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)

    def _bytes(self, lengths: np.ndarray) -> pa.Array:
        start = self._advance(lengths)
        lengths = self._position - start
        shift = np.repeat(start - (np.cumsum(lengths) - lengths), lengths)
        return _binary_array(self._data[np.arange(len(shift)) + shift], lengths)

    def _advance(self, lengths: np.ndarray) -> np.ndarray:
        """Advance by ``lengths`` bytes and return the previous positions."""
        start = self._position
        self.damaged |= (lengths < 0) | (lengths > self._end - start)
        self._position = start + np.where(self.damaged, 0, lengths)
        return start
