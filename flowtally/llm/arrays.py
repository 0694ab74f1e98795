"""Represent text as flat NumPy arrays for vectorized processing of whole batches.

Ragged data is a flat array plus ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

SLICE_BYTES = 512 * 1024
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_ROW_BYTES = 256


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and repair invalid UTF-8 so Python can decode the text."""
    return make_valid_utf8(coalesce(col(column), lit(""))).alias(column)


def slice_by_bytes(values: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous row slices of about ``target_bytes``, plus at most one oversized value."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(lengths + _ROW_BYTES) // target_bytes)) + 1
    )
    return [
        slice(start, end) for start, end in pairwise([0, *split_points, len(values)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices small enough for their working arrays to fit in the CPU cache."""
    for batch in batches:
        if batch.num_rows:
            yield from (
                batch[rows] for rows in slice_by_bytes(batch[column], target_bytes)
            )


def make_text_udf(
    func: Callable[[list[str]], pa.Array], schema: str, target_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each slice of texts and is evaluated once."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[rows].to_pylist())
                for rows in slice_by_bytes(texts, target_bytes)
            ]
        )

    # Mark as nondeterministic so Spark doesn't re-evaluate the UDF for a filter on its result.
    return arrow_udf(apply_in_slices, schema).asNondeterministic()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index where any column differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets of the lowercased texts, padded with a space on each side."""
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets([len(text) for text in padded])


def char_mask(
    predicate: Callable[[np.ndarray], np.ndarray], code_points: np.ndarray
) -> np.ndarray:
    """Evaluate a predicate such as ``np.char.isalpha`` once per character via a lookup table."""
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32)
    return predicate(alphabet.view("U1"))[code_points]


def hash_words(
    texts: Sequence[str], is_word_char: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the lowercased runs matching ``is_word_char``, and row offsets."""
    code_points, offsets = to_code_points(texts)
    word_mask = char_mask(is_word_char, code_points)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    position_char_keys = (
        concat_ranges(1, lengths).astype(np.uint64) << np.uint64(32)
        | code_points[word_mask]
    )
    hashes = np.add.reduceat(
        mix64(position_char_keys), lengths_to_offsets(lengths)[:-1]
    )
    return hashes, np.searchsorted(starts, offsets)


def flatten_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null binary values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), flat)
