"""Exact substring deduplication: remove every passage that also occurs in an earlier document.

An index of the whole corpus does not fit on one machine, so the search is sharded by content. Each
window of ``min_length`` bytes has an *anchor* (minimizer): the minimum hash of its substrings of
about half that length. Equal windows have equal anchors. A *segment* is a run of consecutive
windows with the same anchor.

1. Shuffle only the anchors to find those that occur more than once.
2. Partition their segments into shards by anchor, and use each shard's Burrows-Wheeler transform to
   find the first document containing each window. Matching compares bytes; hashes only partition.
3. Salt skewed anchors that are too frequent for one shard across several. Windows that occur first
   within their own shard are then resolved by a cross-shard aggregation.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from flowtally.llm import arrays, bwt
from flowtally.llm.expressions import coalesce_empty
from flowtally.llm.tables import job_steps
from flowtally.operators.joins import lookup
from flowtally.workspace import Materializer, materialize

# Anchors are shuffled as a shard ID plus a 32-bit key. A collision only adds a segment to step 2.
_OCCURRENCE_DTYPE = np.dtype([("key", "<u4"), ("ordinal", "<i4"), ("doc_id", "<i8")])
_KNOWN_REPEAT = 0
_PACKED_SHARD_SCHEMA = "shard long, sightings binary"
_TEXT_BYTES_PER_ANCHOR_SHARD = 8 * 1024 * 1024
_HASH_BATCH_SIZE = 64 * 1024
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_WINDOWS_PER_CHUNK = 1024


class _Segments(NamedTuple):
    """Parallel arrays of each segment's text row, ordinal and byte range in that text, and anchor."""

    rows: np.ndarray
    ordinals: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray


def remove_repeats(
    docs: DataFrame, min_length: int = 50, shard_bytes: int = 512 * 1024
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs in a smaller ``doc_id``.

    Returns ``doc_id``, the UTF-8 text size ``n_bytes``, the maximal ``removed`` byte ranges (start,
    exclusive end) and the ``kept`` bytes, which may end mid-character. Substrings are matched on the
    original input and never span documents. Repeats within a single document are not removed.

    Null text is treated as empty. Rows with the same ID are treated as copies of one document: they
    are not deduplicated against each other, and each is returned. Rows with a null ID are dropped,
    and columns other than ``doc_id`` and ``text`` are ignored. ``shard_bytes`` does not affect the
    result.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8")
    data = coalesce_empty("text").cast("binary").alias("data")
    docs = docs.select(col("doc_id").cast("long"), data).dropna(subset="doc_id")
    with job_steps(docs.sparkSession, "repeats") as store:
        candidates = store(_find_candidate_segments(docs, min_length))
        segments = store(_extract_segments(docs.join(candidates, "doc_id"), min_length))
        repeats = _find_repeated_windows(segments, min_length, shard_bytes, store)
        spans = repeats.groupBy("doc_id").agg(
            collect_list(struct("start", "end")).alias("all")
        )
        merged = spans.select(
            "doc_id", arrow_udf(_merge_spans, _SPANS_SCHEMA)("all").alias("removed")
        )
        removals = materialize(merged, "repeated-spans")

    joined_df = docs.join(removals, "doc_id", "left")
    joined_df = joined_df.withColumn(
        "removed", coalesce("removed", array().cast(_SPANS_SCHEMA))
    )
    n_bytes = octet_length("data")
    removed = col("removed")
    kept_bytes = arrow_udf(_remove_spans, "binary")("data", removed)
    return joined_df.select(
        "doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        removed,
        kept_bytes.alias("kept"),
    )


def _find_candidate_segments(docs: DataFrame, min_length: int) -> DataFrame:
    """Return each document's ``ordinals`` of segments whose anchor occurs more than once."""
    num_shards = (
        1
        + (docs.agg(F.sum(octet_length("data"))).first()[0] or 0)
        // _TEXT_BYTES_PER_ANCHOR_SHARD
    )

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(
            batches, "data", _TEXT_BYTES_PER_ANCHOR_SHARD
        ):
            segments = _segments(*arrays.flatten_binary(batch["data"]), min_length)
            occurrences = np.empty(len(segments.rows), _OCCURRENCE_DTYPE)
            occurrences["doc_id"] = batch["doc_id"].to_numpy()[segments.rows]
            occurrences["ordinal"] = segments.ordinals
            # To avoid skew from frequent anchors, send at most two occurrences per batch to an
            # anchor's shard. The rest are known repeats and are partitioned by document instead.
            anchor_order = np.argsort(segments.anchors)
            sorted_anchors = segments.anchors[anchor_order]
            known_repeats = anchor_order[2:][sorted_anchors[2:] == sorted_anchors[:-2]]
            occurrences["key"] = partition_hashes = segments.anchors.copy()
            occurrences["key"][known_repeats] = _KNOWN_REPEAT
            partition_hashes[known_repeats] = arrays.mix64(
                occurrences["doc_id"][known_repeats].astype(np.uint64)
            )
            yield from _pack_occurrences(
                occurrences, partition_hashes, num_shards
            ).to_batches()

    def filter_repeated(shard: pa.Table) -> pa.Table:
        occurrences = _unpack_occurrences(shard)
        _, codes, counts = np.unique(
            occurrences["key"], return_inverse=True, return_counts=True
        )
        repeated = occurrences[
            (counts[codes] > 1) | (occurrences["key"] == _KNOWN_REPEAT)
        ]
        repeated["key"] = _KNOWN_REPEAT
        return _pack_occurrences(
            repeated, arrays.mix64(repeated["doc_id"].astype(np.uint64)), num_shards
        )

    def group_by_document(shard: pa.Table) -> pa.Table:
        occurrences = _unpack_occurrences(shard)
        order = np.argsort(occurrences["doc_id"], kind="stable")
        doc_ids = occurrences["doc_id"][order]
        ordinals = occurrences["ordinal"][order]
        starts = arrays.find_run_starts(doc_ids)
        ordinal_lists = arrays.list_array(ordinals, np.append(starts, len(doc_ids)))
        return pa.table({"doc_id": doc_ids[starts], "ordinals": ordinal_lists})

    return (
        docs.mapInArrow(emit_occurrences, _PACKED_SHARD_SCHEMA)
        .groupBy("shard")
        .applyInArrow(filter_repeated, _PACKED_SHARD_SCHEMA)
        .groupBy("shard")
        .applyInArrow(group_by_document, "doc_id long, ordinals array<int>")
    )


def _pack_occurrences(
    occurrences: np.ndarray, partition_hashes: np.ndarray, num_shards: int
) -> pa.Table:
    """Hash-partition the occurrences and serialize them into one binary row per shard."""
    shard_ids = (partition_hashes >> np.uint64(32)).astype(np.int64) % num_shards
    order = np.argsort(shard_ids, kind="stable")
    starts = arrays.find_run_starts(shard_ids[order])
    offsets = np.append(starts, len(order)) * _OCCURRENCE_DTYPE.itemsize
    payloads = arrays.binary_array(occurrences[order].view(np.uint8), offsets)
    return pa.table({"shard": shard_ids[order[starts]], "sightings": payloads})


def _unpack_occurrences(shard: pa.Table) -> np.ndarray:
    return arrays.flatten_binary(shard["sightings"])[0].view(_OCCURRENCE_DTYPE)


def _extract_segments(candidates: DataFrame, min_length: int) -> DataFrame:
    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "data"):
            data, offsets = arrays.flatten_binary(batch["data"])
            segments = _segments(data, offsets, min_length)
            ordinal_lists = batch["ordinals"]
            candidate_rows = arrays.offsets_to_row_indices(
                ordinal_lists.offsets.to_numpy()
            )
            candidate_keys = candidate_rows << 32 | ordinal_lists.flatten().to_numpy()
            is_candidate = np.isin(
                segments.rows << 32 | segments.ordinals, candidate_keys
            )
            rows, _, starts, sizes, anchors = _split_segments(
                segments, is_candidate, min_length
            )
            segment_bytes = data[arrays.concat_ranges(offsets[rows] + starts, sizes)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts.astype(np.int32),
                    "anchor": anchors.view(np.int64),
                    "piece": arrays.binary_array(
                        segment_bytes, arrays.lengths_to_offsets(sizes)
                    ),
                }
            )

    return candidates.mapInArrow(
        extract_from_batches, "doc_id long, start int, anchor long, piece binary"
    )


def _split_segments(
    segments: _Segments, is_candidate: np.ndarray, min_length: int
) -> _Segments:
    """Split candidate segments into chunks so a long periodic run can be spread across shards."""
    chunk_counts = is_candidate * (
        1 + (segments.sizes - min_length) // _WINDOWS_PER_CHUNK
    )
    chunks = _Segments(*(np.repeat(column, chunk_counts) for column in segments))
    chunk_offsets = arrays.concat_ranges(0, chunk_counts) * _WINDOWS_PER_CHUNK
    sizes = np.minimum(
        chunks.sizes - chunk_offsets, _WINDOWS_PER_CHUNK + min_length - 1
    )
    return chunks._replace(starts=chunks.starts + chunk_offsets, sizes=sizes)


def _find_repeated_windows(
    segments: DataFrame, min_length: int, shard_bytes: int, store: Materializer
) -> DataFrame:
    """Return overlapping ``start``/``end`` ranges covering the repeated bytes of each ``doc_id``."""
    total_bytes = F.sum(octet_length("piece"))
    num_shards = 1 + (segments.agg(total_bytes).first()[0] or 0) // shard_bytes
    salt_counts = segments.groupBy("anchor").agg(
        ceil(total_bytes / shard_bytes).alias("parts")
    )
    joined_df = lookup(
        segments, store(salt_counts.filter("parts > 1")), "anchor", spread_by="doc_id"
    )
    salt = pmod(xxhash64("doc_id", "start"), "parts")
    shard_id = pmod(xxhash64("anchor", salt), lit(num_shards))
    sharded_df = joined_df.select(
        shard_id.alias("shard"),
        "doc_id",
        "start",
        "piece",
        isnotnull("parts").alias("is_spread"),
    )
    shard_results = store(
        sharded_df.groupBy("shard").applyInArrow(
            lambda shard: _find_shard_repeats(shard, min_length),
            "doc_id long, start int, end int, open binary",
        )
    )

    unresolved_df = shard_results.filter(isnotnull("open"))
    doc_id_bounds = unresolved_df.groupBy("open").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_windows = store(doc_id_bounds.filter("first < last").drop("last"))
    matched_df = lookup(
        unresolved_df, duplicate_windows, "open", spread_by="doc_id", how="inner"
    )
    return shard_results.filter(isnull("open")).unionByName(
        matched_df.filter("doc_id > first").drop("first")
    )


def _find_shard_repeats(shard: pa.Table, min_length: int) -> pa.Table:
    """Return a shard's runs of repeated windows, plus unresolved windows with bytes in ``open``."""
    encoded_segments = shard["piece"].combine_chunks().dictionary_encode()
    data, offsets = arrays.flatten_binary(encoded_segments.dictionary)
    codes = encoded_segments.indices.to_numpy()
    window_counts = np.diff(offsets)[codes] - min_length + 1
    # One entry per window of every segment; identical segments are indexed only once.
    positions = arrays.concat_ranges(offsets[codes], window_counts)
    starts = arrays.concat_ranges(shard["start"].to_numpy(), window_counts)
    doc_ids = np.repeat(shard["doc_id"].to_numpy(), window_counts)
    owners = np.full(len(data), bwt.NO_OWNER)
    np.minimum.at(owners, positions, doc_ids)
    is_repeat = bwt.find_min_owners(data, owners, min_length)[positions] < doc_ids

    repeats = np.flatnonzero(is_repeat)
    run_starts = arrays.find_run_starts(
        doc_ids[repeats], starts[repeats] - np.arange(len(repeats))
    )
    is_salted = np.repeat(shard["is_spread"].to_numpy(), window_counts)
    unresolved = np.flatnonzero(is_salted & ~is_repeat)
    first_indices = np.concatenate([repeats[run_starts], unresolved])
    last_indices = np.concatenate(
        [repeats[np.append(run_starts, len(repeats))[1:] - 1], unresolved]
    )
    sizes = np.repeat([0, min_length], [len(run_starts), len(unresolved)])
    unresolved_bytes = sliding_window_view(data, min_length)[
        positions[unresolved]
    ].ravel()
    windows = arrays.binary_array(unresolved_bytes, arrays.lengths_to_offsets(sizes))
    return pa.table(
        {
            "doc_id": doc_ids[first_indices],
            "start": starts[first_indices].astype(np.int32),
            "end": (starts[last_indices] + min_length).astype(np.int32),
            "open": pc.if_else(sizes > 0, windows, None),
        }
    )


def _segments(data: np.ndarray, offsets: np.ndarray, min_length: int) -> _Segments:
    """Compute the segments of the texts concatenated in ``data``."""
    window_ends = np.maximum(offsets[1:] - min_length + 1, offsets[:-1])
    is_forced_boundary = np.zeros(len(data) + 1, bool)
    is_forced_boundary[offsets] = is_forced_boundary[window_ends] = True
    boundaries = [np.empty(0, np.int64)]
    segment_hashes = [np.empty(0, np.uint64)]
    prev_hash = None
    for batch_start in range(0, len(data) - min_length + 1, _HASH_BATCH_SIZE):
        min_hashes = _window_min_hashes(
            data[batch_start : batch_start + _HASH_BATCH_SIZE + min_length - 1],
            min_length,
        )
        is_boundary = is_forced_boundary[
            batch_start : batch_start + len(min_hashes)
        ].copy()
        is_boundary[1:] |= min_hashes[1:] != min_hashes[:-1]
        is_boundary[0] |= min_hashes[0] != prev_hash
        boundaries.append(batch_start + np.flatnonzero(is_boundary))
        segment_hashes.append(min_hashes[is_boundary])
        prev_hash = min_hashes[-1]
    boundaries = np.concatenate(boundaries)
    segment_hashes = np.concatenate(segment_hashes)

    sizes = np.diff(boundaries, append=len(data) - min_length + 1) + min_length - 1
    segment_offsets = np.searchsorted(boundaries, offsets)
    rows = arrays.offsets_to_row_indices(segment_offsets)
    ordinals = np.arange(len(boundaries)) - segment_offsets[rows]
    within_text = boundaries < window_ends[rows]
    columns = (
        rows,
        ordinals,
        boundaries - offsets[rows],
        sizes,
        arrays.mix64(segment_hashes),
    )
    return _Segments(*(column[within_text] for column in columns))


def _window_min_hashes(data: np.ndarray, min_length: int) -> np.ndarray:
    """Return each window's minimum hash over its half-length substrings, in whole 8-byte blocks."""
    anchor_length = 8 * max(1, min_length // 16)
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = blocks = arrays.mix64(blocks + arrays.GOLDEN_GAMMA)
    for shift in range(8, anchor_length, 8):
        hashes = hashes[:-8] * arrays.GOLDEN_GAMMA + blocks[shift:]
    num_covered = 1
    num_substrings = min_length - anchor_length + 1
    while num_covered < num_substrings:
        shift = min(num_covered, num_substrings - num_covered)
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        num_covered = num_covered + shift
    return hashes


def _flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a list column of spans into arrays of row indices, starts and ends."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return arrays.offsets_to_row_indices(spans.offsets.to_numpy()), starts, ends


def _merge_spans(spans: pa.Array) -> pa.Array:
    """Sort each list of spans and merge those that overlap or are adjacent."""
    rows, starts, ends = _flatten_spans(spans)
    starts = np.sort(rows << 32 | starts)
    ends = np.sort(rows << 32 | ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.append(starts[:1], starts[gaps + 1])
    ends = np.append(ends[gaps], ends[-1:])
    fields = [starts.astype(np.int32), ends.astype(np.int32)]
    offsets = np.searchsorted(starts >> 32, np.arange(len(spans) + 1))
    return arrays.list_array(
        pa.StructArray.from_arrays(fields, ["start", "end"]), offsets
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    chunks = []
    for row_slice in arrays.slice_by_bytes(texts):
        data, offsets = arrays.flatten_binary(texts[row_slice])
        rows, *bounds = _flatten_spans(spans[row_slice])
        starts, ends = (
            np.minimum(offsets[rows] + bound, offsets[rows + 1]) for bound in bounds
        )
        removed_indices = arrays.concat_ranges(starts, ends - starts)
        new_offsets = offsets - np.searchsorted(removed_indices, offsets)
        chunks.append(
            arrays.binary_array(np.delete(data, removed_indices), new_offsets)
        )
    return pa.concat_arrays(chunks)
