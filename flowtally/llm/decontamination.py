"""Benchmark decontamination: find documents that contain an item verbatim or with a few edits.

The benchmark is split into blocks of bounded size, which are indexed in parallel and written to
shared storage. Each index is then broadcast in turn, and every task scans its documents against
it. The corpus is never shuffled, so duplicates and skewed sources add no overhead.
"""

import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, xxhash64

from flowtally.llm import arrays
from flowtally.llm.cgk import EditSearchConfig, ItemIndex
from flowtally.llm.tables import job_steps
from flowtally.operators.joins import with_join_hint
from flowtally.operators.running import with_balanced_blocks, with_running_sums
from flowtally.session import get_shuffle_partitions
from flowtally.workspace import Materializer, materialize

BLOCK_CHARS = 8_000_000

_MATCH_SCHEMA = "doc_id bigint, item_id bigint, edits bigint"
# Index overhead of one item's keys, expressed in characters of text.
_ITEM_CHARS = 128
_SLICE_BYTES = 1024 * 1024


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: EditSearchConfig = EditSearchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per matching ``doc_id`` and ``item_id``, with the minimum word ``edits`` found.

    Every match is verified, so there are no false positives; ``config`` controls recall. Null and
    empty texts match nothing on either side, duplicate rows count once, identical items with
    different ids are all reported, and columns other than the ids and ``text`` are ignored. The
    corpus is scanned once per ``block_chars`` characters of the benchmark.
    """
    spark = docs.sparkSession
    docs = docs.select(col("doc_id").cast("long"), arrays.sanitize_text())
    with job_steps(spark, "benchmark-blocks") as store:
        block_matches = []
        indexes = store(
            _build_block_indexes(_assign_blocks(benchmark, block_chars, store), config)
        )
        for (block_id,) in indexes.filter("part = 0").select("block").collect():
            parts = (
                indexes.filter(col("block") == block_id)
                .select("part", "bytes")
                .collect()
            )
            broadcast_index = spark.sparkContext.broadcast(
                b"".join(part.bytes for part in sorted(parts))
            )
            block_matches.append(store(_find_block_matches(docs, broadcast_index)))
            broadcast_index.destroy()
        matches = reduce(
            DataFrame.union, block_matches or [spark.createDataFrame([], _MATCH_SCHEMA)]
        )
        best_matches = matches.groupBy("doc_id", "item_id").agg(
            F.min("edits").alias("edits")
        )
        return materialize(best_matches, "benchmark-matches")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: EditSearchConfig = EditSearchConfig()
) -> DataFrame:
    """Drop all rows whose ``doc_id`` matches a benchmark item, using a null-safe anti join."""
    contaminated_ids = with_join_hint(
        benchmark_matches(docs, benchmark, config).select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _assign_blocks(
    benchmark: DataFrame, block_chars: int, store: Materializer
) -> DataFrame:
    """Deduplicate the items and assign each to a ``block``.

    A block may exceed ``block_chars``, but by less than one item.
    """
    items = benchmark.select(
        col("item_id").cast("long"), arrays.sanitize_text()
    ).distinct()
    items = store(items.withColumn("hash", xxhash64("item_id", "text")))
    item_size = length("text") + _ITEM_CHARS
    balanced = store(with_balanced_blocks(items, (), ["hash"]))
    with_offsets = with_running_sums(
        balanced, {"end": item_size}, order=["hash", "item_id", "text"]
    )
    block_id = floor((col("end") - item_size) / block_chars).cast("int")
    return with_offsets.select(block_id.alias("block"), "item_id", "text")


def _build_block_indexes(items: DataFrame, config: EditSearchConfig) -> DataFrame:
    """Build each block's index, pickle it with the item ids and split it into row-sized parts."""

    def build_index(block: pa.Table) -> pa.Table:
        block = block.sort_by([("text", "ascending"), ("item_id", "ascending")])
        index = ItemIndex(block["text"].to_pylist(), config)
        pickled = cloudpickle.dumps((block["item_id"].combine_chunks(), index))
        parts = [
            pickled[offset : offset + _SLICE_BYTES]
            for offset in range(0, len(pickled), _SLICE_BYTES)
        ]
        block_ids = pa.repeat(block["block"][0], len(parts))
        return pa.table(
            {"block": block_ids, "part": np.arange(len(parts)), "bytes": parts}
        )

    # Repartition explicitly: Spark would coalesce blocks by byte size, which understates the work.
    partitioned = items.repartitionById(
        get_shuffle_partitions(items.sparkSession), "block"
    )
    return partitioned.groupBy("block").applyInArrow(
        build_index, "block int, part bigint, bytes binary"
    )


def _find_block_matches(docs: DataFrame, broadcast_index: Broadcast) -> DataFrame:
    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, index = pickle.loads(broadcast_index.value)
        for batch in arrays.split_batches(batches, "text", _SLICE_BYTES):
            doc_indices, item_indices, edits = np.unique(
                index.matches(batch["text"].to_pylist()), axis=0
            ).T
            id_columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "item_id": item_ids.take(item_indices),
            }
            yield pa.record_batch({**id_columns, "edits": edits})

    return docs.mapInArrow(match_batches, _MATCH_SCHEMA)
