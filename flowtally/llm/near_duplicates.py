"""Near-duplicate detection with ProbMinHash, LSH banding and exact verification.

No step materializes all candidate pairs of a bucket. Exact duplicates are collapsed first. Each
bucket is verified in tiles of bounded size, and a tile returns only a spanning forest. If a bucket
had to be split, a second pass compares the documents outside its largest class with all the others,
pruning those with too much unique content to reach the threshold. The cost therefore stays linear
for a large group of near duplicates, or of texts that share one passage, without missing any pair
that shares a band.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from flowtally.llm import arrays, probminhash
from flowtally.llm.tables import job_steps
from flowtally.operators.components import connected_components
from flowtally.operators.joins import lookup, with_join_hint
from flowtally.operators.ranking import top_per_group
from flowtally.operators.running import with_group_totals
from flowtally.session import get_shuffle_partitions
from flowtally.workspace import Materializer, materialize

# Per-document overhead added to the text size, so that tiles of very short texts stay bounded too.
_DOCUMENT_BYTES = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair of similarity s shares a band with probability ``1 - (1 - s ** band_size) ** bands``: by
    default 0.9993 at the threshold and 0.99999 at 0.85. ``block_bytes`` is how much of a bucket's
    text one task verifies at a time; it does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_size: int = 6
    block_bytes: int = 1024 * 1024


def duplicate_classes(
    docs: DataFrame, settings: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id``, the minimum id among transitively similar texts.

    Case and whitespace type are ignored. A text shorter than one shingle matches only texts with the
    same words, and all null, empty and blank texts form one class. Rows that share an id count as one
    document, rows with a null id are dropped, and columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    docs = docs.select(col("doc_id").cast("long"), arrays.sanitize_text()).dropna(
        subset="doc_id"
    )
    with job_steps(docs.sparkSession, "near-duplicates") as checkpoint:
        sketches = checkpoint(_compute_sketches(docs, settings))
        exact_groups = checkpoint(_with_min_doc_id(sketches, "digest", "original"))
        candidates = checkpoint(
            _get_bucket_members(
                exact_groups.filter("doc_id = original"), settings, checkpoint
            )
        )
        texts = checkpoint(
            docs.join(
                with_join_hint(candidates.select("doc_id").distinct()), "doc_id"
            ).distinct()
        )

        links = checkpoint(
            _verify(_split_buckets_into_blocks(candidates), texts, settings)
        )
        classes = checkpoint(_assign_class_ids(links))
        multi_block_df = candidates.filter("blocks > 1")
        if not multi_block_df.isEmpty():
            cross_block_links = _find_cross_block_links(
                multi_block_df, classes, texts, settings, checkpoint
            )
            classes = checkpoint(_assign_class_ids(links.union(cross_block_links)))

        members = exact_groups.select("doc_id", "original")
        class_by_original = classes.toDF("original", "class_id")
        joined_df = lookup(members, class_by_original, "original", spread_by="doc_id")
        class_id = F.min(coalesce("class_id", "original")).alias("class_id")
        return materialize(
            joined_df.groupBy("doc_id").agg(class_id), "duplicate-classes"
        )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per class: the one with the minimum ``doc_id``, even if that id repeats."""
    canonical_ids = (
        duplicate_classes(docs, settings).filter("doc_id = class_id").select("doc_id")
    )
    canonical_df = docs.select("doc_id", struct("*").alias("row")).join(
        canonical_ids.hint("merge"), "doc_id"
    )
    return top_per_group(canonical_df, ["doc_id"], ["row.text"], 1, "rank").select(
        "row.*"
    )


def _compute_sketches(docs: DataFrame, settings: SimilarityConfig) -> DataFrame:
    def compute_bucket_keys(texts: list[str]) -> pa.Array:
        shingles = probminhash.weighted_shingles(texts, settings.shingle_words)
        signatures = probminhash.compute_signatures(
            shingles, settings.bands * settings.band_size
        )
        keys = probminhash.compute_band_keys(signatures, settings.bands)
        return arrays.list_array(
            keys.ravel(), np.arange(len(texts) + 1) * settings.bands
        )

    size_bytes = octet_length("text").cast("long") + _DOCUMENT_BYTES
    return docs.select(
        "doc_id",
        unhex(sha2("text", 256)).alias("digest"),
        # A text cannot be split across blocks, so cap its size at one block.
        least(size_bytes, lit(settings.block_bytes)).alias("bytes"),
        arrays.make_text_udf(compute_bucket_keys, "array<bigint>")("text").alias(
            "buckets"
        ),
    )


def _get_bucket_members(
    sketches: DataFrame, settings: SimilarityConfig, checkpoint: Materializer
) -> DataFrame:
    """Return the members of multi-document buckets, deduplicating buckets with identical members."""
    entries = sketches.select("doc_id", "bytes", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        F.sum(xxhash64("doc_id").cast("decimal(20)")).alias("members"),
        ceil(F.sum("bytes") / settings.block_bytes).alias("blocks"),
    )
    unique_buckets = (
        buckets.filter("first < last")
        .groupBy("first", "members", "blocks")
        .agg(F.min("bucket").alias("bucket"))
        .drop("members")
    )
    return lookup(
        entries, checkpoint(unique_buckets), "bucket", spread_by="doc_id", how="inner"
    ).distinct()


def _split_buckets_into_blocks(candidates: DataFrame) -> DataFrame:
    """Hash-partition each bucket into blocks, replicating its first document to all to connect them."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    blocks = when(col("doc_id") == col("first"), all_blocks).otherwise(
        array(_hash_to_block("blocks"))
    )
    return candidates.select(
        "bucket", "doc_id", col("doc_id").alias("class_id"), blocks.alias("tiles")
    )


def _find_cross_block_links(
    candidates: DataFrame,
    classes: DataFrame,
    texts: DataFrame,
    settings: SimilarityConfig,
    checkpoint: Materializer,
) -> DataFrame:
    def filter_multi_class(members: DataFrame) -> DataFrame:
        members = checkpoint(members.select("bucket", "doc_id", "class_id", "bytes"))
        class_sizes = members.groupBy("bucket", "class_id").agg(
            F.sum("bytes").alias("bytes")
        )
        buckets = class_sizes.groupBy("bucket").agg(
            max_by("class_id", struct("bytes", "class_id")).alias("largest"),
            ceil(F.sum("bytes") / settings.block_bytes).alias("blocks"),
            ceil((F.sum("bytes") - F.max("bytes")) / settings.block_bytes).alias(
                "stray_blocks"
            ),
        )
        multi_class_buckets = checkpoint(buckets.filter("stray_blocks > 0"))
        return lookup(
            members, multi_class_buckets, "bucket", spread_by="doc_id", how="inner"
        )

    joined_df = candidates.join(with_join_hint(classes), "doc_id", "left")
    members = filter_multi_class(
        joined_df.withColumn("class_id", coalesce("class_id", "doc_id"))
    )
    matchable_ids = _find_matchable_ids(
        texts.join(members, "doc_id", "left_semi"), settings
    )
    return _verify(
        _grid(filter_multi_class(members.join(matchable_ids, "doc_id"))),
        texts,
        settings,
    )


def _find_matchable_ids(texts: DataFrame, settings: SimilarityConfig) -> DataFrame:
    """Return the ids of texts whose non-unique shingles have a weight share of at least the threshold."""

    def compute_shingle_shares(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text"):
            shingles = probminhash.weighted_shingles(
                batch["text"].to_pylist(), settings.shingle_words
            )
            doc_ids = batch["doc_id"].take(
                arrays.offsets_to_row_indices(shingles.offsets)
            )
            hashes = shingles.hashes.view(np.int64)
            yield pa.record_batch(
                {"doc_id": doc_ids, "shingle": hashes, "share": shingles.shares()}
            )

    shingles_df = texts.mapInArrow(
        compute_shingle_shares, "doc_id long, shingle long, share double"
    )
    shingle_counts = shingles_df.groupBy("shingle").agg(
        count("*").alias("holders"),
        *[F.min(name).alias(name) for name in ("doc_id", "share")]
    )
    unique_shingles = shingle_counts.filter("holders = 1").select(
        "doc_id", -col("share")
    )
    shares_by_doc = (
        texts.select("doc_id", lit(1.0).alias("share"))
        .union(unique_shingles)
        .groupBy("doc_id")
    )
    meets_threshold = (
        F.sum("share") >= settings.threshold - probminhash.ROUNDING_TOLERANCE
    )
    return (
        shares_by_doc.agg(meets_threshold.alias("is_enough"))
        .filter("is_enough")
        .select("doc_id")
    )


def _grid(members: DataFrame) -> DataFrame:
    """Assign each bucket's documents to the tiles of a comparison grid.

    Grid rows are blocks of the documents outside the bucket's largest class (``stray_blocks``), and
    grid columns are blocks of the whole bucket.
    """
    width = col("blocks")
    height = col("stray_blocks")
    column = _hash_to_block("blocks")
    row = _hash_to_block("stray_blocks")
    column_tiles = sequence(column, column + (height - 1) * width, width)
    row_tiles = sequence(row * width, (row + 1) * width - 1)
    is_outside_largest = col("class_id") != col("largest")
    tiles = when(is_outside_largest, array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return members.select("bucket", "doc_id", "class_id", tiles.alias("tiles"))


def _hash_to_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id", "bucket"), col(num_blocks_col))


def _verify(
    candidates: DataFrame, texts: DataFrame, settings: SimilarityConfig
) -> DataFrame:
    def find_tile_links(tile: pa.Table) -> pa.Table:
        shingles = probminhash.weighted_shingles(
            tile["text"].to_pylist(), settings.shingle_words
        )
        class_ids = tile["class_id"].to_numpy()
        doc_ids = tile["doc_id"].to_numpy()
        links = list(
            probminhash.find_spanning_links(shingles, class_ids, settings.threshold)
        )
        sources, targets = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"source": doc_ids[sources], "target": doc_ids[targets]})

    tiled_df = (
        candidates.join(texts, "doc_id")
        .withColumn("tile", explode("tiles"))
        .drop("tiles")
    )
    return tiled_df.groupBy("bucket", "tile").applyInArrow(
        find_tile_links, "source long, target long"
    )


def _assign_class_ids(links: DataFrame) -> DataFrame:
    components = connected_components(links).withColumnRenamed("node", "doc_id")
    return _with_min_doc_id(components, "component", "class_id")


def _with_min_doc_id(df: DataFrame, group_col: str, name: str) -> DataFrame:
    """Replace ``group_col`` with a column ``name`` that holds the group's minimum ``doc_id``.

    Salting spreads a large group over roughly one subgroup per shuffle partition.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    min_columns = {name: "doc_id"}
    result_df = with_group_totals(
        df, [group_col], spread_by="doc_id", minimums=min_columns, salts=num_salts
    )
    return result_df.drop(group_col)
