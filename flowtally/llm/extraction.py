"""Extract the main text of web pages by diffing each against its nearest neighbour on the host.

Pages on the same host with similar paths share a template. Each page is therefore paired with the
page whose path is closest, their text lines are aligned by longest common subsequence (LCS), and
the shared lines are removed.

A duplicate cannot serve as the neighbour, because it shares the article too. Exact duplicates on a
host are deduplicated before pairing and share the result. Adjacent near-duplicates form a run,
represented by its first and last page, so the neighbour search skips a run of any length in one
step.

Markup corrects the errors of diffing alone. Content marked as boilerplate, such as ads and
comments, is removed even if it varies between pages. Plain paragraphs in a marked article are kept
even if the neighbour quotes them.

Pairing uses only line hashes, and each host's pages are range-partitioned by path, so large hosts
do not cause skew. HTML is never shuffled: each page is reduced to its candidate lines before it is
joined with the indices of the lines to remove.
"""

import os.path
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    get,
    isnull,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from flowtally.llm import arrays
from flowtally.llm.html_lines import (
    FURNITURE,
    IN_ARTICLE,
    PROSE,
    UNMARKED,
    Line,
    text_lines,
)
from flowtally.llm.tables import job_steps
from flowtally.llm.urls import apply_rules
from flowtally.operators.joins import BROADCAST_BYTES, lookup, with_join_hint
from flowtally.operators.running import with_balanced_blocks, with_running_sums
from flowtally.workspace import Materializer, materialize

_PAGES_PER_GROUP = 256
# A neighbour that contains more than this fraction of a page's body text duplicates its article.
_NEAR_DUPLICATE_THRESHOLD = 0.5
_COMPARISON_COLUMNS = ["place", "path", "keys", "weights"]


def extract_main_text(
    pages: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and count of ``shared_lines``.

    Retained lines are joined with a single space. Null or textless ``html`` yields an empty string.
    A page with no host, or whose host has only duplicates of it, has no neighbour and is extracted
    from its markup alone. Ties on path are broken by ``page_id``. Duplicate rows are preserved, and
    columns other than ``page_id``, ``url`` and ``html`` are ignored. The shared line indices are
    broadcast if they fit in ``broadcast_bytes``; the result is the same either way.
    """
    pages = pages.select("page_id", "url", arrays.sanitize_text("html"))
    pages = pages.withColumn(
        "page", struct("page_id", xxhash64("url", "html").alias("hash"))
    )
    with job_steps(pages.sparkSession, "page-pairs") as store:
        outlines = store(_build_page_outlines(pages))
        shared_lines = materialize(
            _find_shared_lines(outlines, store, broadcast_bytes), "shared-lines"
        )

    shared_indices = coalesce("shared", array().cast("array<int>"))
    removed_indices = array_except(shared_indices, "prose")
    retained_indices = array_except(transform("lines", lambda _, i: i), removed_indices)
    joined = _extract_candidate_lines(pages).join(
        with_join_hint(shared_lines, broadcast_bytes), "page", "left"
    )
    return joined.select(
        "page_id",
        "url",
        array_join(transform(retained_indices, lambda i: get("lines", i)), " ").alias(
            "text"
        ),
        size(shared_indices).alias("shared_lines"),
    )


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Return the indices in ``left`` of an LCS, using Hirschberg's linear-space algorithm."""
    if len(left) == 0 or len(right) == 0:
        return []
    if np.array_equal(left, right):
        return list(range(len(left)))
    if len(left) == 1:
        return [0] if left[0] in right else []
    middle = len(left) // 2
    prefix_lengths = _lcs_lengths(left[:middle], right)
    suffix_lengths = _lcs_lengths(left[middle:][::-1], right[::-1])[::-1]
    split = int(np.argmax(prefix_lengths + suffix_lengths))
    tail = longest_common_subsequence(left[middle:], right[split:])
    return longest_common_subsequence(left[:middle], right[:split]) + [
        middle + i for i in tail
    ]


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    lengths = np.zeros(len(right) + 1, np.int32)
    for key in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == key))
        )
    return lengths


def _build_page_outlines(pages: DataFrame) -> DataFrame:
    """Compute line hashes (``keys``) and body text lengths (``weights``) for pages with a host."""

    def build_outline(html: str) -> dict[str, list[int]]:
        lines = text_lines(html)
        min_kind = _min_content_kind(lines)
        has_paragraphs = any(
            line.tag == "p" and line.kind >= min_kind for line in lines
        )
        body_mask = [
            line.kind >= min_kind and (line.tag == "p" or not has_paragraphs)
            for line in lines
        ]
        return {
            "keys": [_hash_line(line) for line in lines],
            "weights": [
                len(line.text) * is_body for line, is_body in zip(lines, body_mask)
            ],
        }

    def build_outline_batch(htmls: list[str]) -> pa.Array:
        fields = {"keys": pa.list_(pa.int64()), "weights": pa.list_(pa.int32())}
        return pa.array([build_outline(html) for html in htmls], pa.struct(fields))

    outline_udf = arrays.make_text_udf(
        build_outline_batch, "keys array<bigint>, weights array<int>"
    )
    with_host = apply_rules(pages, rules=()).filter("host != ''")
    outlines = with_host.select(
        "page", "host", "path", outline_udf("html").alias("outline")
    )
    return outlines.select("page", "host", "path", "outline.*").filter(size("keys") > 0)


def _hash_line(line: Line) -> int:
    digest = blake2b(f"{line.tag} {line.text}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def _find_shared_lines(
    outlines: DataFrame, store: Materializer, broadcast_bytes: int
) -> DataFrame:
    """Return the lines that each page shares with its neighbour.

    Among a host's pages with the same ``content``, only the first is paired and all get its result.
    """
    content_key = struct("host", xxhash64("keys", "weights").alias("hash"))
    outlines = outlines.withColumn("content", content_key)
    order_cols = ["path", "page"]
    first_page = F.min(struct(*order_cols, "keys", "weights")).alias("first")
    deduplicated = (
        outlines.groupBy("content")
        .agg(first_page)
        .select("content", "content.host", "first.*")
    )
    blocks = store(with_balanced_blocks(deduplicated, ["host"], order_cols))
    numbered = with_running_sums(
        blocks, {"place": lit(1)}, keys=["host"], order=order_cols
    )
    pages = store(
        _pair_adjacent_pages(numbered.select("content", "host", *_COMPARISON_COLUMNS))
    )

    results = [pages, *_pair_beyond_duplicates(pages, store, broadcast_bytes)]
    shared_lines = reduce(
        DataFrame.union, [df.select("content", "shared") for df in results]
    )
    return lookup(
        outlines.select("page", "content").distinct(),
        shared_lines.filter(size("shared") > 0),
        "content",
        spread_by="page",
        how="inner",
        broadcast_bytes=broadcast_bytes,
    ).drop("content")


def _pair_adjacent_pages(pages: DataFrame) -> DataFrame:
    """Add the lines ``shared`` with the nearest page (null for a duplicate) and flag run boundaries.

    Each host's pages are partitioned into groups, padded with one adjacent page on either side.
    """

    def diff_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        rows = group.select(_COMPARISON_COLUMNS).to_pylist()
        boundaries = np.array(
            [True, *(not _are_near_duplicates(*pair) for pair in pairwise(rows)), True]
        )
        shared = [_find_shared_with_nearest(rows, i) for i in range(len(rows))]
        group = group.append_column("shared", pa.array(shared, pa.list_(pa.int32())))
        group = group.append_column("opens_run", pa.array(boundaries[:-1]))
        return group.append_column("is_end", pa.array(boundaries[:-1] | boundaries[1:]))

    prev_group, primary_group, next_group = (
        floor((col("place") + shift) / _PAGES_PER_GROUP) for shift in (-1, 0, 1)
    )
    replicated = pages.withColumn("group", explode(sequence(prev_group, next_group)))
    schema = f"{replicated.schema.toDDL()}, shared array<int>, opens_run boolean, is_end boolean"
    paired = replicated.groupBy("host", "group").applyInArrow(diff_group, schema)
    return paired.filter(col("group") == primary_group)


def _pair_beyond_duplicates(
    pages: DataFrame, store: Materializer, broadcast_bytes: int
) -> Iterator[DataFrame]:
    """Yield pairing results for the pages whose nearest neighbour is a duplicate.

    Searches run endpoints with a growing radius until no closer page can remain.
    """
    if pages.filter(isnull("shared")).isEmpty():
        return
    increments = {"run": col("opens_run").cast("int"), "end": col("is_end").cast("int")}
    pages = store(
        with_running_sums(
            pages, increments, keys=["host"], order=["place"], block=col("group")
        )
    )
    join_key = struct("host", "end").alias("slot")
    endpoints = pages.select(
        join_key, "run", struct(*_COMPARISON_COLUMNS).alias("other")
    )
    query_pages = pages.filter(isnull("shared"))
    query_pages = query_pages.select(
        "content", "host", "end", struct(*_COMPARISON_COLUMNS).alias("own")
    )
    unpaired, radius = query_pages, 2
    while True:
        expanded = unpaired.withColumn(
            "step", explode(sequence(lit(-radius), lit(radius)))
        )
        queries = expanded.withColumn("end", col("end") + col("step")).select(
            "content", "own", join_key, (F.abs("step") == radius).alias("is_outermost")
        )
        pairs = lookup(
            queries,
            endpoints,
            "slot",
            spread_by="content",
            how="inner",
            broadcast_bytes=broadcast_bytes,
        )
        best_pairs = store(_select_best_pairs(pairs))
        yield best_pairs.filter("is_settled")
        unresolved = best_pairs.filter("not is_settled")
        if unresolved.isEmpty():
            return
        unpaired = query_pages.join(unresolved, "content", "left_semi")
        radius = radius * 4


def _select_best_pairs(pairs: DataFrame) -> DataFrame:
    """Return, per ``content``, the lines ``shared`` with its best match and whether that is final."""

    def compare_pages(page: dict, other: dict) -> dict:
        shared = _align_lines(page["keys"], other["keys"])
        is_duplicate = _is_main_content(page, shared)
        has_unique_text = sum(page["weights"][i] for i in shared) < sum(page["weights"])
        return {
            "distance": _page_distance(page, other),
            "shared": shared,
            "is_copy": is_duplicate,
            "both_differ": is_duplicate
            and has_unique_text
            and not _are_near_duplicates(page, other),
        }

    def compare_batch(pages: pa.Array, others: pa.Array) -> pa.Array:
        fields = {"distance": pa.list_(pa.int64()), "shared": pa.list_(pa.int32())}
        fields |= {"is_copy": pa.bool_(), "both_differ": pa.bool_()}
        results = [
            compare_pages(page.as_py(), other.as_py())
            for page, other in zip(pages, others)
        ]
        return pa.array(results, pa.struct(fields))

    schema = "distance array<bigint>, shared array<int>, is_copy boolean, both_differ boolean"
    compare_udf = arrow_udf(compare_batch, schema).asNondeterministic()
    compared = pairs.withColumn("found", compare_udf("own", "other")).select(
        "*", "found.*"
    )

    candidate = struct("distance", "shared")
    both_differ = col("both_differ")
    nearest = F.min(when(~col("is_copy"), candidate))
    boundary_distance = F.min(when(col("is_outermost"), col("distance")))
    # Text common to all of a host's pages, across several distinct articles, is its template.
    article_run = when(both_differ, col("run"))
    template = when(
        F.min(article_run) < F.max(article_run), F.min(when(both_differ, candidate))
    )
    return compared.groupBy("content").agg(
        coalesce(nearest, template)["shared"].alias("shared"),
        coalesce(
            nearest["distance"] <= boundary_distance, isnull(boundary_distance)
        ).alias("is_settled"),
    )


def _find_shared_with_nearest(pages: list[dict], index: int) -> list[int] | None:
    page = pages[index]
    neighbours = pages[max(index - 1, 0) : index] + pages[index + 1 : index + 2]
    if not neighbours:
        return []
    shared = _align_lines(
        page["keys"],
        min(neighbours, key=lambda other: _page_distance(page, other))["keys"],
    )
    return None if _is_main_content(page, shared) else shared


def _page_distance(page: dict, other: dict) -> list[int]:
    """Return a sort key that increases with each page in either direction.

    Ties go to the earlier page.
    """
    prefix = os.path.commonprefix([page["path"], other["path"]])
    return [-len(prefix), abs(other["place"] - page["place"]), other["place"]]


def _is_main_content(page: dict, line_indices: list[int]) -> bool:
    """Return whether the lines make up most of the page's body text, by length and squared length.

    A long menu of short lines can outweigh a short article, but not once line lengths are squared.
    """
    lengths = page["weights"]
    return all(
        sum(lengths[i] ** power for i in line_indices)
        > _NEAR_DUPLICATE_THRESHOLD * sum(length**power for length in lengths)
        for power in (1, 2)
    )


def _are_near_duplicates(left: dict, right: dict) -> bool:
    """Return whether each page contains the other's main content.

    Set overlap is checked first, since most pairs share too few lines to need an alignment.
    """
    common_keys = set(left["keys"]) & set(right["keys"])
    return all(
        _is_main_content(
            page, [i for i, key in enumerate(page["keys"]) if key in common_keys]
        )
        and _is_main_content(page, _align_lines(page["keys"], other["keys"]))
        for page, other in ((left, right), (right, left))
    )


def _align_lines(left: list[int], right: list[int]) -> list[int]:
    """Return the LCS indices in ``left``, first dropping lines that occur in only one page."""
    common_keys = set(left) & set(right)
    left_indices = [i for i, key in enumerate(left) if key in common_keys]
    right_keys = np.array([key for key in right if key in common_keys])
    return [
        left_indices[i]
        for i in longest_common_subsequence(
            np.array([left[i] for i in left_indices]), right_keys
        )
    ]


def _min_content_kind(lines: list[Line]) -> int:
    """Return the lowest line kind that counts as content, excluding text outside a marked article."""
    max_kind = max((line.kind for line in lines), default=FURNITURE)
    return IN_ARTICLE if max_kind >= IN_ARTICLE else UNMARKED


def _extract_candidate_lines(pages: DataFrame) -> DataFrame:
    """Return each page's ``lines`` (null where excluded by markup) and ``prose`` line indices."""

    def extract_lines(html: str) -> dict[str, list]:
        lines = text_lines(html)
        min_kind = _min_content_kind(lines)
        return {
            "lines": [line.text if line.kind >= min_kind else None for line in lines],
            "prose": [i for i, line in enumerate(lines) if line.kind == PROSE],
        }

    def extract_lines_batch(htmls: list[str]) -> pa.Array:
        fields = {"lines": pa.list_(pa.string()), "prose": pa.list_(pa.int32())}
        return pa.array([extract_lines(html) for html in htmls], pa.struct(fields))

    extract_lines_udf = arrays.make_text_udf(
        extract_lines_batch, "lines array<string>, prose array<int>"
    )
    with_lines = pages.withColumn("draft", extract_lines_udf("html"))
    return with_lines.select("page", "page_id", "url", "draft.*")
