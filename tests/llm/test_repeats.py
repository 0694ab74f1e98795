import os.path
import re
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowtally.llm import bwt
from flowtally.llm.repeats import remove_repeats
from tests.builders import make_df
from tests.llm.corpus import documents, prose, with_conflicting_columns


def reference_remove_repeats(
    texts: dict[int, str | None], length: int = 50
) -> dict[int, tuple]:
    first_doc_ids, results = {}, {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_doc_ids.setdefault(data[start : start + length], doc_id) < doc_id:
                removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = (
            len(data),
            spans,
            bytes(b for b, removed in zip(data, removal_mask) if not removed),
        )
    return results


def index_by_doc_id(rows) -> dict[int, tuple]:
    return {
        row.doc_id: (row.n_bytes, [*map(tuple, row.removed)], row.kept) for row in rows
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=80).map(bytes), st.integers(1, 12)
)
def test_suffix_and_lcp_arrays_match_naive_sort(data, limit):
    symbols = bwt.append_sentinel(np.frombuffer(data, np.uint8))
    suffix_array = bwt.build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(data) + 1), key=lambda start: data[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in pairwise(suffix_array)
    ]
    actual_lcp = bwt.bounded_lcp_array(symbols[suffix_array - 1], limit)
    assert actual_lcp.tolist() == [min(length, limit) for length in [0, *expected_lcp]]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "length, shard_bytes", [(50, 512 * 1024), (50, 1500), (9, 4000)]
)
def test_removed_spans_match_reference_for_any_shard_size(spark, length, shard_bytes):
    rng = Random(length)
    passage = prose(rng, 60, "üü")
    phrase = "a common phrase of forty bytes, no more."

    def random_fragment() -> str:
        start = rng.randrange(len(passage))
        excerpt = passage[start : start + rng.randint(30, 90)]
        periodic = rng.choice(["=", "ab", "\0"]) * rng.randint(20, 120)
        return rng.choice([excerpt, phrase, periodic, prose(rng, 8)])

    texts = [
        "".join(random_fragment() for _ in range(rng.randint(0, 6))) for _ in range(250)
    ]
    result_df = remove_repeats(documents(spark, texts), length, shard_bytes)
    assert index_by_doc_id(result_df.collect()) == reference_remove_repeats(
        dict(enumerate(texts)), length
    )


def test_handles_edge_case_documents(spark):
    rng = Random(1)
    long_text = prose(rng, 60_000)
    short_text = prose(rng, 40, "oo")
    texts = {
        -5: short_text[:30],
        -4: short_text[30:60],
        0: short_text[:60] * 3,
        1: None,
        2: "",
        3: short_text[:49],
        4: short_text[:50],
        5: "again " * 120_000,
        6: "and " + "again " * 1000,
        2**62: long_text,
        2**63 - 1: long_text[:200_000] + "!" + long_text[200_000:],
    }
    docs = make_df(
        spark,
        "doc_id long, text string",
        [*texts.items(), (0, texts[0]), (None, short_text)],
    )
    rows = remove_repeats(
        with_conflicting_columns(docs, "data", "removed", "kept").coalesce(1)
    ).collect()
    assert len(rows) == len(texts) + 1
    assert index_by_doc_id(rows) == reference_remove_repeats(texts)


@pytest.mark.side_by_side
@pytest.mark.parametrize("texts", [[], [None, "short"]])
def test_handles_empty_input_and_short_documents(spark, texts):
    result_df = remove_repeats(documents(spark, texts))
    assert index_by_doc_id(result_df.collect()) == reference_remove_repeats(
        dict(enumerate(texts))
    )
