from random import Random

import numpy as np
import pytest
from pyspark import TaskContext

from flowtally.llm.cgk import EditSearchConfig, ItemIndex, Tape
from flowtally.llm.decontamination import benchmark_matches, drop_contaminated
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, prose, with_conflicting_columns, words

BENCHMARK_SCHEMA = "item_id long, text string"


def apply_random_edits(rng: Random, item: list[str], num_edits: int) -> list[str]:
    edited = list(item)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        num_deleted, num_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        edited[pos : pos + num_deleted] = words(rng, num_inserted, "oo")
    return edited


def fewest_edits(item: list[str], text: list[str]) -> int:
    costs = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, start=1):
        prev_costs, costs = costs, [i]
        for j, text_word in enumerate(text):
            substitution_cost = prev_costs[j] + (item_word != text_word)
            costs.append(min(substitution_cost, prev_costs[j + 1] + 1, costs[-1] + 1))
    return min(costs)


def test_probe_collisions_match_brute_force_window_embedding():
    rng = Random(1)
    items = [words(rng, 16) for _ in range(4)]
    texts = [
        words(rng, 9) + apply_random_edits(rng, item, 2) + words(rng, 9)
        for item in items
    ]
    index = ItemIndex(
        [" ".join(item) for item in items], EditSearchConfig(coordinates=3)
    )
    tape = Tape.of_texts([" ".join(text) for text in texts])
    windows = np.arange(len(tape.words))
    for probe in index.probes:
        keys = index.items.symbols[index.items.walk(index.items.starts, probe.bits)][
            probe.steps
        ]
        samples = tape.symbols[tape.walk(windows, probe.bits)][probe.steps]
        window_ids, item_ids = np.nonzero(
            (samples[:, :, None] == keys[:, None, :]).all(axis=0)
        )
        collisions = probe.collisions(tape, tape.coins(), windows)
        assert set(zip(tape.text_at(window_ids), item_ids)) == set(
            map(tuple, collisions[:, :2])
        )


@pytest.mark.parametrize("length", [7, 14, 20, 40, 59, 150])
def test_recall_at_max_edit_distance_without_false_positives(length):
    rng, config = Random(length), EditSearchConfig()
    items = [words(rng, length) for _ in range(10)]
    max_edits = int(length * config.edit_rate)
    texts = [
        words(rng, 5)
        + apply_random_edits(rng, items[row % 10], max_edits + 3 * (row >= 400))
        + ["end"]
        for row in range(500)
    ]
    index = ItemIndex([" ".join(item) for item in items], config)
    matches = index.matches([" ".join(text) for text in texts])
    min_edits = [fewest_edits(items[row % 10], text) for row, text in enumerate(texts)]
    assert all(
        item == row % 10 and min_edits[row] <= edits <= max_edits
        for row, item, edits in matches
    )
    assert len(set(matches[:, 0])) >= 0.98 * sum(
        edits <= max_edits for edits in min_edits
    )


@pytest.mark.parametrize("length", [20, 64, 65, 130, 400, 1000])
def test_matches_items_with_contiguous_edits_at_any_position(length):
    rng, config = Random(length), EditSearchConfig()
    items = [words(rng, length) for _ in range(3)]
    max_edits = int(length * config.edit_rate)
    texts = [
        [
            "start",
            *item[:pos],
            *words(rng, num_inserted, "oo"),
            *item[pos + max_edits :],
            "end",
        ]
        for pos in (0, length // 2, length - max_edits)
        for num_inserted in (0, max_edits)
        for item in items
    ]
    index = ItemIndex([" ".join(item) for item in items], config)
    matches = index.matches([" ".join(text) for text in texts])
    assert {(row, item) for row, item, _ in matches} == {
        (row, row % 3) for row in range(len(texts))
    }


@pytest.mark.parametrize("front", [0.3, 0.5])
def test_recall_on_many_mixed_length_items_with_edits_in_prefix(front):
    rng, config = Random(4), EditSearchConfig()
    items = [words(rng, rng.randint(20, 64)) for _ in range(2000)]
    texts = []
    for item in items:
        split = int(len(item) * front)
        max_edits = int(len(item) * config.edit_rate)
        texts.append(
            [
                "start",
                *apply_random_edits(rng, item[:split], max_edits),
                *item[split:],
                "end",
            ]
        )
    index = ItemIndex([" ".join(item) for item in items], config)
    matches = index.matches([" ".join(text) for text in texts])
    assert len({row for row, item, _ in matches if row == item}) >= config.recall * len(
        items
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("block_chars", [10**6, 400])
def test_edge_case_matches_are_independent_of_block_size(spark, block_chars):
    rng = Random(2)
    long_item = words(rng, 30)
    short_item = words(rng, 15)
    quote = " ".join(long_item)
    items = zip(
        [1, 1, 2, 3, 4, 5, 6],
        [quote, quote, quote, " ".join(short_item), None, "", "ka"],
    )
    texts = [
        None,
        "",
        "ka " * 5000,
        quote,
        f"{prose(rng, 200_000)} «{', '.join(short_item).upper()}»!",
        " ".join(["start", *long_item[:10], "new", *long_item[10:20], *long_item[21:]]),
        " ".join(long_item[:15]),
        " ".join(long_item[15:]),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "item_id", "edits")
    benchmark = make_df(spark, BENCHMARK_SCHEMA, items)
    matches = benchmark_matches(docs.union(docs), benchmark, block_chars=block_chars)
    assert_same_rows(matches, [(3, 1, 0), (3, 2, 0), (4, 3, 0), (5, 1, 2), (5, 2, 2)])


def test_all_blocks_are_indexed_on_executors(spark):
    class ExecutorOnlyConfig(EditSearchConfig):
        def allowed_edits(self, words):
            if TaskContext.get() is None:
                raise RuntimeError("indexed outside a task")
            return super().allowed_edits(words)

    quotes = [prose(Random(seed), 20) for seed in range(12)]
    docs = documents(spark, quotes)
    benchmark = make_df(spark, BENCHMARK_SCHEMA, enumerate(quotes))
    matches = benchmark_matches(docs, benchmark, ExecutorOnlyConfig(), block_chars=1500)
    assert_same_rows(matches, [(i, i, 0) for i in range(12)])


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_inputs(spark):
    quote = prose(Random(3), 20)
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(None, quote)])
    rows = [(1, quote), (2, None), (2, None), (None, quote)]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "edits"
    )
    assert_same_rows(drop_contaminated(docs, benchmark), [(2, None, "clash")] * 2)
    assert_same_rows(drop_contaminated(docs, benchmark.limit(0)), docs)
    assert drop_contaminated(docs.limit(0), benchmark).isEmpty()
