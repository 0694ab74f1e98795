"""Approximate matching of short items in long texts using the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a string. Each step
emits the symbol at the current position, and a random bit determined by the step and the symbol
decides whether to advance. Walks over similar strings resynchronize after an edit, so a small edit
distance becomes a small Hamming distance, which can be detected by sampling a few coordinates.

Here a symbol is a word bigram, and an item-sized window starts at every word of a text. Windows
are never materialized: walks that reach the same position are merged, and a walk is pruned at the
first sampled coordinate where it matches no item.

Walks diverge permanently after many edits, so long items are embedded in chunks. However the edits
are distributed, at least one chunk has no more than its proportional share, and a hit on any chunk
is verified against the whole item.

A walk from a chunk's first word samples only its prefix. Additional probes therefore start at
random offsets in each chunk, so that a copy is still found when its edits cluster at the start.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from flowtally.llm import arrays

_CHUNK_WORDS = 64
# Bucket boundaries in words. Chunks in the same length bucket share their probes.
_LENGTH_CLASSES = (3, 6, 9, 14, 21, 32, 48)
_RECALL_TRIALS = 2000
# Ranges in which recall trials place their edits, as fractions of the chunk length.
_UNIFORM_EDIT_RANGES = ((0, 1),)
_CLUSTERED_EDIT_RANGES = ((0, 0.25), (0, 0.5), (0, 0.75), (0.25, 0.75), (0.5, 1))
_MAX_REPETITIONS = 500
_MAX_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class EditSearchConfig:
    """Search settings. A passage matches an n-word item within ``edit_rate * n`` word edits.

    Each probe samples ``coordinates`` positions of the embedding. Probes are added until they reach
    the target ``recall`` on synthetic copies with the maximum allowed edits, whether uniform or
    clustered at the start, middle or end. Recall is higher for closer copies, and exact copies are
    always found. Items shorter than ``min_words`` occur in any corpus by chance and are skipped.
    """

    edit_rate: float = 0.15
    recall: float = 0.99
    coordinates: int = 2
    min_words: int = 5
    seed: int = 0

    def allowed_edits(self, words: np.ndarray) -> np.ndarray:
        return (words * self.edit_rate + 1e-9).astype(np.int64)


class Tape:
    """Concatenated word hashes of many texts. Each text ends in a zero sentinel that stops walks."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray):
        self.words = np.insert(words, offsets[1:], np.uint64(0))
        self.starts = offsets[:-1] + np.arange(len(offsets) - 1)
        self.lengths = np.diff(offsets)
        bigrams = self.words * arrays.GOLDEN_GAMMA + np.roll(self.words, -1)
        self.symbols = np.where(self.words == 0, self.words, bigrams)

    @classmethod
    def of_texts(cls, texts: Sequence[str], lead_in: int = 0) -> "Tape":
        """Build a tape by tokenizing texts into alphanumeric words, ignoring case and punctuation.

        Each text is left-padded with ``lead_in`` words that match nothing.
        """
        words, offsets = arrays.hash_words(texts, np.char.isalnum)
        padding = np.tile(
            arrays.mix64(np.arange(1, lead_in + 1, dtype=np.uint64)), len(texts)
        )
        words = np.insert(words, np.repeat(offsets[:-1], lead_in), padding)
        return cls(words, offsets + lead_in * np.arange(len(offsets)))

    def cut(
        self, rows: np.ndarray, max_words: int
    ) -> tuple["Tape", np.ndarray, np.ndarray]:
        """Split the selected texts evenly into chunks of at most ``max_words`` words.

        Return the chunks, along with each chunk's source row and word offset.
        """
        counts = -(-self.lengths[rows] // max_words)
        source_rows = np.repeat(rows, counts)
        chunk_indices = arrays.concat_ranges(0, counts)
        starts, ends = (
            (chunk_indices + [[0], [1]])
            * self.lengths[source_rows]
            // np.repeat(counts, counts)
        )
        words = self.words[
            arrays.concat_ranges(self.starts[source_rows] + starts, ends - starts)
        ]
        return (
            Tape(words, arrays.lengths_to_offsets(ends - starts)),
            source_rows,
            starts,
        )

    def coins(self) -> np.ndarray:
        """Return the bit planes: row b holds bit b of each word hash, an unbiased random bit."""
        byte_planes = np.ascontiguousarray(self.words.view(np.uint8).reshape(-1, 8).T)
        return np.stack([byte_planes[bit // 8] >> bit % 8 & 1 for bit in range(64)])

    def walk(self, starts: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Return the positions at each step of the walks from ``starts``, driven by hash ``bits``."""
        positions = [starts]
        for bit in bits[:-1]:
            moves = self.words[positions[-1]] >> np.uint64(bit) & np.uint64(1)
            positions.append(positions[-1] + moves.astype(np.int64))
        return np.stack(positions)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1


class Probe:
    """A random walk, its sampled steps, and the hash keys of the selected items at those steps."""

    def __init__(
        self,
        items: Tape,
        item_indices: np.ndarray,
        num_samples: int,
        rng: np.random.Generator,
    ):
        self.bits = np.resize(rng.permutation(64), 2 * _CHUNK_WORDS)
        self.steps, start_offsets = self._sampling(
            items, item_indices, num_samples, rng
        )
        bits = self.bits[: self.steps[-1] + 1]
        offsets = (
            items.walk(items.starts[item_indices] + start_offsets, bits)
            - items.starts[item_indices]
        )

        keys = np.zeros(len(item_indices), np.uint64)
        self.known_keys = []
        for step in self.steps:
            keys = (
                keys * arrays.GOLDEN_GAMMA
                + items.symbols[items.starts[item_indices] + offsets[step]]
            )
            self.known_keys.append(np.sort(keys))
        key_order = np.argsort(keys)
        self.items, self.places = (
            item_indices[key_order],
            offsets[self.steps[-1]][key_order],
        )

    def collisions(
        self, texts: Tape, bit_planes: np.ndarray, candidate_positions: np.ndarray
    ) -> np.ndarray:
        """Return (text, item, window start) rows for the windows whose key matches an item's.

        ``candidate_positions`` must include every position whose symbol is an item's first sample.
        """
        # Until the first sample most positions hold a walk, so a dense mask is cheapest.
        occupied = np.ones(len(texts.words), np.uint8)
        for bit in self.bits[: self.steps[0]]:
            moving = occupied & bit_planes[bit]
            occupied ^= moving
            occupied[1:] |= moving[:-1]
        positions, _ = _prefilter_keys(
            self.known_keys[0], candidate_positions, texts.symbols[candidate_positions]
        )
        positions = positions[occupied[positions] == 1]
        keys = texts.symbols[positions]
        for known_keys, (prev_step, step) in zip(
            self.known_keys[1:], pairwise(self.steps)
        ):
            for bit in self.bits[prev_step:step]:
                positions += bit_planes[bit][positions]
            positions, keys = _prefilter_keys(
                known_keys,
                positions,
                keys * arrays.GOLDEN_GAMMA + texts.symbols[positions],
            )

        first_entries = np.searchsorted(self.known_keys[-1], keys)
        counts = (
            np.searchsorted(self.known_keys[-1], keys, side="right") - first_entries
        )
        entries = arrays.concat_ranges(first_entries, counts)
        positions = np.repeat(positions, counts)
        columns = [
            texts.text_at(positions),
            self.items[entries],
            positions - self.places[entries],
        ]
        return np.stack(columns, axis=1)

    def _sampling(
        self,
        items: Tape,
        item_indices: np.ndarray,
        num_samples: int,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the steps to sample and the word offset at which each item's walk starts."""
        offsets = (
            items.walk(items.starts[item_indices], self.bits)
            - items.starts[item_indices]
        )
        # Only sample steps at which every walk is still on a complete bigram of its item.
        num_valid_steps = np.count_nonzero(
            (offsets < items.lengths[item_indices] - 1).all(axis=1)
        )
        strata = np.arange(num_samples) + 0.8 * rng.random(num_samples)
        return np.unique(
            (strata * num_valid_steps / num_samples).astype(int)
        ), np.zeros_like(item_indices)


class SlidingProbe(Probe):
    """A probe that takes its keys from anywhere in each item, regardless of the item count."""

    def _sampling(
        self,
        items: Tape,
        item_indices: np.ndarray,
        num_samples: int,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = items.starts[item_indices]
        lengths = items.lengths[item_indices]
        steps = np.unique(np.arange(num_samples) * (lengths.min() - 1) // num_samples)
        # Walk backward from the last complete bigram to find the latest start that stays in bounds.
        max_offsets = lengths - 2
        for bit in self.bits[: steps[-1]][::-1]:
            moves = items.words[starts + max_offsets] >> np.uint64(bit) & np.uint64(1)
            max_offsets = max_offsets - moves.astype(np.int64)
        return steps, rng.integers(0, max_offsets + 1)


class ItemIndex:
    """A search index over items, with enough probes per length bucket to reach the target recall."""

    def __init__(self, texts: Sequence[str], config: EditSearchConfig):
        self.items = Tape.of_texts(texts)
        self.search = config
        eligible_rows = np.flatnonzero(self.items.lengths >= max(config.min_words, 2))
        self.pieces, self.owners, self.first_words = self.items.cut(
            eligible_rows, _CHUNK_WORDS
        )
        buckets = np.digitize(self.pieces.lengths, _LENGTH_CLASSES)
        rng = np.random.default_rng(config.seed)
        groups = [np.flatnonzero(buckets == bucket) for bucket in np.unique(buckets)]
        prefix_probes = [
            self._missing_probes([], Probe, group, _UNIFORM_EDIT_RANGES, rng)
            for group in groups
        ]
        self.probes = [
            probe for group_probes in prefix_probes for probe in group_probes
        ]
        self.roving_probes = [
            probe
            for group, group_probes in zip(groups, prefix_probes)
            for probe in self._missing_probes(
                group_probes, SlidingProbe, group, _CLUSTERED_EDIT_RANGES, rng
            )
        ]
        probes = self.probes + self.roving_probes
        first_samples = [
            np.empty(0, np.uint64),
            *(probe.known_keys[0] for probe in probes),
        ]
        self.first_samples = np.unique(np.concatenate(first_samples))

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return a (text, item, edit distance) row for every verified window."""
        # Pad because a text may begin mid-item, in which case the window starts before the text.
        tape = Tape.of_texts(texts, lead_in=int(_CHUNK_WORDS * self.search.edit_rate))
        bit_planes = tape.coins()
        empty = np.empty((0, 3), np.int64)
        positions, _ = _prefilter_keys(
            self.first_samples, np.arange(len(tape.words)), tape.symbols
        )
        hits = [
            probe.collisions(tape, bit_planes, positions)
            for probe in self.probes + self.roving_probes
        ]
        rows, chunks, starts = np.concatenate([empty, *hits]).T
        windows = [rows, self.owners[chunks], starts - self.first_words[chunks]]
        candidates = np.unique(np.stack(windows, axis=1), axis=0)
        length_exponents = np.frexp(self.items.lengths[candidates[:, 1]])[1]
        verified = [empty]
        for exponent in np.unique(length_exponents).tolist():
            group = candidates[length_exponents == exponent]
            batch_size = max(1, _MAX_CELLS_PER_BATCH >> exponent)
            for offset in range(0, len(group), batch_size):
                verified.append(self._verify(tape, group[offset : offset + batch_size]))
        return np.concatenate(verified)

    def _missing_probes(
        self,
        existing_probes: list[Probe],
        probe_cls: type[Probe],
        chunk_indices: np.ndarray,
        edit_ranges: Sequence[tuple[float, float]],
        rng: np.random.Generator,
    ) -> list[Probe]:
        """Return the additional probes needed to reach the target recall in every edit range."""
        chunks_by_range = rng.choice(chunk_indices, (len(edit_ranges), _RECALL_TRIALS))
        copies = [
            self._edited(chunk, edit_range, rng)
            for edit_range, chunks in zip(edit_ranges, chunks_by_range)
            for chunk in chunks
        ]
        source_chunks = chunks_by_range.ravel()
        missed = np.arange(len(copies))
        trials = Tape(
            np.concatenate(copies),
            arrays.lengths_to_offsets([len(copy) for copy in copies]),
        )
        allowed_misses = (1 - self.search.recall) * _RECALL_TRIALS
        probes = list(existing_probes)
        for i in range(len(existing_probes) + _MAX_REPETITIONS):
            if i == len(probes):
                probes.append(
                    probe_cls(self.pieces, chunk_indices, self.search.coordinates, rng)
                )
            all_positions = np.arange(len(trials.words))
            hit_trials, hit_chunks, _ = (
                probes[i].collisions(trials, trials.coins(), all_positions).T
            )
            remaining = np.setdiff1d(
                np.arange(len(missed)),
                hit_trials[hit_chunks == source_chunks[missed[hit_trials]]],
            )
            missed = missed[remaining]
            max_misses = np.bincount(missed // _RECALL_TRIALS).max(initial=0)
            # Leave a margin of two standard errors, because recall is estimated from a sample.
            if max_misses <= max(0, allowed_misses - 2 * allowed_misses**0.5):
                return probes[len(existing_probes) :]
            trials, _, _ = trials.cut(remaining, trials.lengths.max())
        raise ValueError(
            f"{_MAX_REPETITIONS} repetitions do not reach the recall: {self.search}"
        )

    def _edited(
        self, chunk: int, edit_range: tuple[float, float], rng: np.random.Generator
    ) -> np.ndarray:
        start = self.pieces.starts[chunk]
        length = self.pieces.lengths[chunk]
        words = self.pieces.words[start : start + length].tolist()
        for draw in rng.integers(
            1, 1 << 62, self.search.allowed_edits(length)
        ).tolist():
            low = int(edit_range[0] * len(words))
            high = int(edit_range[1] * len(words))
            position = low + draw // 3 % max(high - low, 1)
            num_deleted, inserted = ((1, [draw]), (1, []), (0, [draw]))[draw % 3]
            words[position : position + num_deleted] = inserted
        return np.array(words, np.uint64)

    def _verify(self, texts: Tape, candidates: np.ndarray) -> np.ndarray:
        """Filter candidates by vectorized Levenshtein distance, with free start and end in the text."""
        rows, item_indices, starts = candidates.T
        lengths = self.items.lengths[item_indices]
        max_edits = self.search.allowed_edits(lengths)
        text_ends = texts.starts[rows] + texts.lengths[rows]
        low = np.maximum(starts - max_edits, texts.starts[rows])
        high = np.minimum(starts + lengths + max_edits, text_ends)
        columns = np.arange((high - low).max() + 1, dtype=np.int32)[:, None]
        window = texts.words[
            np.where(low + columns[:-1] < high, low + columns[:-1], text_ends)
        ]

        costs = np.zeros((len(columns), len(candidates)), np.int32)
        distances = np.empty(len(candidates), np.int64)
        for i in range(lengths.max()):
            word = self.items.words[
                self.items.starts[item_indices] + np.minimum(i, lengths)
            ]
            costs[1:] = np.minimum(costs[:-1] + (window != word), costs[1:] + 1)
            costs[0] = i + 1
            costs = np.minimum.accumulate(costs - columns) + columns
            distances[lengths == i + 1] = costs[:, lengths == i + 1].min(axis=0)
        return np.stack([rows, item_indices, distances], axis=1)[distances <= max_edits]


def _prefilter_keys(
    known_keys: np.ndarray, positions: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the positions and keys that may be in ``known_keys``.

    Uses a lookup table on the leading bits, with a false positive rate of at most about 1/64.
    """
    shift = np.uint64(64 - max(16, 6 + len(known_keys).bit_length()))
    table = np.zeros(1 << 64 - int(shift), bool)
    table[(known_keys >> shift).view(np.int64)] = True
    hit_indices = np.flatnonzero(table[(keys >> shift).view(np.int64)])
    return positions[hit_indices], keys[hit_indices]
