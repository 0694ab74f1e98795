"""ProbMinHash (Ertl, 2020) and the probability Jaccard similarity that it estimates.

Each text is modelled as a distribution over its word shingles, weighted by frequency. The
similarity of distributions x and y is the sum over shared shingles i of
``1 / sum_j max(x_j / x_i, y_j / y_i)``. Without repeated shingles this equals the Jaccard index.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from flowtally.llm import arrays

# Floating-point tolerance: a similarity up to this far below the threshold still counts as a match.
ROUNDING_TOLERANCE = 1e-9

_ARRIVALS_PER_PASS = 16_384
_MAX_BURST_SIZE = 256


class Shingles(NamedTuple):
    """The distinct shingle hashes of each text, in ascending order, with their counts."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def of(self, row: int) -> slice:
        return slice(self.offsets[row], self.offsets[row + 1])

    def shares(self) -> np.ndarray:
        totals = np.add.reduceat(self.counts, self.offsets[:-1])
        return self.counts / np.repeat(totals, np.diff(self.offsets))


def weighted_shingles(texts: Sequence[str], width: int) -> Shingles:
    """Hash and count shingles of ``width`` lowercased words. Shorter or empty texts yield one."""
    word_hashes, offsets = arrays.hash_words(
        texts, lambda chars: ~np.char.isspace(chars)
    )
    word_counts = np.diff(offsets)
    padded_offsets = arrays.lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    hashes = padded
    for shift in range(1, width):
        hashes = hashes[:-1] * arrays.GOLDEN_GAMMA + padded[shift:]

    shingles_per_text = np.diff(padded_offsets) - width + 1
    hashes = arrays.mix64(
        hashes[arrays.concat_ranges(padded_offsets[:-1], shingles_per_text)]
    )
    offsets = arrays.lengths_to_offsets(shingles_per_text)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    starts = arrays.find_run_starts(hashes, arrays.offsets_to_row_indices(offsets))
    counts = np.diff(starts, append=len(hashes))
    return Shingles(hashes[starts], counts, np.searchsorted(starts, offsets))


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute each text's signature: per register, the shingle hash with the earliest arrival.

    Each shingle seeds a Poisson process whose rate is its weight, and each arrival is assigned to a
    random register. A shingle stops once its arrival time exceeds the maximum over its text's
    registers, so n shingles and m registers cost about ``n + m * ln(m)`` arrivals rather than
    ``n * m``. Two texts match in a register with probability equal to their similarity.
    """
    num_texts = len(shingles.offsets) - 1
    min_times = np.full(num_texts * num_registers, np.inf)
    signatures = np.zeros(num_texts * num_registers, np.uint64)
    hashes = shingles.hashes
    rates = shingles.counts
    rows = arrays.offsets_to_row_indices(shingles.offsets)
    last_elapsed, num_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        burst_size = min(_MAX_BURST_SIZE, 1 + _ARRIVALS_PER_PASS // len(hashes))
        draw_indices = np.arange(
            num_drawn + 1, num_drawn + burst_size + 1, dtype=np.uint64
        )
        random_bits = arrays.mix64(hashes + draw_indices[:, None] * arrays.GOLDEN_GAMMA)
        intervals = -np.log(((random_bits >> np.uint64(24)) + 0.5) / 2.0**40)
        intervals[0] += last_elapsed
        elapsed = np.cumsum(intervals, axis=0)
        arrival_times = (elapsed / rates).ravel()
        register_offsets = (random_bits & np.uint64(0xFFFFFF)).astype(
            np.int64
        ) * num_registers >> 24
        registers = (rows * num_registers + register_offsets).ravel()
        np.minimum.at(min_times, registers, arrival_times)
        min_indices = np.flatnonzero(arrival_times == min_times[registers])
        signatures[registers[min_indices]] = hashes[min_indices % len(hashes)]

        is_active = (
            elapsed[-1] / rates
            < min_times.reshape(num_texts, num_registers).max(axis=1)[rows]
        )
        hashes = hashes[is_active]
        rates = rates[is_active]
        rows = rows[is_active]
        last_elapsed = elapsed[-1][is_active]
        num_drawn = num_drawn + burst_size
    return signatures.reshape(num_texts, num_registers)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH key per text and band. Texts share a key if the whole band matches."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for registers in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = arrays.mix64(keys + registers)
    return keys.view(np.int64)


def exact_similarity(shingles: Shingles, row_x: int, row_y: int) -> float:
    """Compute the exact similarity of two texts. Sorting by ratio makes the inner sums prefix sums."""
    (keys_x, x), (keys_y, y) = (
        (shingles.hashes[row_slice], shingles.counts[row_slice])
        for row_slice in map(shingles.of, (row_x, row_y))
    )
    _, indices_x, indices_y = np.intersect1d(
        keys_x, keys_y, assume_unique=True, return_indices=True
    )
    order = np.argsort(x[indices_x] / y[indices_y])
    shared_x = x[indices_x][order]
    shared_y = y[indices_y][order]
    suffix_sums_x = x.sum() - np.cumsum(shared_x)
    prefix_sums_y = y.sum() - shared_y.sum() + np.cumsum(shared_y)
    return float((1 / (suffix_sums_x / shared_x + prefix_sums_y / shared_y)).sum())


def find_spanning_links(
    shingles: Shingles, components: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges that connects all similar rows, given their known components.

    If the shared shingles account for weight fractions X and Y of two texts, their similarity is at
    most ``1 / (1/X + 1/Y - 1)``. This upper bound is computed against all texts at once, and only
    candidate pairs that pass it and are not yet connected are verified exactly.
    """
    components = np.unique(components, return_inverse=True)[1]
    unique_hashes, codes = np.unique(shingles.hashes, return_inverse=True)
    starts = shingles.offsets[:-1]
    weights = shingles.shares()
    for row in range(len(components)):
        # Safe to skip the majority component: there is at most one, and every text outside it is
        # compared with all texts.
        if 2 * np.count_nonzero(components == components[row]) > len(components):
            continue
        row_weights = np.zeros(len(unique_hashes))
        row_weights[codes[shingles.of(row)]] = weights[shingles.of(row)]
        matched = row_weights[codes]
        frac_x = np.add.reduceat(matched, starts)
        frac_y = np.add.reduceat(weights * (matched > 0), starts)
        is_candidate = frac_x * frac_y > (threshold - ROUNDING_TOLERANCE) * (
            frac_x + frac_y - frac_x * frac_y
        )
        for candidate in np.flatnonzero(is_candidate & (components != components[row])):
            if components[candidate] == components[row]:
                continue
            if (
                exact_similarity(shingles, row, candidate)
                >= threshold - ROUNDING_TOLERANCE
            ):
                components[components == components[candidate]] = components[row]
                yield row, int(candidate)
