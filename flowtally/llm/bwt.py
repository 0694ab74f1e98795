"""Find duplicate substrings of a given length using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array follows Beller, Gog, Ohlebusch and Schnattinger (2013): the
intervals of all substrings of one length are extended backwards by one symbol, and the end boundary
of each new interval gets that length as its LCP value. Values are produced in increasing order, so
the search can stop at the target length regardless of how long the repeats are.
"""

import numpy as np

from flowtally.llm import arrays

NO_OWNER = np.iinfo(np.int64).max

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


def find_min_owners(data: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each position, return the minimum owner ID across occurrences of its ``length`` bytes."""
    symbols = append_sentinel(data)
    suffix_array = build_suffix_array(symbols)
    group_starts = np.flatnonzero(
        bounded_lcp_array(symbols[suffix_array - 1], length) < length
    )
    group_min_owners = np.minimum.reduceat(
        np.append(owners, NO_OWNER)[suffix_array], group_starts
    )
    min_owners = np.empty(len(symbols), np.int64)
    min_owners[suffix_array] = np.repeat(
        group_min_owners, np.diff(group_starts, append=len(symbols))
    )
    return min_owners[:-1]


def append_sentinel(data: np.ndarray) -> np.ndarray:
    """Map bytes to the symbols 1 to 256 and append a 0 sentinel."""
    return np.append(data.astype(np.uint16) + np.uint16(1), np.uint16(0))


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(symbols)
    padded = np.pad(symbols, (0, _SYMBOLS_PER_KEY))
    keys = np.zeros(size, np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | padded[shift : shift + size]

    suffix_array = np.arange(size)
    tied_rows = np.arange(size)
    ranks = np.empty(size, np.int64)
    prefix_length = _SYMBOLS_PER_KEY
    while len(tied_rows):
        order = np.argsort(keys)
        suffix_array[tied_rows] = sorted_suffixes = suffix_array[tied_rows][order]
        group_starts = arrays.find_run_starts(keys[order])
        group_sizes = np.diff(group_starts, append=len(tied_rows))
        ranks[sorted_suffixes] = np.repeat(tied_rows[group_starts], group_sizes)
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        tied_rows = tied_rows[is_tied]
        sorted_suffixes = sorted_suffixes[is_tied]
        keys = ranks[sorted_suffixes] * size + ranks[sorted_suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each sorted suffix's LCP length with its predecessor, capped at ``max_lcp``."""
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    same_symbol = np.diff(bwt[symbol_order]) == 0
    lf_mapping, prev_occurrence, next_occurrence = (
        np.full(size, fill, np.int32) for fill in (0, -1, size)
    )
    lf_mapping[symbol_order] = np.arange(size)
    prev_occurrence[symbol_order[1:][same_symbol]] = symbol_order[:-1][same_symbol]
    next_occurrence[symbol_order[:-1][same_symbol]] = symbol_order[1:][same_symbol]

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, size]] = 0
    low, high = np.array([[0], [size]], np.int32)
    for length in range(max_lcp):
        # A symbol's first and last rows in an interval LF-map to the extended interval's bounds.
        widths = high - low
        rows = arrays.concat_ranges(low, widths)
        mapped_rows = lf_mapping.take(rows)
        first_rows = mapped_rows.compress(
            prev_occurrence.take(rows) < np.repeat(low, widths)
        )
        last_rows = mapped_rows.compress(
            next_occurrence.take(rows) >= np.repeat(high, widths)
        )
        low = np.sort(first_rows)
        high = np.sort(last_rows) + 1
        is_unvisited = lcp.take(high) == max_lcp
        low = low.compress(is_unvisited)
        high = high.compress(is_unvisited)
        lcp[high] = length
    return lcp[:-1]
