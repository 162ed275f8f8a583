"""Build and search the suffix array of a text shard, and compute its longest common prefix (LCP) array.

A shard is an array of non-negative integer symbols. Each text ends with a unique sentinel symbol, so a common prefix
of two suffixes never extends past the end of a text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fieldbook.llm.arrays import expand_ranges
from fieldbook.runtime import register_module_by_value

register_module_by_value(__name__)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort``. If a key and its index fit in one word, use a plain sort, which is twice as fast."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes in lexicographic order, using prefix doubling to resolve ties."""
    size = len(symbols)
    symbol_bits = int(symbols.max(initial=1)).bit_length()
    prefix_length = min(size, max(1, (63 - size.bit_length()) // symbol_bits))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= symbols[offset:]
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size, np.int64)
    while len(tied):
        by_key = _stable_argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][by_key]
        is_boundary = np.diff(keys[by_key], prepend=-1, append=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def burrows_wheeler(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the Burrows-Wheeler transform (BWT): the symbol preceding each suffix, in suffix array order."""
    return symbols[suffix_array - 1]


def build_bounded_lcp_array(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor, capped at ``max_length``.

    The lengths are computed in increasing order from the Burrows-Wheeler transform alone (Beller, Gog, Ohlebusch and
    Schnattinger, 2013). The queue holds suffix array intervals for prefixes of the current length. Each interval is
    extended backwards by every symbol in its range of the BWT. If a new interval ends at a boundary with no LCP value
    yet, the boundary is assigned the current length and the interval is queued for the next iteration. The search
    stops at ``max_length``.
    """
    size = len(bwt)
    by_symbol = np.argsort(
        bwt.astype(np.min_scalar_type(bwt.max(initial=0))), kind="stable"
    )
    lf_mapping = _invert_permutation(by_symbol)
    # The previous and next rows with the same symbol identify its first and last occurrence in an interval.
    pairs = np.flatnonzero(np.diff(bwt[by_symbol]) == 0)
    prev_row = np.full(size, -1)
    next_row = np.full(size, size)
    prev_row[by_symbol[pairs + 1]], next_row[by_symbol[pairs]] = (
        by_symbol[pairs],
        by_symbol[pairs + 1],
    )

    lcp = np.full(size + 1, max_length)
    lcp[[0, size]] = 0
    low, high = np.array([0]), np.array([size])
    for length in range(max_length):
        if not len(low):
            break
        rows = expand_ranges(low, high)
        widths = high - low
        first_rows = rows[prev_row[rows] < np.repeat(low, widths)]
        last_rows = rows[next_row[rows] >= np.repeat(high, widths)]
        # Intervals for the same prefix length are disjoint, so sorting the bounds separately keeps them paired.
        low = np.sort(lf_mapping[first_rows])
        high = np.sort(lf_mapping[last_rows]) + 1
        is_new = lcp[high] == max_length
        low, high = low[is_new], high[is_new]
        lcp[high] = length
    return lcp[:size]


class Matches(NamedTuple):
    """Match lengths and matching suffix array ranges for a set of query suffixes."""

    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArraySearch:
    """Binary search for all suffixes of a query in one shard. Negative query symbols never match.

    The ranges for query substrings of length 1, 2, 4, ... are precomputed, each from the ranges of its two halves.
    Matches are assembled from these, so the cost is logarithmic in the match length, even for highly repetitive texts.
    """

    def __init__(self, symbols: np.ndarray, query: np.ndarray):
        self.order = build_suffix_array(symbols)
        self._rank = _invert_permutation(self.order)
        first_symbols = symbols[self.order]
        query = np.append(query, -1)
        low = np.searchsorted(first_symbols, query)
        high = np.searchsorted(first_symbols, query, side="right")
        self._ranges: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        while len(matched := np.flatnonzero(low < high)):
            span = 2 ** len(self._ranges)
            self._ranges[span] = (low, high)
            prefix_matches = Matches(
                np.full(len(matched), span), low[matched], high[matched]
            )
            low = np.zeros_like(low)
            high = np.zeros_like(high)
            low[matched], high[matched] = self._extend(matched, prefix_matches, span)

    def longest(self, starts: np.ndarray, max_lengths: np.ndarray) -> Matches:
        """Return the longest match at each query position in ``starts``, capped at ``max_lengths`` symbols."""
        best = Matches(
            np.zeros_like(starts),
            np.zeros_like(starts),
            np.full_like(starts, len(self.order)),
        )
        for span, (low, high) in reversed(self._ranges.items()):
            ends = starts + best.length
            candidates = np.flatnonzero(
                (best.length + span <= max_lengths) & (low[ends] < high[ends])
            )
            low, high = self._extend(
                starts[candidates],
                Matches(*(field[candidates] for field in best)),
                span,
            )
            is_extended = low < high
            best.length[candidates[is_extended]] += span
            best.low[candidates[is_extended]], best.high[candidates[is_extended]] = (
                low[is_extended],
                high[is_extended],
            )
        return best

    def _extend(
        self, starts: np.ndarray, matches: Matches, span: int
    ) -> list[np.ndarray]:
        """Narrow each match's range to the suffixes that also match the next ``span`` query symbols."""
        return [
            self._bisect(matches, bound[starts + matches.length])
            for bound in self._ranges[span]
        ]

    def _bisect(self, matches: Matches, target_ranks: np.ndarray) -> np.ndarray:
        """Find the first row in each range whose suffix, after the matched prefix, has at least the target rank."""
        low = matches.low.copy()
        high = matches.high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_before = (
                self._rank[self.order[middle] + matches.length[active]]
                < target_ranks[active]
            )
            low[active[is_before]], high[active[~is_before]] = (
                middle[is_before] + 1,
                middle[~is_before],
            )
            active = active[low[active] < high[active]]
        return low
