"""Apply byte-pair encoding (BPE) merges to words, lowest rank first, breaking ties by leftmost position."""

from __future__ import annotations

import heapq

import numpy as np

from fieldbook.llm.arrays import lengths_to_offsets
from fieldbook.runtime import register_module_by_value

register_module_by_value(__name__)

# Scanning is quadratic, so words with more symbols than this are merged using a heap.
SHORT_WORD_LENGTH = 64

# Sentinel placed before and after each word. It never merges.
_WORD_BOUNDARY = -1

_SLOT_BITS = 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOT_COLLISION = -2


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    return (
        pairs.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)
    ).view(np.int64)


class MergeRules:
    """BPE merge rules, given as ``(left, right, merged)`` token ids in rank order."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }
        self._no_merge = len(rules)
        self._made = np.array([merged for _, _, merged in rules], np.int64)
        table = sorted(
            (left << 32 | right, rank) for (left, right), rank in self._ranks.items()
        )
        self._pairs, self._pair_ranks = np.array(
            [*table, (2**63 - 1, self._no_merge)]
        ).T.copy()
        # Most pairs resolve with one hash lookup. The few that collide fall back to binary search.
        slots = _hash_to_slots(self._pairs)
        self._places = np.full(1 << _SLOT_BITS, len(table), np.int32)
        self._places[slots] = np.where(
            np.bincount(slots)[slots] > 1, _SLOT_COLLISION, np.arange(len(slots))
        )

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge words given as base symbol ids and per-word offsets, and return their token ids and new offsets."""
        results = [(np.zeros(0, np.int64),) * 2, *self._scan(symbols, offsets)]
        for word_id in np.flatnonzero(np.diff(offsets) > SHORT_WORD_LENGTH):
            tokens = self._merge_by_heap(
                symbols[offsets[word_id] : offsets[word_id + 1]].tolist()
            )
            results.append((np.full(len(tokens), word_id), tokens))
        word_ids, tokens = map(np.concatenate, zip(*results))
        return tokens[np.argsort(word_ids, kind="stable")], lengths_to_offsets(
            np.bincount(word_ids, minlength=len(offsets) - 1)
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._places[_hash_to_slots(pairs)]
        is_collision = indices == _SLOT_COLLISION
        indices[is_collision] = np.searchsorted(self._pairs, pairs[is_collision])
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], self._no_merge
        )

    def _scan(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge the short words with a vectorized scan and return pairs of parallel word id and token arrays.

        Each word is stored as a contiguous row of symbols and a row of adjacent-pair ranks. Each step merges the
        lowest-ranked pair in every row and recomputes the two neighbouring ranks. This shrinks all rows by one
        column, and words of the new width are then added to the batch.
        """
        lengths, results = np.diff(offsets), []
        max_width = lengths.max(initial=0, where=lengths <= SHORT_WORD_LENGTH)
        word_ids, tokens, ranks = (
            np.zeros(shape, np.int64)
            for shape in (0, (0, max_width + 2), (0, max_width + 1))
        )
        for width in range(max_width, 0, -1):
            new_ids = np.flatnonzero(lengths == width)
            new_rows = np.pad(
                symbols[offsets[new_ids, None] + np.arange(width)],
                ((0, 0), (1, 1)),
                constant_values=_WORD_BOUNDARY,
            )
            word_ids, tokens = np.concatenate([word_ids, new_ids]), np.vstack(
                [tokens, new_rows]
            )
            ranks = np.vstack([ranks, self._rank(new_rows[:, :-1], new_rows[:, 1:])])

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(word_ids)), pos]
            can_merge = min_ranks < self._no_merge
            results.append(
                (word_ids[~can_merge].repeat(width), tokens[~can_merge, 1:-1].ravel())
            )
            word_ids, tokens, ranks, pos, min_ranks = (
                arr[can_merge] for arr in (word_ids, tokens, ranks, pos, min_ranks)
            )

            rows = np.arange(len(word_ids))
            keep_mask = np.arange(width + 2) != pos[:, None]
            tokens, ranks = tokens[keep_mask].reshape(-1, width + 1), ranks[
                keep_mask[:, :-1]
            ].reshape(-1, width)
            tokens[rows, pos] = self._made[min_ranks]
            for pair_pos in (pos - 1, pos):
                ranks[rows, pair_pos] = self._rank(
                    tokens[rows, pair_pos], tokens[rows, pair_pos + 1]
                )
        return results

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge a single word in O(n log n) time using a min-heap."""
        tokens = [*symbols, _WORD_BOUNDARY]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 2))
        heap = []

        def push_candidate(pos: int) -> None:
            if (
                pos >= 0
                and (rank := self._ranks.get((tokens[pos], tokens[next_pos[pos]])))
                is not None
            ):
                heapq.heappush(heap, (rank, pos))

        for pos in range(len(symbols)):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if (
                self._ranks.get((tokens[pos], tokens[right_pos := next_pos[pos]]))
                == rank
            ):
                tokens[pos], tokens[right_pos] = int(self._made[rank]), _WORD_BOUNDARY
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token for token in tokens if token != _WORD_BOUNDARY]
