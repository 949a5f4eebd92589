"""A full-text index of one shard: which positions of a word sequence start a given phrase.

The index keeps the Burrows-Wheeler transform of the sequence in a wavelet
matrix. A phrase is searched from its last word to its first; each step maps
an interval of sorted suffixes through two rank queries. Positions come from
a sample of the suffix array, reached by walking back through the text.
All queries of a call advance together in numpy arrays.
"""

from __future__ import annotations

import numpy as np

SAMPLE_STEP = 32


class FMIndex:
    """An index over ``text``: word numbers from 1; 0 separates passages, and no phrase crosses it."""

    def __init__(self, text: np.ndarray):
        text = np.concatenate([text, [0]]).astype(np.int64)
        self.size = len(text)
        order = _suffix_order(text)
        before = text[order - 1]
        counts = np.bincount(text)
        self._first = np.concatenate([[0], np.cumsum(counts)])
        self._symbols = before
        self._levels = []
        rest = before
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (rest >> bit) & 1
            zeros_before = np.concatenate([[0], np.cumsum(1 - ones)])
            self._levels.append((bit, zeros_before))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])
        # A walk back ends at a sampled position at the latest where a passage begins.
        self._sample = np.where((order % SAMPLE_STEP == 0) | (before == 0), order, -1)

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where the suffixes that ``symbol`` extends begin, of those sorted before ``row``."""
        low = np.zeros_like(row)
        at = row
        for bit, zeros_before in self._levels:
            ones = ((symbol >> bit) & 1).astype(bool)
            zeros = zeros_before[-1]
            at = np.where(ones, zeros + at - zeros_before[at], zeros_before[at])
            low = np.where(ones, zeros + low - zeros_before[low], zeros_before[low])
        return self._first[symbol] + at - low

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of ``phrases`` (one per row, equal lengths): phrase row and text position."""
        known = phrases.max(axis=1, initial=0) < len(self._first) - 1
        rows = np.flatnonzero(known)
        low, high = np.zeros(len(rows), np.int64), np.full(len(rows), self.size)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[rows, column]
            low, high = self._step(symbol, low), self._step(symbol, high)
            alive = low < high
            rows, low, high = rows[alive], low[alive], high[alive]
        count = high - low
        found = np.repeat(rows, count)
        suffix = np.arange(count.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]])[:len(low)], count)
        return found, self._locate(suffix)

    def _locate(self, suffix: np.ndarray) -> np.ndarray:
        position = self._sample[suffix]
        walking = np.flatnonzero(position < 0)
        row, steps = suffix[walking], 0
        while len(walking):
            row, steps = self._step(self._symbols[row], row), steps + 1
            sampled = self._sample[row]
            done = sampled >= 0
            position[walking[done]] = sampled[done] + steps
            walking, row = walking[~done], row[~done]
        return position


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes sorted by prefix doubling, each compared up to the end of its passage, ties by position."""
    n = len(text)
    positions = np.arange(n)
    ends = np.flatnonzero(text == 0)
    end = ends[np.searchsorted(ends, positions)]
    rank, width = text, 1
    longest = int((end - positions).max())
    while True:
        ahead = positions + width
        following = np.where(ahead <= end, rank[np.minimum(ahead, n - 1)] + 1, 0)
        key = rank * (int(rank.max()) + 3) + following
        order = np.argsort(key, kind="stable")
        width *= 2
        if width > longest:
            return order
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
