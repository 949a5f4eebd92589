"""Words of whole texts, found and hashed for many documents at once.

A text column that reaches Python as Arrow is one run of UTF-8 bytes. Words
are maximal runs of bytes that are not separators, so numpy finds and hashes
them for a block of documents without a Python step per word. Separators are
ASCII characters; every byte of a longer UTF-8 character belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags: True for bytes that stand in a word."""
    table = np.ones(256, bool)
    for low, high in ranges:
        table[low:high + 1] = False
    return table


#: Words end at blanks: space and the control characters tab to carriage return.
BLANK_SEPARATED = separators((0x09, 0x0D), (0x20, 0x20))
#: Words of lower-cased text that hold letters, digits and all non-ASCII characters.
ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_SAME = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_SAME >= 0x41) & (_SAME <= 0x5A), _SAME + 32, _SAME).astype(np.uint8)


class Words(NamedTuple):
    """The words of one block of documents.

    ``first`` and ``last`` are the documents' row numbers in the batch (the
    last excluded); word ``i`` covers bytes ``start[i]`` to ``end[i]`` of
    ``data``; the words of document ``first + d`` are ``bounds[d]`` to
    ``bounds[d + 1]``; ``offsets`` holds where each document starts."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def documents(self) -> np.ndarray:
        """The document of each word, counted from ``first``."""
        return np.repeat(np.arange(self.last - self.first), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that sums and sorts of hashes behave as random."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``column`` in runs of whole texts: first row, last row (excluded), bytes, offsets.

    A run holds up to ``block_bytes``, or one longer text. Null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def hashed_words(column: pa.Array, in_word: np.ndarray, lower: bool = True,
                 block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of every text, in blocks of documents; with ``lower``, A-Z become a-z first."""
    form = _LOWER if lower else _SAME
    letters, in_word = form.astype(np.uint64) + np.uint64(1), in_word[form]
    for first, last, data, offsets in text_blocks(column, block_bytes):
        inside = in_word[data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        begins = offsets[:-1][offsets[:-1] < len(data)]
        opens[begins] = inside[begins]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        ends = offsets[1:][offsets[1:] > 0] - 1
        closes[ends] = inside[ends]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters[data] * _powers_of(_BASE, len(data)), out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * _powers_of(_INVERSE, len(data) + 1)[start])
        yield Words(first, last, data, offsets, hashes, start, end, np.searchsorted(start, offsets))


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive words; none if there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:count].copy()
    for i in range(1, n):
        out = out * np.uint64(_BASE) + hashes[i:i + count]
    return mix(out)
