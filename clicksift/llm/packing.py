"""Packing tokenized documents into sequences of equal cost.

Attention makes a document's training cost grow as ``length + length² /
capacity``. Documents are taken in descending order of length, and each goes
to the sequence with the lowest cost so far that still has room for all of
it. Full-length pieces of long documents fill sequences of their own first.
What fits nowhere whole is cut into the sequences with the most room left,
so all sequences of a batch but one are filled to capacity.

Every task packs the documents it reads in batches of ``BATCH_TOKENS``, so
nothing is shuffled and no document, source or length can overload a task.
"""

from __future__ import annotations

import heapq
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

CAPACITY = 2048
BATCH_TOKENS = 1 << 21
CACHED_WORDS = 300_000


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def balanced_pieces(lengths: list[int], capacity: int) -> list[Piece]:
    """Places for documents of ``lengths`` tokens; sequences are numbered from 0."""
    pieces: list[Piece] = []
    rest: list[tuple[int, int, int]] = []
    full = 0
    for document, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            pieces.append(Piece(document, start, capacity, full, 0))
            full += 1
        if length % capacity:
            rest.append((length % capacity, document, length - length % capacity))
    room = [capacity] * -(-sum(length for length, _, _ in rest) // capacity)
    cheapest = [(0.0, sequence) for sequence in range(len(room))]

    def place(document: int, start: int, length: int, sequence: int) -> None:
        pieces.append(Piece(document, start, length, full + sequence, capacity - room[sequence]))
        room[sequence] -= length

    homeless = []
    for length, document, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        passed = []
        while cheapest and room[cheapest[0][1]] < length:
            passed.append(heapq.heappop(cheapest))
        if cheapest:
            cost, sequence = heapq.heappop(cheapest)
            place(document, start, length, sequence)
            if room[sequence]:
                heapq.heappush(cheapest, (cost + length + length * length / capacity, sequence))
        else:
            homeless.append((length, document, start))
        for entry in passed:
            heapq.heappush(cheapest, entry)
    roomiest = [(-free, sequence) for sequence, free in enumerate(room) if free]
    heapq.heapify(roomiest)
    for length, document, start in homeless:
        while length:
            free, sequence = heapq.heappop(roomiest)
            taken = min(-free, length)
            place(document, start, taken, sequence)
            start, length = start + taken, length - taken
            if room[sequence]:
                heapq.heappush(roomiest, (-room[sequence], sequence))
    return pieces


class WordTokenizer(dict):
    """Token ids of whole texts, each distinct word between spaces or line ends tokenized once.

    For byte-level BPE tokenizers that lower-case, drop white space and take
    each run of letters as one unit. Such a run goes straight to the merge
    rules, which saves the tokenizer's general text analysis."""

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self) > CACHED_WORDS:
            self.clear()
        return [b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) for text in texts]

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._of_word(word)
        return ids

    def _of_word(self, word: str) -> bytes:
        letters = word.rstrip(_CLOSING)
        if not letters:
            return self._encoded(word)
        if letters.isalpha() and letters.isascii():
            if letters == word:
                return self._packed(self._tokenizer.model.tokenize(word.lower()))
        elif not (letters.isalpha() and _same_when_lowered(letters)):
            return self._encoded(word)
        elif letters == word:
            [(units, _)] = _BYTES.pre_tokenize_str(word.lower())
            return self._packed(self._tokenizer.model.tokenize(units))
        return self[letters.lower()] + self[word[len(letters):]]

    def _encoded(self, word: str) -> bytes:
        return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    @staticmethod
    def _packed(tokens: list) -> bytes:
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])


#: Signs that often close a word; a run of them is a unit of its own.
_CLOSING = ".,;:!?%$#*&|"
_BYTES = ByteLevel(add_prefix_space=False, use_regex=False)


def _same_when_lowered(letters: str) -> bool:
    """Whether lower-casing at once and letter by letter, before or after Unicode composition, agree."""
    lowered = letters.lower()
    return ("Σ" not in letters and lowered.isalpha()
            and is_normalized("NFC", letters) and is_normalized("NFC", lowered))


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer, with the words it has seen, for all tasks of a Python worker."""
    return WordTokenizer(definition)


_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
           "offset bigint, ids binary")


def pack_documents(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 1,
                   capacity: int = CAPACITY, batch_tokens: int = BATCH_TOKENS, with_ids: bool = True) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence of at most ``capacity`` tokens.

    A document is its text's ids followed by ``end_id``; null and empty texts
    are that id alone. ``start`` counts the document's ids before the piece,
    ``offset`` the sequence's. ``ids`` holds the piece's ids (unsigned 32-bit,
    little-endian; null without ``with_ids``) and ``ids_crc32`` their checksum.
    Repeated and null ``doc_id`` are packed like any other. The tokenizer's
    file reaches the executors with the job; it must drop white space."""
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(Tokenizer.from_file(tokenizer_path).to_str())
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(model.value)
        first_sequence = TaskContext.get().partitionId() << 32
        names: list[int | None] = []
        ids: list[bytes] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal first_sequence, held
            rows = balanced_pieces([len(i) // 4 for i in ids], capacity)
            cut = [ids[p.document][4 * p.start:4 * (p.start + p.length)] for p in rows]
            columns = [[names[p.document] for p in rows], [p.start for p in rows], [p.length for p in rows],
                       [zlib.crc32(c) for c in cut], [len(ids[p.document]) // 4 for p in rows],
                       [first_sequence + p.sequence for p in rows], [p.offset for p in rows]]
            first_sequence += 1 + max(p.sequence for p in rows)
            names.clear()
            ids.clear()
            held = 0
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns), pa.array(cut if with_ids else [None] * len(cut), pa.binary())],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = tokenizer.ids(part.column("text").to_pylist())
                for name, own in zip(part.column("doc_id").to_pylist(), found, strict=True):
                    names.append(name)
                    ids.append(own + end)
                    held += len(own) // 4 + 1
                if held >= batch_tokens:
                    yield flush()
        if ids:
            yield flush()

    named = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return named.mapInArrow(pack, _SCHEMA)
