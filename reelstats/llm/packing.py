"""Pack tokenised documents into fixed-length sequences along a Hilbert curve.

A document's words are hashed onto a few axes with random signs.  Its place on a
Hilbert curve through those axes is one number, and documents close on the curve
share much of their vocabulary.  Spark range-sorts the texts by that number, and
each task tokenises its stretch of the curve and lays the documents end to end, so
that sequences hold related text and only the last one of a task needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.words import ALNUM, STICKY, Slice, slices

AXES, BITS = 5, 8
#: A task remembers the token ids of words it has met: so many places for words, and
#: so many ids before it starts afresh.
PLACES, MEMORY = 1 << 20, 1 << 22

#: Where a text may be cut without changing its tokens: between ASCII letters, digits
#: and punctuation.  An apostrophe or a non-ASCII byte stays with its neighbours.
PIECES = np.zeros(256, np.uint8)
PIECES[33:127] = 2
PIECES[[*range(0, 9), *range(14, 32), 127]] = STICKY
PIECES[48:58] = 3
PIECES[[*range(65, 91), *range(97, 123)]] = 1
PIECES[[39, *range(128, 256)]] = STICKY


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points``, integers of ``bits`` bits.

    Skilling's transform: undo the rotations from the highest bit down, apply a Gray
    code, then interleave the bits of the axes.
    """
    x = points.astype(np.int64).T.copy()
    axes = len(x)
    for level in range(bits - 1, 0, -1):
        q = 1 << level
        low = q - 1
        for i in range(axes):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            if i:
                x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(axes):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


def text_points(words: Slice) -> np.ndarray:
    """A grid point for each text: signed sums of its word hashes, scaled by their spread."""
    count, cells, corners = np.diff(words.first), 1 << BITS, 1 << AXES
    corner = (words.hashes(lower=True) & np.uint64(corners - 1)).astype(np.int64)
    spread = np.bincount(words.rows() * corners + corner, minlength=len(count) * corners).reshape(-1, corners)
    signs = (np.arange(corners)[:, None] >> np.arange(AXES) & 1) * 2 - 1
    points = spread @ signs / np.sqrt(np.maximum(count, 1))[:, None]
    return np.clip((np.tanh(points / 2) + 1) * cells / 2, 0, cells - 1).astype(np.int64)


class Encoder:
    """Token ids of whole texts, with each different word tokenised about once.

    Words are remembered by hash in a table with two places for each; one that finds
    both taken replaces another.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core; threads would only hold memory
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(PLACES, np.uint64)
        self.start, self.size = np.zeros(PLACES, np.int32), np.zeros(PLACES, np.int32)
        self.ids, self.used = np.zeros(MEMORY, np.uint32), 0

    def learn(self, keys: np.ndarray, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise new words; returns where their ids start and how many there are."""
        found = [e.ids for lo in range(0, len(texts), 512)
                 for e in self.tokenizer.encode_batch_fast(texts[lo:lo + 512], add_special_tokens=False)]
        size = np.array([len(ids) for ids in found], np.int32)
        start = (self.used + np.cumsum(size) - size).astype(np.int32)
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(size.sum()))
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(flat) + MEMORY, np.uint32)])
        self.ids[self.used:self.used + len(flat)] = flat
        self.used += len(flat)
        one, two = _places(keys)
        place = np.where(self.keys[one] == 0, one, two)
        self.keys[place], self.start[place], self.size[place] = keys, start, size
        return start, size

    def encode(self, words: Slice, end: int) -> Iterator[np.ndarray]:
        """The ids of each text of a slice, followed by ``end``."""
        whole = words.data.tobytes()
        marked = any(mark in whole for mark in self.special)
        if self.used > MEMORY:
            self.forget()
        keys = words.hashes(lower=True)
        one, two = _places(keys)
        place = np.where(self.keys[one] == keys, one, two)
        start, size, new = self.start[place], self.size[place], np.flatnonzero(self.keys[place] != keys)
        if len(new):
            fresh, first, which = np.unique(keys[new], return_index=True, return_inverse=True)
            spans = zip(words.starts[new[first]].tolist(), words.ends[new[first]].tolist())
            learnt = self.learn(fresh, [whole[a:b].decode("utf-8", "replace") for a, b in spans])
            start[new], size[new] = learnt[0][which], learnt[1][which]
        total = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        ids = self.ids[np.repeat(start - total[:-1], size) + np.arange(total[-1])]
        for row, (lo, hi) in enumerate(zip(total[words.first[:-1]], total[words.first[1:]])):
            own = ids[lo:hi]
            if marked and any(mark in words.text(row) for mark in self.special):  # a mark is one token, across words
                own = self.tokenizer.encode(words.text(row).decode("utf-8", "replace"), add_special_tokens=False).ids
            yield np.append(own, np.uint32(end)).astype(np.uint32)


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tuple(((keys >> np.uint64(shift)) & np.uint64(PLACES - 1)).astype(np.int64) for shift in (0, 32))


def pack_documents(docs: DataFrame, tokenizer: str, end: int, length: int = 4096,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of all documents, as laid into sequences of ``length`` tokens.

    Each row is a piece: its document, ``start`` (that document's tokens before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and
    ``token_ids`` as little-endian unsigned 32-bit integers.  Pieces fill a sequence
    without gaps.  ``tokenizer`` is the path of a tokenizer file that every executor
    has; ``end`` is the id that closes a document.  A null or empty text is just that
    id; rows that repeat or have a null id are packed like any other; other columns
    are ignored, and an empty table gives no pieces.
    """
    kind = docs.schema[doc_id].dataType
    read = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    placed = T.StructType([T.StructField("doc_id", kind), T.StructField("text", T.StringType()),
                           T.StructField("place", T.LongType())])
    pieces = T.StructType([T.StructField("doc_id", kind), *T.StructType.fromDDL(
        "start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary").fields])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [hilbert_key(text_points(words)) for words in slices(batch.column(1), ALNUM)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate([*keys, np.zeros(0, np.int64)]))],
                names=["doc_id", "text", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence, offset = Encoder(tokenizer), TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            for words in slices(batch.column(1), PIECES):
                rows, out = [], []
                for row, ids in enumerate(encoder.encode(words, end), words.lo):
                    done = 0
                    while done < len(ids):
                        n = min(length - offset, len(ids) - done)
                        rows.append(row)
                        out.append((done, n, len(ids), sequence, offset, ids[done:done + n].astype("<u4").tobytes()))
                        done, offset = done + n, offset + n
                        if offset == length:
                            sequence, offset = sequence + 1, 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), *map(pa.array, zip(*out))], names=pieces.names)

    return (read.mapInArrow(place, placed).repartitionByRange("place", F.xxhash64("doc_id"))
            .sortWithinPartitions("place", "doc_id").select("doc_id", "text").mapInArrow(pack, pieces))
