"""Find training documents that hold passages of a benchmark, even edited ones.

The word triples of each test item that fewest other items have, and whose words the corpus
uses least, are its seeds (the words are counted, not the triples, since an edited copy lacks
some triples).  Items that begin alike are thus found by what sets them apart.  A document that has a seed is
aligned with the item around that place by the Smith-Waterman method, which scores
words that were changed, added or left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.words import ALNUM, Slice, slices, window_hashes

#: Words in a seed; benchmark text, in bytes, that one pass over the documents looks for.
SEED, BLOCK = 3, 8 << 20
MATCH, MISS, GAP = 2, -1, 1
#: Cells of the alignment matrices that are filled at once.
CELLS = 1 << 20


class Items:
    """The words of test items, and a sorted table of word triples that leads to them."""

    def __init__(self, texts: list[str | None]) -> None:
        self.words: list[np.ndarray] = []
        for part in slices(pa.array(texts, pa.string()), ALNUM):
            self.words += np.split(part.hashes(lower=True), part.first[1:-1])
        grams = [window_hashes(w, SEED) for w in self.words]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        self.at = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.zeros(0, np.int64)
        self.gram = np.concatenate([*grams, np.zeros(0, np.uint64)])
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.vocabulary = np.unique(np.concatenate([*self.words, np.zeros(0, np.uint64)]))
        self.index()

    def index(self) -> None:
        order = np.argsort(self.gram, kind="stable")
        self.gram, self.item, self.at = self.gram[order], self.item[order], self.at[order]
        self.mask = np.zeros(1 << 22, bool)
        self.mask[self.gram >> np.uint64(42)] = True

    def keep_rarest(self, counts: np.ndarray) -> None:
        """Keep the half of each item's triples that fewest items share and that have the rarest words.

        ``counts`` goes with ``vocabulary``.  Numbers of items count as equal up to the next power of two.
        """
        rare = np.log(counts + 1.0)
        often = np.concatenate([*[np.convolve(rare[np.searchsorted(self.vocabulary, w)], np.ones(SEED), "valid")
                                  if len(w) >= SEED else np.zeros(0) for w in self.words], np.zeros(0)])
        sizes = np.bincount(self.item, minlength=len(self.words))
        often = often[(np.cumsum(sizes) - sizes)[self.item] + self.at]
        new = np.concatenate([[True], self.gram[1:] != self.gram[:-1]])[:len(self.gram)]
        once = new | np.concatenate([[True], self.item[1:] != self.item[:-1]])[:len(self.gram)]  # items ascend within a triple
        kind = np.cumsum(new) - 1
        shared = np.floor(np.log2(np.bincount(kind, weights=once)[kind])) if len(kind) else often
        order = np.lexsort((self.gram, often, shared, self.item))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        kept = order[rank < np.repeat((sizes + 1) // 2, sizes)]
        self.gram, self.item, self.at = self.gram[kept], self.item[kept], self.at[kept]
        self.index()

    def hits(self, words: Slice, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers at which a triple of an item stands, and its first row in the table."""
        grams = window_hashes(hashes, SEED)
        near = np.flatnonzero(self.mask[grams >> np.uint64(42)])
        near = near[words.room()[near] >= SEED]
        row = np.searchsorted(self.gram, grams[near])
        true = self.gram[np.minimum(row, len(self.gram) - 1)] == grams[near] if len(self.gram) else np.zeros(len(near), bool)
        return near[true], row[true]


def align(items: list[np.ndarray], windows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each pair: its share of the item's full score, and the window's word after it."""
    high, wide = max(map(len, items)), max(map(len, windows))
    a, b = np.zeros((len(items), high), np.uint64), np.ones((len(items), wide), np.uint64)
    for i, (item, window) in enumerate(zip(items, windows)):
        a[i, :len(item)], b[i, :len(window)] = item, window
    slope = np.arange(1, wide + 1) * GAP
    above, best, end = np.zeros((len(items), wide + 1), np.int32), np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for column in a.T:
        score = np.where(b == column[:, None], MATCH, MISS)
        now = np.maximum(np.maximum(above[:, :-1] + score, above[:, 1:] - GAP), 0)
        above[:, 1:] = np.maximum.accumulate(now + slope, axis=1) - slope  # gaps in the item
        top = above.argmax(axis=1)
        value = above[np.arange(len(a)), top]
        end = np.where(value > best, top, end)
        best = np.maximum(best, value)
    return best / (MATCH * np.array([len(i) for i in items])), end


def _count(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast) -> Iterator[pa.RecordBatch]:
    """How often a task's documents use each word of the vocabulary."""
    known = vocabulary.value
    seen = np.zeros(len(known), np.int64)
    for batch in batches:
        for words in slices(batch.column(0), ALNUM):
            hashes = words.hashes(lower=True)
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            seen += np.bincount(place[known[place] == hashes], minlength=len(known))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(seen)], names=["word", "n"])


def _search(batches: Iterator[pa.RecordBatch], items: Broadcast, least: float) -> Iterator[pa.RecordBatch]:
    known = items.value
    for batch in batches:
        rows, which, starts, windows = [], [], [], []
        for words in slices(batch.column(1), ALNUM):
            hashes = words.hashes(lower=True)
            at, first = known.hits(words, hashes)
            count = np.searchsorted(known.gram, known.gram[first], "right") - first if len(at) else first
            entry = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
            at, item = np.repeat(at, count), known.item[entry]
            size = known.sizes[item]
            row = np.searchsorted(words.first, at, "right") - 1
            slack = np.maximum(size // 4, 4)
            # windows start on a grid, so that the seeds of one copy ask for one or two of them
            start = ((at - known.at[entry]) // slack - 1) * slack
            for r, i, s, n, k in np.unique(np.stack([row, item, start, size, slack], 1), axis=0).tolist() if len(at) else ():
                lo, hi = max(s, int(words.first[r])), min(s + n + 3 * k, int(words.first[r + 1]))
                rows.append(words.lo + r)
                which.append(i)
                starts.append(lo - int(words.first[r]))
                windows.append(hashes[lo:hi])
        order, done = sorted(range(len(rows)), key=lambda i: len(windows[i])), 0
        score, end = np.zeros(len(rows)), np.zeros(len(rows), np.int64)
        while done < len(order):
            n = max(1, CELLS // max(1, len(windows[order[min(done + 4096, len(order)) - 1]])))
            part = order[done:done + min(n, 4096)]
            score[part], end[part] = align([known.words[which[i]] for i in part], [windows[i] for i in part])
            done += len(part)
        good = np.flatnonzero(score >= least)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(np.array(rows, np.int64)[good])), pa.array(np.array(which, np.int64)[good]),
             pa.array(score[good]), pa.array((np.array(starts, np.int64) + end)[good])],
            names=["doc_id", "item", "score", "end_word"])


def benchmark_leaks(docs: DataFrame, tests: DataFrame, least: float = 0.5, doc_id: str = "doc_id",
                    item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row for each document and test item it holds: ``doc_id``, ``item_id``, ``score``, ``end_word``.

    The score is the best alignment's share of what the whole item would score, and at
    least ``least``; ``end_word`` is the number of the document's words up to the end of
    that passage.  Words are letters, digits and non-ASCII characters, with A-Z
    lower-cased.  Items under three words and null or empty texts match nothing; rows
    that repeat give one row, and other columns are ignored.  Test items are sent to the
    tasks in blocks of about ``BLOCK`` bytes, each with a pass of its own over ``docs``; items
    with the same text are searched once.  An empty table on either side gives no row.
    """
    spark = docs.sparkSession
    item = F.col(f"`{text}`")
    asked = tests.select(F.col(f"`{item_id}`").alias("item_id"), item.alias("text")).where("text is not null")
    texts = asked.select("text").distinct()
    blocks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK + 1
    read = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), item.alias("text"))
    kinds = docs.schema[doc_id].dataType, tests.schema[item_id].dataType
    found = []
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()  # BLOCK bytes on average
        items = Items([row["text"] for row in part])
        if not len(items.vocabulary):
            continue
        shared = spark.sparkContext.broadcast(items.vocabulary)
        counts = (read.select("text").mapInArrow(lambda b, s=shared: _count(b, s), "word long, n long")
                  .groupBy("word").agg(F.sum("n").alias("n")).toArrow())
        often = np.zeros(len(items.vocabulary))
        often[counts["word"].to_numpy()] = counts["n"].to_numpy()
        items.keep_rarest(often)
        seeds = spark.sparkContext.broadcast(items)
        names = spark.createDataFrame([(i, row["text"]) for i, row in enumerate(part)], "item long, text string").join(asked, "text").drop("text")
        schema = T.StructType([T.StructField("doc_id", kinds[0]),
                               *T.StructType.fromDDL("item long, score double, end_word long").fields])
        found.append(read.mapInArrow(lambda b, s=seeds: _search(b, s, least), schema)
                     .groupBy("doc_id", "item").agg(F.max(F.struct("score", "end_word")).alias("best")).join(names, "item").drop("item"))
    if not found:
        return spark.createDataFrame([], T.StructType([
            T.StructField("doc_id", kinds[0]), T.StructField("item_id", kinds[1]),
            *T.StructType.fromDDL("score double, end_word long").fields]))
    return (reduce(DataFrame.union, found).groupBy("doc_id", "item_id")
            .agg(F.max("best").alias("best")).select("doc_id", "item_id", "best.*"))


def drop_leaks(docs: DataFrame, tests: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a test item; rows with a null ``doc_id`` stay."""
    leaked = benchmark_leaks(docs, tests, least).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, F.col("doc_id") == F.col("_leaked"), "left_anti")
