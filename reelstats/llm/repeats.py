"""Passages that occur more than once in a corpus, by a sparse suffix array.

Only suffixes that start at minimisers are kept: words whose neighbourhood hashes
lowest within a window, so that equal passages choose equal starts.  Spark sorts the
suffixes of all documents by a hash of their first words.  Each suffix carries a hash of
every stretch of the wanted length that chose it, and those with equal first words
compare all their stretches, so a partner that shares only a part hides no other.
Of suffixes that carry the very same stretches only two are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.words import SPACED, Slice, slices, window_hashes

#: A stretch chooses its suffix among this many of its first words.
GAP = 24
#: Words whose joint hash decides which suffix is chosen.
SEED = 4
#: Suffixes with equal first words that a task compares itself; larger groups are compared by Spark.
MANY = 1 << 15


def _slide(values: np.ndarray, n: int, best: np.ufunc) -> np.ndarray:
    """The best of every ``n`` neighbouring values; the result is ``n - 1`` shorter."""
    done = 1
    while done < n:
        step = min(done, n - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def chosen_suffixes(words: Slice, hashes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each stretch of ``least`` words, and of the suffix it chooses."""
    at = np.flatnonzero(words.room() >= least)
    if not len(at):
        return at, at
    order = window_hashes(hashes, SEED)
    place = np.arange(len(order), dtype=np.uint64)  # of equal hashes, the first counts
    lowest = _slide(order >> np.uint64(32) << np.uint64(32) | place, GAP, np.minimum)
    return at, (lowest[at] & np.uint64(2**32 - 1)).astype(np.int64)


def _suffixes(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Hash of the first words, document, and first word and hashes of the stretches of each suffix."""
    for batch in batches:
        for words in slices(batch.column(1), SPACED):
            hashes = words.hashes()
            at, suffix = chosen_suffixes(words, hashes, least)
            if not len(at):
                continue
            new = np.flatnonzero(np.concatenate([[True], suffix[1:] != suffix[:-1]]))
            rows = np.searchsorted(words.first, at[new], "right") - 1
            ends = (np.append(new, len(at)) * 8).astype(np.int32)
            stretches = pa.Array.from_buffers(pa.binary(), len(new), [
                None, pa.py_buffer(ends), pa.py_buffer(window_hashes(hashes, least)[at])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(window_hashes(hashes, least - GAP + 1)[suffix[new]].view(np.int64)),
                 batch.column(0).take(pa.array(rows + words.lo)), pa.array(at[new] - words.first[rows]), stretches],
                names=["head", "doc_id", "word", "stretches"])


FOUND = "doc_id long, from_word long, to_word long, first boolean, stretch long"


def _stretches(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Hash, document, first word and row of every stretch."""
    parts = rows.column(3).to_pylist()
    sizes = np.array([len(p) // 8 for p in parts], np.int64)
    row = np.repeat(np.arange(len(parts)), sizes)
    within = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
    return np.frombuffer(b"".join(parts), np.int64), rows.column(1).to_numpy()[row], rows.column(2).to_numpy()[row] + within, row


def _two_of_each_class(rows: pa.RecordBatch, least: int) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """The first two suffixes of each class, those that carry the same stretches, and the passages of all others.

    All stretches of a third suffix stand elsewhere before, so it has one passage and
    nothing is left to compare.  However many copies a text has, two of them go on.
    """
    kind = rows.column(3).dictionary_encode().indices.to_numpy()
    order = np.argsort(kind, kind="stable")  # a class stays sorted by document and word
    place = [kind[order], *(rows.column(i).to_numpy()[order] for i in (1, 2))]
    new = [np.concatenate([[True], x[1:] != x[:-1]]) for x in place]
    once = new[0] | new[1] | new[2]  # a row that repeats is no second place
    order, new = order[once], np.flatnonzero(new[0][once])
    rank = np.arange(len(order)) - np.repeat(new, np.diff(np.append(new, len(order))))
    more = rows.take(pa.array(np.sort(order[rank >= 2])))
    doc, word = (more.column(i).to_numpy() for i in (1, 2))
    sizes = pc.binary_length(more.column(3)).to_numpy() // 8
    return rows.take(pa.array(np.sort(order[rank < 2]))), pa.RecordBatch.from_arrays(
        [pa.array(doc), pa.array(word), pa.array(word + sizes - 1 + least), pa.array(np.zeros(len(doc), bool)), pa.nulls(len(doc), pa.int64())],
        names=["doc_id", "from_word", "to_word", "first", "stretch"])


def _left_open(rows: pa.RecordBatch, least: int) -> pa.RecordBatch:
    """Every stretch, to be compared with those of other tasks."""
    key, doc, word, _ = _stretches(rows)
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(word), pa.array(word + least), pa.nulls(len(key), pa.bool_()), pa.array(key)],
                                      names=["doc_id", "from_word", "to_word", "first", "stretch"])


def _settled(rows: pa.RecordBatch, least: int) -> pa.RecordBatch:
    """Stretches that occur several times in ``rows``; those of one suffix that follow each other are joined."""
    head = rows.column(0).to_numpy()
    same = np.concatenate([[False], head[1:] == head[:-1], [False]])
    key, doc, word, row = _stretches(rows.filter(pa.array((same[1:] | same[:-1])[:len(head)])))
    order = np.argsort(key, kind="stable")  # equal stretches stay sorted by document and word
    k, d, w = key[order], doc[order], word[order]
    once = np.ones(len(k), bool)
    once[1:] = (k[1:] != k[:-1]) | (d[1:] != d[:-1]) | (w[1:] != w[:-1])  # a row that repeats is no second place
    order, k = order[once], k[once]
    equal = k[1:] == k[:-1]
    kind = np.zeros(len(key), np.int8)
    kind[order[:-1][equal]] = 1
    kind[order[1:][equal]] = 2  # stands elsewhere before
    new = np.ones(len(key) + 1, bool)
    new[1:-1] = (kind[1:] != kind[:-1]) | (row[1:] != row[:-1])
    edges = np.flatnonzero(new)
    begin, end = edges[:-1], edges[1:] - 1
    found = kind[begin] > 0
    begin, end = begin[found], end[found]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[begin]), pa.array(word[begin]), pa.array(word[end] + least), pa.array(kind[begin] == 1), pa.nulls(len(begin), pa.int64())],
        names=["doc_id", "from_word", "to_word", "first", "stretch"])


def _compare(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of sorted suffixes; groups that other tasks may share, or that are large, are left open."""
    hold: pa.RecordBatch | None = None
    opened = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows, later = _two_of_each_class(batch if hold is None else pa.concat_batches([hold, batch]), least)
        yield later
        head = rows.column(0).to_numpy()
        opened = head[0] if opened is None else opened
        begin = int(np.searchsorted(head, opened, "right"))
        last = max(begin, int(np.searchsorted(head, head[-1])))
        yield _left_open(rows[:begin], least)
        yield _settled(rows[begin:last], least)
        hold = rows[last:]
        if hold.num_rows > MANY:
            yield _left_open(hold, least)
            hold, opened = hold[:0], head[-1]
    if hold is not None:
        yield _left_open(hold, least)


def _neighbours(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Sorted stretches that equal a neighbour; then the first and last, to be compared with those of other tasks."""
    hold: list[np.ndarray] | None = None
    edge: list[np.ndarray] = []

    def out(doc: np.ndarray, word: np.ndarray, first: pa.Array, key: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(word), pa.array(word + least), first, key],
                                          names=["doc_id", "from_word", "to_word", "first", "stretch"])

    for batch in batches:
        if not batch.num_rows:
            continue
        now = [*(c.to_numpy() for c in batch.columns), np.zeros(batch.num_rows, bool)]
        if hold is not None:
            now = [np.concatenate(pair) for pair in zip(hold, now)]
        key, doc, word, _ = now
        once = np.concatenate([[True], (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]) | (word[1:] != word[:-1])])
        key, doc, word, after = now = [x[once] for x in now]  # a row that repeats is no second place
        equal = np.append(key[1:] == key[:-1], False)
        after[1:] |= equal[:-1]
        edge = edge or [x[:1].copy() for x in now]
        begins = equal & ~after
        later = after.copy()
        later[0] = False  # told with the batch before
        take = begins | later
        yield out(doc[take], word[take], pa.array(begins[take]), pa.nulls(int(take.sum()), pa.int64()))
        hold = [x[-1:] for x in now]
    if hold is not None:
        key, doc, word, _ = (np.concatenate(pair) for pair in zip(edge, hold))
        yield out(doc, word, pa.nulls(2, pa.bool_()), pa.array(key))


def repeated_passages(docs: DataFrame, least: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of ``least`` words or more that occur in several places, each time they occur.

    Returns ``doc_id``, ``from_word``, ``to_word`` (the word after the passage) and
    ``first``: true where the passage stands for the first time, in the smallest id that
    has it.  Words are separated by ASCII white space and compared as they are.  Each
    word of a passage lies in a stretch of ``least`` words that another place repeats.
    Null and empty texts have no passage, rows with a null id are left out, rows that
    repeat count once, and other columns are ignored.
    """
    if least < 2 * GAP:
        raise ValueError(f"least must be at least {2 * GAP}")
    read = (docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
            .where("doc_id is not null"))
    order = ["head", "doc_id", "word"]
    suffixes = (read.mapInArrow(lambda b: _suffixes(b, least), "head long, doc_id long, word long, stretches binary")
                .repartitionByRange(*order).sortWithinPartitions(*order))
    found = suffixes.mapInArrow(lambda b: _compare(b, least), FOUND).checkpoint()
    order = ["stretch", "doc_id", "from_word"]
    rest = (found.where("stretch is not null").select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(lambda b: _neighbours(b, least), FOUND).checkpoint())
    # neighbours that two tasks hold: two rows for each task
    edges = (rest.where("stretch is not null").select(*order).coalesce(1).sortWithinPartitions(*order)
             .mapInArrow(lambda b: _neighbours(b, least), FOUND))
    places = (found.union(rest).union(edges).where("stretch is null").repartition("doc_id")
              .groupBy("doc_id", "from_word", "to_word").agg(F.min("first").alias("first")))
    kind = Window.partitionBy("doc_id", "first").orderBy("from_word", "to_word")
    reached = F.max("to_word").over(kind.rowsBetween(Window.unboundedPreceding, -1))
    return (places.withColumn("_new", F.when(F.col("from_word") < reached, 0).otherwise(1))
            .withColumn("_passage", F.sum("_new").over(kind.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "first", "_passage")
            .agg(F.min("from_word").alias("from_word"), F.max("to_word").alias("to_word"))
            .select("doc_id", "from_word", "to_word", "first"))


def cut_repeats(docs: DataFrame, least: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each repeated passage left only where it stands first; all rows and columns stay.

    Ids are meant to be unique: where texts share one, each loses the passages found in any
    of them, as far as it has so many words.
    """
    later = (repeated_passages(docs, least, doc_id, text).where("not first").groupBy(F.col("doc_id").alias("_cut_id"))
             .agg(F.sort_array(F.collect_list(F.struct("from_word", "to_word"))).alias("_cuts")))
    joined = docs.join(later, F.col(f"`{doc_id}`") == F.col("_cut_id"), "left").drop("_cut_id")
    names = docs.columns
    at = names.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for row, spans in enumerate(batch.column(len(names)).to_pylist()):
                if spans and texts[row] is not None:
                    words = next(slices(batch.column(at).slice(row, 1), SPACED))
                    begin, kept, done = [*words.starts.tolist(), len(words.data)], [], 0
                    for span in (s for s in spans if s["to_word"] < len(begin)):
                        kept.append(words.data[done:begin[span["from_word"]]].tobytes())
                        done = max(done, begin[span["to_word"]])
                    texts[row] = b"".join([*kept, words.data[done:].tobytes()]).decode("utf-8", "replace")
            columns = [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1:len(names)]]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return joined.mapInArrow(cut, T.StructType(docs.schema.fields))
