"""Keep documents that read like a labelled target, by importance resampling.

Two generative models count hashed words and pairs of neighbouring words: one over the
labelled target documents, one over the whole corpus.  The log of their ratio says how much likelier a passage is as
target text than as raw text.  A passage is judged by its words and by its pairs, and the
worse of the two counts.  A document weighs as much as its least likely passage,
so that one foul sentence counts in a long text as in a short one.  The more passages a
text has, the less likely the worst of them is even in target text, so long documents are
given back what target text of their length would lose.  Gumbel noise turns
the largest weights into a sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.words import MARKS, WORD_BASE, Slice, mix, slices

BUCKET_BITS = 20
#: Counts added to both models, for words and for pairs, which keep rare ones near a ratio of one.
WORD_PRIOR, PAIR_PRIOR = 5.0, 20.0
#: Weight of the pairs' log ratios, as neighbouring pairs share a word.
PAIR_WEIGHT = 0.5
#: Words in a passage.
PASSAGE = 8
#: Share of target documents, those of least weight, that tell how fast weights fall with length.
TAIL = 0.02


@dataclass
class ImportanceModel:
    """The log ratio of each hashed word or pair, and the weight that target documents reach."""

    ratios: Broadcast
    cut: float = float("-inf")
    #: Bytes of a usual target document, and what a text e times as long is given back.
    usual: float = 1.0
    ease: float = 0.0


def _buckets(words: Slice) -> np.ndarray:
    """Two rows: the bucket of each word, and of each word with the one after it, if its text has one.

    Words have the lower half of the buckets and pairs the upper.
    """
    one = words.hashes(lower=True)
    after = np.where(words.room() > 1, np.roll(one, -1), np.uint64(0))
    found = np.stack([one, mix(one * np.uint64(WORD_BASE) + after)]) >> np.uint64(65 - BUCKET_BITS)
    return found.astype(np.int64) + [[0], [1 << BUCKET_BITS - 1]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and pairs in a task: over all of its rows, and over the target rows."""
    raw, target = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        wanted = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
        for words in slices(batch.column(0), MARKS):
            found = _buckets(words)
            np.add.at(raw, found, 1)
            np.add.at(target, found[:, wanted[words.lo:words.hi][words.rows()]], 1)
    used = np.flatnonzero(raw)
    for part in np.array_split(used, len(used) // 50_000 + 1):
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(raw[part]), pa.array(target[part])],
                                         names=["bucket", "raw", "target"])


def weigh(docs: DataFrame, model: ImportanceModel, text: str = "text") -> DataFrame:
    """``docs`` with ``log_weight``, the log ratio of the least likely passage, eased by length; 0 for a text without words."""
    docs = docs.drop("log_weight")
    names = [*docs.columns, "log_weight"]
    at = names.index(text)
    ratios, usual, ease = model.ratios, model.usual, model.ease

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0)]
            for words in slices(batch.column(at), MARKS):
                ratio, rows = ratios.value[_buckets(words)].astype(np.float64), words.rows()
                starts = np.flatnonzero((np.arange(len(rows)) - words.first[rows]) % PASSAGE == 0)
                least = np.full(words.hi - words.lo, np.inf)
                if len(starts):
                    np.minimum.at(least, rows[starts], np.add.reduceat(ratio, starts, axis=1).min(axis=0))
                longer = np.maximum(np.diff(words.offsets) / usual, 1.0)
                found.append(np.where(np.isinf(least), 0.0, least + ease * np.log(longer)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found))], names=names)

    return docs.mapInArrow(score, T.StructType([*docs.schema, T.StructField("log_weight", T.DoubleType())]))


def fit(docs: DataFrame, labels: DataFrame, target: str, price: float = 5.0, sample: int = 50_000,
        doc_id: str = "doc_id", text: str = "text") -> ImportanceModel:
    """Count both models over all of ``docs`` and find the cut on labelled documents held out.

    ``target`` is a condition on ``labels`` that holds for the documents to imitate.  At
    most ``sample`` labelled rows are used, chosen by a hash of their id: half of them
    for the target model, the others to set the cut, where losing a target document costs
    as much as keeping ``price`` others.  Without labels nothing is cut.
    """
    order = F.xxhash64("_id", F.lit("sample"))
    named = (labels.select(F.col(f"`{doc_id}`").alias("_id"), F.expr(target).alias("_target"))
             .where("_id is not null and _target is not null").dropDuplicates(["_id"]).orderBy(order).limit(sample)
             .select("_id", "_target", (F.pmod(F.xxhash64("_id", F.lit("fold")), F.lit(2)) == 0).alias("_fitted")))
    read = (docs.select(F.col(f"`{doc_id}`").alias("_id"), F.col(f"`{text}`").alias("text"))
            .join(F.broadcast(named), "_id", "left"))  # at most ``sample`` short rows
    counts = (read.select("text", F.expr("_fitted and _target")).mapInArrow(_count, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    bucket, raw, wanted = (counts[c].to_numpy() for c in ("bucket", "raw", "target"))  # a row per bucket at most
    ratios = np.zeros(1 << BUCKET_BITS, np.float32)
    if wanted.sum():
        expected = raw * (wanted.sum() / raw.sum())
        pair = bucket >= 1 << BUCKET_BITS - 1
        prior = np.where(pair, PAIR_PRIOR, WORD_PRIOR)
        ratios[bucket] = np.log((wanted + prior) / (expected + prior)) * np.where(pair, PAIR_WEIGHT, 1.0)
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    model = ImportanceModel(shared)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")
    held_out = (weigh(read.where("not _fitted").select("text", "_target"), model)
                .select("log_weight", "_target", size).toArrow())  # ``sample`` rows at most
    weight, good, size = (held_out[c].to_numpy() for c in ("log_weight", "_target", "size"))
    if good.any():
        # the least of n weights lies lower by this much for each e-fold of n
        model.usual = max(float(np.mean(size[good])), 1.0)
        lowest = np.sort(weight[good])[:max(int(TAIL * good.sum()), 1)]
        model.ease = float(np.mean(lowest[-1] - lowest))
        weight = weight + model.ease * np.log(np.maximum(size / model.usual, 1.0))
    wanted, others = np.sort(weight[good]), np.sort(weight[~good])
    cuts = np.concatenate([[-np.inf], np.unique(weight)])
    cost = price * np.searchsorted(wanted, cuts) - np.searchsorted(others, cuts)
    model.cut = float(cuts[np.argmin(cost)])
    return model


def kth_largest(rows: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The ``k``-th largest value, found by counting in ever finer bins."""
    if k < 1:
        return float("inf")
    value, bins = F.col(column), 4096
    low, high, total = rows.agg(F.min(value), F.max(value), F.count(value)).first()
    if k > total:
        return float("-inf")
    left = k
    inside = rows.where(value.isNotNull())
    while total > few and low < high:
        width = (high - low) / bins
        number = F.least(F.floor((value - low) / width), F.lit(bins - 1)).alias("bin")
        found = (inside.groupBy(number).agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
                 .orderBy(F.desc("bin")).collect())
        for one in found:
            if left <= one["n"]:
                break
            left -= one["n"]
        low, high, total = one["low"], one["high"], one["n"]
        inside = rows.where(value.between(low, high))
    return low if low == high else inside.orderBy(value.desc()).limit(left).agg(F.min(value)).first()[0]


def resample(docs: DataFrame, labels: DataFrame, target: str, temperature: float = 0.1,
             doc_id: str = "doc_id", text: str = "text", **fitting: float) -> DataFrame:
    """``docs`` with ``log_weight``, ``sample_key`` and ``kept``.

    The key is the weight plus Gumbel noise, scaled by ``temperature`` and drawn from a
    hash of the id.  The k largest keys are kept, k being the number of documents whose
    weight reaches the cut; rows that tie with the last of them are kept too, so rows
    that repeat share their fate.  A null or empty text has weight 0.  Columns of those
    three names in ``docs`` are replaced, and an empty table stays empty.
    """
    docs = docs.drop("log_weight", "sample_key", "kept")
    model = fit(docs, labels, target, doc_id=doc_id, text=text, **fitting)
    uniform = (F.pmod(F.xxhash64(F.col(f"`{doc_id}`"), F.lit("noise")), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    key = (F.col("log_weight") - temperature * F.log(-F.log(uniform))).alias("sample_key")
    keys = weigh(docs.select(doc_id, text), model, text).select("log_weight", key).checkpoint()
    least = kth_largest(keys, "sample_key", keys.where(F.col("log_weight") >= model.cut).count())
    return weigh(docs, model, text).select("*", key).withColumn("kept", F.col("sample_key") >= F.lit(least))
