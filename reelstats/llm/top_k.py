"""Exact top-k search by inner product, with MaxScore over sharded postings.

A query's terms are the dimensions, and a shard holds a posting for each.  From the
largest component a posting has, a term's best contribution to any score is known.
Terms that together cannot lift a vector into the k best found so far are not
essential: the others are scored for the whole shard, and these are looked up only for
vectors that still compete.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard, and queries in a block.
SHARD, BLOCK = 8192, 256
#: Terms that are scored between two looks at the bounds.
STEP = 8


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        rows = np.flatnonzero(scores >= least)
    else:
        rows = np.arange(len(scores))
    return rows[np.lexsort((ids[rows], -scores[rows]))][:k]


def max_score(query: np.ndarray, own: int, postings: np.ndarray, ids: np.ndarray, highs: np.ndarray,
              lows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors of a shard other than ``own``.

    ``postings`` has a row of components per dimension; ``highs`` and ``lows`` are the
    largest and smallest of each.
    """
    bound = np.maximum(query * highs, query * lows)
    terms = np.argsort(-(bound - np.minimum(query * highs, query * lows)), kind="stable")
    left = np.concatenate([np.cumsum(bound[terms][::-1])[::-1], [0]])  # most that the terms from here on can add
    rows = np.flatnonzero(ids != own)
    trial = rows[:4 * k]
    full = query @ postings[:, trial]
    least = np.sort(full)[-k] if len(full) >= k else None
    partial = np.zeros(len(rows), np.int64)
    for at in range(0, len(terms), STEP):
        part = terms[at:at + STEP]
        partial = partial + query[part] @ postings[np.ix_(part, rows)]
        if least is not None:
            compete = partial + left[min(at + STEP, len(terms))] >= least
            if compete.sum() < 0.8 * len(rows):  # else moving the rows costs more than it saves
                rows, partial = rows[compete], partial[compete]
    top = best_of(partial, ids[rows], k)
    return ids[rows[top]], partial[top]


def _matrix(rows: list[bytes]) -> np.ndarray:
    """Vectors as columns; shorter ones are filled up with zeros."""
    longest = max(map(len, rows))
    return np.frombuffer(b"".join(r.ljust(longest, b"\0") for r in rows), "<i8").reshape(len(rows), -1).T


def _pack(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``size`` vectors each: their ids and components as bytes."""
    rows = itertools.chain.from_iterable(zip(b.column(0).to_pylist(), b.column(1).to_pylist()) for b in batches)
    while part := list(itertools.islice(rows, size)):
        matrix = np.ascontiguousarray(_matrix([v for _, v in part]).T)
        yield pa.RecordBatch.from_arrays(
            [pa.array([np.array([i for i, _ in part], "<i8").tobytes()]), pa.array([matrix.astype("<i8").tobytes()])],
            names=["ids", "vectors"])


def _quantise(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(i, np.floor(scale * np.array(v, np.float64))) for i, v in zip(*(c.to_pylist() for c in batch.columns))]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int64()),
                                          pa.array([v.astype("<i8").tobytes() for _, v in rows], pa.binary())],
                                         names=["vec_id", "vector"])


def top_matches(vectors: DataFrame, queries: str, k: int = 10, scale: int = 1024,
                vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Components are multiplied by ``scale`` and rounded down; the score is the integer
    inner product.  ``queries`` is a condition on ``vectors``; each query is compared
    with all other rows, ties go to the smaller id.  Vectors that are null or hold a
    null or non-finite component, and rows with a null id, take no part.  Rows that
    repeat an id count once, shorter vectors, empty ones too, are filled up with zeros,
    and other columns are ignored.
    """
    id_, value = F.col(f"`{vec_id}`"), F.col(f"`{embedding}`")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.where(id_.isNotNull() & (value.isNotNull()) & finite)
              .select(id_.cast("long").alias("vec_id"), value.cast("array<double>").alias("v"),
                      F.expr(queries).alias("asked")).dropDuplicates(["vec_id"]).checkpoint())
    kept = "vec_id long, vector binary"
    blocks, width = "ids binary, vectors binary", max(1, k)

    def packed(rows: DataFrame, size: int) -> DataFrame:
        full = -(-rows.count() // size) or 1
        whole = (rows.select("vec_id", "v").repartition(full).mapInArrow(lambda b: _quantise(b, scale), kept)
                 .mapInArrow(lambda b: _pack(b, size), blocks))
        return whole.checkpoint()

    shards = packed(usable, SHARD).withColumn("shard", F.monotonically_increasing_id())
    asked = packed(usable.where("asked"), BLOCK).select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    # every block of the stated queries visits every shard; a pair of them is one row
    pairs = (asked.join(shards.select("shard"), F.lit(True)).join(shards, "shard")
             .select("query_ids", "query_vectors", "ids", "vectors"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, query_vectors, ids, postings in zip(*(c.to_pylist() for c in batch.columns)):
                asking, known = (np.frombuffer(x, "<i8") for x in (query_ids, ids))
                q = np.frombuffer(query_vectors, "<i8").reshape(len(asking), -1)
                p = np.ascontiguousarray(np.frombuffer(postings, "<i8").reshape(len(known), -1).T)
                size = max(q.shape[1], len(p))
                q, p = np.pad(q, ((0, 0), (0, size - q.shape[1]))), np.pad(p, ((0, size - len(p)), (0, 0)))
                highs, lows = p.max(axis=1), p.min(axis=1)
                found = [max_score(x, own, p, known, highs, lows, width) for x, own in zip(q, asking.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asking, [len(i) for i, _ in found])), pa.array(np.concatenate([i for i, _ in found])),
                     pa.array(np.concatenate([s for _, s in found]))], names=["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
