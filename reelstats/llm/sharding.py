"""Shards by jump consistent hashing.

The key alone and the number of shards decide where a row goes.  There is no ring
table to build or ship: a few multiplications find the shard, and with one more
shard just the rows that move into the new one change place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Multiplier of the generator that Lamping and Veach's jump hash uses.
JUMP = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards - 1``, of each unsigned 64-bit key."""
    state, place = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    live = np.arange(len(keys))
    while len(live):
        state[live] = state[live] * JUMP + np.uint64(1)
        step = float(1 << 31) / ((state[live] >> np.uint64(33)).astype(np.float64) + 1)
        ahead = ((place[live] + 1) * step).astype(np.int64)
        inside = ahead < shards
        live = live[inside]
        place[live] = ahead[inside]
    return place


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers the rows of a shard from 0 without gaps; ``grown_shard`` is the
    shard with one shard more.  A null key counts as a key of its own, repeated keys
    share a shard, and an empty table stays empty.  Columns of those three names in
    ``rows`` are replaced.  Slots are numbered task by task: each task counts its rows
    per shard, and only those counts, a row for each task and shard, are summed up.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    hashed = F.xxhash64(F.col(f"`{key}`")).alias("_key")
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot", "grown_shard")]
    packed = rows.select(F.struct(*kept).alias("_row"), hashed)
    schema = T.StructType([packed.schema["_row"], *T.StructType.fromDDL(
        "_task long, shard int, slot long, grown_shard int").fields])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, used = TaskContext.get().partitionId(), np.zeros(shards, np.int64)
        for batch in batches:
            keys = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            shard = jump_hash(keys, shards)
            order = np.argsort(shard, kind="stable")
            counts = np.bincount(shard, minlength=shards)
            slot = np.empty(len(keys), np.int64)
            slot[order] = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)
            slot += used[shard]
            used += counts
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(keys), task)), pa.array(shard.astype(np.int32)),
                 pa.array(slot), pa.array(jump_hash(keys, shards + 1).astype(np.int32))],
                names=["_row", "_task", "shard", "slot", "grown_shard"])

    placed = packed.mapInArrow(place, schema).checkpoint()
    before = Window.partitionBy("shard").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    bases = (placed.groupBy("_task", "shard").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    return (placed.join(bases, ["_task", "shard"])
            .select("_row.*", "shard", (F.col("slot") + F.col("_base")).alias("slot"), "grown_shard"))
