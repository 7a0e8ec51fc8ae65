"""The most similar sets: for each set, the others that share the largest part of its members.

Two sets are compared by the members they share, divided by the members of either.  Pairs
of sets that share something can be nearly as many as all pairs, so they are never stored:
the sets are dealt into blocks, each task compares the sets of two blocks and keeps the best
matches alone.  What is stored and shuffled therefore grows with the sets, not with their pairs.

Within a task, the few members that most sets share are columns of a matrix, whose product
counts the shared ones.  All other members are looked up in the sets of the other block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Blocks of sets; each pair of blocks is a task.
BLOCKS = 12
#: Most members in a block, over all its sets; larger tables get more blocks.
BLOCK_ROWS = 8_000_000
#: Pairs of sets that a task holds at a time.
CELLS = 1 << 21
#: One in so many others gives a first bound for the best matches.
PART = 8


class _Block:
    """The sets of one block, by position in ``ids``."""

    def __init__(self, sets: np.ndarray, members: np.ndarray, common: np.ndarray):
        self.ids, place = np.unique(sets, return_inverse=True)
        self.sizes = np.bincount(place)
        exact = np.float32 if self.sizes.max() < 1 << 24 else np.float64
        often = np.isin(members, common)
        self.common = np.zeros((len(self.ids), len(common)), exact)
        self.common[place[often], np.searchsorted(common, members[often])] = 1
        self.members, self.place = members[~often], place[~often]

    def sort(self, by: str) -> None:
        order = np.argsort(getattr(self, by), kind="stable")
        self.members, self.place = self.members[order], self.place[order]


def _best(left: _Block, right: _Block, same: bool, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Set, other set, shared members and similarity of the ``k`` best matches in ``right`` of each set in ``left``."""
    left.sort("place")
    right.sort("members")
    width = len(right.ids)
    first = np.searchsorted(right.members, left.members)
    found = np.searchsorted(right.members, left.members, "right") - first
    work = np.cumsum(width + np.bincount(left.place, found, len(left.ids)))
    ends = np.append(np.flatnonzero(np.diff(work // CELLS)) + 1, len(left.ids))
    for start, end in zip(np.append(0, ends[:-1]), ends, strict=True):
        shared = left.common[start:end] @ right.common.T
        lo, hi = np.searchsorted(left.place, (start, end))
        n = found[lo:hi]
        at = np.arange(n.sum()) + np.repeat(first[lo:hi] - np.cumsum(n) + n, n)
        np.add.at(shared.reshape(-1), np.repeat((left.place[lo:hi] - start) * width, n) + right.place[at], shared.dtype.type(1))
        if same:
            shared[np.arange(end - start), np.arange(start, end)] = 0
        likeness = shared / (left.sizes[start:end, None].astype(shared.dtype) + right.sizes.astype(shared.dtype) - shared)
        # the k-th best of a part of the others bounds that of all from below
        part = likeness[:, ::PART]
        least = np.partition(part, -k, axis=1)[:, -k] if part.shape[1] >= k else np.zeros(end - start, shared.dtype)
        # the margin is far above the rounding of these quotients; the exact ones decide below
        row, column = np.divmod(np.flatnonzero((likeness >= least[:, None] * (1 - 1e-6)) & (shared > 0)), width)
        both = shared[row, column].astype(np.int64)
        exact = both / (left.sizes[start + row] + right.sizes[column] - both)
        order = np.lexsort((right.ids[column], -exact, row))
        order = order[np.arange(len(order)) - np.searchsorted(row, row[order]) < k]
        yield left.ids[start + row[order]], right.ids[column[order]], both[order], exact[order]


def _compare(common: list[int], k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    often = np.array(sorted(common), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                left, right = (_Block(*(batch[f"{side}_{c}"][i].values.to_numpy() for c in ("sets", "members")), often) for side in ("left", "right"))
                for columns in _best(left, right, batch["left_block"][i] == batch["right_block"][i], k):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["set", "other", "shared", "similarity"])

    return run


def most_similar_sets(rows: DataFrame, set_id: str, member: str, k: int, common: list[int]) -> DataFrame:
    """The ``k`` most similar others of each set: set, ranking, other, shared and similarity.

    ``rows`` has each member (an integer) of each set once, and is read more than once.
    ``common`` names the members that the most sets share; it matters for speed only.
    Equally similar sets are ranked by their id.
    """
    n = max(BLOCKS, -(-rows.count() // BLOCK_ROWS))
    dealt = rows.select(F.pmod(F.xxhash64(set_id), F.lit(n)).cast("int").alias("block"), F.col(set_id).alias("sets"), F.col(member).alias("members"))
    blocks = (dealt.repartitionById(n, F.col("block")).groupBy("block")
              .agg(F.collect_list("sets").alias("sets"), F.collect_list("members").alias("members")).checkpoint())
    left, right = (blocks.select(*[F.col(c).alias(f"{side}_{c}") for c in blocks.columns]) for side in ("left", "right"))
    # each task reads the blocks that it compares from the checkpoint: nothing is copied or broadcast
    found = left.hint("shuffle_replicate_nl").crossJoin(right).mapInArrow(_compare(common, k), "set long, other long, shared long, similarity double")
    best = Window.partitionBy("set").orderBy(F.desc("similarity"), "other")
    return found.withColumn("ranking", F.row_number().over(best)).where(F.col("ranking") <= k)
