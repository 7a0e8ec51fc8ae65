"""A stored table that micro-batches add to, read as the sum of all batches.

Each batch writes its rows into partitions of their film buckets, named by the batches
that they cover: ``first`` and ``last`` are both the batch's number.  A batch that runs
again after a failure replaces its own partitions, so it counts once.  From time to time
``merge`` sums up ``MERGE`` neighbouring partitions of a bucket, and later the merged ones,
so a bucket has a few partitions for each factor of ``MERGE`` in the number of batches.
A merged partition hides those it covers, which are dropped once it is in place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.buckets import BUCKET_COLUMN, FILM_BUCKETS, with_bucket
from .store import ReportStore

PARTITION = (BUCKET_COLUMN, "first", "last")
#: Partitions of about the same span that are merged into one.
MERGE = 8
#: The batch number of what was stored before the first batch; it is never merged.
LOADED = -1
#: Stored rows that one task adds up or sorts.  It holds them in memory, a few hundred bytes each.
TASK_ROWS = 250_000
#: Tasks, at least, that write the loaded rows of one film bucket.
PIECES = 4


def _magnitude(batches: int) -> int:
    """How often a number of batches can be divided by ``MERGE``."""
    return 0 if batches < MERGE else 1 + _magnitude(batches // MERGE)


class EpochTable:
    """Rows of ``keys`` and ``sums``; rows with equal keys add up."""

    def __init__(self, store: ReportStore, name: str, schema: T.StructType, sums: Sequence[str]):
        """``schema`` has a film_id; its columns other than ``sums`` are the keys."""
        self.store, self.name, self.sums = store, name, tuple(sums)
        self.columns = schema.names
        self.keys = [c for c in self.columns if c not in self.sums]
        if not store.exists(name):
            stored = T.StructType([*schema.fields, T.StructField(BUCKET_COLUMN, T.IntegerType()),
                                   T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])
            store.create(name, stored, PARTITION)

    def write(self, rows: DataFrame, epoch: int) -> None:
        """Store the rows of one batch, in place of what an earlier try of it stored."""
        self._write(with_bucket(rows.select(self.columns)), epoch, epoch)

    def load(self, rows: DataFrame) -> None:
        """Store what was there before the first batch; rows with equal keys may come apart.

        Each film bucket is written by as many tasks as its number of rows asks for, since a
        film rented far more often than others makes its bucket much larger.
        """
        rows = with_bucket(rows.select(self.columns)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            held = dict(rows.groupBy(BUCKET_COLUMN).count().collect())
            pieces = [max(PIECES, -(-held.get(bucket, 0) // TASK_ROWS)) for bucket in range(FILM_BUCKETS)]
            before = [sum(pieces[:bucket]) for bucket in range(FILM_BUCKETS)]
            first, number = (F.array(*map(F.lit, of_buckets))[F.col(BUCKET_COLUMN)] for of_buckets in (before, pieces))
            piece = first + F.pmod(F.xxhash64(*self.keys), number)
            self._write(rows.repartitionById(sum(pieces), piece.cast("int")), LOADED, LOADED, gather=False)
        finally:
            rows.unpersist()

    def _write(self, rows: DataFrame, first: int, last: int, gather: bool = True) -> None:
        self.store.overwrite_partitions(self.name, rows.withColumns(
            {"first": F.lit(first).cast("long"), "last": F.lit(last).cast("long")}), gather)

    def _parts(self) -> dict[int, list[tuple[int, int]]]:
        """First and last batch of the partitions in use, for each bucket and in order."""
        found = defaultdict(list)
        for part in self.store.partitions(self.name):
            found[int(part[BUCKET_COLUMN])].append((int(part["first"]), int(part["last"])))
        return {bucket: sorted(p for p in parts if not any(q != p and q[0] <= p[0] and p[1] <= q[1] for q in parts))
                for bucket, parts in found.items()}

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Rows of all batches, not added up yet, with ``last``; of some buckets only, if given."""
        used = [f"{bucket}/{first}/{last}" for bucket, parts in self._parts().items()
                if buckets is None or bucket in buckets for first, last in parts]
        stored = self.store.read(self.name).where(F.concat_ws("/", *PARTITION).isin(used))
        return stored.select(*self.columns, "last")

    def spread(self, rows: DataFrame) -> DataFrame:
        """Stored rows dealt to as many tasks as their number asks for, equal keys together.

        Nearly all keys differ, so adding up before the shuffle would save nothing, and would hold
        in memory whatever a task happens to read: a file of well packed rows can be millions.
        """
        tasks = max(self.store.spark.sparkContext.defaultParallelism, -(-self.store.read(self.name).count() // TASK_ROWS))
        return rows.repartition(tasks, *self.keys)

    def totals(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(c).cast("long").alias(c) for c in self.sums])

    def merge(self, before: int) -> None:
        """Sum up partitions of batches before the given one, where enough of one size stand together."""
        due: dict[tuple[int, int], list[int]] = defaultdict(list)
        for bucket, parts in self._parts().items():
            sizes = defaultdict(list)
            for first, last in parts:
                if LOADED < first and last < before:
                    sizes[_magnitude(last - first + 1)].append((first, last))
            for of_size in sizes.values():
                if len(of_size) >= MERGE:
                    due[of_size[0][0], of_size[-1][1]].append(bucket)
        for (first, last), buckets in due.items():
            within = self.read(buckets).where(F.col("last").between(first, last))
            self._write(with_bucket(self.totals(self.spread(within))), first, last)
        covered = [{BUCKET_COLUMN: part[BUCKET_COLUMN], "first": part["first"], "last": part["last"]}
                   for part in self.store.partitions(self.name)] if due else []
        used = {(bucket, *part) for bucket, parts in self._parts().items() for part in parts} if due else set()
        self.store.drop_partitions(self.name, [part for part in covered if tuple(map(int, part.values())) not in used])
