"""Top-k and ranking with a fixed, total order.

Rows are ordered by ``times_rented`` descending, then by the four summary keys
ascending with NULLs last (text by code point), so every ranking is
deterministic.

* A global top-k is ``orderBy().limit(k)``, which Spark plans as
  ``TakeOrderedAndProject``: each task keeps its own k best rows and only those
  are merged.
* A top-k per group filters ``row_number() <= k`` over a window; Spark inserts a
  partial ``WindowGroupLimit`` before the shuffle, so each task sends at most k
  rows per group and a large group never lands whole in one task.
* Numbering every row (:func:`global_ordinal`) uses a range-partitioned sort and
  per-partition offsets, never a window without a partition key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIE_BREAK = ("film_id", "genre_name", "title", "rental_duration")


def popularity_order(measure: str = "times_rented", tie_break: Sequence[str] = TIE_BREAK) -> list[Column]:
    return [F.col(measure).desc(), *[F.col(c).asc_nulls_last() for c in tie_break]]


def top_k(df: DataFrame, k: int, measure: str = "times_rented",
          tie_break: Sequence[str] = TIE_BREAK, rank_col: str = "ranking") -> DataFrame:
    """The k best rows of ``df`` numbered 1..k in ``rank_col``.

    The limit keeps at most k rows (k is the feature of the report), and the
    numbering window then runs over those k rows only.
    """
    order = popularity_order(measure, tie_break)
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *df.columns)


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], k: int,
                    measure: str = "times_rented", tie_break: Sequence[str] = TIE_BREAK,
                    rank_col: str = "ranking") -> DataFrame:
    """The k best rows within each group of ``group_cols``, numbered 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*popularity_order(measure, tie_break))
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))


def global_ordinal(df: DataFrame, order: Sequence[Column], ordinal_col: str = "ordinal",
                   kind: str = "int") -> DataFrame:
    """Number all rows of ``df`` 1..n in ``order`` (which must be total), as type ``kind``.

    The sort is range partitioned across tasks.  ``df`` is checkpointed after the
    sort so that per-partition row counts and the numbered rows come from the
    same materialised partitions; the offsets table has one row per partition.
    """
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
    sorted_df = sorted_df.withColumn(
        "_pos", F.monotonically_increasing_id() - (F.col("_pid").cast("bigint") * (1 << 33)))
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    numbered = sorted_df.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    return (numbered.withColumn(ordinal_col, (F.col("_offset") + F.col("_pos") + 1).cast(kind))
                    .drop("_pid", "_pos", "_offset"))
