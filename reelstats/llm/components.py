"""Connected components of a link table, by alternating star contractions.

Each round points every node at the smallest id in its neighbourhood, first from the
larger neighbours and then from the smaller ones.  The table never grows much beyond
its first size, and a few rounds leave each node linked to the smallest id it can
reach.  Rounds are cut from each other by checkpoints in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high"))
    least = both.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("node"), F.least("high", "least").alias("least"))
    return (edges.select(F.col("low").alias("node"), F.col("high").alias("far")).join(least, "node")
            .select(F.col("far").alias("high"), F.col("least").alias("low")).where("high <> low").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    turned = (edges.join(least, "high").where("low <> least")
              .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return turned.union(least.select("high", F.col("least").alias("low"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest id in reach, for every node with a smaller one in reach.

    ``links`` has two id columns, in any order and with repeats; links that hold a
    null or join an id to itself are ignored.  Ids that are missing from the result
    are their own component.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = (links.where(a.isNotNull() & b.isNotNull() & (a != b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint())
    state = _state(edges)
    while state[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
