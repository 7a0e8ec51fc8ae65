"""Row changes to the detail report, applied as multiset arithmetic.

A change has an ``op`` and before/after images in the detail row layout.  The
detail report has no key and may hold repeated rows, so changes are applied as
multisets: the result is (detail + all after images) - all before images,
where each before image removes at most one equal row (NULL equal to NULL).
That result does not depend on arrival or batch order.

The feed may deliver a change twice (same ``change_id``, identical copy) and
may hold malformed changes whose images do not fit the op; the clean feed keeps
each change_id once and sets malformed ones aside for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas

OPS = ("INSERT", "UPDATE", "DELETE")


def well_formed(op: str = "op", before: str = "before", after: str = "after") -> Column:
    """INSERT has only an after image, DELETE only a before image, UPDATE both."""
    b, a = F.col(before).isNotNull(), F.col(after).isNotNull()
    return F.coalesce(
        ((F.col(op) == "INSERT") & ~b & a)
        | ((F.col(op) == "DELETE") & b & ~a)
        | ((F.col(op) == "UPDATE") & b & a),
        F.lit(False),
    )


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each change_id once (repeated deliveries are identical copies)."""
    return changes.dropDuplicates(["change_id"])


def clean_change_feed(changes: DataFrame) -> DataFrame:
    """Distinct, well-formed changes."""
    return distinct_changes(changes).where(well_formed())


def malformed(changes: DataFrame) -> DataFrame:
    """Changes whose images do not fit their op, with a reason."""
    return changes.where(~well_formed()).withColumn("reason", F.lit("malformed_change"))


def only_ops(clean: DataFrame, *ops: str) -> DataFrame:
    return clean.where(F.col("op").isin(*ops))


def _images(clean: DataFrame, side: str) -> DataFrame:
    return (clean.where(F.col(side).isNotNull())
                 .select(*[F.col(f"{side}.{c}").alias(c) for c in schemas.DETAIL_COLUMNS]))


def after_images(clean: DataFrame) -> DataFrame:
    return _images(clean, "after")


def before_images(clean: DataFrame) -> DataFrame:
    return _images(clean, "before")


def signed_images(clean: DataFrame) -> DataFrame:
    """All images as detail rows with weight +1 (after) or -1 (before)."""
    return (after_images(clean).withColumn("weight", F.lit(1))
            .unionByName(before_images(clean).withColumn("weight", F.lit(-1))))


def affected_films(clean: DataFrame) -> DataFrame:
    """Distinct film ids named by any image, old and new film alike (NULL once)."""
    ids = (clean.where(F.col("before").isNotNull()).select(F.col("before.film_id").alias("film_id"))
           .unionByName(clean.where(F.col("after").isNotNull())
                        .select(F.col("after.film_id").alias("film_id"))))
    return ids.distinct()


def apply_images(detail: DataFrame, added_rows: DataFrame, removed_rows: DataFrame) -> DataFrame:
    """(detail + added_rows) - removed_rows, as multisets of detail rows.

    The changes are counted first, so that each distinct row has one signed count.  Detail
    rows find theirs by a 64-bit hash of the row, confirmed on all columns.  Rows that no
    change removes pass through; of the others only as many copies return as are left.
    """
    cols = list(schemas.DETAIL_COLUMNS)
    net = (added_rows.select(*cols, F.lit(1).alias("_added"), F.lit(0).alias("_removed"))
           .unionByName(removed_rows.select(*cols, F.lit(0).alias("_added"), F.lit(1).alias("_removed")))
           .groupBy(*cols).agg(F.sum("_added").alias("_added"), F.sum("_removed").alias("_removed")))
    removed = net.where("_removed > 0")
    kept = _join_rows(detail.select(*cols), removed, "left_anti")
    held = counted(_join_rows(detail.select(*cols), removed, "left_semi"), "_held")
    left = _join_rows(net, held, "left").select(
        *[net[c] for c in cols], (F.coalesce("_held", F.lit(0)) + F.col("_added") - F.col("_removed")).alias("weight"))
    return kept.unionByName(replicate(left))


def apply_changes(detail: DataFrame, clean: DataFrame) -> DataFrame:
    """(detail + after images) - before images, as multisets."""
    return apply_images(detail, after_images(clean), before_images(clean))


def daily_weights(detail: DataFrame, clean: DataFrame) -> DataFrame:
    """How many copies of each detail row every day of changes adds (``weight`` above 0) or removes.

    A day's result is that of all changes up to its end, as in :func:`apply_changes`.  Since
    no row can be removed more often than it is there, each changed row keeps a running
    count that starts with its copies in ``detail`` and stops at none.
    """
    cols = list(schemas.DETAIL_COLUMNS)
    day = F.to_date("change_ts").alias("change_date")
    moves = [clean.where(F.col(side).isNotNull()).select(day, f"{side}.*", F.lit(sign).alias("_net")) for side, sign in (("after", 1), ("before", -1))]
    net = moves[0].unionByName(moves[1]).groupBy("change_date", *cols).agg(F.sum("_net").alias("_net"))
    held = counted(_join_rows(detail.select(*cols), net, "left_semi"), "_held")
    known = _join_rows(net, held, "left").select("change_date", *[net[c] for c in cols], "_net", F.coalesce("_held", F.lit(0)).alias("_held"))
    row = Window.partitionBy(*cols).orderBy("change_date")
    return (known.withColumn("_now", F.greatest(F.col("_held") + F.sum("_net").over(row), F.lit(0)))
            .withColumn("weight", F.col("_now") - F.coalesce(F.lag("_now").over(row), F.col("_held")))
            .where("weight <> 0").select("change_date", *cols, "weight"))


def counted(rows: DataFrame, name: str) -> DataFrame:
    """Distinct detail rows with their multiplicity in column ``name``."""
    return rows.groupBy(*schemas.DETAIL_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def replicate(signed: DataFrame, weight: str = "weight") -> DataFrame:
    """Detail rows repeated ``weight`` times (non-positive weights give none)."""
    return (signed.where(F.col(weight) > 0)
                  .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(weight).cast("int"))))
                  .select(*schemas.DETAIL_COLUMNS))


def _join_rows(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join equal detail rows, NULL equal to NULL."""
    same = [left[c].eqNullSafe(right[c]) for c in schemas.DETAIL_COLUMNS]
    hashes = [F.xxhash64(*[side[c] for c in schemas.DETAIL_COLUMNS]) for side in (left, right)]
    return left.join(right, [hashes[0] == hashes[1], *same], how)
