"""Joins that stay balanced when one key holds a large share of the rows.

Rentals are heavily skewed: a single copy can account for a tenth of all
rentals or more.  A plain shuffle join sends every row of such a key to one
task.  :func:`skew_aware_join` handles it in two ways, cheapest first:

1. If the small side has at most ``broadcast_rows`` rows (proven by the caller
   from table row counts, or counted), it is broadcast and nothing is shuffled
   for the join.
2. Otherwise hot keys are found in the same plan by one partial aggregation
   over the key column: a key is hot when it has more than ``hot_min_rows``
   rows, so there are at most ``rows / hot_min_rows`` of them and the hot-key
   table is broadcast under that bound.  Rows of hot keys get a salt spread
   over ``salt_buckets`` values and the small side's rows of those keys are
   copied once per salt value; other keys get salt 0.  The join runs on
   (key, salt), so a hot key is split over many tasks and nothing is collected
   to the driver.  AQE's skew-join splitting stays on as a second line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more rows than this (about 100 MB of rental rows) is split.
DEFAULT_HOT_MIN_ROWS = 1_000_000
DEFAULT_SALT_BUCKETS = 2
MOST_HOT_KEYS = 10_000
# Largest small side, in rows, that is broadcast after proving its size.
DEFAULT_BROADCAST_ROWS = 200_000
# Session settings that override the defaults above at run time.
CONF_PREFIX = "reelstats.join."


def _setting(df: DataFrame, name: str, given, default, cast):
    if given is not None:
        return given
    raw = df.sparkSession.conf.get(CONF_PREFIX + name, None)
    return cast(raw) if raw is not None else default


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows, proven by counting them.

    The optimizer's static estimate of a join is the product of its inputs and
    proves nothing, so the small side is counted: one job over tables that are a
    small fraction of the large side, stopping after ``max_rows + 1`` rows.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def hot_key_table(df: DataFrame, key: str, min_rows: int = DEFAULT_HOT_MIN_ROWS) -> DataFrame:
    """Keys of ``df`` with more than ``min_rows`` rows, and over how many salts to spread each.

    A key gets a salt for each ``min_rows`` rows, so that no part of it is larger.  Only
    the ``MOST_HOT_KEYS`` largest are listed, which bounds the broadcast: a key beyond
    them holds less than one such share of all rows, and adaptive execution splits it.
    """
    counts = (df.select(key).where(F.col(key).isNotNull())
                .groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
    return (counts.where(F.col("_n") > F.lit(min_rows)).orderBy(F.col("_n").desc()).limit(MOST_HOT_KEYS)
                  .select(key, F.ceil(F.col("_n") / F.lit(min_rows)).cast("int").alias("_salts")))


def hot_keys(df: DataFrame, key: str, min_rows: int = DEFAULT_HOT_MIN_ROWS) -> list:
    """The hot keys as a list, for inspection (bounded as above)."""
    return [r[key] for r in hot_key_table(df, key, min_rows).collect()]


def skew_aware_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    spread_by: Sequence[str],
    hot_min_rows: int | None = None,
    salt_buckets: int | None = None,
    broadcast_rows: int | None = None,
    small_rows_bound: int | None = None,
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Equi-join of ``large`` and ``small`` on ``key``, robust to hot keys.

    ``how`` is "inner", "left", "left_semi" or "left_anti": each row of ``large``
    meets all rows of ``small`` with its key inside its own salt bucket, so the
    salted join keeps the semantics of each of these join types.  Rows of
    ``large`` with a NULL key never match; they skip the join.

    ``spread_by`` names columns of ``large`` whose hash spreads a hot key's rows
    over the salt buckets (any columns that vary within a key, e.g. a row id).
    ``small_rows_bound`` is an upper bound on the rows of ``small`` proven by the
    caller (e.g. from table row counts); when given it replaces the count.
    ``key_source`` is a cheaper DataFrame with the same key distribution as
    ``large`` (e.g. the scan it was joined from) used to find the hot keys.
    Thresholds not given come from the session settings
    ``reelstats.join.hotMinRows``, ``saltBuckets`` and ``broadcastRows``, else
    the defaults.  The result has ``key`` once, then the other columns.
    """
    hot_min_rows = _setting(large, "hotMinRows", hot_min_rows, DEFAULT_HOT_MIN_ROWS, int)
    salt_buckets = _setting(large, "saltBuckets", salt_buckets, DEFAULT_SALT_BUCKETS, int)
    broadcast_rows = _setting(large, "broadcastRows", broadcast_rows, DEFAULT_BROADCAST_ROWS, int)
    if broadcast_rows <= 0:
        small_is_small = False
    elif small_rows_bound is not None:
        small_is_small = small_rows_bound <= broadcast_rows
    else:
        small_is_small = fits_broadcast(small, broadcast_rows)
    if small_is_small:
        return large.join(F.broadcast(small), key, how)
    hot = hot_key_table(large if key_source is None else key_source, key, hot_min_rows)
    if how in ("left", "left_anti"):
        # NULL keys cannot match; keep them out of the shuffle (they would all
        # hash to one task) and add them back unchanged.
        nulls = large.where(F.col(key).isNull())
        if how == "left":
            extra = [c for c in small.columns if c != key]
            nulls = nulls.select(*large.columns, *[F.lit(None).cast(small.schema[c].dataType).alias(c)
                                                  for c in extra])
        matched = _salted_join(large.where(F.col(key).isNotNull()), small, key, spread_by,
                               hot, salt_buckets, how)
        return matched.unionByName(nulls)
    return _salted_join(large, small, key, spread_by, hot, salt_buckets, how)


def _salted_join(large: DataFrame, small: DataFrame, key: str, spread_by: Sequence[str],
                 hot: DataFrame, salt_buckets: int, how: str) -> DataFrame:
    """Shuffle join on (key, salt) with the keys of ``hot`` spread over ``salt_buckets`` or more."""
    flags = F.broadcast(hot)
    salts = F.greatest(F.coalesce(F.col("_salts"), F.lit(1)), F.when(F.col("_salts").isNotNull(), F.lit(salt_buckets)))
    salt: Column = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), salts)
    salted_large = large.join(flags, key, "left").withColumn("_salt", salt.cast("int")).drop("_salts")
    salted_small = (small.join(flags, key, "left")
                    .withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
                    .drop("_salts"))
    return salted_large.join(salted_small, [key, "_salt"], how).drop("_salt")
