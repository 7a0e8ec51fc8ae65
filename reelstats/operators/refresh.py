"""Key-scoped refresh of a stored aggregate.

A summary is refreshed for a set of keys by keeping the stored rows of all
other keys and recomputing the rows of the chosen keys from the current
detail.  Keys are a DataFrame, never a driver-side list, and match null-safely,
so a NULL key refreshes the NULL group.

Restricting the detail to a key set is a semi (or anti) join on a key that can
be very skewed (one film may hold a large share of the rows).  Non-NULL keys
go through :func:`skew_aware_join`: broadcast when the key set is provably
small, salted over many tasks otherwise.  The NULL key is matched separately
against at most one NULL row, so NULLs never meet in a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import skew_aware_join


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return [left[k].eqNullSafe(right[k]) for k in keys]


def _restrict(df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str,
              keys_rows: int | None = None) -> DataFrame:
    k = keys_df.select(*keys).distinct()
    if len(keys) != 1:
        return df.join(k, _null_safe(df, k, keys), how)
    key = keys[0]
    present = df.where(F.col(key).isNotNull())
    matched = skew_aware_join(present, k.where(F.col(key).isNotNull()), key,
                              spread_by=tuple(df.columns), how=how, small_rows_bound=keys_rows)
    null_key = F.broadcast(k.where(F.col(key).isNull()).limit(1))
    absent = df.where(F.col(key).isNull())
    nulls = absent.join(null_key, _null_safe(absent, null_key, keys), how)
    return matched.select(*df.columns).unionByName(nulls.select(*df.columns))


def rows_for_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str],
                  keys_rows: int | None = None) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys_df`` (NULL matches NULL).

    ``keys_rows`` is a proven upper bound on the rows of ``keys_df``, if known;
    otherwise the key set is counted before deciding to broadcast it.
    """
    return _restrict(df, keys_df, keys, "left_semi", keys_rows)


def rows_without_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str],
                      keys_rows: int | None = None) -> DataFrame:
    """Rows of ``df`` whose key is not in ``keys_df`` (NULL matches NULL)."""
    return _restrict(df, keys_df, keys, "left_anti", keys_rows)


def refresh_for_keys(
    stored: DataFrame,
    detail: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    keys_rows: int | None = None,
) -> DataFrame:
    """Stored rows of other keys, plus ``aggregate`` over the detail of ``keys_df``.

    A chosen key with no detail rows left ends with no rows.
    """
    kept = rows_without_keys(stored, keys_df, keys, keys_rows)
    fresh = aggregate(rows_for_keys(detail, keys_df, keys, keys_rows))
    return kept.unionByName(fresh.select(*stored.columns))
