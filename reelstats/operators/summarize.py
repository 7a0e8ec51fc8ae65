"""The per-film summary as additive partial aggregates.

Every summary figure is derived from sums and counts that add up across any
split of the detail rows: by partition, by day, by micro-batch or by sign.  The
summary is therefore computed in two steps, :func:`summary_partials` (a
``groupBy().agg()`` that Spark runs as partial + final hash aggregation, so a
hot film is combined map-side before the shuffle) and :func:`finalize_summary`,
which applies the exact rounding only at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.exact import mean_whole, percentage

PARTIAL_COLUMNS = (
    "rented", "late", "days_sum", "days_n", "late_days_sum", "late_days_n",
)


def is_late(amount_paid: Column | str = "amount_paid", rental_rate: Column | str = "rental_rate") -> Column:
    """Late is decided by money: paid more than the rate.  NULL is not late."""
    paid = F.col(amount_paid) if isinstance(amount_paid, str) else amount_paid
    rate = F.col(rental_rate) if isinstance(rental_rate, str) else rental_rate
    return F.coalesce(paid > rate, F.lit(False))


def partial_exprs(weight: Column | None = None) -> list[Column]:
    """Aggregate expressions of the additive partials, optionally weighted.

    ``weight`` is a signed row multiplicity (for applying changes); without it
    every row counts once.
    """
    w = F.lit(1) if weight is None else weight
    late = is_late()
    days = F.col("days_rented").cast("bigint")
    late_days = F.when(late, days - F.col("rental_duration").cast("bigint"))
    return [
        F.sum(F.when(F.col("film_id").isNotNull(), w).otherwise(0)).cast("bigint").alias("rented"),
        F.sum(F.when(late, w).otherwise(0)).cast("bigint").alias("late"),
        F.sum(days * w).cast("bigint").alias("days_sum"),
        F.sum(F.when(days.isNotNull(), w).otherwise(0)).cast("bigint").alias("days_n"),
        F.sum(late_days * w).cast("bigint").alias("late_days_sum"),
        F.sum(F.when(late_days.isNotNull(), w).otherwise(0)).cast("bigint").alias("late_days_n"),
        F.sum(w).cast("bigint").alias("detail_rows"),
    ]


def summary_partials(detail: DataFrame, keys: Sequence[str] = schemas.SUMMARY_KEYS,
                     weight: Column | None = None) -> DataFrame:
    """One row of additive partials per group of ``keys``."""
    return detail.groupBy(*keys).agg(*partial_exprs(weight))


def summary_figures() -> list[Column]:
    """The nine summary columns, rounded from the partials."""
    rented = F.col("rented")
    return [
        F.col("film_id").cast("bigint").alias("film_id"),
        F.col("genre_name").alias("genre_name"),
        F.col("title").alias("title"),
        F.col("rental_duration").cast("smallint").alias("rental_duration"),
        rented.cast("int").alias("times_rented"),
        F.col("late").cast("int").alias("times_returned_late"),
        mean_whole(F.col("days_sum"), F.col("days_n")).alias("average_days_rented"),
        F.coalesce(mean_whole(F.col("late_days_sum"), F.col("late_days_n")),
                   F.lit(0).cast("decimal(10,0)")).alias("average_days_returned_late"),
        percentage(F.col("late"), rented).alias("percentage_returned_late"),
    ]


def finalize_summary(partials: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Round the partials into the nine summary columns (after ``extra_keys``).

    Groups whose rows were all removed (``detail_rows`` 0) are dropped.
    """
    return (partials.where(F.col("detail_rows") > 0)
                    .select(*[F.col(k) for k in extra_keys], *summary_figures()))


def summarize(detail: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """The summary of ``detail`` grouped by ``extra_keys`` plus the four keys."""
    keys = (*extra_keys, *schemas.SUMMARY_KEYS)
    return finalize_summary(summary_partials(detail, keys), extra_keys)
