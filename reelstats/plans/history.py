"""Summaries kept per calendar quarter and per trailing-90-day day.

Both histories are stored one partition per quarter or per day and written
with dynamic partition overwrite, so rebuilding a quarter or rerunning a day
replaces only that partition.

The daily history does not run one reload per day.  Summary figures are sums
and counts, so the detail is aggregated once into partials per (group, return
day, midnight flag).  Each partial adds to its group on the first day whose window
contains it and leaves again after the last, and a running sum over these
differences gives every day's figures.  The window of ``as_of`` covers returns from
``as_of - 90`` 00:00:00 to ``as_of`` 00:00:00, so a return at exactly midnight
on day d counts for ``as_of`` in [d, d + 90] and any other return on day d for
``as_of`` in [d + 1, d + 90].
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..operators.changes import daily_weights
from ..operators.ranking import top_k_per_group
from ..operators.summarize import PARTIAL_COLUMNS, finalize_summary, summary_figures, summary_partials
from ..sources.catalog import Sources
from ..sources.store import ReportStore
from .reports import one_genre_per_payment
from .detail import conforming, detail_with_violations

# The quarters that the backfill stores unless told otherwise.
QUARTERS = ("2005-Q1", "2005-Q2", "2005-Q3", "2005-Q4")
QUARTER_TABLE = "quarterly_summary_history"
DAILY_TABLE = "rolling_summary_history"
DAILY_TOP_TABLE = "top_films_history"


def quarter_label(day: F.Column) -> F.Column:
    return F.concat(F.year(day).cast("string"), F.lit("-Q"), F.quarter(day).cast("string"))


def days_between_dates(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every day from ``first`` to ``last``."""
    return [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]


def quarter_bounds(label: str) -> tuple[dt.date, dt.date]:
    """First and last day of a quarter given as 'YYYY-Qn'."""
    year, q = int(label[:4]), int(label[-1])
    first = dt.date(year, 3 * q - 2, 1)
    nxt = dt.date(year + (q == 4), 1 if q == 4 else 3 * q + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def _detail_with_return(src: Sources, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Conforming detail rows with their return_date, for an optional window."""
    rows = detail_with_violations(src, start, end, rental_extra=("return_date",))
    return conforming(rows)


def detail_by_quarter(src: Sources, quarters: Sequence[str] | None = None) -> DataFrame:
    """Detail rows of every quarter with returns (or of ``quarters``), with ``quarter``.

    A return belongs to the quarter of its day unless it comes after 00:00:00 on
    the quarter's last day, in which case it belongs to none.
    """
    if quarters:
        bounds = [quarter_bounds(q) for q in quarters]
        detail = _detail_with_return(src, min(b[0] for b in bounds), max(b[1] for b in bounds))
    else:
        detail = _detail_with_return(src, None, None)
    day = F.to_date("return_date")
    last_day = F.date_sub(F.add_months(F.trunc(day, "quarter"), 3), 1)
    in_quarter = (day < last_day) | (F.col("return_date") == F.to_timestamp_ntz(last_day))
    tagged = detail.where(in_quarter).withColumn("quarter", quarter_label(day))
    if quarters:
        tagged = tagged.where(F.col("quarter").isin(*quarters))
    return tagged


def quarterly_summaries(src: Sources, quarters: Sequence[str] | None = None) -> DataFrame:
    """Summary rows of every quarter with returns (or of ``quarters``), with ``quarter``."""
    keys = ("quarter", *schemas.SUMMARY_KEYS)
    return finalize_summary(summary_partials(detail_by_quarter(src, quarters), keys), extra_keys=("quarter",))


def store_revenue_by_quarter(src: Sources) -> DataFrame:
    """Rentals, payments and revenue per store of every quarter with returns, each payment once."""
    return (one_genre_per_payment(detail_by_quarter(src)).groupBy("quarter", "store_id")
            .agg(F.count_distinct("rental_id").alias("rentals"), F.count(F.lit(1)).alias("payments"),
                 F.sum("amount_paid").cast("decimal(15,2)").alias("revenue")))


def quarterly_backfill(store: ReportStore, src: Sources,
                       quarters: Sequence[str] = QUARTERS) -> DataFrame:
    """Build and store the quarterly summaries; returns the whole stored history."""
    store.replace_partitions(QUARTER_TABLE, quarterly_summaries(src, quarters), "quarter", list(quarters))
    return store.read(QUARTER_TABLE).select("quarter", *schemas.SUMMARY_COLUMNS)


def quarter_over_quarter(history: DataFrame, earlier: str = "2005-Q2",
                         later: str = "2005-Q3") -> DataFrame:
    """How each group's rentals and late share moved between two stored quarters."""
    keys = list(schemas.SUMMARY_KEYS)
    cols = [*keys, "times_rented", "percentage_returned_late"]
    before = history.where(F.col("quarter") == earlier).select(*cols).alias("b")
    after = history.where(F.col("quarter") == later).select(*cols).alias("a")
    cond = [F.col(f"b.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys]
    joined = before.join(after, cond, "full_outer")
    pick = {k: F.when(F.col("b.times_rented").isNotNull(), F.col(f"b.{k}")).otherwise(F.col(f"a.{k}"))
            for k in keys}
    rented_before = F.coalesce(F.col("b.times_rented"), F.lit(0)).cast("int")
    rented_after = F.coalesce(F.col("a.times_rented"), F.lit(0)).cast("int")
    return joined.select(
        pick["film_id"].alias("film_id"), pick["genre_name"].alias("genre_name"),
        pick["title"].alias("title"), pick["rental_duration"].alias("rental_duration"),
        rented_before.alias("rented_before"), rented_after.alias("rented_after"),
        (rented_after - rented_before).cast("int").alias("rented_change"),
        F.col("b.percentage_returned_late").alias("late_pct_before"),
        F.col("a.percentage_returned_late").alias("late_pct_after"),
    )


def daily_summaries(src: Sources, d1: dt.date, d2: dt.date,
                    lookback: int = schemas.LOOKBACK_DAYS) -> DataFrame:
    """Trailing-window summary rows for every ``as_of`` from d1 to d2, with ``as_of``."""
    detail = _detail_with_return(src, d1 - dt.timedelta(days=lookback), d2)
    day = F.to_date("return_date")
    midnight = F.col("return_date") == F.to_timestamp_ntz(day)
    keyed = detail.withColumn("_day", day).withColumn("_midnight", midnight)
    partial_keys = (*schemas.SUMMARY_KEYS, "_day", "_midnight")
    partials = summary_partials(keyed, partial_keys)
    first = F.greatest(F.when(F.col("_midnight"), F.col("_day")).otherwise(F.date_add("_day", 1)),
                       F.lit(d1))
    days = F.array(F.struct(first.alias("as_of"), F.lit(1).alias("sign")),
                   F.struct(F.date_add("_day", lookback + 1).alias("as_of"), F.lit(-1).alias("sign")))
    figures = (*PARTIAL_COLUMNS, "detail_rows")
    changes = (partials.where(first <= F.date_add("_day", lookback)).select("*", F.inline(days)).where(F.col("as_of") <= F.lit(d2))
               .groupBy("as_of", *schemas.SUMMARY_KEYS).agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in figures]))
    in_order = Window.partitionBy(*schemas.SUMMARY_KEYS).orderBy("as_of")
    until = F.coalesce(F.date_sub(F.lead("as_of").over(in_order), 1), F.lit(d2))
    running = changes.select(*schemas.SUMMARY_KEYS, "as_of", until.alias("_until"),
                             *[F.sum(c).over(in_order).cast("bigint").alias(c) for c in figures])
    daily = running.where("detail_rows > 0").withColumn("as_of", F.explode(F.sequence("as_of", "_until")))
    return finalize_summary(daily, extra_keys=("as_of",))


def rolling_extraction_history(store: ReportStore, src: Sources, d1: dt.date, d2: dt.date) -> DataFrame:
    """Store the daily trailing summaries of d1..d2; returns those days' rows."""
    store.replace_partitions(DAILY_TABLE, daily_summaries(src, d1, d2), "as_of", days_between_dates(d1, d2))
    stored = store.read(DAILY_TABLE)
    return (stored.where(F.col("as_of").between(F.lit(d1), F.lit(d2)))
                  .select("as_of", *schemas.SUMMARY_COLUMNS))


def top_films_history(store: ReportStore, daily: DataFrame, d1: dt.date, d2: dt.date,
                      k: int = 10) -> DataFrame:
    """Top k of each stored day in d1..d2, stored one partition per day."""
    days = daily.where(F.col("as_of").between(F.lit(d1), F.lit(d2)))
    ranked = top_k_per_group(days, ["as_of"], k).select("as_of", "ranking", *schemas.SUMMARY_COLUMNS)
    store.replace_partitions(DAILY_TOP_TABLE, ranked, "as_of", days_between_dates(d1, d2))
    stored = store.read(DAILY_TOP_TABLE)
    return (stored.where(F.col("as_of").between(F.lit(d1), F.lit(d2)))
                  .select("as_of", "ranking", *schemas.SUMMARY_COLUMNS))


def summary_change_history(detail: DataFrame, clean: DataFrame) -> DataFrame:
    """The summary rows that each day of detail changes added, changed or removed.

    Only rows that change on a day are counted for it.  A running sum over the days, which
    starts with the summary of ``detail``, gives the figures after each.
    """
    keys, partials = schemas.SUMMARY_KEYS, (*PARTIAL_COLUMNS, "detail_rows")
    moved = summary_partials(daily_weights(detail, clean), ("change_date", *keys), F.col("weight"))
    start = summary_partials(detail, keys).withColumn("change_date", F.lit(None).cast("date"))
    in_order = Window.partitionBy(*keys).orderBy(F.col("change_date").asc_nulls_first())
    sums = (moved.unionByName(start)
            .select("change_date", *keys, *[F.sum(F.coalesce(c, F.lit(0))).over(in_order).cast("bigint").alias(c) for c in partials]))
    figures = [c for c in schemas.SUMMARY_COLUMNS if c not in keys]
    states = (sums.select("change_date", "detail_rows", *summary_figures())
              .withColumn("_now", F.when(F.col("detail_rows") > 0, F.struct(*figures)))
              .withColumn("_before", F.lag("_now").over(in_order)))
    status = F.when(F.col("_before").isNull(), "added").when(F.col("_now").isNull(), "removed").otherwise("changed")
    return (states.where(F.col("change_date").isNotNull() & ~F.col("_now").eqNullSafe(F.col("_before")))
            .select("change_date", "film_id", "genre_name", "title", "rental_duration", status.alias("status"),
                    *[F.col(f"_now.{c}").alias(c) for c in figures]))
