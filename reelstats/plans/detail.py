"""The 13-column detail report of a return window.

One row per payment x rental x copy x film x genre, for rentals returned
between ``start`` 00:00:00 and ``end`` 00:00:00 (both inclusive).  Unmatched
rows drop out of the inner joins and nothing is deduplicated, so two payments
or two genres give several rows.

Plan shape, chosen for scale:

* the window filter is written on the rental scan, so it reaches Parquet as a
  pushed filter and prunes row groups before any shuffle;
* rentals join payments on ``rental_id`` first: both are large, the key is
  unique on the rental side and the join is balanced;
* the catalogue (copy -> film -> genres -> genre name) is built separately.
  It is a small fraction of the rentals; the 18-row genre table is always
  broadcast;
* paid rentals join the catalogue on ``inventory_id``, the skewed key, through
  :func:`skew_aware_join` (broadcast when provably small, salted otherwise).

Rows breaking the declared limits of the report (over-long title or genre name,
unknown rating) are not part of the report; :func:`conform_violations` finds them
with their reasons for quarantine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.days import days_between
from ..operators.joins import skew_aware_join
from ..sources.catalog import Sources


def moment(value: dt.datetime) -> Column:
    """A zone-free timestamp literal, made from text so that no session time zone shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def window_bounds(start: dt.date, end: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Both bounds at 00:00:00; returns later on the end day fall outside."""
    return (dt.datetime.combine(start, dt.time()), dt.datetime.combine(end, dt.time()))


def returned_between(column: str | Column, start: dt.date, end: dt.date) -> Column:
    lo, hi = window_bounds(start, end)
    col = F.col(column) if isinstance(column, str) else column
    return col.between(moment(lo), moment(hi))


def windowed_rentals(src: Sources, start: dt.date | None, end: dt.date | None,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Rentals returned inside the window (the filter reaches the scan).

    With no bounds, every returned rental qualifies.
    """
    if start is None and end is None:
        cond = F.col("return_date").isNotNull()
    else:
        cond = returned_between("return_date", start, end)
    extra = tuple(c for c in extra if c not in ("rental_id", "inventory_id", "rental_date", "return_date"))
    return (src.rental.where(cond)
            .select("rental_id", "inventory_id", "rental_date", "return_date", *extra))


def film_genres(src: Sources) -> DataFrame:
    """Each film with each of its existing genres: film_id, category_id, title, genre_name."""
    genres = F.broadcast(src.category.select("category_id", F.col("name").alias("genre_name")))
    films = src.film.select("film_id", "title")
    bridge = src.film_category.select("film_id", "category_id")
    return (bridge.join(genres, "category_id")
                  .join(films, "film_id")
                  .select("film_id", "category_id", "title", "genre_name"))


def catalogue(src: Sources) -> DataFrame:
    """Copies with their film attributes, one row per copy and genre."""
    films = src.film.select(
        "film_id", "title", "release_year", "length", "rating", "rental_rate", "rental_duration")
    genres = F.broadcast(src.category.select("category_id", F.col("name").alias("genre_name")))
    bridge = src.film_category.select("film_id", "category_id").join(genres, "category_id")
    copies = src.inventory.select("inventory_id", "film_id", "store_id")
    return copies.join(films, "film_id").join(bridge, "film_id")


def catalogue_rows_bound(src: Sources) -> int:
    """Upper bound on the catalogue's rows: copies x genres.

    A (film, genre) pair never repeats in the bridge, so a copy has at most one
    row per existing genre.  Both counts come from Parquet footers.
    """
    return src.inventory.count() * src.category.count()


def joined_detail(src: Sources, start: dt.date | None = schemas.DEFAULT_START,
                  end: dt.date | None = schemas.DEFAULT_END,
                  rental_extra: tuple[str, ...] = ()) -> DataFrame:
    """All joined detail rows of the window, before the declared limits are checked.

    ``rental_extra`` carries further rental columns (e.g. customer_id) along.
    """
    rentals = windowed_rentals(src, start, end, rental_extra)
    payments = src.payment.select("rental_id", F.col("amount").alias("amount_paid"))
    paid = rentals.join(payments, "rental_id")
    rows = skew_aware_join(paid, catalogue(src), "inventory_id", spread_by=("rental_id",),
                           small_rows_bound=catalogue_rows_bound(src), key_source=rentals)
    return _report_columns(rows, rental_extra)


def _report_columns(rows: DataFrame, rental_extra: tuple[str, ...] = ()) -> DataFrame:
    """The columns of the report, as declared, from joined rows."""
    days = days_between(F.col("rental_date"), F.col("return_date")).alias("days_rented")
    return rows.select(
        F.col("rental_id").cast("bigint"),
        F.col("store_id").cast("smallint"),
        F.col("category_id").cast("bigint"),
        F.col("film_id").cast("bigint"),
        "title", "genre_name",
        F.col("release_year").cast("int"),
        F.col("length").cast("smallint"),
        "rating",
        F.col("rental_rate").cast("decimal(4,2)"),
        F.col("amount_paid").cast("decimal(5,2)"),
        F.col("rental_duration").cast("smallint"),
        days,
        *rental_extra,
    )


def violation_reasons(title: str = "title", genre: str = "genre_name",
                      rating: str = "rating") -> Column:
    """Array of the declared limits a row breaks (empty when it conforms).

    Lengths count characters; NULL text breaks nothing; ratings compare exactly.
    """
    checks = [
        F.when(F.length(title) > schemas.TITLE_MAX_CHARS, F.lit(schemas.REASON_TITLE)),
        F.when(F.length(genre) > schemas.GENRE_MAX_CHARS, F.lit(schemas.REASON_GENRE)),
        F.when(F.col(rating).isNotNull() & ~F.col(rating).isin(*schemas.RATINGS),
               F.lit(schemas.REASON_RATING)),
    ]
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


def within_limits() -> Column:
    """Whether a row respects the declared limits: one condition per column, so that each reaches its scan."""
    return (F.coalesce(F.length("title") <= schemas.TITLE_MAX_CHARS, F.lit(True))
            & F.coalesce(F.length("genre_name") <= schemas.GENRE_MAX_CHARS, F.lit(True))
            & F.coalesce(F.col("rating").isin(*schemas.RATINGS), F.lit(True)))


def detail_with_violations(src: Sources, start: dt.date | None = schemas.DEFAULT_START,
                           end: dt.date | None = schemas.DEFAULT_END,
                           rental_extra: tuple[str, ...] = ()) -> DataFrame:
    """Joined rows with a ``_reasons`` array column of broken limits."""
    return joined_detail(src, start, end, rental_extra).withColumn("_reasons", violation_reasons())


def conforming(rows: DataFrame) -> DataFrame:
    return rows.where(within_limits()).drop("_reasons")


def violations(rows: DataFrame) -> DataFrame:
    """One row per joined row and broken limit, with ``reason``."""
    return (rows.where(~within_limits())
                .withColumn("reason", F.explode("_reasons"))
                .drop("_reasons"))


def detailed_report(src: Sources, start: dt.date = schemas.DEFAULT_START,
                    end: dt.date = schemas.DEFAULT_END) -> DataFrame:
    """The detail report of the window: joined rows that respect the declared limits."""
    return conforming(detail_with_violations(src, start, end))


def conform_violations(src: Sources, start: dt.date = schemas.DEFAULT_START,
                       end: dt.date = schemas.DEFAULT_END) -> DataFrame:
    """Joined rows of the window that break a declared limit, once per reason.

    The limits concern films and genres alone, so the few copies of those that break one
    are found first, and only their rentals are joined with payments.
    """
    refused = catalogue(src).where(~within_limits())
    rentals = skew_aware_join(windowed_rentals(src, start, end), refused, "inventory_id", spread_by=("rental_id",))
    payments = src.payment.select("rental_id", F.col("amount").alias("amount_paid"))
    rows = _report_columns(rentals.join(payments, "rental_id"))
    return violations(rows.withColumn("_reasons", violation_reasons()))
