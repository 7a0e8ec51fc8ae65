"""Audits of the source tables and of rows the detail report leaves out.

These reports explain the report's blind spots: rentals that are unpaid or
uncategorised, rentals paid several times, rentals still out, and source rows
that break the rules the report relies on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.days import days_between
from ..operators import changes as ch
from ..operators.joins import skew_aware_join
from ..sources.catalog import Sources
from ..sources.store import ReportStore
from .detail import moment, returned_between, windowed_rentals, within_limits

# Every (table_name, rule) that validate_sources reports, in report order.
SOURCE_RULES = (
    ("category", "name_too_long"),
    ("film", "rating_unknown"),
    ("film", "title_too_long"),
    ("film_category", "unknown_film"),
    ("film_category", "unknown_category"),
    ("inventory", "unknown_film"),
    ("rental", "null_inventory"),
    ("rental", "unknown_inventory"),
    ("rental", "not_returned"),
    ("rental", "returned_before_rented"),
    ("payment", "null_rental"),
    ("payment", "unknown_rental"),
    ("payment", "null_amount"),
    ("payment", "negative_amount"),
    ("detail_changes", "repeated_change"),
    ("detail_changes", "malformed_change"),
)

QUARANTINE_TABLE = "source_quarantine"


def multi_payment_rentals(payment: DataFrame) -> DataFrame:
    """Rentals named by two or more payments, with their count and exact total."""
    per_rental = (payment.where(F.col("rental_id").isNotNull())
                  .groupBy("rental_id")
                  .agg(F.count(F.lit(1)).alias("payments"),
                       F.sum("amount").cast("decimal(15,2)").alias("total_amount")))
    return per_rental.where(F.col("payments") >= 2)


def unpaid_returned_rentals(src: Sources, start: dt.date = schemas.DEFAULT_START,
                            end: dt.date = schemas.DEFAULT_END) -> DataFrame:
    """Rentals returned in the window that no payment names."""
    rentals = windowed_rentals(src, start, end)
    paid = src.payment.where(F.col("rental_id").isNotNull()).select("rental_id")
    return (rentals.join(paid, "rental_id", "left_anti")
                   .select("rental_id", "inventory_id", "rental_date", "return_date"))


def _copies_bound(src: Sources) -> int:
    return src.inventory.count()


def uncategorised_rented_films(src: Sources, start: dt.date = schemas.DEFAULT_START,
                               end: dt.date = schemas.DEFAULT_END) -> DataFrame:
    """Films rented and paid for in the window that have no existing genre.

    The copies of such films are found on the catalogue side first, so the
    rentals only meet that (usually tiny) set of copies and are never shuffled
    by film, where one film can hold a large share of all rentals.
    """
    paid = src.payment.where(F.col("rental_id").isNotNull()).select("rental_id")
    rentals = windowed_rentals(src, start, end).join(paid, "rental_id", "left_semi")
    genred = (src.film_category.join(src.category.select("category_id"), "category_id", "left_semi")
              .select("film_id"))
    films = src.film.select("film_id", "title").join(genred, "film_id", "left_anti")
    copies = src.inventory.select("inventory_id", "film_id").join(films, "film_id")
    rented = skew_aware_join(rentals.select("rental_id", "inventory_id"), copies, "inventory_id",
                             spread_by=("rental_id",), small_rows_bound=_copies_bound(src))
    return (rented.groupBy("film_id", "title")
                  .agg(F.count_distinct("rental_id").alias("rentals"))
                  .select("film_id", "title", "rentals"))


PAYMENT_OUTCOMES = ("no_rental", "no_copy", "no_film", "no_genre", "not_returned", "outside_window",
                    "limits_broken", "reported")


def payment_reconciliation(src: Sources, start: dt.date = schemas.DEFAULT_START,
                           end: dt.date = schemas.DEFAULT_END) -> DataFrame:
    """What becomes of every payment: reported, or the first reason why it is not."""
    genres = (src.film_category.select("film_id", "category_id")
              .join(F.broadcast(src.category.select("category_id", F.col("name").alias("genre_name"))), "category_id"))
    films = (src.film.select("film_id", "title", "rating").join(genres, "film_id", "left")
             .groupBy("film_id").agg(F.count("category_id").alias("genres"),
                                     F.count(F.when(within_limits(), F.col("category_id"))).alias("rows")))
    copies = (src.inventory.select("inventory_id", "film_id").join(films, "film_id", "left")
              .select("inventory_id", F.lit(True).alias("copy"), "genres", "rows"))
    rentals = src.rental.select("rental_id", "inventory_id", "return_date", F.lit(True).alias("rental"))
    paid = src.payment.select("payment_id", "rental_id", "amount").join(rentals, "rental_id", "left")
    known = skew_aware_join(paid, copies, "inventory_id", spread_by=("payment_id",),
                            small_rows_bound=src.inventory.count(), how="left")
    checks = (F.col("rental").isNull(), F.col("copy").isNull(), F.col("genres").isNull(), F.col("genres") == 0,
              F.col("return_date").isNull(), ~returned_between("return_date", start, end), F.col("rows") == 0)
    outcome = F.coalesce(*[F.when(c, F.lit(o)) for c, o in zip(checks, PAYMENT_OUTCOMES)], F.lit("reported"))
    found = known.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"), F.sum("rows").alias("rows"))
    every = src.payment.sparkSession.createDataFrame([(o,) for o in PAYMENT_OUTCOMES], "outcome string")
    return every.join(found, "outcome", "left").select(
        "outcome", F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("amount", F.lit(0)).cast("decimal(15,2)").alias("amount"),
        F.when(F.col("outcome") == "reported", F.coalesce("rows", F.lit(0))).otherwise(0).cast("bigint").alias("detail_rows"))


def outstanding_rentals(src: Sources, as_of: dt.datetime = dt.datetime(2005, 8, 23)) -> DataFrame:
    """Rentals still out at ``as_of``, with whole days out and whether overdue."""
    at = moment(as_of)
    out = (src.rental.where((F.col("rental_date") <= at)
                            & (F.col("return_date").isNull() | (F.col("return_date") > at)))
                     .select("rental_id", "inventory_id", "rental_date"))
    films = src.film.select("film_id", "rental_duration")
    known = (src.inventory.select("inventory_id", "film_id")
             .join(films, "film_id"))
    with_film = skew_aware_join(out, known, "inventory_id", spread_by=("rental_id",),
                                small_rows_bound=_copies_bound(src), how="left")
    days_out = days_between(F.col("rental_date"), at).cast("int")
    return with_film.select(
        "rental_id", "film_id", "rental_date",
        days_out.alias("days_out"),
        (days_out > F.col("rental_duration")).alias("overdue"),
    )


def _as_rule_rows(rule: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), F.to_json(F.struct(*df.columns)).alias("row"))


def source_rule_violations(src: Sources, changes: DataFrame) -> DataFrame:
    """(table_name, rule, row) for every source row breaking a rule.

    Each rule is its own filter or anti join, so a row breaking two rules is
    listed under both.  Anti joins on the skewed copy key go through
    :func:`skew_aware_join`; NULL keys never enter a shuffle.
    """
    film_ids = src.film.select("film_id")
    cat_ids = src.category.select("category_id")
    inv_ids = src.inventory.select("inventory_id")
    rent_ids = src.rental.select("rental_id")
    fc, inv, rent, pay = src.film_category, src.inventory, src.rental, src.payment
    copies = src.inventory.count()

    numbered = changes.withColumn(
        "_copy", F.row_number().over(Window.partitionBy("change_id").orderBy("change_ts")))
    first_copies = numbered.where(F.col("_copy") == 1).drop("_copy")
    rules = [
        ("category", "name_too_long", src.category.where(F.length("name") > schemas.GENRE_MAX_CHARS)),
        ("film", "rating_unknown",
         src.film.where(F.col("rating").isNotNull() & ~F.col("rating").isin(*schemas.RATINGS))),
        ("film", "title_too_long", src.film.where(F.length("title") > schemas.TITLE_MAX_CHARS)),
        ("film_category", "unknown_film", fc.join(film_ids, "film_id", "left_anti")),
        ("film_category", "unknown_category", fc.join(cat_ids, "category_id", "left_anti")),
        ("inventory", "unknown_film", inv.join(film_ids, "film_id", "left_anti")),
        ("rental", "null_inventory", rent.where(F.col("inventory_id").isNull())),
        ("rental", "unknown_inventory",
         skew_aware_join(rent.where(F.col("inventory_id").isNotNull()), inv_ids, "inventory_id",
                         spread_by=("rental_id",), small_rows_bound=copies, how="left_anti")),
        ("rental", "not_returned", rent.where(F.col("return_date").isNull())),
        ("rental", "returned_before_rented", rent.where(F.col("return_date") < F.col("rental_date"))),
        ("payment", "null_rental", pay.where(F.col("rental_id").isNull())),
        ("payment", "unknown_rental",
         pay.where(F.col("rental_id").isNotNull()).join(rent_ids, "rental_id", "left_anti")),
        ("payment", "null_amount", pay.where(F.col("amount").isNull())),
        ("payment", "negative_amount", pay.where(F.col("amount") < 0)),
        ("detail_changes", "repeated_change", numbered.where(F.col("_copy") > 1).drop("_copy")),
        ("detail_changes", "malformed_change", first_copies.where(~ch.well_formed())),
    ]
    out = None
    for table, rule, rows in rules:
        tagged = _as_rule_rows(rule, rows).select(F.lit(table).alias("table_name"), "rule", "row")
        out = tagged if out is None else out.unionByName(tagged)
    return out


def rule_catalog(spark: SparkSession) -> DataFrame:
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("rule", T.StringType())])
    return spark.createDataFrame(list(SOURCE_RULES), schema)


def validate_sources(spark: SparkSession, store: ReportStore, src: Sources,
                     changes: DataFrame) -> DataFrame:
    """Count the rows breaking each source rule; failing rows go to a quarantine table.

    The failing rows are written once, partitioned by table and rule, and the
    counts are taken from what was written.
    """
    bad = source_rule_violations(src, changes)
    counts = (store.write(QUARANTINE_TABLE, bad, ["table_name", "rule"])
              .groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("bad_rows")))
    return (rule_catalog(spark).join(counts, ["table_name", "rule"], "left")
            .select("table_name", "rule", F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows")))
