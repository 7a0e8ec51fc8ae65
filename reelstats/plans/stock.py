"""Copies on loan over time: which films ran out, and how long rentals stay out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.days import MINUTES_PER_DAY, days_between, elapsed_minutes
from ..operators.joins import skew_aware_join
from ..sources.catalog import Sources
from .audits import outstanding_rentals
from .detail import moment, window_bounds

#: Rentals of other allowed durations that count beside a duration's own when its returns are forecast.
SHARED_EVIDENCE = 50


def _micros(value: Column) -> Column:
    """Microseconds since 1970 of a zone-free timestamp, whatever the session's time zone."""
    of_day = (F.hour(value) * 60 + F.minute(value)) * 60 + F.extract(F.lit("SECOND"), value)
    return ((F.unix_date(F.to_date(value)).cast("bigint") * 86_400 + of_day) * 1_000_000).cast("bigint")


def copy_shortages(src: Sources, start: dt.date = schemas.DEFAULT_START, end: dt.date = schemas.DEFAULT_END) -> DataFrame:
    """Per film and store: its copies, the most out at once, and for how long none was left.

    A copy is out from the rental to the return; overlapping rentals of one copy count
    once.  Rentals and returns are first added up by copy and moment, so that even a copy
    with most of all rentals has no more rows than the window has moments.
    """
    first, last = window_bounds(start, end)
    begin, close = moment(first), moment(last)
    out_until = F.coalesce(F.col("return_date"), close)
    rented = src.rental.where((F.col("rental_date") < close) & (out_until > begin) & (out_until > F.col("rental_date")))
    turns = rented.select("inventory_id", F.inline(F.array(
        F.struct(_micros(F.greatest("rental_date", begin)).alias("at"), F.lit(1).alias("more")),
        F.struct(_micros(F.least(out_until, close)).alias("at"), F.lit(-1).alias("more")))))

    def running(rows: DataFrame, *keys: str) -> DataFrame:
        """``n``, the sum of ``more`` so far, at every moment that changes it."""
        moments = rows.groupBy(*keys, "at").agg(F.sum("more").alias("more")).where("more <> 0")
        return moments.withColumn("n", F.sum("more").over(Window.partitionBy(*keys).orderBy("at")))

    by_copy = Window.partitionBy("inventory_id").orderBy("at")
    is_out = (F.col("n") > 0).cast("int")
    copies = src.inventory.select("inventory_id", "film_id", "store_id")
    flips = (running(turns, "inventory_id").withColumn("more", is_out - F.coalesce(F.lag(is_out).over(by_copy), F.lit(0)))
             .where("more <> 0").join(copies, "inventory_id"))
    held = copies.groupBy("film_id", "store_id").agg(F.count(F.lit(1)).alias("copies"))
    shelf = Window.partitionBy("film_id", "store_id").orderBy("at")
    until = F.coalesce(F.lead("at").over(shelf), _micros(close))
    out = (running(flips, "film_id", "store_id").withColumn("span", until - F.col("at")).where("span > 0")
           .join(held, ["film_id", "store_id"]).groupBy("film_id", "store_id")
           .agg(F.max("n").alias("peak_out"), F.sum(F.when(F.col("n") == F.col("copies"), F.col("span"))).alias("none_left")))
    return (held.join(out, ["film_id", "store_id"], "left").join(src.film.select("film_id", "title"), "film_id", "left")
            .select("film_id", "store_id", "title", "copies", F.coalesce("peak_out", F.lit(0)).cast("bigint").alias("peak_out"),
                    F.floor(F.coalesce("none_left", F.lit(0)) / 1_000_000).cast("bigint").alias("seconds_none_left")))


def return_time_curve(src: Sources, as_of: dt.datetime) -> DataFrame:
    """The share of rentals still out after each number of days, by allowed duration.

    Rentals not back at ``as_of`` count for as long as they were out by then (a
    Kaplan-Meier curve), which a plain average of returned rentals leaves out.
    """
    at = moment(as_of)
    returned = F.coalesce(F.col("return_date") <= at, F.lit(False))
    rentals = (src.rental.where((F.col("rental_date") <= at) & F.coalesce(F.col("return_date") >= F.col("rental_date"), F.lit(True)))
               .select("rental_id", "inventory_id", returned.cast("int").alias("returned"),
                       days_between(F.col("rental_date"), F.when(returned, F.col("return_date")).otherwise(at)).cast("int").alias("days_rented")))
    known = (src.inventory.select("inventory_id", "film_id")
             .join(src.film.where("rental_duration is not null").select("film_id", "rental_duration"), "film_id").drop("film_id"))
    counts = (skew_aware_join(rentals, known, "inventory_id", spread_by=("rental_id",), small_rows_bound=src.inventory.count())
              .groupBy("rental_duration", "days_rented").agg(F.sum("returned").alias("returned"), F.count(F.lit(1)).alias("n")))
    days = Window.partitionBy("rental_duration").orderBy("days_rented")
    at_risk = F.sum("n").over(days.rowsBetween(0, Window.unboundedFollowing))
    stays = F.product(1 - F.col("returned") / F.col("at_risk")).over(days.rowsBetween(Window.unboundedPreceding, 0))
    return (counts.withColumn("at_risk", at_risk).where("returned > 0").withColumn("share_still_out", stays)
            .select("rental_duration", "days_rented", "returned", "at_risk", "share_still_out"))


def overdue_forecast(src: Sources, as_of: dt.datetime) -> DataFrame:
    """The chance that each rental still out at ``as_of`` will come back overdue.

    For every hour up to the one at which a rental becomes overdue, the share of rentals
    that came back within it, of those still out until then, is learned from what was
    known at ``as_of``.  A rental comes back overdue if it outlasts all hours left to it.
    Each allowed duration has hours of its own, eased towards those of all durations.
    """
    at = moment(as_of)
    hour = F.floor(elapsed_minutes(F.col("until") - F.col("rental_date")) / 60).cast("int")
    due = (F.col("rental_duration") * 24 + MINUTES_PER_DAY // 120).cast("int")  # days held are rounded at twelve hours
    durations = src.film.where("rental_duration is not null").select("film_id", F.col("rental_duration").cast("int").alias("rental_duration"))

    returned = F.coalesce(F.col("return_date") <= at, F.lit(False))
    rentals = (src.rental.where((F.col("rental_date") <= at) & F.coalesce(F.col("return_date") >= F.col("rental_date"), F.lit(True)))
               .select("rental_id", "inventory_id", "rental_date", returned.cast("int").alias("returned"),
                       F.when(returned, F.col("return_date")).otherwise(at).alias("until")))
    copies = src.inventory.select("inventory_id", "film_id").join(durations, "film_id").drop("film_id")
    counts = (skew_aware_join(rentals, copies, "inventory_id", spread_by=("rental_id",), small_rows_bound=src.inventory.count())
              .groupBy("rental_duration", F.least(hour, due).alias("hour")).agg(F.sum("returned").alias("returned"), F.count(F.lit(1)).alias("n")))
    hours = (durations.select("rental_duration").distinct().where(due > 0)
             .select("rental_duration", F.explode(F.sequence(F.lit(0), due)).alias("hour")))
    onwards = Window.partitionBy("rental_duration").orderBy("hour").rowsBetween(0, Window.unboundedFollowing)
    known = (hours.join(counts, ["rental_duration", "hour"], "left").fillna(0, ["returned", "n"])
             .withColumn("still_out", F.sum("n").over(onwards)).where(F.col("hour") < due))
    every = Window.partitionBy("hour")
    usual = F.coalesce(F.try_divide(F.sum("returned").over(every), F.sum("still_out").over(every)), F.lit(0.0))
    share = (F.col("returned") + SHARED_EVIDENCE * F.col("usual")) / (F.col("still_out") + SHARED_EVIDENCE)
    chances = (known.withColumn("usual", usual)
               .select("rental_duration", "hour", F.product(1 - share).over(onwards).alias("chance")))

    out = skew_aware_join(outstanding_rentals(src, as_of).withColumn("until", at), durations, "film_id", spread_by=("rental_id",), how="left")
    return (out.withColumn("hour", hour).join(F.broadcast(chances), ["rental_duration", "hour"], "left")  # a row per hour of each duration
            .select("rental_id", "film_id", "days_out",
                    F.when(F.col("overdue"), F.lit(1.0)).when(~F.col("overdue"), F.col("chance")).alias("overdue_probability")))
