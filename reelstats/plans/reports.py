"""Read-side reports over the detail of a window.

Every function takes the detail (or summary) DataFrame it works on, so the same
code serves a freshly joined detail, a stored detail table or a changed one.
All of them are single declarative plans: aggregations run partial + final, so
hot films and genres are combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.exact import mean_whole, percentage
from ..operators.ranking import TIE_BREAK, global_ordinal, popularity_order, top_k, top_k_per_group
from ..operators.summarize import is_late, summarize

SUMMARY_FIGURES = (
    "times_rented", "times_returned_late", "average_days_rented",
    "average_days_returned_late", "percentage_returned_late",
)


def summary_report(detail: DataFrame) -> DataFrame:
    """The per-film summary: one row per (film_id, title, genre_name, rental_duration)."""
    return summarize(detail)


def lookup_film(detail: DataFrame, film_id: int) -> DataFrame:
    """All detail rows of one film, duplicates included."""
    return detail.where(F.col("film_id") == F.lit(film_id))


def summary_for_film(detail: DataFrame, film_id: int | None) -> DataFrame:
    """The summary of all films (``None``) or of one film from its rows alone.

    Any integer, -1 included, is an ordinary film id; the filter sits before the
    aggregation so only that film's rows are read and grouped.
    """
    rows = detail if film_id is None else lookup_film(detail, film_id)
    return summarize(rows)


def top_films(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k summary rows with the most rentals, ties broken by the four keys."""
    return top_k(summary, k)


def film_popularity_ranking(summary: DataFrame) -> DataFrame:
    """Every summary row with its ordinal (1..n) and competition ranking.

    ``ranking`` is 1 plus the number of rows rented strictly more often, which is
    the first ordinal of each ``times_rented`` value.  The value -> ranking map
    has one row per distinct count; since distinct counts sum to at most the
    number of detail rows, it has at most sqrt(2 * rows) entries and is
    broadcast under that bound.
    """
    base = summary.select("film_id", "genre_name", "title", "rental_duration", "times_rented")
    numbered = global_ordinal(base, popularity_order())
    firsts = numbered.groupBy("times_rented").agg(F.min("ordinal").alias("ranking"))
    ranked = numbered.join(F.broadcast(firsts), "times_rented")
    return ranked.select(
        "ordinal", F.col("ranking").cast("int"), "film_id", "genre_name", "title",
        "rental_duration", "times_rented")


def early_but_late_films(summary: DataFrame) -> DataFrame:
    """Groups counted late although their late returns came back early on average."""
    return summary.where((F.col("times_returned_late") > 0)
                         & (F.col("average_days_returned_late") < 0))


def store_film_summary(detail: DataFrame) -> DataFrame:
    """The per-film summary split by store."""
    return summarize(detail, extra_keys=("store_id",))


def top_films_by_store(store_summary: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(store_summary, ["store_id"], k)
    return ranked.select("store_id", "ranking", *schemas.SUMMARY_COLUMNS)


def top_films_per_genre(summary: DataFrame, k: int = 3) -> DataFrame:
    ranked = top_k_per_group(summary, ["genre_name"], k)
    return ranked.select("genre_name", "ranking", "film_id", "title", "rental_duration",
                         "times_rented", "percentage_returned_late")


def genre_partial_exprs(weight=None):
    w = F.lit(1) if weight is None else weight
    has_film = F.col("film_id").isNotNull()
    days = F.col("days_rented").cast("bigint")
    return [
        F.sum(F.when(has_film, w).otherwise(0)).cast("bigint").alias("rented"),
        F.sum(F.when(has_film & is_late(), w).otherwise(0)).cast("bigint").alias("late"),
        F.sum(days * w).cast("bigint").alias("days_sum"),
        F.sum(F.when(days.isNotNull(), w).otherwise(0)).cast("bigint").alias("days_n"),
        F.sum(w).cast("bigint").alias("detail_rows"),
    ]


def genre_summary(detail: DataFrame) -> DataFrame:
    """Popularity and late returns per genre, from detail rows.

    ``films`` is an exact distinct count; Spark plans it by first grouping on
    (genre, film), which spreads a hot genre over many tasks.
    """
    figures = detail.groupBy("genre_name").agg(
        F.count_distinct("film_id").alias("films"), *genre_partial_exprs())
    return finalize_genres(figures)


def genre_summary_from_partials(partials: DataFrame) -> DataFrame:
    """The genre summary from per-group summary partials, exactly.

    Every genre figure is a sum of the groups' sums and counts, except
    ``films``, a distinct count of film ids over the genre's live groups; late
    rows of the NULL film group are left out as in :func:`genre_summary`.
    """
    live = partials.where(F.col("detail_rows") > 0)
    figures = live.groupBy("genre_name").agg(
        F.count_distinct("film_id").alias("films"),
        F.sum("rented").cast("bigint").alias("rented"),
        F.sum(F.when(F.col("film_id").isNotNull(), F.col("late")).otherwise(0)).cast("bigint").alias("late"),
        F.sum("days_sum").cast("bigint").alias("days_sum"),
        F.sum("days_n").cast("bigint").alias("days_n"),
        F.sum("detail_rows").cast("bigint").alias("detail_rows"),
    )
    return finalize_genres(figures)


def finalize_genres(figures: DataFrame) -> DataFrame:
    return (figures.where(F.col("detail_rows") > 0).select(
        "genre_name",
        F.col("films").cast("bigint"),
        F.col("rented").cast("bigint").alias("times_rented"),
        F.col("late").cast("bigint").alias("times_returned_late"),
        mean_whole(F.col("days_sum"), F.col("days_n")).alias("average_days_rented"),
        percentage(F.col("late"), F.col("rented")).alias("percentage_returned_late"),
    ))


def days_rented_histogram(detail: DataFrame) -> DataFrame:
    return (detail.groupBy("genre_name", "days_rented")
                  .agg(F.count(F.lit(1)).alias("detail_rows")))


def late_returns(detail: DataFrame) -> DataFrame:
    """Detail rows counted late, with days over the allowed duration."""
    days_late = (F.col("days_rented").cast("int") - F.col("rental_duration").cast("int"))
    return detail.where(is_late()).withColumn("days_late", days_late.cast("int"))


def late_flag_disagreement(detail: DataFrame) -> DataFrame:
    """Rows where lateness by money and lateness by days disagree."""
    by_money = F.col("amount_paid") > F.col("rental_rate")
    by_days = F.col("days_rented") > F.col("rental_duration")
    flagged = detail.withColumn("late_by_money", by_money).withColumn("late_by_days", by_days)
    return flagged.where(F.col("late_by_money").isNotNull() & F.col("late_by_days").isNotNull()
                         & (F.col("late_by_money") != F.col("late_by_days")))


def rentals_by_rating_and_rate(detail: DataFrame) -> DataFrame:
    return detail.groupBy("rating", "rental_rate").agg(
        F.count_distinct("rental_id").alias("rentals"),
        F.count_distinct("film_id").alias("films"),
        F.count("film_id").alias("times_rented"),
        F.count_if(is_late()).alias("times_returned_late"),
    )


def one_genre_per_payment(detail: DataFrame) -> DataFrame:
    """Keep, per (rental_id, film_id), only the rows of the smallest category_id.

    The groups are one rental's payments times its film's genres, so the window
    partitions stay a handful of rows each; two payments of a rental both stay.
    """
    w = Window.partitionBy("rental_id", "film_id")
    first = F.min("category_id").over(w)
    return (detail.withColumn("_first_category", first)
                  .where(F.col("category_id").eqNullSafe(F.col("_first_category")))
                  .drop("_first_category"))


def store_revenue(detail: DataFrame) -> DataFrame:
    """Rentals, payments and revenue per store, each payment counted once."""
    kept = one_genre_per_payment(detail)
    return kept.groupBy("store_id").agg(
        F.count_distinct("rental_id").alias("rentals"),
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount_paid").cast("decimal(15,2)").alias("revenue"),
    )


def overdue_fee_shortfall(detail: DataFrame, fee_per_day=None) -> DataFrame:
    """Per film, payments overdue by days but paid no more than the base rate.

    The report counts lateness by money, so these returns never show as late.
    Each payment counts once (one genre per payment, as in store revenue).
    ``overdue_days`` sums days held beyond the allowed duration and
    ``fee_shortfall`` prices them at ``fee_per_day`` (default 1.00 per day).
    """
    from decimal import Decimal

    per_day = Decimal("1.00") if fee_per_day is None else Decimal(str(fee_per_day))
    kept = one_genre_per_payment(detail)
    over = (F.col("days_rented").cast("int") - F.col("rental_duration").cast("int"))
    rows = kept.where((over > 0) & (F.col("amount_paid") <= F.col("rental_rate")))
    per_film = rows.groupBy("film_id", "title").agg(
        F.count_distinct("rental_id").alias("rentals"),
        F.count(F.lit(1)).alias("payments"),
        F.sum(over).cast("bigint").alias("overdue_days"))
    shortfall = (F.col("overdue_days").cast("decimal(18,0)") * F.lit(per_day).cast("decimal(6,2)"))
    return per_film.select("film_id", "title", "rentals", "payments", "overdue_days",
                           shortfall.cast("decimal(18,2)").alias("fee_shortfall"))


def summary_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups added, removed or changed between two summaries (NULL equals NULL)."""
    keys = list(schemas.SUMMARY_KEYS)
    b, a = before.alias("b"), after.alias("a")
    cond = [F.col(f"b.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys]
    joined = b.join(a, cond, "full_outer").withColumn(
        "_in_b", F.col("b.times_rented").isNotNull()).withColumn(
        "_in_a", F.col("a.times_rented").isNotNull())
    same = F.lit(True)
    for c in SUMMARY_FIGURES:
        same = same & F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
    status = (F.when(~F.col("_in_b"), F.lit("added"))
               .when(~F.col("_in_a"), F.lit("removed"))
               .when(~same, F.lit("changed")))
    pick = {k: F.when(F.col("_in_b"), F.col(f"b.{k}")).otherwise(F.col(f"a.{k}")) for k in keys}
    return (joined.withColumn("status", status).where(F.col("status").isNotNull())
                  .select(pick["film_id"].alias("film_id"), pick["genre_name"].alias("genre_name"),
                          pick["title"].alias("title"),
                          pick["rental_duration"].alias("rental_duration"), "status"))


__all__ = [
    "SUMMARY_FIGURES", "TIE_BREAK", "days_rented_histogram", "early_but_late_films",
    "film_popularity_ranking", "genre_summary", "overdue_fee_shortfall", "late_flag_disagreement", "late_returns",
    "lookup_film", "rentals_by_rating_and_rate", "store_film_summary", "store_revenue",
    "summary_drift", "summary_for_film", "summary_report", "top_films", "top_films_by_store",
    "top_films_per_genre",
]


def with_earlier_rentals(summary: DataFrame, earlier: DataFrame) -> DataFrame:
    """``summary`` with ``times_rented_before``, the group's rentals in an earlier summary; 0 if it had none."""
    before = earlier.select(*[F.col(k).alias(f"_{k}") for k in schemas.SUMMARY_KEYS],
                            F.col("times_rented").alias("times_rented_before"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in schemas.SUMMARY_KEYS]
    return summary.join(before, same, "left").select(
        *schemas.SUMMARY_COLUMNS, F.coalesce("times_rented_before", F.lit(0)).cast("int").alias("times_rented_before"))
