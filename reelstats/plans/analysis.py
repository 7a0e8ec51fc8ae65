"""Statistical and approximate analyses of the window's reports.

Exact statistics use Spark's one-pass central-moment aggregates; approximate
ones use mergeable sketches, so each task summarises its rows into a small,
fixed-size state and only those states are shuffled:

* frequent films: counts per film, summed within each task before the shuffle; a
  frequent-items sketch is no smaller and loses films once they outnumber its places;
* quantiles of days held: ``percentile_approx`` with accuracy 10,000 (rank error
  at most 0.01 % of the genre's rows);
* distinct renters: HLL sketches (``hll_sketch_agg``), which keep exact coupon
  lists for small films and switch to registers for large ones, so small
  counts are exact and large ones are within about 2 %.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000
HLL_LG_CONFIG_K = 14


def _safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation; NULL for fewer than two rows or a constant column."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def popularity_lateness_correlation(summary: DataFrame) -> DataFrame:
    """Correlation of rentals with late returns over rented summary rows."""
    rows = summary.where(F.col("times_rented") > 0)
    x = F.col("times_rented").cast("double")
    return rows.agg(
        F.count(F.lit(1)).alias("summary_rows"),
        _safe_corr(x, F.col("times_returned_late").cast("double")).alias("corr_late_count"),
        _safe_corr(x, F.col("percentage_returned_late").cast("double")).alias("corr_late_pct"),
    )


def popularity_lateness_fit(summary: DataFrame) -> DataFrame:
    """Least-squares line of late percentage against rentals, with r squared."""
    rows = summary.where(F.col("times_rented") > 0)
    x = F.col("times_rented").cast("double")
    y = F.col("percentage_returned_late").cast("double")
    moments = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(x, y).alias("sxy"),
        F.var_samp(x).alias("sxx"),
        F.var_samp(y).alias("syy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    )
    slope = F.when((F.col("n") >= 2) & (F.col("sxx") > 0), F.col("sxy") / F.col("sxx"))
    r2 = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
                F.pow(F.col("sxy"), 2) / (F.col("sxx") * F.col("syy")))
    return moments.select(
        F.col("n").cast("bigint"),
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        r2.alias("r2"),
    )


def rating_and_rate_effect(detail: DataFrame) -> DataFrame:
    """The share of the variation in rentals per film that rating, rental rate and both explain.

    Each film is set beside the mean of its group; the share is the variance of those
    means over the variance of the rentals.  The means are broadcast: the report allows
    five ratings, and a rate has four digits.
    """
    films = (detail.where(F.col("film_id").isNotNull()).groupBy("film_id")
             .agg(F.count_distinct("rental_id").alias("rentals"), F.min("rating").alias("rating"),
                  F.min("rental_rate").alias("rental_rate")).checkpoint())

    def effect(factor: str, *columns: str) -> DataFrame:
        group = F.struct(*columns)
        means = films.groupBy(group.alias("group")).agg(F.avg("rentals").alias("mean"))
        beside = films.select("rentals", group.alias("group")).join(F.broadcast(means), "group")
        spread = F.var_pop("rentals")
        return beside.agg(F.count(F.lit(1)).alias("films"), F.count_distinct("group").alias("groups"),
                          F.when(spread > 0, F.var_pop("mean") / spread).alias("explained")
                          ).select(F.lit(factor).alias("factor"), "films", "groups", "explained")

    return (effect("rating", "rating").unionByName(effect("rental_rate", "rental_rate"))
            .unionByName(effect("both", "rating", "rental_rate")))


def approx_top_films(detail: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent films of the detail, in one pass; fewer only if it has fewer films."""
    counts = (detail.where(F.col("film_id").isNotNull())
                    .groupBy("film_id").agg(F.count(F.lit(1)).cast("bigint").alias("estimate")))
    items = counts.orderBy(F.col("estimate").desc(), F.col("film_id").asc()).limit(k)
    order = Window.orderBy(F.col("estimate").desc(), F.col("film_id").asc())
    return (items.withColumn("ranking", F.row_number().over(order).cast("int"))
                 .where(F.col("ranking") <= k)
                 .select("ranking", "film_id", "estimate"))


def approx_days_rented_quantiles(detail: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days held per genre."""
    q = F.percentile_approx("days_rented", [0.5, 0.9, 0.99], accuracy)
    per_genre = (detail.where(F.col("days_rented").isNotNull())
                       .groupBy("genre_name").agg(q.alias("q")))
    return per_genre.select(
        "genre_name",
        F.col("q")[0].cast("smallint").alias("p50"),
        F.col("q")[1].cast("smallint").alias("p90"),
        F.col("q")[2].cast("smallint").alias("p99"),
    )


def approx_distinct_renters(rentals: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct customers per film from rows of (film_id, customer_id)."""
    per_film = rentals.groupBy("film_id").agg(
        F.hll_sketch_agg(F.col("customer_id"), lg_config_k).alias("sketch"))
    return per_film.select(
        "film_id", F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("renters"))
