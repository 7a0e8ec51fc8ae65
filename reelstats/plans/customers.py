"""What customers rent: films that share their customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import skew_aware_join
from ..operators.overlap import most_similar_sets
from ..sources.catalog import Sources

#: Customers counted apart because they rented the most films; see :func:`films_rented_together`.
HUBS = 128


def customer_films(src: Sources) -> DataFrame:
    """Each film that a customer ever rented, once."""
    rented = src.rental.where("inventory_id is not null and customer_id is not null").select("inventory_id", "customer_id").distinct()
    copies = src.inventory.select("inventory_id", "film_id")
    return (skew_aware_join(rented, copies, "inventory_id", spread_by=("customer_id",), small_rows_bound=src.inventory.count())
            .select("customer_id", "film_id").distinct())


def films_rented_together(src: Sources, k: int = 10) -> DataFrame:
    """For each film, the ``k`` others with the largest share of customers in common.

    The few customers with the most films join nearly all pairs of films, up to the square
    of the catalogue; :func:`most_similar_sets` counts those pairs without storing them.
    """
    seen = customer_films(src).where("film_id is not null").checkpoint()
    hubs = [r["customer_id"] for r in seen.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "customer_id").limit(HUBS).collect()]
    return most_similar_sets(seen, "film_id", "customer_id", k, hubs).select(
        F.col("set").alias("film_id"), "ranking", F.col("other").alias("other_film_id"), F.col("shared").alias("shared_customers"), "similarity")
