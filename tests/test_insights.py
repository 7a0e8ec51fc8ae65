"""The change history, the overdue forecast and films rented together, against plain versions of each."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats import jobs
from reelstats.operators import changes as ch
from reelstats.operators import overlap
from reelstats.plans import customers, reports, stock
from reelstats.plans import sql as reference
from reelstats.sources.catalog import Sources, read_changes, read_sources

from .helpers import duck, duck_rows, rows_of


def test_change_history_equals_a_summary_for_each_day(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    detail = jobs._detail(spark, root).cache()
    clean = ch.clean_change_feed(read_changes(spark, root)).cache()
    days = sorted(r[0] for r in clean.select(F.to_date("change_ts")).distinct().collect())[:6]

    def summary(rows):
        return {(r.film_id, r.title, r.genre_name, r.rental_duration): tuple(r)[4:] for r in reports.summary_report(rows).collect()}

    before, expected = summary(detail), set()
    for day in days:
        now = summary(ch.apply_changes(detail, clean.where(F.to_date("change_ts") <= F.lit(day))))
        for key in before.keys() | now.keys():
            if before.get(key) != now.get(key):
                status = "added" if key not in before else "changed" if key in now else "removed"
                expected.add((day, *key, status, *now.get(key, (None,) * 5)))
        before = now
    got = jobs.summary_change_history(spark, root).where(F.col("change_date") <= F.lit(days[-1])).collect()
    found = {(r.change_date, r.film_id, r.title, r.genre_name, r.rental_duration, r.status, *tuple(r)[6:]) for r in got}
    assert len(got) == len(found) and found == expected and expected


def test_a_row_removed_before_it_is_added_never_counts(spark, data_dir):
    """Changes made up for the test: a row that is not there is deleted on one day and inserted on the next."""
    root = os.path.join(data_dir, "sf0.001")
    detail = jobs._detail(spark, root)
    row = detail.limit(1).withColumn("title", F.lit("Nowhere Else")).select(F.struct("*").alias("r"))
    none = F.lit(None).cast(row.schema["r"].dataType)
    moves = (row.select(F.lit("2005-09-01 10:00:00").cast("timestamp_ntz").alias("change_ts"), F.col("r").alias("before"), none.alias("after"))
             .unionByName(row.select(F.lit("2005-09-02 10:00:00").cast("timestamp_ntz").alias("change_ts"), none.alias("before"), F.col("r").alias("after"))))
    # each day counts all changes so far, and one removal takes the one addition
    assert ch.daily_weights(detail, moves).count() == 0


def test_forecast_beats_guessing_and_sees_no_later_return(spark, sf001):
    src = read_sources(spark, sf001)
    as_of = jobs.OUTSTANDING_AS_OF
    late = F.col("return_date") > F.lit(str(as_of)).cast("timestamp_ntz")
    blind = Sources(**{**vars(src), "rental": src.rental.withColumn("return_date", F.when(~late, F.col("return_date")))})
    got = stock.overdue_forecast(src, as_of).cache()
    assert rows_of(got) == rows_of(stock.overdue_forecast(blind, as_of))
    assert got.where("overdue_probability not between 0 and 1").isEmpty()
    known = (src.rental.where("return_date is not null").join(src.inventory.select("inventory_id", "film_id"), "inventory_id")
             .join(src.film.select("film_id", "rental_duration"), "film_id")
             .select("rental_id", (jobs.days_between(F.col("rental_date"), F.col("return_date")) > F.col("rental_duration")).cast("int").alias("o")))
    error, share, n = (got.where("overdue_probability < 1").join(known, "rental_id")
                       .agg(F.avg(F.pow(F.col("overdue_probability") - F.col("o"), 2)), F.avg("o"), F.count("o")).first())
    assert n > 100 and error < 0.97 * share * (1 - share)


@pytest.mark.parametrize("hubs", [0, 1, 9])
def test_films_rented_together_whatever_customers_are_set_apart(spark, data_dir, monkeypatch, hubs):
    monkeypatch.setattr(customers, "HUBS", hubs)
    root = os.path.join(data_dir, "sf0.001")
    assert rows_of(jobs.films_rented_together(spark, root)) == duck_rows(duck(root), reference.load("films_rented_together"))


def _rows_shuffled(plan) -> int:
    """Rows that the exchanges of an executed plan wrote."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    own = plan.metrics().apply("shuffleRecordsWritten").value() if plan.nodeName() == "Exchange" else 0
    return own + sum(map(_rows_shuffled, children))


def test_pairs_of_films_are_never_stored(spark, monkeypatch):
    """Rentals made up for the test: 30 customers who all rented each of 600 films, and one more per film."""
    monkeypatch.setattr(customers, "HUBS", 4)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        films = spark.range(600)
        rental = (films.crossJoin(spark.range(30).toDF("customer_id")).unionByName(films.withColumn("customer_id", F.col("id") + 1000))
                  .withColumnRenamed("id", "inventory_id"))
        src = Sources(**dict.fromkeys(("category", "film_category", "film", "payment")), rental=rental,
                      inventory=films.select(F.col("id").alias("inventory_id"), F.col("id").alias("film_id")))
        got = customers.films_rented_together(src)
        rows = got.collect()
        assert _rows_shuffled(got._jdf.queryExecution().executedPlan()) < 600 * 599 / 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert {(r.film_id, r.ranking, r.other_film_id, r.shared_customers, round(r.similarity, 9)) for r in rows} == {
        (f, i + 1, o, 30, 0.9375) for f in range(600) for i, o in enumerate([x for x in range(12) if x != f][:10])}


@pytest.mark.parametrize("cells", [1, 1 << 21])
def test_most_similar_sets_in_pieces_of_any_size(spark, data_dir, monkeypatch, cells):
    monkeypatch.setattr(overlap, "CELLS", cells)
    root = os.path.join(data_dir, "sf0.001")
    seen = customers.customer_films(read_sources(spark, root))
    left, right = (seen.toPandas().groupby("film_id")["customer_id"].agg(set) for _ in range(2))
    blocks = [overlap._Block(np.repeat(s.index, s.map(len)), np.array([c for x in s for c in sorted(x)]), np.array([1, 2])) for s in (left, right)]
    got = {tuple(x) for piece in overlap._best(*blocks, True, 3) for x in zip(*(c.tolist() for c in piece), strict=True)}
    shares = {f: sorted((-len(a & b) / len(a | b), o, len(a & b)) for o, b in right.items() if o != f and a & b)[:3] for f, a in left.items()}
    assert got == {(f, o, n, -s) for f, best in shares.items() for s, o, n in best}
