"""Operators against brute force: salted joins, global numbering, sketches, plans."""

from __future__ import annotations

import contextlib
import io
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelstats import jobs
from reelstats.operators.joins import hot_keys, skew_aware_join
from reelstats.operators.ranking import global_ordinal, popularity_order
from reelstats.plans import analysis
from reelstats.plans.detail import detailed_report
from reelstats.sources.catalog import read_sources

from .helpers import rows_of


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    # A hot key (1) with a third of the rows, NULL keys and keys missing on the small side.
    large = spark.createDataFrame(
        [(i, 1 if i % 3 == 0 else (None if i % 17 == 0 else i % 50)) for i in range(3000)],
        "row_id long, k long")
    small = spark.createDataFrame([(k, f"v{k}", j) for k in range(1, 40) for j in range(2)],
                                  "k long, name string, j int")
    assert hot_keys(large, "k", min_rows=200) == [1]
    salted = skew_aware_join(large, small, "k", spread_by=("row_id",),
                             hot_min_rows=200, salt_buckets=8, broadcast_rows=0, how=how)
    plain = large.join(small, "k", how)
    cols = sorted(plain.columns)
    assert rows_of(salted.select(*cols)) == rows_of(plain.select(*cols))
    if how == "inner":
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            salted.explain("formatted")
        assert "_salt" in out.getvalue()


def test_global_ordinal_numbers_every_row_in_order(spark):
    df = spark.createDataFrame(
        [(i, i % 7, f"t{i % 5}", i % 3, (i * 37) % 11) for i in range(500)],
        "film_id long, genre_name long, title string, rental_duration int, times_rented int")
    numbered = global_ordinal(df.repartition(6), popularity_order())
    got = [(r.ordinal, r.film_id) for r in numbered.collect()]
    expected = sorted(df.collect(), key=lambda r: (-r.times_rented, r.film_id))
    assert sorted(got) == [(i + 1, r.film_id) for i, r in enumerate(expected)]


def test_competition_ranking(spark, sf001):
    ranked = jobs.film_popularity_ranking(spark, sf001).collect()
    counts = [r.times_rented for r in ranked]
    for r in ranked:
        assert r.ranking == 1 + sum(1 for c in counts if c > r.times_rented)


def test_approx_top_films_within_bounds(spark, sf001):
    detail = detailed_report(read_sources(spark, sf001))
    true = Counter(r.film_id for r in detail.where(F.col("film_id").isNotNull()).collect())
    total = sum(true.values())
    got = analysis.approx_top_films(detail).collect()
    assert len(got) == min(10, len(true))
    for r in got:
        assert abs(r.estimate - true[r.film_id]) <= 0.001 * total
    tenth = sorted(true.values(), reverse=True)[min(9, len(true) - 1)]
    must = {f for f, c in true.items() if c > tenth + 0.002 * total}
    assert must <= {r.film_id for r in got}


def test_approx_quantiles_within_rank_bound(spark, sf001):
    detail = detailed_report(read_sources(spark, sf001))
    values = {}
    for r in detail.where(F.col("days_rented").isNotNull()).collect():
        values.setdefault(r.genre_name, []).append(r.days_rented)
    for row in analysis.approx_days_rented_quantiles(detail).collect():
        vals = sorted(values[row.genre_name])
        n = len(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert v in vals
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_distinct_renters_within_bounds(spark, sf001):
    src = read_sources(spark, sf001)
    got = {r.film_id: r.renters for r in jobs.approx_distinct_renters_per_film(spark, sf001).collect()}
    detail = detailed_report(src).select("rental_id", "film_id").distinct()
    pairs = detail.join(src.rental.select("rental_id", "customer_id"), "rental_id")
    exact = {r.film_id: r.n for r in pairs.groupBy("film_id")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for film, n in exact.items():
        if n <= 100:
            assert got[film] == n
        else:
            assert abs(got[film] - n) <= 0.05 * n


def test_detail_plan_pushes_the_window_and_stays_in_the_jvm(spark, sf001):
    detail = detailed_report(read_sources(spark, sf001))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        detail.explain("formatted")
    plan = out.getvalue()
    assert "GreaterThanOrEqual(return_date" in plan and "LessThanOrEqual(return_date" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_detail_is_the_same_through_the_salted_join(spark, sf001):
    src = read_sources(spark, sf001)
    broadcast = rows_of(detailed_report(src))
    settings = {"reelstats.join.broadcastRows": "0", "reelstats.join.hotMinRows": "100",
                "reelstats.join.saltBuckets": "16"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        salted_df = detailed_report(src)
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            salted_df.explain("formatted")
        assert "_salt" in out.getvalue()
        assert rows_of(salted_df) == broadcast
    finally:
        for k in settings:
            spark.conf.unset(k)


def test_genre_summary_from_partials_equals_direct(spark, sf001):
    from reelstats.operators.summarize import summary_partials
    from reelstats.plans import reports

    detail = detailed_report(read_sources(spark, sf001))
    # A made-up row with no film and no days, late by money.
    odd = spark.createDataFrame(
        [(1, 1, 5, None, "Ghost", "Thriller", 2006, 90, "PG", Decimal("0.99"), Decimal("2.99"), 3, None)],
        detail.schema)
    rows = detail.unionByName(odd)
    assert rows_of(reports.genre_summary_from_partials(summary_partials(rows))) == \
        rows_of(reports.genre_summary(rows))
