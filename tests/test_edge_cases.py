"""Hand-computed fixture: window bounds, ties, money-based lateness, repeats."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from reelstats.functions.days import register_sql_function, rented_days_elapsed
from reelstats.functions.exact import percentage
from reelstats.plans import reports
from reelstats.plans.analysis import rating_and_rate_effect
from reelstats.plans.detail import detailed_report
from reelstats.sources.catalog import read_sources

from . import fixtures
from .helpers import rows_of


@pytest.fixture(scope="module")
def edge_root(spark, tmp_path_factory):
    return fixtures.write_tables(spark, str(tmp_path_factory.mktemp("edge")))


def test_detail_rows_of_edge_fixture(spark, edge_root):
    detail = detailed_report(read_sources(spark, edge_root))
    got = sorted((r.rental_id, r.category_id, r.days_rented, r.amount_paid) for r in detail.collect())
    assert got == [
        (1, 1, 3, D("2.99")), (2, 1, 6, D("5.99")), (5, 2, 2, D("0.99")), (5, 2, 2, D("3.99")),
        (6, 2, 3, D("1.99")), (8, 1, 7, D("4.99")), (8, 2, 7, D("4.99")),
    ]


def test_summary_of_edge_fixture(spark, edge_root):
    summary = reports.summary_report(detailed_report(read_sources(spark, edge_root)))
    assert rows_of(summary) == sorted(
        [tuple(v.normalize() if isinstance(v, D) else v for v in r) for r in fixtures.EXPECTED_SUMMARY],
        key=repr)


SECONDS_TO_DAYS = [(0, 0), (43199, 0), (43200, 1), (129600, 2), (215999, 2), (216000, 3),
                   (-43199, 0), (-43200, -1), (-216000, -3), (None, None)]


def test_rented_days_elapsed_rounds_at_twelve_hours(spark):
    df = spark.createDataFrame([(s,) for s, _ in SECONDS_TO_DAYS], "s long")
    interval = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("s").cast("decimal(18,6)"))
    got = [r.d for r in df.select(rented_days_elapsed(interval).alias("d")).collect()]
    assert got == [d for _, d in SECONDS_TO_DAYS]


def test_sql_function_agrees_and_can_be_registered_twice(spark):
    register_sql_function(spark)
    name = register_sql_function(spark)
    df = spark.createDataFrame([(s,) for s, _ in SECONDS_TO_DAYS], "s long")
    df.createOrReplaceTempView("held_seconds")
    got = [r.d for r in spark.sql(
        f"SELECT {name}(make_dt_interval(0, 0, 0, CAST(s AS DECIMAL(18,6)))) AS d FROM held_seconds"
    ).collect()]
    assert got == [d for _, d in SECONDS_TO_DAYS]


def test_percentage_is_exact_and_guarded(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (5, 0)], "late long, n long")
    got = [r.p for r in df.select(percentage(F.col("late"), F.col("n")).alias("p")).collect()]
    assert got == [D("14.38"), D("33.33"), D("66.67"), D("0.00")]


def test_narrowing_casts_fail_loudly(spark):
    with pytest.raises(Exception):
        spark.range(1).select(F.lit(32768).cast("smallint")).collect()
    with pytest.raises(Exception):
        spark.range(1).select(F.lit(D("100.00")).cast("decimal(4,2)")).collect()
    got = spark.range(1).select(F.lit(D("1.005")).cast("decimal(4,2)").alias("v")).collect()[0].v
    assert got == D("1.01")


def test_rating_and_rate_effect_by_hand(spark):
    # rentals per film 1, 3, 2, 6; mean 3; total squares 14; ratings explain (2-3)^2*2 + (4-3)^2*2 = 4
    films = [(1, 1, "PG", "0.99"), (2, 3, "PG", "2.99"), (3, 2, None, "0.99"), (4, 6, None, "2.99")]
    rows = [(100 * f + n, f, rating, D(rate)) for f, times, rating, rate in films for n in range(times)]
    detail = spark.createDataFrame(rows + rows[:5] + [(1, None, "G", D("0.99"))],
                                   "rental_id long, film_id long, rating string, rental_rate decimal(4,2)")
    got = {r.factor: (r.films, r.groups, r.explained) for r in rating_and_rate_effect(detail).collect()}
    assert got == {"rating": (4, 2, pytest.approx(4 / 14)), "rental_rate": (4, 2, pytest.approx(9 / 14)),
                   "both": (4, 4, pytest.approx(1.0))}
    assert {tuple(r) for r in rating_and_rate_effect(detail.where("film_id is null")).collect()} == {
        (factor, 0, 0, None) for factor in got}
