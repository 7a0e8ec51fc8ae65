"""Histories equal one plain summary per day or quarter; reruns replace partitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstats.operators.ranking import top_k
from reelstats.plans import history, reports
from reelstats.plans.detail import detailed_report
from reelstats.plans.report_tables import ReportTables
from reelstats.sources.catalog import read_sources
from reelstats.sources.store import ReportStore

from .helpers import rows_of


@pytest.fixture(scope="module")
def src(spark, sf001):
    return read_sources(spark, sf001)


def test_daily_history_equals_one_reload_per_day(spark, src, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    d1, d2 = dt.date(2005, 8, 20), dt.date(2005, 8, 24)
    stored = history.rolling_extraction_history(store, src, d1, d2)
    tables = ReportTables(spark, str(tmp_path / "reload"))
    for i in range((d2 - d1).days + 1):
        day = d1 + dt.timedelta(days=i)
        expected = rows_of(tables.rolling_extraction(src, day))
        got = rows_of(stored.where(F.col("as_of") == F.lit(day)).drop("as_of"))
        assert got == expected, day
    top = history.top_films_history(store, stored, d1, d2)
    day = dt.date(2005, 8, 22)
    expected_top = rows_of(top_k(reports.summary_report(detailed_report(src, day - dt.timedelta(days=90), day)), 10))
    assert rows_of(top.where(F.col("as_of") == F.lit(day)).drop("as_of")) == expected_top


def test_rerunning_a_day_replaces_only_that_day(spark, src, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    d1, d2 = dt.date(2005, 8, 20), dt.date(2005, 8, 22)
    first = rows_of(history.rolling_extraction_history(store, src, d1, d2))
    history.rolling_extraction_history(store, src, d2, d2)
    again = store.read(history.DAILY_TABLE).where(F.col("as_of").between(F.lit(d1), F.lit(d2)))
    assert rows_of(again.select("as_of", *[c for c in again.columns if c != "as_of"])) == first


def test_quarters_equal_their_windows(spark, src, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    stored = history.quarterly_backfill(store, src)
    quarters = sorted(r.quarter for r in stored.select("quarter").distinct().collect())
    assert "2005-Q3" in quarters
    for q in quarters:
        first, last = history.quarter_bounds(q)
        expected = rows_of(reports.summary_report(detailed_report(src, first, last)))
        assert rows_of(stored.where(F.col("quarter") == q).drop("quarter")) == expected, q
    before = rows_of(stored)
    rebuilt = history.quarterly_backfill(store, src, ["2005-Q3"])
    assert rows_of(rebuilt) == before


def test_quarter_over_quarter_covers_both_quarters(spark, src, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    stored = history.quarterly_backfill(store, src)
    change = history.quarter_over_quarter(stored).collect()
    q2 = {tuple(r[k] for k in ("film_id", "title", "genre_name", "rental_duration")): r.times_rented
          for r in stored.where(F.col("quarter") == "2005-Q2").collect()}
    q3 = {tuple(r[k] for k in ("film_id", "title", "genre_name", "rental_duration")): r.times_rented
          for r in stored.where(F.col("quarter") == "2005-Q3").collect()}
    assert len(change) == len(set(q2) | set(q3))
    for r in change:
        key = (r.film_id, r.title, r.genre_name, r.rental_duration)
        assert r.rented_before == q2.get(key, 0) and r.rented_after == q3.get(key, 0)
        assert r.rented_change == r.rented_after - r.rented_before
