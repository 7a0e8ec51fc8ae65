"""Reports over tables stored as folders of part files, other time zones, and empty or clean input."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reelstats import jobs, schemas
from reelstats.operators.joins import hot_key_table
from reelstats.plans import analysis, history
from reelstats.plans.detail import detailed_report
from reelstats.sources.catalog import SOURCE_TABLES, read_sources
from reelstats.sources.store import ReportStore

from .helpers import rows_of


@pytest.fixture(scope="module")
def part_files(spark, data_dir, tmp_path_factory):
    """The smallest tables, each written as several part files."""
    root = str(tmp_path_factory.mktemp("parts"))
    for name in (*SOURCE_TABLES, "detail_changes"):
        table = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        table.repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("streamed, batch", [
    (jobs.streaming_summary, jobs.summary_after_changes),
    (jobs.streaming_rental_summary, jobs.summary_report),
    (jobs.streaming_detail_apply, jobs.apply_detail_changes),
])
def test_streams_read_folder_tables(spark, part_files, streamed, batch):
    assert rows_of(streamed(spark, part_files)) == rows_of(batch(spark, part_files))


def test_window_does_not_move_with_the_session_time_zone(spark, data_dir):
    src = read_sources(spark, os.path.join(data_dir, "sf0.001"))
    here = detailed_report(src).count()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert detailed_report(src).count() == here
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_top_films_of_many_equal_ones(spark):
    films = spark.range(200_000).select(F.col("id").alias("film_id"))
    assert [r.film_id for r in analysis.approx_top_films(films).orderBy("ranking").collect()] == list(range(10))


def test_history_replaces_days_that_lost_their_rows(spark, data_dir, scratch):
    src, store = read_sources(spark, os.path.join(data_dir, "sf0.001")), ReportStore(spark, scratch)
    day = dt.date(2005, 8, 1)
    assert history.rolling_extraction_history(store, src, day, day).count() > 0
    none = type(src)(**{**vars(src), "rental": src.rental.limit(0)})
    assert history.rolling_extraction_history(store, none, day, day).count() == 0
    assert history.quarterly_backfill(store, none).count() == 0


def test_larger_keys_get_more_salts(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 600, 1).when(F.col("id") < 900, 2).otherwise(3).alias("k"))
    assert {r["k"]: r["_salts"] for r in hot_key_table(rows, "k", 150).collect()} == {1: 4, 2: 2}


def test_every_payment_is_accounted_for(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    found = {r.outcome: r for r in jobs.payment_reconciliation(spark, root).collect()}
    assert sum(r.payments for r in found.values()) == read_sources(spark, root).payment.count()
    assert found["reported"].detail_rows == detailed_report(read_sources(spark, root)).count()


def test_stored_reports(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    changed = jobs.apply_detail_changes(spark, root).where("film_id = 1")
    assert rows_of(jobs.stored_film_lookup(spark, root)) == rows_of(changed)
    assert jobs.stored_top_films(spark, root).count() == 10
    columns = jobs.recreate_report_tables(spark, root).collect()
    assert [c.column_name for c in columns] == schemas.DETAIL.names + schemas.SUMMARY.names
    assert {c.stored_rows for c in columns} == {0}


def test_quarterly_revenue_adds_up_to_the_window(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    src = read_sources(spark, root)
    quarter = jobs.store_revenue_by_quarter(spark, root).where("quarter = '2005-Q3'").drop("quarter")
    from reelstats.plans.reports import store_revenue
    assert rows_of(quarter) == rows_of(store_revenue(detailed_report(src, dt.date(2005, 7, 1), dt.date(2005, 9, 30))))
