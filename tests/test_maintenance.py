"""Maintained summaries equal a full rebuild; changes apply as multisets."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.operators import changes as ch
from reelstats.operators.buckets import bucket_ids
from reelstats.operators.summarize import summarize
from reelstats.plans.detail import detailed_report
from reelstats.plans.reports import with_earlier_rentals
from reelstats.plans.report_tables import ReportTables, detail_rows_df
from reelstats.sources.catalog import read_sources

from . import fixtures
from .helpers import rows_of


@pytest.fixture(scope="module")
def edge_root(spark, tmp_path_factory):
    return fixtures.write_tables(spark, str(tmp_path_factory.mktemp("edge")))


@pytest.fixture()
def tables(spark, edge_root, tmp_path):
    t = ReportTables(spark, str(tmp_path / "reports"))
    t.quarterly_extraction(read_sources(spark, edge_root))
    return t


def _row(summary, film_id, title):
    rows = [r for r in summary.collect() if r.film_id == film_id and r.title == title]
    return [tuple(r) for r in rows]


def _changes(spark, rows):
    """Change rows (op, before, after) with made-up ids."""
    data = [(i + 1, fixtures.ts(8, 24), op, b, a) for i, (op, b, a) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.CHANGES)


ALPHA_1 = fixtures.detail_row(1, 1, 1, 1, "Alpha", "Comedy", "2.99", "2.99", 3, 3)
ALPHA_2 = fixtures.detail_row(2, 2, 1, 1, "Alpha", "Comedy", "2.99", "5.99", 3, 6)
GAMMA_8 = [fixtures.detail_row(8, 2, c, 3, "Gamma", g, "4.99", "4.99", 4, 7, length=80, rating="G")
           for c, g in ((1, "Comedy"), (2, "Drama"))]


def test_insert_updates_only_its_group(spark, tables):
    new = fixtures.detail_row(99, 1, 1, 1, "Alpha", "Comedy", "2.99", "2.99", 3, 1)
    summary = tables.apply_changes(_changes(spark, [("INSERT", None, new)]))
    assert _row(summary, 1, "Alpha") == [(1, "Comedy", "Alpha", 3, 3, 1, D(3), D(3), D("33.33"))]
    assert summary.count() == 4


def test_update_payment(spark, tables):
    after = ALPHA_1[:10] + (D("3.99"),) + ALPHA_1[11:]
    summary = tables.apply_changes(_changes(spark, [("UPDATE", ALPHA_1, after)]))
    assert _row(summary, 1, "Alpha") == [(1, "Comedy", "Alpha", 3, 2, 2, D(5), D(2), D("100.00"))]


def test_delete_removes_both_genre_groups(spark, tables):
    clean = _changes(spark, [("DELETE", GAMMA_8[0], None), ("DELETE", GAMMA_8[1], None)])
    summary = tables.apply_changes(clean)
    assert [r for r in summary.collect() if r.film_id == 3] == []


def test_move_to_another_film_refreshes_both(spark, tables):
    moved = fixtures.detail_row(2, 2, 2, 2, "Beta", "Drama", "0.99", "5.99", 5, 6, length=100, rating="R")
    summary = tables.apply_changes(_changes(spark, [("UPDATE", ALPHA_2, moved)]))
    assert _row(summary, 1, "Alpha") == [(1, "Comedy", "Alpha", 3, 1, 0, D(3), D(0), D("0.00"))]
    assert _row(summary, 2, "Beta") == [(2, "Drama", "Beta", 5, 4, 3, D(3), D(-1), D("75.00"))]


def test_null_film_group(spark, tables):
    ghost = fixtures.detail_row(77, 1, 1, None, "Ghost", "Comedy", "2.99", "3.99", 3, 4)
    summary = tables.apply_changes(_changes(spark, [("INSERT", None, ghost)]))
    assert [tuple(r) for r in summary.collect() if r.film_id is None] == [
        (None, "Comedy", "Ghost", 3, 0, 1, D(4), D(1), D("0.00"))]


def test_manual_row_is_overdue_but_not_late(spark, tables):
    row = (9999, 2, 5, 1000, "Zorro Ark", "Comedy", 2006, 50, "NC-17", D("7.99"), D("4.99"), 3, 6)
    summary = tables.insert_rows(detail_rows_df(spark, [row]))
    assert _row(summary, 1000, "Zorro Ark") == [
        (1000, "Comedy", "Zorro Ark", 3, 1, 0, D(6), D(0), D("0.00"))]
    swapped = row[:9] + (D("4.99"), D("7.99")) + row[11:]
    summary = tables.insert_rows(detail_rows_df(spark, [swapped]))
    assert _row(summary, 1000, "Zorro Ark") == [
        (1000, "Comedy", "Zorro Ark", 3, 2, 1, D(6), D(3), D("50.00"))]


def test_values_that_do_not_fit_are_refused(spark, tables):
    before = rows_of(tables.detail())
    bad = (1, 2, 5, 1000, "X", "Comedy", 2006, 40000, "G", D("1.00"), D("1.00"), 3, 1)
    with pytest.raises(Exception):
        tables.insert_rows(detail_rows_df(spark, [bad]))
    assert rows_of(tables.detail()) == before


def test_truncate_empties_both_and_keeps_schemas(spark, tables):
    summary = tables.truncate_detail()
    assert summary.count() == 0 and tables.detail().count() == 0
    assert summary.columns == list(schemas.SUMMARY_COLUMNS)
    assert tables.detail().columns == list(schemas.DETAIL_COLUMNS)


def test_reload_is_repeatable(spark, edge_root, tables):
    first = rows_of(tables.summary()), rows_of(tables.detail())
    tables.quarterly_extraction(read_sources(spark, edge_root))
    assert (rows_of(tables.summary()), rows_of(tables.detail())) == first


def _random_detail(rng, n):
    films = [1, 2, None]
    return [fixtures.detail_row(rng.choice([1, 2, 3]), 1, 1, rng.choice(films), rng.choice(["A", "B"]),
                                "Comedy", "2.99", rng.choice(["2.99", "3.99"]), 3, rng.choice([1, 4, None]))
            for _ in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_apply_changes_is_multiset_arithmetic(spark, seed):
    rng = random.Random(seed)
    base = _random_detail(rng, 25)
    pool = _random_detail(rng, 10) + base[:5]
    feed = []
    for _ in range(30):
        op = rng.choice(ch.OPS)
        b = rng.choice(pool) if op != "INSERT" else None
        a = rng.choice(pool) if op != "DELETE" else None
        feed.append((op, b, a))
    expected = Counter(base)
    for _, _, a in feed:
        if a is not None:
            expected[a] += 1
    for _, b, _ in feed:
        if b is not None and expected[b] > 0:
            expected[b] -= 1
    detail = spark.createDataFrame(base, schemas.DETAIL)
    clean = ch.clean_change_feed(_changes(spark, feed))
    assert Counter(tuple(r) for r in ch.apply_changes(detail, clean).collect()) == +expected
    rebuilt = summarize(ch.apply_changes(detail, clean))
    assert rebuilt.where(F.col("times_rented") < 0).count() == 0


def test_feed_maintenance_equals_full_rebuild(spark, sf001, tmp_path):
    src = read_sources(spark, sf001)
    tables = ReportTables(spark, str(tmp_path / "reports"))
    tables.quarterly_extraction(src)
    feed = spark.read.parquet(f"{sf001}/detail_changes.parquet")
    maintained = tables.apply_feed(feed)
    assert rows_of(maintained) == rows_of(summarize(tables.detail()))


def test_create_and_drop_report_tables(spark, tmp_path):
    t = ReportTables(spark, str(tmp_path / "fresh"))
    t.create_report_tables()
    assert t.detail().count() == 0 and t.summary().columns == list(schemas.SUMMARY_COLUMNS)
    t.create_report_tables()
    t.drop_report_tables()
    with pytest.raises(FileNotFoundError):
        t.summary()
    t.create_report_tables()
    assert t.summary().count() == 0 and t.detail().columns == list(schemas.DETAIL_COLUMNS)


def test_a_change_writes_only_the_buckets_of_its_films(spark, tables, tmp_path):
    def files():
        return {str(path.relative_to(tmp_path)) for path in (tmp_path / "reports").rglob("*.parquet")}

    before = files()
    tables.apply_changes(_changes(spark, [("DELETE", GAMMA_8[0], None)]))
    bucket = bucket_ids(spark.createDataFrame([(3,)], "film_id bigint"))[0]
    written = {name for name in files() ^ before if "quarantine" not in name}
    assert written and all(f"film_bucket={bucket}/" in name for name in written)


def test_film_scoped_reads_prune_bucket_partitions(spark, tables):
    import contextlib
    import io

    from reelstats.operators import buckets as bk

    films = spark.createDataFrame([(3,)], "film_id bigint")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        tables.detail_for_films(films).explain("formatted")
    plan = out.getvalue()
    assert "PartitionFilters: [" in plan and bk.BUCKET_COLUMN in plan.split("PartitionFilters: [", 1)[1]
    rows = [r for r in tables.detail_for_films(films).collect() if r.film_id == 3]
    assert len(rows) == 2


def test_arrivals_bring_the_reports_to_a_full_reload(spark, edge_root, tmp_path):
    src = read_sources(spark, edge_root)
    later, since = F.lit("2005-09-01 00:00:00").cast("timestamp_ntz"), fixtures.ts(8, 23)
    # rental 2 is written late, and the second payment of rental 5 comes late
    src = replace(src, rental=src.rental.withColumn("last_update", F.when(F.col("rental_id") == 2, later).otherwise(F.col("last_update"))),
                  payment=src.payment.withColumn("payment_date", F.when(F.col("payment_id") == 5, later).otherwise(F.col("payment_date"))))
    tables = ReportTables(spark, str(tmp_path / "reports"))
    before = tables.load_as_of(src, since).checkpoint()
    assert {(r.film_id, r.genre_name): r.times_rented for r in before.collect()} == {
        (1, "Comedy"): 1, (2, "Drama"): 2, (3, "Comedy"): 1, (3, "Drama"): 1}
    for _ in range(2):  # repeating the load changes nothing
        summary = tables.load_arrivals(src, since)
        assert sorted(tuple(r) for r in summary.collect()) == sorted(fixtures.EXPECTED_SUMMARY)
        assert rows_of(tables.detail()) == rows_of(detailed_report(src))
    gained = with_earlier_rentals(summary, before).collect()
    assert sorted(r.times_rented - r.times_rented_before for r in gained) == [0, 0, 1, 1]


def test_a_corrected_return_takes_its_old_rows_out(spark, edge_root, tmp_path):
    src = read_sources(spark, edge_root)
    tables = ReportTables(spark, str(tmp_path / "reports"))
    tables.quarterly_extraction(src)
    fixed = F.col("rental_id") == 8
    late = F.lit("2005-12-01 00:00:00").cast("timestamp_ntz")
    src = replace(src, rental=src.rental.withColumn("return_date", F.when(fixed, late).otherwise(F.col("return_date")))
                  .withColumn("last_update", F.when(fixed, late).otherwise(F.col("last_update"))))
    summary = tables.load_arrivals(src, fixtures.ts(8, 23))
    assert {r.film_id for r in summary.collect()} == {1, 2}
