"""Streamed maintenance, drained in several batches with a restart, equals batch."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelstats.operators import changes as ch
from reelstats.operators.ranking import top_k
from reelstats.operators.summarize import summarize, summary_partials
from reelstats.plans import reports
from reelstats.plans.detail import detailed_report
from reelstats.sources import epochs
from reelstats.sources.catalog import read_sources
from reelstats.streaming import change_feed
from reelstats.streaming.change_feed import ChangeFeedMaintainer
from reelstats.streaming.rental_feed import RentalStreamSummary

from .helpers import rows_of


def split_in_order(path: str, folder: str, parts: int) -> list[str]:
    """Cut a Parquet file into ``parts`` files in row order, written one after another."""
    table = pq.read_table(path)
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        os.utime(name, (time.time() + i, time.time() + i))
        names.append(name)
    return names


@pytest.fixture(scope="module")
def expected(spark, sf001):
    detail = detailed_report(read_sources(spark, sf001))
    changed = ch.apply_changes(detail, ch.clean_change_feed(
        spark.read.parquet(f"{sf001}/detail_changes.parquet")))
    summary = summarize(changed)
    return {
        "detail": rows_of(changed),
        "summary": rows_of(summary),
        "top": rows_of(top_k(summary, 10)),
        "genres": rows_of(reports.genre_summary(changed)),
        "revenue": rows_of(reports.store_revenue(changed)),
    }


def test_change_stream_with_restart_equals_batch(spark, sf001, tmp_path, expected):
    feed_dir = str(tmp_path / "feed")
    staged = split_in_order(f"{sf001}/detail_changes.parquet", str(tmp_path / "staged"), 5)
    os.makedirs(feed_dir)
    maintainer = ChangeFeedMaintainer(spark, str(tmp_path / "tables"))
    maintainer.load_base(detailed_report(read_sources(spark, sf001)))
    checkpoint = str(tmp_path / "checkpoint")
    # First run sees three files, one per batch; the restart sees the rest.
    for name in staged[:3]:
        os.rename(name, os.path.join(feed_dir, os.path.basename(name)))
    maintainer.run_to_end(feed_dir, checkpoint, max_files_per_trigger=1)
    for name in staged[3:]:
        os.rename(name, os.path.join(feed_dir, os.path.basename(name)))
    restarted = ChangeFeedMaintainer(spark, str(tmp_path / "tables"))
    restarted.run_to_end(feed_dir, checkpoint, max_files_per_trigger=1)
    assert rows_of(restarted.current_detail()) == expected["detail"]
    assert rows_of(restarted.summary()) == expected["summary"]
    assert rows_of(restarted.top()) == expected["top"]
    assert rows_of(restarted.genres()) == expected["genres"]
    assert rows_of(restarted.revenue()) == expected["revenue"]
    assert restarted.quarantine().count() == ch.malformed(ch.distinct_changes(
        spark.read.parquet(f"{sf001}/detail_changes.parquet"))).count()


def test_rental_stream_equals_batch_summary(spark, sf001, tmp_path, expected):
    src = read_sources(spark, sf001)
    staged = split_in_order(f"{sf001}/rental.parquet", str(tmp_path / "staged"), 4)
    feed_dir = str(tmp_path / "rentals")
    os.makedirs(feed_dir)
    job = RentalStreamSummary(spark, str(tmp_path / "tables"), src)
    checkpoint = str(tmp_path / "checkpoint")
    for name in staged[:2]:
        os.rename(name, os.path.join(feed_dir, os.path.basename(name)))
    job.run_to_end(feed_dir, checkpoint, max_files_per_trigger=1)
    for name in staged[2:]:
        os.rename(name, os.path.join(feed_dir, os.path.basename(name)))
    again = RentalStreamSummary(spark, str(tmp_path / "tables"), src)
    got = again.run_to_end(feed_dir, checkpoint, max_files_per_trigger=1)
    assert rows_of(got) == rows_of(summarize(detailed_report(src)))


def test_replayed_batch_is_applied_once(spark, sf001, tmp_path, expected):
    feed = spark.read.parquet(f"{sf001}/detail_changes.parquet").dropDuplicates(["change_id"])
    first = feed.where("change_id % 2 = 0")
    second = feed.where("change_id % 2 = 1")
    maintainer = ChangeFeedMaintainer(spark, str(tmp_path / "tables"))
    maintainer.load_base(detailed_report(read_sources(spark, sf001)))
    maintainer.process_batch(first, 0)
    maintainer.process_batch(second, 1)
    maintainer.process_batch(second, 1)
    assert rows_of(maintainer.current_detail()) == expected["detail"]
    assert rows_of(maintainer.summary()) == expected["summary"]
    assert rows_of(maintainer.revenue()) == expected["revenue"]
    assert rows_of(maintainer.genres()) == expected["genres"]


def most_in_a_task(rows) -> int:
    return rows.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]


def test_loaded_rows_of_a_film_are_written_by_several_tasks(spark, data_dir, tmp_path):
    maintainer = ChangeFeedMaintainer(spark, str(tmp_path / "tables"), outputs=())
    maintainer.load_base(detailed_report(read_sources(spark, f"{data_dir}/sf0.001")))
    first = maintainer.store.read(maintainer.counts.name).where("film_id = 1")
    assert first.select(F.input_file_name()).distinct().count() == epochs.PIECES


def test_no_task_writes_many_loaded_rows_of_an_often_rented_film(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(epochs, "TASK_ROWS", 100)
    maintainer = ChangeFeedMaintainer(spark, str(tmp_path / "tables"), outputs=("top",))
    once = detailed_report(read_sources(spark, f"{data_dir}/sf0.001")).limit(1)
    often = once.drop("rental_id").crossJoin(spark.range(2000).withColumnRenamed("id", "rental_id"))
    maintainer.load_base(often)
    files = maintainer.store.read(maintainer.counts.name).groupBy(F.input_file_name()).count()
    assert files.agg(F.sum("count"), F.max("count") < 200).first() == (2000, True)
    assert [row["times_rented"] for row in maintainer.top().collect()] == [2000]


@pytest.mark.parametrize("output", ["summary", "top", "genres"])
def test_no_task_adds_up_many_rows_of_the_touched_films(spark, data_dir, tmp_path, monkeypatch, output):
    monkeypatch.setattr(epochs, "TASK_ROWS", 100, raising=False)
    maintainer = ChangeFeedMaintainer(spark, str(tmp_path / "tables"), outputs=(output,))
    maintainer.load_base(detailed_report(read_sources(spark, f"{data_dir}/sf0.001")))
    seen = []
    monkeypatch.setattr(change_feed, "summary_partials", lambda rows, **how: seen.append(most_in_a_task(rows)) or summary_partials(rows, **how))
    maintainer.process_batch(spark.read.parquet(f"{data_dir}/sf0.001/detail_changes.parquet").dropDuplicates(["change_id"]), 0)
    assert len(seen) == 1 and seen[0] < 250


def test_no_task_adds_up_many_rows_of_the_detail(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(epochs, "TASK_ROWS", 100, raising=False)
    maintainer = ChangeFeedMaintainer(spark, str(tmp_path / "tables"), outputs=())
    maintainer.load_base(detailed_report(read_sources(spark, f"{data_dir}/sf0.001")))
    assert most_in_a_task(maintainer.current_detail()) < 250
