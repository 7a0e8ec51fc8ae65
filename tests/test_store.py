"""Stored tables: drops delete, partitions are replaced alone; quarantines hold the counted rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.operators.buckets import bucket_ids
from reelstats.plans import audits
from reelstats.sources.catalog import read_changes, read_sources
from reelstats.sources.epochs import LOADED, EpochTable
from reelstats.sources.store import ReportStore


def test_dropped_and_truncated_tables_leave_no_data(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path / "tables"))
    store.write("t", spark.range(3).withColumn("x", F.lit("a")), ["x"])
    emptied = store.truncate("t")
    assert emptied.count() == 0 and emptied.columns == ["id", "x"]
    store.write("t", spark.range(2))  # other columns than before
    assert store.read("t").count() == 2
    store.drop("t")
    store.drop("t")
    assert not store.exists("t") and os.listdir(tmp_path / "tables") == []


def test_only_the_named_partitions_are_written(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path / "tables"))
    rows = spark.range(12).select("id", (F.col("id") % 4).cast("int").alias("b"))
    stored = store.write("t", rows, ["b"])
    files = {b: os.listdir(tmp_path / "tables" / "t" / f"b={b}") for b in range(4)}
    # computed from the table itself: partition 1 keeps one row, partition 2 none
    assert store.replace_partitions("t", stored.where("b in (1, 2) and id = 5"), "b", [1, 2]) == [2]
    assert sorted((r.id, r.b) for r in store.read("t").collect()) == [(0, 0), (3, 3), (4, 0), (5, 1), (7, 3), (8, 0), (11, 3)]
    assert not (tmp_path / "tables" / "t" / "b=2").exists()
    assert all(os.listdir(tmp_path / "tables" / "t" / f"b={b}") == files[b] for b in (0, 3))


def test_epochs_add_up_merge_and_replay(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("reelstats.sources.epochs.MERGE", 3)
    store = ReportStore(spark, str(tmp_path / "tables"))
    table = EpochTable(store, "t", T.StructType.fromDDL("film_id long, n long"), ["n"])
    table.write(spark.createDataFrame([(1, 100), (2, 200)], "film_id long, n long"), LOADED)
    for epoch in range(14):
        table.merge(before=epoch)
        for _ in range(1 + (epoch % 5 == 3)):  # some batches run twice
            table.write(spark.createDataFrame([(1, 1), (3, epoch % 2 * 2 - 1)], "film_id long, n long"), epoch)
    totals = {r.film_id: r.n for r in table.totals(table.read()).collect()}
    assert totals == {1: 114, 2: 200, 3: 0}
    assert max(map(len, table._parts().values())) <= 7
    assert {r.film_id for r in table.read(bucket_ids(spark.createDataFrame([(2,)], "film_id long"))).collect()} == {2}


def test_source_quarantine_holds_the_counted_rows(spark, sf001, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    counts = {(r.table_name, r.rule): r.bad_rows for r in audits.validate_sources(
        spark, store, read_sources(spark, sf001), read_changes(spark, sf001)).collect()}
    assert len(counts) == len(audits.SOURCE_RULES)
    stored = store.read(audits.QUARANTINE_TABLE)
    per_rule = {(r.table_name, r.rule): r["count"] for r in stored.groupBy("table_name", "rule").count().collect()}
    assert {k: v for k, v in counts.items() if v} == per_rule
    assert counts[("payment", "null_rental")] > 0 and counts[("rental", "not_returned")] > 0
