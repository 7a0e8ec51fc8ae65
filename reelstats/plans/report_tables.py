"""The stored detail and summary tables and the jobs that change them.

``ReportTables`` owns three tables in a :class:`ReportStore`:

* ``quarterly_detailed_report``: the 13-column detail of the loaded window;
* ``quarterly_summary_report``: the per-film summary of the stored detail;
* ``detail_quarantine``: joined rows kept out of the detail, with a reason.

Detail and summary are partitioned by a hash of the film.  A change rewrites only the
partitions of the films that it touches, in the detail first and then in the summary,
which is computed from the stored detail, so that it always describes what was stored.
There is no transaction across the tables: one writer is assumed, readers may briefly see
the previous summary, and :meth:`repair_summary` restores agreement after an interrupted job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators import buckets as bk
from ..operators import changes as ch
from ..operators.refresh import refresh_for_keys, rows_without_keys
from ..operators.summarize import summarize
from ..sources.catalog import Sources
from ..sources.store import ReportStore
from .detail import conform_violations, detailed_report, moment

DETAIL_TABLE = "quarterly_detailed_report"
SUMMARY_TABLE = "quarterly_summary_report"
QUARANTINE_TABLE = "detail_quarantine"
CHANGE_QUARANTINE_TABLE = "change_quarantine"

QUARANTINE_SCHEMA = T.StructType(
    list(schemas.DETAIL.fields) + [T.StructField("reason", T.StringType())])
_FILM_KEY = ["film_id"]


def lookback_window(as_of: dt.date | None, days: int = schemas.LOOKBACK_DAYS) -> tuple[dt.date, dt.date]:
    """The trailing window ending on ``as_of`` (today when None)."""
    end = as_of or dt.date.today()
    return end - dt.timedelta(days=days), end


def detail_rows_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Literal detail rows, checked against the declared detail types.

    Values are loaded with wide types and then converted; a value that does not
    fit (e.g. 32768 as SMALLINT, 100.00 as DECIMAL(4,2)) raises an error before
    anything is written, whatever the session's ANSI setting.
    """
    wide = T.StructType([
        T.StructField(f.name, T.LongType() if isinstance(f.dataType, (T.ShortType, T.IntegerType, T.LongType))
                      else T.DecimalType(38, 10) if isinstance(f.dataType, T.DecimalType)
                      else f.dataType)
        for f in schemas.DETAIL.fields
    ])
    df = spark.createDataFrame([tuple(r) for r in rows], wide)

    def fitted(field: T.StructField):
        value = F.col(field.name)
        converted = value.try_cast(field.dataType)
        refused = F.raise_error(F.lit(f"value does not fit {field.name} {field.dataType.simpleString()}"))
        return (F.when(value.isNotNull() & converted.isNull(), refused.cast(field.dataType))
                 .otherwise(converted).alias(field.name))

    return df.select(*[fitted(f) for f in schemas.DETAIL.fields])


class ReportTables:
    """Stored report tables of one deployment, rooted in a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = ReportStore(spark, root)

    # -- table management ------------------------------------------------
    def create_report_tables(self) -> None:
        """Create the detail, summary and quarantine tables unless present."""
        self.store.create(DETAIL_TABLE, bk.BUCKETED_DETAIL, [bk.BUCKET_COLUMN])
        self.store.create(SUMMARY_TABLE, bk.BUCKETED_SUMMARY, [bk.BUCKET_COLUMN])
        self.store.create(QUARANTINE_TABLE, QUARANTINE_SCHEMA)

    def drop_report_tables(self) -> None:
        for name in (DETAIL_TABLE, SUMMARY_TABLE, QUARANTINE_TABLE):
            self.store.drop(name)

    def recreate(self) -> DataFrame:
        """Drop the report tables, create them empty and list their stored columns."""
        self.drop_report_tables()
        self.create_report_tables()
        rows = []
        for name, table in (("detail", self.detail()), ("summary", self.summary())):
            held = table.count()
            rows += [(name, i, f.name, f.dataType.simpleString().upper(), held) for i, f in enumerate(table.schema, 1)]
        return self.spark.createDataFrame(
            rows, "table_name string, position int, column_name string, data_type string, stored_rows bigint")

    def detail(self, buckets: list[int] | None = None) -> DataFrame:
        """The stored detail, or only the rows of films in ``buckets``: other partitions are not read."""
        return bk.in_buckets(self.store.read(DETAIL_TABLE), buckets).select(*schemas.DETAIL_COLUMNS)

    def detail_for_films(self, films: DataFrame) -> DataFrame:
        """Stored detail rows of the films' buckets (a superset of their rows)."""
        return self.detail(bk.bucket_ids(films))

    def summary(self, buckets: list[int] | None = None) -> DataFrame:
        return bk.in_buckets(self.store.read(SUMMARY_TABLE), buckets).select(*schemas.SUMMARY_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.store.read(QUARANTINE_TABLE)

    def load_detail(self, df: DataFrame) -> DataFrame:
        """Store ``df`` as the whole detail."""
        self.store.write(DETAIL_TABLE, bk.with_bucket(df.select(*schemas.DETAIL_COLUMNS)), [bk.BUCKET_COLUMN])
        return self.detail()

    def _write_summary(self, df: DataFrame) -> DataFrame:
        self.store.write(SUMMARY_TABLE, bk.with_bucket(df.select(*schemas.SUMMARY_COLUMNS)), [bk.BUCKET_COLUMN])
        return self.summary()

    def _change_images(self, added: DataFrame, removed: DataFrame) -> None:
        """Add and remove detail rows; only the partitions of their films are rewritten."""
        buckets = bk.bucket_ids(added.select("film_id").unionByName(removed.select("film_id")))
        self._replace(DETAIL_TABLE, ch.apply_images(self.detail(buckets), added, removed), buckets)

    def _replace(self, table: str, rows: DataFrame, buckets: list[int]) -> None:
        self.store.replace_partitions(table, bk.with_bucket(rows), bk.BUCKET_COLUMN, buckets)

    # -- full reloads ----------------------------------------------------
    def quarterly_extraction(self, src: Sources, start: dt.date = schemas.DEFAULT_START,
                             end: dt.date = schemas.DEFAULT_END) -> DataFrame:
        """Replace the detail with the window's rows, then rebuild the summary.

        The limits of the report are decided per film and genre before the joins, so
        detail and quarantine are written without keeping the joined rows.  Each write
        creates its table when missing.  Running the reload again with the same inputs
        writes identical tables.
        """
        stored = self.load_detail(detailed_report(src, start, end))
        self.store.write(QUARANTINE_TABLE, conform_violations(src, start, end))
        return self._write_summary(summarize(stored))

    def rolling_extraction(self, src: Sources, as_of: dt.date | None = None,
                           days: int = schemas.LOOKBACK_DAYS) -> DataFrame:
        """The scheduled reload over the ``days`` days ending on ``as_of``."""
        start, end = lookback_window(as_of, days)
        return self.quarterly_extraction(src, start, end)

    def load_as_of(self, src: Sources, until: dt.datetime, start: dt.date = schemas.DEFAULT_START,
                   end: dt.date = schemas.DEFAULT_END) -> DataFrame:
        """A full reload from the rentals written and the payments made up to ``until``."""
        return self.quarterly_extraction(
            replace(src, rental=src.rental.where(F.col("last_update") <= moment(until)),
                    payment=src.payment.where(F.col("payment_date") <= moment(until))), start, end)

    def load_arrivals(self, src: Sources, since: dt.datetime, start: dt.date = schemas.DEFAULT_START,
                      end: dt.date = schemas.DEFAULT_END) -> DataFrame:
        """Work in the rentals written and the payments made after ``since``.

        The rows of every rental that either names are joined anew and compared with the
        stored ones, and only the difference is applied.  So a repeated or interrupted
        load adds nothing twice, and a rental whose return was corrected loses its old rows.
        """
        late = (src.rental.where(F.col("last_update") > moment(since)).select("rental_id")
                .unionByName(src.payment.where(F.col("payment_date") > moment(since)).select("rental_id")))
        touched = late.where("rental_id is not null").distinct().persist(StorageLevel.MEMORY_AND_DISK)

        def of_touched(rows: DataFrame, how: str = "left_semi") -> DataFrame:
            return rows.join(touched, "rental_id", how).select(*rows.columns)

        arrived = replace(src, rental=of_touched(src.rental), payment=of_touched(src.payment))
        stored = ch.counted(of_touched(self.detail()), "weight").withColumn("weight", -F.col("weight"))
        net = (ch.counted(detailed_report(arrived, start, end), "weight").unionByName(stored)
               .groupBy(*schemas.DETAIL_COLUMNS).agg(F.sum("weight").alias("weight"))
               .where("weight <> 0").checkpoint())
        try:
            quarantine = of_touched(self.quarantine(), "left_anti").unionByName(conform_violations(arrived, start, end))
            self.store.write(QUARANTINE_TABLE, quarantine.checkpoint())
            self._change_images(ch.replicate(net), ch.replicate(net.withColumn("weight", -F.col("weight"))))
            return self.refresh_films(net.select("film_id"))
        finally:
            touched.unpersist()

    def repair_summary(self) -> DataFrame:
        """Rebuild the whole summary from the stored detail; the detail is untouched."""
        return self._write_summary(summarize(self.detail()))

    def truncate_detail(self) -> DataFrame:
        """Empty the detail; the summary is emptied with it.  Schemas are kept."""
        self.store.truncate(DETAIL_TABLE)
        self.store.truncate(SUMMARY_TABLE)
        return self.summary()

    # -- key-scoped maintenance -----------------------------------------
    def refresh_films(self, films: DataFrame) -> DataFrame:
        """Replace the stored summary rows of ``films`` from the stored detail.

        The film set is materialised and counted once, which proves the bound
        for broadcasting it in both the anti and the semi join.  Only the summary
        partitions of their buckets are written.
        """
        films = films.select("film_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            count, buckets = bk.count_and_buckets(films)
            fresh = refresh_for_keys(self.summary(buckets), self.detail(buckets), films,
                                     _FILM_KEY, summarize, keys_rows=count)
            self._replace(SUMMARY_TABLE, fresh, buckets)
            return self.summary()
        finally:
            films.unpersist()

    def change_detail(self, clean: DataFrame) -> None:
        """Apply clean changes to the stored detail as multisets."""
        self._change_images(ch.after_images(clean), ch.before_images(clean))

    def apply_changes(self, clean: DataFrame) -> DataFrame:
        """Apply clean changes to the detail, then refresh the films they touch."""
        films = ch.affected_films(clean).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.change_detail(clean)
            return self.refresh_films(films)
        finally:
            films.unpersist()

    def apply_feed(self, feed: DataFrame, ops: Sequence[str] = ch.OPS) -> DataFrame:
        """Apply a raw change feed: malformed changes go to quarantine."""
        changes = ch.distinct_changes(feed).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.store.write(CHANGE_QUARANTINE_TABLE, ch.malformed(changes))
            return self.apply_changes(ch.only_ops(changes.where(ch.well_formed()), *ops))
        finally:
            changes.unpersist()

    def insert_rows(self, rows: DataFrame) -> DataFrame:
        """Append detail rows as given, then refresh their films."""
        rows = rows.select(*schemas.DETAIL_COLUMNS)
        self.store.append(DETAIL_TABLE, bk.with_bucket(rows))
        return self.refresh_films(rows.select("film_id"))

    def delete_films(self, films: DataFrame) -> DataFrame:
        """Delete every detail row of ``films``; NULL film ids are never deleted."""
        films = films.where(F.col("film_id").isNotNull()).select("film_id")
        buckets = bk.bucket_ids(films)
        self._replace(DETAIL_TABLE, rows_without_keys(self.detail(buckets), films, _FILM_KEY), buckets)
        self._replace(SUMMARY_TABLE, rows_without_keys(self.summary(buckets), films, _FILM_KEY), buckets)
        return self.summary()

    def update_payments(self, rental_id: int, amount) -> DataFrame:
        """Set amount_paid on every detail row of one rental, then refresh its films."""
        chosen = F.col("rental_id").eqNullSafe(F.lit(rental_id))
        films = self.detail().where(chosen).select("film_id").distinct().checkpoint()
        buckets = bk.bucket_ids(films)
        paid = F.when(chosen, F.lit(amount).cast("decimal(5,2)")).otherwise(F.col("amount_paid"))
        self._replace(DETAIL_TABLE, self.detail(buckets).withColumn("amount_paid", paid), buckets)
        return self.refresh_films(films)
