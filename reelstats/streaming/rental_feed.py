"""Build a window's summary from rentals arriving as a stream.

Rentals stream in from Parquet files; the catalogue and payments are tables.  Each
micro-batch is joined by the very plan of the batch report, so a copy that is rented far
more than others is spread over many tasks.  Its additive summary partials are stored by
film bucket and batch, and the summary partitions of the films in the batch are computed
anew from them.  A batch that runs again after a failure replaces its own partials.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import buckets as bk
from ..operators.summarize import PARTIAL_COLUMNS, finalize_summary, summary_partials
from ..plans.detail import detailed_report
from ..sources.catalog import Sources, stream_table
from ..sources.epochs import EpochTable
from ..sources.store import ReportStore

SUMMARY_TABLE = "streamed_rental_summary"
PARTIALS_TABLE = "streamed_rental_partials"


def read_rental_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, schemas.RENTAL, path, max_files_per_trigger)


def batch_detail(rentals: DataFrame, src: Sources, start: dt.date, end: dt.date) -> DataFrame:
    """Detail rows of some rentals; payments outside their range of ids are not read."""
    lo, hi = rentals.agg(F.min("rental_id"), F.max("rental_id")).first()
    return detailed_report(replace(src, rental=rentals, payment=src.payment.where(F.col("rental_id").between(lo, hi))), start, end)


class RentalStreamSummary:
    """Maintains the stored summary of a window from a rental stream."""

    def __init__(self, spark: SparkSession, root: str, src: Sources,
                 start: dt.date = schemas.DEFAULT_START, end: dt.date = schemas.DEFAULT_END):
        self.spark = spark
        self.store = ReportStore(spark, root)
        self.src = src
        self.start_day, self.end_day = start, end
        self.store.create(SUMMARY_TABLE, bk.BUCKETED_SUMMARY, [bk.BUCKET_COLUMN])
        sums = (*PARTIAL_COLUMNS, "detail_rows")
        empty = summary_partials(spark.createDataFrame([], schemas.DETAIL))
        self.partials = EpochTable(self.store, PARTIALS_TABLE, empty.schema, sums)

    def summary(self) -> DataFrame:
        return self.store.read(SUMMARY_TABLE).select(*schemas.SUMMARY_COLUMNS)

    def process_batch(self, rentals: DataFrame, epoch: int) -> None:
        rentals = rentals.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.partials.merge(before=epoch)
            fresh = summary_partials(batch_detail(rentals, self.src, self.start_day, self.end_day)).checkpoint()
            self.partials.write(fresh, epoch)
            buckets = bk.bucket_ids(fresh)
            totals = self.partials.totals(self.partials.read(buckets))
            self.store.replace_partitions(SUMMARY_TABLE, bk.with_bucket(finalize_summary(totals)), bk.BUCKET_COLUMN, buckets)
        finally:
            rentals.unpersist()

    def start(self, rental_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
              available_now: bool = True) -> StreamingQuery:
        rentals = read_rental_stream(self.spark, rental_path, max_files_per_trigger)
        writer = rentals.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def run_to_end(self, rental_path: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
        query = self.start(rental_path, checkpoint, max_files_per_trigger)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return self.summary()
