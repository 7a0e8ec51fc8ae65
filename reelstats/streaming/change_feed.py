"""Keep the stored reports current while detail changes stream in.

The change feed is read with Structured Streaming from Parquet files, in file
order and in micro-batches of any size.  The pipeline per micro-batch:

1. ``dropDuplicates("change_id")`` in the streaming plan: a change id counts
   once even when a copy arrives in a later batch or after a restart (the seen
   ids live in the checkpointed state store).
2. ``foreachBatch``: malformed changes go to a quarantine.  The images of the others
   become detail rows with a signed count, stored by film bucket and batch beside the
   loaded detail (:class:`~reelstats.sources.epochs.EpochTable`).  A batch replayed
   after a failure replaces its own rows, so it is applied exactly once.
3. The current detail is the sum of all counts: a row with a positive sum stands in it
   so many times.  A before image can therefore cancel a row that arrives in a later
   batch, and the result does not depend on batch sizes or arrival order.
4. Only what the batch touches is recomputed, from the partitions of its films: their
   summary partials and the summary partitions that hold them.  The genre table and the
   top list are derived from these, and store revenue adds the change of the touched
   rentals to the previous batch's totals.

The stream needs no watermark: old detail rows can change at any time, and
the state is one id per change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import buckets as bk
from ..operators import changes as ch
from ..operators.ranking import top_k
from ..operators.refresh import rows_for_keys, rows_without_keys
from ..operators.summarize import finalize_summary, summary_partials
from ..plans import reports
from ..sources.catalog import stream_table
from ..sources.epochs import LOADED, EpochTable
from ..sources.store import ReportStore

DETAIL_TABLE = "stream_detail_counts"
QUARANTINE_TABLE = "stream_change_quarantine"
PARTIALS_TABLE = "stream_summary_partials"
SUMMARY_TABLE = "stream_summary"
GENRE_TABLE = "stream_genre_summary"
TOP_TABLE = "stream_top_films"
REVENUE_TABLE = "stream_store_revenue"

OUTPUTS = ("summary", "genres", "top", "revenue")


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream from a folder, or from one Parquet file path."""
    return stream_table(spark, schemas.CHANGES, path, max_files_per_trigger)


REVENUE_SCHEMA = T.StructType([
    T.StructField("store_id", T.ShortType()),
    T.StructField("rentals", T.LongType()),
    T.StructField("payments", T.LongType()),
    T.StructField("revenue_sum", T.DecimalType(25, 2)),
    T.StructField("revenue_n", T.LongType()),
    T.StructField("epoch", T.LongType()),
])


def store_totals(detail: DataFrame) -> DataFrame:
    """Additive per-store totals of the store revenue report."""
    kept = reports.one_genre_per_payment(detail)
    return kept.groupBy("store_id").agg(
        F.count_distinct("rental_id").cast("bigint").alias("rentals"),
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.sum("amount_paid").cast("decimal(25,2)").alias("revenue_sum"),
        F.count("amount_paid").cast("bigint").alias("revenue_n"),
    )


def add_store_totals(left: DataFrame, right: DataFrame, sign: int = 1) -> DataFrame:
    """left + sign * right, store by store (a NULL store is a store)."""
    cols = ("rentals", "payments", "revenue_sum", "revenue_n")
    both = (left.select("store_id", *cols)
            .unionByName(right.select("store_id", *[(F.col(c) * sign).alias(c) for c in cols])))
    return both.groupBy("store_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(REVENUE_SCHEMA[c].dataType).alias(c) for c in cols])


def finalize_store_totals(totals: DataFrame) -> DataFrame:
    """The store revenue report from totals; stores left with no payment disappear."""
    return totals.where(F.col("payments") > 0).select(
        F.col("store_id").cast("smallint"),
        F.col("rentals").cast("bigint"),
        F.col("payments").cast("bigint"),
        F.when(F.col("revenue_n") > 0, F.col("revenue_sum")).cast("decimal(15,2)").alias("revenue"),
    )


class ChangeFeedMaintainer:
    """Applies a streamed change feed to the stored detail and keeps reports current."""

    def __init__(self, spark: SparkSession, root: str, outputs: Sequence[str] = OUTPUTS,
                 top_k_size: int = 10):
        self.spark = spark
        self.store = ReportStore(spark, root)
        self.outputs = tuple(outputs)
        self.k = top_k_size
        counted = T.StructType([*schemas.DETAIL.fields, T.StructField("weight", T.LongType())])
        self.counts = EpochTable(self.store, DETAIL_TABLE, counted, ["weight"])
        self.store.create(QUARANTINE_TABLE, T.StructType([
            *schemas.CHANGES.fields, T.StructField("reason", T.StringType()), T.StructField("epoch", T.LongType())]), ["epoch"])

    # -- setup -----------------------------------------------------------
    def load_base(self, detail: DataFrame) -> None:
        """Store the loaded detail and the reports computed from it."""
        self.counts.load(detail.withColumn("weight", F.lit(1).cast("bigint")))
        if self._uses_partials():
            partials = summary_partials(self.current_detail())
            self.store.write(PARTIALS_TABLE, bk.with_bucket(partials), [bk.BUCKET_COLUMN])
            self._publish(None)
        if "revenue" in self.outputs:
            totals = store_totals(self.current_detail()).withColumn("epoch", F.lit(LOADED).cast("bigint"))
            self.store.write(REVENUE_TABLE, totals, ["epoch"])

    def _uses_partials(self) -> bool:
        return any(o in self.outputs for o in ("summary", "top", "genres"))

    def _publish(self, buckets: list[int] | None) -> None:
        """Write the summary of some film buckets, or all, and the top list and genre table."""
        partials = self.store.read(PARTIALS_TABLE)
        if "summary" in self.outputs or "top" in self.outputs:
            fresh = bk.with_bucket(finalize_summary(bk.in_buckets(partials, buckets)))
            if buckets is None:
                self.store.write(SUMMARY_TABLE, fresh, [bk.BUCKET_COLUMN])
            else:
                self.store.replace_partitions(SUMMARY_TABLE, fresh, bk.BUCKET_COLUMN, buckets)
            if "top" in self.outputs:
                self.store.write(TOP_TABLE, top_k(self.summary(), self.k))
        if "genres" in self.outputs:
            self.store.write(GENRE_TABLE, reports.genre_summary_from_partials(partials))

    # -- reads -----------------------------------------------------------
    def current_detail(self) -> DataFrame:
        """The stored detail: the loaded rows with every change applied."""
        return ch.replicate(self.counts.totals(self.counts.spread(self.counts.read())))

    def summary(self) -> DataFrame:
        return self.store.read(SUMMARY_TABLE).select(*schemas.SUMMARY_COLUMNS)

    def genres(self) -> DataFrame:
        return self.store.read(GENRE_TABLE)

    def top(self) -> DataFrame:
        return self.store.read(TOP_TABLE)

    def revenue(self) -> DataFrame:
        """Revenue per store as of the last applied batch."""
        return finalize_store_totals(self._revenue_before(None))

    def _revenue_before(self, epoch: int | None) -> DataFrame:
        """Store totals as the last batch before ``epoch``, or the last of all, left them."""
        stored = [int(part["epoch"]) for part in self.store.partitions(REVENUE_TABLE)]
        latest = max((e for e in stored if epoch is None or e < epoch), default=LOADED)
        return self.store.read(REVENUE_TABLE).where(F.col("epoch") == F.lit(latest)).drop("epoch")

    def quarantine(self) -> DataFrame:
        return self.store.read(QUARANTINE_TABLE)

    def compact_detail(self) -> DataFrame:
        """Store the current detail as a plain table."""
        return self.store.write("stream_detail", self.current_detail())

    # -- per batch -------------------------------------------------------
    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            bad = batch.where(~ch.well_formed()).withColumn("reason", F.lit("malformed_change"))
            self.store.overwrite_partitions(QUARANTINE_TABLE, bad.withColumn("epoch", F.lit(epoch).cast("bigint")))
            self.counts.merge(before=epoch)
            images = self.counts.totals(ch.signed_images(batch.where(ch.well_formed()))).persist()
            try:
                self.counts.write(images, epoch)
                if self._uses_partials():
                    self._refresh_partials(images)
                if "revenue" in self.outputs:
                    self._refresh_revenue(images, epoch)
            finally:
                images.unpersist()
        finally:
            batch.unpersist()

    def _refresh_partials(self, images: DataFrame) -> None:
        """Recompute the partials of the touched films, reading and writing only their buckets."""
        films = images.select("film_id").distinct().persist()
        try:
            n, buckets = bk.count_and_buckets(films)
            touched = rows_for_keys(self.counts.read(buckets), films, ["film_id"], n)
            current = self.counts.totals(self.counts.spread(touched)).where("weight > 0")
            kept = rows_without_keys(bk.in_buckets(self.store.read(PARTIALS_TABLE), buckets).drop(bk.BUCKET_COLUMN),
                                     films, ["film_id"], n)
            partials = kept.unionByName(summary_partials(current, weight=F.col("weight")))
            self.store.replace_partitions(PARTIALS_TABLE, bk.with_bucket(partials), bk.BUCKET_COLUMN, buckets)
            self._publish(buckets)
        finally:
            films.unpersist()

    def _refresh_revenue(self, images: DataFrame, epoch: int) -> None:
        """Previous store totals plus this batch's change on the rentals it touches.

        Keeping one genre per (rental, film) never crosses rentals, and each
        rental adds 0 or 1 to a store's distinct rentals, so store totals are
        sums over rentals and only the touched rentals need recomputing, before
        and after this batch.  The result is written as the partition of this epoch,
        computed from the previous epoch's partition, so a replayed batch writes the same rows again.
        """
        rentals = images.select("rental_id").distinct().persist()
        earlier = F.when(F.col("last") < F.lit(epoch), F.col("weight")).otherwise(0)
        rows = (self.counts.spread(rows_for_keys(self.counts.read(), rentals, ["rental_id"])).groupBy(*schemas.DETAIL_COLUMNS)
                .agg(F.sum(earlier).alias("before"), F.sum("weight").alias("after")).persist())
        try:
            before, after = (store_totals(ch.replicate(rows, when)) for when in ("before", "after"))
            totals = add_store_totals(add_store_totals(self._revenue_before(epoch), after), before, sign=-1)
            self.store.overwrite_partitions(REVENUE_TABLE, totals.withColumn("epoch", F.lit(epoch).cast("bigint")))
        finally:
            rows.unpersist()
            rentals.unpersist()

    # -- the stream ------------------------------------------------------
    def start(self, feed_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
              available_now: bool = True) -> StreamingQuery:
        stream = read_change_stream(self.spark, feed_path, max_files_per_trigger)
        deduped = stream.dropDuplicates(["change_id"])
        writer = (deduped.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def run_to_end(self, feed_path: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
        """Process everything available now, then stop."""
        query = self.start(feed_path, checkpoint, max_files_per_trigger)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
