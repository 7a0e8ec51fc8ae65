"""Runnable jobs: each takes a session and the folder holding the source tables.

Every job reads the whole source tables from ``root`` (one Parquet dataset per
table), runs one report or maintenance step with the default parameters of the
quarterly report (returns from 2005-05-24 to 2005-08-23) and returns a
DataFrame.  Jobs that store tables do so in a fresh folder inside the
cluster's shared checkpoint folder (``spark.checkpoint.dir``) and return what
they read back from storage.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas
from .functions.days import days_between, register_sql_function
from .operators import changes as ch
from .plans import analysis, audits, customers, history, reports, stock
from .plans.detail import conform_violations, conforming, detail_with_violations
from .plans.detail import detailed_report as build_detail
from .plans.detail import film_genres as build_film_genres
from .plans.report_tables import ReportTables, detail_rows_df
from .session import job_folder
from .sources.catalog import read_changes, read_sources, table_path
from .sources.store import ReportStore
from .streaming.change_feed import ChangeFeedMaintainer
from .streaming.rental_feed import RentalStreamSummary

# Default parameters of the jobs.
LOOKUP_FILM_ID = 1
REFRESH_FILM_IDS = (1,)
DELETE_FILM_IDS = (1,)
HISTORY_FIRST_DAY = dt.date(2005, 8, 1)
HISTORY_LAST_DAY = dt.date(2005, 8, 31)
OUTSTANDING_AS_OF = dt.datetime(2005, 8, 23)
CORRECTED_AMOUNT = Decimal("0.99")
# The row appended by hand in the manual check of the report: three days over
# its rental duration but paid below the rate, so it does not count as late.
MANUAL_DETAIL_ROW = (9999, 2, 5, 1000, "Zorro Ark", "Comedy", 2006, 50, "NC-17",
                     Decimal("7.99"), Decimal("4.99"), 3, 6)


def _detail(spark: SparkSession, root: str) -> DataFrame:
    return build_detail(read_sources(spark, root))


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.summary_report(_detail(spark, root))


def _loaded_tables(spark: SparkSession, root: str, job: str) -> ReportTables:
    tables = ReportTables(spark, job_folder(spark, job))
    tables.quarterly_extraction(read_sources(spark, root))
    return tables


def _clean_feed(spark: SparkSession, root: str) -> DataFrame:
    return ch.clean_change_feed(read_changes(spark, root))


def _film_ids(spark: SparkSession, ids) -> DataFrame:
    return spark.createDataFrame([(i,) for i in ids], "film_id bigint")


# -- detail and summary --------------------------------------------------------
def detailed_report(spark: SparkSession, root: str) -> DataFrame:
    """The detail report; rows that break its limits go to a quarantine table of the run."""
    store = ReportStore(spark, job_folder(spark, "detailed_report"))
    store.write("detail_quarantine", conform_violations(read_sources(spark, root)))
    return _detail(spark, root)


def summary_report(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root)


def top_films(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_films(_summary(spark, root))


def lookup_film(spark: SparkSession, root: str) -> DataFrame:
    return reports.lookup_film(_detail(spark, root), LOOKUP_FILM_ID)


def summary_for_film(spark: SparkSession, root: str) -> DataFrame:
    return reports.summary_for_film(_detail(spark, root), LOOKUP_FILM_ID)


def conform_detail_schema(spark: SparkSession, root: str) -> DataFrame:
    """Joined rows breaking the declared limits; written to a quarantine table."""
    store = ReportStore(spark, job_folder(spark, "conform_detail_schema"))
    return store.write("detail_quarantine", conform_violations(read_sources(spark, root)))


def film_genres(spark: SparkSession, root: str) -> DataFrame:
    return build_film_genres(read_sources(spark, root))


def rented_days_elapsed(spark: SparkSession, root: str) -> DataFrame:
    rental = read_sources(spark, root).rental
    return rental.select("rental_id", days_between(F.col("rental_date"), F.col("return_date"))
                         .alias("days_rented"))


def rented_days_sql_function(spark: SparkSession, root: str) -> DataFrame:
    name = register_sql_function(spark)
    register_sql_function(spark)
    read_sources(spark, root).rental.createOrReplaceTempView("_rented_days_rentals")
    return spark.sql(f"SELECT rental_id, {name}(return_date - rental_date) AS days_rented FROM _rented_days_rentals")


# -- reports over the detail ---------------------------------------------------
def genre_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.genre_summary(_detail(spark, root))


def store_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_revenue(_detail(spark, root))


def rentals_by_rating_and_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.rentals_by_rating_and_rate(_detail(spark, root))


def late_flag_disagreement(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_flag_disagreement(_detail(spark, root))


def late_returns(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_returns(_detail(spark, root))


def overdue_fee_shortfall(spark: SparkSession, root: str) -> DataFrame:
    return reports.overdue_fee_shortfall(_detail(spark, root))


def days_rented_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.days_rented_histogram(_detail(spark, root))


def store_film_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_film_summary(_detail(spark, root))


def top_films_by_store(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_films_by_store(reports.store_film_summary(_detail(spark, root)))


def top_films_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_films_per_genre(_summary(spark, root))


def film_popularity_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reports.film_popularity_ranking(_summary(spark, root))


def early_but_late_films(spark: SparkSession, root: str) -> DataFrame:
    return reports.early_but_late_films(_summary(spark, root))


def popularity_lateness_correlation(spark: SparkSession, root: str) -> DataFrame:
    return analysis.popularity_lateness_correlation(_summary(spark, root))


def popularity_lateness_fit(spark: SparkSession, root: str) -> DataFrame:
    return analysis.popularity_lateness_fit(_summary(spark, root))


def rating_and_rate_effect(spark: SparkSession, root: str) -> DataFrame:
    return analysis.rating_and_rate_effect(_detail(spark, root))


def approx_top_films(spark: SparkSession, root: str) -> DataFrame:
    return analysis.approx_top_films(_detail(spark, root))


def approx_days_rented_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analysis.approx_days_rented_quantiles(_detail(spark, root))


def approx_distinct_renters_per_film(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    rows = conforming(detail_with_violations(src, rental_extra=("customer_id",)))
    return analysis.approx_distinct_renters(rows.select("film_id", "customer_id"))


# -- audits --------------------------------------------------------------------
def multi_payment_rentals(spark: SparkSession, root: str) -> DataFrame:
    return audits.multi_payment_rentals(read_sources(spark, root).payment)


def unpaid_returned_rentals(spark: SparkSession, root: str) -> DataFrame:
    return audits.unpaid_returned_rentals(read_sources(spark, root))


def uncategorised_rented_films(spark: SparkSession, root: str) -> DataFrame:
    return audits.uncategorised_rented_films(read_sources(spark, root))


def outstanding_rentals(spark: SparkSession, root: str) -> DataFrame:
    return audits.outstanding_rentals(read_sources(spark, root), OUTSTANDING_AS_OF)


def copy_shortages(spark: SparkSession, root: str) -> DataFrame:
    """Which sought-after films ran out, per store, and for how long."""
    return stock.copy_shortages(read_sources(spark, root))


def return_time_curve(spark: SparkSession, root: str) -> DataFrame:
    """The share of rentals still out after each number of days, by allowed duration."""
    return stock.return_time_curve(read_sources(spark, root), OUTSTANDING_AS_OF)


def overdue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How likely each rental now out is to come back overdue."""
    return stock.overdue_forecast(read_sources(spark, root), OUTSTANDING_AS_OF)


def films_rented_together(spark: SparkSession, root: str) -> DataFrame:
    """For each film, the ten others that share its customers most."""
    return customers.films_rented_together(read_sources(spark, root))


def validate_sources(spark: SparkSession, root: str) -> DataFrame:
    store = ReportStore(spark, job_folder(spark, "validate_sources"))
    return audits.validate_sources(spark, store, read_sources(spark, root), read_changes(spark, root))


# -- reloads and histories -----------------------------------------------------
def quarterly_extraction(spark: SparkSession, root: str) -> DataFrame:
    tables = ReportTables(spark, job_folder(spark, "quarterly_extraction"))
    return tables.quarterly_extraction(read_sources(spark, root))


def incremental_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Load the reports as of the last load, work in what came later, and show what each film gained."""
    tables = ReportTables(spark, job_folder(spark, "incremental_extraction"))
    src = read_sources(spark, root)
    before = tables.load_as_of(src, schemas.DEFAULT_LAST_LOAD).checkpoint()
    return reports.with_earlier_rentals(tables.load_arrivals(src, schemas.DEFAULT_LAST_LOAD), before)


def rolling_extraction(spark: SparkSession, root: str) -> DataFrame:
    tables = ReportTables(spark, job_folder(spark, "rolling_extraction"))
    return tables.rolling_extraction(read_sources(spark, root), schemas.DEFAULT_AS_OF)


def quarterly_backfill(spark: SparkSession, root: str) -> DataFrame:
    store = ReportStore(spark, job_folder(spark, "quarterly_backfill"))
    return history.quarterly_backfill(store, read_sources(spark, root))


def quarter_over_quarter_change(spark: SparkSession, root: str) -> DataFrame:
    store = ReportStore(spark, job_folder(spark, "quarter_over_quarter_change"))
    stored = history.quarterly_backfill(store, read_sources(spark, root))
    return history.quarter_over_quarter(stored)


def rolling_extraction_history(spark: SparkSession, root: str) -> DataFrame:
    store = ReportStore(spark, job_folder(spark, "rolling_extraction_history"))
    return history.rolling_extraction_history(store, read_sources(spark, root),
                                              HISTORY_FIRST_DAY, HISTORY_LAST_DAY)


def top_films_history(spark: SparkSession, root: str) -> DataFrame:
    store = ReportStore(spark, job_folder(spark, "top_films_history"))
    daily = history.rolling_extraction_history(store, read_sources(spark, root),
                                               HISTORY_FIRST_DAY, HISTORY_LAST_DAY)
    return history.top_films_history(store, daily, HISTORY_FIRST_DAY, HISTORY_LAST_DAY)


# -- maintenance of the stored tables -------------------------------------------
def affected_films(spark: SparkSession, root: str) -> DataFrame:
    return ch.affected_films(_clean_feed(spark, root))


def clean_change_feed(spark: SparkSession, root: str) -> DataFrame:
    return _clean_feed(spark, root)


def apply_detail_changes(spark: SparkSession, root: str) -> DataFrame:
    """The changed detail, stored as the detail table's change log."""
    tables = _loaded_tables(spark, root, "apply_detail_changes")
    tables.change_detail(_clean_feed(spark, root))
    return tables.detail()


def _maintained(spark: SparkSession, root: str, job: str, ops=ch.OPS) -> DataFrame:
    tables = _loaded_tables(spark, root, job)
    return tables.apply_feed(read_changes(spark, root), ops)


def summary_after_changes(spark: SparkSession, root: str) -> DataFrame:
    return _maintained(spark, root, "summary_after_changes")


def _changed_tables(spark: SparkSession, root: str, job: str) -> ReportTables:
    tables = _loaded_tables(spark, root, job)
    tables.apply_feed(read_changes(spark, root))
    return tables


def stored_top_films(spark: SparkSession, root: str) -> DataFrame:
    """The ten most rented films of the stored summary, after all changes of the feed."""
    return reports.top_films(_changed_tables(spark, root, "stored_top_films").summary())


def stored_film_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One film's rows of the stored detail, after all changes of the feed; only its bucket is read."""
    tables = _changed_tables(spark, root, "stored_film_lookup")
    return reports.lookup_film(tables.detail_for_films(_film_ids(spark, (LOOKUP_FILM_ID,))), LOOKUP_FILM_ID)


def recreate_report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Drop both report tables and create them anew, empty."""
    return _loaded_tables(spark, root, "recreate_report_tables").recreate()


def store_revenue_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Rentals, payments and revenue of each store in every quarter with returns."""
    return history.store_revenue_by_quarter(read_sources(spark, root))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """How many payments reach the detail report, and why the others do not."""
    return audits.payment_reconciliation(read_sources(spark, root))


def summary_after_insert(spark: SparkSession, root: str) -> DataFrame:
    return _maintained(spark, root, "summary_after_insert", ("INSERT",))


def summary_after_update(spark: SparkSession, root: str) -> DataFrame:
    return _maintained(spark, root, "summary_after_update", ("UPDATE",))


def summary_after_delete(spark: SparkSession, root: str) -> DataFrame:
    return _maintained(spark, root, "summary_after_delete", ("DELETE",))


def refresh_summary_films(spark: SparkSession, root: str) -> DataFrame:
    """Change the stored detail without refreshing, then refresh the chosen films."""
    tables = _loaded_tables(spark, root, "refresh_summary_films")
    tables.change_detail(_clean_feed(spark, root))
    return tables.refresh_films(_film_ids(spark, REFRESH_FILM_IDS))


def repair_summary(spark: SparkSession, root: str) -> DataFrame:
    """Leave the summary stale after changing the detail, then rebuild it whole."""
    tables = _loaded_tables(spark, root, "repair_summary")
    tables.change_detail(_clean_feed(spark, root))
    return tables.repair_summary()


def insert_detail_values(spark: SparkSession, root: str) -> DataFrame:
    tables = _loaded_tables(spark, root, "insert_detail_values")
    return tables.insert_rows(detail_rows_df(spark, [MANUAL_DETAIL_ROW]))


def delete_detail_for_films(spark: SparkSession, root: str) -> DataFrame:
    tables = _loaded_tables(spark, root, "delete_detail_for_films")
    return tables.delete_films(_film_ids(spark, DELETE_FILM_IDS))


def update_detail_payments(spark: SparkSession, root: str) -> DataFrame:
    tables = _loaded_tables(spark, root, "update_detail_payments")
    first = tables.detail().agg(F.min("rental_id").alias("r")).collect()[0]["r"]
    if first is None:
        return tables.summary()
    return tables.update_payments(first, CORRECTED_AMOUNT)


def truncate_detail_cascade(spark: SparkSession, root: str) -> DataFrame:
    tables = _loaded_tables(spark, root, "truncate_detail_cascade")
    return tables.truncate_detail()


def summary_drift_check(spark: SparkSession, root: str) -> DataFrame:
    detail = _detail(spark, root)
    before = reports.summary_report(detail)
    after = reports.summary_report(ch.apply_changes(detail, _clean_feed(spark, root)))
    return reports.summary_drift(before, after)


def summary_change_history(spark: SparkSession, root: str) -> DataFrame:
    """The summary rows that each day of detail changes added, changed or removed."""
    return history.summary_change_history(_detail(spark, root), _clean_feed(spark, root))


# -- streaming -------------------------------------------------------------------
def _stream_changes(spark: SparkSession, root: str, job: str, outputs) -> ChangeFeedMaintainer:
    folder = job_folder(spark, job)
    maintainer = ChangeFeedMaintainer(spark, f"{folder}/tables", outputs=outputs)
    maintainer.load_base(_detail(spark, root))
    maintainer.run_to_end(table_path(root, "detail_changes"), f"{folder}/checkpoint")
    return maintainer


def streaming_summary(spark: SparkSession, root: str) -> DataFrame:
    return _stream_changes(spark, root, "streaming_summary", ("summary",)).summary()


def streaming_detail_apply(spark: SparkSession, root: str) -> DataFrame:
    return _stream_changes(spark, root, "streaming_detail_apply", ()).compact_detail()


def streaming_detail_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The malformed changes that the stream set aside, with the batch that brought each, to mend and replay."""
    return _stream_changes(spark, root, "streaming_detail_quarantine", ()).quarantine()


def streaming_top_films(spark: SparkSession, root: str) -> DataFrame:
    return _stream_changes(spark, root, "streaming_top_films", ("top",)).top()


def streaming_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _stream_changes(spark, root, "streaming_store_revenue", ("revenue",)).revenue()


def streaming_genre_summary(spark: SparkSession, root: str) -> DataFrame:
    return _stream_changes(spark, root, "streaming_genre_summary", ("genres",)).genres()


def streaming_rental_summary(spark: SparkSession, root: str) -> DataFrame:
    folder = job_folder(spark, "streaming_rental_summary")
    job = RentalStreamSummary(spark, f"{folder}/tables", read_sources(spark, root))
    return job.run_to_end(table_path(root, "rental"), f"{folder}/checkpoint")

