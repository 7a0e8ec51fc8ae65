"""Declared schemas and fixed business constants of the rental reports.

Every table is read with an explicit schema so that a drifted file fails fast
instead of silently changing types.  The report layouts keep the declared
column order, because report rows are appended by position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Default reporting window: returns from 2005-05-24 00:00:00 to 2005-08-23 00:00:00.
DEFAULT_START = dt.date(2005, 5, 24)
DEFAULT_END = dt.date(2005, 8, 23)
# When the stored reports were last loaded, for the incremental load.
DEFAULT_LAST_LOAD = dt.datetime(2005, 8, 23)
# Length of the trailing window of the scheduled reload, in days.
LOOKBACK_DAYS = 90
# Default "as of" day of the scheduled reload when none is given explicitly in tests.
DEFAULT_AS_OF = dt.date(2005, 8, 22)

# The film ratings the detail report accepts, compared exactly (case and blanks matter).
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
# Declared text limits of the detail report, in characters.
TITLE_MAX_CHARS = 255
GENRE_MAX_CHARS = 25

# Reasons a joined row is kept out of the detail report.
REASON_TITLE = "title_too_long"
REASON_GENRE = "genre_name_too_long"
REASON_RATING = "rating_unknown"

_NTZ = T.TimestampNTZType()

CATEGORY = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("last_update", _NTZ),
])

FILM = T.StructType([
    T.StructField("film_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("rental_duration", T.ShortType()),
    T.StructField("rental_rate", T.DecimalType(4, 2)),
    T.StructField("length", T.ShortType()),
    T.StructField("replacement_cost", T.DecimalType(5, 2)),
    T.StructField("rating", T.StringType()),
    T.StructField("special_features", T.ArrayType(T.StringType())),
    T.StructField("last_update", _NTZ),
])

FILM_CATEGORY = T.StructType([
    T.StructField("film_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("last_update", _NTZ),
])

INVENTORY = T.StructType([
    T.StructField("inventory_id", T.LongType()),
    T.StructField("film_id", T.LongType()),
    T.StructField("store_id", T.ShortType()),
    T.StructField("last_update", _NTZ),
])

RENTAL = T.StructType([
    T.StructField("rental_id", T.LongType()),
    T.StructField("rental_date", _NTZ),
    T.StructField("inventory_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("return_date", _NTZ),
    T.StructField("staff_id", T.ShortType()),
    T.StructField("last_update", _NTZ),
])

PAYMENT = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("staff_id", T.ShortType()),
    T.StructField("rental_id", T.LongType()),
    T.StructField("amount", T.DecimalType(5, 2)),
    T.StructField("payment_date", _NTZ),
])

DETAIL = T.StructType([
    T.StructField("rental_id", T.LongType()),
    T.StructField("store_id", T.ShortType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("film_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genre_name", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("length", T.ShortType()),
    T.StructField("rating", T.StringType()),
    T.StructField("rental_rate", T.DecimalType(4, 2)),
    T.StructField("amount_paid", T.DecimalType(5, 2)),
    T.StructField("rental_duration", T.ShortType()),
    T.StructField("days_rented", T.ShortType()),
])
DETAIL_COLUMNS = tuple(DETAIL.fieldNames())

CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("change_ts", _NTZ),
    T.StructField("op", T.StringType()),
    T.StructField("before", DETAIL),
    T.StructField("after", DETAIL),
])

SUMMARY = T.StructType([
    T.StructField("film_id", T.LongType()),
    T.StructField("genre_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("rental_duration", T.ShortType()),
    T.StructField("times_rented", T.IntegerType()),
    T.StructField("times_returned_late", T.IntegerType()),
    T.StructField("average_days_rented", T.DecimalType(10, 0)),
    T.StructField("average_days_returned_late", T.DecimalType(10, 0)),
    T.StructField("percentage_returned_late", T.DecimalType(5, 2)),
])
SUMMARY_COLUMNS = tuple(SUMMARY.fieldNames())
# The summary is one row per these four columns.
SUMMARY_KEYS = ("film_id", "title", "genre_name", "rental_duration")

SOURCE_SCHEMAS = {
    "category": CATEGORY,
    "film": FILM,
    "film_category": FILM_CATEGORY,
    "inventory": INVENTORY,
    "rental": RENTAL,
    "payment": PAYMENT,
    "detail_changes": CHANGES,
}
