"""Film buckets: partitioning stored detail rows by a hash of their film.

Stored reports are partitioned by ``film_bucket`` (a hash of film_id into a
fixed number of buckets).  Work restricted to a set of films then
reads only the partitions of their buckets: Spark prunes the other folders
before any file is opened.  The bucket ids of a film set are at most
``FILM_BUCKETS`` values, so collecting them to plan the read is bounded.
The bucket count is fixed so that data written by one run is read correctly
by any other; NULL film ids hash to a bucket like any other value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas

BUCKET_COLUMN = "film_bucket"
FILM_BUCKETS = 32

BUCKETED_DETAIL, BUCKETED_SUMMARY = (
    T.StructType([*table.fields, T.StructField(BUCKET_COLUMN, T.IntegerType())])
    for table in (schemas.DETAIL, schemas.SUMMARY))


def film_bucket(film_id: Column | str = "film_id") -> Column:
    col = F.col(film_id) if isinstance(film_id, str) else film_id
    return F.pmod(F.xxhash64(col), F.lit(FILM_BUCKETS)).cast("int")


def with_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn(BUCKET_COLUMN, film_bucket())


def bucket_ids(films: DataFrame) -> list[int]:
    """The distinct buckets of a film set (at most FILM_BUCKETS values)."""
    return sorted(r[0] for r in films.select(film_bucket().alias("b")).distinct().collect())


def count_and_buckets(films: DataFrame) -> tuple[int, list[int]]:
    """Rows of a film set and its distinct buckets, in one aggregation."""
    row = films.agg(F.count(F.lit(1)).alias("n"),
                    F.collect_set(film_bucket()).alias("b")).collect()[0]
    return int(row["n"]), sorted(row["b"])


def in_buckets(df: DataFrame, buckets: list[int] | None) -> DataFrame:
    """Rows of a bucketed table in ``buckets``, or all of them for None."""
    return df if buckets is None else df.where(F.col(BUCKET_COLUMN).isin(buckets))
