"""Readers for the source tables of the rental business.

Each table is one Parquet dataset read as ``<root>/<table>.parquet`` with its
declared schema.  Readers return plain lazy DataFrames: callers select the
columns they need and Catalyst prunes the scan and pushes filters into it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import schemas

SOURCE_TABLES = ("category", "film_category", "film", "inventory", "rental", "payment")


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, so that the same code works on HDFS, object stores and local disks."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(schemas.SOURCE_SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Sources:
    """The six source tables of the detail report, as lazy DataFrames."""

    category: DataFrame
    film_category: DataFrame
    film: DataFrame
    inventory: DataFrame
    rental: DataFrame
    payment: DataFrame


def read_sources(spark: SparkSession, root: str) -> Sources:
    return Sources(**{name: read_table(spark, root, name) for name in SOURCE_TABLES})


def stream_table(spark: SparkSession, schema: T.StructType, path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream: a folder of part files, or one Parquet file.

    A stream reads folders only, so a single file is read as its folder, cut down to its name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, place = hadoop_path(spark, path)
    if fs.getFileStatus(place).isFile():
        return reader.option("pathGlobFilter", place.getName()).parquet(place.getParent().toString())
    return reader.parquet(path)


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """The feed of row changes made to the detail report, in arrival order."""
    return read_table(spark, root, "detail_changes")
