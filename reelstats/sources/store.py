"""Stored report tables: managed Spark tables in a database of their own.

``ReportStore(spark, root)`` is a database whose tables lie below the folder ``root``.
Spark's catalog does the rest: dropping a table deletes its data, and a partition is
replaced by overwriting it, which leaves all others as they are.  A partition is written
aside and moved into place when the write succeeds, so it may be computed from the very
table that it belongs to.

Rows read from a table must be used before the table changes; ``checkpoint()`` those that
are needed for longer.  A catalog that outlives the session (a Hive metastore) is needed
to find the tables again in a later one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: A table option: overwriting rows replaces only the partitions that they belong to.
REPLACE_PARTITIONS = {"partitionOverwriteMode": "dynamic"}


class ReportStore:
    """The stored tables below one folder (detail, summary, quarantine, ...)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = f"reelstats_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        location = self.root.replace("'", "\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{location}'")

    def _name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def create(self, table: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
        """Create the table empty with ``schema`` unless it exists already."""
        if not self.exists(table):
            self.write(table, self.spark.createDataFrame([], schema), partition_by)

    def write(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table, whatever its columns were, with ``df``; return the stored rows.

        ``df`` must not read the table itself.  Rows are gathered by the partition columns
        first, so that not every task writes a file into every partition.
        """
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        df.write.mode("overwrite").options(**REPLACE_PARTITIONS).partitionBy(*partition_by).saveAsTable(self._name(table))
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        if not self.exists(table):
            raise FileNotFoundError(f"report table {table!r} does not exist under {self.root}")
        self.spark.catalog.refreshTable(self._name(table))  # a stream writes through a session of its own
        return self.spark.table(self._name(table))

    def _columns(self, table: str) -> list[str]:
        return self.spark.table(self._name(table)).columns  # without a refresh, which would empty caches of its rows

    def append(self, table: str, df: DataFrame) -> None:
        df.select(self._columns(table)).write.insertInto(self._name(table))

    def truncate(self, table: str) -> DataFrame:
        """Empty the table, keeping its schema and column order."""
        return self.write(table, self.spark.createDataFrame([], self.read(table).schema), self.partition_columns(table))

    def drop(self, table: str) -> None:
        """Delete the table with its data, if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._name(table)}")

    # -- partitions ------------------------------------------------------
    def partition_columns(self, table: str) -> list[str]:
        return [column.name for column in self.spark.catalog.listColumns(self._name(table)) if column.isPartition]

    def partitions(self, table: str) -> list[dict[str, str]]:
        """The values of the partition columns, as text, of every partition."""
        if not self.exists(table):
            return []
        rows = self.spark.sql(f"SHOW PARTITIONS {self._name(table)}").collect()
        return [dict(part.split("=", 1) for part in row["partition"].split("/")) for row in rows]

    def overwrite_partitions(self, table: str, df: DataFrame, gather: bool = True) -> None:
        """Replace the partitions that ``df`` has rows for; it may read the table itself.

        Rows are gathered by partition first, unless they are already.
        """
        df = df.select(self._columns(table))
        if gather:
            df = df.hint("rebalance", *self.partition_columns(table))
        df.write.mode("overwrite").insertInto(self._name(table))

    def replace_partitions(self, table: str, df: DataFrame, column: str, values: Sequence) -> list:
        """Replace the partitions of ``values`` with the rows of ``df``; drop and return those it has no rows for."""
        if not values:
            return []
        if not self.exists(table):
            self.create(table, df.schema, [column])
        rows = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            filled = {row[0] for row in rows.select(column).distinct().collect()}
            self.overwrite_partitions(table, rows)
        finally:
            rows.unpersist()
        emptied = [value for value in values if value not in filled]
        self.drop_partitions(table, [{column: value} for value in emptied])
        return emptied

    def drop_partitions(self, table: str, partitions: Sequence[dict]) -> None:
        """Delete partitions with their data; ones that do not exist are ignored."""
        if partitions:
            named = ", ".join("PARTITION (" + ", ".join(f"{c} = '{v}'" for c, v in part.items()) + ")" for part in partitions)
            self.spark.sql(f"ALTER TABLE {self._name(table)} DROP IF EXISTS {named}")
