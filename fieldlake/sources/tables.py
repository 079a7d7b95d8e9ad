"""Source tables stored as Parquet under one folder, one table per name.

A table named ``work_order`` lives at ``<root>/work_order.parquet`` (a file or
a folder of part files; Spark reads either).  Reading is lazy: nothing is
scanned until a plan that uses the table runs, and Catalyst prunes columns and
pushes filters into each scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


class Tables(Mapping):
    """Mapping from table name to DataFrame, loading each table on first use.

    Plans take a ``Tables`` (or any mapping of name to DataFrame), so tests can
    pass small in-memory frames instead.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self._frames[name]

    def __iter__(self):
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)


def read_tables(spark: SparkSession, root: str) -> Tables:
    """Lazy tables of the folder ``root``."""
    return Tables(spark, root)


class CatalogTables(Mapping):
    """Mapping from table name to the catalog table ``<database>.<name>``,
    for running the plans over registered tables instead of a folder."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.table(f"{self.database}.{name}")
        return self._frames[name]

    def __iter__(self):
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)
