"""Reading source databases over JDBC.

A table scan can be split into ``num_partitions`` range reads on a numeric
key so a large table is read by many tasks in parallel; the caller passes the
key range (for example from the source's own statistics).  A query scan runs
a report's SQL text on the source database by wrapping it as a derived
table; the closing bracket goes on its own line so a trailing ``--`` comment
in the SQL cannot swallow it, and the wrapped form still allows partitioned
reads.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

_QUALIFIED = re.compile(r"^[A-Za-z_][A-Za-z0-9_$#]*(\.[A-Za-z_][A-Za-z0-9_$#]*)?$")


@dataclass(frozen=True)
class Connection:
    """A JDBC source: URL, driver class and connection properties."""
    url: str
    driver: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = dict(self.properties)
        opts["url"] = self.url
        if self.driver:
            opts["driver"] = self.driver
        return opts


@dataclass(frozen=True)
class Partitioning:
    """Parallel range reads on ``column`` between ``lower`` and ``upper``."""
    column: str
    lower: int
    upper: int
    num_partitions: int


def _reader(spark: SparkSession, conn: Connection, parts: Partitioning | None, fetch_size: int):
    reader = spark.read.format("jdbc").options(**conn.options()).option("fetchsize", str(fetch_size))
    if parts is not None:
        reader = (reader.option("partitionColumn", parts.column).option("lowerBound", str(parts.lower))
                  .option("upperBound", str(parts.upper)).option("numPartitions", str(parts.num_partitions)))
    return reader


def check_table_name(name: str) -> str:
    """``schema.table`` names are pasted into SQL, so only plain
    identifiers are accepted."""
    if not _QUALIFIED.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def read_table(spark: SparkSession, conn: Connection, table: str, partitioning: Partitioning | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """Every row and column of ``schema.table``."""
    return _reader(spark, conn, partitioning, fetch_size).option("dbtable", check_table_name(table)).load()


def read_query(spark: SparkSession, conn: Connection, sql: str, partitioning: Partitioning | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """The result of ``sql`` run on the source database."""
    body = sql.strip().rstrip(";")
    return _reader(spark, conn, partitioning, fetch_size).option("dbtable", f"({body}\n) q").load()
