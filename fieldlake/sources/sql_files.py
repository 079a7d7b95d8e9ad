"""Running report SQL files on Spark.

A report written as a SQL file can run on Spark directly over the lake's
tables: each input is registered as a temporary view under the name the SQL
uses, and values the SQL leaves open are bound as named parameters
(``:periode``), never pasted into the text.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ..lake.snapshots import check_identifier


def run_sql(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame],
            args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ``sql`` with each of ``tables`` visible under its name and the
    named parameters ``args`` bound."""
    for name, df in tables.items():
        df.createOrReplaceTempView(check_identifier(name))
    return spark.sql(sql.strip().rstrip(";"), args=dict(args or {}))


def run_sql_file(spark: SparkSession, path: str, tables: Mapping[str, DataFrame],
                 args: Mapping[str, Any] | None = None) -> DataFrame:
    """Read a SQL file and run it as ``run_sql`` does."""
    with open(path, encoding="utf-8") as handle:
        return run_sql(spark, handle.read(), tables, args)
