"""JDBC table and query scans against an in-memory embedded Derby database
(no server, no port), and landing their results."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from fieldlake.sources import jdbc


@pytest.fixture()
def derby(spark):
    conn = jdbc.Connection(url=f"jdbc:derby:memory:db{uuid.uuid4().hex[:8]};create=true",
                           driver="org.apache.derby.jdbc.EmbeddedDriver")
    # Made-up work orders for the test.
    rows = spark.createDataFrame([(i, f"OS-{i:04d}", i % 3, None if i % 4 == 0 else float(i))
                                  for i in range(1, 101)], "ID bigint, CODE string, STATUS int, AREA double")
    rows.write.format("jdbc").options(**conn.options()).option("dbtable", "APP.WORK_ORDER").save()
    return conn


def test_table_scan_partitioned(spark, derby):
    parts = jdbc.Partitioning("ID", 1, 100, 4)
    df = jdbc.read_table(spark, derby, "APP.WORK_ORDER", parts)
    assert df.rdd.getNumPartitions() == 4
    assert df.count() == 100 and df.agg(F.sum("ID")).first()[0] == 5050
    with pytest.raises(ValueError):
        jdbc.read_table(spark, derby, "APP.WORK_ORDER; DROP TABLE X")


def test_query_scan_with_trailing_comment(spark, derby):
    sql = "SELECT STATUS, COUNT(*) AS N FROM APP.WORK_ORDER GROUP BY STATUS -- per status"
    got = {r.STATUS: r.N for r in jdbc.read_query(spark, derby, sql).collect()}
    assert got == {0: 33, 1: 34, 2: 33}
