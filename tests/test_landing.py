"""Snapshot landing round trips: dates, reruns, empty reruns, schema change,
multi-dataset runs and report landing."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldlake.functions.envelope import to_envelope
from fieldlake.lake import snapshots as lake

D1, D2 = dt.date(2026, 5, 1), dt.date(2026, 5, 2)


@pytest.fixture()
def lake_dir(spark, scratch):
    if spark.catalog.databaseExists("lake"):                # tables of earlier tests lie in folders of their own
        for table in spark.catalog.listTables("lake"):
            if not table.isTemporary:
                spark.sql(f"DROP TABLE lake.{table.name}")
    return tempfile.mkdtemp(prefix="lake-", dir=scratch)


def _counts(spark, name):
    return {r.extract_date: r.n for r in spark.table(name).groupBy("extract_date")
            .agg(F.count("*").alias("n")).collect()}


def test_dates_reruns_and_empty_rerun(spark, lake_dir):
    src = spark.range(10).select(F.col("id"), (F.col("id") * 2).alias("v"))
    name = lake.land_snapshot(spark, src.limit(3), lake_dir, "demo", D1)
    lake.land_snapshot(spark, src.limit(4), lake_dir, "demo", D2)
    lake.land_snapshot(spark, src.limit(2), lake_dir, "demo", D1)
    assert _counts(spark, name) == {D1: 2, D2: 4}
    lake.land_snapshot(spark, src.limit(0), lake_dir, "demo", D1)
    assert _counts(spark, name) == {D2: 4}


def test_failed_rerun_keeps_the_old_rows(spark, lake_dir):
    src = spark.range(5).select("id")
    name = lake.land_snapshot(spark, src, lake_dir, "safe", D1)
    with pytest.raises(Exception, match="stop here"):
        lake.land_snapshot(spark, src.where(F.when(F.col("id") == 3, F.raise_error(F.lit("stop here"))).otherwise(True)),
                           lake_dir, "safe", D1)
    assert _counts(spark, name) == {D1: 5}
    assert lake.read_partition(spark, name, D1).count() == 5
    lake.discover_partitions(spark, name)
    assert _counts(spark, name) == {D1: 5}


def test_lost_catalog_comes_back(spark, lake_dir):
    src = spark.range(9).select("id")
    for n, day in ((3, D1), (4, D2), (2, D1)):
        name = lake.land_snapshot(spark, src.limit(n), lake_dir, "lost", day)
    src.select(F.lit("{}").alias("json_field")).write.parquet(f"{lake_dir}/lost/extract_date=2026-05-03")    # by others
    spark.sql(f"DROP TABLE {name}")                         # external: the files stay
    assert lake.create_table(spark, lake_dir, "lost") == name and spark.table(name).isEmpty()
    lake.discover_partitions(spark, name)
    assert _counts(spark, name) == {D1: 2, D2: 4, dt.date(2026, 5, 3): 9}


def test_landed_envelopes_are_stored_densely(spark, lake_dir):
    name = lake.land_snapshot(spark, spark.range(5).select("id"), lake_dir, "dense", D1)
    for file in spark.table(name).inputFiles():
        assert pq.read_metadata(file.removeprefix("file://")).row_group(0).column(0).compression == "ZSTD"


def test_pairs_take_little_room(spark, lake_dir):
    """Made-up report: every entry with every cell, each with a text of its own."""
    cells = spark.range(300).select(F.concat_ws("-", *[F.sha2(F.concat("id", F.lit(f"/{i}")), 256) for i in range(8)]).alias("cell"))
    pairs = spark.range(0, 100, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("entry")).crossJoin(F.broadcast(cells))
    name = lake.land_snapshot(spark, pairs, lake_dir, "pairs", D1)
    assert spark.table(name).select("json_field").exceptAll(to_envelope(pairs)).isEmpty() and _counts(spark, name) == {D1: 30_000}
    assert sum(os.path.getsize(f.removeprefix("file://")) for f in spark.table(name).inputFiles()) < 30_000 * 20


def test_dated_rows_come_in_few_files(spark, lake_dir):
    days = 10
    rows = spark.range(400).repartition(8).select("id", F.date_add(F.lit(D1), (F.col("id") % days).cast("int")).alias("extract_date"))
    lake.write_dated(rows, f"{lake_dir}/dated")
    assert spark.read.parquet(f"{lake_dir}/dated").count() == 400
    assert len(glob.glob(f"{lake_dir}/dated/*/*.parquet")) == days


def test_datasets_appear_together(spark, lake_dir):
    good, bad = spark.range(3).select("id"), spark.range(3).select(F.raise_error(F.lit("stop here")).alias("id"))
    lake.land_many(spark, {"one": good, "two": good}, ["one", "two"], lake_dir, D1)
    for day in (D1, D2):
        with pytest.raises(Exception, match="stop here"):
            lake.land_many(spark, {"one": good.limit(1), "two": bad}, ["one", "two"], lake_dir, day)
    for name in ("lake.one", "lake.two"):
        lake.discover_partitions(spark, name)
        assert _counts(spark, name) == {D1: 3}
    assert lake.landings(spark, lake_dir).count() == 2


def test_schema_change_and_null_keys(spark, lake_dir):
    day1 = spark.createDataFrame([(1, None)], "id bigint, name string")
    day2 = spark.createDataFrame([(2, "b", 7)], "id bigint, name string, extra int")
    name = lake.land_snapshot(spark, day1, lake_dir, "drift", D1)
    lake.land_snapshot(spark, day2, lake_dir, "drift", D2)
    rows = {r.extract_date: json.loads(r.json_field) for r in spark.table(name).collect()}
    assert rows[D1] == {"id": 1, "name": None}
    assert rows[D2] == {"id": 2, "name": "b", "extra": 7}
    parsed = spark.table(name).select("extract_date", F.from_json("json_field", "extra int")["extra"].alias("e"))
    assert {r.extract_date: r.e for r in parsed.collect()} == {D1: None, D2: 7}


def test_daily_label():
    assert lake.daily_label_today(dt.datetime(2026, 5, 31, 17, 0)) == dt.date(2026, 6, 1)
    assert lake.daily_label_today(dt.datetime(2026, 5, 31, 16, 59)) == dt.date(2026, 5, 31)


def test_envelope_values(spark):
    df = spark.sql("SELECT CAST(1 AS BIGINT) AS Id, CAST(2.5 AS DECIMAL(18,4)) AS area, "
                   "TIMESTAMP_NTZ'2026-01-02 03:04:05.123456' AS ts, DATE'2026-01-02' AS d, "
                   "CAST('NaN' AS DOUBLE) AS x, CAST(NULL AS STRING) AS s")
    obj = json.loads(to_envelope(df).first().json_field, parse_float=Decimal)
    assert obj == {"id": 1, "area": Decimal("2.5"), "ts": "2026-01-02T03:04:05.123",
                   "d": "2026-01-02T00:00:00.000", "x": None, "s": None}


def test_rerun_clears_a_date_that_lost_its_rows(spark, tmp_path):
    from fieldlake.lake.snapshots import write_dated
    rows = spark.sql("SELECT id, date_add(DATE'2024-01-01', CAST(id AS INT)) AS extract_date FROM range(3)")
    path = str(tmp_path / "dated")
    write_dated(rows, path, rows)
    write_dated(rows.where("id = 0"), path, rows.where("id < 2"))
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 2]


def test_dates_without_rows_land_empty(spark, lake_dir):
    rows = spark.createDataFrame([("{}", D1), ("{}", D1)], "json_field string, extract_date date")
    run = lake.LandingRun(spark, lake_dir)
    run.write_dates(rows, "dates", [D1, D2])
    assert {r.extract_date: r.rows_landed for r in run.publish().collect()} == {D1: 2, D2: 0}
    assert _counts(spark, "lake.dates") == {D1: 2}
