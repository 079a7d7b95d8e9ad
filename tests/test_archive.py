"""The snapshot archive: against reference SQL, date by date, and restored."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldlake.plans import archive as ar
from fieldlake.sources.tables import read_tables

from .compare import assert_same, duck


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    for _ in range(2):                  # the second run finds nothing new
        assert_same(ar.run_snapshot_archive(spark, root), duck(root), ar.SNAPSHOT_ARCHIVE_SQL)


def landed(spark, days: dict[int, str]):
    """Made-up snapshots: each letter is a row."""
    return spark.createDataFrame([(x.strip("-"), dt.date(2024, 1, d)) for d, texts in days.items() for x in texts],
                                 "json_field string, extract_date date")


def test_dates_one_after_another_and_late_ones(spark, tmp_path):
    days = {1: "aab", 3: "aab-", 4: "ab", 5: "aab", 9: "c"}
    path = str(tmp_path / "archive")
    tables = [dict(list(days.items())[:n]) for n in (1, 2, 2, 4, 5)] + [days | {2: "b"}, days | {9: "ca"}, {1: "aab"}]
    for table in tables:
        snap = landed(spark, table)
        got = ar.merge_archive(spark, snap, path).select(*ar.COLUMNS)
        want = ar.snapshot_archive(snap)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
        ar.check_archive(got, snap)
        for day in table:
            date = dt.date(2024, 1, day)
            rows = sorted(r.json_field for r in ar.restore_date(got, date).collect())
            assert rows == sorted(x.strip("-") for x in table[day])


def test_check_finds_what_would_be_lost(spark):
    snap = landed(spark, {1: "ab", 2: "ab", 3: "b"})
    whole = ar.snapshot_archive(snap)
    ar.check_archive(whole, snap)
    longer = F.when(F.col("json_field") == "a", F.lit(dt.date(2024, 1, 3))).otherwise(F.col("valid_to"))
    for broken, date in ((whole.where("json_field <> 'a'"), "2024-01-01"), (whole.withColumn("valid_to", longer), "2024-01-03"),
                         (whole.withColumn("json_field", F.lit("b")), "2024-01-01")):
        with pytest.raises(ValueError, match=date):
            ar.check_archive(broken, snap)


def test_many_dates_of_the_tables_restore(spark, odd_root):
    snap = read_tables(spark, odd_root)["order_snapshot"].select("json_field", "extract_date")
    whole = ar.snapshot_archive(snap)
    for date in [r[0] for r in snap.select("extract_date").distinct().orderBy("extract_date").limit(3).collect()]:
        day = snap.where(F.col("extract_date") == date)
        got = ar.restore_date(whole, date)
        assert got.exceptAll(day).isEmpty() and day.exceptAll(got).isEmpty()
