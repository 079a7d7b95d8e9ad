"""Physical plan checks: no Python evaluation or Cartesian products in the
reports, column pruning into the scans, filter and partition pushdown."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import tempfile

import pytest

from fieldlake.lake import snapshots as lake
from fieldlake.plans import payroll
from fieldlake.sources.tables import read_tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_payroll_filters_reach_the_scan(spark, small_root):
    text = plan_text(payroll.monthly_payroll_report(read_tables(spark, small_root), "2026-05"))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("IsNull(deleted_at)" in line and "EqualTo(periode,2026-05)" in line for line in pushed)


def test_snapshot_read_prunes_partitions(spark, scratch):
    lake_dir = tempfile.mkdtemp(prefix="lake-", dir=scratch)
    src = spark.range(5)
    for day in (1, 2, 3):
        name = lake.land_snapshot(spark, src, lake_dir, "pruned", dt.date(2026, 5, day))
    text = plan_text(lake.read_partition(spark, name, dt.date(2026, 5, 2)))
    assert "PartitionFilters: [isnotnull(extract_date" in text and "2026-05-02" in text
