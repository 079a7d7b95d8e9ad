"""SQL files over registered tables with bound parameters."""

from __future__ import annotations

import os
import tempfile

import pytest

from fieldlake.plans import payroll
from fieldlake.sources.sql_files import run_sql, run_sql_file
from fieldlake.sources.tables import read_tables


def test_sql_file_with_named_parameter(spark, small_root, scratch):
    t = read_tables(spark, small_root)
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "live_lines.sql")
    with open(path, "w") as handle:
        handle.write("SELECT id, periode FROM payroll_item\nWHERE deleted_at IS NULL AND periode = :periode;\n"
                     "-- live lines of one period\n")
    got = run_sql_file(spark, path, {"payroll_item": t["payroll_item"]}, {"periode": "2026-05"})
    want = payroll.live(t["payroll_item"]).where("periode = '2026-05'").select("id", "periode")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_rejects_bad_view_names(spark, small_root):
    t = read_tables(spark, small_root)
    with pytest.raises(ValueError):
        run_sql(spark, "SELECT 1", {"bad name": t["payroll_item"]})
