"""Field activity analytics and audits: reference SQL, and brute-force
checks for the approximate summaries."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fieldlake.plans import field_activity as fa
from fieldlake.sources.tables import read_tables

from .compare import assert_same, duck

CASES = [
    (fa.farm_daily_executed_area, fa.FARM_DAILY_EXECUTED_AREA_SQL),
    (fa.team_monthly_output, fa.TEAM_MONTHLY_OUTPUT_SQL),
    (fa.variety_planted_area, fa.VARIETY_PLANTED_AREA_SQL),
    (fa.late_entries_audit, fa.LATE_ENTRIES_AUDIT_SQL),
    (lambda t: fa.overdue_open_orders(t, t["wo_entry"].select(F.max("execution_date")).scalar(), fa.OVERDUE_DAYS),
     fa.OVERDUE_OPEN_ORDERS_SQL),
    (fa.crop_cell_coverage, fa.CROP_CELL_COVERAGE_SQL),
    (fa.reference_integrity_audit, fa.REFERENCE_INTEGRITY_AUDIT_SQL),
]
IDS = ["farm_daily", "team_monthly", "variety", "late_entries", "overdue", "crop_coverage", "integrity"]


@pytest.mark.parametrize("plan,sql", CASES, ids=IDS)
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_sql(spark, request, which, plan, sql):
    root = request.getfixturevalue(which)
    assert_same(plan(read_tables(spark, root)), duck(root), sql)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_farm_area_trend(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.farm_id: r for r in fa.farm_area_trend(read_tables(spark, root)).collect()}
    want = {r[0]: r for r in duck(root).execute(fa.FARM_AREA_TREND_SQL).fetchall()}
    assert got.keys() == want.keys()
    for farm, r in got.items():
        assert r.months == want[farm][1]
        assert math.isclose(r.slope, want[farm][2], rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.intercept, want[farm][3], rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_approx_distinct_cells_within_bounds(spark, request, which):
    t = read_tables(spark, request.getfixturevalue(which))
    approx = {(r.farm_id, r.month): r.cells for r in fa.approx_distinct_cells_per_farm_month(t).collect()}
    exact = {(r.farm_id, r.month): r.cells for r in fa.exact_distinct_cells_per_farm_month(t).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        if n <= 100:
            assert approx[key] == n
    close = sum(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items())
    assert close >= 0.95 * len(exact)


def test_quantiles_within_rank_error(spark, small_root):
    t = read_tables(spark, small_root)
    got = {r.type_work_order_id: r for r in fa.approx_completion_quantiles_by_type(t).collect()}
    comp = (fa.order_progress_summary(t).where(F.col("comp").isNotNull())
            .join(t["work_order"].select(F.col("id").alias("work_order_id"), "type_work_order_id"),
                  "work_order_id"))
    groups: dict = {}
    for r in comp.collect():
        groups.setdefault(r.type_work_order_id, []).append(r.comp)
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].orders == n
        for q, field in ((0.5, "p50"), (0.9, "p90")):
            rank = math.ceil(q * n)
            lo, hi = max(1, rank - math.floor(0.01 * n)), min(n, rank + math.floor(0.01 * n))
            assert getattr(got[key], field) in values[lo - 1:hi]


def test_heavy_cells_are_the_top_counts(spark, odd_root):
    t = read_tables(spark, odd_root)
    got = fa.approx_heavy_cells(t).collect()
    counts = {r.cell_id: r.n for r in t["cell_entry"].groupBy(F.col("cell_agr_id").alias("cell_id"))
              .agg(F.count("*").alias("n")).collect()}
    assert len(got) == min(100, len(counts))
    assert all(counts[r.cell_id] == r.entries for r in got)
    threshold = sorted(counts.values(), reverse=True)[len(got) - 1]
    assert {c for c, n in counts.items() if n > threshold} <= {r.cell_id for r in got}


def test_integrity_quarantine_and_threshold(spark, odd_root, scratch):
    t = read_tables(spark, odd_root)
    path = f"{scratch}/quarantine-integrity"
    audit = fa.reference_integrity_audit(t, quarantine_path=path)
    total = audit.agg(F.sum("dangling_rows")).first()[0]
    assert spark.read.parquet(path).count() == total
    with pytest.raises(ValueError):
        fa.reference_integrity_audit(t, max_dangling_rows=total - 1)


def test_dangling_rows_of_a_shared_value_are_not_sorted(spark, small_root):
    source = read_tables(spark, small_root)
    t = {name: source[name] for name in {check[0] for check in fa.INTEGRITY_CHECKS} | {check[2] for check in fa.INTEGRITY_CHECKS}}
    t["wo_entry"] = spark.range(5000).select("id", F.lit(-1).cast("bigint").alias("work_order_id"))     # no such order
    rows = fa.dangling_references(t)
    found = rows.where("table_name = 'wo_entry'")
    assert found.agg(F.count("*"), F.countDistinct("row_key"), F.min("value"), F.max("value")).first() == (5000, 5000, -1, -1)
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")            # plan as for large tables
    try:
        plan = fa.dangling_references(t)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
