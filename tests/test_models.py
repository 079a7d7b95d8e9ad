"""Duration model (held-out error), cost forecast and anomaly scores
(recomputed with numpy and pandas)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldlake.plans import models
from fieldlake.sources.tables import read_tables


def test_duration_model_beats_mean_on_held_out_orders(spark, small_root):
    t = read_tables(spark, small_root)
    scored = models.order_close_duration_model(t, max_iter=20, max_depth=4)
    assert scored.count() == t["work_order"].count()
    err = models.duration_model_errors(scored).first()
    assert err.test_orders > 0
    assert err.model_mae <= err.baseline_mae * 1.05


def test_duration_model_learns_what_matters(spark):
    # made-up orders: type 1 stays open about 4 days, type 2 about 40, and each planned hectare adds one
    orders = spark.range(3000).selectExpr(
        "id", "0 AS status", "TIMESTAMP_NTZ'2024-01-01 00:00:00' AS opening_date", "1 + id % 2 AS type_work_order_id",
        "1L AS production_unit_id", "id % 7 AS project_id", "1L AS period_id", "CAST(NULL AS long) AS culture_id",
        "id * 37 % 20 AS area")
    orders = orders.withColumn("closing_date", F.expr(
        "opening_date + make_dt_interval(CAST(4 + 36 * (id % 2) + area AS int), CAST(id * 13 % 24 AS int))"))
    view = orders.selectExpr("id", "1L AS id_cell_os", "CAST(area AS decimal(18,4)) AS area_cell_os")
    err = models.duration_model_errors(models.order_close_duration_model(
        {"work_order": orders.drop("area"), "wo_view": view}, max_iter=20, max_depth=3)).first()
    assert err.model_mae < 0.2 * err.baseline_mae


def test_forecast_matches_least_squares(spark, odd_root):
    t = read_tables(spark, odd_root)
    monthly = models.department_monthly_cost(t).toPandas()
    monthly["cost"] = monthly.cost.astype(float)
    got = {r.department: r for r in models.payroll_cost_forecast(t).collect()}
    assert set(got) == set(monthly.department)
    newest = max(int(p[:4]) * 12 + int(p[5:]) for p in monthly.periode)
    for dept, g in monthly.groupby("department"):
        g = g.sort_values("periode")
        x = np.array([int(p[:4]) * 12 + int(p[5:]) for p in g.periode], dtype=float)
        xs, ys = x, g.cost.to_numpy()
        r = got[dept]
        assert r.months_used == len(xs) and r.last_period == g.periode.iloc[-1]
        if len(xs) >= 3 and np.ptp(xs) > 0:
            slope, intercept = np.polyfit(xs, ys, 1)
            want = max(intercept + slope * (newest + 1), 0.0)
        else:
            want = ys[-1]
        assert math.isclose(r.forecast_cost, want, rel_tol=1e-6, abs_tol=1e-3)


def by_history(values: np.ndarray) -> float:
    """Deviation of the last value from those before it."""
    before = values[:-1]
    if len(before) < 2:
        return math.nan
    std = before.std(ddof=1)
    return (values[-1] - before.mean()) / (std if std > 0 else max(abs(before.mean()) * 0.01, 0.01))


def test_anomaly_scores_match_pandas(spark, odd_root):
    t = read_tables(spark, odd_root)
    got = models.payroll_anomaly_scores(t).toPandas().set_index("id")
    items = t["payroll_item"].where("deleted_at IS NULL").toPandas()
    items["thp"] = items.total_payable.astype(float)
    items["premiums"] = items[models.PREMIUM_COLUMNS].astype(float).fillna(0).sum(axis=1)
    items["deductions"] = items[models.DEDUCTION_COLUMNS].astype(float).fillna(0).sum(axis=1)
    items = items.sort_values(["member_id", "periode", "id"])
    for _, g in items.groupby("member_id"):
        for c in ("thp", "premiums", "deductions"):
            values = g[c].to_numpy()
            if np.ptp(values) < 1e-6 * max(abs(values).max(), 1):       # rounding would decide
                continue
            for i, rid in enumerate(g.id):
                want, have = by_history(values[:i + 1]), got.loc[rid, f"z_employee_{c}"]
                assert pd.isna(have) if math.isnan(want) else math.isclose(have, want, rel_tol=1e-5, abs_tol=1e-6)
    assert (got.is_anomaly == (got.score > 3)).all()


def test_change_after_constant_pay_shows(spark, odd_root):
    # made-up payroll: pay, premium and deduction of one employee stay the same for a year, then one of them changes
    plain = {c: "0" for c in (*models.PREMIUM_COLUMNS, *models.DEDUCTION_COLUMNS)} | {"total_payable": "1000"}
    for change, z in (("total_payable", "thp"), ("addin_premi_tetap", "premiums"), ("addin_loan_deduction", "deductions")):
        last = F.when(F.col("id") == 12, F.lit("1500")).otherwise(F.lit(plain[change]))
        lines = spark.range(13).select(
            "id", F.lit(7).alias("member_id"), F.format_string("2024-%02d", F.col("id")).alias("periode"),
            F.lit("field").alias("addin_department_name"), F.lit(None).cast("timestamp_ntz").alias("deleted_at"),
            *[(last if c == change else F.lit(v)).cast("decimal(18,2)").alias(c) for c, v in plain.items()])
        got = {r.id: r for r in models.payroll_anomaly_scores({"payroll_item": lines}).collect()}
        assert got[12][f"z_employee_{z}"] > 3 and got[12].is_anomaly
        assert not any(got[i].is_anomaly for i in range(12))


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_employer_cost_matches_sql(spark, request, which):
    from .compare import assert_same, duck
    root = request.getfixturevalue(which)
    assert_same(models.department_monthly_cost(read_tables(spark, root)), duck(root),
                models.PAYROLL_EMPLOYER_COST_SQL)
