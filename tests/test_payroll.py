"""Payroll report and analytics against reference SQL, plus a worked case."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldlake.plans import payroll
from fieldlake.sources.tables import read_tables

from .compare import assert_same, duck

CASES = [
    (lambda t: payroll.monthly_payroll_report(t, payroll.latest_period(t)), payroll.MONTHLY_PAYROLL_REPORT_SQL),
    (payroll.monthly_payroll_all_periods, payroll.MONTHLY_PAYROLL_ALL_PERIODS_SQL),
    (lambda t: payroll.bpjs_contribution_pivot(t, payroll.latest_period(t)), payroll.BPJS_CONTRIBUTION_PIVOT_SQL),
    (lambda t: payroll.live_payroll_previous_month(
        t, F.add_months(F.to_date(F.concat(payroll.latest_period(t), F.lit("-01"))), 1)),
     payroll.LIVE_PAYROLL_PREVIOUS_MONTH_SQL),
    (lambda t: payroll.thp_discrepancy(t, payroll.latest_period(t)), payroll.THP_DISCREPANCY_SQL),
    (payroll.department_payroll_monthly, payroll.DEPARTMENT_PAYROLL_MONTHLY_SQL),
    (payroll.payroll_month_over_month, payroll.PAYROLL_MONTH_OVER_MONTH_SQL),
    (payroll.reissued_payroll_items, payroll.REISSUED_PAYROLL_ITEMS_SQL),
    (payroll.bpjs_reconciliation, payroll.BPJS_RECONCILIATION_SQL),
    (payroll.late_payroll_corrections, payroll.LATE_PAYROLL_CORRECTIONS_SQL),
    (payroll.headcount_by_department, payroll.HEADCOUNT_BY_DEPARTMENT_SQL),
    (payroll.employee_annual_statement, payroll.EMPLOYEE_ANNUAL_STATEMENT_SQL),
    (payroll.payroll_restatements, payroll.PAYROLL_RESTATEMENTS_SQL),
]
IDS = ["monthly", "all_periods", "pivot", "previous_month", "thp", "department", "mom", "reissued",
       "reconciliation", "late", "headcount", "annual", "restatements"]


@pytest.mark.parametrize("plan,sql", CASES, ids=IDS)
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_sql(spark, request, which, plan, sql):
    root = request.getfixturevalue(which)
    assert_same(plan(read_tables(spark, root)), duck(root), sql)


def test_monthly_report_equals_all_periods_restricted(spark, small_root):
    t = read_tables(spark, small_root)
    for period in ["2024-03", "2026-06"]:
        one = payroll.monthly_payroll_report(t, period)
        part = payroll.monthly_payroll_all_periods(t).where(F.col("periode") == period)
        assert one.exceptAll(part).isEmpty() and part.exceptAll(one).isEmpty()


def _item_table(spark, **overrides):
    # One made-up payroll line for the test (the worked example's amounts).
    money = {c: Decimal(10) for c in payroll.PREMIUM_COLUMNS[:-1]}
    row = dict(id=1, periode="2025-12", member_id=7, employee_id="E7", name="Worker",
               addin_position_name="p", addin_grade_name="g", addin_employment_statuses="s",
               addin_department_name="d", work_location_name="w", addin_join_date=dt.date(2020, 1, 1),
               addin_termination_date=None, addin_total_hk=Decimal("20.00"),
               addin_total_overtime_duration=Decimal("3.00"), addin_upah=Decimal(1000), back_pay=Decimal(20),
               addin_tunjangan_acting=Decimal(99), monthly_incentive=Decimal(5), addin_overtime=Decimal(50),
               addin_rupiah_mangkir=Decimal(15), addin_total_allowance=Decimal(30),
               addin_pph21_deduction=Decimal(25), addin_loan_deduction=Decimal(40), overpayment=Decimal(10),
               total_payable=Decimal(777), created_at=dt.datetime(2026, 1, 2), deleted_at=None, **money)
    row.update(overrides)
    cols = ", ".join(f"{k} decimal(18,2)" if isinstance(v, Decimal) and k not in
                     ("addin_total_hk", "addin_total_overtime_duration") else f"{k} {_type(k, v)}"
                     for k, v in row.items())
    return spark.createDataFrame([tuple(row.values())], cols)


def _type(key, value):
    if key in ("addin_total_hk", "addin_total_overtime_duration"):
        return "decimal(9,2)"
    if key in ("id", "member_id"):
        return "bigint"
    if key in ("addin_join_date", "addin_termination_date"):
        return "date"
    if key in ("created_at", "deleted_at"):
        return "timestamp_ntz"
    return "string"


def _lines(spark, rows):
    schema = ("id bigint, bpjs_report_id bigint, periode string, payroll_data_item_id bigint, member_id bigint, "
              "bpjs_def string, corporate_contribution decimal(18,2), employee_contribution decimal(18,2), "
              "deleted_at timestamp_ntz")
    data = [(i, 1, "2025-12", 1, 7, code, Decimal(c), Decimal(e), None) for i, (code, c, e) in enumerate(rows)]
    return spark.createDataFrame(data, schema)


CONTRIBUTIONS = [("JHT", 37, 20), ("jkm ", 3, 0), ("JP", 20, 10), ("KS", 40, 10), ("JKK1", 2, 0), ("JKK4", 4, 0)]


def test_worked_payroll_case(spark):
    t = {"payroll_item": _item_table(spark), "bpjs_detail": _lines(spark, CONTRIBUTIONS)}
    row = payroll.monthly_payroll_report(t, as_of=dt.date(2026, 1, 31)).collect()[0]
    assert row.total_premi == 65 and row.total_jkk == 9 and row.total_bpjsks == 40
    assert row.total_income == 1214 and row.potongan_jamsostek == 39
    assert row.potongan_bpjs_kesehatan == 50 and row.potongan_pinjaman == 50
    assert row.total_potongan == 179 and row.thp == 777


def test_payroll_without_contributions_and_unknown_code(spark):
    items = _item_table(spark)
    empty = _lines(spark, []).limit(0)
    row = payroll.monthly_payroll_report({"payroll_item": items, "bpjs_detail": empty}, "2025-12").collect()[0]
    assert row.total_jkk is None and row.total_income is None and row.total_potongan is None
    assert row.total_premi == 65 and row.potongan_pinjaman == 50
    unknown = _lines(spark, [("XYZ", 5, 5)])
    row = payroll.monthly_payroll_report({"payroll_item": items, "bpjs_detail": unknown}, "2025-12").collect()[0]
    assert row.total_income == 1165 and row.total_potongan == 90


def test_null_premium_and_deleted_line(spark):
    items = _item_table(spark, addin_premi_tetap=None)
    t = {"payroll_item": items, "bpjs_detail": _lines(spark, CONTRIBUTIONS)}
    row = payroll.monthly_payroll_report(t, "2025-12").collect()[0]
    assert row.total_premi is None and row.total_income is None
    gone = {"payroll_item": _item_table(spark, deleted_at=dt.datetime(2026, 1, 5)),
            "bpjs_detail": _lines(spark, CONTRIBUTIONS)}
    assert payroll.monthly_payroll_report(gone, "2025-12").count() == 0
    assert payroll.monthly_payroll_report(t, "2025-11").count() == 0
