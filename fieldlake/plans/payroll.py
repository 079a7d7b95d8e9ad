"""Monthly payroll report and payroll analytics.

A payroll line (``payroll_item``) holds one employee's pay for one month.
Social-insurance contribution lines (``bpjs_detail``) are pivoted into
company and employee sums per contribution kind and joined to their payroll
line by (period, line id, member).  Soft-deleted rows (``deleted_at`` set) of
either table never count.

Contribution codes are compared upper-cased with trailing spaces removed, as
the source database compares them case-insensitively.

Totals follow the report's formulas literally: any NULL term makes a total
NULL, and a line with no live contribution rows gets NULL contribution sums
(so income and deductions that include them are NULL too).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import period_of, period_start, previous_period
from ..operators.aggregates import conditional_sums
from ..sources.tables import read_tables

Tables = Mapping[str, DataFrame]
MONEY = "decimal(38,2)"

# Contribution kinds of the report and the normalised codes each one sums.
CONTRIBUTION_KINDS = {
    "jht": ("JHT",),
    "jkm": ("JKM",),
    "jp": ("JP",),
    "ks": ("KS",),
    "jkk": ("JKK1", "JKK2", "JKK3", "JKK4"),
}
KNOWN_CODES = tuple(code for codes in CONTRIBUTION_KINDS.values() for code in codes)

PIVOT_COLUMNS = [f"{kind}_{payer}" for kind in CONTRIBUTION_KINDS for payer in ("company", "employee")]

REPORT_COLUMNS = ["periode", "department", "afdeling", "employee_id", "employee_name", "employee_type",
                  "grade", "join_date", "termination_date", "job_position", "total_hk",
                  "total_overtime_hours", "upah", "rapel", "acting_allowance", "total_premi",
                  "total_allowance", "overtime", "total_jkk", "total_bpjsks", "total_income",
                  "potongan_mangkir", "potongan_jamsostek", "potongan_bpjs_kesehatan", "potongan_pinjaman",
                  "pph21", "total_potongan", "thp"]

PREMIUM_COLUMNS = ["addin_premi_traksi", "addin_premi_tetap", "addin_premi_teknis", "addin_premi_lainnya",
                   "addin_premi_supervisi", "addin_premi_support", "monthly_incentive"]


def normalized_code(code: Column) -> Column:
    """Upper-cased code without trailing spaces."""
    return F.rtrim(F.upper(code))


def live(df: DataFrame) -> DataFrame:
    return df.where(F.col("deleted_at").isNull())


def _as_period(period) -> Column:
    return period if isinstance(period, Column) else F.lit(period)


def latest_period(t: Tables) -> Column:
    """The latest period with a live payroll line, as a scalar subquery."""
    return live(t["payroll_item"]).select(F.max("periode")).scalar()


def contribution_pivot(t: Tables, period=None) -> DataFrame:
    """Company and employee contribution sums per kind for each
    (periode, payroll_data_item_id, member_id) of live contribution lines;
    all periods when ``period`` is None."""
    lines = live(t["bpjs_detail"])
    if period is not None:
        lines = lines.where(F.col("periode") == _as_period(period))
    lines = lines.withColumn("_code", normalized_code(F.col("bpjs_def")))
    measures = []
    for kind, codes in CONTRIBUTION_KINDS.items():
        cond = F.col("_code").isin(list(codes))
        measures.append((f"{kind}_company", cond, F.col("corporate_contribution")))
        measures.append((f"{kind}_employee", cond, F.col("employee_contribution")))
    return conditional_sums(lines, ["periode", "payroll_data_item_id", "member_id"], measures, MONEY)


def bpjs_contribution_pivot(t: Tables, period) -> DataFrame:
    """One period's live contribution lines pivoted per line and member."""
    return contribution_pivot(t, period).select("payroll_data_item_id", "member_id", *PIVOT_COLUMNS)


def _report(items: DataFrame, contributions: DataFrame, *keys: str) -> DataFrame:
    """Join payroll lines to their contribution group (same periode, line id
    and member) and compute the report's 28 columns, after the ``keys`` asked for."""
    c = contributions.withColumnRenamed("payroll_data_item_id", "id")
    rows = items.join(c, ["periode", "id", "member_id"], "left")
    col = F.col
    total_premi = sum((col(c) for c in PREMIUM_COLUMNS[1:]), col(PREMIUM_COLUMNS[0]))
    total_jkk = col("jkk_company") + col("jkm_company")
    total_income = (col("addin_upah") + total_premi + col("addin_overtime") + col("back_pay")
                    + col("jkk_company") + col("jkm_company") + col("ks_company") + col("addin_total_allowance"))
    jamsostek = col("jkk_company") + col("jkm_company") + col("jht_employee") + col("jp_employee")
    kesehatan = col("ks_company") + col("ks_employee")
    pinjaman = col("addin_loan_deduction") + col("overpayment")
    total_potongan = pinjaman + kesehatan + jamsostek + col("addin_pph21_deduction") + col("addin_rupiah_mangkir")
    return rows.select(
        *keys, "periode",
        col("addin_department_name").alias("department"),
        col("work_location_name").alias("afdeling"),
        "employee_id",
        col("name").alias("employee_name"),
        col("addin_employment_statuses").alias("employee_type"),
        col("addin_grade_name").alias("grade"),
        col("addin_join_date").alias("join_date"),
        col("addin_termination_date").alias("termination_date"),
        col("addin_position_name").alias("job_position"),
        col("addin_total_hk").alias("total_hk"),
        col("addin_total_overtime_duration").alias("total_overtime_hours"),
        col("addin_upah").alias("upah"),
        col("back_pay").alias("rapel"),
        col("addin_tunjangan_acting").alias("acting_allowance"),
        total_premi.cast(MONEY).alias("total_premi"),
        col("addin_total_allowance").alias("total_allowance"),
        col("addin_overtime").alias("overtime"),
        total_jkk.cast(MONEY).alias("total_jkk"),
        col("ks_company").cast(MONEY).alias("total_bpjsks"),
        total_income.cast(MONEY).alias("total_income"),
        col("addin_rupiah_mangkir").alias("potongan_mangkir"),
        jamsostek.cast(MONEY).alias("potongan_jamsostek"),
        kesehatan.cast(MONEY).alias("potongan_bpjs_kesehatan"),
        pinjaman.cast(MONEY).alias("potongan_pinjaman"),
        col("addin_pph21_deduction").alias("pph21"),
        total_potongan.cast(MONEY).alias("total_potongan"),
        col("total_payable").alias("thp"),
    )


def monthly_payroll_report(t: Tables, period=None, as_of: dt.date | None = None) -> DataFrame:
    """Monthly payroll for one period: each live payroll line with premiums,
    contributions, income, deductions and take-home pay.

    ``period`` (``yyyy-MM`` text or a Column) filters both the payroll lines
    and the contribution lines; it defaults to the month before ``as_of``
    (default today).
    """
    if period is None:
        period = previous_period(as_of)
    p = _as_period(period)
    items = live(t["payroll_item"]).where(F.col("periode") == p)
    return _report(items, contribution_pivot(t, p))


def monthly_payroll_all_periods(t: Tables) -> DataFrame:
    """The monthly report for every period at once; each month uses only
    its own payroll lines and contribution lines (the join includes the
    period), so restricting the output to one period equals that month's
    report."""
    return _report(live(t["payroll_item"]), contribution_pivot(t))


def employee_annual_statement(t: Tables) -> DataFrame:
    """Income, deductions, income tax and take-home pay of each employee and
    year, over all live payroll lines of the monthly reports.  ``incomplete_lines``
    counts lines without a total, which the sums leave out."""
    lines = _report(live(t["payroll_item"]), contribution_pivot(t), "member_id")
    missing = F.col("total_income").isNull() | F.col("total_potongan").isNull()
    return lines.groupBy("member_id", F.substring("periode", 1, 4).alias("year")).agg(
        F.countDistinct("periode").alias("months"),
        *[F.sum(c).cast(MONEY).alias(c) for c in ("total_income", "total_potongan", "pph21", "thp")],
        F.count_if(missing).alias("incomplete_lines"))


MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def payroll_restatements(t: Tables) -> DataFrame:
    """Payroll lines that changed after their month was last reported.

    A month is reported up to the end of the month after it.  The report as it was
    then, from lines created by then and with later deletions undone, is compared
    with the report of today, over all months at once: a line is ``added``,
    ``removed`` or ``changed``."""
    is_month = F.col("periode").rlike(MONTH)
    # only months are parsed
    first_day = F.to_date(F.concat(F.when(is_month, F.col("periode")), F.lit("-01")))
    closed = F.add_months(first_day, 2).cast("timestamp_ntz")
    items, lines = (t[name].where(is_month) for name in ("payroll_item", "bpjs_detail"))
    undone = F.when(F.col("deleted_at") < closed, F.col("deleted_at")).alias("deleted_at")

    def report(items: DataFrame, lines: DataFrame, state: str) -> DataFrame:
        rows = _report(live(items), contribution_pivot({"bpjs_detail": lines}), "id", "member_id")
        return rows.select("id", F.struct(*[c for c in rows.columns if c != "id"]).alias(state))

    now = report(items, lines, "now")
    then = report(items.where(F.col("created_at") < closed).withColumn("deleted_at", undone),
                  lines.withColumn("deleted_at", undone), "reported")
    both = now.join(then, "id", "full_outer").where(~F.col("now").eqNullSafe(F.col("reported")))
    change = F.when(F.col("reported").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    return both.select("id", F.coalesce("now.periode", "reported.periode").alias("periode"),
                       F.coalesce("now.member_id", "reported.member_id").alias("member_id"), change.alias("change"),
                       *[F.col(f"{state}.{c}").alias(f"{c}_{state}") for c in ("total_income", "total_potongan", "thp")
                         for state in ("reported", "now")])


def live_payroll_previous_month(t: Tables, as_of) -> DataFrame:
    """Live payroll lines of the last complete month before ``as_of`` (a
    date or a date Column)."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of)
    period = period_of(F.add_months(as_of_col, -1))
    return (live(t["payroll_item"]).where(F.col("periode") == period)
            .select("id", "periode", "member_id", "employee_id"))


def thp_discrepancy(t: Tables, period) -> DataFrame:
    """Stored take-home pay against income minus deductions of the monthly
    report for one period."""
    report = monthly_payroll_report(t, period)
    computed = (F.col("total_income") - F.col("total_potongan")).cast(MONEY)
    return report.select("employee_id", "periode", "thp", computed.alias("computed"),
                         (F.col("thp") - computed).cast(MONEY).alias("difference"))


def department_payroll_monthly(t: Tables) -> DataFrame:
    """Headcount, lines, base pay, overtime and take-home pay per period and
    department over live payroll lines."""
    return (live(t["payroll_item"])
            .groupBy("periode", F.col("addin_department_name").alias("department"))
            .agg(F.countDistinct("member_id").alias("headcount"), F.count(F.lit(1)).alias("lines"),
                 F.sum("addin_upah").cast(MONEY).alias("upah"),
                 F.sum("addin_overtime").cast(MONEY).alias("overtime"),
                 F.sum("total_payable").cast(MONEY).alias("thp")))


def payroll_month_over_month(t: Tables) -> DataFrame:
    """Each member's take-home pay per period against the calendar month
    before.  A self-join on the previous period key, not a row offset, so a
    gap month gives NULL instead of an older month."""
    monthly = (live(t["payroll_item"]).groupBy("member_id", "periode")
               .agg(F.sum("total_payable").cast(MONEY).alias("thp")))
    prev = monthly.select("member_id", F.date_format(F.add_months(period_start(F.col("periode")), 1),
                                                     "yyyy-MM").alias("periode"),
                          F.col("thp").alias("prev_thp"))
    out = monthly.join(prev, ["member_id", "periode"], "left")
    return out.select("member_id", "periode", "thp", "prev_thp",
                      (F.col("thp") - F.col("prev_thp")).cast(MONEY).alias("change"))


def reissued_payroll_items(t: Tables) -> DataFrame:
    """Member-months with two or more payroll lines: how many are deleted
    and which line is live."""
    deleted = F.col("deleted_at").isNotNull()
    grouped = (t["payroll_item"].groupBy("member_id", "periode")
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.count(F.when(deleted, 1)).alias("deleted_lines"),
                    F.count(F.when(~deleted, 1)).alias("live_lines"),
                    F.max(F.when(~deleted, F.col("id"))).alias("_live_id"),
                    F.max("deleted_at").alias("last_deleted_at")))
    return (grouped.where(F.col("lines") >= 2)
            .select("member_id", "periode", "lines", "deleted_lines", "live_lines",
                    F.when(F.col("live_lines") == 1, F.col("_live_id")).alias("live_item_id"),
                    "last_deleted_at"))


def bpjs_reconciliation(t: Tables) -> DataFrame:
    """Per period, contribution lines a payroll report would mishandle:
    unknown codes, double postings, lines whose member differs from their
    payroll line's member, and live payroll lines without contribution
    lines.

    Contribution lines are read once and grouped by everything that makes
    two lines the same posting; all line counts come from that one
    pre-aggregated frame, so repeated postings collapse before any join.
    """
    items = live(t["payroll_item"]).select("id", "periode", "member_id")
    postings = (live(t["bpjs_detail"]).withColumn("_code", normalized_code(F.col("bpjs_def")))
                .groupBy("periode", "payroll_data_item_id", "member_id", "_code",
                         "corporate_contribution", "employee_contribution")
                .agg(F.count(F.lit(1)).alias("_n")))
    unknown = F.col("_code").isNull() | ~F.col("_code").isin(list(KNOWN_CODES))
    per_period = postings.groupBy("periode").agg(
        F.sum("_n").alias("lines"),
        F.sum(F.when(unknown, F.col("_n")).otherwise(F.lit(0))).alias("unknown_code_lines"),
        F.sum(F.col("_n") - 1).alias("double_posted_lines"))
    item_members = items.select(F.col("id").alias("payroll_data_item_id"), F.col("member_id").alias("_item_member"))
    mismatches = (postings.join(item_members, "payroll_data_item_id", "inner")
                  .where(F.col("member_id") != F.col("_item_member"))
                  .groupBy("periode").agg(F.sum("_n").alias("member_mismatch_lines")))
    with_lines = postings.select(F.col("payroll_data_item_id").alias("id")).distinct()
    orphans = (items.join(with_lines, "id", "left_anti")
               .groupBy("periode").agg(F.count(F.lit(1)).alias("items_without_lines")))
    periods = items.select("periode").union(postings.select("periode")).distinct()
    zero = F.lit(0).cast("bigint")
    out = (periods.join(per_period, "periode", "left").join(mismatches, "periode", "left")
           .join(orphans, "periode", "left"))
    return out.select("periode",
                      *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
                        for c in ["lines", "unknown_code_lines", "double_posted_lines",
                                  "member_mismatch_lines", "items_without_lines"]])


def late_payroll_corrections(t: Tables, lag_days: int = 45) -> DataFrame:
    """Payroll lines created more than ``lag_days`` days after their month
    ended; they change months that were already reported."""
    next_start = F.add_months(period_start(F.col("periode")), 1).cast("timestamp_ntz")
    items = t["payroll_item"].withColumn("_next", next_start)
    late = items.where(F.col("created_at") > F.col("_next") + F.make_dt_interval(F.lit(lag_days)))
    seconds = (F.unix_micros(F.col("created_at").cast("timestamp"))
               - F.unix_micros(F.col("_next").cast("timestamp"))) / 1_000_000
    return late.select("id", "periode", "member_id", "created_at",
                       F.floor(seconds / 86400).cast("bigint").alias("days_after"),
                       F.col("deleted_at").isNull().alias("live"))


def headcount_by_department(t: Tables) -> DataFrame:
    """Monthly headcount per department with joiners and leavers."""
    rows = live(t["payroll_item"])
    joined = period_of(F.col("addin_join_date")) == F.col("periode")
    left_ = period_of(F.col("addin_termination_date")) == F.col("periode")
    return (rows.groupBy("periode", F.col("addin_department_name").alias("department"))
            .agg(F.countDistinct("member_id").alias("headcount"),
                 F.countDistinct(F.when(joined, F.col("member_id"))).alias("joiners"),
                 F.countDistinct(F.when(left_, F.col("member_id"))).alias("leavers")))


# --- reference SQL -----------------------------------------------------------

_PIVOT_SQL_MEASURES = ",\n".join(
    f"  CAST(sum(CASE WHEN {cond} THEN corporate_contribution ELSE 0 END) AS DECIMAL(38,2)) AS {kind}_company,\n"
    f"  CAST(sum(CASE WHEN {cond} THEN employee_contribution ELSE 0 END) AS DECIMAL(38,2)) AS {kind}_employee"
    for kind, cond in (
        (k, "code IN (" + ", ".join(f"'{c}'" for c in codes) + ")") for k, codes in CONTRIBUTION_KINDS.items()))

_PIVOT_SQL = f"""SELECT periode, payroll_data_item_id, member_id,
{_PIVOT_SQL_MEASURES}
FROM (SELECT *, rtrim(upper(bpjs_def)) AS code FROM bpjs_detail WHERE deleted_at IS NULL) d
GROUP BY periode, payroll_data_item_id, member_id"""

LATEST_PERIOD_SQL = "(SELECT max(periode) FROM payroll_item WHERE deleted_at IS NULL)"

BPJS_CONTRIBUTION_PIVOT_SQL = (f"SELECT payroll_data_item_id, member_id, {', '.join(PIVOT_COLUMNS)} "
                               f"FROM ({_PIVOT_SQL}) q WHERE periode = {LATEST_PERIOD_SQL}")

MONTHLY_PAYROLL_ALL_PERIODS_SQL = f"""WITH c AS ({_PIVOT_SQL}),
x AS (SELECT p.*, c.jht_company, c.jht_employee, c.jkm_company, c.jkm_employee, c.jp_company, c.jp_employee,
        c.ks_company, c.ks_employee, c.jkk_company, c.jkk_employee,
        addin_premi_traksi + addin_premi_tetap + addin_premi_teknis + addin_premi_lainnya
          + addin_premi_supervisi + addin_premi_support + monthly_incentive AS total_premi
      FROM payroll_item p LEFT JOIN c ON c.periode = p.periode AND c.payroll_data_item_id = p.id
        AND c.member_id = p.member_id
      WHERE p.deleted_at IS NULL)
SELECT periode, addin_department_name AS department, work_location_name AS afdeling, employee_id,
  name AS employee_name, addin_employment_statuses AS employee_type, addin_grade_name AS grade,
  addin_join_date AS join_date, addin_termination_date AS termination_date,
  addin_position_name AS job_position, addin_total_hk AS total_hk,
  addin_total_overtime_duration AS total_overtime_hours, addin_upah AS upah, back_pay AS rapel,
  addin_tunjangan_acting AS acting_allowance, CAST(total_premi AS DECIMAL(38,2)) AS total_premi,
  addin_total_allowance AS total_allowance, addin_overtime AS overtime,
  CAST(jkk_company + jkm_company AS DECIMAL(38,2)) AS total_jkk,
  CAST(ks_company AS DECIMAL(38,2)) AS total_bpjsks,
  CAST(addin_upah + total_premi + addin_overtime + back_pay + jkk_company + jkm_company + ks_company
       + addin_total_allowance AS DECIMAL(38,2)) AS total_income,
  addin_rupiah_mangkir AS potongan_mangkir,
  CAST(jkk_company + jkm_company + jht_employee + jp_employee AS DECIMAL(38,2)) AS potongan_jamsostek,
  CAST(ks_company + ks_employee AS DECIMAL(38,2)) AS potongan_bpjs_kesehatan,
  CAST(addin_loan_deduction + overpayment AS DECIMAL(38,2)) AS potongan_pinjaman,
  addin_pph21_deduction AS pph21,
  CAST(addin_loan_deduction + overpayment + ks_company + ks_employee + jkk_company + jkm_company
       + jht_employee + jp_employee + addin_pph21_deduction + addin_rupiah_mangkir AS DECIMAL(38,2))
    AS total_potongan,
  total_payable AS thp
FROM x"""

MONTHLY_PAYROLL_REPORT_SQL = (f"SELECT * FROM ({MONTHLY_PAYROLL_ALL_PERIODS_SQL}) q "
                              f"WHERE periode = {LATEST_PERIOD_SQL}")

LIVE_PAYROLL_PREVIOUS_MONTH_SQL = f"""SELECT id, periode, member_id, employee_id FROM payroll_item
WHERE deleted_at IS NULL AND periode = {LATEST_PERIOD_SQL}"""

THP_DISCREPANCY_SQL = f"""SELECT employee_id, periode, thp,
  CAST(total_income - total_potongan AS DECIMAL(38,2)) AS computed,
  CAST(thp - (total_income - total_potongan) AS DECIMAL(38,2)) AS difference
FROM ({MONTHLY_PAYROLL_REPORT_SQL}) r"""

DEPARTMENT_PAYROLL_MONTHLY_SQL = """SELECT periode, addin_department_name AS department,
  count(DISTINCT member_id) AS headcount, count(*) AS lines,
  CAST(sum(addin_upah) AS DECIMAL(38,2)) AS upah, CAST(sum(addin_overtime) AS DECIMAL(38,2)) AS overtime,
  CAST(sum(total_payable) AS DECIMAL(38,2)) AS thp
FROM payroll_item WHERE deleted_at IS NULL GROUP BY 1, 2"""

PAYROLL_MONTH_OVER_MONTH_SQL = """WITH m AS (SELECT member_id, periode, CAST(sum(total_payable) AS DECIMAL(38,2)) AS thp
           FROM payroll_item WHERE deleted_at IS NULL GROUP BY 1, 2)
SELECT m.member_id, m.periode, m.thp, p.thp AS prev_thp, CAST(m.thp - p.thp AS DECIMAL(38,2)) AS change
FROM m LEFT JOIN m p ON p.member_id = m.member_id
  AND p.periode = strftime(CAST(m.periode || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

REISSUED_PAYROLL_ITEMS_SQL = """SELECT member_id, periode, count(*) AS lines,
  count(deleted_at) AS deleted_lines, count(*) - count(deleted_at) AS live_lines,
  CASE WHEN count(*) - count(deleted_at) = 1 THEN max(CASE WHEN deleted_at IS NULL THEN id END) END
    AS live_item_id,
  max(deleted_at) AS last_deleted_at
FROM payroll_item GROUP BY 1, 2 HAVING count(*) >= 2"""

BPJS_RECONCILIATION_SQL = f"""WITH i AS (SELECT id, periode, member_id FROM payroll_item WHERE deleted_at IS NULL),
l AS (SELECT *, rtrim(upper(bpjs_def)) AS code FROM bpjs_detail WHERE deleted_at IS NULL),
pl AS (SELECT periode, count(*) AS lines,
         count(*) FILTER (WHERE code IS NULL OR code NOT IN ({", ".join(f"'{c}'" for c in KNOWN_CODES)}))
           AS unknown_code_lines
       FROM l GROUP BY 1),
d AS (SELECT periode, sum(n - 1) AS double_posted_lines FROM (
        SELECT periode, count(*) AS n FROM l
        GROUP BY periode, payroll_data_item_id, member_id, code, corporate_contribution, employee_contribution)
      GROUP BY 1),
mm AS (SELECT l.periode, count(*) AS member_mismatch_lines FROM l JOIN i ON i.id = l.payroll_data_item_id
       WHERE i.member_id <> l.member_id GROUP BY 1),
o AS (SELECT periode, count(*) AS items_without_lines FROM i
      WHERE id NOT IN (SELECT payroll_data_item_id FROM l) GROUP BY 1),
p AS (SELECT periode FROM i UNION SELECT periode FROM l)
SELECT p.periode, CAST(coalesce(pl.lines, 0) AS BIGINT) AS lines,
  CAST(coalesce(pl.unknown_code_lines, 0) AS BIGINT) AS unknown_code_lines,
  CAST(coalesce(d.double_posted_lines, 0) AS BIGINT) AS double_posted_lines,
  CAST(coalesce(mm.member_mismatch_lines, 0) AS BIGINT) AS member_mismatch_lines,
  CAST(coalesce(o.items_without_lines, 0) AS BIGINT) AS items_without_lines
FROM p LEFT JOIN pl USING (periode) LEFT JOIN d USING (periode) LEFT JOIN mm USING (periode)
LEFT JOIN o USING (periode)"""

LATE_PAYROLL_CORRECTIONS_SQL = """WITH x AS (SELECT *, CAST(CAST(periode || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP) AS nx
           FROM payroll_item)
SELECT id, periode, member_id, created_at,
  CAST(floor((epoch_us(created_at) - epoch_us(nx)) / 86400000000) AS BIGINT) AS days_after,
  deleted_at IS NULL AS live
FROM x WHERE created_at > nx + INTERVAL 45 DAY"""

HEADCOUNT_BY_DEPARTMENT_SQL = """SELECT periode, addin_department_name AS department,
  count(DISTINCT member_id) AS headcount,
  count(DISTINCT CASE WHEN strftime(addin_join_date, '%Y-%m') = periode THEN member_id END) AS joiners,
  count(DISTINCT CASE WHEN strftime(addin_termination_date, '%Y-%m') = periode THEN member_id END) AS leavers
FROM payroll_item WHERE deleted_at IS NULL GROUP BY 1, 2"""


# --- jobs --------------------------------------------------------------------
# Period-parameterised jobs run for the latest period that has live payroll
# lines, so a backfilled history always yields a report.

def run_employee_annual_statement(spark: SparkSession, root: str) -> DataFrame:
    return employee_annual_statement(read_tables(spark, root))


def run_monthly_payroll_report(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return monthly_payroll_report(t, latest_period(t))


def run_monthly_payroll_all_periods(spark: SparkSession, root: str) -> DataFrame:
    return monthly_payroll_all_periods(read_tables(spark, root))


def run_bpjs_contribution_pivot(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return bpjs_contribution_pivot(t, latest_period(t))


def run_live_payroll_previous_month(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    # as_of: the first day after the latest period, so its previous month is that period.
    return live_payroll_previous_month(t, F.add_months(period_start(latest_period(t)), 1))


def run_thp_discrepancy(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return thp_discrepancy(t, latest_period(t))


def run_department_payroll_monthly(spark: SparkSession, root: str) -> DataFrame:
    return department_payroll_monthly(read_tables(spark, root))


def run_payroll_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    return payroll_month_over_month(read_tables(spark, root))


def run_reissued_payroll_items(spark: SparkSession, root: str) -> DataFrame:
    return reissued_payroll_items(read_tables(spark, root))


def run_bpjs_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return bpjs_reconciliation(read_tables(spark, root))


def run_late_payroll_corrections(spark: SparkSession, root: str) -> DataFrame:
    return late_payroll_corrections(read_tables(spark, root))


def run_headcount_by_department(spark: SparkSession, root: str) -> DataFrame:
    return headcount_by_department(read_tables(spark, root))


EMPLOYEE_ANNUAL_STATEMENT_SQL = f"""WITH r AS ({MONTHLY_PAYROLL_ALL_PERIODS_SQL.replace(
    "SELECT periode, addin_department_name", "SELECT member_id, periode, addin_department_name")})
SELECT member_id, periode[1:4] AS year, count(DISTINCT periode) AS months,
  CAST(sum(total_income) AS DECIMAL(38,2)) AS total_income, CAST(sum(total_potongan) AS DECIMAL(38,2)) AS total_potongan,
  CAST(sum(pph21) AS DECIMAL(38,2)) AS pph21, CAST(sum(thp) AS DECIMAL(38,2)) AS thp,
  count(*) FILTER (WHERE total_income IS NULL OR total_potongan IS NULL) AS incomplete_lines
FROM r GROUP BY 1, 2"""

_KEYED_REPORT_SQL = MONTHLY_PAYROLL_ALL_PERIODS_SQL.replace(
    "SELECT periode, addin_department_name", "SELECT id, member_id, periode, addin_department_name")
_REPORTED_REPORT_SQL = _KEYED_REPORT_SQL.replace("FROM payroll_item p", "FROM items_then p").replace(
    "FROM bpjs_detail", "FROM lines_then")
_CLOSED_SQL = "CAST(CAST(periode || '-01' AS DATE) + INTERVAL 2 MONTH AS TIMESTAMP)"

PAYROLL_RESTATEMENTS_SQL = f"""WITH items_then AS (
  SELECT * REPLACE (CASE WHEN deleted_at < {_CLOSED_SQL} THEN deleted_at END AS deleted_at) FROM payroll_item
  WHERE created_at < {_CLOSED_SQL}),
lines_then AS (
  SELECT * REPLACE (CASE WHEN deleted_at < {_CLOSED_SQL} THEN deleted_at END AS deleted_at) FROM bpjs_detail),
n AS ({_KEYED_REPORT_SQL}), r AS ({_REPORTED_REPORT_SQL}),
changed AS (SELECT id FROM ((SELECT * FROM n EXCEPT SELECT * FROM r) UNION ALL (SELECT * FROM r EXCEPT SELECT * FROM n)))
SELECT id, coalesce(n.periode, r.periode) AS periode, coalesce(n.member_id, r.member_id) AS member_id,
  CASE WHEN r.periode IS NULL THEN 'added' WHEN n.periode IS NULL THEN 'removed' ELSE 'changed' END AS change,
  r.total_income AS total_income_reported, n.total_income AS total_income_now,
  r.total_potongan AS total_potongan_reported, n.total_potongan AS total_potongan_now,
  r.thp AS thp_reported, n.thp AS thp_now
FROM n FULL JOIN r USING (id) WHERE id IN (SELECT id FROM changed)"""
