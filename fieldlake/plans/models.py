"""Predictive and statistical jobs: order duration model, payroll cost
forecast and payroll anomaly scores.

Training and scoring run on the cluster (MLlib pipelines, window and group
statistics); nothing is collected to the Spark driver.  Held-out rows are chosen by
a hash of the key, so the split is stable across runs and partitionings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import period_start
from ..operators.plan_actual import planned_cells
from ..sources.tables import read_tables
from .payroll import MONEY, PIVOT_COLUMNS, contribution_pivot, live

Tables = Mapping[str, DataFrame]

CATEGORICAL = ["type_work_order_id", "production_unit_id", "project_id", "period_id", "culture_id"]
LEAST_ORDERS = 25
HOLDOUT_BUCKETS = 5  # one bucket in five is held out for evaluation


def _holdout(key) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(HOLDOUT_BUCKETS)) == 0


def order_duration_features(t: Tables) -> DataFrame:
    """One row per work order: categorical ids as text, total planned area
    over its distinct planned cells, and ``days_open`` (fractional days from
    opening to closing) for closed orders."""
    plan = (planned_cells(t["wo_view"], drop_null_cell=True).groupBy("work_order_id")
            .agg(F.sum("planned_area").cast("double").alias("planned_area")))
    wo = t["work_order"]
    seconds = (F.unix_micros(F.col("closing_date").cast("timestamp"))
               - F.unix_micros(F.col("opening_date").cast("timestamp"))) / 1e6
    days = F.when((F.col("status") == 0) & F.col("closing_date").isNotNull() & (seconds >= 0), seconds / 86400.0)
    return (wo.select(F.col("id").alias("work_order_id"),
                      *[F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(c) for c in CATEGORICAL],
                      days.alias("days_open"))
            .join(plan, "work_order_id", "left")
            .withColumn("planned_area", F.coalesce("planned_area", F.lit(0.0)))
            .withColumn("holdout", _holdout(F.col("work_order_id"))))


def order_close_duration_model(t: Tables, max_iter: int = 30, max_depth: int = 5) -> DataFrame:
    """Learn days-open from type, unit, project, period, culture and planned
    area with gradient-boosted trees, trained on closed orders outside the
    held-out bucket.  Returns every order with its prediction: columns
    ``work_order_id``, ``days_open`` (NULL while open), ``predicted_days``,
    ``holdout``.

    Most orders close soon and a few stay open very long, so the trees learn the
    logarithm of the days, and a leaf needs ``LEAST_ORDERS`` orders.  Predictions
    are then scaled so that half of the training orders stay open longer than
    predicted, which keeps the mean absolute error low."""
    data = order_duration_features(t).withColumn("log_days", F.log1p("days_open"))
    # One indexer over all categorical columns: a single pass to learn the labels.
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["planned_area"],
                                outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="log_days", predictionCol="predicted_log",
                       maxIter=max_iter, maxDepth=max_depth, minInstancesPerNode=LEAST_ORDERS, seed=7)
    train = data.where(F.col("days_open").isNotNull() & ~F.col("holdout"))
    model = Pipeline(stages=[indexer, encoder, assembler, gbt]).fit(train)
    days = F.greatest(F.expm1("predicted_log"), F.lit(0.0))
    scale = model.transform(train).where(days > 0).agg(F.percentile_approx(F.col("days_open") / days, 0.5, 1000)).first()[0]
    scored = model.transform(data).withColumn("predicted_days", days * (1.0 if scale is None else scale))
    return scored.select("work_order_id", "days_open", "predicted_days", "holdout")


def duration_model_errors(scored: DataFrame) -> DataFrame:
    """Mean absolute error of the model and of the training-mean baseline
    on held-out closed orders."""
    labelled = scored.where(F.col("days_open").isNotNull())
    mean_train = labelled.where(~F.col("holdout")).agg(F.avg("days_open")).first()[0]
    test = labelled.where(F.col("holdout"))
    return test.agg(F.avg(F.abs(F.col("predicted_days") - F.col("days_open"))).alias("model_mae"),
                    F.avg(F.abs(mean_train - F.col("days_open"))).alias("baseline_mae"),
                    F.count(F.lit(1)).alias("test_orders"))


# --- payroll cost forecast ---------------------------------------------------

def department_monthly_cost(t: Tables) -> DataFrame:
    """Employer cost per department and period over live payroll lines:
    ``lines``, ``thp`` (take-home pay), ``company_contributions`` (the
    company side of all social-insurance kinds) and ``cost`` (their sum),
    NULL amounts counted as 0."""
    company = [c for c in PIVOT_COLUMNS if c.endswith("_company")]
    contrib = (contribution_pivot(t).select("periode", F.col("payroll_data_item_id").alias("id"), "member_id",
                                            sum((F.coalesce(F.col(c), F.lit(0)) for c in company[1:]),
                                                F.coalesce(F.col(company[0]), F.lit(0))).alias("company")))
    lines = live(t["payroll_item"]).select("id", "periode", "member_id", "addin_department_name", "total_payable")
    costs = lines.join(contrib, ["periode", "id", "member_id"], "left")
    thp = F.sum(F.coalesce("total_payable", F.lit(0))).cast(MONEY)
    company_sum = F.sum(F.coalesce("company", F.lit(0))).cast(MONEY)
    grouped = (costs.groupBy("periode", F.col("addin_department_name").alias("department"))
               .agg(F.count(F.lit(1)).alias("lines"), thp.alias("thp"), company_sum.alias("company_contributions")))
    return grouped.withColumn("cost", (F.col("thp") + F.col("company_contributions")).cast(MONEY))


PAYROLL_EMPLOYER_COST_SQL = """WITH c AS (
  SELECT periode, payroll_data_item_id, member_id,
    sum(CASE WHEN code IN ('JHT', 'JKM', 'JP', 'KS', 'JKK1', 'JKK2', 'JKK3', 'JKK4')
             THEN coalesce(corporate_contribution, 0) ELSE 0 END) AS company,
    count(*) AS n
  FROM (SELECT *, rtrim(upper(bpjs_def)) AS code FROM bpjs_detail WHERE deleted_at IS NULL) d
  GROUP BY 1, 2, 3),
x AS (SELECT p.periode, p.addin_department_name AS department, coalesce(p.total_payable, 0) AS thp,
        coalesce(c.company, 0) AS company
      FROM payroll_item p LEFT JOIN c ON c.periode = p.periode AND c.payroll_data_item_id = p.id
        AND c.member_id = p.member_id
      WHERE p.deleted_at IS NULL)
SELECT periode, department, count(*) AS lines, CAST(sum(thp) AS DECIMAL(38,2)) AS thp,
  CAST(sum(company) AS DECIMAL(38,2)) AS company_contributions,
  CAST(sum(thp) + sum(company) AS DECIMAL(38,2)) AS cost
FROM x GROUP BY 1, 2"""


def payroll_cost_forecast(t: Tables) -> DataFrame:
    """Next month's cost per department from a least-squares trend over the
    department's whole history (the last cost itself when fewer than 3 periods
    exist), for the month after the table's latest period.  Columns: ``department``,
    ``forecast_period``, ``months_used``, ``last_period``, ``last_cost``,
    ``forecast_cost``."""
    monthly = department_monthly_cost(t).withColumn("cost", F.col("cost").cast("double")).withColumn(
        "x", F.months_between(period_start(F.col("periode")), F.lit("2000-01-01").cast("date")))
    last = monthly.groupBy("department").agg(F.max("x").alias("last_x"))
    newest = monthly.select(F.max("x")).scalar()
    fit = (monthly.join(last, "department").withColumn("next_x", newest + 1).groupBy("department", "next_x")
           .agg(F.count(F.lit(1)).alias("months_used"), F.regr_slope("cost", "x").alias("slope"),
                F.regr_intercept("cost", "x").alias("intercept"),
                F.max_by("periode", "x").alias("last_period"), F.max_by("cost", "x").alias("last_cost")))
    trend = F.col("intercept") + F.col("slope") * F.col("next_x")
    forecast = F.when((F.col("months_used") >= 3) & F.col("slope").isNotNull(), F.greatest(trend, F.lit(0.0))) \
        .otherwise(F.col("last_cost"))
    return fit.select("department",
                      F.date_format(F.add_months(F.lit("2000-01-01").cast("date"), F.col("next_x").cast("int")), "yyyy-MM")
                      .alias("forecast_period"),
                      "months_used", "last_period", "last_cost", forecast.alias("forecast_cost"))


# --- payroll anomaly scores --------------------------------------------------

DEDUCTION_COLUMNS = ["addin_rupiah_mangkir", "addin_pph21_deduction", "addin_loan_deduction", "overpayment"]
PREMIUM_COLUMNS = ["addin_premi_traksi", "addin_premi_tetap", "addin_premi_teknis", "addin_premi_lainnya",
                   "addin_premi_supervisi", "addin_premi_support", "monthly_incentive"]
ANOMALY_THRESHOLD = 3.0


def _z(value, mean, std) -> F.Column:
    """Deviations from the mean; where all values were equal, 1 % of them counts
    as one deviation, so a change after a constant history shows."""
    return (value - mean) / F.when(std > 0, std).when(std == 0, F.greatest(F.abs(mean) * 0.01, F.lit(0.01)))


def payroll_anomaly_scores(t: Tables) -> DataFrame:
    """Score each live payroll line against the employee's earlier lines and
    against its department in the same period, each by take-home pay, premiums
    and deductions.  ``score`` is the largest absolute z-score; ``is_anomaly``
    marks scores above 3."""
    measures = ("thp", "premiums", "deductions")
    lines = live(t["payroll_item"]).select(
        "id", "member_id", "periode", F.col("addin_department_name").alias("department"),
        F.col("total_payable").cast("double").alias("thp"),
        sum((F.coalesce(F.col(c), F.lit(0)) for c in PREMIUM_COLUMNS[1:]),
            F.coalesce(F.col(PREMIUM_COLUMNS[0]), F.lit(0))).cast("double").alias("premiums"),
        sum((F.coalesce(F.col(c), F.lit(0)) for c in DEDUCTION_COLUMNS[1:]),
            F.coalesce(F.col(DEDUCTION_COLUMNS[0]), F.lit(0))).cast("double").alias("deductions"))
    history = Window.partitionBy("member_id").orderBy("periode", "id").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumns({f"e_{name}_{c}": of(c).over(history) for c in measures
                               for name, of in (("mean", F.avg), ("std", F.stddev_samp))})
    dept = (lines.groupBy("periode", "department")
            .agg(*[F.avg(c).alias(f"d_mean_{c}") for c in measures],
                 *[F.stddev_samp(c).alias(f"d_std_{c}") for c in measures]))
    scored = lines.join(dept, ["periode", "department"], "inner").select(
        "id", "member_id", "periode", "department", "thp", "premiums", "deductions",
        *[_z(F.col(c), F.col(f"{by[0]}_mean_{c}"), F.col(f"{by[0]}_std_{c}")).alias(f"z_{by}_{c}")
          for by in ("employee", "department") for c in measures])
    zs = [f"z_{by}_{c}" for by in ("employee", "department") for c in measures]
    score = F.greatest(*[F.coalesce(F.abs(F.col(z)), F.lit(0.0)) for z in zs])
    return scored.withColumn("score", score).withColumn("is_anomaly", F.col("score") > ANOMALY_THRESHOLD)


# --- jobs --------------------------------------------------------------------

def run_order_close_duration_model(spark: SparkSession, root: str) -> DataFrame:
    return order_close_duration_model(read_tables(spark, root))


def run_payroll_cost_forecast(spark: SparkSession, root: str) -> DataFrame:
    return payroll_cost_forecast(read_tables(spark, root))


def run_payroll_employer_cost(spark: SparkSession, root: str) -> DataFrame:
    return department_monthly_cost(read_tables(spark, root))


def run_payroll_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    return payroll_anomaly_scores(read_tables(spark, root))
