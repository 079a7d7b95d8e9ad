"""Field activity analytics over executed cell entries, and data audits.

Executed work is a cell entry (area on one cell) under an entry (one day's
execution) under a work order.  Cells are placed on the land hierarchy by
joining one flattened path per land layer, so fact rows meet the hierarchy
in a single join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import period_of
from ..operators import hierarchy
from ..operators.plan_actual import AREA, executed_cells
from ..session import lake_root, run_id
from ..sources.tables import read_tables
from .work_orders import order_progress_summary

Tables = Mapping[str, DataFrame]


def farm_of_cells(land_layer: DataFrame) -> DataFrame:
    """(cell_id, farm_id): the great-grandparent of every land layer row,
    NULL when a link is missing."""
    return hierarchy.node_paths(land_layer, depth=3, strict=False).select("cell_id", "farm_id")


def executed_on_farms(t: Tables) -> DataFrame:
    """Cell entries of existing entries with their farm (NULL when the cell
    cannot be placed)."""
    executed = executed_cells(t["wo_entry"], t["cell_entry"])
    return executed.join(farm_of_cells(t["land_layer"]), "cell_id", "left")


def farm_daily_executed_area(t: Tables) -> DataFrame:
    """Executed area, entries and cells per farm and calendar day."""
    rows = executed_on_farms(t).withColumn("day", F.to_date("execution_date"))
    return (rows.groupBy("farm_id", "day")
            .agg(F.sum("total_area").cast(AREA).alias("executed_area"),
                 F.countDistinct("entry_id").alias("entries"),
                 F.countDistinct("cell_id").alias("cells")))


FARM_DAILY_EXECUTED_AREA_SQL = """WITH f AS (
  SELECT c.id AS cell_id, fa.id AS farm_id FROM land_layer c
  LEFT JOIN land_layer p ON p.id = c.parent_id LEFT JOIN land_layer b ON b.id = p.parent_id
  LEFT JOIN land_layer fa ON fa.id = b.parent_id)
SELECT f.farm_id, CAST(e.execution_date AS DATE) AS day,
  CAST(sum(c.total_area) AS DECIMAL(38,4)) AS executed_area,
  count(DISTINCT e.id) AS entries, count(DISTINCT c.cell_agr_id) AS cells
FROM cell_entry c JOIN wo_entry e ON e.id = c.work_order_entry_id
LEFT JOIN f ON f.cell_id = c.cell_agr_id
GROUP BY 1, 2"""


def team_monthly_output(t: Tables) -> DataFrame:
    """Entries, orders and executed area per team and execution month."""
    entries = (t["wo_entry"].select(F.col("id").alias("entry_id"), "work_order_id", "execution_date")
               .join(t["work_order"].select(F.col("id").alias("work_order_id"), "team_id"), "work_order_id", "inner"))
    areas = (t["cell_entry"].groupBy(F.col("work_order_entry_id").alias("entry_id"))
             .agg(F.sum("total_area").alias("area")))
    rows = entries.join(areas, "entry_id", "left").withColumn("month", period_of(F.col("execution_date")))
    return (rows.groupBy("team_id", "month")
            .agg(F.countDistinct("entry_id").alias("entries"),
                 F.countDistinct("work_order_id").alias("orders"),
                 F.coalesce(F.sum("area"), F.lit(0)).cast(AREA).alias("executed_area")))


TEAM_MONTHLY_OUTPUT_SQL = """SELECT w.team_id, strftime(e.execution_date, '%Y-%m') AS month,
  count(DISTINCT e.id) AS entries, count(DISTINCT e.work_order_id) AS orders,
  CAST(coalesce(sum(c.total_area), 0) AS DECIMAL(38,4)) AS executed_area
FROM wo_entry e JOIN work_order w ON w.id = e.work_order_id
LEFT JOIN cell_entry c ON c.work_order_entry_id = e.id
GROUP BY 1, 2"""


def variety_planted_area(t: Tables) -> DataFrame:
    """Area credited to each planted variety per execution month; a cell
    entry credits its full area to each distinct variety it planted."""
    executed = executed_cells(t["wo_entry"], t["cell_entry"])
    planted = (executed.select("cell_entry_id", "total_area", "execution_date",
                               F.explode(F.array_distinct("variety_ids")).alias("variety_id"))
               .where(F.col("variety_id").isNotNull())
               .withColumn("month", period_of(F.col("execution_date"))))
    grouped = (planted.groupBy("variety_id", "month")
               .agg(F.count(F.lit(1)).alias("cell_entries"),
                    F.sum("total_area").cast(AREA).alias("planted_area")))
    names = t["code_table"].select(F.col("id").alias("variety_id"), F.col("description").alias("variety"))
    return (grouped.join(names, "variety_id", "left")
            .select("variety_id", "month", "variety", "cell_entries", "planted_area"))


VARIETY_PLANTED_AREA_SQL = """WITH v AS (
  SELECT c.id, c.total_area, e.execution_date, unnest(list_distinct(c.variety_ids)) AS variety_id
  FROM cell_entry c JOIN wo_entry e ON e.id = c.work_order_entry_id)
SELECT v.variety_id, strftime(v.execution_date, '%Y-%m') AS month, ct.description AS variety,
  count(*) AS cell_entries, CAST(sum(v.total_area) AS DECIMAL(38,4)) AS planted_area
FROM v LEFT JOIN code_table ct ON ct.id = v.variety_id
WHERE v.variety_id IS NOT NULL
GROUP BY v.variety_id, month, ct.description"""


def late_entries_audit(t: Tables) -> DataFrame:
    """Entries executed after their work order was closed."""
    orders = t["work_order"].select(F.col("id").alias("work_order_id"),
                                    F.col("closing_date").alias("order_closing_date"))
    rows = (t["wo_entry"].select(F.col("id").alias("entry_id"), "work_order_id", "execution_date")
            .join(orders, "work_order_id", "inner")
            .where(F.col("order_closing_date") < F.col("execution_date")))
    micros = (F.unix_micros(F.col("execution_date").cast("timestamp"))
              - F.unix_micros(F.col("order_closing_date").cast("timestamp")))
    return rows.select("entry_id", "work_order_id", "execution_date", "order_closing_date",
                       F.floor(micros / 3_600_000_000).cast("bigint").alias("hours_late"))


LATE_ENTRIES_AUDIT_SQL = """SELECT e.id AS entry_id, e.work_order_id, e.execution_date,
  w.closing_date AS order_closing_date,
  CAST(floor((epoch_us(e.execution_date) - epoch_us(w.closing_date)) / 3600000000) AS BIGINT) AS hours_late
FROM wo_entry e JOIN work_order w ON w.id = e.work_order_id
WHERE w.closing_date IS NOT NULL AND w.closing_date < e.execution_date"""


def overdue_open_orders(t: Tables, as_of, n_days: int) -> DataFrame:
    """Open or pending orders, opened at least ``n_days`` before ``as_of``,
    with no execution in the ``n_days`` up to ``as_of``."""
    as_of_col = as_of if not isinstance(as_of, (dt.datetime, dt.date)) else F.lit(as_of).cast("timestamp_ntz")
    since = as_of_col - F.make_dt_interval(F.lit(n_days))
    orders = t["work_order"].where(F.col("status").isin(1, 2) & (F.col("opening_date") <= since))
    entries = t["wo_entry"].select("work_order_id", "execution_date").where(F.col("execution_date") <= as_of_col)
    activity = entries.groupBy("work_order_id").agg(
        F.max("execution_date").alias("last_execution"),
        F.max(F.when(F.col("execution_date") >= since, 1)).alias("_recent"))
    rows = (orders.join(activity, orders.id == activity.work_order_id, "left")
            .where(F.col("_recent").isNull()))
    micros = F.unix_micros(as_of_col.cast("timestamp")) - F.unix_micros(F.col("opening_date").cast("timestamp"))
    return rows.select("id", "code", "status", "opening_date", "last_execution",
                       F.floor(micros / 86_400_000_000).cast("bigint").alias("days_open"))


# The registered audit looks 30 days back from the latest execution in the data.
OVERDUE_DAYS = 30

OVERDUE_OPEN_ORDERS_SQL = f"""WITH a AS (SELECT max(execution_date) AS as_of FROM wo_entry),
act AS (SELECT work_order_id, max(execution_date) AS last_execution,
          max(CASE WHEN execution_date >= (SELECT as_of FROM a) - INTERVAL {OVERDUE_DAYS} DAY THEN 1 END) AS recent
        FROM wo_entry WHERE execution_date <= (SELECT as_of FROM a) GROUP BY 1)
SELECT w.id, w.code, w.status, w.opening_date, act.last_execution,
  CAST(floor((epoch_us((SELECT as_of FROM a)) - epoch_us(w.opening_date)) / 86400000000) AS BIGINT) AS days_open
FROM work_order w LEFT JOIN act ON act.work_order_id = w.id
WHERE w.status IN (1, 2) AND w.opening_date <= (SELECT as_of FROM a) - INTERVAL {OVERDUE_DAYS} DAY
  AND act.recent IS NULL"""


def crop_cell_coverage(t: Tables) -> DataFrame:
    """Cells, area rows and planting records per (project, period, culture)
    from the nested crop lists of cell areas."""
    crops = (t["cell_area"].select(F.col("id").alias("area_id"), "cell_id", F.explode("crops").alias("c"))
             .select("area_id", "cell_id", F.col("c.period_id").alias("period_id"),
                     F.col("c.culture_id").alias("culture_id"), F.col("c.plant").alias("plant")))
    areas = t["cell_area"].select(F.col("id").alias("area_id"), "project_id")
    return (crops.join(areas, "area_id", "inner")
            .groupBy("project_id", "period_id", "culture_id")
            .agg(F.countDistinct("cell_id").alias("cells"), F.countDistinct("area_id").alias("area_rows"),
                 F.count(F.when(F.col("plant") == 1, 1)).alias("planting_records")))


CROP_CELL_COVERAGE_SQL = """WITH c AS (SELECT id AS area_id, cell_id, project_id, unnest(crops, recursive := true)
           FROM cell_area WHERE crops IS NOT NULL AND len(crops) > 0)
SELECT project_id, period_id, culture_id, count(DISTINCT cell_id) AS cells,
  count(DISTINCT area_id) AS area_rows, count(*) FILTER (WHERE plant = 1) AS planting_records
FROM c GROUP BY 1, 2, 3"""


# --- reference integrity -----------------------------------------------------

# (child table, child column, parent table, parent column, child key column)
INTEGRITY_CHECKS = [
    ("work_order", "type_work_order_id", "code_table", "id", "id"),
    ("work_order", "production_unit_id", "code_table", "id", "id"),
    ("work_order", "project_id", "code_table", "id", "id"),
    ("work_order", "period_id", "code_table", "id", "id"),
    ("work_order", "culture_id", "code_table", "id", "id"),
    ("work_order", "team_id", "code_table", "id", "id"),
    ("wo_entry", "work_order_id", "work_order", "id", "id"),
    ("cell_entry", "work_order_entry_id", "wo_entry", "id", "id"),
    ("cell_entry", "cell_agr_id", "land_layer", "id", "id"),
    ("wo_view", "id", "work_order", "id", "id"),
    ("wo_view", "id_lanc", "wo_entry", "id", "id"),
    ("wo_view", "id_cell_os", "land_layer", "id", "id"),
    ("wo_view", "id_cell_lanc", "land_layer", "id", "id"),
    ("wo_view", "id_operacao_os", "work_process", "id", "id"),
    ("wo_view", "id_operacao_lanc", "work_process", "id", "id"),
    ("land_layer", "parent_id", "land_layer", "id", "id"),
    ("work_process", "parent_id", "work_process", "id", "id"),
    ("cell_area", "cell_id", "land_layer", "id", "id"),
]
_PARENTS = sorted({parent for _, _, parent, _, _ in INTEGRITY_CHECKS})


def _references(t: Tables, *keep: str) -> DataFrame:
    """Every non-NULL reference as its check's number, its parent table's
    number and ``value``, with the child's ``row_key`` if kept; each child table
    is scanned once."""
    by_child: dict[str, list] = {}
    for i, (child, column, parent, _, key) in enumerate(INTEGRITY_CHECKS):
        ref = F.struct(F.lit(i).alias("check"), F.lit(_PARENTS.index(parent)).alias("parent"),
                       F.col(column).cast("bigint").alias("value"))
        by_child.setdefault((child, key), []).append(ref)
    parts = [t[child].select(F.col(key).alias("row_key"), F.inline(F.array(*refs)))
             .where(F.col("value").isNotNull()).select(*keep, "check", "parent", "value")
             for (child, key), refs in by_child.items()]
    return reduce(DataFrame.unionByName, parts)


def _counted_references(t: Tables) -> DataFrame:
    """One row per check and value: ``check``, ``value``, ``rows`` that hold it, and
    ``found``, NULL if no parent row has it."""
    keys = reduce(DataFrame.unionByName, [
        t[parent].select(F.lit(_PARENTS.index(parent)).alias("parent"), F.col(column).cast("bigint").alias("value"))
        for parent, column in sorted({(parent, column) for _, _, parent, column, _ in INTEGRITY_CHECKS})])
    counted = _references(t).groupBy("check", "parent", "value").agg(F.count("*").alias("rows"))
    # hash joins hold one side only, and sort neither
    return counted.join(keys.distinct().withColumn("found", F.lit(True)).hint("shuffle_hash"), ["parent", "value"], "left")


def _check_names(t: Tables) -> DataFrame:
    return t["work_order"].sparkSession.createDataFrame(
        [(i, child, column) for i, (child, column, *_) in enumerate(INTEGRITY_CHECKS)],
        "check int, table_name string, column_name string")


def dangling_references(t: Tables) -> DataFrame:
    """Every child row whose non-NULL reference names no parent row:
    ``table_name``, ``column_name``, ``row_key`` (the child's key), ``value``.

    The values are judged once each; the rows then only pass by the dangling
    values, so a value that very many rows share takes no memory."""
    values = _counted_references(t).where(F.col("found").isNull()).select("check", "value")
    return (_references(t, "row_key").join(values.hint("shuffle_hash"), ["check", "value"])
            .join(F.broadcast(_check_names(t)), "check").select("table_name", "column_name", "row_key", "value"))


def reference_integrity_audit(t: Tables, quarantine_path: str | None = None,
                              max_dangling_rows: int | None = None) -> DataFrame:
    """Checked and dangling row counts per reference.

    All checks run in one plan: each child table is scanned once with its
    reference columns turned into rows, references are pre-aggregated per value
    (so a value used by millions of rows, such as one standing work order,
    becomes one row per task before the shuffle), and one join against the
    parent keys decides which values dangle.

    With ``quarantine_path`` the dangling rows are written there (Parquet,
    a new folder).  With ``max_dangling_rows`` the run fails when more
    dangling rows than that are found.
    """
    totals = (_counted_references(t).groupBy("check")
              .agg(F.sum("rows").alias("checked_rows"),
                   F.sum(F.when(F.col("found").isNull(), F.col("rows"))).alias("dangling_rows")))
    out = (_check_names(t).join(totals, "check", "left")
           .select("table_name", "column_name",
                   F.coalesce(F.col("checked_rows"), F.lit(0)).cast("bigint").alias("checked_rows"),
                   F.coalesce(F.col("dangling_rows"), F.lit(0)).cast("bigint").alias("dangling_rows")))
    if quarantine_path is not None:
        dangling_references(t).write.mode("errorifexists").parquet(quarantine_path)
    if max_dangling_rows is not None:
        total = out.agg(F.sum("dangling_rows")).first()[0] or 0
        if total > max_dangling_rows:
            raise ValueError(f"{total} dangling references exceed the limit of {max_dangling_rows}")
    return out


REFERENCE_INTEGRITY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, '{column}' AS column_name, count(*) AS checked_rows, "
    f"count(*) FILTER (WHERE {column} NOT IN (SELECT {parent_col} FROM {parent} "
    f"WHERE {parent_col} IS NOT NULL)) AS dangling_rows FROM {child} WHERE {column} IS NOT NULL"
    for child, column, parent, parent_col, _ in INTEGRITY_CHECKS)


# --- approximate and statistical summaries ----------------------------------

def daily_cell_sketches(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """One HLL sketch of the cells worked per farm and day (``sketch`` is
    the serialized sketch).  Sketches of any set of days merge into the
    sketch of their union, so they can be stored once per day and rolled
    up to months or any window without rescanning cell entries."""
    rows = executed_on_farms(t).withColumn("day", F.to_date("execution_date"))
    return rows.groupBy("farm_id", "day").agg(F.hll_sketch_agg("cell_id", lg_config_k).alias("sketch"))


def approx_distinct_cells_per_farm_month(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct cells worked per farm and month, rolled up from
    daily sketches.

    Partial sketches are built map-side, so a hot farm never concentrates
    raw rows in one task; small groups stay exact inside the sketch (it
    holds the hashed values themselves until it grows).
    """
    daily = daily_cell_sketches(t, lg_config_k).withColumn("month", period_of(F.col("day")))
    return (daily.groupBy("farm_id", "month")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("cells")))


def exact_distinct_cells_per_farm_month(t: Tables) -> DataFrame:
    """Exact counterpart of ``approx_distinct_cells_per_farm_month``."""
    rows = executed_on_farms(t).withColumn("month", period_of(F.col("execution_date")))
    return rows.groupBy("farm_id", "month").agg(F.countDistinct("cell_id").alias("cells"))


def approx_completion_quantiles_by_type(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of order completion per
    work-order type (Greenwald-Khanna summaries, rank error at most
    ``n / accuracy``)."""
    comp = (order_progress_summary(t).where(F.col("comp").isNotNull())
            .join(t["work_order"].select(F.col("id").alias("work_order_id"), "type_work_order_id"),
                  "work_order_id", "inner"))
    q = (comp.groupBy("type_work_order_id")
         .agg(F.count(F.lit(1)).alias("orders"),
              F.percentile_approx("comp", [0.5, 0.9], accuracy).alias("_q")))
    names = t["code_table"].select(F.col("id").alias("type_work_order_id"),
                                   F.col("description").alias("work_order_type"))
    return (q.join(names, "type_work_order_id", "left")
            .select("type_work_order_id", "work_order_type", "orders",
                    F.col("_q")[0].cast("decimal(38,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(38,2)").alias("p90")))


def approx_heavy_cells(t: Tables, k: int = 100) -> DataFrame:
    """The ``k`` cells with the most cell entries.

    Counts are exact (a map-side combined count per cell, so a hot cell is
    pre-aggregated in every task), which is within any error bound; the top
    ``k`` is taken per partition and merged, never sorting the whole table.
    """
    counts = t["cell_entry"].groupBy(F.col("cell_agr_id").alias("cell_id")).agg(
        F.count(F.lit(1)).alias("entries"))
    return counts.orderBy(F.col("entries").desc(), F.col("cell_id")).limit(k)


def farm_area_trend(t: Tables, origin: str = "2023-01") -> DataFrame:
    """Least-squares line of monthly executed area per farm; x is months
    since ``origin``.  Farms with fewer than 3 months are left out."""
    daily = farm_daily_executed_area(t).where(F.col("farm_id").isNotNull())
    monthly = (daily.groupBy("farm_id", period_of(F.col("day")).alias("month"))
               .agg(F.sum("executed_area").cast("double").alias("y"))
               .where(F.col("y").isNotNull()))
    x = F.months_between(F.to_date(F.concat(F.col("month"), F.lit("-01"))),
                         F.to_date(F.lit(origin + "-01"))).cast("double")
    monthly = monthly.withColumn("x", x)
    return (monthly.groupBy("farm_id")
            .agg(F.count(F.lit(1)).alias("months"), F.regr_slope("y", "x").alias("slope"),
                 F.regr_intercept("y", "x").alias("intercept"))
            .where(F.col("months") >= 3))


FARM_AREA_TREND_SQL = f"""WITH d AS ({FARM_DAILY_EXECUTED_AREA_SQL}),
m AS (SELECT farm_id, strftime(day, '%Y-%m') AS month, CAST(sum(executed_area) AS DOUBLE) AS y
      FROM d WHERE farm_id IS NOT NULL GROUP BY 1, 2 HAVING sum(executed_area) IS NOT NULL),
p AS (SELECT farm_id, y, CAST(date_diff('month', DATE '2023-01-01', CAST(month || '-01' AS DATE)) AS DOUBLE) AS x
      FROM m)
SELECT farm_id, count(*) AS months, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM p GROUP BY farm_id HAVING count(*) >= 3"""


# --- jobs --------------------------------------------------------------------

def run_farm_daily_executed_area(spark: SparkSession, root: str) -> DataFrame:
    return farm_daily_executed_area(read_tables(spark, root))


def run_team_monthly_output(spark: SparkSession, root: str) -> DataFrame:
    return team_monthly_output(read_tables(spark, root))


def run_variety_planted_area(spark: SparkSession, root: str) -> DataFrame:
    return variety_planted_area(read_tables(spark, root))


def run_late_entries_audit(spark: SparkSession, root: str) -> DataFrame:
    return late_entries_audit(read_tables(spark, root))


def run_overdue_open_orders(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    as_of = t["wo_entry"].select(F.max("execution_date")).scalar()
    return overdue_open_orders(t, as_of, OVERDUE_DAYS)


def run_crop_cell_coverage(spark: SparkSession, root: str) -> DataFrame:
    return crop_cell_coverage(read_tables(spark, root))


def run_reference_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit all references; the dangling rows go to a quarantine folder of this run."""
    return reference_integrity_audit(read_tables(spark, root), f"{lake_root(spark)}/dangling_references/run={run_id()}")


def run_approx_distinct_cells_per_farm_month(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_cells_per_farm_month(read_tables(spark, root))


def run_approx_completion_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    return approx_completion_quantiles_by_type(read_tables(spark, root))


def run_approx_heavy_cells(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_cells(read_tables(spark, root))


def run_farm_area_trend(spark: SparkSession, root: str) -> DataFrame:
    return farm_area_trend(read_tables(spark, root))
