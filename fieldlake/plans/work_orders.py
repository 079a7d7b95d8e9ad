"""Building blocks of the work-order reports, each usable on its own.

Plan, actuals, labels and flattened hierarchies are computed here once and
composed by the completion, entry progress and monitoring reports.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import code_label, monitoring_status_label, order_status_label
from ..functions.numeric import completion_pct
from ..operators import hierarchy
from ..operators.aggregates import sorted_distinct_list
from ..operators.plan_actual import (AREA, attach_children, executed_cells, planned_cells,
                                     planned_operations, realized_by_entry_cell, realized_by_order_cell)
from ..operators.spread import spread_join
from ..sources.tables import read_tables
from .sqlparts import MONITORING_STATUS_SQL, ORDER_STATUS_SQL, comp_sql

Tables = Mapping[str, DataFrame]


# --- status labels ---------------------------------------------------------

def wo_status_labels(t: Tables) -> DataFrame:
    """Each work order with its six-way status text."""
    wo = t["work_order"]
    return wo.select("id", "status", order_status_label(F.col("status")).alias("wo_status"))


def monitoring_status_labels(t: Tables) -> DataFrame:
    """Each work order with the monitoring report's three-way status text."""
    wo = t["work_order"]
    return wo.select("id", "status", monitoring_status_label(F.col("status")).alias("wo_status"))


WO_STATUS_LABELS_SQL = f"SELECT id, status, {ORDER_STATUS_SQL.format(c='status')} AS wo_status FROM work_order"
MONITORING_STATUS_LABELS_SQL = (
    f"SELECT id, status, {MONITORING_STATUS_SQL.format(c='status')} AS wo_status FROM work_order")


# --- plan and actuals ------------------------------------------------------

def planned_cells_report(t: Tables) -> DataFrame:
    """Distinct planned (order, cell, area) rows of the view, NULLs kept."""
    return planned_cells(t["wo_view"])


def planned_cell_operations(t: Tables) -> DataFrame:
    """Distinct planned (order, cell, operation) rows with an operation."""
    return planned_operations(t["wo_view"])


def realized_area_by_order_cell(t: Tables) -> DataFrame:
    """Realised area per order and cell over all of the order's entries."""
    return realized_by_order_cell(t["wo_entry"], t["cell_entry"])


def realized_area_by_entry_cell(t: Tables) -> DataFrame:
    """Realised area per entry and cell (not cumulative)."""
    return realized_by_entry_cell(t["wo_entry"], t["cell_entry"])


PLANNED_CELLS_SQL = """SELECT DISTINCT id AS work_order_id, id_cell_os AS cell_id, area_cell_os AS planned_area
FROM wo_view"""

PLANNED_CELL_OPERATIONS_SQL = """SELECT DISTINCT id AS work_order_id, id_cell_os AS cell_id,
 id_operacao_os AS operation_id FROM wo_view WHERE id_operacao_os IS NOT NULL"""

REALIZED_AREA_BY_ORDER_CELL_SQL = """SELECT e.work_order_id, c.cell_agr_id AS cell_id,
 CAST(sum(c.total_area) AS DECIMAL(38,4)) AS realized_area, count(*) AS cell_entries
FROM cell_entry c JOIN wo_entry e ON c.work_order_entry_id = e.id
GROUP BY e.work_order_id, c.cell_agr_id"""

REALIZED_AREA_BY_ENTRY_CELL_SQL = """SELECT c.work_order_entry_id AS entry_id, c.cell_agr_id AS cell_id,
 CAST(sum(c.total_area) AS DECIMAL(38,4)) AS realized_area, count(*) AS cell_entries
FROM cell_entry c WHERE c.work_order_entry_id IN (SELECT id FROM wo_entry)
GROUP BY c.work_order_entry_id, c.cell_agr_id"""


def order_cell_completion(t: Tables) -> DataFrame:
    """Plan against actual per work order and planned cell, no lookups.

    Every work order appears: one without view rows gets a single row with
    NULL cell and plan.  Actuals on a NULL cell are 0.
    """
    orders = t["work_order"].select(F.col("id").alias("work_order_id"))
    plan = planned_cells(t["wo_view"])
    realized = realized_by_order_cell(t["wo_entry"], t["cell_entry"]).drop("cell_entries")
    out = (attach_children(orders, plan, "work_order_id")
           .join(realized, ["work_order_id", "cell_id"], "left"))
    realized_area = F.coalesce(F.col("realized_area"), F.lit(0).cast(AREA)).cast(AREA)
    return out.select("work_order_id", "cell_id", "planned_area",
                      realized_area.alias("realized_area"),
                      completion_pct(realized_area, F.col("planned_area")).alias("comp"))


ORDER_CELL_COMPLETION_SQL = f"""WITH plan AS (SELECT DISTINCT id, id_cell_os, area_cell_os FROM wo_view),
r AS (SELECT e.work_order_id, c.cell_agr_id, sum(c.total_area) AS s
      FROM cell_entry c JOIN wo_entry e ON c.work_order_entry_id = e.id GROUP BY 1, 2),
x AS (SELECT w.id AS work_order_id, p.id_cell_os AS cell_id, p.area_cell_os AS planned_area,
        CAST(coalesce(r.s, 0) AS DECIMAL(38,4)) AS realized_area
      FROM work_order w LEFT JOIN plan p ON p.id = w.id
      LEFT JOIN r ON r.work_order_id = w.id AND r.cell_agr_id = p.id_cell_os)
SELECT work_order_id, cell_id, planned_area, realized_area, {comp_sql('realized_area', 'planned_area')} AS comp
FROM x"""


def over_executed_cells(t: Tables) -> DataFrame:
    """Planned cells whose realised area exceeds the plan (comp above 100)."""
    occ = order_cell_completion(t)
    return (occ.where(F.col("cell_id").isNotNull() & (F.col("comp") > 100))
            .select("work_order_id", "cell_id", "planned_area", "realized_area",
                    (F.col("realized_area") - F.col("planned_area")).cast(AREA).alias("excess_area"),
                    "comp"))


OVER_EXECUTED_CELLS_SQL = f"""SELECT work_order_id, cell_id, planned_area, realized_area,
 CAST(realized_area - planned_area AS DECIMAL(38,4)) AS excess_area, comp
FROM ({ORDER_CELL_COMPLETION_SQL}) q WHERE cell_id IS NOT NULL AND comp > 100"""


def order_progress_summary(t: Tables) -> DataFrame:
    """Order-level progress: planned area over distinct planned cells,
    realised area on planned and on unplanned cells, and completion."""
    orders = t["work_order"].select(F.col("id").alias("work_order_id"))
    plan = planned_cells(t["wo_view"], drop_null_cell=True)
    plan_totals = plan.groupBy("work_order_id").agg(
        F.countDistinct("cell_id").alias("planned_cells"),
        F.sum("planned_area").cast(AREA).alias("planned_area"))
    plan_cell_set = plan.select("work_order_id", "cell_id").distinct().withColumn("_planned", F.lit(True))
    realized = realized_by_order_cell(t["wo_entry"], t["cell_entry"])
    split = (realized.join(plan_cell_set, ["work_order_id", "cell_id"], "left")
             .groupBy("work_order_id").agg(
                 F.sum(F.when(F.col("_planned"), F.col("realized_area"))).alias("rp"),
                 F.sum(F.when(F.col("_planned").isNull(), F.col("realized_area"))).alias("ru")))
    zero = F.lit(0).cast(AREA)
    out = orders.join(plan_totals, "work_order_id", "left").join(split, "work_order_id", "left")
    rp = F.coalesce(F.col("rp"), zero).cast(AREA)
    return out.select(
        "work_order_id",
        F.coalesce(F.col("planned_cells"), F.lit(0)).cast("bigint").alias("planned_cells"),
        F.col("planned_area"),
        rp.alias("realized_planned"),
        F.coalesce(F.col("ru"), zero).cast(AREA).alias("realized_unplanned"),
        completion_pct(rp, F.col("planned_area")).alias("comp"))


ORDER_PROGRESS_SUMMARY_SQL = f"""WITH plan AS (SELECT DISTINCT id, id_cell_os, area_cell_os FROM wo_view
                   WHERE id_cell_os IS NOT NULL),
pt AS (SELECT id, count(DISTINCT id_cell_os) AS n, sum(area_cell_os) AS pa FROM plan GROUP BY id),
pc AS (SELECT DISTINCT id, id_cell_os FROM plan),
r AS (SELECT e.work_order_id, c.cell_agr_id, sum(c.total_area) AS s
      FROM cell_entry c JOIN wo_entry e ON c.work_order_entry_id = e.id GROUP BY 1, 2),
sp AS (SELECT r.work_order_id,
         sum(CASE WHEN pc.id IS NOT NULL THEN r.s END) AS rp,
         sum(CASE WHEN pc.id IS NULL THEN r.s END) AS ru
       FROM r LEFT JOIN pc ON pc.id = r.work_order_id AND pc.id_cell_os = r.cell_agr_id
       GROUP BY r.work_order_id),
x AS (SELECT w.id AS work_order_id, CAST(coalesce(pt.n, 0) AS BIGINT) AS planned_cells,
        CAST(pt.pa AS DECIMAL(38,4)) AS planned_area,
        CAST(coalesce(sp.rp, 0) AS DECIMAL(38,4)) AS realized_planned,
        CAST(coalesce(sp.ru, 0) AS DECIMAL(38,4)) AS realized_unplanned
      FROM work_order w LEFT JOIN pt ON pt.id = w.id LEFT JOIN sp ON sp.work_order_id = w.id)
SELECT *, {comp_sql('realized_planned', 'planned_area')} AS comp FROM x"""


def project_period_progress(t: Tables) -> DataFrame:
    """Order progress rolled up per project and crop period."""
    summary = order_progress_summary(t)
    wo = t["work_order"].select(F.col("id").alias("work_order_id"), "project_id", "period_id")
    codes = t["code_table"]
    grouped = (summary.join(wo, "work_order_id", "inner")
               .groupBy("project_id", "period_id")
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.sum("planned_area").cast(AREA).alias("planned_area"),
                    F.sum("realized_planned").cast(AREA).alias("realized_planned")))
    proj = codes.select(F.col("id").alias("project_id"), F.col("description").alias("project"))
    peri = codes.select(F.col("id").alias("period_id"), F.col("description").alias("period"))
    out = grouped.join(proj, "project_id", "left").join(peri, "period_id", "left")
    return out.select("project_id", "period_id", "project", "period", "orders", "planned_area",
                      "realized_planned",
                      completion_pct(F.col("realized_planned"), F.col("planned_area")).alias("comp"))


PROJECT_PERIOD_PROGRESS_SQL = f"""WITH s AS ({ORDER_PROGRESS_SUMMARY_SQL}),
g AS (SELECT w.project_id, w.period_id, count(*) AS orders,
        CAST(sum(s.planned_area) AS DECIMAL(38,4)) AS planned_area,
        CAST(sum(s.realized_planned) AS DECIMAL(38,4)) AS realized_planned
      FROM s JOIN work_order w ON w.id = s.work_order_id GROUP BY 1, 2)
SELECT g.project_id, g.period_id, pj.description AS project, pe.description AS period, g.orders,
  g.planned_area, g.realized_planned, {comp_sql('g.realized_planned', 'g.planned_area')} AS comp
FROM g LEFT JOIN code_table pj ON pj.id = g.project_id LEFT JOIN code_table pe ON pe.id = g.period_id"""


# --- hierarchies -----------------------------------------------------------

def land_path_lenient(t: Tables) -> DataFrame:
    """Every cell with paddock, block and farm; missing ancestors give NULL."""
    return hierarchy.land_paths(t["land_layer"], depth=3, strict=False).select(
        "cell_id", "paddock", "block", "farm")


def land_path_strict(t: Tables) -> DataFrame:
    """Cells with a complete chain of four ancestors up to the region."""
    return hierarchy.land_paths(t["land_layer"], depth=4, strict=True).select(
        "cell_id", "region", "farm", "block", "paddock")


def process_path(t: Tables) -> DataFrame:
    """Every operation row with its group and subprocess and the
    ``code - description`` subprocess label."""
    paths = hierarchy.process_paths(t["work_process"]).where(F.col("level") == "OPERATION")
    return paths.select("process_id", "operation_code", "operation", "operation_group_code",
                        "operation_group", "subprocess_code", "subprocess",
                        code_label(F.col("subprocess_code"), F.col("subprocess")).alias("subprocess_label"))


LAND_PATH_LENIENT_SQL = """SELECT c.id AS cell_id, p.description AS paddock, b.description AS block,
 f.description AS farm
FROM land_layer c LEFT JOIN land_layer p ON p.id = c.parent_id
LEFT JOIN land_layer b ON b.id = p.parent_id LEFT JOIN land_layer f ON f.id = b.parent_id
WHERE c.level = 'CELL'"""

LAND_PATH_STRICT_SQL = """SELECT c.id AS cell_id, r.description AS region, f.description AS farm,
 b.description AS block, p.description AS paddock
FROM land_layer c JOIN land_layer p ON p.id = c.parent_id
JOIN land_layer b ON b.id = p.parent_id JOIN land_layer f ON f.id = b.parent_id
JOIN land_layer r ON r.id = f.parent_id
WHERE c.level = 'CELL'"""

PROCESS_PATH_SQL = """SELECT o.id AS process_id, o.code AS operation_code, o.description AS operation,
 g.code AS operation_group_code, g.description AS operation_group,
 s.code AS subprocess_code, s.description AS subprocess,
 coalesce(s.code, '') || ' - ' || coalesce(s.description, '') AS subprocess_label
FROM work_process o LEFT JOIN work_process g ON g.id = o.parent_id
LEFT JOIN work_process s ON s.id = g.parent_id
WHERE o.level = 'OPERATION'"""


# --- entries against the plan ----------------------------------------------

def entry_planned_cell_pairs(t: Tables) -> DataFrame:
    """Every entry paired with every planned (non-NULL) cell of its order."""
    entries = t["wo_entry"].select(F.col("id").alias("entry_id"), "work_order_id")
    plan = planned_cells(t["wo_view"], drop_null_cell=True)
    return (spread_join(entries, plan, "work_order_id")
            .select("entry_id", "work_order_id", "cell_id", "planned_area"))


ENTRY_PLANNED_CELL_PAIRS_SQL = """SELECT e.id AS entry_id, e.work_order_id, p.id_cell_os AS cell_id,
 p.area_cell_os AS planned_area
FROM wo_entry e JOIN (SELECT DISTINCT id, id_cell_os, area_cell_os FROM wo_view
                      WHERE id_cell_os IS NOT NULL) p ON p.id = e.work_order_id"""


def entry_cell_varieties(t: Tables) -> DataFrame:
    """Sorted, de-duplicated variety list per entry and cell from the
    planting records of the entry's cell entries."""
    known = t["wo_entry"].select(F.col("id").alias("entry_id"))
    planted = (t["cell_entry"]
               .select(F.col("work_order_entry_id").alias("entry_id"), F.col("cell_agr_id").alias("cell_id"),
                       F.explode("variety_ids").alias("variety_id"))
               .where(F.col("variety_id").isNotNull())
               .join(known, "entry_id", "left_semi"))
    names = t["code_table"].select(F.col("id").alias("variety_id"), F.col("description"))
    return (planted.join(names, "variety_id", "inner")
            .groupBy("entry_id", "cell_id")
            .agg(sorted_distinct_list(F.col("description")).alias("variety")))


ENTRY_CELL_VARIETIES_SQL = """WITH v AS (
  SELECT c.work_order_entry_id AS entry_id, c.cell_agr_id AS cell_id, unnest(c.variety_ids) AS variety_id
  FROM cell_entry c WHERE c.work_order_entry_id IN (SELECT id FROM wo_entry))
SELECT v.entry_id, v.cell_id,
  string_agg(DISTINCT nullif(ct.description, ''), ', ' ORDER BY nullif(ct.description, '') COLLATE "C")
    AS variety
FROM v JOIN code_table ct ON ct.id = v.variety_id
GROUP BY v.entry_id, v.cell_id"""


def unplanned_executions(t: Tables) -> DataFrame:
    """Cell entries on cells outside their order's plan."""
    executed = executed_cells(t["wo_entry"], t["cell_entry"])
    plan = planned_cells(t["wo_view"], drop_null_cell=True).select("work_order_id", "cell_id").distinct()
    has_plan = plan.select("work_order_id").distinct().withColumn("order_has_plan", F.lit(True))
    return (executed.join(plan, ["work_order_id", "cell_id"], "left_anti")
            .join(has_plan, "work_order_id", "left")
            .select("cell_entry_id", "entry_id", "work_order_id", "cell_id", "total_area",
                    F.coalesce(F.col("order_has_plan"), F.lit(False)).alias("order_has_plan")))


UNPLANNED_EXECUTIONS_SQL = """WITH pc AS (SELECT DISTINCT id, id_cell_os FROM wo_view WHERE id_cell_os IS NOT NULL)
SELECT c.id AS cell_entry_id, e.id AS entry_id, e.work_order_id, c.cell_agr_id AS cell_id, c.total_area,
  EXISTS (SELECT 1 FROM pc WHERE pc.id = e.work_order_id) AS order_has_plan
FROM cell_entry c JOIN wo_entry e ON c.work_order_entry_id = e.id
WHERE NOT EXISTS (SELECT 1 FROM pc WHERE pc.id = e.work_order_id AND pc.id_cell_os = c.cell_agr_id)"""


# --- jobs ------------------------------------------------------------------

def run_wo_status_labels(spark: SparkSession, root: str) -> DataFrame:
    return wo_status_labels(read_tables(spark, root))


def run_monitoring_status_labels(spark: SparkSession, root: str) -> DataFrame:
    return monitoring_status_labels(read_tables(spark, root))


def run_planned_cells(spark: SparkSession, root: str) -> DataFrame:
    return planned_cells_report(read_tables(spark, root))


def run_planned_cell_operations(spark: SparkSession, root: str) -> DataFrame:
    return planned_cell_operations(read_tables(spark, root))


def run_realized_area_by_order_cell(spark: SparkSession, root: str) -> DataFrame:
    return realized_area_by_order_cell(read_tables(spark, root))


def run_realized_area_by_entry_cell(spark: SparkSession, root: str) -> DataFrame:
    return realized_area_by_entry_cell(read_tables(spark, root))


def run_order_cell_completion(spark: SparkSession, root: str) -> DataFrame:
    return order_cell_completion(read_tables(spark, root))


def run_over_executed_cells(spark: SparkSession, root: str) -> DataFrame:
    return over_executed_cells(read_tables(spark, root))


def run_order_progress_summary(spark: SparkSession, root: str) -> DataFrame:
    return order_progress_summary(read_tables(spark, root))


def run_project_period_progress(spark: SparkSession, root: str) -> DataFrame:
    return project_period_progress(read_tables(spark, root))


def run_land_path_lenient(spark: SparkSession, root: str) -> DataFrame:
    return land_path_lenient(read_tables(spark, root))


def run_land_path_strict(spark: SparkSession, root: str) -> DataFrame:
    return land_path_strict(read_tables(spark, root))


def run_process_path(spark: SparkSession, root: str) -> DataFrame:
    return process_path(read_tables(spark, root))


def run_entry_planned_cell_pairs(spark: SparkSession, root: str) -> DataFrame:
    return entry_planned_cell_pairs(read_tables(spark, root))


def run_entry_cell_varieties(spark: SparkSession, root: str) -> DataFrame:
    return entry_cell_varieties(read_tables(spark, root))


def run_unplanned_executions(spark: SparkSession, root: str) -> DataFrame:
    return unplanned_executions(read_tables(spark, root))
