"""Progress of field work over time and up the land hierarchy, and what is left.

Each plan reduces the plan-and-execution view to distinct planned rows and sums
actuals to the grain of the join first, so that no area is counted twice and a
standing work order, which owns a large share of all rows, is shared out over
tasks before anything is gathered by order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import completion_pct
from ..operators import hierarchy
from ..operators.plan_actual import AREA, executed_cells, planned_cells, planned_operations, realized_by_order_cell
from ..sources.tables import read_tables
from .sqlparts import comp_sql

Tables = Mapping[str, DataFrame]


def _area(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast(AREA)


def order_progress_timeline(t: Tables) -> DataFrame:
    """How each work order advanced, one row per day with an entry: the area
    executed that day on planned cells, the area so far, and completion.

    Running totals come in two levels: areas are first summed per order, cell
    and day, wherever their rows are, and only the days of an order, of which
    there are few however large it is, are then added up in order.
    """
    day = F.to_date("execution_date").alias("day")
    days = (t["wo_entry"].select("work_order_id", day).distinct()
            .join(t["work_order"].select(F.col("id").alias("work_order_id")), "work_order_id", "left_semi"))
    plan = planned_cells(t["wo_view"], drop_null_cell=True)
    by_cell = (executed_cells(t["wo_entry"], t["cell_entry"]).groupBy("work_order_id", "cell_id", day)
               .agg(F.sum("total_area").alias("area")))
    executed = (by_cell.join(plan.select("work_order_id", "cell_id"), ["work_order_id", "cell_id"], "left_semi")
                .groupBy("work_order_id", "day").agg(F.sum("area").alias("area")))
    planned = plan.groupBy("work_order_id").agg(F.sum("planned_area").cast(AREA).alias("planned_area"))
    so_far = Window.partitionBy("work_order_id").orderBy("day")
    out = (days.join(executed, ["work_order_id", "day"], "left").withColumn("executed_area", _area(F.col("area")))
           .withColumn("cumulative_area", F.sum("executed_area").over(so_far).cast(AREA))
           .join(planned, "work_order_id", "left"))
    return out.select("work_order_id", "day", "executed_area", "cumulative_area", "planned_area",
                      completion_pct(F.col("cumulative_area"), F.col("planned_area")).alias("comp"))


ORDER_PROGRESS_TIMELINE_SQL = f"""WITH plan AS (SELECT DISTINCT id, id_cell_os, area_cell_os FROM wo_view
                   WHERE id_cell_os IS NOT NULL),
e AS (SELECT id, work_order_id, CAST(execution_date AS DATE) AS day FROM wo_entry
      WHERE work_order_id IN (SELECT id FROM work_order)),
d AS (SELECT e.work_order_id, e.day, coalesce(sum(c.total_area) FILTER (WHERE EXISTS (
        SELECT 1 FROM plan p WHERE p.id = e.work_order_id AND p.id_cell_os = c.cell_agr_id)), 0) AS area
      FROM e LEFT JOIN cell_entry c ON c.work_order_entry_id = e.id GROUP BY 1, 2),
x AS (SELECT work_order_id, day, CAST(area AS DECIMAL(38,4)) AS executed_area,
        CAST(sum(area) OVER (PARTITION BY work_order_id ORDER BY day) AS DECIMAL(38,4)) AS cumulative_area,
        (SELECT CAST(sum(area_cell_os) AS DECIMAL(38,4)) FROM plan WHERE plan.id = d.work_order_id) AS planned_area
      FROM d)
SELECT *, {comp_sql('cumulative_area', 'planned_area')} AS comp FROM x"""


def land_progress_rollup(t: Tables) -> DataFrame:
    """Planned and realised area of every paddock, block, farm and region per
    crop period.

    A planned cell of an order counts once for each land layer reached from it
    in one to four steps, also where a cycle leads there twice.  Areas are
    summed per period and cell before they spread over the layers.
    """
    orders = t["work_order"].select(F.col("id").alias("work_order_id"), "period_id")
    plan = (planned_cells(t["wo_view"], drop_null_cell=True).groupBy("work_order_id", "cell_id")
            .agg(F.sum("planned_area").alias("planned")))
    realized = realized_by_order_cell(t["wo_entry"], t["cell_entry"]).select("work_order_id", "cell_id", "realized_area")
    pairs = plan.join(realized, ["work_order_id", "cell_id"], "left").join(orders, "work_order_id")

    levels = ["paddock", "block", "farm", "region"]
    path = hierarchy.path_to_ancestors(t["land_layer"], levels, carry=())
    reached = F.array_distinct(F.array_compact(F.array(*[f"{level}_id" for level in levels])))
    layers = path.select(F.col("node_id").alias("cell_id"), F.explode(reached).alias("layer_id"))

    none = F.lit(0).cast("bigint")
    areas = pairs.groupBy("period_id", "cell_id").agg(F.sum("planned").alias("planned"), F.sum("realized_area").alias("realized"))
    areas = areas.join(layers, "cell_id").select("period_id", "layer_id", none.alias("orders"),
                                                 F.lit(1).cast("bigint").alias("cells"), "planned", "realized")
    counted = pairs.select("period_id", "work_order_id", "cell_id").join(layers, "cell_id").select(
        "period_id", "layer_id", "work_order_id").distinct().select(
        "period_id", "layer_id", F.lit(1).cast("bigint").alias("orders"), none.alias("cells"),
        F.lit(None).cast(areas.schema["planned"].dataType).alias("planned"),
        F.lit(None).cast(areas.schema["realized"].dataType).alias("realized"))
    total = areas.union(counted).groupBy("period_id", "layer_id").agg(
        F.sum("orders").alias("orders"), F.sum("cells").alias("cells"), F.sum("planned").cast(AREA).alias("planned_area"),
        _area(F.sum("realized")).alias("realized_area"))
    named = t["land_layer"].select(F.col("id").alias("layer_id"), "level", "description")
    return total.join(named, "layer_id").select(
        "period_id", "layer_id", "level", "description", "orders", "cells", "planned_area", "realized_area",
        completion_pct(F.col("realized_area"), F.col("planned_area")).alias("comp"))


LAND_PROGRESS_ROLLUP_SQL = f"""WITH plan AS (
  SELECT id, id_cell_os AS cell, sum(DISTINCT area_cell_os) AS planned FROM wo_view
  WHERE id_cell_os IS NOT NULL GROUP BY ALL),
r AS (SELECT e.work_order_id, c.cell_agr_id AS cell, sum(c.total_area) AS realized
      FROM cell_entry c JOIN wo_entry e ON c.work_order_entry_id = e.id GROUP BY ALL),
up AS (SELECT c.id AS cell, unnest([p.id, b.id, f.id, g.id]) AS layer_id
       FROM land_layer c JOIN land_layer p ON p.id = c.parent_id LEFT JOIN land_layer b ON b.id = p.parent_id
       LEFT JOIN land_layer f ON f.id = b.parent_id LEFT JOIN land_layer g ON g.id = f.parent_id),
x AS (SELECT w.period_id, u.layer_id, count(DISTINCT w.id) AS orders, count(DISTINCT plan.cell) AS cells,
        CAST(sum(plan.planned) AS DECIMAL(38,4)) AS planned_area,
        CAST(coalesce(sum(r.realized), 0) AS DECIMAL(38,4)) AS realized_area
      FROM work_order w JOIN plan ON plan.id = w.id
      LEFT JOIN r ON r.work_order_id = w.id AND r.cell = plan.cell
      JOIN (SELECT DISTINCT * FROM up WHERE layer_id IS NOT NULL) u ON u.cell = plan.cell GROUP BY ALL)
SELECT x.period_id, x.layer_id, l.level, l.description, x.orders, x.cells, x.planned_area, x.realized_area,
  {comp_sql('x.realized_area', 'x.planned_area')} AS comp FROM x JOIN land_layer l ON l.id = x.layer_id"""


def execution_reconciliation(t: Tables) -> DataFrame:
    """Executions on which the view and the recorded cell entries disagree.

    Each side is the set of its distinct areas per order, entry and cell, with
    NULL as an ordinary value.  Both sides go into one table and are grouped
    twice, by area and then by execution, which compares NULL keys like any
    other and needs no join of the two large tables.
    """
    entries = t["wo_entry"].select(F.col("id").alias("entry_id"), "work_order_id")
    recorded = (t["cell_entry"].select(F.col("work_order_entry_id").alias("entry_id"), F.col("cell_agr_id").alias("cell_id"),
                                       F.col("total_area").alias("area")).distinct().join(entries, "entry_id", "left"))
    view = t["wo_view"].where(F.col("id_lanc").isNotNull()).select(
        F.col("id").alias("work_order_id"), F.col("id_lanc").alias("entry_id"), F.col("id_cell_lanc").alias("cell_id"),
        F.col("area_cell_lanc").alias("area"))
    key = ["work_order_id", "entry_id", "cell_id"]
    both = recorded.select(*key, "area", F.lit(True).alias("recorded")).union(view.select(*key, "area", F.lit(False)))
    areas = both.groupBy(*key, "area").agg(F.bool_or("recorded").alias("recorded"), F.bool_or(~F.col("recorded")).alias("seen"))
    compared = areas.groupBy(*key).agg(
        F.bool_or("recorded").alias("recorded"), F.bool_or("seen").alias("seen"),
        F.bool_or(F.col("recorded") != F.col("seen")).alias("differs"),
        F.sum(F.when(F.col("recorded"), F.col("area"))).cast(AREA).alias("recorded_area"),
        F.sum(F.when(F.col("seen"), F.col("area"))).cast(AREA).alias("view_area"))
    issue = F.when(~F.col("seen"), "missing_in_view").when(~F.col("recorded"), "missing_in_entries").otherwise("area_differs")
    return compared.where("differs").select(*key, issue.alias("issue"), "recorded_area", "view_area")


EXECUTION_RECONCILIATION_SQL = """WITH r AS (
  SELECT e.work_order_id AS w, c.work_order_entry_id AS e, c.cell_agr_id AS c, list(DISTINCT c.total_area) AS areas,
    count(*) FILTER (WHERE c.total_area IS NULL) > 0 AS has_null, sum(DISTINCT c.total_area) AS area
  FROM cell_entry c LEFT JOIN wo_entry e ON e.id = c.work_order_entry_id GROUP BY 1, 2, 3),
v AS (SELECT id AS w, id_lanc AS e, id_cell_lanc AS c, list(DISTINCT area_cell_lanc) AS areas,
    count(*) FILTER (WHERE area_cell_lanc IS NULL) > 0 AS has_null, sum(DISTINCT area_cell_lanc) AS area
  FROM wo_view WHERE id_lanc IS NOT NULL GROUP BY 1, 2, 3)
SELECT coalesce(r.w, v.w) AS work_order_id, coalesce(r.e, v.e) AS entry_id, coalesce(r.c, v.c) AS cell_id,
  CASE WHEN v.has_null IS NULL THEN 'missing_in_view' WHEN r.has_null IS NULL THEN 'missing_in_entries'
       ELSE 'area_differs' END AS issue,
  CAST(r.area AS DECIMAL(38,4)) AS recorded_area, CAST(v.area AS DECIMAL(38,4)) AS view_area
FROM r FULL JOIN v ON r.w IS NOT DISTINCT FROM v.w AND r.e IS NOT DISTINCT FROM v.e AND r.c IS NOT DISTINCT FROM v.c
WHERE r.has_null IS DISTINCT FROM v.has_null
   OR list_sort(list_filter(r.areas, lambda a: a IS NOT NULL)) IS DISTINCT FROM
      list_sort(list_filter(v.areas, lambda a: a IS NOT NULL))"""


def planned_operations_backlog(t: Tables) -> DataFrame:
    """Planned operations of open work orders that were never executed on
    their planned cell, with the place and the planned area of the cell.

    Plan and executions meet on order, cell and operation together, so the many
    rows of a standing order are dealt over all tasks.
    """
    key = ["work_order_id", "cell_id", "operation_id"]
    is_open = t["work_order"].where("status = 1").select(F.col("id").alias("work_order_id"))
    view = t["wo_view"]
    executed = view.where(F.col("id_lanc").isNotNull()).select(
        F.col("id").alias(key[0]), F.col("id_cell_lanc").alias(key[1]), F.col("id_operacao_lanc").alias(key[2])).distinct()
    left = (planned_operations(view, drop_null_cell=True).join(executed, key, "left_anti")
            .join(is_open, "work_order_id", "left_semi"))
    areas = planned_cells(view, drop_null_cell=True).groupBy("work_order_id", "cell_id").agg(
        F.sum("planned_area").cast(AREA).alias("planned_area"))
    operations = t["work_process"].select(F.col("id").alias("operation_id"), F.col("description").alias("operation"))
    land = hierarchy.land_paths(t["land_layer"]).select("cell_id", "farm", "block", "paddock")
    return (left.join(areas, ["work_order_id", "cell_id"], "left").join(operations, "operation_id", "left")
            .join(land, "cell_id", "left").select(*key, "operation", "farm", "block", "paddock", "planned_area"))


PLANNED_OPERATIONS_BACKLOG_SQL = """SELECT p.*, o.description AS operation, f.description AS farm, b.description AS block,
  k.description AS paddock, (SELECT CAST(sum(DISTINCT area_cell_os) AS DECIMAL(38,4)) FROM wo_view a
                             WHERE a.id = p.work_order_id AND a.id_cell_os = p.cell_id) AS planned_area
FROM (SELECT DISTINCT id AS work_order_id, id_cell_os AS cell_id, id_operacao_os AS operation_id FROM wo_view v
      WHERE id_cell_os IS NOT NULL AND id_operacao_os IS NOT NULL AND id IN (SELECT id FROM work_order WHERE status = 1)
        AND NOT EXISTS (SELECT 1 FROM wo_view x WHERE x.id_lanc IS NOT NULL AND x.id = v.id
                        AND x.id_cell_lanc = v.id_cell_os AND x.id_operacao_lanc = v.id_operacao_os)) p
LEFT JOIN work_process o ON o.id = p.operation_id
LEFT JOIN land_layer c ON c.id = p.cell_id AND c.level = 'CELL' LEFT JOIN land_layer k ON k.id = c.parent_id
LEFT JOIN land_layer b ON b.id = k.parent_id LEFT JOIN land_layer f ON f.id = b.parent_id"""


# --- jobs --------------------------------------------------------------------

def run_order_progress_timeline(spark: SparkSession, root: str) -> DataFrame:
    return order_progress_timeline(read_tables(spark, root))


def run_land_progress_rollup(spark: SparkSession, root: str) -> DataFrame:
    return land_progress_rollup(read_tables(spark, root))


def run_execution_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return execution_reconciliation(read_tables(spark, root))


def run_planned_operations_backlog(spark: SparkSession, root: str) -> DataFrame:
    return planned_operations_backlog(read_tables(spark, root))
