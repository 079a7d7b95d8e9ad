"""Records of the field for traceability: what was done where, and what stands there now."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import hierarchy
from ..operators.aggregates import sorted_distinct_list
from ..operators.plan_actual import AREA, executed_cells, realized_by_entry_cell
from ..sources.tables import read_tables

Tables = Mapping[str, DataFrame]


def _places(t: Tables) -> DataFrame:
    return hierarchy.land_paths(t["land_layer"]).select("cell_id", "farm", "block", "paddock")


def cell_field_logbook(t: Tables) -> DataFrame:
    """Every operation carried out on every cell, with the day on which the same
    operation was last done there before.

    The day before is looked up among the distinct days of a cell and operation,
    so the many entries of one day share it."""
    key = ["cell_id", "operation_id"]
    done = t["wo_view"].select(F.col("id_cell_lanc").alias("cell_id"), F.col("id_operacao_lanc").alias("operation_id"),
                               F.col("id_lanc").alias("entry_id")).dropna().distinct()
    entries = t["wo_entry"].select(F.col("id").alias("entry_id"), "work_order_id", F.to_date("execution_date").alias("day"))
    rows = done.join(entries, "entry_id")
    days = rows.select(*key, "day").distinct().withColumn(
        "previous_day", F.lag("day").over(Window.partitionBy(*key).orderBy("day")))
    area = realized_by_entry_cell(t["wo_entry"], t["cell_entry"]).select("entry_id", "cell_id", F.col("realized_area").alias("executed_area"))
    operations = t["work_process"].select(F.col("id").alias("operation_id"), F.col("description").alias("operation"))
    return (rows.join(days, [*key, "day"]).join(area, ["entry_id", "cell_id"], "left").join(operations, "operation_id", "left")
            .join(_places(t), "cell_id", "left")
            .select(*key, "entry_id", "work_order_id", "day", "operation", "farm", "block", "paddock", "executed_area",
                    "previous_day", F.date_diff("day", "previous_day").alias("days_since")))


CELL_FIELD_LOGBOOK_SQL = """WITH r AS (
  SELECT DISTINCT v.id_cell_lanc AS cell_id, v.id_operacao_lanc AS operation_id, v.id_lanc AS entry_id, e.work_order_id,
    CAST(e.execution_date AS DATE) AS day
  FROM wo_view v JOIN wo_entry e ON e.id = v.id_lanc WHERE v.id_cell_lanc IS NOT NULL AND v.id_operacao_lanc IS NOT NULL),
d AS (SELECT *, lag(day) OVER (PARTITION BY cell_id, operation_id ORDER BY day) AS previous_day
      FROM (SELECT DISTINCT cell_id, operation_id, day FROM r))
SELECT r.cell_id, r.operation_id, r.entry_id, r.work_order_id, r.day, o.description AS operation, f.description AS farm,
  b.description AS block, k.description AS paddock,
  (SELECT CAST(sum(total_area) AS DECIMAL(38,4)) FROM cell_entry c
   WHERE c.work_order_entry_id = r.entry_id AND c.cell_agr_id = r.cell_id) AS executed_area,
  d.previous_day, CAST(r.day - d.previous_day AS INTEGER) AS days_since
FROM r JOIN d USING (cell_id, operation_id, day) LEFT JOIN work_process o ON o.id = r.operation_id
LEFT JOIN land_layer c ON c.id = r.cell_id AND c.level = 'CELL' LEFT JOIN land_layer k ON k.id = c.parent_id
LEFT JOIN land_layer b ON b.id = k.parent_id LEFT JOIN land_layer f ON f.id = b.parent_id"""


def standing_variety_register(t: Tables) -> DataFrame:
    """What stands in the field: each planted cell with the varieties and area of
    its latest planting day, whatever older records arrive later."""
    planted = executed_cells(t["wo_entry"], t["cell_entry"]).where(F.exists("variety_ids", lambda v: v.isNotNull())).select(
        "cell_id", F.to_date("execution_date").alias("planted_on"), "total_area", "variety_ids")
    latest = planted.groupBy("cell_id").agg(F.max("planted_on").alias("planted_on"),
                                            F.countDistinct("planted_on").alias("planting_days"))
    last = planted.join(latest, ["cell_id", "planted_on"])
    areas = last.groupBy("cell_id", "planted_on", "planting_days").agg(F.sum("total_area").cast(AREA).alias("planted_area"))
    names = t["code_table"].where("description <> ''").select(F.col("id").alias("variety_id"), "description")
    varieties = (last.select("cell_id", F.explode("variety_ids").alias("variety_id")).distinct().join(names, "variety_id")
                 .groupBy("cell_id").agg(sorted_distinct_list(F.col("description")).alias("variety")))
    return areas.join(varieties, "cell_id", "left").join(_places(t), "cell_id", "left").select(
        "cell_id", "farm", "block", "paddock", "planted_on", "variety", "planted_area", "planting_days")


STANDING_VARIETY_REGISTER_SQL = """WITH p AS (
  SELECT c.cell_agr_id AS cell_id, CAST(e.execution_date AS DATE) AS day, c.total_area,
    list_filter(c.variety_ids, lambda v: v IS NOT NULL) AS ids
  FROM cell_entry c JOIN wo_entry e ON e.id = c.work_order_entry_id),
q AS (SELECT *, max(day) OVER (PARTITION BY cell_id) AS last_day FROM p WHERE len(ids) > 0),
v AS (SELECT cell_id, string_agg(description, ', ' ORDER BY description COLLATE "C") AS variety
      FROM (SELECT DISTINCT u.cell_id, t.description FROM (SELECT cell_id, unnest(ids) AS id FROM q WHERE day = last_day) u
            JOIN code_table t ON t.id = u.id WHERE t.description <> '') GROUP BY cell_id),
a AS (SELECT cell_id, last_day AS planted_on, CAST(sum(total_area) FILTER (WHERE day = last_day) AS DECIMAL(38,4)) AS planted_area,
        count(DISTINCT day) AS planting_days FROM q GROUP BY ALL)
SELECT a.cell_id, f.description AS farm, b.description AS block, k.description AS paddock, a.planted_on, v.variety,
  a.planted_area, a.planting_days
FROM a LEFT JOIN v USING (cell_id) LEFT JOIN land_layer c ON c.id = a.cell_id AND c.level = 'CELL'
LEFT JOIN land_layer k ON k.id = c.parent_id LEFT JOIN land_layer b ON b.id = k.parent_id
LEFT JOIN land_layer f ON f.id = b.parent_id"""


# --- jobs --------------------------------------------------------------------

def run_cell_field_logbook(spark: SparkSession, root: str) -> DataFrame:
    return cell_field_logbook(read_tables(spark, root))


def run_standing_variety_register(spark: SparkSession, root: str) -> DataFrame:
    return standing_variety_register(read_tables(spark, root))
