"""Plan against actual for work orders.

The plan comes from the plan-and-execution view: each work order lists
planned cells with a planned area and planned operations.  Actuals come from
cell entries (executed area per entry and cell).  Actuals are always
aggregated to the join grain *before* they meet the plan, so the joins never
multiply fact rows, and partial aggregation runs map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spread import spread_join

AREA = "decimal(38,4)"


def plan_basis(view: DataFrame) -> DataFrame:
    """Distinct planned (order, cell, area, operation) rows of the view.

    The view repeats each planned row once per executed cell entry of the
    order; reducing it once to its planned side lets planned cells and
    planned operations both be derived from this much smaller frame, with a
    single scan of the view.  Pass it to ``planned_cells`` and
    ``planned_operations`` in place of the view.
    """
    return view.select("id", "id_cell_os", "area_cell_os", "id_operacao_os").distinct()


def planned_cells(view: DataFrame, drop_null_cell: bool = False) -> DataFrame:
    """Distinct (work_order_id, cell_id, planned_area) of the view; NULLs are
    values.  A cell with two planned areas gives two rows."""
    plan = view.select(F.col("id").alias("work_order_id"), F.col("id_cell_os").alias("cell_id"),
                       F.col("area_cell_os").alias("planned_area"))
    if drop_null_cell:
        plan = plan.where(F.col("cell_id").isNotNull())
    return plan.distinct()


def planned_operations(view: DataFrame, drop_null_cell: bool = False) -> DataFrame:
    """Distinct (work_order_id, cell_id, operation_id) with a non-NULL planned
    operation."""
    ops = (view.where(F.col("id_operacao_os").isNotNull())
           .select(F.col("id").alias("work_order_id"), F.col("id_cell_os").alias("cell_id"),
                   F.col("id_operacao_os").alias("operation_id")))
    if drop_null_cell:
        ops = ops.where(F.col("cell_id").isNotNull())
    return ops.distinct()


def executed_cells(wo_entry: DataFrame, cell_entry: DataFrame) -> DataFrame:
    """Cell entries with their entry's order and dates; cell entries whose
    entry does not exist drop out.  Columns: ``cell_entry_id``, ``entry_id``,
    ``work_order_id``, ``cell_id``, ``total_area``, ``variety_ids``,
    ``execution_date``."""
    entries = wo_entry.select(F.col("id").alias("entry_id"), "work_order_id", "execution_date")
    return (cell_entry.select(F.col("id").alias("cell_entry_id"),
                              F.col("work_order_entry_id").alias("entry_id"),
                              F.col("cell_agr_id").alias("cell_id"), "total_area", "variety_ids")
            .join(entries, "entry_id", "inner"))


def realized_by_order_cell(wo_entry: DataFrame, cell_entry: DataFrame) -> DataFrame:
    """Realised area per (work_order_id, cell_id) over all entries of the
    order: ``realized_area`` (NULL areas ignored, NULL if all NULL) and
    ``cell_entries`` (rows)."""
    return (executed_cells(wo_entry, cell_entry)
            .groupBy("work_order_id", "cell_id")
            .agg(F.sum("total_area").cast(AREA).alias("realized_area"),
                 F.count(F.lit(1)).alias("cell_entries")))


def realized_by_entry_cell(wo_entry: DataFrame, cell_entry: DataFrame) -> DataFrame:
    """Realised area per (entry_id, cell_id): one execution on one cell."""
    known = wo_entry.select(F.col("id").alias("entry_id"))
    return (cell_entry.select(F.col("work_order_entry_id").alias("entry_id"),
                              F.col("cell_agr_id").alias("cell_id"), "total_area")
            .join(known, "entry_id", "left_semi")
            .groupBy("entry_id", "cell_id")
            .agg(F.sum("total_area").cast(AREA).alias("realized_area"),
                 F.count(F.lit(1)).alias("cell_entries")))


def attach_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """``parents LEFT JOIN children USING (key)`` for keys that may have a
    huge number of children (one standing work order can own a large share of
    all plan rows): the matches come from a join that spreads such keys over
    tasks, the parents without a child from an anti join against the distinct
    child keys."""
    child_cols = [c for c in children.columns if c != key]
    matched = spread_join(children, parents, key)
    keys = children.select(key).distinct()
    orphans = parents.join(keys, key, "left_anti")
    for c in child_cols:
        orphans = orphans.withColumn(c, F.lit(None).cast(children.schema[c].dataType))
    return matched.unionByName(orphans)
