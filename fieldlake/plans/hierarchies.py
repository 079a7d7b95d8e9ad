"""Unbounded-depth walks of the land and work hierarchies.

The hierarchies are small dimensions, but their depth is not fixed and the
data holds missing parents and cycles, so the walks iterate one level at a
time until nothing new is found (see ``fieldlake.operators.hierarchy``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.hierarchy import ancestor_closure, root_and_depth
from ..sources.tables import read_tables

Tables = Mapping[str, DataFrame]


def land_ancestor_closure(t: Tables) -> DataFrame:
    """Every (layer, ancestor, depth) reachable through existing parents;
    a cycle lists each member once."""
    return ancestor_closure(t["land_layer"]).select(
        F.col("node_id").alias("layer_id"), "ancestor_id", F.col("depth").cast("int").alias("depth"))


def land_subtree_cell_counts(t: Tables) -> DataFrame:
    """Number of distinct cells beneath each land layer at any depth."""
    layers = t["land_layer"]
    closure = ancestor_closure(layers)
    cells = layers.where(F.col("level") == "CELL").select(F.col("id").alias("node_id"))
    counts = (closure.join(cells, "node_id", "left_semi")
              .where(F.col("node_id") != F.col("ancestor_id"))
              .groupBy(F.col("ancestor_id").alias("layer_id"))
              .agg(F.countDistinct("node_id").alias("cells")))
    return (layers.select(F.col("id").alias("layer_id"), "level").join(counts, "layer_id", "left")
            .select("layer_id", "level", F.coalesce(F.col("cells"), F.lit(0)).cast("bigint").alias("cells")))


def process_tree_depth(t: Tables) -> DataFrame:
    """Root and depth of every work process row; NULL for both when the
    walk runs into a cycle."""
    processes = t["work_process"]
    walked = root_and_depth(processes)
    return (processes.select(F.col("id").alias("node_id"), "level").join(walked, "node_id", "inner")
            .select(F.col("node_id").alias("process_id"), "level", "root_id", "depth"))


def run_land_ancestor_closure(spark: SparkSession, root: str) -> DataFrame:
    return land_ancestor_closure(read_tables(spark, root))


def run_land_subtree_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    return land_subtree_cell_counts(read_tables(spark, root))


def run_process_tree_depth(spark: SparkSession, root: str) -> DataFrame:
    return process_tree_depth(read_tables(spark, root))
