"""Flattening parent/child hierarchies (land layers, work processes).

Hierarchies are small dimension tables keyed by ``id`` with a ``parent_id``.
A fixed-depth walk is expressed as chained self-joins on the dimension only;
the large fact tables then join the flattened path once on the leaf id,
instead of carrying every fact row through each level's join.

Walks to unbounded depth (``ancestor_closure``, ``root_and_depth``) expand one
level per iteration and stop when no row changes.  The working set is
checkpointed every few iterations so the lineage stays short.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def path_to_ancestors(nodes: DataFrame, levels: Sequence[str], carry: Sequence[str] = ("description",),
                      strict: bool = False, leaf_filter=None) -> DataFrame:
    """One row per node (optionally filtered) with its ancestors' columns.

    ``levels`` names the ancestors nearest first: ``["paddock", "block",
    "farm"]`` gives the parent as ``paddock``, the grandparent as ``block``, and
    so on.  Each level contributes ``<level>_id`` and ``<level>_<c>`` for each
    carried column ``c``.

    Lenient (``strict=False``): a missing parent makes that level and all
    higher ones NULL.  Strict: only nodes whose whole chain exists are kept.
    Ancestor levels are not checked.
    """
    how = "inner" if strict else "left"
    leaves = nodes if leaf_filter is None else nodes.where(leaf_filter)
    out = leaves.select(F.col("id").alias("node_id"), F.col("parent_id").alias("_up"))
    # Every level joins the same projection, so Spark builds it once and
    # reuses the exchange (or broadcast) for all levels.
    shared = nodes.select("id", "parent_id", *carry)
    for level in levels:
        step = shared.alias(f"_{level}")
        out = (out.join(step, out["_up"] == F.col(f"_{level}.id"), how)
               .select(*[out[c] for c in out.columns if c != "_up"],
                       F.col(f"_{level}.id").alias(f"{level}_id"),
                       *[F.col(f"_{level}.{c}").alias(f"{level}_{c}") for c in carry],
                       F.col(f"_{level}.parent_id").alias("_up")))
    return out.drop("_up")


def land_paths(land_layer: DataFrame, depth: int = 3, strict: bool = False) -> DataFrame:
    """Cells (level CELL) with paddock, block, farm (and region at depth 4)
    descriptions.  Columns: ``cell_id``, ``paddock``, ``block``, ``farm``
    [, ``region``] plus the matching ``*_id`` columns."""
    levels = ["paddock", "block", "farm", "region"][:depth]
    path = path_to_ancestors(land_layer, levels, carry=("description",), strict=strict,
                             leaf_filter=F.col("level") == "CELL")
    return path.select(
        F.col("node_id").alias("cell_id"),
        *[F.col(f"{lv}_description").alias(lv) for lv in levels],
        *[F.col(f"{lv}_id") for lv in levels],
    )


def node_paths(land_layer: DataFrame, depth: int, strict: bool) -> DataFrame:
    """Like ``land_paths`` for every land layer row, not only cells; used to
    place a cell id that may not be a CELL row."""
    levels = ["paddock", "block", "farm", "region"][:depth]
    path = path_to_ancestors(land_layer, levels, carry=("description",), strict=strict)
    return path.select(
        F.col("node_id").alias("cell_id"),
        *[F.col(f"{lv}_description").alias(lv) for lv in levels],
        *[F.col(f"{lv}_id") for lv in levels],
    )


def process_paths(work_process: DataFrame) -> DataFrame:
    """Every work process row with its own code and description and those of
    its parent (group) and grandparent (subprocess); missing ancestors give
    NULL.  Columns: ``process_id``, ``operation_code``, ``operation``,
    ``operation_group_code``, ``operation_group``, ``subprocess_code``,
    ``subprocess``, ``level``, ``operation_id``."""
    up = path_to_ancestors(work_process, ["group", "subprocess"], carry=("code", "description"))
    own = work_process.select(
        F.col("id").alias("node_id"), "level", "operation_id",
        F.col("code").alias("operation_code"), F.col("description").alias("operation"))
    return (own.join(up, "node_id", "inner").select(
        F.col("node_id").alias("process_id"), "level", "operation_id",
        "operation_code", "operation",
        F.col("group_code").alias("operation_group_code"),
        F.col("group_description").alias("operation_group"),
        F.col("subprocess_code"), F.col("subprocess_description").alias("subprocess"),
    ))


def ancestor_closure(nodes: DataFrame) -> DataFrame:
    """All (node, ancestor, depth) pairs reachable by following ``parent_id``.

    A parent that names no existing node ends the chain.  Depth is the number
    of steps at the first time an ancestor is reached; in a cycle each member
    is listed once.  Columns: ``node_id``, ``ancestor_id``, ``depth``.

    Every round doubles the reach: the ancestors found farthest up lead to all
    of theirs, so a chain of n levels takes log2(n) rounds.
    """
    checkpoint_dir(nodes.sparkSession)
    edges = (nodes.select(F.col("id").alias("node_id"), F.col("parent_id").alias("ancestor_id"))
             .join(nodes.select(F.col("id").alias("ancestor_id")), "ancestor_id", "left_semi"))
    found = edges.select("node_id", "ancestor_id", F.lit(1).alias("depth")).distinct().checkpoint()
    reach = 1
    while True:
        higher = found.select(F.col("node_id").alias("ancestor_id"), F.col("ancestor_id").alias("next_id"),
                              F.col("depth").alias("more"))
        new = (found.where(F.col("depth") == reach).join(higher, "ancestor_id")
               .groupBy("node_id", F.col("next_id").alias("ancestor_id"))
               .agg((F.min("more") + reach).cast("int").alias("depth"))
               .join(found.select("node_id", "ancestor_id"), ["node_id", "ancestor_id"], "left_anti").checkpoint())
        if new.isEmpty():
            return found
        found = found.unionByName(new).checkpoint()
        reach *= 2


def root_and_depth(nodes: DataFrame) -> DataFrame:
    """Root and depth of every node by walking parents to the top.

    ``root_id`` is the last node reached (the node itself when it has no
    existing parent) and ``depth`` the steps taken.  Nodes whose walk reaches
    a cycle get NULL for both.  Columns: ``node_id``, ``root_id``, ``depth``.
    """
    closure = ancestor_closure(nodes)
    edges = (nodes.select(F.col("id").alias("ancestor_id"), F.col("parent_id").alias("_p"))
             .join(nodes.select(F.col("id").alias("_p")), "_p", "left_semi"))
    # Ancestors with an existing parent are not the root.  A walk ends in a
    # cycle exactly when some ancestor has itself as an ancestor.
    cyclic = closure.where(F.col("node_id") == F.col("ancestor_id")).select(
        F.col("node_id").alias("ancestor_id")).distinct()
    in_cycle = (closure.join(cyclic, "ancestor_id", "left_semi")
                .select("node_id").distinct().withColumn("_cyc", F.lit(True)))
    tops = closure.join(edges, "ancestor_id", "left_anti")  # ancestors without a parent
    tops = tops.select("node_id", F.col("ancestor_id").alias("root_id"), "depth")
    out = (nodes.select(F.col("id").alias("node_id"))
           .join(tops, "node_id", "left")
           .join(in_cycle, "node_id", "left"))
    return out.select(
        "node_id",
        F.when(F.col("_cyc").isNull(), F.coalesce("root_id", "node_id")).alias("root_id"),
        F.when(F.col("_cyc").isNull(), F.coalesce("depth", F.lit(0))).cast("int").alias("depth"),
    )
