"""Operators on small made-up frames: hierarchy paths, conditional sums,
sorted distinct lists, optional filters, child attachment."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from fieldlake.operators.aggregates import conditional_sums, sorted_distinct_list
from fieldlake.operators.filters import apply_optional_filters
from fieldlake.operators.hierarchy import path_to_ancestors
from fieldlake.operators.plan_actual import attach_children

NODES = "id bigint, parent_id bigint, description string"


def test_lenient_and_strict_paths(spark):
    nodes = spark.createDataFrame([(1, None, "root"), (2, 1, "mid"), (3, 2, "leaf"), (4, 99, "orphan")], NODES)
    lenient = {r.node_id: (r.up1_description, r.up2_description)
               for r in path_to_ancestors(nodes, ["up1", "up2"]).collect()}
    assert lenient == {1: (None, None), 2: ("root", None), 3: ("mid", "root"), 4: (None, None)}
    strict = {r.node_id for r in path_to_ancestors(nodes, ["up1", "up2"], strict=True).collect()}
    assert strict == {3}


def test_conditional_sums_null_semantics(spark):
    df = spark.createDataFrame([(1, "A", Decimal(5)), (1, "B", None), (2, "A", None), (3, "B", Decimal(1))],
                               "k int, code string, v decimal(18,2)")
    out = {r.k: r.a for r in conditional_sums(df, ["k"], [("a", F.col("code") == "A", F.col("v"))]).collect()}
    # An absent code sums to 0; a group whose only matching row is NULL sums to NULL.
    assert out == {1: Decimal(5), 2: None, 3: Decimal(0)}


def test_sorted_distinct_list(spark):
    df = spark.createDataFrame([(1, "B"), (1, "A"), (1, "B"), (1, None), (1, ""), (1, "a"), (2, None), (2, "")],
                               "k int, v string")
    out = {r.k: r.l for r in df.groupBy("k").agg(sorted_distinct_list(F.col("v")).alias("l")).collect()}
    assert out == {1: "A, B, a", 2: None}


def test_optional_filters(spark):
    df = spark.createDataFrame([("x", "Open"), ("y", "Closed"), ("z", " ")], "c string, s string")
    assert apply_optional_filters(df, {"c": ["-1"], "s": None}).count() == 3
    assert {r.c for r in apply_optional_filters(df, {"c": ["x", "z"], "s": ["Open", " "]}).collect()} == {"x", "z"}
    assert apply_optional_filters(df, {"c": ["X"]}).count() == 0


@pytest.mark.parametrize("repeats", [1, 500])
def test_attach_children_equals_left_join(spark, repeats):
    parents = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k bigint, p string")
    children = spark.createDataFrame([(1, i) for i in range(repeats)] + [(2, 0), (9, 0)], "k bigint, v int")
    want = parents.join(children, "k", "left").select("k", "p", "v")
    got = attach_children(parents, children, "k").select("k", "p", "v")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
