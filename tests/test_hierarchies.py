"""Unbounded hierarchy walks against a brute-force walk in Python,
including missing parents and a cycle."""

from __future__ import annotations

import pytest

from fieldlake.plans import hierarchies as h
from fieldlake.sources.tables import read_tables


def _walk(parents, node):
    """[(ancestor, depth)] following parents until a repeat or a dead end."""
    out, seen, cur, depth = [], set(), node, 0
    while True:
        p = parents.get(cur)
        if p is None or p not in parents:
            return out, False
        depth += 1
        if p in seen:
            return out, True
        seen.add(p)
        out.append((p, depth))
        cur = p


def _tables(spark, rows, levels=None):
    schema = "id bigint, parent_id bigint, level string, code string, description string"
    data = [(i, p, (levels or {}).get(i, "CELL"), None, None) for i, p in rows]
    return {"land_layer": spark.createDataFrame(data, schema), "work_process": spark.createDataFrame(data, schema)}


def test_closure_with_cycle_and_missing_parent(spark):
    # 1 <- 2 <- 3, 4 -> missing 99, 5 <-> 6 cycle, 7 -> 5
    rows = [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5), (7, 5)]
    t = _tables(spark, rows)
    got = {(r.layer_id, r.ancestor_id, r.depth) for r in h.land_ancestor_closure(t).collect()}
    parents = dict(rows)
    want = {(n, a, d) for n in parents for a, d in _walk(parents, n)[0]}
    assert got == want
    assert (5, 5, 2) in got and (7, 6, 2) in got
    depth = {r.process_id: (r.root_id, r.depth) for r in h.process_tree_depth(t).collect()}
    assert depth == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (4, 0), 5: (None, None), 6: (None, None),
                     7: (None, None)}


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_closure_and_counts_on_tables(spark, request, which):
    t = read_tables(spark, request.getfixturevalue(which))
    layers = t["land_layer"].collect()
    parents = {r.id: r.parent_id for r in layers}
    want = {(n, a, d) for n in parents for a, d in _walk(parents, n)[0]}
    got = {(r.layer_id, r.ancestor_id, r.depth) for r in h.land_ancestor_closure(t).collect()}
    assert got == want
    cells = {r.id for r in layers if r.level == "CELL"}
    counts = {r.layer_id: r.cells for r in h.land_subtree_cell_counts(t).collect()}
    for layer in parents:
        assert counts[layer] == len({n for n, a, _ in want if a == layer and n in cells and n != layer})
    procs = t["work_process"].collect()
    pparents = {r.id: r.parent_id for r in procs}
    got_depth = {r.process_id: (r.root_id, r.depth) for r in h.process_tree_depth(t).collect()}
    for node in pparents:
        walk, cyclic = _walk(pparents, node)
        want_pair = (None, None) if cyclic else ((walk[-1][0], walk[-1][1]) if walk else (node, 0))
        assert got_depth[node] == want_pair
