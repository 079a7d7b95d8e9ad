"""Vector search and near-duplicate vectors against brute force."""

from __future__ import annotations

import math

import numpy as np

from fieldlake.llm import threshold_search, vector_graphs

SCHEMA = "vec_id long, embedding array<double>, label int, cutoff int"


def made_vectors(n: int = 900, dims: int = 16) -> list[tuple]:
    rng = np.random.default_rng(5)
    base = rng.normal(size=(n, dims))
    base[1:120:2] = base[0:119:2] + 0.02 * rng.normal(size=(60, dims))        # near copies
    base[200:300] = base[200] + 0.03 * rng.normal(size=(100, dims))           # one large group
    base[300:340] = base[300]                                                 # exact copies
    rows = [(i, v.tolist(), i // 100 % 3, 1) for i, v in enumerate(base)]
    odd = [None, [0.0] * dims, [math.nan] * dims, [math.inf] + [0.0] * (dims - 1), [None] + [1.0] * (dims - 1), [], [1.0, 2.0]]
    rows += [(n + i, v, 0, 1) for i, v in enumerate(odd)]
    return rows + [(n + 50, base[0].tolist(), None, 1), (n + 51, (base[2] * 3).tolist(), 0, 1)]


def test_top_k_is_exact(spark):
    rows = made_vectors()
    vectors = threshold_search.finite_vectors(spark.createDataFrame(rows, SCHEMA))
    got = sorted(map(tuple, threshold_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5).collect()))
    sound = {i: np.floor(256 * np.array(v)) for i, v, _, _ in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in sound if i % 50 == 0):
        scores = sorted((-int(v @ sound[q]), i) for i, v in sound.items() if i != q and len(v) == len(sound[q]))
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])]
    assert got == sorted(want)
    assert threshold_search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_near_vectors_match_brute_force(spark):
    rows = made_vectors()
    got = {r[0]: tuple(r[1:]) for r in vector_graphs.near_vectors(spark.createDataFrame(rows, SCHEMA), shard_rows=100).collect()}
    sound = [(i, np.array(v), l) for i, v, l, _ in rows if l is not None and v and all(
        x is not None and math.isfinite(x) for x in v) and any(v)]
    near = {i: set() for i, *_ in rows}
    for i, v, l in sound:
        for j, w, m in sound:
            if i < j and l == m and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                near[i].add(j), near[j].add(i)
    for i in near:
        reach, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - reach
            reach |= new
            todo += new
        assert got[i] == (len(near[i]), min(reach), min(reach) == i)
    assert vector_graphs.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_graph_finds_links_without_scanning():
    rng = np.random.default_rng(2)
    v = rng.normal(size=(3000, 32))
    v[::3] = v[1::3] + 0.01 * rng.normal(size=(1000, 32))
    v = vector_graphs._unit(v)
    graph = vector_graphs.Graph(v)
    ids, sims = graph.search(v, 24)
    found = {(a, graph.layers[-1][0][b]) for a, row, s in zip(range(3000), ids, sims) for b, x in zip(row, s) if x >= 0.98}
    true = set(zip(*np.nonzero(v @ v.T >= 0.98)))
    assert len(found & true) / len(true) > 0.97


def test_audit_without_links_does_not_pass():
    rng = np.random.default_rng(3)
    v = vector_graphs._unit(rng.normal(size=(1500, 48)))
    graph = vector_graphs.Graph(v, links=4, beam=8)        # a poor graph, which misses many vectors at first
    queries = vector_graphs._unit(rng.normal(size=(1000, 48)))
    linked = np.setdiff1d(np.arange(1000), np.linspace(0, 999, vector_graphs._AUDITED).astype(int))
    queries[linked] = v[linked]                            # only queries outside the sample have links
    found = set(zip(*graph.linked(queries, 0.98)))
    assert sum((i, i) in found for i in linked) >= 0.99 * len(linked)
