"""Near duplicates against brute force on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np

from fieldlake.llm import near_duplicates as nd
from fieldlake.llm.components import connected_components
from fieldlake.llm.storage import Workspace


def made_texts() -> list[str | None]:
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "one two", "one two three four five", "ONE\ttwo three  four five", "é" * 9000]
    for size in (8, 40, 200, 1500):
        for _ in range(6):
            base = [word() for _ in range(size)]
            for edits in (0, 0, 1, 2, size // 60, size // 30):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = word()
                texts.append(" ".join(copy))
    shared = " ".join(word() for _ in range(60))                # a passage in many documents
    return texts + [shared + " " + " ".join(word() for _ in range(40)) for _ in range(60)]


def runs(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_matches_brute_force(spark):
    texts = made_texts()
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    for percent in (80, 85):
        got = {r[0]: tuple(r[1:]) for r in nd.near_duplicates(df, percent).collect()}
        sets, root = [runs(t) for t in texts], list(range(len(texts)))
        for i in range(len(texts)):
            for j in range(i):
                if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    a, b = root[i], root[j]
                    root = [min(a, b) if x in (a, b) else x for x in root]
        assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}


def test_odd_tables(spark):
    df = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (5, "a b c"), (5, "a b c"), (4, "A b c")], "doc_id long, text string")
    got = sorted(map(tuple, nd.near_duplicates(df).collect()), key=str)
    assert got == sorted([(None, 1, None, True)] * 2 + [(5, 1, 4, False)] * 2 + [(4, 1, 4, True)], key=str)
    assert nd.near_duplicates(df.limit(0)).count() == 0


def test_estimates_are_close():
    rng = np.random.default_rng(0)
    pool = [np.sort(rng.integers(0, 2 ** 64, 900, np.uint64)) for _ in range(200)]
    pairs = [(np.sort(p[:800]), np.sort(p[100:])) for p in map(rng.permutation, pool)]      # 700 of 900 shared
    a, b = (nd.sketch([p[i] for p in pairs]) for i in (0, 1))
    n = np.full(200, 800)
    assert abs(nd.estimate(a, b, n, n).mean() - 7 / 9) < 0.01


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id AS a", "id - 1 AS b").union(spark.sql("SELECT 1000L, 1001L"))
    got = {r.node: r.component for r in connected_components(links, Workspace(spark, "chain")).collect()}
    assert got == {**dict.fromkeys(range(1, 300), 0), 1001: 1000}


def test_links_across_components_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_SETS", 3)
    texts = [t for t in made_texts() if t and t.strip()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    members = docs.selectExpr("doc_id", "doc_id div 2 AS component")
    got = {(r.a, r.b) for r in nd._links_across(members, docs, 80, Workspace(spark, "across")).collect()}
    sets = [runs(t) for t in texts]
    assert got == {(j // 2, i // 2) for i in range(len(texts)) for j in range(i)
                   if i // 2 != j // 2 and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}
