"""Fill-in-the-middle texts against a plain reading of the rules."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldlake.llm.infilling import Markers, RankIndex, fill_in_middle, infilled_documents, original_text


def by_hand(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output) of one document."""
    text, digest = text or "", hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("error", [0, 3, 500])
def test_index_is_exact(error):
    rng = np.random.default_rng(1)
    for steps in ([], [5], rng.integers(0, 9, 4000), rng.pareto(1, 4000) * 50, np.r_[np.ones(500), 1e6, np.ones(500)]):
        offsets = np.cumsum(np.array(steps, np.int64))
        index = RankIndex(offsets, error)
        assert (index.offsets(np.arange(len(offsets))) == offsets).all()
        assert not len(offsets) or abs(index.residual).max() <= error + 1


def test_texts_are_cut_at_lines(spark):
    # made-up texts; lines may be empty, very long, or hold other separators
    rng = random.Random(2)
    pieces = ["\n", "\n\n", "word ", "é", "日本 ", "😀", "\r\n", " ", "<S", ">", "<", "P>", "x" * 300]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randrange(0, 60)))) for i in range(700)]
    rows += [(None, None), (None, "a\nb"), (3, "again\n"), (3, "again\n"), (701, ""), (702, "\n"), (703, "a <M> b\n"),
             (704, "line\n" * 200_000), (705, "y" * 3_000_000)]
    docs = spark.createDataFrame([(*r, "z", 5) for r in rows], "doc_id long, text string, output string, n int")
    got = fill_in_middle(docs).withColumn("back", original_text(F.col("form"), F.col("output"))).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[-1])
    want = sorted(((d, *by_hand(d, t), t or "") for d, t in rows), key=key)
    assert sorted(map(tuple, got), key=key) == want


def test_shares_and_markers(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\n").alias("text"))
    forms = {r.form: r["count"] for r in fill_in_middle(docs, 40, 100).groupBy("form").count().collect()}
    assert set(forms) == {"plain", "spm"} and 700 < forms["spm"] < 900
    assert fill_in_middle(docs.limit(0)).count() == 0
    for bad in (("<P>", "<P>", "<M>"), ("ab", "bc", "x"), ("", "a", "b"), ("aba", "x", "y")):
        with pytest.raises(ValueError):
            fill_in_middle(docs, markers=Markers(*bad))


def test_documents_come_back(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet").select(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text"))
    got = infilled_documents(spark, small_root)
    assert got.join(docs, "doc_id").where("restored_sha256 = text").count() == docs.count() == got.count()
