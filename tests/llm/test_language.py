"""Language prediction: exact code lengths and accuracy on held-out rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fieldlake.llm import language


def plain_bits(train: list[str], text: str) -> float:
    """PPM with method C and exclusion, byte by byte."""
    seen = defaultdict(Counter)
    for t in train:
        data = b"\n\n\n" + t.encode()
        for i in range(3, len(data)):
            for k in range(4):
                seen[data[i - k:i]][data[i]] += 1
    bits, data = 0.0, b"\n\n\n" + text.encode()
    for i in range(3, len(data)):
        out = set()
        for k in (3, 2, 1, 0):
            left = {s: n for s, n in seen[data[i - k:i]].items() if s not in out}
            if not left:
                continue
            room = sum(left.values()) + len(left)
            if data[i] in left:
                bits -= log2(left[data[i]] / room)
                break
            bits -= log2(len(left) / room)
            out |= set(left)
        else:
            bits += log2(256 - len(out))
    return bits


def test_scores_are_exact_code_lengths(spark):
    train = ["the cat sat on the mat", "ää the hat\nis that"]     # made up
    rows = spark.createDataFrame([("x", t) for t in train], "lang string, text string")
    counts = language._gram_counts(rows).toPandas()
    model = language.LanguageModel(counts["lang"].to_numpy(object).astype(str), counts["gram"].to_numpy(),
                                   counts["n"].to_numpy(), least=1)
    texts = ["the cat", "", "zebra ß", "a", "that the mat is on"]
    got = model.score(*language._bytes_of(pa.array(texts)))[:, 0]
    assert np.allclose(got, [plain_bits(train, t) for t in texts], rtol=1e-5)


def test_held_out_accuracy(spark, small_root):
    got = language.document_languages(spark, small_root.replace("sf0.001", "sf0.01"))
    docs = spark.read.parquet(os.path.join(small_root.replace("sf0.001", "sf0.01"), "documents.parquet"))
    rows = got.join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL")
    right, total = rows.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right / total > 0.97


def test_odd_rows(spark):
    rows = [(1, None, "a", 1.0), (2, "", "b", 2.0), (3, "123 !?", "b", 0.0), (4, "é", None, 0.0), (None, "abc" * 40_000, "a", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = language.fit_languages(docs)
    got = {r.doc_id: r for r in language.predict_languages(docs, model).collect()}
    assert {k: r.lang_pred for k, r in got.items()} == {1: "und", 2: "und", 3: "und", 4: got[4].lang_pred, None: "a"}
    assert got[4].lang_pred in ("a", "b") and all(0 <= r.score <= 1 for r in got.values())
    empty = language.predict_languages(docs, language.fit_languages(docs.limit(0)))
    assert {r.lang_pred for r in empty.collect()} == {"und"}
