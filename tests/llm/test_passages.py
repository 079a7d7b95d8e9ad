"""Removal of repeated passages against a dictionary of all runs of words."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from fieldlake.llm.passages import remove_repeats, unrepeated_documents


def by_hand(texts: dict[int, str | None], words: int) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for doc in sorted(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", texts[doc] or "")
        gone = [False] * len(found)
        for i in range(len(found) - words + 1):
            run = tuple(found[i:i + words])
            if run in seen:
                gone[i:i + words] = [True] * words
            seen.add(run)
        out[doc] = (len(found), sum(gone), " ".join(w for w, g in zip(found, gone) if not g))
    return out


@pytest.mark.parametrize(("words", "vocabulary"), [(20, 5000), (20, 3), (8, 4), (6, 2)])
def test_same_as_all_runs(spark, words, vocabulary):
    # made-up texts that share passages, repeat themselves, or end in the middle of a passage
    rng = random.Random(words * vocabulary)
    say = lambda n: [f"w{rng.randrange(vocabulary)}" for _ in range(n)]
    passages = [say(n) for n in (words - 1, words, words + 1, 60, 300)]
    texts = {1: None, 2: "", 3: " \n ", 4: "same " * 500, 5: "same " * 25, 6: " ".join(passages[4])}
    for doc in range(7, 220):
        parts = [p[rng.randrange(3):len(p) - rng.randrange(3)] if rng.random() < .5 else p
                 for p in rng.choices([*passages, say(30), say(5), []], k=rng.randrange(5))]
        texts[doc] = rng.choice([" ", "\n", "\t \x0b"]).join(w for p in parts for w in p)
    texts[220] = texts[50]
    rows = [(d, t, "x", 1) for d, t in texts.items()]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, twin string, n int").repartition(5)
    got = {r[0]: tuple(r)[1:] for r in remove_repeats(docs, words).collect()}
    assert got == by_hand(texts, words)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(40))
    rows = [(None, long), (None, None), (5, long), (5, long), (7, "a b"), (7, f"a {long}"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs).collect()))
    assert got == [(0, 0, 0, ""), (0, 40, 0, long), (5, 40, 40, ""), (5, 40, 40, ""), (7, 0, 0, ""), (7, 2, 0, "a b"),
                   (7, 41, 40, "a")]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_whole_table(spark, small_root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    want = {d: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for d, (n, gone, kept) in by_hand(texts, 20).items()}
    assert {r[0]: tuple(r)[1:] for r in unrepeated_documents(spark, small_root).collect()} == want
    assert sum(x[1] for x in want.values()) > 0
