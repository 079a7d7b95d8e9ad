"""Mixing by deadlines and sharding on a ring."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldlake.llm.mixing import mix_sources, pfair_cycle, tempered_weights
from fieldlake.llm.sharding import assign_shards, spill_clockwise


def test_schedule_stays_within_one_block():
    for shares in ({"a": 1}, {"a": 3, "b": 5, None: 2}, {str(i): i * i + 1 for i in range(20)}):
        plan, done, cycle = pfair_cycle(shares), Counter(), sum(shares.values())
        assert [p[4] for p in plan] == list(range(cycle))
        for source, block, release, deadline, slot in plan:
            assert done[source] == block and release <= slot < deadline
            done[source] += 1
            assert all(abs(done[s] - n * (slot + 1) / cycle) < 1 for s, n in shares.items())


def test_mixture_follows_weights_and_keeps_rows(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("x" * 10).alias("text"), F.lit(7).alias("mix_slot"), F.lit("y").alias("s"),
        F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 3 == 1, "small").alias("source"))
    out = mix_sources(docs, {"big": 2, "small": 1, None: 1}, block_chars=100)
    rows = sorted(out.select("mix_slot", "source", "doc_id", "s").collect(), key=lambda r: r.mix_slot)
    assert len(rows) == 3000 and len({r.doc_id for r in rows}) == 3000
    seen = Counter()
    for i, r in enumerate(rows[:1990], 1):          # until the large source ends
        seen[r.source] += 1
        if i % 10 == 0:                             # after whole blocks
            assert abs(seen["big"] - i / 2) < 10 and abs(seen["small"] - i / 4) < 10 and abs(seen[None] - i / 4) < 10


def test_many_sources_keep_their_targets(spark):
    """100,000 sources of three blocks each and one with a third of the weight."""
    docs = spark.range(330_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 300_000, F.col("id") % 100_000).otherwise(-1).cast("string").alias("source"),
        F.lit("x" * 10).alias("text"))
    weights = docs.select("source").distinct().select(
        "source", F.when(F.col("source") == "-1", 75_000).otherwise(1 + F.col("source").cast("long") % 2).cast("double").alias("weight"))
    total = 225_000
    rows = mix_sources(docs, weights, block_chars=10).select(
        "source", "mix_slot", "mix_release", "mix_deadline").toPandas().sort_values("mix_slot")
    assert len(rows) == 330_000 and (rows.mix_release <= rows.mix_slot).all() and (rows.mix_slot < rows.mix_deadline).all()
    rate = rows.source.astype(int).map(lambda s: 75_000 if s == -1 else 1 + s % 2) / total
    done = rows.groupby("source").cumcount() + 1
    assert (abs(done - rate * (rows.mix_slot + 1)) < 1.01 + 0.002 * done * (rows.source == "-1")).all()
    # the slots are used evenly while every source lasts
    used = (rows.mix_slot < 60_000).sum()
    assert abs(used - 60_000) < 1000


def test_mixing_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (1, None, None), (None, "a" * 500_000, ""), (2, "b", "None")],
                                 "doc_id long, text string, source string")
    assert mix_sources(docs, tempered_weights(docs)).count() == 4
    assert mix_sources(docs.limit(0), {}).count() == 0
    clashing = docs.selectExpr("doc_id", "text", "source", "1 AS key", "2 AS draw", "3 AS _source", "4 AS column_0", "5 AS at")
    assert {tuple(r)[3:8] for r in mix_sources(clashing, {"": 2.0}).collect()} == {(1, 2, 3, 4, 5)}


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(5003).select(F.col("id").alias("doc_id"), F.lit(1).alias("cell"), F.lit(2).alias("slot"))
    for slack, most in ((0.0, 126), (0.1, 138)):
        got = assign_shards(rows, 40, slack).groupBy("shard").agg(F.count("*"), F.min("slot"), F.max("slot"), F.countDistinct("slot")).collect()
        assert sum(r[1] for r in got) == 5003 and max(r[1] for r in got) <= most
        assert all(r[2] == 0 and r[3] == r[1] - 1 and r[4] == r[1] for r in got)
        if not slack:
            assert len(got) == 40 and min(r[1] for r in got) == 125


def test_new_shard_moves_few_rows(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"))
    before, after = (assign_shards(rows, n, slack=0.25).select("doc_id", F.col("shard").alias(f"s{n}")) for n in (20, 21))
    moved = before.join(after, "doc_id").where("s20 <> s21").count()
    assert moved < 0.2 * 20_000


def test_many_shards_all_hold_rows(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"))
    for shards, points in ((1000, 64), (3000, 1)):
        sizes = [r["count"] for r in assign_shards(rows, shards, points=points).groupBy("shard").count().collect()]
        assert len(sizes) == shards and sum(sizes) == 20_000 and max(sizes) - min(sizes) <= 1
    # places are halved between 64 and 65 shards
    before, after = (assign_shards(rows, n, slack=0.5).select("doc_id", F.col("shard").alias(f"s{n}")) for n in (64, 65))
    assert before.join(after, "doc_id").where("s64 <> s65").count() < 0.2 * 20_000
    with pytest.raises(ValueError):
        spill_clockwise({0: 3}, [0, 0], [1, 5])


def test_sharding_odd_rows(spark):
    rows = spark.createDataFrame([(None,), (None,), (1,), (1,)], "doc_id long")
    assert sorted(r.shard for r in assign_shards(rows, 3).collect())[0] == 0
    assert assign_shards(rows, 3).count() == 4 and assign_shards(rows.limit(0), 3).count() == 0
