"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Each source is cut into blocks of equal text.  With a weight w, a share of all
slots, block i of a source (from 0) is released at slot floor(i / w) and due by
slot ceil((i + 1) / w).  Serving the released block with the earliest deadline
keeps every source within less than one block of its weight at all times.

* **Frequent sources** have at least one in ``FREQUENT`` of all slots each, so there
  are no more than that many.  Their schedule repeats after ``CYCLE`` slots; one
  cycle is worked out and applies to all data.
* **Rare sources** hold a joint share of the cycle's slots, however many they are.
  Each has windows of its own, one after another from a start drawn by hash, and
  a block takes the slot at the end of its window.  So each keeps exactly to its
  weight, within one block, and nothing about them is gathered anywhere.

Every row is kept and none is repeated: a source follows its weight until it
runs out, and the others then divide its slots in proportion.

Defined results: rows without a source form one of their own; a source without
a weight gets ``default_weight``; a missing text takes no room, and one longer than
a block comes whole, in the slot of the block it begins in.  Rows that repeat are
kept as often as they occur, and an empty table gives no rows.
"""

from __future__ import annotations

import heapq
import json
from math import gcd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.llm.storage import Workspace, set_names_aside

#: Text of one block, in characters.
BLOCK_CHARS = 1 << 16
#: Sources with at least one in so many slots are scheduled together, in a cycle of so many slots.
FREQUENT, CYCLE = 256, 8192
#: Text that is put in order at once, in characters, about.
TASK_CHARS = 1 << 22
_PLACES = ["mix_slot", "mix_release", "mix_deadline"]


def pfair_cycle(shares: dict[str | None, int]) -> list[tuple[str | None, int, int, int, int]]:
    """One cycle of the schedule: (source, block, release, deadline, slot)."""
    cycle = sum(shares.values())
    sources = sorted(shares, key=lambda s: (s is None, s))
    releases = sorted((i * cycle // shares[s], -(-(i + 1) * cycle // shares[s]), k, i)
                      for k, s in enumerate(sources) for i in range(shares[s]))
    ready, out, at = [], [], 0
    for slot in range(cycle):
        while at < cycle and releases[at][0] <= slot:
            release, deadline, k, i = releases[at]
            heapq.heappush(ready, (deadline, k, i, release))
            at += 1
        deadline, k, i, release = heapq.heappop(ready)
        out.append((sources[k], i, release, deadline, slot))
    return out


def tempered_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """``source`` and ``weight``: targets that flatten the sources' sizes, each
    source weighing as its text to the given power."""
    return docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.pow(F.greatest(F.lit(1), F.sum(F.length("text"))), F.lit(power)).alias("weight"))


def _cycle_shares(frequent: dict[str, float], rest: float) -> dict[str, int]:
    """Whole shares of one cycle; the rare sources' joint share is under ``rare``."""
    weights = frequent | ({"rare": rest} if rest > 0 else {})
    shares = {k: max(1, round(CYCLE * w / sum(weights.values()))) for k, w in weights.items()}
    return {k: n // gcd(*shares.values()) for k, n in shares.items()}


def mix_sources(docs: DataFrame, weights: DataFrame | dict[str | None, float], default_weight: float = 1,
                block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` (any columns, among them ``doc_id``, ``text``, ``source``) with
    ``mix_slot``, ``mix_release`` and ``mix_deadline``; reading by ``mix_slot``
    gives the mixture.  Within a source, rows come in an order drawn by id.
    Earlier columns of those names are replaced.

    ``weights`` (``source``, ``weight`` above 0) need not add up to anything."""
    spark = docs.sparkSession
    aside, restore = set_names_aside(docs.drop(*_PLACES), "doc_id", "text", "source")
    # the key of a source is never null
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key")
    chars = F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)).cast("long")
    if isinstance(weights, dict):
        weights = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, weight double")
    sources = Workspace(spark, "mixing").save(
        aside.groupBy(key).agg(F.sum(chars).alias("size")).join(weights.select(key, "weight"), "key", "left")
        .select("key", "size", F.coalesce("weight", F.lit(default_weight)).cast("double").alias("weight")), "sources")
    total, size, known = sources.agg(F.coalesce(F.sum("weight"), F.lit(1.0)), F.coalesce(F.sum("size"), F.lit(0)),
                                     F.count("*")).first()
    frequent = {r["key"]: r["weight"] for r in sources.where(F.col("weight") * FREQUENT >= total).collect()}
    shares = _cycle_shares(frequent, total - sum(frequent.values()) if known > len(frequent) else 0)
    cycle = sum(shares.values())
    plan = json.dumps([{"s": s, "i": i, "r": r, "d": d, "at": at} for s, i, r, d, at in pfair_cycle(shares) if s != "rare"])
    slots = F.broadcast(spark.range(1).select(F.explode(F.from_json(           # CYCLE rows, about
        F.lit(plan), "array<struct<s: string, i: long, r: long, d: long, at: long>>")).alias("p")).select("p.*"))
    share = F.from_json(F.lit(json.dumps(shares)), "map<string, long>")

    # running text of a source: within buckets first, then over the buckets
    draw = F.xxhash64(F.lit("mix"), "doc_id")
    placed = aside.withColumns({"key": key, "draw": draw, "chars": chars,
                                "bucket": F.pmod(draw, F.lit(size // TASK_CHARS + 1))})
    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = placed.groupBy("key", "bucket").agg(F.sum("chars").alias("sum")).select(
        "key", "bucket", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("before")).join(
        sources.select("key", (F.col("weight") / total).alias("rate")), "key")
    inside = Window.partitionBy("key", "bucket").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    timed = (placed.withColumn("within", F.coalesce(F.sum("chars").over(inside), F.lit(0))).join(buckets, ["key", "bucket"])
             .withColumns({"block": F.expr(f"(before + within) div {block_chars}"), "share": share[F.col("key")]})
             .join(slots, (F.col("key") == F.col("s")) & (F.expr("block % share") == F.col("i")), "left"))
    turn = F.expr("block div share") * cycle
    # a rare source's windows end at (block + start) / rate
    ends = F.col("block") + (F.pmod(F.xxhash64("key"), F.lit(1 << 20)) + 1) / (1 << 20)
    alone = F.floor(ends / F.col("rate"))
    return restore(timed, F.coalesce(turn + F.col("at"), alone).alias("mix_slot"),
                   F.coalesce(turn + F.col("r"), F.floor(F.greatest(ends - 1, F.lit(0)) / F.col("rate"))).alias("mix_release"),
                   F.coalesce(turn + F.col("d"), alone + 1).alias("mix_deadline"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule all ``documents``, the larger sources toned down by the square
    root of their size."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs, tempered_weights(docs)).drop("text")
