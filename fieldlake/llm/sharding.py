"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring.  A key belongs to the next point
clockwise; when that point's shard is full, the key continues clockwise to the
next shard with room.  With ``slack`` 0 the shards' row counts differ by one at
most; a larger slack lets fewer keys travel, and fewer move when a shard is
added.

The ring has ``CELLS`` places, each cut in halves until there are twice as many
as points, so that every shard owns some.  It is walked over the number of keys
per place, and rows are then dealt by their rank at their place.  Rows spread by the
hash of their id, so copies of one text or a large source never meet in one
task.

Rows without ``doc_id`` share one key; they and rows that repeat an id are
dealt by rank like all others.  An empty table gives an empty result.
"""

from __future__ import annotations

import json
from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Points of each shard on the ring.
POINTS = 64
#: Least places on the ring.
CELLS = 1 << 13


def halvings(shards: int, points: int = POINTS, cells: int = CELLS) -> int:
    """How often each of ``cells`` places is halved to have two for every point."""
    return max(0, (-(-2 * shards * points // cells) - 1).bit_length())


def ring_place(draw: Column, cells: int, halved: int) -> Column:
    """The place of a hash.  Halving keeps the order on the ring, so few keys
    change their next point."""
    place = F.pmod(draw, F.lit(cells))
    return place * (1 << halved) + F.shiftrightunsigned(draw, 64 - halved) if halved else place


def ring_owners(spark: SparkSession, shards: int, points: int = POINTS, cells: int = CELLS) -> list[int]:
    """The shard of the next point clockwise from each place.  A shard's points
    do not depend on how many shards there are; only a shard whose points all
    lie on those of others gets the next free place instead."""
    halved = halvings(shards, points, cells)
    draw = F.xxhash64(F.lit("point"), "shard", "n")
    rows = spark.range(shards).select(
        F.col("id").alias("shard"), F.explode(F.sequence(F.lit(1), F.lit(points))).alias("n")).select(
        ring_place(draw, cells, halved).alias("at"), "shard")
    drawn = sorted(rows.collect(), reverse=True)
    cells <<= halved
    at = {r["at"]: r["shard"] for r in drawn}
    placed = set(at.values())
    for place, shard in drawn:
        if shard not in placed:
            while place in at:
                place = (place + 1) % cells
            at[place] = shard
            placed.add(shard)
    owner, owners = at[min(at)], [0] * cells
    for cell in range(cells - 1, -1, -1):
        owner = owners[cell] = at.get(cell, owner)
    return owners


def spill_clockwise(counts: dict[int, int], owners: list[int], room: list[int]) -> list[dict[str, int]]:
    """Walk the ring and deal the ranks of every place: ``cell``, ranks
    ``first`` to ``end`` (without it), their ``shard`` and first ``slot``.

    ``counts`` are the keys at each place and ``room`` what each shard holds in
    all.  Keys that find a shard full travel on, behind those that live there.
    """
    taken, dealt, waiting = [0] * len(room), [], deque()
    for step in range(2 * len(owners)):
        cell = step % len(owners)
        if step < len(owners) and counts.get(cell):
            waiting.appendleft((cell, 0, counts[cell]))
        shard = owners[cell]
        while waiting and taken[shard] < room[shard]:
            origin, first, end = waiting.popleft()
            stop = min(end, first + room[shard] - taken[shard])
            dealt.append({"cell": origin, "first": first, "end": stop, "shard": shard, "slot": taken[shard]})
            taken[shard] += stop - first
            if stop < end:
                waiting.appendleft((origin, stop, end))
    if waiting:
        raise ValueError(f"no shard has room for {sum(end - first for _, first, end in waiting)} keys")
    return dealt


def assign_shards(rows: DataFrame, shards: int, slack: float = 0.0, points: int = POINTS, cells: int = CELLS) -> DataFrame:
    """``rows`` (any columns, ``doc_id`` among them) with ``shard`` and
    ``slot``, the row's place in its shard, from 0 without gaps.  Earlier
    columns of those names are replaced.

    With slack a shard holds up to (1 + slack) times the mean.  What reaches
    the Spark driver is one count per place of the ring.
    """
    spark = rows.sparkSession
    draw = F.xxhash64(F.lit("key"), "doc_id")
    cell = ring_place(draw, cells, halvings(shards, points, cells))
    counts = {r["cell"]: r["count"] for r in rows.groupBy(cell.alias("cell")).count().collect()}
    total = sum(counts.values())
    most = -(-total * (1 + slack) // shards)
    room = [int(most) if slack else total // shards + (s < total % shards) for s in range(shards)]
    dealt = json.dumps(spill_clockwise(counts, ring_owners(spark, shards, points, cells), room))
    runs = spark.range(1).select(F.explode(F.from_json(
        F.lit(dealt), "array<struct<cell: long, first: long, end: long, shard: int, slot: long>>")).alias("r")).select("r.*")
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    ranked = rows.select(*kept, cell.alias("_cell"), draw.alias("_draw")).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_cell").orderBy("_draw", "doc_id")) - 1)
    here = (ranked["_cell"] == runs["cell"]) & (ranked["_rank"] >= runs["first"]) & (ranked["_rank"] < runs["end"])
    return ranked.join(runs, here).select(*[ranked[c] for c in kept], runs["shard"],
                                          (runs["slot"] + ranked["_rank"] - runs["first"]).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all ``documents`` to 40 shards with row counts at most one apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sizes = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(sizes, 40).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                           F.lit(None).cast("int").alias("grown_shard"))
