"""Exact top-k search by inner product in three phases with one threshold.

A vector is split into ``LISTS`` runs of dimensions; the products over one run
are a list of local scores.  Rows are held in blocks, queries in blocks beside
them, and every pair of blocks is one small matrix product in some task.

1. Each block reports the best entries of each local list, with their full
   scores; the k-th best of them all is a score that the answer cannot fall
   below: the query's cutoff.
2. The cutoffs travel back with the query blocks.  A row that reaches the
   cutoff must reach cutoff / ``LISTS`` in some list; only such rows are kept.
3. Their full scores are worked out exactly, and the k best are merged.

Components become ``floor(scale * x)``, so all scores are exact integers.
Vectors that are null or hold null or non-finite components take no part, nor
do vectors of another length than the query's.  Rows without ``vec_id`` are
left out.  A ``vec_id`` on several rows is one candidate per row; as a query it
counts once, with its smallest vector.  Scores must fit a 64-bit integer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.llm.storage import Workspace

#: Runs of dimensions, each with its own list of scores.
LISTS = 4
#: Vectors in one block.
BLOCK = 2048
_NO_CUTOFF = np.iinfo(np.int64).min


def finite_vectors(table: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` (doubles) of the rows that take part."""
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))


def pack_blocks(vectors: DataFrame, rows: int = BLOCK) -> DataFrame:
    """Blocks of at most ``rows`` integer vectors of equal length: ``dims``,
    and as bytes of int64 ``ids``, ``cutoffs`` and ``matrix``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["dims"].to_numpy()
            for dims in np.unique(sizes):
                chosen = np.flatnonzero(sizes == dims)
                for at in range(0, len(chosen), rows):
                    part = batch.take(pa.array(chosen[at:at + rows]))
                    data = [part[n].to_numpy() for n in ("vec_id", "cutoff")] + [part["vector"].flatten().to_numpy()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(dims)], pa.int32()), *(pa.array([x.astype("<i8").tobytes()], pa.binary()) for x in data)],
                        ["dims", "ids", "cutoffs", "matrix"])

    return vectors.select("vec_id", "vector", F.size("vector").alias("dims"), "cutoff").mapInArrow(
        pack, "dims int, ids binary, cutoffs binary, matrix binary")


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer products; by floating point only where that is exact."""
    if queries.shape[1] == 0:
        return np.zeros((len(queries), len(rows)), np.int64)
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    if largest < 2 ** 53:
        return queries.astype(np.float64) @ rows.astype(np.float64).T
    return queries @ rows.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        cut = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= cut)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _search(blocks: DataFrame, queries: DataFrame, k: int, lists: int, lanes: int, last: bool) -> DataFrame:
    """(``query_id``, ``vec_id``, ``score``) that each pair of blocks reports:
    the leaders of every list, or with cutoffs (``last``) all that can count."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch[n][i].as_py() for n in batch.schema.names}
                ids, query_ids = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["query_ids"], "<i8")
                rows = np.frombuffer(row["matrix"], "<i8").reshape(len(ids), -1)
                query = np.frombuffer(row["query_matrix"], "<i8").reshape(len(query_ids), -1)
                cutoffs = np.frombuffer(row["cutoffs"], "<i8")
                found = []
                for at in range(0, len(query_ids), 256):
                    runs = np.array_split(np.arange(rows.shape[1]), lists)
                    local = [_scores(query[at:at + 256, r], rows[:, r]) for r in runs]
                    for j, own in enumerate(query_ids[at:at + 256]):
                        mine = [s[j] for s in local]
                        other = ids != own
                        if last:
                            least = cutoffs[at + j]
                            keep = other if least == _NO_CUTOFF else other & np.logical_or.reduce(
                                [s * lists >= least for s in mine])
                            at_rows = np.flatnonzero(keep)
                        else:
                            rest = np.flatnonzero(other)
                            at_rows = np.unique(np.concatenate([rest[_best(s[rest], ids[rest], k)] for s in mine]))
                        full = sum(s[at_rows] for s in mine).astype(np.int64)
                        top = _best(full, ids[at_rows], k)
                        found.append((np.full(len(top), own), ids[at_rows][top], full[top]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                     ["query_id", "vec_id", "score"])

    placed = blocks.select("dims", "ids", "matrix", F.pmod(F.xxhash64("ids"), F.lit(lanes)).alias("lane"))
    beside = queries.select("dims", F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"), "cutoffs",
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias("lane"))
    return placed.join(beside, ["lane", "dims"]).select("ids", "matrix", "query_ids", "query_matrix", "cutoffs"
                                                        ).mapInArrow(search, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, lists: int = LISTS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of
    ``queries`` (both ``vec_id``, ``vector``), the query's own id left out:
    ``query_id``, ``rank``, ``vec_id``, ``score``."""
    work = Workspace(vectors.sparkSession, "top-k")
    whole = F.transform("vector", lambda x: F.floor(x * scale))
    none = F.lit(_NO_CUTOFF)
    blocks = work.save(pack_blocks(vectors.select("vec_id", whole.alias("vector"), none.alias("cutoff"))), "rows")
    asked = queries.groupBy("vec_id").agg(F.min("vector").alias("vector")).select("vec_id", whole.alias("vector"))
    # lanes spread the blocks over tasks; the queries are repeated once per lane
    lanes = max(1, min(blocks.count(), 4 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    leaders = _search(blocks, pack_blocks(asked.withColumn("cutoff", none)), k, lists, lanes, last=False)
    cutoffs = leaders.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    bounded = asked.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", none))
    enough = _search(blocks, pack_blocks(bounded), k, lists, lanes, last=True)
    return enough.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of every fiftieth vector of ``embeddings``."""
    vectors = finite_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
