"""Near-duplicate vectors through hierarchical navigable small-world graphs.

Vectors of one label are dealt to shards.  Each shard gets a layered graph
whose nodes link to near and differing neighbours; every vector of the label
then queries every shard of it with a beam search.  A sample of each block of
queries is also compared with the whole shard, and so is a sample of the shard's
own vectors, which have at least themselves to find: while links are missing from
the beam's answer to either, the beam is widened.  Queries whose whole beam is linked may have
more links than the beam holds and get a wider one as well.  A beam as wide as
the shard is an exact scan.

Equal vectors are taken together first, so thousands of copies are one node.

Defined results: vectors that are null, zero or hold null or non-finite
components, and rows without a label or ``vec_id``, link with nothing and are
their own component.  Vectors of different length never link.  Rows that repeat
a ``vec_id`` count as copies of it.  An empty table gives no rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm.components import connected_components
from fieldlake.llm.storage import Workspace

#: Least cosine of a link.
COSINE = 0.98
#: Vectors per shard and per block of queries, about.
SHARD, QUERIES = 16_384, 2048
#: Blocks of queries that one task puts to a shard; a label with more has several tasks for each of its shards.
BLOCKS_PER_TASK = 4
#: Links of a node (twice as many on the lowest layer), and the beam while building.
LINKS, BUILD_BEAM = 12, 48
#: First beam of a query, and the share of true links that an audit must find.
BEAM, RECALL = 96, 0.995
#: Queries of a block, and vectors of a shard, in an audit.
_AUDITED, _OWN = 128, 512


class Graph:
    """Layered small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, links: int = LINKS, beam: int = BUILD_BEAM):
        self.vectors = vectors
        order = np.random.default_rng(len(vectors)).permutation(len(vectors))
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []    # (nodes, neighbours by position in nodes), top first
        sizes = [len(vectors)]
        while sizes[-1] > 4 * links:
            sizes.append(sizes[-1] // links)
        for size in reversed(sizes):
            nodes = order[:size]                                  # a layer holds all nodes of the layers above
            width = links * (2 if size == len(vectors) else 1)
            self.layers.append((nodes, np.full((size, width), -1, np.int32)))
            self._build(width, links, beam)
        self._sound: dict[tuple[int, float, float], bool] = {}

    def _build(self, width: int, links: int, beam: int) -> None:
        nodes, near = self.layers[-1]
        space = self.vectors[nodes]
        done = 0
        while done < len(nodes):
            new = np.arange(done, min(len(nodes), max(done * 2, 64), done + 512))
            alike = space[new] @ space[new].T
            np.fill_diagonal(alike, -2)
            own = np.argsort(-alike, axis=1)[:, :width]
            ids, sims = new[own], np.take_along_axis(alike, own, 1)
            if done:
                found, score = self.search(space[new], beam, done)
                ids, sims = np.hstack([ids, found]), np.hstack([sims, score])
            near[new, :links] = self._choose(space, ids, sims, links)
            self._answer(space, near, new, links)
            done = new[-1] + 1

    @staticmethod
    def _choose(space: np.ndarray, ids: np.ndarray, sims: np.ndarray, keep: int) -> np.ndarray:
        """Up to ``keep`` neighbours, nearest first, each nearer to the node
        than to any chosen before; the nearest of the rest fill up."""
        order = np.argsort(-sims, axis=1, kind="stable")[:, :3 * keep]
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        rows = space[ids]
        between = rows @ rows.transpose(0, 2, 1)
        valid = (ids >= 0) & (sims > -2)
        chosen = np.zeros(ids.shape, bool)
        chosen[:, 0] = valid[:, 0]
        for c in range(1, ids.shape[1]):
            closer = (np.where(chosen[:, :c], between[:, c, :c], -3) > sims[:, c:c + 1]).any(1)
            chosen[:, c] = valid[:, c] & ~closer
        rank = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :keep]
        out = np.full((len(ids), keep), -1, np.int32)
        out[:, :rank.shape[1]] = np.where(np.take_along_axis(valid, rank, 1), np.take_along_axis(ids, rank, 1), -1)
        return out

    def _answer(self, space: np.ndarray, near: np.ndarray, new: np.ndarray, links: int) -> None:
        """Link the neighbours of ``new`` nodes back to them."""
        width = near.shape[1]
        to = near[new, :links].ravel()
        back = np.repeat(new, links)
        back, to = back[to >= 0], to[to >= 0]
        sims = np.einsum("ij,ij->i", space[back], space[to])
        order = np.lexsort((-sims, to))
        back, to = back[order], to[order]
        owners, first, counts = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, counts)
        fits = place < width
        more = np.full((len(owners), width), -1, np.int32)
        more[np.repeat(np.arange(len(owners)), counts)[fits], place[fits]] = back[fits]
        for at in range(0, len(owners), 1024):
            own = owners[at:at + 1024]
            ids = np.hstack([near[own], more[at:at + 1024]])
            again = ((ids[:, :, None] == ids[:, None, :]) & np.tri(ids.shape[1], k=-1, dtype=bool)).any(2)
            ids = np.where(again, -1, ids)
            sims = np.where(ids >= 0, np.einsum("ijk,ik->ij", space[ids], space[own]), -2)
            near[own] = self._choose(space, ids, sims, width)

    def search(self, queries: np.ndarray, beam: int, limit: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Best ``beam`` nodes found for each query, as positions in the lowest
        layer built, with their cosines; -1 and -2 fill up.  ``limit`` is how
        many nodes of that layer are linked so far."""
        start = np.zeros(len(queries), np.int64)
        for nodes, near in self.layers[:-1]:
            start = self._beam(queries, self.vectors[nodes], near, start, 1, len(nodes))[0][:, 0]
        nodes, near = self.layers[-1]
        # upper layers are prefixes of the same order, so positions carry over
        return self._beam(queries, self.vectors[nodes], near, start, beam, limit or len(nodes))

    @staticmethod
    def _beam(queries: np.ndarray, space: np.ndarray, near: np.ndarray, start: np.ndarray, beam: int, limit: int
              ) -> tuple[np.ndarray, np.ndarray]:
        n = len(queries)
        start = np.where(start < limit, start, 0)
        ids = np.full((n, beam), -1, np.int64)
        sims = np.full((n, beam), -2.0, space.dtype)
        fresh = np.zeros((n, beam), bool)
        seen = np.zeros((n, limit), bool)
        ids[:, 0], sims[:, 0], fresh[:, 0] = start, np.einsum("ij,ij->i", queries, space[start]), True
        seen[np.arange(n), start] = True
        live = np.arange(n)
        while len(live):
            best = np.where(fresh[live], sims[live], -3).argmax(1)
            at = fresh[live, best]
            live, best = live[at], best[at]
            if not len(live):
                break
            fresh[live, best] = False
            next_ = near[ids[live, best]].astype(np.int64)
            good = (next_ >= 0) & ~seen[live[:, None], next_]
            score = np.where(good, np.einsum("ijk,ik->ij", space[next_], queries[live]), -2)
            rows, columns = np.nonzero(good)
            seen[live[rows], next_[rows, columns]] = True
            all_ids, all_sims = np.hstack([ids[live], np.where(good, next_, -1)]), np.hstack([sims[live], score])
            all_fresh = np.hstack([fresh[live], good])
            order = np.argsort(-all_sims, axis=1, kind="stable")[:, :beam]
            ids[live], sims[live] = np.take_along_axis(all_ids, order, 1), np.take_along_axis(all_sims, order, 1)
            fresh[live] = np.take_along_axis(all_fresh, order, 1)
        return ids, sims

    def finds_own(self, near: float, beam: int, recall: float) -> bool:
        """Whether searches for a sample of the graph's own vectors find enough
        of what is at least ``near``, themselves included, or fill the beam."""
        key = near, beam, recall
        if key not in self._sound:
            own = self.vectors[np.unique(np.linspace(0, len(self.vectors) - 1, _OWN).astype(int))]
            truth = np.minimum((own @ self.vectors.T >= near).sum(1), beam)
            ids, sims = self.search(own, beam)
            self._sound[key] = bool(((ids >= 0) & (sims >= near)).sum() >= recall * truth.sum())
        return self._sound[key]

    def linked(self, queries: np.ndarray, cosine: float, beam: int = BEAM, recall: float = RECALL
               ) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) positions of all pairs with at least ``cosine``."""
        near = cosine - 1e-3      # left for the exact check
        audit = np.unique(np.linspace(0, len(queries) - 1, _AUDITED).astype(int))
        truth = (queries[audit] @ self.vectors.T >= near).sum(1)
        left, found = np.arange(len(queries)), []
        while beam < len(self.vectors) and not self.finds_own(near, beam, recall):
            beam *= 2
        while len(left) and beam < len(self.vectors):
            ids, sims = self.search(queries[left], beam)
            hit = (ids >= 0) & (sims >= near)
            known = np.isin(left, audit)
            # a beam full of links is no failure of the others: its query gets a wider one below
            want = np.minimum(truth[np.searchsorted(audit, left[known])], beam)
            passed = hit[known].sum() >= recall * want.sum()
            done = ~hit.all(1) & passed
            rows, columns = np.nonzero(hit & done[:, None])
            found.append((left[rows], self.layers[-1][0][ids[rows, columns]]))
            left, beam = left[~done], beam * (2 if passed else 4)
            if 16 * beam > len(self.vectors):         # comparing with the whole shard costs less
                break
        for at in range(0, len(left), 256):           # as wide as the shard
            rows, columns = np.nonzero(queries[left[at:at + 256]] @ self.vectors.T >= near)
            found.append((left[at + rows], columns))
        return tuple(np.concatenate([f[i] for f in found]) if found else np.zeros(0, int) for i in (0, 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def near_vectors(table: DataFrame, cosine: float = COSINE, shard_rows: int = SHARD) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    and ``kept`` for every row of ``table`` (``vec_id``, ``embedding``,
    ``label``); only vectors of equal labels are compared."""
    work = Workspace(table.sparkSession, "near-vectors")
    vector = F.col("embedding").cast("array<double>")
    sound = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(vector, lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(F.coalesce(sound, F.lit(False)), vector).alias("v"),
                        F.struct(F.col("label").alias("label"), F.size(vector).alias("dims")).alias("kind"))
    distinct = rows.where("v IS NOT NULL").groupBy("kind", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    kinds = distinct.groupBy("kind").agg(F.ceil(F.count("*") / shard_rows).alias("shards"),
                                         F.ceil(F.count("*") / QUERIES).alias("blocks"))
    nodes = work.save(distinct.join(kinds, "kind").withColumn("draw", F.xxhash64("id")).select(
        "kind", "id", "copies", "v", "shards", "blocks", F.pmod("draw", "shards").alias("shard"),
        F.pmod(F.xxhash64("draw"), "blocks").alias("block")), "nodes")

    def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        graph = Graph(_unit(np.stack(group["v"].to_numpy())))
        data = pickle.dumps((group["id"].to_numpy(), graph))
        parts = -(-int(group["blocks"].iloc[0]) // BLOCKS_PER_TASK)
        return pd.DataFrame({"kind": [key[0]], "shard": [key[1]], "parts": [parts], "data": [data]})

    def bundle(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        data = pickle.dumps((group["id"].to_numpy(), _unit(np.stack(group["v"].to_numpy()))))
        shards = int(group["shards"].iloc[0])
        return pd.DataFrame({"kind": [key[0]], "shards": [shards], "block": [key[1]], "data": [data]})

    def query(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = ids = None
        for batch in batches:
            for data, block in zip(batch["data"], batch["block"].to_pylist()):
                held = pickle.loads(data.as_py())
                if block < 0:                       # a shard's graph comes before its queries
                    ids, graph = held
                    continue
                asked, queries = held
                a, b = graph.linked(queries, cosine)
                exact = np.einsum("ij,ij->i", queries[a], graph.vectors[b]) >= cosine
                a, b = asked[a[exact]], ids[b[exact]]
                yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    kind = nodes.select(F.xxhash64("kind").alias("kind"), "id", "v", "shards", "shard", "blocks", "block")
    graphs = kind.groupBy("kind", "shard").applyInPandas(build, "kind long, shard long, parts long, data binary").select(
        "kind", "shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(-1).alias("block"), "data")
    queries = kind.groupBy("kind", "block").applyInPandas(bundle, "kind long, shards long, block long, data binary").select(
        "kind", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
        F.expr(f"block div {BLOCKS_PER_TASK}").alias("part"), "block", "data")
    task = ["kind", "shard", "part"]
    found = graphs.union(queries).repartition(*task).sortWithinPartitions(*task, "block").mapInArrow(query, "a long, b long")
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    links = work.save(found.select(F.explode(both).alias("link")).select("link.*").distinct(), "links")

    copies = nodes.select(F.col("id").alias("b"), "copies")
    degree = links.join(copies, "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("others"))
    components = connected_components(links, work).withColumnRenamed("node", "id")
    known = nodes.select("kind", "v", "id", "copies").join(degree, "id", "left").join(components, "id", "left")
    component = F.coalesce("component", "id", "vec_id")
    return rows.join(known, ["kind", "v"], "left").select(
        "vec_id", F.coalesce(F.coalesce("others", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all ``embeddings``."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
