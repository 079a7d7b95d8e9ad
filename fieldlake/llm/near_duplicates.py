"""Near-duplicate documents by HyperMinHash.

A document is the set of its runs of five words.  Its sketch has 256 buckets;
each keeps the smallest hash that fell into it, in 16 bits: how many leading
zeros it has and the ten bits after its first one.  Buckets without a hash
borrow from others in a fixed order, so that short texts compare like long
ones.

1. Documents with equal sets are taken together; one stands for all.
2. Six buckets make a band; documents that agree on a whole band may be alike.
   In each such group every member is paired with three of its members (the
   one that meets most others, the first and one drawn by hash), never with all.
3. A pair whose similarity, estimated from the buckets and corrected for
   chance collisions, is far too low is dropped; the others are checked on
   their full sets.  Links join documents to components.
4. Where a group still holds several components, their members are compared
   again across components if they share one of their rarest runs, which no two
   sets alike enough can avoid.  This happens in blocks inside tasks, so large
   families that only resemble each other send each set a few times instead of
   once per pair, and no link between components is missed.

Two documents at the threshold of 0.8 share no band with probability 3e-6.

Defined results: texts without any word have an empty set and link with
nothing; with fewer than five words, the whole sequence is the one run.  Rows
without ``doc_id`` link with nothing.  Rows that repeat a ``doc_id`` count as
one document.  Columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.llm.components import connected_components
from fieldlake.llm.language import _bytes_of
from fieldlake.llm.storage import Workspace

#: Words in a run, and the least similarity of a link in percent.
WORDS, PERCENT = 5, 80
BUCKETS, BAND, MANTISSA = 256, 6, 10
#: How far an estimate may lie below the threshold before a pair is dropped: over five standard deviations.
MARGIN = 0.14
#: Most sets, and runs in them, of a block that is compared inside a task, about.
BLOCK_SETS, BLOCK_RUNS = 2048, 1 << 20
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``_BASE`` and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    ones = np.ones(size, np.uint64)
    up, down = ones * _BASE, ones * inverse
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def run_sets(values: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of words of each text."""
    n = len(values)
    if n == 0:
        return [np.zeros(0, np.uint64)] * (len(bounds) - 1)
    up, down = _powers(1 << max(22, int(n).bit_length()))
    space = _SPACE[values]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    first = np.flatnonzero(~space & (edge[:-1] | np.concatenate([[True], space[:-1]])))
    last = np.flatnonzero(~space & (edge[1:] | np.concatenate([space[1:], [True]]))) + 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((_LOWER[values].astype(np.uint64) + np.uint64(1)) * up[:n])])
    words = _mix((total[last] - total[first]) * down[first])
    in_text = np.searchsorted(first, bounds)
    runs = np.zeros(len(words), np.uint64)
    for k in range(min(WORDS, len(words))):
        runs[:len(words) - k] += words[k:] * up[k + 1]
    runs = _mix(runs)
    out = []
    for a, b in zip(in_text[:-1], in_text[1:]):
        if b - a >= WORDS:
            out.append(np.unique(runs[a:b - WORDS + 1]))
        elif b > a:
            out.append(_mix(np.sum(words[a:b] * up[1:b - a + 1], keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


@lru_cache(maxsize=1)
def _lenders() -> np.ndarray:
    """For each bucket, the order in which it asks the others for a value."""
    return np.random.default_rng(8).permuted(np.tile(np.arange(BUCKETS), (BUCKETS, 1)), axis=1).T.copy()


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of each set: 1 + leading zeros and mantissa of the smallest
    hash per bucket; all 0 for an empty set."""
    out = np.zeros((len(sets), BUCKETS), np.uint16)
    sizes = np.array([len(s) for s in sets])
    if not sizes.sum():
        return out
    hashes = np.concatenate(sets)
    cell = np.repeat(np.arange(len(sets)) * BUCKETS, sizes) + (hashes >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))       # the smallest of a bucket comes first
    value, exponent = np.frexp(((hashes[first] << np.uint64(8)) >> np.uint64(12)).astype(np.float64))
    mantissa = np.maximum((value * 2 - 1) * 2 ** MANTISSA, 0).astype(np.int64)
    out.reshape(-1)[cell[first]] = ((52 - exponent) << MANTISSA) + mantissa + 1
    rows, buckets = np.nonzero((out == 0) & (sizes > 0)[:, None])
    own = out.copy()
    for lender in _lenders():
        if not len(rows):
            break
        lent = own[rows, lender[buckets]]
        out[rows, buckets] = lent
        rows, buckets = rows[lent == 0], buckets[lent == 0]
    return out


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key per band of each sketch."""
    bands = BUCKETS // BAND
    up, _ = _powers(1 << 22)
    cut = registers[:, :bands * BAND].astype(np.uint64).reshape(len(registers), bands, BAND)
    return _mix((cut * up[1:BAND + 1]).sum(2) + np.arange(1, bands + 1, dtype=np.uint64) * up[99]).view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Similarity of sets of ``n_a`` and ``n_b`` runs from their registers,
    less the agreement that different hashes reach by chance."""
    agree = (a == b).mean(1)
    zeros = np.exp2(-np.arange(1, 54, dtype=np.float64))
    cells = [np.exp(-np.maximum(n / BUCKETS, 1)[:, None] * zeros) - np.exp(-np.maximum(n / BUCKETS, 1)[:, None] * 2 * zeros)
             for n in (n_a, n_b)]
    chance = (cells[0] * cells[1]).sum(1) / 2 ** MANTISSA
    return (agree - chance) / (1 - chance)


def _sketches(docs: DataFrame, keep_sets: bool) -> DataFrame:
    """Sketch of every row; with ``keep_sets`` the full set as well."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 400):
                part = batch.slice(at, 400)
                sets = run_sets(*_bytes_of(part["text"]))
                registers = sketch(sets)
                columns = [part["doc_id"], pa.array([len(s) for s in sets], pa.int64())]
                if keep_sets:
                    columns += [pa.array([r.tobytes() for r in registers], pa.binary()),
                                pa.array([s.tobytes() for s in sets], pa.binary())]
                else:
                    keys = band_keys(registers)
                    columns += [pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                                pa.array([int(_mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                                pa.ListArray.from_arrays(np.arange(len(sets) + 1) * keys.shape[1], keys.reshape(-1))]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n", "registers", "runs"] if keep_sets else ["doc_id", "n", "sum_a", "sum_b", "bands"]
    kinds = ["long", "long", "binary", "binary"] if keep_sets else ["long", "long", "long", "long", "array<long>"]
    return docs.mapInArrow(work, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets are alike enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [batch[c].to_numpy() for c in ("n_a", "n_b")]
            registers = [np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, BUCKETS)
                         for c in ("registers_a", "registers_b")]
            likely = estimate(*registers, *n) >= percent / 100 - MARGIN
            good = []
            for i in np.flatnonzero(likely):
                a, b = (np.frombuffer(batch[c][i].as_py(), np.uint64) for c in ("runs_a", "runs_b"))
                both = len(np.intersect1d(a, b, assume_unique=True))
                if 100 * both >= percent * (len(a) + len(b) - both):
                    good.append(i)
            yield batch.select(["a", "b"]).take(pa.array(good, pa.int64()))

    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = work.save(_sketches(docs.join(needed, "doc_id", "left_semi"), keep_sets=True), "sets", "uncompressed")
    side = {s: sets.select(*[F.col(c).alias(s if c == "doc_id" else f"{c}_{s}") for c in sets.columns]) for s in "ab"}
    joined = pairs.join(side["a"], "a").join(side["b"], "b")
    links = work.save(joined.mapInArrow(compare, "a long, b long").distinct(), "links-heads")
    work.drop("sets")
    return links


def _run_lists(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``runs``, its full set, of every row."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 400):
                part = batch.slice(at, 400)
                sets = run_sets(*_bytes_of(part["text"]))
                ends = np.cumsum([0, *map(len, sets)])
                runs = pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([part["doc_id"], runs], ["doc_id", "runs"])

    return docs.mapInArrow(work, "doc_id long, runs array<long>")


def linked_components(component: np.ndarray, n: np.ndarray, sizes: np.ndarray, runs: np.ndarray, percent: int
                      ) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different components that hold a pair of sets alike enough.

    Set ``i`` has ``n[i]`` runs, of which the ``sizes[i]`` that other sets may
    share are in ``runs``, set after set.  What two sets share is counted for
    many pairs at once, as a product of 0/1 matrices over the runs that occur in
    several components, a slice of sets and runs at a time.
    """
    names, part = np.unique(component, return_inverse=True)
    column = np.unique(runs, return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    spread = np.bincount(np.unique(column * len(names) + part[owner]) // len(names)) > 1
    use = spread[column]
    column, owner = (np.cumsum(spread) - 1)[column[use]], owner[use]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = max(64, (1 << 22) // len(sizes))
    # two sets of the largest component need no comparison
    rest = np.flatnonzero(part != np.bincount(part).argmax())
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(rest), 512):
        rows = rest[at:at + 512]
        both = np.zeros((len(rows), len(sizes)))
        for low in range(0, int(spread.sum()), width):
            a, b = np.searchsorted(column, [low, low + width])
            held = np.zeros((len(sizes), min(width, int(spread.sum()) - low)), np.float32)
            held[owner[a:b], column[a:b] - low] = 1
            both += held[rows] @ held.T
        alike = 100 * both >= percent * (n[rows][:, None] + n - both)
        i, j = np.nonzero(alike & (part[rows][:, None] != part))
        found.append(np.unique(np.minimum(part[rows[i]], part[j]) * len(names) + np.maximum(part[rows[i]], part[j])))
    pairs = np.unique(np.concatenate(found))
    return names[pairs // len(names)], names[pairs % len(names)]


def _links_across(members: DataFrame, docs: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Links (``a``, ``b``) between components among ``members`` (``doc_id``, ``component``).

    Only runs that occur in several components can be shared across them.  A set
    with too few of those has no link there, and two sets that are alike enough
    share one of the rarest of theirs.  Sets with such a run in common are
    compared in blocks of bounded size, inside tasks.
    """
    one = ["doc_id", "set"]
    lists = _run_lists(docs.join(members.select("doc_id"), "doc_id", "left_semi"))
    every = (lists.withColumn("set", F.xxhash64("runs")).dropDuplicates(one).join(members, "doc_id")
             .select(*one, "component", F.size("runs").alias("n"), F.explode("runs").alias("run")))
    every = work.save(every, "runs")
    common = every.groupBy("run").agg(F.count("*").alias("seen"), F.min("component").alias("c"),
                                      F.max("component").alias("d")).where("c <> d").select("run", "seen")
    own = Window.partitionBy(*one)
    spare = F.count("*").over(own) - F.ceil(F.col("n") * percent / 100) + 1
    shared = work.save(every.join(common, "run").withColumn("spare", spare).where("spare > 0").withColumn(
        "rare", F.row_number().over(own.orderBy("seen", "run")) <= F.col("spare")).drop("seen", "spare"), "shared")
    work.drop("runs")
    # runs with the same sets need one comparison
    meeting = shared.where("rare").groupBy("run").agg(
        F.min("component").alias("c"), F.max("component").alias("d"), F.bit_xor(F.xxhash64(*one)).alias("sets"),
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_RUNS)).cast("int").alias("blocks")
    ).where("c <> d").groupBy("sets", "blocks").agg(F.min("run").alias("run")).select("run", "blocks")
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = (shared.where("rare").join(meeting, "run").select(*one, F.col("run").alias("key"), block.alias("own"), other.alias("other"))
              .select(*one, "key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")))
    sets = shared.groupBy(*one, "component", "n").agg(F.collect_list("run").alias("runs"))

    def compare(block: pa.Table) -> pa.Table:
        runs = block["runs"].combine_chunks()
        a, b = linked_components(block["component"].to_numpy(), block["n"].to_numpy().astype(np.int64),
                                 runs.value_lengths().to_numpy().astype(np.int64), runs.flatten().to_numpy(), percent)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return work.save(blocks.join(sets, one).drop(*one).groupBy("key", "x", "y")
                     .applyInArrow(compare, "a long, b long").distinct(), "links-across")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` (runs in its set), ``component_id`` (smallest
    ``doc_id`` reachable by links) and ``kept`` for each row of ``docs``; link
    means at least ``percent`` of the two sets' union is shared."""
    work = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = work.save(_sketches(texts, keep_sets=False), "sketches")
    equal = ["n", "sum_a", "sum_b"]
    classes = work.save(sketches.where("n > 0 AND doc_id IS NOT NULL").groupBy(*equal).agg(F.min("doc_id").alias("first")),
                        "classes")
    banded = (sketches.select("doc_id", "n", "bands").join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
              .select("doc_id", "n", F.explode("bands").alias("band")))

    def alike(n: str, m: str) -> Column:
        return F.least(n, m) * 100 >= F.greatest(n, m) * percent

    shared = banded.groupBy("band").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y"), F.count("*").alias("size")
                                        ).where("x <> y").select("band", "size")
    met = work.save(banded.join(shared, "band"), "met")
    # the document that meets most others is most like what a family was copied from
    weight = met.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    groups = work.save(met.drop("size").join(weight, "doc_id"), "groups")
    work.drop("met")
    heads = groups.groupBy("band").agg(F.array(
        F.max_by(F.struct("doc_id", "n"), F.struct("weight", "doc_id")), F.min(F.struct("doc_id", "n")),
        F.min_by(F.struct("doc_id", "n"), F.xxhash64("doc_id"))).alias("heads"))
    pairs = work.save(groups.join(heads, "band").select("doc_id", "n", F.explode("heads").alias("head")).where(
        (F.col("head.doc_id") != F.col("doc_id")) & alike("n", "head.n")).select(
        F.least("doc_id", "head.doc_id").alias("a"), F.greatest("doc_id", "head.doc_id").alias("b")).distinct(), "pairs")
    links = _confirmed(pairs, texts, percent, work)
    found = connected_components(links, work)

    # pairs across components that met in a band
    placed = work.save(groups.select("band", "doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                       .withColumn("component", F.coalesce("component", "doc_id")), "placed")
    several = placed.groupBy("band").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c <> d")
    members = work.save(placed.join(several.select("band"), "band", "left_semi").select("doc_id", "component").distinct(),
                        "members")
    more = _links_across(members, texts, percent, work)
    if not more.isEmpty():
        found = connected_components(links.union(more), Workspace(docs.sparkSession, "near-duplicates"))

    rows = sketches.select("doc_id", *equal).join(classes, equal, "left").join(
        found.withColumnRenamed("node", "first"), "first", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
    return rows.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                          F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates of all ``documents`` at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)
