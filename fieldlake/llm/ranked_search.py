"""Ranked lexical search (BM25 in whole numbers) with limited accumulators.

All queries are answered together, term at a time and the rarest terms first.
Terms are taken in levels of like frequency; an *accumulator* is the score so
far of one document for one query.  After each level, every query compares its
k-th best score so far with the most that its remaining terms could add:

* While a document without an accumulator could still reach the best k, the
  next level creates more of them.
* Once none can, the query creates no more.  Accumulators that can still reach
  the best k get the rest of their terms, exactly.

So the long lists of common words are read for few documents each.  Bounds are
the highest weight that a term really has in any document.

The terms of a document stay together, and those of the queries come to them, so
that what they add is summed into accumulators before any of it is shuffled.

Defined results: rows that repeat a ``doc_id`` are ranked each on its own, and
after equal scores and ids in any order; rows without ``doc_id`` come last among
equal scores.  Rows of one ``item_id`` form one query, and rows without it none.
Missing texts have no terms, documents without terms do not count, queries that
match nothing give no rows, and other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.llm.storage import Workspace

#: Results of a query.
TOP = 50
#: Saturation of repeated terms in tenths, and how much length counts in percent.
SATURATION, LENGTH = 20, 50
#: Terms of one level differ in frequency by less than this factor.  Levels count down from the share of all documents,
#: so a collection that grows keeps its levels, and searches close as early as before.
STEP = 8
#: Up to so many terms of all queries together are sent to every executor (about 40 MB); beyond, Spark chooses the joins.
SENT = 500_000
#: Places of the filter for terms of the queries; its size never changes.
_PLACES = 1 << 24
#: Everything but letters, digits and non-ASCII text separates terms.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def _term_counts(rows: DataFrame, key: str, places: np.ndarray | None = None) -> DataFrame:
    """``key``, ``n`` (terms with repeats) and ``terms`` (``term``, ``tf``) of
    every row; with ``places``, only terms that may be among those of the queries."""
    names = [key, "n", "terms"]
    shared = None if places is None else rows.sparkSession.sparkContext.broadcast(places.tobytes())     # 2 MB

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if shared is None else np.unpackbits(np.frombuffer(shared.value, np.uint8), bitorder="little").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, sizes, ends, terms, counts = batch.slice(at, 500), [], [0], [], []
                for text in part["text"]:
                    found = (text.as_py() or "").encode().translate(_FOLD).split()
                    sizes.append(len(found))
                    for term, tf in Counter(found).items():
                        if bits is None or bits[crc32(term) % _PLACES]:
                            terms.append(term)
                            counts.append(tf)
                    ends.append(len(terms))
                pairs = pa.StructArray.from_arrays([pa.array(terms, pa.string()), pa.array(counts, pa.int64())], ["term", "tf"])
                yield pa.RecordBatch.from_arrays(
                    [part[key], pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)], names)

    return rows.select(F.col(key).cast("long").alias(key), F.col("text").cast("string").alias("text")).mapInArrow(
        work, f"{key} long, n long, terms array<struct<term: string, tf: long>>")


def _places_of(terms: DataFrame) -> np.ndarray:
    """The filter for ``terms``: a bit for each place that one of them hashes to."""
    place = F.crc32(F.col("term").cast("binary")) % _PLACES + 1
    rows = terms.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()       # at most 512 of 4 KB
    places = np.zeros((_PLACES // 32768, 4096), np.uint8)
    for r in rows:
        places[r["part"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return places


def _impact(documents: int, terms: int, saturation: int, length: int) -> Column:
    """What a term adds to a document's score, from ``weight``, ``tf`` and ``n``."""
    measure = f"({100 - length} + ({length} * n * {documents}L) div {terms}L)"
    return F.expr(f"weight * ((1000000000 * tf) div (1000 * tf + {saturation} * {measure}))")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, saturation: int = SATURATION,
                   length: int = LENGTH) -> DataFrame:
    """The ``top`` documents of ``docs`` (``doc_id``, ``text``) for each of
    ``queries`` (``item_id``, ``text``): ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``; equal scores rank by ``doc_id``."""
    spark = docs.sparkSession
    work = Workspace(spark, "ranked-search")
    asked = work.save(_term_counts(queries.where("item_id IS NOT NULL"), "item_id").select(
        "item_id", F.explode("terms.term").alias("term")).distinct(), "asked")
    sent = F.broadcast if asked.count() <= SENT else lambda df: df
    # the stored row number stays the same whoever reads it again
    counts = work.save(_term_counts(docs, "doc_id", _places_of(asked)).withColumn("row", F.monotonically_increasing_id()), "counts")
    documents, all_terms = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()

    held = counts.select("row", "doc_id", "n", F.explode("terms").alias("t")).select("row", "doc_id", "n", "t.*")
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    terms = work.save(held.groupBy("term").agg(F.count("*").alias("df")).join(asked.select("term").distinct(), "term").select(
        "term", weight.alias("weight"), F.ceil(F.log(F.col("df") / documents) / float(np.log(STEP))).cast("int").alias("level")), "terms")
    postings = work.save(held.join(sent(terms), "term").select(
        "row", "doc_id", "term", "level", _impact(documents, all_terms, saturation, length).alias("impact")), "postings")
    work.drop("counts")
    most = postings.groupBy("term", "level").agg(F.max("impact").alias("most"))
    plan = work.save(asked.join(most, "term"), "plan")

    one, best_first = ["item_id", "row", "doc_id"], [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    ranked = F.row_number().over(Window.partitionBy("item_id").orderBy(*best_first))
    scores = spark.createDataFrame([], "item_id long, row long, doc_id long, score long")
    closed, survivors = scores.select("item_id"), []
    levels = [r["level"] for r in terms.select("level").distinct().orderBy("level").collect()]     # one per factor of STEP
    for level in levels:
        creating = plan.where(F.col("level") == level).join(closed, "item_id", "left_anti").select("item_id", "term")
        new = postings.where(F.col("level") == level).join(sent(creating), "term").select(*one, F.col("impact").alias("score"))
        scores = work.save(scores.union(new).groupBy(*one).agg(F.sum("score").alias("score")), f"scores{level}")
        kth = scores.withColumn("rank", ranked).where(F.col("rank") == top).select("item_id", F.col("score").alias("kth"))
        rest = plan.groupBy("item_id").agg(F.sum(F.when(F.col("level") > level, F.col("most")).otherwise(0)).alias("rest"))
        state = work.save(rest.join(kth, "item_id", "left").select(
            "item_id", "rest", F.coalesce("kth", F.lit(0)).alias("kth"),
            (F.coalesce(F.col("kth") > F.col("rest"), F.lit(False)) | F.lit(level == levels[-1])).alias("closes")), f"state{level}")
        able = scores.join(state, "item_id").where("score + rest >= kth")
        survivors.append(able.where("closes").select(*one, "score", F.lit(level).alias("done")))
        closed = closed.union(state.where("closes").select("item_id"))
        scores = able.where("NOT closes").select(*one, "score")

    if not survivors:
        return scores.select("item_id", F.lit(0).alias("rank"), "doc_id", "score")
    started = work.save(reduce(DataFrame.union, survivors), "survivors")
    for level in levels:
        work.drop(f"scores{level}")
    more = (started.drop("score", "doc_id").join(postings, "row").where("level > done")
            .join(sent(plan.select("item_id", "term")), ["item_id", "term"]).select(*one, F.col("impact").alias("score")))
    final = started.drop("done").union(more).groupBy(*one).agg(F.sum("score").alias("score")).where("score > 0")
    return final.withColumn("rank", ranked).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 ``documents`` that match each ``benchmark`` item best."""
    return rank_documents(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark")))
