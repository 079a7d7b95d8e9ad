"""Removal of long passages that repeat across documents, by a De Bruijn graph.

Every run of twenty words is an edge of the graph, from its first nineteen words
to its last nineteen.  Edges that occur once are of no interest, and paths on
which nothing branches are handled as one, so the work follows the number of
passages and not the number of words:

1. Neighbouring edges that share their smallest inner run of six words (chosen
   by hash, so equal edges always choose alike) travel as one *piece*, about one
   for every seven words.
2. A join keeps pieces whose inner run occurs more than once.  Where such a run
   always has the same words around it, the graph has no branch there.  Else
   the pieces branch, and one of each kind is cut into its single edges.
3. A second join tells each repeated piece where its words come first.
   Neighbouring pieces whose first places are neighbours too lie on one
   nonbranching path and compact into one span.
4. The words of all spans and edges are looked up at their source coordinates
   and compared by a strong digest.  All but the first of equal ones go.

Documents rank by ``doc_id``.  Defined results: rows without ``doc_id`` rank
before all others; rows that repeat both ``doc_id`` and text count as one
document and get equal results; different texts under one ``doc_id`` are
documents of their own, in an order drawn by hash.  A missing text has no words.
Other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.llm.language import _bytes_of
from fieldlake.llm.near_duplicates import _SPACE, _mix, _powers
from fieldlake.llm.storage import Workspace

#: Words of an edge, the shortest passage that counts as repeated.
WORDS = 20
#: Words of the inner run that gathers edges in pieces.
INNER = 6
#: A place in a text is its first word, below 2**32, plus the text's ``twin``, which tells texts of one id apart.
_TWIN_OF_AT = "at - at % 4294967296 AS twin"
#: Texts read at once.
_ROWS = 400


def _word_hashes(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and the number of words before each text (and in all)."""
    up, down = _powers(1 << max(22, len(values).bit_length()))
    space = _SPACE[values]
    edge = np.zeros(len(values) + 1, bool)
    edge[bounds] = True
    first = np.flatnonzero(~space & (edge[:-1] | np.concatenate([[True], space[:-1]])))
    last = np.flatnonzero(~space & (edge[1:] | np.concatenate([space[1:], [True]]))) + 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:len(values)])])
    return _mix((total[last] - total[first]) * down[first]), np.searchsorted(first, bounds)


def pieces_of(hashes: np.ndarray, in_text: np.ndarray, words: int = WORDS, inner: int = INNER) -> tuple[np.ndarray, ...]:
    """Pieces of all texts: text, first edge (its first word, counted in the
    text), number of edges, hash of the inner run, and hash of all words."""
    if len(hashes) < words:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    up, down = _powers(1 << max(22, len(hashes).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:len(hashes)])])
    runs = _mix((total[inner:] - total[:-inner]) * down[:len(hashes) - inner + 1])
    lowest = np.lib.stride_tricks.sliding_window_view(runs, words - inner + 1).argmin(1)
    start = np.arange(len(lowest))
    text = np.repeat(np.arange(len(in_text) - 1), np.diff(in_text))
    inside = text[:len(lowest)] == text[words - 1:]
    chosen = start + lowest
    begins = inside & np.concatenate([[True], (chosen[1:] != chosen[:-1]) | ~inside[:-1]])
    first = np.flatnonzero(begins)
    size = np.diff(np.concatenate([[0], np.cumsum(inside)])[np.append(first, len(lowest))])
    all_words = (total[first + size + words - 1] - total[first]) * down[first]
    where = (lowest[first] * words + size).astype(np.uint64)
    return text[first], first - in_text[text[first]], size, runs[chosen[first]], _mix(all_words ^ _mix(where))


def _pieces(texts: DataFrame, words: int) -> DataFrame:
    """``inner``, ``whole`` (hashes), ``doc``, ``at`` and ``size`` of every piece."""
    names = ["inner", "whole", "doc", "at", "size"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                text, start, size, inner, whole = pieces_of(*_word_hashes(*_bytes_of(part["text"])), words, min(INNER, words))
                place = [part[c].to_numpy()[text] for c in ("doc", "twin")]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    inner.view(np.int64), whole.view(np.int64), place[0], place[1] + start, size.astype(np.int32))], names)

    return texts.mapInArrow(work, "inner long, whole long, doc long, at long, size int")


def _digests(texts: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``x`` and ``y`` (digest of the words), ``doc``, ``at`` and ``size`` of the
    ``wanted`` spans (``doc``, ``at``, ``size``, ``split``: edge by edge)."""
    names = ["x", "y", "doc", "at", "size"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, doc, twin, spans in zip(*(batch[c] for c in ("text", "doc", "twin", "spans"))):
                found, digests = text.as_py().encode().split(), []
                starts, sizes, split = (spans.values.field(c).to_numpy(zero_copy_only=False) for c in ("at", "size", "split"))
                starts = starts - twin.as_py()
                # a piece to split asks for each of its edges
                times = np.where(split, sizes, 1)
                nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                starts, sizes = np.repeat(starts, times) + nth, np.repeat(np.where(split, 1, sizes), times)
                for a, b in zip(starts.tolist(), (starts + sizes + words - 1).tolist()):
                    digests.append(blake2b(b" ".join(found[a:b]), digest_size=16).digest())
                both = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    both[:, 0], both[:, 1], np.full(len(both), doc.as_py()), starts + twin.as_py(), sizes.astype(np.int32))], names)

    spans = wanted.groupBy("doc", F.expr(_TWIN_OF_AT)).agg(F.collect_list(F.struct("at", "size", "split")).alias("spans"))
    return texts.join(spans, ["doc", "twin"]).select("text", "doc", "twin", "spans").mapInArrow(
        work, "x long, y long, doc long, at long, size int")


def _texts(docs: DataFrame, *more: str) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("doc"),
                       F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 33), 32).alias("twin"), text.alias("text"), *more)


def _later(found: DataFrame, equal: list[str], work: Workspace) -> DataFrame:
    """Rows of ``found`` that are equal to one at an earlier place, with that ``first`` place."""
    first = found.groupBy(*equal).agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    # stored, because Spark splits a hot key only where no aggregate stands right below the join
    return found.join(work.save(first.drop("n"), f"first-{equal[0]}"), equal).where(F.struct("doc", "at") != F.col("first"))


def repeated_spans(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that occur earlier as well:
    ``doc``, ``at`` (see ``_TWIN_OF_AT``) and ``n`` words.  They may overlap, and
    together hold each word of every run of ``words`` words that also starts earlier."""
    work = Workspace(docs.sparkSession, "passages")
    texts = _texts(docs)
    pieces = work.save(_pieces(texts, words), "pieces")
    common = pieces.groupBy("inner").agg(F.count("*").alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b")
                                         ).where("n > 1").select("inner", (F.col("a") != F.col("b")).alias("branches"))
    repeated = work.save(pieces.join(work.save(common, "common"), "inner"), "repeated")
    work.drop("pieces")

    copies = _later(repeated.drop("branches"), ["inner", "whole"], work).select(
        "doc", "at", "size", F.col("first.doc").alias("source"), F.col("first.at").alias("source_at"))
    along = Window.partitionBy("doc").orderBy("at")
    goes_on = ((F.lag("source").over(along) == F.col("source")) & (F.lag(F.col("at") + F.col("size")).over(along) == F.col("at"))
               & (F.lag(F.col("source_at") + F.col("size")).over(along) == F.col("source_at")))
    # repeated rows have equal places, so the frame goes by rows
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    paths = copies.withColumn("path", F.sum(F.when(goes_on, 0).otherwise(1)).over(so_far)).groupBy("doc", "path").agg(
        F.min("at").alias("at"), F.sum("size").cast("int").alias("size"), F.first("source").alias("source"),
        F.min("source_at").alias("source_at"))
    paths = work.save(paths.drop("path"), "paths")
    branching = repeated.where("branches").groupBy("inner", "whole").agg(
        F.min(F.struct("doc", "at", "size")).alias("piece")).select("piece.*", F.lit(True).alias("split"))
    sources = paths.select(F.col("source").alias("doc"), F.col("source_at").alias("at"), "size").distinct()
    wanted = paths.select("doc", "at", "size").union(sources).withColumn("split", F.lit(False)).union(branching)
    read = work.save(_digests(texts, wanted, words), "read")
    work.drop("repeated")
    return _later(read, ["x", "y"], work).select("doc", "at", (F.col("size") + words - 1).alias("n"))


def remove_repeats(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept``, the words left, one space between."""
    names = ["doc_id", "n_words", "n_removed", "kept"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part, rows = batch.slice(at, _ROWS), []
                for text, twin, spans in zip(*(part[c] for c in ("text", "twin", "spans"))):
                    found = (text.as_py() or "").encode().split()
                    n = len(found)
                    if spans.is_valid:
                        start = spans.values.field("at").to_numpy() - twin.as_py()
                        change = np.zeros(n + 1, np.int64)
                        np.add.at(change, start, 1)
                        np.add.at(change, start + spans.values.field("n").to_numpy(), -1)
                        found = [found[i] for i in np.flatnonzero(np.cumsum(change[:n]) == 0)]
                    rows.append((n, n - len(found), b" ".join(found)))
                n_words, n_removed, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                                  pa.array(kept, pa.string())], names)

    spans = repeated_spans(docs, words).groupBy("doc", F.expr(_TWIN_OF_AT)).agg(
        F.collect_set(F.struct("at", "n")).alias("spans"))
    texts = _texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), "doc_id")
    return texts.join(spans, ["doc", "twin"], "left").select("doc_id", "text", "twin", "spans").mapInArrow(
        work, "doc_id long, n_words long, n_removed long, kept string")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without the passages that came before; a checksum of what is left."""
    left = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
