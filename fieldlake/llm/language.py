"""Language identification by prediction by partial matching (PPM).

For every language a tree of byte contexts of up to ``ORDER`` bytes is counted
on labelled texts and then frozen.  A text is scored by the exact number of
bits an arithmetic coder would need for it under each tree: a byte not yet seen
after the longest known context costs an escape (method C: as likely as the
number of distinct successors), then the next shorter context decides among
the bytes not ruled out so far.  The language with the shortest code wins.

The trees are fitted on a bounded sample of the labelled rows
(``SAMPLE_DOCUMENTS`` whole documents per language); scoring reads every byte
of every text.  As the statistics are frozen, the cost of a byte after a
context is a constant, and all of them fit one lookup table.

A missing text, or one without any letter, is ``und`` with score 0.  With no
labelled text to learn from, every document is ``und``.  Of languages with equally
short codes, the first by name is taken.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm.storage import set_names_aside

#: Longest context in bytes.
ORDER = 3
#: Labelled documents per language that the trees are fitted on, about.
SAMPLE_DOCUMENTS = 1500
#: Contexts seen fewer times in every language are left to shorter ones.
LEAST_CONTEXT = 8
UNDETERMINED = "und"
_NEW_LINE = 10
_CHUNK = 1 << 20
#: Texts scored at once.
_ROWS = 250


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all ``texts`` in a row, and where each text begins (and
    the last ends)."""
    texts = pa.array([], pa.large_string()) if not len(texts) else texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    return (np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None and bounds[-1] > bounds[0]
            else np.zeros(0, np.uint8)), bounds - bounds[0]


def _contexts(values: np.ndarray, bounds: np.ndarray, before: int) -> list[np.ndarray]:
    """The value 3, 2 and 1 places before each; ``before`` ahead of a text."""
    out = []
    starts = bounds[:-1]
    for back in range(ORDER, 0, -1):
        shifted = np.concatenate([np.full(min(back, len(values)), before, values.dtype), values[:-back]])
        for k in range(back):
            at = starts[bounds[1:] - starts > k] + k
            shifted[at] = before
        out.append(shifted)
    return out


def _gram_counts(sample: DataFrame) -> DataFrame:
    """Occurrences of every byte after its ``ORDER`` predecessors, by language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                values, bounds = _bytes_of(part["text"])
                gram = np.zeros(len(values), np.int64)
                for c in [*_contexts(values, bounds, _NEW_LINE), values]:
                    gram = gram << 8 | c
                names, lang = np.unique(np.array(part["lang"].to_pylist(), object), return_inverse=True)
                key, n = np.unique(np.repeat(lang.astype(np.int64), np.diff(bounds)) << 32 | gram, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[key >> 32], pa.string()), pa.array(key & 0xFFFFFFFF), pa.array(n.astype(np.int64))],
                    ["lang", "gram", "n"])

    return sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy(
        "lang", "gram").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Frozen context trees of all languages as one table of code lengths."""

    def __init__(self, langs: np.ndarray, grams: np.ndarray, counts: np.ndarray, least: int = LEAST_CONTEXT):
        self.languages = sorted(set(langs))
        lang = np.searchsorted(self.languages, langs)
        parts = [(grams >> 8 * k) & 255 for k in range(ORDER, -1, -1)]
        seen = np.unique(np.concatenate([*parts, [_NEW_LINE]]))
        #: class of each byte; the last class holds all bytes never seen
        self.byte_class = np.full(256, len(seen), np.int32)
        self.byte_class[seen] = np.arange(len(seen))
        size = self.n_classes = len(seen) + 1
        parts = [self.byte_class[p] for p in parts]
        known, symbol = parts[:-1], parts[-1]
        # nodes: every context of 0 to ORDER bytes that occurs often enough in some language
        keys, levels = [np.zeros(1, np.int64)], []
        for k in range(1, ORDER + 1):
            key = self._key(known[ORDER - k:])
            owner, at = np.unique(lang * size ** k + key, return_inverse=True)
            often = np.bincount(at, counts) >= least
            keys.append(np.unique(owner[often] % size ** k))
        first = np.cumsum([0, *map(len, keys)])
        self.node = np.zeros(size ** ORDER, np.int32)
        every = np.arange(size ** ORDER)
        for k in range(1, ORDER + 1):
            tail = every % size ** k
            at = np.minimum(np.searchsorted(keys[k], tail), max(len(keys[k]) - 1, 0))
            if len(keys[k]):
                self.node = np.where(keys[k][at] == tail, first[k] + at, self.node).astype(np.int32)
        weight = np.ones(size)
        weight[-1] = 256 - len(seen)
        self.bits = np.empty((first[-1], size, len(self.languages)), np.float32)
        for l in range(len(self.languages)):
            mine = lang == l
            levels = []
            for k in range(ORDER + 1):
                table = np.zeros((len(keys[k]), size))
                key = self._key(known[ORDER - k:])[mine] if k else np.zeros(mine.sum(), np.int64)
                at = np.minimum(np.searchsorted(keys[k], key), max(len(keys[k]) - 1, 0))
                fits = keys[k][at] == key if len(keys[k]) else np.zeros(len(key), bool)
                np.add.at(table, (at[fits], symbol[mine][fits]), counts[mine][fits])
                levels.append(table)
            for k in range(ORDER + 1):
                self.bits[first[k]:first[k + 1], :, l] = self._code_lengths(keys, levels, k, weight)

    def _key(self, columns: list[np.ndarray]) -> np.ndarray:
        key = np.zeros(len(columns[0]), np.int64)
        for c in columns:
            key = key * self.n_classes + c
        return key

    def _code_lengths(self, keys: list[np.ndarray], levels: list[np.ndarray], order: int,
                      weight: np.ndarray) -> np.ndarray:
        """Bits of every byte class after each context of ``order`` bytes."""
        n = len(keys[order])
        bits = np.zeros((n, self.n_classes))
        open_, escapes = np.ones((n, self.n_classes), bool), np.zeros(n)
        for k in range(order, -1, -1):
            tail = keys[order] % self.n_classes ** k
            at = np.searchsorted(keys[k], tail)
            at = np.minimum(at, len(keys[k]) - 1)
            counts = np.where((keys[k][at] == tail)[:, None], levels[k][at], 0) * open_
            distinct, total = (counts > 0).sum(1), counts.sum(1)
            room = np.maximum(total + distinct, 1)
            hit = counts > 0
            bits = np.where(hit, escapes[:, None] - np.log2(np.where(hit, counts, 1) / room[:, None]), bits)
            escapes = escapes + np.where(distinct > 0, -np.log2(np.maximum(distinct, 1) / room), 0)
            open_ &= ~hit
        left = np.maximum((open_ * weight).sum(1), 1)
        return np.where(open_, (escapes + np.log2(left))[:, None], bits)

    def score(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Code length in bits of each text under each language."""
        out = np.zeros((len(bounds) - 1, len(self.languages)))
        classes = self.byte_class[values]
        context = np.zeros(len(values), np.int32)
        for c in _contexts(classes, bounds, int(self.byte_class[_NEW_LINE])):
            context = context * np.int32(self.n_classes) + c
        flat = self.bits.reshape(-1, len(self.languages))
        for at in range(0, len(values), _CHUNK):
            end = min(at + _CHUNK, len(values))
            cost = flat[self.node[context[at:end]].astype(np.int64) * self.n_classes + classes[at:end]]
            first = np.searchsorted(bounds, at, "right") - 1
            inside = np.arange(first, np.searchsorted(bounds, end, "left"))
            inside = inside[bounds[inside + 1] > bounds[inside]]
            out[inside] += np.add.reduceat(cost, np.maximum(bounds[inside], at) - at, axis=0, dtype=np.float64)
        return out


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept out of training, by the checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)) == fold, F.lit(False))


def fit_languages(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS,
                  least_context: int = LEAST_CONTEXT) -> LanguageModel | None:
    """Fit the trees on ``docs`` (``doc_id``, ``text``, ``lang``) with a label
    and a text; ``None`` when there are none.  Contexts seen fewer than
    ``least_context`` times in every language are left to shorter ones.

    The sample is drawn by a hash of the id.  What reaches the Spark driver is
    one count per language and one per distinct four bytes of the sample.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.col("text") != "")).select(
        "doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.lit(0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, int(1e6 * min(1, sample_documents / n)) + 1).otherwise(share)
    sample = labelled.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < share)
    counts = _gram_counts(sample).toPandas()
    if counts.empty:
        return None
    return LanguageModel(counts["lang"].to_numpy(object).astype(str), counts["gram"].to_numpy(), counts["n"].to_numpy(),
                         least_context)


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` (any columns, ``text`` among them) with ``lang_pred`` and
    ``score``, the probability of that language given equal priors.  Earlier
    columns of those names are replaced."""
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)   # bounded by the training sample

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        frozen = shared.value
        bits = np.concatenate([np.zeros((0, len(frozen.languages))), *(
            frozen.score(*_bytes_of(texts[at:at + _ROWS])) for at in range(0, len(texts), _ROWS))])
        best = bits.argmin(1)
        worse = np.minimum(bits - bits.min(1, keepdims=True), 1000)
        return pa.StructArray.from_arrays(
            [pa.array(np.array(frozen.languages, object)[best], pa.string()), pa.array(1 / np.exp2(-worse).sum(1))],
            ["lang_pred", "score"])

    predict = predict.asNondeterministic()      # else a filter on the result scores every text twice
    text = F.col("text").cast("string")
    aside, restore = set_names_aside(docs, "text")
    found = aside.withColumns({"found": predict(text), "letter": F.coalesce(text.rlike(r"\p{L}"), F.lit(False))})
    return restore(found, F.when(F.col("letter"), F.col("found.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                   F.when(F.col("letter"), F.col("found.score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the documents not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return predict_languages(rows, model).select("doc_id", "held_out", "lang_pred", "score")
