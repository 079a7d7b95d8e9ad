"""Token-id files: canonical length-limited Huffman codes from global counts.

``write_token_file`` encodes every text, counts all ids over the whole corpus,
builds one code from the counts and writes the documents in ascending
``doc_id`` order as a table of independent blocks.  Each block holds whole
documents, so any block can be decoded alone, and carries the bit offset of
every ``CHECKPOINT``-th id, so that one block is decoded from many places at
once with a lookup table.

Layout of a token file (a folder):

* ``code``: ``id``, ``length``; the canonical code follows from the lengths.
* ``blocks``: ``part`` (rank of the doc_id range), ``block`` (within the part),
  ``first_token`` (ids of the part before the block), ``n_tokens``, ``doc_ids``,
  ``doc_tokens``, ``checkpoints`` (little-endian uint32 bit offsets, documents
  in order, each from its first id) and ``payload`` (bits, first bit highest;
  each document starts on a byte).

Missing texts hold no ids but the end id.  A row without ``doc_id`` sorts
first.  Rows that repeat a ``doc_id`` each get their own place.  An empty table
gives an empty file.  Columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm.storage import Workspace
from fieldlake.llm.tokens import ID, text_encoder

#: Ids between two stored bit offsets.
CHECKPOINT = 256
#: Longest code in bits; the decoder's table has 2**MAX_LENGTH entries.
MAX_LENGTH = 18
#: Ids after which a block is closed at the end of a document.
BLOCK_TOKENS = 1 << 18
#: Ids aimed at for one file of blocks.
FILE_TOKENS = 1 << 24


def code_lengths(counts: np.ndarray, max_length: int = MAX_LENGTH) -> np.ndarray:
    """Optimal code lengths of at most ``max_length`` bits (package-merge)
    for positive ``counts``."""
    n = len(counts)
    if n <= 1:
        return np.ones(n, np.uint8)
    if n > 1 << max_length:
        raise ValueError(f"{n} ids do not fit codes of {max_length} bits")
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.float64)[order]
    merged, from_leaf = leaves, [np.ones(n, bool)]
    for _ in range(max_length - 1):
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        from_leaf.append(rank < n)
    lengths, take = np.zeros(n, np.uint8), 2 * n - 2
    for is_leaf in reversed(from_leaf):
        taken = int(is_leaf[:take].sum())
        lengths[:taken] += 1
        take = 2 * (take - taken)
    out = np.empty(n, np.uint8)
    out[order] = lengths
    return out


class Code:
    """The canonical code of ``ids`` with ``lengths``: shorter codes first,
    equal lengths in id order."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order].astype(ID), lengths[order].astype(np.uint8)
        self.width = int(self.lengths.max()) if len(ids) else 1
        room = np.left_shift(1, self.width - self.lengths.astype(np.int64))
        self.codes = np.right_shift(np.cumsum(room) - room, self.width - self.lengths.astype(np.int64))

    def encoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Code and length by id."""
        size = int(self.ids.max()) + 1 if len(self.ids) else 1
        codes, lengths = np.zeros(size, np.uint64), np.zeros(size, np.uint8)
        codes[self.ids], lengths[self.ids] = self.codes, self.lengths
        return codes, lengths

    def decoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and code length for every possible next ``width`` bits."""
        room = np.left_shift(1, self.width - self.lengths.astype(np.int64))
        ids, lengths = np.repeat(self.ids, room), np.repeat(self.lengths, room)
        pad = (1 << self.width) - len(ids)   # a code with one id leaves half the table unused
        return np.pad(ids, (0, pad)), np.pad(lengths, (0, pad), constant_values=1)


def pack(ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray, lengths: np.ndarray
         ) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Bits of documents of ``sizes`` ids each, every document on a byte of its
    own: (payload, first byte of each document and the end, bit offset of
    each id)."""
    n_bits = lengths[ids].astype(np.int64)
    ends = np.cumsum(n_bits)
    last = np.cumsum(sizes)
    doc_ends = ends[last - 1]
    doc_starts = np.concatenate([[0], doc_ends[:-1]])
    first_byte = np.concatenate([[0], np.cumsum((doc_ends - doc_starts + 7) // 8)])
    at = ends - n_bits + np.repeat(first_byte[:-1] * 8 - doc_starts, sizes)
    word, shift = at >> 6, 64 - (at & 63) - n_bits
    code = codes[ids]
    over = shift < 0
    high = np.where(over, code >> np.where(over, -shift, 0).astype(np.uint64),
                    code << np.where(over, 0, shift).astype(np.uint64))
    out = np.zeros(int(first_byte[-1] // 8 + 2), np.uint64)
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    out[word[starts]] = np.bitwise_or.reduceat(high, starts)
    out[word[over] + 1] |= code[over] << (64 + shift[over]).astype(np.uint64)
    return out.astype(">u8").tobytes()[:int(first_byte[-1])], first_byte, at


def unpack(payload: bytes, checkpoints: np.ndarray, sizes: np.ndarray,
           ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Ids of a block's documents, decoded from all checkpoints at once."""
    width = int(len(ids)).bit_length() - 1
    windows = np.ndarray(len(payload) + 1, ">u4", payload + bytes(4), strides=(1,))
    per_doc = (sizes + CHECKPOINT - 1) // CHECKPOINT
    run_first = np.cumsum(per_doc) - per_doc
    within = np.arange(per_doc.sum()) - np.repeat(run_first, per_doc)
    start = np.repeat(np.cumsum(sizes) - sizes, per_doc) + within * CHECKPOINT
    count = np.minimum(np.repeat(sizes, per_doc) - within * CHECKPOINT, CHECKPOINT)
    order = np.argsort(-count, kind="stable")
    at, start, count = checkpoints.astype(np.int64)[order], start[order], count[order]
    out = np.empty(int(sizes.sum()), ID)
    live = np.searchsorted(-count, -np.arange(1, CHECKPOINT + 1), side="right")
    for step in range(int(count[0]) if len(count) else 0):
        n = live[step]
        p = at[:n]
        peek = ((windows[p >> 3].astype(np.uint64) << (p & 7).astype(np.uint64)) & 0xFFFFFFFF) >> np.uint64(32 - width)
        out[start[:n] + step] = ids[peek]
        at[:n] += lengths[peek]
    return out


def _token_rows(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    end = np.array([end_id], ID).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids = [x + end for x in encoder.encode(part["text"].to_pylist())]
                # ids below 65,536 are kept in two bytes until they are coded
                small = [np.frombuffer(x, ID).astype("<u2").tobytes() if max_id < 65536 else x for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(small, pa.binary())],
                    ["doc_id", "n_tokens", "ids"])

    from tokenizers import Tokenizer
    max_id = max(Tokenizer.from_file(tokenizer).get_vocab_size() - 1, end_id)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def _read_ids(values: pa.Array, n_tokens: np.ndarray) -> np.ndarray:
    data = b"".join(values.to_pylist())
    total = int(n_tokens.sum())
    return np.frombuffer(data, "<u2" if len(data) == 2 * total else ID)


def _count_ids(rows: DataFrame) -> DataFrame:
    """How often each id occurs, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                new = np.bincount(_read_ids(part["ids"], part["n_tokens"].to_numpy()), minlength=len(total))
                new[:len(total)] += total
                total = new
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "count"])

    return rows.select("n_tokens", "ids").mapInArrow(count, "id long, count long").groupBy("id").agg(
        F.sum("count").alias("count"))


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int, max_length: int = MAX_LENGTH,
                     file_tokens: int = FILE_TOKENS, block_tokens: int = BLOCK_TOKENS) -> str:
    """Write the ids of all ``docs`` (``doc_id``, ``text``) to ``path``.

    ``tokenizer`` is a vocabulary file present on every machine; ``end_id``
    closes each document.  Only the code (one entry per id of the vocabulary)
    and the bounds of the files pass through the Spark driver.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "token-ids")
    rows = work.save(_token_rows(docs, tokenizer, end_id), "ids")
    counts = _count_ids(rows).toPandas().sort_values("id")
    code = Code(counts["id"].to_numpy(np.int64), code_lengths(counts["count"].to_numpy(np.int64), max_length))
    codes, lengths = code.encoder()
    spark.createDataFrame([(int(i), int(n)) for i, n in zip(code.ids, code.lengths)], "id long, length int"
                          ).coalesce(1).write.parquet(f"{path}/code")

    parts = max(1, -(-int(counts["count"].sum()) // file_tokens))
    bounds = sorted(set(rows.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []

    def code_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                piece = batch.slice(at, 500)
                sizes = piece["n_tokens"].to_numpy()
                payload, first, offsets = pack(_read_ids(piece["ids"], sizes), sizes, codes, lengths)
                begin = np.cumsum(sizes) - sizes
                marks = [(offsets[b:b + n:CHECKPOINT] - 8 * f).astype("<u4").tobytes()
                         for b, n, f in zip(begin, sizes, first)]
                yield pa.RecordBatch.from_arrays(
                    [piece["part"], piece["doc_id"], piece["n_tokens"], pa.array(marks, pa.binary()),
                     pa.array([payload[a:b] for a, b in zip(first[:-1], first[1:])], pa.binary())],
                    ["part", "doc_id", "n_tokens", "checkpoints", "payload"])

    def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, before, held = None, 0, 0, []

        def close():
            sizes = [len(x[3]) for x in held]
            base = np.cumsum([0, *sizes[:-1]]) * 8
            marks = b"".join((np.frombuffer(x[2], "<u4") + np.uint32(b)).tobytes() for x, b in zip(held, base))
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "first_token": before, "n_tokens": sum(x[1] for x in held),
                "doc_ids": [x[0] for x in held], "doc_tokens": [x[1] for x in held], "checkpoints": marks,
                "payload": b"".join(x[3] for x in held)}], schema)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (row[0] != part or tokens >= block_tokens):
                    yield close()
                    before, block, held = before + tokens, block + 1, []
                if row[0] != part:
                    part, block, before = row[0], 0, 0
                tokens = row[2] + (tokens if held else 0)
                held.append(row[1:])
        if held:
            yield close()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()),
                        ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("doc_tokens", pa.list_(pa.int64())), ("checkpoints", pa.binary()), ("payload", pa.binary())])
    part = F.lit(0)
    if bounds:
        part = F.coalesce(F.aggregate(F.lit(bounds), F.lit(0), lambda n, b: n + (F.col("doc_id") > b).cast("int")), part)
    coded = rows.withColumn("part", part.cast("int")).mapInArrow(
        code_documents, "part int, doc_id long, n_tokens long, checkpoints binary, payload binary")
    (coded.repartitionById(len(bounds) + 1, F.col("part")).sortWithinPartitions("part", "doc_id")
     .mapInArrow(join_blocks, "part int, block int, first_token long, n_tokens long, doc_ids array<long>, "
                              "doc_tokens array<long>, checkpoints binary, payload binary")
     .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))
    work.drop("ids")
    return path


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    table = spark.read.parquet(f"{path}/code").toPandas()
    ids, lengths = Code(table["id"].to_numpy(np.int64), table["length"].to_numpy(np.int64)).decoder()
    blocks = spark.read.parquet(f"{path}/blocks")
    # one row per file of blocks
    totals = {r["part"]: r["n"] for r in blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    before, base = 0, {}
    for part in sorted(totals):
        base[part], before = before, before + totals[part]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                sizes = np.array(row["doc_tokens"], np.int64)
                out = unpack(row["payload"], np.frombuffer(row["checkpoints"], "<u4"), sizes, ids, lengths)
                ends = np.cumsum(sizes)
                start = base[row["part"]] + row["first_token"] + ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(start), pa.array(sizes),
                     pa.array([out[e - n:e].tobytes() for e, n in zip(ends, sizes)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.select("part", "first_token", "doc_ids", "doc_tokens", "checkpoints", "payload").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digest(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode ``documents`` to a token file and read it back: place, size and
    checksum of every document's ids."""
    from fieldlake.llm.tokens import vocabulary_file
    path = Workspace(spark, "token-file").root
    write_token_file(spark.read.parquet(f"{folder}/documents.parquet"), path,
                     tokenizer or vocabulary_file("word_bpe_49k.json"), end_id=2)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
