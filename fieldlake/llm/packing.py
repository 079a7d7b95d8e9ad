"""Best-fit packing of documents into fixed-length training sequences.

Each task packs the documents it reads as they come, a few hundred at a time and
those longest first, with a fixed number of open sequences.  A bitset keyed by free space finds the fullest open sequence
that a piece still fits; when none fits and all are open, the fullest closes
first.  Memory is bounded by the open sequences, and sequences of different tasks
never mix, so a lost task is simply run again.

Documents read from Parquet files are first dealt out in the files' order, so that
every task packs one long run of documents however small the files are, and
sequences are numbered in that order.  Small files share sequences; at the end of
a file that needed many, all of them close, so that large files stay apart.  Files
go by name, shorter names first, as part 99999 comes before part 100000.  Other tables are packed and numbered as
their partitions come.

Documents longer than a sequence are cut so that every piece but the first is
exactly one sequence long.  A missing text packs its end id alone.  Rows that
repeat a ``doc_id`` are packed as often as they occur; other columns are
ignored; an empty table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm.tokens import ID, text_encoder, vocabulary_file

#: Tokens in one sequence.
SEQUENCE = 2048
#: Sequences that a task holds open.
OPEN_SEQUENCES = 256
#: A file that fills so many sequences shares none with the next.
LARGE_FILE = 128
#: Distinct pieces of text whose ids a task remembers; sorting the documents needs memory beside it.
PIECES_KEPT = 300_000


class BestFit:
    """Online best-fit over at most ``open_bins`` open bins of ``size``."""

    def __init__(self, size: int = SEQUENCE, open_bins: int = OPEN_SEQUENCES):
        self.size, self.open_bins = size, open_bins
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.free = 0       # bit f is set when an open bin has f places free
        self.n_open = self.n_bins = 0

    def _take(self, free: int) -> int:
        bins = self.by_free[free]
        found = bins.pop()
        if not bins:
            self.free &= ~(1 << free)
        self.n_open -= 1
        return found

    def add(self, length: int) -> tuple[int, int]:
        """Place an item of 1 to ``size``: (bin, offset in it)."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            found = self._take(free)
        else:
            if self.n_open == self.open_bins:
                self._take((self.free & -self.free).bit_length() - 1)   # the fullest closes
            found, free = self.n_bins, self.size
            self.n_bins += 1
        left = free - length
        if left:
            self.by_free[left].append(found)
            self.free |= 1 << left
            self.n_open += 1
        return found, self.size - free


def cut(n_tokens: int, size: int) -> list[int]:
    """Lengths of a document's pieces; only the first may be shorter than ``size``."""
    first = (n_tokens - 1) % size + 1
    return [first] + [size] * ((n_tokens - first) // size)


def _in_file_order(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``file`` (a number) in the order of the files they
    come from, dealt over tasks by size; as they are, and with file 0, when rows
    do not come straight from files."""
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
    try:
        placed = docs.select(*columns, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    except AnalysisException:        # no Parquet files, or several tables joined
        return docs.select(*columns, F.lit(0).cast("long").alias("file"))
    order = [F.length("file"), F.col("file"), F.col("row")]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text", F.xxhash64("file").alias("file"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE,
                   open_bins: int = OPEN_SEQUENCES) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``): one row per piece with ``doc_id``,
    ``piece``, ``start`` (its document's ids before it), ``length``, ``ids``
    (little-endian uint32), ``sequence_id`` and ``offset`` in the sequence."""
    end = np.array([end_id], ID).tobytes()
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bins, first_sequence = text_encoder(tokenizer, PIECES_KEPT), BestFit(size, open_bins), TaskContext.get().partitionId() << 40
        file, in_file = None, 0

        def place(pieces: list[tuple]) -> list[tuple]:
            # long pieces first, so that the short ones fill what they leave
            pieces.sort(key=lambda piece: -piece[3])
            return [(*piece, first_sequence + at, offset) for piece in pieces for at, offset in [bins.add(piece[3])]]

        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part, waiting, rows = batch.slice(at, 200), [], []
                for doc, its_file, ids in zip(part["doc_id"].to_pylist(), part["file"].to_pylist(),
                                              encoder.encode(part["text"].to_pylist())):
                    if its_file != file:
                        if in_file >= LARGE_FILE * size:
                            rows, waiting = rows + place(waiting), []
                            first_sequence, bins = first_sequence + bins.n_bins, BestFit(size, open_bins)
                        file, in_file = its_file, 0
                    ids, start = ids + end, 0
                    in_file += len(ids) // 4
                    for piece, length in enumerate(cut(len(ids) // 4, size)):
                        waiting.append((doc, piece, start, length, ids[4 * start:4 * (start + length)]))
                        start += length
                columns = zip(*rows, *place(waiting))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    return _in_file_order(docs).mapInArrow(pack, "doc_id long, piece int, start long, length long, ids binary, "
                                                 "sequence_id long, offset long")


def packing_digest(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Places and checksums of all pieces of ``docs``."""
    packed = pack_documents(docs, tokenizer or vocabulary_file("byte_bpe_50k.json"), end_id=0)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id",
                         "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 2,048 tokens."""
    return packing_digest(spark.read.parquet(f"{folder}/documents.parquet"))
