"""Fill-in-the-middle training texts, cut at line boundaries.

A text is cut into prefix, middle and suffix, and the middle moves to the end,
so that a model learns to fill gaps.  Two hashes of the document's id choose
the lines to cut at, so a rerun cuts at the same places.

Where line k begins is answered by a learned index over the boundary offsets of
all texts of a batch: straight segments predict an offset from its rank within
a fixed error, and one stored 16-bit residual per boundary corrects the
prediction exactly.  That takes two bytes a line instead of eight, and a cut
costs one look into a short list of segments whatever the length of the text.

Defined results: a missing text is empty; an empty text, one that contains a
marker, and one that its hash leaves out stay ``plain``, as they were.  Rows
without ``doc_id`` are cut by the hash of an empty id.  Repeated rows give equal
results, other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm.language import _bytes_of

#: Largest error of a predicted offset, so that a residual fits in 16 bits.
ERROR = 32_000
#: Texts that share one index.
_ROWS = 200


class Markers(NamedTuple):
    """What stands before each part in the output."""
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """Parts can be told apart again only if no marker can begin inside another."""
        if len(set(self)) < 3 or not all(self) or any(
                b.startswith(a[k:]) or (a != b and b in a) for a in self for b in self for k in range(1, len(a))):
            raise ValueError(f"markers overlap: {tuple(self)}")


class RankIndex:
    """Sorted ``offsets`` by their rank: straight segments plus residuals."""

    def __init__(self, offsets: np.ndarray, error: int = ERROR):
        self.first, self.slope = self._fit(offsets.astype(np.int64), error)
        self.base = offsets[self.first].astype(np.int64)
        self.residual = np.zeros(0, np.int16)
        self.residual = (offsets - self._predict(np.arange(len(offsets)))).astype(np.int16)

    @staticmethod
    def _fit(offsets: np.ndarray, error: int) -> tuple[np.ndarray, np.ndarray]:
        """First rank and slope of each segment; a segment goes on while one
        slope keeps all of its offsets within ``error``."""
        first, slopes, at = [], [], 0
        while at < len(offsets):
            end, low, high, step = at + 1, 0.0, np.inf, 64
            while end < len(offsets):
                stop = min(end + step, len(offsets))
                run, rise = np.arange(end - at, stop - at), offsets[end:stop] - offsets[at]
                lows = np.maximum.accumulate(np.maximum((rise - error) / run, low))
                highs = np.minimum.accumulate(np.minimum((rise + error) / run, high))
                fits = int(np.searchsorted(lows > highs, True))
                if fits:
                    low, high = lows[fits - 1], highs[fits - 1]
                end += fits
                if end < stop:
                    break
                step *= 2
            first.append(at)
            slopes.append((low + high) / 2 if end > at + 1 else 0.0)
            at = end
        return np.array(first, np.int64), np.array(slopes)

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.first, ranks, "right") - 1
        return self.base[at] + np.rint(self.slope[at] * (ranks - self.first[at])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of some ranks."""
        return self._predict(ranks) + self.residual[ranks]


def line_boundaries(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the lines of all texts begin and the last of each ends, text after
    text; and the rank of each text's first boundary (and one past the last)."""
    breaks = np.flatnonzero(values == 10) + 1
    # a break at the end of a text is that text's end, which counts once
    inner = breaks[~np.isin(breaks, bounds)]
    full = np.diff(bounds) > 0
    ends = np.concatenate([bounds[:-1], bounds[1:][full]])
    owner = np.concatenate([np.arange(len(full)), np.flatnonzero(full), np.searchsorted(bounds, inner, "right") - 1])
    offsets = np.concatenate([ends, inner])
    order = np.lexsort([offsets, owner])
    return offsets[order], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(full)))])


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first_percent: int = 50, seed: int = 7,
                   markers: Markers = Markers()) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n``
    (lines), ``form`` (``plain``; ``psm``: prefix, suffix, middle; ``spm``:
    suffix, prefix, middle), ``prefix_chars`` and ``middle_chars`` (null if
    plain) and ``output``.  ``percent`` of the texts are cut, and of those
    ``suffix_first_percent`` put the suffix first."""
    markers.check()
    p, s, m = (x.encode() for x in markers)

    def draws(doc_id: int | None) -> list[int]:
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        return [int.from_bytes(digest[k:k + 4], "big") for k in range(0, 16, 4)]

    def characters(part: np.ndarray) -> int:
        return int(np.count_nonzero((part & 0xC0) != 0x80))

    def arrange(part: pa.RecordBatch) -> pa.RecordBatch:
        values, bounds = _bytes_of(part["text"])
        offsets, ranks = line_boundaries(values, bounds)
        index, lines = RankIndex(offsets), np.diff(ranks) - 1
        h = np.array([draws(d) for d in part["doc_id"].to_pylist()], np.int64).reshape(-1, 4)
        chosen = h[:, :2] % (lines + 1)[:, None]
        cuts = [index.offsets(ranks[:-1] + chosen.min(1)), index.offsets(ranks[:-1] + chosen.max(1))]
        rows = []
        for start, a, b, end, cut, first in zip(bounds[:-1], *cuts, bounds[1:], h[:, 2] % 100 < percent,
                                                h[:, 3] % 100 < suffix_first_percent):
            text = values[start:end].tobytes()
            if not text or not cut or p in text or s in text or m in text:
                rows.append(("plain", None, None, text))
                continue
            prefix, middle, suffix = text[:a - start], text[a - start:b - start], text[b - start:]
            output = (s, suffix, p, prefix, m, middle) if first else (p, prefix, s, suffix, m, middle)
            rows.append(("spm" if first else "psm", characters(values[start:a]), characters(values[a:b]), b"".join(output)))
        form, before, inside, output = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(lines, pa.int64()), pa.array(form), pa.array(before, pa.int64()),
             pa.array(inside, pa.int64()), pa.array(output, pa.string())],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                yield arrange(batch.slice(at, _ROWS))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        work, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(form: Column, output: Column, markers: Markers = Markers()) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    parts = F.split(output, "|".join(rf"\Q{x}\E" for x in markers), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cut all ``documents``; checksums of the outputs and of the texts rebuilt from them."""
    cut = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(original_text(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
