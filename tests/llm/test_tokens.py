"""Token files, packing and the piecewise encoder against plain encoding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldlake.llm import huffman, packing
from fieldlake.llm.tokens import ID, text_encoder, vocabulary_file

SCHEMA = "doc_id long, text string, start string, part long"
# made-up texts: missing, empty, very long, control characters, marker strings, repeats
TEXTS = [None, "", " ", "One, two.\n\nThree  four\t five", "x" * 5000, "ab " * 30_000, "a<|endoftext|> b", "\x1c a\x1d b",
         "Ünïcode 字 🙂 don't I'll  ", "same", "same"]


def plain(path: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(10 - i, t, "x", 1) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_like_whole_texts(name):
    path = vocabulary_file(name)
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(path)

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.text(st.sampled_from("aB'sé1, .\n\t\r  　́!<|>字Σ*_İ\u0958"), max_size=30), min_size=1, max_size=3))
    def same(texts):
        got = [np.frombuffer(x, ID).tolist() for x in text_encoder(path).encode(texts)]
        assert got == [whole.encode(t, add_special_tokens=False).ids for t in texts]

    same()


def test_code_lengths_are_optimal_and_limited():
    rng = np.random.default_rng(0)
    for n in (1, 2, 3, 50, 3000):
        counts = (rng.pareto(0.7, n) * 10 + 1).astype(np.int64)
        lengths = huffman.code_lengths(counts, 12)
        assert lengths.max() <= 12 and (2.0 ** -lengths.astype(float)).sum() <= 1
        import heapq
        heap, best = [int(c) for c in counts], 0
        heapq.heapify(heap)
        while len(heap) > 1:
            both = heapq.heappop(heap) + heapq.heappop(heap)
            best += both
            heapq.heappush(heap, both)
        free = int((huffman.code_lengths(counts, 40) * counts).sum())
        assert free == (best or int(counts.sum()))
        assert (lengths * counts).sum() >= free


def test_token_file_round_trip(spark, docs, tmp_path):
    path = vocabulary_file("word_bpe_49k.json")
    huffman.write_token_file(docs, str(tmp_path / "t"), path, end_id=2, file_tokens=4000, block_tokens=500)
    rows = sorted(huffman.read_token_file(spark, str(tmp_path / "t")).collect())
    start = 0
    for row, (doc_id, text) in zip(rows, sorted((10 - i, t) for i, t in enumerate(TEXTS))):
        ids = np.array(plain(path, text) + [2], ID)
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (doc_id, start, len(ids), ids.tobytes())
        start += len(ids)
    blocks = spark.read.parquet(str(tmp_path / "t/blocks"))
    assert blocks.count() > 2 and blocks.select("part").distinct().count() > 1


def test_empty_token_file(spark, docs, tmp_path):
    huffman.write_token_file(docs.limit(0), str(tmp_path / "t"), vocabulary_file("word_bpe_49k.json"), end_id=2)
    assert huffman.read_token_file(spark, str(tmp_path / "t")).count() == 0


def test_packing_places_every_token_once(docs):
    path = vocabulary_file("byte_bpe_50k.json")
    texts = {10 - i: t for i, t in enumerate(TEXTS)}
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path, end_id=0, size=64, open_bins=4).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, bytes(r.ids)))
        bins[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in texts.items():
        own = sorted(pieces[doc_id])
        assert b"".join(p[3] for p in own) == np.array(plain(path, text) + [0], ID).tobytes()
        assert [p[0] for p in own] == list(range(len(own))) and all(p[2] == 64 for p in own[1:])
        assert [p[1] for p in own] == [sum(q[2] for q in own[:i]) for i in range(len(own))]
    for parts in bins.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(docs.limit(0), path, 0).count() == 0


def test_small_files_share_sequences(spark, tmp_path):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    docs.repartition(200, "doc_id").write.parquet(str(tmp_path / "many"))
    packed = packing.packing_digest(spark.read.parquet(str(tmp_path / "many"))).cache()
    tokens = packed.agg({"length": "sum"}).first()[0]
    assert packed.select("sequence_id").distinct().count() <= 1.03 * -(-tokens // 2048)
    assert packed.groupBy("doc_id").max("piece").count() == docs.count()


def best_fit_by_hand(lengths: list[int], size: int, open_bins: int) -> list[tuple[int, int]]:
    """Look at every open bin for every piece."""
    free, n, out = {}, 0, []
    for length in lengths:
        fits = [b for b in free if free[b] >= length]
        if fits:
            # of equally full ones, the last to be filled
            found = min(reversed(list(free)), key=lambda b: (free[b] < length, free[b]))
        else:
            if len(free) == open_bins:
                del free[min(reversed(list(free)), key=lambda b: free[b])]
            found, n = n, n + 1
        left = free.pop(found, size)
        out.append((found, size - left))
        if left > length:
            free[found] = left - length
    return out


def test_placement_follows_the_rule():
    rng = np.random.default_rng(3)
    for size, open_bins in ((10, 3), (50, 8), (7, 1)):
        lengths = rng.integers(1, size + 1, 800).tolist()
        bins = packing.BestFit(size, open_bins)
        assert [bins.add(n) for n in lengths] == best_fit_by_hand(lengths, size, open_bins)


def test_best_fit_wastes_little():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 2049, 20_000)
    bins = packing.BestFit()
    for n in sizes:
        bins.add(int(n))
    assert bins.n_bins <= 1.02 * sizes.sum() / 2048
    one = packing.BestFit(10, 1)
    assert [one.add(n) for n in (6, 5, 4, 5)] == [(0, 0), (1, 0), (1, 5), (2, 0)]


def test_vocabulary_folder_is_a_parameter():
    assert vocabulary_file("a.json", "/x") == os.path.join("/x", "a.json")
    assert zlib.crc32(b"") == 0
