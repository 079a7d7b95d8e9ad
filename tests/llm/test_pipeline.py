"""The corpus pipeline on small and odd tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_rows_and_columns(spark, odd_root):
    docs = spark.read.parquet(f"{odd_root}/documents.parquet").withColumnRenamed("n_chars", "score")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd_root).cache()
        assert out.columns == docs.columns
        docs = out
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > 0.8 * sizes[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_root)
    assert packed.select("doc_id").distinct().count() == sizes[-1]


def test_columns_keep_their_values(spark, odd_root):
    names = ["score", "lang_pred", "_found", "_source", "_draw", "key", "component_id", "mix_slot", "column_1", "kept"]
    docs = spark.read.parquet(f"{odd_root}/documents.parquet")
    docs = docs.withColumns({c: F.concat(F.lit(c), F.xxhash64("doc_id", "text").cast("string")) for c in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd_root).cache()
        assert out.columns == docs.columns and not out.isEmpty()
        for c in names:
            assert out.where(F.col(c) != F.concat(F.lit(c), F.xxhash64("doc_id", "text").cast("string"))).isEmpty()


def test_copies_go_and_single_texts_stay(spark):
    # made-up texts; ids repeat or are missing
    one, two, three = (" ".join(f"{w}{i}" for i in range(30)) for w in "abc")
    rows = [(1, one), (2, one), (2, two), (None, three), (None, three), (None, two + " end"), (5, "x y"), (5, "x y"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (2, two), (None, three), (5, "x y"), (6, None)], key=str)


def test_documents_stay_when_none_is_labelled(spark):
    docs = spark.createDataFrame([(1, "a text", None), (2, "ein Text", None), (3, "12 34", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(1, "a text", None), (2, "ein Text", None)]


def test_sequences_follow_the_mixture(spark, tmp_path):
    # the large source lasts longest, so that the last rows, in the largest files, are all its own
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"),
        F.repeat(F.lit("some words "), F.when(F.col("id") % 10 == 0, 200).otherwise(400).cast("int")).alias("text"))
    mixed = corpus_pipeline.order_by_mixture(spark, docs, "").collect()
    for k, (a, b) in enumerate([(0, 500), (500, 1500), (1500, 3000), (3000, 6000)]):     # later files are larger
        part = spark.createDataFrame(mixed[a:b], docs.schema).coalesce(1)
        part.write.parquet(str(tmp_path / "mixed" / f"part={k}"))
    stored = spark.read.parquet(str(tmp_path / "mixed"))
    order = {r.doc_id: k for k, r in enumerate(mixed)}
    for table in (stored, stored.where("doc_id >= 0")):
        packed = corpus_pipeline.pack_sequences(spark, table, "").select("sequence_id", "offset", "doc_id").collect()
        assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)
        read = [order[r.doc_id] for r in sorted(packed)]
        bounds = [0, 500, 1500, 3000, 6000]
        files = [sum(at >= b for b in bounds) for at in read]
        assert files == sorted(files)
    shuffled = corpus_pipeline.pack_sequences(spark, stored.repartition(5), "").collect()
    assert len({(r.sequence_id, r.offset) for r in shuffled}) == len(shuffled)
