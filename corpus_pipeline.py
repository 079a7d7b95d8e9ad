"""From raw documents to packed training sequences.

Four stages run one after another over the whole table; each is written as
Parquet and read back as the documents of the next.

1. ``language``: documents without a recognisable language leave, and missing
   ``lang`` values are filled in.
2. ``near_duplicates``: one document of each group of near copies stays.
3. ``source_mix``: the rows are put in the order of a mixture in which large
   sources are toned down.
4. ``packing``: the texts become token sequences of fixed length.

All stages but the last return the columns they were given, with their values,
whatever their names are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm.language import UNDETERMINED, fit_languages, predict_languages
from fieldlake.llm.mixing import mix_sources, tempered_weights
from fieldlake.llm.near_duplicates import near_duplicates
from fieldlake.llm.packing import packing_digest
from fieldlake.llm.storage import Workspace, set_names_aside


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a recognised language; a missing ``lang`` is filled in.
    Where no document is labelled, languages cannot be told apart: every document
    with a letter stays as it is."""
    model = fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    aside, restore = set_names_aside(docs, "text", "lang")
    found = predict_languages(aside, model).where(F.col("lang_pred") != UNDETERMINED)
    return restore(found.withColumn("lang", F.coalesce("lang", "lang_pred")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies.

    Documents are told apart by id and text together, so texts that share an id,
    or have none, are judged each on its own.  Of rows that repeat both, one
    stays."""
    key = F.xxhash64("doc_id", "text")
    found = near_duplicates(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    ids = docs.select(key.alias("key"), "doc_id").distinct()
    first = found.join(ids, "key").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("first")).select("first.key")
    aside, restore = set_names_aside(docs, "doc_id", "text")
    return restore(aside.withColumn("key", key).join(first, "key", "left_semi").dropDuplicates(["key"]))


def order_by_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order of the mixture, so that every run of rows,
    and with it every packed sequence, holds the sources by weight."""
    aside, restore = set_names_aside(docs, "doc_id", "text", "source")
    mixed = mix_sources(aside, tempered_weights(docs))
    return restore(mixed.repartitionByRange("mix_slot").sortWithinPartitions("mix_slot"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing_digest(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", order_by_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` of a folder of tables."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name)
    return docs
