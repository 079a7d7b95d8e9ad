"""Archive of a snapshot table: each row text once, with the dates it holds for.

Most rows of a daily full copy are those of the day before.  The archive keeps one
row per text and run of dates on which the text has the same number of copies, so
it grows with what changes and not with the days, and any date can be restored
exactly.  Texts are equal only if every character is; what they say plays no part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_tables
from .snapshots import _date_sequence, _merge_version, maintained_path

COLUMNS = ["json_field", "valid_from", "valid_to", "copies"]


def _runs(copies: DataFrame, dates: DataFrame) -> DataFrame:
    """Join texts (``json_field``, ``extract_date``, ``copies``, ``run_start``) of
    adjacent dates to runs."""
    along = Window.partitionBy("json_field", "copies").orderBy("date_index")
    placed = copies.join(dates.select("extract_date", "date_index"), "extract_date").withColumn(
        "run", F.col("date_index") - F.row_number().over(along))
    return placed.groupBy("json_field", "copies", "run").agg(
        F.min(F.coalesce("run_start", "extract_date")).alias("valid_from"), F.max("extract_date").alias("valid_to")).select(*COLUMNS)


def _copies(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("json_field", "extract_date").agg(F.count("*").alias("copies")).withColumn(
        "run_start", F.lit(None).cast("date"))


def snapshot_archive(snapshot: DataFrame) -> DataFrame:
    """The archive of all dates of ``snapshot`` (``json_field``, ``extract_date``)."""
    return _runs(_copies(snapshot), _date_sequence(snapshot))


def merge_archive(spark: SparkSession, snapshot: DataFrame, path: str) -> DataFrame | None:
    """Add the dates of ``snapshot`` that are new to the archive at ``path`` and
    return it (None: no date is landed).

    Runs that reach the last archived date are carried on; the others stay as they
    are.  If an archived date has changed since, the archive is built again from
    the last version before it."""
    def extend(fresh: DataFrame, archive: DataFrame | None, last: dt.date | None, newest: dt.date) -> DataFrame:
        if archive is None:
            return snapshot_archive(fresh)
        reaches = F.col("valid_to") == F.lit(last)
        carried = archive.where(reaches).select("json_field", F.col("valid_to").alias("extract_date"), "copies",
                                                F.col("valid_from").alias("run_start"))
        dates = _date_sequence(fresh.select("extract_date").union(spark.range(1).select(F.lit(last))))
        return _runs(_copies(fresh).unionByName(carried), dates).union(archive.where(~reaches).select(*COLUMNS))

    return _merge_version(spark, snapshot, path, extend)


def restore_date(archive: DataFrame, extract_date: dt.date) -> DataFrame:
    """The rows of one archived date, as often as they occurred."""
    holds = archive.where(F.lit(extract_date).between(F.col("valid_from"), F.col("valid_to")))
    return holds.select("json_field", F.explode(F.array_repeat(F.lit(extract_date), F.col("copies").cast("int"))).alias("extract_date"))


def check_archive(archive: DataFrame, snapshot: DataFrame) -> None:
    """Fail if a date of ``snapshot`` would not be restored exactly.

    Both sides are reduced to a number of rows and two checksums per date.  An
    archived text adds to them on the first date of its run and takes that away
    after the last one, so no date has to be restored for it."""
    def sums(weight: Column) -> list[Column]:
        marks = [F.lit(1), F.xxhash64("json_field"), F.xxhash64(F.lit("again"), "json_field")]
        return [F.sum(m.cast("decimal(38,0)") * weight).cast("decimal(38,0)").alias(f"sum_{i}") for i, m in enumerate(marks)]

    names = ["sum_0", "sum_1", "sum_2"]
    dates = _date_sequence(snapshot)
    after = archive.groupBy(F.col("valid_to").alias("extract_date")).agg(*sums(-F.col("copies"))).join(dates, "extract_date").select(
        F.col("next_date").alias("extract_date"), *names)
    steps = archive.groupBy(F.col("valid_from").alias("extract_date")).agg(*sums(F.col("copies"))).union(after)
    so_far = Window.orderBy("extract_date")         # one row per date
    restored = dates.select("extract_date").join(steps.groupBy("extract_date").agg(*[F.sum(n).alias(n) for n in names]),
                                                 "extract_date", "full_outer").where("extract_date IS NOT NULL").select(
        "extract_date", *[F.sum(n).over(so_far).alias(n) for n in names])
    landed = snapshot.groupBy("extract_date").agg(*sums(F.lit(1))).where("extract_date IS NOT NULL")
    both = restored.join(landed.toDF("extract_date", *[f"landed_{n}" for n in names]), "extract_date", "full_outer")
    wrong = both.where(~F.struct(*names).eqNullSafe(F.struct(*[F.col(f"landed_{n}").alias(n) for n in names])))
    bad = [str(r[0]) for r in wrong.select("extract_date").orderBy("extract_date").limit(5).collect()]
    if bad:
        raise ValueError(f"archived dates do not restore exactly: {', '.join(bad)}")


def run_snapshot_archive(spark: SparkSession, root: str) -> DataFrame:
    """Add new dates to the archive of the order snapshots, check it and return it."""
    snapshot = read_tables(spark, root)["order_snapshot"]
    archive = merge_archive(spark, snapshot, maintained_path(spark, "archive", root))
    if archive is None:
        return snapshot_archive(snapshot)
    check_archive(archive, snapshot)
    return archive.select(*COLUMNS)


SNAPSHOT_ARCHIVE_SQL = """WITH d AS (SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS i
           FROM (SELECT DISTINCT extract_date FROM order_snapshot)),
c AS (SELECT json_field, extract_date, count(*) AS copies FROM order_snapshot GROUP BY ALL),
g AS (SELECT c.*, i - row_number() OVER (PARTITION BY json_field, copies ORDER BY i) AS run FROM c JOIN d USING (extract_date))
SELECT json_field, min(extract_date) AS valid_from, max(extract_date) AS valid_to, copies
FROM g GROUP BY json_field, copies, run"""
