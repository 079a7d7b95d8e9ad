"""Structured Streaming versions of the incremental jobs.

Every job reads its source table as a file stream, keeps progress and state
in a checkpoint under the shared checkpoint folder, and maintains a result
table in the lake.  Jobs run with ``availableNow`` triggers: each call
processes whatever arrived since the last call and stops, so they can be
scheduled like batch jobs and resume exactly where they left off.

Two sink patterns give exactly-once results on restart:

* stateful aggregations in ``complete`` mode rewrite their whole result
  table from the state store each micro-batch, so a replayed batch simply
  rewrites the same table;
* append-style outputs are written per micro-batch into a folder named by
  the batch id (``batch=<id>``) in overwrite mode, so a replayed batch
  replaces its own files instead of adding copies.
"""

from __future__ import annotations

import hashlib
import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import daily_label
from ..functions.envelope import is_json_object
from ..functions.xml import text_to_double, text_to_timestamp, weather_readings, xml_to_json
from ..operators.plan_actual import AREA
from ..plans import reports
from ..plans.field_activity import FARM_DAILY_EXECUTED_AREA_SQL, farm_of_cells
from ..plans.snapshots import SNAPSHOT_CURRENT_STATE_SQL, STATE_FIELDS, decode_orders
from ..session import checkpoint_dir, lake_root
from ..sources.tables import read_tables

BATCH_COLUMN = "batch"

# Version of each job's stateful plan.  It is part of the checkpoint folder
# name, so a changed plan starts from fresh state instead of resuming from a
# checkpoint whose state it cannot read.
STATE_VERSIONS = {
    "farm_daily_area": 2,
    "snapshot_current_state": 2,
    "xml_landing": 1,
    "payroll_live_lines": 1,
    "station_hourly_rain": 1,
    "monitoring_report": 1,
}


def read_stream(spark: SparkSession, path: str) -> DataFrame:
    """A file stream over a Parquet table: a folder of part files, or a
    single local file (streamed through its folder with a name filter)."""
    schema = spark.read.parquet(path).schema
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return spark.readStream.schema(schema).option("pathGlobFilter", name).parquet(folder)
    return spark.readStream.schema(schema).parquet(path)


def _names(spark: SparkSession, job: str, source: str, out_dir: str | None, ck_dir: str | None):
    """Checkpoint and output folders of a job over one source folder."""
    tag = f"v{STATE_VERSIONS[job]}-{hashlib.sha1(source.encode()).hexdigest()[:10]}"
    ck = ck_dir or f"{checkpoint_dir(spark)}/streams/{job}-{tag}"
    out = out_dir or f"{lake_root(spark)}/streams/{job}-{tag}"
    return ck, out


def _run(writer, checkpoint: str) -> None:
    query: StreamingQuery = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows written per micro-batch under ``path`` (without the batch
    column)."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


# --- executed area per farm and day ------------------------------------------

def stream_farm_daily_area(spark: SparkSession, root: str, out_dir: str | None = None,
                           ck_dir: str | None = None) -> DataFrame:
    """Keep executed area, entries and cells per farm and day up to date as
    cell entries arrive; late entries update their old days.

    Each micro-batch stores its cell entries, placed on entries and farms,
    as facts under ``facts/batch=<id>/month=<yyyy-MM>``; then the months it
    touched are recomputed from all facts of those months (partition pruning
    on month) and replaced in the result table with a dynamic partition
    overwrite.  Distinct counts stay exact and a replayed batch changes
    nothing.  Month partitions keep files few while bounding the recompute.
    """
    ck, out = _names(spark, "farm_daily_area", root, out_dir, ck_dir)
    entries = spark.read.parquet(f"{root}/wo_entry.parquet").select(
        F.col("id").alias("entry_id"), F.to_date("execution_date").alias("day"))
    farms = farm_of_cells(spark.read.parquet(f"{root}/land_layer.parquet"))
    stream = (read_stream(spark, f"{root}/cell_entry.parquet")
              .select(F.col("id").alias("cell_entry_id"), F.col("work_order_entry_id").alias("entry_id"),
                      F.col("cell_agr_id").alias("cell_id"), "total_area")
              .join(entries, "entry_id", "inner")
              .join(farms, "cell_id", "left")
              .withColumn("month", F.date_format("day", "yyyy-MM")))
    facts_path, result_path = f"{out}/facts", f"{out}/result"

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        months = [r.month for r in batch.select("month").distinct().collect()]
        # rebalanced by size: a large month is written by many tasks
        batch.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(
            f"{facts_path}/{BATCH_COLUMN}={batch_id}")
        batch.unpersist()
        if not months:
            return
        facts = spark.read.option("basePath", facts_path).parquet(facts_path).where(F.col("month").isin(months))
        daily = (facts.groupBy("month", "farm_id", "day")
                 .agg(F.sum("total_area").cast(AREA).alias("executed_area"),
                      F.countDistinct("entry_id").alias("entries"), F.countDistinct("cell_id").alias("cells")))
        (daily.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(result_path))

    _run(stream.writeStream.foreachBatch(merge), ck)
    return spark.read.parquet(result_path).select("farm_id", "day", "executed_area", "entries", "cells")


# --- current state of landed orders ------------------------------------------

def stream_snapshot_current_state(spark: SparkSession, root: str, out_dir: str | None = None,
                                  ck_dir: str | None = None) -> DataFrame:
    """Maintain the current state of every landed order as snapshot dates
    arrive.  A streaming aggregation keeps, per id, the row of its latest
    date in the state store; rows that are not JSON objects go to a
    quarantine table by a second query over the same stream."""
    ck, out = _names(spark, "snapshot_current_state", root, out_dir, ck_dir)
    source = read_stream(spark, f"{root}/order_snapshot.parquet")
    # Identical repeated rows cannot change the latest row of an id, so no
    # de-duplication state is kept: the only state is one row per id.
    # Rejected rows share the state of the missing id: their date counts as
    # landed when the newest one is looked up.
    rows = decode_orders(source).where(F.col("id").isNotNull()).unionByName(
        source.where(~is_json_object(F.col("json_field"))).select("extract_date", "json_field"), allowMissingColumns=True)
    state = (rows.groupBy("id")
             .agg(F.max_by(F.struct(*STATE_FIELDS), F.struct("extract_date", "json_field")).alias("s"),
                  F.max("extract_date").alias("last_seen")))
    state_path = f"{out}/current_state"

    def rewrite(batch: DataFrame, batch_id: int) -> None:
        latest = batch.select(F.max("last_seen")).scalar()
        (batch.select(*[F.col(f"s.{n}").alias(n) for n in STATE_FIELDS], "last_seen",
                      (F.col("last_seen") == latest).alias("present")).where(F.col("id").isNotNull())
         .write.mode("overwrite").parquet(state_path))

    _run(state.writeStream.outputMode("complete").foreachBatch(rewrite), ck + "/state")
    rejects = source.where(~is_json_object(F.col("json_field")))
    _run(rejects.writeStream.format("parquet").option("path", f"{out}/quarantine"), ck + "/quarantine")
    return spark.read.parquet(state_path)


# --- XML responses as they arrive --------------------------------------------

def stream_xml_landing(spark: SparkSession, root: str, out_dir: str | None = None,
                       ck_dir: str | None = None) -> DataFrame:
    """Convert XML responses to envelopes as they arrive, landed by day.

    Requests are de-duplicated over the whole stream (state keyed by
    request_id), so a retried copy arriving later adds nothing.  Each
    micro-batch writes its converted rows and its quarantined bodies into
    folders of its batch id.  Rows are dealt to tasks by day first, so that a
    day gets one file, or a few if it is large, and not one from every task."""
    ck, out = _names(spark, "xml_landing", root, out_dir, ck_dir)
    source = (read_stream(spark, f"{root}/api_response.parquet")
              .select("request_id", "requested_at", "status_code", "content_type", "body").dropDuplicates(["request_id"]))
    rows = (source.where(F.lower("content_type").contains("xml")
                         & (F.col("status_code") >= 200) & (F.col("status_code") <= 299))
            .select("request_id", daily_label(F.col("requested_at")).alias("extract_date"),
                    xml_to_json(F.col("body")).alias("c")))

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("request_id", "extract_date", F.col("c.json").alias("json_field"),
                             F.col("c.error").alias("error")).persist()
        (batch.where(F.col("error").isNull()).select("request_id", "json_field", "extract_date")
         .repartitionByRange("extract_date", "request_id")
         .write.mode("overwrite").partitionBy("extract_date").parquet(f"{out}/landed/{BATCH_COLUMN}={batch_id}"))
        (batch.where(F.col("error").isNotNull()).select("request_id", "error", "extract_date")
         .write.mode("overwrite").parquet(f"{out}/quarantine/{BATCH_COLUMN}={batch_id}"))
        batch.unpersist()

    _run(rows.writeStream.foreachBatch(land), ck)
    return read_batches(spark, f"{out}/landed").select("request_id", "json_field", "extract_date")


# --- live payroll lines ------------------------------------------------------

def stream_payroll_live_lines(spark: SparkSession, root: str, out_dir: str | None = None,
                              ck_dir: str | None = None) -> DataFrame:
    """Maintain the live payroll lines as line versions arrive.

    State per line id remembers whether any version was soft-deleted (a
    deleted line never comes back) and the values of the newest version, so
    the result does not depend on arrival order."""
    ck, out = _names(spark, "payroll_live_lines", root, out_dir, ck_dir)
    versions = read_stream(spark, f"{root}/payroll_item.parquet")
    state = (versions.groupBy("id")
             .agg(F.max("deleted_at").alias("deleted_at"),
                  F.max_by(F.struct("member_id", "periode", "total_payable"),
                           F.struct("created_at", "total_payable")).alias("v")))
    path = f"{out}/live_lines"

    def rewrite(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.col("deleted_at").isNull())
         .select("id", "v.member_id", "v.periode", "v.total_payable")
         .write.mode("overwrite").parquet(path))

    _run(state.writeStream.outputMode("complete").foreachBatch(rewrite), ck)
    return spark.read.parquet(path)


# --- hourly rain per station -------------------------------------------------

def stream_station_hourly_rain(spark: SparkSession, root: str, out_dir: str | None = None,
                               ck_dir: str | None = None) -> DataFrame:
    """Hourly readings and rain per station over event-time windows of the
    readings in arriving weather reports; no lateness cut-off, so the
    aggregation keeps every window in its state."""
    ck, out = _names(spark, "station_hourly_rain", root, out_dir, ck_dir)
    source = read_stream(spark, f"{root}/api_response.parquet").dropDuplicates(["request_id"])
    readings = (weather_readings(source.where((F.col("status_code") >= 200) & (F.col("status_code") <= 299)))
                .select("station", text_to_timestamp(F.col("time")).alias("reading_time"),
                        text_to_double(F.col("rain")).alias("rain"))
                .where(F.col("station").isNotNull() & F.col("reading_time").isNotNull()))
    hourly = (readings.groupBy("station", F.window("reading_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("readings"), F.sum("rain").alias("total_rain")))
    path = f"{out}/hourly_rain"

    def rewrite(batch: DataFrame, batch_id: int) -> None:
        (batch.select("station", F.col("w.start").alias("window_start"), "readings", "total_rain")
         .write.mode("overwrite").parquet(path))

    _run(hourly.writeStream.outputMode("complete").foreachBatch(rewrite), ck)
    return spark.read.parquet(path)


# --- monitoring report as view rows arrive ------------------------------------

def stream_monitoring_report(spark: SparkSession, root: str, out_dir: str | None = None,
                             ck_dir: str | None = None) -> DataFrame:
    """Keep the entry monitoring report current as rows of the
    plan-and-execution view arrive.

    Each report row depends on one view row and the (static) orders,
    entries, processes, land and crop areas, so arriving view rows go
    through the same joins as the batch report, stream-to-static, and are
    appended by the file sink, which commits each micro-batch exactly once.
    """
    ck, out = _names(spark, "monitoring_report", root, out_dir, ck_dir)
    t = read_tables(spark, root)
    streamed = {**{n: t[n] for n in ("work_order", "wo_entry", "work_process", "land_layer", "cell_area",
                                     "code_table")},
                "wo_view": read_stream(spark, f"{root}/wo_view.parquet")}
    rows = reports.monitoring_report(streamed)
    _run(rows.writeStream.format("parquet").option("path", f"{out}/rows"), ck)
    return spark.read.parquet(f"{out}/rows").select(*reports.MONITORING_COLUMNS)


# --- reference SQL -------------------------------------------------------------
# After the whole table has streamed through, each maintained table equals
# its batch answer.

STREAM_FARM_DAILY_AREA_SQL = FARM_DAILY_EXECUTED_AREA_SQL
STREAM_SNAPSHOT_CURRENT_STATE_SQL = SNAPSHOT_CURRENT_STATE_SQL
STREAM_PAYROLL_LIVE_LINES_SQL = """SELECT id, member_id, periode, total_payable FROM payroll_item
WHERE deleted_at IS NULL"""


# --- jobs --------------------------------------------------------------------

def run_stream_farm_daily_area(spark: SparkSession, root: str) -> DataFrame:
    return stream_farm_daily_area(spark, root)


def run_stream_snapshot_current_state(spark: SparkSession, root: str) -> DataFrame:
    return stream_snapshot_current_state(spark, root)


def run_stream_xml_landing(spark: SparkSession, root: str) -> DataFrame:
    return stream_xml_landing(spark, root)


def run_stream_payroll_live_lines(spark: SparkSession, root: str) -> DataFrame:
    return stream_payroll_live_lines(spark, root)


def run_stream_station_hourly_rain(spark: SparkSession, root: str) -> DataFrame:
    return stream_station_hourly_rain(spark, root)


def run_stream_monitoring_report(spark: SparkSession, root: str) -> DataFrame:
    return stream_monitoring_report(spark, root)
