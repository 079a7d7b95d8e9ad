"""Streaming jobs: the source arrives in pieces across restarts, and the
final tables must equal the batch answers over the whole table."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fieldlake.plans import field_activity, snapshots
from fieldlake.sources.tables import read_tables
from fieldlake.streaming import jobs


def _split_source(src_root, table, parts, scratch, key=None):
    """A source folder whose ``table`` is a folder that receives ``parts``
    pieces one at a time; the other tables link to ``src_root``."""
    root = tempfile.mkdtemp(prefix="stream-src-", dir=scratch)
    for name in os.listdir(src_root):
        if name.endswith(".parquet") and name != f"{table}.parquet":
            os.symlink(os.path.join(src_root, name), os.path.join(root, name))
    data = pq.read_table(os.path.join(src_root, f"{table}.parquet"))
    if key is not None:
        data = data.sort_by(key)
    os.makedirs(os.path.join(root, f"{table}.parquet"))
    n = data.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    pieces = [data.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]

    def arrive(i):
        pq.write_table(pieces[i], os.path.join(root, f"{table}.parquet", f"part-{i:03d}.parquet"))
    return root, arrive


def _same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _dirs(scratch):
    return tempfile.mkdtemp(prefix="out-", dir=scratch), tempfile.mkdtemp(prefix="ck-", dir=scratch)


def test_farm_daily_area_across_restarts(spark, odd_root, scratch):
    root, arrive = _split_source(odd_root, "cell_entry", 3, scratch, key=[("id", "descending")])
    out, ck = _dirs(scratch)
    arrive(0)
    arrive(1)
    jobs.stream_farm_daily_area(spark, root, out, ck)
    arrive(2)
    result = jobs.stream_farm_daily_area(spark, root, out, ck)
    want = field_activity.farm_daily_executed_area(read_tables(spark, odd_root))
    _same(result, want)
    _same(jobs.stream_farm_daily_area(spark, root, out, ck), want)


def test_current_state_across_restarts(spark, odd_root, scratch):
    root, arrive = _split_source(odd_root, "order_snapshot", 3, scratch, key=[("extract_date", "ascending")])
    out, ck = _dirs(scratch)
    arrive(0)
    jobs.stream_snapshot_current_state(spark, root, out, ck)
    arrive(1)
    arrive(2)
    result = jobs.stream_snapshot_current_state(spark, root, out, ck)
    _same(result, snapshots.snapshot_current_state(read_tables(spark, odd_root)))
    rejected = read_tables(spark, odd_root)["order_snapshot"].where(
        ~F.col("json_field").startswith("{")).count()
    assert spark.read.parquet(f"{out}/quarantine").count() == rejected


def test_xml_landing_writes_few_files_per_day(spark, scratch):
    root = tempfile.mkdtemp(dir=scratch)
    out, ck = _dirs(scratch)
    days, partitions = 10, int(spark.conf.get("spark.sql.shuffle.partitions"))
    (spark.range(40 * days).select(                                         # made-up responses, 40 a day
        F.col("id").alias("request_id"), F.expr(f"timestamp_ntz'2026-01-01 00:00:00' + make_interval(0, 0, 0, int(id % {days}))")
        .alias("requested_at"), F.lit(200).alias("status_code"), F.lit("text/xml").alias("content_type"), F.lit("<a/>").alias("body"))
     .write.parquet(f"{root}/api_response.parquet"))
    assert jobs.stream_xml_landing(spark, root, out, ck).count() == 40 * days
    assert len(glob.glob(f"{out}/landed/*/*/*.parquet")) <= days + partitions


def test_payroll_live_lines_any_order(spark, odd_root, scratch):
    root, arrive = _split_source(odd_root, "payroll_item", 4, scratch, key=[("created_at", "descending")])
    out, ck = _dirs(scratch)
    for i in (3, 0):
        arrive(i)
    jobs.stream_payroll_live_lines(spark, root, out, ck)
    for i in (2, 1):
        arrive(i)
    result = jobs.stream_payroll_live_lines(spark, root, out, ck)
    want = (read_tables(spark, odd_root)["payroll_item"].where("deleted_at IS NULL")
            .select("id", "member_id", "periode", "total_payable"))
    _same(result, want)


def test_state_folders_are_stable_across_applications(spark):
    from fieldlake.session import checkpoint_dir, lake_root
    folder = checkpoint_dir(spark).removeprefix("file:")
    assert spark.sparkContext.getCheckpointDir().removeprefix("file:").startswith(folder + "/")
    assert lake_root(spark).startswith(folder)


def test_stream_tables_match_reference_sql(spark, odd_root, scratch):
    from .compare import assert_same, duck
    con = duck(odd_root)
    for job, sql in ((jobs.stream_farm_daily_area, jobs.STREAM_FARM_DAILY_AREA_SQL),
                     (jobs.stream_snapshot_current_state, jobs.STREAM_SNAPSHOT_CURRENT_STATE_SQL),
                     (jobs.stream_payroll_live_lines, jobs.STREAM_PAYROLL_LIVE_LINES_SQL)):
        out, ck = _dirs(scratch)
        assert_same(job(spark, odd_root, out, ck), con, sql)
