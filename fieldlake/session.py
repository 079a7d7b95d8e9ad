"""Spark session settings the jobs rely on.

Reports compare timestamps without zone and derive calendar dates, so the
session time zone is pinned to UTC.  ANSI mode stays on so that overflow and
bad casts raise instead of silently producing NULL.  Adaptive execution is on
so joins on the few very large work orders get their skewed partitions split
at run time.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Shuffle partitions are sized at run time towards this target.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # A partition this much larger than the median is split (hot work orders).
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    # Only sides whose measured size is under this are broadcast (lookup
    # tables and hierarchies); larger sides use sort-merge joins.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # XML bodies can be large; keep Arrow batches to the Python workers small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fieldlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above, plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    ``spark.checkpoint.dir`` when set; otherwise the folder given to
    ``SparkContext.setCheckpointDir`` (Spark adds a per-application
    sub-folder, which is stripped so that stream checkpoints and the lake
    stay in the same place across applications and restarts).  Jobs that
    cut lineage or keep state write there.  Only a session that runs on a
    single machine may go without the setting and gets a folder of its own; on
    a cluster its absence is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    master = spark.sparkContext.master
    if master.startswith("local") and not master.startswith("local-cluster"):
        # one machine only: its own disk is shared by all tasks
        folder = tempfile.mkdtemp(prefix="fieldlake-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all machines share")


def lake_root(spark: SparkSession) -> str:
    """Root folder of the snapshot lake.

    ``spark.fieldlake.lake.root`` when set, else a ``lake`` folder beside the
    checkpoint folder's contents.
    """
    root = spark.conf.get("spark.fieldlake.lake.root", None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark) + "/fieldlake-lake"


def run_id() -> str:
    """A unique name for one run's output folder; later runs sort behind earlier
    ones, also within a second."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
