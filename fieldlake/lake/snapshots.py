"""Landing dated snapshot partitions, several tables at a time.

A snapshot table keeps one full copy of its source per date, as ``json_field``
envelopes.  Landing never touches rows that are stored already:

1. Every landing is a run of its own and writes each table to a new folder,
   ``<lake root>/<table>/run-<run>/extract_date=<yyyy-MM-dd>/``.
2. When all tables of the run are written, one row per table is added to the log
   of landings, ``<lake root>/_landings``.  This single write is the run's
   completion mark.
3. The catalog's partitions are switched to the new folders.

A run that fails before its mark changes nothing that anyone can see, and the
rows it was to replace stay readable.  One that stops after its mark is finished
by ``discover_partitions``, which sets every partition to the newest folder in the
log and so restores the partitions of a lost catalog as well.
Replaced folders stay for readers that still use them; removing them is up to
the storage's retention rules.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.envelope import ENVELOPE_COLUMN, to_envelope
from ..session import run_id

PARTITION_COLUMN = "extract_date"
DEFAULT_DATABASE = "lake"
_LOG, _LOG_COLUMNS = "_landings", "dataset string, rows_landed bigint, extract_date date, run string"
#: How envelopes are stored.  Neighbours share most of their text, so each keeps only what differs from the one before it,
#: and pages are large enough for the codec to find what comes back after many rows.
_STORED = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "false",
           "parquet.page.size": str(8 << 20), "parquet.page.row.count.limit": "1000000"}
_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def check_identifier(name: str) -> str:
    """Table and database names are pasted into DDL, so only plain
    identifiers are accepted."""
    if not isinstance(name, str) or not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def landing_path(lake_root: str, table: str, run: str, extract_date: dt.date) -> str:
    """Where one run writes one table's date."""
    return f"{lake_root.rstrip('/')}/{table}/run-{run}/{PARTITION_COLUMN}={extract_date.isoformat()}"


def ensure_database(spark: SparkSession, database: str, table_root: str) -> None:
    """Create the catalog database if missing, located beside the lake's
    tables rather than in a process-local warehouse folder."""
    lake_dir = table_root.rstrip("/").rsplit("/", 1)[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {check_identifier(database)} "
              f"LOCATION '{lake_dir}/_databases/{database}.db'")


def create_table(spark: SparkSession, lake_root: str, table: str, database: str = DEFAULT_DATABASE) -> str:
    """Declare the external envelope table if missing; its qualified name."""
    root = f"{lake_root.rstrip('/')}/{check_identifier(table)}"
    ensure_database(spark, database, root)
    name = f"{check_identifier(database)}.{table}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ENVELOPE_COLUMN} STRING, {PARTITION_COLUMN} DATE) "
              f"USING parquet PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{root}'")
    return name


class LandingRun:
    """One landing: write tables one after another, then ``publish`` them all.

    Tables of the run can be read back before they are published (``read``), so
    that reports can be computed from the very rows that the run lands.
    """

    def __init__(self, spark: SparkSession, lake_root: str, extract_date: dt.date | None = None,
                 database: str = DEFAULT_DATABASE):
        self.spark, self.lake_root, self.extract_date = spark, lake_root.rstrip("/"), extract_date
        self.database, self.run, self.written = check_identifier(database), run_id(), []

    def write(self, envelopes: DataFrame, table: str, extract_date: dt.date | None = None) -> None:
        """Write the full copy of one table to the run's own folder, under the
        run's date or another."""
        date = extract_date or self.extract_date
        check_targets([*[t for t, d in self.written if d == date], table])
        (envelopes.select(ENVELOPE_COLUMN).write.options(**_STORED)
         .parquet(landing_path(self.lake_root, table, self.run, date)))
        self.written.append((table, date))

    def write_dates(self, envelopes: DataFrame, table: str, dates: Sequence[dt.date]) -> None:
        """Write several dates of one table in one go; ``envelopes`` have an
        ``extract_date``, and a date without rows lands empty."""
        check_identifier(table)
        (envelopes.where(F.col(PARTITION_COLUMN).isin(list(dates))).select(ENVELOPE_COLUMN, PARTITION_COLUMN)
         .write.options(**_STORED).partitionBy(PARTITION_COLUMN)
         .parquet(f"{self.lake_root}/{table}/run-{self.run}"))
        empty = self.spark.createDataFrame([], f"{ENVELOPE_COLUMN} string")
        for date in dates:          # adds no rows where there are some
            empty.write.mode("append").parquet(landing_path(self.lake_root, table, self.run, date))
        self.written += [(table, date) for date in dates]

    def read(self, table: str, extract_date: dt.date | None = None) -> DataFrame:
        """The envelopes that this run wrote for ``table``."""
        return self.spark.read.schema(f"{ENVELOPE_COLUMN} string").parquet(
            landing_path(self.lake_root, table, self.run, extract_date or self.extract_date))

    def publish(self) -> DataFrame:
        """Mark the run as complete and switch the tables' partitions to it:
        ``dataset``, ``rows_landed`` and ``extract_date`` of each table and date."""
        counts = [self.read(table, date).agg(F.count("*").alias("rows_landed")).select(
            F.lit(table).alias("dataset"), "rows_landed", F.lit(date).alias(PARTITION_COLUMN),
            F.lit(self.run).alias("run")) for table, date in self.written]
        path = f"{self.lake_root}/{_LOG}/run-{self.run}"
        reduce(DataFrame.unionByName, counts).coalesce(1).write.parquet(path)
        switch_partitions(self.spark, self.lake_root, sorted({t for t, _ in self.written}),
                          sorted({d for _, d in self.written}), self.database)
        return self.spark.read.schema(_LOG_COLUMNS).parquet(path).drop("run")


def landings(spark: SparkSession, lake_root: str) -> DataFrame:
    """The log of complete landings: ``dataset``, ``rows_landed``, ``extract_date``, ``run``."""
    try:
        return spark.read.schema(_LOG_COLUMNS).parquet(f"{lake_root.rstrip('/')}/{_LOG}/run-*")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOG_COLUMNS)       # nothing has landed yet


def switch_partitions(spark: SparkSession, lake_root: str, tables: Sequence[str], dates: Sequence[dt.date] | None = None,
                      database: str = DEFAULT_DATABASE) -> None:
    """Set the partitions of ``tables``, of some dates or of all, to the newest
    complete landing.  One row per table and date reaches the Spark driver, as
    many as the catalog lists."""
    log = landings(spark, lake_root).where(F.col("dataset").isin(list(tables)))
    if dates is not None:
        log = log.where(F.col(PARTITION_COLUMN).isin(list(dates)))
    newest = log.groupBy("dataset", PARTITION_COLUMN).agg(F.max("run").alias("run")).collect()
    names = {table: create_table(spark, lake_root, table, database) for table in tables}
    for table, date, run in newest:
        partition = f"PARTITION ({PARTITION_COLUMN} = DATE'{date.isoformat()}')"
        place = f"LOCATION '{landing_path(lake_root, table, run, date)}'"
        spark.sql(f"ALTER TABLE {names[table]} ADD IF NOT EXISTS {partition} {place}")
        spark.sql(f"ALTER TABLE {names[table]} {partition} SET {place}")
    for name in names.values():
        spark.catalog.refreshTable(name)


def land_envelopes(spark: SparkSession, envelopes: DataFrame, lake_root: str, table: str,
                   extract_date: dt.date, database: str = DEFAULT_DATABASE) -> str:
    """Land one date of envelopes; the qualified table name."""
    run = LandingRun(spark, lake_root, extract_date, database)
    run.write(envelopes, table)
    run.publish()
    return f"{database}.{table}"


def land_snapshot(spark: SparkSession, source: DataFrame, lake_root: str, table: str,
                  extract_date: dt.date, database: str = DEFAULT_DATABASE) -> str:
    """Land a full copy of ``source`` (every row, repeats kept) as JSON
    envelopes under ``extract_date``."""
    return land_envelopes(spark, to_envelope(source), lake_root, table, extract_date, database)


def read_partition(spark: SparkSession, table_name: str, extract_date: dt.date) -> DataFrame:
    """The rows of one landed date; the date filter prunes to one folder."""
    return spark.table(table_name).where(F.col(PARTITION_COLUMN) == F.lit(extract_date))


def discover_partitions(spark: SparkSession, table_name: str) -> None:
    """Register what is in storage but not yet in the catalog: complete landings,
    and ``extract_date=...`` folders that others put under the table's own."""
    place = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}").where("col_name = 'Location'").first()["data_type"]
    lake_root, table = place.rstrip("/").rsplit("/", 1)
    spark.catalog.recoverPartitions(table_name)
    if not landings(spark, lake_root).where(F.col("dataset") == table).isEmpty():
        switch_partitions(spark, lake_root, [table], database=table_name.rsplit(".", 1)[0])
    spark.catalog.refreshTable(table_name)


def check_targets(names: Sequence[str]) -> None:
    """Reject a dataset list naming a target twice (case-insensitive) or a
    target that is not a plain identifier."""
    seen: set[str] = set()
    for name in names:
        check_identifier(name)
        if name.lower() in seen:
            raise ValueError(f"dataset {name!r} is listed twice")
        seen.add(name.lower())


def land_many(spark: SparkSession, sources: Mapping[str, DataFrame], names: Sequence[str], lake_root: str,
              extract_date: dt.date, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Land several source tables under one date, each into its own snapshot
    table named after it, and return (dataset, rows_landed, extract_date) per
    dataset.

    The list is validated before anything is written: a repeated target or a
    name that is not a plain identifier is rejected.  All tables are published
    together, so a failing dataset leaves every one of them as it was.
    """
    check_targets(names)
    run = LandingRun(spark, lake_root, extract_date, database)
    for name in names:
        run.write(to_envelope(sources[name]), name)
    return run.publish()


def daily_label_today(now: dt.datetime | None = None) -> dt.date:
    """Today's daily label: the UTC clock plus 7 hours."""
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return (now + dt.timedelta(hours=7)).date()


def write_dated(df: DataFrame, table_root: str, dates: DataFrame | None = None) -> None:
    """Write rows partitioned by ``extract_date``, replacing only the dates
    present in ``df`` (dynamic partition overwrite) or in ``dates``, the dates
    that the run worked on; other dates stay.  A date without rows is left as
    an empty partition."""
    emptied = []
    if dates is not None:
        try:
            stored = df.sparkSession.read.parquet(table_root).select(PARTITION_COLUMN).distinct()
            emptied = (stored.join(dates.select(PARTITION_COLUMN), PARTITION_COLUMN, "left_semi")
                       .join(df.select(PARTITION_COLUMN), PARTITION_COLUMN, "left_anti").collect())
        except AnalysisException as exc:
            if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise            # else nothing is stored yet
    # dealt to tasks by date, else every task writes a file for every date
    (df.hint("rebalance", PARTITION_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy(PARTITION_COLUMN).parquet(table_root))
    for row in emptied:          # one per date that lost every row
        df.drop(PARTITION_COLUMN).limit(0).write.mode("overwrite").parquet(f"{table_root}/{PARTITION_COLUMN}={row[0]}")


def register_dated_table(spark: SparkSession, table_root: str, table: str, columns_ddl: str,
                         database: str = DEFAULT_DATABASE) -> str:
    """Create a table partitioned by ``extract_date`` over ``table_root`` if
    missing, register every date folder found in storage and refresh."""
    check_identifier(database)
    check_identifier(table)
    name = f"{database}.{table}"
    ensure_database(spark, database, table_root)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}, {PARTITION_COLUMN} DATE) "
              f"USING parquet PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{table_root}'")
    discover_partitions(spark, name)
    return name


def table_exists(spark: SparkSession, table: str, database: str = DEFAULT_DATABASE) -> bool:
    """Whether ``database.table`` is registered in the catalog."""
    return spark.catalog.tableExists(f"{check_identifier(database)}.{check_identifier(table)}")


def partition_exists(spark: SparkSession, table: str, extract_date: dt.date,
                     database: str = DEFAULT_DATABASE) -> bool:
    """Whether the date's partition of ``database.table`` is registered."""
    if not table_exists(spark, table, database):
        return False
    rows = spark.sql(f"SHOW PARTITIONS {database}.{table} "
                     f"PARTITION ({PARTITION_COLUMN} = DATE'{extract_date.isoformat()}')")
    return not rows.isEmpty()
