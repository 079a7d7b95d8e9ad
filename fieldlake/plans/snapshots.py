"""Reading landed snapshot tables back and tracking change across dates.

A snapshot table holds one full copy of a source per ``extract_date``, each
row a JSON envelope.  These plans decode envelopes with a fixed schema and
compare dates: current state, daily change log, status history, key drift
and partition inventory.  Identical repeated rows of one date count once;
rows that are not JSON objects are rejected (counted, never decoded).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.envelope import is_json_object, json_object_map, json_object_values
from ..lake.snapshots import write_dated
from ..session import lake_root
from ..sources.tables import read_tables

Tables = Mapping[str, DataFrame]

# Decoded work-order snapshot columns and their types.
ORDER_FIELDS = [
    ("id", "bigint"), ("code", "string"), ("status", "int"), ("opening_date", "timestamp_ntz"),
    ("closing_date", "timestamp_ntz"), ("type_work_order_id", "bigint"), ("project_id", "bigint"),
    ("culture_id", "bigint"), ("team_id", "bigint"), ("observation", "string"),
]
STATE_FIELDS = [name for name, _ in ORDER_FIELDS if name != "observation"]

_INTEGRAL = {"bigint", "int"}


def _raw_schema() -> str:
    # Numbers are read as decimals first so that 3.0 decodes to the integer 3.
    parts = []
    for name, dtype in ORDER_FIELDS:
        parts.append(f"{name} {'decimal(38,6)' if dtype in _INTEGRAL else 'string'}")
    return ", ".join(parts)


def _typed(raw: Column, dtype: str) -> Column:
    if dtype in _INTEGRAL:
        return F.when(raw == F.floor(raw), raw.try_cast(dtype))
    if dtype == "timestamp_ntz":
        return raw.try_cast("timestamp_ntz")
    return raw


def decode_orders(snapshot: DataFrame) -> DataFrame:
    """Rows that are JSON objects, decoded to typed columns; absent keys and
    JSON nulls give NULL.  Keeps ``extract_date`` and ``json_field``."""
    rows = snapshot.where(is_json_object(F.col("json_field")))
    parsed = rows.withColumn("_p", F.from_json("json_field", _raw_schema()))
    return parsed.select(*[_typed(F.col(f"_p.{n}"), t).alias(n) for n, t in ORDER_FIELDS],
                         "extract_date", "json_field")


def distinct_decoded(snapshot: DataFrame) -> DataFrame:
    """Decoded rows with identical repeats (same text, same date) counted
    once, and rows without an id left out."""
    return decode_orders(snapshot.dropDuplicates(["extract_date", "json_field"])).where(F.col("id").isNotNull())


def read_snapshot_partition(t: Tables, extract_date) -> DataFrame:
    """One landed date decoded into typed columns; repeated rows stay."""
    d = extract_date if isinstance(extract_date, Column) else F.lit(extract_date)
    part = t["order_snapshot"].where(F.col("extract_date") == d)
    return decode_orders(part).select(*[n for n, _ in ORDER_FIELDS], "extract_date")


def count_rejects(snapshot: DataFrame) -> DataFrame:
    """Rows per date whose envelope is not a JSON object."""
    return (snapshot.where(~is_json_object(F.col("json_field")))
            .groupBy("extract_date").agg(F.count(F.lit(1)).alias("rejected_rows")))


def latest_date(snapshot: DataFrame) -> Column:
    return snapshot.select(F.max("extract_date")).scalar()


def snapshot_current_state(t: Tables) -> DataFrame:
    """The latest landed values of every order, the date it was last seen
    and whether it is present on the table's latest date.

    One aggregation per id picks the row of its latest date (ties on that
    date broken by the envelope text), so no window sorts all history.
    """
    snap = t["order_snapshot"]
    rows = distinct_decoded(snap)
    latest = (rows.groupBy("id")
              .agg(F.max_by(F.struct(*STATE_FIELDS), F.struct("extract_date", "json_field")).alias("s"),
                   F.max("extract_date").alias("last_seen")))
    return latest.select(*[F.col(f"s.{n}").alias(n) for n in STATE_FIELDS], "last_seen",
                         (F.col("last_seen") == latest_date(snap)).alias("present"))


def _date_sequence(snapshot: DataFrame) -> DataFrame:
    """Distinct landed dates with their position and the previous date.

    The window runs over the distinct dates only (one row per landed day),
    never over snapshot rows.
    """
    w = Window.orderBy("extract_date")
    return (snapshot.select("extract_date").distinct()
            .select("extract_date", F.row_number().over(w).alias("date_index"),
                    F.lag("extract_date").over(w).alias("previous_date"),
                    F.lead("extract_date").over(w).alias("next_date")))


def _one_row_per_id_and_date(rows: DataFrame) -> DataFrame:
    """If an id has differing rows on one date, keep one (the greatest text)."""
    return (rows.groupBy("id", "extract_date")
            .agg(F.max_by(F.struct(*[c for c in rows.columns if c not in ("id", "extract_date")]),
                          F.col("json_field")).alias("r"))
            .select("id", "extract_date", "r.*"))


def json_values_equal(a: Column, b: Column) -> Column:
    """Equality of two values of ``json_object_values``: same kind and same
    exact value (3.0 equals 3, "3" does not)."""
    return (a["kind"] == b["kind"]) & a["value"].eqNullSafe(b["value"])


def snapshot_daily_changes(t: Tables) -> DataFrame:
    """Inserts, updates and deletes of orders between consecutive dates.

    Each date's rows meet the previous date's rows, shifted forward one
    position in the date list, in a single full outer join on (id, date).
    An update needs a key present on both sides with a different value.
    """
    snap = t["order_snapshot"]
    dates = _date_sequence(snap)
    rows = _one_row_per_id_and_date(distinct_decoded(snap).select(
        "id", "extract_date", "json_field", json_object_values(F.col("json_field")).alias("m")))
    cur = rows.join(dates.select("extract_date", "previous_date"), "extract_date").select(
        "id", "extract_date", "previous_date", F.col("m").alias("m_now"))
    prev = (rows.join(dates.select(F.col("extract_date").alias("_d"), "next_date"),
                      rows.extract_date == F.col("_d"))
            .where(F.col("next_date").isNotNull())
            .select("id", F.col("next_date").alias("extract_date"), F.col("m").alias("m_before")))
    both = cur.join(prev, ["id", "extract_date"], "full_outer")
    common = F.array_intersect(F.map_keys("m_now"), F.map_keys("m_before"))
    changed = F.exists(common, lambda k: ~json_values_equal(F.try_element_at("m_now", k),
                                                            F.try_element_at("m_before", k)))
    change = (F.when(F.col("m_before").isNull() & F.col("previous_date").isNotNull(), F.lit("insert"))
              .when(F.col("m_now").isNull(), F.lit("delete"))
              .when(F.col("m_before").isNotNull() & changed, F.lit("update")))
    return (both.select("extract_date", "id", change.alias("change"))
            .where(F.col("change").isNotNull()))


def snapshot_changes_on(t: Tables, extract_date) -> DataFrame:
    """The change-log rows of one landed date: the same answer as
    ``snapshot_daily_changes`` restricted to that date, reading only that
    date and the date landed just before it (both filters reach the
    partition column, so a dated lake table prunes every other folder)."""
    snap = t["order_snapshot"]
    d = extract_date if isinstance(extract_date, Column) else F.lit(extract_date)
    previous = snap.where(F.col("extract_date") < d).select(F.max("extract_date")).scalar()
    pair = snap.where((F.col("extract_date") == d) | (F.col("extract_date") == previous))
    return snapshot_daily_changes({"order_snapshot": pair}).where(F.col("extract_date") == d)


def append_changes(t: Tables, extract_date, path: str) -> None:
    """Compute one date's changes and store them in the change-log table,
    replacing whatever that date held, also when there are none now."""
    changes = snapshot_changes_on(t, extract_date).drop("extract_date")
    changes.write.mode("overwrite").parquet(f"{path}/extract_date={extract_date}")


def order_state_history(t: Tables) -> DataFrame:
    """One validity interval per order and run of equal status over
    adjacent landed dates; a date on which the order is absent ends a run.

    Gaps and islands: within (id, status) the position in the date list
    minus the row number is constant along a run of adjacent dates.
    """
    snap = t["order_snapshot"]
    dates = _date_sequence(snap).select("extract_date", "date_index")
    rows = (_one_row_per_id_and_date(distinct_decoded(snap).select("id", "extract_date", "status", "json_field"))
            .join(dates, "extract_date"))
    w = Window.partitionBy("id", "status").orderBy("date_index")
    runs = rows.withColumn("_run", F.col("date_index") - F.row_number().over(w))
    out = (runs.groupBy("id", "status", "_run")
           .agg(F.min("extract_date").alias("valid_from"), F.max("extract_date").alias("valid_to")))
    return out.select("id", "status", "valid_from", "valid_to",
                      (F.col("valid_to") == latest_date(snap)).alias("current"))


def snapshot_key_inventory(t: Tables) -> DataFrame:
    """Top-level JSON keys per landed date: rows having the key and rows
    where its value is not null.  Repeated rows count every time; a key
    written twice inside one object counts once for that row."""
    m = json_object_map(F.col("json_field"))
    keyed = t["order_snapshot"].select(
        "extract_date",
        F.array_distinct(F.map_keys(m)).alias("_keys"),
        F.array_distinct(F.map_keys(F.map_filter(m, lambda k, v: v.isNotNull()))).alias("_filled"))
    pairs = keyed.select("extract_date", "_filled", F.explode("_keys").alias("key_name"))
    return (pairs.groupBy("extract_date", "key_name")
            .agg(F.count(F.lit(1)).alias("rows_with_key"),
                 F.count(F.when(F.array_contains("_filled", F.col("key_name")), 1)).alias("non_null_rows")))


def snapshot_partition_counts(t: Tables) -> DataFrame:
    """Per landed date: rows, distinct envelope texts, rejected rows and
    distinct decoded ids."""
    snap = t["order_snapshot"]
    ok = is_json_object(F.col("json_field"))
    ids = F.when(ok, F.from_json("json_field", "id decimal(38,6)")["id"])
    return (snap.groupBy("extract_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("json_field").alias("distinct_rows"),
                 F.count(F.when(~ok, 1)).alias("rejected_rows"),
                 F.countDistinct(F.when(ids == F.floor(ids), ids.try_cast("bigint"))).alias("distinct_ids")))


def snapshot_status_durations(t: Tables) -> DataFrame:
    """Days each order spent in each status, with first and last day."""
    rows = distinct_decoded(t["order_snapshot"]).select("id", "status", "extract_date")
    return (rows.groupBy("id", "status")
            .agg(F.countDistinct("extract_date").alias("days"), F.min("extract_date").alias("first_day"),
                 F.max("extract_date").alias("last_day")))


# --- maintained tables -------------------------------------------------------

def write_current_state(state: DataFrame, path: str) -> None:
    """Store the current-state table.  The state is a function of all
    landed dates, so rewriting it from the same dates changes nothing."""
    state.write.mode("overwrite").parquet(path)


def write_change_log(changes: DataFrame, path: str) -> None:
    """Store the change log partitioned by date; recomputing a date
    replaces only that date's changes."""
    (changes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("extract_date").parquet(path))


# --- reference SQL -----------------------------------------------------------

IS_OBJECT_SQL = "(CASE WHEN json_valid({c}) THEN json_type({c}) = 'OBJECT' ELSE false END)"

_DECODE_SQL = """SELECT
  {ints}
  json_extract_string(j, '$.code') AS code,
  TRY_CAST(json_extract_string(j, '$.opening_date') AS TIMESTAMP) AS opening_date,
  TRY_CAST(json_extract_string(j, '$.closing_date') AS TIMESTAMP) AS closing_date,
  json_extract_string(j, '$.observation') AS observation,
  extract_date, json_field
FROM (SELECT extract_date, json_field, CASE WHEN {is_object} THEN json_field END AS j FROM order_snapshot) s
WHERE j IS NOT NULL""".format(is_object=IS_OBJECT_SQL.format(c="json_field"), ints="".join(
    f"CAST(CASE WHEN TRY_CAST(json_extract_string(j, '$.{n}') AS DECIMAL(38,6)) % 1 = 0 "
    f"THEN TRY_CAST(json_extract_string(j, '$.{n}') AS DECIMAL(38,6)) END AS {t}) AS {n},\n  "
    for n, t in (("id", "BIGINT"), ("status", "INTEGER"), ("type_work_order_id", "BIGINT"),
                 ("project_id", "BIGINT"), ("culture_id", "BIGINT"), ("team_id", "BIGINT"))))

READ_SNAPSHOT_PARTITION_SQL = f"""SELECT id, code, status, opening_date, closing_date, type_work_order_id,
  project_id, culture_id, team_id, observation, extract_date
FROM ({_DECODE_SQL}) d WHERE extract_date = (SELECT max(extract_date) FROM order_snapshot)"""

SNAPSHOT_STATUS_DURATIONS_SQL = f"""SELECT id, status, count(DISTINCT extract_date) AS days,
  min(extract_date) AS first_day, max(extract_date) AS last_day
FROM ({_DECODE_SQL}) d WHERE id IS NOT NULL GROUP BY id, status"""

SNAPSHOT_PARTITION_COUNTS_SQL = f"""SELECT s.extract_date, count(*) AS rows, count(DISTINCT s.json_field) AS distinct_rows,
  count(*) FILTER (WHERE NOT {IS_OBJECT_SQL.format(c="s.json_field")}) AS rejected_rows,
  (SELECT count(DISTINCT d.id) FROM ({_DECODE_SQL}) d WHERE d.extract_date = s.extract_date) AS distinct_ids
FROM order_snapshot s GROUP BY s.extract_date"""

SNAPSHOT_KEY_INVENTORY_SQL = f"""WITH o AS (SELECT extract_date, json_field FROM order_snapshot
           WHERE {IS_OBJECT_SQL.format(c="json_field")}),
k AS (SELECT extract_date, json_field, unnest(json_keys(json_field)) AS key_name
      FROM (SELECT extract_date, CASE WHEN {IS_OBJECT_SQL.format(c="json_field")} THEN json_field END AS json_field
            FROM o) x WHERE json_field IS NOT NULL)
SELECT extract_date, key_name, count(*) AS rows_with_key,
  count(*) FILTER (WHERE json_type(json_field, '$."' || key_name || '"') <> 'NULL') AS non_null_rows
FROM k GROUP BY 1, 2"""


# --- jobs --------------------------------------------------------------------

def run_read_snapshot_partition(spark: SparkSession, root: str) -> DataFrame:
    """Decode the latest date; the number of its rejected rows goes to a table of
    rejects by date."""
    t = read_tables(spark, root)
    latest = t["order_snapshot"].where(F.col("extract_date") == latest_date(t["order_snapshot"]))
    write_dated(count_rejects(latest), maintained_path(spark, "rejects", root), latest.select("extract_date").distinct())
    return read_snapshot_partition({"order_snapshot": latest}, latest_date(latest))


def maintained_path(spark: SparkSession, name: str, root: str) -> str:
    """Where the table ``name`` kept up from the snapshots of ``root`` lives."""
    return f"{lake_root(spark)}/maintained/{name}-{hashlib.sha1(root.encode()).hexdigest()[:10]}"


def run_snapshot_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Fold dates landed or changed since the last run into the current-state table and return it."""
    t = read_tables(spark, root)
    state = merge_current_state(spark, t["order_snapshot"], maintained_path(spark, "current_state", root))
    return snapshot_current_state(t) if state is None else state       # None: no date is landed


def run_snapshot_daily_changes(spark: SparkSession, root: str) -> DataFrame:
    """Add the changes of new or changed dates to the change-log table and return it."""
    t = read_tables(spark, root)
    log = merge_changes(spark, t["order_snapshot"], maintained_path(spark, "change_log", root))
    return snapshot_daily_changes(t) if log is None else log           # None: no date is landed


def run_order_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge dates landed or changed since the last run into the history table and return it."""
    t = read_tables(spark, root)
    history = merge_state_history(spark, t["order_snapshot"], maintained_path(spark, "state_history", root))
    return order_state_history(t) if history is None else history      # None: no date is landed


def run_snapshot_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_key_inventory(read_tables(spark, root))


def run_snapshot_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_partition_counts(read_tables(spark, root))


def run_snapshot_status_durations(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_status_durations(read_tables(spark, root))


# --- incremental history -----------------------------------------------------

HISTORY_VERSION = "merged_through"
_VERSION_NAME = re.compile(r"\d{8}_.+_[0-9a-f]{40}")


def _versions(spark: SparkSession, path: str) -> list[str]:
    """The ``merged_through=<number>_<date>_<digest>`` folders of a maintained
    table, oldest first, from the file listing (no job runs)."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return []        # nothing written yet
    names = {part.split("=", 1)[1] for f in files for part in f.split("/") if part.startswith(f"{HISTORY_VERSION}=")}
    return sorted(n for n in names if _VERSION_NAME.fullmatch(n))


def _read_version(spark: SparkSession, path: str, version: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{HISTORY_VERSION}={version}")


def _landed_states(snapshot: DataFrame) -> list[tuple[dt.date, str]]:
    """Every landed date, oldest first, with a digest of the row counts and
    checksums of all dates up to it.  One row per date reaches the driver."""
    checksum = F.sum(F.xxhash64("json_field").cast("decimal(38,0)"))
    dates = snapshot.groupBy("extract_date").agg(F.count(F.lit(1)).alias("n"), checksum.alias("checksum")).collect()
    digest, states = hashlib.sha1(), []
    for r in sorted(dates, key=lambda r: (r.extract_date is not None, r.extract_date)):
        digest.update(f"{r.extract_date} {r.n} {r.checksum}\n".encode())
        if r.extract_date is not None:
            states.append((r.extract_date, digest.hexdigest()))
    return states


def _merge_version(spark: SparkSession, snapshot: DataFrame, path: str,
                   merge: Callable[[DataFrame, DataFrame | None, dt.date | None, dt.date], DataFrame]) -> DataFrame | None:
    """Bring a maintained table up to date with ``snapshot`` and return it, or
    None when no date is landed.

    A version is named by its last date and a digest of all dates merged into
    it, so it is built on only while each of them still holds the same rows.
    ``merge(new dates, version, its last date, newest date)`` starts from the
    last such version, or from nothing.
    """
    names = [(date, f"{date.isoformat()}_{digest}") for date, digest in _landed_states(snapshot)]
    if not names:
        return None
    versions = _versions(spark, path)
    newest, name = names[-1]
    if versions and versions[-1].endswith(name):
        return _read_version(spark, path, versions[-1])
    stored = {v.split("_", 1)[1]: v for v in versions}
    last, base = next(((date, stored[n]) for date, n in reversed(names[:-1]) if n in stored), (None, None))
    fresh = snapshot if last is None else snapshot.where(F.col("extract_date") > F.lit(last))
    out = merge(fresh, None if base is None else _read_version(spark, path, base), last, newest)
    version = f"{int(versions[-1][:8]) + 1 if versions else 1:08d}_{name}"
    out.write.mode("overwrite").parquet(f"{path}/{HISTORY_VERSION}={version}")
    return _read_version(spark, path, version)


def read_history(spark: SparkSession, history_path: str) -> DataFrame | None:
    """The latest version of a status-history table, or None."""
    versions = _versions(spark, history_path)
    return _read_version(spark, history_path, versions[-1]) if versions else None


def merge_state_history(spark: SparkSession, snapshot: DataFrame, history_path: str) -> DataFrame | None:
    """Bring the status-history table up to date with all dates of
    ``snapshot`` and return the new history (None: no date is landed).

    Every date is counted and checksummed; only dates from the first one that
    is new, changed or gone, or from the last version before it, are decoded
    and merged.  Open runs (those ending on
    the date before) are carried forward with their start date; later dates
    extend them, close them, or open new runs.  Merging the same dates again
    changes nothing, and a stopped merge resumes from the last complete version.
    """
    return _merge_version(spark, snapshot, history_path, _extend_history)


def _extend_history(snap: DataFrame, history: DataFrame | None, last: dt.date | None, newest: dt.date) -> DataFrame:
    rows = (_one_row_per_id_and_date(distinct_decoded(snap).select("id", "extract_date", "status", "json_field"))
            .select("id", "status", "extract_date", F.lit(None).cast("date").alias("run_start")))
    if history is not None:
        carried = (history.where(F.col("valid_to") == F.lit(last))
                   .select("id", "status", F.col("valid_to").alias("extract_date"),
                           F.col("valid_from").alias("run_start")))
        rows = rows.unionByName(carried)
        dates = _date_sequence(snap.select("extract_date").union(
            snap.sparkSession.range(1).select(F.lit(last).alias("extract_date"))))
    else:
        dates = _date_sequence(snap)
    rows = rows.join(dates.select("extract_date", "date_index"), "extract_date")
    w = Window.partitionBy("id", "status").orderBy("date_index")
    runs = (rows.withColumn("_run", F.col("date_index") - F.row_number().over(w))
            .groupBy("id", "status", "_run")
            .agg(F.min(F.coalesce("run_start", "extract_date")).alias("valid_from"),
                 F.max("extract_date").alias("valid_to")))
    merged = runs.select("id", "status", "valid_from", "valid_to")
    if history is not None:      # open runs were carried into ``runs``, continued or not
        merged = merged.unionByName(history.where(F.col("valid_to") < F.lit(last)).select(*merged.columns))
    return merged.withColumn("current", F.col("valid_to") == F.lit(newest))


def merge_changes(spark: SparkSession, snapshot: DataFrame, log_path: str) -> DataFrame | None:
    """Bring the change-log table up to date with all dates of ``snapshot`` and
    return it (None: no date is landed).

    Changes are worked out only from the first date that is new, changed or gone
    on, each against the date landed before it.  Changes of dates that are gone
    go with them.
    """
    def extend(fresh: DataFrame, log: DataFrame | None, last: dt.date | None, newest: dt.date) -> DataFrame:
        if log is None:
            return snapshot_daily_changes({"order_snapshot": fresh})
        since = snapshot.where(F.col("extract_date") >= F.lit(last))
        return log.unionByName(snapshot_daily_changes({"order_snapshot": since}))

    return _merge_version(spark, snapshot, log_path, extend)


def snapshot_partition_counts_of_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Partition inventory of a registered snapshot table, after registering
    date folders that exist in storage but not yet in the catalog."""
    from ..lake.snapshots import discover_partitions
    discover_partitions(spark, table_name)
    return snapshot_partition_counts({"order_snapshot": spark.table(table_name)})


ORDER_STATE_HISTORY_SQL = f"""WITH r AS (
  SELECT id, extract_date, arg_max(status, json_field) AS status
  FROM (SELECT DISTINCT id, extract_date, status, json_field FROM ({_DECODE_SQL}) q WHERE id IS NOT NULL) d
  GROUP BY id, extract_date),
dates AS (SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS idx
          FROM (SELECT DISTINCT extract_date FROM order_snapshot) x),
g AS (SELECT r.id, r.status, r.extract_date,
        dates.idx - row_number() OVER (PARTITION BY r.id, r.status ORDER BY dates.idx) AS grp
      FROM r JOIN dates USING (extract_date))
SELECT id, status, min(extract_date) AS valid_from, max(extract_date) AS valid_to,
  max(extract_date) = (SELECT max(extract_date) FROM order_snapshot) AS current
FROM g GROUP BY id, status, grp"""

SNAPSHOT_CURRENT_STATE_SQL = f"""WITH d AS (SELECT DISTINCT * FROM ({_DECODE_SQL}) q WHERE id IS NOT NULL),
s AS (SELECT id, arg_max({{'code': code, 'status': status, 'opening_date': opening_date,
                          'closing_date': closing_date, 'type_work_order_id': type_work_order_id,
                          'project_id': project_id, 'culture_id': culture_id, 'team_id': team_id}},
                         CAST(extract_date AS VARCHAR) || json_field) AS v,
        max(extract_date) AS last_seen
      FROM d GROUP BY id)
SELECT id, v.code, v.status, v.opening_date, v.closing_date, v.type_work_order_id, v.project_id, v.culture_id,
  v.team_id, last_seen, last_seen = (SELECT max(extract_date) FROM order_snapshot) AS present
FROM s"""

_JSON_VALUE_EQUAL_SQL = """(CASE
  WHEN json_type({a}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type({b}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    THEN CAST({a} AS DOUBLE) = CAST({b} AS DOUBLE)
  ELSE CAST({a} AS VARCHAR) = CAST({b} AS VARCHAR) END)"""

SNAPSHOT_DAILY_CHANGES_SQL = f"""WITH d AS (
  SELECT id, extract_date, max(json_field) AS j
  FROM (SELECT DISTINCT id, extract_date, json_field FROM ({_DECODE_SQL}) q WHERE id IS NOT NULL) x
  GROUP BY id, extract_date),
dates AS (SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS prev
          FROM (SELECT DISTINCT extract_date FROM order_snapshot) x),
now_prev AS (SELECT c.id, c.extract_date, c.j AS jc, p.j AS jp
             FROM d c JOIN dates ON dates.extract_date = c.extract_date
             LEFT JOIN d p ON p.id = c.id AND p.extract_date = dates.prev
             WHERE dates.prev IS NOT NULL),
gone AS (SELECT p.id, dates.extract_date
         FROM d p JOIN dates ON dates.prev = p.extract_date
         LEFT JOIN d c ON c.id = p.id AND c.extract_date = dates.extract_date
         WHERE c.id IS NULL),
changed AS (SELECT id, extract_date FROM (
              SELECT id, extract_date, jc, jp, unnest(json_keys(jc)) AS k FROM now_prev WHERE jp IS NOT NULL) u
            WHERE list_contains(json_keys(jp), k)
              AND NOT {_JSON_VALUE_EQUAL_SQL.format(a="json_extract(jc, '$.\"' || k || '\"')",
                                                    b="json_extract(jp, '$.\"' || k || '\"')")}
            GROUP BY id, extract_date)
SELECT extract_date, id, 'insert' AS change FROM now_prev WHERE jp IS NULL
UNION ALL SELECT extract_date, id, 'delete' FROM gone
UNION ALL SELECT extract_date, id, 'update' FROM changed"""


def read_current_state(spark: SparkSession, state_path: str) -> DataFrame | None:
    """The latest version of a current-state table, or None."""
    return read_history(spark, state_path)


def merge_current_state(spark: SparkSession, snapshot: DataFrame, state_path: str) -> DataFrame | None:
    """Bring the current-state table up to date with all dates of ``snapshot``
    and return the new state (None: no date is landed).

    Every date is counted and checksummed; only dates from the first one that
    is new, changed or gone, or from the last version before it, are decoded.
    Ids seen in them take their latest row, other ids keep their stored row,
    and ``present`` is recomputed against the newest landed date.
    """
    return _merge_version(spark, snapshot, state_path, _upsert_state)


def _upsert_state(snap: DataFrame, state: DataFrame | None, last: dt.date | None, newest: dt.date) -> DataFrame:
    fresh = snapshot_current_state({"order_snapshot": snap}).drop("present")
    if state is not None:
        kept = state.drop("present").join(fresh.select("id"), "id", "left_anti")
        fresh = fresh.unionByName(kept)
    return fresh.withColumn("present", F.col("last_seen") == F.lit(newest))
