"""Snapshot read-back and change tracking: reference SQL where it is plain,
and a brute-force Python recomputation for the cross-date plans."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F
import pytest

from fieldlake.plans import snapshots as sn
from fieldlake.sources.tables import read_tables

from .compare import assert_same, duck

CASES = [
    (lambda t: sn.read_snapshot_partition(t, sn.latest_date(t["order_snapshot"])), sn.READ_SNAPSHOT_PARTITION_SQL),
    (sn.snapshot_status_durations, sn.SNAPSHOT_STATUS_DURATIONS_SQL),
    (sn.snapshot_partition_counts, sn.SNAPSHOT_PARTITION_COUNTS_SQL),
    (sn.snapshot_key_inventory, sn.SNAPSHOT_KEY_INVENTORY_SQL),
    (sn.order_state_history, sn.ORDER_STATE_HISTORY_SQL),
    (sn.snapshot_current_state, sn.SNAPSHOT_CURRENT_STATE_SQL),
    (sn.snapshot_daily_changes, sn.SNAPSHOT_DAILY_CHANGES_SQL),
]
IDS = ["read_partition", "status_durations", "partition_counts", "key_inventory", "state_history",
       "current_state", "daily_changes"]


@pytest.mark.parametrize("plan,sql", CASES, ids=IDS)
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_sql(spark, request, which, plan, sql):
    root = request.getfixturevalue(which)
    assert_same(plan(read_tables(spark, root)), duck(root), sql)


def _objects(root):
    """(date, id) -> decoded dict, one per identical text; brute force."""
    df = pd.read_parquet(f"{root}/order_snapshot.parquet")
    out = defaultdict(dict)
    for date, text in set(zip(df.extract_date, df.json_field)):
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        if not isinstance(obj, dict) or obj.get("id") is None:
            continue
        key = (date, int(obj["id"]))
        # Differing rows of one id and date: keep the greatest text.
        if key not in out or text > out[key][0]:
            out[key] = (text, obj)
    dates = sorted(set(df.extract_date))
    return {k: v[1] for k, v in out.items()}, dates


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_daily_changes_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    objs, dates = _objects(root)
    want = set()
    for p, d in zip(dates, dates[1:]):
        ids_p = {i for (day, i) in objs if day == p}
        ids_d = {i for (day, i) in objs if day == d}
        for i in ids_d - ids_p:
            want.add((d, i, "insert"))
        for i in ids_p - ids_d:
            want.add((d, i, "delete"))
        for i in ids_p & ids_d:
            a, b = objs[(p, i)], objs[(d, i)]
            if any(a[k] != b[k] for k in a.keys() & b.keys()):
                want.add((d, i, "update"))
    got = {(r.extract_date, r.id, r.change) for r in sn.snapshot_daily_changes(read_tables(spark, root)).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_history_and_current_state_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    objs, dates = _objects(root)
    index = {d: n for n, d in enumerate(dates)}
    by_id = defaultdict(list)
    for (day, i), obj in objs.items():
        by_id[i].append((index[day], obj.get("status")))
    want_hist = set()
    want_state = {}
    for i, seen in by_id.items():
        seen.sort()
        start = prev = seen[0]
        for cur in seen[1:] + [None]:
            if cur is None or cur[0] != prev[0] + 1 or cur[1] != prev[1]:
                want_hist.add((i, start[1], dates[start[0]], dates[prev[0]], prev[0] == len(dates) - 1))
                start = cur
            prev = cur
        last = seen[-1][0]
        want_state[i] = (dates[last], last == len(dates) - 1, objs[(dates[last], i)].get("code"))
    t = read_tables(spark, root)
    got_hist = {(r.id, r.status, r.valid_from, r.valid_to, r.current)
                for r in sn.order_state_history(t).collect()}
    assert got_hist == want_hist
    got_state = {r.id: (r.last_seen, r.present, r.code) for r in sn.snapshot_current_state(t).collect()}
    assert got_state == want_state


def test_incremental_history_equals_batch(spark, odd_root, scratch):
    import tempfile
    from pyspark.sql import functions as F
    t = read_tables(spark, odd_root)
    snap = t["order_snapshot"]
    dates = sorted(r.extract_date for r in snap.select("extract_date").distinct().collect())
    path = tempfile.mkdtemp(prefix="history-", dir=scratch)
    for cut in (dates[2], dates[5], dates[5], dates[-1]):
        sn.merge_state_history(spark, snap.where(F.col("extract_date") <= cut), path)
    got = sn.read_history(spark, path)
    want = sn.order_state_history(t)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    again = sn.merge_state_history(spark, snap, path)
    assert again.exceptAll(want).isEmpty() and want.exceptAll(again).isEmpty()


def test_change_log_and_partition_discovery(spark, small_root, scratch):
    import datetime as dt
    import tempfile
    from fieldlake.lake import snapshots as lake
    t = read_tables(spark, small_root)
    changes = sn.snapshot_daily_changes(t)
    path = tempfile.mkdtemp(prefix="changes-", dir=scratch)
    sn.write_change_log(changes, path)
    first = changes.select("extract_date").distinct().orderBy("extract_date").first()[0]
    sn.write_change_log(changes.where(f"extract_date = DATE'{first}'"), path)
    stored = spark.read.parquet(path).select(*changes.columns)
    assert stored.exceptAll(changes).isEmpty() and changes.exceptAll(stored).isEmpty()
    lake_dir = tempfile.mkdtemp(prefix="lake-", dir=scratch)
    src = spark.range(3).select(F.to_json(F.struct("id")).alias("json_field"))
    name = lake.land_envelopes(spark, src, lake_dir, "discover", dt.date(2026, 1, 1))
    src.write.parquet(f"{lake_dir}/discover/extract_date=2026-01-02")
    counts = {r.extract_date: r.rows for r in sn.snapshot_partition_counts_of_table(spark, name).collect()}
    assert counts == {dt.date(2026, 1, 1): 3, dt.date(2026, 1, 2): 3}


def test_key_inventory_counts_a_row_once_per_key(spark):
    # Made-up envelopes: one repeats a key, one is not an object.
    snap = spark.createDataFrame([('{"id": 1, "id": null, "code": null}', dt_date()), ('{"id": 2}', dt_date()),
                                  ("[1]", dt_date())], "json_field string, extract_date date")
    got = {(r.key_name, r.rows_with_key, r.non_null_rows)
           for r in sn.snapshot_key_inventory({"order_snapshot": snap}).collect()}
    assert got == {("id", 2, 2), ("code", 1, 0)}


def dt_date():
    import datetime as dt
    return dt.date(2026, 6, 1)


def test_rejects_and_current_state_storage(spark, odd_root, scratch):
    import tempfile
    t = read_tables(spark, odd_root)
    snap = t["order_snapshot"]
    rejects = {r.extract_date: r.rejected_rows for r in sn.count_rejects(snap).collect()}
    counts = {r.extract_date: r.rejected_rows for r in sn.snapshot_partition_counts(t).collect() if r.rejected_rows}
    assert rejects == counts
    path = tempfile.mkdtemp(prefix="state-", dir=scratch) + "/current"
    state = sn.snapshot_current_state(t)
    sn.write_current_state(state, path)
    sn.write_current_state(sn.snapshot_current_state(t), path)
    stored = spark.read.parquet(path)
    assert stored.exceptAll(state).isEmpty() and state.exceptAll(stored).isEmpty()


def test_changes_one_date_at_a_time(spark, odd_root, scratch):
    import tempfile
    t = read_tables(spark, odd_root)
    dates = sorted(r.extract_date for r in t["order_snapshot"].select("extract_date").distinct().collect())
    path = tempfile.mkdtemp(prefix="changelog-", dir=scratch) + "/log"
    for d in dates + dates[-2:]:
        sn.append_changes(t, d, path)
    full = sn.snapshot_daily_changes(t)
    stored = spark.read.parquet(path).select(*full.columns)
    assert stored.exceptAll(full).isEmpty() and full.exceptAll(stored).isEmpty()


def test_incremental_current_state_equals_batch(spark, odd_root, scratch):
    import tempfile
    t = read_tables(spark, odd_root)
    snap = t["order_snapshot"]
    dates = sorted(r.extract_date for r in snap.select("extract_date").distinct().collect())
    path = tempfile.mkdtemp(prefix="state-", dir=scratch)
    for cut in (dates[3], dates[3], dates[8], dates[-1]):
        sn.merge_current_state(spark, snap.where(F.col("extract_date") <= cut), path)
    got = sn.read_current_state(spark, path).select(*sn.snapshot_current_state(t).columns)
    want = sn.snapshot_current_state(t)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def _landed(spark, rows):
    return spark.createDataFrame([(dt.date(2024, 1, d), t) for d, t in rows], "extract_date date, json_field string")


def test_history_survives_a_date_of_rejects_and_null_status(spark, tmp_path):
    first = [(1, '{"id": 1, "status": null}'), (1, '{"id": 2, "status": 0}')]
    second = [*first, (2, '{"id": 1, "status": null}'), (2, '{"id": 2, "status": 1}')]
    third = [*second, (3, "broken")]
    path = str(tmp_path / "history")
    for rows in (first, second, third, third):
        got = sn.merge_state_history(spark, _landed(spark, rows), path)
        want = sn.order_state_history({"order_snapshot": _landed(spark, rows)})
        assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))


def test_merges_follow_late_changed_and_removed_dates(spark, tmp_path):
    a, b = '{"id": 1, "status": 0}', '{"id": 1, "status": 1}'
    other = '{"id": 2, "status": 5}'
    tables = [[(1, a), (3, a)], [(1, a), (3, a), (5, b)],
              [(1, a), (2, other), (3, a), (5, b)],       # an older date lands late
              [(1, a), (2, other), (3, b), (5, b)],       # a merged date is landed again with other rows
              [(1, a), (2, other), (3, b)],               # the newest date is gone
              [(1, a), (3, a)]]                           # as at first
    for merge, read, plan in ((sn.merge_state_history, sn.read_history, sn.order_state_history),
                              (sn.merge_current_state, sn.read_current_state, sn.snapshot_current_state),
                              (sn.merge_changes, sn.read_history, sn.snapshot_daily_changes)):
        path = str(tmp_path / plan.__name__)
        for rows in tables:
            snap = _landed(spark, rows)
            want = plan({"order_snapshot": snap})
            for got in (merge(spark, snap, path), read(spark, path)):
                assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))


def test_changes_compare_kind_and_exact_value(spark, tmp_path):
    before = ['{"id": 1, "a": "0012"}', '{"id": 2, "a": "3"}', '{"id": 3, "a": 9007199254740993}', '{"id": 4, "a": 3.0}',
              '{"id": 5, "a": 1e2}', '{"id": 6, "a": 0.10}', '{"id": 7, "a": 1e-20}', '{"id": 8, "a": [1]}']
    after = ['{"id": 1, "a": "12"}', '{"id": 2, "a": 3}', '{"id": 3, "a": 9007199254740992}', '{"id": 4, "a": 3}',
             '{"id": 5, "a": 100}', '{"id": 6, "a": 1E-1}', '{"id": 7, "a": 2e-20}', '{"id": 8, "a": [1]}']
    t = {"order_snapshot": _landed(spark, [(1, x) for x in before] + [(2, x) for x in after])}
    assert sorted((r.id, r.change) for r in sn.snapshot_daily_changes(t).collect()) == [
        (1, "update"), (2, "update"), (3, "update"), (7, "update")]
    path = str(tmp_path / "log")
    sn.append_changes(t, dt.date(2024, 1, 2), path)
    assert spark.read.parquet(path).count() == 4
    same = {"order_snapshot": _landed(spark, [(1, x) for x in before] + [(2, x) for x in before])}
    sn.append_changes(same, dt.date(2024, 1, 2), path)
    assert spark.read.parquet(path + "/extract_date=2024-01-02").count() == 0


def test_only_json_objects_are_accepted(spark):
    texts = ["{'id': 1}", '{"id": 2} junk', '{"id": 3}', "[1]", "", '{"id": 4}, {"id": 5}',
             '{"id": 6}] junk', '{"id": 7}] {"id": 8}', '{"id": 9}, {}] [', "null", '"a"', '{"id": 10}}', ' [{"id": 11}] ']
    rows = sn.distinct_decoded(_landed(spark, [(1, x) for x in texts]))
    assert [r.id for r in rows.collect()] == [3]


def test_rejects_are_counted_by_date(spark, odd_root):
    t = read_tables(spark, odd_root)
    want = t["order_snapshot"].agg(F.max("extract_date")).first()[0]
    assert {r.extract_date for r in sn.run_read_snapshot_partition(spark, odd_root).collect()} == {want}
    stored = spark.read.parquet(sn.maintained_path(spark, "rejects", odd_root)).where(F.col("extract_date") == want)
    assert stored.drop("extract_date").collect() == sn.count_rejects(t["order_snapshot"]).where(
        F.col("extract_date") == want).select("rejected_rows").collect()


def test_jobs_keep_their_tables(spark, small_root):
    for name, job, plan in (("current_state", sn.run_snapshot_current_state, sn.snapshot_current_state),
                            ("change_log", sn.run_snapshot_daily_changes, sn.snapshot_daily_changes),
                            ("state_history", sn.run_order_state_history, sn.order_state_history)):
        want = sorted(plan(read_tables(spark, small_root)).collect(), key=str)
        for _ in range(2):
            assert sorted(job(spark, small_root).collect(), key=str) == want
        assert spark.read.parquet(sn.maintained_path(spark, name, small_root)).count() == len(want)
