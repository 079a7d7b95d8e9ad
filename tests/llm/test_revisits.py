"""Revisit records against the latest earlier response."""

from __future__ import annotations

import datetime as dt
import random

from fieldlake.llm.revisits import resolve_revisits

SCHEMA = ("record_id string, warc_type string, url string, captured_at timestamp, status int, "
          "headers array<struct<name: string, value: string>>, body string, shard int")


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def test_revisits(spark):
    # made-up captures
    h = lambda *x: [{"name": n, "value": v} for n, v in x]
    rows = [
        ("a1", "response", "http://Ex.org:80/p#x", at(1), 200, h(("ETag", '"1"'), ("X", "old"), ("Content-Length", "5")), "one", 1),
        ("a2", "response", "http://ex.org/p", at(3), 200, h(("ETag", '"2"')), "two", 1),
        ("a3", "response", "http://ex.org/p", at(3, 9), 500, h(("ETag", '"3"')), "error", 1),
        ("r1", "revisit", "http://ex.org/p", at(2), 304, h(("etag", 'W/"1"'), ("x", "new"), ("content-length", "0")), None, 1),
        ("r2", "revisit", "HTTP://EX.ORG/p", at(9), 304, h(("ETag", '"2"')), None, 1),
        ("r3", "revisit", "http://ex.org/p", at(3, 10), 304, h(("ETag", '"1"')), None, 1),
        ("r4", "revisit", "http://ex.org/p", at(3), 304, None, None, 1),
        ("r5", "revisit", "http://ex.org/P", at(9), 304, None, None, 1),
        ("r6", "revisit", None, None, 304, None, None, 1),
        ("r6", "revisit", None, None, 304, None, None, 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    out = resolve_revisits(df).collect()
    got = {r.record_id: (r.response_id, r.resolution, r.body) for r in out}
    assert len(out) == 7
    assert got == {"r1": ("a1", "resolved", "one"), "r2": ("a2", "resolved", "two"), "r3": ("a2", "mismatch", None),
                   "r4": ("a2", "resolved", "two"), "r5": (None, "no_response", None), "r6": (None, "no_response", None)}
    merged = next(r.headers for r in out if r.record_id == "r1")
    assert [tuple(x) for x in merged] == [("Content-Length", "5"), ("etag", 'W/"1"'), ("x", "new")]
    assert resolve_revisits(df.limit(0)).count() == 0


def by_hand(rows: list[tuple]) -> list[tuple]:
    """(record_id, captured_at, response_id, resolution, body) of every revisit, one by one."""
    tag = lambda r: next((x["value"].removeprefix("W/") for x in r[5] or [] if x["name"].lower() == "etag"), None)
    out = []
    for r in rows:
        if r[1] != "revisit":
            continue
        able = [x for x in rows if x[1] == "response" and x[4] in (200, 203) and r[2] and x[2] == r[2]
                and r[3] and x[3] and x[3] <= r[3]]
        best = max(able, key=lambda x: (x[3], x[0] is not None, x[0] or ""), default=None)
        if best is None:
            out.append((r[0], r[3], None, "no_response", None))
        elif tag(r) is None or tag(best) is None:
            out.append((r[0], r[3], best[0], *(("resolved", best[6]) if tag(r) is None else ("mismatch", None))))
        else:
            out.append((r[0], r[3], best[0], *(("resolved", best[6]) if tag(r) == tag(best) else ("mismatch", None))))
    return sorted(out, key=str)


def test_same_as_looking_at_every_capture(spark):
    # made-up captures: ids repeat or are missing, partial answers lie in between, times are hours to days apart
    rng, rows, used = random.Random(4), [], set()
    for i in range(1500):
        kind = rng.choice(["response", "revisit"])
        url, when = rng.choice([None, *[f"http://ex.org/{k}" for k in range(25)]]), at(rng.randrange(1, 12), rng.randrange(24))
        record = rng.choice([None, f"id{rng.randrange(400)}"])
        if kind == "response" and (url, when, record) in used:      # such a tie would leave the body open
            continue
        used.add((url, when, record))
        tags = rng.choice([None, [{"name": "ETag", "value": rng.choice(['"1"', 'W/"1"', '"2"'])}]])
        status = 304 if kind == "revisit" else rng.choice([200, 200, 203, 206, 204, 500])
        rows.append((record, kind, url, when, status, tags, f"body {i}" if kind == "response" else None, i % 3))
    rows += rows[:50]                                               # repeated rows
    got = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.record_id, r.captured_at, r.response_id, r.resolution, r.body) for r in got), key=str) == by_hand(rows)
