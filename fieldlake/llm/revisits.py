"""Resolution of WARC revisit records that say "not modified".

A crawler that gets a 304 answer stores a revisit without a body.  Each one is
matched, by canonical URL, to the latest full response captured before it; the
validators (``ETag``, else ``Last-Modified``) must agree; the stored headers
are then updated by those of the 304 that a cache may take over.

Captures have ``record_id``, ``warc_type``, ``url``, ``captured_at``,
``status``, ``headers`` (array of ``name``, ``value``) and ``body``.

The search runs in two steps, so that a URL captured very often is not one
task's work: windows within a day of captures, then the last response of
earlier days from one row per URL and day.  Ids only are searched; headers and
bodies join at the end.

Defined results (``resolution``): ``resolved``; ``mismatch`` (the validators
differ); ``no_response`` (no earlier one, or no URL or time to search by).
Only complete answers count as responses, so no partial content.  Of responses
captured at the same time the one with the largest ``record_id`` counts, those
without one first, and a response at the very time of the revisit counts as
earlier.  Rows are told apart by what they hold, not by ``record_id``: captures
that share an id or have none are each resolved on their own, and repeated rows
each get the same result.  Other columns are ignored, and an empty table gives no
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Statuses of a response that holds the whole page.
COMPLETE = (200, 203)
_COLUMNS = ("record_id", "warc_type", "url", "captured_at", "status", "headers", "body")
#: Headers of a 304 that describe the empty answer or the connection, not the page.
NOT_MERGED = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
              "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te",
              "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without user, default port and fragment;
    an empty path is ``/``."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    head = F.lower(F.regexp_extract(plain, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?]*)", 1))
    rest = F.substring(plain, F.length(head) + 1, F.length(plain))
    head = F.regexp_replace(F.regexp_replace(head, r"://[^@]*@", "://"), r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    return F.when(head == "", plain).otherwise(
        F.concat(head, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))))


def header(headers: Column, name: str) -> Column:
    """First value of a header, by name in any case; null without one."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), 0)["value"]


def merge_headers(stored: Column, update: Column) -> Column:
    """``stored`` headers with every permitted header of ``update`` in place of
    those of its name."""
    stored, update = (F.coalesce(h, F.expr("CAST(array() AS array<struct<name: string, value: string>>)"))
                      for h in (stored, update))
    taken = F.filter(update, lambda h: h["name"].isNotNull() & ~F.lower(h["name"]).isin(*NOT_MERGED))
    names = F.transform(taken, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))),
                    taken)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id``, ``url``, ``captured_at``,
    ``response_id``, ``resolution``, and for resolved ones the merged
    ``headers``, the response's ``status`` and ``body``."""
    revisit = (F.col("warc_type") == "revisit") & (F.col("status") == 304)
    full = (F.col("warc_type") == "response") & F.col("status").isin(*COMPLETE)
    row = F.struct("record_id", "captured_at", F.xxhash64(*_COLUMNS).alias("content"))
    etag, modified = (header(F.col("headers"), name) for name in ("etag", "last-modified"))
    keyed = captures.where(revisit | full).select(
        row.alias("row"), canonical_url(F.col("url")).alias("key"), "captured_at", F.to_date("captured_at").alias("day"),
        F.when(full, F.struct("captured_at", "record_id", row.alias("row"), etag.alias("etag"), modified.alias("modified"))
               ).alias("response"),
        F.when(revisit, F.struct(etag.alias("etag"), modified.alias("modified"))).alias("revisit"))
    searchable = keyed.where(F.col("key").isNotNull() & F.col("captured_at").isNotNull())
    so_far = Window.partitionBy("key", "day").orderBy("captured_at").rangeBetween(Window.unboundedPreceding, 0)
    same_day = searchable.withColumn("found", F.max("response").over(so_far)).where(F.col("revisit").isNotNull())
    by_day = searchable.groupBy("key", "day").agg(F.max("response").alias("last"))
    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_day.select("key", "day", F.max("last").over(before).alias("earlier"))
    matched = same_day.join(earlier, ["key", "day"], "left").select(
        "row", "revisit", F.coalesce("found", "earlier").alias("response"))

    mine, theirs = F.col("revisit"), F.col("response")
    strong = F.regexp_replace(mine["etag"], "^W/", "") == F.regexp_replace(theirs["etag"], "^W/", "")
    agrees = F.coalesce(strong, mine["modified"] == theirs["modified"], mine["etag"].isNull() & mine["modified"].isNull())
    decided = matched.where(theirs.isNotNull()).select(
        "row", theirs["record_id"].alias("response_id"), F.when(agrees, theirs["row"]).alias("body_of"),
        F.when(agrees, "resolved").otherwise("mismatch").alias("resolution")).distinct()
    bodies = captures.where(full).select(row.alias("body_of"), F.col("headers").alias("stored"),
                                         F.col("status").alias("stored_status"), "body").dropDuplicates(["body_of"])
    return (captures.where(revisit).select(row.alias("row"), "record_id", "url", "captured_at", "headers")
            .join(decided, "row", "left").join(bodies, "body_of", "left")
            .select("record_id", "url", "captured_at", "response_id",
                    F.coalesce("resolution", F.lit("no_response")).alias("resolution"),
                    F.when(F.col("resolution") == "resolved", merge_headers(F.col("stored"), F.col("headers"))).alias("headers"),
                    F.col("stored_status").alias("status"), "body"))
