"""Fetching a table of HTTP requests on the cluster.

A request table has ``request_id``, ``url``, ``method``, ``headers`` (a list
of name/value structs or a map) and ``payload``.  Requests are spread over
``partitions`` tasks, which bounds how many run at once; each task sends its
requests with a timeout and records status, content type, body and any error
instead of failing.  Responses are written to storage once and read back, so
later use of the result never sends a request again.  Spark may rerun a
failed task, so an endpoint can see a request more than once; requests
should be idempotent (GET) or carry their own de-duplication key.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESPONSE_SCHEMA = ("request_id bigint, url string, method string, status_code int, content_type string, "
                   "body string, error string, fetched_at timestamp_ntz")

# (url, method, headers, payload, timeout) -> (status, content type, body)
Fetch = Callable[[str, str, dict, str | None, float], tuple[int, str | None, str]]


def urllib_fetch(url: str, method: str, headers: dict, payload: str | None, timeout: float):
    """Send one request with the standard library; HTTP error statuses are
    returned as responses, not raised."""
    if urllib.parse.urlsplit(url).scheme.lower() not in ("http", "https"):
        raise ValueError("only http and https addresses are fetched")
    data = payload.encode("utf-8") if payload is not None else None
    req = urllib.request.Request(url, data=data, method=method or "GET", headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.headers.get("Content-Type"), resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", "replace") if exc.fp else ""
        return exc.code, exc.headers.get("Content-Type") if exc.headers else None, body


def _headers(value) -> dict:
    if value is None:
        return {}
    if isinstance(value, dict):
        return dict(value)
    out = {}
    for item in value:
        if isinstance(item, dict):
            out[item.get("name")] = item.get("value")
        else:
            out[item[0]] = item[1]
    return out


def _fetch_batches(fetch: Fetch, timeout: float, *keep: str):
    """Sends the requests of a task; ``keep`` names columns passed on in front."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                status = ctype = body = error = None
                try:
                    status, ctype, body = fetch(r.url, r.method, _headers(r.headers), r.payload, timeout)
                    status = int(status)
                except Exception as exc:  # record the failure as data, keep the task alive
                    error = f"{type(exc).__name__}: {exc}"
                if error is None and not (200 <= status < 300):
                    error = f"http {status}"
                rows.append((*[getattr(r, c) for c in keep], r.request_id, r.url, r.method, status, ctype, body, error,
                             dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(rows, columns=[*keep, "request_id", "url", "method", "status_code", "content_type",
                                              "body", "error", "fetched_at"])
    return run


def fetch_requests(requests: DataFrame, out_path: str, fetch: Fetch | None = None, per_task: int = 200,
                   timeout: float = 10.0) -> DataFrame:
    """Send every request and store the responses at ``out_path`` (Parquet,
    a new folder: an existing one is never replaced).

    Each task sends about ``per_task`` requests; a smaller number sends more of
    them at once.  ``fetch`` replaces the network call (for tests, or another client).
    Returns the stored responses read back.
    """
    fn = fetch or urllib_fetch
    tasks = max(1, -(-requests.count() // per_task))
    spread = (requests.select("request_id", "url", "method", "headers", "payload")
              .repartition(tasks, "request_id"))
    responses = spread.mapInPandas(_fetch_batches(fn, timeout), RESPONSE_SCHEMA)
    responses.write.mode("errorifexists").parquet(out_path)
    return requests.sparkSession.read.parquet(out_path)


def stored_responses(spark: SparkSession, ledger: str) -> DataFrame:
    """Every response in a ledger of ``fetch_missing``; none before its first run."""
    schema = f"request_key bigint, {RESPONSE_SCHEMA}"
    try:
        return spark.read.schema(schema).parquet(ledger)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def fetch_missing(requests: DataFrame, ledger: str, fetch: Fetch | None = None, per_task: int = 200,
                  per_commit: int = 100_000, timeout: float = 10.0) -> DataFrame:
    """Send the requests that have no answer yet and return the latest response
    to each of ``requests``.

    The ledger is a table of all responses, added to after every ``per_commit``
    requests, about.  A run that stops therefore loses the answers of one such
    group at most, and the next run sends only what is missing.  An HTTP error
    status is an answer; a request that got none, such as one without connection,
    is sent again.  Requests are the same if all that is sent is the same.
    """
    key = F.xxhash64("request_id", "url", "method", F.to_json("headers"), "payload").alias("request_key")
    wanted = requests.select(key, "request_id", "url", "method", "headers", "payload").dropDuplicates(["request_key"])
    answered = stored_responses(requests.sparkSession, ledger).where("status_code IS NOT NULL").select("request_key")
    missing = wanted.join(answered, "request_key", "left_anti")
    count = missing.count()
    groups = -(-count // per_commit)
    for group in range(groups):
        part = missing.where(F.pmod("request_key", F.lit(groups)) == group)
        spread = part.repartition(max(1, -(-min(count, per_commit) // per_task)), "request_key")
        (spread.mapInPandas(_fetch_batches(fetch or urllib_fetch, timeout, "request_key"), f"request_key bigint, {RESPONSE_SCHEMA}")
         .write.mode("append").parquet(ledger))
    stored = stored_responses(requests.sparkSession, ledger)
    latest = F.max_by(F.struct(*stored.columns[1:]), F.struct(F.col("status_code").isNotNull(), F.col("fetched_at")))
    return (stored.join(wanted.select("request_key"), "request_key", "left_semi").groupBy("request_key")
            .agg(latest.alias("r")).select("r.*"))


def requests_from_responses(api_response: DataFrame, methods: tuple[str, ...] = ("GET", "HEAD")) -> DataFrame:
    """The request table behind stored responses: one request per
    request_id (retried copies count once).  Only ``methods`` that change
    nothing at the other end are sent again unless told otherwise."""
    return (api_response.where(F.upper("method").isin(*methods)).dropDuplicates(["request_id"])
            .select("request_id", "url", "method", F.col("request_headers").alias("headers"), "payload"))
