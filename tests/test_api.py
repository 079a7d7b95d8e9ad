"""Stored HTTP responses: XML conversion rules, landing, readings and fetch."""

from __future__ import annotations

import json
import os
import re
import tempfile
import xml.etree.ElementTree as ET

import pytest
from fieldlake.sources.http import fetch_requests

XML_CASES = [
    ("<r> hi </r>", {"r": "hi"}),
    ('<n:r xmlns:n="u"><n:a>01</n:a></n:r>', {"r": {"a": "01"}}),
    ("<r><a>1</a><a>2</a></r>", {"r": {"a": ["1", "2"]}}),
    ("<r><e/><w> </w></r>", {"r": {"e": {}, "w": {}}}),
    ('<r id="7"><id>8</id></r>', {"r": {"id": ["7", "8"]}}),
    ('<r k="v">hi<c>x</c>tail</r>', {"r": {"k": "v", "c": "x", "_text": "hi"}}),
    ('<r><a x="1">t</a><a>u</a><a/></r>', {"r": {"a": [{"x": "1", "_text": "t"}, "u", {}]}}),
]


def readings_by_hand(text: str) -> list[tuple]:
    """(station, seq, time, temp, rain, obs) of a report, by the standard library's parser."""
    local = lambda name: re.split("[}:]", name)[-1]
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return []
    if local(root.tag) != "report":
        return []
    value = lambda el, name: next((v for k, v in el.attrib.items() if local(k) == name), None)
    child = lambda el, name: next(((c.text or "").strip() for c in el if local(c.tag) == name), None)
    return [(value(root, "station"), value(r, "seq"), *[child(r, c) for c in ("time", "temp", "rain", "obs")])
            for r in root if local(r.tag) == "reading"]


def test_fetch_with_injected_transport(spark, scratch):
    # Made-up requests and a fake transport; nothing goes over the network.
    reqs = spark.createDataFrame(
        [(1, "https://a.example/x", "GET", [("Accept", "text/plain")], None),
         (2, "https://a.example/fail", "POST", [], "{}"),
         (3, "https://a.example/boom", "GET", None, None)],
        "request_id bigint, url string, method string, headers array<struct<name:string,value:string>>, "
        "payload string")

    def fake(url, method, headers, payload, timeout):
        if url.endswith("boom"):
            raise OSError("connection refused")
        if url.endswith("fail"):
            return 503, "text/html", "<html>down</html>"
        return 200, "text/plain", f"{method} {headers.get('Accept')}"

    out = os.path.join(tempfile.mkdtemp(dir=scratch), "responses")
    got = {r.request_id: r for r in fetch_requests(reqs, out, fetch=fake, per_task=2).collect()}
    assert got[1].status_code == 200 and got[1].body == "GET text/plain" and got[1].error is None
    assert got[2].status_code == 503 and got[2].error == "http 503"
    assert got[3].status_code is None and "connection refused" in got[3].error
    with pytest.raises(Exception):
        fetch_requests(reqs, out, fetch=fake)


def test_only_web_addresses_are_fetched(spark, tmp_path):
    from fieldlake.sources.http import fetch_requests, requests_from_responses
    rows = spark.createDataFrame([(1, "file:///etc/hostname", "GET", None, None), (2, "http://x.invalid/", "POST", None, None)],
                                 "request_id long, url string, method string, request_headers map<string,string>, payload string")
    requests = requests_from_responses(rows)
    got = fetch_requests(requests, str(tmp_path / "out")).collect()
    assert [r.request_id for r in got] == [1] and got[0].body is None and "only http" in got[0].error
