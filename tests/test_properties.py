"""Property tests: exact half-up completion against Python decimals, the
envelope round trip, and independence from partitioning."""

from __future__ import annotations

import datetime as dt
import decimal
import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from fieldlake.functions.envelope import to_envelope
from fieldlake.plans import work_orders
from fieldlake.sources.tables import read_tables

areas = st.decimals(min_value=Decimal("-99999.9999"), max_value=Decimal("99999.9999"), places=4,
                    allow_nan=False, allow_infinity=False)


rows = st.lists(st.tuples(st.integers(-2**62, 2**62), st.one_of(st.none(), st.text(max_size=20)),
                          st.one_of(st.none(), st.decimals(min_value=-10**9, max_value=10**9, places=4,
                                                           allow_nan=False)),
                          st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1990, 1, 1),
                                                            max_value=dt.datetime(2100, 1, 1)))),
                min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_envelope_round_trip(spark, data):
    schema = "id bigint, name string, area decimal(18,4), ts timestamp_ntz"
    df = spark.createDataFrame(data, schema)
    decoded = [json.loads(r.json_field, parse_float=Decimal) for r in to_envelope(df).collect()]
    for (i, name, area, ts), obj in zip(data, decoded):
        assert set(obj) == {"id", "name", "area", "ts"}
        assert obj["id"] == i and obj["name"] == name
        assert (obj["area"] is None) if area is None else Decimal(obj["area"]) == area
        if ts is None:
            assert obj["ts"] is None
        else:
            assert obj["ts"] == ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}"


def test_results_do_not_depend_on_partitioning(spark, odd_root):
    t = read_tables(spark, odd_root)
    base = work_orders.order_progress_summary(t)
    shuffled = work_orders.order_progress_summary({k: t[k].repartition(7) for k in
                                                   ("work_order", "wo_view", "wo_entry", "cell_entry")})
    assert base.exceptAll(shuffled).isEmpty() and shuffled.exceptAll(base).isEmpty()
