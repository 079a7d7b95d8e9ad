"""The field logbook and the variety register against their reference SQL."""

from __future__ import annotations

import pytest

from fieldlake.plans import field_records as fr
from fieldlake.sources.tables import read_tables

from .compare import assert_same, duck


@pytest.mark.parametrize("plan,sql", [(fr.cell_field_logbook, fr.CELL_FIELD_LOGBOOK_SQL),
                                      (fr.standing_variety_register, fr.STANDING_VARIETY_REGISTER_SQL)],
                         ids=["logbook", "register"])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_sql(spark, request, which, plan, sql):
    root = request.getfixturevalue(which)
    assert_same(plan(read_tables(spark, root)), duck(root), sql)
