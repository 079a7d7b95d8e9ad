"""Work-order building blocks against their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from fieldlake.plans import work_orders as wo
from fieldlake.sources.tables import read_tables

from .compare import assert_same, duck

CASES = [
    (wo.wo_status_labels, wo.WO_STATUS_LABELS_SQL),
    (wo.monitoring_status_labels, wo.MONITORING_STATUS_LABELS_SQL),
    (wo.planned_cells_report, wo.PLANNED_CELLS_SQL),
    (wo.planned_cell_operations, wo.PLANNED_CELL_OPERATIONS_SQL),
    (wo.realized_area_by_order_cell, wo.REALIZED_AREA_BY_ORDER_CELL_SQL),
    (wo.realized_area_by_entry_cell, wo.REALIZED_AREA_BY_ENTRY_CELL_SQL),
    (wo.order_cell_completion, wo.ORDER_CELL_COMPLETION_SQL),
    (wo.over_executed_cells, wo.OVER_EXECUTED_CELLS_SQL),
    (wo.order_progress_summary, wo.ORDER_PROGRESS_SUMMARY_SQL),
    (wo.project_period_progress, wo.PROJECT_PERIOD_PROGRESS_SQL),
    (wo.land_path_lenient, wo.LAND_PATH_LENIENT_SQL),
    (wo.land_path_strict, wo.LAND_PATH_STRICT_SQL),
    (wo.process_path, wo.PROCESS_PATH_SQL),
    (wo.entry_planned_cell_pairs, wo.ENTRY_PLANNED_CELL_PAIRS_SQL),
    (wo.entry_cell_varieties, wo.ENTRY_CELL_VARIETIES_SQL),
    (wo.unplanned_executions, wo.UNPLANNED_EXECUTIONS_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_sql(spark, request, which, plan, sql):
    root = request.getfixturevalue(which)
    assert_same(plan(read_tables(spark, root)), duck(root), sql)
