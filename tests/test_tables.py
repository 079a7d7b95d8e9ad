"""Plans run the same over folder tables and catalog tables."""

from __future__ import annotations

from fieldlake.plans import work_orders
from fieldlake.sources.tables import CatalogTables, read_tables


def test_catalog_tables(spark, small_root):
    folder = read_tables(spark, small_root)
    spark.sql("CREATE DATABASE IF NOT EXISTS source_copy")
    for name in ("work_order", "wo_view", "wo_entry", "cell_entry"):
        folder[name].write.mode("overwrite").saveAsTable(f"source_copy.{name}")
    a = work_orders.order_progress_summary(folder)
    b = work_orders.order_progress_summary(CatalogTables(spark, "source_copy"))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
