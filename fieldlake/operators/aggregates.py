"""Aggregates the reports need beyond plain sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conditional_sums(df: DataFrame, keys: Sequence[str], measures: Sequence[tuple[str, Column, Column]],
                     result_type: str | None = None) -> DataFrame:
    """One aggregation computing ``sum(CASE WHEN cond THEN value ELSE 0 END)``
    per measure ``(name, cond, value)``.

    Unlike ``pivot``, a group with no row matching ``cond`` sums to 0; the sum
    is NULL only when every row of the group matches and has a NULL value.
    """
    aggs = []
    for name, cond, value in measures:
        expr = F.sum(F.when(cond, value).otherwise(F.lit(0)))
        aggs.append((expr.cast(result_type) if result_type else expr).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def sorted_distinct_list(value: Column, sep: str = ", ") -> Column:
    """Distinct non-empty values of a group, sorted by code point and joined
    with ``sep``; NULL when nothing remains.  Equivalent to
    ``LISTAGG(DISTINCT v, sep) WITHIN GROUP (ORDER BY v)`` where empty text
    counts as NULL."""
    vals = F.array_sort(F.collect_set(F.nullif(value, F.lit(""))))
    return F.when(F.size(vals) > 0, F.array_join(vals, sep))
