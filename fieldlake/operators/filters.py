"""Optional multi-value filters.

A report can be narrowed by lists of allowed values per column.  A list
containing the wildcard ``'-1'`` (or no list at all) admits every row, so the
unfiltered report is the default.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WILDCARD = "-1"


def optional_in(column: Column, values: Sequence[str] | None) -> Column | None:
    """``column IN values`` unless the filter is absent or contains the
    wildcard; exact matching, case and spaces count."""
    if values is None or WILDCARD in values:
        return None
    if len(values) == 0:
        return F.lit(False)
    return column.isin(list(values))


def apply_optional_filters(df: DataFrame, filters: Mapping[str, Sequence[str] | None]) -> DataFrame:
    """Apply ``optional_in`` for each (column name, values) pair."""
    for name, values in filters.items():
        cond = optional_in(F.col(name), values)
        if cond is not None:
            df = df.where(cond)
    return df
