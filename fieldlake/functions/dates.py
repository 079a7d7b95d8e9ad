"""Partition labels and payroll period helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daily partitions are labelled with the date at UTC+7 (the plantation's local day).
DAILY_LABEL_OFFSET_HOURS = 7


def daily_label(ts: Column) -> Column:
    """Calendar date of a zone-less timestamp shifted by +7 hours."""
    return F.to_date(ts + F.make_dt_interval(F.lit(0), F.lit(DAILY_LABEL_OFFSET_HOURS)))


def monthly_label(ts: Column) -> Column:
    """First day of the month of ``ts``, with no offset."""
    return F.trunc(F.to_date(ts), "MM")


def period_of(ts: Column) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(ts, "yyyy-MM")


def period_start(period: Column) -> Column:
    """First day of a ``yyyy-MM`` period as a date."""
    return F.to_date(F.concat(period, F.lit("-01")))


def previous_period(as_of: dt.date | None = None) -> str:
    """The ``yyyy-MM`` period of the last complete month before ``as_of``
    (default today): 2026-01-31 gives ``2025-12``."""
    as_of = as_of or dt.date.today()
    first = as_of.replace(day=1)
    last_month = first - dt.timedelta(days=1)
    return f"{last_month.year:04d}-{last_month.month:02d}"


def period_first_day(period: str) -> dt.date:
    """First day of a ``yyyy-MM`` period string."""
    year, month = period.split("-")
    return dt.date(int(year), int(month), 1)
