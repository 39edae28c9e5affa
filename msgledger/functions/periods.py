"""Summary periods: the last week, month or year up to and including a given day.

A window runs from ``start_date`` 00:00 UTC (included) to ``end_date`` 00:00 UTC (excluded),
where ``end_date`` is the day after ``as_of``. A week therefore spans eight dates. Months and
years step back in calendar months, clamping the day to the end of the target month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("week", "month", "year")

# Accepted spellings of each period after lower-casing (no trimming).
PERIOD_SPELLINGS = {"week": "week", "weekly": "week", "month": "month", "monthly": "month",
                    "year": "year", "yearly": "year"}


def normalize_period(timeframe: Column | str) -> Column:
    """week, month or year for an accepted spelling in any case; null for anything else."""
    tf = F.lower(F.col(timeframe) if isinstance(timeframe, str) else timeframe)
    out = F.lit(None).cast("string")
    for spelling, period in reversed(list(PERIOD_SPELLINGS.items())):
        out = F.when(tf == spelling, F.lit(period)).otherwise(out)
    return out


def period_start(as_of: Column, period: Column) -> Column:
    """First day included in the window of ``period`` ending on ``as_of``."""
    return (
        F.when(period == "week", F.date_sub(as_of, 7))
        .when(period == "month", F.add_months(as_of, -1))
        .when(period == "year", F.add_months(as_of, -12))
    )


def period_end(as_of: Column, period: Column) -> Column:
    """First day excluded: the day after ``as_of`` (null when the period is null)."""
    return F.when(period.isNotNull(), F.date_add(as_of, 1))


def _minus_months(day: dt.date, months: int) -> dt.date:
    y, m = divmod(day.year * 12 + day.month - 1 - months, 12)
    m += 1
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(y, m, min(day.day, last))


def window_dates(as_of: dt.date, period: str) -> tuple[dt.date, dt.date]:
    """(start_date, end_date) of a period for a fixed ``as_of``, computed once on the driver.

    Used where the date is a job parameter, so that the bounds become literals that Catalyst
    folds and pushes into the Parquet scan.
    """
    name = PERIOD_SPELLINGS.get(period.lower())
    if name is None:
        raise ValueError(f"unknown period {period!r}; expected week, month or year")
    start = {"week": as_of - dt.timedelta(days=7),
             "month": _minus_months(as_of, 1),
             "year": _minus_months(as_of, 12)}[name]
    return start, as_of + dt.timedelta(days=1)


def utc_midnight(day: dt.date) -> dt.datetime:
    """00:00 UTC of ``day`` as an aware datetime, a literal independent of the session zone."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
