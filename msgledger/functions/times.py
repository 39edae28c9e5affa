"""Message times. Every result is a UTC instant, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
# The latest instant that 64-bit microseconds can hold.
_MAX_EPOCH_MS = 9_223_372_036_854_775
_STRICT_TEXT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def from_epoch_ms(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp, kept to the millisecond; null beyond a timestamp's range."""
    value = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(F.when(value.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS), value))


def parse_text_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC wall time; null for any other form or invalid date."""
    t = F.col(text) if isinstance(text, str) else text
    # The zone is appended to the text, so the session zone plays no part.
    parsed = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(t.rlike(_STRICT_TEXT_TIME), parsed)


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(t) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of ``ts``."""
    return F.trunc(utc_date(ts), "month")


def utc_iso_millis(ts: Column | str) -> Column:
    """``ts`` as ISO-8601 UTC with truncated milliseconds and a Z suffix, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    ms = F.floor((F.unix_micros(t) - utc_day_number(t) * F.lit(_MICROS_PER_DAY)) / 1000)

    def digits(unit: int, size: int, length: int) -> Column:
        return F.lpad((F.floor(ms / unit) % size).cast("string"), length, "0")

    return F.concat(utc_date(t).cast("string"), F.lit("T"), digits(3_600_000, 24, 2), F.lit(":"), digits(60_000, 60, 2),
                    F.lit(":"), digits(1000, 60, 2), F.lit("."), digits(1, 1000, 3), F.lit("Z"))
