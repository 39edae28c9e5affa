"""Spending summaries: per-category totals and ledger row counts over a period window.

Requests ask for windows ending on different days, so the answer is not one filter. A join of
requests to ledger rows would emit every (request, row) pair of a user. Instead:

1. the ledger is pre-aggregated to (user, UTC day, category), which bounds a user's rows by the
   calendar, not by data volume;
2. running totals per (user, category) over days turn any window into the difference of two
   running totals, looked up as of the window's first and last day;
3. requests are reduced to distinct (user, window) pairs before the lookup and joined back on
   that key, so repeated requests cost nothing extra and a busy user's requests spread over
   many keys.

Each step is a group-by or a window over those bounded pieces; the cost is linear in ledger days
and distinct windows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgledger.functions.periods import (PERIODS, normalize_period, period_end, period_start,
                                         utc_midnight, window_dates)
from msgledger.functions.times import utc_date, utc_day_number, utc_month

NULL_CATEGORY_KEY = "null"
OK, INVALID_TIMEFRAME = "ok", "invalid_timeframe"

# Amounts are added up in parts that can be subtracted again without rounding: everyday amounts and large ones as
# decimals that hold all digits of a double, and counts of those that no decimal holds.
_LARGE, _BEYOND = 1e12, 1e28
_EVERYDAY_TYPE, _LARGE_TYPE = "decimal(38,20)", "decimal(38,6)"
_PARTS = {"_n": "long", "_everyday": _EVERYDAY_TYPE, "_large": _LARGE_TYPE, "_nan": "long", "_up": "long", "_down": "long"}


def _sum_parts(amount: Column) -> list[Column]:
    """Aggregates for each of ``_PARTS``: the row count and the parts of the sum of ``amount``."""
    size = F.abs(amount)
    def total(condition: Column, kind: str) -> Column:
        return F.coalesce(F.try_sum(F.when(condition, amount.cast(kind))), F.lit(0)).cast(kind)

    is_nan = F.isnan(amount)
    return [F.count(F.lit(1)).alias("_n"), total(size < _LARGE, _EVERYDAY_TYPE).alias("_everyday"),
            total((size >= _LARGE) & (size < _BEYOND), _LARGE_TYPE).alias("_large"), F.count_if(is_nan).alias("_nan"),
            F.count_if(~is_nan & (amount >= _BEYOND)).alias("_up"), F.count_if(amount <= -_BEYOND).alias("_down")]


def _joined_parts(part: Callable[[str], Column]) -> Column:
    """The sum as a double again. Amounts from 1e28 on count as infinite."""
    infinity = F.lit(float("inf"))
    return (F.when((part("_nan") > 0) | ((part("_up") > 0) & (part("_down") > 0)), F.lit(float("nan")))
            .when(part("_up") > 0, infinity).when(part("_down") > 0, -infinity)
            .otherwise(part("_everyday").cast("double") + part("_large").cast("double")))


def _empty_map():
    return F.create_map().cast("map<string,double>")


def request_windows(requests: DataFrame, at_col: str = "requested_at") -> DataFrame:
    """Per request: as_of (UTC date of the request), period, start_date and end_date."""
    as_of = utc_date(at_col)
    period = normalize_period("timeframe")
    return requests.select(
        "*",
        as_of.alias("as_of"),
        period.alias("period"),
        period_start(as_of, period).alias("start_date"),
        period_end(as_of, period).alias("end_date"),
    )


def daily_totals(ledger: DataFrame, ts_col: str = "date") -> DataFrame:
    """Ledger rows per (user_id, UTC day number, category key): row count and parts of the amount sum.

    Rows without a user or an instant never fall in a window; a null category gets the key
    ``null``.
    """
    return (
        ledger.filter(F.col("user_id").isNotNull() & F.col(ts_col).isNotNull())
        .groupBy(
            "user_id",
            utc_day_number(ts_col).alias("_day"),
            F.coalesce(F.col("category"), F.lit(NULL_CATEGORY_KEY)).alias("_cat"),
        )
        .agg(*_sum_parts(F.col("amount").cast("double")))
    )


def running_totals(daily: DataFrame) -> DataFrame:
    """Per (user_id, category key, day): row count and sum parts of all days up to that one.

    Depends on the ledger only, so a stream of requests computes it once and reuses it.
    """
    upto = Window.partitionBy("user_id", "_cat").orderBy("_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("user_id", "_cat", "_day", F.struct(*[
        F.sum(part).over(upto).cast(kind).alias(part) for part, kind in _PARTS.items()]).alias("_upto"))


def window_totals(daily: DataFrame, windows: DataFrame) -> DataFrame:
    """Totals of each distinct (user_id, _start, _end) window, days as numbers, end excluded.

    Returns user_id, _start, _end, total_sms and category_amounts for windows with rows.
    """
    return window_totals_from_running(running_totals(daily), windows)


def window_totals_from_running(running_rows: DataFrame, windows: DataFrame) -> DataFrame:
    """``window_totals`` from precomputed ``running_totals``."""
    wins = windows.select("user_id", "_start", "_end").distinct()
    running = running_rows.select(
        "user_id", "_cat", "_day", F.lit(1).alias("_kind"), "_upto",
        F.lit(None).cast("int").alias("_start"), F.lit(None).cast("int").alias("_end"),
        F.lit(None).cast("int").alias("_side"))
    # Probe each (window, category of its user) at both ends; a probe sorts before the ledger
    # day it names, so it sees the running total of the days strictly before that day.
    cats = running_rows.select("user_id", "_cat").distinct()
    ends = F.explode(F.array(
        F.struct(F.col("_start").alias("_day"), F.lit(0).alias("_side")),
        F.struct(F.col("_end").alias("_day"), F.lit(1).alias("_side"))))
    probes = wins.join(cats, "user_id").select("user_id", "_cat", "_start", "_end", ends.alias("_p"))
    probes = probes.select(
        "user_id", "_cat", F.col("_p._day").alias("_day"), F.lit(0).alias("_kind"),
        F.lit(None).cast(running_rows.schema["_upto"].dataType).alias("_upto"),
        "_start", "_end", F.col("_p._side").alias("_side"))
    seen = Window.partitionBy("user_id", "_cat").orderBy("_day", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    looked_up = running.unionByName(probes).select(
        "user_id", "_cat", "_kind", "_start", "_end", "_side",
        F.last("_upto", ignorenulls=True).over(seen).alias("_upto"),
    ).filter(F.col("_kind") == 0)

    def inside(part: str) -> Column:
        """What a part of the sum grows by between the window's ends; before the first day it is 0."""
        ends = [F.coalesce(F.max(F.when(F.col("_side") == side, F.col(f"_upto.{part}"))), F.lit(0)) for side in (1, 0)]
        return (ends[0] - ends[1]).cast(_PARTS[part])

    per_cat = looked_up.groupBy("user_id", "_start", "_end", "_cat").agg(
        inside("_n").alias("_n"), _joined_parts(inside).alias("_amt")).filter(F.col("_n") > 0)
    return per_cat.groupBy("user_id", "_start", "_end").agg(
        F.sum("_n").cast("long").alias("total_sms"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("_cat", "_amt")))).alias("category_amounts"),
    )


def answer_requests(requests: DataFrame, ledger: DataFrame | None, ledger_ts_col: str = "date",
                    running: DataFrame | None = None) -> DataFrame:
    """Every request answered: request_id, user_id, period, status, total_sms, category_amounts.

    ``running`` may carry the ledger's precomputed ``running_totals`` instead of the ledger.
    """
    reqs = request_windows(requests).select(
        "request_id", "user_id", "period",
        F.unix_date("start_date").alias("_start"), F.unix_date("end_date").alias("_end"))
    valid = reqs.filter(F.col("period").isNotNull())
    if running is None:
        running = running_totals(daily_totals(ledger, ledger_ts_col))
    totals = window_totals_from_running(running, valid)
    answered = reqs.join(totals, ["user_id", "_start", "_end"], "left")
    ok = F.col("period").isNotNull()
    return answered.select(
        "request_id", "user_id", "period",
        F.when(ok, F.lit(OK)).otherwise(F.lit(INVALID_TIMEFRAME)).alias("status"),
        F.when(ok, F.coalesce("total_sms", F.lit(0))).cast("long").alias("total_sms"),
        F.when(ok, F.coalesce("category_amounts", _empty_map())).alias("category_amounts"),
    )


def period_filter(ledger: DataFrame, as_of: dt.date, period: str, ts_col: str = "date") -> DataFrame:
    """Ledger rows inside one window, for all users. The bounds are literals pushed to the scan."""
    start, end = window_dates(as_of, period)
    return ledger.filter((F.col(ts_col) >= F.lit(utc_midnight(start)))
                         & (F.col(ts_col) < F.lit(utc_midnight(end))))


def _period_counts(ledger: DataFrame, as_of: dt.date, ts_col: str,
                   periods: tuple[str, ...]) -> tuple[DataFrame, Column]:
    """Per (user, category): rows and amounts in each period window, in one filtered pass."""
    bounds = {p: window_dates(as_of, p) for p in periods}
    earliest = min(s for s, _ in bounds.values())
    end = max(e for _, e in bounds.values())
    ts = F.col(ts_col)
    rows = ledger.filter(F.col("user_id").isNotNull()
                         & (ts >= F.lit(utc_midnight(earliest))) & (ts < F.lit(utc_midnight(end))))
    aggs = []
    for p, (s, e) in bounds.items():
        inside = (ts >= F.lit(utc_midnight(s))) & (ts < F.lit(utc_midnight(e)))
        aggs += [F.count_if(inside).alias(f"_n_{p}"), F.sum(F.when(inside, F.col("amount"))).alias(f"_a_{p}")]
    per_cat = rows.groupBy("user_id", "category").agg(*aggs)
    unpivot = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.col(f"_n_{p}").alias("n_rows"),
                 F.coalesce(F.col(f"_a_{p}"), F.lit(0.0)).alias("total_amount"))
        for p in periods]))
    return per_cat, unpivot


def category_totals(ledger: DataFrame, as_of: dt.date, periods: tuple[str, ...] = PERIODS,
                    ts_col: str = "date") -> DataFrame:
    """period, user_id, category, total_amount, n_rows for groups with rows in the window."""
    per_cat, unpivot = _period_counts(ledger, as_of, ts_col, periods)
    return (per_cat.select("user_id", "category", unpivot.alias("_p"))
            .filter(F.col("_p.n_rows") > 0)
            .select("_p.period", "user_id", "category", "_p.total_amount", "_p.n_rows"))


def user_summary(devices: DataFrame, ledger: DataFrame, as_of: dt.date,
                 periods: tuple[str, ...] = PERIODS, ts_col: str = "date") -> DataFrame:
    """Every device and period: total_sms and category_amounts; devices without rows get 0 and {}."""
    # A null category and one spelled like its key are one entry of the map.
    named = ledger.withColumn("category", F.coalesce("category", F.lit(NULL_CATEGORY_KEY)))
    totals = category_totals(named, as_of, periods, ts_col)
    per_user = totals.groupBy("user_id", "period").agg(
        F.sum("n_rows").cast("long").alias("total_sms"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("category", "total_amount")))).alias("category_amounts"))
    grid = devices.select("user_id").distinct().select(
        "user_id", F.explode(F.array(*[F.lit(p) for p in periods])).alias("period"))
    return grid.join(per_user, ["user_id", "period"], "left").select(
        "user_id", "period", F.coalesce("total_sms", F.lit(0)).cast("long").alias("total_sms"),
        F.coalesce("category_amounts", _empty_map()).alias("category_amounts"))


def monthly_totals(ledger: DataFrame, ts_col: str = "date") -> DataFrame:
    """Per (user_id, UTC month, category): total of non-null amounts and ledger row count.

    Rows without a user or an instant are left out; a null category is its own group.
    """
    return (ledger.filter(F.col("user_id").isNotNull() & F.col(ts_col).isNotNull())
            .groupBy("user_id", utc_month(ts_col).alias("month"), "category")
            .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
                 F.count(F.lit(1)).alias("n_rows")))
