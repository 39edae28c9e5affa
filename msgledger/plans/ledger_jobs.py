"""Stored-ledger jobs: repair, merge with uploads, period windows, totals and request answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.functions.periods import PERIODS
from msgledger.functions.render import DEFAULT_LINE_PREFIX, money_line, summary_document
from msgledger.functions.times import utc_iso_millis
from msgledger.operators import ledger as led
from msgledger.operators import summary as summ
from msgledger.plans.upload_jobs import MERGED_LEDGER_SQL, ingest, ingested_ledger, stand_in_scorer
from msgledger.sources.tables import read_table
from msgledger.workspace import new_run_dir

AS_OF = dt.date(2025, 1, 20)


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_docs")


def ledger_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ledger with repeated (user, instant, category) keys collapsed into one row."""
    return led.dedupe(_ledger(spark, data_dir))


def ledger_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's stored ledger totals and row counts per UTC month and category."""
    return summ.monthly_totals(_ledger(spark, data_dir))


def _merged_ledger_path(spark: SparkSession, data_dir: str) -> str:
    """Ingest all uploads, merge the delta into the stored ledger, write it as a new version."""
    out = new_run_dir(spark, "ledger_upsert")
    ingest(spark, read_table(spark, data_dir, "sms_uploads"), stand_in_scorer(spark, data_dir), f"{out}/ingest")
    merged = led.upsert(_ledger(spark, data_dir), ingested_ledger(spark, f"{out}/ingest"))
    # A new folder: readers of the stored ledger see the old version until this write commits.
    path = f"{out}/merged"
    led.write_parquet(led.with_month(merged), path, partition_by=["month"])
    return path


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ledger merged with the delta of all uploads, one row per key."""
    return spark.read.parquet(_merged_ledger_path(spark, data_dir)).drop("month")


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First day included and first day excluded of each request's window."""
    reqs = summ.request_windows(read_table(spark, data_dir, "summary_requests"))
    return reqs.select("request_id", "as_of", "period", "start_date", "end_date")


def period_filter(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                  period: str = "month") -> DataFrame:
    """Stored ledger rows inside the window of ``period`` ending on ``as_of``, all users."""
    return summ.period_filter(_ledger(spark, data_dir), as_of, period)


def category_totals(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per period, user and category: total amount and ledger row count."""
    return summ.category_totals(_ledger(spark, data_dir), as_of, PERIODS)


def user_summary(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every known device's summary for the last week, month and year."""
    ledger = _ledger(spark, data_dir)
    devices = (read_table(spark, data_dir, "sync_cursors").select("user_id")
               .unionByName(ledger.select("user_id")).filter(F.col("user_id").isNotNull()))
    return summ.user_summary(devices, ledger, as_of, PERIODS)


def answer_summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every summary request answered from the stored ledger."""
    return summ.answer_requests(read_table(spark, data_dir, "summary_requests"), _ledger(spark, data_dir))


def answer_requests_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All uploads merged into the stored ledger, then every request answered from it."""
    merged = spark.read.parquet(_merged_ledger_path(spark, data_dir))
    return summ.answer_requests(read_table(spark, data_dir, "summary_requests"), merged, ledger_ts_col="ts")


def _answered_ok(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "summary_requests")
    answers = summ.answer_requests(requests, _ledger(spark, data_dir)).filter(F.col("status") == summ.OK)
    return answers.join(requests.select("request_id", "timeframe", "requested_at"), "request_id")


def summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answered request as the JSON summary document: request_id, summary."""
    ok = _answered_ok(spark, data_dir)
    return ok.select("request_id", summary_document(
        F.col("total_sms"), utc_iso_millis("requested_at"), F.col("timeframe"),
        F.col("category_amounts")).alias("summary"))


def summary_lines(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_LINE_PREFIX) -> DataFrame:
    """One display line per category of each answered request: request_id, category, line."""
    ok = _answered_ok(spark, data_dir)
    entries = ok.select("request_id", F.explode("category_amounts").alias("category", "amount"))
    return entries.select("request_id", "category", money_line(F.col("amount"), prefix).alias("line"))


_WINDOWS = """
WITH r AS (
  SELECT *, CAST(timezone('UTC', requested_at) AS DATE) AS as_of,
         CASE lower(timeframe) WHEN 'week' THEN 'week' WHEN 'weekly' THEN 'week'
              WHEN 'month' THEN 'month' WHEN 'monthly' THEN 'month'
              WHEN 'year' THEN 'year' WHEN 'yearly' THEN 'year' END AS period
  FROM summary_requests),
w AS (
  SELECT *, CAST(CASE period WHEN 'week' THEN as_of - INTERVAL 7 DAY
                             WHEN 'month' THEN as_of - INTERVAL 1 MONTH
                             WHEN 'year' THEN as_of - INTERVAL 12 MONTH END AS DATE) AS start_date,
         CASE WHEN period IS NOT NULL THEN CAST(as_of + INTERVAL 1 DAY AS DATE) END AS end_date
  FROM r)
"""

# Window bounds of every request.
PERIOD_BOUNDS_SQL = _WINDOWS + """
SELECT request_id, as_of, period, start_date, end_date FROM w
"""

# Stored ledger rows in the month window ending 2025-01-20.
PERIOD_FILTER_SQL = """
SELECT doc_id, user_id, date, category, amount FROM ledger_docs
WHERE date >= TIMESTAMPTZ '2024-12-20 00:00:00+00' AND date < TIMESTAMPTZ '2025-01-21 00:00:00+00'
"""

# Per period, user and category totals for as_of 2025-01-20.
CATEGORY_TOTALS_SQL = """
WITH p(period, s) AS (VALUES ('week', TIMESTAMPTZ '2025-01-13 00:00:00+00'),
                             ('month', TIMESTAMPTZ '2024-12-20 00:00:00+00'),
                             ('year', TIMESTAMPTZ '2024-01-20 00:00:00+00'))
SELECT p.period, l.user_id, l.category, coalesce(sum(l.amount), 0.0) AS total_amount, count(*) AS n_rows
FROM ledger_docs l JOIN p ON l.date >= p.s AND l.date < TIMESTAMPTZ '2025-01-21 00:00:00+00'
WHERE l.user_id IS NOT NULL
GROUP BY ALL
"""

# The ledger with repeated keys collapsed.
LEDGER_DEDUPE_SQL = """
SELECT user_id, date, category, sum(amount) AS amount, count(*) AS n_docs, min(doc_id) AS first_doc_id
FROM ledger_docs GROUP BY user_id, date, category
"""

# Every request answered from the stored ledger; the map is compared as (request, key, value).
ANSWERS_SQL = _WINDOWS + """
, counted AS (
  SELECT w.request_id, coalesce(l.category, 'null') AS category, count(*) AS n,
         coalesce(sum(l.amount), 0.0) AS amount
  FROM w JOIN ledger_docs l ON l.user_id = w.user_id
     AND l.date >= timezone('UTC', CAST(w.start_date AS TIMESTAMP))
     AND l.date < timezone('UTC', CAST(w.end_date AS TIMESTAMP))
  WHERE w.period IS NOT NULL
  GROUP BY ALL)
SELECT w.request_id, w.user_id, w.period,
       CASE WHEN w.period IS NULL THEN 'invalid_timeframe' ELSE 'ok' END AS status,
       CASE WHEN w.period IS NOT NULL THEN coalesce((SELECT sum(n) FROM counted c WHERE c.request_id = w.request_id), 0) END
         AS total_sms,
       CASE WHEN w.period IS NOT NULL THEN coalesce((SELECT map_from_entries(list((c.category, c.amount) ORDER BY c.category))
                                                    FROM counted c WHERE c.request_id = w.request_id), MAP {})
       END AS category_amounts
FROM w
"""

# Every request answered from the stored ledger merged with the upload ledger.
ANSWERS_AFTER_INGEST_SQL = (
    "WITH merged AS (" + MERGED_LEDGER_SQL + "), "
    + ANSWERS_SQL.replace("WITH r AS", "r AS", 1)
    .replace("JOIN ledger_docs l", "JOIN merged l").replace("l.date", "l.ts"))

# Every known device's summary for the last week, month and year before 2025-01-20.
USER_SUMMARY_SQL = """
WITH p(period, s) AS (VALUES ('week', TIMESTAMPTZ '2025-01-13 00:00:00+00'),
                             ('month', TIMESTAMPTZ '2024-12-20 00:00:00+00'),
                             ('year', TIMESTAMPTZ '2024-01-20 00:00:00+00')),
devices AS (SELECT user_id FROM sync_cursors UNION SELECT user_id FROM ledger_docs WHERE user_id IS NOT NULL),
c AS (SELECT p.period, l.user_id, coalesce(l.category, 'null') AS category, count(*) AS n,
             coalesce(sum(l.amount), 0.0) AS amount
      FROM ledger_docs l JOIN p ON l.date >= p.s AND l.date < TIMESTAMPTZ '2025-01-21 00:00:00+00'
      GROUP BY ALL),
s AS (SELECT user_id, period, sum(n) AS total_sms, map_from_entries(list((category, amount) ORDER BY category)) AS m
      FROM c GROUP BY ALL)
SELECT d.user_id, p.period, CAST(coalesce(s.total_sms, 0) AS BIGINT) AS total_sms,
       coalesce(s.m, MAP {}) AS category_amounts
FROM devices d CROSS JOIN p LEFT JOIN s ON s.user_id = d.user_id AND s.period = p.period
"""

_OK_ANSWERS = ANSWERS_SQL.replace("SELECT w.request_id, w.user_id, w.period,", "SELECT w.request_id, w.user_id, w.period, w.timeframe, w.requested_at,", 1)

# Display lines of every answered request.
SUMMARY_LINES_SQL = "WITH a AS (" + _OK_ANSWERS + """)
SELECT request_id, k AS category,
       'Amount: $' || CAST(CAST(CAST(v AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR) AS line
FROM (SELECT request_id, unnest(map_keys(category_amounts)) AS k, unnest(map_values(category_amounts)) AS v
      FROM a WHERE status = 'ok')
"""

# The summary document of every answered request.
SUMMARY_JSON_SQL = "WITH a AS (" + _OK_ANSWERS + """)
SELECT request_id,
       CAST(json_object('totalSMS', CAST(total_sms AS INTEGER),
                        'lastUpdated', strftime(timezone('UTC', requested_at), '%Y-%m-%dT%H:%M:%S.%gZ'),
                        'aggregate', json_object('period', timeframe, 'totalSMS', CAST(total_sms AS INTEGER),
                                                 'categoryAmounts', to_json(category_amounts))) AS VARCHAR) AS summary
FROM a WHERE status = 'ok'
"""

# Monthly totals per user and category.
MONTHLY_TOTALS_SQL = """
SELECT user_id, CAST(date_trunc('month', timezone('UTC', date)) AS DATE) AS month, category,
       coalesce(sum(amount), 0.0) AS total_amount, count(*) AS n_rows
FROM ledger_docs WHERE user_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
"""
