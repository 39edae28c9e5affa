"""Training-corpus jobs: null profiles, null fill, the transaction filter, times and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msgledger.functions.amount import extract_amount
from msgledger.functions.times import parse_text_time
from msgledger.operators.prepare import fill_content, null_profile, transaction_rows
from msgledger.sources.csv_files import read_scoring_csv, read_training_csv, write_csv
from msgledger.sources.tables import read_table
from msgledger.workspace import new_run_dir

CORPUS_COLUMNS = ["timestamp", "sender", "content"]


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sms_corpus").select(*CORPUS_COLUMNS)


def null_profile_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and nulls per column of the training corpus."""
    return null_profile(_corpus(spark, data_dir), CORPUS_COLUMNS).select(
        "n_rows", "timestamp_nulls", "sender_nulls", "content_nulls")


def null_profile_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in sender, content and amount of the prepared training rows."""
    prepared = transaction_rows(_corpus(spark, data_dir)).withColumn("amount", extract_amount("content"))
    return null_profile(prepared, ["sender", "content", "amount"])


def null_fill_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with null content replaced by the empty string."""
    return fill_content(_corpus(spark, data_dir))


def transaction_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows whose content holds a transaction keyword (case-sensitive)."""
    return transaction_rows(_corpus(spark, data_dir))


def transaction_filter_any_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows whose content holds a transaction keyword in any ASCII letter case."""
    return transaction_rows(_corpus(spark, data_dir), ignore_case=True)


def parse_corpus_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus's text times as UTC instants; unreadable forms give null."""
    return _corpus(spark, data_dir).select("timestamp", parse_text_time("timestamp").alias("ts"))


def corpus_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written as training CSV and read back as strings."""
    path = f"{new_run_dir(spark, 'corpus_csv')}/corpus"
    write_csv(_corpus(spark, data_dir), path)
    return read_training_csv(spark, path)


def scoring_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A scoring file (the corpus as CSV) read with column types inferred from its values."""
    path = f"{new_run_dir(spark, 'scoring_csv')}/messages"
    write_csv(_corpus(spark, data_dir), path)
    return read_scoring_csv(spark, path)


def transaction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction rows, before amounts, written as CSV to a new location and read back."""
    path = f"{new_run_dir(spark, 'transactions')}/transactions"
    write_csv(transaction_rows(_corpus(spark, data_dir)), path)
    return read_training_csv(spark, path)


_KEYWORD_TEST = " OR ".join(
    f"contains(coalesce(content, ''), '{k}')"
    for k in ("paid", "debited", "credited", "transferred", "spent", "received"))

# Row count and nulls per corpus column.
CORPUS_NULL_PROFILE_SQL = """
SELECT count(*) AS n_rows, count(*) - count(timestamp) AS timestamp_nulls,
       count(*) - count(sender) AS sender_nulls, count(*) - count(content) AS content_nulls
FROM sms_corpus
"""

# Nulls of the prepared training rows: content is filled and amounts fall back to 0.
PREPARED_NULL_PROFILE_SQL = f"""
SELECT count(*) AS n_rows, count(*) - count(sender) AS sender_nulls,
       CAST(0 AS BIGINT) AS content_nulls, CAST(0 AS BIGINT) AS amount_nulls
FROM sms_corpus WHERE {_KEYWORD_TEST}
"""

# The corpus with null content filled.
FILLED_CORPUS_SQL = """
SELECT timestamp, sender, coalesce(content, '') AS content FROM sms_corpus
"""

# Transaction rows, case-sensitive.
TRANSACTION_ROWS_SQL = f"""
SELECT timestamp, sender, coalesce(content, '') AS content FROM sms_corpus WHERE {_KEYWORD_TEST}
"""

# Transaction rows, any ASCII case.
TRANSACTION_ROWS_ANY_CASE_SQL = """
SELECT timestamp, sender, coalesce(content, '') AS content FROM sms_corpus
WHERE regexp_matches(coalesce(content, ''), '(?i)(paid|debited|credited|transferred|spent|received)')
"""

# Transaction rows after a CSV round trip: empty strings read back as null.
TRANSACTION_EXPORT_SQL = f"""
SELECT nullif(timestamp, '') AS timestamp, nullif(sender, '') AS sender,
       nullif(coalesce(content, ''), '') AS content
FROM sms_corpus WHERE {_KEYWORD_TEST}
"""

# The corpus after a CSV round trip: empty strings read back as null.
CORPUS_ROUNDTRIP_SQL = """
SELECT nullif(timestamp, '') AS timestamp, nullif(sender, '') AS sender, nullif(content, '') AS content
FROM sms_corpus
"""

# Text times: only the exact 19-character form, read as UTC.
CORPUS_TIMES_SQL = """
SELECT timestamp,
       CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN timezone('UTC', try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')) END AS ts
FROM sms_corpus
"""
