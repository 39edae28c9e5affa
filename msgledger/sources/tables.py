"""The stored tables, read from a data folder holding ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msgledger.workspace import is_dir, path_exists

TABLES = (
    "sms_corpus", "phone_inbox", "sms_uploads", "cluster_labels", "ledger_docs",
    "sync_cursors", "summary_requests",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table. Column selection and filters applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern from which a stored table, one file or many, is read as a stream."""
    path = table_path(data_dir, name)
    if is_dir(spark, path):
        return path, "*.parquet"
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return data_dir, f"{name}.parquet"
