"""Preparing messages: column naming, null fill, the transaction filter, null profiles, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgledger.functions.amount import extract_amount
from msgledger.functions.text import TRANSACTION_KEYWORDS, filled, is_transaction
from msgledger.functions.times import from_epoch_ms


def inbox_messages(inbox: DataFrame) -> DataFrame:
    """Message-store rows in message terms: sms_id, user_id, sender, date_ms, ts, content."""
    return inbox.select(
        "sms_id", "user_id", F.col("address").alias("sender"), "date_ms",
        from_epoch_ms("date_ms").alias("ts"), F.col("body").alias("content"))


def fill_content(df: DataFrame, content_col: str = "content") -> DataFrame:
    """Null content becomes the empty string; every other column and row is unchanged."""
    return df.withColumn(content_col, filled(content_col))


def transaction_rows(df: DataFrame, content_col: str = "content",
                     keywords: tuple[str, ...] = TRANSACTION_KEYWORDS,
                     ignore_case: bool = False) -> DataFrame:
    """Rows whose content (null as empty) holds a keyword; content comes out filled."""
    return fill_content(df, content_col).filter(is_transaction(content_col, keywords, ignore_case))


def with_amount(df: DataFrame, content_col: str = "content", out_col: str = "amount",
                corrected: bool = False) -> DataFrame:
    """Add the first rupee amount of ``content_col``."""
    return df.withColumn(out_col, extract_amount(content_col, corrected))


def null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: n_rows and ``<column>_nulls`` for each column, in a single pass."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in columns],
    )


def preview(df: DataFrame, order_col: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest ``order_col``: a top-k, not a full sort."""
    return df.orderBy(F.col(order_col).asc_nulls_last()).limit(n)
