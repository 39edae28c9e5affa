"""The spending ledger: amounts summed per (user, message instant, category).

Every operation here is a union followed by one group-by. Sums and counts aggregate partially
on each task before the shuffle, so a hot user or key costs one row per task, and no join
multiplies rows. Null key values are ordinary group values.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.functions.times import utc_month

KEY = ["user_id", "ts", "category"]
LEDGER_AMOUNT_TYPE = "decimal(28,2)"


def ledger_from_scored(scored: DataFrame) -> DataFrame:
    """user_id, ts, category, amount (sum), n_messages (count) from scored messages."""
    return scored.groupBy(*KEY).agg(
        F.sum("amount").cast(LEDGER_AMOUNT_TYPE).alias("amount"),
        F.count(F.lit(1)).alias("n_messages"),
    )


def merge_deltas(deltas: DataFrame) -> DataFrame:
    """One row per key from any number of partial ledgers (batches, retries, uploads)."""
    return deltas.groupBy(*KEY).agg(
        F.sum("amount").cast(LEDGER_AMOUNT_TYPE).alias("amount"),
        F.sum("n_messages").cast("long").alias("n_messages"),
    )


def upsert(stored: DataFrame, delta: DataFrame, stored_ts_col: str = "date") -> DataFrame:
    """Merge a delta into the stored ledger: amounts add up per key, missing keys are created.

    amount is the sum of the key's non-null stored amounts and its delta amount (null if it has
    neither); n_existing counts its stored rows; n_new is its delta's message count.
    """
    old = stored.select(
        "user_id", F.col(stored_ts_col).alias("ts"), "category",
        F.col("amount").cast("double").alias("amount"),
        F.lit(1).cast("long").alias("_old"), F.lit(0).cast("long").alias("_new"))
    new = delta.select(
        *KEY, F.col("amount").cast("double").alias("amount"),
        F.lit(0).cast("long").alias("_old"), F.col("n_messages").cast("long").alias("_new"))
    return old.unionByName(new).groupBy(*KEY).agg(
        F.sum("amount").alias("amount"),
        F.sum("_old").alias("n_existing"),
        F.sum("_new").alias("n_new"),
    )


def dedupe(stored: DataFrame, ts_col: str = "date") -> DataFrame:
    """Collapse rows repeating a key into one: summed amount, row count, smallest doc_id."""
    return stored.groupBy("user_id", ts_col, "category").agg(
        F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("n_docs"),
        F.min("doc_id").alias("first_doc_id"),
    )


def with_month(ledger: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add ``month``, the first day of the UTC month of the instant, the partition column."""
    return ledger.withColumn("month", utc_month(ts_col))


@contextmanager
def _sql_conf(spark: SparkSession, key: str, value: str):
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> None:
    """Write a table with microsecond timestamps, so ``ts`` filters can skip row groups.

    A partitioned table is range-partitioned on the partition column first, so each task writes
    few partition folders and a busy month is still split across tasks.
    """
    spark = df.sparkSession
    out = df
    if partition_by:
        out = df.repartitionByRange(*partition_by, *[c for c in KEY if c in df.columns])
    with _sql_conf(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"):
        writer = out.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
