"""Numbering rows in order, within groups, without putting a whole group in one task.

A ``row_number()`` window partitioned by a key sends every row of that key to one task, so one
device holding a third of all rows would stall the job. Instead the rows are range-partitioned
on the full sort key, which splits a large group across many partitions, and numbered locally.
Each (group, partition) piece then needs only the count of its group's rows in earlier
partitions: a small table with at most (groups + partitions) rows, summed with a window whose
groups are bounded by the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgledger.workspace import new_run_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _tag_in_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows in the total ``order`` with their partition and position, written and read back."""
    mid = F.monotonically_increasing_id()
    tagged = df.orderBy(*order).select(
        "*",
        F.shiftright(mid, _LOCAL_BITS).alias("_part"),
        (mid - F.shiftleft(F.shiftright(mid, _LOCAL_BITS), _LOCAL_BITS)).alias("_local"),
    )
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'ordered')}/rows"
    tagged.write.parquet(path)
    return spark.read.parquet(path)


def number_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                         out_col: str = "seq") -> DataFrame:
    """Add ``out_col``: 1, 2, ... within each group in the order of ``order_cols``.

    ``order_cols`` must make the order total (end with a unique column) so that a recomputed
    partition numbers its rows the same way after an executor loss.
    """
    tagged = _tag_in_order(df, [F.col(c) for c in group_cols] + list(order_cols))
    pieces = tagged.groupBy(*group_cols, "_part").agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = pieces.select(
        *[F.col(c).alias(f"_key_{i}") for i, c in enumerate(group_cols)],
        F.col("_part").alias("_key_part"), "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # Null group keys are ordinary values here, so join null-safely.
    cond = [F.col("_part") == F.col("_key_part")] + [
        F.col(c).eqNullSafe(F.col(f"_key_{i}")) for i, c in enumerate(group_cols)]
    joined = tagged.join(offsets, cond, "inner")
    seq = (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("long")
    return joined.select(*df.columns, seq.alias(out_col))


def global_rank(df: DataFrame, order_cols: list[Column], out_col: str = "rank") -> DataFrame:
    """Add ``out_col``: the 0-based position of each row in the total order ``order_cols``."""
    tagged = _tag_in_order(df, list(order_cols))
    # One row per partition: a proven small table, broadcast to every task.
    pieces = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = tagged.join(F.broadcast(offsets), "_part")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("long").alias(out_col))
