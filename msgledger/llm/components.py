"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgledger.llm.storage import write_once


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def roots(edges: DataFrame) -> DataFrame:
    """Each linked node ``a`` but the smallest of its component, with that smallest node as ``b``.

    ``edges`` has columns ``a`` and ``b``. Neighbours are tied to the smallest one in turn, larger ones
    first, until every component is a star; the steps grow with the logarithm of the longest path.
    """
    edges = write_once(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a != b").distinct(), "links")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(low.withColumnRenamed("m", "b")).distinct())
        edges = write_once(small, "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges
