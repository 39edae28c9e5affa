"""Exact search for the vectors with the highest inner products, by trees over queries and data.

Queries and data are dealt to balls around common centres and cut into blocks. A first search of each
query block in one data block gives scores to beat. After that a query block meets only those data
blocks whose ball can hold a better score, and within a pair of blocks the same test prunes pairs of
smaller balls.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from msgledger.llm.storage import write_once

CENTRES = 32
#: Vectors from which the centres are chosen. Any choice gives the same results.
CENTRE_SAMPLE = 2_000
QUERY_BLOCK, DATA_BLOCK, LEAF = 1_000, 4_000, 256

_BLOCK = "size int, block long, ids binary, vectors binary, centre array<double>, radius double"
_FOUND = "query_id long, query_row long, vec_id long, _row long, score long"


def _spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` points, each the farthest from those before it, as a cover tree's top level."""
    chosen, far = [0], np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < min(count, len(points)) and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


@dataclass
class Ball:
    """Rows of a block, the radius that covers them around their centre, and the balls inside."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    inside: list[Ball] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """Balls within balls, down to ``LEAF`` rows or rows that are all equal."""
    rows = np.arange(len(vectors)) if rows is None else rows
    points = vectors[rows]
    centre = points.mean(axis=0)
    ball = Ball(rows, centre, float(np.linalg.norm(points - centre, axis=1).max()))
    if len(rows) > LEAF and ball.radius > 0:
        centres = _spread_out(points, 8)
        nearest = np.stack([np.linalg.norm(points - c, axis=1) for c in centres]).argmin(axis=0)
        parts = [rows[nearest == i] for i in range(len(centres))]
        if max(map(len, parts)) < len(rows):
            ball.inside = [cover_tree(vectors, part) for part in parts if len(part)]
    return ball


def _bound(a: Ball, b: Ball) -> float:
    """No inner product between the two balls is higher."""
    reach = (a.centre @ b.centre + a.radius * np.linalg.norm(b.centre) + b.radius * np.linalg.norm(a.centre)
             + a.radius * b.radius)
    return float(reach + 1e-9 * abs(reach) + 1e-6)


def _products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point is exact below 2^53."""
    largest = float(np.abs(queries).max()) * float(np.abs(data).max()) * queries.shape[1]
    if largest < 2 ** 53:
        return (queries.astype(float) @ data.astype(float).T).astype(np.int64)
    return queries @ data.T


def search_blocks(queries: np.ndarray, query_rows: np.ndarray, data: np.ndarray, data_ids: np.ndarray,
                  worst: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best data rows that reach its ``worst`` score: (query, data row, score).

    ``data_ids`` has the id and row number of each data vector in ascending order of ids. ``worst``
    rises as better scores are found.
    """
    best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]

    def visit(a: Ball, b: Ball) -> None:
        if _bound(a, b) < worst[a.rows].min():
            return
        if a.inside or b.inside:
            split_b = b.inside and (not a.inside or b.radius >= a.radius)
            pairs = [(a, part) for part in b.inside] if split_b else [(part, b) for part in a.inside]
            for pair in sorted(pairs, key=lambda pair: -_bound(*pair)):
                visit(*pair)
            return
        scores = _products(queries[a.rows], data[b.rows])
        for query, row in zip(a.rows, scores):
            good = np.flatnonzero((row >= worst[query]) & (data_ids[b.rows, 1] != query_rows[query]))
            if len(good):
                at = np.concatenate([best[query][0], b.rows[good]])
                score = np.concatenate([best[query][1], row[good]])
                order = np.lexsort((at, -score))[:k]
                best[query] = at[order], score[order]
                if len(order) == k:
                    worst[query] = max(worst[query], score[order[-1]])

    visit(cover_tree(queries.astype(float)), cover_tree(data.astype(float)))
    counts = [len(at) for at, _ in best]
    return (np.repeat(np.arange(len(queries)), counts), np.concatenate([at for at, _ in best]),
            np.concatenate([score for _, score in best]))


def _pack(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["vec_id", "_row"])
    vectors = np.array(group["vector"].tolist(), dtype=np.int64)
    centre = vectors.mean(axis=0)
    radius = np.linalg.norm(vectors - centre, axis=1).max()
    return pd.DataFrame([{"size": group["size"].iloc[0], "block": group["block"].iloc[0],
                          "ids": group[["vec_id", "_row"]].to_numpy(np.int64).tobytes(),
                          "vectors": vectors.tobytes(), "centre": centre, "radius": radius}])


def _blocks(vectors: DataFrame, limit: int, name: str) -> DataFrame:
    """``vectors`` as blocks of about ``limit`` rows, however many share a ball."""
    sizes = vectors.groupBy("size", "ball").agg(F.ceil(F.count(F.lit(1)) / limit).alias("parts"))
    part = F.pmod(F.xxhash64("_row"), F.col("parts"))
    dealt = vectors.join(F.broadcast(sizes), ["size", "ball"]).withColumn("block", part * CENTRES + F.col("ball"))
    return write_once(dealt.select("size", "block", "vec_id", "_row", "vector").groupBy("size", "block")
                      .applyInPandas(_pack, _BLOCK), name)


def _search(k: int) -> Callable[[object], object]:
    def run(batches):
        for batch in batches:
            for pair in batch.itertuples():
                ids, other = (np.frombuffer(b, np.int64).reshape(-1, 2) for b in (pair.q_ids, pair.ids))
                queries, data = (np.frombuffer(b, np.int64).reshape(-1, pair.size) for b in (pair.q_vectors, pair.vectors))
                worst = np.full(len(ids), -np.inf if pair.worst is None or np.isnan(pair.worst) else pair.worst)
                query, at, score = search_blocks(queries, ids[:, 1], data, other, worst, k)
                yield pd.DataFrame({"query_id": ids[query, 0], "query_row": ids[query, 1], "vec_id": other[at, 0],
                                    "_row": other[at, 1], "score": score})
    return run


def top_products(rows: DataFrame, is_query: str, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows, ties to smaller ids.

    ``rows`` has ``vec_id`` and ``embedding``; a component x counts as floor(``scale`` * x). Rows for
    which the SQL condition ``is_query`` holds are queries. Vectors that are null, empty, or hold a null
    or non-finite component take no part, and only vectors of equal length are compared. Scores must fit
    64 bits. Repeated rows are separate candidates. Returns ``query_id``, ``rank``, ``vec_id``, ``score``.
    """
    spark = rows.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = write_once(rows.where("vec_id is not null and size(embedding) > 0").where(usable).select(
        F.col("vec_id").cast("long"), F.size("embedding").alias("size"), F.monotonically_increasing_id().alias("_row"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")), "whole_vectors")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "_row").limit(CENTRE_SAMPLE).select("size", "vector").collect()
    centres = spark.sparkContext.broadcast({
        size: _spread_out(np.array([r.vector for r in sample if r["size"] == size], float), CENTRES)
        for size in {r["size"] for r in sample}})

    @F.pandas_udf("int")
    def ball(column: pd.Series) -> pd.Series:
        return pd.Series([int(np.linalg.norm(centres.value[len(v)] - v, axis=1).argmin())
                          if len(v) in centres.value else 0 for v in column], dtype="int32")

    vectors = write_once(vectors.withColumn("ball", ball("vector")), "dealt_vectors")
    data = _blocks(vectors, DATA_BLOCK, "data_blocks")
    queries = _blocks(vectors.where(is_query), QUERY_BLOCK, "query_blocks").select(
        "size", *[F.col(c).alias(f"q_{c}") for c in ("block", "ids", "vectors", "centre", "radius")])

    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    balls = data.select("size", "block", "centre", "radius")
    reach = (dot("q_centre", "centre") + F.col("q_radius") * F.sqrt(dot("centre", "centre"))
             + F.col("radius") * F.sqrt(dot("q_centre", "q_centre")) + F.col("q_radius") * F.col("radius"))
    pairs = write_once(queries.select("size", "q_block", "q_centre", "q_radius").join(balls, "size")
                       .select("size", "q_block", "block", (reach * (1 + 1e-9 * F.signum(reach)) + 1e-3).alias("reach")),
                       "block_pairs")

    def search(chosen: DataFrame) -> DataFrame:
        return chosen.join(queries, ["size", "q_block"]).join(data.select("size", "block", "ids", "vectors"),
                                                             ["size", "block"]).select(
            "size", "q_ids", "q_vectors", "ids", "vectors", "worst").mapInPandas(_search(k), _FOUND)

    first = pairs.groupBy("size", "q_block").agg(F.max_by("block", F.struct("reach", "block")).alias("block"))
    found = write_once(search(first.withColumn("worst", F.lit(None).cast("double"))), "first_scores")
    # A query block's score to beat is the lowest kth score among its queries, if all have k.
    worst = found.groupBy("query_row").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("score"))
    dealt = vectors.where(is_query).join(worst, vectors["_row"] == worst["query_row"], "left")
    sizes = vectors.where(is_query).groupBy("size", "ball").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).alias("parts"))
    to_beat = (dealt.join(F.broadcast(sizes), ["size", "ball"])
               .withColumn("q_block", F.pmod(F.xxhash64("_row"), F.col("parts")) * CENTRES + F.col("ball"))
               .groupBy("size", "q_block").agg(F.min(F.when(F.col("n") >= k, F.col("score").cast("double"))
                                                     .otherwise(float("-inf"))).alias("worst")))
    rest = (pairs.join(first, ["size", "q_block", "block"], "left_anti").join(to_beat, ["size", "q_block"])
            .where("reach >= worst").select("size", "q_block", "block", "worst"))
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "_row"))
    return (found.unionByName(search(rest)).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector."""
    return top_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 50 = 0")
