"""Links between vectors of one label that point almost the same way, by hashing to a lattice.

Several random projections to eight dimensions are decoded to the nearest point of the E8 lattice.
Vectors are compared if one's point is the other's or one of the points next to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.llm.components import roots
from msgledger.llm.storage import write_once
from msgledger.llm.text_hashes import mix

SIMILARITY = 0.98
TABLES, PROBES = 5, 12
#: Lattice steps per unit of distance between vectors, in each direction of a projection.
SCALE = 1.5


@lru_cache(maxsize=1)
def neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8."""
    whole = [[s if i == a else t if i == b else 0 for i in range(8)]
             for a, b in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    halves = [signs for signs in product((0.5, -0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]
    return np.array(whole + [list(h) for h in halves])


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest integer points whose coordinates add up to an even number."""
    near = np.rint(points)
    off = points - near
    worst = np.abs(off).argmax(axis=1)
    rows = np.flatnonzero(near.sum(axis=1) % 2)
    near[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
    return near


def decode(points: np.ndarray) -> np.ndarray:
    """The nearest point of E8 to each row."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def _key(cells: np.ndarray, table: int) -> np.ndarray:
    key = np.full(cells.shape[:-1], table + 1, np.uint64)
    for place in range(8):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + (cells[..., place] * 2).astype(np.int64).view(np.uint64))
    return key.view(np.int64)


def cells(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each vector's cell, and of the cells next to it, by table."""
    units = vectors / np.linalg.norm(vectors / np.abs(vectors).max(axis=1, keepdims=True), axis=1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    rng = np.random.default_rng(11)
    own, near = [], []
    for table in range(TABLES):
        points = units @ (rng.standard_normal((units.shape[1], 8)) * SCALE) + rng.random(8)
        cell = decode(points)
        closest = np.argpartition(-(points - cell) @ neighbours().T, PROBES, axis=1)[:, :PROBES]
        own.append(_key(cell, table))
        near.append(_key(cell[:, None] + neighbours()[closest], table))
    return np.stack(own, axis=1), np.concatenate(near, axis=1)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch["vector"].to_pylist()
        for size in {len(v) for v in vectors}:
            at = [i for i, v in enumerate(vectors) if len(v) == size]
            own, near = cells(np.array([vectors[i] for i in at]))
            keys = np.concatenate([own, near], axis=1)
            rows = batch["node"].take(pa.array(np.repeat(at, keys.shape[1])))
            is_own = np.tile(np.arange(keys.shape[1]) < TABLES, len(at))
            yield pa.RecordBatch.from_arrays([rows, pa.array(keys.reshape(-1)), pa.array(is_own)],
                                             names=["node", "cell", "is_own"])


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def link_vectors(rows: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for each row of ``vec_id``, ``embedding``, ``label``.

    Vectors are linked if their labels are equal and their cosine is at least ``similarity``. Vectors
    without a label, without a direction, or with a null or non-finite component have no links. Equal
    vectors are compared once and counted as often as they occur. Other columns are ignored.
    """
    rows = write_once(rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"),
                                  "label", F.monotonically_increasing_id().alias("_row")), "vectors")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where("label is not null and vector is not null").where(finite).where(
        F.exists("vector", lambda x: x != 0))
    nodes = write_once(usable.groupBy("label", "vector").agg(F.min("_row").alias("node"),
                                                              F.count(F.lit(1)).alias("copies")), "distinct_vectors")
    members = usable.join(nodes, ["label", "vector"]).select("_row", "node", "copies")
    keys = write_once(nodes.select("node", "vector").mapInArrow(_hash, "node long, cell long, is_own boolean")
                      .join(nodes.select("node", "label"), "node"), "cells")
    pairs = (keys.where("is_own").select("label", "cell", F.col("node").alias("a"))
             .join(keys.select("label", "cell", F.col("node").alias("b")), ["label", "cell"]).where("a != b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    largest = F.array_max(F.transform("vector", F.abs))
    scaled = nodes.withColumn("vector", F.transform("vector", lambda x: x / largest)).withColumn(
        "length", F.sqrt(_dot(F.col("vector"), F.col("vector"))))
    a = scaled.select(F.col("node").alias("a"), F.col("vector").alias("of_a"), F.col("length").alias("length_a"),
                      F.col("copies").alias("copies_a"))
    b = scaled.select(F.col("node").alias("b"), F.col("vector").alias("of_b"), F.col("length").alias("length_b"),
                      F.col("copies").alias("copies_b"))
    links = write_once(pairs.join(a, "a").join(b, "b").where(F.size("of_a") == F.size("of_b"))
                       .where(_dot(F.col("of_a"), F.col("of_b")) / (F.col("length_a") * F.col("length_b")) >= similarity)
                       .select("a", "b", "copies_a", "copies_b"), "vector_links")
    linked = (links.select(F.col("a").alias("node"), F.col("copies_b").alias("n"))
              .unionByName(links.select(F.col("b").alias("node"), F.col("copies_a").alias("n")))
              .groupBy("node").agg(F.sum("n").alias("others")))
    placed = (members.join(linked, "node", "left")
              .join(roots(links).select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left")
              .select("_row", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                      F.coalesce("root", "node").alias("root")))
    out = write_once(rows.select("_row", "vec_id").join(placed, "_row", "left"), "placed_vectors")
    smallest = out.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return out.join(smallest, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of links and component, and whether it is the one to keep."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
