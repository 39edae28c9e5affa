"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgledger.llm.arrow_rows import small_slices
from msgledger.llm.byte_tokens import encode
from msgledger.llm.pack_plan import plan
from msgledger.llm.storage import write_once
from msgledger.llm.word_table import read_tokenizer

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0

_TOKENIZED = ("doc_id long, doc_tokens long, shard int, whole_before long, tail_length int, "
              "tail_rank long, whole binary, tail binary")


def _tokenize(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids in 16 bits where they fit, cut into whole sequences and a tail.

    ``tail_rank`` counts the tails of equal length within the task that wrote them, ``whole_before``
    the whole sequences.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, whole_before, ranks = TaskContext.get().partitionId(), 0, Counter()
        for rows in small_slices(batches):
            out = []
            for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist()):
                ids = np.append(encode(tokenizer_json.value, text or ""), end_id).astype("<u4")
                cut = len(ids) // capacity * capacity
                tail = len(ids) - cut
                out.append((doc_id, len(ids), shard, whole_before, tail, ranks[tail],
                            _narrow(ids[:cut]), _narrow(ids[cut:])))
                whole_before += cut // capacity
                ranks[tail] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*out), (
                    pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(),
                    pa.binary(), pa.binary()))],
                names=["doc_id", "doc_tokens", "shard", "whole_before", "tail_length", "tail_rank",
                       "whole", "tail"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, _TOKENIZED)


def _narrow(ids: np.ndarray) -> bytes:
    """One width byte, then the ids."""
    small = not len(ids) or ids.max() < 1 << 16
    return b"\2" + ids.astype("<u2").tobytes() if small else b"\4" + ids.tobytes()


def _widen(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, f"<u{stored[0]}", offset=1).astype("<u4")


def _runs(spark: SparkSession, histogram: dict[int, int], capacity: int) -> DataFrame:
    """The plan as rows; their number depends on ``capacity`` only."""
    rows = [(run.length, run.first, run.first + run.count, run.at, run.step) for run in plan(histogram, capacity)]
    return spark.createDataFrame(rows, "run_length int, first long, beyond long, at long, step long")


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
         end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Every document's token ids in pieces, each with its place in a sequence of ``capacity`` ids.

    Returns ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (place in the sequence), and ``ids`` (little-endian 32-bit, binary).
    Each document ends with ``end_id``. A document's whole sequences stand alone; its tail is packed
    with others, shortest pack first over the histogram of tail lengths, and joined back to the plan
    by rank. Sequences have little padding: at most one in a hundred ids, but for the last one.

    Null and empty texts give the end id alone. Repeated rows are packed once each, an empty table
    gives no rows, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    tokenized = write_once(_tokenize(docs, tokenizer_path, capacity, end_id), "tokenized")
    tails = tokenized.where("tail_length > 0")
    # Ranks continue from task to task, so tails of one common length never meet in one task.
    counts = tails.groupBy("shard", "tail_length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("tail_length").orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1)
    shards = counts.select("shard", "tail_length",
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = {row.tail_length: row.n
                 for row in counts.groupBy("tail_length").agg(F.sum("n").alias("n")).collect()}
    runs = F.broadcast(_runs(docs.sparkSession, histogram, capacity))
    placed = (
        tails.join(shards, ["shard", "tail_length"]).withColumn("rank", F.col("before") + F.col("tail_rank"))
        .join(runs, (F.col("tail_length") == F.col("run_length"))
              & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("beyond")))
        .withColumn("place", F.col("at") + (F.col("rank") - F.col("first")) * F.col("step"))
        .withColumn("room", capacity - F.col("place") % capacity))
    # A tail that is longer than the room left goes on in the next sequence.
    parts = F.array(F.struct(F.lit(0).cast("long").alias("at"), F.least("room", "tail_length").alias("size")),
                    F.struct(F.col("room").alias("at"), (F.col("tail_length") - F.col("room")).alias("size")))
    tail_pieces = placed.select(
        "doc_id", "doc_tokens", "tail", "tail_length", "place", F.explode(parts).alias("part")).where("part.size > 0").select(
        "doc_id", "doc_tokens", F.col("tail").alias("stored"), "part.at", "part.size",
        (F.col("doc_tokens") - F.col("tail_length") + F.col("part.at")).alias("start"),
        # Packed sequences have even numbers, whole ones odd numbers.
        (F.floor((F.col("place") + F.col("part.at")) / capacity) * 2).alias("sequence_id"),
        ((F.col("place") + F.col("part.at")) % capacity).alias("offset"))
    piece = F.explode(F.sequence(F.lit(0).cast("long"),
                                 F.floor(F.col("doc_tokens") / capacity) - 1))
    whole_pieces = (
        tokenized.where(F.col("doc_tokens") >= capacity)
        .select("doc_id", "doc_tokens", "shard", "whole_before", "whole", piece.alias("piece"))
        .select("doc_id", "doc_tokens",
                # The slice is taken here, so that a long document isn't copied for each piece.
                F.concat(F.substring("whole", 1, 1), F.expr(
                    f"substring(whole, cast(2 + piece * {capacity} * ascii(substring(whole, 1, 1)) as int), "
                    f"{capacity} * ascii(substring(whole, 1, 1)))")).alias("stored"),
                F.lit(0).cast("long").alias("at"), F.lit(capacity).cast("long").alias("size"),
                (F.col("piece") * capacity).alias("start"),
                ((F.shiftleft(F.col("shard").cast("long"), 36) + F.col("whole_before")
                  + F.col("piece")) * 2 + 1).alias("sequence_id"),
                F.lit(0).cast("long").alias("offset")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = [_widen(stored)[at:at + size].tobytes() for stored, at, size in zip(
                rows["stored"].to_pylist(), rows["at"].to_pylist(), rows["size"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["start"], rows["size"], rows["doc_tokens"],
                 rows["sequence_id"], rows["offset"], pa.array(ids, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return tail_pieces.unionByName(whole_pieces).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, "
             "offset long, ids binary")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
