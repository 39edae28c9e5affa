"""Byte-pair encoding of whole texts, and decoding of the ids."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.llm.arrow_rows import small_slices
from msgledger.llm.word_table import encode_and_decode, read_tokenizer


def encode_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``ids`` (little-endian 32-bit, binary), ``decoded``.

    Each task splits its texts into words, encodes each distinct word once, joins the ids back by
    position, and decodes through a join of ids with the vocabulary's pieces. The table of words
    stays in the worker from batch to batch and starts anew at a fixed size. A join of every word
    occurrence through a shuffle would move several times the corpus.

    A null text counts as empty and has no ids. Repeated rows each get their own result; other
    columns are ignored.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_slices(batches):
            texts = [text or "" for text in rows["text"].to_pylist()]
            coded = encode_and_decode(tokenizer_json.value, texts)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array([ids for ids, _ in coded], pa.binary()),
                 pa.array([text for _, text in coded], pa.string())],
                names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and digests of every document's ids and of the text they decode to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    coded = encode_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
