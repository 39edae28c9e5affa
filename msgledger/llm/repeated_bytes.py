"""Removal of every long run of bytes that stands more than once in the corpus.

The smallest hash among the half-length runs inside a window is the window's anchor, so equal windows
have equal anchors. Anchors are rare, and most repeats are settled by comparing each anchor together
with all bytes that any window around it can reach. Only where these surroundings differ, which is at
the edges of a repeat, are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgledger.llm.arrow_rows import small_slices
from msgledger.llm.storage import write_once
from msgledger.llm.text_hashes import byte_sums, in_one_text, mix, run_hashes, sliding, text_bytes

WINDOW_BYTES = 200


@dataclass(frozen=True)
class _Anchors:
    """Anchors of many texts, and for each window its anchor's hash."""

    text: np.ndarray
    half: np.ndarray
    surroundings: np.ndarray
    low: np.ndarray
    high: np.ndarray
    smallest: np.ndarray
    whole: np.ndarray
    sums: np.ndarray


def _find_anchors(data: np.ndarray, offsets: np.ndarray, size: int) -> _Anchors | None:
    n, half = len(data), size // 2
    if n < size:
        return None
    sums, reach = byte_sums(data), size - half
    halves = run_hashes(sums, slice(0, n - half + 1), slice(half, n + 1))
    whole = in_one_text(offsets, n, size)
    smallest = sliding(halves, reach + 1, np.minimum)
    margin = np.zeros(reach, np.uint64)
    around = sliding(np.concatenate([margin, np.where(whole, smallest, 0), margin]), reach + 1, np.maximum)
    at = np.flatnonzero(around == halves)
    text = np.searchsorted(offsets, at, side="right") - 1
    low, high = np.maximum(at - reach, offsets[text]), np.minimum(at + size, offsets[text + 1])
    surroundings = mix(run_hashes(sums, low, high) + ((at - low) * (size * 2) + high - low).astype(np.uint64))
    return _Anchors(text, halves[at], surroundings, low, high, smallest, whole, sums)


def _anchor_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Each text's distinct anchors with their surroundings, and how often it holds them."""
    for part in small_slices(batches):
        found = _find_anchors(*text_bytes(part["text"]), size)
        if found is None:
            continue
        order = np.lexsort((found.surroundings, found.text))
        text, around = found.text[order], found.surroundings[order]
        new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (around[1:] != around[:-1]))[:len(text)])
        yield pa.RecordBatch.from_arrays(
            [part["_row"].take(pa.array(text[new])), pa.array(found.half[order][new].view(np.int64)),
             pa.array(around[new].view(np.int64)), pa.array(np.diff(np.append(new, len(text))), pa.int64())],
            names=["_row", "half", "around", "n"])


def _edge_runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Runs of at most ``size`` windows that share an anchor among the row's ``halves``, with the bytes they span."""
    for part in small_slices(batches):
        data, offsets = text_bytes(part["text"])
        found = _find_anchors(data, offsets, size)
        if found is None:
            continue
        keep = np.zeros(len(found.whole), bool)
        for i, halves in enumerate(part["halves"]):
            a, b = offsets[i], min(offsets[i + 1], len(keep))
            keep[a:b] = np.isin(found.smallest[a:b], halves.values.to_numpy().view(np.uint64))
        at = np.flatnonzero(keep & found.whole)
        if not len(at):
            continue
        anchor = found.smallest[at]
        first = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (anchor[1:] != anchor[:-1])))
        nth = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
        first = np.flatnonzero(nth % size == 0)
        low, high = at[first], at[np.append(first[1:], len(at)) - 1] + size
        text = np.searchsorted(offsets, low, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [part["_row"].take(pa.array(text)), pa.array(anchor[first].view(np.int64)),
             pa.array((low - offsets[text]).astype(np.int32)),
             pa.array([data[a:b].tobytes() for a, b in zip(low, high)], pa.binary())],
            names=["_row", "half", "start", "bytes"])


def _repeated_spans(runs: DataFrame, size: int) -> DataFrame:
    """Per row, the spans that repeated windows of its ``runs`` cover.

    Equal windows have equal anchors, so runs are dealt out by anchor and only then taken apart into windows. Two
    windows of a run overlap or touch, so its first and last repeated window bound all that is covered.
    """
    parts = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    windows = runs.repartition(parts, "half").select(
        "*", F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - size)).alias("step")).select(
        "half", "_row", "start", "step", F.xxhash64(F.col("bytes").substr(F.col("step") + 1, F.lit(size))).alias("window"))
    again = windows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("half", "window"))).where("n > 1")
    spans = again.groupBy("half", "_row", "start").agg(F.min("step").alias("first"), F.max("step").alias("last"))
    return spans.groupBy("_row").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("first")).alias("low"), (F.col("start") + F.col("last") + size).alias("high"))).alias("_spans"))


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for part in small_slices(batches):
        data, offsets = text_bytes(part["text"])
        change = np.zeros(len(data) + 1, np.int64)
        repeated = part["_around"]
        if repeated.null_count < len(repeated):
            found = _find_anchors(data, offsets, size)
            for i, around in enumerate(repeated):
                if around.is_valid and found is not None:
                    a, b = np.searchsorted(found.text, [i, i + 1])
                    hit = a + np.flatnonzero(np.isin(found.surroundings[a:b],
                                                     around.values.to_numpy().view(np.uint64)))
                    np.add.at(change, found.low[hit], 1)
                    np.add.at(change, found.high[hit], -1)
        for i, spans in enumerate(part["_spans"]):
            if spans.is_valid:
                low, high = (edge.to_numpy() for edge in spans.values.flatten())
                np.add.at(change, offsets[i] + low, 1)
                np.add.at(change, offsets[i] + high, -1)
        gone = np.cumsum(change[:-1]) > 0
        lengths = np.diff(offsets)
        for i in np.flatnonzero(part["_is_copy"].to_numpy(zero_copy_only=False).astype(bool) & (lengths >= size)):
            gone[offsets[i]:offsets[i + 1]] = True
        kept, removed, spans = [], [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            kept.append(data[a:b][~gone[a:b]].tobytes())
            removed.append(int(gone[a:b].sum()))
            spans.append(int((np.diff(np.append(False, gone[a:b]).astype(np.int8)) == 1).sum()))
        columns = dict(zip(part.schema.names, part.columns))
        columns |= {"kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(lengths, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())}
        names = [name for name in columns if name not in ("_row", "_is_copy", "_around", "_spans")]
        yield pa.RecordBatch.from_arrays([columns[name] for name in names], names=names)


def cut_repeated_bytes(docs: DataFrame, size: int = WINDOW_BYTES) -> DataFrame:
    """``docs`` with the bytes that no repeated ``size``-byte string covers.

    A string is repeated if it starts anywhere else too, in the same document or another; all its
    places are cut. ``kept`` holds the remaining UTF-8 bytes, ``n_bytes`` the text's length, ``n_removed``
    the bytes cut and ``n_spans`` the unbroken runs cut; they replace columns of those names. All
    other columns stay. Null texts count as empty. Rows are told apart even if their ids repeat or are null.
    """
    rows = write_once(docs.drop("kept", "n_bytes", "n_removed", "n_spans").withColumns({
        "text": F.col("text").cast("string"), "_row": F.monotonically_increasing_id()}), "numbered_texts")
    # Copies of a whole text are cut whole; one of them stands for all in the search.
    texts = rows.select("_row", F.sha2(F.col("text").cast("binary"), 256).alias("text_hash")).where(
        "text_hash is not null")
    shared = texts.groupBy("text_hash").agg(F.min("_row").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = write_once(texts.join(shared, "text_hash").select(
        "_row", F.lit(True).alias("_is_copy"), (F.col("_row") != F.col("first")).alias("later")), "text_copies")
    searched = rows.select("_row", "text").join(copies.where("later"), "_row", "left_anti")

    # Anchors are dealt out by hash once; all that is asked about equal ones is answered there.
    alike, same_half = Window.partitionBy("half", "around"), Window.partitionBy("half")
    anchors = searched.mapInArrow(lambda batches: _anchor_rows(batches, size), "_row long, half long, around long, n long")
    anchors = anchors.withColumns({"alike": F.sum("n").over(alike), "first": F.min("_row").over(alike)}).withColumns({
        "total": F.sum("n").over(same_half),
        "differ": F.min("around").over(same_half) != F.max("around").over(same_half)}).where("total > 1")
    anchors = write_once(anchors.select("_row", "half", "around", (F.col("alike") > 1).alias("settled"),
                                        (F.col("differ") & (F.col("_row") == F.col("first"))).alias("edge")),
                         "repeated_anchors")
    settled = anchors.where("settled").groupBy("_row").agg(F.collect_list("around").alias("_around"))
    # Of equal surroundings, one place stands for all.
    edges = anchors.where("edge").groupBy("_row").agg(F.collect_set("half").alias("halves"))
    runs = searched.join(edges, "_row").select("_row", "text", "halves").mapInArrow(
        lambda batches: _edge_runs(batches, size), "_row long, half long, start int, bytes binary")
    spans = write_once(_repeated_spans(runs, size), "repeated_spans")

    marked = (rows.join(copies.drop("later"), "_row", "left").join(settled, "_row", "left")
              .join(spans, "_row", "left").withColumn("_is_copy", F.coalesce("_is_copy", F.lit(False))))
    zero = F.lit(0).cast("long")
    out = marked.drop("_row", "_is_copy", "_around", "_spans").withColumns(
        {"kept": F.lit(b""), "n_bytes": zero, "n_removed": zero, "n_spans": zero}).schema
    return marked.mapInArrow(lambda batches: _cut(batches, size), out)


def cut_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document repeat elsewhere, and a digest of the bytes that stay."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return cut_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                           F.sha2("kept", 256).alias("kept_sha256"))
