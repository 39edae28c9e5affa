"""Removal of passages that already stand earlier in the corpus, by level-wise doubling.

Runs of half the wanted length are counted first. Only where such a run occurs more than once can a
run of twice its length repeat, so only those are extended and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgledger.llm.arrow_rows import small_slices
from msgledger.llm.storage import write_once
from msgledger.llm.text_hashes import (NOT_SPACE, Words, find_words, mix, sliding, spelling_hashes, text_bytes,
                                       window_hashes)

WINDOW_WORDS = 20


def _words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, NOT_SPACE)
    return replace(words, hashes=spelling_hashes(data, words))


def _anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of half windows, each window's smallest among them, and whether the window is whole."""
    half = size // 2
    _, whole = window_hashes(words, size)
    if not len(whole):
        return np.empty(0, np.uint64), np.empty(0, np.uint64), whole
    halves, _ = window_hashes(words, half)
    return halves, sliding(halves, size - half + 1, np.minimum), whole


def _half_windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Each text's distinct anchors, and how often it holds them."""
    for part in small_slices(batches):
        words = _words(part["text"])
        halves, smallest, whole = _anchors(words, size)
        if not len(whole):
            continue
        # A half window is an anchor if it is the smallest of any whole window around it.
        margin = np.zeros(size - size // 2, np.uint64)
        around = sliding(np.concatenate([margin, np.where(whole, smallest, 0), margin]),
                          size - size // 2 + 1, np.maximum)
        at = np.flatnonzero(around == halves)
        text = np.searchsorted(words.first, at, side="right") - 1
        order = np.lexsort((halves[at], text))
        text, found = text[order], halves[at][order]
        new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (found[1:] != found[:-1]))[:len(text)])
        yield pa.RecordBatch.from_arrays(
            [part["_row"].take(pa.array(text[new])), pa.array(found[new].view(np.int64)),
             pa.array(np.diff(np.append(new, len(text))), pa.int64())], names=["_row", "half", "n"])


def _whole_windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Windows that hold a repeated half window."""
    for part in small_slices(batches):
        words = _words(part["text"])
        _, smallest, whole = _anchors(words, size)
        if not len(whole):
            continue
        hashes, _ = window_hashes(words, size)
        # 16 bits of a second hash, kept beside the place: with them, different windows are told apart.
        checks, _ = window_hashes(replace(words, hashes=mix(words.hashes + np.uint64(1))), size)
        keep = np.zeros(len(whole), bool)
        for i, halves in enumerate(part["halves"]):
            a, b = words.first[i], min(words.first[i + 1], len(whole))
            keep[a:b] = np.isin(smallest[a:b], halves.values.to_numpy().view(np.uint64))
        at = np.flatnonzero(keep & whole)
        text = np.searchsorted(words.first, at, side="right") - 1
        windows, check = hashes[at], (checks[at] >> np.uint64(48)).astype(np.int64)
        later = _repeats_here(part, text, windows, check)
        rows = part["_row"].take(pa.array(text))
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"].take(pa.array(text)), rows, pa.array((at - words.first[text] << 16) + check),
             pa.array(windows.view(np.int64)), pa.array(rows.to_numpy(), mask=~later)],
            names=["doc_id", "_row", "place", "window", "later_in"])


def _repeats_here(part: pa.RecordBatch, text: np.ndarray, windows: np.ndarray, check: np.ndarray) -> np.ndarray:
    """Which windows also start earlier in the texts of ``part``; they need no comparison with other texts."""
    ids = part["doc_id"]
    by_id = np.lexsort((part["_row"].to_numpy(), ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)))
    rank = np.empty(len(by_id), np.int64)
    rank[by_id] = np.arange(len(by_id))
    order = np.argsort(rank[text], kind="stable")
    order = order[np.argsort(windows[order], kind="stable")]
    same = (windows[order[1:]] == windows[order[:-1]]) & (check[order[1:]] == check[order[:-1]])
    later = np.zeros(len(text), bool)
    later[order[1:][same]] = True
    return later


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for part in small_slices(batches):
        data, offsets = text_bytes(part["text"])
        words = find_words(data, offsets, NOT_SPACE)
        copies = part["_is_copy"].to_pylist()
        texts, counts, removed = [], np.diff(words.first), []
        for i, starts in enumerate(part["_starts"]):
            n, first = int(counts[i]), int(words.first[i])
            gone = np.zeros(n, bool)
            if copies[i]:
                gone[:] = n >= size
            elif starts.is_valid:
                change = np.zeros(n + 1, np.int64)
                at = starts.values.to_numpy()
                np.add.at(change, at, 1)
                np.add.at(change, at + size, -1)
                gone = np.cumsum(change[:-1]) > 0
            removed.append(int(gone.sum()))
            if not removed[-1]:
                texts.append(part["text"][i].as_py())
                continue
            # A removed word takes the white space after it along.
            edges = np.append(words.starts[first:first + n], offsets[i + 1])
            turns = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
            pieces = [data[offsets[i]:edges[0]], *(data[edges[a]:edges[b]] for a, b in zip(turns[::2], turns[1::2]))]
            texts.append(b"".join(piece.tobytes() for piece in pieces).decode())
        columns = dict(zip(part.schema.names, part.columns))
        columns |= {"text": pa.array(texts, pa.string()), "n_words": pa.array(counts, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64())}
        names = [name for name in columns if name not in ("_row", "_is_copy", "_starts")]
        yield pa.RecordBatch.from_arrays([columns[name] for name in names], names=names)


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the words of any ``size``-word window that also starts earlier.

    Earlier means a smaller ``doc_id``, or the same document and an earlier start. All columns stay;
    ``n_words`` and ``n_removed`` are added and replace columns of those names. Kept words keep the
    white space after them. Null texts stay null and have no words. Rows with equal ids are ordered
    as they are read, and a null id comes first.
    """
    rows = write_once(docs.drop("n_words", "n_removed").withColumns({
        "doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string"),
        "_row": F.monotonically_increasing_id()}), "numbered_texts")
    # Later copies of a whole text go at once, so only its first one is searched.
    texts = rows.select("_row", "doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("text_hash")
                        ).where("text_hash is not null")
    first_texts = texts.groupBy("text_hash").agg(F.min(F.struct("doc_id", "_row")).alias("first"),
                                                 F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = (texts.join(first_texts, "text_hash").where("_row != first._row")
              .select("_row", F.lit(True).alias("_is_copy")))
    copies = write_once(copies, "text_copies")
    searched = rows.select("_row", "doc_id", "text").join(copies, "_row", "left_anti")

    # Each list of hashes is dealt out by hash once: counting and picking rows happen in the same place.
    anchors = searched.select("_row", "text").mapInArrow(
        lambda batches: _half_windows(batches, size), "_row long, half long, n long")
    candidates = (anchors.withColumn("n", F.sum("n").over(Window.partitionBy("half"))).where("n > 1")
                  .groupBy("_row").agg(F.collect_list("half").alias("halves")))
    windows = searched.join(candidates, "_row").select("_row", "doc_id", "text", "halves").mapInArrow(
        lambda batches: _whole_windows(batches, size), "doc_id long, _row long, place long, window long, later_in long")
    # A very common window is compared once per slice of texts; its other places are dealt out by their row.
    in_order = Window.partitionBy("window", "later_in").orderBy("doc_id", "_row", "place")
    later = (windows.select("_row", "place", "later_in", F.row_number().over(in_order).alias("nth"),
                            F.first("place").over(in_order).alias("first_place"))
             .where("later_in is not null or nth > 1 and place % 65536 = first_place % 65536")
             .groupBy("_row").agg(F.collect_list((F.shiftright("place", 16)).cast("int")).alias("_starts")))
    later = write_once(later, "later_windows")
    marked = rows.join(copies, "_row", "left").join(later, "_row", "left").withColumn(
        "_is_copy", F.coalesce("_is_copy", F.lit(False)))
    out = marked.drop("_row", "_is_copy", "_starts").withColumns(
        {"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return marked.mapInArrow(lambda batches: _cut(batches, size), out)


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the words that stay."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed",
                                       F.sha2(spaced.cast("binary"), 256).alias("kept_sha256"))
