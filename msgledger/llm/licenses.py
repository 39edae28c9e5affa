"""License notices in texts, found by votes on diagonals.

Every two neighbouring words of a text are joined to the places where known notices hold the same two
words. Hits with one distance between text and notice lie on one diagonal; a copied notice fills its
diagonal. Neighbouring diagonals, which inserted or missing words leave, are merged, and the words
themselves are compared last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.llm.arrow_rows import small_slices
from msgledger.llm.storage import write_once
from msgledger.llm.text_hashes import WORD_BYTES, Words, find_words, lower_ascii, text_bytes, window_hashes

GRAM_WORDS = 2
#: Share of a notice's words that must stand in the text.
LEAST_SHARE = 0.8
#: Words that may be inserted or missing at one place of a notice.
NEAR_DIAGONALS = 3

#: Phrases that count wherever their words stand consecutively, with their labels.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

#: Label, the words that name the license and must all be there, and a sentence of its usual notice, of 64 words at most.
NOTICES = [
    ("apache-2.0", "apache license", "licensed under the apache license version 2 0"),
    ("apache-2.0", "apache license", "you may not use this file except in compliance with the apache license"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "mit license", "licensed under the mit license"),
    ("mit", "copy of this software", "permission is hereby granted free of charge to any person obtaining a copy "
     "of this software and associated documentation files"),
    ("bsd", "bsd license", "licensed under the bsd license"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without "
     "modification are permitted provided that the following conditions are met"),
    ("isc", "with or without fee", "permission to use copy modify and or distribute this software for any purpose "
     "with or without fee is hereby granted"),
    ("gpl-2.0", "general public license version 2", "licensed under the gnu general public license version 2"),
    ("gpl-3.0", "general public license version 3", "licensed under the gnu general public license version 3"),
    ("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license"),
    ("agpl", "affero general public license", "under the terms of the gnu affero general public license"),
    ("mpl-2.0", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "public domain", "this is free and unencumbered software released into the public domain"),
    ("cc-by-4.0", "cc by 4 0", "licensed under cc by 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-nd", "cc by nd", "licensed under cc by nd 4 0"),
    ("cc-by-nc-sa", "cc by nc sa", "licensed under cc by nc sa 4 0"),
    ("cc-by-nc-nd", "cc by nc nd", "licensed under cc by nc nd 4 0"),
    ("cc0", "cc0", "released under cc0 1 0 universal public domain dedication"),
]

_SPAN = "struct<label:string,start:long,end:long,share:double>"


def _words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    return find_words(lower_ascii(data), offsets, WORD_BYTES)


@lru_cache(maxsize=1)
def _known() -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Label, word hashes and flags of the naming words, phrases first."""
    out = []
    for label, name, notice in [(label, phrase, phrase) for label, phrase in PHRASES] + NOTICES:
        words, named = notice.split(), name.split()
        at = next(i for i in range(len(words)) if words[i:i + len(named)] == named)
        flags = np.zeros(len(words), bool)
        flags[at:at + len(named)] = True
        out.append((label, _words(pa.array([notice])).hashes, flags))
    return out


def _known_grams(spark: SparkSession) -> DataFrame:
    """The word pairs of all known notices: a few hundred rows, whatever the corpus."""
    rows = []
    for notice, (_, hashes, _) in enumerate(_known()):
        grams, _ = window_hashes(Words(hashes, hashes, hashes, np.array([0, len(hashes)])), GRAM_WORDS)
        rows += [(int(gram), notice, at) for at, gram in enumerate(grams.view(np.int64))]
    return spark.createDataFrame(rows, "gram long, notice int, at int")


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in small_slices(batches):
        words = _words(part["text"])
        hashes, whole = window_hashes(words, GRAM_WORDS)
        at = np.flatnonzero(whole)
        text = np.searchsorted(words.first, at, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [part["_text_key"].take(pa.array(text)), pa.array(at - words.first[text]),
             pa.array(hashes[at].view(np.int64))],
            names=["_text_key", "position", "gram"])


def _equal_words(text: np.ndarray, notice: np.ndarray, diagonal: int) -> np.ndarray:
    """Which words of ``notice`` stand in ``text`` at that distance."""
    same = np.zeros(len(notice), bool)
    a, b = max(0, -diagonal), min(len(notice), len(text) - diagonal)
    same[a:b] = text[a + diagonal:b + diagonal] == notice[a:b]
    return same


def _verified(text: np.ndarray, notices: np.ndarray, diagonals: np.ndarray,
              votes: np.ndarray) -> tuple[list[int], set[str], list[dict]]:
    """Starts of phrases, their labels, and the best notice at each place."""
    starts, labels, spans = [], set(), []
    order = np.lexsort((diagonals, notices))
    notices, diagonals, votes = notices[order], diagonals[order], votes[order]
    breaks = np.flatnonzero((np.diff(notices) != 0) | (np.diff(diagonals) > NEAR_DIAGONALS)) + 1
    for group in np.split(np.arange(len(notices)), breaks):
        number = int(notices[group[0]])
        label, words, named = _known()[number]
        if number < len(PHRASES):
            for diagonal in diagonals[group].tolist():
                if _equal_words(text, words, diagonal).all():
                    starts.append(diagonal)
                    labels.add(label)
            continue
        # Repeated notices can follow each other closely, so each diagonal looks only at its own neighbours.
        around, total = diagonals[group], np.append(0, np.cumsum(votes[group]))
        low, high = (np.searchsorted(around, around + reach) for reach in (-NEAR_DIAGONALS, NEAR_DIAGONALS + 1))
        # Each missing word costs two pairs.
        enough = total[high] - total[low] >= (2 * LEAST_SHARE - 1) * len(words) - 1
        for k in np.flatnonzero(enough):
            near = around[low[k]:high[k]].tolist()
            same = {d: _equal_words(text, words, d) for d in near}
            found = np.logical_or.reduce(list(same.values()))
            share = float(found.mean())
            if share >= LEAST_SHARE and any(hit[named].all() for hit in same.values()):
                places = [int(np.flatnonzero(hit)[edge]) + d + (edge != 0)
                          for d, hit in same.items() if hit.any() for edge in (0, -1)]
                spans.append({"label": label, "start": min(places), "end": max(places), "share": share})
    best, taken = [], np.zeros(len(text), bool)
    for span in sorted(spans, key=lambda s: (-s["share"], s["start"] - s["end"], s["start"], s["label"])):
        if not taken[span["start"]:span["end"]].any():
            taken[span["start"]:span["end"]] = True
            best.append(span)
    return sorted(starts), labels, sorted(best, key=lambda s: s["start"])


def _verify(batches: Iterator[pa.RecordBatch], names: list[str], types: pa.Schema) -> Iterator[pa.RecordBatch]:
    for part in small_slices(batches):
        words = _words(part["text"])
        rows = []
        for i, hits in enumerate(part["_hits"]):
            a, b = int(words.first[i]), int(words.first[i + 1])
            starts, labels, spans = [], set(), []
            if hits.is_valid:
                notices, diagonals, votes = (hits.values.field(k).to_numpy() for k in range(3))
                starts, labels, spans = _verified(words.hashes[a:b], notices, diagonals, votes)
            rows.append({"n_words": b - a, "n_base": len(starts), "first_word": starts[0] if starts else None,
                         "last_word": starts[-1] if starts else None, "base_labels": sorted(labels),
                         "labels": sorted(labels | {span["label"] for span in spans}), "licenses": spans,
                         "score": 1.0 if starts else max((span["share"] for span in spans), default=0.0)})
        found = pa.Table.from_pylist(rows, types).combine_chunks()
        kept = [name for name in part.schema.names if name not in ("_text_key", "_hits")]
        yield pa.RecordBatch.from_arrays([part[name] for name in kept] + [found[name].chunk(0) for name in names],
                                         names=kept + names)


def find_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with the license notices that each text holds.

    Adds ``n_words``; ``n_base``, ``first_word`` and ``last_word`` for the fixed phrases (the last two
    are null without one); ``base_labels`` and ``labels``, sorted; ``licenses``, the notices with their
    words from ``start`` to before ``end`` and the share of the notice found; and ``score``, the largest
    share, which is 1 for a phrase and 0 for none. These replace columns of the same names, and all
    other columns stay. Null texts count as empty.
    """
    fields = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
              "base_labels": "array<string>", "labels": "array<string>", "licenses": f"array<{_SPAN}>",
              "score": "double"}
    types = pa.schema([
        *((name, pa.int64()) for name in list(fields)[:4]),
        *((name, pa.list_(pa.string())) for name in ("base_labels", "labels")),
        ("licenses", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                         ("share", pa.float64())]))), ("score", pa.float64())])
    # Equal texts share their hits. Should two different texts share a key, the words tell them apart later.
    text = F.col("text").cast("string")
    rows = docs.drop(*fields).withColumns({"text": text, "_text_key": F.xxhash64(text)})
    grams = rows.select("_text_key", "text").mapInArrow(_grams, "_text_key long, position long, gram long")
    votes = (grams.join(F.broadcast(_known_grams(docs.sparkSession)), "gram")
             .groupBy("_text_key", "notice", (F.col("position") - F.col("at")).alias("diagonal"))
             .agg(F.bit_count(F.bit_or(F.expr("shiftleft(1L, at)"))).cast("long").alias("votes")))
    # A phrase must fill its diagonal; a changed notice may be spread over several.
    phrase = F.lit(False)
    for number, (_, words) in enumerate(PHRASES):
        phrase |= (F.col("notice") == number) & (F.col("votes") == len(words.split()) - GRAM_WORDS + 1)
    hits = write_once(votes.where(phrase | (F.col("notice") >= len(PHRASES))).groupBy("_text_key").agg(
        F.collect_list(F.struct("notice", "diagonal", "votes")).alias("_hits")), "notice_hits")
    marked = rows.join(hits, "_text_key", "left")
    out = marked.drop("_text_key", "_hits").withColumns({n: F.lit(None).cast(t) for n, t in fields.items()}).schema
    return marked.mapInArrow(lambda batches: _verify(batches, list(fields), types), out)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    found = find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")
