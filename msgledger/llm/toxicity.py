"""Toxicity scores from confirmed toxic examples and unlabelled text.

The classifier is trained by non-negative positive-unlabelled learning: the risk of calling
unlabelled text clean is corrected by the share of toxic text among it, and never falls below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.llm.arrow_rows import small_slices
from msgledger.llm.text_hashes import WORD_BYTES, find_words, lower_ascii, text_bytes

FEATURE_BITS = 18
#: Texts of each kind, confirmed toxic and unlabelled, that training reads at most.
TRAINING_TEXTS = 8_000
REJECT_FROM = 0.7
#: Likelihood ratio from which a word's link with toxic text isn't chance, given many thousand words.
CHANCE_RATIO = 16.0


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by hashed word; a text's score is the logistic of its distinct words' sum and bias."""

    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
        sums = np.bincount(text, self.weights[features], minlength=n_texts) + self.bias
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words of each text, as (feature, text number) in the order of the texts."""
    data, offsets = text_bytes(texts)
    words = find_words(lower_ascii(data), offsets, WORD_BYTES)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    keys = np.unique((text.astype(np.int64) << FEATURE_BITS)
                     | (words.hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    return keys & ((1 << FEATURE_BITS) - 1), keys >> FEATURE_BITS


def _pu_gradient(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the non-negative risk in each text's margin, under the logistic loss."""
    def chance(margin):
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    clean_risk = (np.logaddexp(0, unlabelled).mean() - prior * np.logaddexp(0, toxic).mean())
    as_toxic = prior * (chance(toxic) - 1) / len(toxic)
    toxic_part, clean_part = -prior * chance(toxic) / len(toxic), chance(unlabelled) / len(unlabelled)
    if clean_risk < 0:  # overfitted: climb back before going on
        return -toxic_part, -clean_part
    return as_toxic + toxic_part, clean_part


def _telling_words(in_toxic: np.ndarray, n_toxic: int, in_other: np.ndarray, n_other: int) -> np.ndarray:
    """Words in a larger share of toxic than of other texts, by a likelihood ratio beyond chance."""
    def fit_of(hits, total, share):
        share = np.clip(share, 1e-12, 1 - 1e-12)
        return hits * np.log(share) + (total - hits) * np.log1p(-share)

    toxic_share, other_share = in_toxic / n_toxic, in_other / n_other
    shared = (in_toxic + in_other) / (n_toxic + n_other)
    ratio = 2 * (fit_of(in_toxic, n_toxic, toxic_share) + fit_of(in_other, n_other, other_share)
                 - fit_of(in_toxic, n_toxic, shared) - fit_of(in_other, n_other, shared))
    return np.flatnonzero((ratio > CHANCE_RATIO) & (toxic_share > other_share))


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
          steps: int = 600, rate: float = 0.05, decay: float = 1e-5) -> ToxicityModel:
    """Fit on the features of each text. Without toxic or unlabelled texts every score is ``prior``."""
    size = 1 << FEATURE_BITS
    prior = min(max(prior, 1e-3), 0.999)
    if not toxic or not unlabelled:
        return ToxicityModel(np.zeros(size), float(np.log(prior / (1 - prior))))
    texts = [*toxic, *unlabelled]
    feature = np.concatenate(texts).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    n_toxic = len(toxic)
    chosen = _telling_words(np.bincount(feature[text < n_toxic], minlength=size), n_toxic,
                            np.bincount(feature[text >= n_toxic], minlength=size), len(unlabelled))
    column = np.full(size, -1)
    column[chosen] = np.arange(len(chosen))
    used = column[feature] >= 0
    feature, text = column[feature[used]], text[used]
    weights, bias = np.zeros(len(chosen)), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(text, weights[feature], minlength=len(texts)) + bias
        slope = np.concatenate(_pu_gradient(margin[:n_toxic], margin[n_toxic:], prior))
        gradient = np.append(np.bincount(feature, slope[text], minlength=len(chosen))
                             + decay * weights, slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        weights -= move[:-1]
        bias -= float(move[-1])
    full = np.zeros(size)
    full[chosen] = weights
    return ToxicityModel(full, bias)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Train on at most ``max_texts`` toxic and as many unlabelled texts, chosen by a hash of the id.

    Only rows that aren't held out are read. The share of toxic text is that among labelled rows.
    Null labels and ids without a document are ignored; of conflicting labels the toxic one counts.
    """
    known = (labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic")))
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    order = F.xxhash64("doc_id")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    usable = rows.where("doc_id is not null").where(~held_out(F.col("doc_id")))
    chosen = (known.where("toxic = 1").select("doc_id", F.lit(True).alias("is_toxic"))
              .orderBy(order).limit(max_texts)
              .unionByName(usable.select("doc_id", F.lit(False).alias("is_toxic"))
                           .orderBy(order).limit(max_texts)))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches):
            feature, text = _features(part["text"])
            cuts = np.searchsorted(text, np.arange(part.num_rows + 1))
            found = [feature[a:b].astype("<i4").tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([part["is_toxic"], pa.array(found, pa.binary())],
                                             names=["is_toxic", "features"])

    sample = (usable.join(F.broadcast(chosen), "doc_id").select("is_toxic", "text")
              .mapInArrow(hashed, "is_toxic boolean, features binary").collect())
    by_kind = {kind: [np.frombuffer(row.features, "<i4") for row in sample if row.is_toxic == kind]
               for kind in (True, False)}
    return train(by_kind[True], by_kind[False], prior or 0.0)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, which replaces one of that name.

    The whole text counts. Null and empty texts get the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches):
            feature, text = _features(part["text"])
            scores = shared.value.score(feature, text, part.num_rows)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)],
                                             names=[*part.schema.names, "toxicity"])

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias("toxicity")).schema)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, and whether its label was kept from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= REJECT_FROM).cast("int").alias("predicted"))
