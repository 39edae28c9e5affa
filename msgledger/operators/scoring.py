"""Scoring messages: amount, cluster and category.

The stand-in model clusters by amount alone, to the nearest of k centres spaced 500 rupees
apart (ties to the lower centre). It keeps every operator around the model checkable while the
trained model, whose cluster numbers have no fixed meaning, is used in production scoring.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.functions.amount import extract_amount
from msgledger.functions.text import is_transaction
from msgledger.operators import model as mdl
from msgledger.operators.labels import attach_category, category_lookup, stored_labels

CENTRE_SPACING_CENTS = 50_000

#: Adds ``amount``, ``cluster`` and ``category`` to messages with columns ``sender`` and ``content``.
Scorer = Callable[[DataFrame], DataFrame]


def stand_in_cluster(amount: Column, k: int = 10, spacing_cents: int = CENTRE_SPACING_CENTS) -> Column:
    """The k in 0..k-1 minimising |amount - k * spacing|, ties to the lower k, exactly in cents."""
    cents = (amount * 100).cast("long")
    nearest = F.floor((cents + F.lit(spacing_cents // 2 - 1)) / F.lit(spacing_cents))
    return F.least(F.greatest(nearest, F.lit(0)), F.lit(k - 1)).cast("int")


def score_fixed_centres(messages: DataFrame, lookup: DataFrame, content_col: str = "content",
                        k: int = 10, only_transactions: bool = False, corrected: bool = False) -> DataFrame:
    """Add amount, stand-in cluster and category.

    ``only_transactions`` keeps transaction messages only; ``corrected`` reads amounts with the
    corrected pattern.
    """
    if only_transactions:
        messages = messages.filter(is_transaction(content_col))
    scored = messages.withColumn("amount", extract_amount(content_col, corrected)).withColumn(
        "cluster", stand_in_cluster(F.col("amount"), k))
    return attach_category(scored, lookup)


def saved_model_scorer(spark: SparkSession, model_dir: str) -> Scorer:
    """Scores messages with the model saved in ``model_dir`` and the labels stored there; nothing is refitted."""
    model, model_id = mdl.load(spark, model_dir)
    lookup = category_lookup(spark, stored_labels(spark, f"{model_dir}/labels", model_id), len(model.centres))

    def score(messages: DataFrame) -> DataFrame:
        assigned = mdl.assign(model, messages)
        return attach_category(assigned.withColumn("amount", extract_amount("content")), lookup)

    return score
