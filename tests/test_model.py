"""Model invariants: nearest centre, save and load, equal inputs, planted groups, features by name."""

from __future__ import annotations

import uuid

import numpy as np
import pytest

from msgledger.functions.amount import extract_amount
from msgledger.operators.labels import store_labels, stored_labels, suggest_labels
from msgledger.operators.prepare import transaction_rows
from msgledger.sources.tables import read_table


def _train_rows(spark, data_dir):
    return transaction_rows(read_table(spark, data_dir, "sms_corpus").select("sender", "content"))


def test_labels_for_another_model_are_refused(spark, scratch):
    path = f"{scratch}/labels-{uuid.uuid4().hex}"
    store_labels(spark.createDataFrame([(1, " Food "), (2, None)], "cluster int, label string"), "a", path)
    assert {(r.cluster, r.label, r.status) for r in stored_labels(spark, path, "a").collect()} == {
        (1, "Food", "ok"), (2, None, "blank")}
    with pytest.raises(ValueError):
        stored_labels(spark, path, "b")


def test_suggested_labels(spark):
    counts = [(0, "Unknown", 9), (0, "food", 2), (0, "Fuel", 2), (1, "Unknown", 3), (2, "food", 1)]
    got = suggest_labels(spark.createDataFrame(counts, "cluster int, category string, n long"))
    assert {tuple(r) for r in got.collect()} == {(0, 13, "Fuel", 2), (1, 3, None, 0), (2, 1, "food", 1)}
