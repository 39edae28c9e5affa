"""Reports against reference SQL or plain Python over the same rows."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from msgledger.operators.labels import validate_labels
from msgledger.operators.prepare import transaction_rows
from msgledger.plans import report_jobs, upload_jobs
from msgledger.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cash_flow_and_books_match_reference(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(report_jobs.cash_flow(spark, path), duck(path), report_jobs.CASH_FLOW_SQL)
    rows = report_jobs.reconcile_ledger(spark, path).collect()
    uploaded = sum(r.amount for r in upload_jobs.ingest_uploads(spark, path).collect())
    excess = sum(r.excess_amount for r in upload_jobs.correct_resent_uploads(spark, path).collect())
    assert sum(r.uploaded_amount for r in rows) == uploaded - excess
    instants = read_table(spark, path, "ledger_docs").select("user_id", "date").distinct().count()
    assert sum(r.n_unexplained + r.n_different + r.n_equal for r in rows) == instants
    assert len({(r.user_id, r.month) for r in rows}) == len(rows)


def test_reconcile_counts_each_instant(spark):
    schema = "user_id string, ts timestamp, amount double"
    at = [f"2024-01-0{i} 00:00:00" for i in range(1, 7)]
    # Made-up books: equal in two parts, missing, different, not a number, and a row without user or time.
    uploaded = [("a", at[0], 2.0), ("a", at[0], 3.0), ("a", at[1], 1.0), ("a", at[2], 1.0), ("a", at[3], 1.0), (None, None, 4.0)]
    stored = [("a", at[0], 5.001), ("a", at[2], 1.5), ("a", at[3], float("nan")), ("a", at[4], None), (None, None, 4.0)]
    tables = [spark.createDataFrame(rows, "user_id string, t string, amount double").selectExpr(
        "user_id", "cast(t as timestamp) ts", "amount") for rows in (uploaded, stored)]
    assert tables[0].schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
    got = {r.user_id: (r.n_missing, r.n_unexplained, r.n_different, r.n_equal) for r in report_jobs.reconcile(*tables).collect()}
    assert got == {"a": (1, 1, 2, 1), None: (0, 0, 0, 1)}


def test_cluster_profiles_match_plain_counts(spark, sf_small):
    corpus = transaction_rows(read_table(spark, sf_small, "sms_corpus").select("sender", "content"))
    rows = corpus.withColumns({"amount": (F.length("content") % 50).cast("decimal(18,2)"), "cluster": F.length("content") % 3})
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    terms = {}
    from msgledger.operators.features import with_terms
    data = with_terms(rows).collect()
    for r in data:
        for t in set(r.terms):
            terms.setdefault(t, []).append(r.cluster)
    terms = {t: Counter(c) for t, c in terms.items() if len(c) > 1}
    for got in report_jobs.cluster_profiles(rows).collect():
        own = [r for r in data if r.cluster == got.cluster]
        amounts = sorted(r.amount for r in own)
        assert (got.n_rows, got.min_amount, got.max_amount) == (len(own), amounts[0], amounts[-1])
        assert got.median_amount == amounts[(len(own) + 1) // 2 - 1]
        senders = Counter(r.sender for r in own if r.sender is not None)
        assert got.top_senders == sorted(senders, key=lambda s: (-senders[s], s))[:5]
        more = {t: Fraction(c[got.cluster], len(own)) - Fraction(c.total(), len(data)) for t, c in terms.items()}
        assert got.top_words == sorted((t for t in more if more[t] > 0), key=lambda t: (-more[t], t))[:10]


def test_model_drift_laws(spark, sf_small):
    rows = report_jobs.model_drift(spark, sf_small).collect()
    inbox = read_table(spark, sf_small, "phone_inbox").select(F.col("body").alias("content"))
    own = [r for r in rows if r.month is None]
    assert len(own) == 1 and own[0].n_messages == transaction_rows(read_table(spark, sf_small, "sms_corpus")).count()
    assert sum(r.n_messages for r in rows) == own[0].n_messages + transaction_rows(inbox).count()
    assert all(0 <= r.n_unknown <= r.n_messages and r.mean_distance >= 0 and 0 <= r.n_new_words <= r.n_words for r in rows)
    # Every sender of the training rows is known, and so is every word but those that occur in one row.
    no_sender = transaction_rows(read_table(spark, sf_small, "sms_corpus")).where("sender is null").count()
    assert own[0].n_new_senders == no_sender and own[0].n_new_words < own[0].n_words / 4


def test_recategorised_ledger_keeps_all_money(spark, sf_small):
    rows = upload_jobs.recategorise_ledger(spark, sf_small).collect()
    expected, new, old = {}, {}, {}
    for r in upload_jobs.ingest_uploads(spark, sf_small).collect():
        a, n = expected.get((r.user_id, r.ts), (0, 0))
        expected[r.user_id, r.ts] = (a + r.amount, n + r.n_messages)
    for r in rows:
        for side, amount, count in ((new, r.amount, r.n_messages), (old, r.old_amount, r.old_messages)):
            a, n = side.get((r.user_id, r.ts), (0, 0))
            side[r.user_id, r.ts] = (a + amount, n + count)
    assert new == expected and old == expected
    labels = {r.label for r in validate_labels(read_table(spark, sf_small, "cluster_labels")).where("status = 'ok'").collect()}
    assert {r.category for r in rows} <= labels | {"Unknown"}
