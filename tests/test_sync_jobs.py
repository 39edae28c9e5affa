"""Syncing devices: stops and repeats lose nothing, and searches for lost messages and wrong clocks."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from msgledger.functions.amount import extract_amount
from msgledger.functions.text import is_transaction
from msgledger.operators import sync
from msgledger.plans import inbox_jobs, sync_jobs
from msgledger.sources.tables import read_table

LEDGER = "user_id string, ts timestamp, category string, amount double"


def _by_instant(ledger):
    return {(r.user_id, r.ts): (round(r.amount or 0, 2), r.n_existing, r.n_new) for r in ledger.groupBy("user_id", "ts").agg(
        F.sum("amount").alias("amount"), F.sum("n_existing").alias("n_existing"), F.sum("n_new").alias("n_new")).collect()}


def test_sync_devices_counts_each_new_transaction_once(spark, sf_small):
    new = inbox_jobs.new_messages(spark, sf_small).where(is_transaction("body"))
    expected = {}
    for r in read_table(spark, sf_small, "ledger_docs").collect():
        a, old, n = expected.get((r.user_id, r.date), (0, 0, 0))
        expected[r.user_id, r.date] = (a + (r.amount or 0), old + 1, n)
    for r in new.select("user_id", F.timestamp_millis("date_ms").alias("ts"), extract_amount("body").alias("x")).collect():
        a, old, n = expected.get((r.user_id, r.ts), (0, 0, 0))
        expected[r.user_id, r.ts] = (a + float(r.x), old, n + 1)
    got = _by_instant(sync_jobs.sync_devices(spark, sf_small))
    assert got == {k: (round(a, 2), old, n) for k, (a, old, n) in expected.items()}


def test_a_stopped_sync_is_taken_up_and_a_second_one_adds_nothing(spark, scratch):
    store = f"{scratch}/store-{uuid.uuid4().hex}"
    # Made-up messages: one device with more than two uploads, one that has sent all.
    rows = [(i, "a", "BANK", 1000 + i // 2, f"paid Rs {i}") for i in range(2100)] + [(9000, "b", None, 5, "paid Rs 1")]
    inbox = spark.createDataFrame(rows, "sms_id long, user_id string, address string, date_ms long, body string")
    cursors = spark.createDataFrame([("b", 5)], "user_id string, last_ms long")
    stored = spark.createDataFrame([("a", None, None, 2.0)], LEDGER)

    def scorer(messages):
        return messages.withColumn("amount", extract_amount("content")).withColumn("category", F.lit("Unknown"))

    def broken(messages):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        sync_jobs.sync_store(spark, store, inbox, broken, cursors, stored)
    # Only the uploads are written so far. Later messages wait for the next sync.
    later = inbox.unionByName(spark.createDataFrame([(9001, "b", None, 7, "paid Rs 9")], inbox.schema))
    first = sync_jobs.sync_store(spark, store, later, scorer, cursors, stored)
    assert first.agg(F.sum("amount"), F.sum("n_new"), F.sum("n_existing")).first()[:] == (2.0 + sum(range(2100)), 2100, 1)
    uploads = spark.read.parquet(f"{store}/sync-000000000/uploads/*")
    assert {(r.user_id, r.piece): r.n_messages for r in uploads.collect()} == {("a", 0): 1000, ("a", 1): 1000, ("a", 2): 100}
    second = sync_jobs.sync_store(spark, store, later, scorer, cursors, stored)
    assert second.agg(F.sum("amount"), F.sum("n_new")).first()[:] == (2.0 + sum(range(2100)) + 9, 1)
    third = sync_jobs.sync_store(spark, store, later, scorer, cursors, stored)
    assert third.agg(F.sum("amount"), F.sum("n_new")).first()[:] == (2.0 + sum(range(2100)) + 9, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_searches_match_reference_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(sync_jobs.recover_lost_messages(spark, path), duck(path), sync_jobs.LOST_MESSAGES_SQL)
    assert_same(sync_jobs.sync_cursor_anomalies(spark, path), duck(path), sync_jobs.CURSOR_ANOMALIES_SQL)


def test_no_message_is_lost_once_it_is_uploaded(spark, sf_small):
    lost = sync_jobs.recover_lost_messages(spark, sf_small)
    assert lost.count() > 0
    sent = sync.uploaded_messages(sync.upload_pieces(lost))
    inbox, cursors = read_table(spark, sf_small, "phone_inbox"), read_table(spark, sf_small, "sync_cursors")
    assert sync.lost_messages(lost, cursors, sent).count() == 0
    assert sync.lost_messages(inbox, cursors, sent).intersect(lost).count() == 0
