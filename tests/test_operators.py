"""Operators on small hand-built tables with odd rows: labels, ledger, sync, numbering, summaries.

Every user, device, label and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from msgledger.operators import labels as lab
from msgledger.operators import ledger as led
from msgledger.operators import summary as summ
from msgledger.operators import sync
from msgledger.operators.scoring import stand_in_cluster
from msgledger.operators.sequence import global_rank, number_within_groups

UTC = dt.timezone.utc


def test_label_validation_and_lookup(spark):
    rows = [(0, "groceries"), (1, " salary "), (3, "card bill"), (3, "Card Bill"), (2, "fuel"), (2, "fuel"),
            (8, "  "), (9, None), (11, "transfer"), (-1, "x"), (5, "pass"), (6, "pass")]
    labels = spark.createDataFrame(rows, "cluster int, label string")
    v = {r.cluster: (r.label, r.status, r.n_rows) for r in lab.validate_labels(labels).collect()}
    assert v[0] == ("groceries", "ok", 1) and v[1] == ("salary", "ok", 1) and v[2] == ("fuel", "ok", 2)
    assert v[3] == (None, "conflict", 2) and v[8] == (None, "blank", 1) and v[9] == (None, "blank", 1)
    assert v[11][1] == "out_of_range" and v[-1][1] == "out_of_range" and 4 not in v
    lookup = {r.cluster: r.category for r in lab.category_lookup(spark, lab.validate_labels(labels)).collect()}
    assert sorted(lookup) == list(range(10))
    assert lookup[3] == lookup[4] == lookup[8] == "Unknown" and lookup[5] == lookup[6] == "pass"


def test_stand_in_cluster_ties_to_lower(spark):
    amounts = ["0.00", "250.00", "250.01", "750.00", "750.01", "4749.99", "4750.00", "99999.00"]
    df = spark.createDataFrame([(a,) for a in amounts], "a string").select(F.col("a").cast("decimal(18,2)").alias("a"))
    assert [r[0] for r in df.select(stand_in_cluster(F.col("a"))).collect()] == [0, 0, 1, 1, 2, 9, 9, 9]


def test_ledger_merge_across_batches(spark):
    t = dt.datetime(2024, 5, 1, 10, 0, tzinfo=UTC)
    a = spark.createDataFrame([("u1", t, "fuel", "10.00", 1)], "user_id string, ts timestamp, category string, amount string, n_messages long")
    b = spark.createDataFrame([("u1", t, "fuel", "5.50", 1), (None, None, None, "1.00", 1)], a.schema)
    deltas = a.unionByName(b).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    merged = {(r.user_id, r.category): (str(r.amount), r.n_messages) for r in led.merge_deltas(deltas).collect()}
    assert merged == {("u1", "fuel"): ("15.50", 2), (None, None): ("1.00", 1)}


def test_upsert_and_dedupe_keep_totals(spark):
    t = dt.datetime(2024, 5, 1, tzinfo=UTC)
    stored = spark.createDataFrame(
        [("d1", "u1", t, "fuel", 1.5), ("d2", "u1", t, "fuel", None), ("d0", "u1", t, "fuel", 2.0),
         ("d3", None, None, None, None)], "doc_id string, user_id string, date timestamp, category string, amount double")
    delta = spark.createDataFrame([("u1", t, "fuel", 4.0, 3), ("u2", t, "emi", 1.0, 1)],
                                  "user_id string, ts timestamp, category string, amount double, n_messages long")
    up = {(r.user_id, r.category): (r.amount, r.n_existing, r.n_new) for r in led.upsert(stored, delta).collect()}
    assert up == {("u1", "fuel"): (7.5, 3, 3), ("u2", "emi"): (1.0, 0, 1), (None, None): (None, 1, 0)}
    dd = {(r.user_id, r.category): (r.amount, r.n_docs, r.first_doc_id) for r in led.dedupe(stored).collect()}
    assert dd == {("u1", "fuel"): (3.5, 3, "d0"), (None, None): (None, 1, "d3")}


def test_cursor_is_strict_and_moves_after_upload(spark):
    t = 1_700_000_000_000
    inbox = spark.createDataFrame(
        [(1, "u1", "A", t - 1, "x"), (2, "u1", "A", t, "y"), (3, "u1", "A", t + 1, "z"), (4, "u2", None, 0, None),
         (5, "u3", "B", 5, "w")], "sms_id long, user_id string, address string, date_ms long, body string")
    cursors = spark.createDataFrame([("u1", t), ("u4", 9)], "user_id string, last_ms long")
    new = sync.new_messages(inbox, cursors)
    assert sorted(r.sms_id for r in new.collect()) == [3, 5]
    moved = {r.user_id: (r.last_ms, r.moved) for r in sync.advance_cursors(inbox, cursors, new).collect()}
    assert moved == {"u1": (t + 1, True), "u2": (0, False), "u3": (5, True), "u4": (9, False)}
    # Running the step again with nothing new changes nothing.
    again = spark.createDataFrame([(u, m) for u, (m, _) in moved.items()], "user_id string, last_ms long")
    new2 = sync.new_messages(inbox, again)
    assert new2.count() == 0
    assert {r.user_id: r.last_ms for r in sync.advance_cursors(inbox, again, new2).collect()} == {
        u: m for u, (m, _) in moved.items()}


def test_numbering_matches_row_number_with_hot_and_null_groups(spark):
    rnd = random.Random(7)
    # A hot group holding a third of the rows, a null group, ties on the order key.
    rows = [("hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{rnd.randint(0, 40)}"), rnd.randint(0, 50), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t long, id long").repartition(13)
    got = number_within_groups(df, ["g"], [F.col("t"), F.col("id")])
    w = Window.partitionBy("g").orderBy("t", "id")
    want = df.withColumn("seq", F.row_number().over(w))
    assert sorted(map(tuple, got.select("id", "seq").collect())) == sorted(map(tuple, want.select("id", "seq").collect()))
    ranked = global_rank(df, [F.col("t").desc(), F.col("id")], "r")
    want_r = df.withColumn("r", F.row_number().over(Window.orderBy(F.col("t").desc(), "id")) - 1)
    assert sorted(map(tuple, ranked.select("id", "r").collect())) == sorted(map(tuple, want_r.select("id", "r").collect()))


def test_next_uploads_order_and_pieces(spark):
    rows = [(i, "u1", f"s{i}", 1000 - (i // 2), f"m{i}") for i in range(2500)] + [(9999, "u2", None, 5, None)]
    new = spark.createDataFrame(rows, "sms_id long, user_id string, address string, date_ms long, body string")
    ups = {r.user_id: r for r in sync.next_uploads(new).collect()}
    u1 = ups["u1"]
    assert u1.n_messages == 2500 and u1.last_timestamp == 1000
    keys = [(m.timestamp, int(m.sender[1:])) for m in u1.sms_data]
    assert keys == sorted((1000 - (i // 2), i) for i in range(2500))
    assert ups["u2"].sms_data[0].sender is None and ups["u2"].n_messages == 1


def _brute_force_answers(requests, ledger):
    out = {}
    for rid, user, tf, at in requests:
        period = {"week": "week", "weekly": "week", "month": "month", "monthly": "month",
                  "year": "year", "yearly": "year"}.get(tf.lower() if tf is not None else None)
        if period is None:
            out[rid] = ("invalid_timeframe", None, None)
            continue
        start, end = summ.window_dates(at.astimezone(UTC).date(), period)
        lo, hi = summ.utc_midnight(start), summ.utc_midnight(end)
        hits = [(c, a) for (u, d, c, a) in ledger if u is not None and u == user and d is not None and lo <= d < hi]
        cats = {}
        for c, a in hits:
            k = "null" if c is None else c
            cats[k] = cats.get(k, 0.0) + (a or 0.0)
        out[rid] = ("ok", len(hits), {k: round(v, 6) for k, v in cats.items()})
    return out


def test_request_answers_equal_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    users = ["hot", "u1", "u2", None]
    ledger = [(rnd.choice(users), None if rnd.random() < 0.03 else base + dt.timedelta(hours=rnd.randint(0, 9000)),
               rnd.choice(["fuel", "emi", None, "pass"]), None if rnd.random() < 0.1 else round(rnd.uniform(0, 900), 2))
              for _ in range(1500)]
    tfs = ["week", "Monthly", "YEAR", "day", "", None, " month", "weekly"]
    requests = [(i, rnd.choice(users + ["nobody"]), rnd.choice(tfs), base + dt.timedelta(hours=rnd.randint(0, 9500)))
                for i in range(300)]
    led_df = spark.createDataFrame(ledger, "user_id string, date timestamp, category string, amount double")
    req_df = spark.createDataFrame(requests, "request_id long, user_id string, timeframe string, requested_at timestamp")
    got = {r.request_id: (r.status, r.total_sms,
                          None if r.category_amounts is None else {k: round(v, 6) for k, v in r.category_amounts.items()})
           for r in summ.answer_requests(req_df, led_df).collect()}
    assert got == _brute_force_answers(requests, ledger)


def test_user_summary_gives_empty_rows(spark):
    ledger = spark.createDataFrame([("u1", dt.datetime(2025, 1, 19, tzinfo=UTC), "fuel", 3.0)],
                                   "user_id string, date timestamp, category string, amount double")
    devices = spark.createDataFrame([("u1",), ("u9",)], "user_id string")
    got = {(r.user_id, r.period): (r.total_sms, dict(r.category_amounts))
           for r in summ.user_summary(devices, ledger, dt.date(2025, 1, 20)).collect()}
    assert got[("u1", "week")] == (1, {"fuel": 3.0}) and got[("u9", "year")] == (0, {})
    assert len(got) == 6


def test_vocabulary_cap_keeps_most_frequent_then_term_order(spark):
    from msgledger.operators.features import fit_vocabulary
    docs = spark.createDataFrame(
        [(["a", "a", "b", "q", "q", "q"],), (["a", "b", "c", "d"],), (["a", "c", "d", "q"],), (["z"],)],
        "terms array<string>")
    full = {r.term: (r.doc_freq, r.total_count, round(r.idf, 6), r["index"]) for r in fit_vocabulary(docs).collect()}
    # z is in one document only; q, a lead by total count; b, c, d tie on count and go by term.
    assert sorted(full, key=lambda t: full[t][3]) == ["a", "q", "b", "c", "d"]
    assert full["a"] == (3, 4, round(__import__("math").log(5 / 4), 6), 0)
    capped = {r.term: r["index"] for r in fit_vocabulary(docs, max_terms=3).collect()}
    assert capped == {"a": 0, "q": 1, "b": 2}


def test_vocabulary_leaves_stop_words_out_and_counts_the_rest_alike(spark):
    from msgledger.functions.text import ENGLISH_STOP_WORDS, without_stop_words
    from msgledger.operators.features import fit_vocabulary
    docs = spark.createDataFrame([(["the", "a", "rs", "rs"],), (["The", "the", "rs", "bank"],), (["bank"],), ([],), (None,)],
                                 "terms array<string>")
    got = fit_vocabulary(docs, stop_words=ENGLISH_STOP_WORDS)
    assert {r.term: (r.doc_freq, r.total_count) for r in got.collect()} == {"rs": (2, 3), "bank": (2, 2)}
    before = fit_vocabulary(docs.select(without_stop_words("terms").alias("terms")))
    assert sorted(got.collect()) == sorted(before.collect())


def test_rejected_label_rows_name_their_reason(spark):
    rows = [(0, "groceries"), (0, "  "), (3, "card bill"), (3, "Card Bill"), (8, None), (11, "transfer")]
    labels = spark.createDataFrame(rows, "cluster int, label string")
    rejected = sorted((r.cluster, r.label, r.reason)
                      for r in lab.rejected_label_rows(labels, lab.validate_labels(labels)).collect())
    assert rejected == [(0, "  ", "blank"), (3, "Card Bill", "conflict"), (3, "card bill", "conflict"),
                        (8, None, "blank"), (11, "transfer", "out_of_range")]


def test_window_totals_hold_every_digit(spark):
    from msgledger.operators.summary import answer_requests
    # Made-up amounts: small ones after large ones, and numbers that no total can hold.
    before, inside = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 14)
    rows = [("a", before, "x", 1000.1), ("a", inside, "x", 1.005), ("b", before, "x", 1e16), ("b", inside, "x", 12.5),
            ("c", before, "x", float("nan")), ("c", inside, "x", 0.1), ("c", inside, "x", 0.2), ("d", inside, "x", float("inf")),
            ("d", inside, "y", float("nan")), ("d", inside, "z", -2e30), ("e", inside, "x", None)]
    ledger = spark.createDataFrame(rows, "user_id string, date timestamp, category string, amount double")
    asked = spark.createDataFrame([(i, u, "week", dt.datetime(2024, 6, 15)) for i, u in enumerate("abcde")],
                                  "request_id long, user_id string, timeframe string, requested_at timestamp")
    got = {r.user_id: r.category_amounts for r in answer_requests(asked, ledger).collect()}
    assert got["a"] == {"x": 1.005} and got["b"] == {"x": 12.5} and got["e"] == {"x": 0.0}
    assert abs(got["c"]["x"] - 0.3) < 1e-15
    assert got["d"]["x"] == float("inf") and got["d"]["y"] != got["d"]["y"] and got["d"]["z"] == -float("inf")
