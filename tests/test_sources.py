"""Upload decoding and the CSV dialect on hand-written input."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from msgledger.sources import uploads as up

# Made-up upload bodies for the test, one per case.
BODIES = [
    (1, '{"userId": "u1", "smsData": [{"sender": "AX-BANK", "timestamp": 1700000000123, "content": "Paid Rs 5"}]}'),
    (2, '{"userId": "u1", "smsData": []}'),
    (3, '{"userId": "u1", "smsData": [{"sender": "A", "timestamp": "1700000000000", "content": "x"}, 7, '
        '{"timestamp": 1.0}, {"timestamp": 5, "extra": true}]}'),
    (4, '{"userId": "u1", "smsData": [{"sender": "A"'),
    (5, 'userId=u1&smsData=x'),
    (6, '{"smsData": []}'),
    (7, '{"userId": null, "smsData": []}'),
    (8, '{"userId": 42, "smsData": []}'),
    (9, '{"userId": "u2"}'),
    (10, '{"userId": "u2", "smsData": {"a": 1}}'),
    (11, '[{"userId": "u2"}]'),
    (12, '{"userId":"u3","smsData":[{"sender":null,"timestamp":0,"content":"caf\\u00e9 \\"q\\"\\n"}],"lastTimestamp":0}'),
]


def _uploads(spark):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, at, b) for i, b in BODIES], "upload_id long, received_at timestamp, body string")


def test_unnest_and_rejects_account_for_every_element(spark):
    bodies = up.decode_bodies(_uploads(spark))
    elements = up.decode_elements(bodies)
    msgs = {(r.upload_id, r.pos): r for r in up.upload_messages(elements).collect()}
    assert sorted(msgs) == [(1, 0), (3, 3), (12, 0)]
    assert msgs[1, 0].ts == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)
    assert msgs[12, 0].content == 'café "q"\n' and msgs[12, 0].sender is None
    assert msgs[3, 3].content is None
    rejects = {(r.upload_id, r.pos): r.reason for r in up.upload_rejects(bodies, elements).collect()}
    assert rejects == {(3, 0): "bad_message", (3, 1): "bad_message", (3, 2): "bad_message",
                       (4, None): "invalid_json", (5, None): "invalid_json", (11, None): "invalid_json",
                       (6, None): "no_user", (7, None): "no_user", (8, None): "no_user",
                       (9, None): "no_messages", (10, None): "no_messages"}
    status = {r.upload_id: (r.status, r.error, r.n_messages) for r in up.upload_status(bodies).collect()}
    assert status[2] == ("COMPLETED", None, 0) and status[5] == ("FAILED", "invalid_json", 0)
    assert status[3] == ("COMPLETED", None, 1)


def test_one_bad_upload_leaves_the_others(spark):
    # Made-up bodies: text after the object, two objects, a repeated key, a time out of range, a long string.
    long = "x" * 21_000_000
    bodies = ['{"userId": "a", "smsData": []} junk', '{"userId": "a", "smsData": []},{"userId": "b", "smsData": []}',
              '{"userId": "a", "userId": "b", "smsData": [{"timestamp": 1}]}',
              '{"userId": "a", "smsData": [{"timestamp": 99999999999999999}, {"timestamp": 1000}]}',
              '{"userId": "a", "smsData": [{"timestamp": 5, "content": "' + long + '"}]}', "{'userId': 'a', 'smsData': []}"]
    df = spark.createDataFrame(list(enumerate(bodies)), "upload_id long, body string").withColumn(
        "received_at", F.lit(dt.datetime(2024, 1, 1)))
    decoded = up.decode_bodies(df)
    assert {r.upload_id: r.reason for r in decoded.select("upload_id", "reason").collect()} == {
        0: "invalid_json", 1: "invalid_json", 2: None, 3: None, 4: None, 5: "invalid_json"}
    messages = up.upload_messages(up.decode_elements(decoded)).select(
        "upload_id", "pos", "user_id", F.unix_millis("ts"), F.length("content")).collect()
    assert sorted(map(tuple, messages)) == [(2, 0, "b", 1, None), (3, 0, "a", None, None), (3, 1, "a", 1000, None),
                                            (4, 0, "a", 5, len(long))]


def test_an_odd_element_spoils_only_itself(spark):
    # Made-up bodies: an element that repeats a key, nested or not, among others; a time beyond 64 bits.
    bodies = ['{"userId": "a", "smsData": [{"timestamp": 1, "x": 1, "x": 2}, 7, "text", null, {"timestamp": 2, "content": "ok"}, '
              '{"timestamp": {"a": 1, "a": 2}}, {"timestamp": "3"}, {"timestamp": 4, "sender": "s", "y": {"b": 1, "b": 2}}]}',
              '{"userId": "a", "smsData": [{"timestamp": 12345678901234567890}, {"timestamp": 1.5}, {"timestamp": 1e30}]}']
    df = spark.createDataFrame(list(enumerate(bodies)), "upload_id long, body string").withColumn(
        "received_at", F.lit(dt.datetime(2024, 1, 1)))
    decoded = up.decode_bodies(df)
    elements = up.decode_elements(decoded)
    messages = up.upload_messages(elements).select("upload_id", "pos", F.unix_millis("ts"), "sender", "content").collect()
    assert sorted(map(tuple, messages)) == [(0, 0, 1, None, None), (0, 4, 2, None, "ok"), (0, 7, 4, "s", None),
                                            (1, 0, None, None, None)]
    assert [(r.pos, r.reason) for r in up.upload_rejects(decoded, elements).orderBy("upload_id", "pos").collect()] == [
        (pos, up.BAD_MESSAGE) for pos in (1, 2, 3, 5, 6, 1, 2)]
    assert [(r.n_messages, r.n_rejected) for r in up.upload_status(decoded).orderBy("upload_id").collect()] == [(3, 5), (1, 2)]


def _tricky_rows():
    # Made-up corpus rows holding every character class the dialect must keep.
    return [("2024-01-01 10:00:00", " AX-BANK ", 'Paid Rs 5, "thanks"\nline two\r\n\tend  '),
            ("", "x", "emoji 😀 and ₹ and é"), (None, None, None), ("t", "s", ""),
            ("a,b", 'q"q', '""')]
