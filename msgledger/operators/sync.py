"""Device sync: which stored messages are new, the next upload, and the advanced cursor.

A device's cursor is the time of the newest message it has already sent (0 before its first
sync). Messages strictly later than the cursor are new, however late they were stored. The
cursor moves only after the upload holding those messages has been stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgledger.functions.times import from_epoch_ms
from msgledger.operators.sequence import number_within_groups

#: Messages that one upload holds at most.
PIECE = 1000


def new_messages(inbox: DataFrame, cursors: DataFrame) -> DataFrame:
    """Inbox rows strictly newer than their device's cursor (0 without a cursor row).

    The cursor table has one row per device, so the left join never multiplies rows; a device
    holding a large share of the inbox is split by adaptive skew-join handling.
    """
    cur = cursors.select("user_id", F.col("last_ms").alias("_cursor"))
    joined = inbox.join(cur, "user_id", "left")
    return joined.filter(F.col("date_ms") > F.coalesce("_cursor", F.lit(0))).select(*inbox.columns)


def advance_cursors(inbox: DataFrame, cursors: DataFrame, new: DataFrame) -> DataFrame:
    """One row per device in the cursors or the inbox: last_ms and whether it moved."""
    newest = new.groupBy("user_id").agg(F.max("date_ms").alias("_newest"))
    devices = (cursors.select("user_id", "last_ms")
               .unionByName(inbox.select("user_id", F.lit(None).cast("long").alias("last_ms")))
               .groupBy("user_id").agg(F.max("last_ms").alias("_old")))
    out = devices.join(newest, "user_id", "left")
    return out.select(
        "user_id",
        F.coalesce("_newest", "_old", F.lit(0)).cast("long").alias("last_ms"),
        F.col("_newest").isNotNull().alias("moved"),
    )


def chronological(new: DataFrame) -> DataFrame:
    """Each device's new messages numbered from 1 by (date_ms, sms_id): user_id, seq, sms_id, date_ms."""
    base = new.select("user_id", "sms_id", "date_ms")
    numbered = number_within_groups(base, ["user_id"], [F.col("date_ms"), F.col("sms_id")])
    return numbered.select("user_id", "seq", "sms_id", "date_ms")


def upload_pieces(new: DataFrame, size: int = PIECE) -> DataFrame:
    """New messages as uploads of at most ``size`` messages, so no row grows with a device's history.

    One row per (user_id, piece), pieces numbered from 0 in time order: sms_data (sender, timestamp, content),
    last_timestamp and n_messages.
    """
    numbered = number_within_groups(
        new.select("user_id", "sms_id", "date_ms", "address", "body"),
        ["user_id"], [F.col("date_ms"), F.col("sms_id")])
    msg = F.struct(F.col("address").alias("sender"), F.col("date_ms").alias("timestamp"),
                   F.col("body").alias("content"))
    pieces = numbered.groupBy("user_id", F.floor((F.col("seq") - 1) / size).alias("piece")).agg(
        F.sort_array(F.collect_list(F.struct("seq", msg.alias("message")))).alias("_numbered"),
        F.max("date_ms").alias("last_timestamp"), F.count(F.lit(1)).alias("n_messages"))
    return pieces.select("user_id", "piece", F.col("_numbered.message").alias("sms_data"), "last_timestamp", "n_messages")


def next_uploads(new: DataFrame) -> DataFrame:
    """Per device with new messages: sms_data in time order, last_timestamp and n_messages."""
    per_device = upload_pieces(new).groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("piece", "sms_data"))).alias("_pieces"),
        F.max("last_timestamp").alias("last_timestamp"), F.sum("n_messages").cast("long").alias("n_messages"))
    return per_device.select("user_id", F.flatten("_pieces.sms_data").alias("sms_data"), "last_timestamp", "n_messages")


def uploaded_messages(pieces: DataFrame) -> DataFrame:
    """One row per message of stored upload pieces: user_id, sender, content, ts."""
    return pieces.select("user_id", F.explode("sms_data").alias("_m")).select(
        "user_id", "_m.sender", "_m.content", from_epoch_ms("_m.timestamp").alias("ts"))


def lost_messages(inbox: DataFrame, cursors: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Inbox rows that no later sync will send, being at or before the cursor, and that ``uploaded`` lacks.

    ``uploaded`` has user_id, ts, sender and content; texts must be equal in every character, and null equals
    null. One uploaded copy covers every equal stored message. Equality is checked on a 256-bit digest of the four
    values, so texts are not shuffled twice, and a device with a large share of all messages is many keys.
    """
    def digest(*values: str) -> Column:
        # Each text with its length in front; null has none, so it differs from an empty text.
        parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
        return F.sha2(F.concat(*parts), 256)

    cur = cursors.select("user_id", F.col("last_ms").alias("_cursor"))
    skipped = inbox.join(cur, "user_id", "left").where(F.col("date_ms") <= F.coalesce("_cursor", F.lit(0)))
    held = uploaded.where(F.col("ts").isNotNull()).select(
        F.unix_millis("ts").alias("_ms"), digest("user_id", "sender", "content").alias("_digest")).distinct()
    keyed = skipped.select(*inbox.columns, F.col("date_ms").alias("_ms"), digest("user_id", "address", "body").alias("_digest"))
    return keyed.join(held, ["_ms", "_digest"], "left_anti").select(*inbox.columns)


def cursor_anomalies(inbox: DataFrame, cursors: DataFrame, as_of_ms: int) -> DataFrame:
    """Devices whose cursor lies after ``as_of_ms`` (``future``), or will after their next sync (``behind``).

    last_ms is the cursor, newest_ms the latest stored message; n_skipped counts stored messages that the
    sync passes over, n_new those that it sends.
    """
    cur = cursors.select("user_id", F.col("last_ms").alias("_cursor"))
    is_new = F.col("date_ms") > F.coalesce("_cursor", F.lit(0))
    stored = inbox.select("user_id", "date_ms").join(cur, "user_id", "left").groupBy("user_id").agg(
        F.max("date_ms").alias("newest_ms"), F.count_if(~is_new).alias("n_skipped"), F.count_if(is_new).alias("n_new"))
    status = F.when(F.col("last_ms") > as_of_ms, F.lit("future")).when(F.col("newest_ms") > as_of_ms, F.lit("behind"))
    return stored.join(cur, "user_id", "full").select(
        "user_id", F.coalesce("_cursor", F.lit(0)).alias("last_ms"), "newest_ms",
        F.coalesce("n_skipped", F.lit(0)).alias("n_skipped"), F.coalesce("n_new", F.lit(0)).alias("n_new")).select(
        "user_id", status.alias("status"), "last_ms", "newest_ms", "n_skipped", "n_new").where("status is not null")
