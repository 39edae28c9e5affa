"""Syncing all devices: new messages become uploads, then ledger amounts, and only then do cursors move.

A sync store is a folder with one numbered folder per sync. A sync writes three tables, in this order: its
uploads, the merged ledger and the advanced cursors. The next sync starts from the last ledger and cursors.
A sync that was stopped is taken up where it stopped: finished tables are kept, the rest is written anew, so no
message is lost or counted twice. Run one sync of a store at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from msgledger.functions.text import is_transaction
from msgledger.operators import sync
from msgledger.operators.ledger import ledger_from_scored, upsert, write_parquet
from msgledger.operators.scoring import Scorer, saved_model_scorer
from msgledger.plans.model_jobs import train_and_save
from msgledger.sources import uploads as up
from msgledger.sources.tables import read_table
from msgledger.workspace import is_committed, list_dirs, new_run_dir

UPLOADS, LEDGER, CURSORS = "uploads", "ledger", "cursors"
#: Cursors later than this are a wrong phone clock's.
AS_OF = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def _finished(spark: SparkSession, table_dir: str) -> str | None:
    """The complete copy of a table, if any attempt finished it."""
    done = [f"{table_dir}/{name}" for name in list_dirs(spark, table_dir) if is_committed(spark, f"{table_dir}/{name}")]
    return min(done, default=None)


def _table(spark: SparkSession, table_dir: str, make: Callable[[], DataFrame]) -> DataFrame:
    """A table of one sync: read if it is finished, else written to a folder of this attempt."""
    path = _finished(spark, table_dir)
    if path is None:
        path = f"{table_dir}/{uuid.uuid4().hex}"
        write_parquet(make(), path)
    return spark.read.parquet(path)


def sync_store(spark: SparkSession, store_dir: str, inbox: DataFrame, scorer: Scorer, cursors: DataFrame,
               ledger: DataFrame) -> DataFrame:
    """Sync all devices of ``store_dir`` once; returns the merged ledger.

    ``cursors`` (user_id, last_ms) and ``ledger`` (user_id, ts, category, amount) count for the first sync only.
    Messages that hold a transaction are scored and added to the ledger, all new messages are uploaded.
    """
    runs = list_dirs(spark, store_dir)
    complete = [name for name in runs if _finished(spark, f"{store_dir}/{name}/{CURSORS}")]
    if complete:
        last = f"{store_dir}/{complete[-1]}"
        cursors = spark.read.parquet(_finished(spark, f"{last}/{CURSORS}"))
        ledger = spark.read.parquet(_finished(spark, f"{last}/{LEDGER}"))
    run = f"{store_dir}/sync-{len(complete):09d}"

    uploads = _table(spark, f"{run}/{UPLOADS}", lambda: sync.upload_pieces(sync.new_messages(inbox, cursors)))

    def merged() -> DataFrame:
        messages = sync.uploaded_messages(uploads).where(is_transaction("content"))
        return upsert(ledger, ledger_from_scored(scorer(messages)), stored_ts_col="ts")

    result = _table(spark, f"{run}/{LEDGER}", merged)
    # The cursors follow from the stored uploads, so a cursor never passes a message that isn't in the ledger.
    sent = uploads.select("user_id", uploads["last_timestamp"].alias("date_ms"))
    _table(spark, f"{run}/{CURSORS}", lambda: sync.advance_cursors(inbox, cursors, sent))
    return result


def sync_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device synced once with a saved model: the merged ledger, with each key's stored and new rows."""
    model_dir, _ = train_and_save(spark, data_dir)
    stored = read_table(spark, data_dir, "ledger_docs").withColumnRenamed("date", "ts")
    return sync_store(spark, new_run_dir(spark, "devices"), read_table(spark, data_dir, "phone_inbox"),
                      saved_model_scorer(spark, model_dir), read_table(spark, data_dir, "sync_cursors"), stored)


def recover_lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored messages that no upload holds and no later sync will send, to be sent again."""
    elements = up.decode_elements(up.decode_bodies(read_table(spark, data_dir, "sms_uploads")))
    return sync.lost_messages(read_table(spark, data_dir, "phone_inbox"), read_table(spark, data_dir, "sync_cursors"),
                              up.upload_messages(elements))


def sync_cursor_anomalies(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Devices whose cursor a wrong phone clock has moved into the future, or soon will."""
    return sync.cursor_anomalies(read_table(spark, data_dir, "phone_inbox"), read_table(spark, data_dir, "sync_cursors"),
                                 int(as_of.timestamp() * 1000))


LOST_MESSAGES_SQL = """
WITH held AS (
  SELECT DISTINCT json_extract_string(body, '$.userId') AS user_id, unnest(json_extract(body, '$.smsData[*]')) AS el
  FROM sms_uploads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.userId') = 'VARCHAR'
        AND json_type(body, '$.smsData') = 'ARRAY'),
m AS (
  SELECT user_id, TRY_CAST(json_extract(el, '$.timestamp') AS BIGINT) AS ms, json_extract_string(el, '$.sender') AS sender,
         json_extract_string(el, '$.content') AS content
  FROM held WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.timestamp') IN ('BIGINT', 'UBIGINT'))
SELECT i.* FROM phone_inbox i LEFT JOIN sync_cursors c USING (user_id)
WHERE i.date_ms <= coalesce(c.last_ms, 0)
  AND NOT EXISTS (SELECT 1 FROM m WHERE m.user_id = i.user_id AND m.ms = i.date_ms
                  AND m.sender IS NOT DISTINCT FROM i.address AND m.content IS NOT DISTINCT FROM i.body)
"""

CURSOR_ANOMALIES_SQL = """
WITH d AS (
  SELECT coalesce(c.user_id, i.user_id) AS user_id, coalesce(max(c.last_ms), 0) AS last_ms, max(i.date_ms) AS newest_ms,
         count(i.date_ms) FILTER (i.date_ms <= coalesce(c.last_ms, 0)) AS n_skipped,
         count(i.date_ms) FILTER (i.date_ms > coalesce(c.last_ms, 0)) AS n_new
  FROM sync_cursors c FULL JOIN phone_inbox i ON c.user_id = i.user_id GROUP BY 1)
SELECT user_id, CASE WHEN last_ms > 1746057600000 THEN 'future' ELSE 'behind' END AS status, last_ms, newest_ms, n_skipped, n_new
FROM d WHERE last_ms > 1746057600000 OR newest_ms > 1746057600000
"""
