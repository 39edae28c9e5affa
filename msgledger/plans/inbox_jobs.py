"""Message-store jobs: amounts, times, stand-in scoring, examples, the rebuilt ledger, device sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.functions.amount import extract_amount as amount_of
from msgledger.functions.text import is_transaction
from msgledger.functions.times import from_epoch_ms
from msgledger.operators import labels as lab
from msgledger.operators import sync
from msgledger.operators.ledger import ledger_from_scored, with_month, write_parquet
from msgledger.operators.prepare import fill_content, preview
from msgledger.operators.scoring import score_fixed_centres as score_stand_in
from msgledger.sources.csv_files import read_csv, write_csv
from msgledger.sources.tables import read_table
from msgledger.workspace import new_run_dir

SCORED_EXPORT_SCHEMA = ("sms_id bigint, user_id string, address string, ts timestamp, body string, "
                        "amount decimal(18,2), cluster int, category string")


def label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k-row cluster-to-category lookup from the validated label table."""
    return lab.category_lookup(spark, lab.validate_labels(read_table(spark, data_dir, "cluster_labels")))


def _inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "phone_inbox")


def extract_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """First rupee amount of every stored message, literal pattern: sms_id, amount."""
    return _inbox(spark, data_dir).select("sms_id", amount_of("body").alias("amount"))


def extract_amount_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """First rupee amount of every stored message, corrected pattern: sms_id, amount."""
    return _inbox(spark, data_dir).select("sms_id", amount_of("body", corrected=True).alias("amount"))


def decode_inbox_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored message's epoch-millisecond time as a timestamp: sms_id, ts."""
    return _inbox(spark, data_dir).select("sms_id", from_epoch_ms("date_ms").alias("ts"))


def _scored(spark: SparkSession, data_dir: str, only_transactions: bool = False, first: int | None = None) -> DataFrame:
    inbox = _inbox(spark, data_dir).withColumn("ts", from_epoch_ms("date_ms"))
    if first is not None:
        inbox = preview(inbox, "sms_id", first)
    return score_stand_in(inbox, label_lookup(spark, data_dir), content_col="body",
                          only_transactions=only_transactions)


def score_fixed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored message scored with the stand-in model and the label table."""
    return _scored(spark, data_dir).select("sms_id", "user_id", "ts", "amount", "cluster", "category")


def score_transactions_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in scoring of the stored messages that pass the transaction filter only."""
    return _scored(spark, data_dir, only_transactions=True).select(
        "sms_id", "user_id", "ts", "amount", "cluster", "category")


def preview_scored(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n scored messages with the smallest sms_id, for checking by eye."""
    # The messages are chosen first, so only they are scored.
    return _scored(spark, data_dir, first=n).select(
        "sms_id", F.col("body").alias("content"), "amount", "cluster", "category")


def scored_results_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored messages without token or vector columns, written as CSV and read back."""
    path = f"{new_run_dir(spark, 'scored_export')}/scored"
    scored = _scored(spark, data_dir).select(
        "sms_id", "user_id", "address", "ts", "body", "amount", "cluster", "category")
    write_csv(scored, path)
    return read_csv(spark, path, schema=SCORED_EXPORT_SCHEMA)


def _transaction_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    inbox = fill_content(_inbox(spark, data_dir), "body").filter(is_transaction("body"))
    scored = score_stand_in(inbox, label_lookup(spark, data_dir), content_col="body")
    return lab.cluster_examples(scored, id_col="sms_id", content_col="body", sender_col="address")


def cluster_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example per non-empty stand-in cluster of the transaction messages, written as one CSV."""
    examples = _transaction_examples(spark, data_dir)
    path = f"{new_run_dir(spark, 'cluster_examples')}/examples"
    # At most k rows, so one file.
    write_csv(examples, path, single_file=True)
    return read_csv(spark, path, schema=(
        "cluster int, example_sms_id bigint, content string, sender string, "
        "amount decimal(18,2), n_messages bigint")).select(
        "cluster", "example_sms_id", F.coalesce("content", F.lit("")).alias("content"),
        "sender", "amount", "n_messages")


def build_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples paired with the answers of the label table; labelled clusters written as CSV."""
    validated = lab.validate_labels(read_table(spark, data_dir, "cluster_labels"))
    table = lab.build_label_table(_transaction_examples(spark, data_dir), validated)
    out = new_run_dir(spark, "label_table")
    write_csv(table.filter(F.col("status") == "labelled").select("cluster", "label"),
              f"{out}/labels", single_file=True)
    write_parquet(table, f"{out}/examples")
    return spark.read.parquet(f"{out}/examples")


def unlabelled_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters holding transaction messages that have no usable label yet."""
    validated = lab.validate_labels(read_table(spark, data_dir, "cluster_labels"))
    return lab.unlabelled_clusters(_transaction_examples(spark, data_dir), validated)


def rebuild_ledger_from_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ledger rebuilt from every stored message, written partitioned by month."""
    scored = _scored(spark, data_dir)
    path = f"{new_run_dir(spark, 'rebuilt_ledger')}/ledger"
    write_parquet(with_month(ledger_from_scored(scored)), path, partition_by=["month"])
    return spark.read.parquet(path).drop("month")


def _cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sync_cursors")


def new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored messages newer than their device's sync cursor."""
    return sync.new_messages(_inbox(spark, data_dir), _cursors(spark, data_dir))


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's new messages numbered in sending order: user_id, seq, sms_id, date_ms."""
    return sync.chronological(new_messages(spark, data_dir))


def sync_inbox_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's next upload: new messages in time order and the advanced cursor."""
    path = f"{new_run_dir(spark, 'next_uploads')}/uploads"
    write_parquet(sync.next_uploads(new_messages(spark, data_dir)), path)
    return spark.read.parquet(path)


def advance_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device's cursor after the sync: user_id, last_ms, moved. The uploads are stored first."""
    path = f"{new_run_dir(spark, 'next_uploads')}/uploads"
    write_parquet(sync.upload_pieces(new_messages(spark, data_dir)), path)
    sent = spark.read.parquet(path).select("user_id", F.col("last_timestamp").alias("date_ms"))
    return sync.advance_cursors(_inbox(spark, data_dir), _cursors(spark, data_dir), sent)


_STAND_IN = """
WITH labels_ok AS (
  SELECT cluster, min(l) AS label FROM (
    SELECT cluster, nullif(regexp_replace(label, '^\\s+|\\s+$', '', 'g'), '') AS l FROM cluster_labels)
  GROUP BY cluster HAVING count(DISTINCT l) = 1 AND cluster BETWEEN 0 AND 9),
scored AS (
  SELECT sms_id, user_id, address, date_ms, body, timezone('UTC', epoch_ms(date_ms)) AS ts, amount,
         CAST(least(9, greatest(0, (CAST(amount * 100 AS BIGINT) + 24999) // 50000)) AS INTEGER) AS cluster
  FROM (SELECT *, coalesce(TRY_CAST(replace(regexp_extract(coalesce(body, ''),
                 '(?i)(?:rs\\.?|inr)[ \\t\\n\\v\\f\\r]*([0-9]+(?:[.,][0-9]+)?)', 1), ',', '') AS DECIMAL(18,2)),
                 CAST(0 AS DECIMAL(18,2))) AS amount
        FROM phone_inbox))
"""

# Amounts with the literal pattern (ASCII digits and white space).
AMOUNT_SQL = """
SELECT sms_id, coalesce(TRY_CAST(replace(regexp_extract(coalesce(body, ''),
       '(?i)(?:rs\\.?|inr)[ \\t\\n\\v\\f\\r]*([0-9]+(?:[.,][0-9]+)?)', 1), ',', '') AS DECIMAL(18,2)),
       CAST(0 AS DECIMAL(18,2))) AS amount
FROM phone_inbox
"""

# Epoch milliseconds as instants.
INBOX_TIMES_SQL = """
SELECT sms_id, timezone('UTC', epoch_ms(date_ms)) AS ts FROM phone_inbox
"""

# Stand-in scoring of every stored message.
STAND_IN_SCORES_SQL = _STAND_IN + """
SELECT s.sms_id, s.user_id, s.ts, s.amount, s.cluster, coalesce(l.label, 'Unknown') AS category
FROM scored s LEFT JOIN labels_ok l USING (cluster)
"""

# Stand-in scoring of the transaction messages only.
TRANSACTION_SCORES_SQL = _STAND_IN + """
SELECT s.sms_id, s.user_id, s.ts, s.amount, s.cluster, coalesce(l.label, 'Unknown') AS category
FROM scored s LEFT JOIN labels_ok l USING (cluster)
WHERE contains(coalesce(s.body, ''), 'paid') OR contains(coalesce(s.body, ''), 'debited')
   OR contains(coalesce(s.body, ''), 'credited') OR contains(coalesce(s.body, ''), 'transferred')
   OR contains(coalesce(s.body, ''), 'spent') OR contains(coalesce(s.body, ''), 'received')
"""

# The ledger rebuilt from the message store.
REBUILT_LEDGER_SQL = _STAND_IN + """
SELECT s.user_id, s.ts, coalesce(l.label, 'Unknown') AS category,
       CAST(sum(s.amount) AS DECIMAL(28,2)) AS amount, count(*) AS n_messages
FROM scored s LEFT JOIN labels_ok l USING (cluster)
GROUP BY ALL
"""

# Stored messages newer than their device's cursor.
NEW_MESSAGES_SQL = """
SELECT i.sms_id, i.user_id, i.address, i.date_ms, i.body
FROM phone_inbox i LEFT JOIN sync_cursors c USING (user_id)
WHERE i.date_ms > coalesce(c.last_ms, 0)
"""

# New messages numbered per device in time order.
CHRONOLOGICAL_SQL = NEW_MESSAGES_SQL.replace(
    "SELECT i.sms_id, i.user_id, i.address, i.date_ms, i.body",
    "SELECT i.user_id, row_number() OVER (PARTITION BY i.user_id ORDER BY i.date_ms, i.sms_id) AS seq, "
    "i.sms_id, i.date_ms")

# Advanced cursors of every known device.
ADVANCED_CURSORS_SQL = """
WITH devices AS (SELECT user_id, max(last_ms) AS old FROM (
        SELECT user_id, last_ms FROM sync_cursors UNION ALL SELECT user_id, NULL FROM phone_inbox)
      GROUP BY user_id),
newest AS (SELECT i.user_id, max(i.date_ms) AS newest
           FROM phone_inbox i LEFT JOIN sync_cursors c USING (user_id)
           WHERE i.date_ms > coalesce(c.last_ms, 0) GROUP BY i.user_id)
SELECT d.user_id, CAST(coalesce(n.newest, d.old, 0) AS BIGINT) AS last_ms, n.newest IS NOT NULL AS moved
FROM devices d LEFT JOIN newest n USING (user_id)
"""

# The 20 scored messages with the smallest sms_id.
PREVIEW_SQL = _STAND_IN + """
SELECT s.sms_id, s.body AS content, s.amount, s.cluster, coalesce(l.label, 'Unknown') AS category
FROM scored s LEFT JOIN labels_ok l USING (cluster)
ORDER BY s.sms_id LIMIT 20
"""

# Scored messages after a CSV round trip: empty strings read back as null.
SCORED_EXPORT_SQL = _STAND_IN + """
SELECT s.sms_id, s.user_id, nullif(s.address, '') AS address, s.ts, nullif(s.body, '') AS body, s.amount,
       s.cluster, coalesce(l.label, 'Unknown') AS category
FROM scored s LEFT JOIN labels_ok l USING (cluster)
"""

_EXAMPLES = _STAND_IN + """,
tx AS (SELECT * FROM scored
       WHERE contains(coalesce(body, ''), 'paid') OR contains(coalesce(body, ''), 'debited')
          OR contains(coalesce(body, ''), 'credited') OR contains(coalesce(body, ''), 'transferred')
          OR contains(coalesce(body, ''), 'spent') OR contains(coalesce(body, ''), 'received')),
ex AS (SELECT cluster, min(sms_id) AS example_sms_id, count(*) AS n_messages FROM tx GROUP BY cluster),
examples AS (SELECT ex.cluster, ex.example_sms_id, coalesce(tx.body, '') AS content, tx.address AS sender,
                    tx.amount, ex.n_messages
             FROM ex JOIN tx ON tx.sms_id = ex.example_sms_id)
"""

# One example per non-empty stand-in cluster of the transaction messages.
CLUSTER_EXAMPLES_SQL = _EXAMPLES + """
SELECT cluster, example_sms_id, content, sender, amount, n_messages FROM examples
"""

# Examples paired with their validated labels.
LABEL_TABLE_SQL = _EXAMPLES + """
SELECT e.cluster, l.label, CASE WHEN l.label IS NOT NULL THEN 'labelled' ELSE 'unlabelled' END AS status,
       e.example_sms_id, e.content AS example_content
FROM examples e LEFT JOIN labels_ok l USING (cluster)
"""

# Clusters with examples but no usable label.
UNLABELLED_SQL = _EXAMPLES + """,
v AS (SELECT cluster, count(DISTINCT nullif(regexp_replace(label, '^\\s+|\\s+$', '', 'g'), '')) AS n
      FROM cluster_labels GROUP BY cluster)
SELECT e.cluster, e.n_messages,
       CASE WHEN v.cluster IS NULL THEN 'missing' WHEN v.n = 0 THEN 'blank' ELSE 'conflict' END AS status
FROM examples e LEFT JOIN v USING (cluster)
WHERE v.n IS DISTINCT FROM 1
"""

# Each device's next upload.
NEXT_UPLOADS_SQL = """
SELECT i.user_id,
       list({'sender': i.address, 'timestamp': i.date_ms, 'content': i.body} ORDER BY i.date_ms, i.sms_id) AS sms_data,
       max(i.date_ms) AS last_timestamp, count(*) AS n_messages
FROM phone_inbox i LEFT JOIN sync_cursors c USING (user_id)
WHERE i.date_ms > coalesce(c.last_ms, 0)
GROUP BY i.user_id
"""

# Amounts with the corrected pattern (the boundary before rs / inr written as a consumed character).
CORRECTED_AMOUNT_SQL = """
SELECT sms_id, coalesce(TRY_CAST(replace(regexp_extract(coalesce(body, ''),
       '(?i)(?:(?:^|[^A-Za-z0-9_])(?:rs|inr)\\.?|₹)[ \\t\\n\\v\\f\\r\\x{00A0}]*([0-9]+(?:,[0-9]{2,3})*(?:\\.[0-9]+)?)', 1),
       ',', '') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS amount
FROM phone_inbox
"""
