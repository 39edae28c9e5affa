"""Upload jobs: decoding bodies, quarantine, and the ledger built from all uploads.

An ingestion store keeps, for each run, one contribution row per (upload, user, instant, category) and the
ledger's change: the new contributions minus earlier ones of the same uploads. The ledger is the sum of all
changes. So running an upload again replaces its contribution, any split of the uploads into runs gives the same
ledger, and a small run writes little, however much is stored.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.operators.ledger import KEY, LEDGER_AMOUNT_TYPE, merge_deltas, write_parquet
from msgledger.operators.scoring import Scorer, saved_model_scorer, score_fixed_centres
from msgledger.plans.inbox_jobs import label_lookup
from msgledger.plans.model_jobs import retrain, train_and_save
from msgledger.sources import uploads as up
from msgledger.sources.tables import read_table
from msgledger.workspace import is_committed, list_dirs, new_run_dir


def _decoded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    bodies = up.decode_bodies(read_table(spark, data_dir, "sms_uploads"))
    return bodies, up.decode_elements(bodies)


def upload_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per readable uploaded message: upload_id, pos, user_id, sender, content, ts."""
    _, elements = _decoded(spark, data_dir)
    return up.upload_messages(elements)


def upload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected bodies and elements with their reasons, written to a quarantine table."""
    bodies, elements = _decoded(spark, data_dir)
    path = f"{new_run_dir(spark, 'quarantine')}/rejects"
    write_parquet(up.upload_rejects(bodies, elements), path)
    return spark.read.parquet(path)


def upload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: COMPLETED, or FAILED with the body's reason, with message and reject counts."""
    return up.upload_status(_decoded(spark, data_dir)[0])


def stand_in_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    """Scores messages with the amount-centre stand-in and the validated label table."""
    lookup = label_lookup(spark, data_dir)
    return lambda messages: score_fixed_centres(messages, lookup)


def contributions(scored: DataFrame) -> DataFrame:
    """Per (upload_id, user_id, ts, category): summed amount and message count."""
    return scored.groupBy("upload_id", *KEY).agg(
        F.sum("amount").cast(LEDGER_AMOUNT_TYPE).alias("amount"),
        F.count(F.lit(1)).alias("n_messages"))


def _complete_runs(spark: SparkSession, store_dir: str) -> list[str]:
    """Names of the store's complete runs, oldest first. A run is complete once its change is written."""
    return [name for name in list_dirs(spark, f"{store_dir}/changes") if is_committed(spark, f"{store_dir}/changes/{name}")]


def _of_runs(spark: SparkSession, store_dir: str, table: str, runs: list[str]) -> DataFrame:
    """Rows of a table of the store, with the ``run`` that wrote them."""
    return spark.read.option("basePath", f"{store_dir}/{table}").parquet(*[f"{store_dir}/{table}/{run}" for run in runs])


def _replaced(spark: SparkSession, store_dir: str, runs: list[str], ids: DataFrame) -> DataFrame | None:
    """The contributions that now count for the uploads of ``ids``: those of the last run that held each."""
    if not runs:
        return None
    latest = (_of_runs(spark, store_dir, "status", runs).select("upload_id", "run").join(ids, "upload_id", "left_semi")
              .groupBy("upload_id").agg(F.max("run").alias("run")))
    if latest.isEmpty():
        return None
    return _of_runs(spark, store_dir, "contributions", runs).join(latest, ["upload_id", "run"], "left_semi")


def ingest(spark: SparkSession, uploads: DataFrame, scorer: Scorer, store_dir: str) -> dict[str, str]:
    """Ingest upload bodies into a store: quarantine, status, contributions and the ledger's change.

    Returns the paths that this run wrote. A run that was stopped has no effect on the ledger and is simply run
    again. Run one ingestion of a store at a time.
    """
    runs = _complete_runs(spark, store_dir)
    run = f"run={len(runs):09d}-{uuid.uuid4().hex}"
    paths = {name: f"{store_dir}/{name}/{run}" for name in ("rejects", "status", "contributions", "changes")}
    bodies = up.decode_bodies(uploads).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        elements = up.decode_elements(bodies)
        write_parquet(up.upload_rejects(bodies, elements), paths["rejects"])
        write_parquet(up.upload_status(bodies), paths["status"])
        write_parquet(contributions(scorer(up.upload_messages(elements))), paths["contributions"])
    finally:
        bodies.unpersist()
    change = spark.read.parquet(paths["contributions"])
    old = _replaced(spark, store_dir, runs, spark.read.parquet(paths["status"]).select("upload_id"))
    if old is not None:
        change = change.unionByName(old.select("upload_id", *KEY, (-F.col("amount")).cast(LEDGER_AMOUNT_TYPE).alias("amount"),
                                               (-F.col("n_messages")).alias("n_messages")))
    write_parquet(merge_deltas(change).where("amount != 0 or n_messages != 0"), paths["changes"])
    return paths


def ingested_ledger(spark: SparkSession, store_dir: str) -> DataFrame:
    """The ledger of a store: the changes of all complete runs, summed per key."""
    runs = _complete_runs(spark, store_dir)
    if not runs:
        raise RuntimeError(f"no complete ingestion in {store_dir}")
    return merge_deltas(_of_runs(spark, store_dir, "changes", runs)).where("n_messages > 0")


def _ingest_all(spark: SparkSession, data_dir: str, scorer: Scorer) -> DataFrame:
    """The ledger of all uploads, written as a table and read back."""
    out = new_run_dir(spark, "ingest")
    ingest(spark, read_table(spark, data_dir, "sms_uploads"), scorer, f"{out}/store")
    write_parquet(ingested_ledger(spark, f"{out}/store"), f"{out}/ledger")
    return spark.read.parquet(f"{out}/ledger")


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all uploads under the stand-in model."""
    return _ingest_all(spark, data_dir, stand_in_scorer(spark, data_dir))


def ingest_uploads_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all uploads scored with a model trained on the corpus and saved."""
    return _ingest_all(spark, data_dir, saved_model_scorer(spark, train_and_save(spark, data_dir)[0]))


def find_resends(uploads: DataFrame) -> DataFrame:
    """Uploads whose body was sent before: upload_id, received_at and original_id, the first upload of that body.

    Bodies are compared by a 256-bit digest. Originals are told by their own id, so a body that was sent very
    often is no hot key; only the resends themselves are joined by body.
    """
    bodies = uploads.select("upload_id", "received_at", F.sha2("body", 256).alias("_digest"))
    originals = bodies.groupBy("_digest").agg(F.min(F.struct("received_at", "upload_id")).alias("_first")).select(
        "_digest", F.col("_first.upload_id").alias("original_id"))
    others = bodies.join(originals.select(F.col("original_id").alias("upload_id")), "upload_id", "left_anti")
    return others.join(originals, "_digest").select("upload_id", "received_at", "original_id")


def correct_resent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows that uploads sent again have inflated, with the right and the excess amounts.

    The resends and the whole corrected ledger are written too.
    """
    out = new_run_dir(spark, "resends")
    write_parquet(find_resends(read_table(spark, data_dir, "sms_uploads")), f"{out}/resends")
    resends = spark.read.parquet(f"{out}/resends").select("upload_id", F.lit(True).alias("_again"))
    ingest(spark, read_table(spark, data_dir, "sms_uploads"), stand_in_scorer(spark, data_dir), f"{out}/store")
    rows = _of_runs(spark, f"{out}/store", "contributions", _complete_runs(spark, f"{out}/store")).join(
        resends, "upload_id", "left")
    again = F.coalesce("_again", F.lit(False))

    def total(column: str, condition: Column, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).cast(kind)

    write_parquet(rows.groupBy(*KEY).agg(
        total("amount", ~again, LEDGER_AMOUNT_TYPE).alias("amount"), total("n_messages", ~again, "long").alias("n_messages"),
        total("amount", again, LEDGER_AMOUNT_TYPE).alias("excess_amount"),
        total("n_messages", again, "long").alias("excess_messages")), f"{out}/corrected")
    return spark.read.parquet(f"{out}/corrected").where("excess_messages > 0")


def recategorise_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all uploads under a retrained model, beside the amounts that each category had before.

    The new ledger is a table of its own, so the old one stays readable until it is complete.
    """
    old_dir, new_dir = retrain(spark, data_dir)
    messages = up.upload_messages(_decoded(spark, data_dir)[1]).select(*KEY[:2], "sender", "content")
    old = saved_model_scorer(spark, old_dir)(messages).withColumnRenamed("category", "_old").drop("cluster", "amount")
    both = saved_model_scorer(spark, new_dir)(old)
    zero, nothing, one = F.lit(0).cast("long"), F.lit(0).cast("decimal(18,2)"), F.lit(1).cast("long")
    # Each message counts once under its new category and once under its old one.
    sides = F.array(
        F.struct("category", F.col("amount").alias("new"), one.alias("n_new"), nothing.alias("old"), zero.alias("n_old")),
        F.struct(F.col("_old").alias("category"), nothing.alias("new"), zero.alias("n_new"), F.col("amount").alias("old"), one.alias("n_old")))
    moved = both.select("user_id", "ts", F.explode(sides).alias("_s")).select("user_id", "ts", "_s.*").groupBy(*KEY).agg(
        F.sum("new").cast(LEDGER_AMOUNT_TYPE).alias("amount"), F.sum("n_new").alias("n_messages"),
        F.sum("old").cast(LEDGER_AMOUNT_TYPE).alias("old_amount"), F.sum("n_old").alias("old_messages"))
    path = f"{new_run_dir(spark, 'recategorised')}/ledger"
    write_parquet(moved, path)
    return spark.read.parquet(path)


_DECODED = """
b AS (
  SELECT upload_id, received_at, body,
         CASE WHEN NOT json_valid(body) THEN 'invalid_json'
              WHEN json_type(body) <> 'OBJECT' THEN 'invalid_json'
              WHEN coalesce(json_type(body, '$.userId'), '') <> 'VARCHAR' THEN 'no_user'
              WHEN coalesce(json_type(body, '$.smsData'), '') <> 'ARRAY' THEN 'no_messages' END AS reason
  FROM sms_uploads),
e AS (
  SELECT upload_id, received_at, json_extract_string(body, '$.userId') AS user_id,
         unnest(json_extract(body, '$.smsData[*]')) AS el,
         CAST(generate_subscripts(json_extract(body, '$.smsData[*]'), 1) - 1 AS INTEGER) AS pos
  FROM b WHERE reason IS NULL),
m AS (
  SELECT *, json_type(el) = 'OBJECT'
            AND coalesce(regexp_full_match(CAST(json_extract(el, '$.timestamp') AS VARCHAR), '-?[0-9]{1,38}'), false) AS good
  FROM e),
msgs AS (
  SELECT upload_id, pos, user_id, json_extract_string(el, '$.sender') AS sender,
         json_extract_string(el, '$.content') AS content,
         timezone('UTC', epoch_ms(TRY_CAST(json_extract(el, '$.timestamp') AS BIGINT))) AS ts
  FROM m WHERE good)
"""

_LABELS_OK = """
labels_ok AS (
  SELECT cluster, min(l) AS label FROM (
    SELECT cluster, nullif(regexp_replace(label, '^\\s+|\\s+$', '', 'g'), '') AS l FROM cluster_labels)
  GROUP BY cluster HAVING count(DISTINCT l) = 1 AND cluster BETWEEN 0 AND 9)
"""

_SCORED_UPLOADS = """
scored AS (
  SELECT msgs.*, coalesce(l.label, 'Unknown') AS category, a.amount, a.cluster
  FROM msgs,
       LATERAL (SELECT amount,
                       CAST(least(9, greatest(0, (CAST(amount * 100 AS BIGINT) + 24999) // 50000)) AS INTEGER)
                         AS cluster
                FROM (SELECT coalesce(TRY_CAST(replace(regexp_extract(coalesce(msgs.content, ''),
                        '(?i)(?:rs\\.?|inr)[ \\t\\n\\v\\f\\r]*([0-9]+(?:[.,][0-9]+)?)', 1), ',', '')
                        AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS amount)) a
  LEFT JOIN labels_ok l ON l.cluster = a.cluster)
"""

# Every readable uploaded message.
UPLOAD_MESSAGES_SQL = "WITH " + _DECODED + """
SELECT upload_id, pos, user_id, sender, content, ts FROM msgs
"""

# Rejected bodies and elements with their reasons.
UPLOAD_REJECTS_SQL = "WITH " + _DECODED + """
SELECT upload_id, CAST(NULL AS INTEGER) AS pos, reason, received_at FROM b WHERE reason IS NOT NULL
UNION ALL
SELECT upload_id, pos, 'bad_message', received_at FROM m WHERE NOT good
"""

# The ledger of all uploads under the stand-in model.
UPLOAD_LEDGER_SQL = "WITH " + _DECODED + "," + _LABELS_OK + "," + _SCORED_UPLOADS + """
SELECT user_id, ts, category, CAST(sum(amount) AS DECIMAL(28,2)) AS amount, count(*) AS n_messages
FROM scored GROUP BY ALL
"""

# The ledger of all uploads with the month of each instant.
UPLOAD_LEDGER_BY_MONTH_SQL = "WITH " + _DECODED + "," + _LABELS_OK + "," + _SCORED_UPLOADS + """
SELECT user_id, ts, category, CAST(sum(amount) AS DECIMAL(28,2)) AS amount, count(*) AS n_messages,
       CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month
FROM scored GROUP BY ALL
"""

# One scored row per uploaded message.
SCORED_UPLOADS_SQL = "WITH " + _DECODED + "," + _LABELS_OK + "," + _SCORED_UPLOADS + """
SELECT upload_id, pos, user_id, ts, amount, cluster, category FROM scored
"""

# The stored ledger merged with the upload ledger.
MERGED_LEDGER_SQL = "WITH " + _DECODED + "," + _LABELS_OK + "," + _SCORED_UPLOADS + """,
delta AS (SELECT user_id, ts, category, sum(amount) AS amount, count(*) AS n FROM scored GROUP BY ALL),
u AS (SELECT user_id, date AS ts, category, amount, 1 AS old, 0 AS new FROM ledger_docs
      UNION ALL SELECT user_id, ts, category, CAST(amount AS DOUBLE), 0, n FROM delta)
SELECT user_id, ts, category, sum(amount) AS amount, CAST(sum(old) AS BIGINT) AS n_existing,
       CAST(sum(new) AS BIGINT) AS n_new
FROM u GROUP BY ALL
"""

# Per-upload status with message and reject counts.
UPLOAD_STATUS_SQL = "WITH " + _DECODED + """
SELECT b.upload_id, b.received_at,
       CASE WHEN b.reason IS NULL OR b.reason = 'no_messages' THEN json_extract_string(b.body, '$.userId') END
         AS user_id,
       CASE WHEN b.reason IS NULL THEN 'COMPLETED' ELSE 'FAILED' END AS status, b.reason AS error,
       CAST(coalesce(sum(CASE WHEN m.good THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_messages,
       CAST(coalesce(sum(CASE WHEN NOT m.good THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_rejected
FROM b LEFT JOIN m USING (upload_id)
GROUP BY b.upload_id, b.received_at, b.body, b.reason
"""

RESENT_SQL = f"""
WITH {_DECODED}, {_LABELS_OK}, {_SCORED_UPLOADS},
again AS (
  SELECT upload_id, row_number() OVER (PARTITION BY body ORDER BY received_at, upload_id) > 1 AS resent FROM sms_uploads)
SELECT user_id, ts, category, CAST(coalesce(sum(amount) FILTER (NOT resent), 0) AS DECIMAL(28,2)) AS amount,
       count(*) FILTER (NOT resent) AS n_messages, CAST(sum(amount) FILTER (resent) AS DECIMAL(28,2)) AS excess_amount,
       count(*) FILTER (resent) AS excess_messages
FROM scored JOIN again USING (upload_id) GROUP BY user_id, ts, category HAVING count(*) FILTER (resent) > 0
"""
