"""Reports for the people who run the ledger: cash flow, books against uploads, and how well the model fits."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgledger.functions.amount import extract_amount
from msgledger.functions.text import filled
from msgledger.functions.times import from_epoch_ms, utc_month
from msgledger.operators import features as feat
from msgledger.operators import model as mdl
from msgledger.operators.labels import UNKNOWN, attach_category, category_lookup, stored_labels
from msgledger.operators.ledger import LEDGER_AMOUNT_TYPE, write_parquet
from msgledger.operators.prepare import transaction_rows
from msgledger.operators.sequence import number_within_groups
from msgledger.plans.model_jobs import train_and_save, train_clusters
from msgledger.plans.upload_jobs import find_resends
from msgledger.sources import uploads as up
from msgledger.sources.tables import read_table
from msgledger.workspace import new_run_dir

MONEY_IN, MONEY_OUT = ("credited", "received"), ("paid", "debited", "transferred", "spent")
#: Amounts differ if they are further apart than this, or than this share of the uploaded one.
CENT, RELATIVE = 0.01, 1e-6
TOP_SENDERS, TOP_WORDS = 5, 10


def monthly_cash_flow(messages: DataFrame) -> DataFrame:
    """Money in and out per user and UTC month, from messages (user_id, ts, content) that hold a keyword.

    The keyword that starts first decides the direction, and the first amount counts.
    """
    first = F.regexp_extract(filled("content"), "|".join(MONEY_IN + MONEY_OUT), 0)
    moved = messages.select("user_id", utc_month("ts").alias("month"), extract_amount("content").alias("_amount"),
                            first.alias("_first")).where("_first != ''")

    def total(keywords: tuple[str, ...]) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_first").isin(*keywords), F.col("_amount"))), F.lit(0)).cast(LEDGER_AMOUNT_TYPE)

    return moved.groupBy("user_id", "month").agg(
        total(MONEY_IN).alias("money_in"), total(MONEY_OUT).alias("money_out"),
        F.count_if(F.col("_first").isin(*MONEY_IN)).alias("n_in"), F.count_if(F.col("_first").isin(*MONEY_OUT)).alias("n_out"))


def cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's money in and money out per month, from its stored messages."""
    return monthly_cash_flow(read_table(spark, data_dir, "phone_inbox").select(
        "user_id", from_epoch_ms("date_ms").alias("ts"), F.col("body").alias("content")))


def reconcile(uploaded: DataFrame, stored: DataFrame) -> DataFrame:
    """Two lists of amounts (user_id, ts, amount) compared per user and instant, counted per user and UTC month.

    Both lists go through one group-by, in which null equals null; no join multiplies rows.
    """
    nothing = F.lit(None)
    both = uploaded.select("user_id", "ts", F.col("amount").cast(LEDGER_AMOUNT_TYPE).alias("_up"), nothing.cast("double").alias("_in")
                           ).unionByName(stored.select("user_id", "ts", nothing.cast(LEDGER_AMOUNT_TYPE).alias("_up"),
                                                       F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("_in")))
    sums = both.groupBy("user_id", "ts").agg(F.sum("_up").alias("_up"), F.sum("_in").alias("_in"))
    up_amount = F.col("_up").cast("double")
    is_both = F.col("_up").isNotNull() & F.col("_in").isNotNull()
    differ = F.isnan("_in") | (F.abs(F.col("_in") - up_amount) > CENT + RELATIVE * up_amount)
    return sums.groupBy("user_id", utc_month("ts").alias("month")).agg(
        F.coalesce(F.sum("_up"), F.lit(0)).cast(LEDGER_AMOUNT_TYPE).alias("uploaded_amount"),
        F.coalesce(F.sum("_in"), F.lit(0.0)).alias("stored_amount"),
        F.count_if(F.col("_in").isNull()).alias("n_missing"), F.count_if(F.col("_up").isNull()).alias("n_unexplained"),
        F.count_if(is_both & differ).alias("n_different"), F.count_if(is_both & ~differ).alias("n_equal"))


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ledger against the uploads behind it, each body counted once."""
    uploads = read_table(spark, data_dir, "sms_uploads")
    once = uploads.join(find_resends(uploads).select("upload_id"), "upload_id", "left_anti")
    messages = up.upload_messages(up.decode_elements(up.decode_bodies(once)))
    return reconcile(messages.select("user_id", "ts", extract_amount("content").alias("amount")),
                     read_table(spark, data_dir, "ledger_docs").select("user_id", F.col("date").alias("ts"), "amount"))


def monthly_fit(spark: SparkSession, messages: DataFrame, model_dir: str) -> DataFrame:
    """How a saved model fits ``messages`` (month, sender, content): new senders and words, labels and distances."""
    model, model_id = mdl.load(spark, model_dir)
    unlisted = model.senders.where("sender is null").first()["sender_index"]
    lookup = category_lookup(spark, stored_labels(spark, f"{model_dir}/labels", model_id), len(model.centres))
    scored = attach_category(model.transform(messages), lookup).select(
        "month", "content", (F.col("_m_sender") == unlisted).alias("_new_sender"), (F.col("category") == UNKNOWN).alias("_unknown"),
        mdl.centre_distance(model, F.col(mdl.FEATURES), F.col("cluster")).alias("_distance"))
    path = f"{new_run_dir(spark, 'model_fit')}/scored"
    write_parquet(scored, path)
    rows = feat.with_terms(spark.read.parquet(path))
    # The vocabulary is bounded; it comes from the model itself.
    terms = [t for s in model.pipeline.stages if isinstance(s, CountVectorizerModel) for t in s.vocabulary]
    known = (rows.select("month", F.explode(feat.term_tally("terms")).alias("_t"))
             .join(F.broadcast(spark.createDataFrame([(t,) for t in terms], "known string")), F.col("_t.term") == F.col("known"))
             .groupBy(F.col("month").alias("_month")).agg(F.sum("_t.count").alias("_known")))
    months = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if("_new_sender").alias("n_new_senders"),
        F.sum(F.size("terms")).alias("n_words"), F.count_if("_unknown").alias("n_unknown"), F.avg("_distance").alias("mean_distance"))
    return months.join(known, months["month"].eqNullSafe(known["_month"]), "left").select(
        "month", "n_messages", "n_new_senders", "n_words", (F.col("n_words") - F.coalesce("_known", F.lit(0))).alias("n_new_words"),
        "n_unknown", "mean_distance")


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, how well the saved model fits the stored transactions; the row without month is its training rows."""
    model_dir, _ = train_and_save(spark, data_dir)
    inbox = read_table(spark, data_dir, "phone_inbox").select(
        utc_month(from_epoch_ms("date_ms")).alias("month"), F.col("address").alias("sender"), F.col("body").alias("content"))
    corpus = read_table(spark, data_dir, "sms_corpus").select(F.lit(None).cast("date").alias("month"), "sender", "content")
    return monthly_fit(spark, transaction_rows(inbox.unionByName(corpus)), model_dir)


def _first_of(rows: DataFrame, order: list[Column], n: int, column: str, out: str) -> DataFrame:
    """Per cluster, ``column`` of its first ``n`` rows in ``order``. Tasks drop all others before the shuffle."""
    place = F.row_number().over(Window.partitionBy("cluster").orderBy(*order))
    return (rows.withColumn("_place", place).where(F.col("_place") <= n).groupBy("cluster")
            .agg(F.sort_array(F.collect_list(F.struct("_place", column))).alias("_top"))
            .select("cluster", F.col(f"_top.{column}").alias(out)))


def cluster_profiles(rows: DataFrame) -> DataFrame:
    """Size, amounts, senders and typical words of each cluster of ``rows`` (sender, content, amount, cluster).

    A word is typical by the share of the cluster's rows that contain it, minus its share of all rows. Both
    have the same denominators for all words of a cluster, so whole numbers are compared.
    """
    sizes = rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_rows"), F.min("amount").alias("min_amount"),
                                        F.max("amount").alias("max_amount"))
    ranked = number_within_groups(rows.select("cluster", "amount"), ["cluster"], [F.col("amount")])
    medians = ranked.join(F.broadcast(sizes.select("cluster", "n_rows")), "cluster").where(
        F.col("seq") == F.floor((F.col("n_rows") + 1) / 2)).select("cluster", F.col("amount").alias("median_amount"))
    senders = rows.where("sender is not null").groupBy("cluster", "sender").agg(F.count(F.lit(1)).alias("n"))

    docs = feat.with_terms(rows.select("cluster", "content"))
    terms = F.broadcast(feat.fit_vocabulary(docs).select("term", F.col("doc_freq").alias("in_all")))
    found = (docs.select("cluster", F.explode(F.array_distinct("terms")).alias("term")).groupBy("cluster", "term")
             .agg(F.count(F.lit(1)).alias("in_cluster")).join(terms, "term"))
    whole = "decimal(38,0)"
    n_all = F.lit(rows.count()).cast(whole)
    typical = found.join(F.broadcast(sizes.select("cluster", "n_rows")), "cluster").withColumn(
        "_more", F.col("in_cluster") * n_all - F.col("in_all").cast(whole) * F.col("n_rows")).where("_more > 0")

    out = sizes.join(medians, "cluster")
    out = out.join(_first_of(senders, [F.desc("n"), F.col("sender")], TOP_SENDERS, "sender", "top_senders"), "cluster", "left")
    out = out.join(_first_of(typical, [F.desc("_more"), F.col("term")], TOP_WORDS, "term", "top_words"), "cluster", "left")
    none = F.array().cast("array<string>")
    return out.select("cluster", "n_rows", "min_amount", "median_amount", "max_amount",
                      F.coalesce("top_senders", none).alias("top_senders"), F.coalesce("top_words", none).alias("top_words"))


def describe_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each cluster of a freshly trained model holds, for the person who names it."""
    return cluster_profiles(train_clusters(spark, data_dir))


CASH_FLOW_SQL = r"""
WITH m AS (
  SELECT user_id, CAST(date_trunc('month', epoch_ms(date_ms)) AS DATE) AS month,
         regexp_extract(body, 'credited|received|paid|debited|transferred|spent') IN ('credited', 'received') AS is_in,
         coalesce(TRY_CAST(replace(regexp_extract(coalesce(body, ''),
                  '(?i)(?:rs\.?|inr)[ \t\n\v\f\r]*([0-9]+(?:[.,][0-9]+)?)', 1), ',', '') AS DECIMAL(18,2)), 0) AS amount
  FROM phone_inbox WHERE regexp_matches(body, 'credited|received|paid|debited|transferred|spent'))
SELECT user_id, month, CAST(coalesce(sum(amount) FILTER (is_in), 0) AS DECIMAL(28,2)) AS money_in,
       CAST(coalesce(sum(amount) FILTER (NOT is_in), 0) AS DECIMAL(28,2)) AS money_out,
       count(*) FILTER (is_in) AS n_in, count(*) FILTER (NOT is_in) AS n_out
FROM m GROUP BY ALL
"""
