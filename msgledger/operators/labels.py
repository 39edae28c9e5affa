"""The manual label table: validation, the cluster-to-category lookup, examples to name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Label-table statuses.
OK, CONFLICT, BLANK, OUT_OF_RANGE, MISSING = "ok", "conflict", "blank", "out_of_range", "missing"


def _trimmed(label: str = "label"):
    # ASCII white space at either end; an all-space label becomes empty, then null.
    t = F.regexp_replace(F.col(label), r"^\s+|\s+$", "")
    return F.when(t != "", t)


def validate_labels(labels: DataFrame, k: int = 10) -> DataFrame:
    """One row per distinct cluster: cluster, label (when ok), status, n_rows.

    Labels are trimmed; blank and null labels are ignored; exact repeats count once; comparison
    is case-sensitive. Out-of-range clusters are flagged first.
    """
    trimmed = labels.select("cluster", _trimmed().alias("_label"))
    agg = trimmed.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("_label").alias("_n_labels"),
        F.min("_label").alias("_only"),
    )
    status = (
        F.when((F.col("cluster") < 0) | (F.col("cluster") >= k), F.lit(OUT_OF_RANGE))
        .when(F.col("_n_labels") == 1, F.lit(OK))
        .when(F.col("_n_labels") >= 2, F.lit(CONFLICT))
        .otherwise(F.lit(BLANK))
    )
    return agg.select(
        "cluster",
        F.when(status == OK, F.col("_only")).alias("label"),
        status.alias("status"),
        "n_rows",
    )


def rejected_label_rows(labels: DataFrame, validated: DataFrame) -> DataFrame:
    """Input rows that do not give their cluster's label, with the cluster's status as reason."""
    bad = validated.filter(F.col("status") != OK).select("cluster", F.col("status").alias("reason"))
    blank_in_ok = (
        labels.join(validated.filter(F.col("status") == OK).select("cluster"), "cluster", "left_semi")
        .filter(_trimmed().isNull())
        .select("cluster", "label", F.lit(BLANK).alias("reason"))
    )
    return labels.join(bad, "cluster").select("cluster", "label", "reason").unionByName(blank_in_ok)


def category_lookup(spark: SparkSession, validated: DataFrame, k: int = 10) -> DataFrame:
    """Exactly k rows: cluster 0..k-1 and its category, ``Unknown`` unless its status is ok."""
    ok = validated.filter(F.col("status") == OK).select("cluster", "label")
    clusters = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    return clusters.join(F.broadcast(ok), "cluster", "left").select(
        "cluster", F.coalesce("label", F.lit(UNKNOWN)).alias("category"))


def store_labels(labels: DataFrame, model_id: str, path: str, k: int = 10) -> None:
    """Validate a manual label table and store it as the labels of one model, beside that model."""
    validate_labels(labels, k).withColumn("model_id", F.lit(model_id)).coalesce(1).write.parquet(path)


def stored_labels(spark: SparkSession, path: str, model_id: str) -> DataFrame:
    """The validated labels at ``path``. Labels of another model are refused: cluster numbers differ between fits."""
    stored = spark.read.parquet(path)
    others = [r.model_id for r in stored.select("model_id").distinct().collect() if r.model_id != model_id]
    if others:
        raise ValueError(f"label table was written for model {others[0]}, not {model_id}")
    return stored.drop("model_id")


def suggest_labels(counts: DataFrame) -> DataFrame:
    """A label per cluster from ``counts``: cluster, category and n, the rows that an older model put there.

    ``label`` is the most frequent category, ``Unknown`` left out and ties in code-point order; ``n_agree``
    its rows, and ``n_rows`` all rows of the cluster. A cluster of ``Unknown`` rows only gets no label.
    """
    best = F.min(F.when(F.col("category") != UNKNOWN, F.struct((-F.col("n")).alias("less"), "category")))
    return counts.groupBy("cluster").agg(F.sum("n").alias("n_rows"), best.alias("_best")).select(
        "cluster", "n_rows", F.col("_best.category").alias("label"),
        F.coalesce(-F.col("_best.less"), F.lit(0)).cast("long").alias("n_agree"))


def attach_category(scored: DataFrame, lookup: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Add ``category`` from the k-row lookup, broadcast (its size is bounded by k)."""
    lk = lookup.withColumnRenamed("cluster", "_lk_cluster")
    out = scored.join(F.broadcast(lk), scored[cluster_col] == lk["_lk_cluster"], "left")
    return out.drop("_lk_cluster").withColumn("category", F.coalesce("category", F.lit(UNKNOWN)))


def cluster_examples(messages: DataFrame, id_col: str = "sms_id", content_col: str = "content",
                     sender_col: str = "sender", amount_col: str = "amount",
                     cluster_col: str = "cluster") -> DataFrame:
    """One repeatable example per non-empty cluster: the message with the smallest id.

    ``min_by`` aggregates partially on every task, so a cluster holding most rows costs one row
    per task in the shuffle.
    """
    example = F.struct(F.col(id_col).alias("id"), F.col(content_col).alias("content"),
                       F.col(sender_col).alias("sender"), F.col(amount_col).alias("amount"))
    agg = messages.groupBy(cluster_col).agg(
        F.min_by(example, F.col(id_col)).alias("_ex"), F.count(F.lit(1)).alias("n_messages"))
    return agg.select(
        F.col(cluster_col).alias("cluster"),
        F.col("_ex.id").alias(f"example_{id_col}"),
        F.col("_ex.content").alias("content"),
        F.col("_ex.sender").alias("sender"),
        F.col("_ex.amount").alias("amount"),
        "n_messages",
    )


def build_label_table(examples: DataFrame, validated: DataFrame, id_col: str = "example_sms_id") -> DataFrame:
    """Each cluster with an example, paired with its answer: labelled or unlabelled."""
    ok = validated.filter(F.col("status") == OK).select("cluster", "label")
    out = examples.join(F.broadcast(ok), "cluster", "left")
    return out.select(
        "cluster", "label",
        F.when(F.col("label").isNotNull(), F.lit("labelled")).otherwise(F.lit("unlabelled")).alias("status"),
        F.col(id_col).alias("example_sms_id"),
        F.col("content").alias("example_content"),
    )


def unlabelled_clusters(examples: DataFrame, validated: DataFrame) -> DataFrame:
    """Clusters holding messages with no usable label: missing, blank or conflict."""
    v = validated.select("cluster", F.col("status").alias("_status"))
    out = examples.join(F.broadcast(v.filter(F.col("_status") != OUT_OF_RANGE)), "cluster", "left")
    return out.filter(F.coalesce(F.col("_status") != OK, F.lit(True))).select(
        "cluster", "n_messages", F.coalesce("_status", F.lit(MISSING)).alias("status"))
