"""Text and sender features of messages, fitted on the training rows.

Fits are plain aggregations: a term's document frequency and total count, a sender's row count.
They aggregate partially on every task, so a term in every message or a sender holding a large
share of rows costs one row per task in the shuffle. Sender ranks use the distributed
``global_rank``; the vocabulary is capped before it is numbered.
Features are reported as (id, feature, value) rows keyed by name, never by vector position,
because a name is stable across fits and partitionings while a position is not.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgledger.functions.text import filled, without_stop_words, word_tokens
from msgledger.operators.sequence import global_rank
from msgledger.workspace import new_run_dir

MIN_DOC_FREQ = 2
MAX_TERMS = 1 << 18
# Weight of log1p(amount) in the balanced layout: about 2.5 units for a lakh of rupees, comparable
# with the unit-length word vector and the one-hot sender.
BALANCED_AMOUNT_SCALE = 0.25


def with_terms(df: DataFrame, content_col: str = "content", out_col: str = "terms") -> DataFrame:
    """Add the message's word tokens without stop words, in order, repeats kept."""
    return df.withColumn(out_col, without_stop_words(word_tokens(filled(content_col))))


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def term_tally(terms: Column | str) -> Column:
    """The distinct terms of one message with their counts, as an array of (term, count).

    The terms are sorted, so each run of equal ones is counted by where it starts and ends.
    """
    def runs(ordered: Column) -> Column:
        places = F.transform(ordered, lambda _, i: i)
        starts = F.filter(places, lambda i: (i == 0) | (F.get(ordered, i) != F.get(ordered, i - 1)))
        return _bind(starts, lambda at: F.transform(at, lambda start, i: F.struct(
            F.get(ordered, start).alias("term"),
            (F.coalesce(F.get(at, i + 1), F.size(ordered)) - start).cast("long").alias("count"))))

    return _bind(F.sort_array(terms), runs)


def _most_frequent(stats: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows with the largest ``total_count``, ties by term.

    The count that decides is read off a histogram of counts, which has few rows: n different counts need
    at least n * n / 2 words. Only terms that reach it are then ranked.
    """
    if stats.count() <= limit:
        return stats
    reached = F.sum("n").over(Window.orderBy(F.desc("total_count")))
    cut = (stats.groupBy("total_count").agg(F.count(F.lit(1)).alias("n")).withColumn("reached", reached)
           .where(F.col("reached") >= limit).agg(F.max("total_count")).first()[0])
    ranked = global_rank(stats.where(F.col("total_count") >= cut), [F.desc("total_count"), F.col("term")], "_place")
    return ranked.where(F.col("_place") < limit).drop("_place")


def _term_statistics(docs: DataFrame, terms_col: str) -> DataFrame:
    """term, doc_freq and total_count over all ``docs``, in one group-by.

    A document's terms are sorted and each is paired with the one before it: the first of a run of equal terms
    counts for the document, every one for the total.
    """
    ordered = docs.select(F.sort_array(terms_col).alias("term"))
    before = F.concat(F.array(F.lit(None).cast("string")), "term").alias("before")
    # The second array is longer by one, so the last pair holds no term.
    pairs = ordered.select(F.inline(F.arrays_zip("term", before))).where("term is not null")
    return pairs.groupBy("term").agg(F.count_if(~F.col("term").eqNullSafe(F.col("before"))).alias("doc_freq"),
                                     F.count(F.lit(1)).alias("total_count"))


def fit_vocabulary(docs: DataFrame, terms_col: str = "terms", min_doc_freq: int = MIN_DOC_FREQ,
                   max_terms: int = MAX_TERMS, stop_words: tuple[str, ...] = ()) -> DataFrame:
    """term, doc_freq, total_count, idf and index for the vocabulary of ``docs``.

    ``stop_words`` (lower case) are left out whatever their case; dropping them here looks at each distinct term
    once, not at each token.

    Terms in at least ``min_doc_freq`` documents qualify; if more than ``max_terms`` do, the most
    frequent are kept (ties by term). ``index`` follows that order, so a vector built from the
    vocabulary is the same whatever the partitioning. idf = ln((n_docs + 1) / (doc_freq + 1)).
    """
    n_docs = docs.count()
    stats = _term_statistics(docs, terms_col).where(F.col("doc_freq") >= min_doc_freq)
    if stop_words:
        stats = stats.where(~F.lower("term").isin(*stop_words))
    top = _most_frequent(_written(stats, "term_statistics"), max_terms)
    # At most max_terms rows are left, so one task can number them.
    index = F.row_number().over(Window.orderBy(F.desc("total_count"), "term")) - 1
    vocab = top.select(
        "term", "doc_freq", "total_count",
        F.log((F.lit(n_docs) + 1.0) / (F.col("doc_freq") + 1.0)).alias("idf"), index.cast("int").alias("index"))
    return _written(vocab, "vocabulary")


def _written(df: DataFrame, name: str) -> DataFrame:
    """A fitted table written once to the shared folder, so every later use reads the fit."""
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.parquet(path)


def term_counts(docs: DataFrame, vocabulary: DataFrame, id_col: str = "sms_id",
                terms_col: str = "terms") -> DataFrame:
    """(id, term, count) for each vocabulary term occurring in each document.

    Terms are counted within each document, and the vocabulary, capped at ``MAX_TERMS`` rows, is
    broadcast: nothing is shuffled. Ids are unique.
    """
    return (docs.select(id_col, F.explode(term_tally(terms_col)).alias("_t"))
            .select(id_col, "_t.term", "_t.count")
            .join(F.broadcast(vocabulary.select("term")), "term").select(id_col, "term", "count"))


def tfidf_weights(counts: DataFrame, vocabulary: DataFrame, id_col: str = "sms_id") -> DataFrame:
    """(id, term, weight = count x idf), no length normalisation."""
    vocab = F.broadcast(vocabulary.select("term", "idf"))
    return counts.join(vocab, "term").select(id_col, "term", (F.col("count") * F.col("idf")).alias("weight"))


def sender_ranks(rows: DataFrame, sender_col: str = "sender") -> DataFrame:
    """sender, n_rows, sender_index: rank by descending count, ties by sender; one null row.

    The null row counts rows without a sender and carries the extra index that null and unseen
    senders receive: the number of distinct known senders.
    """
    counts = rows.groupBy(F.col(sender_col).alias("sender")).agg(F.count(F.lit(1)).alias("n_rows"))
    known = counts.filter(F.col("sender").isNotNull())
    ranked = global_rank(known, [F.col("n_rows").desc(), F.col("sender").asc()], "sender_index")
    extra = counts.agg(
        F.coalesce(F.sum(F.when(F.col("sender").isNull(), F.col("n_rows"))), F.lit(0)).cast("long").alias("n_rows"),
        F.count("sender").alias("sender_index"),
    ).select(F.lit(None).cast("string").alias("sender"), "n_rows", "sender_index")
    ranks = ranked.select("sender", "n_rows", "sender_index").unionByName(extra).select(
        "sender", "n_rows", F.col("sender_index").cast("int").alias("sender_index"))
    return _written(ranks, "sender_ranks")


def sender_index_of(messages: DataFrame, ranks: DataFrame, sender_col: str = "sender",
                    out_col: str = "sender_index") -> DataFrame:
    """Add ``out_col``: the sender's rank, or the extra index for null and unseen senders."""
    # The extra index is one number, the count of known senders.
    unseen = ranks.filter(F.col("sender").isNull()).select("sender_index").first()[0]
    known = ranks.filter(F.col("sender").isNotNull()).select(
        F.col("sender").alias("_rank_sender"), F.col("sender_index").alias("_idx"))
    out = messages.join(known, messages[sender_col] == known["_rank_sender"], "left")
    return out.withColumn(out_col, F.coalesce("_idx", F.lit(unseen)).cast("int")).drop("_rank_sender", "_idx")


def feature_rows(messages: DataFrame, ranks: DataFrame, vocabulary: DataFrame,
                 id_col: str = "sms_id") -> DataFrame:
    """(id, feature, value): sender_index, amount, and term:<t> with its tf-idf weight.

    ``messages`` holds id, sender, content and amount. Values are unscaled.
    """
    base = sender_index_of(messages.select(id_col, "sender", "content", "amount"), ranks)
    fixed = base.select(id_col, F.explode(F.array(
        F.struct(F.lit("sender_index").alias("feature"), F.col("sender_index").cast("double").alias("value")),
        F.struct(F.lit("amount").alias("feature"), F.col("amount").cast("double").alias("value")),
    )).alias("_f")).select(id_col, "_f.feature", "_f.value")
    docs = with_terms(messages.select(id_col, "content"))
    words = tfidf_weights(term_counts(docs, vocabulary, id_col), vocabulary, id_col).select(
        id_col, F.concat(F.lit("term:"), F.col("term")).alias("feature"), F.col("weight").alias("value"))
    return fixed.unionByName(words)


def balanced_feature_rows(messages: DataFrame, ranks: DataFrame, vocabulary: DataFrame,
                          id_col: str = "sms_id", amount_scale: float = BALANCED_AMOUNT_SCALE) -> DataFrame:
    """The opt-in layout: unit-length word vector, log1p(amount) x scale, one-hot sender.

    Each part contributes at most a few units to a distance, so neither the raw amount nor the
    sender's rank number dominates the clustering.
    """
    base = sender_index_of(messages.select(id_col, "sender", "content", "amount"), ranks)
    fixed = base.select(id_col, F.explode(F.array(
        F.struct(F.concat(F.lit("sender:"), F.col("sender_index").cast("string")).alias("feature"),
                 F.lit(1.0).alias("value")),
        F.struct(F.lit("log_amount").alias("feature"),
                 (F.log1p(F.col("amount").cast("double")) * F.lit(amount_scale)).alias("value")),
    )).alias("_f")).select(id_col, "_f.feature", "_f.value")
    docs = with_terms(messages.select(id_col, "content"))
    weights = tfidf_weights(term_counts(docs, vocabulary, id_col), vocabulary, id_col)
    norms = weights.groupBy(id_col).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_norm"))
    words = weights.join(norms, id_col).select(
        id_col, F.concat(F.lit("term:"), F.col("term")).alias("feature"),
        F.when(F.col("_norm") > 0, F.col("weight") / F.col("_norm")).otherwise(F.lit(0.0)).alias("value"))
    return fixed.unionByName(words)
