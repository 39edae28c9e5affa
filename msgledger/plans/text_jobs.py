"""Text feature jobs: tokens, stop words, the vocabulary, term weights, sender ranks, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.functions.amount import extract_amount
from msgledger.functions.text import ENGLISH_STOP_WORDS, separator_tokens, without_stop_words, word_tokens
from msgledger.operators import features
from msgledger.operators.prepare import transaction_rows
from msgledger.sources.tables import read_table


def _inbox_tokens(spark: SparkSession, data_dir: str, tokens) -> DataFrame:
    inbox = read_table(spark, data_dir, "phone_inbox").select("sms_id", "body")
    return inbox.select("sms_id", F.posexplode(tokens(F.col("body"))).alias("pos", "token")).select(
        "sms_id", F.col("pos").cast("int").alias("pos"), "token")


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of every stored message: sms_id, pos, token."""
    return _inbox_tokens(spark, data_dir, word_tokens)


def tokenize_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical tokenizer's tokens (the separator runs) of every stored message."""
    return _inbox_tokens(spark, data_dir, separator_tokens)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens without English stop words, renumbered: sms_id, pos, token."""
    return _inbox_tokens(spark, data_dir, lambda c: without_stop_words(word_tokens(c)))


def _training_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = read_table(spark, data_dir, "sms_corpus")
    return features.with_terms(transaction_rows(corpus).select("sender", "content"))


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary fitted on the training rows: term, doc_freq, total_count, idf."""
    return features.fit_vocabulary(_training_docs(spark, data_dir)).drop("index")


def _inbox_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    inbox = read_table(spark, data_dir, "phone_inbox").select("sms_id", F.col("body").alias("content"))
    return features.with_terms(inbox)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each vocabulary term in each stored message: sms_id, term, count."""
    vocab = features.fit_vocabulary(_training_docs(spark, data_dir))
    return features.term_counts(_inbox_docs(spark, data_dir), vocab)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf-idf weight of each vocabulary term in each stored message: sms_id, term, weight."""
    vocab = features.fit_vocabulary(_training_docs(spark, data_dir))
    return features.tfidf_weights(features.term_counts(_inbox_docs(spark, data_dir), vocab), vocab)


def sender_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender ranks fitted on the training rows: sender, n_rows, sender_index."""
    corpus = read_table(spark, data_dir, "sms_corpus")
    return features.sender_ranks(transaction_rows(corpus).select("sender"))


def _inbox_feature_input(spark: SparkSession, data_dir: str):
    corpus = read_table(spark, data_dir, "sms_corpus")
    train = transaction_rows(corpus).select("sender", "content")
    vocab = features.fit_vocabulary(features.with_terms(train))
    ranks = features.sender_ranks(train.select("sender"))
    inbox = read_table(spark, data_dir, "phone_inbox").select(
        "sms_id", F.col("address").alias("sender"), F.col("body").alias("content"))
    return inbox.withColumn("amount", extract_amount("content")), ranks, vocab


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of every stored message by name: sms_id, feature, value."""
    inbox, ranks, vocab = _inbox_feature_input(spark, data_dir)
    return features.feature_rows(inbox, ranks, vocab)


def balanced_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The opt-in balanced feature layout of every stored message: sms_id, feature, value."""
    inbox, ranks, vocab = _inbox_feature_input(spark, data_dir)
    return features.balanced_feature_rows(inbox, ranks, vocab)


_STOP_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)

# Word tokens: maximal ASCII word runs of the lower-cased text, numbered from 0.
WORD_TOKENS_SQL = """
SELECT sms_id, CAST(pos - 1 AS INTEGER) AS pos, token
FROM (SELECT sms_id, unnest(t) AS token, generate_subscripts(t, 1) AS pos
      FROM (SELECT sms_id, regexp_extract_all(lower(coalesce(body, '')), '[A-Za-z0-9_]+') AS t
            FROM phone_inbox))
"""

# Word tokens without stop words, renumbered among the kept tokens.
STOP_WORD_FREE_TOKENS_SQL = f"""
SELECT sms_id, CAST(pos - 1 AS INTEGER) AS pos, token
FROM (SELECT sms_id, unnest(t) AS token, generate_subscripts(t, 1) AS pos
      FROM (SELECT sms_id,
                   list_filter(regexp_extract_all(lower(coalesce(body, '')), '[A-Za-z0-9_]+'),
                               lambda x: NOT list_contains([{_STOP_LIST}], x)) AS t
            FROM phone_inbox))
"""

_TRAINING_TERMS_SQL = f"""
training AS (
  SELECT row_number() OVER () AS doc, sender,
         list_filter(regexp_extract_all(lower(coalesce(content, '')), '[A-Za-z0-9_]+'),
                     lambda x: NOT list_contains([{_STOP_LIST}], x)) AS t
  FROM sms_corpus
  WHERE contains(coalesce(content, ''), 'paid') OR contains(coalesce(content, ''), 'debited')
     OR contains(coalesce(content, ''), 'credited') OR contains(coalesce(content, ''), 'transferred')
     OR contains(coalesce(content, ''), 'spent') OR contains(coalesce(content, ''), 'received')),
occurrences AS (SELECT doc, unnest(t) AS term FROM training),
stats AS (
  SELECT term, count(DISTINCT doc) AS doc_freq, count(*) AS total_count FROM occurrences GROUP BY term),
vocab AS (
  SELECT term, doc_freq, total_count,
         ln(((SELECT count(*) FROM training) + 1.0) / (doc_freq + 1.0)) AS idf
  FROM stats WHERE doc_freq >= 2
  ORDER BY total_count DESC, term LIMIT 262144)
"""

# The fitted vocabulary.
VOCABULARY_SQL = f"""
WITH {_TRAINING_TERMS_SQL}
SELECT term, CAST(doc_freq AS BIGINT) AS doc_freq, CAST(total_count AS BIGINT) AS total_count, idf
FROM vocab
"""

_INBOX_COUNTS_SQL = f"""
inbox_terms AS (
  SELECT sms_id, unnest(list_filter(regexp_extract_all(lower(coalesce(body, '')), '[A-Za-z0-9_]+'),
                                    lambda x: NOT list_contains([{_STOP_LIST}], x))) AS term
  FROM phone_inbox),
counts AS (
  SELECT i.sms_id, i.term, count(*) AS cnt FROM inbox_terms i JOIN vocab v USING (term)
  GROUP BY i.sms_id, i.term)
"""

# Vocabulary term counts per stored message.
TERM_COUNTS_SQL = f"""
WITH {_TRAINING_TERMS_SQL}, {_INBOX_COUNTS_SQL}
SELECT sms_id, term, CAST(cnt AS BIGINT) AS count FROM counts
"""

# tf-idf weights per stored message.
TFIDF_WEIGHTS_SQL = f"""
WITH {_TRAINING_TERMS_SQL}, {_INBOX_COUNTS_SQL}
SELECT c.sms_id, c.term, c.cnt * v.idf AS weight FROM counts c JOIN vocab v USING (term)
"""

# Sender ranks over the training rows, with the extra row for null and unseen senders.
SENDER_RANKS_SQL = f"""
WITH {_TRAINING_TERMS_SQL},
counts AS (SELECT sender, count(*) AS n_rows FROM training GROUP BY sender)
SELECT sender, CAST(n_rows AS BIGINT) AS n_rows,
       CAST(row_number() OVER (ORDER BY n_rows DESC, sender) - 1 AS INTEGER) AS sender_index
FROM counts WHERE sender IS NOT NULL
UNION ALL
SELECT NULL, CAST(coalesce((SELECT n_rows FROM counts WHERE sender IS NULL), 0) AS BIGINT),
       CAST((SELECT count(*) FROM counts WHERE sender IS NOT NULL) AS INTEGER)
"""

# Separator tokens of the lower-cased text, numbered from 0.
SEPARATOR_TOKENS_SQL = """
SELECT sms_id, CAST(pos - 1 AS INTEGER) AS pos, token
FROM (SELECT sms_id, unnest(t) AS token, generate_subscripts(t, 1) AS pos
      FROM (SELECT sms_id, regexp_extract_all(lower(coalesce(body, '')), '[ \\t\\n\\v\\f\\r]+|[^A-Za-z0-9_]+') AS t
            FROM phone_inbox))
"""
