"""Message text: null fill, transaction keywords, word and separator tokens, stop words."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that mark a message as a transaction, compared as substrings.
TRANSACTION_KEYWORDS = ("paid", "debited", "credited", "transferred", "spent", "received")

# A word token: a maximal run of ASCII letters, digits and underscore (after lower-casing).
WORD_PATTERN = r"[A-Za-z0-9_]+"

# The historical tokenizer's pattern; its matches are the separators between words.
SEPARATOR_PATTERN = r"\s+|[^\w]+"

# Spark ML's default English stop-word list (StopWordsRemover.loadDefaultStopWords("english")),
# 181 words in its published order.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by", "for",
    "with", "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over", "under",
    "again", "further", "then", "once", "here", "there", "when", "where", "why", "how", "all",
    "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don",
    "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd",
    "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't", "weren't",
    "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't",
    "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's", "let's",
    "ought", "that's", "there's", "what's", "when's", "where's", "who's", "why's", "would",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filled(content: Column | str) -> Column:
    """Null content as the empty string."""
    return F.coalesce(_col(content), F.lit(""))


def is_transaction(
    content: Column | str,
    keywords: tuple[str, ...] = TRANSACTION_KEYWORDS,
    ignore_case: bool = False,
) -> Column:
    """True when ``content`` (null as empty) contains a keyword as a substring.

    Case-sensitive by default; ``ignore_case`` folds ASCII letters only, like Java's ``(?i)``.
    """
    text = filled(content)
    if ignore_case:
        alternation = "|".join(re.escape(k) for k in keywords)
        return text.rlike(f"(?i)(?:{alternation})")
    cond = F.lit(False)
    for k in keywords:
        cond = cond | text.contains(k)
    return cond


def word_tokens(content: Column | str) -> Column:
    """Lower-cased word tokens of ``content`` (null as empty), in order, repeats kept."""
    return F.regexp_extract_all(F.lower(filled(content)), F.lit(WORD_PATTERN), 0)


def separator_tokens(content: Column | str) -> Column:
    """Tokens of the historical tokenizer: the runs of separators of the lower-cased text."""
    return F.regexp_extract_all(F.lower(filled(content)), F.lit(SEPARATOR_PATTERN), 0)


def without_stop_words(tokens: Column | str, stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> Column:
    """``tokens`` without stop words (ignoring case), order and repeats kept."""
    stops = [w.lower() for w in stop_words]
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(stops))
