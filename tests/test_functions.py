"""Column functions on hand-written cases: amounts, tokens, keywords, periods, times, rendering."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from msgledger.functions.amount import extract_amount
from msgledger.functions.periods import normalize_period, period_end, period_start, window_dates
from msgledger.functions.render import money_line
from msgledger.functions.text import ENGLISH_STOP_WORDS, is_transaction, separator_tokens, word_tokens
from msgledger.functions.times import parse_text_time, utc_iso_millis

NBSP = " "

# (content, literal pattern, corrected pattern)
AMOUNT_CASES = [
    ("Rs.500", "500.00", "500.00"),
    ("inr500", "500.00", "500.00"),
    ("Rs 1,299.50", "1299.00", "1299.50"),
    ("Rs 1,23,456.78", "123.00", "123456.78"),
    ("Rs 12,50", "1250.00", "1250.00"),
    ("INR. 500", "0.00", "500.00"),
    ("₹500", "0.00", "500.00"),
    ("500 INR", "0.00", "0.00"),
    ("Rs -50", "0.00", "0.00"),
    ("open 24 hours 7 days", "7.00", "0.00"),
    ("Bal Rs 900, paid Rs 20", "900.00", "900.00"),
    ("Rs 1.005", "1.01", "1.01"),
    ("Rs ५००", "0.00", "0.00"),
    (f"Rs{NBSP}500", "0.00", "500.00"),
    ("Rs " + "9" * 20, "0.00", "0.00"),
    ("", "0.00", "0.00"),
    (None, "0.00", "0.00"),
]


def test_amounts_both_patterns(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in AMOUNT_CASES], "content string")
    got = df.select(extract_amount("content").alias("a"), extract_amount("content", True).alias("b")).collect()
    for (content, lit, corr), row in zip(AMOUNT_CASES, got):
        assert row.a == Decimal(lit), content
        assert row.b == Decimal(corr), content


def test_amount_type_is_money(spark):
    df = spark.createDataFrame([("Rs 5",)], "content string")
    assert df.select(extract_amount("content")).schema[0].dataType.simpleString() == "decimal(18,2)"


def test_word_and_separator_tokens(spark):
    df = spark.createDataFrame([("You paid Rs. 12.50, café!",), (None,)], "content string")
    rows = df.select(word_tokens("content").alias("w"), separator_tokens("content").alias("s")).collect()
    assert rows[0].w == ["you", "paid", "rs", "12", "50", "caf"]
    assert rows[0].s == [" ", " ", ". ", ".", ", ", "é!"]
    assert rows[1].w == [] and rows[1].s == []


def test_case_of_input_never_changes_word_tokens(spark):
    df = spark.createDataFrame([("Salary CREDITED Rs.50",)], "content string")
    a = df.select(word_tokens("content")).first()[0]
    b = df.select(word_tokens(F.upper("content"))).first()[0]
    assert a == b and all(t == t.lower() for t in a)


def test_stop_words_are_sparks_default_list(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


def test_transaction_keywords(spark):
    texts = ["Your prepaid plan", "DEBITED today", "Credited Rs 5", "card charged", None, "amount spent"]
    df = spark.createDataFrame([(t,) for t in texts], "content string")
    rows = df.select(is_transaction("content").alias("exact"),
                     is_transaction("content", ignore_case=True).alias("any")).collect()
    assert [r.exact for r in rows] == [True, False, False, False, False, True]
    assert [r.any for r in rows] == [True, True, True, False, False, True]


@pytest.mark.parametrize("as_of,period,start,end", [
    (dt.date(2025, 1, 20), "week", dt.date(2025, 1, 13), dt.date(2025, 1, 21)),
    (dt.date(2024, 3, 31), "month", dt.date(2024, 2, 29), dt.date(2024, 4, 1)),
    (dt.date(2024, 2, 29), "month", dt.date(2024, 1, 29), dt.date(2024, 3, 1)),
    (dt.date(2024, 2, 29), "year", dt.date(2023, 2, 28), dt.date(2024, 3, 1)),
])
def test_period_windows_column_and_literal(spark, as_of, period, start, end):
    assert window_dates(as_of, period) == (start, end)
    df = spark.createDataFrame([(as_of, period)], "as_of date, tf string")
    p = normalize_period("tf")
    row = df.select(period_start(F.col("as_of"), p).alias("s"), period_end(F.col("as_of"), p).alias("e")).first()
    assert (row.s, row.e) == (start, end)


def test_period_spellings(spark):
    names = ["Weekly", "week", "MONTH", "yearly", "day", " month", "", None]
    df = spark.createDataFrame([(n,) for n in names], "tf string")
    assert [r[0] for r in df.select(normalize_period("tf")).collect()] == [
        "week", "week", "month", "year", None, None, None, None]
    with pytest.raises(ValueError):
        window_dates(dt.date(2025, 1, 1), "day")


def test_text_times_only_exact_form(spark):
    texts = ["2024-02-29 23:59:59", "2023-02-29 10:00:00", "2024-01-01 24:00:00", " 2024-01-01 10:00:00",
             "2024/01/01 10:00", "01-02-2024 10:00:00", "2024-01-01T10:00:00Z", "1704103200000", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_text_time("t")).collect()]
    assert got[0] == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert got[1:] == [None] * (len(texts) - 1)


def test_iso_millis_is_utc_in_any_session_zone(spark):
    # Instants at which New York's clocks skip or repeat an hour, one before 1970, and one with odd microseconds.
    texts = ["2024-08-27T15:39:38.818999", "2024-03-10T02:30:00.000000", "2024-11-03T05:30:00.007000", "1969-12-31T23:59:59.999000"]
    times = [(dt.datetime.fromisoformat(f"{t}+00:00"),) for t in texts]
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = [r[0] for r in spark.createDataFrame(times, "ts timestamp").select(utc_iso_millis("ts")).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == [f"{t[:-3]}Z" for t in texts]


def test_money_lines_round_half_up_from_shortest_digits(spark):
    values = [1234.5, 0.125, 1.005, 2.675, 0.0, 10.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(money_line(F.col("v"))).collect()]
    assert got == ["Amount: $1234.50", "Amount: $0.13", "Amount: $1.01", "Amount: $2.68",
                   "Amount: $0.00", "Amount: $10.00"]


def test_keywords_are_plain_text(spark):
    df = spark.createDataFrame([("axb",), ("A.B",)], "content string")
    assert [r[0] for r in df.select(is_transaction("content", ("a.b",), ignore_case=True)).collect()] == [False, True]
