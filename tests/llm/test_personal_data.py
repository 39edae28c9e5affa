"""Personal data against a plain search. All addresses and numbers are made up for the test."""

import re

from pyspark.sql import functions as F

from msgledger.llm.personal_data import KINDS, documents_with_personal_data, find_personal_data, mask_personal_data

TEXTS = ["é😀 write a.b@c-d.org_x@y.z.w, or a@b@c.d", "10.0.0.255 1.2.3.256 1.2.3.4.5.6.7.8 0001.2.3.4",
         "4111 1111 1111 1111 and 4111-1111-1111-1112, 41111111111111110 1 2 3", "+1 (555) 010-9999. +12 +123456789012345678",
         None, "", "9" * 30000, "a" * 30000, "+49 30 1234567 x@y.de\n\n4111111111111111  5500 0000 0000 0004"]


def _luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def _expected(text):
    def digits(found):
        return re.sub("[^0-9]", "", found)
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    # The long runs have no match and would take a plain search very long.
    return [] if len(text) > 9999 else [(kind, *m.span()) for kind, rule, valid in rules
                                        for m in re.finditer(rule, text) if valid(m[0])]


def test_certain_spans_match_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = find_personal_data(docs).select("doc_id", F.filter("spans", lambda s: s["kind"].isin(*KINDS))).collect()
    assert {i: [(s.kind, s.start, s.end) for s in spans] for i, spans in got} == {
        i: _expected(text or "") for i, text in enumerate(TEXTS)}


def test_masking_leaves_other_text(spark):
    docs = spark.createDataFrame([("é a@b.cd, +1 555 010 9999!", 1), ("clean  text\n", 2), (None, 3)], "text string, spans int")
    assert [r.text for r in mask_personal_data(docs).collect()] == ["é <email>, <phone>!", "clean  text\n", None]


def test_counts_follow_spans(spark, sf_small):
    for row in documents_with_personal_data(spark, sf_small).collect():
        kinds = [span.split(":")[0] for span in row.spans.split(",")]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [kinds.count(k) for k in ("email", "ip", "card", "phone")]


def test_labelers_add_secrets_and_local_numbers(spark):
    personal = ['login ok, password=4e95835415d96766{0:02d} was sent', 'the token = "c6b354b929dca90b0c2be9dc{0:02d}" works',
                'Phone: (555) 010-99{0:02d} after six', 'tel: 030 12345{0:02d}.', 'her ssn (123-45-67{0:02d}) is known']
    other = ["released on 2024-03-{0:02d} at last", "build release-2024-{0:02d} is out", "from 12/05/20{0:02d} on",
             "about 10000{0:02d} people came", "see section-12-{0:02d} there"]
    rows = [(i % 2 == 0, (personal, other)[i % 2][i // 2 % 5].format(i // 10 + 10)) for i in range(400)]
    docs = spark.createDataFrame(rows, "personal boolean, text string")
    for row in find_personal_data(docs).collect():
        assert len(row.spans) == row.personal, row
        assert all(row.text[s.start:s.end] == s.found for s in row.spans)
    for row in mask_personal_data(docs).collect():
        assert ("<secret>" in row.text or "<number>" in row.text) == row.personal, row


def test_many_addresses_in_one_text(spark):
    n = 100_000
    docs = spark.createDataFrame([(" ".join(f"é{i}@b.cd" for i in range(n)),)], "text string")
    spans = find_personal_data(docs).select(F.size("spans").alias("n"), F.element_at("spans", -1).alias("last")).first()
    assert spans.n == n and spans["last"].found == f"{n - 1}@b.cd"
    assert mask_personal_data(docs).first().text == " ".join(["é<email>"] * n)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(docs).count() == mask_personal_data(docs).count() == 0
