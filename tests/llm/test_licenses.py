"""License phrases against a plain search, and notices with small changes."""

import random
import re

from msgledger.llm.licenses import PHRASES, find_licenses


def _expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for label, phrase in PHRASES for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            sorted({label for _, label in places}))


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(8)
    parts = ["CC BY", "cc-by", "General  Public", "license", "All rights", "reserved.", "é", "cc", "BY\n", "rights"]
    docs = [(i, " ".join(rng.choices(parts, k=rng.randrange(40)))) for i in range(80)]
    docs += [(80, None), (81, ""), (82, "cc by " * 3000), (83, "CC"), (83, "all rights reserved")]
    rows = find_licenses(spark.createDataFrame(docs, "doc_id long, text string").repartition(4)).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _expected(r.text)
        assert set(r.base_labels) <= set(r.labels) and 0 <= r.score <= 1


def test_notices_with_changes(spark):
    texts = {
        "Some words. Released under the MIT License.": ["mit"],
        "Licensed under CC BY-NC 4.0": ["cc-by", "cc-by-nc"],
        "Licensed under the well-known Apache License, Version 2.0": ["apache-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
        "Released under the old moon and the license of poets": [],
        "Released under the BSE License": [],
    }
    rows = find_licenses(spark.createDataFrame([(t, 1) for t in texts], "text string, gram int")).collect()
    assert {r.text: r.labels for r in rows} == texts


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string, notice int")).collect() == []
