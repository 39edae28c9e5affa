"""Repeated passages against a plain search over all windows."""

import random
import re

import pyarrow as pa

from msgledger.llm.repeated_words import _anchors, _whole_windows, _words, remove_repeats


def _expected(docs, size):
    seen, out = set(), []
    for doc_id, text in sorted(docs, key=lambda row: row[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out.append((doc_id, len(words), len(gone), [w for i, w in enumerate(words) if i not in gone]))
    return out


def test_matches_plain_search(spark):
    rng = random.Random(3)
    passages = [" ".join(rng.choices(["a", "b", "é", "dd"], k=n)) for n in (25, 40, 20, 60)]
    docs = [(i, "\n ".join(rng.choice([rng.choice(passages), " ".join(rng.choices("pqrstuv", k=9))])
                           for _ in range(rng.randrange(6)))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "x " * 21), (63, "x " * 50), (64, docs[5][1]), (65, "y z " * 30)]
    got = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)).collect()
    found = sorted((r.doc_id, r.n_words, r.n_removed, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in got)
    assert found == _expected(docs, 20)


def test_words_of_regular_letters_are_told_apart(spark):
    # Two words of 1,024 letters in which every power of an odd number cancels out modulo 2 ** 64.
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    other = word.translate(str.maketrans("ab", "ba"))
    shared = " ".join(f"w{i}" for i in range(19))
    docs = spark.createDataFrame([(1, f"{shared} {word}"), (2, f"{shared} {other}"), (3, f"{shared} {word}")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeats(docs).collect()} == {1: 0, 2: 0, 3: 20}


def test_common_window_is_rarely_compared():
    # One line in every text: all but its first window are settled where they are read.
    docs = pa.record_batch({"_row": pa.array(range(50)), "doc_id": pa.array([*range(49, 0, -1), None]), "text": ["x " * 30] * 50})
    words = _words(docs["text"])
    halves = pa.array([_anchors(words, 20)[1][:1].view("int64").tolist()] * 50)
    found = pa.Table.from_batches(_whole_windows(iter([docs.append_column("halves", halves)]), 20)).to_pylist()
    assert len(found) == 50 * 11
    assert [(row["doc_id"], row["place"] >> 16) for row in found if row["later_in"] is None] == [(None, 0)]


def test_empty_table_and_other_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, n_words string, start int")
    assert remove_repeats(empty).collect() == []
    kept = remove_repeats(spark.createDataFrame([(None, "a  b\n", 7)], "doc_id long, text string, start int"))
    assert [tuple(row) for row in kept.collect()] == [(None, "a  b\n", 7, 2, 0)]
