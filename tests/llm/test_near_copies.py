"""Groups of near-copies against a comparison of all pairs."""

import random

from msgledger.llm.near_copies import group_near_copies


def _alike(a, b):
    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    a, b = shingles(a), shingles(b)
    return bool(a and b) and len(a & b) >= 0.8 * len(a | b)


def test_matches_all_pairs(spark):
    rng = random.Random(5)
    docs = []
    for _ in range(6):
        base = [rng.choice("abcdefghij") * rng.randrange(1, 9) for _ in range(120)]
        for _ in range(7):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(120)] = "changed"
            docs.append((len(docs), " ".join(copy)))
    docs += [(100, None), (101, ""), (102, ""), (103, "Two words"), (104, "two words"), (105, docs[0][1])]
    group = {i: i for i, _ in docs}
    for _ in docs:
        for i, a in docs:
            for j, b in docs:
                if group[j] < group[i] and _alike(a or "", b or ""):
                    group[i] = group[j]
    got = group_near_copies(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: r.group_id for r in got} == group
    assert sorted(r.doc_id for r in got if r.is_first) == sorted(set(group.values()))


def test_repeats_of_a_line_do_not_hide_copies(spark):
    docs = []
    for i in range(20):
        text = " ".join(f"w{i}x{n}" for n in range(104))
        line = " ".join(f"line{i}x{n}" for n in range(12))
        docs += [(2 * i, " ".join([text] + [line] * 5)), (2 * i + 1, " ".join([text] + [line] * 300))]
    got = group_near_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in got} == {i: i - i % 2 for i, _ in docs}


def test_empty_table(spark):
    assert group_near_copies(spark.createDataFrame([], "doc_id long, text string, band int")).collect() == []


def test_copies_changed_in_different_places(spark):
    """Most copies are alike only through those that were changed least; a common line links nothing."""
    rng = random.Random(8)
    base = [f"word{n}" for n in range(150)]
    line = "this line stands at the end of very many texts"
    docs = []
    for i in range(60):
        copy = list(base)
        for at in rng.sample(range(150), rng.randrange(9)):
            copy[at] = f"new{i}x{at}"
        docs.append((i, " ".join(copy)))
    docs += [(i, " ".join(f"other{i}x{n}" for n in range(8)) + " " + line) for i in range(60, 120)]
    group = {i: i for i, _ in docs}
    alike = [(i, j) for i, a in docs for j, b in docs if i < j and _alike(a, b)]
    for _ in range(10):
        for i, j in alike:
            group[i] = group[j] = min(group[i], group[j])
    got = group_near_copies(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: r.group_id for r in got} == group
