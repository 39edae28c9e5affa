"""The tree of shared first turns against a plain dictionary of prefixes."""

import hashlib
import random

import pytest

from msgledger.llm.conversation_trie import gather_turns, prefix_nodes

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def expected_nodes(conversations):
    members = {}
    for conv, turns in conversations:
        turns = [(r or "", t or "") for r, t in turns or []]
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append((conv, len(turns) == depth))
    below = {node: [m for m in members if m[:len(node)] == node] for node in members}
    has_child = {m[:-1] for m in members if m}
    out = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(c for c, is_end in convs if is_end))
        out.add((min(convs)[0], len(node), min(members[node[:-1]])[0] if node else None, len(convs),
                 sum(len(m) == len(node) + 1 for m in below[node]), sum(m not in has_child for m in below[node]),
                 sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below[node] if m),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


# Made-up chat turns: few different ones, so that conversations share many of them.
def made_up_conversations(n):
    rng = random.Random(5)
    turns = [("user", "hallo"), ("assistant", "grüß dich"), ("user", None), (None, "hallo"), ("", "userhallo")]
    out = [(i * 3, [rng.choice(turns[:2 + i % 4]) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))]) for i in range(n)]
    return out + [(100_000 + i, [turns[0]] * 6) for i in range(n // 2)] + [(200_000, None), (200_001, [turns[0]] * 40)]


@pytest.mark.parametrize("n, block_turns", [(60, 1 << 14), (60, 40), (300, 150)])
def test_nodes_match_plain_prefixes(spark, n, block_turns):
    conversations = made_up_conversations(n)
    table = spark.createDataFrame(conversations, SCHEMA).repartition(5)
    rows = [tuple(r) for r in prefix_nodes(table, block_turns).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected_nodes(conversations)


def test_no_conversations_and_extra_columns(spark):
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
    table = spark.createDataFrame([(1, [("a", "b")], b"x", 7), (None, [], b"x", 7)], f"{SCHEMA}, path binary, depth int")
    assert [(r.conv_id, r.depth) for r in prefix_nodes(table).orderBy("depth").collect()] == [(1, 0), (1, 1)]


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 2, "assistant", "d"), (1, 2, "user", "c")]
    got = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert [tuple(t) for t in got.turns] == [("", "a"), ("user", ""), ("assistant", "d"), ("user", "c"), ("user", "c")]
