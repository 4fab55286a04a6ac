"""The trie of conversations against a plain-Python trie over made-up conversations."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tradelens.llm.conversation_trie import trie_report

TURNS = "conv_id long, turn int, role string, text string, node string, depth int"


def _trie(conversations):
    """Nodes of conversations {id: [(role, text), ...]}, each computed from its members."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = {p for p in below if len(p) == len(prefix) + 1}
        leaves = [p for p in below if not any(q[: len(p)] == p and len(q) == len(p) + 1 for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(convs), len(prefix), parent, len(convs), len(children), len(leaves), saved, digest))
    return sorted(rows, key=str)


def _report(spark, conversations):
    rows = [(c, t, role, text, "mine", 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    report = trie_report(spark.createDataFrame(rows, TURNS).repartition(5), ids)
    return sorted(map(tuple, report.collect()), key=str)


def test_trie_of_random_conversations(spark):
    rng = random.Random(3)
    conversations = {
        c * 7 % 211: [(rng.choice("ab"), rng.choice(["é", "yes", ""])) for _ in range(rng.choice([0, 1, 3, 4, 5, 8, 11]))]
        for c in range(150)
    }
    assert _report(spark, conversations) == _trie(conversations)


def test_copies_and_one_turn_that_many_share(spark):
    first, long = ("user", "hello"), [("user", f"turn {i}") for i in range(60)]
    conversations = {i: [first, ("assistant", str(i))] for i in range(200)}
    conversations |= {1000 - i: long for i in range(100)} | {2000: long[:30], 2001: [*long[:31], first], 2002: []}
    assert _report(spark, conversations) == _trie(conversations)


def test_missing_values_and_no_conversations(spark):
    turns = [(5, None, "a", None, "", 0), (5, 2, None, "x", "", 0), (5, 1, "", "y", "", 0), (6, 0, "a", "", "", 0)]
    df = spark.createDataFrame(turns, TURNS)
    expected = _trie({5: [("a", ""), ("", "y"), ("", "x")], 6: [("a", "")]})
    assert sorted(map(tuple, trie_report(df, df.select("conv_id")).collect()), key=str) == expected
    assert trie_report(df.where(F.lit(False)), df.select("conv_id").where(F.lit(False))).count() == 0
