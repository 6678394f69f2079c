"""The prefix trie against one built opening by opening."""

import hashlib
import random
from collections import defaultdict

import pytest

from tabml.llm.conversation_trie import conversation_trie, turns_in_order


def plain(conversations):
    """The same nodes from a dictionary of all openings."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    for prefix, convs in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(convs) - 1) * len(prefix[-1][1]) if prefix else 0
    out = []
    for prefix, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if conversations[c] == prefix)
        parent = min(members[prefix[:-1]]) if prefix else None
        out.append((min(convs), len(prefix), parent, len(convs), children[prefix], leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_turns", [1, 40, 1_000_000])
def test_trie_equals_one_of_all_openings(spark, block_turns):
    rng = random.Random(block_turns)
    # Made-up turns of few different texts, so that many conversations start alike.
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "é", "hello", "long " * 9]))
    made = {i * 7 % 1009: tuple(turn() for _ in range(rng.randrange(6))) for i in range(300)}
    made |= {2000 + i: (("user", "same"), ("assistant", "copy")) for i in range(150)}
    made[5000] = tuple(turn() for _ in range(400))
    rows = [(conv, [{"role": r, "text": t} for r, t in turns], 1, b"x") for conv, turns in made.items()]
    frame = spark.createDataFrame(rows, "conv_id bigint, turns array<struct<role string, text string>>, depth int, path binary").repartition(7)
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        got = sorted((tuple(row) for row in conversation_trie(frame, block_turns).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert got == plain(made)


def test_conversations_without_turns_and_empty_table(spark):
    schema = "conv_id bigint, turns array<struct<role string, text string>>"
    assert conversation_trie(spark.createDataFrame([], schema)).collect() == []
    rows = [tuple(r) for r in conversation_trie(spark.createDataFrame([(10, []), (9, [])], schema)).collect()]
    assert rows == [(9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,10").hexdigest())]


def test_turns_are_ordered_with_unnumbered_ones_first(spark):
    rows = [(1, 2, "a", "later"), (1, None, None, None), (1, 1, "b", "x"), (1, 1, "a", "y"), (1, 1, "a", "y")]
    found = turns_in_order(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).first()
    assert [tuple(t) for t in found.turns] == [("", ""), ("a", "y"), ("a", "y"), ("b", "x"), ("a", "later")]
