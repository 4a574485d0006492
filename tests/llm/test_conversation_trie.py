"""The tree of shared beginnings against one built turn by turn.

All chat turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

from ledgerlens.llm import conversation_trie


def plain_tree(rows):
    """Rebuild every conversation's turns and list all its beginnings."""
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        own[conv_id].append((turn is not None, turn or 0, hashlib.sha256(f"{len(role or '')} {role or ''}{text or ''}".encode()).digest(), role or "", text or ""))
    turns = {c: [x[3:] for x in sorted(found)] for c, found in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        head = zlib.crc32(str(c).encode()) % 6
        whole = tuple(turns.get(c - c % 100, [])[:head] + turns[c][head:])
        ends[whole].append(c)
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(c)
    result = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = sum(not any(len(o) == len(leaf) + 1 and o[: len(leaf)] == leaf for o in below) for leaf in below)
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        result.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children), leaves, saved, digest))
    return sorted(result, key=lambda row: row[:2])


def tree(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS depth", "'x' AS ref")
    got = conversation_trie.conversation_tree(table.repartition(4)).collect()
    return sorted(map(tuple, got), key=lambda row: row[:2])


def made_up_rows():
    random.seed(5)
    rows = [(c, turn, random.choice(["user", "bot", None]), random.choice(["hi", "", None, "né 😀", "bye"])) for c in [*range(0, 60), *range(100, 130), *range(230, 260)] for turn in range(random.randrange(1, 9))]
    rows += rows[:20]  # repeated rows
    rows += [(7, None, "user", "first"), (7, None, "bot", "first too"), (299, 0, None, None)]
    return rows + [(500, turn, "user", f"turn {turn % 3}") for turn in range(50)] + [(501, turn, "user", f"turn {turn % 3}") for turn in range(50)]


def test_tree_equals_one_built_turn_by_turn(spark):
    rows = made_up_rows()
    assert tree(spark, rows) == plain_tree(rows)


def test_long_conversations_span_ranges(spark):
    rows = [(c, turn, "user", str(turn * (turn < 100 or c))) for c in (0, 1) for turn in range(150)]
    assert tree(spark, rows) == plain_tree(rows)


def test_empty_table(spark):
    assert tree(spark, []) == []


def test_clashing_fingerprints_are_taken_again(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "PRIME", 3)
    monkeypatch.setattr(conversation_trie, "BASE", 2)
    rows = [(c, 0, "user", f"hello {c}") for c in range(100, 112)]
    assert tree(spark, rows) == plain_tree(rows)
