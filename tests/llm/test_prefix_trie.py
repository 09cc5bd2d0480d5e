"""The prefix tree against one built in memory; all turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from tapledger.llm import prefix_trie


def brute(conversations):
    members, children, below = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves, saved = int(not children[node]), (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = leaves + sum(below[c][0] for c in children[node]), saved + sum(below[c][1] for c in children[node])
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), *below[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest())
                  for node, m in members.items())


@pytest.mark.parametrize("segment, many", [(1024, 10_000), (3, 1)])
def test_prefixes_equal_brute_force(spark, monkeypatch, segment, many):
    monkeypatch.setattr(prefix_trie, "SEGMENT", segment)
    monkeypatch.setattr(prefix_trie, "MANY_CHILDREN", many)
    rng = random.Random(4)
    conversations = {c: tuple(rng.choice([("user", "hi"), ("user", ""), ("", "héé")]) for _ in range(rng.randrange(9))) for c in range(60)}
    conversations |= {c: (("user", "the same"),) * 11 for c in range(60, 80)}
    rows = [(c, n, *turn) for c, turns in conversations.items() for n, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    made = prefix_trie.prefixes(spark.createDataFrame(rows, "conv_id long, position long, role string, text string"), ids)
    got = sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in made.collect())
    assert got == brute(conversations)


def test_turns_are_ordered_whatever_is_null(spark):
    # An extra column named like one that the operator adds.
    rows = [(1, 2, "b", None, 0), (1, None, None, "first", 0), (1, 2, None, "x", 0), (None, 1, "a", "lost", 0), (2, 1, "a", "a", 0), (2, 1, "a", "a", 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position int")
    got = sorted((r.conv_id, r.position, r.role, r.text, r.size) for r in prefix_trie.in_order(df).collect())
    assert got == [(1, 0, "", "first", 3), (1, 1, "", "x", 3), (1, 2, "b", "", 3), (2, 0, "a", "a", 2), (2, 1, "a", "a", 2)]
    assert prefix_trie.prefixes(prefix_trie.in_order(df.limit(0))).count() == 0
