"""The conversation trie against a plain dictionary of prefixes."""

import random
from collections import defaultdict

import pytest

from tripcast.llm.prefix_trie import number_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"   # depth: an extra column with a clashing name


def by_hand(conversations):
    """Rows of all nodes, and the node where each conversation ends, from ``{conv_id: [(role, text)]}``."""
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    rows = {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n])
            for n, m in members.items()}
    return rows, {(c, members[tuple(t)][0], len(t)) for c, t in conversations.items()}


@pytest.mark.parametrize("height", [2, 3, 16])
def test_trie_equals_a_dictionary_of_prefixes(spark, height):
    rng = random.Random(4)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["", "yes", "été"])) for _ in range(rng.randrange(12))]
                     for c in range(-5, 120)}
    conversations |= {200 + i: conversations[7] for i in range(40)}                   # copies
    conversations[300] = [("user", str(i % 3)) for i in range(1_300)]                 # longer than one piece
    conversations[301] = conversations[300][:1_290] + [("user", "end")]
    rows = [(c, i * 3 - 6, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "no conversation", "x")]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, height)
    nodes, ends = by_hand(conversations)
    found = [tuple(r) for r in trie.nodes.collect()]
    assert len(found) == len(nodes) and set(found) == nodes
    assert {tuple(r) for r in trie.ends.collect()} == ends


def test_turns_without_a_number_come_first_and_ties_follow_the_given_columns(spark):
    rows = [(1, 5, "user", "b", ""), (1, None, "user", "first", ""), (1, 5, "user", "a", ""), (1, 5_000, "user", "last", ""), (2, 0, None, None, "")]
    numbered = number_turns(spark.createDataFrame(rows, SCHEMA).drop("depth"), "role", "text").collect()
    assert [r.text for r in sorted(numbered, key=lambda r: r.depth) if r.conv_id == 1] == ["first", "a", "b", "last"]


def test_no_turns_and_repeated_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).nodes.count() == prefix_trie(none).ends.count() == 0
    twice = spark.createDataFrame([(1, 0, "user", "hi", ""), (1, 0, "user", "hi", "")], SCHEMA)
    assert sorted(r.depth for r in prefix_trie(twice).nodes.collect()) == [0, 1, 2]
