"""Prefix trie of conversations against a brute-force version; all chat turns are made up for the tests."""

import collections
import hashlib
import random

import pytest

from tidemark.llm.conversation_trie import prefix_trie


def brute_force(sequences):
    """Node rows as sets of tuples, from {conv_id: [(role, text), ...]}."""
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for c, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n)
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                 len(leaves), saved, hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return out


def nodes(df):
    rows = [tuple(r) for r in df.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                        "saved_tokens", "ends_sha256").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equals_brute_force(spark):
    r = random.Random(3)
    said = ["yes", "no thanks", "tell me\tmore  please", "", "é ß"]
    sequences = {c: [(r.choice(["user", "assistant"]), r.choice(said)) for _ in range(r.randrange(5))] for c in range(-20, 300)}
    sequences |= {c: sequences[7] for c in range(9_000, 15_000, 3)}  # a large group of copies
    sequences[999] = [("user", "again")] * 700  # a long conversation of equal turns
    rows = [(c, k, role, text, "x") for c, turns in sequences.items() for k, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    every = spark.createDataFrame([(c,) for c in sequences], "conv_id long")
    short = {c: turns for c, turns in sequences.items() if c != 999}
    got = nodes(prefix_trie(table, every))
    assert nodes(prefix_trie(table.filter("conv_id != 999"), every.filter("conv_id != 999"))) == brute_force(short)
    assert max(depth for _, depth, *_ in got) == 700
    assert {n[6] for n in got if n[0] == 999 and n[1] > 1} == {0}


def test_nulls_ties_and_repeated_rows(spark):
    table = spark.createDataFrame(
        [(1, 0, "user", None), (1, None, None, "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "a")],
        "conv_id long, turn long, role string, text string")
    assert nodes(prefix_trie(table)) == brute_force({1: [("", "b"), ("user", ""), ("user", "a"), ("user", "a")]})


@pytest.mark.parametrize("named", [True, False])
def test_without_turns(spark, named):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    every = spark.createDataFrame([(4,), (3,), (4,)], "conv_id long") if named else None
    assert nodes(prefix_trie(table, every)) == (brute_force({3: [], 4: []}) if named else set())
