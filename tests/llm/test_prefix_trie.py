"""The trie of common beginnings against one built in memory, and sums along lists."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tiderow.llm import tour_sums
from tiderow.llm.prefix_trie import prefix_trie


def trie_in_memory(chats: dict[int, list[tuple[str, str]]]) -> dict:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for chat, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(chat)
        ends[tuple(turns)].append(chat)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        found[members[node][0], len(node)] = (
            members[node[:-1]][0] if node else None, len(members[node]), len(below), leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
    return found


@pytest.mark.parametrize("part", [7, 1 << 16])
def test_equal_to_a_trie_in_memory(spark, monkeypatch, part):
    monkeypatch.setattr(tour_sums, "PART", part)
    rng = np.random.default_rng(5)
    # Invented chats of few different turns, so that many begin alike; one is long and many are equal.
    chats = {int(i) * 1000 - 50_000: [("user", "ab"[rng.integers(2)] * int(rng.integers(3))) for _ in range(rng.integers(1, 6))] for i in range(120)}
    chats |= {i: [("user", "hello"), ("assistant", "")] for i in range(1, 400, 3)} | {7_000_000: [("user", "x")] * 300, 2: [], 5: []}
    rows = [(c, None if t == 0 else t, r or None, s or None, 1) for c, turns in chats.items() for t, (r, s) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody", 1)], "conv_id bigint, turn bigint, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in [*chats, 2, None]], "conv_id bigint")
    got = prefix_trie(turns, ids).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:8] for r in got} == trie_in_memory(chats)
    assert sorted(r.position for r in got) == list(range(len(got)))
    assert not prefix_trie(turns.where("false")).count()


def test_repeated_rows_are_further_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a")] * 3 + [(2, 0, "user", "a")], "conv_id bigint, turn int, role string, text string")
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in prefix_trie(turns).collect()) == [(1, 0, 2), (1, 1, 2), (1, 2, 1), (1, 3, 1)]


def test_sums_along_a_shuffled_list(spark, monkeypatch):
    monkeypatch.setattr(tour_sums, "PART", 64)
    order = np.random.default_rng(6).permutation(500).tolist()
    rows = [(i, i % 3, n, n % 3, i) for i, n in zip(order, order[1:])] + [(order[-1], order[-1] % 3, order[-1], -1, 0)]
    table = spark.createDataFrame(rows, "a bigint, b bigint, next_a bigint, next_b bigint, w bigint")
    got = {r.a: r.w for r in tour_sums.sums_before(table, ["w"]).collect()}
    assert got == dict(zip(order, np.cumsum([0, *order[:-1]]).tolist()))
