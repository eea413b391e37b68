"""The trie of conversation prefixes against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starcast.llm import prefix_trie


def plain_trie(turns, base, head):
    """Every node's expected row, from rebuilt lists of turns."""
    stored = defaultdict(list)
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        stored[conv].append((role or "", text or ""))
    rebuilt = {c: tuple(stored.get(base(c), [])[: head(c)] + own[head(c) :]) for c, own in stored.items()}
    members = defaultdict(list)
    for c in sorted(rebuilt):
        for d in range(len(rebuilt[c]) + 1):
            members[rebuilt[c][:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children[node]]
        size = len(node[-1][1].encode()) if node else 0
        totals[node] = (
            sum(leaves for leaves, _ in below) or 1,
            sum(saved for _, saved in below) + (len(members[node]) - 1) * size,
        )
    found = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(rebuilt[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.add((convs[0], len(node), parent, len(convs), len(children[node]), *totals[node], digest))
    return found


def chats(seed: int, n: int, long: int = 0):
    """Made-up chats of few different turns, so that many begin alike; some turns are null or repeated."""
    draw = random.Random(seed)
    rows = []
    for conv in draw.sample(range(3 * n), n):
        for turn in range(draw.choice([1, 2, 3, 5, 12])):
            rows.append((conv, turn, draw.choice(["user", "assistant", None]), draw.choice(["ok", "é", None, "longer text", "ok "])))
    rows += [(1, turn * 40, "user", f"turn {turn % 7}") for turn in range(long)]
    return rows + rows[:5] + [(conv, None, "user", "ok") for conv, *_ in rows[:4]]


@pytest.mark.parametrize("seed, n, long, id_bits", [(1, 150, 0, 16), (2, 40, 120, 1)])
def test_trie_matches_one_built_turn_by_turn(spark, monkeypatch, seed, n, long, id_bits):
    monkeypatch.setattr(prefix_trie, "ID_BITS", id_bits)
    monkeypatch.setattr(prefix_trie, "BLOCK", 1024 if id_bits == 16 else 7)
    turns = chats(seed, n, long)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    table = table.selectExpr("*", "1 AS depth", "'x' AS print", "2 AS block")
    conv = F.col("conv_id")
    found = prefix_trie.prefix_trie(table, conv - F.pmod(conv, F.lit(5)), F.crc32(conv.cast("string")) % 9, 8).collect()
    expected = plain_trie(turns, lambda c: c - c % 5, lambda c: zlib.crc32(str(c).encode()) % 9)
    got = {(r[0], r[1], r[2], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends_sha256"]) for r in found}
    assert len(found) == len(expected)
    assert got == expected


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(empty, F.col("conv_id"), F.lit(0), 8).count() == 0


def test_equal_prints_of_different_prefixes_are_noticed(spark, monkeypatch):
    """With base 0 all prints are equal; the references to turns tell, and another base is taken."""
    monkeypatch.setattr(prefix_trie, "BASE", 0)
    turns = [(c, t, "user", f"text {c * 7 + t}") for c in range(80) for t in range(2)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(table, F.col("conv_id"), F.lit(0), 8).count() == 161
