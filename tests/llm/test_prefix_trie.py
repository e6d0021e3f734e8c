"""The conversation trie against one built turn by turn in memory."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from payerlake.llm import prefix_trie as trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    kids: dict[tuple, list[tuple]] = {node: [] for node in members}
    for node in members:
        if node:
            kids[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves = sum(below[k][0] for k in kids[node]) or 1
        below[node] = leaves, sum(below[k][1] for k in kids[node]) + (len(members[node]) - 1) * words
    found = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        found.add((convs[0], len(node), parent, len(convs), len(kids[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def made_up(rng: random.Random) -> dict[int, list[tuple[str, str]]]:
    """Conversations made up for the test: common beginnings, copies, one long one, and some without turns."""
    conversations: dict[int, list[tuple[str, str]]] = {}
    for conv in range(150):
        start = conversations[rng.randrange(conv)] if conv > 3 and rng.random() < 0.8 else []
        turns = start[: rng.randrange(len(start) + 1)]
        turns = turns + [(rng.choice(["user", "", "assistant"]), rng.choice(["", "a b", "é", f"{rng.random()} x\t y"])) for _ in range(rng.choice([0, 0, 1, 3]))]
        conversations[conv] = turns
    conversations[500] = conversations[149] + [("user", f"{i % 3}") for i in range(150)]
    conversations[501] = conversations[500][:100]
    conversations[502] = conversations[500][:32]
    conversations[503] = conversations[500][:70] + [("user", "else")]
    return conversations


@pytest.mark.parametrize("shard", [1 << 26, 3000])
def test_nodes_equal_a_trie_in_memory(spark, monkeypatch, shard):
    monkeypatch.setattr(trie, "SHARD_BYTES", shard)
    conversations = made_up(random.Random(shard))
    rows = [(c, i, r or None, t or None) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' AS id", "1 AS node")
    ids = spark.createDataFrame([(c,) for c in [*conversations, None, 3]], "conv_id long")
    got = [tuple(r) for r in trie.prefix_trie(turns, ids).select(COLUMNS).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(conversations)


def test_nothing_in_gives_nothing_out(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.prefix_trie(turns, turns).count() == 0
