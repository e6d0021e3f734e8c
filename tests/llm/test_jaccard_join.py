"""Joined documents equal those of comparing all pairs of full sets."""

from __future__ import annotations

import random
import re

import numpy as np

from payerlake.llm import jaccard_join as join
from samples import documents, prose


def runs(text: str | None, width: int = 3) -> frozenset:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset(tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))) if words else frozenset()


def brute_force(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    sets, component = [runs(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return {i: (len(s), component[i]) for i, s in enumerate(sets)}


def edited(rng: random.Random, text: str, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"New{rng.randrange(10**9)}"
    return " ".join(words)


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "É two three", "é two three", "a b c", "a b c"]
    for length in (9, 12, 20, 60, 200, 900):
        base = prose(rng, length)
        chain = [base]
        for _ in range(25):  # each is like the one before, but not like the first
            chain.append(edited(rng, chain[-1], rng.choice([1, 1, max(1, length // 100)])))
        texts += [*chain, *[edited(rng, base, rng.randrange(length // 20 + 2)) for _ in range(25)], base, base.upper()]
    rng.shuffle(texts)
    docs = documents(spark, texts).selectExpr("*", "1 AS node", "2 AS component")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join.similar_documents(docs).collect()}
    assert got == brute_force(texts)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(4)
    for _ in range(3000):
        common = int(rng.integers(9, 400))
        spare = rng.integers(0, common // 9 + 1)  # 9 of 10 in common, at the least
        a, b = int(rng.integers(0, spare + 1)), 0
        b = int(spare - a)
        values = np.unique(rng.integers(0, 1 << 64, common + a + b, np.uint64))
        rng.shuffle(values)
        one, other = np.sort(values[: common + a]), np.sort(np.concatenate([values[:common], values[common + a :]]))
        assert np.intersect1d(join.signatures(one, 90), join.signatures(other, 90)).size


def test_large_open_groups_fill_few_blocks(spark):
    """Members that were far apart in number still share blocks when they share a signature."""
    groups, size = 20, 40
    rows = [(sig, node * groups + sig, node * groups + sig, 50) for sig in range(groups) for node in range(size)]
    shared = spark.createDataFrame(rows, "signature long, node long, component long, size long")
    pairs, blocks = join.open_meetings(shared)
    assert blocks.count() == groups * size
    held = {r.node: r.block for r in blocks.collect()}
    assert max(len({held[node] for sig, node, *_ in rows if sig == s}) for s in range(groups)) <= 3
    met = {(r.i, r.j) for r in pairs.collect()}
    for sig in range(groups):
        own = sorted({held[node] for s, node, *_ in rows if s == sig})
        assert all((a, b) in met for a in own for b in own if a <= b)


def test_odd_ids_and_no_rows(spark):
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (4, "x y z"), (None, "only this one"), (7, "X y z"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in join.similar_documents(docs).collect())
    assert got == sorted([("None", 1, "4"), ("4", 1, "4"), ("4", 1, "4"), ("4", 1, "4"), ("None", 1, "None"), ("7", 1, "4"), ("None", 0, "None")])
    assert join.similar_documents(docs.limit(0)).count() == 0
