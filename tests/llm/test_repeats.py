"""Removed bytes are exactly those under strings that start more than once."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payerlake.llm import repeats
from samples import documents, prose


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = {}
    for doc, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]).astype(int)))
        out[doc] = (len(d), list(zip(edges[::2].tolist(), edges[1::2].tolist())), bytes(np.frombuffer(d, np.uint8)[~gone]))
    return out


@pytest.mark.parametrize("crowd,crowds", [(4096, 16), (8, 16), (2, 3)])
def test_equals_counting_all_strings(spark, monkeypatch, crowd, crowds):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "CROWDS", crowds)
    monkeypatch.setattr(repeats, "BUFFER", 5000)
    rng = random.Random(crowd)
    passage, line = prose(rng, 60) + " é中", prose(rng, 14)
    texts = [f"{prose(rng, rng.randint(0, 60))} {rng.choice([passage, passage[40:], line])} {prose(rng, rng.randint(0, 60))}" for _ in range(60)]
    texts += [None, "", passage, passage, "a" * 700, "ab" * 400 + "c", passage[:150] * 9, "z" * 199, "q" * 200, "q" * 200, "x y " * 5000]
    rng.shuffle(texts)
    docs = documents(spark, texts).withColumns({"n": F.lit(1), "anchor": F.lit(1), "spans": F.lit("x")})
    found = {r["doc_id"]: (r["n_bytes"], [tuple(x) for x in r["removed"]], bytes(r["kept"])) for r in repeats.remove_repeats(docs).collect()}
    assert found == brute(texts, 200)


def test_suffix_order():
    rng = np.random.default_rng(2)
    for size, letters in ((0, 3), (1, 3), (500, 2), (500, 200), (300, 1)):
        data = rng.integers(0, letters, size).astype(np.uint8)
        order = repeats.suffix_order(data, 600).tolist() if size else []
        assert order == sorted(range(size), key=lambda i: data[i:].tobytes())


def test_empty_table(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0
