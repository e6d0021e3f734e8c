"""Found neighbours are nearly always the true ones, with exact distances."""

import numpy as np
from pyspark.sql import functions as F

from payerlake.llm import neighbours as nn


def brute(rows, k, every):
    ids, x = [i for i, v in rows if v], np.array([v for _, v in rows if v])
    out = {}
    for q, v in zip(ids, x):
        if q % every == 0:
            d = np.sqrt(((x - v) ** 2).sum(1))
            out[q] = sorted((float(s), i) for s, i in zip(d, ids) if i != q)[:k]
    return out


def find(spark, rows, k, every):
    df = spark.createDataFrame(rows, "id long, v array<double>")
    found = {}
    for r in nn.nearest_neighbours(df, F.col("id") % every == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    return found


def test_recall_and_copies(spark, monkeypatch):
    monkeypatch.setattr(nn, "BLOCK", 256)
    monkeypatch.setattr(nn, "BEAM", 50)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 24)) * 2
    rows = [(i, (centres[i % 5] + rng.normal(size=24)).tolist()) for i in range(2000)]
    rows += [(i, rows[3][1]) for i in range(2000, 2100)] + [(3000, None)]
    found, true = find(spark, rows, 10, 20), brute(rows, 10, 20)
    assert found.keys() == true.keys()
    hits = [len({i for _, i in found[q]} & {i for _, i in true[q]}) / 10 for q in true]
    assert np.mean(hits) >= 0.95
    assert found[2000] == true[2000]  # a copy of row 3: the smallest ids among the copies, at distance 0
    vectors = dict(rows)
    for q, near in found.items():
        assert near == sorted(near)
        for score, i in near:
            assert abs(score - np.linalg.norm(np.subtract(vectors[q], vectors[i]))) < 1e-12


def test_few_and_no_rows(spark):
    assert find(spark, [(0, [0.0, 3.0]), (1, [4.0, 0.0]), (2, [0.0, 3.0])], 10, 5) == {0: [(0.0, 2), (5.0, 1)]}
    assert find(spark, [(5, [1.0])], 10, 5) == {} and find(spark, [], 10, 5) == {}


def test_graph_finds_neighbours_in_a_crowded_place(spark, monkeypatch):
    monkeypatch.setattr(nn, "BLOCK", 64)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(4000, 16)) * 2 + 20
    x[::3] = x[1] + rng.normal(size=(len(x[::3]), 16)) * 0.05
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "node long, v array<double>")
    edges = nn.neighbour_graph(nodes, 16, len(x)).filter("src % 40 = 0")
    near = {r["src"]: set(r["near"]) for r in edges.groupBy("src").agg(F.collect_set("dst").alias("near")).collect()}
    hits = [len(near[q] & set(np.argsort(((x - x[q]) ** 2).sum(1))[1:11].tolist())) / 10 for q in range(0, len(x), 40)]
    assert np.mean(hits) >= 0.98
