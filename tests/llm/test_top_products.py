"""Top inner products equal those of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from payerlake.llm import top_products as tp


def search(spark, rows, k):
    df = spark.createDataFrame(rows, "id long, v array<long>")
    return sorted(tuple(r) for r in tp.top_products(df, F.col("id") % 5 == 0, k).collect())


def brute(rows, k):
    rows, out = [(i, v) for i, v in rows if v is not None], []
    for q, x in rows:
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(tp, "BLOCK", 64)
    rng = np.random.default_rng(3)
    rows = [(i, [int(x) for x in rng.integers(-9, 9, 20) * rng.integers(1, 6)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 420)] + [(500, None), (505, []), (510, [3]), (515, [0] * 20)]
    assert search(spark, rows, 7) == brute(rows, 7)


def test_few_and_no_rows(spark):
    assert search(spark, [(0, [1, 2]), (1, [3, 4])], 20) == [(0, 1, 1, 11)]
    assert search(spark, [], 20) == []


def test_missing_and_repeated_ids(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (1, [3, 4]), (1, [3, 4]), (None, [9, 9]), (2, [1, 1]), (2, [5, 5])]
    assert search(spark, rows, 20) == [(0, 1, 1, 11), (0, 2, 2, 3)]
