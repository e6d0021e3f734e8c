"""The mix meets each source's target with whole documents, and reruns agree."""

import random
import re

import pytest
from pyspark.sql import functions as F

from payerlake.llm.mixing import mix, plan_mix, split_quotas, target_sizes
from samples import documents, prose


def corpus(spark):
    rng = random.Random(2)
    texts = [prose(rng, rng.randint(0, 80)) for _ in range(400)] + [None, "", "a\u00a0b c\x0bd"]
    sources = [rng.choice(["a", "a", "a", "b", "C", "é", None]) for _ in texts]
    return texts, sources, documents(spark, texts, sources=sources)


def test_targets():
    assert target_sizes([100, 100, 100], [5, 2, 1], 1.5, 2) == [200, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert target_sizes([], [], 1.5, 2) == [] and target_sizes([0, 0], [5, 2], 1.5, 2) == [0, 0]


def test_quotas_add_up():
    shares = split_quotas([10, 0, 333], 7, 1)
    assert shares.sum(0).tolist() == [10, 0, 333] and max(shares.sum(1)) - min(shares.sum(1)) <= 3


def test_plan_meets_targets(spark):
    texts, sources, docs = corpus(spark)
    plan = plan_mix(docs.withColumns({"size": F.lit("x"), "block": F.lit(0), "words": F.lit(0)})).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in plan} == sizes
    names = sorted({s for s in sources if s is not None}) + [None]
    total = {s: sum(n for i, n in sizes.items() if sources[i] == s) for s in names}
    targets = dict(zip(names, target_sizes([total[s] for s in names], [5, 2, 1, 5, 2], 1.5, 2)))
    for s in names:
        own = [r for r in plan if sources[r["doc_id"]] == s]
        assert {(r["source_size"], round(r["target"], 6)) for r in own} == {(total[s], round(targets[s], 6))}
        assert abs(sum(r["size"] * len(r["shards"]) for r in own) - targets[s]) <= 41
        assert all(len(r["shards"]) <= 2 for r in own)
    assert sorted(plan) == sorted(plan_mix(docs).collect())


def test_mix_returns_documents(spark):
    _, _, docs = corpus(spark)
    mixed, plan = mix(docs), plan_mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == plan.agg(F.sum(F.size("shards"))).first()[0]
    assert mix(documents(spark, [])).count() == 0
