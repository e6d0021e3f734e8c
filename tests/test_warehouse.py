"""Loads that arrive in parts, in any order, end in the same tables; writes can be repeated."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from payerlake.plans import staging
from payerlake.plans.refresh import RUN_LOG
from payerlake.plans.store import TableStore

FIRST, SECOND = datetime(2024, 1, 1), datetime(2024, 1, 8)


def doc(key: str, gender: str) -> str:
    return f'{{"member_id": "{key}", "gender": "{gender}"}}'


# Made up for the test: the first load has a truncated line, and its good file lands again in the second one.
LINES = [
    (doc("a", "male"), "f1", FIRST), (doc("b", "male"), "f1", FIRST), ('{"member_id": "c', "f2", FIRST),
    (doc("a", "male"), "f1", SECOND), (doc("b", "male"), "f1", SECOND), (doc("c", "female"), "f2", SECOND), ("{}", "f2", SECOND),
]


def test_empty_version_replaces_rows_and_columns_follow_the_newest(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.latest("t") is None
    store.write("t", spark.createDataFrame([(1, "x")], "k int, old string"), 1)
    store.write("t", spark.createDataFrame([], "k int, new string"), 2)
    assert store.latest("t").count() == 0
    assert [tuple(r) for r in store.read("t").collect()] == [(1, None, 1)]


def test_texts_are_kept_only_where_they_decide_the_order(spark):
    rows = [("a", "1", "x", "f", FIRST), ("a", "2", "w", "f", FIRST), ("b", "3", "v", "f", FIRST), ("b", "4", "u", "g", FIRST), ("c", "5", "t", "f", FIRST), ("c", "6", "s", "f", SECOND)]
    docs = spark.createDataFrame(rows, "member_id string, raw_data string, gender string, source_file string, loaded_at timestamp_ntz")
    narrow = staging.without_idle_texts(docs, "member_id")
    assert sorted((r.gender, r.raw_data) for r in narrow.collect() if r.raw_data) == [("w", "2"), ("x", "1")]
    last = narrow.groupBy("member_id").agg(F.max_by("gender", staging.document_order()).alias("gender"))
    assert {r.member_id: r.gender for r in last.collect()} == {"a": "w", "b": "u", "c": "s"}
