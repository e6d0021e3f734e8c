"""The change log and staging of claims with deletions, for every way in which loads can arrive."""

from __future__ import annotations

import datetime as dt

import pytest
from payerlake.plans.store import TableStore

WEEK = [dt.datetime(2024, 1, day) for day in (1, 8, 15, 22)]


def claim(key: str, paid: object, member: str = "m") -> str:
    """A claims document made up for the test."""
    return f'{{"claim_id": "{key}", "member_id": "{member}", "financials": {{"paid_amount": {paid}}}}}'


# Made up for the test: "a" is deleted and sent again, "b" adjusted, "c" resent unchanged, "d" unknown.
LINES = {
    "claims": [
        (claim("a", 1), "f1", WEEK[0]), (claim("b", 1), "f1", WEEK[0]), (claim("c", "null"), "f1", WEEK[0]), (claim("c", "null"), "f1", WEEK[0]),
        (claim("b", 2), "f2", WEEK[1]), (claim("c", "null"), "f2", WEEK[1]), ('{"claim_id": "a"}', "f2", WEEK[1]),
        (claim("a", 1), "f3", WEEK[2]), (claim("b", 2), "f3", WEEK[2]), (claim("b", 3), "f4", WEEK[2]),
        (claim("a", 9), "f5", WEEK[3]), ('{"claim_id": "b"', "f5", WEEK[3]),
    ],
    "claim_deletions": [
        ('{"claim_id": "a"}', "d1", WEEK[1]), ('{"claim_id": "d"}', "d1", WEEK[1]), ('{"claim_id": "NULL"}', "d1", WEEK[1]),
        ('{"claim_id": "a"}', "d2", WEEK[1]), ('{"claim_id": "c"}', "d3", WEEK[2]), ('{"claim_id": "b"', "d4", WEEK[3]), ('{"claim_id": "a"}', "d4", WEEK[3]),
    ],
}
LOG = {
    ("a", WEEK[0], "insert", 1), ("b", WEEK[0], "insert", 1), ("c", WEEK[0], "insert", None), ("b", WEEK[1], "update", 2),
    ("a", WEEK[1], "delete", None), ("a", WEEK[2], "insert", 1), ("b", WEEK[2], "update", 3), ("c", WEEK[2], "delete", None),
}
STAGED = {("a", 1, "f3", WEEK[2]), ("b", 3, "f4", WEEK[0])}


def by_week(weeks: list[int]) -> list[dict[str, list]]:
    return [{feed: [line for line in lines if line[2] == WEEK[i]] for feed, lines in LINES.items()} for i in weeks]


CUT = [{feed: lines[i::3] for feed, lines in LINES.items()} for i in range(3)]


def test_compacted_tables_read_as_before(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = lambda *r: spark.createDataFrame(r, "k string, v int, change_type string")
    store.write("t", rows(("a", 1, "insert"), ("b", 1, "insert")), 1)
    store.write("t", rows(("a", None, "delete"), ("b", 2, "update")), 2)
    store.compact("t", "k")
    store.write("t", rows(("c", 3, "insert")), 3)

    def merged(before: int | None = None) -> dict:
        return {r.k: r.v for r in TableStore(spark, str(tmp_path)).merged("t", "k", before).collect()}

    assert merged() == {"b": 2, "c": 3} and merged(3) == {"b": 2} and merged(2) == {"a": 1, "b": 1}
    files = store.merged("t", "k").inputFiles()
    assert any("_compacted" in f for f in files)
    store.write("t", rows(("b", 5, "update")), 2)  # a version within the compacted table changes
    assert merged() == {"a": 1, "b": 5, "c": 3}


def test_unfinished_versions_do_not_count(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("t", spark.createDataFrame([(1,)], "k int"), 1)
    spark.createDataFrame([(2,)], "k int").write.parquet(str(tmp_path / "t" / "_version=2"))
    store.write("t", spark.createDataFrame([(3,)], "k int"), 3)
    assert sorted(r.k for r in store.read("t").collect()) == [1, 3]
