"""Operators and column functions on small rows built by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from payerlake.functions.masks import mask_dob, mask_zip
from payerlake.functions.numeric import percent, ratio_rounded
from payerlake.operators.access import restrict_rows
from payerlake.operators.scd2 import history_from_states
from payerlake.operators.upsert import latest_per_key

T = [dt.datetime(2024, 1, d) for d in range(1, 6)]


def test_latest_per_key_keeps_latest_values_and_first_time(spark):
    rows = spark.createDataFrame(
        [("a", 1, T[0]), ("a", None, T[2]), ("a", 3, T[1]), ("b", 7, T[0]), ("b", 7, T[0])],
        "k string, v int, at timestamp_ntz",
    )
    out = latest_per_key(rows, "k", ["v"], F.col("at"), {"first_at": F.min("at")})
    got = {r.k: (r.v, r.first_at) for r in out.collect()}
    # A NULL in the latest document overwrites the older value.
    assert got == {"a": (None, T[0]), "b": (7, T[0])}


STATE_SCHEMA = "k string, v string, at timestamp_ntz"


def test_history_opens_versions_only_on_change(spark):
    states = spark.createDataFrame(
        [("a", "x", T[0]), ("a", "x", T[1]), ("a", None, T[2]), ("a", None, T[3]), ("a", "y", T[4]), ("b", "z", T[1])],
        STATE_SCHEMA,
    )
    hist = history_from_states(states, "k", ["v"], ["k", "v"], "at")
    got = sorted(((r.k, r.v, r.valid_from, r.valid_to) for r in hist.collect()), key=lambda r: (r[0], r[2]))
    assert got == [("a", "x", T[0], T[2]), ("a", None, T[2], T[4]), ("a", "y", T[4], None), ("b", "z", T[1], None)]


def test_restrict_rows_never_matches_null_and_unmapped_sees_nothing(spark):
    df = spark.createDataFrame([(1, "MEDICARE"), (2, "COMMERCIAL"), (3, None)], "id int, line_of_business string")
    mapping = spark.createDataFrame(
        [("A", "MEDICARE"), ("A", "MEDICARE"), ("A", None), ("ADMIN", None)], "role_name string, line_of_business string"
    )

    def ids(out):
        return sorted(r.id for r in out.collect())

    assert ids(restrict_rows(df, mapping, "A", "line_of_business", ("ADMIN",))) == [1]
    assert ids(restrict_rows(df, mapping, "NOBODY", "line_of_business", ("ADMIN",))) == []
    assert ids(restrict_rows(df, mapping, "ADMIN", "line_of_business", ("ADMIN",))) == [1, 2, 3]


def test_masks(spark):
    df = spark.createDataFrame([("12345", dt.date(1950, 1, 2)), (None, None), ("12", dt.date(2000, 1, 1))], "z string, d date")
    got = [(r.z, r.d) for r in df.select(mask_zip(F.col("z")).alias("z"), mask_dob(F.col("d")).alias("d")).collect()]
    assert got == [("123**", None), (None, None), ("12**", None)]


def test_ratio_rounds_half_away_from_zero_exactly(spark):
    df = spark.createDataFrame(
        [(Decimal("1"), Decimal("8")), (Decimal("-1"), Decimal("8")), (Decimal("5"), Decimal("0")), (Decimal("481113"), Decimal("914078"))],
        "a decimal(20,2), b decimal(20,2)",
    )
    out = df.select(ratio_rounded(F.col("a"), F.col("b"), 2, "decimal(10,2)").alias("r")).collect()
    assert [r.r for r in out] == [Decimal("0.13"), Decimal("-0.13"), None, Decimal("0.53")]
    pct = df.select(percent(F.lit(1), F.lit(3)).alias("p"), percent(F.lit(1), F.lit(0)).alias("z")).first()
    assert (pct.p, pct.z) == (Decimal("33.3"), None)


def test_only_one_whole_json_object_is_a_document(spark):
    from payerlake.functions.fields import is_json_object

    # Deliberately corrupted lines, made up for the test.
    lines = {
        '{"a":1}': True, ' \t{"a":{"b":[1,2]}}\n': True, "{}": True,
        '{"a":1} xx': False, '{"a":1}{"b":2}': False, '{"a":1},': False, '{"a":1},{"b":2}': False, '{"a":1},"b"': False,
        '{"a":1}]': False, '{"a":1,"a":2}': False, '{"a":': False, "[1]": False, "7": False, "": False, None: False,
    }
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r[0]: r[1] for r in df.select("line", is_json_object("line")).collect()} == lines
