"""Landed files, reconciliation, role extracts and the paid claims triangle on small rows."""

from __future__ import annotations

import datetime as dt
import gzip
from urllib.parse import quote

from payerlake import jobs
from payerlake.plans.governance import publish_extracts
from payerlake.plans.incremental import paid_triangle
from payerlake.plans.refresh import RUN_LOG
from payerlake.plans.store import TableStore
from payerlake.sources.files import read_lookup
from payerlake.sources.landed import FEEDS, ROLE_MAP_SCHEMA


def land(root, feed: str, day: int, name: str, text: str) -> None:
    folder = root / feed / f"landed_at=2024-01-{day:02d} 00%3A00%3A00" / f"source_file={quote(name, safe='')}"
    folder.mkdir(parents=True)
    (folder / "part.txt.gz").write_bytes(gzip.compress(text.encode()))


def test_files_are_loaded_once_and_an_empty_line_refuses_a_load(spark, tmp_path):
    landing, tables = tmp_path / "landing", str(tmp_path / "tables")
    for feed in FEEDS:
        land(landing, feed, 1, "in/a", '{"x": 1}\n{"x": "\u00e9"}\n')
    land(landing, "claims", 2, "in/a", '{"x": "\u00e9"}\n{"x": 1}\n')  # the same lines again
    land(landing, "claims", 3, "in/a", '{"x": 2}\n')
    land(landing, "claims", 4, "in/b", '{"x": 3}\n\n{"x": 4}\n')
    for _ in range(2):
        found = jobs.load_landed_files(spark, str(landing), tables)
        claims = [(r.raw_data, r.source_file, r.loaded_at.day) for r in found.filter("feed = 'claims'").collect()]
        assert sorted(claims) == [('{"x": "\u00e9"}', "in/a", 1), ('{"x": 1}', "in/a", 1), ('{"x": 2}', "in/a", 3)]
        assert found.count() == 9
    log = TableStore(spark, tables).read(RUN_LOG).filter("source LIKE '%-04 %'").collect()
    assert [(r.step_name, r.status, r.rows_rejected) for r in log] == [("load_claims", "FAILED", 3)]


def test_lookup_text_survives(spark, tmp_path):
    rows = [('A, "b"', " x "), ("two\nlines", None)]
    path = str(tmp_path / "roles")
    df = spark.createDataFrame(rows, ROLE_MAP_SCHEMA)
    df.write.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    assert sorted(tuple(r) for r in read_lookup(spark, path, ROLE_MAP_SCHEMA).collect()) == sorted(rows)


def test_extracts_mask_and_replace(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    fact = spark.createDataFrame(
        [("c1", "m1", "Medicare", None, None), ("c2", "m2", None, None, None)],
        "claim_id string, member_id string, line_of_business string, service_date date, paid_amount decimal(12,2)",
    )
    patients = spark.createDataFrame([("m1", dt.date(1950, 1, 1), "12345")], "member_id string, dob date, zip_code string")
    roles = [("R", "Medicare"), ("R", "Medicare"), ("R/2", None), ("SYSADMIN", None), (None, "Medicare")]
    for mapping in (roles, roles[2:]):
        out = publish_extracts(store, fact, patients, spark.createDataFrame(mapping, ROLE_MAP_SCHEMA)).collect()
    admin = {("SYSADMIN", "c1", "12345", dt.date(1950, 1, 1)), ("SYSADMIN", "c2", None, None)}
    assert {(r.role_name, r.claim_id, r.zip_code, r.dob) for r in out} == admin
    assert [(r.claim_id, r.zip_code, r.dob) for r in store.latest("extracts/R").collect()] == [("c1", "123**", None)]
    assert store.latest("extracts/R%2F2").count() == 0


def test_triangle_moves_a_claim_between_months(spark):
    docs = spark.createDataFrame(
        [("a", dt.date(2024, 1, 5), 10, dt.datetime(2024, 1, 9)), ("a", dt.date(2023, 12, 5), 7, dt.datetime(2024, 3, 9)),
         ("b", dt.date(2024, 1, 6), None, dt.datetime(2024, 2, 1)), ("c", None, 5, dt.datetime(2024, 2, 1))],
        "claim_id string, service_date date, paid_amount int, loaded_at timestamp_ntz",
    )
    for name, kind in jobs.CLAIMS.types.items():
        if name not in docs.columns:
            docs = docs.selectExpr("*", f"CAST(NULL AS {kind}) AS {name}")
    docs = docs.selectExpr("* EXCEPT (paid_amount)", "CAST(paid_amount AS decimal(12,2)) AS paid_amount", "'f' AS source_file", "'{}' AS raw_data")
    rows = paid_triangle(docs, dt.date(2024, 1, 1), dt.date(2024, 3, 1)).collect()
    got = sorted((str(r.service_month)[:7], r.as_of_month.month, r.dev_month, r.claim_count, int(r.paid_total), int(r.paid_change)) for r in rows)
    assert got == [("2023-12", 3, 3, 1, 7, 7), ("2024-01", 1, 0, 1, 10, 10), ("2024-01", 2, 1, 2, 10, 0), ("2024-01", 3, 2, 1, 0, -10)]


def test_every_landed_line_is_accounted_for(spark, data_dir):
    rows = jobs.reconcile_loads(spark, f"{data_dir}/sf0.001").collect()
    assert {r.outcome for r in rows} == {"taken", "refused"}
    for r in rows:
        counts = (r.lines_skipped, r.documents_valid, r.documents_rejected)
        assert sum(counts) == (r.lines_landed if r.outcome == "taken" else 0)
    assert sum(r.keys_inserted for r in rows if r.feed == "claims") == jobs.stage_claims(spark, f"{data_dir}/sf0.001").count()
