"""Jobs on a few landed documents, against answers worked out by hand."""

from __future__ import annotations

import pytest
from compare import multiset
from landings import FIRST, SECOND, claim, land

from payerlake import jobs
from payerlake.operators import lookups
from payerlake.plans import marts, warehouse
from payerlake.plans.context import FeedRun
from payerlake.plans.refresh import RUN_LOG, reload_corrected
from payerlake.plans.store import TableStore
from payerlake.sources.landed import LANDED_SCHEMA

ANSWERS = {
    "approx_decision_days_quantiles": {("Medicare", 4.0, 4.0)},
    "build_claim_diagnosis_fact": {("c1", 1, "A", "a", True), ("c1", 2, "B", "b", False), ("c2", 1, "A", "a", True), ("c3", 0, None, None, False)},
    "build_dim_diagnosis": {("A", "a", 1, 3), ("B", "b", 1, 2)},
    "claim_adjustment_history": {("c1", 2, 1, 50, 70, FIRST, SECOND)},
    "diagnosis_prevalence": {("A", "Medicare", 2, 1), ("B", "Medicare", 1, 1)},
    "dq_not_null_violations": {("not_null_stg_claims_billed_amount", "c3"), ("not_null_stg_coverage_coverage_start", "m1")},
    "dq_unique_violations": {("unique_stg_claims_claim_id", "c1", 2), ("unique_stg_claims_claim_id", "c3", 2)},
    "duplicate_claim_suspects": {("m1", "1", FIRST.date().replace(day=2), 100, 2, ("c1", "c2"))},
    "high_water_missed_claims": {("c1", "stale", FIRST.date().replace(day=2), FIRST), ("c3", "stale", FIRST.date().replace(day=3), FIRST)},
    "provider_name_conflicts": {("1", 2, ("North", "South"))},
    "reject_rate_by_file": {
        ("patients", "p", FIRST, 2, 0, 0), ("coverage", "v", FIRST, 1, 0, 0), ("claims", "c/1", FIRST, 4, 1, 25),
        ("claims", "c/2", SECOND, 2, 0, 0), ("prior_auth", "a", FIRST, 1, 0, 0),
    },
    "schema_drift_report": {("patients", "x", 1, FIRST), ("claims", "extra", 1, SECOND)},
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    return land(spark, str(tmp_path_factory.mktemp("landed") / "tables"))


@pytest.mark.parametrize("job", ANSWERS)
def test_job_gives_the_answer_worked_out_by_hand(spark, source, job):
    assert multiset(getattr(jobs, job)(spark, source).collect()) == multiset(ANSWERS[job])


def test_log_entries_count_documents_and_go_on_after_the_last_id(spark, source):
    rows = jobs.audit_log_entries(spark, source).collect()
    assert {(r.log_id, r.source, r.rows_loaded, r.rows_rejected) for r in rows} == {
        (8, "patients", 2, 0), (9, "coverage", 1, 0), (10, "claims", 5, 1), (11, "prior_auth", 1, 0),
    }


def test_corrected_documents_are_staged_once(spark, source, tmp_path):
    jobs.stage_claims(spark, source, str(tmp_path))
    store, later = TableStore(spark, str(tmp_path)), SECOND.replace(month=4)
    fixed = spark.createDataFrame([(claim("c4", "m2", "2024-01-03", 5, 1), "c/1", later), (claim("c2", "m1", "2024-01-02", 9, 9), "c/3", later)], LANDED_SCHEMA)
    for _ in range(2):
        got = reload_corrected(store, "claims", fixed).collect()
        assert {(r.claim_id, int(r.paid_amount), r.loaded_at) for r in got} == {("c4", 1, later), ("c2", 9, FIRST)}
    assert warehouse.staged(store, "claims").count() == 4
    assert warehouse.quarantined_documents(store, "claims").count() == 1
    assert [r.rows_loaded for r in store.read(RUN_LOG).filter("step_name = 'reload_claims'").orderBy("log_id").collect()] == [2, 0]


def test_carried_changes_leave_the_fact_of_a_full_build(spark, data_dir, tmp_path):
    source = f"{data_dir}/odd"
    jobs.cdc_propagate(spark, source, warehouse_root=str(tmp_path)).count()
    stored = TableStore(spark, str(tmp_path)).merged(warehouse.FACT, "claim_id").select(marts.FACT_COLUMNS)
    assert multiset(stored.collect()) == multiset(FeedRun(spark, source).fact.collect())
    assert jobs.cdc_propagate(spark, source, warehouse_root=str(tmp_path)).count() == 0  # consumed by now


def test_rows_of_a_dominant_key_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    rows = spark.range(20000).select(F.col("id").cast("string").alias("row"), F.when(F.col("id") % 10 < 7, "hot").when(F.col("id") % 10 < 9, F.col("id").cast("string")).alias("k"))
    lookup = spark.createDataFrame([("hot", 1), ("8", 2), ("none", 3)], "k string, v int")
    found = lookups.hot_keys(rows, ["k"])
    assert found == {"k": ["hot"]}
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = lookups.lookup_join(rows, lookup, "k", "row", found["k"])
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert multiset(joined.collect()) == multiset(rows.join(lookup, "k", "left").select("row", "k", "v").collect())
        assert max(sizes) < 1.2 * 20000 / int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@pytest.mark.parametrize("job", [jobs.cdc_propagate, jobs.refresh_fct_claims_changed_keys])
def test_refreshes_parse_each_line_once(spark, tmp_path, monkeypatch, job):
    parse, parsed = warehouse.add_lines, []

    def noted(store, feed, *more):
        parsed.append(feed)
        parse(store, feed, *more)

    monkeypatch.setattr(warehouse, "add_lines", noted)
    found = job(spark, land(spark, str(tmp_path)))
    assert sorted(parsed) == ["claims", "patients"]
    assert not any("raw_claims" in file for file in found.inputFiles())
