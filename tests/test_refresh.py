"""The nightly refresh stores and logs its steps, skips marts after a failed test, and later writes only changes."""

from __future__ import annotations

import pytest
from compare import multiset
from pyspark.sql import functions as F

from payerlake import jobs
from payerlake.plans import warehouse
from payerlake.plans.refresh import MART_STEPS, RUN_LOG, nightly_refresh
from payerlake.plans.store import TableStore
from payerlake.sources.landed import FEEDS, LANDED_SCHEMA, Landing

STEPS = ["load_raw_feeds", *[f"stage_{f}" for f in FEEDS], "run_quality_tests", *MART_STEPS]


def test_failed_quality_tests_leave_the_marts_alone(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    report = jobs.nightly_refresh(spark, source, str(tmp_path)).collect()
    assert [r.step_name for r in report] == STEPS
    status = {r.step_name: r.status for r in report}
    store = TableStore(spark, str(tmp_path))
    assert jobs.run_quality_tests(spark, source).filter("NOT passed").count() > 0
    assert status["run_quality_tests"] == "FAILED"
    for step, table in MART_STEPS.items():
        assert status[step] == "SKIPPED" and store.latest(table) is None
    assert multiset(warehouse.staged(store, "claims").select(*jobs.stage_claims(spark, source).columns).collect()) == multiset(
        jobs.stage_claims(spark, source).collect()
    )
    log = store.read(RUN_LOG).orderBy("log_id").collect()
    last = Landing(spark, source).run_log().agg(F.max("log_id")).first()[0]
    assert [(r.log_id, r.step_name) for r in log] == [(last + 1 + i, s) for i, s in enumerate(STEPS)]


def claim(number: int, paid: int, member: str = "MBR1") -> str:
    """A claims document made up for the test."""
    money = f'{{"billed_amount": 100, "allowed_amount": 90, "paid_amount": {paid}}}'
    return (
        f'{{"claim_id": "CLM{number}", "member_id": "{member}", "status": "active", "service_date": "2024-01-0{number}", '
        f'"provider": {{"npi": "1", "name": "N", "specialty": "S"}}, "financials": {money}}}'
    )


def member(plan: str) -> str:
    return f'{{"member_id": "MBR1", "gender": "other", "enrollment": {{"plan_type": "{plan}", "line_of_business": "Medicare"}}}}'


def test_later_runs_write_only_changed_fact_rows(spark, tmp_path):
    from datetime import datetime as at

    store = TableStore(spark, str(tmp_path))
    lines = {f: [] for f in FEEDS}

    def night() -> tuple[dict, int]:
        landed = {f: spark.createDataFrame(rows, LANDED_SCHEMA) for f, rows in lines.items()}
        assert {r.status for r in nightly_refresh(store, landed).collect()} == {"SUCCESS"}
        fact = store.merged(warehouse.FACT, "claim_id").collect()
        run = max(store.versions(RUN_LOG))
        return {r.claim_id: (r.paid_amount, r.member_plan_type) for r in fact}, store.read(warehouse.FACT).filter(F.col("_version") == run).count()

    lines["patients"] = [(member("Medicare A"), "p", at(2024, 1, 1))]
    lines["claims"] = [(claim(1, 10), "c1", at(2024, 1, 1)), (claim(2, 20, "MBR2"), "c1", at(2024, 1, 1))]
    assert night() == ({"CLM1": (10, "Medicare A"), "CLM2": (20, None)}, 2)
    assert night()[1] == 0  # nothing new has landed
    lines["claims"] += [(claim(2, 25, "MBR2"), "c2", at(2024, 2, 1)), (claim(3, 30, "MBR2"), "c2", at(2024, 2, 1))]
    assert night() == ({"CLM1": (10, "Medicare A"), "CLM2": (25, None), "CLM3": (30, None)}, 2)
    lines["patients"] += [(member("Medicare B"), "p", at(2024, 3, 1))]  # changes the first claim through its member
    assert night() == ({"CLM1": (10, "Medicare B"), "CLM2": (25, None), "CLM3": (30, None)}, 1)


def test_a_step_that_raises_is_logged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(KeyError):
        nightly_refresh(store, {})
    assert [(r.step_name, r.status) for r in store.read(RUN_LOG).collect()] == [("load_raw_feeds", "FAILED")]
