"""Queries without reference SQL, checked against brute-force versions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from compare import multiset
from payerlake import jobs

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_changed_key_refresh_equals_full_rebuild(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    full = jobs.build_fct_claims(spark, source)
    refreshed = jobs.refresh_fct_claims_changed_keys(spark, source)
    cols = full.columns
    assert multiset(refreshed.select(*cols).collect()) == multiset(full.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_member_estimate_is_close_to_exact(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    fact = jobs.build_fct_claims(spark, source).filter(F.col("provider_npi").isNotNull())
    exact = {r.provider_npi: r.n for r in fact.groupBy("provider_npi").agg(F.countDistinct("member_id").alias("n")).collect()}
    est = {r.provider_npi: r.members_estimate for r in jobs.approx_distinct_members_by_provider(spark, source).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        # Within one member below 100 members, within 5% above.
        assert abs(est[key] - n) <= (1 if n < 100 else 0.05 * n)


def _rank_ok(values: list[float], q: float, got: float, slack: float) -> bool:
    """``got`` is one of the values, within ``slack`` of the q-quantile by rank."""
    values = sorted(values)
    if got not in values:
        return False
    lo = values.index(got)
    hi = len(values) - 1 - values[::-1].index(got)
    target = q * len(values)
    return lo - slack * len(values) - 1 <= target <= hi + slack * len(values) + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_payment_rate_quantiles_by_rank(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    fact = jobs.build_fct_claims(spark, source).filter(F.col("payment_rate_pct").isNotNull())
    groups: dict = {}
    for r in fact.select("member_plan_type", F.col("payment_rate_pct").cast("double").alias("v")).collect():
        groups.setdefault(r.member_plan_type, []).append(r.v)
    out = jobs.approx_payment_rate_quantiles(spark, source).collect()
    assert {r.member_plan_type for r in out} == groups.keys()
    for r in out:
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(groups[r.member_plan_type], q, got, 0.001)


@pytest.mark.parametrize("folder", FOLDERS)
def test_preview_returns_staged_rows(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    staged = {tuple(r) for r in jobs.stage_claims(spark, source).select("claim_id", "member_id", "service_date", "paid_amount").collect()}
    preview = jobs.preview_table(spark, source).collect()
    assert len(preview) == min(10, len(staged))
    assert all(tuple(r) in staged for r in preview)
    assert not any(isinstance(v, float) and math.isnan(v) for r in preview for v in r)
