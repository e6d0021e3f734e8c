"""Runnable jobs: each takes a session and the folder of landed tables.

``source_dir`` holds ``raw_patients``, ``raw_coverage``, ``raw_claims``,
``raw_prior_auth``, ``run_log`` and ``role_lob_mapping`` as Parquet.
Parameters have keyword defaults. Jobs that load, stage, build or refresh
tables write them under ``warehouse_root`` (by default a new folder) and return
what they hold; on the same warehouse, a later run takes only what is new.
Reports return lazy DataFrames and write nothing.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.plans import enrollment, exchange, governance, history, incremental, marts, operations, quality, refresh, reports
from payerlake.plans.context import FeedRun, StoredRun
from payerlake.plans.feeds import CLAIMS, SPECS
from payerlake.plans.store import TableStore
from payerlake.plans.warehouse import FACT, HISTORY, PA_MART, PROVIDERS, merge_fact, quarantined_documents, raw_documents, staged
from payerlake.session import run_folder
from payerlake.sources.calendar import CALENDAR_END, CALENDAR_START, dim_date
from payerlake.sources.files import read_landed_files, read_lookup
from payerlake.sources.landed import FEEDS, ROLE_MAP_SCHEMA, Landing

CONSUMED = "ops/consumed_claims"  # until when claims loads were carried into the fact


def _run(spark: SparkSession, source_dir: str) -> FeedRun:
    return FeedRun(spark, source_dir)


def _store(spark: SparkSession, warehouse_root: str | None) -> TableStore:
    return TableStore(spark, warehouse_root or run_folder(spark, "warehouse"))


def _merged_fact(store: TableStore) -> DataFrame:
    return store.merged(FACT, "claim_id").select(*marts.FACT_COLUMNS)


# Loading and staging ---------------------------------------------------------


def _loaded(store: TableStore, landed: dict[str, DataFrame], past_log: DataFrame | None = None) -> DataFrame:
    refresh.load_landed(store, landed, past_log)
    return reduce(DataFrame.unionByName, [raw_documents(store, f).select(F.lit(f).alias("feed"), "*") for f in FEEDS])


def _stage(spark: SparkSession, source_dir: str, feed: str, warehouse_root: str | None) -> DataFrame:
    """Load and stage one feed, quarantine documents without a key, and log both steps."""
    landing, store = Landing(spark, source_dir), _store(spark, warehouse_root)
    refresh.nightly_refresh(store, {feed: landing.feed(feed)}, landing.run_log(), only_feed=feed)
    return staged(store, feed).select(*SPECS[feed].columns, "source_file", "loaded_at")


def load_raw_feeds(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load the landed lines that are new, log each load, and return all raw documents."""
    landing, store = Landing(spark, source_dir), _store(spark, warehouse_root)
    return _loaded(store, {f: landing.feed(f) for f in FEEDS}, landing.run_log())


def stage_claims(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return _stage(spark, source_dir, "claims", warehouse_root)


def stage_patients(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return _stage(spark, source_dir, "patients", warehouse_root)


def stage_coverage(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return _stage(spark, source_dir, "coverage", warehouse_root)


def stage_prior_auth(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return _stage(spark, source_dir, "prior_auth", warehouse_root)


def rebuild_staging(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """All four staging tables rebuilt without upsert (one row per valid document); returns claims."""
    run, store = _run(spark, source_dir), _store(spark, warehouse_root)
    return {f: store.append(f"rebuilt/{f}", run.rebuilt(f)) for f in FEEDS}["claims"]


def dead_letter_rows(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load what is new and return the reject tables of all feeds."""
    landing, store = Landing(spark, source_dir), _store(spark, warehouse_root)
    refresh.load_landed(store, {f: landing.feed(f) for f in FEEDS}, landing.run_log())
    rejects = reduce(DataFrame.unionByName, [quarantined_documents(store, f) for f in FEEDS])
    return rejects.select("feed", "raw_data", "source_file", "rejection_reason", "rejected_at")


def reject_count_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.reject_count_report(_run(spark, source_dir))


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.quarantine_summary(_run(spark, source_dir))


def reject_rate_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.reject_rate_by_file(_run(spark, source_dir))


def claim_diagnosis_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.claim_diagnosis_rows(_run(spark, source_dir).raw("claims"))


def distinct_source_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.distinct_source_files(_run(spark, source_dir))


def failed_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.failed_load_report(_run(spark, source_dir).landing)


def row_count_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.row_count_report(_run(spark, source_dir))


def load_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.load_totals(_run(spark, source_dir))


def audit_log_entries(
    spark: SparkSession, source_dir: str, run_by: str = "DATA_ENGINEER", warehouse: str = "TRANSFORM_WH"
) -> DataFrame:
    run = _run(spark, source_dir)
    entries = operations.audit_log_entries(run, run.landing.run_log(), run_by, warehouse)
    return _store(spark, None).append(refresh.RUN_LOG, entries)


def source_freshness(spark: SparkSession, source_dir: str, now: dt.datetime = dt.datetime(2026, 4, 1)) -> DataFrame:
    return operations.source_freshness(_run(spark, source_dir), now)


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.schema_drift_report(_run(spark, source_dir))


# History ---------------------------------------------------------------------


def snapshot_members(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return _store(spark, warehouse_root).append(HISTORY, _run(spark, source_dir).member_history)


def members_as_of(spark: SparkSession, source_dir: str, at: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    return history.members_as_of(_run(spark, source_dir).member_history, at)


def lob_membership_monthly(
    spark: SparkSession, source_dir: str, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2026, 4, 1)
) -> DataFrame:
    return history.lob_membership_monthly(_run(spark, source_dir).member_history, first, last)


def plan_switches_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.plan_switches_by_month(_run(spark, source_dir).member_history)


def claim_member_asof_join(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    claims = run.staged("claims").select("claim_id", "member_id", "service_date")
    return history.attach_member_as_of(claims, run.member_history)


# Marts -----------------------------------------------------------------------


def build_dim_provider(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return _store(spark, warehouse_root).append(PROVIDERS, _run(spark, source_dir).providers)


def build_fct_claims(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """The claims fact, merged into the stored one and parted by service month."""
    store = _store(spark, warehouse_root)
    merge_fact(store, _run(spark, source_dir).fact, max(store.versions(FACT), default=0) + 1)
    return _merged_fact(store)


def build_pa_metrics_mart(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Prior-authorization metrics per line of business."""
    return _store(spark, warehouse_root).append(PA_MART, _run(spark, source_dir).pa_mart)


def _winning_claim_docs(run: FeedRun) -> DataFrame:
    """claim_id and the text of the document staging took each claim from."""
    valid = run.valid("claims")
    best = valid.groupBy("claim_id").agg(F.max(F.struct("loaded_at", "source_file", "raw_data")).alias("_w"))
    return best.select("claim_id", F.col("_w.raw_data").alias("raw_data"))


def build_claim_diagnosis_fact(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    fact = marts.claim_diagnosis_fact(_winning_claim_docs(_run(spark, source_dir)))
    return _store(spark, warehouse_root).append("marts/fct_claim_diagnoses", fact)


def build_dim_diagnosis(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    codes = marts.dim_diagnosis(marts.claim_diagnosis_rows(_run(spark, source_dir).raw("claims")))
    return _store(spark, warehouse_root).append("marts/dim_diagnosis", codes)


def refresh_fct_claims_incremental(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """The fact as high-water refreshes after each claims load leave it."""
    run, store = _run(spark, source_dir), _store(spark, warehouse_root)
    taken = incremental.high_water_taken(run.valid("claims"))
    merge_fact(store, marts.fct_claims(taken, run.member_history, run.providers), max(store.versions(FACT), default=0) + 1)
    return _merged_fact(store)


def refresh_fct_claims_changed_keys(
    spark: SparkSession, source_dir: str, split_at: dt.datetime = dt.datetime(2025, 1, 1)
) -> DataFrame:
    """The fact built from loads up to ``split_at``, then refreshed by changed keys."""
    run, store = StoredRun(spark, source_dir), _store(spark, None)
    stage_before, history_before, providers_before = run.until(split_at)
    merge_fact(store, marts.fct_claims(stage_before, history_before, providers_before), 1)
    changes = incremental.refresh_changed_keys(
        stage_before, run.staged("claims"), history_before, run.member_history, providers_before, run.providers
    )
    store.write(FACT, changes, 2, "service_date")
    return _merged_fact(store)


def high_water_missed_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    return incremental.missed_by_high_water(run.staged("claims"), incremental.high_water_taken(run.valid("claims")))


def cdc_propagate(
    spark: SparkSession, source_dir: str, cutoff: dt.datetime = dt.datetime(2025, 7, 1), warehouse_root: str | None = None
) -> DataFrame:
    """Claims inserted, updated or deleted in staging after ``cutoff``, carried into the fact as it was then.

    On a warehouse that this job has filled before, the changes since that run count.
    A row that only comes from another file now is updated in the fact, but is no change.
    """
    run, store = StoredRun(spark, source_dir), _store(spark, warehouse_root)
    consumed = store.latest(CONSUMED)
    since = cutoff if consumed is None else consumed.first()[0]
    before = run.kept("claims_before", incremental.stage_as_of(run.valid("claims"), since))
    if store.latest(FACT) is None:
        merge_fact(store, marts.fct_claims(before, run.member_history, run.providers), 1)
    lineage = incremental.staging_changes(before, run.staged("claims"), extra=("source_file", "loaded_at"))
    changed = marts.fct_claims(lineage, run.member_history, run.providers, keep=("change_type",))
    store.write(FACT, changed, max(store.versions(FACT)) + 1, "service_date")
    changes = store.append("changes/claims_since", incremental.staging_changes(before, run.staged("claims")))
    store.append(CONSUMED, run.raw("claims").agg(F.max("loaded_at").alias("consumed_until")))
    return changes.select("claim_id", "change_type", "status", "service_date", "billed_amount", "paid_amount")


# Quality ---------------------------------------------------------------------


def _staged(run: FeedRun) -> dict[str, DataFrame]:
    return {f: run.staged(f) for f in FEEDS}


def run_quality_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.run_quality_tests(_staged(_run(spark, source_dir)))


def dq_not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.not_null_violations(_staged(_run(spark, source_dir)))


def dq_unique_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    return quality.unique_violations({f: run.rebuilt(f) for f in FEEDS})


def dq_accepted_values_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.accepted_values_violations(_staged(_run(spark, source_dir)))


def dq_overpayment(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.overpayments(_run(spark, source_dir).staged("claims"))


def provider_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.provider_name_conflicts(_run(spark, source_dir).providers)


def orphan_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    return reports.orphan_claims(run.staged("claims"), run.staged("patients"))


def coverage_gap_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    return reports.coverage_gap_claims(run.staged("claims"), run.staged("coverage"))


def duplicate_claim_suspects(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duplicate_claim_suspects(_run(spark, source_dir).staged("claims"))


# Governance ------------------------------------------------------------------


def governed_member_view(spark: SparkSession, source_dir: str, role: str = "MEDICARE_ANALYST") -> DataFrame:
    """Member history as ``role`` sees it, also registered as a temporary view."""
    run = _run(spark, source_dir)
    view = governance.governed_member_view(run.member_history, run.landing.role_map(), role)
    governance.register_view(view, "dim_member", role)
    return view


def governed_pa_metrics(spark: SparkSession, source_dir: str, role: str = "CLAIMS_ANALYST") -> DataFrame:
    run = _run(spark, source_dir)
    return governance.governed_pa_metrics(run.pa_mart, run.landing.role_map(), role)


def governed_fct_claims(spark: SparkSession, source_dir: str, role: str = "COMMERCIAL_ANALYST") -> DataFrame:
    run = _run(spark, source_dir)
    return governance.governed_fct_claims(run.fact, run.landing.role_map(), role)


# Reports ---------------------------------------------------------------------


def recent_runs(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return operations.recent_runs(_run(spark, source_dir).landing.run_log(), k)


def run_health(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.run_health(recent_runs(spark, source_dir))


def pa_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.pa_report(_run(spark, source_dir).pa_mart)


def pa_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.pa_kpis(_run(spark, source_dir).pa_mart)


def claims_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.claims_by_plan(_run(spark, source_dir).fact)


def claims_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.claims_kpis(reports.claims_by_plan(_run(spark, source_dir).fact))


def preview_table(
    spark: SparkSession,
    source_dir: str,
    n: int = 10,
    columns: tuple[str, ...] = ("claim_id", "member_id", "service_date", "paid_amount"),
) -> DataFrame:
    """Spot check: the first ``n`` staged claims, chosen columns, no set order."""
    return _run(spark, source_dir).staged("claims").select(*columns).limit(n)


def claims_monthly_by_lob(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.claims_monthly_by_lob(_run(spark, source_dir).fact)


def claims_rollup_lob_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.claims_rollup_lob_type(_run(spark, source_dir).fact)


def top_providers_by_paid(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    return reports.top_providers_by_paid(_run(spark, source_dir).fact, k)


def member_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.member_utilization(_run(spark, source_dir).fact)


def high_cost_members(
    spark: SparkSession, source_dir: str, year: int = 2025, threshold: Decimal = Decimal("50000.00")
) -> DataFrame:
    return reports.high_cost_members(_run(spark, source_dir).fact, year, threshold)


def specialty_payment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.specialty_payment_summary(_run(spark, source_dir).fact)


def diagnosis_prevalence(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    return reports.diagnosis_prevalence(marts.claim_diagnosis_fact(_winning_claim_docs(run)), run.fact)


def pa_denials_by_procedure(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.pa_denials_by_procedure(_run(spark, source_dir).staged("prior_auth"))


def pa_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.pa_monthly_trend(_run(spark, source_dir).staged("prior_auth"))


def pa_pending_aging(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    return reports.pa_pending_aging(_run(spark, source_dir).staged("prior_auth"), as_of)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_arrival_report(_run(spark, source_dir).valid("claims"))


def claim_adjustment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.claim_adjustment_history(_run(spark, source_dir).valid("claims"), list(CLAIMS.columns))


def approx_distinct_members_by_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_members_by_provider(_run(spark, source_dir).fact)


def approx_decision_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    return reports.approx_decision_days_quantiles(marts.pa_with_lob(run.staged("prior_auth"), run.staged("patients")))


def approx_payment_rate_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_payment_rate_quantiles(_run(spark, source_dir).fact)


def nightly_refresh(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Every batch step in order, stored and logged; returns each step's status.

    ``warehouse_root`` holds the tables of earlier runs; by default it is a new folder.
    """
    landing = Landing(spark, source_dir)
    store = _store(spark, warehouse_root)
    return refresh.nightly_refresh(store, {f: landing.feed(f) for f in FEEDS}, landing.run_log())


def nightly_refresh_incremental(
    spark: SparkSession, source_dir: str, first_until: dt.datetime = dt.datetime(2025, 7, 1), warehouse_root: str | None = None
) -> DataFrame:
    """The second plan's claims fact after two nightly runs, and which rows the second one wrote.

    The first run takes the loads up to ``first_until``, the second one the rest.
    """
    landing = Landing(spark, source_dir)
    store = TableStore(spark, warehouse_root or run_folder(spark, "warehouse"))
    lines = landing.verified_feeds()
    for until in (first_until, None):
        due = lines if until is None else lines.filter(F.col("landed_at") <= F.lit(until).cast("timestamp_ntz"))
        refresh.nightly_refresh(store, {f: due.filter(F.col("feed") == f).drop("feed") for f in FEEDS}, landing.run_log())
    runs = max(store.versions(refresh.RUN_LOG))
    written = store.read(FACT)
    if written is None:
        raise RuntimeError("quality tests failed in both runs, so there is no fact; see the run log")
    last = written.groupBy("claim_id").agg((F.max("_version") == runs).alias("refreshed"))
    return store.merged(FACT, "claim_id").join(last, "claim_id").select(*marts.FACT_COLUMNS, "refreshed")


def load_landed_files(spark: SparkSession, landing_dir: str, warehouse_root: str) -> DataFrame:
    """Load the files under ``landing_dir/<feed>`` that are new; returns all raw documents."""
    return _loaded(TableStore(spark, warehouse_root), {f: read_landed_files(spark, f"{landing_dir}/{f}") for f in FEEDS})


def publish_role_extracts(spark: SparkSession, source_dir: str, roles_csv: str, warehouse_root: str) -> DataFrame:
    """One de-identified claims extract per role of a CSV lookup."""
    run = _run(spark, source_dir)
    mapping = read_lookup(spark, roles_csv, ROLE_MAP_SCHEMA)
    return governance.publish_extracts(TableStore(spark, warehouse_root), run.fact, run.staged("patients"), mapping)


def reconcile_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.reconcile_loads(_run(spark, source_dir))


def _months_loaded(run: FeedRun) -> tuple[dt.date, dt.date]:
    """First and last month with claims loads."""
    return run.raw("claims").agg(F.trunc(F.min("loaded_at"), "MM"), F.trunc(F.max("loaded_at"), "MM")).first()


def paid_claims_triangle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid claims per service month as known at each later month's end."""
    run = _run(spark, source_dir)
    return incremental.paid_triangle(run.valid("claims"), *_months_loaded(run))


def estimate_final_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each service month will have cost once all its claims are in."""
    run = _run(spark, source_dir)
    first, last = _months_loaded(run)
    return incremental.final_paid(incremental.paid_triangle(run.valid("claims"), first, last), first, last)


def build_enrollment_spans(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Continuous enrollment periods of every member."""
    return _store(spark, warehouse_root).append("marts/enrollment_spans", enrollment.enrollment_spans(_run(spark, source_dir).valid("coverage")))


def cost_per_member_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid claims per enrolled member and month, for the months of the calendar."""
    run = _run(spark, source_dir)
    spans = enrollment.enrollment_spans(run.valid("coverage"))
    return enrollment.cost_per_member_month(spans, run.staged("claims"), CALENDAR_START, CALENDAR_END.replace(day=1))


def daily_claims_calendar(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write the calendar table, and return it with each day's claims."""
    calendar = _store(spark, warehouse_root).append(refresh.CALENDAR, dim_date(spark))
    return reports.daily_claims(calendar, _run(spark, source_dir).staged("claims"))


def match_claim_authorizations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The approval behind each claim that needs one."""
    run = _run(spark, source_dir)
    return reports.claim_authorizations(run.staged("claims"), _winning_claim_docs(run), run.staged("prior_auth"))


def export_member_records(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write everything held on each member as one JSON line, and return the records."""
    run = _run(spark, source_dir)
    return exchange.export_records(_store(spark, warehouse_root), exchange.member_records({f: run.valid(f) for f in FEEDS}))
