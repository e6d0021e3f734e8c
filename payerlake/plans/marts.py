"""Marts: provider and diagnosis dimensions, the claims fact, the PA metrics."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlake.functions.fields import text_at
from payerlake.functions.numeric import percent, ratio_rounded
from payerlake.operators.lookups import hot_keys, lookup_join
from payerlake.plans.history import open_versions
from payerlake.sources.calendar import CALENDAR_END, CALENDAR_START

FACT_COLUMNS = [
    "claim_id", "member_id", "provider_npi", "service_date", "date_key", "member_plan_type",
    "line_of_business", "member_state", "provider_name", "provider_specialty", "status", "claim_type",
    "place_of_service", "primary_dx_code", "requires_prior_auth", "billed_amount", "allowed_amount",
    "paid_amount", "member_liability", "contractual_adjustment", "write_off_amount", "payment_rate_pct",
    "source_file", "loaded_at",
]

PA_MART_COLUMNS = [
    "line_of_business", "total_requests", "approved_count", "denied_count", "pending_count",
    "appealed_count", "approval_rate_pct", "denial_rate_pct", "avg_decision_days", "avg_approved_days",
    "avg_denied_days", "appeals_overturned", "appeal_overturn_rate_pct", "urgent_count", "emergent_count",
    "routine_count", "most_common_denial_reason", "latest_submitted_date", "mart_refreshed_at",
]

# Label of prior authorizations whose member has no line of business.
UNKNOWN_LOB = "Unknown"


def dim_provider(raw_claims: DataFrame) -> DataFrame:
    """Distinct (NPI, name, specialty) triples from every claims document, valid or not."""
    doc = F.try_parse_json("raw_data")
    triples = raw_claims.select(
        text_at(doc, "$.provider.npi").alias("provider_npi"),
        text_at(doc, "$.provider.name").alias("provider_name"),
        text_at(doc, "$.provider.specialty").alias("provider_specialty"),
    )
    return triples.filter(F.col("provider_npi").isNotNull()).distinct()


def provider_lookup(providers: DataFrame) -> DataFrame:
    """One row per NPI: its lowest (name, specialty) triple."""
    best = providers.groupBy("provider_npi").agg(F.min(F.struct("provider_name", "provider_specialty")).alias("_p"))
    return best.select("provider_npi", "_p.provider_name", "_p.provider_specialty")


def claim_measures(claims: DataFrame) -> DataFrame:
    """Payment measures and the calendar key of each claim."""
    billed, allowed, paid = F.col("billed_amount"), F.col("allowed_amount"), F.col("paid_amount")
    rate = F.when(billed > 0, F.round(paid * F.lit(Decimal(100)) / billed, 2)).otherwise(F.lit(Decimal(0)))
    in_calendar = F.col("service_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))
    return claims.select(
        "*",
        F.when(in_calendar, F.col("service_date")).alias("date_key"),
        (allowed - paid).alias("contractual_adjustment"),
        (billed - allowed).alias("write_off_amount"),
        rate.cast("decimal(20,2)").alias("payment_rate_pct"),
    )


def fct_claims(
    stage_claims: DataFrame, history: DataFrame, providers: DataFrame, split_hot: bool = False,
    counted: DataFrame | None = None, keep: tuple[str, ...] = (),
) -> DataFrame:
    """The claims fact: every staged claim with member, provider, calendar and measures.

    Member attributes come from the open member version (at most one per
    member), providers from one triple per NPI, so the fact keeps the grain
    of staging. ``split_hot`` first counts members and providers, which reads the
    claims once more (or ``counted``, a stored table with about the same shares), and then
    keeps the rows of dominant ones from meeting in one task. ``keep`` names further
    columns of the claims to return.
    """
    members = open_versions(history).select(
        "member_id",
        F.col("plan_type").alias("member_plan_type"),
        "line_of_business",
        F.col("state").alias("member_state"),
    )
    if split_hot:
        hot = hot_keys(stage_claims if counted is None else counted, ["member_id", "provider_npi"])
        joined = lookup_join(stage_claims, members, "member_id", "claim_id", hot["member_id"])
        joined = lookup_join(joined, provider_lookup(providers), "provider_npi", "claim_id", hot["provider_npi"])
    else:
        joined = stage_claims.join(members, "member_id", "left").join(provider_lookup(providers), "provider_npi", "left")
    return claim_measures(joined).select(*FACT_COLUMNS, *keep)


def pa_with_lob(stage_pa: DataFrame, stage_patients: DataFrame) -> DataFrame:
    """Prior authorizations with their member's line of business, 'Unknown' when none."""
    lob = stage_patients.select("member_id", F.col("line_of_business").alias("_lob"))
    return stage_pa.join(lob, "member_id", "left").withColumn(
        "line_of_business", F.coalesce(F.col("_lob"), F.lit(UNKNOWN_LOB))
    ).drop("_lob")


def _mean(values: Column, when: Column) -> Column:
    chosen = F.when(when & values.isNotNull(), values)
    return ratio_rounded(F.sum(chosen), F.count(chosen), 1, "decimal(10,1)")


def pa_metrics(pa: DataFrame, group_cols: list[str], run_ts: Column | None = None) -> DataFrame:
    """PA volumes, rates, turnaround and top denial reason per group."""
    status, urgency, days = F.col("status"), F.col("urgency"), F.col("decision_days")
    decided = status.isin("approved", "denied", "appealed")
    total = F.count(F.lit(1))
    approved = F.count_if(status == "approved")
    denied = F.count_if(status == "denied")
    appealed = F.count_if(status == "appealed")
    overturned = F.count_if(F.col("appeal_outcome") == "overturned")
    run_ts = run_ts if run_ts is not None else F.current_timestamp()
    return pa.groupBy(*group_cols).agg(
        total.alias("total_requests"),
        approved.alias("approved_count"),
        denied.alias("denied_count"),
        F.count_if(status == "pending").alias("pending_count"),
        appealed.alias("appealed_count"),
        percent(approved, total).alias("approval_rate_pct"),
        percent(denied, total).alias("denial_rate_pct"),
        _mean(days, decided).alias("avg_decision_days"),
        _mean(days, status == "approved").alias("avg_approved_days"),
        _mean(days, status == "denied").alias("avg_denied_days"),
        overturned.alias("appeals_overturned"),
        percent(overturned, appealed).alias("appeal_overturn_rate_pct"),
        F.count_if(urgency == "urgent").alias("urgent_count"),
        F.count_if(urgency == "emergent").alias("emergent_count"),
        F.count_if(urgency == "routine").alias("routine_count"),
        F.mode("denial_reason", deterministic=True).alias("most_common_denial_reason"),
        F.max("submitted_date").alias("latest_submitted_date"),
        run_ts.cast("timestamp").alias("mart_refreshed_at"),
    )


def pa_metrics_mart(stage_pa: DataFrame, stage_patients: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """One row per line of business (the flagship mart)."""
    return pa_metrics(pa_with_lob(stage_pa, stage_patients), ["line_of_business"], run_ts).select(*PA_MART_COLUMNS)


def diagnosis_entries(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of each document's diagnosis array.

    A document whose array is absent, null, not an array or empty gives one
    row with NULL position, code and display.
    """
    doc = F.try_parse_json("raw_data")
    arr = F.try_variant_get(doc, "$.diagnosis", "array<variant>")
    exploded = docs.select(*keep, F.posexplode_outer(arr).alias("position", "_dx"))
    return exploded.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        text_at(F.col("_dx"), "$.code").alias("diagnosis_code"),
        text_at(F.col("_dx"), "$.display").alias("diagnosis_display"),
    )


def claim_diagnosis_rows(raw_claims: DataFrame) -> DataFrame:
    """Flattened diagnosis entries of every RAW claims document (repeats kept)."""
    doc = F.try_parse_json("raw_data")
    with_id = raw_claims.select(text_at(doc, "$.claim_id").alias("claim_id"), "raw_data")
    return diagnosis_entries(with_id, ["claim_id"])


def claim_diagnosis_fact(winning_docs: DataFrame) -> DataFrame:
    """One row per staged claim and diagnosis entry of its winning document.

    ``winning_docs`` holds ``claim_id`` and the ``raw_data`` of the document
    that staging took the claim's values from.
    """
    rows = diagnosis_entries(winning_docs, ["claim_id"])
    pos = F.coalesce(F.col("position") + 1, F.lit(0)).cast("int")
    return rows.select(
        "claim_id",
        pos.alias("dx_position"),
        "diagnosis_code",
        "diagnosis_display",
        (pos == 1).alias("is_primary"),
    )


def dim_diagnosis(diagnosis_rows: DataFrame) -> DataFrame:
    """Diagnosis codes with their most frequent display (ties to the lowest text)."""
    rows = diagnosis_rows.filter(F.col("diagnosis_code").isNotNull())
    return rows.groupBy("diagnosis_code").agg(
        F.mode("diagnosis_display", deterministic=True).alias("diagnosis_display"),
        F.count_distinct("diagnosis_display").alias("display_variants"),
        F.count(F.lit(1)).alias("occurrences"),
    )

