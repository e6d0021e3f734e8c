"""Reports over the claims fact, the PA mart and staging."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payerlake.functions.fields import text_at
from payerlake.functions.numeric import percent, ratio_rounded
from payerlake.operators.asof import latest_before

PA_REPORT_COLUMNS = [
    "line_of_business", "total_requests", "approved_count", "denied_count", "pending_count",
    "approval_rate_pct", "denial_rate_pct", "avg_decision_days", "avg_approved_days", "avg_denied_days",
    "appeal_overturn_rate_pct", "most_common_denial_reason",
]


def _money_sum(col: str) -> F.Column:
    return F.sum(col).cast("decimal(22,2)")


def claims_by_plan(fact: DataFrame) -> DataFrame:
    """Count, billed, paid and mean per-claim payment rate per member plan type."""
    rate = F.col("payment_rate_pct")
    out = fact.filter(F.col("member_plan_type").isNotNull()).groupBy("member_plan_type").agg(
        F.count(F.lit(1)).alias("total_claims"),
        _money_sum("billed_amount").alias("total_billed"),
        _money_sum("paid_amount").alias("total_paid"),
        ratio_rounded(F.sum(rate), F.count(rate), 1, "decimal(10,1)").alias("avg_payment_rate_pct"),
    )
    return out.orderBy(F.desc("total_claims"), "member_plan_type")


def claims_kpis(plan_summary: DataFrame) -> DataFrame:
    """Totals of the plan summary (claims without a plan are not in it)."""
    return plan_summary.agg(
        F.coalesce(F.sum("total_claims"), F.lit(0)).cast("bigint").alias("total_claims"),
        F.sum("total_billed").cast("decimal(22,2)").alias("total_billed"),
        F.sum("total_paid").cast("decimal(22,2)").alias("total_paid"),
    )


def claims_monthly_by_lob(fact: DataFrame) -> DataFrame:
    month = F.trunc("service_date", "MM").alias("service_month")
    return fact.groupBy(month, "line_of_business").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.count_distinct("member_id").alias("members"),
        _money_sum("billed_amount").alias("billed_total"),
        _money_sum("allowed_amount").alias("allowed_total"),
        _money_sum("paid_amount").alias("paid_total"),
    )


def claims_rollup_lob_type(fact: DataFrame) -> DataFrame:
    """Paid claims by line of business and claim type, with subtotals and a total."""
    rolled = fact.rollup("line_of_business", "claim_type").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("claim_count"),
        _money_sum("paid_amount").alias("paid_total"),
    )
    level = F.when(F.col("_g") == 0, "lob_type").when(F.col("_g") == 1, "lob").otherwise("total")
    return rolled.select(level.alias("level"), "line_of_business", "claim_type", "claim_count", "paid_total")


def top_providers_by_paid(fact: DataFrame, k: int = 100) -> DataFrame:
    """The k providers with the most paid (ties by NPI), with claim counts.

    Aggregation is partial per NPI, so a dominant provider system does not
    concentrate rows in one task; the ranking runs on the k rows kept by a
    top-k (``TakeOrderedAndProject``).
    """
    per_npi = fact.filter(F.col("provider_npi").isNotNull()).groupBy("provider_npi").agg(
        F.coalesce(F.sum("paid_amount"), F.lit(Decimal(0))).cast("decimal(22,2)").alias("paid_total"),
        F.count(F.lit(1)).alias("claim_count"),
        F.min("provider_name").alias("provider_name"),
    )
    top = per_npi.orderBy(F.desc("paid_total"), "provider_npi").limit(k)
    w = Window.orderBy(F.desc("paid_total"), "provider_npi")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "provider_npi", "provider_name", "claim_count", "paid_total"
    )


def member_utilization(fact: DataFrame) -> DataFrame:
    return fact.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("claim_count"),
        _money_sum("paid_amount").alias("paid_total"),
        F.count_distinct("provider_npi").alias("providers"),
        F.min("service_date").alias("first_service_date"),
        F.max("service_date").alias("last_service_date"),
    )


def high_cost_members(fact: DataFrame, year: int, threshold: Decimal) -> DataFrame:
    """Members whose paid claims in ``year`` reach ``threshold``.

    The line of business is the member's open version, the same on each of
    the member's fact rows.
    """
    in_year = fact.filter(F.year("service_date") == year)
    per_member = in_year.groupBy("member_id").agg(
        F.max("line_of_business").alias("line_of_business"),
        F.count(F.lit(1)).alias("claim_count"),
        _money_sum("paid_amount").alias("paid_total"),
    )
    return per_member.filter(F.col("paid_total") >= F.lit(threshold))


def specialty_payment_summary(fact: DataFrame) -> DataFrame:
    out = fact.groupBy("provider_specialty").agg(
        F.count(F.lit(1)).alias("claim_count"),
        _money_sum("billed_amount").alias("billed_total"),
        _money_sum("paid_amount").alias("paid_total"),
    )
    billed = F.col("billed_total")
    rate = F.when(billed > 0, ratio_rounded(F.col("paid_total") * F.lit(Decimal(100)), billed, 2, "decimal(20,2)"))
    return out.withColumn("payment_rate_pct", rate.cast("decimal(20,2)"))


def diagnosis_prevalence(diagnosis_fact: DataFrame, fact: DataFrame) -> DataFrame:
    """Claims and members per diagnosis code and line of business (every diagnosis of a claim)."""
    dx = diagnosis_fact.filter(F.col("diagnosis_code").isNotNull()).select("claim_id", "diagnosis_code").distinct()
    joined = dx.join(fact.select("claim_id", "member_id", "line_of_business"), "claim_id")
    return joined.groupBy("diagnosis_code", "line_of_business").agg(
        F.count_distinct("claim_id").alias("claims"),
        F.count_distinct("member_id").alias("members"),
    )


def pa_report(mart: DataFrame) -> DataFrame:
    return mart.select(*PA_REPORT_COLUMNS).orderBy(F.desc("total_requests"), "line_of_business")


def pa_kpis(mart: DataFrame) -> DataFrame:
    """Headline PA numbers; turnaround is the plain mean of the per-line means."""
    days = F.col("avg_decision_days")
    return mart.agg(
        F.coalesce(F.sum("total_requests"), F.lit(0)).cast("bigint").alias("total_requests"),
        F.coalesce(F.sum("approved_count"), F.lit(0)).cast("bigint").alias("total_approved"),
        F.coalesce(F.sum("denied_count"), F.lit(0)).cast("bigint").alias("total_denied"),
        ratio_rounded(F.sum(days), F.count(days), 1, "decimal(10,1)").alias("avg_decision_days"),
    )


def pa_denials_by_procedure(stage_pa: DataFrame) -> DataFrame:
    """Denied and appealed requests per procedure and reason, with their share of the procedure."""
    flagged = stage_pa.select(
        "procedure_code", "denial_reason", F.col("status").isin("denied", "appealed").alias("_denied")
    )
    per_pair = flagged.groupBy("procedure_code", "denial_reason").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if("_denied").alias("requests")
    )
    # Pre-aggregated to (procedure, reason) pairs, so this window is small.
    per_proc = F.sum("_all").over(Window.partitionBy("procedure_code"))
    return per_pair.withColumn("_proc_total", per_proc).filter(F.col("requests") > 0).select(
        "procedure_code",
        "denial_reason",
        "requests",
        percent(F.col("requests"), F.col("_proc_total")).alias("denial_share_pct"),
    )


def pa_monthly_trend(stage_pa: DataFrame) -> DataFrame:
    status, days = F.col("status"), F.col("decision_days")
    decided_days = F.when(status.isin("approved", "denied", "appealed") & days.isNotNull(), days)
    return stage_pa.groupBy(F.trunc("submitted_date", "MM").alias("submitted_month")).agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(status == "approved").alias("approved_count"),
        F.count_if(status == "denied").alias("denied_count"),
        F.count_if(status == "pending").alias("pending_count"),
        F.count_if(status == "appealed").alias("appealed_count"),
        ratio_rounded(F.sum(decided_days), F.count(decided_days), 1, "decimal(10,1)").alias("avg_decision_days"),
    )


def pa_pending_aging(stage_pa: DataFrame, as_of: dt.date) -> DataFrame:
    age = F.datediff(F.lit(as_of), F.col("submitted_date"))
    bucket = (
        F.when(age.isNull(), F.lit(None))
        .when(age <= 7, "0-7")
        .when(age <= 30, "8-30")
        .when(age <= 90, "31-90")
        .otherwise(">90")
    )
    return stage_pa.filter(F.col("status") == "pending").select(
        "pa_id", "member_id", "urgency", "submitted_date", age.cast("int").alias("age_days"), bucket.alias("age_bucket")
    )


def orphan_claims(stage_claims: DataFrame, stage_patients: DataFrame) -> DataFrame:
    return stage_claims.join(stage_patients.select("member_id"), "member_id", "left_anti").select(
        "claim_id", "member_id", "service_date", "paid_amount"
    )


def coverage_gap_claims(stage_claims: DataFrame, stage_coverage: DataFrame) -> DataFrame:
    cov = stage_coverage.select("member_id", "coverage_start", "coverage_end", F.lit(True).alias("_has"))
    joined = stage_claims.filter(F.col("service_date").isNotNull()).join(cov, "member_id", "left")
    d, start, end = F.col("service_date"), F.col("coverage_start"), F.col("coverage_end")
    reason = (
        F.when(F.col("_has").isNull() | start.isNull(), "no_coverage")
        .when(d < start, "before_start")
        .when(end.isNotNull() & (d > end), "after_end")
    )
    return joined.select("claim_id", "member_id", "service_date", "coverage_start", "coverage_end", reason.alias("gap_reason")).filter(
        F.col("gap_reason").isNotNull()
    )


def duplicate_claim_suspects(stage_claims: DataFrame) -> DataFrame:
    keys = ["member_id", "provider_npi", "service_date", "billed_amount"]
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    candidates = stage_claims.filter(present)
    groups = candidates.groupBy(*keys).agg(
        F.count_distinct("claim_id").alias("claims"), F.sort_array(F.collect_set("claim_id")).alias("claim_ids")
    )
    return groups.filter(F.col("claims") >= 2)


def provider_name_conflicts(providers: DataFrame) -> DataFrame:
    named = providers.filter(F.col("provider_name").isNotNull())
    groups = named.groupBy("provider_npi").agg(
        F.count_distinct("provider_name").alias("names"),
        F.sort_array(F.collect_set("provider_name")).alias("name_list"),
    )
    return groups.filter(F.col("names") > 1)


def late_arrival_report(valid_claims: DataFrame) -> DataFrame:
    """Lag from service to load, per service month (every valid document, repeats kept)."""
    dated = valid_claims.filter(F.col("service_date").isNotNull())
    lag = F.datediff(F.to_date("loaded_at"), F.col("service_date"))
    return dated.groupBy(F.trunc("service_date", "MM").alias("service_month")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(lag > 30).alias("late_documents"),
        F.count_if(lag > 180).alias("very_late_documents"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def claim_adjustment_history(valid_claims: DataFrame, business_cols: list[str]) -> DataFrame:
    """Claims whose consecutive documents differ in a business column.

    The per-claim window sorts each claim's documents; claims are resent a
    handful of times, so partitions stay small.
    """
    order = ["loaded_at", "source_file", "raw_data"]
    w = Window.partitionBy("claim_id").orderBy(*order)
    prev_changed = F.lit(False)
    for c in business_cols:
        prev_changed = prev_changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    marked = valid_claims.select(
        "claim_id", "paid_amount", *order, (has_prev & prev_changed).alias("_changed")
    )
    per_claim = marked.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if("_changed").alias("changes"),
        F.min_by("paid_amount", F.struct(*order)).alias("first_paid_amount"),
        F.max_by("paid_amount", F.struct(*order)).alias("last_paid_amount"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_claim.filter(F.col("changes") >= 1)


def approx_distinct_members_by_provider(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct members per provider.

    DataSketches HLL sketches merge map-side, so a provider with a huge
    number of claims is reduced to one small sketch per partition before the
    shuffle. Small providers stay in the sketch's exact list mode, and with
    2^14 buckets the relative error of large ones is about 0.8%.
    """
    return fact.filter(F.col("provider_npi").isNotNull()).groupBy("provider_npi").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("member_id", lg_config_k)).cast("double").alias("members_estimate")
    )


def approx_decision_days_quantiles(pa_lob: DataFrame, accuracy: int = 10000) -> DataFrame:
    decided = pa_lob.filter(F.col("status").isin("approved", "denied", "appealed") & F.col("decision_days").isNotNull())
    q = F.percentile_approx(F.col("decision_days").cast("double"), [0.5, 0.9], accuracy)
    return decided.groupBy("line_of_business").agg(q.alias("_q")).select(
        "line_of_business", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days")
    )


def approx_payment_rate_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    rated = fact.filter(F.col("payment_rate_pct").isNotNull())
    q = F.percentile_approx(F.col("payment_rate_pct").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return rated.groupBy("member_plan_type").agg(q.alias("_q")).select(
        "member_plan_type", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


def daily_claims(calendar: DataFrame, stage_claims: DataFrame) -> DataFrame:
    """The calendar with each day's claims and paid amount, 0 on days without claims."""
    per_day = stage_claims.groupBy(F.col("service_date").alias("date_day")).agg(F.count("*").alias("claim_count"), _money_sum("paid_amount").alias("paid_total"))
    filled = {"claim_count": F.coalesce("claim_count", F.lit(0)), "paid_total": F.coalesce("paid_total", F.lit(0)).cast("decimal(22,2)")}
    return calendar.join(per_day, "date_day", "left").withColumns(filled)


def claim_authorizations(stage_claims: DataFrame, claim_documents: DataFrame, stage_pa: DataFrame) -> DataFrame:
    """The approval that each claim with required prior authorization rests on.

    ``claim_documents`` has the last document of each claim. The latest approval
    for one of its procedures counts, else the latest one for any other.
    """
    granted = (F.col("status") == "approved") | ((F.col("status") == "appealed") & (F.col("appeal_outcome") == "overturned"))
    decided = stage_pa.filter(granted).select("member_id", "procedure_code", F.col("decision_date").alias("day"), "pa_id")
    by_procedure = decided.groupBy("member_id", "procedure_code", "day").agg(F.min("pa_id").alias("pa_id"))
    by_member = decided.groupBy("member_id", "day").agg(F.min("pa_id").alias("pa_id"))

    claims = stage_claims.filter("requires_prior_auth").select("claim_id", "member_id", "service_date", "paid_amount", F.col("service_date").alias("day"))
    doc = F.try_parse_json("raw_data")
    codes = claim_documents.select("claim_id", F.explode(F.try_variant_get(doc, "$.procedure", "array<variant>")).alias("p"))
    codes = codes.select("claim_id", text_at(F.col("p"), "$.code").alias("procedure_code")).distinct()
    asked = claims.select("claim_id", "member_id", "day").join(codes, "claim_id")
    best = F.min(F.struct((-F.unix_date("same.day")).alias("age"), "same.pa_id", "same.day")).alias("same")
    same = latest_before(asked, by_procedure, ["member_id", "procedure_code"], "day", "same").filter("same IS NOT NULL").groupBy("claim_id").agg(best)
    found = latest_before(claims, by_member, ["member_id"], "day", "other").join(same, "claim_id", "left")
    kind = F.when(F.col("same").isNotNull(), "same procedure").when(F.col("other").isNotNull(), "other procedure").otherwise("none")
    decision = F.coalesce("same.day", "other.day")
    return found.select(
        "claim_id", "member_id", "service_date", "paid_amount", kind.alias("authorization"),
        F.coalesce("same.pa_id", "other.pa_id").alias("pa_id"), decision.alias("decision_date"),
        F.date_diff("service_date", decision).alias("days_since_decision"),
    )
