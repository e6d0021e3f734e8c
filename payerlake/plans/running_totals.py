"""Totals kept current by changes: a replaced row's share is taken back, the new row's added.

A batch reads the staged rows it changed, as they were and as they are, and
the stored totals of the groups concerned; all other staged rows are left
alone. Shares are counts and exact sums, so totals equal those of a full
count whatever the order of changes. Groups whose rows are all gone are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlake.functions.numeric import percent, ratio_rounded
from payerlake.plans import marts
from payerlake.plans import warehouse as w
from payerlake.plans.feeds import CLAIMS, PRIOR_AUTH
from payerlake.plans.store import TableStore

MONTHLY = "totals/claims_by_month"
PA_COUNTS = "totals/prior_auth_values"
MEMBER_LINES = "totals/member_lines"


def signed(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Both sides of a change, with ``sign`` 1 for rows that count from now on and -1 for those that no longer do."""
    return added.withColumn("sign", F.lit(1)).unionByName(removed.withColumn("sign", F.lit(-1)))


def add_to_totals(store: TableStore, name: str, key: str, shares: DataFrame, version: int) -> None:
    """Add ``shares`` (``key``, ``n`` rows and any further sums) to the stored totals of the same keys."""
    sums = [c for c in shares.columns if c != key]
    shares, before = shares.withColumn("is_new", F.lit(True)), store.merged(name, key, version)
    if before is not None:
        shares = shares.unionByName(before.withColumn("is_new", F.lit(False)))
    totals = shares.groupBy(key).agg(*[F.sum(c).cast(shares.schema[c].dataType).alias(c) for c in sums], F.bool_or("is_new").alias("is_new"))
    change = F.when(F.col("n") == 0, "delete").otherwise("update").alias("change_type")
    store.write(name, totals.filter("is_new").select(key, *sums, change), version)
    store.compact(name, key, w.CHAIN)


def update_monthly_totals(store: TableStore, version: int) -> None:
    """Bring claim totals per service month up to date with a version of claims staging."""
    shares = signed(*w.staging_changes(store, CLAIMS.feed, version)).groupBy(F.trunc("service_date", "MM").alias("service_month")).agg(
        F.sum("sign").alias("n"),
        *[F.coalesce(F.sum(F.col("sign") * F.col(f"{c}_amount").isNotNull().cast("int")), F.lit(0)).alias(f"{c}_n") for c in ("billed", "paid")],
        *[F.coalesce(F.sum(F.col("sign") * F.col(f"{c}_amount")), F.lit(0)).cast("decimal(22,2)").alias(f"{c}_sum") for c in ("billed", "paid")],
    )
    add_to_totals(store, MONTHLY, "service_month", shares, version)


def monthly_totals(store: TableStore) -> DataFrame:
    """Staged claims, billed and paid amounts per service month; a sum without values is NULL."""
    totals = [F.when(F.col(f"{c}_n") > 0, F.col(f"{c}_sum")).alias(f"{c}_total") for c in ("billed", "paid")]
    return store.merged(MONTHLY, "service_month").select("service_month", F.col("n").alias("claim_count"), *totals)


def value_counts(requests: DataFrame) -> DataFrame:
    """How often each value of the reported columns occurs per line of business, with the decision days of each status."""
    columns = {c: F.col(c) for c in ("status", "urgency", "appeal_outcome", "denial_reason")}
    columns["submitted_date"] = F.unix_date("submitted_date").cast("string")
    entries = [F.struct("line_of_business", F.lit(name).alias("column"), value.alias("value")) for name, value in columns.items()]
    rows = requests.select("sign", "decision_days", F.explode(F.array(*entries)).alias("entry"))
    days = F.when(F.col("entry.column") == "status", F.col("decision_days"))
    return rows.groupBy("entry").agg(
        F.sum("sign").alias("n"),
        F.coalesce(F.sum(F.col("sign") * days.isNotNull().cast("int")), F.lit(0)).alias("days_n"),
        F.coalesce(F.sum(F.col("sign") * days), F.lit(0)).cast("decimal(38,0)").alias("days_sum"),
    )


def update_pa_counts(store: TableStore, version: int, patients: DataFrame) -> None:
    """Bring value counts of prior authorizations up to date with a version of staging and with members' lines of business.

    Requests of members whose line changed since the last version move with them.
    """
    before = store.merged(MEMBER_LINES, "member_id", version)
    w.write_changes(store, MEMBER_LINES, "member_id", before, patients.select("member_id", "line_of_business"), version)
    added, removed = w.staging_changes(store, PRIOR_AUTH.feed, version)
    if before is not None:
        moved = store.read(MEMBER_LINES).filter(F.col("_version") == version).select("member_id")
        if not moved.isEmpty():
            changed = added.select("pa_id").unionByName(removed.select("pa_id"))
            others = w.staged(store, PRIOR_AUTH.feed, version).join(moved, "member_id", "left_semi").join(changed, "pa_id", "left_anti")
            added, removed = (side.unionByName(others.select(*side.columns)) for side in (added, removed))
    now = store.merged(MEMBER_LINES, "member_id")
    sides = marts.pa_with_lob(added, now), marts.pa_with_lob(removed, now if before is None else before)
    add_to_totals(store, PA_COUNTS, "entry", value_counts(signed(*sides)), version)


def pa_metrics_mart(store: TableStore) -> DataFrame:
    """The prior-authorization mart from stored value counts."""
    counts = store.merged(PA_COUNTS, "entry").select("entry.*", "n", "days_n", "days_sum")
    n, value = F.col("n"), F.col("value")

    def where(column: str, *values: str):
        return (F.col("column") == column) & (value.isin(*values) if values else value.isNotNull())

    def total(*condition: str):
        return F.coalesce(F.sum(F.when(where(*condition), n)), F.lit(0))

    def mean_days(*statuses: str):
        chosen = where("status", *statuses)
        return ratio_rounded(F.sum(F.when(chosen, F.col("days_sum"))).cast("decimal(28,0)"), F.sum(F.when(chosen, F.col("days_n"))), 1, "decimal(10,1)")

    requests = F.sum(F.when(F.col("column") == "status", n))
    approved, denied, appealed = (total("status", s) for s in ("approved", "denied", "appealed"))
    overturned = total("appeal_outcome", "overturned")
    reason = where("denial_reason")
    return counts.groupBy("line_of_business").agg(
        requests.alias("total_requests"),
        approved.alias("approved_count"),
        denied.alias("denied_count"),
        total("status", "pending").alias("pending_count"),
        appealed.alias("appealed_count"),
        percent(approved, requests).alias("approval_rate_pct"),
        percent(denied, requests).alias("denial_rate_pct"),
        mean_days("approved", "denied", "appealed").alias("avg_decision_days"),
        mean_days("approved").alias("avg_approved_days"),
        mean_days("denied").alias("avg_denied_days"),
        overturned.alias("appeals_overturned"),
        percent(overturned, appealed).alias("appeal_overturn_rate_pct"),
        *[total("urgency", u).alias(f"{u}_count") for u in ("urgent", "emergent", "routine")],
        F.min_by(F.when(reason, value), F.when(reason, F.struct(-n, value))).alias("most_common_denial_reason"),
        F.max(F.when(where("submitted_date"), F.date_from_unix_date(value.try_cast("int")))).alias("latest_submitted_date"),
        F.current_timestamp().alias("mart_refreshed_at"),
    ).select(*marts.PA_MART_COLUMNS)
