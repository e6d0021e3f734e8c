"""Incremental maintenance of the claims fact.

Three ways to keep the fact current after claims loads:

* high-water mark: take staged claims dated strictly after the latest
  service date already in the fact (misses late and corrected claims);
* changed keys: replace the fact rows of every claim whose staged values or
  member/provider attributes changed (equals a full rebuild);
* change capture: the inserted, updated and deleted staging rows between two
  points in time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payerlake.operators.changes import diff_by_key
from payerlake.plans import history, marts
from payerlake.plans.feeds import CLAIMS
from payerlake.plans.staging import stage_documents

STAGE_COLUMNS = [*CLAIMS.columns, "source_file", "loaded_at"]
BUSINESS_COLUMNS = list(CLAIMS.columns)


def claim_states_per_load(valid_claims: DataFrame) -> DataFrame:
    """Each claim's staged row right after every load that carried it.

    Within a load the last document (by file, then text) wins; ``loaded_at``
    is the claim's first load, as staging keeps it; ``_load`` is the load.
    """
    values = [c for c in CLAIMS.columns if c != "claim_id"] + ["source_file"]
    per_load = valid_claims.groupBy("claim_id", F.col("loaded_at").alias("_load")).agg(
        F.max_by(F.struct(*values), F.struct("source_file", "raw_data")).alias("_s")
    )
    first_load = F.min("_load").over(Window.partitionBy("claim_id"))
    return per_load.select(
        "claim_id", *[F.col(f"_s.{c}").alias(c) for c in values], first_load.alias("loaded_at"), "_load"
    )


def high_water_marks(states: DataFrame) -> DataFrame:
    """Per claims load: the fact's high-water mark before its refresh and whether it is the first.

    The mark after a refresh is the running maximum of the service dates
    staged by each load; a NULL mark after the first refresh stays NULL. The
    window runs over one row per load, a table bounded by the load calendar.
    """
    per_load = states.groupBy("_load").agg(F.max("service_date").alias("_load_max"))
    ordered = Window.orderBy("_load")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    first_max = F.first("_load_max").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    mark = F.when(first_max.isNotNull(), F.max("_load_max").over(before))
    return per_load.select("_load", mark.alias("_mark_before"), (F.row_number().over(ordered) == 1).alias("_first"))


def high_water_taken(valid_claims: DataFrame) -> DataFrame:
    """Staged claim rows as the high-water refreshes leave them (last take per claim)."""
    states = claim_states_per_load(valid_claims)
    marks = high_water_marks(states)
    taken = states.join(marks, "_load").filter(
        F.col("_first") | (F.col("_mark_before").isNotNull() & (F.col("service_date") > F.col("_mark_before")))
    )
    values = [c for c in STAGE_COLUMNS if c != "claim_id"]
    last = taken.groupBy("claim_id").agg(F.max_by(F.struct(*values), F.col("_load")).alias("_t"))
    return last.select("claim_id", *[F.col(f"_t.{c}").alias(c) for c in values])


def missed_by_high_water(stage_claims: DataFrame, taken: DataFrame) -> DataFrame:
    """Claims the high-water fact never took, or holds with outdated values."""
    compare = [c for c in STAGE_COLUMNS if c not in ("claim_id", "loaded_at")]
    s = stage_claims.alias("s")
    f = taken.select("claim_id", *compare).withColumn("_in_fact", F.lit(True)).alias("f")
    joined = s.join(f, F.col("s.claim_id") == F.col("f.claim_id"), "left")
    stale = F.lit(False)
    for c in compare:
        stale = stale | ~F.col(f"s.{c}").eqNullSafe(F.col(f"f.{c}"))
    reason = F.when(F.col("_in_fact").isNull(), "never_loaded").when(stale, "stale")
    return joined.select(
        F.col("s.claim_id").alias("claim_id"), reason.alias("reason"), F.col("s.service_date").alias("service_date"),
        F.col("s.loaded_at").alias("loaded_at"),
    ).filter(F.col("reason").isNotNull())


def staging_changes(before: DataFrame, after: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Inserted, updated and deleted claims between two staging states.

    Business columns are compared, plus any ``extra`` staging columns.
    """
    return diff_by_key(before, after, "claim_id", [c for c in BUSINESS_COLUMNS if c != "claim_id"] + list(extra))


def refresh_changed_keys(
    stage_before: DataFrame,
    stage_after: DataFrame,
    history_before: DataFrame,
    history_after: DataFrame,
    providers_before: DataFrame,
    providers_after: DataFrame,
) -> DataFrame:
    """``change_type`` and new fact row of every claim whose fact row can have changed.

    A claim is affected when its staged values changed (its source file
    included: a document re-sent unchanged still becomes the claim's latest),
    or its member's open version or its provider's attributes changed. Only
    affected claims are rebuilt; the stored fact itself is not read.
    """
    changed = staging_changes(stage_before, stage_after, extra=("source_file",))
    member_cols = ["member_id", "plan_type", "line_of_business", "state"]
    members = diff_by_key(
        history.open_versions(history_before).select(*member_cols),
        history.open_versions(history_after).select(*member_cols),
        "member_id",
        member_cols[1:],
    ).select("member_id")
    npis = diff_by_key(
        marts.provider_lookup(providers_before), marts.provider_lookup(providers_after), "provider_npi",
        ["provider_name", "provider_specialty"],
    ).select("provider_npi")
    affected = stage_after
    for key, keys in (("claim_id", changed.select("claim_id")), ("member_id", members), ("provider_npi", npis)):
        affected = affected.join(keys.withColumn(f"{key}_changed", F.lit(True)), key, "left")
    affected = affected.filter("claim_id_changed OR member_id_changed OR provider_npi_changed")
    rebuilt = marts.fct_claims(affected, history_after, providers_after).withColumn("change_type", F.lit("update"))
    removed = changed.filter(F.col("change_type") == "delete").select("claim_id", "change_type")
    return rebuilt.unionByName(removed, allowMissingColumns=True)


def stage_as_of(valid_claims: DataFrame, until: dt.datetime | None) -> DataFrame:
    """Claims staging over the loads up to ``until`` (all loads when None)."""
    docs = valid_claims if until is None else valid_claims.filter(F.col("loaded_at") <= F.lit(until).cast("timestamp_ntz"))
    return stage_documents(docs, CLAIMS)


def paid_triangle(valid_claims: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Paid claims per service month as they stood at each month's end.

    Each change of a claim takes its earlier state out of the totals and puts
    the new one in. Summed per month of the change, these are few rows, which
    then count for every later month end.
    """
    month = F.trunc("_load", "MM")
    states = claim_states_per_load(valid_claims).groupBy("claim_id", month.alias("month")).agg(
        F.max_by(F.struct(F.trunc("service_date", "MM").alias("service_month"), F.coalesce("paid_amount", F.lit(0)).alias("paid")), "_load").alias("new")
    )
    old = F.lag("new").over(Window.partitionBy("claim_id").orderBy("month"))
    parts = states.withColumn("old", old).select(
        "month", F.inline(F.array(F.struct(F.lit(1).alias("n"), F.col("new").alias("s")), F.struct(F.lit(-1).alias("n"), F.col("old").alias("s"))))
    )
    deltas = parts.filter("s.service_month IS NOT NULL").groupBy("s.service_month", "month").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("s.paid")).alias("paid")
    )
    ends = F.sequence(F.greatest("month", F.lit(first_month)), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
    totals = deltas.select("service_month", "n", "paid", F.explode(ends).alias("as_of_month")).groupBy("service_month", "as_of_month").agg(
        F.sum("n").alias("claim_count"), F.sum("paid").cast("decimal(22,2)").alias("paid_total")
    ).filter("claim_count > 0")
    before = Window.partitionBy("service_month").orderBy("as_of_month")
    is_next = F.add_months(F.lag("as_of_month").over(before), 1) == F.col("as_of_month")
    earlier = F.when(is_next, F.lag("paid_total").over(before)).otherwise(F.lit(0).cast("decimal(22,2)"))
    return totals.select(
        "service_month",
        "as_of_month",
        F.months_between("as_of_month", "service_month").cast("int").alias("dev_month"),
        "claim_count",
        "paid_total",
        (F.col("paid_total") - earlier).cast("decimal(23,2)").alias("paid_change"),
    )


def final_paid(triangle: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """What each service month will have cost in the end, by how earlier months grew with age (chain ladder).

    ``triangle`` comes from :func:`paid_triangle` for the same months. A month's
    total at one age is the base of the next age's growth.
    """
    paid, age = F.col("paid_total"), F.col("dev_month")
    sides = F.array(
        F.struct(age.alias("age"), F.when(F.col("as_of_month") < F.lit(last_month), paid).alias("base"), F.lit(None).cast("decimal(22,2)").alias("grown")),
        F.struct((age - 1).alias("age"), F.lit(None).cast("decimal(22,2)").alias("base"), F.when(F.col("as_of_month") > F.lit(first_month), paid).alias("grown")),
    )
    sums = triangle.select(F.inline(sides)).filter("age >= 0").groupBy("age").agg(F.sum("base").alias("base"), F.coalesce(F.sum("grown"), F.lit(0)).alias("grown"))
    growth = sums.filter("base > 0").select(F.col("grown").cast("double") / F.col("base").cast("double"), F.explode(F.sequence(F.lit(0), "age"))).toDF("factor", "age")
    factors = growth.groupBy("age").agg(F.product("factor").alias("factor"))  # of this age and all later ones
    now = triangle.filter((F.col("as_of_month") == F.lit(last_month)) & (age >= 0)).select("service_month", age.alias("age"), paid.alias("paid_to_date"))
    factor = F.coalesce("factor", F.lit(1.0))
    return now.join(factors, "age", "left").select(
        "service_month", "paid_to_date", factor.alias("completion_factor"), (F.col("paid_to_date").cast("double") * factor).alias("estimated_paid")
    )
