"""Member history (type-2) and the reports read from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payerlake.operators.asof import latest_before
from payerlake.operators.scd2 import history_from_states
from payerlake.plans.feeds import PATIENTS

# Columns whose change opens a new member version.
TRACKED_COLUMNS = ["plan_type", "state", "zip_code", "pcp_npi", "line_of_business"]
MEMBER_COLUMNS = PATIENTS.columns
HISTORY_COLUMNS = [*MEMBER_COLUMNS, "scd_id", "updated_at", "valid_from", "valid_to"]


def member_states(valid_patients: DataFrame) -> DataFrame:
    """A member's staged state after each load it appears in.

    Within one load the last document (by file, then text) is the state.
    """
    values = [c for c in MEMBER_COLUMNS if c != "member_id"]
    grouped = valid_patients.groupBy("member_id", "loaded_at").agg(
        F.max_by(F.struct(*values), F.struct("source_file", "raw_data")).alias("_s")
    )
    return grouped.select("member_id", *[F.col(f"_s.{c}").alias(c) for c in values], "loaded_at")


def snapshot_members(valid_patients: DataFrame) -> DataFrame:
    """Member history from all valid patient documents, loads applied in order."""
    states = member_states(valid_patients)
    return history_from_states(states, "member_id", TRACKED_COLUMNS, MEMBER_COLUMNS, "loaded_at")


def open_versions(history: DataFrame) -> DataFrame:
    return history.filter(F.col("valid_to").isNull())


def in_force(at: F.Column, history: DataFrame) -> F.Column:
    return (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))


def members_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """Members per line of business among the versions in force at ``at``."""
    t = F.lit(at).cast("timestamp_ntz")
    return (
        history.filter(in_force(t, history))
        .groupBy("line_of_business")
        .agg(F.count_distinct("member_id").alias("members"))
    )


def lob_membership_monthly(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Members per line of business at 00:00 on the first day of each month.

    Each version is expanded to the month starts it covers (a bounded list),
    so no join between versions and months is needed.
    """
    lo = F.lit(first)
    hi = F.lit(last)
    start_month = F.trunc(F.col("valid_from"), "MM")
    first_in = F.when(start_month.cast("timestamp_ntz") == F.col("valid_from"), start_month).otherwise(
        F.add_months(start_month, 1)
    )
    end_month = F.trunc(F.col("valid_to"), "MM")
    last_in = F.when(F.col("valid_to").isNull(), hi).when(
        end_month.cast("timestamp_ntz") == F.col("valid_to"), F.add_months(end_month, -1)
    ).otherwise(end_month)
    a = F.greatest(first_in, lo)
    b = F.least(last_in, hi)
    months = F.when(a <= b, F.sequence(a, b, F.expr("INTERVAL 1 MONTH")))
    expanded = history.select("member_id", "line_of_business", F.explode(months).alias("month_start"))
    return expanded.groupBy("month_start", "line_of_business").agg(F.count_distinct("member_id").alias("members"))


def plan_switches_by_month(history: DataFrame) -> DataFrame:
    """Versions whose plan differs from the member's previous version, per month and direction."""
    w = Window.partitionBy("member_id").orderBy("valid_from")
    prev = F.lag("plan_type").over(w)
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    switches = history.select(
        F.trunc("valid_from", "MM").alias("switch_month"),
        prev.alias("from_plan_type"),
        F.col("plan_type").alias("to_plan_type"),
        (has_prev & ~prev.eqNullSafe(F.col("plan_type"))).alias("_switch"),
    ).filter("_switch")
    return switches.groupBy("switch_month", "from_plan_type", "to_plan_type").agg(F.count(F.lit(1)).alias("switches"))


def attach_member_as_of(claims: DataFrame, history: DataFrame) -> DataFrame:
    """Attach the member version in force on each claim's service date.

    A member's first version counts from the beginning of time; a service
    time on a boundary matches the newer version only. Each version lasts until
    the next one, so the latest one begun by then is in force.
    """
    is_first = F.row_number().over(Window.partitionBy("member_id").orderBy("valid_from")) == 1
    versions = history.select(
        "member_id",
        F.when(is_first, F.expr("TIMESTAMP_NTZ'0001-01-01 00:00:00'")).otherwise(F.col("valid_from")).alias("_at"),
        F.col("plan_type").alias("member_plan_type"),
        F.col("line_of_business"),
        F.col("state").alias("member_state"),
    )
    found = latest_before(claims.withColumn("_at", F.col("service_date").cast("timestamp_ntz")), versions, ["member_id"], "_at", "_version")
    return found.select(*claims.columns, "_version.member_plan_type", "_version.line_of_business", "_version.member_state")
