"""Enrollment periods of members, and costs per enrolled member."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payerlake.functions.numeric import ratio_rounded

FOREVER = dt.date(9999, 12, 31)  # sent as the end of coverage that has none
_NEVER = 2**31 - 1


def enrollment_spans(valid_coverage: DataFrame) -> DataFrame:
    """The longest runs of enrolled days with one plan, over all coverage documents of a member.

    The last document that covers a day decides whether the member is enrolled,
    and with which plan. Of documents for the same days only the last counts, so
    a member has at most one range per pair of dates, however often it is sent.
    """
    first = F.unix_date("coverage_start")
    stop = F.when(F.coalesce("coverage_end", F.lit(FOREVER)) == FOREVER, _NEVER).otherwise(F.unix_date("coverage_end") + 1)
    plan = F.struct("plan_type", "line_of_business", (F.lower(F.trim("status")) == "active").alias("enrolled"))
    order = F.struct("loaded_at", "source_file", "raw_data")
    ranges = valid_coverage.select("member_id", first.alias("first"), stop.alias("stop"), plan.alias("plan"), order.alias("order")).filter("first < stop")
    ranges = ranges.groupBy("member_id", "first", "stop").agg(F.max_by("plan", "order").alias("plan"), F.max("order").alias("order"))
    rank = F.row_number().over(Window.partitionBy("member_id").orderBy("order", "first", "stop")).alias("rank")
    members = ranges.select("member_id", F.struct(rank, "first", "stop", "plan").alias("r")).groupBy("member_id").agg(F.collect_list("r").alias("ranges"))

    # Between two neighbouring dates at which some range begins or ends, one range decides.
    dates = F.array_sort(F.array_union("ranges.first", "ranges.stop"))
    days = members.select("member_id", "ranges", F.posexplode(dates).alias("i", "day"), dates.alias("dates"))
    covering = F.array_max(F.filter("ranges", lambda r: (r["first"] <= F.col("day")) & (F.col("day") < r["stop"])))
    parts = days.select("member_id", F.col("day").alias("first"), F.get("dates", F.col("i") + 1).alias("stop"), covering["plan"].alias("plan")).filter("plan.enrolled")

    life = Window.partitionBy("member_id").orderBy("first")
    goes_on = F.lag("stop").over(life).eqNullSafe(F.col("first")) & F.lag("plan").over(life).eqNullSafe(F.col("plan"))
    runs = parts.withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("begins").over(life))
    spans = runs.groupBy("member_id", "run").agg(F.min("first").alias("first"), F.max("stop").alias("stop"), F.first("plan").alias("plan"))
    return spans.select(
        "member_id",
        F.date_from_unix_date("first").alias("span_start"),
        F.when(F.col("stop") < _NEVER, F.date_from_unix_date(F.col("stop") - 1)).alias("span_end"),
        "plan.plan_type",
        "plan.line_of_business",
    )


def cost_per_member_month(spans: DataFrame, stage_claims: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Members, claims and paid amount per month and line of business, months from ``first`` to ``last``.

    A claim counts for the line its member was enrolled in on the service date,
    or for none. Members and claims are added up together, so no months are joined.
    """
    until = F.least(F.coalesce("span_end", F.lit(last)), F.lit(last))
    start = F.greatest("span_start", F.lit(first))
    begins = F.when(F.trunc(start, "MM") == start, start).otherwise(F.add_months(F.trunc(start, "MM"), 1))
    months = F.when(begins <= until, F.sequence(begins, until, F.expr("INTERVAL 1 MONTH")))
    members = spans.select(F.explode(months).alias("month_start"), "line_of_business", F.lit(1).alias("members"))

    claims = stage_claims.select("member_id", "service_date", "paid_amount").filter(F.trunc("service_date", "MM").between(F.lit(first), F.lit(last)))
    held = spans.select(F.col("member_id").alias("_member"), "span_start", "span_end", "line_of_business")
    on_day = (F.col("member_id") == F.col("_member")) & (F.col("span_start") <= F.col("service_date"))
    on_day = on_day & (F.col("span_end").isNull() | (F.col("service_date") <= F.col("span_end")))
    claims = claims.join(held, on_day, "left").select(F.trunc("service_date", "MM").alias("month_start"), "line_of_business", F.lit(1).alias("claims"), "paid_amount")

    total = members.unionByName(claims, allowMissingColumns=True).groupBy("month_start", "line_of_business").agg(
        F.count("members").alias("member_months"),
        F.count("claims").alias("claim_count"),
        F.coalesce(F.sum("paid_amount"), F.lit(0)).cast("decimal(22,2)").alias("paid_total"),
    )
    rate = ratio_rounded(F.col("paid_total").cast("decimal(24,2)"), F.col("member_months").cast("decimal(12,0)"), 2, "decimal(22,2)")
    return total.withColumn("paid_per_member_month", rate)
