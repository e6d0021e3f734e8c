"""Attaching the latest earlier fact to points in time, without pairing points and facts.

Facts and points form one sequence for each key, in which the last fact is
carried forward. The sequence is cut into years, each beginning with the last
fact of the years before, so that a key with a very long history is spread
over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(points: DataFrame, facts: DataFrame, keys: list[str], at: str, name: str) -> DataFrame:
    """Add to each point the fact of its key with the latest time at or before its own.

    Both have the columns ``keys`` and ``at``; ``facts`` has one row for each key
    and time. All columns of the fact found are in the struct ``name``, NULL
    when there is none, or when a key or the time is NULL.
    """
    known = F.lit(True)
    for column in (*keys, at):
        known = known & F.col(column).isNotNull()
    order, year = [*keys, "_year"], F.year(at).alias("_year")
    fact = F.struct(*facts.columns).alias("_fact")
    point = F.struct(*points.columns).alias("_point")
    facts = facts.filter(known).select(*keys, year, F.col(at).alias("_at"), F.lit(1).alias("_kind"), fact)
    asked = points.filter(known).select(*keys, year, F.col(at).alias("_at"), F.lit(2).alias("_kind"), point)

    # The last fact of earlier years opens each year that has points.
    years = facts.select(*order, "_fact", "_at").unionByName(asked.select(*order).distinct(), allowMissingColumns=True)
    years = years.groupBy(*order).agg(F.max_by("_fact", "_at").alias("_last"), F.count_if(F.col("_at").isNull()).alias("_asked"))
    earlier = Window.partitionBy(*keys).orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    opening = years.withColumn("_fact", F.last("_last", ignorenulls=True).over(earlier)).filter("_asked > 0 AND _fact IS NOT NULL")
    opening = opening.select(*order, F.lit(0).alias("_kind"), "_fact")

    events = facts.unionByName(asked, allowMissingColumns=True).unionByName(opening, allowMissingColumns=True)
    so_far = Window.partitionBy(*order).orderBy(F.col("_at").asc_nulls_first(), "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("_fact", F.last("_fact", ignorenulls=True).over(so_far)).filter("_kind = 2")
    found = found.select("_point.*", F.col("_fact").alias(name))
    return found.unionByName(points.filter(~known), allowMissingColumns=True)
