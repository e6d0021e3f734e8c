"""The calendar dimension, generated with ``spark.range``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The calendar covers 731 days from 2024-01-01, through 2025-12-31.
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_DAYS = 731
CALENDAR_END = CALENDAR_START + dt.timedelta(days=CALENDAR_DAYS - 1)


def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day with calendar attributes (Sunday is day 1; ISO weeks)."""
    d = F.col("date_day")
    dow = F.dayofweek(d)
    return date_spine(spark, start, days).select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMM").alias("month_name"),
        F.quarter(d).alias("quarter_num"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        dow.alias("day_of_week_num"),
        F.date_format(d, "EEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        dow.isin(1, 7).alias("is_weekend"),
        (~dow.isin(1, 7)).alias("is_weekday"),
        (F.year(d) * 100 + F.month(d)).alias("year_month_key"),
        F.trunc(d, "MM").alias("first_day_of_month"),
        F.trunc(d, "QUARTER").alias("first_day_of_quarter"),
    )
