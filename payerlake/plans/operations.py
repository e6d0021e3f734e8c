"""Operational reports: row counts, load totals, audit rows, freshness, files."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payerlake.functions.numeric import percent
from payerlake.plans.context import FeedRun
from payerlake.plans.feeds import COMMON_KEYS, REJECT_TABLES, SPECS
from payerlake.sources.landed import FEEDS, Landing
from payerlake.sources.loader import file_fingerprints, refused_loads

RAW_TABLES = {f: f"raw.{f}" for f in FEEDS}
STAGING_TABLES = {f: f"staging.stg_{f}" for f in FEEDS}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _labelled_count(df: DataFrame, label_col: str, label: str, count_col: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(label).alias(label_col), count_col)


def row_count_report(run: FeedRun) -> DataFrame:
    """Rows of the four RAW and four staging tables; empty tables report 0."""
    parts = [_labelled_count(run.raw(f), "table_name", RAW_TABLES[f], "row_count") for f in FEEDS]
    parts += [_labelled_count(run.staged(f), "table_name", STAGING_TABLES[f], "row_count") for f in FEEDS]
    return _union(parts)


def reject_count_report(run: FeedRun) -> DataFrame:
    return _union([_labelled_count(run.rejects(f), "table_name", REJECT_TABLES[f], "rejected_count") for f in FEEDS])


def load_totals(run: FeedRun) -> DataFrame:
    """Rows in all staging tables and all reject tables (table totals)."""
    staged = _union([run.staged(f).select(F.lit(1).alias("_s"), F.lit(0).alias("_r")) for f in FEEDS])
    rejected = _union([run.rejects(f).select(F.lit(0).alias("_s"), F.lit(1).alias("_r")) for f in FEEDS])
    both = staged.unionByName(rejected)
    return both.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("rows_rejected"),
    )


def feed_document_counts(run: FeedRun) -> DataFrame:
    """Per feed: valid documents (repeats counted) and rejected documents."""
    parts = []
    for f in FEEDS:
        reason = F.col("rejection_reason")
        parts.append(
            run.shredded(f).agg(
                F.count_if(reason.isNull()).alias("rows_loaded"), F.count_if(reason.isNotNull()).alias("rows_rejected")
            ).select(F.lit(f).alias("source"), "rows_loaded", "rows_rejected")
        )
    return _union(parts)


def audit_log_entries(run: FeedRun, run_log: DataFrame, run_by: str, warehouse: str) -> DataFrame:
    """The rows one staging run appends to the run log, one per feed.

    Log ids continue after the largest existing id.
    """
    last_id = run_log.agg(F.coalesce(F.max("log_id"), F.lit(0))).scalar()
    order = F.create_map(*[x for i, f in enumerate(FEEDS) for x in (F.lit(f), F.lit(i + 1))])
    counts = feed_document_counts(run)
    return counts.select(
        (last_id + order[F.col("source")]).cast("bigint").alias("log_id"),
        run.run_ts.alias("run_ts"),
        F.concat(F.lit("stage_"), F.col("source")).alias("step_name"),
        "source",
        F.col("rows_loaded").cast("bigint").alias("rows_loaded"),
        F.col("rows_rejected").cast("bigint").alias("rows_rejected"),
        F.lit("SUCCESS").alias("status"),
        F.lit(None).cast("string").alias("message"),
        F.lit(run_by).alias("run_by"),
        F.lit(warehouse).alias("warehouse"),
    )


def source_freshness(run: FeedRun, now: dt.datetime, warn_hours: float = 12, error_hours: float = 24) -> DataFrame:
    """Per feed with RAW rows: last load time, its age in hours and pass, warn or error."""
    now_col = F.lit(now).cast("timestamp_ntz")
    parts = [
        run.raw(f).agg(F.max("loaded_at").alias("max_loaded_at")).select(F.lit(f).alias("feed"), "max_loaded_at")
        for f in FEEDS
    ]
    latest = _union(parts).filter(F.col("max_loaded_at").isNotNull())
    age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), now_col).cast("double") / F.lit(3.6e9)
    status = F.when(F.col("age_hours") <= warn_hours, "pass").when(F.col("age_hours") <= error_hours, "warn").otherwise("error")
    return latest.withColumn("age_hours", age).withColumn("status", status)


def reconcile_loads(run: FeedRun) -> DataFrame:
    """What became of every landed line of each load, and the keys that the load brought in.

    A taken load's lines are skipped (their file was taken before), valid or
    rejected; a refused load has zeros besides its lines.
    """
    parts = []
    for f in FEEDS:
        loads = file_fingerprints(run.landing.feed(f)).groupBy("landed_at").agg(
            F.sum("lines").alias("lines_landed"), (F.sum("bad_lines") > 0).alias("refused")
        )
        valid = F.col("rejection_reason").isNull()
        lines = run.shredded(f).groupBy(F.col("loaded_at").alias("landed_at")).agg(
            F.count_if(valid).alias("documents_valid"), F.count_if(~valid).alias("documents_rejected")
        )
        key = SPECS[f].key
        held = run.valid(f).groupBy(key, F.col("loaded_at").alias("landed_at")).agg(F.lit(1).alias("held"))
        first = held.withColumn("first", F.min("landed_at").over(Window.partitionBy(key)))
        keys = first.groupBy("landed_at").agg(
            F.count_if(F.col("landed_at") == F.col("first")).alias("keys_inserted"),
            F.count_if(F.col("landed_at") > F.col("first")).alias("keys_updated"),
        )
        joined = loads.join(lines, "landed_at", "left").join(keys, "landed_at", "left").na.fill(0)
        skipped = F.col("lines_landed") - F.col("documents_valid") - F.col("documents_rejected")
        parts.append(joined.select(
            F.lit(f).alias("feed"), "landed_at", F.when(F.col("refused"), "refused").otherwise("taken").alias("outcome"),
            "lines_landed", F.when(F.col("refused"), 0).otherwise(skipped).cast("bigint").alias("lines_skipped"),
            "documents_valid", "documents_rejected", "keys_inserted", "keys_updated",
        ))
    return _union(parts)


def distinct_source_files(run: FeedRun) -> DataFrame:
    parts = [
        run.raw(f).groupBy("source_file").agg(
            F.count_distinct("loaded_at").alias("loads"), F.count(F.lit(1)).alias("lines")
        ).select(F.lit(f).alias("feed"), "source_file", "loads", "lines")
        for f in FEEDS
    ]
    return _union(parts)


def failed_load_report(landing: Landing) -> DataFrame:
    """Loads refused because a line is not one JSON object."""
    parts = [
        refused_loads(file_fingerprints(landing.feed(f))).select(
            F.lit(f).alias("feed"), "landed_at", "files", F.col("lines").cast("bigint").alias("lines"),
            F.col("bad_lines").cast("bigint").alias("bad_lines"),
        )
        for f in FEEDS
    ]
    return _union(parts)


def reject_rate_by_file(run: FeedRun) -> DataFrame:
    parts = []
    for f in FEEDS:
        per_file = run.shredded(f).groupBy("source_file", "loaded_at").agg(
            F.count(F.lit(1)).alias("documents"), F.count_if(F.col("rejection_reason").isNotNull()).alias("rejected")
        )
        parts.append(
            per_file.select(
                F.lit(f).alias("feed"), "source_file", "loaded_at", "documents", "rejected",
                percent(F.col("rejected"), F.col("documents"), 2, "decimal(7,2)").alias("reject_rate_pct"),
            )
        )
    return _union(parts)


def quarantine_summary(run: FeedRun) -> DataFrame:
    return run.all_rejects().groupBy("feed", "rejection_reason").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("source_file").alias("files"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def known_keys(feed: str) -> list[str]:
    return sorted(SPECS[feed].top_level_keys | set(COMMON_KEYS))


def schema_drift_report(run: FeedRun) -> DataFrame:
    """Top-level document fields that no staging job reads, per feed."""
    parts = []
    for f in FEEDS:
        keys = run.raw(f).select(F.explode(F.json_object_keys("raw_data")).alias("field"), "loaded_at")
        unknown = keys.filter(~F.col("field").isin(*known_keys(f)))
        parts.append(
            unknown.groupBy("field").agg(
                F.count(F.lit(1)).alias("documents"), F.min("loaded_at").alias("first_loaded_at")
            ).select(F.lit(f).alias("feed"), "field", "documents", "first_loaded_at")
        )
    return _union(parts)


RECENT_RUN_COLUMNS = ["log_id", "step_name", "source", "rows_loaded", "rows_rejected", "status", "run_ts"]


def recent_runs(run_log: DataFrame, k: int = 10) -> DataFrame:
    """The k newest log rows (ties by log id, newest first)."""
    return run_log.orderBy(F.desc_nulls_last("run_ts"), F.desc("log_id")).limit(k).select(*RECENT_RUN_COLUMNS)


def run_health(recent: DataFrame) -> DataFrame:
    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return recent.agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "SUCCESS").alias("successes"),
        total("rows_loaded").alias("rows_loaded"),
        total("rows_rejected").alias("rows_rejected"),
    )
