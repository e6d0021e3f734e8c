"""The nightly refresh: every batch step in order, each stored and logged.

A run takes the landed files that are not stored yet, brings staging up to
date, tests it, and then updates member history, dimensions, the claims fact
and the PA metrics. Each step reads the stored tables of the steps before it.
The first run builds everything; later ones write only staging and fact rows
that changed. When a quality test fails, the marts stay as they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlake.plans import warehouse as w
from payerlake.plans.feeds import SPECS
from payerlake.plans.quality import run_quality_tests
from payerlake.plans.store import TableStore
from payerlake.sources.calendar import dim_date
from payerlake.sources.landed import FEEDS, RUN_LOG_SCHEMA

RUN_LOG = "ops/run_log"
QUALITY = "ops/quality_results"
CALENDAR = "marts/dim_date"
TEST_STEP = "run_quality_tests"
MART_STEPS = {
    "snapshot_members": w.HISTORY,
    "build_dim_provider": w.PROVIDERS,
    "build_dim_date": CALENDAR,
    "build_fct_claims": w.FACT,
    "build_pa_metrics_mart": w.PA_MART,
}


def last_log_id(*logs: DataFrame | None) -> int:
    return max([0, *[log.agg(F.max("log_id")).first()[0] or 0 for log in logs if log is not None]])


def nightly_refresh(
    store: TableStore,
    landed: dict[str, DataFrame],
    past_log: DataFrame | None = None,
    run_ts: dt.datetime | None = None,
    run_by: str = "SVC_LOADER",
    only_feed: str | None = None,
) -> DataFrame:
    """Run every step over the landed lines of the four feeds, or load and stage ``only_feed``.

    Returns ``step_name, status, rows_loaded`` per step, in order; the rows
    are those that the step wrote. One log row per step is added to the run
    log, with ids above those in it and in ``past_log``. A step that raises
    is logged as FAILED and ends the run.
    """
    spark = store.spark
    # Single jobs may have written newer versions of a mart than the last run did.
    run = max((v for table in (RUN_LOG, *MART_STEPS.values()) for v in store.versions(table)), default=0) + 1
    run_ts = run_ts or dt.datetime.now()
    feeds = (only_feed,) if only_feed else FEEDS

    def load() -> None:
        for feed in feeds:
            w.add_lines(store, feed, w.new_lines(store, feed, landed[feed]), run)

    steps = {"load_raw_feeds": (load, [w.lines_table(f) for f in feeds])}
    for feed in feeds:
        steps[f"stage_{feed}"] = (lambda feed=feed: w.update_staging(store, feed, run), [w.staging_table(feed)])
    updates = {
        TEST_STEP: lambda: store.write(QUALITY, run_quality_tests({f: w.staged(store, f) for f in FEEDS}), run),
        "snapshot_members": lambda: w.update_history(store, run),
        "build_dim_provider": lambda: w.update_providers(store, run),
        "build_dim_date": lambda: store.write(CALENDAR, dim_date(spark), run),
        "build_fct_claims": lambda: w.update_fact(store, run),
        "build_pa_metrics_mart": lambda: w.update_pa_mart(store, run),
    }
    if not only_feed:
        steps |= {name: (update, [{TEST_STEP: QUALITY, **MART_STEPS}[name]]) for name, update in updates.items()}

    results: list[tuple[str, str, int | None, int | None, str | None]] = []
    failed = 0
    try:
        for name, (update, tables) in steps.items():
            if failed and name in MART_STEPS:
                results.append((name, "SKIPPED", None, None, "quality tests failed"))
                continue
            try:
                update()
            except Exception as error:
                results.append((name, "FAILED", None, None, str(error)[:2000]))
                raise
            written = [store.read(t).filter(F.col("_version") == run) for t in tables]
            rejected = None
            if name == "load_raw_feeds":
                rejected = sum(df.filter("is_object AND rejection_reason IS NOT NULL").count() for df in written)
            if name == TEST_STEP:
                failed = written[0].filter("NOT passed").count()
            status, message = ("FAILED", f"{failed} quality checks failed") if failed else ("SUCCESS", None)
            results.append((name, status, sum(df.count() for df in written), rejected, message))
    finally:
        first = last_log_id(past_log, store.read(RUN_LOG)) + 1
        log = [
            (first + i, run_ts, name, "nightly_refresh", rows, rejected, status, message, run_by, "TRANSFORM_WH")
            for i, (name, status, rows, rejected, message) in enumerate(results)
        ]
        store.write(RUN_LOG, spark.createDataFrame(log, RUN_LOG_SCHEMA), run)
    return spark.createDataFrame([r[:3] for r in results], "step_name string, status string, rows_loaded bigint")


def load_landed(
    store: TableStore, landed: dict[str, DataFrame], past_log: DataFrame | None = None, run_by: str = "SVC_LOADER"
) -> None:
    """Take the landed files that are not stored yet, and log each load, FAILED for a refused one."""
    run = max(store.versions(RUN_LOG), default=0) + 1
    now, log = dt.datetime.now(), []
    first = last_log_id(past_log, store.read(RUN_LOG)) + 1
    for feed, lines in landed.items():
        w.add_lines(store, feed, w.new_lines(store, feed, lines), run)
        files = store.read(w.files_table(feed)).filter(F.col("_version") == run)
        loads = files.groupBy("landed_at").agg(F.sum("lines").alias("lines"), F.sum("bad_lines").alias("bad"))
        for load in loads.orderBy("landed_at").collect():
            outcome = (0, load.lines, "FAILED", f"{load.bad} unreadable lines") if load.bad else (load.lines, 0, "SUCCESS", None)
            log.append((first + len(log), now, f"load_{feed}", str(load.landed_at), *outcome, run_by, "LOAD_WH"))
    store.write(RUN_LOG, store.spark.createDataFrame(log, RUN_LOG_SCHEMA), run)


def reload_corrected(store: TableStore, feed: str, corrected: DataFrame, run_by: str = "SVC_LOADER") -> DataFrame:
    """Take corrected documents as one more load, and stage only the keys in them again.

    ``corrected`` has the columns of landed lines. Documents that were reloaded before
    change nothing. Adds one row to the run log and returns the staged rows concerned.
    """
    tables = (w.lines_table(feed), w.staging_table(feed), RUN_LOG)
    run = max((v for table in tables for v in store.versions(table)), default=0) + 1
    w.add_lines(store, feed, w.new_lines(store, feed, corrected), run)
    w.update_staging(store, feed, run)
    added = store.read(w.lines_table(feed)).filter(F.col("_version") == run)
    count = added.agg(F.count_if(F.col("rejection_reason").isNull()).alias("taken"), F.count("rejection_reason").alias("rejected")).first()
    row = (last_log_id(store.read(RUN_LOG)) + 1, dt.datetime.now(), f"reload_{feed}", feed, count.taken, count.rejected, "SUCCESS", None, run_by, "LOAD_WH")
    store.write(RUN_LOG, store.spark.createDataFrame([row], RUN_LOG_SCHEMA), run)
    files = corrected.select("source_file", "landed_at").distinct()
    keys = w.documents(store, feed, files).filter("rejection_reason IS NULL").select(SPECS[feed].key).distinct()
    return w.staged(store, feed).join(keys, SPECS[feed].key, "left_semi").select(*SPECS[feed].columns, "source_file", "loaded_at")
