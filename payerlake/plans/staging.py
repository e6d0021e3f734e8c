"""Staging: typed, keyed tables from RAW documents, rejects quarantined.

Documents order by (loaded_at, source_file, raw_data text); per key the last
one supplies the values and the first load time is kept. Prior
authorizations keep their request fields from the first load that held the
request and take decision fields from the last document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlake.operators.shred import shred
from payerlake.operators.upsert import latest_per_key
from payerlake.plans.feeds import PA_DECISION_COLUMNS, PRIOR_AUTH, FeedSpec

_CARRY = ("raw_data", "source_file", "loaded_at")
TIE_CLASSES = 1 << 20


def _micros(ts: Column) -> Column:
    """Microseconds since 1970 of a timestamp without time zone."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)


def document_order() -> Column:
    """Order of documents: load time, then file, then the document text."""
    return F.struct("loaded_at", "source_file", "raw_data")


def shred_feed(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """RAW rows of one feed -> typed fields, carried columns and ``rejection_reason``."""
    return shred(raw, list(spec.fields), spec.required, keep=_CARRY)


def valid_documents(shredded: DataFrame) -> DataFrame:
    return shredded.filter(F.col("rejection_reason").isNull()).drop("rejection_reason")


def without_idle_texts(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with ``raw_data`` only where it can decide which one is the last; NULL elsewhere.

    The text decides between documents of one key, load and file. Where there is no
    second one, it would only make every row that is sorted or sent several times as
    large. Documents that share are told by a class out of ``TIE_CLASSES``, so that the
    list of classes stays small; a text kept without need changes nothing.
    """
    place = F.xxhash64(key, "loaded_at", "source_file")
    shared = documents.groupBy(place.alias("place")).count().filter("count > 1")
    classes = shared.select(F.pmod("place", F.lit(TIE_CLASSES)).alias("_shared")).distinct()
    found = documents.join(F.broadcast(classes), F.pmod(place, F.lit(TIE_CLASSES)) == F.col("_shared"), "left")
    return found.withColumn("raw_data", F.when(F.col("_shared").isNotNull(), F.col("raw_data"))).drop("_shared")


def rejected_documents(shredded: DataFrame, feed: str, run_ts: Column | None = None) -> DataFrame:
    """Quarantine rows: feed, raw_data, source_file, rejection_reason, rejected_at, loaded_at."""
    run_ts = run_ts if run_ts is not None else F.localtimestamp()
    return shredded.filter(F.col("rejection_reason").isNotNull()).select(
        F.lit(feed).alias("feed"),
        "raw_data",
        "source_file",
        "rejection_reason",
        run_ts.cast("timestamp_ntz").alias("rejected_at"),
        "loaded_at",
    )


def stage_documents(valid: DataFrame, spec: FeedSpec, with_order: bool = False) -> DataFrame:
    """Upsert all valid documents of a feed into one row per key.

    ``with_order`` adds ``_doc_loaded_at``, the load time of the winning
    document, which incremental merges compare.
    """
    if spec.feed == PRIOR_AUTH.feed:
        return _stage_prior_auth(valid, with_order)
    values = [c for c in spec.columns if c != spec.key] + ["source_file"]
    if with_order:
        valid = valid.withColumn("_doc_loaded_at", F.col("loaded_at"))
        values.append("_doc_loaded_at")
    staged = latest_per_key(
        valid, spec.key, values, document_order(), first_cols={"loaded_at": F.min("loaded_at")}
    )
    return staged.select(*spec.columns, "source_file", "loaded_at", *(["_doc_loaded_at"] if with_order else []))


def _stage_prior_auth(valid: DataFrame, with_order: bool) -> DataFrame:
    spec = PRIOR_AUTH
    decision = [*PA_DECISION_COLUMNS, "source_file"]
    request = [c for c in spec.columns if c not in PA_DECISION_COLUMNS and c != spec.key]
    # Greatest (-load time, file, text) = last document of the earliest load.
    first_load_order = F.struct(
        (-_micros(F.col("loaded_at"))).alias("t"), "source_file", "raw_data"
    )
    extra = [F.max_by(F.struct(*request), first_load_order).alias("_request"), F.min("loaded_at").alias("loaded_at")]
    if with_order:
        extra.append(F.max("loaded_at").alias("_doc_loaded_at"))
    grouped = valid.groupBy(spec.key).agg(
        F.max_by(F.struct(*decision), document_order()).alias("_decision"), *extra
    )
    cols = []
    for c in spec.columns:
        if c == spec.key:
            cols.append(F.col(c))
        elif c in PA_DECISION_COLUMNS:
            cols.append(F.col(f"_decision.{c}").alias(c))
        else:
            cols.append(F.col(f"_request.{c}").alias(c))
    cols += [F.col("_decision.source_file").alias("source_file"), F.col("loaded_at")]
    if with_order:
        cols.append(F.col("_doc_loaded_at"))
    return grouped.select(*cols)


def merge_later(staged: DataFrame, later: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows of ``later`` merged into the staged rows of their keys.

    All documents behind ``later`` were loaded after those behind ``staged``. So they
    supply the values, but for those kept from the first load of a key.
    """
    kept = ["loaded_at"]
    if spec.feed == PRIOR_AUTH.feed:
        kept += [c for c in spec.columns if c not in PA_DECISION_COLUMNS and c != spec.key]
    first = staged.select(spec.key, F.struct(*kept).alias("_first"))
    values = [F.when(F.col("_first").isNotNull(), F.col("_first")[c]).otherwise(F.col(c)).alias(c) if c in kept else c for c in later.columns]
    return later.join(first, spec.key, "left").select(*values)


def rebuild_documents(valid: DataFrame, spec: FeedSpec) -> DataFrame:
    """Staging without upsert: one row per valid document, repeats kept."""
    return valid.select(*spec.columns, "source_file", "loaded_at")
