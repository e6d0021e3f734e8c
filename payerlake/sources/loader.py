"""Loading landed lines into RAW: all-or-nothing per load, each file once.

A load (all lines sharing ``landed_at``) is refused whole when any line is not
one JSON object. Taken loads apply in ``landed_at`` order; a file whose name
and content (the multiset of its lines) were taken before is skipped, while
the same name with other content is taken again.

Everything is aggregation: lines are reduced to one row per file and load
(partial aggregation, so a huge file or load never sits in one task), the
decisions are made on that small table, and lines are kept with a semi-join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payerlake.functions.fields import is_json_object

_FILE_KEY = ["source_file", "landed_at"]
_CONTENT = ["source_file", "lines", "content_a", "content_b"]


def file_fingerprints(landed: DataFrame, bad: Column | None = None) -> DataFrame:
    """One row per (source_file, landed_at): line counts and a content fingerprint.

    ``bad`` tells lines that are not one JSON object, if that is known already.

    The fingerprint is the sum of two independent 64- and 32-bit hashes of the
    lines, which does not depend on line order, plus the line count.
    """
    return landed.groupBy(*_FILE_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64("raw_data").cast("decimal(38,0)")).alias("content_a"),
        F.sum(F.hash("raw_data").cast("decimal(38,0)")).alias("content_b"),
        F.count_if(~is_json_object("raw_data") if bad is None else bad).alias("bad_lines"),
    )


def add_fingerprints(parts: DataFrame) -> DataFrame:
    """Fingerprints of whole files from those of their parts."""
    sums = [F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in ("lines", "content_a", "content_b", "bad_lines")]
    return parts.groupBy(*_FILE_KEY).agg(*sums)


def refused_loads(files: DataFrame) -> DataFrame:
    """Loads with at least one unparsable line, from :func:`file_fingerprints`."""
    return (
        files.groupBy("landed_at")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("lines").alias("lines"),
            F.sum("bad_lines").alias("bad_lines"),
        )
        .filter(F.col("bad_lines") > 0)
    )


def taken_files(files: DataFrame, already_taken: DataFrame | None = None) -> DataFrame:
    """The (source_file, landed_at) pairs whose lines go into RAW.

    ``already_taken`` is an earlier manifest (same columns as the result); its
    files count as taken before every load in ``files``.
    """
    # One row per file here, so this window is over the small fingerprint table.
    load_bad = F.sum("bad_lines").over(Window.partitionBy("landed_at"))
    good = files.withColumn("_load_bad", load_bad).filter(F.col("_load_bad") == 0)
    first = good.groupBy(*_CONTENT).agg(F.min("landed_at").alias("landed_at"))
    if already_taken is not None:
        first = first.join(already_taken.select(*_CONTENT), _CONTENT, "left_anti")
    return first.select(*_FILE_KEY, *_CONTENT[1:])


def load_feed(landed: DataFrame, feed: str, already_taken: DataFrame | None = None) -> DataFrame:
    """RAW rows of one feed: ``feed, raw_data, source_file, loaded_at``.

    Repeated lines within a file are kept; lines of refused loads and of
    files already taken are not.
    """
    files = file_fingerprints(landed)
    keep = taken_files(files, already_taken).select(*_FILE_KEY)
    # One row per file: copied to every task, so that the lines stay where they are.
    return landed.join(F.broadcast(keep), _FILE_KEY, "left_semi").select(
        F.lit(feed).alias("feed"),
        "raw_data",
        "source_file",
        F.col("landed_at").alias("loaded_at"),
    )


def load_feeds(landing, feeds) -> DataFrame:
    """RAW rows of several feeds, with a ``feed`` column."""
    return reduce(DataFrame.unionByName, [load_feed(landing.feed(f), f) for f in feeds])
