"""Joining a large table with a lookup when a few keys hold many of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 64  # looked up from a copy in every task, at most
TRACKED = 1024  # keys that the sketch counts at a time
HOT_SHARE = 0.002  # of all rows, from which a key counts as hot


def hot_keys(rows: DataFrame, keys: list[str]) -> dict[str, list[str]]:
    """For each key column the values that hold a large share of all rows, by one mergeable sketch each."""
    sketches = [F.expr(f"approx_top_k({key}, {HOT_KEYS}, {TRACKED})").alias(key) for key in keys]
    found = rows.agg(F.count("*").alias("_rows"), *sketches).first()
    return {key: [e["item"] for e in found[key] or [] if e["item"] is not None and e["count"] > HOT_SHARE * found["_rows"]] for key in keys}


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, hot: list[str]) -> DataFrame:
    """``rows`` left join ``lookup`` (one row for each ``key``), with the rows of ``hot`` keys left where they are.

    At most ``HOT_KEYS`` lookup rows are copied to all tasks. Rows that found theirs
    there, and those without a key, take part in the other join under keys made of
    ``spread_by``, which match nothing and so spread over all tasks.
    """
    values = [c for c in lookup.columns if c != key]
    if len(hot) > HOT_KEYS:
        raise ValueError(f"at most {HOT_KEYS} hot keys can be copied")
    near = lookup.filter(F.col(key).isin(hot)).select(F.col(key).alias("_near_key"), F.struct(*values).alias("_near"))
    far = lookup.filter(~F.col(key).isin(hot)).select(F.concat(F.lit("="), key).alias("_far_key"), F.struct(*values).alias("_far"))
    spread = F.col(key).isNull() | F.col(key).isin(hot)
    far_key = F.when(spread, F.concat(F.lit("#"), spread_by)).otherwise(F.concat(F.lit("="), key))
    joined = rows.join(F.broadcast(near), F.col(key) == F.col("_near_key"), "left").withColumn("_far_key", far_key).join(far, "_far_key", "left")
    found = F.coalesce("_near", "_far")
    return joined.select(*rows.columns, *[found[c].alias(c) for c in values])
