"""Change capture between two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def differs(cols: list[str], left: str, right: str) -> Column:
    """True when any column differs between the two sides, NULL equal to NULL."""
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return out


def diff_by_key(before: DataFrame, after: DataFrame, key: str, compare: list[str]) -> DataFrame:
    """Rows of ``after`` that are new or changed, and keys that disappeared.

    Output: ``key``, ``change_type`` ('insert', 'update' or 'delete') and every
    column of ``after`` (NULL for a delete). A full outer join on the key.
    """
    b = before.select(key, *compare).withColumn("_in_before", F.lit(True)).alias("b")
    a = after.withColumn("_in_after", F.lit(True)).alias("a")
    joined = b.join(a, F.col(f"b.{key}") == F.col(f"a.{key}"), "full_outer")
    in_b, in_a = F.col("_in_before").isNotNull(), F.col("_in_after").isNotNull()
    change = (
        F.when(in_a & ~in_b, "insert")
        .when(in_b & ~in_a, "delete")
        .when(differs(compare, "b", "a"), "update")
    )
    cols = [F.coalesce(F.col(f"a.{key}"), F.col(f"b.{key}")).alias(key), change.alias("change_type")]
    cols += [F.col(f"a.{c}").alias(c) for c in after.columns if c != key]
    return joined.select(*cols).filter(F.col("change_type").isNotNull())
