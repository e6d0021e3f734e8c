"""Type-2 history: versions with half-open validity intervals.

A version opens when the tracked columns differ (NULL equal to NULL) from the
open version, and closes at the time the next one opens. Rows carry the
values of the state that opened them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _differs(left: list[Column], right: list[Column]) -> Column:
    out = F.lit(False)
    for a, b in zip(left, right, strict=True):
        out = out | ~a.eqNullSafe(b)
    return out


def history_from_states(states: DataFrame, key: str, check_cols: list[str], value_cols: list[str], at: str) -> DataFrame:
    """Full history from a sequence of states (one row per key and time ``at``).

    The sequence per key is short (one row per load the key appears in), so
    the per-key window works on pre-aggregated rows only.
    """
    w = Window.partitionBy(key).orderBy(at)
    previous = [F.lag(c).over(w) for c in check_cols]
    is_first = F.lag(F.lit(1)).over(w).isNull()
    opened = states.withColumn("_opens", is_first | _differs([F.col(c) for c in check_cols], previous))
    versions = opened.filter("_opens")
    closes = F.lead(F.col(at)).over(w)
    return versions.select(
        *value_cols,
        version_id_expr(key, at).alias("scd_id"),
        F.col(at).alias("updated_at"),
        F.col(at).alias("valid_from"),
        closes.alias("valid_to"),
    )


def version_id_expr(key: str, at: str) -> Column:
    return F.md5(F.concat_ws("|", F.col(key), F.col(at).cast("string")))
