"""Last-document-wins upserts expressed as aggregation.

Merging documents into a keyed table one load at a time, where a later
document overwrites every column but the key and the first load time, gives
the same rows as one aggregation over all documents: per key, the values of
the greatest document by an order key, plus the least load time. ``max_by``
is a partial aggregate, so a key with a huge number of documents is reduced
map-side and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(value_cols: list[str], order: Column, alias: str) -> Column:
    return F.max_by(F.struct(*[F.col(c) for c in value_cols]), order).alias(alias)


def latest_per_key(
    rows: DataFrame,
    key: str,
    value_cols: list[str],
    order: Column,
    first_cols: dict[str, Column] | None = None,
    extra: list[Column] | None = None,
) -> DataFrame:
    """One row per ``key``: ``value_cols`` from the row with the greatest ``order``.

    ``first_cols`` maps output names to aggregate expressions (for instance
    the earliest load time). ``extra`` adds more aggregate columns.
    """
    aggs = [_pick(value_cols, order, "_last")]
    first_cols = first_cols or {}
    aggs += [expr.alias(name) for name, expr in first_cols.items()]
    aggs += extra or []
    grouped = rows.groupBy(key).agg(*aggs)
    keep = [key, *[f"_last.{c}" for c in value_cols], *first_cols.keys()]
    keep += [c for c in grouped.columns if c not in {key, "_last", *first_cols.keys()}]
    return grouped.select(*keep)
