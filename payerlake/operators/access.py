"""Row policies: a role sees only the rows of the values mapped to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def allowed_values(mapping: DataFrame, role: str, role_col: str, value_col: str) -> DataFrame:
    """Distinct non-NULL values mapped to ``role``."""
    return (
        mapping.filter((F.col(role_col) == role) & F.col(value_col).isNotNull())
        .select(F.col(value_col).alias("_allowed"))
        .distinct()
    )


def restrict_rows(
    df: DataFrame,
    mapping: DataFrame,
    role: str,
    column: str,
    privileged: tuple[str, ...],
    role_col: str = "role_name",
    value_col: str = "line_of_business",
) -> DataFrame:
    """Rows of ``df`` that ``role`` may see.

    Privileged roles see everything. Others see rows whose ``column`` equals
    a value mapped to them; NULL never matches and an unmapped role sees
    nothing. The mapping of one role is a handful of rows, so it is
    broadcast into a semi-join and the large side is never shuffled.
    """
    if role in privileged:
        return df
    allowed = allowed_values(mapping, role, role_col, value_col)
    return df.join(F.broadcast(allowed), F.col(column) == F.col("_allowed"), "left_semi")
