"""Column masks used by the governed views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_dob(dob: Column) -> Column:
    """Birth dates are hidden entirely."""
    return F.lit(None).cast("date")


def mask_zip(zip_code: Column) -> Column:
    """Keep the first three characters of a ZIP and append ``**``; NULL stays NULL."""
    return F.concat(F.left(zip_code, F.lit(3)), F.lit("**"))
