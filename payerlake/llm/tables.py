"""Reading corpus tables and keeping intermediate tables in the shared work folder."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from payerlake.session import run_folder

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    The lineage ends there: when an executor is lost, later steps reread the
    table instead of repeating the work before it.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dense(lists: pa.ListArray | pa.ChunkedArray, width: int, kind: str = "f8") -> np.ndarray:
    """Lists of numbers as rows of a matrix, filled up with zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    out = np.zeros((len(lists), width), kind)
    counts = np.diff(lists.offsets.to_numpy())
    out[np.arange(width) < counts[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out
