"""Landed input: one row per line of a landed NDJSON file.

A landed table has three columns: the line as received (``raw_data``), the
path of its file (``source_file``) and when that file landed (``landed_at``).
All rows that share ``landed_at`` form one load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The four feeds, in the order the staging jobs run them.
FEEDS = ("patients", "coverage", "claims", "prior_auth")

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("raw_data", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("step_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("run_by", T.StringType()),
        T.StructField("warehouse", T.StringType()),
    ]
)

ROLE_MAP_SCHEMA = T.StructType(
    [T.StructField("role_name", T.StringType()), T.StructField("line_of_business", T.StringType())]
)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed-lines table with its declared schema."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


@dataclass(frozen=True)
class Landing:
    """The input tables of one environment, found under ``root``.

    Tables are ``raw_<feed>.parquet``, ``run_log.parquet`` and
    ``role_lob_mapping.parquet``.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def feed(self, feed: str) -> DataFrame:
        if feed not in FEEDS:
            raise ValueError(f"unknown feed {feed!r}")
        return read_landed(self.spark, self.path(f"raw_{feed}"))

    def verified_feeds(self) -> DataFrame:
        """Landed lines of the second plan, all feeds in one table with a ``feed`` column."""
        schema = T.StructType([T.StructField("feed", T.StringType()), *LANDED_SCHEMA.fields])
        return self.spark.read.schema(schema).parquet(self.path("verified_feeds"))

    def run_log(self) -> DataFrame:
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.path("run_log"))

    def role_map(self) -> DataFrame:
        return self.spark.read.schema(ROLE_MAP_SCHEMA).parquet(self.path("role_lob_mapping"))
