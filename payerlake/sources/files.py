"""Reading landed files themselves: compressed lines of JSON, and CSV lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from payerlake.sources.landed import LANDED_SCHEMA


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the text files (``.gz`` or plain) under ``landed_at=<time>/source_file=<name>/``.

    Lines end at a line feed; empty ones are kept. A compressed file is read by one task.
    """
    return spark.read.schema(LANDED_SCHEMA).option("lineSep", "\n").text(folder)


def read_lookup(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV file with a header, its text kept exactly; an empty field is NULL."""
    return spark.read.schema(schema).csv(path, header=True, multiLine=True, escape='"', enforceSchema=False)
