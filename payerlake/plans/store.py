"""Where pipeline tables live: Parquet folders of numbered versions under one root.

Every write adds one version (a stream's batch or a nightly run). Writing a
version again replaces what an earlier, stopped attempt at it left, so each
step can simply be repeated. A small table of versions beside the data says
which ones are complete and with which columns; it makes an empty version
count, and finding the newest one reads no data.

A table is read in one of three ways: all its versions (``read``), the newest
one (``latest``), or, for tables that store changed rows only, the newest row
of each key (``merged``). For the last way, ``compact`` writes all rows as they
are after a version in one place, from where later changes go on, so that
reading doesn't take longer with every version. A compacted table counts once
its mark is written, and no longer when a version it contains is written again.
A store remembers the versions it has seen, so open a new one to see what
another process wrote since.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seen: dict[str, dict[tuple[int, bool], tuple[int, T.StructType]]] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str, before: int | None = None) -> dict[int, T.StructType]:
        """Complete versions of a table, oldest first, with their columns."""
        found = {v: columns for (v, compacted), (_, columns) in self._marks(name).items() if not compacted}
        return {v: found[v] for v in sorted(found) if before is None or v < before}

    def _marks(self, name: str) -> dict[tuple[int, bool], tuple[int, T.StructType]]:
        """Versions, and compacted tables by the last version in them, with the number of their newest mark."""
        if name not in self._seen:
            self._seen[name] = self._stored_marks(name)
        return self._seen[name]

    def _stored_marks(self, name: str) -> dict[tuple[int, bool], tuple[int, T.StructType]]:
        try:
            rows = self.spark.read.schema("version long, compacted boolean, mark long, columns string").parquet(self.path(f"_versions/{name}")).collect()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise
        found = sorted((r.mark or 0, r.version, bool(r.compacted), r.columns) for r in rows)
        return {(version, compacted): (mark, T.StructType.fromJson(json.loads(columns))) for mark, version, compacted, columns in found}

    def _set_mark(self, name: str, version: int, compacted: bool, columns: T.StructType) -> None:
        known = self._marks(name)
        number = max((mark for mark, _ in known.values()), default=0) + 1
        row = [F.lit(version).cast("long").alias("version"), F.lit(compacted).alias("compacted"), F.lit(number).cast("long").alias("mark")]
        mark = self.spark.range(1).select(*row, F.lit(columns.json()).alias("columns"))
        mark.coalesce(1).write.mode("append").parquet(self.path(f"_versions/{name}"))
        self._seen[name] = known | {(version, compacted): (number, columns)}

    def write(self, name: str, df: DataFrame, version: int, month_of: str | None = None) -> None:
        """Write ``df`` as one version, in place of an earlier attempt at the same version.

        ``month_of`` names a date column by whose months the files are parted.
        """
        self._write(df, f"{self.path(name)}/_version={version}", month_of)
        self._set_mark(name, version, False, df.schema)

    def _write(self, df: DataFrame, path: str, month_of: str | None) -> None:
        if month_of:
            by_month = df.withColumn("_month", F.trunc(month_of, "MM")).hint("rebalance", "_month")
            by_month.write.mode("overwrite").option("compression", "zstd").option("partitionOverwriteMode", "static").partitionBy("_month").parquet(path)
        else:
            df.write.mode("overwrite").option("compression", "zstd").parquet(path)

    def read(self, name: str, before: int | None = None) -> DataFrame | None:
        """Rows of all complete versions with their ``_version``; None when there is none.

        Columns are those of the newest version: older rows have NULL in new
        columns, and columns that are gone disappear from them.
        """
        versions = self.versions(name, before)
        if not versions:
            return None
        columns = T.StructType([*versions[max(versions)].fields, T.StructField("_version", T.LongType())])
        rows = self.spark.read.schema(columns).parquet(self.path(name))
        return rows.filter(F.col("_version").isin(list(versions))).drop("_month")

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and read it back."""
        self.write(name, df, max(self.versions(name), default=0) + 1)
        return self.latest(name)

    def latest(self, name: str, before: int | None = None) -> DataFrame | None:
        """Rows of the newest version."""
        rows = self.read(name, before)
        return None if rows is None else rows.filter(F.col("_version") == max(self.versions(name, before))).drop("_version")

    def _compacted(self, name: str, before: int | None = None) -> int | None:
        """The last version in the newest compacted table that still holds."""
        marks = self._marks(name)
        for base in sorted((v for v, compacted in marks if compacted and (before is None or v < before)), reverse=True):
            if all(mark < marks[base, True][0] for (v, compacted), (mark, _) in marks.items() if not compacted and v <= base):
                return base
        return None

    def merged(self, name: str, key: str, before: int | None = None) -> DataFrame | None:
        """The newest row of each key in a table of changes, without deleted keys."""
        rows = self.read(name, before)
        if rows is None:
            return None
        base = self._compacted(name, before)
        if base is not None:
            whole = self.spark.read.schema(rows.drop("_version").schema).parquet(f"{self.path('_compacted')}/{name}/{base}")
            rows = rows.filter(F.col("_version") > base).unionByName(whole.withColumn("_version", F.lit(base).cast("long")))
        values = [c for c in rows.columns if c not in (key, "_version")]
        kept = [c for c in values if c != "change_type"]
        parts = sorted({v for v in self.versions(name, before) if base is None or v > base} | ({base} if base is not None else set()))
        # The last version has each key once, and replaces all earlier rows of its keys.
        last = rows.filter(F.col("_version") == parts[-1])
        current = last.filter("change_type <> 'delete'").select(key, *kept)
        if len(parts) == 1:
            return current
        newer = last.select(F.col(key).alias("_newer"))
        earlier = rows.filter(F.col("_version") < parts[-1]).join(newer, F.col(key).eqNullSafe(F.col("_newer")), "left_anti")
        if len(parts) > 2:
            newest = earlier.groupBy(key).agg(F.max_by(F.struct(*values), "_version").alias("_row"))
            earlier = newest.select(key, *[F.col("_row")[c].alias(c) for c in values])
        return current.unionByName(earlier.filter("change_type <> 'delete'").select(key, *kept))

    def compact(self, name: str, key: str, chain: int = 0, month_of: str | None = None) -> None:
        """Write a table of changes whole if more than ``chain`` versions were added since this was last done."""
        base = self._compacted(name)
        later = [v for v in self.versions(name) if base is None or v > base]
        if len(later) > chain:
            rows = self.merged(name, key).withColumn("change_type", F.lit("insert"))
            self._write(rows, f"{self.path('_compacted')}/{name}/{max(later)}", month_of)
            self._set_mark(name, max(later), True, rows.schema)
