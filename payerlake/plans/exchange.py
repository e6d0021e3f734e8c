"""Member records for exchange: all documents held on a member, nested in one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlake.plans.feeds import SPECS
from payerlake.plans.staging import document_order
from payerlake.plans.store import TableStore

EXPORTS = "exports/member_records"


def member_records(valid: dict[str, DataFrame]) -> DataFrame:
    """One row per member with the last valid document of each kind, claim and request, as sent.

    A claim or request belongs to the member that its last document names.
    """
    last = []
    for feed, documents in valid.items():
        document = F.struct("member_id", "raw_data")
        latest = documents.withColumn("_key", F.col(SPECS[feed].key)).groupBy("_key").agg(F.max_by(document, document_order()).alias("d"))
        last.append(latest.select("d.member_id", F.struct(F.lit(feed).alias("feed"), "_key", "d.raw_data").alias("document")))
    held = reduce(DataFrame.unionByName, last).groupBy("member_id").agg(F.sort_array(F.collect_list("document")).alias("held"))

    def of(feed: str) -> Column:
        return F.transform(F.filter("held", lambda d: d["feed"] == feed), lambda d: d["raw_data"])

    return held.select(
        "member_id", F.get(of("patients"), 0).alias("patient"), F.get(of("coverage"), 0).alias("coverage"),
        of("claims").alias("claims"), of("prior_auth").alias("prior_auths"),
    )


def as_json_line(records: DataFrame) -> Column:
    """A record as one line of JSON, its documents as objects."""
    member = F.regexp_replace(F.to_json(F.struct("member_id")), r"\}$", "")

    def nested(column: str) -> Column:
        return F.concat(F.lit("["), F.array_join(column, ","), F.lit("]"))

    line = F.concat(
        member, F.lit(',"patient":'), F.coalesce("patient", F.lit("null")), F.lit(',"coverage":'), F.coalesce("coverage", F.lit("null")),
        F.lit(',"claims":'), nested("claims"), F.lit(',"prior_auths":'), nested("prior_auths"), F.lit("}"),
    )
    return F.translate(line, "\r\n", "  ")  # between JSON tokens only, as strings can't hold line ends


def export_records(store: TableStore, records: DataFrame) -> DataFrame:
    """Write the records as compressed JSON lines to a new folder, which replaces the last export.

    The table ``exports/member_records`` names the folder that counts.
    """
    kept = store.append("exports/records", records)
    folder = f"{store.path('exports/files')}/{max(store.versions('exports/records'))}"
    kept.select(as_json_line(kept).alias("value")).write.text(folder, compression="gzip")
    store.append(EXPORTS, store.spark.createDataFrame([(folder,)], "folder string"))
    return kept
