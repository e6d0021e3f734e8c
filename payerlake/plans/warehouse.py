"""Stored tables of the four feeds, kept current as landed lines come in.

Each landed line is parsed once and stored with its typed fields. Which files
count is decided on a small table of fingerprints, one row per file, load and
version, which add up when the lines of a file or load come in several parts.
The raw and the valid documents are the stored lines of the files that count;
those without a required key are also kept in a reject table for each feed.

Lines may come in any order and a load may be cut anywhere: when a late line
makes a load refused, its documents no longer count, files that were skipped
because of it do, and staging changes for the keys concerned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlake.functions.fields import is_json_object
from payerlake.operators.changes import diff_by_key
from payerlake.operators.shred import Field, shred
from payerlake.plans import history, marts, staging
from payerlake.plans.feeds import SPECS
from payerlake.plans.store import TableStore
from payerlake.sources.loader import add_fingerprints, file_fingerprints, taken_files

# Read from claims besides the staging columns, for the provider dimension.
PROVIDER_FIELDS = (Field("provider_name", "$.provider.name"), Field("provider_specialty", "$.provider.specialty"))
HISTORY = "history/dim_member"
PROVIDERS = "marts/dim_provider"
FACT = "marts/fct_claims"
PA_MART = "marts/pa_metrics_mart"
_FILE = ["source_file", "landed_at"]
CHAIN = 16  # versions of changes that readers of a table have to merge, at most


def lines_table(feed: str) -> str:
    return f"landed/{feed}"


def files_table(feed: str) -> str:
    return f"landed_files/{feed}"


def rejects_table(feed: str) -> str:
    return f"rejects/{feed}"


def staging_table(feed: str) -> str:
    return f"staging/{feed}"


def replaced_table(feed: str) -> str:
    return f"replaced/{feed}"


def add_lines(store: TableStore, feed: str, landed: DataFrame, version: int, resume: bool = False) -> None:
    """Parse and store landed lines, and the fingerprints of their files.

    To ``resume`` a stopped attempt, what it stored whole is kept; this needs the same lines again.
    """
    done = [table for table in (lines_table(feed), files_table(feed), rejects_table(feed)) if resume and version in store.versions(table)]
    spec = SPECS[feed]
    fields = [*spec.fields, *(PROVIDER_FIELDS if feed == "claims" else ())]
    checked = landed.select("raw_data", *_FILE, is_json_object("raw_data").alias("is_object"))
    if lines_table(feed) not in done:
        store.write(lines_table(feed), shred(checked, fields, spec.required, keep=("raw_data", *_FILE, "is_object")), version)
    added = store.read(lines_table(feed)).filter(F.col("_version") == version)
    if files_table(feed) not in done:
        store.write(files_table(feed), file_fingerprints(added, ~F.col("is_object")), version)
    if rejects_table(feed) in done:
        return
    files = counted_files(store, feed)
    if store.versions(files_table(feed), before=version):
        files = files.join(moved_files(store, feed, version), _FILE, "left_semi")
    store.write(rejects_table(feed), staging.rejected_documents(documents(store, feed, files), feed), version)


def new_lines(store: TableStore, feed: str, landed: DataFrame) -> DataFrame:
    """Lines of the files and loads that are not stored yet."""
    files = store.read(files_table(feed))
    return landed if files is None else landed.join(files.select(*_FILE).distinct(), _FILE, "left_anti")


def counted_files(store: TableStore, feed: str, before: int | None = None) -> DataFrame:
    """Files that count by all lines stored so far (or before a version)."""
    return taken_files(add_fingerprints(store.read(files_table(feed), before)))


def moved_files(store: TableStore, feed: str, before: int) -> DataFrame:
    """Files whose content or standing differs from what it was before a version."""
    both = counted_files(store, feed).unionByName(counted_files(store, feed, before))
    return both.groupBy(*both.columns).count().filter("count = 1").select(*_FILE).distinct()


def is_in_order(store: TableStore, moved: dict[str, DataFrame], version: int) -> bool:
    """Whether all changed files belong to later loads than any taken before a version."""
    known = [counted_files(store, f, version) for f in moved if store.versions(files_table(f), before=version)]
    if not known:
        return True
    latest = reduce(DataFrame.unionByName, known).agg(F.max("landed_at")).first()[0]
    first = reduce(DataFrame.unionByName, moved.values()).agg(F.min("landed_at")).first()[0]
    return None in (latest, first) or first > latest


def documents(store: TableStore, feed: str, files: DataFrame | None = None, since: int | None = None) -> DataFrame:
    """Stored documents of the files that count (or of ``files``), rejected ones included.

    ``since`` reads only the lines that this version and later ones added.
    """
    complete = [v for v in store.versions(files_table(feed)) if since is None or v >= since]
    lines = store.read(lines_table(feed)).filter(F.col("_version").isin(complete))
    files = counted_files(store, feed) if files is None else files
    return lines.join(files.select(*_FILE), _FILE, "left_semi").withColumnRenamed("landed_at", "loaded_at").drop("_version", "is_object")


def valid_documents(store: TableStore, feed: str, files: DataFrame | None = None, since: int | None = None) -> DataFrame:
    """Documents that have the required keys, with their text only where it decides their order."""
    return staging.without_idle_texts(staging.valid_documents(documents(store, feed, files, since)), SPECS[feed].key)


def raw_documents(store: TableStore, feed: str) -> DataFrame:
    return documents(store, feed).select("raw_data", "source_file", "loaded_at")


def quarantined_documents(store: TableStore, feed: str) -> DataFrame:
    """The reject table's rows for files that count, each file as it was last written."""
    rows, file = store.read(rejects_table(feed)), ["source_file", "loaded_at"]
    newest = rows.groupBy(*file).agg(F.max("_version").alias("_version"))
    counted = counted_files(store, feed).select("source_file", F.col("landed_at").alias("loaded_at"))
    return rows.join(newest, [*file, "_version"], "left_semi").join(counted, file, "left_semi").drop("_version")


def staged(store: TableStore, feed: str, before: int | None = None) -> DataFrame | None:
    """The staging table of a feed, one row per key."""
    return store.merged(staging_table(feed), SPECS[feed].key, before)


def write_changes(
    store: TableStore, name: str, key: str, before: DataFrame | None, after: DataFrame, version: int, month_of: str | None = None
) -> None:
    """Store the rows of ``after`` that are new or differ from ``before``, and the keys that are gone.

    Rows are compared in the columns that both have. After every ``CHAIN`` versions the
    table is compacted.
    """
    if before is None:
        changes = after.withColumn("change_type", F.lit("insert"))
    else:
        changes = diff_by_key(before, after, key, [c for c in after.columns if c != key and c in before.columns])
    store.write(name, changes, version, month_of)
    store.compact(name, key, CHAIN, month_of)


def merge_fact(store: TableStore, fact: DataFrame, version: int) -> None:
    """Bring the stored claims fact to ``fact``, writing only rows that differ, parted by service month."""
    write_changes(store, FACT, "claim_id", store.merged(FACT, "claim_id", version), fact, version, "service_date")


def update_staging(store: TableStore, feed: str, version: int) -> None:
    """Stage again the keys in files whose content or standing changed since the last staging.

    While loads arrive in order, only new lines are read, and merged into the staged rows
    of their keys. Rows as they were before are kept beside, for totals to take them back.
    """
    spec = SPECS[feed]
    done = store.versions(staging_table(feed), before=version)
    if not done:
        return write_changes(store, staging_table(feed), spec.key, None, staging.stage_documents(valid_documents(store, feed), spec), version)
    since = max(done) + 1
    moved = moved_files(store, feed, since)
    in_order = is_in_order(store, {feed: moved}, since)
    touched = valid_documents(store, feed, moved, since if in_order else None)
    keys = touched.select(spec.key).distinct()
    store.write(replaced_table(feed), staged(store, feed, version).join(keys, spec.key, "left_semi"), version)
    before = store.latest(replaced_table(feed), version + 1)
    if in_order:
        after = staging.merge_later(before, staging.stage_documents(touched, spec), spec)
    else:
        after = staging.stage_documents(valid_documents(store, feed).join(keys, spec.key, "left_semi"), spec)
    write_changes(store, staging_table(feed), spec.key, before, after, version)


def staging_changes(store: TableStore, feed: str, version: int) -> tuple[DataFrame, DataFrame]:
    """The staged rows that a version brought, and those that they replaced or that are gone."""
    key = SPECS[feed].key
    changed = store.read(staging_table(feed)).filter(F.col("_version") == version).drop("_version")
    added = changed.filter("change_type <> 'delete'").drop("change_type")
    if version not in store.versions(replaced_table(feed)):
        return added, added.limit(0)
    before = store.latest(replaced_table(feed), version + 1)
    return added, before.join(changed.select(key), key, "left_semi").select(*added.columns)


def update_history(store: TableStore, version: int) -> None:
    """Write the member history over all patient documents that count."""
    store.write(HISTORY, history.snapshot_members(valid_documents(store, "patients")), version)


def provider_triples(claims: DataFrame) -> DataFrame:
    """Distinct NPI, name and specialty in stored claims documents, rejected ones included."""
    return claims.select("provider_npi", "provider_name", "provider_specialty").filter("provider_npi IS NOT NULL").distinct()


def update_providers(store: TableStore, version: int) -> None:
    store.write(PROVIDERS, provider_triples(documents(store, "claims")), version)


def update_fact(store: TableStore, version: int) -> None:
    """Store the fact rows that are new or changed, be it by claim, member or provider."""
    merge_fact(store, marts.fct_claims(staged(store, "claims"), store.latest(HISTORY), store.latest(PROVIDERS), split_hot=True), version)


def update_pa_mart(store: TableStore, version: int) -> None:
    store.write(PA_MART, marts.pa_metrics_mart(staged(store, "prior_auth"), staged(store, "patients")), version)
