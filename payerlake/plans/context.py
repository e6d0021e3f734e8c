"""One run over a landing folder: the derived tables every job builds on.

Each accessor returns a lazy DataFrame; nothing runs until a job collects or
writes. Accessors are memoised so that a job that needs, say, staged claims
twice builds one plan for it.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.plans import history, marts, staging
from payerlake.plans import warehouse as w
from payerlake.plans.feeds import SPECS
from payerlake.plans.store import TableStore
from payerlake.session import run_folder
from payerlake.sources.landed import FEEDS, Landing
from payerlake.sources.loader import load_feed


class FeedRun:
    """Derived tables of one run over the landed tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str, run_ts: dt.datetime | None = None):
        self.spark = spark
        self.landing = Landing(spark, root)
        self.run_time = run_ts or dt.datetime.now().replace(microsecond=0)

    @property
    def run_ts(self) -> Column:
        return F.lit(self.run_time).cast("timestamp_ntz")

    @lru_cache(maxsize=None)
    def raw(self, feed: str) -> DataFrame:
        """RAW rows of a feed after the load rules (refused loads and re-sent files dropped)."""
        return load_feed(self.landing.feed(feed), feed).drop("feed")

    @lru_cache(maxsize=None)
    def shredded(self, feed: str) -> DataFrame:
        return staging.shred_feed(self.raw(feed), SPECS[feed])

    @lru_cache(maxsize=None)
    def valid(self, feed: str) -> DataFrame:
        return staging.valid_documents(self.shredded(feed))

    @lru_cache(maxsize=None)
    def rejects(self, feed: str) -> DataFrame:
        return staging.rejected_documents(self.shredded(feed), feed, self.run_ts)

    @lru_cache(maxsize=None)
    def staged(self, feed: str) -> DataFrame:
        return staging.stage_documents(self.valid(feed), SPECS[feed])

    @lru_cache(maxsize=None)
    def rebuilt(self, feed: str) -> DataFrame:
        return staging.rebuild_documents(self.valid(feed), SPECS[feed])

    def all_rejects(self) -> DataFrame:
        out = None
        for feed in FEEDS:
            r = self.rejects(feed)
            out = r if out is None else out.unionByName(r)
        return out

    @cached_property
    def member_history(self) -> DataFrame:
        return history.snapshot_members(self.valid("patients"))

    @cached_property
    def providers(self) -> DataFrame:
        return marts.dim_provider(self.raw("claims"))

    @cached_property
    def fact(self) -> DataFrame:
        return marts.fct_claims(self.staged("claims"), self.member_history, self.providers)

    @cached_property
    def pa_mart(self) -> DataFrame:
        return marts.pa_metrics_mart(self.staged("prior_auth"), self.staged("patients"), self.run_ts.cast("timestamp"))


class StoredRun(FeedRun):
    """A run for jobs that need the same tables several times: lines are parsed, and tables worked out, once.

    They are kept in a new folder under the checkpoint root.
    """

    def __init__(self, spark: SparkSession, root: str, run_ts: dt.datetime | None = None):
        super().__init__(spark, root, run_ts)
        self.store = TableStore(spark, run_folder(spark, "run"))

    def kept(self, name: str, df: DataFrame) -> DataFrame:
        return self.store.append(f"kept/{name}", df)

    @lru_cache(maxsize=None)
    def shredded(self, feed: str) -> DataFrame:
        w.add_lines(self.store, feed, self.landing.feed(feed), 1)
        return w.documents(self.store, feed)

    def raw(self, feed: str) -> DataFrame:
        return self.shredded(feed).select("raw_data", "source_file", "loaded_at")

    @lru_cache(maxsize=None)
    def valid(self, feed: str) -> DataFrame:
        """Valid documents, with their text only where it decides their order."""
        return staging.without_idle_texts(super().valid(feed), SPECS[feed].key)

    @lru_cache(maxsize=None)
    def staged(self, feed: str) -> DataFrame:
        return self.kept(f"staged_{feed}", super().staged(feed))

    @cached_property
    def member_history(self) -> DataFrame:
        return self.kept("member_history", history.snapshot_members(self.valid("patients")))

    @cached_property
    def providers(self) -> DataFrame:
        return self.kept("providers", w.provider_triples(self.shredded("claims")))

    def until(self, at: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Claims staging, member history and providers as the loads up to ``at`` left them."""
        claims, patients, documents = (
            df.filter(F.col("loaded_at") <= F.lit(at).cast("timestamp_ntz")) for df in (self.valid("claims"), self.valid("patients"), self.shredded("claims"))
        )
        return (
            self.kept("claims_before", staging.stage_documents(claims, SPECS["claims"])),
            self.kept("history_before", history.snapshot_members(patients)),
            self.kept("providers_before", w.provider_triples(documents)),
        )
