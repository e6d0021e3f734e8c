"""Staging and totals kept by changes equal those worked out from all documents, however loads arrive."""

from __future__ import annotations

import datetime as dt
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from compare import multiset
from pyspark.sql import functions as F

from payerlake.plans import marts, staging, warehouse
from payerlake.plans import running_totals as totals
from payerlake.plans.feeds import SPECS
from payerlake.plans.store import TableStore
from payerlake.sources.landed import LANDED_SCHEMA

WEEK = [dt.datetime(2024, 1, day) for day in (1, 8, 15)]


def loads(seed: int) -> dict[str, list[list[tuple]]]:
    """Lines of three weekly loads for each feed, made up for the test; the second load of claims can't be parsed."""
    rng = random.Random(seed)

    def request() -> dict:
        return {
            "pa_id": f"p{rng.randrange(12)}", "member_id": f"m{rng.randrange(5)}", "status": rng.choice(["approved", "denied", "pending", "appealed", None]),
            "decision_days": rng.choice([None, 1, 2, 7]), "urgency": rng.choice(["urgent", "routine", "Urgent", None]), "denial_reason": rng.choice(["b", "a", None]),
            "appeal_outcome": rng.choice(["overturned", None]), "submitted_date": rng.choice(["2024-01-02", "2023-12-31", None]),
        }

    def claim() -> dict:
        money = {"billed_amount": rng.choice([None, 10.5, 3]), "paid_amount": rng.choice([None, None, 2.25])}
        return {"claim_id": f"c{rng.randrange(12)}", "member_id": "m1", "service_date": rng.choice(["2024-01-02", "2024-02-03", "2024-02-29", None]), "financials": money}

    found = {feed: [[(json.dumps(make()), f"{feed}{i % 2}", week) for i in range(9)] for week in WEEK] for feed, make in (("prior_auth", request), ("claims", claim))}
    found["claims"][1].append(('{"claim_id": ', "claims0", WEEK[1]))
    return found


def landed(spark, lines: list[tuple], path: str):
    columns = [pa.array(column, kind) for column, kind in zip(zip(*lines), (pa.string(), pa.string(), pa.timestamp("us")))]
    pq.write_table(pa.table(columns, names=["raw_data", "source_file", "landed_at"]), path)
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def lines_of_business(spark, version: int):
    """Members, of whom one changes its line of business and one disappears."""
    return spark.sql(f"""
        SELECT * FROM VALUES (1, 'm0', 'Medicare'), (1, 'm1', IF({version} < 2, 'Medicaid', 'Medicare')), (1, 'm2', NULL), (3 - {version}, 'm3', 'Medicaid')
        AS t(batches_left, member_id, line_of_business) WHERE batches_left > 0""").drop("batches_left")


def cut(parts: list[list[tuple]]) -> list[list[tuple]]:
    """The same lines, dealt over batches so that each holds some of every load."""
    lines = [line for part in parts for line in part]
    return [lines[i::3] for i in range(3)]


@pytest.mark.parametrize("arrange", [list, cut], ids=["in order", "cut"])
def test_totals_equal_full_counts(spark, tmp_path, monkeypatch, arrange):
    store, found, reads = TableStore(spark, str(tmp_path)), {feed: arrange(parts) for feed, parts in loads(5).items()}, []
    documents = warehouse.documents

    def noted(store, feed, files=None, since=None):
        reads.append(since)
        return documents(store, feed, files, since)

    for version in (1, 2, 2, 3):  # the second batch is repeated
        for feed, parts in found.items():
            warehouse.add_lines(store, feed, landed(spark, parts[version - 1], f"{tmp_path}/{feed}{version}.parquet"), version)
            with monkeypatch.context() as patched:
                patched.setattr(warehouse, "documents", noted)
                warehouse.update_staging(store, feed, version)
        totals.update_monthly_totals(store, version)
        totals.update_pa_counts(store, version, lines_of_business(spark, version))
    if arrange is list:
        assert reads == [None, None, 2, 2, 2, 2, 3, 3]  # later batches read their own lines only

    full = {f: staging.stage_documents(staging.valid_documents(warehouse.documents(store, f)), SPECS[f]) for f in found}
    for feed, rows in full.items():
        assert multiset(warehouse.staged(store, feed).select(rows.columns).collect()) == multiset(rows.collect())
    months = full["claims"].groupBy(F.trunc("service_date", "MM")).agg(F.count("*"), F.sum("billed_amount"), F.sum("paid_amount"))
    assert multiset(totals.monthly_totals(store).collect()) == multiset(months.collect())
    mart, kept = marts.pa_metrics_mart(full["prior_auth"], lines_of_business(spark, 3)), totals.pa_metrics_mart(store)
    assert dict(kept.dtypes) == dict(mart.dtypes)
    assert multiset(kept.drop("mart_refreshed_at").collect()) == multiset(mart.drop("mart_refreshed_at").collect())
