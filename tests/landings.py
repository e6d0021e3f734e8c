"""A small folder of landed tables, made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from payerlake.sources.landed import LANDED_SCHEMA, RUN_LOG_SCHEMA

FIRST, SECOND = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 5)


def claim(key: str, member: str, day: str, billed: float | None, paid: float, npi: str = "1", name: str = "North", codes: tuple[str, ...] = (), **more) -> str:
    money = {"billed_amount": billed, "allowed_amount": billed, "paid_amount": paid}
    return json.dumps({
        "claim_id": key, "member_id": member, "service_date": day, "status": "active", "provider": {"npi": npi, "name": name, "specialty": "S"},
        "diagnosis": [{"code": c, "display": c.lower()} for c in codes], "financials": money, **more,
    })


TABLES = {
    "patients": [('{"member_id": "m1", "gender": "male", "enrollment": {"line_of_business": "Medicare"}}', "p", FIRST), ('{"member_id": "m2", "x": 1}', "p", FIRST)],
    "coverage": [('{"member_id": "m1"}', "v", FIRST)],
    "claims": [
        (claim("c1", "m1", "2024-01-02", 100, 50, codes=("A", "B")), "c/1", FIRST),
        (claim("c2", "m1", "2024-01-02", 100, 60, codes=("A",)), "c/1", FIRST),
        (claim("c3", "m2", "2024-01-03", None, 10, name="South"), "c/1", FIRST),
        (claim("", "m2", "2024-01-03", 5, 1, npi="2"), "c/1", FIRST),
        (claim("c1", "m1", "2024-01-02", 100, 70, codes=("A", "B"), extra=True), "c/2", SECOND),
        (claim("c3", "m2", "2024-01-03", None, 10, name="South"), "c/2", SECOND),
    ],
    "prior_auth": [('{"pa_id": "a1", "member_id": "m1", "status": "approved", "decision_days": 4}', "a", FIRST)],
}


def land(spark, folder: str) -> str:
    for feed, lines in TABLES.items():
        spark.createDataFrame(lines, LANDED_SCHEMA).write.parquet(f"{folder}/raw_{feed}.parquet")
    log = [(7, FIRST, "BUILD_MARTS", None, 1, 0, "SUCCESS", None, "R", "W")]
    spark.createDataFrame(log, RUN_LOG_SCHEMA).write.parquet(f"{folder}/run_log.parquet")
    return folder
