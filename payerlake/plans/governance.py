"""Governed reads: row policies by line of business and masked member columns.

The role is an argument. These views produce de-identified extracts; they
are not a security boundary for someone who can read the files.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlake.functions.masks import mask_dob, mask_zip
from payerlake.operators.access import restrict_rows
from payerlake.plans.store import TableStore

CLAIMS_WITH_MEMBERS = "extracts/_all_claims"

# Roles that see every row and unmasked columns.
PRIVILEGED_ROLES = ("DATA_ENGINEER", "SYSADMIN", "ACCOUNTADMIN")


def lob_rows(df: DataFrame, mapping: DataFrame, role: str) -> DataFrame:
    return restrict_rows(df, mapping, role, "line_of_business", PRIVILEGED_ROLES)


def governed_member_view(history: DataFrame, mapping: DataFrame, role: str) -> DataFrame:
    """Member history as ``role`` may see it: its lines only, birth date and ZIP masked."""
    if role in PRIVILEGED_ROLES:
        return history
    rows = lob_rows(history, mapping, role)
    return rows.withColumns({"dob": mask_dob(rows["dob"]), "zip_code": mask_zip(rows["zip_code"])}).select(*history.columns)


def governed_pa_metrics(mart: DataFrame, mapping: DataFrame, role: str) -> DataFrame:
    return lob_rows(mart, mapping, role)


def governed_fct_claims(fact: DataFrame, mapping: DataFrame, role: str) -> DataFrame:
    rows = lob_rows(fact, mapping, role)
    return rows.select("claim_id", "member_id", "line_of_business", "member_state", "service_date", "paid_amount")


def view_name(table: str, role: str) -> str:
    return f"{table}__{role.lower()}"


def register_view(df: DataFrame, table: str, role: str) -> str:
    """Expose ``df`` as a temporary view bound to ``role``; returns its name."""
    name = view_name(table, role)
    df.createOrReplaceTempView(name)
    return name


def publish_extracts(store: TableStore, fact: DataFrame, patients: DataFrame, mapping: DataFrame) -> DataFrame:
    """Write one claims extract per role in ``mapping``, in place of the role's earlier one.

    Each goes to its own table ``extracts/<role>``; a role that sees nothing
    gets an empty one. Returns all extracts with their ``role_name``.
    """
    version = max(store.versions(CLAIMS_WITH_MEMBERS), default=0) + 1
    members = patients.select("member_id", "dob", "zip_code")
    columns = ["claim_id", "member_id", "line_of_business", "service_date", "paid_amount", "dob", "zip_code"]
    store.write(CLAIMS_WITH_MEMBERS, fact.join(members, "member_id", "left").select(columns), version)
    claims = store.latest(CLAIMS_WITH_MEMBERS)
    extracts = []
    for role in [r[0] for r in mapping.select("role_name").filter("role_name IS NOT NULL").distinct().collect()]:
        name = f"extracts/{quote(role, safe='')}"
        store.write(name, governed_member_view(claims, mapping, role), max(store.versions(name), default=0) + 1)
        extracts.append(store.latest(name).select(F.lit(role).alias("role_name"), *columns))
    return reduce(DataFrame.unionByName, extracts)
