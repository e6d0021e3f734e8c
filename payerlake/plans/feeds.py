"""Field maps of the four feeds: which JSON path fills which staging column.

Each map lists the staging columns in table order; ``required`` are the keys a
document must carry to be staged rather than quarantined.
"""

from __future__ import annotations

from dataclasses import dataclass

from payerlake.operators.shred import RULE_TYPES, Field
from payerlake.sources.landed import FEEDS


@dataclass(frozen=True)
class FeedSpec:
    feed: str
    key: str
    required: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {f.name: RULE_TYPES[f.rule] for f in self.fields}

    @property
    def top_level_keys(self) -> set[str]:
        """First path segment of every field this feed's staging reads."""
        return {f.path[2:].split(".")[0].split("[")[0] for f in self.fields}


PATIENTS = FeedSpec(
    feed="patients",
    key="member_id",
    required=("member_id",),
    fields=(
        Field("member_id", "$.member_id"),
        Field("dob", "$.birthDate", "date"),
        Field("gender", "$.gender"),
        Field("state", "$.address[0].state"),
        Field("zip_code", "$.address[0].postalCode"),
        Field("plan_type", "$.enrollment.plan_type"),
        Field("enrollment_date", "$.enrollment.enrollment_date", "date"),
        Field("pcp_npi", "$.enrollment.pcp_npi"),
        Field("line_of_business", "$.enrollment.line_of_business"),
    ),
)

COVERAGE = FeedSpec(
    feed="coverage",
    key="member_id",
    required=("member_id",),
    fields=(
        Field("member_id", "$.member_id"),
        Field("subscriber_id", "$.subscriber_id"),
        Field("plan_id", "$.plan.plan_id"),
        Field("plan_name", "$.plan.plan_name"),
        Field("plan_type", "$.plan.plan_type"),
        Field("group_id", "$.plan.group_id"),
        Field("coverage_start", "$.period.start", "date"),
        Field("coverage_end", "$.period.end", "date"),
        Field("payor", "$.payor"),
        Field("line_of_business", "$.line_of_business"),
        Field("status", "$.status"),
    ),
)

CLAIMS = FeedSpec(
    feed="claims",
    key="claim_id",
    required=("claim_id", "member_id"),
    fields=(
        Field("claim_id", "$.claim_id"),
        Field("member_id", "$.member_id"),
        Field("service_date", "$.service_date", "date"),
        Field("status", "$.status"),
        Field("claim_type", "$.type"),
        Field("place_of_service", "$.place_of_service"),
        Field("primary_dx_code", "$.diagnosis[0].code"),
        Field("provider_npi", "$.provider.npi"),
        Field("billed_amount", "$.financials.billed_amount", "amount"),
        Field("allowed_amount", "$.financials.allowed_amount", "amount"),
        Field("paid_amount", "$.financials.paid_amount", "amount"),
        Field("member_liability", "$.financials.member_liability", "amount"),
        Field("requires_prior_auth", "$.requires_prior_auth", "flag"),
    ),
)

PRIOR_AUTH = FeedSpec(
    feed="prior_auth",
    key="pa_id",
    required=("pa_id", "member_id"),
    fields=(
        Field("pa_id", "$.pa_id"),
        Field("member_id", "$.member_id"),
        Field("requesting_npi", "$.requesting_npi"),
        Field("procedure_code", "$.procedure.code"),
        Field("diagnosis_code", "$.diagnosis_code"),
        Field("submitted_date", "$.submitted_date", "date"),
        Field("decision_date", "$.decision_date", "date"),
        Field("decision_days", "$.decision_days", "whole"),
        Field("status", "$.status"),
        Field("denial_reason", "$.denial_reason"),
        Field("appeal_outcome", "$.appeal_outcome"),
        Field("urgency", "$.urgency"),
    ),
)

# Notices that withdraw claims.
DELETIONS = FeedSpec(
    feed="claim_deletions",
    key="claim_id",
    required=("claim_id",),
    fields=(Field("claim_id", "$.claim_id"), Field("reason", "$.reason")),
)

# Prior-authorization columns a later document may change; the rest keep the
# values of the request as first received.
PA_DECISION_COLUMNS = ("member_id", "status", "decision_date", "decision_days", "denial_reason", "appeal_outcome")

SPECS = {s.feed: s for s in (PATIENTS, COVERAGE, CLAIMS, PRIOR_AUTH, DELETIONS)}

# Top-level document fields that no staging job reads but every feed may carry.
COMMON_KEYS = ("resourceType", "id", "meta", "name", "procedure")

# Names of the reject table of each feed.
REJECT_TABLES = {f: f"{f}_errors" for f in FEEDS}
