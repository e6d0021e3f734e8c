"""payerlake: health-plan data pipelines on Spark.

Landed NDJSON feeds (members, coverage, claims, prior authorizations) become
typed staging tables with quarantined rejects, a type-2 member history, a
claims star schema, prior-authorization metrics, data-quality checks, role
policies and operational reports. Every job is a DataFrame plan.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
