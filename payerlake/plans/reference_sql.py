"""Reference SQL (DuckDB dialect) for the deterministic jobs.

Each constant states what one job returns, computed directly from the landed
tables (registered as views ``raw_patients``, ``raw_coverage``,
``raw_claims``, ``raw_prior_auth``, ``run_log`` and ``role_lob_mapping``).
The SQL is written independently of the Spark plans (window ranking instead
of aggregation, exact line lists instead of fingerprints, integer rounding)
so that the two can check each other. Columns holding the run time are left
out of both sides when comparing.
"""

from __future__ import annotations


def _text(path: str, doc: str = "_doc") -> str:
    value = f"json_extract_string({doc}, '{path}')"
    return f"(CASE WHEN {value} IN ('', 'null', 'NULL') THEN NULL ELSE {value} END)"


def _date(path: str) -> str:
    text = _text(path)
    return f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({text}, '%Y-%m-%d')::DATE END)"


def _number(path: str, places: int, limit: str, target: str) -> str:
    rounded = f"round(TRY_CAST({_text(path)} AS DECIMAL(38,18)), {places})"
    return f"(CASE WHEN abs({rounded}) <= {limit} THEN {rounded}::{target} END)"


def _amount(path: str) -> str:
    return _number(path, 2, "9999999999.99", "DECIMAL(12,2)")


def _whole(path: str) -> str:
    return _number(path, 0, "99999", "DECIMAL(5,0)")


def _flag(path: str) -> str:
    return f"(CASE WHEN json_type(_doc, '{path}') = 'BOOLEAN' THEN json_extract_string(_doc, '{path}') = 'true' END)"


def _half_up(num: str, den: str, places: int, target: str) -> str:
    """num / den rounded half away from zero to ``places``; num and den are exact integers."""
    scale = 10**places
    n = f"(({num})::HUGEINT * {scale})"
    d = f"(({den})::HUGEINT)"
    return (
        f"(CASE WHEN {d} <> 0 THEN (sign({n}) * sign({d}) * "
        f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))))::DECIMAL(38,0) / {scale} END)::{target}"
    )


def _loaded(feed: str) -> str:
    """RAW rows of a feed after the load rules, as CTEs ending in ``{feed}_raw``."""
    t = f"raw_{feed}"
    return f"""
{feed}_lines AS (
  SELECT raw_data, source_file, landed_at,
         CASE WHEN json_valid(raw_data) THEN json_type(raw_data::JSON) = 'OBJECT' ELSE false END AS ok
  FROM {t}),
{feed}_taken_loads AS (SELECT landed_at FROM {feed}_lines GROUP BY landed_at HAVING bool_and(ok)),
{feed}_files AS (
  SELECT source_file, landed_at, list_sort(list(raw_data)) AS content
  FROM {feed}_lines WHERE landed_at IN (SELECT landed_at FROM {feed}_taken_loads)
  GROUP BY source_file, landed_at),
{feed}_first AS (SELECT source_file, content, min(landed_at) AS landed_at FROM {feed}_files GROUP BY source_file, content),
{feed}_raw AS MATERIALIZED (
  SELECT l.raw_data, l.source_file, l.landed_at AS loaded_at,
         CASE WHEN json_valid(l.raw_data) THEN l.raw_data END AS _doc
  FROM {feed}_lines l JOIN {feed}_first f ON l.source_file = f.source_file AND l.landed_at = f.landed_at)"""


_FIELDS = {
    "patients": [
        ("member_id", _text("$.member_id")),
        ("dob", _date("$.birthDate")),
        ("gender", _text("$.gender")),
        ("state", _text("$.address[0].state")),
        ("zip_code", _text("$.address[0].postalCode")),
        ("plan_type", _text("$.enrollment.plan_type")),
        ("enrollment_date", _date("$.enrollment.enrollment_date")),
        ("pcp_npi", _text("$.enrollment.pcp_npi")),
        ("line_of_business", _text("$.enrollment.line_of_business")),
    ],
    "coverage": [
        ("member_id", _text("$.member_id")),
        ("subscriber_id", _text("$.subscriber_id")),
        ("plan_id", _text("$.plan.plan_id")),
        ("plan_name", _text("$.plan.plan_name")),
        ("plan_type", _text("$.plan.plan_type")),
        ("group_id", _text("$.plan.group_id")),
        ("coverage_start", _date("$.period.start")),
        ("coverage_end", _date("$.period.end")),
        ("payor", _text("$.payor")),
        ("line_of_business", _text("$.line_of_business")),
        ("status", _text("$.status")),
    ],
    "claims": [
        ("claim_id", _text("$.claim_id")),
        ("member_id", _text("$.member_id")),
        ("service_date", _date("$.service_date")),
        ("status", _text("$.status")),
        ("claim_type", _text("$.type")),
        ("place_of_service", _text("$.place_of_service")),
        ("primary_dx_code", _text("$.diagnosis[0].code")),
        ("provider_npi", _text("$.provider.npi")),
        ("billed_amount", _amount("$.financials.billed_amount")),
        ("allowed_amount", _amount("$.financials.allowed_amount")),
        ("paid_amount", _amount("$.financials.paid_amount")),
        ("member_liability", _amount("$.financials.member_liability")),
        ("requires_prior_auth", _flag("$.requires_prior_auth")),
    ],
    "prior_auth": [
        ("pa_id", _text("$.pa_id")),
        ("member_id", _text("$.member_id")),
        ("requesting_npi", _text("$.requesting_npi")),
        ("procedure_code", _text("$.procedure.code")),
        ("diagnosis_code", _text("$.diagnosis_code")),
        ("submitted_date", _date("$.submitted_date")),
        ("decision_date", _date("$.decision_date")),
        ("decision_days", _whole("$.decision_days")),
        ("status", _text("$.status")),
        ("denial_reason", _text("$.denial_reason")),
        ("appeal_outcome", _text("$.appeal_outcome")),
        ("urgency", _text("$.urgency")),
    ],
}
_KEYS = {"patients": ("member_id",), "coverage": ("member_id",), "claims": ("claim_id", "member_id"), "prior_auth": ("pa_id", "member_id")}
_KEY = {"patients": "member_id", "coverage": "member_id", "claims": "claim_id", "prior_auth": "pa_id"}
_PA_DECISION = ("member_id", "status", "decision_date", "decision_days", "denial_reason", "appeal_outcome")


def _docs(feed: str) -> str:
    """``{feed}_docs``: typed fields and validity of every RAW document."""
    cols = ",\n         ".join(f"{expr} AS {name}" for name, expr in _FIELDS[feed])
    valid = " AND ".join(f"{k} IS NOT NULL" for k in _KEYS[feed])
    return f"""{_loaded(feed)},
{feed}_docs AS (
  SELECT raw_data, source_file, loaded_at,
         {cols}
  FROM {feed}_raw),
{feed}_valid AS (SELECT * FROM {feed}_docs WHERE {valid})"""


def _staged(feed: str) -> str:
    """``stage_{feed}``: one row per key, last document wins, first load kept."""
    key = _KEY[feed]
    names = [n for n, _ in _FIELDS[feed]]
    if feed != "prior_auth":
        cols = ", ".join(names)
        return f"""{_docs(feed)},
{feed}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY loaded_at DESC, source_file DESC, raw_data DESC) AS _rn,
         min(loaded_at) OVER (PARTITION BY {key}) AS _first
  FROM {feed}_valid),
stage_{feed} AS (SELECT {cols}, source_file, _first AS loaded_at FROM {feed}_ranked WHERE _rn = 1)"""
    last = ", ".join(f"l.{n}" if (n in _PA_DECISION or n == key) else f"f.{n}" for n in names)
    return f"""{_docs(feed)},
{feed}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY loaded_at DESC, source_file DESC, raw_data DESC) AS _rn_last,
         row_number() OVER (PARTITION BY {key} ORDER BY loaded_at ASC, source_file DESC, raw_data DESC) AS _rn_first
  FROM {feed}_valid),
stage_{feed} AS (
  SELECT {last}, l.source_file, f.loaded_at
  FROM {feed}_ranked l JOIN {feed}_ranked f ON l.{key} = f.{key} AND l._rn_last = 1 AND f._rn_first = 1)"""


_HISTORY = f"""{_staged("patients")},
pat_states AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id, loaded_at ORDER BY source_file DESC, raw_data DESC) AS _rn
    FROM patients_valid) WHERE _rn = 1),
pat_marked AS (
  SELECT *,
    row_number() OVER w AS _k,
    lag(plan_type) OVER w AS _p1, lag(state) OVER w AS _p2, lag(zip_code) OVER w AS _p3,
    lag(pcp_npi) OVER w AS _p4, lag(line_of_business) OVER w AS _p5
  FROM pat_states WINDOW w AS (PARTITION BY member_id ORDER BY loaded_at)),
pat_versions AS (
  SELECT * FROM pat_marked
  WHERE _k = 1 OR _p1 IS DISTINCT FROM plan_type OR _p2 IS DISTINCT FROM state OR _p3 IS DISTINCT FROM zip_code
     OR _p4 IS DISTINCT FROM pcp_npi OR _p5 IS DISTINCT FROM line_of_business),
member_history AS (
  SELECT member_id, dob, gender, state, zip_code, plan_type, enrollment_date, pcp_npi, line_of_business,
         md5(member_id || '|' || strftime(loaded_at, '%Y-%m-%d %H:%M:%S')) AS scd_id, loaded_at AS updated_at, loaded_at AS valid_from,
         lead(loaded_at) OVER (PARTITION BY member_id ORDER BY loaded_at) AS valid_to
  FROM pat_versions)"""

_PROVIDERS = """
dim_provider AS (
  SELECT DISTINCT * FROM (
    SELECT {npi} AS provider_npi, {name} AS provider_name, {spec} AS provider_specialty FROM claims_raw)
  WHERE provider_npi IS NOT NULL),
provider_pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_npi ORDER BY provider_name NULLS FIRST, provider_specialty NULLS FIRST) AS _rn
    FROM dim_provider) WHERE _rn = 1)""".format(
    npi=_text("$.provider.npi"), name=_text("$.provider.name"), spec=_text("$.provider.specialty")
)

_RATE = _half_up("(c.paid_amount * 100)::HUGEINT * 100", "(c.billed_amount * 100)::HUGEINT", 2, "DECIMAL(20,2)")

_FACT = f"""{_staged("claims")},
{_HISTORY},
{_PROVIDERS},
fct_claims AS (
  SELECT c.claim_id, c.member_id, c.provider_npi, c.service_date,
         CASE WHEN c.service_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' THEN c.service_date END AS date_key,
         m.plan_type AS member_plan_type, m.line_of_business, m.state AS member_state,
         p.provider_name, p.provider_specialty, c.status, c.claim_type, c.place_of_service, c.primary_dx_code,
         c.requires_prior_auth, c.billed_amount, c.allowed_amount, c.paid_amount, c.member_liability,
         c.allowed_amount - c.paid_amount AS contractual_adjustment,
         c.billed_amount - c.allowed_amount AS write_off_amount,
         CASE WHEN c.billed_amount > 0 THEN {_RATE} ELSE 0 END::DECIMAL(20,2) AS payment_rate_pct,
         c.source_file, c.loaded_at
  FROM stage_claims c
  LEFT JOIN (SELECT * FROM member_history WHERE valid_to IS NULL) m ON c.member_id = m.member_id
  LEFT JOIN provider_pick p ON c.provider_npi = p.provider_npi)"""


def _pct(n: str, total: str) -> str:
    return _half_up(f"({n}) * 100", total, 1, "DECIMAL(10,1)")


def _mean(values: str, cond: str) -> str:
    picked = f"CASE WHEN {cond} THEN {values} END"
    return _half_up(f"sum({picked})", f"count({picked})", 1, "DECIMAL(10,1)")


_PA_MART = f"""{_staged("patients")},
{_staged("prior_auth")},
pa_lob AS (
  SELECT p.*, coalesce(s.line_of_business, 'Unknown') AS lob
  FROM stage_prior_auth p LEFT JOIN stage_patients s ON p.member_id = s.member_id),
pa_reason AS (
  SELECT lob, denial_reason FROM (
    SELECT lob, denial_reason, row_number() OVER (PARTITION BY lob ORDER BY count(*) DESC, denial_reason ASC) AS _rn
    FROM pa_lob WHERE denial_reason IS NOT NULL GROUP BY lob, denial_reason) WHERE _rn = 1),
pa_mart AS (
  SELECT a.lob AS line_of_business, count(*) AS total_requests,
    count(*) FILTER (WHERE status = 'approved') AS approved_count,
    count(*) FILTER (WHERE status = 'denied') AS denied_count,
    count(*) FILTER (WHERE status = 'pending') AS pending_count,
    count(*) FILTER (WHERE status = 'appealed') AS appealed_count,
    {_pct("count(*) FILTER (WHERE status = 'approved')", "count(*)")} AS approval_rate_pct,
    {_pct("count(*) FILTER (WHERE status = 'denied')", "count(*)")} AS denial_rate_pct,
    {_mean("decision_days", "status IN ('approved', 'denied', 'appealed')")} AS avg_decision_days,
    {_mean("decision_days", "status = 'approved'")} AS avg_approved_days,
    {_mean("decision_days", "status = 'denied'")} AS avg_denied_days,
    count(*) FILTER (WHERE appeal_outcome = 'overturned') AS appeals_overturned,
    {_pct("count(*) FILTER (WHERE appeal_outcome = 'overturned')", "count(*) FILTER (WHERE status = 'appealed')")} AS appeal_overturn_rate_pct,
    count(*) FILTER (WHERE urgency = 'urgent') AS urgent_count,
    count(*) FILTER (WHERE urgency = 'emergent') AS emergent_count,
    count(*) FILTER (WHERE urgency = 'routine') AS routine_count,
    max(r.denial_reason) AS most_common_denial_reason,
    max(submitted_date) AS latest_submitted_date
  FROM pa_lob a LEFT JOIN pa_reason r ON a.lob = r.lob
  GROUP BY a.lob)"""

_ALL_LOADED = ",".join(_loaded(f) for f in ("patients", "coverage", "claims", "prior_auth"))

# RAW rows of all four feeds after the load rules.
LOAD_RAW_FEEDS = f"""WITH {_ALL_LOADED}
SELECT 'patients' AS feed, raw_data, source_file, loaded_at FROM patients_raw UNION ALL
SELECT 'coverage', raw_data, source_file, loaded_at FROM coverage_raw UNION ALL
SELECT 'claims', raw_data, source_file, loaded_at FROM claims_raw UNION ALL
SELECT 'prior_auth', raw_data, source_file, loaded_at FROM prior_auth_raw"""

STAGE_CLAIMS = f"WITH {_staged('claims')} SELECT * FROM stage_claims"
STAGE_PATIENTS = f"WITH {_staged('patients')} SELECT * FROM stage_patients"
STAGE_COVERAGE = f"WITH {_staged('coverage')} SELECT * FROM stage_coverage"
STAGE_PRIOR_AUTH = f"WITH {_staged('prior_auth')} SELECT * FROM stage_prior_auth"

# Claims staging rebuilt without upsert: one row per valid document.
REBUILD_STAGING = f"""WITH {_docs('claims')}
SELECT {', '.join(n for n, _ in _FIELDS['claims'])}, source_file, loaded_at FROM claims_valid"""

# Quarantined documents (without the run-time column).
DEAD_LETTER_ROWS = "WITH " + ",".join(_docs(f) for f in ("patients", "coverage", "claims", "prior_auth")) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feed, raw_data, source_file,
  'null ' || concat_ws(' and ', {', '.join(f"CASE WHEN {k} IS NULL THEN '{k}' END" for k in _KEYS[f])}) AS rejection_reason
FROM {f}_docs WHERE NOT ({' AND '.join(f'{k} IS NOT NULL' for k in _KEYS[f])})"""
    for f in ("patients", "coverage", "claims", "prior_auth")
)

SNAPSHOT_MEMBERS = f"WITH {_HISTORY} SELECT * FROM member_history"

BUILD_DIM_PROVIDER = f"WITH {_loaded('claims')},{_PROVIDERS} SELECT * FROM dim_provider"

BUILD_FCT_CLAIMS = f"WITH {_FACT} SELECT * FROM fct_claims"

BUILD_PA_METRICS_MART = f"WITH {_PA_MART} SELECT * FROM pa_mart"

PA_REPORT = f"""WITH {_PA_MART}
SELECT line_of_business, total_requests, approved_count, denied_count, pending_count, approval_rate_pct,
       denial_rate_pct, avg_decision_days, avg_approved_days, avg_denied_days, appeal_overturn_rate_pct,
       most_common_denial_reason
FROM pa_mart ORDER BY total_requests DESC, line_of_business"""

PA_KPIS = f"""WITH {_PA_MART}
SELECT sum(total_requests)::BIGINT AS total_requests, sum(approved_count)::BIGINT AS total_approved,
       sum(denied_count)::BIGINT AS total_denied,
       {_half_up("sum(avg_decision_days * 10)", "count(avg_decision_days) * 10", 1, "DECIMAL(10,1)")} AS avg_decision_days
FROM pa_mart"""

CLAIMS_BY_PLAN = f"""WITH {_FACT}
SELECT member_plan_type, count(*) AS total_claims, sum(billed_amount)::DECIMAL(22,2) AS total_billed,
       sum(paid_amount)::DECIMAL(22,2) AS total_paid,
       {_half_up("sum(payment_rate_pct * 100)", "count(payment_rate_pct) * 100", 1, "DECIMAL(10,1)")} AS avg_payment_rate_pct
FROM fct_claims WHERE member_plan_type IS NOT NULL GROUP BY member_plan_type
ORDER BY total_claims DESC, member_plan_type"""

CLAIMS_KPIS = f"""WITH {_FACT}
SELECT count(*) AS total_claims, sum(billed_amount)::DECIMAL(22,2) AS total_billed,
       sum(paid_amount)::DECIMAL(22,2) AS total_paid
FROM fct_claims WHERE member_plan_type IS NOT NULL"""

CLAIMS_MONTHLY_BY_LOB = f"""WITH {_FACT}
SELECT date_trunc('month', service_date)::DATE AS service_month, line_of_business, count(*) AS claim_count,
       count(DISTINCT member_id) AS members, sum(billed_amount)::DECIMAL(22,2) AS billed_total,
       sum(allowed_amount)::DECIMAL(22,2) AS allowed_total, sum(paid_amount)::DECIMAL(22,2) AS paid_total
FROM fct_claims GROUP BY ALL"""

CLAIMS_ROLLUP_LOB_TYPE = f"""WITH {_FACT}
SELECT 'lob_type' AS level, line_of_business, claim_type, count(*) AS claim_count, sum(paid_amount)::DECIMAL(22,2) AS paid_total
FROM fct_claims GROUP BY line_of_business, claim_type
UNION ALL
SELECT 'lob', line_of_business, NULL, count(*), sum(paid_amount)::DECIMAL(22,2) FROM fct_claims GROUP BY line_of_business
UNION ALL
SELECT 'total', NULL, NULL, count(*), sum(paid_amount)::DECIMAL(22,2) FROM fct_claims"""

MEMBER_UTILIZATION = f"""WITH {_FACT}
SELECT member_id, count(*) AS claim_count, sum(paid_amount)::DECIMAL(22,2) AS paid_total,
       count(DISTINCT provider_npi) AS providers, min(service_date) AS first_service_date,
       max(service_date) AS last_service_date
FROM fct_claims GROUP BY member_id"""

HIGH_COST_MEMBERS = f"""WITH {_FACT}
SELECT member_id, max(line_of_business) AS line_of_business, count(*) AS claim_count,
       sum(paid_amount)::DECIMAL(22,2) AS paid_total
FROM fct_claims WHERE year(service_date) = 2025 GROUP BY member_id HAVING sum(paid_amount) >= 50000.00"""

SPECIALTY_PAYMENT_SUMMARY = f"""WITH {_FACT}
SELECT provider_specialty, count(*) AS claim_count, sum(billed_amount)::DECIMAL(22,2) AS billed_total,
       sum(paid_amount)::DECIMAL(22,2) AS paid_total,
       CASE WHEN sum(billed_amount) > 0 THEN {_half_up("(sum(paid_amount) * 100)::HUGEINT * 100", "(sum(billed_amount) * 100)::HUGEINT", 2, "DECIMAL(20,2)")} END AS payment_rate_pct
FROM fct_claims GROUP BY provider_specialty"""

TOP_PROVIDERS_BY_PAID = f"""WITH {_FACT},
per_npi AS (
  SELECT provider_npi, coalesce(sum(paid_amount), 0)::DECIMAL(22,2) AS paid_total, count(*) AS claim_count,
         min(provider_name) AS provider_name
  FROM fct_claims WHERE provider_npi IS NOT NULL GROUP BY provider_npi)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY paid_total DESC, provider_npi)::INTEGER AS rank, provider_npi, provider_name,
         claim_count, paid_total FROM per_npi) WHERE rank <= 100"""

ORPHAN_CLAIMS = f"""WITH {_staged('claims')}, {_staged('patients')}
SELECT claim_id, member_id, service_date, paid_amount FROM stage_claims
WHERE member_id NOT IN (SELECT member_id FROM stage_patients)"""

COVERAGE_GAP_CLAIMS = f"""WITH {_staged('claims')}, {_staged('coverage')},
joined AS (
  SELECT c.claim_id, c.member_id, c.service_date, v.coverage_start, v.coverage_end, v.member_id AS _m
  FROM stage_claims c LEFT JOIN stage_coverage v ON c.member_id = v.member_id
  WHERE c.service_date IS NOT NULL)
SELECT claim_id, member_id, service_date, coverage_start, coverage_end,
  CASE WHEN _m IS NULL OR coverage_start IS NULL THEN 'no_coverage'
       WHEN service_date < coverage_start THEN 'before_start'
       WHEN coverage_end IS NOT NULL AND service_date > coverage_end THEN 'after_end' END AS gap_reason
FROM joined
WHERE _m IS NULL OR coverage_start IS NULL OR service_date < coverage_start
   OR (coverage_end IS NOT NULL AND service_date > coverage_end)"""

DQ_OVERPAYMENT = f"""WITH {_staged('claims')}
SELECT claim_id, billed_amount, paid_amount, paid_amount - billed_amount AS overpayment_amount
FROM stage_claims WHERE paid_amount > billed_amount"""

RECENT_RUNS = """SELECT log_id, step_name, source, rows_loaded, rows_rejected, status, run_ts
FROM run_log ORDER BY run_ts DESC NULLS LAST, log_id DESC LIMIT 10"""

RUN_HEALTH = f"""WITH r AS ({RECENT_RUNS})
SELECT count(*) AS runs, count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
       coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded, coalesce(sum(rows_rejected), 0)::BIGINT AS rows_rejected
FROM r"""

MEMBERS_AS_OF = f"""WITH {_HISTORY}
SELECT line_of_business, count(DISTINCT member_id) AS members FROM member_history
WHERE valid_from <= TIMESTAMP '2025-07-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2025-07-01 00:00:00' < valid_to)
GROUP BY line_of_business"""

LOB_MEMBERSHIP_MONTHLY = f"""WITH {_HISTORY},
months AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-04-01', INTERVAL 1 MONTH)) AS t)
SELECT t::DATE AS month_start, line_of_business, count(DISTINCT member_id) AS members
FROM months JOIN member_history ON valid_from <= t AND (valid_to IS NULL OR t < valid_to)
GROUP BY ALL"""

PA_MONTHLY_TREND = f"""WITH {_staged('prior_auth')}
SELECT date_trunc('month', submitted_date)::DATE AS submitted_month, count(*) AS total_requests,
  count(*) FILTER (WHERE status = 'approved') AS approved_count,
  count(*) FILTER (WHERE status = 'denied') AS denied_count,
  count(*) FILTER (WHERE status = 'pending') AS pending_count,
  count(*) FILTER (WHERE status = 'appealed') AS appealed_count,
  {_mean("decision_days", "status IN ('approved', 'denied', 'appealed')")} AS avg_decision_days
FROM stage_prior_auth GROUP BY ALL"""

PA_PENDING_AGING = f"""WITH {_staged('prior_auth')},
aged AS (SELECT pa_id, member_id, urgency, submitted_date, (DATE '2026-03-31' - submitted_date)::INTEGER AS age_days
         FROM stage_prior_auth WHERE status = 'pending')
SELECT *, CASE WHEN age_days IS NULL THEN NULL WHEN age_days <= 7 THEN '0-7' WHEN age_days <= 30 THEN '8-30'
               WHEN age_days <= 90 THEN '31-90' ELSE '>90' END AS age_bucket
FROM aged"""

PA_DENIALS_BY_PROCEDURE = f"""WITH {_staged('prior_auth')},
per_proc AS (SELECT procedure_code, count(*) AS n FROM stage_prior_auth GROUP BY procedure_code)
SELECT p.procedure_code, p.denial_reason, count(*) AS requests, {_pct("count(*)", "max(q.n)")} AS denial_share_pct
FROM stage_prior_auth p JOIN per_proc q ON p.procedure_code IS NOT DISTINCT FROM q.procedure_code
WHERE p.status IN ('denied', 'appealed') GROUP BY p.procedure_code, p.denial_reason"""

LATE_ARRIVAL_REPORT = f"""WITH {_docs('claims')},
lagged AS (SELECT service_date, (loaded_at::DATE - service_date) AS lag_days FROM claims_valid WHERE service_date IS NOT NULL)
SELECT date_trunc('month', service_date)::DATE AS service_month, count(*) AS documents,
       count(*) FILTER (WHERE lag_days > 30) AS late_documents,
       count(*) FILTER (WHERE lag_days > 180) AS very_late_documents, max(lag_days)::INTEGER AS max_lag_days
FROM lagged GROUP BY ALL"""

DISTINCT_SOURCE_FILES = "WITH " + _ALL_LOADED + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feed, source_file, count(DISTINCT loaded_at) AS loads, count(*) AS lines FROM {f}_raw GROUP BY source_file"
    for f in ("patients", "coverage", "claims", "prior_auth")
)

FAILED_LOAD_REPORT = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feed, landed_at, count(DISTINCT source_file) AS files, count(*) AS lines,
  count(*) FILTER (WHERE NOT CASE WHEN json_valid(raw_data) THEN json_type(raw_data::JSON) = 'OBJECT' ELSE false END) AS bad_lines
FROM raw_{f} GROUP BY landed_at
HAVING count(*) FILTER (WHERE NOT CASE WHEN json_valid(raw_data) THEN json_type(raw_data::JSON) = 'OBJECT' ELSE false END) > 0"""
    for f in ("patients", "coverage", "claims", "prior_auth")
)

SOURCE_FRESHNESS = "WITH " + _ALL_LOADED + ",\nlatest AS (" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feed, max(loaded_at) AS max_loaded_at FROM {f}_raw" for f in ("patients", "coverage", "claims", "prior_auth")
) + """)
SELECT feed, max_loaded_at, epoch_us(TIMESTAMP '2026-04-01 00:00:00' - max_loaded_at) / 3600000000.0 AS age_hours,
  CASE WHEN epoch_us(TIMESTAMP '2026-04-01 00:00:00' - max_loaded_at) <= 12 * 3600000000 THEN 'pass'
       WHEN epoch_us(TIMESTAMP '2026-04-01 00:00:00' - max_loaded_at) <= 24 * 3600000000 THEN 'warn' ELSE 'error' END AS status
FROM latest WHERE max_loaded_at IS NOT NULL"""

ROW_COUNT_REPORT = "WITH " + ",".join(_staged(f) for f in ("patients", "coverage", "claims", "prior_auth")) + "\n" + "\nUNION ALL\n".join(
    [f"SELECT 'raw.{f}' AS table_name, count(*) AS row_count FROM {f}_raw" for f in ("patients", "coverage", "claims", "prior_auth")]
    + [f"SELECT 'staging.stg_{f}', count(*) FROM stage_{f}" for f in ("patients", "coverage", "claims", "prior_auth")]
)

REJECT_COUNT_REPORT = "WITH " + ",".join(_docs(f) for f in ("patients", "coverage", "claims", "prior_auth")) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}_errors' AS table_name, count(*) AS rejected_count FROM {f}_docs WHERE NOT ({' AND '.join(f'{k} IS NOT NULL' for k in _KEYS[f])})"
    for f in ("patients", "coverage", "claims", "prior_auth")
)

LOAD_TOTALS = f"""WITH rc AS ({ROW_COUNT_REPORT}),
rj AS ({REJECT_COUNT_REPORT})
SELECT (SELECT sum(row_count) FROM rc WHERE table_name LIKE 'staging.%')::BIGINT AS rows_loaded,
       (SELECT sum(rejected_count) FROM rj)::BIGINT AS rows_rejected"""

_CHECKS = [
    ("not_null_stg_claims_claim_id", "SELECT count(*) FROM stage_claims WHERE claim_id IS NULL"),
    ("not_null_stg_claims_member_id", "SELECT count(*) FROM stage_claims WHERE member_id IS NULL"),
    ("not_null_stg_claims_billed_amount", "SELECT count(*) FROM stage_claims WHERE billed_amount IS NULL"),
    ("not_null_stg_patients_member_id", "SELECT count(*) FROM stage_patients WHERE member_id IS NULL"),
    ("not_null_stg_coverage_member_id", "SELECT count(*) FROM stage_coverage WHERE member_id IS NULL"),
    ("not_null_stg_coverage_coverage_start", "SELECT count(*) FROM stage_coverage WHERE coverage_start IS NULL"),
    ("not_null_stg_prior_auth_pa_id", "SELECT count(*) FROM stage_prior_auth WHERE pa_id IS NULL"),
    ("not_null_stg_prior_auth_member_id", "SELECT count(*) FROM stage_prior_auth WHERE member_id IS NULL"),
    ("unique_stg_claims_claim_id", "SELECT count(*) FROM (SELECT claim_id FROM stage_claims WHERE claim_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"),
    ("unique_stg_patients_member_id", "SELECT count(*) FROM (SELECT member_id FROM stage_patients WHERE member_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"),
    ("unique_stg_prior_auth_pa_id", "SELECT count(*) FROM (SELECT pa_id FROM stage_prior_auth WHERE pa_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"),
    ("accepted_values_stg_claims_status", "SELECT count(DISTINCT status) FROM stage_claims WHERE status NOT IN ('active', 'cancelled', 'entered-in-error')"),
    ("accepted_values_stg_patients_gender", "SELECT count(DISTINCT gender) FROM stage_patients WHERE gender NOT IN ('male', 'female', 'other', 'unknown')"),
    ("accepted_values_stg_prior_auth_status", "SELECT count(DISTINCT status) FROM stage_prior_auth WHERE status NOT IN ('approved', 'denied', 'pending', 'appealed')"),
    ("paid_not_exceed_billed", "SELECT count(*) FROM stage_claims WHERE paid_amount > billed_amount"),
]

RUN_QUALITY_TESTS = "WITH " + ",".join(_staged(f) for f in ("patients", "coverage", "claims", "prior_auth")) + ",\nc AS (" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, ({q})::BIGINT AS failures" for name, q in _CHECKS
) + ")\nSELECT check_name, failures, failures = 0 AS passed FROM c"

GOVERNED_PA_METRICS = f"""WITH {_PA_MART}
SELECT * FROM pa_mart WHERE line_of_business IN (SELECT line_of_business FROM role_lob_mapping
  WHERE role_name = 'CLAIMS_ANALYST' AND line_of_business IS NOT NULL)"""

GOVERNED_FCT_CLAIMS = f"""WITH {_FACT}
SELECT claim_id, member_id, line_of_business, member_state, service_date, paid_amount FROM fct_claims
WHERE line_of_business IN (SELECT line_of_business FROM role_lob_mapping
  WHERE role_name = 'COMMERCIAL_ANALYST' AND line_of_business IS NOT NULL)"""

GOVERNED_MEMBER_VIEW = f"""WITH {_HISTORY}
SELECT member_id, NULL::DATE AS dob, gender, state, left(zip_code, 3) || '**' AS zip_code, plan_type, enrollment_date,
       pcp_npi, line_of_business, scd_id, updated_at, valid_from, valid_to
FROM member_history
WHERE line_of_business IN (SELECT line_of_business FROM role_lob_mapping
  WHERE role_name = 'MEDICARE_ANALYST' AND line_of_business IS NOT NULL)"""

CLAIM_MEMBER_ASOF_JOIN = f"""WITH {_staged('claims')}, {_HISTORY},
v AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY valid_from) AS _k FROM member_history)
SELECT c.claim_id, c.member_id, c.service_date, v.plan_type AS member_plan_type, v.line_of_business,
       v.state AS member_state
FROM stage_claims c LEFT JOIN v ON c.member_id = v.member_id AND c.service_date IS NOT NULL
  AND (v._k = 1 OR v.valid_from <= c.service_date::TIMESTAMP)
  AND (v.valid_to IS NULL OR c.service_date::TIMESTAMP < v.valid_to)"""

PLAN_SWITCHES_BY_MONTH = f"""WITH {_HISTORY},
s AS (SELECT valid_from, plan_type, lag(plan_type) OVER w AS prev, row_number() OVER w AS k
      FROM member_history WINDOW w AS (PARTITION BY member_id ORDER BY valid_from))
SELECT date_trunc('month', valid_from)::DATE AS switch_month, prev AS from_plan_type, plan_type AS to_plan_type,
       count(*) AS switches
FROM s WHERE k > 1 AND prev IS DISTINCT FROM plan_type GROUP BY ALL"""

CLAIM_DIAGNOSIS_ROWS = f"""WITH {_loaded('claims')},
d AS (SELECT {_text('$.claim_id')} AS claim_id,
        CASE WHEN json_type(_doc, '$.diagnosis') = 'ARRAY' AND json_array_length(_doc, '$.diagnosis') > 0
             THEN json_extract(_doc, '$.diagnosis') END AS arr
      FROM claims_raw)
SELECT claim_id, NULL::INTEGER AS position, NULL AS diagnosis_code, NULL AS diagnosis_display FROM d WHERE arr IS NULL
UNION ALL
SELECT claim_id, (i - 1)::INTEGER AS position,
  {_text('$.code', 'arr->(i - 1)')} AS diagnosis_code, {_text('$.display', 'arr->(i - 1)')} AS diagnosis_display
FROM (SELECT claim_id, arr, unnest(range(1, json_array_length(arr)::BIGINT + 1)) AS i FROM d WHERE arr IS NOT NULL)"""

DQ_ACCEPTED_VALUES_VIOLATIONS = "WITH " + ",".join(_staged(f) for f in ("patients", "claims", "prior_auth")) + """
SELECT 'accepted_values_stg_claims_status' AS check_name, status AS value, count(*) AS n FROM stage_claims
WHERE status NOT IN ('active', 'cancelled', 'entered-in-error') GROUP BY status
UNION ALL
SELECT 'accepted_values_stg_patients_gender', gender, count(*) FROM stage_patients
WHERE gender NOT IN ('male', 'female', 'other', 'unknown') GROUP BY gender
UNION ALL
SELECT 'accepted_values_stg_prior_auth_status', status, count(*) FROM stage_prior_auth
WHERE status NOT IN ('approved', 'denied', 'pending', 'appealed') GROUP BY status"""

QUARANTINE_SUMMARY = "WITH " + ",".join(_docs(f) for f in ("patients", "coverage", "claims", "prior_auth")) + ",\nrj AS (" + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feed, source_file, loaded_at,
  'null ' || concat_ws(' and ', {', '.join(f"CASE WHEN {k} IS NULL THEN '{k}' END" for k in _KEYS[f])}) AS rejection_reason
FROM {f}_docs WHERE NOT ({' AND '.join(f'{k} IS NOT NULL' for k in _KEYS[f])})"""
    for f in ("patients", "coverage", "claims", "prior_auth")
) + """)
SELECT feed, rejection_reason, count(*) AS documents, count(DISTINCT source_file) AS files,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM rj GROUP BY ALL"""

_SPANS = f"""{_docs("coverage")},
ranges AS (
  SELECT *, CASE WHEN coverage_end < DATE '9999-12-31' THEN coverage_end + 1 ELSE DATE '9999-12-31' END AS _stop
  FROM coverage_valid WHERE coverage_start <= coalesce(coverage_end, DATE '9999-12-31')),
edges AS (SELECT member_id, coverage_start AS d FROM ranges UNION SELECT member_id, _stop FROM ranges),
parts AS (SELECT member_id, d, lead(d) OVER (PARTITION BY member_id ORDER BY d) AS _next FROM edges),
decided AS (
  SELECT p.member_id, p.d, p._next, r.plan_type, r.line_of_business, lower(trim(r.status)) = 'active' AS enrolled
  FROM parts p JOIN ranges r ON p.member_id = r.member_id AND r.coverage_start <= p.d AND p.d < r._stop
  QUALIFY row_number() OVER (PARTITION BY p.member_id, p.d ORDER BY r.loaded_at DESC, r.source_file DESC, r.raw_data DESC) = 1),
marked AS (
  SELECT *, CASE WHEN lag(_next) OVER w = d AND lag(plan_type) OVER w IS NOT DISTINCT FROM plan_type
                  AND lag(line_of_business) OVER w IS NOT DISTINCT FROM line_of_business THEN 0 ELSE 1 END AS _new
  FROM decided WHERE enrolled WINDOW w AS (PARTITION BY member_id ORDER BY d)),
runs AS (SELECT *, sum(_new) OVER (PARTITION BY member_id ORDER BY d) AS _run FROM marked),
spans AS (
  SELECT member_id, min(d) AS span_start, CASE WHEN max(_next) < DATE '9999-12-31' THEN max(_next) - 1 END AS span_end,
         any_value(plan_type) AS plan_type, any_value(line_of_business) AS line_of_business
  FROM runs GROUP BY member_id, _run)"""

BUILD_ENROLLMENT_SPANS = f"WITH {_SPANS} SELECT * FROM spans"

COST_PER_MEMBER_MONTH = f"""WITH {_SPANS}, {_staged("claims")},
months AS (SELECT unnest(range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS m),
enrolled AS (
  SELECT m, line_of_business AS lob, count(*) AS n FROM months JOIN spans ON span_start <= m AND m <= coalesce(span_end, DATE '9999-12-31') GROUP BY ALL),
costs AS (
  SELECT date_trunc('month', c.service_date)::DATE AS m, s.line_of_business AS lob, count(*) AS n, sum(coalesce(c.paid_amount, 0)) AS paid
  FROM stage_claims c LEFT JOIN spans s
    ON c.member_id = s.member_id AND c.service_date BETWEEN s.span_start AND coalesce(s.span_end, DATE '9999-12-31')
  WHERE c.service_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' GROUP BY ALL),
totals AS (
  SELECT coalesce(e.m, c.m) AS month_start, coalesce(e.lob, c.lob) AS line_of_business, coalesce(e.n, 0) AS member_months,
         coalesce(c.n, 0) AS claim_count, coalesce(c.paid, 0)::DECIMAL(22,2) AS paid_total
  FROM enrolled e FULL JOIN costs c ON e.m = c.m AND e.lob IS NOT DISTINCT FROM c.lob)
SELECT *, {_half_up("paid_total * 100", "member_months * 100", 2, "DECIMAL(22,2)")} AS paid_per_member_month FROM totals"""

DAILY_CLAIMS_CALENDAR = f"""WITH {_staged("claims")},
days AS (SELECT (DATE '2024-01-01' + i::INTEGER) AS d FROM range(731) t(i))
SELECT d AS date_day, year(d) AS year, month(d) AS month_num, strftime(d, '%b') AS month_name, quarter(d) AS quarter_num, 'Q' || quarter(d) AS quarter,
       dayofweek(d) + 1 AS day_of_week_num, strftime(d, '%a') AS day_name, day(d) AS day_of_month, dayofyear(d) AS day_of_year, weekofyear(d) AS week_of_year,
       dayofweek(d) IN (0, 6) AS is_weekend, dayofweek(d) NOT IN (0, 6) AS is_weekday, year(d) * 100 + month(d) AS year_month_key,
       date_trunc('month', d)::DATE AS first_day_of_month, date_trunc('quarter', d)::DATE AS first_day_of_quarter,
       count(c.claim_id) AS claim_count, coalesce(sum(c.paid_amount), 0) AS paid_total
FROM days LEFT JOIN stage_claims c ON c.service_date = d GROUP BY d"""

MATCH_CLAIM_AUTHORIZATIONS = f"""WITH {_staged("claims")}, {_staged("prior_auth")},
asked AS (
  SELECT c.claim_id, c.member_id, c.service_date, c.paid_amount, json_extract_string(c.raw_data, '$.procedure[*].code') AS codes
  FROM claims_ranked c WHERE c._rn = 1 AND c.requires_prior_auth)
SELECT a.claim_id, a.member_id, a.service_date, a.paid_amount,
       CASE WHEN p.pa_id IS NULL THEN 'none' WHEN coalesce(list_contains(a.codes, p.procedure_code), false) THEN 'same procedure' ELSE 'other procedure' END AS "authorization",
       p.pa_id, p.decision_date, a.service_date - p.decision_date AS days_since_decision
FROM asked a LEFT JOIN stage_prior_auth p
  ON p.member_id = a.member_id AND p.decision_date <= a.service_date
 AND (p.status = 'approved' OR (p.status = 'appealed' AND p.appeal_outcome = 'overturned'))
QUALIFY row_number() OVER (
  PARTITION BY a.claim_id ORDER BY coalesce(list_contains(a.codes, p.procedure_code), false) DESC, p.decision_date DESC, p.pa_id) = 1"""

ESTIMATE_FINAL_PAID = f"""WITH {_docs("claims")},
bounds AS (SELECT date_trunc('month', min(loaded_at))::DATE AS f, date_trunc('month', max(loaded_at))::DATE AS l FROM claims_raw),
months AS (SELECT unnest(range(f, l + INTERVAL 1 DAY, INTERVAL 1 MONTH))::DATE AS m FROM bounds),
known AS (
  SELECT m, date_trunc('month', service_date)::DATE AS s, coalesce(paid_amount, 0) AS paid
  FROM months JOIN claims_valid ON loaded_at < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, claim_id ORDER BY loaded_at DESC, source_file DESC, raw_data DESC) = 1),
triangle AS (SELECT s, m, datediff('month', s, m) AS age, sum(paid) AS c FROM known WHERE s IS NOT NULL GROUP BY ALL),
growth AS (
  SELECT d, sum(c) FILTER (age = d AND m < l) AS base, coalesce(sum(c) FILTER (age = d + 1 AND m > f), 0) AS grown
  FROM triangle, bounds, range(600) t(d) GROUP BY d)
SELECT s AS service_month, c::DECIMAL(22,2) AS paid_to_date, factor AS completion_factor, c::DOUBLE * factor AS estimated_paid
FROM (SELECT t.s, t.c, (SELECT coalesce(product(grown::DOUBLE / base::DOUBLE), 1.0) FROM growth WHERE base > 0 AND d >= t.age) AS factor
      FROM triangle t, bounds WHERE t.m = l AND t.age >= 0)"""

EXPORT_MEMBER_RECORDS = f"""WITH {_staged("patients")}, {_staged("coverage")}, {_staged("claims")}, {_staged("prior_auth")},
held AS (
  SELECT member_id, 1 AS kind, '' AS k, raw_data FROM patients_ranked WHERE _rn = 1 UNION ALL
  SELECT member_id, 2, '', raw_data FROM coverage_ranked WHERE _rn = 1 UNION ALL
  SELECT member_id, 3, claim_id, raw_data FROM claims_ranked WHERE _rn = 1 UNION ALL
  SELECT member_id, 4, pa_id, raw_data FROM prior_auth_ranked WHERE _rn_last = 1)
SELECT member_id, max(raw_data) FILTER (kind = 1) AS patient, max(raw_data) FILTER (kind = 2) AS coverage,
       coalesce(list(raw_data ORDER BY k) FILTER (kind = 3), []) AS claims, coalesce(list(raw_data ORDER BY k) FILTER (kind = 4), []) AS prior_auths
FROM held GROUP BY member_id"""

_CLAIM_VALUES = [n for n, _ in _FIELDS["claims"] if n != "claim_id"]
CDC_PROPAGATE = f"""WITH {_staged("claims")},
earlier AS (
  SELECT * FROM claims_valid WHERE loaded_at <= TIMESTAMP '2025-07-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at DESC, source_file DESC, raw_data DESC) = 1)
SELECT a.claim_id, CASE WHEN b.claim_id IS NULL THEN 'insert' ELSE 'update' END AS change_type, a.status, a.service_date, a.billed_amount, a.paid_amount
FROM stage_claims a LEFT JOIN earlier b ON a.claim_id = b.claim_id
WHERE b.claim_id IS NULL OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _CLAIM_VALUES)}"""

# Jobs with a reference statement here, by job name.
REFERENCE_SQL = {
    "load_raw_feeds": LOAD_RAW_FEEDS,
    "stage_claims": STAGE_CLAIMS,
    "stage_patients": STAGE_PATIENTS,
    "stage_coverage": STAGE_COVERAGE,
    "stage_prior_auth": STAGE_PRIOR_AUTH,
    "rebuild_staging": REBUILD_STAGING,
    "build_dim_provider": BUILD_DIM_PROVIDER,
    "build_fct_claims": BUILD_FCT_CLAIMS,
    "pa_report": PA_REPORT,
    "pa_kpis": PA_KPIS,
    "claims_by_plan": CLAIMS_BY_PLAN,
    "claims_kpis": CLAIMS_KPIS,
    "claims_monthly_by_lob": CLAIMS_MONTHLY_BY_LOB,
    "claims_rollup_lob_type": CLAIMS_ROLLUP_LOB_TYPE,
    "member_utilization": MEMBER_UTILIZATION,
    "high_cost_members": HIGH_COST_MEMBERS,
    "specialty_payment_summary": SPECIALTY_PAYMENT_SUMMARY,
    "top_providers_by_paid": TOP_PROVIDERS_BY_PAID,
    "orphan_claims": ORPHAN_CLAIMS,
    "coverage_gap_claims": COVERAGE_GAP_CLAIMS,
    "dq_overpayment": DQ_OVERPAYMENT,
    "recent_runs": RECENT_RUNS,
    "run_health": RUN_HEALTH,
    "members_as_of": MEMBERS_AS_OF,
    "lob_membership_monthly": LOB_MEMBERSHIP_MONTHLY,
    "pa_monthly_trend": PA_MONTHLY_TREND,
    "pa_pending_aging": PA_PENDING_AGING,
    "pa_denials_by_procedure": PA_DENIALS_BY_PROCEDURE,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "distinct_source_files": DISTINCT_SOURCE_FILES,
    "failed_load_report": FAILED_LOAD_REPORT,
    "source_freshness": SOURCE_FRESHNESS,
    "row_count_report": ROW_COUNT_REPORT,
    "reject_count_report": REJECT_COUNT_REPORT,
    "load_totals": LOAD_TOTALS,
    "snapshot_members": SNAPSHOT_MEMBERS,
    "governed_member_view": GOVERNED_MEMBER_VIEW,
    "run_quality_tests": RUN_QUALITY_TESTS,
    "governed_fct_claims": GOVERNED_FCT_CLAIMS,
    "claim_member_asof_join": CLAIM_MEMBER_ASOF_JOIN,
    "plan_switches_by_month": PLAN_SWITCHES_BY_MONTH,
    "claim_diagnosis_rows": CLAIM_DIAGNOSIS_ROWS,
    "dq_accepted_values_violations": DQ_ACCEPTED_VALUES_VIOLATIONS,
    "quarantine_summary": QUARANTINE_SUMMARY,
    "build_enrollment_spans": BUILD_ENROLLMENT_SPANS,
    "cost_per_member_month": COST_PER_MEMBER_MONTH,
    "daily_claims_calendar": DAILY_CLAIMS_CALENDAR,
    "match_claim_authorizations": MATCH_CLAIM_AUTHORIZATIONS,
    "estimate_final_paid": ESTIMATE_FINAL_PAID,
    "export_member_records": EXPORT_MEMBER_RECORDS,
    "cdc_propagate": CDC_PROPAGATE,
}

# Statements whose output includes the run time; compared without those columns.
WITH_RUN_TIME = {
    "build_pa_metrics_mart": (f"WITH {_PA_MART} SELECT * FROM pa_mart", ["mart_refreshed_at"]),
    "dead_letter_rows": (DEAD_LETTER_ROWS, ["rejected_at"]),
    "governed_pa_metrics": (GOVERNED_PA_METRICS, ["mart_refreshed_at"]),
}
