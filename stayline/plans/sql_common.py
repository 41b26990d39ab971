"""DuckDB SQL fragments shared by the reference SQL of the jobs.

The reference SQL states, independently of the Spark code, what each job
returns; tests run it in DuckDB over the same tables (registered as views under
their table names) and compare. The clock date is 2024-10-01 and the snapshot
instant 2024-09-28 00:00:00, the settings of the landed export.
"""

# Remove outer white space.
def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _plan_norm(x: str) -> str:
    p = f"lower({_strip(x)})"
    return rf"""CASE
      WHEN {x} IS NULL OR {p} IN ('', 'nan', 'none') THEN 'Other'
      WHEN {p} IN ('coach', 'staff', 'vip staff') THEN 'Coach/Staff'
      WHEN contains({p}, 'unlimited') THEN 'Unlimited'
      WHEN contains({p}, 'vip') AND NOT contains({p}, 'coach') THEN 'Unlimited'
      WHEN contains({p}, '/month') OR contains({p}, 'classes / month') OR contains({p}, '5x')
        OR contains({p}, '6x') OR contains({p}, '8x') OR contains({p}, '12x')
        OR regexp_matches({p}, '\b\d+\s*x\b') THEN 'Limited'
      ELSE 'Other' END"""


def _standardize_plan(x: str) -> str:
    p = f"lower({_strip(x)})"
    return rf"""CASE
      WHEN {x} IS NULL OR {p} = '' THEN 'Other'
      WHEN contains({p}, 'coach') OR contains({p}, 'staff') OR contains({p}, 'owner') OR contains({p}, 'comp') THEN 'Coach/Staff'
      WHEN contains({p}, 'unlimited') THEN 'Unlimited'
      WHEN regexp_matches({p}, '\b\d+\s*(x|visit|visits|class|classes|session|sessions)\b') THEN 'Limited'
      ELSE 'Other' END"""


def _checkin_ts(x: str) -> str:
    t = _strip(x)
    return rf"""CASE
      WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}') THEN try_strptime({t}, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match({t}, '\d{{2}}/\d{{2}}/\d{{4}} \d{{2}}:\d{{2}}') THEN try_strptime({t}, '%m/%d/%Y %H:%M')
      WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d')
    END"""


def _roster_date(x: str) -> str:
    t = _strip(x)
    return rf"""CASE
      WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d')
      WHEN regexp_full_match({t}, '\d{{2}}/\d{{2}}/\d{{4}}') THEN try_strptime({t}, '%m/%d/%Y')
      WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')
    END"""


def clamp(x: str) -> str:
    return f"CASE WHEN CAST({x} AS DATE) > DATE '2024-10-01' THEN {x} - to_days(CAST(CAST({x} AS DATE) - DATE '2024-10-01' AS INTEGER)) ELSE {x} END"


MISSING = "('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN')"

# CTEs: attendance (clean log), roster (current record per member), asof_checkins,
# features (the 18-column snapshot) and training (labelled, staff removed).
ATTENDANCE_CTE = rf"""
parsed_checkins AS (
  SELECT member_id, class_type, source_file, ingested_at, {_checkin_ts('check_in_time')} AS ts
  FROM checkins
  WHERE member_id IS NOT NULL AND {_strip('member_id')} <> ''
),
attendance AS (
  SELECT member_id, {clamp('ts')} AS class_ts,
         CASE WHEN class_type IS NULL OR class_type IN {MISSING} THEN 'CrossFit' ELSE class_type END AS class_type,
         source_file, ingested_at
  FROM parsed_checkins WHERE ts IS NOT NULL
)"""

ROSTER_TYPED_CTE = rf"""
roster_typed AS (
  SELECT member_id, coalesce(lower(status), '') AS status, coalesce(first_name, '') AS first_name,
         coalesce(last_name, '') AS last_name, coalesce(plan, '') AS plan,
         {_roster_date('member_since')} AS member_since,
         {_roster_date('plan_cancel_date')} AS plan_cancel_date,
         {_roster_date('plan_end_date')} AS plan_end_date
  FROM members WHERE member_id IS NOT NULL AND {_strip('member_id')} <> ''
)"""

ROSTER_CTE = rf"""
{ROSTER_TYPED_CTE},
first_checkin AS (SELECT member_id, min(class_ts) AS first_checkin FROM attendance GROUP BY member_id),
roster_backfilled AS (
  SELECT r.member_id, r.status, r.first_name, r.last_name, r.plan, r.plan_cancel_date, r.plan_end_date,
         coalesce(r.member_since, f.first_checkin) AS member_since
  FROM roster_typed r LEFT JOIN first_checkin f USING (member_id)
),
roster AS (
  SELECT member_id, status, first_name, last_name, plan, {_plan_norm('plan')} AS plan_norm,
         plan_cancel_date, plan_end_date, member_since
  FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY plan_end_date DESC NULLS FIRST,
      plan_cancel_date DESC NULLS FIRST, member_since DESC NULLS FIRST, plan DESC, status DESC,
      first_name DESC, last_name DESC) AS rn
    FROM roster_backfilled
  ) WHERE rn = 1
)"""

ASOF_CTE = r"""
asof_checkins AS (
  SELECT member_id, class_ts, class_type FROM attendance WHERE class_ts <= TIMESTAMP '2024-09-28 00:00:00'
)"""

FEATURES_CTE = rf"""
member_activity AS (
  SELECT member_id, min(class_ts) AS first_seen, max(class_ts) AS last_checkin, count(*) AS lifetime_attend,
    count(*) FILTER (WHERE class_ts BETWEEN TIMESTAMP '2024-08-31 00:00:00' AND TIMESTAMP '2024-09-28 00:00:00') AS attend_recent_28,
    count(*) FILTER (WHERE class_ts BETWEEN TIMESTAMP '2024-07-06 00:00:00' AND TIMESTAMP '2024-08-30 00:00:00') AS attend_prior_29_84,
    count(*) FILTER (WHERE lower({_strip('class_type')}) = 'endurance') AS share_count
  FROM asof_checkins GROUP BY member_id
),
features AS (
  SELECT a.member_id, a.first_seen, a.last_checkin,
    CAST(floor(epoch(TIMESTAMP '2024-09-28 00:00:00' - a.first_seen) / 86400) AS BIGINT) AS tenure_days,
    CAST(floor(epoch(TIMESTAMP '2024-09-28 00:00:00' - a.last_checkin) / 86400) AS BIGINT) AS days_since_last_checkin,
    CAST(a.attend_recent_28 AS BIGINT) AS attend_recent_28, CAST(a.attend_prior_29_84 AS BIGINT) AS attend_prior_29_84,
    CAST(a.lifetime_attend AS BIGINT) AS lifetime_attend,
    a.share_count / a.lifetime_attend AS class_type_share_endurance,
    CASE WHEN floor(epoch(TIMESTAMP '2024-09-28 00:00:00' - a.first_seen) / 86400) < 90 THEN 'New (0-3mo)'
         WHEN floor(epoch(TIMESTAMP '2024-09-28 00:00:00' - a.first_seen) / 86400) < 180 THEN 'Early (3-6mo)'
         WHEN floor(epoch(TIMESTAMP '2024-09-28 00:00:00' - a.first_seen) / 86400) < 365 THEN 'Established (6-12mo)'
         ELSE 'Long-Term (12+mo)' END AS tenure_bucket,
    TIMESTAMP '2024-09-28 00:00:00' AS snapshot_as_of,
    coalesce(r.plan_norm, 'Other') AS plan_norm, r.status, r.plan_cancel_date, r.plan_end_date, r.member_since,
    coalesce(r.first_name, '') AS first_name, coalesce(r.last_name, '') AS last_name
  FROM member_activity a LEFT JOIN roster r USING (member_id)
)"""

TRAINING_CTE = r"""
training AS (
  SELECT *,
    CAST(CASE WHEN plan_cancel_date <= TIMESTAMP '2024-09-28 00:00:00' OR plan_end_date < TIMESTAMP '2024-09-28 00:00:00' THEN 1 ELSE 0 END AS BIGINT) AS churned,
    CASE WHEN plan_cancel_date <= TIMESTAMP '2024-09-28 00:00:00' OR plan_end_date < TIMESTAMP '2024-09-28 00:00:00'
         THEN coalesce(plan_cancel_date, plan_end_date) END AS churn_event_date,
    CASE WHEN plan_cancel_date <= TIMESTAMP '2024-09-28 00:00:00' OR plan_end_date < TIMESTAMP '2024-09-28 00:00:00'
         THEN 'membership' ELSE 'none' END AS churn_event_type
  FROM features WHERE lower(coalesce(plan_norm, '')) <> 'coach/staff'
)"""

SCORES_CTE = r"""
chosen_scores AS (
  SELECT member_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY scored_at DESC, model_version DESC) AS rn
    FROM risk_scores
  ) WHERE rn = 1 AND score IS NOT NULL
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


SNAPSHOT_CTES = (ATTENDANCE_CTE, ROSTER_CTE, ASOF_CTE, FEATURES_CTE)
plan_norm_sql = _plan_norm
standardize_plan_sql = _standardize_plan
strip_sql = _strip
checkin_ts_sql = _checkin_ts
roster_date_sql = _roster_date
