"""Jobs that rebuild feature and labelled snapshots for many month ends at once.

The backfill is resumable: dates are built in batches, and each batch is one commit
to the store, so it lands whole or not at all. A restart builds only the dates that
no commit from the same inputs covers; asking for specific dates rebuilds exactly those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import BACKFILL_FIRST_MONTH, BACKFILL_LAST_MONTH, EXPORT_CONFIG, ChurnConfig, month_ends
from ..operators import backfill as ops
from ..operators import labels as label_ops
from ..operators.cleaning import current_roster, first_checkins
from ..operators.features import FEATURE_COLUMNS
from ..sources.store import SnapshotStore, date_text, inputs_tag, own_copy, path_exists
from ..sources.tables import read_members
from .common import member_activity
from .sql_common import ATTENDANCE_CTE, ROSTER_CTE, strip_sql, with_ctes

BACKFILL_KIND = "features_backfill"
STACKED_KIND = "training_backfill"
DATES_PER_BATCH = 8

STACKED_COLUMNS = (
    "snapshot_as_of",
    "member_id",
    "days_since_last_checkin",
    "attend_recent_28",
    "attend_prior_29_84",
    "lifetime_attend",
    "tenure_days",
    "tenure_bucket",
    "plan_norm",
    "churned",
    "churn_event_date",
    "churn_event_type",
)


def backfill_dates() -> list[dt.datetime]:
    return month_ends(BACKFILL_FIRST_MONTH, BACKFILL_LAST_MONTH)


def build_feature_backfill(
    spark: SparkSession,
    data_dir: str,
    dates: list[dt.datetime] | None = None,
    config: ChurnConfig = EXPORT_CONFIG,
    rebuild: bool = False,
    batch: int = DATES_PER_BATCH,
) -> list[dt.datetime]:
    """Write feature snapshots for ``dates`` (default: every backfill month end),
    skipping dates already complete unless ``rebuild``. Returns the dates built."""
    store = SnapshotStore.for_source(spark, data_dir)
    wanted = sorted(dates or backfill_dates())
    tag = inputs_tag(spark, data_dir, config)
    done = set() if rebuild else {date for date, version in store.versions(BACKFILL_KIND).items() if version.inputs == tag}
    pending = [d for d in wanted if date_text(d) not in done]
    if not pending:
        return []
    # The log is read once for all dates; every batch starts from these few rows per member.
    activity = member_activity(spark, data_dir, config, others=pending)
    roster = None
    if path_exists(spark, f"{data_dir}/members.parquet"):
        roster = own_copy(current_roster(read_members(spark, data_dir), None, first_checkins(activity, "min_ts")))
    for start in range(0, len(pending), batch):
        chunk = pending[start : start + batch]
        rows = ops.multi_snapshot_features(activity.repartition("member_id"), roster, chunk, config)
        store.write_dates(BACKFILL_KIND, rows.hint("rebalance", F.col("snapshot_as_of")), F.col("snapshot_as_of"), chunk, tag)
    return pending


def backfill_feature_snapshots(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Feature snapshots for every month end from January 2022 to August 2024."""
    build_feature_backfill(spark, data_dir, config=config)
    store = SnapshotStore.for_source(spark, data_dir)
    return store.read(BACKFILL_KIND, dates=[date_text(d) for d in backfill_dates()]).select(*FEATURE_COLUMNS)


BACKFILL_FEATURE_SNAPSHOTS_SQL = with_ctes(ATTENDANCE_CTE, ROSTER_CTE, f"""
snapshots AS (
  SELECT CAST(last_day(m) AS TIMESTAMP) AS a FROM range(DATE '2022-01-01', DATE '2024-09-01', INTERVAL 1 MONTH) t(m)
),
per_snapshot AS (
  SELECT s.a, c.member_id, min(c.class_ts) AS first_seen, max(c.class_ts) AS last_checkin, count(*) AS lifetime_attend,
    count(*) FILTER (WHERE c.class_ts >= s.a - INTERVAL 28 DAY) AS attend_recent_28,
    count(*) FILTER (WHERE c.class_ts BETWEEN s.a - INTERVAL 84 DAY AND s.a - INTERVAL 29 DAY) AS attend_prior_29_84,
    count(*) FILTER (WHERE lower({strip_sql('c.class_type')}) = 'endurance') AS share_count
  FROM snapshots s JOIN attendance c ON c.class_ts <= s.a
  GROUP BY s.a, c.member_id
),
features AS (
  SELECT p.member_id, p.first_seen, p.last_checkin,
    CAST(floor(epoch(p.a - p.first_seen) / 86400) AS BIGINT) AS tenure_days,
    CAST(floor(epoch(p.a - p.last_checkin) / 86400) AS BIGINT) AS days_since_last_checkin,
    CAST(p.attend_recent_28 AS BIGINT) AS attend_recent_28, CAST(p.attend_prior_29_84 AS BIGINT) AS attend_prior_29_84,
    CAST(p.lifetime_attend AS BIGINT) AS lifetime_attend, p.share_count / p.lifetime_attend AS class_type_share_endurance,
    CASE WHEN floor(epoch(p.a - p.first_seen) / 86400) < 90 THEN 'New (0-3mo)'
         WHEN floor(epoch(p.a - p.first_seen) / 86400) < 180 THEN 'Early (3-6mo)'
         WHEN floor(epoch(p.a - p.first_seen) / 86400) < 365 THEN 'Established (6-12mo)'
         ELSE 'Long-Term (12+mo)' END AS tenure_bucket,
    p.a AS snapshot_as_of,
    coalesce(r.plan_norm, 'Other') AS plan_norm, r.status, r.plan_cancel_date, r.plan_end_date, r.member_since,
    coalesce(r.first_name, '') AS first_name, coalesce(r.last_name, '') AS last_name
  FROM per_snapshot p LEFT JOIN roster r USING (member_id)
)""") + "\nSELECT * FROM features"


def stacked_training_snapshots(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Each backfilled snapshot labelled against its own date, staff removed,
    written into its own snapshot partition."""
    features = backfill_feature_snapshots(spark, data_dir, config)
    labelled = label_ops.training_frame(label_ops.label_features(features)).select(*STACKED_COLUMNS)
    store = SnapshotStore.for_source(spark, data_dir)
    store.write_dates(STACKED_KIND, labelled, F.col("snapshot_as_of"), backfill_dates())
    return store.read(STACKED_KIND, dates=[date_text(d) for d in backfill_dates()]).select(*STACKED_COLUMNS)


_STACKED = BACKFILL_FEATURE_SNAPSHOTS_SQL.rsplit("\nSELECT * FROM features", 1)[0] + """,
stacked AS (
  SELECT snapshot_as_of, member_id, days_since_last_checkin, attend_recent_28, attend_prior_29_84, lifetime_attend,
    tenure_days, tenure_bucket, plan_norm,
    CAST(CASE WHEN plan_cancel_date <= snapshot_as_of OR plan_end_date < snapshot_as_of THEN 1 ELSE 0 END AS BIGINT) AS churned,
    CASE WHEN plan_cancel_date <= snapshot_as_of OR plan_end_date < snapshot_as_of THEN coalesce(plan_cancel_date, plan_end_date) END AS churn_event_date,
    CASE WHEN plan_cancel_date <= snapshot_as_of OR plan_end_date < snapshot_as_of THEN 'membership' ELSE 'none' END AS churn_event_type
  FROM features WHERE lower(coalesce(plan_norm, '')) <> 'coach/staff'
)"""

STACKED_TRAINING_SNAPSHOTS_SQL = _STACKED + "\nSELECT * FROM stacked"


def snapshot_summary(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return label_ops.snapshot_summary(stacked_training_snapshots(spark, data_dir, config))


SNAPSHOT_SUMMARY_SQL = _STACKED + """,
per AS (SELECT snapshot_as_of, count(*) AS n FROM stacked GROUP BY 1)
SELECT CAST(count(*) AS BIGINT) AS snapshots, CAST(coalesce(min(n), 0) AS BIGINT) AS min_members,
  CAST(coalesce(floor(median(n)), 0) AS BIGINT) AS median_members, CAST(coalesce(max(n), 0) AS BIGINT) AS max_members,
  coalesce((SELECT avg(churned) FROM stacked), 0.0) AS positive_rate
FROM per"""
