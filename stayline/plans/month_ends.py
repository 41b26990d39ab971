"""Jobs over all month ends that need the check-in log alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import EXPORT_CONFIG, ChurnConfig
from ..operators import month_ends as ops
from ..sources.store import SnapshotStore, date_text
from .backfill import backfill_dates
from .common import member_days
from .sql_common import ATTENDANCE_CTE, with_ctes

INACTIVITY_KIND = "inactivity_labels"

_MONTH_ENDS = with_ctes(ATTENDANCE_CTE, """
snapshots AS (
  SELECT CAST(last_day(m) AS TIMESTAMP) AS a FROM range(DATE '2022-01-01', DATE '2024-09-01', INTERVAL 1 MONTH) t(m)
)""")


def snapshot_restatements(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Members whose month-end activity changed after it was first published, because files landed late."""
    return ops.restated_activity(member_days(spark, data_dir, config, by_landing=True), backfill_dates(), config)


SNAPSHOT_RESTATEMENTS_SQL = _MONTH_ENDS + """,
known AS (
  SELECT a, member_id, class_ts, class_ts >= a - INTERVAL 28 DAY AS recent, ingested_at < a + INTERVAL 1 DAY AS early
  FROM snapshots JOIN attendance ON class_ts <= a
)
SELECT a AS snapshot_as_of, member_id,
  CAST(count(*) FILTER (WHERE early) AS BIGINT) AS first_lifetime_attend, CAST(count(*) AS BIGINT) AS now_lifetime_attend,
  CAST(count(*) FILTER (WHERE early AND recent) AS BIGINT) AS first_attend_recent_28,
  CAST(count(*) FILTER (WHERE recent) AS BIGINT) AS now_attend_recent_28,
  CAST(floor(epoch(a - max(class_ts) FILTER (WHERE early)) / 86400) AS BIGINT) AS first_days_since_last_checkin,
  CAST(floor(epoch(a - max(class_ts)) / 86400) AS BIGINT) AS now_days_since_last_checkin
FROM known GROUP BY a, member_id HAVING count(*) FILTER (WHERE early) < count(*)"""


def inactivity_churn_labels(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Active members of every month end, labelled by whether they stop coming within 30 days; no roster is needed.

    Each date's rows are written under their date.
    """
    store, dates = SnapshotStore.for_source(spark, data_dir), backfill_dates()
    labelled = ops.inactivity_labels(member_days(spark, data_dir, config), dates, config)
    store.write_dates(INACTIVITY_KIND, labelled.hint("rebalance", F.col("snapshot_as_of")), F.col("snapshot_as_of"), dates)
    return store.read(INACTIVITY_KIND, dates=[date_text(d) for d in dates]).select(*labelled.columns)


INACTIVITY_CHURN_LABELS_SQL = _MONTH_ENDS + """,
members_at AS (
  SELECT a, member_id, floor(epoch(a - min(class_ts)) / 86400) AS tenure, floor(epoch(a - max(class_ts)) / 86400) AS since,
    count(*) AS n, count(*) FILTER (WHERE class_ts >= a - INTERVAL 28 DAY) AS recent,
    count(*) FILTER (WHERE class_ts BETWEEN a - INTERVAL 84 DAY AND a - INTERVAL 29 DAY) AS prior
  FROM snapshots JOIN attendance ON class_ts <= a GROUP BY a, member_id
),
stayed AS (
  SELECT DISTINCT a, member_id FROM snapshots JOIN attendance ON class_ts BETWEEN a + INTERVAL 16 DAY AND a + INTERVAL 30 DAY
)
SELECT m.a AS snapshot_as_of, m.member_id, CAST(since AS BIGINT) AS days_since_last_checkin, CAST(recent AS BIGINT) AS attend_recent_28,
  CAST(prior AS BIGINT) AS attend_prior_29_84, CAST(n AS BIGINT) AS lifetime_attend, CAST(tenure AS BIGINT) AS tenure_days,
  CASE WHEN tenure < 90 THEN 'New (0-3mo)' WHEN tenure < 180 THEN 'Early (3-6mo)' WHEN tenure < 365 THEN 'Established (6-12mo)'
       ELSE 'Long-Term (12+mo)' END AS tenure_bucket,
  CAST(s.member_id IS NULL AS BIGINT) AS churned_next_30
FROM members_at m LEFT JOIN stayed s USING (a, member_id) WHERE recent > 0"""
