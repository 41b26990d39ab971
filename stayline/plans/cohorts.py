"""Jobs that compute monthly cohort retention and its views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import EXPORT_CONFIG, ChurnConfig
from ..functions.times import month_index
from ..operators import cohorts as ops
from ..sources.store import SnapshotStore
from .common import snapshot
from .sql_common import ASOF_CTE, ATTENDANCE_CTE, ROSTER_CTE, with_ctes

COHORT_KIND = "cohort_retention"

_COHORT_CTES = with_ctes(
    ATTENDANCE_CTE,
    ROSTER_CTE,
    ASOF_CTE,
    """
sizes AS (
  SELECT strftime(member_since, '%Y-%m') AS cohort_month, CAST(count(DISTINCT member_id) AS BIGINT) AS total_members
  FROM roster WHERE member_since IS NOT NULL GROUP BY 1
),
active AS (
  SELECT strftime(r.member_since, '%Y-%m') AS cohort_month, strftime(a.class_ts, '%Y-%m') AS attendance_month,
         CAST(count(DISTINCT a.member_id) AS BIGINT) AS retained_members
  FROM asof_checkins a JOIN roster r USING (member_id) WHERE r.member_since IS NOT NULL GROUP BY 1, 2
),
retention AS (
  SELECT a.cohort_month, a.attendance_month, a.retained_members, s.total_members,
         a.retained_members / s.total_members AS retention_rate
  FROM active a LEFT JOIN sizes s USING (cohort_month)
)""",
)


def _parts(spark: SparkSession, data_dir: str, config: ChurnConfig):
    """The snapshot, its cohort sizes and active members per month; without a roster there are no cohorts."""
    snap = snapshot(spark, data_dir, config)
    roster = snap.roster if snap.roster is not None else spark.createDataFrame([], "member_id string, member_since timestamp_ntz")
    return snap, ops.cohort_sizes(roster), ops.cohort_monthly_active(snap.checkins(), roster)


def cohort_sizes(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return _parts(spark, data_dir, config)[1]


COHORT_SIZES_SQL = _COHORT_CTES + "\nSELECT cohort_month, total_members FROM sizes"


def cohort_monthly_active(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return _parts(spark, data_dir, config)[2]


COHORT_MONTHLY_ACTIVE_SQL = _COHORT_CTES + "\nSELECT cohort_month, attendance_month, retained_members FROM active"


def cohort_retention(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Cohort retention for the snapshot, written as CSV under its date sorted by both months."""
    snap, sizes, active = _parts(spark, data_dir, config)
    store = SnapshotStore.for_source(spark, data_dir)
    return store.publish(
        COHORT_KIND, ops.cohort_retention(active, sizes), snap.as_of, fmt="csv", sort_by=["cohort_month", "attendance_month"], single_file=True
    )


COHORT_RETENTION_SQL = _COHORT_CTES + "\nSELECT * FROM retention"


def cohort_matrix(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    _, sizes, active = _parts(spark, data_dir, config)
    return ops.cohort_matrix(ops.cohort_retention(active, sizes))


COHORT_MATRIX_SQL = _COHORT_CTES + """
SELECT cohort_month, attendance_month,
  CAST((CAST(substr(attendance_month, 1, 4) AS INT) * 12 + CAST(substr(attendance_month, 6, 2) AS INT))
     - (CAST(substr(cohort_month, 1, 4) AS INT) * 12 + CAST(substr(cohort_month, 6, 2) AS INT)) AS INT) AS months_since_join,
  retention_rate
FROM retention"""


def retention_curve(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    snap, sizes, active = _parts(spark, data_dir, config)
    counts = active.select(
        "cohort_month",
        (month_index(F.col("attendance_month")) - month_index(F.col("cohort_month"))).alias("months_since_join"),
        "retained_members",
    )
    return ops.retention_curve(counts, sizes, snap.as_of)


RETENTION_CURVE_SQL = _COHORT_CTES + """,
idx AS (
  SELECT cohort_month, total_members,
    CAST(substr(cohort_month, 1, 4) AS INT) * 12 + CAST(substr(cohort_month, 6, 2) AS INT) AS ci FROM sizes
),
eligible AS (
  SELECT cohort_month, total_members, CAST(m AS INT) AS months_since_join
  FROM idx, range(0, 2024 * 12 + 9 - ci + 1) t(m) WHERE ci <= 2024 * 12 + 9
),
counts AS (
  SELECT cohort_month, CAST((CAST(substr(attendance_month, 1, 4) AS INT) * 12 + CAST(substr(attendance_month, 6, 2) AS INT))
     - (CAST(substr(cohort_month, 1, 4) AS INT) * 12 + CAST(substr(cohort_month, 6, 2) AS INT)) AS INT) AS months_since_join,
     retained_members
  FROM active
)
SELECT e.months_since_join, CAST(count(*) AS BIGINT) AS cohorts, CAST(coalesce(sum(c.retained_members), 0) AS BIGINT) AS retained,
  CAST(sum(e.total_members) AS BIGINT) AS members,
  coalesce(sum(c.retained_members), 0) / sum(e.total_members) AS retention_rate
FROM eligible e LEFT JOIN counts c USING (cohort_month, months_since_join)
GROUP BY 1"""
