"""Streaming jobs over the check-in files landing in a data folder.

Each job runs its stream until the files present have been processed
(``availableNow``), then returns the resulting table. Run again, a job resumes
from its checkpoint and processes only files that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import EXPORT_CONFIG, ChurnConfig
from ..sources.store import SnapshotStore
from ..streaming import checkins as ops
from .sql_common import ATTENDANCE_CTE, with_ctes

CLEAN_TABLE = "attendance_stream"
ACTIVITY_LOG = "member_activity_log"
DAILY_LOG = "daily_checkins_log"
DAILY_FINAL = "daily_on_time_final"
PERIODS_LOG = "visit_periods_log"


def _paths(spark: SparkSession, data_dir: str, name: str) -> tuple[SnapshotStore, str]:
    """The store and the stream's progress folder, kept beside its output so the
    two can never disagree about which files were processed."""
    store = SnapshotStore.for_source(spark, data_dir)
    return store, f"{store.root}/_streams/{name}"


def stream_clean_checkins(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    store, checkpoint = _paths(spark, data_dir, CLEAN_TABLE)
    table = f"{store.root}/{CLEAN_TABLE}"
    ops.clean_checkins_stream(ops.checkin_stream(spark, data_dir), config, table, checkpoint)
    return spark.read.parquet(table).select("member_id", "class_ts", "class_type", "source_file", "ingested_at")


STREAM_CLEAN_CHECKINS_SQL = with_ctes(ATTENDANCE_CTE) + "\nSELECT member_id, class_ts, class_type, source_file, ingested_at FROM attendance"


def stream_member_activity(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    store, checkpoint = _paths(spark, data_dir, ACTIVITY_LOG)
    log = f"{store.root}/{ACTIVITY_LOG}"
    ops.member_activity_stream(ops.checkin_stream(spark, data_dir), config, log, checkpoint)
    return ops.latest_per_key(spark, log, "member_id", ops.MEMBER_ACTIVITY_COLUMNS, ops.MEMBER_ACTIVITY_SCHEMA)


STREAM_MEMBER_ACTIVITY_SQL = with_ctes(ATTENDANCE_CTE) + """
SELECT member_id, CAST(count(*) AS BIGINT) AS checkins, min(class_ts) AS first_checkin, max(class_ts) AS last_checkin,
  max(ingested_at) AS last_ingested_at FROM attendance GROUP BY 1"""


def stream_daily_checkins(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    store, checkpoint = _paths(spark, data_dir, DAILY_LOG)
    log = f"{store.root}/{DAILY_LOG}"
    final = f"{store.root}/{DAILY_FINAL}"
    ops.daily_checkins_stream(spark, ops.checkin_stream(spark, data_dir), config, log, final, checkpoint)
    return ops.latest_per_key(spark, log, "checkin_date", ops.DAILY_COLUMNS, ops.DAILY_SCHEMA).select("checkin_date", "on_time", "late")


STREAM_DAILY_CHECKINS_SQL = with_ctes(ATTENDANCE_CTE) + """
SELECT CAST(class_ts AS DATE) AS checkin_date,
  CAST(count(*) FILTER (WHERE ingested_at <= class_ts + INTERVAL 7 DAY) AS BIGINT) AS on_time,
  CAST(count(*) FILTER (WHERE NOT (ingested_at <= class_ts + INTERVAL 7 DAY)) AS BIGINT) AS late
FROM attendance GROUP BY 1"""


def stream_absence_alerts(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Members who stayed away for 21 days: when the alert was due, and when they came back."""
    store, checkpoint = _paths(spark, data_dir, PERIODS_LOG)
    log = f"{store.root}/{PERIODS_LOG}"
    ops.visit_periods_stream(ops.checkin_stream(spark, data_dir), config, log, checkpoint)
    return ops.absences(ops.latest_per_key(spark, log, "visits", ops.PERIOD_COLUMNS, ops.PERIOD_SCHEMA), config.clock())


STREAM_ABSENCE_ALERTS_SQL = with_ctes(ATTENDANCE_CTE, """
visits AS (
  SELECT member_id, class_ts, lead(class_ts) OVER (PARTITION BY member_id ORDER BY class_ts) AS later
  FROM (SELECT DISTINCT member_id, class_ts FROM attendance)
)""") + """
SELECT member_id, class_ts AS last_checkin, class_ts + INTERVAL 21 DAY AS alert_at, later AS returned_at
FROM visits WHERE class_ts + INTERVAL 21 DAY <= coalesce(later, TIMESTAMP '2024-10-01')"""
