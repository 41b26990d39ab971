"""Jobs that land and clean the check-in log and the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import EXPORT_CONFIG, ChurnConfig
from ..functions.labels import normalize_plan as normalize_plan_col
from ..functions.labels import standardize_plan as standardize_plan_col
from ..operators import cleaning as ops
from ..sources.store import SnapshotStore
from ..sources.tables import read_checkins, read_members
from .common import attendance
from .sql_common import (
    ATTENDANCE_CTE,
    ROSTER_CTE,
    ROSTER_TYPED_CTE,
    checkin_ts_sql,
    clamp,
    plan_norm_sql,
    standardize_plan_sql,
    with_ctes,
)

ATTENDANCE_TABLE = "attendance"
ROSTER_TABLE = "roster"


def ingest_attendance(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Clean the check-in log and write it as the Parquet attendance table.

    The table is partitioned by check-in month, so readers can
    skip whole months.
    """
    clean = attendance(spark, data_dir, config)
    months = clean.withColumn("checkin_month", F.date_format("class_ts", "yyyy-MM"))
    # Brings a month's rows together in files of even size, large months in several.
    months = months.hint("rebalance", F.col("checkin_month"))
    stored = SnapshotStore.for_source(spark, data_dir).replace_table(ATTENDANCE_TABLE, months, partition_by="checkin_month")
    return stored.select(*ops.ATTENDANCE_COLUMNS)


INGEST_ATTENDANCE_SQL = with_ctes(ATTENDANCE_CTE) + "\nSELECT member_id, class_ts, class_type FROM attendance"


def parse_checkin_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_checkin_times(read_checkins(spark, data_dir))


PARSE_CHECKIN_TIMES_SQL = f"""
SELECT member_id, check_in_time, class_ts FROM (
  SELECT member_id, check_in_time, {checkin_ts_sql('check_in_time')} AS class_ts FROM checkins
) WHERE class_ts IS NOT NULL"""


def clamp_future_checkins(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return ops.clamp_future_checkins(ops.parse_checkin_times(read_checkins(spark, data_dir)), config.clock())


CLAMP_FUTURE_CHECKINS_SQL = f"""
SELECT member_id, check_in_time, {clamp('class_ts')} AS class_ts, CAST(class_ts AS DATE) > DATE '2024-10-01' AS clamped
FROM ({PARSE_CHECKIN_TIMES_SQL})"""


def type_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.type_roster(read_members(spark, data_dir))


TYPE_ROSTER_SQL = with_ctes(ROSTER_TYPED_CTE) + (
    "\nSELECT member_id, status, first_name, last_name, plan, member_since, plan_cancel_date, plan_end_date FROM roster_typed"
)


def normalize_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_plans(read_members(spark, data_dir), normalize_plan_col, "plan_norm")


NORMALIZE_PLAN_SQL = f"SELECT DISTINCT plan, {plan_norm_sql('plan')} AS plan_norm FROM members"


def standardize_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_plans(read_members(spark, data_dir), standardize_plan_col, "plan_label")


STANDARDIZE_PLAN_SQL = f"SELECT DISTINCT plan, {standardize_plan_sql('plan')} AS plan_label FROM members"


def backfill_member_since(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    typed = ops.type_roster(read_members(spark, data_dir))
    return ops.backfill_member_since(typed, attendance(spark, data_dir, config)).select(
        "member_id", "roster_member_since", "first_checkin", "member_since"
    )


BACKFILL_MEMBER_SINCE_SQL = with_ctes(ATTENDANCE_CTE, ROSTER_TYPED_CTE) + """
SELECT r.member_id, r.member_since AS roster_member_since, f.first_checkin,
       coalesce(r.member_since, f.first_checkin) AS member_since
FROM roster_typed r LEFT JOIN (SELECT member_id, min(class_ts) AS first_checkin FROM attendance GROUP BY member_id) f
USING (member_id)"""


def latest_roster_record(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    typed = ops.type_roster(read_members(spark, data_dir))
    backfilled = ops.backfill_member_since(typed, attendance(spark, data_dir, config)).drop(
        "roster_member_since", "first_checkin"
    )
    return ops.latest_roster_record(backfilled).select(
        "member_id", "status", "first_name", "last_name", "plan", "plan_cancel_date", "plan_end_date", "member_since"
    )


LATEST_ROSTER_RECORD_SQL = with_ctes(ATTENDANCE_CTE, ROSTER_CTE) + """
SELECT member_id, status, first_name, last_name, plan, plan_cancel_date, plan_end_date, member_since FROM roster"""


def ingest_roster(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Clean the roster into one current record per member and write the roster table."""
    roster = ops.current_roster(read_members(spark, data_dir), attendance(spark, data_dir, config))
    return SnapshotStore.for_source(spark, data_dir).replace_table(ROSTER_TABLE, roster).select(*ops.ROSTER_COLUMNS)


INGEST_ROSTER_SQL = with_ctes(ATTENDANCE_CTE, ROSTER_CTE) + """
SELECT member_id, status, first_name, last_name, plan, plan_norm, plan_cancel_date, plan_end_date, member_since FROM roster"""
