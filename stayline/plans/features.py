"""Jobs that build the point-in-time feature snapshot and its parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import EXPORT_CONFIG, ChurnConfig
from ..functions.labels import tenure_bucket as tenure_bucket_col
from ..functions.times import ts_lit
from ..operators import cohorts as cohort_ops
from ..operators import features as ops
from ..sources.store import SnapshotStore
from .common import Snapshot, member_activity, snapshot
from .sql_common import ASOF_CTE, ATTENDANCE_CTE, FEATURES_CTE, SNAPSHOT_CTES, with_ctes

FEATURES_KIND = "features"
COHORT_KIND = "cohort_retention"


def resolve_as_of(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    as_of = ops.resolve_as_of(member_activity(spark, data_dir, config), config, time_col="max_ts")
    return spark.range(1).select(ts_lit(as_of).alias("as_of"))


RESOLVE_AS_OF_SQL = with_ctes(ATTENDANCE_CTE) + """
SELECT CAST(least(CAST(max(class_ts) AS DATE), DATE '2024-10-01', DATE '2024-09-28') AS TIMESTAMP) AS as_of FROM attendance"""


def checkins_as_of(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return snapshot(spark, data_dir, config).checkins().select("member_id", "class_ts", "class_type")


CHECKINS_AS_OF_SQL = with_ctes(ATTENDANCE_CTE, ASOF_CTE) + "\nSELECT member_id, class_ts, class_type FROM asof_checkins"


def _aggregates(spark: SparkSession, data_dir: str, config: ChurnConfig):
    snap = snapshot(spark, data_dir, config)
    return snap.aggregates.filter(F.col("lifetime_attend") > 0), snap


def lifetime_activity(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    agg, _ = _aggregates(spark, data_dir, config)
    return agg.select("member_id", "first_seen", "last_checkin", "lifetime_attend")


_ACTIVITY = with_ctes(ATTENDANCE_CTE, ASOF_CTE, FEATURES_CTE.split("),\nfeatures AS")[0] + ")")
LIFETIME_ACTIVITY_SQL = _ACTIVITY + "\nSELECT member_id, first_seen, last_checkin, lifetime_attend FROM member_activity"


def recent_activity(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    agg, _ = _aggregates(spark, data_dir, config)
    return agg.select("member_id", "attend_recent_28")


RECENT_ACTIVITY_SQL = _ACTIVITY + "\nSELECT member_id, attend_recent_28 FROM member_activity"


def prior_activity(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    agg, _ = _aggregates(spark, data_dir, config)
    return agg.select("member_id", "attend_prior_29_84")


PRIOR_ACTIVITY_SQL = _ACTIVITY + "\nSELECT member_id, attend_prior_29_84 FROM member_activity"


def tenure_and_recency(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    agg, snap = _aggregates(spark, data_dir, config)
    return ops.activity_features(agg, snap.as_of).select("member_id", "tenure_days", "days_since_last_checkin")


_FEATURES = with_ctes(*SNAPSHOT_CTES)
TENURE_AND_RECENCY_SQL = _FEATURES + "\nSELECT member_id, tenure_days, days_since_last_checkin FROM features"


def tenure_bucket(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    tr = tenure_and_recency(spark, data_dir, config)
    return tr.select("member_id", "tenure_days", tenure_bucket_col(F.col("tenure_days")).alias("tenure_bucket"))


TENURE_BUCKET_SQL = _FEATURES + "\nSELECT member_id, tenure_days, tenure_bucket FROM features"


def class_type_share(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    agg, snap = _aggregates(spark, data_dir, config)
    return ops.activity_features(agg, snap.as_of).select("member_id", "class_type_share_endurance")


CLASS_TYPE_SHARE_SQL = _FEATURES + "\nSELECT member_id, class_type_share_endurance FROM features"


def class_type_pivot(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return ops.class_type_pivot(snapshot(spark, data_dir, config).checkins())


def enrich_with_roster(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    agg, snap = _aggregates(spark, data_dir, config)
    return ops.enrich_with_roster(agg.select("member_id"), snap.roster)


ENRICH_WITH_ROSTER_SQL = _FEATURES + """
SELECT member_id, plan_norm, status, plan_cancel_date, plan_end_date, member_since, first_name, last_name FROM features"""


def store_features(store: SnapshotStore, snap: Snapshot, inputs: str | None = None) -> DataFrame:
    """Write the snapshot's features (Parquet and CSV) and, with a roster, its cohort
    retention table sorted by both months; return the feature rows."""
    features = store.publish(FEATURES_KIND, snap.features(), snap.as_of, inputs=inputs)
    store.write(FEATURES_KIND, features, snap.as_of, fmt="csv")
    if snap.roster is not None:
        retention = cohort_ops.cohort_retention(
            cohort_ops.cohort_monthly_active(snap.checkins(), snap.roster), cohort_ops.cohort_sizes(snap.roster)
        )
        store.write(COHORT_KIND, retention, snap.as_of, fmt="csv", sort_by=["cohort_month", "attendance_month"], single_file=True)
    return features


def generate_feature_store(
    spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG, as_of: dt.date | None = None
) -> DataFrame:
    """Build the feature snapshot and write it under its date, with that date's
    cohort retention beside it. ``as_of`` asks for an earlier date; the roster is optional."""
    return store_features(SnapshotStore.for_source(spark, data_dir), snapshot(spark, data_dir, config, as_of))


def snapshot_without_roster(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """The feature snapshot of mid-2023 from the check-in log alone, as for a gym without a roster export."""
    snap = snapshot(spark, data_dir, config, dt.date(2023, 6, 30), with_roster=False)
    return store_features(SnapshotStore.for_source(spark, f"{data_dir}/checkins.parquet"), snap)


GENERATE_FEATURE_STORE_SQL = _FEATURES + "\nSELECT * FROM features"


def feature_snapshot(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """The feature snapshot as a lazy DataFrame, without writing it."""
    return snapshot(spark, data_dir, config).features()
