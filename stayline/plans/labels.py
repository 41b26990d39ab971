"""Jobs that label the feature snapshot and summarize the labelled rows."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import EXPORT_CONFIG, ChurnConfig
from ..operators import cohorts as cohort_ops
from ..operators import features as feature_ops
from ..operators import labels as ops
from ..sources.store import SnapshotStore, own_copy
from .common import Snapshot, snapshot
from .features import FEATURES_KIND
from .sql_common import ASOF_CTE, ATTENDANCE_CTE, SNAPSHOT_CTES, TRAINING_CTE, with_ctes

TRAINING_KIND = "training"
STORED_LABELS_KIND = "stored_labels"
TRAINING_SUMMARY_KIND = "training_summary"
LABELLED_COLUMNS = (*feature_ops.FEATURE_COLUMNS, *ops.LABEL_COLUMNS)

_TRAINING = with_ctes(*SNAPSHOT_CTES, TRAINING_CTE)


def churn_labels(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    snap = snapshot(spark, data_dir, config)
    return ops.label_features(snap.features(), snap.as_of).select("member_id", *ops.LABEL_COLUMNS)


CHURN_LABELS_SQL = with_ctes(*SNAPSHOT_CTES) + """
SELECT member_id,
  CAST(CASE WHEN plan_cancel_date <= TIMESTAMP '2024-09-28 00:00:00' OR plan_end_date < TIMESTAMP '2024-09-28 00:00:00' THEN 1 ELSE 0 END AS BIGINT) AS churned,
  CASE WHEN plan_cancel_date <= TIMESTAMP '2024-09-28 00:00:00' OR plan_end_date < TIMESTAMP '2024-09-28 00:00:00'
       THEN coalesce(plan_cancel_date, plan_end_date) END AS churn_event_date,
  CASE WHEN plan_cancel_date <= TIMESTAMP '2024-09-28 00:00:00' OR plan_end_date < TIMESTAMP '2024-09-28 00:00:00'
       THEN 'membership' ELSE 'none' END AS churn_event_type
FROM features"""


def labels_without_roster(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Labels built from the check-in log alone, as when no roster export exists."""
    return ops.labels_without_roster(snapshot(spark, data_dir, config, with_roster=False).features())


LABELS_WITHOUT_ROSTER_SQL = with_ctes(ATTENDANCE_CTE, ASOF_CTE) + """
SELECT DISTINCT member_id, 'Other' AS plan_norm, '' AS status, CAST(0 AS BIGINT) AS churned,
  CAST(NULL AS TIMESTAMP) AS churn_event_date, 'none' AS churn_event_type, 'no-membership-data' AS label_mode
FROM asof_checkins"""


def training_rows(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """The labelled snapshot (21 columns) without writing it."""
    return snapshot(spark, data_dir, config).training().select(*LABELLED_COLUMNS)


def label_mode(snap: Snapshot) -> str:
    """Whether labels come from the roster's plan dates or no roster says who has left."""
    return ops.LABEL_MODE_ROSTER if snap.roster is not None else ops.LABEL_MODE_NO_ROSTER


def store_training(store: SnapshotStore, features: DataFrame, as_of: dt.datetime, mode: str, inputs: str | None = None) -> DataFrame:
    """Label feature rows, write them under their date with a one-row summary
    (positive rate, label mode), and return them."""
    rows = ops.training_frame(ops.label_features(features, as_of)).select(*LABELLED_COLUMNS)
    training = store.publish(TRAINING_KIND, rows, as_of, inputs=inputs)
    summary = ops.positive_rate(training).withColumn("label_mode", F.lit(mode))
    store.write(TRAINING_SUMMARY_KIND, summary, as_of, fmt="json")
    return training


def make_training_frame(
    spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG, as_of: dt.date | None = None
) -> DataFrame:
    """Label the snapshot's members, staff left out, and write them under its date."""
    snap = snapshot(spark, data_dir, config, as_of)
    return store_training(SnapshotStore.for_source(spark, data_dir), snap.features(), snap.as_of, label_mode(snap))


MAKE_TRAINING_FRAME_SQL = _TRAINING + "\nSELECT * FROM training"


def positive_rate(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return ops.positive_rate(training_rows(spark, data_dir, config))


POSITIVE_RATE_SQL = _TRAINING + """
SELECT CAST(count(*) AS BIGINT) AS training_rows, CAST(coalesce(sum(churned), 0) AS BIGINT) AS positives,
  coalesce(sum(churned) / nullif(count(*), 0), 0.0) AS positive_rate FROM training"""


def trainability_check(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return ops.trainability(training_rows(spark, data_dir, config))


TRAINABILITY_CHECK_SQL = _TRAINING + """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(coalesce(sum(churned), 0) AS BIGINT) AS positives,
  coalesce(sum(churned), 0) >= 2 AND count(*) - coalesce(sum(churned), 0) >= 2 AS trainable FROM training"""


def churn_by_cohort(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return cohort_ops.churn_by_cohort(training_rows(spark, data_dir, config))


CHURN_BY_COHORT_SQL = _TRAINING + """
SELECT strftime(member_since, '%Y-%m') AS cohort_month, CAST(count(*) AS BIGINT) AS members,
  CAST(sum(churned) AS BIGINT) AS churned, sum(churned) / count(*) AS churn_rate
FROM training GROUP BY 1"""


def churn_by_segment(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return (
        training_rows(spark, data_dir, config)
        .groupBy("tenure_bucket", "plan_norm")
        .agg(F.count(F.lit(1)).alias("members"), F.sum("churned").cast("bigint").alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("members"))
    )


CHURN_BY_SEGMENT_SQL = _TRAINING + """
SELECT tenure_bucket, plan_norm, CAST(count(*) AS BIGINT) AS members, CAST(sum(churned) AS BIGINT) AS churned,
  sum(churned) / count(*) AS churn_rate
FROM training GROUP BY 1, 2"""


STORED_LABEL_COLUMNS = ("snapshot_as_of", "member_id", "plan_norm", "status", "plan_cancel_date", "plan_end_date", *ops.LABEL_COLUMNS)


def label_stored_snapshots(spark: SparkSession, data_dir: str, store: SnapshotStore, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Label every feature snapshot in ``store`` against its own date, and write the rows under these dates.

    Snapshots may differ in their columns; those that lack what labels need take it
    from the current roster.
    """
    alike: dict[str, list[str]] = {}
    for date, version in store.versions(FEATURES_KIND).items():
        alike.setdefault(version.schema.simpleString(), []).append(date)
    roster = own_copy(snapshot(spark, data_dir, config).roster)
    labelled = [
        ops.training_frame(ops.label_features(ops.label_inputs(store.read(FEATURES_KIND, dates=dates), roster))).select(*STORED_LABEL_COLUMNS)
        for dates in alike.values()
    ]
    dates = [dt.date.fromisoformat(date) for own in alike.values() for date in own]
    store.write_dates(STORED_LABELS_KIND, reduce(DataFrame.unionByName, labelled), F.col("snapshot_as_of"), dates)
    return store.read(STORED_LABELS_KIND).select(*STORED_LABEL_COLUMNS)
