"""Jobs behind the retention dashboard: published artifacts and reporting tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..config import EXPORT_CONFIG, ChurnConfig
from ..operators import cohorts as cohort_ops
from ..operators import reports as ops
from ..sources.published import latest_run_record, snapshot_or_latest
from ..sources.store import SnapshotStore, date_text, inputs_tag
from ..sources.tables import read_table
from . import features as feature_plans
from . import labels as label_plans
from . import outreach as outreach_plans
from .common import scores, snapshot
from .sql_common import SNAPSHOT_CTES, TRAINING_CTE, with_ctes



def _requested(config: ChurnConfig) -> dt.date:
    return config.as_of_override or config.clock()


def scan_snapshot_or_latest(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return snapshot_or_latest(read_table(spark, data_dir, "importance_snapshots"), _requested(config))


SCAN_SNAPSHOT_OR_LATEST_SQL = """
SELECT * FROM importance_snapshots WHERE snapshot_date = (
  SELECT coalesce(max(CASE WHEN snapshot_date = DATE '2024-09-28' THEN snapshot_date END), max(snapshot_date))
  FROM importance_snapshots)"""


def scan_model_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_run_record(read_table(spark, data_dir, "run_metadata"))


SCAN_MODEL_METADATA_SQL = """
SELECT * FROM run_metadata WHERE file_name = (
  SELECT max(file_name) FROM run_metadata WHERE starts_with(file_name, 'model_metadata_') AND ends_with(file_name, '.json'))"""


def top_drivers(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return ops.top_drivers(scan_snapshot_or_latest(spark, data_dir, config))


TOP_DRIVERS_SQL = f"SELECT feature, importance FROM ({SCAN_SNAPSHOT_OR_LATEST_SQL}) ORDER BY importance DESC, feature LIMIT 5"


def tenure_distribution(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return ops.value_counts(snapshot(spark, data_dir, config).features(), "tenure_bucket")


_FEATURES = with_ctes(*SNAPSHOT_CTES)
TENURE_DISTRIBUTION_SQL = _FEATURES + """
SELECT coalesce(tenure_bucket, 'Unknown') AS tenure_bucket, CAST(count(*) AS BIGINT) AS members FROM features GROUP BY 1"""


def plan_mix(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return ops.value_counts(snapshot(spark, data_dir, config).features(), "plan_norm")


PLAN_MIX_SQL = _FEATURES + """
SELECT coalesce(plan_norm, 'Unknown') AS plan_norm, CAST(count(*) AS BIGINT) AS members FROM features GROUP BY 1"""


def shortlist_view(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return ops.shortlist_view(outreach_plans.publish_outreach(spark, data_dir, config))


SHORTLIST_VIEW_SQL = f"""
SELECT member_id, risk_score AS score, risk_tier, days_since_last_checkin, attend_recent_28, tenure_bucket, plan_norm
FROM ({outreach_plans.PUBLISH_OUTREACH_SQL})"""


def snapshot_kpis(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    snap = snapshot(spark, data_dir, config)
    run = scan_model_metadata(spark, data_dir)
    return ops.snapshot_kpis(snap.training(), run, date_text(snap.as_of) if snap.has_checkins else None)


SNAPSHOT_KPIS_SQL = with_ctes(*SNAPSHOT_CTES, TRAINING_CTE) + f"""
SELECT '2024-09-28' AS snapshot_date, (SELECT avg(churned) FROM training) AS positive_rate,
  (SELECT pr_auc FROM ({SCAN_MODEL_METADATA_SQL})) AS pr_auc,
  (SELECT precision_at_top_share FROM ({SCAN_MODEL_METADATA_SQL})) AS precision_at_top_share,
  (SELECT recall_at_top_share FROM ({SCAN_MODEL_METADATA_SQL})) AS recall_at_top_share"""


def newest_features(store: SnapshotStore) -> DataFrame:
    """The newest stored feature snapshot, all columns as written."""
    return store.read_latest(feature_plans.FEATURES_KIND)


def refresh_dashboard(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Refresh the dashboard tables for the newest snapshot.

    Loads the newest stored feature and labelled snapshots, building them first
    where the inputs or settings have changed since. Derives the shortlist from the features,
    writes tenure_distribution, plan_mix, shortlist_view, top_drivers and
    cohort_matrix under the same date, and returns the headline KPI row.
    """
    snap = snapshot(spark, data_dir, config)
    store, date = SnapshotStore.for_source(spark, data_dir), date_text(snap.as_of)
    inputs = inputs_tag(spark, data_dir, config)
    stored = [store.versions(kind).get(date) for kind in (feature_plans.FEATURES_KIND, label_plans.TRAINING_KIND)]
    if any(version is None or version.inputs != inputs for version in stored):
        built = feature_plans.store_features(store, snap, inputs)
        label_plans.store_training(store, built, snap.as_of, label_plans.label_mode(snap), inputs)
    features, labelled = newest_features(store), store.read_latest(label_plans.TRAINING_KIND)
    shortlist = outreach_plans.store_shortlist(store, features, scores(spark, data_dir), snap.as_of, config)
    tables = {
        "tenure_distribution": ops.value_counts(features, "tenure_bucket"),
        "plan_mix": ops.value_counts(features, "plan_norm"),
        "shortlist_view": ops.shortlist_view(shortlist),
        "top_drivers": ops.top_drivers(snapshot_or_latest(read_table(spark, data_dir, "importance_snapshots"), snap.as_of.date())),
    }
    if snap.roster is not None:
        tables["cohort_matrix"] = cohort_ops.cohort_matrix(store.read_date(feature_plans.COHORT_KIND, snap.as_of, fmt="csv"))
    for kind, table in tables.items():
        store.write(kind, table, snap.as_of)
    return ops.snapshot_kpis(labelled, scan_model_metadata(spark, data_dir), date if snap.has_checkins else None)


REFRESH_DASHBOARD_SQL = SNAPSHOT_KPIS_SQL
