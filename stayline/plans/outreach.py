"""Jobs that pick and publish the outreach shortlist."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import EXPORT_CONFIG, ChurnConfig
from ..operators import outreach as ops
from ..operators.explain import input_effects
from ..operators.labels import label_features, training_frame
from ..sources.store import SnapshotStore, own_copy
from .common import scores, snapshot
from .model import fitted_model
from .sql_common import SCORES_CTE, SNAPSHOT_CTES, with_ctes

OUTREACH_KIND = "outreach"

_ELIGIBLE = with_ctes(*SNAPSHOT_CTES, SCORES_CTE, """
eligible AS (
  SELECT f.*, s.score FROM features f JOIN chosen_scores s USING (member_id)
  WHERE f.plan_norm IN ('Unlimited', 'Limited') AND f.days_since_last_checkin BETWEEN 21 AND 45
),
top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY score DESC, member_id ASC) AS INT) AS rank FROM eligible
  ORDER BY score DESC, member_id ASC LIMIT 15
)""")


def _eligible(spark: SparkSession, data_dir: str, config: ChurnConfig) -> DataFrame:
    snap = snapshot(spark, data_dir, config)
    return ops.outreach_eligible(snap.features(), scores(spark, data_dir), config)


def outreach_eligible(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return _eligible(spark, data_dir, config).select("member_id", "plan_norm", "days_since_last_checkin", "score")


OUTREACH_ELIGIBLE_SQL = _ELIGIBLE + "\nSELECT member_id, plan_norm, days_since_last_checkin, score FROM eligible"


def outreach_top_k(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return ops.top_k(_eligible(spark, data_dir, config), config.outreach_max_members).select(
        "member_id", "score", F.col("rank").cast("int")
    )


OUTREACH_TOP_K_SQL = _ELIGIBLE + "\nSELECT member_id, score, rank FROM top"


def store_shortlist(store: SnapshotStore, features: DataFrame, scores: DataFrame, as_of: dt.datetime, config: ChurnConfig) -> DataFrame:
    """Pick and format the shortlist from feature rows, and export it as one CSV in rank order."""
    eligible = ops.outreach_eligible(features, scores, config)
    listed = own_copy(ops.shortlist(ops.top_k(eligible, config.outreach_max_members)))
    # The shortlist has at most k rows: one file.
    store.write(OUTREACH_KIND, listed.orderBy("rank").drop("rank"), as_of, fmt="csv", single_file=True)
    return listed.select(*ops.SHORTLIST_COLUMNS)


def publish_outreach(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Format the shortlist and export it as one CSV with header under the snapshot date."""
    snap = snapshot(spark, data_dir, config)
    return store_shortlist(SnapshotStore.for_source(spark, data_dir), snap.features(), scores(spark, data_dir), snap.as_of, config)


PUBLISH_OUTREACH_SQL = _ELIGIBLE + r"""
SELECT member_id,
  coalesce(nullif(regexp_replace(concat_ws(' ', regexp_replace(first_name, '^\s+|\s+$', '', 'g'),
    regexp_replace(last_name, '^\s+|\s+$', '', 'g')), '^\s+|\s+$', '', 'g'), ''), member_id) AS member_name,
  plan_norm, tenure_bucket, days_since_last_checkin, attend_recent_28,
  CAST(CAST(round(CAST(greatest(least(score, 1.0), 0.0) AS DECIMAL(18, 3)), 2) AS DECIMAL(4, 2)) AS VARCHAR) AS risk_score,
  CASE WHEN score <= 0.3 THEN 'Low' WHEN score <= 0.5 THEN 'Medium' WHEN score <= 0.7 THEN 'High' ELSE 'Very High' END AS risk_tier
FROM top"""


def explain_outreach(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """How much each model input raises or lowers the churn score of every member on the shortlist."""
    model, snap = fitted_model(spark, data_dir, config)
    features = own_copy(snap.features())
    listed = ops.top_k(ops.outreach_eligible(features, scores(spark, data_dir), config), config.outreach_max_members)
    return input_effects(model, own_copy(listed), training_frame(label_features(features, snap.as_of)), config)


def member_display_name(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    snap = snapshot(spark, data_dir, config)
    return ops.display_names(snap.features(), snap.roster)


MEMBER_DISPLAY_NAME_SQL = with_ctes(*SNAPSHOT_CTES) + r"""
SELECT f.member_id, coalesce(
  nullif(regexp_replace(concat_ws(' ', regexp_replace(f.first_name, '^\s+|\s+$', '', 'g'), regexp_replace(f.last_name, '^\s+|\s+$', '', 'g')), '^\s+|\s+$', '', 'g'), ''),
  nullif(regexp_replace(concat_ws(' ', regexp_replace(r.first_name, '^\s+|\s+$', '', 'g'), regexp_replace(r.last_name, '^\s+|\s+$', '', 'g')), '^\s+|\s+$', '', 'g'), ''),
  f.member_id) AS member_name
FROM features f LEFT JOIN roster r USING (member_id)"""


def risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tiers(scores(spark, data_dir))


RISK_TIER_SQL = with_ctes(SCORES_CTE) + """
SELECT member_id, score,
  CASE WHEN score <= 0.3 THEN 'Low' WHEN score <= 0.5 THEN 'Medium' WHEN score <= 0.7 THEN 'High' ELSE 'Very High' END AS risk_tier
FROM chosen_scores"""
