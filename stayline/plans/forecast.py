"""Forecasting churn: learn from past month ends, test on later ones, score today's members."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import EXPORT_CONFIG, ChurnConfig
from ..functions.times import ts_lit
from ..operators import model as ops
from ..operators.labels import trainability
from ..operators.ranking import metrics_by
from ..operators.trends import engagement_trends
from ..sources.store import SnapshotStore, inputs_tag, own_copy
from .common import member_days, snapshot
from .memberships import FORWARD_COLUMNS, forward_churn_labels
from .model import few_tasks, store_model
from .sql_common import ASOF_CTE, ATTENDANCE_CTE, with_ctes

FORECAST_MODEL_KIND = "forecast_model"
FORECAST_METRICS_KIND = "forecast_metrics"
# The last month end whose outcome is known before the first tested one.
LAST_TRAINING_SNAPSHOT = dt.datetime(2024, 5, 31)


def engagement_trend_features(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Attendance trends of every member of the snapshot."""
    snap = snapshot(spark, data_dir, config)
    return engagement_trends(snap.attendance, member_days(spark, data_dir, config), snap.aggregates, snap.as_of)


ENGAGEMENT_TREND_FEATURES_SQL = with_ctes(ATTENDANCE_CTE, ASOF_CTE, """
first AS (SELECT member_id, min(class_ts) AS f FROM asof_checkins GROUP BY 1),
c AS (SELECT member_id, class_ts AS t, f, TIMESTAMP '2024-09-28' AS a FROM asof_checkins JOIN first USING (member_id)),
m AS (
  SELECT member_id, count(*) AS n, greatest(floor(epoch(a - f) / 86400) / 7, 1) AS w,
    count(*) FILTER (WHERE t >= a - INTERVAL 14 DAY) AS d14, count(*) FILTER (WHERE t >= a - INTERVAL 45 DAY) AS d45,
    count(*) FILTER (WHERE t >= a - INTERVAL 60 DAY) AS d60, count(*) FILTER (WHERE t <= f + INTERVAL 30 DAY) AS first30,
    count(*) FILTER (WHERE t >= a - INTERVAL 28 DAY) / 4 AS r,
    count(*) FILTER (WHERE t BETWEEN a - INTERVAL 84 DAY AND a - INTERVAL 29 DAY) / 8 AS p,
    count(DISTINCT floor(epoch(a - t) / 604800)) FILTER (WHERE t > a - INTERVAL 42 DAY) / 6 AS consistency
  FROM c GROUP BY member_id, a, f
)""") + """
SELECT member_id, CAST(d14 AS BIGINT) AS attendance_last_14d, CAST(d45 AS BIGINT) AS attendance_last_45d,
  CAST(d60 AS BIGINT) AS attendance_last_60d, CAST(first30 AS BIGINT) AS attendance_first_30d, r AS weekly_attendance_recent,
  n / w AS avg_weekly_attendance_lifetime, r - p AS attendance_delta_recent_prior, r / nullif(p, 0) AS attendance_ratio_recent_prior,
  consistency AS attendance_consistency_6w
FROM m"""


def forecast_churn(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Chance that each active member leaves within 30 days, for the tested month ends and the newest snapshot.

    The model learns from month ends up to ``LAST_TRAINING_SNAPSHOT``. It is saved, and
    so are its ranking metrics for every later month end, all computed in one job. Without two
    training rows of each class nothing is fitted and scores are null.
    """
    # The month ends first: the activity rows that they build serve the newest snapshot as well.
    past = forward_churn_labels(spark, data_dir, config).select(*FORWARD_COLUMNS, F.col("churned_next_30").alias("churned"))
    store, snap = SnapshotStore.for_source(spark, data_dir), snapshot(spark, data_dir, config)
    active = snap.training().filter("churned = 0 AND attend_recent_28 >= 1")
    rows = own_copy(past.union(active.select(*FORWARD_COLUMNS, F.lit(None).cast("bigint"))))
    train = rows.filter(F.col("snapshot_as_of") <= ts_lit(LAST_TRAINING_SNAPSHOT))
    tested = rows.filter(F.col("snapshot_as_of") > ts_lit(LAST_TRAINING_SNAPSHOT))
    check = trainability(train).first()
    if check["trainable"]:
        train = few_tasks(train, check["rows"])
        model = ops.churn_pipeline(train, config).fit(train)
        store_model(store, FORECAST_MODEL_KIND, model, snap.as_of, inputs_tag(spark, data_dir, config))
        scored = own_copy(ops.churn_probability(model, tested))
        metrics = metrics_by(scored.filter("churned IS NOT NULL"), config.top_share, "snapshot_as_of")
        store.write(FORECAST_METRICS_KIND, metrics, snap.as_of, fmt="json", single_file=True, sort_by=["snapshot_as_of"])
    else:
        scored = tested.withColumn("score", F.lit(None).cast("double"))
    return scored.select("snapshot_as_of", "member_id", F.col("churned").alias("churned_next_30"), "score")
