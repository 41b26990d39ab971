"""Jobs on how long memberships last and what is about to end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import BACKFILL_LAST_MONTH, EXPORT_CONFIG, ChurnConfig
from ..functions.labels import PLAN_LABELS, TENURE_BANDS, TENURE_TOP_BAND
from ..operators import memberships as ops
from ..operators.cleaning import current_roster, first_checkins
from ..sources.tables import read_members
from .backfill import backfill_feature_snapshots, stacked_training_snapshots
from .common import member_activity

FORECAST_DAYS = 30
FORWARD_COLUMNS = (
    "snapshot_as_of", "member_id", "days_since_last_checkin", "attend_recent_28", "attend_prior_29_84", "lifetime_attend",
    "tenure_days", "tenure_bucket", "plan_norm",
)
DRIFT_NUMBERS = (
    "tenure_days", "days_since_last_checkin", "attend_recent_28", "attend_prior_29_84", "lifetime_attend", "class_type_share_endurance",
)


def _roster(spark: SparkSession, data_dir: str, config: ChurnConfig) -> DataFrame:
    return current_roster(read_members(spark, data_dir), None, first_checkins(member_activity(spark, data_dir, config), "min_ts"))


def monthly_membership_flow(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Members gained and lost per calendar month, through the last full month before the snapshot."""
    return ops.monthly_flow(ops.membership_spells(_roster(spark, data_dir, config)), BACKFILL_LAST_MONTH)


def membership_survival_curve(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Share of memberships still running after each number of days, per plan label."""
    override = config.as_of_override or config.clock()
    return ops.survival_curve(ops.membership_spells(_roster(spark, data_dir, config)), dt.datetime(override.year, override.month, override.day))


def forward_churn_labels(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Members active at each month end, labelled by whether they leave within the next 30 days."""
    active = stacked_training_snapshots(spark, data_dir, config).filter("churned = 0 AND attend_recent_28 >= 1").select(*FORWARD_COLUMNS)
    plans = _roster(spark, data_dir, config).select("member_id", "plan_cancel_date", "plan_end_date")
    until = F.col("snapshot_as_of") + F.expr(f"INTERVAL {FORECAST_DAYS} DAYS")
    leaves = F.coalesce((F.col("plan_cancel_date") <= until) | (F.col("plan_end_date") < until), F.lit(False))
    return active.join(plans, "member_id", "left").select(
        *FORWARD_COLUMNS,
        leaves.cast("bigint").alias("churned_next_30"),
        F.when(leaves, F.coalesce("plan_cancel_date", "plan_end_date")).alias("churn_event_date"),
    )


def feature_drift_by_snapshot(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Mean and exact quantiles of every feature per month end; bands and labels count as 0 or 1."""
    rows = backfill_feature_snapshots(spark, data_dir, config)
    values = {name: F.col(name).cast("double") for name in DRIFT_NUMBERS}
    for column, known in (("tenure_bucket", (*(label for _, label in TENURE_BANDS), TENURE_TOP_BAND)), ("plan_norm", PLAN_LABELS)):
        values |= {f"{column}={label}": F.coalesce((F.col(column) == label).cast("double"), F.lit(0.0)) for label in known}
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), value.alias("value")) for name, value in values.items()])
    # Equal values are counted first: a quantile then needs one row per distinct value.
    counts = rows.select("snapshot_as_of", F.explode(pairs).alias("p")).groupBy("snapshot_as_of", "p.feature", "p.value").agg(F.count("*").alias("n"))
    upto = Window.partitionBy("snapshot_as_of", "feature").orderBy("value")
    whole = Window.partitionBy("snapshot_as_of", "feature")
    ranked = counts.withColumn("upto", F.sum("n").over(upto)).withColumn("members", F.sum("n").over(whole))
    reached = lambda percent: F.min(F.when(100 * F.col("upto") >= percent * F.col("members"), F.col("value")))
    return ranked.groupBy("snapshot_as_of", "feature").agg(
        F.sum("n").alias("members"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
        reached(10).alias("p10"), reached(50).alias("p50"), reached(90).alias("p90"),
    )
