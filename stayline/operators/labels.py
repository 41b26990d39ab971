"""Churn labels and the labelled training snapshot.

A member has churned when the plan was cancelled on or before the snapshot or
ended before it. Labels are column expressions on the feature rows: no join
and no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.labels import is_staff_plan
from ..functions.times import ts_lit

LABEL_COLUMNS = ("churned", "churn_event_date", "churn_event_type")
LABEL_MODE_ROSTER = "membership-status"
LABEL_MODE_NO_ROSTER = "no-membership-data"


def churn_columns(as_of: Column) -> list[Column]:
    """``churned``, ``churn_event_date`` and ``churn_event_type`` against the
    snapshot instant ``as_of``; a null date never meets its test."""
    churned = (F.col("plan_cancel_date") <= as_of) | (F.col("plan_end_date") < as_of)
    is_churned = F.coalesce(churned, F.lit(False))
    return [
        F.when(is_churned, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("churned"),
        F.when(is_churned, F.coalesce("plan_cancel_date", "plan_end_date")).alias("churn_event_date"),
        F.when(is_churned, F.lit("membership")).otherwise(F.lit("none")).alias("churn_event_type"),
    ]


def label_features(features: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Feature rows with their churn label; ``as_of`` defaults to each row's own ``snapshot_as_of``."""
    anchor = ts_lit(as_of) if as_of is not None else F.col("snapshot_as_of")
    return features.select("*", *churn_columns(anchor))


def label_inputs(features: DataFrame, roster: DataFrame | None) -> DataFrame:
    """``features`` with every column that labels need, for snapshots stored without some of them.

    A lacking status or plan date comes from the member's roster row, null without
    one; a lacking plan label is 'Other'. Columns that the snapshot has keep their
    values, nulls included, and the roster is joined only where it has something to give.
    """
    lacking = [c for c in ("status", "plan_cancel_date", "plan_end_date") if c not in features.columns]
    if "plan_norm" not in features.columns:
        features = features.withColumn("plan_norm", F.lit("Other"))
    if lacking and roster is not None:
        return features.join(roster.select("member_id", *lacking), "member_id", "left")
    kinds = {"status": T.StringType()}
    return features.withColumns({c: F.lit(None).cast(kinds.get(c, T.TimestampNTZType())) for c in lacking})


def labels_without_roster(features: DataFrame) -> DataFrame:
    """Labels when no roster exists: nobody churned, mode ``no-membership-data``."""
    return features.select(
        "member_id",
        F.lit("Other").alias("plan_norm"),
        F.lit("").alias("status"),
        F.lit(0).cast("bigint").alias("churned"),
        F.lit(None).cast(T.TimestampNTZType()).alias("churn_event_date"),
        F.lit("none").alias("churn_event_type"),
        F.lit(LABEL_MODE_NO_ROSTER).alias("label_mode"),
    )


def training_frame(labelled: DataFrame) -> DataFrame:
    """Labelled rows without staff accounts (the feature store already has one row per member)."""
    return labelled.filter(~is_staff_plan(F.col("plan_norm")))


def positive_rate(training: DataFrame) -> DataFrame:
    """One row: rows, positives and their ratio (0.0 with no rows)."""
    return training.agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.coalesce(F.sum("churned"), F.lit(0)).cast("bigint").alias("positives"),
    ).select(
        "training_rows",
        "positives",
        F.coalesce(F.try_divide(F.col("positives").cast("double"), F.col("training_rows")), F.lit(0.0)).alias(
            "positive_rate"
        ),
    )


def trainability(training: DataFrame) -> DataFrame:
    """One row: whether each class has at least two rows."""
    return training.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("churned"), F.lit(0)).cast("bigint").alias("positives"),
    ).select("rows", "positives", ((F.col("positives") >= 2) & (F.col("rows") - F.col("positives") >= 2)).alias("trainable"))


def snapshot_summary(stacked: DataFrame) -> DataFrame:
    """Snapshots, min / floor-median / max rows per snapshot, overall positive rate.

    Per-snapshot counts are one small row per date; the median is exact
    (``median`` interpolates the two middle counts for an even number).
    """
    per_date = stacked.groupBy("snapshot_as_of").agg(F.count(F.lit(1)).alias("n"), F.sum("churned").alias("pos"))
    return per_date.agg(
        F.count(F.lit(1)).cast("bigint").alias("snapshots"),
        F.coalesce(F.min("n"), F.lit(0)).cast("bigint").alias("min_members"),
        F.coalesce(F.floor(F.median("n")), F.lit(0)).cast("bigint").alias("median_members"),
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("max_members"),
        F.coalesce(F.try_divide(F.sum("pos").cast("double"), F.sum("n")), F.lit(0.0)).alias("positive_rate"),
    )
