"""Reporting tables behind the retention dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTLIST_VIEW_COLUMNS = (
    "member_id",
    "score",
    "risk_tier",
    "days_since_last_checkin",
    "attend_recent_28",
    "tenure_bucket",
    "plan_norm",
)


def value_counts(features: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col`` (null shown as 'Unknown'), largest first."""
    return (
        features.groupBy(F.coalesce(F.col(col), F.lit("Unknown")).alias(col))
        .agg(F.count(F.lit(1)).alias("members"))
        .orderBy(F.desc("members"), F.asc(col))
    )


def shortlist_view(shortlist: DataFrame) -> DataFrame:
    """The seven display columns that exist; ``risk_score`` is shown as ``score``."""
    df = shortlist
    if "score" not in df.columns and "risk_score" in df.columns:
        df = df.withColumnRenamed("risk_score", "score")
    return df.select(*[c for c in SHORTLIST_VIEW_COLUMNS if c in df.columns])


def top_drivers(importances: DataFrame, k: int = 5) -> DataFrame:
    return importances.orderBy(F.desc("importance"), F.asc("feature")).limit(k).select("feature", "importance")


def snapshot_kpis(labelled: DataFrame, run_record: DataFrame, snapshot_date: str | None) -> DataFrame:
    """One row: snapshot date, positive rate of the labelled rows (null when there
    are none) and the run record's ranking metrics (null when absent)."""
    return labelled.agg(F.avg(F.col("churned").cast("double")).alias("positive_rate")).select(
        F.lit(snapshot_date).cast("string").alias("snapshot_date"),
        "positive_rate",
        *[run_record.select(c).scalar().alias(c) for c in ("pr_auc", "precision_at_top_share", "recall_at_top_share")],
    )
