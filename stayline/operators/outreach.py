"""Outreach: choose each member's score, pick at-risk paying members, format the shortlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ChurnConfig
from ..functions.labels import risk_tier, two_decimals
from ..functions.text import full_name

SHORTLIST_COLUMNS = (
    "member_id",
    "member_name",
    "plan_norm",
    "tenure_bucket",
    "days_since_last_checkin",
    "attend_recent_28",
    "risk_score",
    "risk_tier",
)


def latest_scores(risk_scores: DataFrame) -> DataFrame:
    """One row per member: the score of its row with the latest ``scored_at``, ties
    to the greater ``model_version``. The score may be null (the member then
    counts as unscored). A partial ``max`` of a struct, no per-member sort."""
    return risk_scores.groupBy("member_id").agg(
        F.max(F.struct("scored_at", "model_version", "score")).alias("s")
    ).select("member_id", F.col("s.score").alias("score"))


def outreach_eligible(features: DataFrame, scores: DataFrame, config: ChurnConfig) -> DataFrame:
    """Scored paying members absent between the configured day bounds, inclusive."""
    eligible = features.filter(
        F.col("plan_norm").isin(*config.outreach_plans)
        & F.col("days_since_last_checkin").between(config.outreach_min_days, config.outreach_max_days)
    )
    return eligible.join(scores, "member_id").select("member_id", "plan_norm", "days_since_last_checkin", "score", *[
        c for c in eligible.columns if c not in ("member_id", "plan_norm", "days_since_last_checkin")
    ])


def top_k(df: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores, ties by ``member_id``, with their 1-based rank.

    ``orderBy().limit()`` plans as a take-ordered (per-task top-k, then a merge of
    k rows per task); the rank window then runs over those k rows only.
    """
    best = df.orderBy(F.desc("score"), F.asc("member_id")).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), F.asc("member_id"))))


def display_names(features: DataFrame, roster: DataFrame | None) -> DataFrame:
    """``member_name`` per feature row: the row's trimmed names, else the roster's, else the id."""
    own = full_name(F.col("first_name"), F.col("last_name"))
    if roster is None:
        return features.select("member_id", F.coalesce(F.nullif(own, F.lit("")), F.col("member_id")).alias("member_name"))
    lookup = roster.select("member_id", full_name(F.col("first_name"), F.col("last_name")).alias("roster_name"))
    return features.select("member_id", own.alias("own_name")).join(lookup, "member_id", "left").select(
        "member_id",
        F.coalesce(F.nullif("own_name", F.lit("")), F.nullif("roster_name", F.lit("")), F.col("member_id")).alias(
            "member_name"
        ),
    )


def shortlist(top: DataFrame) -> DataFrame:
    """Format a top-k frame that carries feature columns and ``score``."""
    return top.select(
        "member_id",
        F.coalesce(F.nullif(full_name(F.col("first_name"), F.col("last_name")), F.lit("")), F.col("member_id")).alias(
            "member_name"
        ),
        "plan_norm",
        "tenure_bucket",
        "days_since_last_checkin",
        "attend_recent_28",
        two_decimals(F.col("score")).alias("risk_score"),
        risk_tier(F.col("score")).alias("risk_tier"),
        "rank",
    )


def tiers(scores: DataFrame) -> DataFrame:
    return scores.select("member_id", "score", risk_tier(F.col("score")).alias("risk_tier"))
