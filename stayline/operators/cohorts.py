"""Monthly cohort retention.

Cohorts are roster members by join month. Activity is first reduced to
distinct (member, month) pairs, so a member with thousands of check-ins costs
at most one row per month before the join to the roster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import month_index, month_text

# Cohort months are 'yyyy-MM' text, so the sizes table has at most 12 x 10,000
# rows whatever the data volume: a proven bound that makes it safe to broadcast.
COHORT_MONTHS_BOUND = 12 * 10_000


def cohort_sizes(roster: DataFrame) -> DataFrame:
    """Distinct members per join month, over members with a join date."""
    return (
        roster.filter(F.col("member_since").isNotNull())
        .groupBy(month_text(F.col("member_since")).alias("cohort_month"))
        .agg(F.count_distinct("member_id").alias("total_members"))
    )


def member_cohorts(roster: DataFrame) -> DataFrame:
    return roster.filter(F.col("member_since").isNotNull()).select(
        "member_id", month_text(F.col("member_since")).alias("cohort_month")
    )


def cohort_monthly_active(att_as_of: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct members of each cohort checking in during each calendar month."""
    active = att_as_of.select("member_id", month_text(F.col("class_ts")).alias("attendance_month")).distinct()
    return (
        active.join(member_cohorts(roster), "member_id")
        .groupBy("cohort_month", "attendance_month")
        .agg(F.count(F.lit(1)).alias("retained_members"))
    )


def cohort_retention(active: DataFrame, sizes: DataFrame) -> DataFrame:
    """Active members over cohort size, one row per active (cohort, month)."""
    return active.join(F.broadcast(sizes), "cohort_month", "left").select(
        "cohort_month",
        "attendance_month",
        "retained_members",
        "total_members",
        F.try_divide(F.col("retained_members").cast("double"), F.col("total_members")).alias("retention_rate"),
    )


def cohort_matrix(retention: DataFrame) -> DataFrame:
    """Retention indexed by whole months since joining (negative before the join month)."""
    return retention.select(
        "cohort_month",
        "attendance_month",
        (month_index(F.col("attendance_month")) - month_index(F.col("cohort_month"))).cast("int").alias(
            "months_since_join"
        ),
        "retention_rate",
    )


def retention_curve(matrix_counts: DataFrame, sizes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Average retention by months since joining over cohorts old enough to reach it.

    ``matrix_counts`` carries cohort_month, months_since_join and retained_members.
    Each cohort expands to one row per month it has reached (months x cohorts,
    small), then joins its own counts.
    """
    snap_idx = as_of.year * 12 + as_of.month
    eligible = (
        sizes.select("cohort_month", "total_members", month_index(F.col("cohort_month")).alias("ci"))
        .filter(F.col("ci") <= snap_idx)
        .select("cohort_month", "total_members", F.explode(F.sequence(F.lit(0), F.lit(snap_idx) - F.col("ci"))).alias("months_since_join"))
    )
    counts = matrix_counts.filter(F.col("months_since_join") >= 0).select("cohort_month", "months_since_join", "retained_members")
    return (
        eligible.join(counts, ["cohort_month", "months_since_join"], "left")
        .groupBy("months_since_join")
        .agg(
            F.count(F.lit(1)).alias("cohorts"),
            F.coalesce(F.sum("retained_members"), F.lit(0)).cast("bigint").alias("retained"),
            F.sum("total_members").cast("bigint").alias("members"),
        )
        .select(
            F.col("months_since_join").cast("int").alias("months_since_join"),
            "cohorts",
            "retained",
            "members",
            F.try_divide(F.col("retained").cast("double"), F.col("members")).alias("retention_rate"),
        )
    )


def churn_by_cohort(training: DataFrame) -> DataFrame:
    return training.groupBy(month_text(F.col("member_since")).alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("churned").cast("bigint").alias("churned"),
    ).withColumn("churn_rate", F.col("churned") / F.col("members"))
