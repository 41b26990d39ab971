"""Attendance trends per member: recent windows, the first month, weekly rates and consistency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import date_lit, elapsed_days, ts_lit
from .backfill import counts_from

RECENT_WINDOWS = (14, 45, 60)
FIRST_DAYS = 30
CONSISTENCY_WEEKS = 6


def first_month_visits(attendance: DataFrame, days: DataFrame, aggregates: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per member, check-ins from the first one to ``FIRST_DAYS`` days after it, both ends included.

    Whole days come from the daily rows. Only the last day needs single check-ins, up
    to the time of day of the first one; they are matched by member and day, so a shared
    account brings no more than one day's rows to a task.
    """
    limit = F.timestamp_add("DAY", F.lit(FIRST_DAYS), F.col("first_seen"))
    last = aggregates.select("member_id", limit.alias("limit"), F.to_date(limit).alias("day"))
    seen = days.filter(counts_from() <= date_lit(as_of))
    whole = seen.join(last.withColumnRenamed("day", "last_day"), "member_id").filter("day < last_day").select("member_id", "n")
    log = attendance.filter(F.col("class_ts") <= ts_lit(as_of)).select("member_id", F.to_date("class_ts").alias("day"), "class_ts")
    ends = log.join(last, ["member_id", "day"]).filter("class_ts <= limit").select("member_id", F.lit(1).cast("bigint").alias("n"))
    return whole.union(ends).groupBy("member_id").agg(F.sum("n").alias("attendance_first_30d"))


def engagement_trends(attendance: DataFrame, days: DataFrame, aggregates: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per member with a check-in at or before midnight ``as_of``.

    ``aggregates`` are the snapshot's member aggregates and ``days`` the daily rows
    that they come from. A rate per week counts at least one week of tenure; the ratio to
    the prior windows is null without a visit in them. Consistency is the share of the last
    six weeks, each without its first instant, that have a visit.
    """
    members = aggregates.filter("lifetime_attend > 0")
    seen = days.filter(counts_from() <= date_lit(as_of))
    window = lambda length: F.sum(F.when(F.col("day") >= F.date_sub(date_lit(as_of), length), F.col("n")).otherwise(0))
    # Whole weeks between a visit and the snapshot, as a bit of a small set.
    week = F.floor(F.datediff(date_lit(as_of), counts_from()) / 7).cast("int")
    weeks = F.bit_or(F.when(week < CONSISTENCY_WEEKS, F.element_at(F.array(*[F.lit(1 << i) for i in range(CONSISTENCY_WEEKS)]), week + 1)).otherwise(0))
    recent = seen.groupBy("member_id").agg(
        *[window(length).cast("bigint").alias(f"attendance_last_{length}d") for length in RECENT_WINDOWS],
        (F.bit_count(weeks) / CONSISTENCY_WEEKS).alias("attendance_consistency_6w"),
    )
    weekly, prior = F.col("attend_recent_28") / 4, F.col("attend_prior_29_84") / 8
    tenure_weeks = F.greatest(elapsed_days(F.col("first_seen"), ts_lit(as_of)) / 7, F.lit(1.0))
    joined = members.join(recent, "member_id").join(first_month_visits(attendance, days, members, as_of), "member_id")
    return joined.select(
        "member_id",
        *[f"attendance_last_{length}d" for length in RECENT_WINDOWS],
        "attendance_first_30d",
        weekly.alias("weekly_attendance_recent"),
        (F.col("lifetime_attend") / tenure_weeks).alias("avg_weekly_attendance_lifetime"),
        (weekly - prior).alias("attendance_delta_recent_prior"),
        F.try_divide(weekly, prior).alias("attendance_ratio_recent_prior"),
        "attendance_consistency_6w",
    )
