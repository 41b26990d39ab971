"""Membership spells: when members started and left, month by month and by duration.

A membership starts at the roster's join date and ends at the cancel date, else
the end date, else never.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import is_staff_plan
from ..functions.times import elapsed_days, ts_lit


def membership_spells(roster: DataFrame) -> DataFrame:
    """Plan label, start and end per paying member; those without a start, or with an end before it, are left out."""
    left = F.coalesce("plan_cancel_date", "plan_end_date")
    spells = roster.filter(~is_staff_plan(F.col("plan_norm"))).select("plan_norm", F.col("member_since").alias("start"), left.alias("left"))
    return spells.filter("start IS NOT NULL AND (left IS NULL OR left >= start)")


def monthly_flow(spells: DataFrame, last_month: dt.date) -> DataFrame:
    """Members at the start of each month, joined, lost and left at its end, with the churn rate.

    The spells are counted per month first, so running totals go over one row a month.
    """
    month = lambda column: F.trunc(column, "month")
    events = spells.select(F.explode(F.array(F.struct(month("start").alias("month"), F.lit(1).alias("joined"), F.lit(0).alias("lost")),
                                             F.struct(month("left").alias("month"), F.lit(0).alias("joined"), F.lit(1).alias("lost")))).alias("e"))
    counts = events.filter("e.month IS NOT NULL").groupBy("e.month").agg(F.sum("e.joined").alias("joined"), F.sum("e.lost").alias("lost"))
    first = counts.agg(F.min("month").alias("first")).filter(F.col("first") <= F.lit(last_month))
    months = first.select(F.explode(F.sequence("first", F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    flow = months.join(counts, "month", "left").fillna(0, ["joined", "lost"])
    flow = flow.withColumn("opening", F.coalesce(F.sum(F.col("joined") - F.col("lost")).over(before), F.lit(0)))
    return flow.select(
        F.date_format("month", "yyyy-MM").alias("month"), "opening", "joined", "lost",
        (F.col("opening") + F.col("joined") - F.col("lost")).alias("closing"),
        F.try_divide(F.col("lost").cast("double"), F.col("opening")).alias("churn_rate"),
    )


def survival_curve(spells: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Kaplan-Meier estimate per plan label: the share of memberships that outlast each duration.

    Running totals and products go over one row per label and day of duration.
    """
    ended = F.coalesce(F.col("left") <= ts_lit(as_of), F.lit(False))
    until = F.when(ended, F.col("left")).otherwise(ts_lit(as_of))
    durations = spells.filter(F.col("start") <= ts_lit(as_of)).select("plan_norm", elapsed_days(F.col("start"), until).alias("days"), ended.alias("ended"))
    counts = durations.groupBy("plan_norm", "days").agg(F.count("*").alias("n"), F.count_if("ended").alias("ended"))
    by_days = Window.partitionBy("plan_norm").orderBy("days")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(by_days.rowsBetween(0, Window.unboundedFollowing))).filter("ended > 0")
    share = 1 - F.col("ended") / F.col("at_risk")
    # A product of shares as a sum of logarithms; once everyone has left, it is zero.
    product = F.when(F.min(share).over(by_days) <= 0, 0.0).otherwise(F.exp(F.sum(F.when(share > 0, F.log(share))).over(by_days)))
    return at_risk.select("plan_norm", "days", "at_risk", "ended", product.alias("survival"))
