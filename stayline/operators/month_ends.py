"""Month-end snapshots from check-ins alone: how late files changed them, and who stopped coming.

Both start from daily rows (``operators.backfill.daily_activity``) and expand each
only to the dates that it concerns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ChurnConfig
from ..functions.times import elapsed_days
from .backfill import counts_from, multi_snapshot_features

# A member who leaves has been away for the last 14 of the 30 days after a snapshot.
AWAY_FROM_DAY = 16
AWAY_TO_DAY = 30


def _dates(dates: list[dt.datetime]) -> Column:
    return F.array(*[F.lit(d.date()) for d in sorted(dates)])


def restated_activity(daily: DataFrame, dates: list[dt.datetime], config: ChurnConfig) -> DataFrame:
    """Members' activity at each month end as first published and as known now, where the two differ.

    ``daily`` has a row per member, day and month of landing (``landed``). ``dates``
    are last days of months, so a snapshot first knew what landed up to its own month.
    A day's check-ins enter the running totals once as known now and once as known
    first; in between they leave an empty entry for every date that lacked them, so
    each differing snapshot has its row without a table of all members and dates.
    """
    at, last = _dates(dates), len(dates)
    first_after = lambda day: F.size(F.filter(at, lambda a: a < day))
    rows = daily.withColumn("now_from", first_after(counts_from())).filter(F.col("now_from") < last)
    rows = rows.withColumn("first_from", F.greatest("now_from", first_after(F.col("landed"))))

    def entry(i: Column) -> Column:
        recent = F.date_sub(F.get(at, i), config.recent_days) <= F.col("day")
        known, starts_now, starts_first = i >= F.col("first_from"), i == F.col("now_from"), i == F.col("first_from")
        count = lambda condition: F.when(condition, F.col("n")).otherwise(F.lit(0).cast("bigint"))
        return F.struct(
            i.alias("i"), count(starts_now).alias("now_n"), count(starts_first).alias("first_n"),
            count(recent).alias("now_recent"), count(recent & known).alias("first_recent"),
            F.when(starts_now, F.col("max_ts")).alias("now_last"), F.when(starts_first, F.col("max_ts")).alias("first_last"),
        )

    concerned = F.filter(
        F.sequence(F.col("now_from"), F.lit(last - 1)),
        lambda i: (i <= F.col("first_from")) | (F.date_sub(F.get(at, i), config.recent_days) <= F.col("day")),
    )
    entries = rows.select("member_id", F.explode(F.transform(concerned, entry)).alias("e")).select("member_id", "e.*")
    counts = ("now_n", "first_n", "now_recent", "first_recent")
    entries = entries.groupBy("member_id", "i").agg(*[F.sum(c).alias(c) for c in counts], *[F.max(c).alias(c) for c in ("now_last", "first_last")])
    upto = Window.partitionBy("member_id").orderBy("i")
    as_of = F.get(at, F.col("i")).cast("timestamp_ntz")
    known = entries.select(
        as_of.alias("snapshot_as_of"),
        "member_id",
        F.sum("first_n").over(upto).alias("first_lifetime_attend"),
        F.sum("now_n").over(upto).alias("now_lifetime_attend"),
        F.col("first_recent").alias("first_attend_recent_28"),
        F.col("now_recent").alias("now_attend_recent_28"),
        elapsed_days(F.max("first_last").over(upto), as_of).alias("first_days_since_last_checkin"),
        elapsed_days(F.max("now_last").over(upto), as_of).alias("now_days_since_last_checkin"),
    )
    return known.filter("first_lifetime_attend <> now_lifetime_attend")


def inactivity_labels(daily: DataFrame, dates: list[dt.datetime], config: ChurnConfig) -> DataFrame:
    """Features of the members active before each date, and whether they have stopped coming 30 days later.

    ``churned_next_30`` is 1 without a check-in from day 16 to day 30 after the
    date, both midnights included.
    """
    at = _dates(dates)
    active = multi_snapshot_features(daily, None, dates, config).filter("attend_recent_28 >= 1")
    later = F.filter(at, lambda a: (F.date_add(a, AWAY_FROM_DAY) <= F.col("day")) & (counts_from() <= F.date_add(a, AWAY_TO_DAY)))
    later = F.transform(later, lambda a: a.cast("timestamp_ntz"))
    stayed = daily.select("member_id", F.explode(later).alias("snapshot_as_of")).distinct().withColumn("stayed", F.lit(True))
    labelled = active.join(stayed, ["snapshot_as_of", "member_id"], "left")
    return labelled.select(
        "snapshot_as_of", "member_id", "days_since_last_checkin", "attend_recent_28", "attend_prior_29_84", "lifetime_attend",
        "tenure_days", "tenure_bucket", F.col("stayed").isNull().cast("bigint").alias("churned_next_30"),
    )
