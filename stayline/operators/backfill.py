"""Member activity by day, and feature snapshots for one or many dates from it.

Replicating every check-in once per snapshot date would multiply the log by the
number of dates. Instead the log is first reduced to one row per member, day
and "at exactly midnight" flag, or per member and stretch of days that the
snapshots treat alike (partial aggregates), then:

* each daily row is met with the first snapshot that sees it and with the two or
  three whose windows (recent 28 days, prior 29-84 days) contain that day, and one
  aggregate per member and snapshot takes both;
* a window over at most one row per snapshot date per member turns lifetime figures
  (first and last check-in, counts) into running totals.

Every step is output-sized or smaller, and no task ever holds all the rows of
one member: a shared account with a third of the log is one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ChurnConfig
from ..functions.labels import tenure_bucket
from ..functions.text import folded
from ..functions.times import clamp_to_day, date_lit, elapsed_days
from .features import FEATURE_COLUMNS, enrich_with_roster, midnight


def daily_activity(attendance: DataFrame, config: ChurnConfig, *keys: str, together: tuple[str, ...] = ()) -> DataFrame:
    """One row per member, day and midnight flag (and further ``keys``): counts and first/last time.

    Rows are dealt to tasks by ``together``, a part of the keys, where it is given: its groups then
    end up in one task each, ready to be written, and the log moves only once.
    """
    shares = folded(F.col("class_type")) == config.share_class_type.lower()
    rows = attendance.select("member_id", "class_ts", shares.alias("shares"), *keys)
    if together:
        rows = rows.repartition(*together)
    ts = F.col("class_ts")
    day = F.to_date(ts)
    return rows.groupBy(
        "member_id", day.alias("day"), (ts == day.cast("timestamp_ntz")).alias("at_midnight"), *keys
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("shares").alias("share_n"),
        F.min(ts).alias("min_ts"),
        F.max(ts).alias("max_ts"),
    )


def activity_between(attendance: DataFrame, config: ChurnConfig, dates: list[dt.datetime]) -> DataFrame:
    """``daily_activity`` in fewer rows: days that no snapshot of ``dates`` tells apart share one.

    Such days lie in the same windows of every snapshot (``dates`` are midnights), so any of them can
    stand for all. A member has a row per stretch between two window ends, at most, and
    tasks add up their own check-ins before anything is moved.
    """
    moment, one_day = dt.timedelta(microseconds=1), dt.timedelta(days=1)
    starts = {start for date in dates for start in (
        date + moment,
        date - dt.timedelta(days=config.recent_days),
        date - dt.timedelta(days=config.prior_end_days) + moment,
        date - dt.timedelta(days=config.prior_start_days),
    )}
    # The stretch of every midnight, and of the rest of its day, from the day before the first start on.
    first = midnight(min(starts)) - one_day
    places = 2 * ((max(starts) - first).days + 1)
    stretches = [sum(start <= first + place // 2 * one_day + place % 2 * moment for start in starts) for place in range(places)]
    ts = F.col("class_ts")
    place = 2 * F.datediff(F.to_date(ts), date_lit(first)) + (ts > F.to_date(ts).cast("timestamp_ntz")).cast("int")
    table = F.split(F.lit(",".join(map(str, stretches))), ",").cast("array<int>")
    stretch = F.element_at(table, F.greatest(F.least(place, F.lit(places - 1)), F.lit(0)) + 1)
    shares = folded(F.col("class_type")) == config.share_class_type.lower()
    totals = attendance.groupBy("member_id", stretch.alias("stretch")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(shares).alias("share_n"),
        F.min(ts).alias("min_ts"),
        F.max(ts).alias("max_ts"),
    )
    day = F.to_date("min_ts")
    return totals.select("member_id", day.alias("day"), (F.col("min_ts") == day.cast("timestamp_ntz")).alias("at_midnight"), "n", "share_n", "min_ts", "max_ts")


def clamp_days(daily: DataFrame, today: dt.date) -> DataFrame:
    """``daily_activity`` rows dated after ``today`` moved back onto it, as their check-ins would be."""
    moved = {c: clamp_to_day(F.col(c), today) for c in ("min_ts", "max_ts")}
    return daily.withColumns({"day": F.least("day", date_lit(today)), **moved})


def counts_from() -> Column:
    """The first date whose midnight has a daily row's check-ins behind it: the day
    itself for check-ins at exactly midnight, otherwise the next day."""
    return F.when(F.col("at_midnight"), F.col("day")).otherwise(F.date_add("day", 1))


def member_aggregates(daily: DataFrame, as_of: dt.datetime, config: ChurnConfig) -> DataFrame:
    """Per member, from daily rows: the first check-in of all time (for roster join
    dates) and the activity figures of the snapshot at midnight ``as_of``. Members whose
    check-ins all lie after it have ``lifetime_attend`` 0."""
    day, reached = F.col("day"), counts_from()
    before = lambda days: F.date_sub(date_lit(as_of), days)
    seen = reached <= date_lit(as_of)
    recent = seen & (day >= before(config.recent_days))
    prior = (reached <= before(config.prior_end_days)) & (day >= before(config.prior_start_days))
    total = lambda condition, n="n": F.coalesce(F.sum(F.when(condition, F.col(n))), F.lit(0)).cast("bigint")
    return daily.groupBy("member_id").agg(
        F.min("min_ts").alias("first_checkin"),
        F.min(F.when(seen, F.col("min_ts"))).alias("first_seen"),
        F.max(F.when(seen, F.col("max_ts"))).alias("last_checkin"),
        total(seen).alias("lifetime_attend"),
        total(recent).alias("attend_recent_28"),
        total(prior).alias("attend_prior_29_84"),
        total(seen, "share_n").alias("share_count"),
    )


def multi_snapshot_features(
    daily: DataFrame, roster: DataFrame | None, dates: list[dt.datetime], config: ChurnConfig
) -> DataFrame:
    """The 18 feature columns for every (snapshot date, member with a check-in at
    or before it); ``dates`` are midnights."""
    days = sorted({d.date() for d in dates})
    k = len(days)

    def dates_before(day: Column) -> Column:
        """How many snapshot dates lie before ``day``: the number of the first that doesn't."""
        return sum(((F.lit(d) < day).cast("int") for d in days), F.lit(0))

    # A daily row counts from snapshot i0 on, as recent before recent_end and as prior from prior_start to prior_end.
    keyed = daily.withColumn("m", counts_from()).select(
        "member_id", "n", "share_n", "min_ts", "max_ts",
        dates_before(F.col("m")).alias("i0"),
        dates_before(F.date_add("day", config.recent_days + 1)).alias("recent_end"),
        dates_before(F.date_add("m", config.prior_end_days)).alias("prior_start"),
        dates_before(F.date_add("day", config.prior_start_days + 1)).alias("prior_end"),
    )
    last = F.greatest("i0", F.col("recent_end") - 1, F.col("prior_end") - 1)
    met = keyed.filter(F.col("i0") < k).select("*", F.explode(F.sequence("i0", last)).alias("i"))
    first, i = F.col("i") == F.col("i0"), F.col("i")
    total = lambda condition, column="n": F.sum(F.when(condition, F.col(column)).otherwise(0))
    changes = met.groupBy("member_id", "i").agg(
        total(first).alias("dn"),
        total(first, "share_n").alias("dshare"),
        F.min(F.when(first, F.col("min_ts"))).alias("dmin"),
        F.max(F.when(first, F.col("max_ts"))).alias("dmax"),
        total(i < F.col("recent_end")).alias("recent"),
        total((i >= F.col("prior_start")) & (i < F.col("prior_end"))).alias("prior"),
    )

    # Running totals hold until the member's next change; windowed counts belong to one snapshot only.
    in_order = Window.partitionBy("member_id").orderBy("i")
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    lifetime = changes.select(
        "member_id", "i", "recent", "prior",
        F.sum("dn").over(upto).alias("lifetime_attend"),
        F.sum("dshare").over(upto).alias("share_count"),
        F.min("dmin").over(upto).alias("first_seen"),
        F.max("dmax").over(upto).alias("last_checkin"),
        F.lead("i", 1, k).over(in_order).alias("next"),
    ).select("*", F.explode(F.sequence("i", F.col("next") - 1)).alias("at"))

    windowed = lambda column: F.when(F.col("at") == F.col("i"), F.col(column)).otherwise(0).cast("bigint")
    a = F.element_at(F.array(*[F.lit(d) for d in days]), F.col("at") + 1).cast("timestamp_ntz")
    tenure = elapsed_days(F.col("first_seen"), a)
    members = lifetime.select(
        "member_id",
        "first_seen",
        "last_checkin",
        tenure.alias("tenure_days"),
        elapsed_days(F.col("last_checkin"), a).alias("days_since_last_checkin"),
        windowed("recent").alias("attend_recent_28"),
        windowed("prior").alias("attend_prior_29_84"),
        F.col("lifetime_attend").cast("bigint").alias("lifetime_attend"),
        (F.col("share_count") / F.col("lifetime_attend")).alias("class_type_share_endurance"),
        tenure_bucket(tenure).alias("tenure_bucket"),
        a.alias("snapshot_as_of"),
    )
    return enrich_with_roster(members, roster).select(*FEATURE_COLUMNS)
