"""Point-in-time member features as of a snapshot instant.

Everything a member row needs from the log comes from ONE grouped aggregate
(min, max, count and conditional counts), so the log is shuffled once by
member, after map-side partial aggregation. The roster join is a per-member
equi-join on the aggregate's own partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ChurnConfig
from ..functions.labels import tenure_bucket
from ..functions.text import folded
from ..functions.times import elapsed_days, ts_lit

FEATURE_COLUMNS = (
    "member_id",
    "first_seen",
    "last_checkin",
    "tenure_days",
    "days_since_last_checkin",
    "attend_recent_28",
    "attend_prior_29_84",
    "lifetime_attend",
    "class_type_share_endurance",
    "tenure_bucket",
    "snapshot_as_of",
    "plan_norm",
    "status",
    "plan_cancel_date",
    "plan_end_date",
    "member_since",
    "first_name",
    "last_name",
)

ROSTER_FEATURES = ("plan_norm", "status", "plan_cancel_date", "plan_end_date", "member_since", "first_name", "last_name")


class EmptyLogError(ValueError):
    """No check-in tells the snapshot date."""


def midnight(day: dt.date | dt.datetime) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def latest_possible(config: ChurnConfig, requested: dt.date | None = None) -> dt.datetime:
    """Midnight of the earliest of the clock date, the configured override and a requested date."""
    caps = [d for d in (config.clock(), config.as_of_override, requested) if d is not None]
    return midnight(min(d.date() if isinstance(d, dt.datetime) else d for d in caps))


def resolve_as_of(attendance: DataFrame, config: ChurnConfig, requested: dt.date | None = None, time_col: str = "class_ts") -> dt.datetime:
    """Midnight of the earliest of the latest check-in's date, the clock date,
    the configured override and an optional requested date.

    When some check-in falls on or after the earliest cap, the answer is that cap
    and a short probe (``take(1)``) proves it; only otherwise does the job scan
    for the latest check-in. An empty log is an error.
    """
    cap = latest_possible(config, requested)
    if attendance.filter(F.col(time_col) >= ts_lit(cap)).select(F.lit(1)).take(1):
        return cap
    latest = attendance.agg(F.max(time_col)).first()[0]
    if latest is None:
        raise EmptyLogError("cannot fix a snapshot date: the attendance log has no check-ins")
    return min(midnight(latest), cap)


def checkins_as_of(attendance: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Check-ins at or before the snapshot instant (later ones on that day excluded)."""
    return attendance.filter(F.col("class_ts") <= ts_lit(as_of))


def window_bounds(as_of: dt.datetime, config: ChurnConfig) -> dict[str, dt.datetime]:
    return {
        "recent_lo": as_of - dt.timedelta(days=config.recent_days),
        "prior_lo": as_of - dt.timedelta(days=config.prior_start_days),
        "prior_hi": as_of - dt.timedelta(days=config.prior_end_days),
    }


def activity_aggregates(att_as_of: DataFrame, as_of: dt.datetime, config: ChurnConfig) -> DataFrame:
    """Per member: first and last check-in, lifetime, recent and prior counts and
    the count of the share class type, in one aggregate."""
    b = window_bounds(as_of, config)
    ts = F.col("class_ts")
    return att_as_of.groupBy("member_id").agg(
        F.min(ts).alias("first_seen"),
        F.max(ts).alias("last_checkin"),
        F.count(F.lit(1)).alias("lifetime_attend"),
        F.count_if(ts.between(ts_lit(b["recent_lo"]), ts_lit(as_of))).alias("attend_recent_28"),
        F.count_if(ts.between(ts_lit(b["prior_lo"]), ts_lit(b["prior_hi"]))).alias("attend_prior_29_84"),
        F.count_if(folded(F.col("class_type")) == config.share_class_type.lower()).alias("share_count"),
    )


def activity_features(aggregates: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Derived per-member columns: elapsed days, share and tenure band."""
    a = ts_lit(as_of)
    tenure = elapsed_days(F.col("first_seen"), a)
    return aggregates.select(
        "member_id",
        "first_seen",
        "last_checkin",
        tenure.alias("tenure_days"),
        elapsed_days(F.col("last_checkin"), a).alias("days_since_last_checkin"),
        "attend_recent_28",
        "attend_prior_29_84",
        "lifetime_attend",
        F.coalesce(F.try_divide(F.col("share_count").cast("double"), F.col("lifetime_attend")), F.lit(0.0)).alias(
            "class_type_share_endurance"
        ),
        tenure_bucket(tenure).alias("tenure_bucket"),
        a.alias("snapshot_as_of"),
    )


def enrich_with_roster(members: DataFrame, roster: DataFrame | None) -> DataFrame:
    """Attach each member's current roster record; members missing from the roster
    get plan 'Other', empty names and null status and dates. Roster-only members
    are not added."""
    if roster is None:
        return members.select(
            "*",
            F.lit("Other").alias("plan_norm"),
            F.lit(None).cast("string").alias("status"),
            F.lit(None).cast(T.TimestampNTZType()).alias("plan_cancel_date"),
            F.lit(None).cast(T.TimestampNTZType()).alias("plan_end_date"),
            F.lit(None).cast(T.TimestampNTZType()).alias("member_since"),
            F.lit("").alias("first_name"),
            F.lit("").alias("last_name"),
        )
    r = roster.select("member_id", *ROSTER_FEATURES)
    joined = members.join(r, "member_id", "left")
    return joined.select(
        *[c for c in members.columns],
        F.coalesce("plan_norm", F.lit("Other")).alias("plan_norm"),
        "status",
        "plan_cancel_date",
        "plan_end_date",
        "member_since",
        F.coalesce("first_name", F.lit("")).alias("first_name"),
        F.coalesce("last_name", F.lit("")).alias("last_name"),
    )


def feature_store(
    attendance: DataFrame, roster: DataFrame | None, as_of: dt.datetime, config: ChurnConfig,
    aggregates: DataFrame | None = None,
) -> DataFrame:
    """The 18-column feature snapshot: one row per member with a check-in at or before ``as_of``.

    ``aggregates`` may carry the member aggregates of the daily activity table for this snapshot.
    """
    if aggregates is None:
        aggregates = activity_aggregates(checkins_as_of(attendance, as_of), as_of, config)
    else:
        aggregates = aggregates.filter(F.col("lifetime_attend") > 0)
    return enrich_with_roster(activity_features(aggregates, as_of), roster).select(*FEATURE_COLUMNS)


def title_case(text: str) -> str:
    """Capitalize the first letter after every non-letter, as column-name text."""
    return text.title()


def class_type_pivot(att_as_of: DataFrame) -> DataFrame:
    """Zero-filled check-in counts per member, one ``class_count_<Title>`` column per class type.

    Class types are trimmed and case-folded before pivoting, so 'Endurance' and
    'ENDURANCE ' share one column. The distinct types are read first so the pivot
    needs no extra pass; more of them than ``spark.sql.pivotMaxValues`` are an error.
    """
    keyed = att_as_of.select("member_id", folded(F.col("class_type")).alias("ctype"))
    most = int(att_as_of.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    types = sorted(r[0] for r in keyed.select("ctype").filter("ctype IS NOT NULL").distinct().limit(most + 1).collect())
    if len(types) > most:
        raise ValueError(f"more than {most} class types: too many for a column each (spark.sql.pivotMaxValues)")
    wide = keyed.groupBy("member_id").pivot("ctype", types).count().fillna(0)
    # Pivot columns come back in the order of ``types``; rename by position.
    return wide.toDF("member_id", *[f"class_count_{title_case(t)}" for t in types])
