"""Cleaning the check-in log and the roster.

All row-level rules are column expressions in one projection and one filter, so
cleaning is a single map-only stage with no shuffle. The roster needs two
shuffles: the first check-in per member (a partial aggregate, so a shared
drop-in account with a third of all rows costs one row per task), and the
latest record per member (a ``max`` over an ordering struct, also partial).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ChurnConfig
from ..functions.labels import normalize_plan
from ..functions.text import empty_if_null, is_blank, missing_to_null
from ..functions.times import clamp_to_day, parse_checkin_time, parse_roster_date

ATTENDANCE_COLUMNS = ("member_id", "class_ts", "class_type")
ROSTER_DATE_COLUMNS = ("member_since", "plan_cancel_date", "plan_end_date")
ROSTER_COLUMNS = (
    "member_id",
    "status",
    "first_name",
    "last_name",
    "plan",
    "plan_norm",
    "plan_cancel_date",
    "plan_end_date",
    "member_since",
)


def parse_checkin_times(checkins: DataFrame) -> DataFrame:
    """Rows whose check-in time reads in an accepted layout, with the parsed ``class_ts``."""
    return (
        checkins.select("member_id", "check_in_time", parse_checkin_time(F.col("check_in_time")).alias("class_ts"))
        .filter(F.col("class_ts").isNotNull())
    )


def clamp_future_checkins(parsed: DataFrame, today: dt.date) -> DataFrame:
    """Move times dated after ``today`` back onto ``today``; ``clamped`` marks moved rows."""
    return parsed.select(
        "member_id",
        "check_in_time",
        clamp_to_day(F.col("class_ts"), today).alias("class_ts"),
        (F.to_date("class_ts") > F.lit(today)).alias("clamped"),
    )


def clean_attendance(checkins: DataFrame, config: ChurnConfig, carry: tuple[str, ...] = ()) -> DataFrame:
    """The clean attendance log: one row per kept check-in, repeats kept.

    Drops rows without an id or a readable time, clamps future dates onto the
    clock date and defaults a missing class type. ``carry`` names extra input
    columns to pass through (landing file and time, for streams).
    """
    ts = parse_checkin_time(F.col("check_in_time"))
    return (
        checkins.filter(~is_blank(F.col("member_id")))
        .select(
            "member_id",
            # Exploding one value keeps the filter below behind it: each time is parsed once, not once more to test it.
            F.explode(F.array(ts)).alias("class_ts"),
            F.coalesce(missing_to_null(F.col("class_type")), F.lit(config.default_class_type)).alias("class_type"),
            *carry,
        )
        .filter(F.col("class_ts").isNotNull())
        .withColumn("class_ts", clamp_to_day(F.col("class_ts"), config.clock()))
    )


def type_roster(members: DataFrame) -> DataFrame:
    """Typed roster rows: every row with an id, dates parsed, missing text filled."""
    return members.filter(~is_blank(F.col("member_id"))).select(
        "member_id",
        empty_if_null(F.lower("status")).alias("status"),
        empty_if_null(F.col("first_name")).alias("first_name"),
        empty_if_null(F.col("last_name")).alias("last_name"),
        empty_if_null(F.col("plan")).alias("plan"),
        *[parse_roster_date(F.col(c)).alias(c) for c in ROSTER_DATE_COLUMNS],
    )


def first_checkins(attendance: DataFrame, time_col: str = "class_ts") -> DataFrame:
    """Earliest check-in per member over the whole log, with no snapshot cut."""
    return attendance.groupBy("member_id").agg(F.min(time_col).alias("first_checkin"))


def backfill_member_since(typed_roster: DataFrame, attendance: DataFrame | None, firsts: DataFrame | None = None) -> DataFrame:
    """Roster rows with a missing join date filled from the member's first check-in.

    Keeps ``roster_member_since`` (the row's own value) and ``first_checkin``.
    ``firsts`` (member_id, first_checkin) may be given instead of the log, when
    a job already aggregates the log per member.
    """
    if firsts is None:
        firsts = first_checkins(attendance)
    return (
        typed_roster.withColumnRenamed("member_since", "roster_member_since")
        .join(firsts.select("member_id", "first_checkin"), "member_id", "left")
        .withColumn("member_since", F.coalesce("roster_member_since", "first_checkin"))
    )


def _last_first(col: str):
    """Ordering key placing nulls after every value, for an ascending sort."""
    return [F.col(col).isNull(), F.col(col)]


def latest_roster_record(roster: DataFrame) -> DataFrame:
    """One row per member: the last by end, cancel and join date, then the text
    columns, each ascending with nulls last. An open-ended plan (null end date)
    therefore beats any dated one, and exact repeats collapse.

    Runs as a partial ``max`` of an ordering struct, never collecting a
    member's rows into one place.
    """
    keep = ("status", "first_name", "last_name", "plan", "plan_cancel_date", "plan_end_date", "member_since")
    order = (
        _last_first("plan_end_date")
        + _last_first("plan_cancel_date")
        + _last_first("member_since")
        + _last_first("plan")
        + _last_first("status")
        + _last_first("first_name")
        + _last_first("last_name")
    )
    fields = [c.alias(f"k{i}") for i, c in enumerate(order)] + [F.col(c).alias(c) for c in keep]
    return (
        roster.groupBy("member_id")
        .agg(F.max(F.struct(*fields)).alias("r"))
        .select("member_id", *[F.col(f"r.{c}").alias(c) for c in keep])
    )


def current_roster(members: DataFrame, attendance: DataFrame | None, firsts: DataFrame | None = None) -> DataFrame:
    """The roster as every job uses it: one typed, backfilled record per member
    with its normalized plan label."""
    backfilled = backfill_member_since(type_roster(members), attendance, firsts).drop("roster_member_since", "first_checkin")
    latest = latest_roster_record(backfilled)
    return latest.select(
        "member_id",
        "status",
        "first_name",
        "last_name",
        "plan",
        normalize_plan(F.col("plan")).alias("plan_norm"),
        "plan_cancel_date",
        "plan_end_date",
        "member_since",
    )


def distinct_plans(members: DataFrame, classifier, label: str) -> DataFrame:
    """One row per distinct plan text (null is one row) with its label."""
    return members.select("plan").distinct().select("plan", classifier(F.col("plan")).alias(label))
