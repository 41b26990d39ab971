"""Shared inputs of the jobs: the clean log, the current roster and the snapshot.

Each job builds its plan from the landed tables under ``data_dir``; nothing is
collected to the driver except the snapshot date and, for pivots, the list of
class types.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import EXPORT_CONFIG, ChurnConfig
from ..operators.backfill import activity_between, clamp_days, daily_activity, member_aggregates
from ..operators.cleaning import clean_attendance, current_roster
from ..operators.features import EmptyLogError, checkins_as_of, feature_store, latest_possible, resolve_as_of
from ..operators.labels import label_features, training_frame
from ..operators.outreach import latest_scores
from ..sources.store import WHOLE, SnapshotStore, date_text, inputs_tag, path_exists
from ..sources.tables import read_checkins, read_members, read_table


ACTIVITY_KIND = "member_activity"
DAYS_KIND = "member_days"
DAYS_CHECKED = "member_days_checked"
# About how many check-ins of one month are aggregated together and share a file.
ROWS_PER_PART = 1_000_000


@dataclass
class Snapshot:
    attendance: DataFrame
    roster: DataFrame | None
    as_of: dt.datetime
    config: ChurnConfig
    aggregates: DataFrame
    has_checkins: bool = True

    def checkins(self) -> DataFrame:
        return checkins_as_of(self.attendance, self.as_of)

    def features(self) -> DataFrame:
        return feature_store(self.attendance, self.roster, self.as_of, self.config, self.aggregates)

    def training(self) -> DataFrame:
        return training_frame(label_features(self.features(), self.as_of))


def attendance(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return clean_attendance(read_checkins(spark, data_dir), config)


def member_activity(
    spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG, as_of: dt.datetime | None = None, others: list[dt.datetime] | None = None
) -> DataFrame:
    """Each member's check-ins in a few rows, enough for the snapshot at midnight ``as_of``
    (default: the latest possible one); later check-ins are included.

    The log is read once for them. They are stored under the date, and used again while log and rules stay the same.
    With ``others`` they are built anew and serve the snapshots of these dates as well.
    """
    store, as_of = SnapshotStore.for_source(spark, data_dir), as_of or latest_possible(config)
    rules = (config.clock(), config.default_class_type, config.share_class_type, config.recent_days, config.prior_start_days, config.prior_end_days)
    state = inputs_tag(spark, data_dir, rules, ("checkins",))
    stored = store.versions(ACTIVITY_KIND).get(date_text(as_of))
    if others or stored is None or stored.inputs != state:
        rows = activity_between(attendance(spark, data_dir, config), config, [as_of, *(others or [])])
        return store.publish(ACTIVITY_KIND, rows, as_of, inputs=state)
    return spark.read.schema(stored.schema).parquet(stored.path)


def member_days(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG, by_landing: bool = False) -> DataFrame:
    """The stored table of check-ins per member and day, brought up to date first.

    The log is parsed and aggregated once, by the month its files landed in. Later
    calls read the stored rows; when the log has changed, only the months whose
    landed rows differ are built again. Times are stored as exported and moved
    off future dates on reading, so the table outlives a change of the clock date.
    With ``by_landing``, a day has a row for each month (``landed``, its first day) in which
    its check-ins arrived; those without a landing time count as landed in 1970.
    """
    store = SnapshotStore.for_source(spark, data_dir)
    rules = f"{config.default_class_type}|{config.share_class_type}"
    state = inputs_tag(spark, data_dir, rules, ("checkins",))
    checked = store.versions(DAYS_CHECKED).get(WHOLE)
    if checked is None or checked.inputs != state:
        checkins = read_checkins(spark, data_dir)
        landed = F.coalesce(F.trunc("ingested_at", "month"), F.lit("1970-01-01").cast("date")).alias("landed")
        content = F.sum(F.xxhash64(*checkins.columns).cast("decimal(38, 0)"))
        # One row per month.
        months = checkins.groupBy(landed).agg(F.concat_ws("|", F.lit(rules), F.count("*"), content).alias("content"), F.count("*").alias("n")).collect()
        found = {date_text(r.landed): r.content for r in months}
        stored = {date: version.inputs for date, version in store.versions(DAYS_KIND).items()}
        changed = [date for date in sorted({*found, *stored}) if found.get(date) != stored.get(date)]
        if changed or not stored:
            rows = checkins.select("*", landed).filter(F.date_format("landed", "yyyy-MM-dd").isin(changed))
            clean = clean_attendance(rows, config.with_(today=dt.date.max), carry=("landed",))
            parts = max((r.n for r in months), default=0) // ROWS_PER_PART + 1
            clean = clean.withColumn("part", F.pmod(F.xxhash64("member_id"), F.lit(parts)))
            days = daily_activity(clean, config, "landed", "part", together=("landed", "part")).drop("part")
            store.write_dates(DAYS_KIND, days, F.col("landed"), [dt.date.fromisoformat(d) for d in changed or ["1970-01-01"]], found)
        store.commit(store.new_run(DAYS_CHECKED), [WHOLE], state)
    days = store.read(DAYS_KIND).drop("snapshot_date")
    return clamp_days(days if by_landing else days.drop("landed"), config.clock())


def snapshot_from(
    attendance: DataFrame, activity: DataFrame, members: DataFrame | None, config: ChurnConfig, as_of: dt.datetime, has_checkins: bool = True
) -> Snapshot:
    """The snapshot at ``as_of`` of a clean log, its activity rows and the roster's rows."""
    aggregates = member_aggregates(activity, as_of, config)
    roster = current_roster(members, None, aggregates) if members is not None else None
    return Snapshot(attendance, roster, as_of, config, aggregates, has_checkins)


def snapshot(
    spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG, requested: dt.date | None = None, with_roster: bool = True
) -> Snapshot:
    """The clean log, the snapshot instant, one per-member aggregate of the stored
    activity rows, and the roster backfilled from that same aggregate.

    ``requested`` asks for an earlier snapshot date. The roster is None where
    ``with_roster`` is false or the folder has no ``members`` table. Without any
    check-in the snapshot has no rows and stands at the latest possible date.
    """
    latest = latest_possible(config, requested)
    activity = member_activity(spark, data_dir, config, latest)
    with_roster = with_roster and path_exists(spark, f"{data_dir}/members.parquet")
    members = read_members(spark, data_dir) if with_roster else None
    try:
        as_of, has_checkins = resolve_as_of(activity, config, requested, "max_ts"), True
    except EmptyLogError:
        as_of, has_checkins = latest, False
    if as_of != latest:  # the log ends earlier
        activity = member_activity(spark, data_dir, config, as_of)
    return snapshot_from(attendance(spark, data_dir, config), activity, members, config, as_of, has_checkins)


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's chosen non-null risk score."""
    return latest_scores(read_table(spark, data_dir, "risk_scores")).filter(F.col("score").isNotNull())
