"""Jobs that read raw CSV export files with varying headers."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import EXPORT_CONFIG, ChurnConfig
from ..functions.text import is_blank
from ..functions.times import clamp_to_day, parse_checkin_time
from ..operators.backfill import activity_between
from ..operators.cleaning import ATTENDANCE_COLUMNS, current_roster, first_checkins
from ..operators.features import resolve_as_of
from ..sources import exports as ops
from ..sources.store import SnapshotStore, own_copy
from ..sources.tables import read_members, read_table
from .common import member_activity, snapshot_from
from .features import store_features

REJECTIONS_KIND = "export_rejections"
EXPORT_CHECKINS_TABLE = "export_checkins"
MERGED_ROSTER_TABLE = "merged_roster"


def report_rejections(store: SnapshotStore, rejected: DataFrame, kind: str) -> None:
    """Write the files rejected now, with their reasons, in place of the last report on this kind of file."""
    store.replace_table(f"{REJECTIONS_KIND}_{kind}", rejected)


def typed_checkins(rows: DataFrame, config: ChurnConfig) -> DataFrame:
    """Clean check-ins from conformed attendance rows."""
    ts = parse_checkin_time(F.col("class_ts"))
    typed = rows.filter(~is_blank(F.col("member_id"))).select(
        "file_name",
        "line_no",
        "member_id",
        clamp_to_day(ts, config.clock()).alias("class_ts"),
        F.coalesce(F.col("class_type"), F.lit(config.default_class_type)).alias("class_type"),
    )
    return typed.filter(F.col("class_ts").isNotNull())


def rejected_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files that cannot be read: one row per file and reason, with the
    required columns it lacks (``missing``) or that several headers name (``colliding``)."""
    found = []
    for source in ("export_lines", "export_inbox"):
        lines = read_table(spark, data_dir, source)
        # A file whose header line is missing has an empty header.
        headers = lines.groupBy("file_name").agg(F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line"))), F.lit("")).alias("line"))
        headers = headers.select("file_name", F.lit(1).cast("bigint").alias("line_no"), "line")
        for conform in (ops.conform_attendance_files, ops.conform_roster_files):
            found.append(conform(headers)[1].select(F.lit(source).alias("source"), "file_name", F.explode(F.split("problem", "; ")).alias("p")))
    problems = reduce(DataFrame.unionByName, found)
    reason, column = F.split("p", " ")[0], F.split("p", " ")[1]
    return problems.groupBy("source", "file_name", reason.alias("reason")).agg(F.sort_array(F.collect_set(column)).alias("column_names"))


def conform_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, rejected = ops.conform_attendance_files(read_table(spark, data_dir, "export_lines"))
    report_rejections(SnapshotStore.for_source(spark, data_dir), rejected, "attendance")
    return rows


def conform_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, rejected = ops.conform_roster_files(read_table(spark, data_dir, "export_lines"))
    report_rejections(SnapshotStore.for_source(spark, data_dir), rejected, "members")
    return rows


def ingest_export_files(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Typed, cleaned check-ins from the attendance export files, written to the store."""
    typed = typed_checkins(conform_attendance(spark, data_dir), config)
    return SnapshotStore.for_source(spark, data_dir).replace_table(EXPORT_CHECKINS_TABLE, typed)


def export_roster_ingest(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """One current record per member from the roster table and the roster export files together."""
    exported = conform_roster(spark, data_dir)
    members = read_members(spark, data_dir)
    firsts = first_checkins(member_activity(spark, data_dir, config), "min_ts")
    roster = current_roster(members.unionByName(exported.select(*members.columns)), None, firsts)
    return SnapshotStore.for_source(spark, data_dir).replace_table(MERGED_ROSTER_TABLE, roster)


def snapshot_from_csv_folder(
    spark: SparkSession, folder: str, config: ChurnConfig = EXPORT_CONFIG, as_of: dt.date | None = None, **names: str
) -> DataFrame:
    """The feature snapshot of a folder of raw CSV exports, written under its date.

    ``names`` may give other patterns for the attendance and the roster files than
    ``conform_folder`` has. Rejected files are reported to the folder's store and the
    others still count. Roster files are optional; without a check-in the job fails.
    """
    store = SnapshotStore.for_source(spark, folder)
    (rows, rejected), (members, rejected_rosters) = ops.conform_folder(spark, folder, **names)
    report_rejections(store, rejected, "attendance")
    report_rejections(store, rejected_rosters, "members")
    checkins = own_copy(typed_checkins(rows, config).select(*ATTENDANCE_COLUMNS))
    snapshot_date = resolve_as_of(checkins, config, as_of)
    return store_features(store, snapshot_from(checkins, activity_between(checkins, config, [snapshot_date]), members, config, snapshot_date))
