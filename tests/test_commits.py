"""Stored outputs under side-by-side jobs, changed inputs and differing columns.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from fixtures import BOUNDARY_CHECKINS, BOUNDARY_ROSTER, LANDED, write_tables
from stayline.config import EXPORT_CONFIG
from stayline.operators.backfill import daily_activity
from stayline.operators.features import FEATURE_COLUMNS
from stayline.plans import backfill, common, exports, features, forecast, labels, model, reports
from stayline.sources.store import SnapshotStore
from stayline.sources.tables import SCHEMAS


@pytest.fixture()
def folder(scratch):
    return tempfile.mkdtemp(prefix="landed-", dir=scratch)


def many_members(spark, folder, n=60):
    """Members who come every few days; every third one has left, and every fourth will within a month."""
    checkins = [(f"m{i}", f"2024-{month:02d}-{1 + (i + day) % 28:02d} 09:00:00", "CrossFit") for i in range(n) for month in range(1, 10) for day in (0, 9, 17)]
    ends = lambda i: "2024-08-01" if i % 3 == 0 else f"2024-0{3 + i % 6}-20" if i % 4 == 0 else None
    roster = [(f"m{i}", "Active", "Ann", "Lee", "Unlimited" if i % 2 else "8x/month", "2024-01-01", None, ends(i)) for i in range(n)]
    return write_tables(spark, folder, checkins, roster)


def test_model_jobs_run_side_by_side(spark, fresh_store, folder):
    many_members(spark, folder)
    config = EXPORT_CONFIG.with_(gbt_rounds=2, gbt_min_rows_per_leaf=1)
    jobs = (model.train_gradient_boosted_model, model.score_members, model.feature_importance)
    with ThreadPoolExecutor(3) as pool:
        record, scores, weights = pool.map(lambda job: job(spark, folder, config).collect(), jobs)
    assert record[0].n_samples == len(scores) == 60 and len(weights) == 7
    store = SnapshotStore.for_source(spark, folder)
    assert store.versions(model.MODEL_KIND, model.MODEL_FORMAT)["2024-09-28"].path
    for path in store.superseded(model.MODEL_KIND, model.MODEL_FORMAT):
        assert path not in store.versions(model.MODEL_KIND, model.MODEL_FORMAT)["2024-09-28"].path


def test_forecast_learns_from_past_month_ends(spark, fresh_store, folder):
    many_members(spark, folder)
    config = EXPORT_CONFIG.with_(gbt_rounds=2, gbt_min_rows_per_leaf=1)
    rows = forecast.forecast_churn(spark, folder, config).collect()
    dates = {r.snapshot_as_of.date() for r in rows}
    assert dates == {dt.date(2024, 6, 30), dt.date(2024, 7, 31), dt.date(2024, 8, 31), dt.date(2024, 9, 28)}
    assert all(0 <= r.score <= 1 and (r.churned_next_30 is None) == (r.snapshot_as_of.date() == dt.date(2024, 9, 28)) for r in rows)
    metrics = SnapshotStore.for_source(spark, folder).read(forecast.FORECAST_METRICS_KIND, "json").collect()
    assert {r.snapshot_as_of.date(): r.rows for r in metrics} == {d: sum(r.snapshot_as_of.date() == d for r in rows) for d in dates - {dt.date(2024, 9, 28)}}
    write_tables(spark, folder, roster=[(f"m{i}", "Active", "Ann", "Lee", "VIP", "2024-01-01", None, None) for i in range(60)])
    assert {r.score for r in forecast.forecast_churn(spark, folder, config).collect()} == {None}


def test_backfill_forgets_members_who_left_the_log(spark, fresh_store, folder):
    write_tables(spark, folder, [("A", "2022-01-05 09:00:00", None)], BOUNDARY_ROSTER)
    assert backfill.backfill_feature_snapshots(spark, folder).count() == 32
    write_tables(spark, folder, [("A", "2024-07-05 09:00:00", None)])
    assert backfill.backfill_feature_snapshots(spark, folder).count() == 2
    assert backfill.stacked_training_snapshots(spark, folder).count() == 2


def test_daily_table_follows_the_log(spark, fresh_store, folder):
    def land(rows):
        table = [(m, t, c, landed.strftime("attendance_%Y-%m-%d.csv"), landed) for m, t, c, landed in rows]
        spark.createDataFrame(table, SCHEMAS["checkins"]).write.mode("overwrite").parquet(os.path.join(folder, "checkins.parquet"))

    def days():
        columns = ("member_id", "day", "at_midnight", "n", "share_n", "min_ts", "max_ts")
        whole = daily_activity(common.attendance(spark, folder), EXPORT_CONFIG)
        totals = lambda df: sorted(map(tuple, df.groupBy(*columns[:3]).agg(F.sum("n"), F.sum("share_n"), F.min("min_ts"), F.max("max_ts")).collect()))
        assert totals(common.member_days(spark, folder)) == totals(whole)
        return {date: version.path for date, version in SnapshotStore.for_source(spark, folder).versions(common.DAYS_KIND).items()}

    july, august = dt.datetime(2024, 7, 2), dt.datetime(2024, 8, 2)
    first = [("A", "2024-07-01 09:00:00", "Endurance", july), ("A", "2024-07-01 18:00:00", None, july), ("B", "2030-01-01", None, july)]
    land(first)
    before = days()
    land([*first, ("A", "2024-07-01 07:00:00", None, august), ("B", "2024-10-01 00:00:00", None, august)])
    after = days()
    assert after["2024-07-01"] == before["2024-07-01"] and after["2024-08-01"]
    land([("C", "2024-07-31 09:00:00", None, august)])
    assert days()["2024-07-01"] is None


def write_csv(folder, name, *lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")


def test_snapshot_from_a_folder_of_csv_files(spark, fresh_store, folder):
    write_csv(folder, "attendance_1.csv", "Member ID,Check-In Time,class type", "007,2024-09-01 09:00:00,Endurance", "", '" 8",09/02/2024 10:00,"Open, Gym"')
    write_csv(folder, "attendance_2.csv", "datetime,memberId", "2024-09-28,007", "N/A,9")
    write_csv(folder, "attendance_3.csv", "memberId,class", "9,Endurance")
    write_csv(folder, "notes.csv", "member_id,class_ts", "10,2024-09-01")
    rows = {r.member_id: r for r in exports.snapshot_from_csv_folder(spark, folder).collect()}
    assert rows.keys() == {"007", " 8"} and (rows["007"].lifetime_attend, rows["007"].class_type_share_endurance, rows["007"].plan_norm) == (2, 0.5, "Other")
    store = SnapshotStore.for_source(spark, folder)
    report = lambda: [tuple(r) for r in store.read(f"{exports.REJECTIONS_KIND}_attendance").collect()]
    assert report() == [("attendance_3.csv", "missing class_ts")]
    write_csv(folder, "attendance_3.csv", "memberId,datetime", "9,2024-09-03")
    write_csv(folder, "members_1.csv", "id,first,plan_name,end_date", "007,Ann,VIP,2024-12-01", "007,Ann,Coach,2024-11-01", "11,Bo,VIP,")
    rows = {r.member_id: r for r in exports.snapshot_from_csv_folder(spark, folder).collect()}
    assert rows.keys() == {"007", " 8", "9"} and report() == []
    assert (rows["007"].first_name, rows["007"].plan_norm, rows["007"].member_since) == ("Ann", "Unlimited", dt.datetime(2024, 9, 1, 9))
    assert features.FEATURES_KIND and store.read_latest(features.FEATURES_KIND).count() == 3
    with pytest.raises(ValueError):
        exports.snapshot_from_csv_folder(spark, tempfile.mkdtemp(dir=folder))


def test_newest_snapshot_by_date_not_by_time_of_writing(spark, fresh_store, folder):
    store = SnapshotStore(spark, folder)
    rows = lambda *names: spark.createDataFrame([("007", n) for n in names], "member_id string, first_name string")
    with pytest.raises(FileNotFoundError):
        reports.newest_features(store)
    store.write(features.FEATURES_KIND, rows("csv"), dt.date(2024, 9, 28), fmt="csv")
    assert [tuple(r) for r in reports.newest_features(store).collect()] == [("007", "csv")]
    store.write(features.FEATURES_KIND, rows("", None), dt.date(2024, 8, 31))
    store.write(features.FEATURES_KIND, rows("older"), dt.date(2024, 7, 31))
    assert {tuple(r) for r in reports.newest_features(store).collect()} == {("007", ""), ("007", None)}


def test_labels_for_snapshots_that_lack_columns(spark, fresh_store, folder):
    write_tables(spark, folder, BOUNDARY_CHECKINS, BOUNDARY_ROSTER)
    store = SnapshotStore(spark, tempfile.mkdtemp(dir=folder))
    whole = features.feature_snapshot(spark, folder)
    store.write(features.FEATURES_KIND, whole.select(*FEATURE_COLUMNS[:11]), dt.date(2024, 9, 28))
    later = whole.withColumn("snapshot_as_of", F.lit("2024-10-31").cast("timestamp_ntz")).drop("plan_cancel_date")
    store.write(features.FEATURES_KIND, later, dt.date(2024, 10, 31))
    found = {(r.snapshot_as_of.month, r.member_id): (r.plan_norm, r.churned) for r in labels.label_stored_snapshots(spark, folder, store).collect()}
    assert {m: found[9, m] for m in "ABCDE"} == {"A": ("Other", 0), "B": ("Other", 0), "C": ("Other", 1), "D": ("Other", 1), "E": ("Other", 0)}
    assert (10, "E") not in found and found[10, "B"] == ("Limited", 1) and found[10, "G"] == ("Other", 0)


def test_no_roster_is_recorded_and_gives_no_cohorts(spark, fresh_store, folder):
    from stayline.plans import cohorts

    write_tables(spark, folder, BOUNDARY_CHECKINS)
    assert labels.make_training_frame(spark, folder).count() > 0
    assert SnapshotStore.for_source(spark, folder).read(labels.TRAINING_SUMMARY_KIND, "json").first().label_mode == "no-membership-data"
    assert cohorts.cohort_retention(spark, folder).count() == cohorts.cohort_sizes(spark, folder).count() == 0


def test_roster_files_and_table_give_one_record_per_member(spark, fresh_store, folder):
    write_tables(spark, folder, [("Z", "2024-05-01 09:00:00", None)], BOUNDARY_ROSTER)
    lines = ["id,plan,end_date", "A,VIP,2024-12-31", "D,VIP,", "Z,NA,"]
    spark.createDataFrame([("members_export_1.csv", i, line) for i, line in enumerate(lines, 1)], SCHEMAS["export_lines"]).write.parquet(os.path.join(folder, "export_lines.parquet"))
    rows = {r.member_id: r for r in exports.export_roster_ingest(spark, folder).collect()}
    assert rows.keys() == set("ABCDEHZ") and rows["A"].plan == "Unlimited"
    assert (rows["D"].plan, rows["D"].first_name, rows["D"].status) == ("VIP", "", "")
    assert (rows["Z"].plan, rows["Z"].member_since) == ("", dt.datetime(2024, 5, 1, 9)) and LANDED
