"""Stored outputs follow the data: empty results, changed inputs, exact ids, any time zone.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fixtures import BOUNDARY_CHECKINS, BOUNDARY_ROSTER, BOUNDARY_SCORES, write_tables
from landed import data_dir
from stayline.config import EXPORT_CONFIG
from stayline.operators.backfill import activity_between, daily_activity, member_aggregates, multi_snapshot_features
from stayline.operators.cleaning import clean_attendance
from stayline.operators.features import class_type_pivot, feature_store
from stayline.plans import backfill, cohorts, common, features, labels, model, outreach, reports, streams
from stayline.sources.store import SnapshotStore
from stayline.sources.tables import SCHEMAS


@pytest.fixture()
def folder(scratch):
    return tempfile.mkdtemp(prefix="landed-", dir=scratch)


def write_published(spark, folder):
    """Published artifacts without a row, as the dashboard needs both tables."""
    for name in ("importance_snapshots", "run_metadata"):
        spark.createDataFrame([], SCHEMAS[name]).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_no_checkins_give_empty_results(spark, fresh_store, folder):
    write_tables(spark, folder, [], BOUNDARY_ROSTER, [])
    write_published(spark, folder)
    assert cohorts.cohort_retention(spark, folder).count() == 0
    assert features.generate_feature_store(spark, folder).count() == 0
    kpis = reports.refresh_dashboard(spark, folder).first()
    assert kpis.snapshot_date is None and kpis.positive_rate is None


def test_all_staff_roster_trains_nothing(spark, fresh_store, folder):
    staff = [(m, "Active", "Ann", "Coach", "Coach", "2023-01-01", None, None) for m in "ABCDEFG"]
    write_tables(spark, folder, BOUNDARY_CHECKINS, staff, BOUNDARY_SCORES)
    assert labels.make_training_frame(spark, folder).count() == 0
    record = model.train_gradient_boosted_model(spark, folder).first()
    assert (record.n_samples, record.pr_auc) == (0, None)
    assert model.feature_importance(spark, folder).count() == 0
    assert outreach.publish_outreach(spark, folder).count() == 0


def test_rerun_without_rows_replaces_the_shortlist(spark, fresh_store, folder):
    write_tables(spark, folder, BOUNDARY_CHECKINS, BOUNDARY_ROSTER, BOUNDARY_SCORES)
    assert outreach.publish_outreach(spark, folder).count() > 0
    write_tables(spark, folder, scores=[("nobody", 0.5)])
    assert outreach.publish_outreach(spark, folder).count() == 0
    assert SnapshotStore.for_source(spark, folder).read(outreach.OUTREACH_KIND, "csv").count() == 0


def test_outputs_follow_new_checkins(spark, fresh_store, folder):
    write_tables(spark, folder, BOUNDARY_CHECKINS, BOUNDARY_ROSTER, BOUNDARY_SCORES)
    write_published(spark, folder)
    first = backfill.backfill_feature_snapshots(spark, folder).count()
    rate = reports.refresh_dashboard(spark, folder).first().positive_rate
    write_tables(spark, folder, [*BOUNDARY_CHECKINS, ("Z", "2022-01-10 09:00:00", "CrossFit")])
    assert backfill.backfill_feature_snapshots(spark, folder).count() == first + 32
    again = reports.refresh_dashboard(spark, folder).first().positive_rate
    training = labels.make_training_frame(spark, folder)
    assert again == training.agg(F.avg("churned")).first()[0] != rate


def test_ids_keep_outer_spaces_in_the_csv_copy(spark, fresh_store, folder):
    write_tables(spark, folder, [(" 007", "2024-09-01 09:00:00", "CrossFit"), ("007", "2024-09-28 09:00:00", "CrossFit"), ("007", "2024-09-02 09:00:00", "CrossFit")], BOUNDARY_ROSTER)
    assert {r.member_id for r in features.generate_feature_store(spark, folder).collect()} == {" 007", "007"}
    stored = SnapshotStore.for_source(spark, folder).read(features.FEATURES_KIND, "csv")
    assert {r.member_id for r in stored.collect()} == {" 007", "007"}


@pytest.mark.parametrize("zone", ["UTC", "America/Havana", "Africa/Cairo"])
def test_elapsed_days_ignore_the_session_time_zone(spark, fresh_store, folder, zone):
    write_tables(spark, folder, [("A", "2024-03-10 00:00:00", "CrossFit"), ("B", "2024-04-26 00:00:00", "CrossFit"), ("B", "2024-09-28 00:00:00", "CrossFit")])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        days = {r.member_id: r.tenure_days for r in features.generate_feature_store(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == {"A": 202, "B": 155}


def test_snapshot_for_an_earlier_date_without_a_roster(spark, fresh_store, folder):
    write_tables(spark, folder, BOUNDARY_CHECKINS)
    rows = features.generate_feature_store(spark, folder, as_of=dt.date(2024, 7, 1)).collect()
    assert {(r.member_id, r.plan_norm, r.first_name, r.status) for r in rows} == {(m, "Other", "", None) for m in "ABCD"}
    assert {r.snapshot_as_of for r in rows} == {dt.datetime(2024, 7, 1)}


def test_streams_read_a_folder_of_part_files(spark, fresh_store, folder):
    write_tables(spark, folder, BOUNDARY_CHECKINS)  # Spark writes a folder
    assert streams.stream_clean_checkins(spark, folder).count() == 15
    assert streams.stream_member_activity(spark, folder).count() == 7
    assert streams.stream_daily_checkins(spark, folder).agg(F.sum(F.col("on_time") + F.col("late"))).first()[0] == 15


def test_too_many_class_types_for_columns(spark):
    log = spark.range(5).selectExpr("'A' AS member_id", "concat('type ', id) AS class_type")
    assert len(class_type_pivot(log).columns) == 6
    spark.conf.set("spark.sql.pivotMaxValues", "4")
    try:
        with pytest.raises(ValueError, match="too many"):
            class_type_pivot(log)
    finally:
        spark.conf.unset("spark.sql.pivotMaxValues")


def test_tuning_uses_the_models_rounds(spark, fresh_store):
    config = EXPORT_CONFIG.with_(gbt_rounds=3)
    assert {r.rounds for r in model.tune_churn_model(spark, data_dir("sf0.01"), config).collect()} == {3}


def test_daily_rows_take_one_shuffle(spark):
    rows = [(f"{i % 7}", dt.datetime(2024, 1, 1 + i % 3, i % 2 * 5), "Endurance" if i % 4 else None, dt.date(2024, 1 + i % 2, 1), i % 7 % 2) for i in range(200)]
    log = spark.createDataFrame(rows, "member_id string, class_ts timestamp_ntz, class_type string, landed date, part int")
    days = daily_activity(log, EXPORT_CONFIG, "landed", "part", together=("landed", "part"))
    assert days._jdf.queryExecution().sparkPlan().toString().count("HashAggregate") == 2
    assert days._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(str, days.collect())) == sorted(map(str, daily_activity(log, EXPORT_CONFIG, "landed", "part").collect()))


def test_many_snapshots_read_the_daily_rows_once(spark, scratch):
    rows = [(f"{i % 5}", dt.datetime(2024, 1, 1) + dt.timedelta(days=i * i % 170, hours=i % 3 * 9), "Endurance" if i % 4 else "Yoga") for i in range(120)]
    log = spark.createDataFrame(rows, "member_id string, class_ts timestamp_ntz, class_type string")
    path = f"{tempfile.mkdtemp(dir=scratch)}/days"
    daily_activity(log, EXPORT_CONFIG).write.parquet(path)
    dates = [dt.datetime(2024, 1, 20), dt.datetime(2024, 1, 22), dt.datetime(2024, 2, 29), dt.datetime(2024, 6, 1), dt.datetime(2024, 12, 1)]
    found = multi_snapshot_features(spark.read.parquet(path), None, dates, EXPORT_CONFIG)
    assert found._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
    alone = [row for date in dates for row in feature_store(log, None, date, EXPORT_CONFIG).collect()]
    assert sorted(map(str, found.collect())) == sorted(map(str, alone))


def test_few_rows_per_member_give_the_same_snapshots(spark):
    """Check-ins (made up) at, just before and just after both ends of every window."""
    dates = [dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 29), dt.datetime(2024, 4, 30)]
    ends = [date - dt.timedelta(days=days) for date in dates for days in (0, 28, 29, 84)]
    times = [end + dt.timedelta(microseconds=shift) for end in ends for shift in (-1, 0, 1)]
    times += [dt.datetime(1999, 5, 1, 8), dt.datetime(2030, 1, 1)] + [dt.datetime(2024, 3, 1, hour) for hour in range(20)]
    rows = [(f"{i % 3}{part}", time, "Endurance " if i % 4 else "Yoga") for i, time in enumerate(times) for part in "ab"]
    log = spark.createDataFrame(rows, "member_id string, class_ts timestamp_ntz, class_type string")
    activity = activity_between(log, EXPORT_CONFIG, dates)
    assert activity.count() < daily_activity(log, EXPORT_CONFIG).count() and activity.agg(F.sum("n")).first()[0] == len(rows)
    found = multi_snapshot_features(activity, None, dates, EXPORT_CONFIG)
    alone = [row for date in dates for row in feature_store(log, None, date, EXPORT_CONFIG).collect()]
    assert sorted(map(str, found.collect())) == sorted(map(str, alone))
    for date in dates:
        aggregates = member_aggregates(activity_between(log, EXPORT_CONFIG, [date]), date, EXPORT_CONFIG)
        one = feature_store(log, None, date, EXPORT_CONFIG, aggregates)
        assert sorted(map(str, one.collect())) == sorted(str(row) for row in alone if row.snapshot_as_of == date)


def test_snapshots_store_no_daily_rows(spark, fresh_store, folder):
    write_tables(spark, folder, BOUNDARY_CHECKINS, BOUNDARY_ROSTER)
    store = SnapshotStore.for_source(spark, folder)
    rows = features.generate_feature_store(spark, folder).count()
    assert rows and not store.versions(common.DAYS_KIND)
    kept = store.versions(common.ACTIVITY_KIND)["2024-09-28"].path
    assert features.feature_snapshot(spark, folder).count() == rows
    assert store.versions(common.ACTIVITY_KIND)["2024-09-28"].path == kept
    write_tables(spark, folder, BOUNDARY_CHECKINS[:1])
    assert features.feature_snapshot(spark, folder).count() == 1


def test_backfill_stores_no_daily_rows(spark, fresh_store, folder):
    write_tables(spark, folder, [("A", "2022-01-05 09:00:00", None)], BOUNDARY_ROSTER)
    assert backfill.backfill_feature_snapshots(spark, folder).count() == 32
    assert not SnapshotStore.for_source(spark, folder).versions(common.DAYS_KIND)


def test_checkin_times_are_parsed_once(spark):
    log = spark.createDataFrame([("A", "2024-01-05 09:00:00", None), ("A", "2024-02-30", None), ("B", None, None)], "member_id string, check_in_time string, class_type string")
    clean = clean_attendance(log, EXPORT_CONFIG)
    assert clean._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 2
    assert [tuple(r) for r in clean.collect()] == [("A", dt.datetime(2024, 1, 5, 9), "CrossFit")]
