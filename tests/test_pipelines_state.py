"""Restartable work: the backfill resumes and reruns per date; streams neither
lose nor repeat rows across stops, restarts and late files."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from landed import data_dir
from stayline.config import EXPORT_CONFIG
from stayline.operators.cleaning import clean_attendance
from stayline.plans import backfill
from stayline.sources.store import SnapshotStore
from stayline.sources.tables import read_checkins
from stayline.streaming import checkins as streams


def test_backfill_resumes_and_reruns_one_date(spark, fresh_store):
    d = data_dir("sf0.001")
    dates = backfill.backfill_dates()
    assert len(dates) == 32
    built = backfill.build_feature_backfill(spark, d, dates=dates[:5])
    assert built == dates[:5]
    built = backfill.build_feature_backfill(spark, d)
    assert built == dates[5:]
    assert backfill.build_feature_backfill(spark, d) == []
    store = SnapshotStore.for_source(spark, d)
    before = store.read(backfill.BACKFILL_KIND).groupBy("snapshot_date").count().collect()
    assert backfill.build_feature_backfill(spark, d, dates=[dates[3]], rebuild=True) == [dates[3]]
    after = store.read(backfill.BACKFILL_KIND).groupBy("snapshot_date").count().collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))


def _land(spark, source, landing, lo, hi):
    """Copy check-in rows landed in [lo, hi) into the landing folder as new files."""
    part = source.filter((F.col("ingested_at") >= lo) & (F.col("ingested_at") < hi))
    out = tempfile.mkdtemp(prefix="batch-", dir=landing)
    part.coalesce(2).write.mode("overwrite").parquet(out + "/files")
    for name in os.listdir(out + "/files"):
        if name.endswith(".parquet"):
            shutil.move(os.path.join(out, "files", name), os.path.join(landing, f"checkins-{os.path.basename(out)}-{name}"))
    shutil.rmtree(out)


@pytest.mark.parametrize("cuts", [["2023-01-01", "2024-06-01"]])
def test_streams_survive_restarts(spark, scratch, cuts):
    source = read_checkins(spark, data_dir("sf0.001"))
    work = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    edges = ["2000-01-01", *cuts, "2100-01-01"]
    table, log, daily_log, final = (os.path.join(work, n) for n in ("clean", "activity", "daily", "final"))
    for lo, hi in zip(edges, edges[1:]):
        _land(spark, source, landing, lo, hi)
        for _ in range(2):  # a rerun with no new files adds nothing
            streams.clean_checkins_stream(streams.checkin_stream(spark, landing, files_per_batch=1), EXPORT_CONFIG, table, os.path.join(work, "ck1"))
            streams.member_activity_stream(streams.checkin_stream(spark, landing, files_per_batch=1), EXPORT_CONFIG, log, os.path.join(work, "ck2"))
            streams.daily_checkins_stream(spark, streams.checkin_stream(spark, landing, files_per_batch=1), EXPORT_CONFIG, daily_log, final, os.path.join(work, "ck3"))
    expected = clean_attendance(source, EXPORT_CONFIG, carry=("source_file", "ingested_at"))
    got = spark.read.parquet(table).select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    activity = streams.latest_per_key(spark, log, "member_id", streams.MEMBER_ACTIVITY_COLUMNS)
    want = expected.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("checkins"), F.min("class_ts").alias("first_checkin"), F.max("class_ts").alias("last_checkin"),
        F.max("ingested_at").alias("last_ingested_at"))
    assert activity.exceptAll(want).count() == 0 and want.exceptAll(activity).count() == 0
    daily = streams.latest_per_key(spark, daily_log, "checkin_date", streams.DAILY_COLUMNS)
    on_time = F.col("ingested_at") <= F.timestamp_add("DAY", F.lit(7), F.col("class_ts"))
    want_daily = expected.groupBy(F.to_date("class_ts").alias("checkin_date")).agg(
        F.count_if(on_time).alias("on_time"), F.count_if(~on_time).alias("late"))
    got_daily = daily.select("checkin_date", "on_time", "late")
    assert got_daily.exceptAll(want_daily).count() == 0 and want_daily.exceptAll(got_daily).count() == 0
    finals = spark.read.parquet(final)
    assert finals.groupBy("checkin_date").count().filter("count > 1").count() == 0
    assert finals.join(want_daily, "checkin_date").filter(finals.on_time != want_daily.on_time).count() == 0
