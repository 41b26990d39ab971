"""Restated snapshots, inactivity labels, absences and explained scores, worked by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from fixtures import write_tables
from landed import data_dir
from stayline.config import EXPORT_CONFIG
from stayline.operators import explain
from stayline.operators import model as model_ops
from stayline.plans import month_ends, outreach, streams
from stayline.sources.tables import SCHEMAS

DAY = dt.datetime


def _land(spark, folder, name, rows):
    """Write (member, check-in time, landing time) rows as a check-in file."""
    lines = [(member, time, "CrossFit", "attendance.csv", landed) for member, time, landed in rows]
    spark.createDataFrame(lines, SCHEMAS["checkins"]).coalesce(1).write.parquet(os.path.join(folder, name))


def test_late_files_restate_every_snapshot_until_they_landed(spark, fresh_store, scratch):
    folder = tempfile.mkdtemp(prefix="landed-", dir=scratch)
    _land(spark, folder, "checkins.parquet", [
        ("A", "2024-01-10 10:00:00", DAY(2024, 1, 11)),
        ("A", "2024-01-30 10:00:00", DAY(2024, 3, 31, 23)),  # missing in January and February only
        ("B", "2024-08-31 00:00:00", DAY(2024, 9, 1)),  # just too late for the last snapshot
        ("C", "2024-08-30 09:00:00", DAY(2024, 8, 31, 23, 59)),
    ])
    rows = sorted(tuple(r) for r in month_ends.snapshot_restatements(spark, folder).collect())
    assert rows == [
        (DAY(2024, 1, 31), "A", 1, 2, 1, 2, 20, 0),
        (DAY(2024, 2, 29), "A", 1, 2, 0, 0, 49, 29),
        (DAY(2024, 8, 31), "B", 0, 1, 0, 1, None, 0),
    ]


def test_inactivity_labels_at_both_ends(spark, fresh_store, scratch):
    folder = tempfile.mkdtemp(prefix="landed-", dir=scratch)
    # After 30 June, day 16 is 16 July and day 30 is 30 July, both at midnight.
    later = {"A": "2024-07-15 23:59:59", "B": "2024-07-16 00:00:00", "C": "2024-07-30 00:00:00", "D": "2024-07-30 00:00:01"}
    write_tables(spark, folder, [(m, t, "CrossFit") for m in later for t in ("2024-06-02 00:00:00", later[m])])
    rows = month_ends.inactivity_churn_labels(spark, folder).filter("snapshot_as_of = TIMESTAMP_NTZ '2024-06-30 00:00:00'")
    assert {r.member_id: r.churned_next_30 for r in rows.collect()} == {"A": 1, "B": 0, "C": 0, "D": 1}


def test_late_checkins_correct_alerts_after_a_restart(spark, fresh_store, scratch):
    folder = tempfile.mkdtemp(prefix="landed-", dir=scratch)
    landed = DAY(2024, 9, 30)
    _land(spark, folder, "checkins-1.parquet", [("A", "2024-01-01 08:00:00", landed), ("A", "2024-03-01 08:00:00", landed), ("B", "2024-09-10 00:00:00", landed), ("C", "2024-09-10 00:00:01", landed)])
    alerts = lambda: sorted(tuple(r) for r in streams.stream_absence_alerts(spark, folder).collect())
    away = [("A", DAY(2024, 3, 1, 8), DAY(2024, 3, 22, 8), None), ("B", DAY(2024, 9, 10), DAY(2024, 10, 1), None)]
    assert alerts() == [("A", DAY(2024, 1, 1, 8), DAY(2024, 1, 22, 8), DAY(2024, 3, 1, 8)), *away]
    # 21 days after the first visit to the second: the absence is split in two.
    _land(spark, folder, "checkins-2.parquet", [("A", "2024-01-22 08:00:00", landed)])
    split = [("A", DAY(2024, 1, 1, 8), DAY(2024, 1, 22, 8), DAY(2024, 1, 22, 8)), ("A", DAY(2024, 1, 22, 8), DAY(2024, 2, 12, 8), DAY(2024, 3, 1, 8))]
    assert alerts() == [*split, *away]
    # One more visit leaves no 21 days in the first half.
    _land(spark, folder, "checkins-3.parquet", [("A", "2024-01-12 08:00:00", landed)])
    assert alerts() == [split[1], *away]
    assert alerts() == [split[1], *away]


def test_effects_equal_scores_with_every_value_put_in(spark):
    config = EXPORT_CONFIG.with_(gbt_rounds=3, gbt_min_rows_per_leaf=1)
    rows = [(f"m{i}", i % 9, i % 4, i % 3, i % 7, 10 * i, "ab"[i % 2], "xyz"[i % 3], int(i % 9 > 5)) for i in range(60)]
    names = ("member_id", *config.numeric_inputs, *config.categorical_inputs, "churned")
    frame = spark.createDataFrame(rows, ", ".join(f"{n} {'string' if n in ('member_id', *config.categorical_inputs) else 'bigint'}" for n in names))
    model = model_ops.churn_pipeline(frame, config).fit(frame)
    found = {(r.member_id, r.feature): r for r in explain.input_effects(model, frame.filter("member_id IN ('m7', 'm9')"), frame, config).collect()}
    assert len(found) == 14 and found["m7", "days_since_last_checkin"].value == "7"
    score = lambda changed: [r.score for r in model_ops.churn_probability(model, spark.createDataFrame(changed, frame.schema)).collect()]
    for member in (7, 9):
        for at, feature in enumerate(names[1:-1], 1):
            swapped = score([(*rows[member][:at], other[at], *rows[member][at + 1 :]) for other in rows])
            own = score([rows[member]])[0]
            assert found[f"m{member}", feature].score == pytest.approx(own)
            assert found[f"m{member}", feature].effect == pytest.approx(own - sum(swapped) / len(rows), abs=1e-12)
    bare = explain.input_effects(None, frame.filter("member_id = 'm7'"), frame, config).collect()
    assert len(bare) == 7 and all(r.score is None and r.effect is None for r in bare)


def test_every_listed_member_is_explained(spark, fresh_store):
    config, folder = EXPORT_CONFIG.with_(gbt_rounds=2), data_dir("sf0.01")
    listed = {r.member_id for r in outreach.outreach_top_k(spark, folder, config).collect()}
    rows = outreach.explain_outreach(spark, folder, config).collect()
    assert listed and {r.member_id for r in rows} == listed and len(rows) == 7 * len(listed)
    assert all(-1 <= r.effect <= 1 and r.value is not None for r in rows)
