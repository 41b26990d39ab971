"""Membership flow, survival, forward labels and rejected exports, worked by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from fixtures import write_tables
from stayline.operators.memberships import membership_spells, monthly_flow, survival_curve
from stayline.plans import exports, memberships
from stayline.sources.tables import SCHEMAS

DAY = dt.datetime


@pytest.fixture()
def spells(spark):
    rows = [
        ("Limited", DAY(2024, 1, 10), None, DAY(2024, 1, 20)),  # ten days
        ("Limited", DAY(2024, 1, 5), DAY(2024, 3, 1), DAY(2024, 2, 1)),  # the cancel date counts
        ("Limited", DAY(2024, 3, 2), None, None),
        ("Limited", DAY(2024, 3, 2), DAY(2024, 1, 1), None),  # ends before it starts
        ("Limited", None, None, None),
        ("Coach/Staff", DAY(2024, 1, 1), None, None),
    ]
    roster = spark.createDataFrame(rows, "plan_norm string, member_since timestamp_ntz, plan_cancel_date timestamp_ntz, plan_end_date timestamp_ntz")
    return membership_spells(roster)


def test_monthly_flow(spells):
    rows = [tuple(r) for r in monthly_flow(spells, dt.date(2024, 4, 1)).orderBy("month").collect()]
    assert rows == [("2024-01", 0, 2, 1, 1, None), ("2024-02", 1, 0, 0, 1, 0.0), ("2024-03", 1, 1, 1, 1, 1.0), ("2024-04", 1, 0, 0, 1, 0.0)]


def test_survival(spells):
    rows = [tuple(r) for r in survival_curve(spells, DAY(2024, 3, 22)).orderBy("days").collect()]
    assert [r[:4] for r in rows] == [("Limited", 10, 3, 1), ("Limited", 56, 1, 1)]
    assert [r[4] for r in rows] == [pytest.approx(2 / 3), 0.0]


def test_forward_labels_and_drift(spark, fresh_store, scratch):
    folder = tempfile.mkdtemp(prefix="landed-", dir=scratch)
    visits = [(m, "2024-08-20 10:00:00", "CrossFit") for m in "ABC"]
    plans = [(m, "Active", m, m, "Unlimited", "2024-01-01", cancel, end) for m, cancel, end in (("A", "2024-09-30", None), ("B", None, "2024-09-30"), ("C", None, None))]
    write_tables(spark, folder, visits, plans)
    rows = memberships.forward_churn_labels(spark, folder).collect()
    # 30 days after 31 August is 30 September: a cancel date then counts, an end date doesn't.
    assert {(r.member_id, r.churned_next_30, r.churn_event_date) for r in rows} == {("A", 1, DAY(2024, 9, 30)), ("B", 0, None), ("C", 0, None)}
    drift = {r.feature: r for r in memberships.feature_drift_by_snapshot(spark, folder).collect()}
    assert len(drift) == 14
    assert tuple(drift["days_since_last_checkin"])[2:] == (3, 10.0, 10.0, 10.0, 10.0)
    assert drift["plan_norm=Unlimited"].mean == 1.0 and drift["plan_norm=Other"].mean == 0.0


def test_rejected_export_files(spark, scratch):
    folder = tempfile.mkdtemp(prefix="landed-", dir=scratch)
    lines = [
        ("attendance_1.csv", 1, "Member ID,Check-In Time"),
        ("attendance_2.csv", 1, "memberId,Member ID,class"),
        ("attendance_3.csv", 2, "7,2024-01-01"),
        ("members_1.csv", 1, "name,plan"),
        ("waivers_1.csv", 1, "x"),
    ]
    for name, rows in (("export_lines", lines), ("export_inbox", lines[3:])):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    found = {(r.source, r.file_name, r.reason, tuple(r.column_names)) for r in exports.rejected_export_files(spark, folder).collect()}
    assert found == {
        ("export_lines", "attendance_2.csv", "colliding", ("member_id",)),
        ("export_lines", "attendance_2.csv", "missing", ("class_ts",)),
        ("export_lines", "attendance_3.csv", "missing", ("class_ts", "member_id")),
        ("export_lines", "members_1.csv", "missing", ("member_id",)),
        ("export_inbox", "members_1.csv", "missing", ("member_id",)),
    }
