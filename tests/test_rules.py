"""Plan classifiers, export header resolution and CSV splitting."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stayline.functions.labels import normalize_plan, risk_tier, standardize_plan, tenure_bucket
from stayline.functions.times import parse_checkin_time, parse_roster_date
from stayline.sources.exports import conform_attendance_files, conform_roster_files, resolve_attendance_header, resolve_roster_header

PLANS = [
    (None, "Other", "Other"),
    ("", "Other", "Other"),
    ("VIP Staff", "Coach/Staff", "Coach/Staff"),
    ("Head Coach", "Other", "Coach/Staff"),
    ("VIP Coach", "Other", "Coach/Staff"),
    ("Staff Unlimited", "Unlimited", "Coach/Staff"),
    ("Competitor 3x", "Limited", "Coach/Staff"),
    ("VIP", "Unlimited", "Other"),
    ("$189/month: Unlimited", "Unlimited", "Unlimited"),
    ("$99/month", "Limited", "Other"),
    ("3 x week", "Limited", "Limited"),
    ("10 class pack", "Other", "Limited"),
    ("Limited", "Other", "Other"),
    ("\tCOACH  ", "Coach/Staff", "Coach/Staff"),
    ("nan", "Other", "Other"),
]


def test_plan_classifiers(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PLANS], "plan string")
    got = df.select("plan", normalize_plan(F.col("plan")).alias("a"), standardize_plan(F.col("plan")).alias("b")).collect()
    assert [(r.plan, r.a, r.b) for r in got] == PLANS


def test_bands_and_tiers(spark):
    df = spark.createDataFrame([(89, 0.3), (90, 0.30001), (179, 0.5), (180, 0.7), (364, 0.7000001), (365, -0.2)], "d long, s double")
    got = [tuple(r) for r in df.select(tenure_bucket(F.col("d")), risk_tier(F.col("s"))).collect()]
    assert got == [
        ("New (0-3mo)", "Low"),
        ("Early (3-6mo)", "Medium"),
        ("Early (3-6mo)", "Medium"),
        ("Established (6-12mo)", "High"),
        ("Established (6-12mo)", "Very High"),
        ("Long-Term (12+mo)", "Low"),
    ]


def test_time_layouts(spark):
    texts = ["2024-09-27 18:05:07", "2024-09-27T18:05:07", "09/27/2024 18:05", "2024-09-27", " 2024-09-27 ", "2024-02-30 10:00:00",
             "31.12.2023 18:00", "N/A", "", None, "2024-9-27"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_checkin_time(F.col("t")).cast("string")).collect()]
    assert got == ["2024-09-27 18:05:07", "2024-09-27 18:05:07", "2024-09-27 18:05:00", "2024-09-27 00:00:00",
                   "2024-09-27 00:00:00", None, None, None, None, None, None]
    dates = spark.createDataFrame([("04/12/2023",), ("2023-04-12 00:00:00",), ("TBD",), ("00/00/0000",)], "t string")
    assert [r[0] for r in dates.select(parse_roster_date(F.col("t")).cast("string")).collect()] == [
        "2023-04-12 00:00:00", "2023-04-12 00:00:00", None, None]


def test_header_resolution():
    assert resolve_attendance_header(["Member ID", "Check-In Time", "Class Type"]) == {
        "member_id": 0, "class_ts": 1, "class_type": 2, "problem": None}
    assert resolve_attendance_header(["memberId", "datetime"])["class_type"] is None
    assert resolve_attendance_header(["Member", "Class Type"])["problem"] == "missing class_ts"
    assert "colliding member_id" in resolve_attendance_header(["Member", "Member ID", "datetime"])["problem"]
    only_end = resolve_roster_header(["Member ID", "Plan End Date"])
    assert only_end["plan_cancel_date"] == 1 and only_end["plan_end_date"] is None
    both = resolve_roster_header(["id", "Plan Cancel Date", "Plan End Date", "First"])
    assert (both["member_id"], both["plan_cancel_date"], both["plan_end_date"], both["first_name"]) == (0, 1, 2, 3)
    assert resolve_roster_header(["name", "plan"])["problem"] == "missing member_id"


def test_export_lines(spark):
    # Made-up export files: quoting, doubled quotes, short lines, empty lines, a rejected file.
    lines = [
        ("attendance_export_1.csv", 1, "Member ID,Check-In Time,Extra,Class Type"),
        ("attendance_export_1.csv", 2, '007,2024-09-27 18:05:07,"a, b","Open ""Gym"""'),
        ("attendance_export_1.csv", 3, ""),
        ("attendance_export_1.csv", 4, "008,N/A"),
        ("attendance_export_2.csv", 1, "Member,Class Type"),
        ("attendance_export_2.csv", 2, "009,CrossFit"),
        ("members_export_3.csv", 1, "id,Plan End Date,First"),
        ("members_export_3.csv", 2, "010,2024-01-31,Ann"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    rows, rejected = conform_attendance_files(df)
    assert sorted(tuple(r) for r in rows.collect()) == [
        ("attendance_export_1.csv", 2, "007", "2024-09-27 18:05:07", 'Open "Gym"'),
        ("attendance_export_1.csv", 4, "008", None, None),
    ]
    assert [tuple(r) for r in rejected.collect()] == [("attendance_export_2.csv", "missing class_ts")]
    roster, _ = conform_roster_files(df)
    r = roster.first()
    assert (r.member_id, r.plan_cancel_date, r.plan_end_date, r.first_name, r.status) == ("010", "2024-01-31", None, "Ann", None)


def test_repo_has_no_data_paths():
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for root, _, files in os.walk(os.path.join(here, "stayline")):
        for name in files:
            if name.endswith(".py"):
                assert "/root/testdata" not in open(os.path.join(root, name)).read()
