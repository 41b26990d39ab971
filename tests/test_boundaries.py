"""The boundary fixture: window edges, the gap between windows, the snapshot-day
cutoff, clamped future dates, roster precedence and label edges."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fixtures import BOUNDARY_CHECKINS, BOUNDARY_ROSTER, BOUNDARY_SCORES, write_tables
from stayline.plans import cohorts, features, labels, outreach


@pytest.fixture(scope="module")
def folder(spark, scratch):
    return write_tables(spark, os.path.join(scratch, "boundary"), BOUNDARY_CHECKINS, BOUNDARY_ROSTER, BOUNDARY_SCORES)


def test_feature_rows(spark, folder):
    rows = {r["member_id"]: r for r in features.feature_snapshot(spark, folder).collect()}
    assert sorted(rows) == ["A", "B", "C", "D", "E", "G"]
    expected = {
        "A": (365, 0, 2, 2, 6, 2 / 6, "Long-Term (12+mo)", "Unlimited"),
        "B": (89, 21, 1, 0, 2, 0.0, "New (0-3mo)", "Limited"),
        "C": (180, 45, 0, 1, 2, 0.0, "Established (6-12mo)", "Unlimited"),
        "D": (90, 90, 0, 0, 1, 1.0, "Early (3-6mo)", "Other"),
        "E": (0, 0, 1, 0, 1, 0.0, "New (0-3mo)", "Coach/Staff"),
        "G": (17, 17, 1, 0, 1, 0.0, "New (0-3mo)", "Other"),
    }
    for member, (tenure, recency, recent, prior, lifetime, share, bucket, plan) in expected.items():
        r = rows[member]
        assert (r.tenure_days, r.days_since_last_checkin, r.attend_recent_28, r.attend_prior_29_84, r.lifetime_attend) == (
            tenure,
            recency,
            recent,
            prior,
            lifetime,
        ), member
        assert r.class_type_share_endurance == pytest.approx(share)
        assert (r.tenure_bucket, r.plan_norm) == (bucket, plan)
        assert r.snapshot_as_of == dt.datetime(2024, 9, 28)
    assert rows["G"].status is None and rows["G"].first_name == ""
    assert rows["B"].member_since == dt.datetime(2024, 6, 30, 6, 0)
    assert rows["A"].plan_end_date is None


def test_labels_and_rate(spark, folder):
    rows = {r["member_id"]: r for r in labels.training_rows(spark, folder).collect()}
    assert sorted(rows) == ["A", "B", "C", "D", "G"]
    assert {m: r.churned for m, r in rows.items()} == {"A": 0, "B": 0, "C": 1, "D": 1, "G": 0}
    assert rows["D"].churn_event_date == dt.datetime(2024, 10, 15)
    assert rows["C"].churn_event_type == "membership" and rows["A"].churn_event_type == "none"
    rate = labels.positive_rate(spark, folder).first()
    assert (rate.training_rows, rate.positives) == (5, 2) and rate.positive_rate == pytest.approx(0.4)


def test_cohorts(spark, folder, fresh_store):
    got = {(r.cohort_month, r.attendance_month): (r.months_since_join, r.retention_rate) for r in cohorts.cohort_matrix(spark, folder).collect()}
    assert got == {
        ("2023-09", "2023-09"): (0, 1.0),
        ("2023-09", "2024-07"): (10, 1.0),
        ("2023-09", "2024-08"): (11, 1.0),
        ("2023-09", "2024-09"): (12, 1.0),
        ("2024-04", "2024-04"): (0, 1.0),
        ("2024-04", "2024-08"): (4, 1.0),
        ("2024-06", "2024-06"): (0, 1.0),
        ("2024-06", "2024-09"): (3, 1.0),
        ("2024-07", "2024-06"): (-1, 1.0),
        ("2024-09", "2024-09"): (0, 0.5),
    }


def test_shortlist(spark, folder, fresh_store):
    rows = [tuple(r) for r in outreach.publish_outreach(spark, folder).select("member_id", "member_name", "risk_score", "risk_tier").collect()]
    assert rows == [("B", "Bo Two", "0.70", "High"), ("C", "C", "0.30", "Low")]


def test_labels_without_roster(spark, folder):
    rows = labels.labels_without_roster(spark, folder).collect()
    assert sorted(r.member_id for r in rows) == ["A", "B", "C", "D", "E", "G"]
    assert {(r.plan_norm, r.status, r.churned, r.churn_event_type, r.label_mode) for r in rows} == {
        ("Other", "", 0, "none", "no-membership-data")
    }


def test_empty_log_cannot_fix_a_snapshot(spark, scratch):
    folder = write_tables(spark, os.path.join(scratch, "empty"), [("A", "junk", None)], BOUNDARY_ROSTER)
    with pytest.raises(ValueError):
        features.resolve_as_of(spark, folder)


def test_ids_kept_verbatim_and_class_case_folded(spark, scratch):
    rows = [
        ("007", "2024-09-01 10:00:00", "endurance"),
        ("007", "2024-09-02 10:00:00", "ENDURANCE "),
        ("007", "2024-09-03 10:00:00", "Open-Gym"),
        (" 007", "2024-09-03 10:00:00", "NA"),
        ("   ", "2024-09-03 10:00:00", "CrossFit"),
        ("008", "2024-09-30 08:00:00", "CrossFit"),  # after the snapshot; keeps it at 2024-09-28
    ]
    folder = write_tables(spark, os.path.join(scratch, "ids"), rows, [("007", "Active", "", "", "Unlimited", None, None, None)])
    got = {r.member_id: r for r in features.feature_snapshot(spark, folder).collect()}
    assert sorted(got) == [" 007", "007"]
    assert got["007"].class_type_share_endurance == pytest.approx(2 / 3)
    assert got[" 007"].plan_norm == "Other"
    pivot = features.class_type_pivot(spark, folder)
    assert set(pivot.columns) == {"member_id", "class_count_Endurance", "class_count_Open-Gym", "class_count_Crossfit"}
