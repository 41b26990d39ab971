"""Small hand-made tables with answers derived by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from stayline.sources.tables import SCHEMAS

LANDED = dt.datetime(2024, 10, 1, 2, 0, 0)

# member, check-in time text, class type
BOUNDARY_CHECKINS = [
    ("A", "2023-09-29 00:00:00", "CrossFit"),
    ("A", "2024-07-06 00:00:00", "Endurance"),
    ("A", "2024-08-30 00:00:00", None),
    ("A", "2024-08-30 18:00:00", "CrossFit"),
    ("A", "2024-08-31 00:00:00", "Endurance"),
    ("A", "2024-09-27 18:00:00", "CrossFit"),
    ("A", "2024-09-28 06:00:00", "CrossFit"),
    ("B", "2024-06-30 06:00:00", "CrossFit"),
    ("B", "2024-09-06 18:00:00", "CrossFit"),
    ("B", "not a date", "CrossFit"),
    ("C", "2024-04-01 00:00:00", "CrossFit"),
    ("C", "2024-08-14 00:00:00", "CrossFit"),
    ("D", "2024-06-30 00:00:00", "Endurance"),
    ("E", "2024-09-28 00:00:00", "CrossFit"),
    ("F", "2025-03-05 07:30:00", "CrossFit"),
    ("G", "2024-09-10 12:00:00", "CrossFit"),
]

# member, status, first, last, plan, member since, cancel date, end date
BOUNDARY_ROSTER = [
    ("A", "Active", "Ada", "One", "Unlimited", "2023-09-01", None, None),
    ("A", "Active", "Ada", "One", "Unlimited", "2023-09-01", None, "2024-01-31"),
    ("B", "Cancelled", "Bo", "Two", "8x/month", None, None, "2024-09-28"),
    ("C", "Active", None, None, "VIP", "2024-04-01", "2024-09-28", None),
    ("D", "Cancelled", "Di", "Four", "10 class pack", "2024-07-01", "2024-10-15", "2024-09-27"),
    ("E", "Active", "Ed", "Five", "Coach", "2024-09-01", None, None),
    ("H", "Active", "Hal", "Eight", "Unlimited", "2024-09-15", None, None),
]

BOUNDARY_SCORES = [("A", 0.9), ("B", 0.7), ("C", 0.3), ("D", 0.95), ("G", 0.5)]


def write_tables(spark, folder: str, checkins=None, roster=None, scores=None) -> str:
    """Write the given rows as the landed tables under ``folder``."""
    os.makedirs(folder, exist_ok=True)
    if checkins is not None:
        rows = [(m, t, c, "attendance_2024-10-01.csv", LANDED) for m, t, c in checkins]
        spark.createDataFrame(rows, SCHEMAS["checkins"]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, "checkins.parquet")
        )
    if roster is not None:
        spark.createDataFrame(roster, SCHEMAS["members"]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, "members.parquet")
        )
    if scores is not None:
        rows = [(m, s, "gbm-2024-09-28", dt.datetime(2024, 9, 28, 5, 0)) for m, s in scores]
        spark.createDataFrame(rows, SCHEMAS["risk_scores"]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, "risk_scores.parquet")
        )
    return folder
