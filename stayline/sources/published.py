"""Readers of published artifacts: feature importances and model-run records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import date_lit


def snapshot_or_latest(rows: DataFrame, requested: dt.date, date_col: str = "snapshot_date") -> DataFrame:
    """All rows of ``requested`` if that date is present, else all rows of the
    greatest date (which may be later). The chosen date is one scalar subquery."""
    chosen = rows.select(
        F.coalesce(F.max(F.when(F.col(date_col) == date_lit(requested), F.col(date_col))), F.max(date_col))
    ).scalar()
    return rows.filter(F.col(date_col) == chosen)


def latest_run_record(run_metadata: DataFrame) -> DataFrame:
    """The record whose file name is greatest among ``model_metadata_*.json``;
    no row when none matches."""
    dated = run_metadata.filter(F.col("file_name").startswith("model_metadata_") & F.col("file_name").endswith(".json"))
    return dated.filter(F.col("file_name") == dated.select(F.max("file_name")).scalar())
