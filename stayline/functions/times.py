"""Column builders for the export's time text and for day arithmetic.

Exports write times in a handful of layouts. Each accepted layout is matched
strictly by a pattern, rewritten to ISO text and cast with ``try_cast``, so an
impossible date such as 2024-02-30 becomes null instead of failing the job or
rolling over to March.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

_DATE = r"\d{4}-\d{2}-\d{2}"


def parse_checkin_time(col: Column) -> Column:
    """Check-in time read from 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-ddTHH:mm:ss',
    'MM/dd/yyyy HH:mm' or 'yyyy-MM-dd' after trimming; null otherwise.

    The ISO layouts are cast directly (the cast reads 'T' and date-only text);
    the month-first layout is rewritten to ISO first.
    """
    s = strip_ws(col)
    return (
        F.when(s.rlike(rf"^{_DATE}([ T]\d{{2}}:\d{{2}}:\d{{2}})?$"), s.try_cast("timestamp_ntz"))
        .when(
            s.rlike(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"),
            F.regexp_replace(s, r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$", "$3-$1-$2 $4:$5:00").try_cast("timestamp_ntz"),
        )
    )


def parse_roster_date(col: Column) -> Column:
    """Roster date read from 'yyyy-MM-dd', 'MM/dd/yyyy' or 'yyyy-MM-dd HH:mm:ss'; null otherwise."""
    s = strip_ws(col)
    return (
        F.when(s.rlike(rf"^{_DATE}( \d{{2}}:\d{{2}}:\d{{2}})?$"), s.try_cast("timestamp_ntz"))
        .when(
            s.rlike(r"^\d{2}/\d{2}/\d{4}$"),
            F.regexp_replace(s, r"^(\d{2})/(\d{2})/(\d{4})$", "$3-$1-$2").try_cast("timestamp_ntz"),
        )
    )


def ts_lit(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal (dates become midnight)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")


def clamp_to_day(ts: Column, today: dt.date) -> Column:
    """Move a time dated after ``today`` back by whole days onto ``today``, keeping the time of day."""
    day = F.to_date(ts)
    return F.when(day > date_lit(today), F.timestamp_add("DAY", -F.datediff(day, date_lit(today)), ts)).otherwise(ts)


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, rounded down (18:00 to next midnight is 0).

    The times have no zone, and neither has their difference: the session's time
    zone and its clock changes play no part.
    """
    return F.date_part(F.lit("DAY"), end - start).cast("bigint")


def month_text(ts: Column) -> Column:
    """'yyyy-MM' of a time."""
    return F.date_format(ts, "yyyy-MM")


def month_index(month: Column) -> Column:
    """12 x year + month of 'yyyy-MM' text, for whole-month differences."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")
