"""Column builders for export text: white space, missing-value tokens, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that CSV exports use to mean "no value", matched exactly.
MISSING_TOKENS = ("NA", "N/A", "n/a", "null", "NULL", "None", "nan", "NaN")


# Characters removed from both ends of text: space, tab, line feed, carriage
# return, form feed and vertical tab (``trim`` alone removes only spaces).
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(col: Column) -> Column:
    """Remove outer white space, tabs and line breaks included."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return col.isNull() | (strip_ws(col) == F.lit(""))


def missing_to_null(col: Column) -> Column:
    """Null for an empty field or an exact missing-value token, else the text verbatim."""
    return F.when(col.isNull() | (col == F.lit("")) | col.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(col)


def empty_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def full_name(first: Column, last: Column) -> Column:
    """First and last name, each trimmed, joined by one space, trimmed again; nulls count as empty."""
    return strip_ws(F.concat_ws(" ", strip_ws(empty_if_null(first)), strip_ws(empty_if_null(last))))


def folded(col: Column) -> Column:
    """Trimmed, lower-cased text, for case- and space-insensitive comparison."""
    return F.lower(strip_ws(col))
