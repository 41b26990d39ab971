"""Column builders that turn free text and numbers into the reporting labels:
plan classes, tenure bands and risk tiers. All are plain CASE expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

# Labels that plan texts are sorted into.
PLAN_LABELS = ("Coach/Staff", "Unlimited", "Limited", "Other")

# Roster plan classifier.
# Exact plan texts that mark staff accounts.
STAFF_PLANS = ("coach", "staff", "vip staff")
# Substrings that mark a plan with a capped number of classes.
LIMITED_MARKERS = ("/month", "classes / month", "5x", "6x", "8x", "12x")
# A whole word of digits, optional white space and 'x' ("3x", "3 x").
LIMITED_PATTERN = r"\b\d+\s*x\b"

# Outreach plan classifier, applied to raw plan text.
# Substrings that mark staff, owner and complimentary plans.
OUTREACH_STAFF_MARKERS = ("coach", "staff", "owner", "comp")
# A whole word of digits, optional white space, then a visit unit ("10 class", "3x").
OUTREACH_LIMITED_PATTERN = r"\b\d+\s*(x|visit|visits|class|classes|session|sessions)\b"

# Tenure bands: upper bounds in days (exclusive) and their labels.
TENURE_BANDS = ((90, "New (0-3mo)"), (180, "Early (3-6mo)"), (365, "Established (6-12mo)"))
TENURE_TOP_BAND = "Long-Term (12+mo)"

# Risk tiers: upper bounds of the score (inclusive) and their labels.
RISK_TIERS = ((0.3, "Low"), (0.5, "Medium"), (0.7, "High"))
RISK_TOP_TIER = "Very High"


def normalize_plan(plan: Column) -> Column:
    """Coach/Staff, Unlimited, Limited or Other for free-text roster plans.

    Decided on the trimmed, lower-cased text; the first matching rule wins.
    """
    p = F.lower(strip_ws(plan))
    limited = p.rlike(LIMITED_PATTERN)
    for marker in LIMITED_MARKERS:
        limited = limited | p.contains(marker)
    return (
        F.when(plan.isNull() | p.isin("", "nan", "none"), "Other")
        .when(p.isin(*STAFF_PLANS), "Coach/Staff")
        .when(p.contains("unlimited"), "Unlimited")
        .when(p.contains("vip") & ~p.contains("coach"), "Unlimited")
        .when(limited, "Limited")
        .otherwise("Other")
    )


def standardize_plan(plan: Column) -> Column:
    """The outreach classifier: a looser staff test and visit-count wording."""
    p = F.lower(strip_ws(plan))
    staff = F.lit(False)
    for marker in OUTREACH_STAFF_MARKERS:
        staff = staff | p.contains(marker)
    return (
        F.when(plan.isNull() | (p == ""), "Other")
        .when(staff, "Coach/Staff")
        .when(p.contains("unlimited"), "Unlimited")
        .when(p.rlike(OUTREACH_LIMITED_PATTERN), "Limited")
        .otherwise("Other")
    )


def tenure_bucket(tenure_days: Column) -> Column:
    expr = None
    for bound, label in TENURE_BANDS:
        expr = F.when(tenure_days < bound, label) if expr is None else expr.when(tenure_days < bound, label)
    return expr.otherwise(TENURE_TOP_BAND)


def risk_tier(score: Column) -> Column:
    """Tier of the unrounded score; bands are closed on the right."""
    expr = None
    for bound, label in RISK_TIERS:
        expr = F.when(score <= bound, label) if expr is None else expr.when(score <= bound, label)
    return expr.otherwise(RISK_TOP_TIER)


def is_staff_plan(plan_norm: Column) -> Column:
    return F.lower(F.coalesce(plan_norm, F.lit(""))) == "coach/staff"


def two_decimals(score: Column) -> Column:
    """Score clipped to [0, 1] as text with exactly two decimals, halves rounded up."""
    clipped = F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0))
    return F.round(clipped, 2).cast("decimal(4,2)").cast("string")
