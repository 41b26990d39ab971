"""Column builders: pure ``Column -> Column`` expressions used by the operators."""

from .labels import normalize_plan, risk_tier, standardize_plan, tenure_bucket, two_decimals
from .text import folded, full_name, is_blank, missing_to_null, strip_ws
from .times import clamp_to_day, elapsed_days, parse_checkin_time, parse_roster_date, ts_lit

__all__ = [
    "clamp_to_day",
    "elapsed_days",
    "folded",
    "full_name",
    "is_blank",
    "missing_to_null",
    "normalize_plan",
    "parse_checkin_time",
    "parse_roster_date",
    "risk_tier",
    "standardize_plan",
    "strip_ws",
    "tenure_bucket",
    "ts_lit",
    "two_decimals",
]
