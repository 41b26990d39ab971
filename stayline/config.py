"""Settings shared by every job.

One frozen object holds the clock, the snapshot override, the activity windows,
the thresholds and the seed, so a run is reproducible and another membership
business can change them in one place.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class ChurnConfig:
    """Parameters of the churn and retention jobs.

    ``today`` is the clock used to clamp device-clock errors and to cap the
    snapshot date; ``None`` means the current date. ``as_of_override`` is the
    latest snapshot date a run may use (``None`` for no cap).
    """

    today: dt.date | None = None
    as_of_override: dt.date | None = None
    # Activity windows, in days before the snapshot instant (both ends included).
    recent_days: int = 28
    prior_start_days: int = 84
    prior_end_days: int = 29
    # Class type whose share of check-ins is a feature, compared trimmed and case-folded.
    share_class_type: str = "endurance"
    # Class type given to check-ins that carry none.
    default_class_type: str = "CrossFit"
    # Evaluation and split.
    top_share: float = 0.20
    holdout_share: float = 0.25
    seed: int = 42
    # Outreach shortlist.
    outreach_max_members: int = 15
    outreach_min_days: int = 21
    outreach_max_days: int = 45
    outreach_plans: tuple[str, ...] = ("Unlimited", "Limited")
    # Gradient-boosted trees.
    gbt_rounds: int = 100
    gbt_step: float = 0.1
    gbt_depth: int = 5
    gbt_min_rows_per_leaf: int = 20
    gbt_bins: int = 255
    # Model run record.
    model_type: str = "HistGradientBoosting"
    # Buckets used to split exact global rankings into parallel pieces.
    rank_buckets: int = 4096
    # Model inputs: standardized numeric columns and one-hot encoded labels.
    numeric_inputs: tuple[str, ...] = field(
        default=(
            "days_since_last_checkin",
            "attend_recent_28",
            "attend_prior_29_84",
            "lifetime_attend",
            "tenure_days",
        )
    )
    categorical_inputs: tuple[str, ...] = ("tenure_bucket", "plan_norm")

    def clock(self) -> dt.date:
        """The date treated as today."""
        return self.today or dt.date.today()

    def with_(self, **changes) -> "ChurnConfig":
        return replace(self, **changes)


# Settings of the landed gym export: its files stop landing on 2024-10-01, and
# the published snapshot it was scored for is 2024-09-28.
EXPORT_CONFIG = ChurnConfig(today=dt.date(2024, 10, 1), as_of_override=dt.date(2024, 9, 28))

# Month-end snapshots rebuilt by the backfill: January 2022 through August 2024.
BACKFILL_FIRST_MONTH = dt.date(2022, 1, 1)
BACKFILL_LAST_MONTH = dt.date(2024, 8, 1)


def month_ends(first_month: dt.date, last_month: dt.date) -> list[dt.datetime]:
    """Midnight of the last day of every month from ``first_month`` to ``last_month``."""
    out = []
    y, m = first_month.year, first_month.month
    while (y, m) <= (last_month.year, last_month.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        last_day = dt.date(ny, nm, 1) - dt.timedelta(days=1)
        out.append(dt.datetime(last_day.year, last_day.month, last_day.day))
        y, m = ny, nm
    return out
