"""Parameters of the recommender and of the exploration reports.

The defaults are the values the recommender was designed with: the entertainment
vertical, 25 neighbours, six recommended apps, experience tiers cut at 3, 5 and 8
distinct apps, and a fixed reference date for the month-age features.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# The exports write a missing value as this three-character text: two backslashes, then N.
SENTINEL = r"\\N"

# The fixed list the model is compared against, in this order.
BASELINE_APPS = ("MOBILE_APP", "CLUBHOUSE", "VIDEO", "PRODUCT", "TWITTER", "HEADER")


@dataclass(frozen=True)
class RecommenderConfig:
    """Everything that changes what the recommender computes.

    ``as_of`` fixes the date month ages are measured at, so results never depend on
    the clock; it is stored with a fitted model.
    """

    vertical: str = "entertainment"
    sentinel: str = SENTINEL
    as_of: dt.date = dt.date(2022, 11, 15)
    k: int = 25
    n: int = 6
    # Only interactions loaded before this instant count, as text with an offset; all if None.
    loaded_before: str | None = None
    # Experience tiers by distinct apps per user: first > 8, second 5..8, third <= 3.
    first_tier_above: int = 8
    second_tier_from: int = 5
    second_tier_to: int = 8
    third_tier_to: int = 3
    # Exploration groups: experienced >= 8, novice <= 3 distinct apps.
    experienced_from: int = 8
    novice_to: int = 3
    # Sign-up cohorts: strictly before the first date, strictly after the second.
    cohort_before: dt.datetime = dt.datetime(2021, 1, 1)
    cohort_after: dt.datetime = dt.datetime(2022, 1, 1)
    # Evaluation users: second tier with at least this many apps, the first N by USER_ID.
    evaluation_breadth: int = 8
    evaluation_users: int = 100
    baseline: tuple[str, ...] = field(default=BASELINE_APPS)
    # Seed of the repeatable order the tiers are stored in.
    shuffle_seed: int = 1

    def with_vertical(self, vertical: str) -> "RecommenderConfig":
        return replace(self, vertical=vertical)

    def params(self) -> dict[str, str]:
        """The parameters stored with a fitted model, as text."""
        return {
            "vertical": self.vertical,
            "as_of": self.as_of.isoformat(),
            "k": str(self.k),
            "n": str(self.n),
            "sentinel": self.sentinel,
        }
