"""Configuration for engagement scoring, churn detection and lifetime-value estimation."""

from collections.abc import Mapping
from dataclasses import dataclass, field

SIGNALS = ("attendance", "digital", "purchase")

# Engagement tiers, ordered from least to most engaged.
TIERS = ("Dormant", "Cooling", "Engaged", "Super Fan")

# Cohort names for fans with and without the ground-truth churn label.
PLANTED_COHORT = "Planted Churn"
OTHER_COHORT = "Everyone Else"


@dataclass(frozen=True)
class ScoringModel:
    """Parameters for converting weekly signals into a 0 to 100 score and a tier.

    ``weights`` are integer percentages, so the weighted score can be computed in exact integer arithmetic.
    ``tier_edges`` are the inclusive upper bounds of all tiers but the last.
    """

    season_weeks: int = 18
    window: int = 6
    weights: Mapping[str, int] = field(
        default_factory=lambda: {"attendance": 40, "digital": 30, "purchase": 30}
    )
    tier_edges: tuple[float, ...] = (25.0, 50.0, 75.0)

    def __post_init__(self) -> None:
        if self.season_weeks < 1 or self.window < 1:
            raise ValueError("the season and the window must be at least one week long")
        if set(self.weights) != set(SIGNALS):
            raise ValueError(f"weights must name exactly the signals {SIGNALS}")
        if sum(self.weights.values()) != 100 or not all(
            isinstance(w, int) and w >= 0 for w in self.weights.values()
        ):
            raise ValueError(
                "weights must be whole, non-negative percentages that sum to 100"
            )
        if len(self.tier_edges) != len(TIERS) - 1 or list(self.tier_edges) != sorted(
            self.tier_edges
        ):
            raise ValueError(f"tier_edges must be {len(TIERS) - 1} ascending scores")

    @property
    def weeks(self) -> range:
        """The week numbers of the season."""
        return range(1, self.season_weeks + 1)


@dataclass(frozen=True)
class ChurnRule:
    """Flags a fan after ``decline_weeks`` consecutive score drops ending at or below the week's ``risk_percentile``."""

    decline_weeks: int = 3
    risk_percentile: float = 25.0

    def __post_init__(self) -> None:
        if self.decline_weeks < 0:
            raise ValueError("decline_weeks must not be negative")
        if not 0 <= self.risk_percentile <= 100:
            raise ValueError("risk_percentile must lie in 0..100")


@dataclass(frozen=True)
class ValueModel:
    """Lifetime value is a plan's annual value times a tier's remaining years, discounted for at-risk fans.

    The defaults are placeholders, to be replaced with real prices and renewal rates.
    """

    annual_value: Mapping[str, float] = field(
        default_factory=lambda: {"standard": 2000.0, "premium": 6000.0, "club": 15000.0}
    )
    remaining_years: Mapping[str, float] = field(
        default_factory=lambda: {
            "Super Fan": 8.0,
            "Engaged": 5.0,
            "Cooling": 2.0,
            "Dormant": 0.5,
        }
    )
    at_risk_discount: float = 0.5


DEFAULT_MODEL = ScoringModel()
DEFAULT_RULE = ChurnRule()
DEFAULT_VALUES = ValueModel()
