"""Row-level expressions for scores, tiers, ground-truth labels, cohorts and lifetime value."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit, try_element_at, when

from fanpulse.config import (
    DEFAULT_MODEL,
    DEFAULT_VALUES,
    OTHER_COHORT,
    PLANTED_COHORT,
    TIERS,
    ScoringModel,
    ValueModel,
)
from fanpulse.functions.cleaning import to_boolean, finite_or_null
from fanpulse.functions.columns import as_column
from fanpulse.functions.ratios import exact_fraction_sum


def finite_score() -> Column:
    """Return the engagement score, or null if it isn't finite."""
    return finite_or_null("engagement_score")


def is_flagged() -> Column:
    return to_boolean("at_risk")


def is_known_churner() -> Column:
    """Return whether the fan is a known churner, regardless of when the decline began."""
    return to_boolean("is_planted_churn")


def is_positive() -> Column:
    """Return whether the fan is a known churner whose decline began by the row's week; false for a null start week."""
    return is_known_churner() & to_boolean(col("decline_start_week") <= col("week"))


def cohort() -> Column:
    return when(is_known_churner(), PLANTED_COHORT).otherwise(OTHER_COHORT)


def signal_percentile(signal: str) -> Column:
    """Compute a signal's 0 to 100 percentile from the ``rank_signals`` output columns."""
    return col(f"{signal}_doubled_rank") * 50 / col(f"{signal}_population")


def blended_score(weights: Mapping[str, int | Column]) -> Column:
    """Compute the weighted mean of signal percentiles from ``rank_signals`` output. Weights are integer percentages."""
    return exact_fraction_sum(
        (col(f"{signal}_doubled_rank") * weight, col(f"{signal}_population") * 2)
        for signal, weight in weights.items()
    )


def score_to_tier(score: Column | str, model: ScoringModel = DEFAULT_MODEL) -> Column:
    """Map a score to its tier. Upper bounds are inclusive, and null or non-finite scores map to null."""
    value = finite_or_null(score)
    tier = when(value > model.tier_edges[-1], TIERS[-1])
    for upper_bound, name in zip(model.tier_edges, TIERS):
        tier = tier.when(value <= upper_bound, name)
    return tier


def lookup_value(mapping: Mapping[str, float], key: Column | str) -> Column:
    """Look up ``key`` in ``mapping``, returning null if there is no exact match."""
    if not mapping:
        return lit(None).cast("double")
    pairs = [
        lit(item) for name, value in mapping.items() for item in (name, float(value))
    ]
    return try_element_at(create_map(*pairs), as_column(key))


def lifetime_value(model: ValueModel = DEFAULT_VALUES) -> Column:
    """Estimate lifetime value from ``plan_tier``, ``tier`` and ``at_risk``; null for an unknown plan or tier."""
    discount = when(is_flagged(), float(model.at_risk_discount)).otherwise(1.0)
    return (
        lookup_value(model.annual_value, "plan_tier")
        * lookup_value(model.remaining_years, "tier")
        * discount
    )
