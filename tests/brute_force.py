"""Brute-force reference implementation of the scoring model, using exact rational arithmetic."""

import math
from fractions import Fraction

from fanpulse.config import DEFAULT_MODEL, DEFAULT_RULE, SIGNALS, TIERS


def percentile(values, percent):
    sorted_values = sorted(map(Fraction, values))
    position = (len(sorted_values) - 1) * Fraction(str(percent)) / 100
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return lower + (upper - lower) * (position % 1)


def mid_rank(value, values):
    return sum(other < value for other in values) + Fraction(
        sum(other == value for other in values) + 1, 2
    )


def mann_whitney_u(sample_a, sample_b):
    """Return the Mann-Whitney U statistic for ``sample_a``."""
    return sum((a > b) + (a == b) / 2 for a in sample_a for b in sample_b)


def weekly_percentiles(signals, week, window):
    """Return each fan's percentile rank per signal, or None if the fan's window has a null or non-finite value."""
    start = max(1, week - window + 1)
    rows_by_fan = {}
    for fan, row_week, *values in signals:
        if fan is not None and row_week is not None and start <= row_week <= week:
            rows_by_fan.setdefault(fan, []).append((row_week - start + 1, values))
    result = {}
    for index, signal in enumerate(SIGNALS):
        means = {
            fan: sum(
                weight * Fraction(f"{values[index]:.6f}") for weight, values in rows
            )
            / sum(w for w, _ in rows)
            for fan, rows in rows_by_fan.items()
            if all(
                values[index] is not None and math.isfinite(values[index])
                for _, values in rows
            )
        }
        result[signal] = {
            fan: (
                100 * mid_rank(means[fan], means.values()) / len(means)
                if fan in means
                else None
            )
            for fan in rows_by_fan
        }
    return result


def season(signals, model=DEFAULT_MODEL, rule=DEFAULT_RULE):
    """Return all snapshots for a season as (fan, week, score, tier, at_risk) tuples."""
    scores, snapshots = {}, []
    for week in model.weeks:
        ranks = weekly_percentiles(signals, week, model.window)
        fans = ranks[SIGNALS[0]]
        for fan in fans:
            fan_ranks = [ranks[signal][fan] for signal in SIGNALS]
            if None not in fan_ranks:
                scores[fan, week] = (
                    sum(
                        rank * model.weights[signal]
                        for rank, signal in zip(fan_ranks, SIGNALS)
                    )
                    / 100
                )
        week_scores = [scores[fan, week] for fan in fans if (fan, week) in scores]
        for fan in fans:
            history = [
                scores.get((fan, score_week))
                for score_week in range(week - rule.decline_weeks, week + 1)
            ]
            score = history[-1]
            if score is None:
                snapshots.append((fan, week, None, None, False))
                continue
            is_declining = None not in history and all(
                curr < prev for prev, curr in zip(history, history[1:])
            )
            at_risk = is_declining and score <= percentile(
                week_scores, rule.risk_percentile
            )
            snapshots.append(
                (
                    fan,
                    week,
                    float(score),
                    TIERS[sum(score > edge for edge in model.tier_edges)],
                    at_risk,
                )
            )
    return snapshots


def generate_signals_with_ties(rng, fans, weeks):
    """Generate signal rows with gaps, duplicate keys and missing values, using few distinct values so means often tie."""
    value_pool = [0.0, 0.1, 0.2, 0.3, 1.0] * 12 + [None, math.nan]
    return [
        (fan, week, *rng.choices(value_pool, k=len(SIGNALS)))
        for fan in range(fans)
        for week in weeks
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
