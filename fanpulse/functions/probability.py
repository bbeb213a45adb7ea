"""Probability functions that Spark SQL does not provide.

These run only on pre-aggregated rows (one per week or plan), never on individual fact rows.
"""

import math
import sys
from collections import Counter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_PROBABILITY = 1e-300
MAX_EXACT_COHORT_SIZE = 8


def _clamp_probability(probability: float) -> float:
    return 0.0 if probability < MIN_PROBABILITY else min(float(probability), 1.0)


def _multiply_by_binomial(
    terms: dict[int, int], power: int, sign: int
) -> dict[int, int]:
    """Multiply a sparse polynomial in q by ``1 + sign * q**power``."""
    product = Counter(terms)
    product.update(
        {exponent + power: sign * coeff for exponent, coeff in terms.items()}
    )
    return product


def _count_orderings_up_to(u: int, n_small: int, n_large: int) -> int:
    """Count the orderings of two cohorts with a U statistic of at most ``u``.

    The count is the coefficient of q**u in the Gaussian binomial divided by ``1 - q``. Halving ``u`` at each step
    (Bostan and Mori, 2021) computes it exactly in logarithmic time, regardless of the larger cohort's size.
    """
    numerator = {0: 1}
    for step in range(1, n_small + 1):
        numerator = _multiply_by_binomial(numerator, n_large + step, -1)
    denominator_powers = [1, *range(1, n_small + 1)]
    while u:
        for power in denominator_powers:
            if power % 2:
                numerator = _multiply_by_binomial(numerator, power, 1)
        numerator = {
            exponent // 2: coeff
            for exponent, coeff in numerator.items()
            if exponent % 2 == u % 2
        }
        denominator_powers = [
            power if power % 2 else power // 2 for power in denominator_powers
        ]
        u //= 2
    return numerator.get(0, 0)


def rank_sum_tail(
    u: float, n_first: int, n_second: int, n_distinct: int, tie_term: float
) -> float | None:
    """Return the Mann-Whitney lower-tail probability P(U <= u). ``tie_term`` sums ``t**3 - t`` over tied groups."""
    n = n_first + n_second
    n_small, n_large = sorted((n_first, n_second))
    if n_small == 0:
        return None
    if n_distinct == 1:
        return 1.0
    if n_small <= MAX_EXACT_COHORT_SIZE and n_distinct == n:
        return _clamp_probability(
            _count_orderings_up_to(round(u), n_small, n_large) / math.comb(n, n_small)
        )
    variance = n_small * n_large / 12 * (n + 1 - tie_term / (n * (n - 1)))
    return _clamp_probability(
        math.erfc((n_small * n_large / 2 - u - 0.5) / math.sqrt(2 * variance)) / 2
    )


def hypergeometric_tail(
    population: int, successes: int, draws: int, observed: int
) -> float:
    """Return the probability of at least ``observed`` successes when sampling ``draws`` items without replacement."""
    support_min = max(0, draws + successes - population)
    support_max = min(successes, draws)
    if observed <= support_min:
        return 1.0
    if observed > support_max:
        return 0.0
    # By Hoeffding's bound, the probability mass beyond this distance from the mean is below the smallest double.
    radius = math.isqrt(375 * support_max) + 2
    mean = draws * successes // population
    k_min = max(support_min, mean - radius)
    k = np.arange(k_min, min(support_max, mean + radius), dtype=float)
    # Use ratios of consecutive terms to avoid the precision loss of subtracting large log-factorials.
    log_ratios = np.log(
        (successes - k)
        * (draws - k)
        / ((k + 1) * (population - successes - draws + k + 1))
    )
    log_weights = np.concatenate(([0.0], np.cumsum(log_ratios, dtype=np.longdouble)))
    weights = np.exp(log_weights - log_weights.max())
    return _clamp_probability(weights[max(observed - k_min, 0) :].sum() / weights.sum())


def expected_hitting_times(move_counts: np.ndarray) -> list[float | None]:
    """Return the expected steps from each Markov chain state to state 0; None if the hitting probability is below 1."""
    transitions = np.array(move_counts, dtype=float)
    transitions[0] = 0
    n_states = len(transitions)
    reachable = np.linalg.matrix_power(
        (transitions > 0) | np.eye(n_states, dtype=bool), n_states
    )
    solvable_states = [
        state for state in range(1, n_states) if reachable[reachable[state], 0].all()
    ]
    row_totals = transitions.sum(axis=1)[solvable_states]
    steps = np.linalg.solve(
        np.diag(row_totals) - transitions[np.ix_(solvable_states, solvable_states)],
        row_totals,
    )
    hitting_times = {0: 0.0} | dict(zip(solvable_states, steps.tolist()))
    return [hitting_times.get(state) for state in range(n_states)]


@pandas_udf(DoubleType())
def rank_sum_p_value(*summary: pd.Series) -> pd.Series:
    """Apply ``rank_sum_tail`` to each row."""
    return pd.Series([rank_sum_tail(*row) for row in zip(*summary)], dtype="float64")


@pandas_udf(DoubleType())
def hypergeometric_p_value(*counts: pd.Series) -> pd.Series:
    """Apply ``hypergeometric_tail`` to each row."""
    return pd.Series(
        [hypergeometric_tail(*row) for row in zip(*counts)], dtype="float64"
    )


@pandas_udf(ArrayType(DoubleType()))
def expected_steps(move_counts: pd.Series) -> pd.Series:
    """Apply ``expected_hitting_times`` to a column of transition count matrices stored as nested arrays."""
    return move_counts.map(lambda matrix: expected_hitting_times(np.stack(matrix)))
