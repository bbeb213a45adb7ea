"""Ridge logistic regression using Newton's method, with one Spark aggregation per iteration.

With a small number of features this converges to the exact minimum in about eight passes over the data, whereas a
gradient method takes dozens and only approximates it.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, exp, expr

MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: Mapping[str, float]

    def log_odds(self) -> Column:
        terms = [f"`{name}` * {weight!r}D" for name, weight in self.weights.items()]
        return expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.log_odds()))


def fit_logistic(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float = 1.0,
    tolerance: float = 1e-6,
) -> LogisticModel | None:
    """Fit a model by minimising the total log loss plus ``penalty / 2`` times the squared non-intercept weights.

    ``df`` is scanned once per iteration, so it should be materialized. Iteration stops when the step is below
    ``tolerance``, leaving an error of about its square. Returns ``None`` unless both classes are present.
    """
    n_rows, n_positive = df.agg(count("*"), count_if(label_col)).first()
    if not 0 < n_positive < n_rows:
        return None

    terms = ["1", *[f"`{name}`" for name in feature_cols]]
    upper_indices = np.triu_indices(len(terms))
    label_expr = f"double(`{label_col}`)"
    agg_exprs = [
        expr(f"sum(greatest(_z, 0) + log1p(exp(-abs(_z))) - {label_expr} * _z)"),
        array(*[expr(f"sum((_p - {label_expr}) * {term})") for term in terms]),
        array(
            *[
                expr(f"sum(_p * (1 - _p) * {terms[i]} * {terms[j]})")
                for i, j in zip(*upper_indices)
            ]
        ),
    ]
    l2_penalties = np.array([0.0] + [penalty] * len(feature_cols))

    def build_model(coefs: np.ndarray) -> LogisticModel:
        return LogisticModel(
            float(coefs[0]), dict(zip(feature_cols, coefs[1:].tolist()))
        )

    coefs, step, best_loss = np.zeros(len(terms)), np.zeros(len(terms)), math.inf
    coefs[0] = math.log(n_positive / (n_rows - n_positive))
    for _ in range(MAX_ITERATIONS):
        candidate = coefs + step
        predicted = df.withColumn("_z", build_model(candidate).log_odds()).selectExpr(
            "*", "1 / (1 + exp(-_z)) AS _p"
        )
        loss, gradient, hessian_upper = predicted.agg(*agg_exprs).first()
        loss += l2_penalties @ candidate**2 / 2
        if not loss <= best_loss * (1 + 1e-10):
            step /= 2
            continue
        hessian = np.zeros((len(terms), len(terms)))
        hessian[upper_indices] = hessian[upper_indices[::-1]] = hessian_upper
        coefs, best_loss = candidate, loss
        step = -np.linalg.solve(
            hessian + np.diag(l2_penalties), np.array(gradient) + l2_penalties * coefs
        )
        if np.abs(step).max() < tolerance:
            return build_model(coefs + step)
    raise ArithmeticError(
        f"logistic regression did not converge in {MAX_ITERATIONS} passes"
    )
