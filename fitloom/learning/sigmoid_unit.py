"""Full-batch gradient descent on the squared error of a single sigmoid neuron.

Scanning a large table for each of thousands of small steps is too expensive. Instead, one pass computes
the Taylor coefficients of the loss and its gradient around the current parameters. These polynomials
match the full-batch values to rounding error while every row's logit stays near its value at the
expansion point, typically for thousands of steps. Only then is the table scanned again.

A single row with a very large feature would shrink the valid radius for all rows, so a bounded number
of outliers are excluded from the series and their exact contributions are added at every step.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, var_pop

from fitloom.learning.shards import Output, Samples, Shard, ShardedSamples
from fitloom.session import materialize_with_count

_MAX_TERMS = 2000
_MAX_DEGREE = 20
_TRUNCATION_ERROR = 1e-16
_CELLS_PER_CALL = 512
_MAX_OUTLIER_CELLS = 4096


class TrainingProgress(NamedTuple):
    """The parameters (weights, then bias) and their loss before an epoch's update."""

    epoch_no: int
    loss: float
    parameters: list[float]


def fit_sigmoid(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    learning_rate: float,
    epochs: int,
    report_every: int,
) -> list[TrainingProgress]:
    """Run gradient descent from weights of 1 and a bias of 0. Features and labels must be finite."""
    # Aggregate rows with identical features into one cell; the count, label mean and variance are sufficient statistics.
    summary = array(*feature_cols, count("*"), var_pop(label_col)).alias("_summary")
    cells_df, n_cells = materialize_with_count(
        df.groupBy(*feature_cols).agg(summary, avg(label_col).alias("_label"))
    )
    cells_df, outliers = _split_outliers(
        cells_df, feature_cols, min(_MAX_OUTLIER_CELLS, n_cells // 10)
    )
    series = _LossTaylorSeries(
        [
            bound or 1.0
            for bound in cells_df.agg(
                *(F.max(F.abs(name)) for name in feature_cols)
            ).first()
        ]
    )

    def compute_shard_moments(shard: Shard, center: np.ndarray) -> Iterator[Output]:
        yield Output(
            "moments",
            sum(
                series.moments(chunk, center)
                for chunk in shard.train.chunks(_CELLS_PER_CALL)
            ),
        )
        yield Output("n_rows", shard.train.inputs[:, -2].sum(keepdims=True))

    parameters, center, history = np.array([1.0] * len(feature_cols) + [0.0]), None, []
    with ShardedSamples(cells_df, feature_cols, "_summary", "_label") as samples:
        for epoch in range(epochs if samples.n_train else 0):
            if center is None or not series.holds_at(parameters - center):
                center, totals = parameters, samples.total(
                    compute_shard_moments, parameters, series.n_bytes
                )
                coefficients = series.coefficients(totals["moments"])
                n_rows = totals["n_rows"] + outliers.inputs[:, -2].sum()
            sums = coefficients @ series.terms(parameters - center)
            loss_and_gradient = (
                sums + _exact_loss_and_gradient(outliers, parameters)
                if len(outliers.targets)
                else sums
            ) / n_rows
            if epoch % report_every == 0:
                history.append(
                    TrainingProgress(
                        epoch, float(loss_and_gradient[0]), parameters.tolist()
                    )
                )
            parameters = parameters - learning_rate * loss_and_gradient[1:]
    return history


def _split_outliers(
    cells_df: DataFrame, feature_cols: Sequence[str], max_outliers: int
) -> tuple[DataFrame, Samples]:
    """Split off the cells whose feature L1 norm is more than twice that of the cell ranked ``max_outliers + 1``."""
    l1_norm = sum(F.abs(name) for name in feature_cols)
    top_norms = cells_df.select(l1_norm).orderBy(l1_norm.desc()).take(max_outliers + 1)
    is_outlier = l1_norm > (2 * top_norms[-1][0] if top_norms else 0)
    outlier_rows = cells_df.where(is_outlier).select("_summary", "_label").collect()
    summaries = np.reshape(
        [summary for summary, _ in outlier_rows],
        (len(outlier_rows), len(feature_cols) + 2),
    )
    return cells_df.where(~is_outlier), Samples(
        summaries, np.array([label for _, label in outlier_rows])
    )


def _exact_loss_and_gradient(cells: Samples, parameters: np.ndarray) -> np.ndarray:
    """Return the summed loss over a small set of cells, followed by its partial derivative for each parameter."""
    features, (counts, variances) = cells.inputs[:, :-2], cells.inputs[:, -2:].T
    outputs = 0.5 + 0.5 * np.tanh(0.5 * (features @ parameters[:-1] + parameters[-1]))
    errors = outputs - cells.targets
    grad_logits = 2 * counts * errors * outputs * (1 - outputs)
    return np.array(
        [counts @ (errors**2 + variances), *(grad_logits @ features), grad_logits.sum()]
    )


class _LossTaylorSeries:
    """Taylor expansion of the loss in the parameter delta, for feature magnitudes within ``feature_bounds``."""

    def __init__(self, feature_bounds: Sequence[float]):
        self._reach = np.array([*feature_bounds, 1.0])
        n_params = len(self._reach)
        self._degree = max(
            d
            for d in range(1, _MAX_DEGREE + 1)
            if d == 1 or math.comb(d + n_params, d) <= _MAX_TERMS
        )
        self._powers = _monomial_exponents(n_params, self._degree)
        self._feature_powers, self._feature_term = np.unique(
            self._powers[:-1], axis=1, return_inverse=True
        )
        # The sigmoid's nearest poles are pi from the real axis, which determines the series' convergence rate.
        self._radius = math.pi * _TRUNCATION_ERROR ** (1 / self._degree)
        self.n_bytes = 8 * (self._degree + 1) * self._feature_powers.shape[1]

    def holds_at(self, delta: np.ndarray) -> bool:
        """Return whether the series is still accurate to rounding error after the parameters change by ``delta``."""
        return np.abs(delta) @ self._reach <= self._radius

    def terms(self, delta: np.ndarray) -> np.ndarray:
        """Evaluate the monomials of the scaled parameter delta."""
        return self._monomials(delta * self._reach, self._powers)

    def moments(self, cells: Samples, center: np.ndarray) -> np.ndarray:
        """Sum the product of each Taylor coefficient of the loss and each feature monomial over all cells."""
        *features, counts, variances = cells.inputs.T
        # The Taylor coefficients of s = sigmoid(z + u) in u follow recursively from s' = s - s * s.
        sigmoid_coeffs, square_coeffs = np.empty((2, self._degree + 2, len(counts)))
        sigmoid_coeffs[0] = 0.5 + 0.5 * np.tanh(
            0.5 * (center[:-1] @ features + center[-1])
        )
        for order in range(self._degree + 1):
            square_coeffs[order] = np.sum(
                sigmoid_coeffs[: order + 1] * sigmoid_coeffs[order::-1], axis=0
            )
            sigmoid_coeffs[order + 1] = (
                sigmoid_coeffs[order] - square_coeffs[order]
            ) / (order + 1)
        loss_coeffs = counts * (
            square_coeffs[:-1] - 2 * cells.targets * sigmoid_coeffs[:-1]
        )
        loss_coeffs[0] = counts * ((sigmoid_coeffs[0] - cells.targets) ** 2 + variances)
        return (
            loss_coeffs
            @ self._monomials(features / self._reach[:-1, None], self._feature_powers).T
        )

    def coefficients(self, moments: np.ndarray) -> np.ndarray:
        """Return the coefficients of ``terms``: row 0 for the loss, then one row per partial derivative."""
        orders = self._powers.sum(axis=0)
        factorials = np.cumprod([1.0, *range(1, self._degree + 1)])
        multinomials = factorials[orders] / factorials[self._powers].prod(axis=0)
        loss_coeffs = (
            multinomials
            * moments.reshape(self._degree + 1, -1)[orders, self._feature_term]
        )
        coeff_by_exponents = dict(zip(map(tuple, self._powers.T.tolist()), loss_coeffs))
        derivatives = [
            [
                exponents[axis] * coeff_by_exponents.get(tuple(exponents), 0.0)
                for exponents in (self._powers.T + unit_vector).tolist()
            ]
            for axis, unit_vector in enumerate(np.eye(len(self._reach), dtype=int))
        ]
        return np.vstack([loss_coeffs, self._reach[:, None] * derivatives])

    def _monomials(self, values: np.ndarray, exponents: np.ndarray) -> np.ndarray:
        powers = np.repeat(values[:, None], self._degree + 1, axis=1)
        powers[:, 0] = 1
        return math.prod(
            power_table[indices]
            for power_table, indices in zip(powers.cumprod(axis=1), exponents)
        )


def _monomial_exponents(n_variables: int, degree: int) -> np.ndarray:
    """Return one column of exponents for each monomial of total degree at most ``degree``."""
    monomials = combinations_with_replacement(range(n_variables + 1), degree)
    return np.array(
        [
            [factors.count(variable) for variable in range(n_variables)]
            for factors in monomials
        ]
    ).T.copy()
