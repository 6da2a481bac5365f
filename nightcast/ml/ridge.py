"""Fit multiple linear or logistic ridge regressions in shared passes over a large dataset.

Spark ML rebuilds the feature vectors for each fit, and its logistic regression caches them and takes dozens of
passes. Here a single Spark job aggregates the statistics for one Newton step of every fit. Linear regression
converges in one step and logistic regression in a few. The objectives match those of Spark ML's estimators,
including the penalty on standardized features.
"""

import logging
import math
import operator
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark import RDD

from nightcast.ml.blocks import extremes, newton_sums
from nightcast.ml.learners import LINEAR, Candidate, LinearLearner
from nightcast.ml.targets import Target

logger = logging.getLogger(__name__)

# Minimum row count at which sharing passes outweighs the startup overhead of Python tasks.
SOLVED_FROM_ROWS = 100_000

# Convergence tolerance: stop after a step whose expected decrease in mean loss is below this value.
LAST_GAIN = 1e-7
MAX_STEPS = 100


def should_solve_jointly(candidate: Candidate, n_rows: int) -> bool:
    """Return whether ``solve_together`` supports the candidate's settings and is worthwhile for ``n_rows`` rows."""
    is_ridge = candidate.family == LINEAR and candidate.settings.keys() == {"regParam"}
    return (
        n_rows >= SOLVED_FROM_ROWS and is_ridge and candidate.settings["regParam"] > 0
    )


def solve_together(
    blocks: RDD, fit_specs: Sequence[tuple[Candidate, int | None]], target: Target
) -> list[LinearLearner]:
    """Fit one learner per pair in ``fit_specs``: a candidate and the key of the rows to hold out, if any."""
    bounds = blocks.map(
        partial(extremes, [held_out_key for _, held_out_key in fit_specs])
    ).reduce(np.maximum)
    if not np.isfinite(bounds).all():
        raise ValueError(
            "every fit needs rows, and their labels and features must be finite"
        )
    maxima, minima = bounds[:, 0], -bounds[:, 1]
    center = (maxima + minima).mean(axis=0)[1:] / 2
    states = [
        _RegressionState(*spec, target, low, high)
        for spec, low, high in zip(fit_specs, minima, maxima, strict=True)
    ]
    while pending := [state for state in states if not state.complete]:
        requests = [(state.coefficients, state.left_out) for state in pending]
        for state, sums in zip(
            pending,
            blocks.map(partial(newton_sums, target, center, requests)).reduce(
                operator.add
            ),
        ):
            state.step(sums)
    return [state.learner(center) for state in states]


class _RegressionState:
    """Solver state for one fit, with the intercept first in ``coefficients``.

    ``low`` and ``high`` hold the minimum and maximum of the label and of each feature.
    """

    def __init__(
        self,
        candidate: Candidate,
        held_out_key: int | None,
        target: Target,
        low: np.ndarray,
        high: np.ndarray,
    ) -> None:
        self.coefficients = np.zeros(len(low))
        self.left_out = held_out_key
        self.complete = low[0] == high[0]
        self._candidate = candidate
        self._target = target
        self._free = np.flatnonzero(low < high)
        self._steps, self._best, self._objective = 0, self.coefficients, math.inf
        if self.complete:
            self.coefficients[0] = (
                math.copysign(math.inf, low[0] - 0.5)
                if target is Target.FULL
                else low[0]
            )
        elif target is Target.OCCUPIED:
            self.coefficients[0] = (low[0] + high[0]) / 2

    def step(self, sums: np.ndarray) -> None:
        """Take a Newton step using the ``newton_sums`` at the current coefficients.

        If the previous step increased the objective, halve that step instead.
        """
        if not self._steps:
            self._n_rows, self._penalties = self._size_and_penalties(sums)
        self._steps += 1
        objective = (
            sums[-1, -1] / self._n_rows + self._penalties @ self.coefficients**2 / 2
        )
        if objective > self._objective:
            self.coefficients = (self.coefficients + self._best) / 2
        else:
            self._best, self._objective, free_indices = (
                self.coefficients.copy(),
                objective,
                self._free,
            )
            hessian = sums[:-1, :-1] / self._n_rows + np.diag(self._penalties)
            neg_gradient = (
                sums[-1, :-1] / self._n_rows - self._penalties * self.coefficients
            )[free_indices]
            delta = np.linalg.solve(
                hessian[np.ix_(free_indices, free_indices)], neg_gradient
            )
            self.coefficients[free_indices] += delta
            self.complete = (
                self._target is Target.OCCUPIED or delta @ neg_gradient / 2 < LAST_GAIN
            )
        if self._steps == MAX_STEPS and not self.complete:
            logger.warning(
                "%s has not converged after %d steps", self._candidate.name, MAX_STEPS
            )
            self.coefficients, self.complete = self._best, True

    def learner(self, center: np.ndarray) -> LinearLearner:
        """Return the fitted learner, with its intercept adjusted for uncentered features."""
        intercept = self.coefficients[0]
        weights = self.coefficients[1:]
        return LinearLearner(
            self._target, float(intercept - weights @ center), weights.tolist()
        )

    def _size_and_penalties(self, sums: np.ndarray) -> tuple[float, np.ndarray]:
        """Derive the row count and per-coefficient penalties from the first pass.

        All rows have the same Hessian weight in that pass, so its sums also give the count and feature variances.
        """
        moments = sums / sums[0, 0]
        reg_param = self._candidate.settings["regParam"]
        variances = (np.diag(moments) - moments[0] ** 2)[:-1]
        if self._target is Target.FULL:
            n_rows = 4 * sums[0, 0]
            return n_rows, reg_param * variances * n_rows / (n_rows - 1)
        return sums[0, 0], reg_param * variances / math.sqrt(
            2 * moments[-1, -1] - moments[0, -1] ** 2
        )
