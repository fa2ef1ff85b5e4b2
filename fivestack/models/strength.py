"""Bradley-Terry hero strengths: hero i beats hero j with probability s(i) / (s(i) + s(j)).

Fitting stores only a few values per hero. It scans the sparse table of observed matchups and never
builds a dense hero-by-hero matrix.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.polynomial import Chebyshev
from pyspark.sql import DataFrame

from fivestack.models import kernels
from fivestack.models.hero_matrix import MAX_LOCAL_CELLS, SparseMatrix
from fivestack.operators.heroes import count_head_to_head_wins
from fivestack.sources.scratch import materialized

# Each hero gets a pseudo-count of half a win over every other, which keeps all strengths finite.
PRIOR_WINS = 0.5

_TOLERANCE = 1e-8
_MAX_ITERATIONS = 1000


def _interpolate_pairwise_sums(
    func: Callable, logs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each hero i, compute the sum over all j of ``func(logs[i] - logs[j]) * weights[j]``.

    The sum is a smooth function of ``logs[i]``, so a few Chebyshev nodes give full precision.
    """
    low, high = logs.min() - 0.5, logs.max() + 0.5

    def exact_sums(nodes: np.ndarray) -> np.ndarray:
        return np.array([func(node - logs) @ weights for node in nodes])

    return Chebyshev.interpolate(exact_sums, int(16 + 7 * (high - low)), [low, high])(
        logs
    )


def _prior_curvature(lead: np.ndarray) -> np.ndarray:
    return PRIOR_WINS / 2 / np.cosh(lead / 2) ** 2


def _derivatives(
    wins: SparseMatrix, logs: np.ndarray, direction: np.ndarray
) -> np.ndarray:
    """Compute ``kernels.win_derivatives`` for the observed and prior wins combined."""
    ones = np.ones(len(logs))
    gradient = -PRIOR_WINS * _interpolate_pairwise_sums(
        lambda lead: np.tanh(lead / 2), logs, ones
    )
    diagonal = _interpolate_pairwise_sums(_prior_curvature, logs, ones)
    hvp = diagonal * direction - _interpolate_pairwise_sums(
        _prior_curvature, logs, direction
    )
    observed = wins.total(
        partial(kernels.win_derivatives, logs=logs, direction=direction)
    )
    return observed + [gradient, diagonal, hvp]


def _newton_step(wins: SparseMatrix, logs: np.ndarray) -> np.ndarray:
    """Solve for the Newton step by preconditioned conjugate gradients (relative tolerance 1e-3)."""
    step, direction = np.zeros((2, len(logs)))
    residual, diagonal, _ = _derivatives(wins, logs, direction)
    errors = []
    while True:
        # The residual sums to zero up to rounding error, which comes from the most played heroes.
        residual -= diagonal * residual.sum() / diagonal.sum()
        errors.append(residual @ (residual / diagonal))
        if not errors[-1] > 1e-6 * errors[0]:
            return step - step.mean()
        direction = residual / diagonal + direction * errors[-1] / errors[-2:][0]
        hvp = _derivatives(wins, logs, direction)[2]
        step_size = errors[-1] / (direction @ hvp)
        step = step + step_size * direction
        residual = residual - step_size * hvp


def _fit_log_strengths(wins: SparseMatrix) -> np.ndarray:
    """Maximise the likelihood by Newton's method. The result has mean 0."""
    logs = np.zeros(len(wins.catalog))
    for _ in range(_MAX_ITERATIONS):
        step = _newton_step(wins, logs)
        step_norm = np.abs(step).max()
        logs += step / max(1.0, 2 * step_norm)
        if step_norm < _TOLERANCE:
            return logs - logs.mean()
    raise ArithmeticError("the hero strengths did not converge")


def hero_strengths(
    matches: DataFrame, max_local_cells: int = MAX_LOCAL_CELLS
) -> DataFrame:
    """Estimate each hero's ``strength`` from head-to-head results; the geometric mean is 1.

    Matches are aggregated in one pass into win counts per hero pair, on which the model is fitted.
    """
    with materialized(count_head_to_head_wins(matches), "meetings") as matchups:
        wins = SparseMatrix(matchups, max_local_cells)
        strengths = (
            np.exp(_fit_log_strengths(wins)) if len(wins.catalog) else np.zeros(0)
        )
    table = pa.table({"hero_id": wins.catalog, "strength": strengths})
    return matches.sparkSession.createDataFrame(table)
