"""Weighted least absolute deviations (LAD) regression over a few thousand cells. Runs on the executors."""

import numpy as np
import pandas as pd

_GOLDEN = (5**0.5 - 1) / 2
_STEPS = 64


def judge_line(cells: pd.DataFrame) -> pd.DataFrame:
    """Return one group's current line and its mean absolute error, along with the LAD fit to the group's cells."""
    x, y, n = (
        cells[name].to_numpy(dtype=float) for name in ("heating", "relative", "n")
    )
    lower_bound, intercept, slope = fit_lad_line(x, y, n / n.sum())
    current = cells[["region", "categorie", "intercept", "slope", "scale"]].head(1)
    return current.assign(
        n_points=cells["n"].sum(),
        mean_abs_error=cells["abs_error"].sum() / n.sum(),
        lower_bound=lower_bound,
        next_intercept=intercept,
        next_slope=slope,
    )


def fit_lad_line(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Minimize the weighted absolute error and return (error, intercept, slope).

    For a fixed slope the optimal intercept is a weighted median. The resulting error is convex
    in the slope, so a golden-section search finds the minimum.
    """

    def fit_with_slope(slope: float) -> tuple[float, float, float]:
        residuals = y - slope * x
        order = np.argsort(residuals)
        cumulative_weights = np.cumsum(weights[order])
        intercept = residuals[
            order[np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)]
        ]
        return float(weights @ np.abs(residuals - intercept)), float(intercept), slope

    constant_fit = fit_with_slope(0.0)
    if np.ptp(x) == 0:
        return constant_fit
    slope_bound = 1.0
    while (
        min(fit_with_slope(-slope_bound)[0], fit_with_slope(slope_bound)[0])
        < constant_fit[0]
    ):
        slope_bound *= 2
    low, high = -slope_bound, slope_bound
    left = fit_with_slope(high - _GOLDEN * 2 * slope_bound)
    right = fit_with_slope(low + _GOLDEN * 2 * slope_bound)
    for _ in range(_STEPS):
        if left[0] <= right[0]:
            high, right = right[2], left
            left = fit_with_slope(high - _GOLDEN * (high - low))
        else:
            low, left = left[2], right
            right = fit_with_slope(low + _GOLDEN * (high - low))
    return min(constant_fit, left, right, key=lambda fit: fit[0])
