"""Naive single-machine reference implementations of the statistical methods."""

import numpy as np
import pandas as pd
import pytest


def compute_two_way_residuals(pdf: pd.DataFrame, column: str) -> np.ndarray:
    dummies = pd.get_dummies(pdf[["state", "year"]].astype(str)).to_numpy(float)
    values = pdf[column].to_numpy()
    return values - dummies @ np.linalg.lstsq(dummies, values, rcond=None)[0]


def assert_huber_optimal(x, y, delta: float, slope: float, intercept: float) -> None:
    """Assert that the Huber loss gradient is zero. The loss is convex, so the fit is optimal."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    assert delta == pytest.approx(2 * np.median(np.abs(y - np.median(y))))
    clipped_residuals = np.clip((y - intercept - slope * x) / delta, -1, 1)
    assert abs(clipped_residuals.mean()) < 1e-7
    assert abs((clipped_residuals * (x - x.mean())).mean()) < 1e-7 * x.std()


def assert_good_logistic_fit(times, values, ceiling, rate, midpoint, rmse) -> None:
    assert 0 <= ceiling <= 100 and 0 <= rate <= 2 and 1980 <= midpoint <= 2040
    residuals = values - ceiling / (1 + np.exp(-rate * (times - midpoint)))
    assert rmse == pytest.approx(np.sqrt(np.mean(residuals**2)), abs=1e-9)

    rates, midpoints = (
        grid.reshape(-1, 1) for grid in np.mgrid[0:2:101j, 1980:2040:301j]
    )
    sigmoids = 1 / (1 + np.exp(-rates * (times - midpoints)))
    ceilings = np.clip(sigmoids @ values / (sigmoids**2).sum(axis=1), 0, 100)
    best_rmse = np.sqrt(
        ((values - ceilings[:, None] * sigmoids) ** 2).mean(axis=1).min()
    )
    assert rmse <= 1.005 * best_rmse + 0.01


def bootstrap_correlations(points: pd.DataFrame, resamples: int = 10_000) -> np.ndarray:
    """Return Pearson's r for each state-clustered Poisson bootstrap resample, where defined."""
    codes, states = pd.factorize(points.state)
    weights = np.random.default_rng(0).poisson(1, (resamples, len(states)))[:, codes]
    weights = weights[weights.any(axis=1)]
    weights = weights / weights.sum(axis=1, keepdims=True)
    x, y = (
        v - (weights @ v)[:, None]
        for v in (points.x_value.values, points.y_value.values)
    )
    sxx, syy, sxy = (
        (weights * product).sum(axis=1) for product in (x * x, y * y, x * y)
    )
    has_variance = np.minimum(sxx, syy) > 1e-18
    return sxy[has_variance] / np.sqrt(sxx[has_variance] * syy[has_variance])
