"""Bounded logistic curve fitting for large numbers of short time series."""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.session import get_parallelism

# Pickle by value so that executors need only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Range = tuple[float, float]

_SERIES_PER_BLOCK = 256
_GRID_RATES, _GRID_MIDPOINTS, _STARTS = 30, 121, 5
_MAX_ITERATIONS = 40


def fit_logistic_curves(
    df: DataFrame,
    key_cols: Sequence[str],
    period_col: str,
    value_col: str,
    ceiling: Range,
    rate: Range,
    midpoint: Range,
    min_points: int,
) -> DataFrame:
    """Fit `value = ceiling / (1 + exp(-rate * (period - midpoint)))` to each key's series.

    Returns `n`, the three parameters within their bounds, and `rmse`. Assumes one row per series
    and period, and few distinct periods. Fitting is vectorized over the series in each Arrow batch.
    """
    lower, upper = np.array([ceiling, rate, midpoint], dtype=float).T

    @F.pandas_udf("ceiling DOUBLE, rate DOUBLE, midpoint DOUBLE, rmse DOUBLE")
    def fit(periods: pd.Series, values: pd.Series) -> pd.DataFrame:
        times, time_idx = np.unique(
            np.concatenate(periods.to_list()), return_inverse=True
        )
        observed = np.full((len(periods), len(times)), np.nan)
        series_idx = np.repeat(np.arange(len(periods)), periods.map(len))
        observed[series_idx, time_idx] = np.concatenate(values.to_list())
        blocks = np.split(
            observed, range(_SERIES_PER_BLOCK, len(observed), _SERIES_PER_BLOCK)
        )
        fits = np.vstack([fit_block(times, block, lower, upper) for block in blocks])
        return pd.DataFrame(fits, columns=["ceiling", "rate", "midpoint", "rmse"])

    return (
        df.where(F.col(value_col).isNotNull())
        # Fitting is CPU-heavy relative to the data size, so repartition for full parallelism.
        .repartition(get_parallelism(df.sparkSession), *key_cols)
        .groupBy(*key_cols)
        .agg(F.collect_list(F.struct(period_col, value_col)).alias("points"))
        .withColumn("n", F.size("points"))
        .where(F.col("n") >= min_points)
        .withColumn("fit", fit(F.col("points")[period_col], F.col("points")[value_col]))
        .select(*key_cols, "n", "fit.*")
    )


def fit_block(
    times: np.ndarray, observed: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Return ceiling, rate, midpoint and RMSE for each row of `observed`, where NaN means missing.

    The loss can have several local minima: a flat series may be the middle of a very slow curve or
    the plateau of a steep one. The fit is therefore multi-start: it refines the best grid point in
    each band of rates and keeps the result with the lowest RMSE.
    """
    rates = lower[1] + (upper[1] - lower[1]) * np.geomspace(0.001, 1, _GRID_RATES)
    starts = [
        _grid_search(band, times, observed, lower, upper)
        for band in np.split(rates, _STARTS)
    ]
    fits = np.stack(
        [_refine_fit(start, times, observed, lower, upper) for start in starts]
    )
    return fits[fits[:, :, 3].argmin(axis=0), np.arange(len(observed))]


def _sigmoid(times: np.ndarray, rate: np.ndarray, midpoint: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * rate[:, None] * (times - midpoint[:, None]))


def _grid_search(
    rates: np.ndarray,
    times: np.ndarray,
    observed: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
) -> np.ndarray:
    """Grid-search rate and midpoint for each series, solving for the ceiling in closed form."""
    is_present = ~np.isnan(observed)
    values = np.nan_to_num(observed)
    midpoints = np.linspace(lower[2], upper[2], _GRID_MIDPOINTS)
    rate, midpoint = (axis.ravel() for axis in np.meshgrid(rates, midpoints))
    sigmoids = _sigmoid(times, rate, midpoint).T
    dot_product = values @ sigmoids
    squared_norm = np.maximum(is_present @ sigmoids**2, 1e-100)
    ceiling = np.clip(dot_product / squared_norm, lower[0], upper[0])
    best = (ceiling * (ceiling * squared_norm - 2 * dot_product)).argmin(axis=1)
    return np.column_stack(
        [ceiling[np.arange(len(best)), best], rate[best], midpoint[best]]
    )


def _compute_residuals(
    params: np.ndarray, times: np.ndarray, observed: np.ndarray
) -> np.ndarray:
    residuals = observed - params[:, :1] * _sigmoid(times, params[:, 1], params[:, 2])
    return np.where(np.isnan(observed), 0, residuals)


def _refine_fit(
    params: np.ndarray,
    times: np.ndarray,
    observed: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
) -> np.ndarray:
    """Run Levenberg-Marquardt on each series until convergence; return the parameters and RMSE."""
    params, damping = params.copy(), np.full(len(params), 1e-3)
    loss = (_compute_residuals(params, times, observed) ** 2).sum(axis=1)
    active = np.arange(len(params))
    for _ in range(_MAX_ITERATIONS):
        trial = _propose_params(
            params[active], damping[active], times, observed[active], lower, upper
        )
        gain = loss[active] - (
            _compute_residuals(trial, times, observed[active]) ** 2
        ).sum(axis=1)
        params[active[gain > 0]] = trial[gain > 0]
        loss[active] -= np.maximum(gain, 0)
        damping[active] = np.maximum(damping[active] * np.where(gain > 0, 0.2, 5), 1e-9)
        active = active[np.abs(gain) > 1e-7 * loss[active] + 1e-12]
        if len(active) == 0:
            break
    sse = (_compute_residuals(params, times, observed) ** 2).sum(axis=1)
    return np.column_stack([params, np.sqrt(sse / (~np.isnan(observed)).sum(axis=1))])


def _propose_params(
    params: np.ndarray,
    damping: np.ndarray,
    times: np.ndarray,
    observed: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
) -> np.ndarray:
    """Compute the next trial parameters, holding fixed any with an active bound constraint."""
    sigmoid = _sigmoid(times, params[:, 1], params[:, 2])
    derivative = params[:, :1] * sigmoid * (1 - sigmoid)
    partials = [
        sigmoid,
        derivative * (times - params[:, 2:]),
        -derivative * params[:, 1:2],
    ]
    jacobian = np.stack(partials, axis=1) * ~np.isnan(observed)[:, None]
    neg_gradient = (
        jacobian * _compute_residuals(params, times, observed)[:, None]
    ).sum(axis=2)
    is_free = ~(
        (params <= lower) & (neg_gradient < 0) | (params >= upper) & (neg_gradient > 0)
    )
    jacobian *= is_free[:, :, None]
    normal_matrix = jacobian @ jacobian.transpose(0, 2, 1)
    normal_matrix += np.eye(3) * (damping[:, None, None] * normal_matrix + 1e-12)
    step = np.linalg.solve(normal_matrix, (neg_gradient * is_free)[:, :, None])[:, :, 0]
    return np.clip(params + step, lower, upper)
