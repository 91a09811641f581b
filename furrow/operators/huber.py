"""Robust linear regression with a fixed Huber threshold, for multiple pairs at once."""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from furrow.functions.stats import CONSTANT_TOLERANCE
from furrow.operators.columns import agg_exprs, create_literal_df
from furrow.operators.correlation import filter_complete_points
from furrow.operators.ordered import compute_median_and_mad
from furrow.workspace import materialize

MAX_ITERATIONS = 200
# Stop once a step changes the fitted values by less than this fraction of the Huber threshold.
TOLERANCE = 1e-8
_MIN_DAMPING = 1e-6


def fit_huber_regression(points: DataFrame, mad_multiplier: float = 2.0) -> DataFrame:
    """Fit a Huber regression per pair, returning `n`, threshold `delta`, `slope` and `intercept`.

    `delta` is `mad_multiplier` times y's exact median absolute deviation. Each iteration runs one
    aggregation over all unconverged pairs and collects nine sums per pair. Convergence takes about
    five iterations.
    """
    spark = points.sparkSession
    points = materialize(
        filter_complete_points(points).select("pair", "x_value", "y_value")
    )
    x_stats = points.groupBy("pair").agg(
        *agg_exprs(centre="avg(x_value)", x_range="max(x_value) - min(x_value)")
    )
    y_stats = compute_median_and_mad(points, ["pair"], "y_value").withColumn(
        "delta", F.col("mad") * mad_multiplier
    )
    pair_stats = y_stats.join(x_stats, "pair").collect()

    solvers = {
        row.pair: DampedNewtonSolver(row.centre, row.x_range, row.median, row.delta)
        for row in pair_stats
        if row.n >= 3 and min(row.delta, row.x_range) > CONSTANT_TOLERANCE
    }
    for _ in range(MAX_ITERATIONS):
        active_solvers = {
            pair: solver for pair, solver in solvers.items() if not solver.converged
        }
        if not active_solvers:
            break
        for loss_terms in _aggregate_loss_terms(points, active_solvers).collect():
            active_solvers[loss_terms.pair].advance(loss_terms)
    else:
        raise RuntimeError(
            f"the robust fit did not converge in {MAX_ITERATIONS} passes"
        )

    coefs = {pair: solver.line() for pair, solver in solvers.items()}
    return create_literal_df(
        spark,
        [
            (row.pair, row.n, row.delta, *coefs.get(row.pair, (None, None)))
            for row in pair_stats
        ],
        "pair INT, n BIGINT, delta DOUBLE, slope DOUBLE, intercept DOUBLE",
    )


class DampedNewtonSolver:
    """Damped Newton solver for one line, parameterized by its value at x's mean and its slope.

    Without damping, only points within the threshold contribute to the Hessian, giving a Newton
    step that is exact near the optimum. Damping 1 gives an iteratively reweighted least squares
    step, which never increases the loss. Damping increases after a rejected step and decreases
    after an accepted one.
    """

    def __init__(
        self, centre: float, x_range: float, initial_level: float, delta: float
    ) -> None:
        self.centre = centre
        self.x_range = x_range
        self.delta = delta
        self.trial = self.best = np.array([initial_level, 0.0])
        self.best_sums: Row | None = None
        self.damping = 0.01
        self.converged = False

    def advance(self, loss_terms: Row) -> None:
        """Accept or reject the trial fit based on its loss terms, then compute the next trial."""
        if self.best_sums is None or loss_terms.rise <= 0 or self.damping == 1:
            self.best, self.best_sums = self.trial, loss_terms
            self.damping = max(self.damping / 10, _MIN_DAMPING)
        else:
            self.damping = min(self.damping * 4, 1)
        sum_w, sum_wx, sum_wxx = np.add(
            self.best_sums.inside, np.multiply(self.damping, self.best_sums.outside)
        )
        step = np.linalg.lstsq(
            [[sum_w, sum_wx], [sum_wx, sum_wxx]], self.best_sums.pull, rcond=None
        )[0]
        self.trial = self.best + step
        step_size = abs(step[0]) + abs(step[1]) * self.x_range
        self.converged = step_size <= max(
            TOLERANCE * self.delta, 1e-13 * abs(self.best[0])
        )

    def line(self) -> tuple[float, float]:
        """Return the slope and intercept."""
        level, slope = self.trial
        return float(slope), float(level - slope * self.centre)


def _aggregate_loss_terms(
    points: DataFrame, solvers: dict[int, DampedNewtonSolver]
) -> DataFrame:
    """Aggregate the loss change, negative gradient and Hessian terms for each trial fit.

    `rise` is the loss change relative to the best fit. It is computed per point so that rounding
    error from an extreme outlier cannot mask it. `old` and `new` are a point's residuals under the
    best fit and the trial fit.
    """
    params_df = create_literal_df(
        points.sparkSession,
        [
            (pair, s.centre, s.delta, *s.best, *(s.trial - s.best))
            for pair, s in solvers.items()
        ],
        "pair INT, centre DOUBLE, delta DOUBLE, level DOUBLE, slope DOUBLE, "
        "level_step DOUBLE, slope_step DOUBLE",
    )
    clip = "greatest(-delta, least(delta, {}))".format
    loss = "{0}_pull * ({0} - {0}_pull / 2)".format
    moments = "array(sum({0}), sum({0} * d), sum({0} * d * d))".format
    return (
        points.join(F.broadcast(params_df), "pair")
        .selectExpr("*", "x_value - centre AS d")
        .selectExpr(
            "*",
            "y_value - level - slope * d AS old",
            "level_step + slope_step * d AS up",
        )
        .selectExpr("*", "old - up AS new")
        .selectExpr("*", f"{clip('old')} AS old_pull", f"{clip('new')} AS new_pull")
        .groupBy("pair")
        .agg(
            *agg_exprs(
                rise=f"sum(IF(new_pull = old_pull, -new_pull * up, {loss('new')} - {loss('old')}))",
                pull="array(sum(new_pull), sum(new_pull * d))",
                inside=moments("IF(new_pull = new, 1D, 0D)"),
                outside=moments("IF(new_pull = new, 0D, new_pull / new)"),
            )
        )
    )
