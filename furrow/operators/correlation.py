"""Correlations and linear regressions for many column pairs in a single scan.

`explode_pairs` unpivots a DataFrame into points `(pair, x_value, y_value)`. The other functions
aggregate these points to one row per `pair`, so missing values are handled by pairwise deletion.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.stats import (
    CONSTANT_TOLERANCE,
    correlation_from_moments,
    correlation_p_value,
    pearson,
)
from furrow.operators.columns import agg_exprs
from furrow.operators.joins import broadcast_if_small
from furrow.operators.ordered import MAX_GROUP_ROWS, rank_values
from furrow.workspace import materialize

# Detrended residuals with a root mean square below this are too small to correlate.
MIN_RESIDUAL = 1e-4
# Sufficient statistics for a correlation: each sum's per-row term in the deviations dx and dy.
SUM_EXPRS = {
    "n": "1D",
    "sx": "dx",
    "sy": "dy",
    "sxx": "dx * dx",
    "syy": "dy * dy",
    "sxy": "dx * dy",
}


def explode_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]], *keep_cols: str
) -> DataFrame:
    """Return one row per input row and pair of SQL expressions; `pair` is the index into `pairs`.

    If either value is missing, both are set to null, so a pair with no complete points keeps rows.
    """
    columns = list(dict.fromkeys(column for pair in pairs for column in pair))
    pair_indices = ", ".join(
        f"({index}, {columns.index(x)}, {columns.index(y)})"
        for index, (x, y) in enumerate(pairs)
    )
    return (
        df.selectExpr(*keep_cols, f"array({', '.join(columns)}) AS _values")
        .selectExpr("*", f"inline(array({pair_indices})) AS (pair, _x, _y)")
        .selectExpr(
            *keep_cols,
            "pair",
            "nvl2(_values[_y], _values[_x], NULL) AS x_value",
            "nvl2(_values[_x], _values[_y], NULL) AS y_value",
        )
    )


def filter_complete_points(points: DataFrame) -> DataFrame:
    """Drop points with null values."""
    return points.where("x_value IS NOT NULL")


def compute_pearson_tests(points: DataFrame, *group_cols: str) -> DataFrame:
    """Compute Pearson's `r`, its two-sided p-value `p` and the sample size `n`."""
    correlations = points.groupBy(*group_cols, "pair").agg(
        pearson("x_value", "y_value").alias("r"), F.count("x_value").alias("n")
    )
    return correlations.withColumn("p", correlation_p_value(F.col("r"), F.col("n") - 2))


def compute_spearman(
    points: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute Spearman's `rho` and `n` from exact ranks, using average ranks for ties.

    Only distinct values are ranked. The ranks of x are joined to the points, so x should be the
    lower-cardinality variable. `points` is read twice.
    """
    points = filter_complete_points(points)
    centred_rank = "through - (ties + n) / 2"
    x_ranks = rank_values(
        points, ["pair"], "x_value", max_rows=max_group_rows
    ).selectExpr("pair", "x_value", f"{centred_rank} AS x_rank")
    y_ranks = rank_values(
        points.join(broadcast_if_small(x_ranks), ["pair", "x_value"]),
        ["pair"],
        "y_value",
        *agg_exprs(x_sum="sum(x_rank)", x_squares="sum(x_rank * x_rank)"),
        max_rows=max_group_rows,
    ).selectExpr("*", f"{centred_rank} AS y_rank")
    rho = correlation_from_moments(
        F.expr("sum(x_sum * y_rank)"),
        F.sum("x_squares"),
        F.expr("sum(ties * y_rank * y_rank)"),
    )
    return y_ranks.groupBy("pair", "n").agg(rho.alias("rho"))


def compute_cluster_sums(
    points: DataFrame, cluster_col: str
) -> tuple[DataFrame, DataFrame]:
    """Compute each pair's `r` and its per-cluster `SUM_EXPRS` sums. `points` is read twice.

    The sums are centred on the pair's means, so they can be added, weighted or subtracted without
    losing precision. The first DataFrame has one row per pair, with its overall sums as `total_*`.
    """
    points = filter_complete_points(points)
    pair_stats = materialize(
        points.groupBy("pair").agg(
            pearson("x_value", "y_value").alias("r"),
            *agg_exprs(
                x_mean="avg(x_value)",
                y_mean="avg(y_value)",
                total_n="count(*)",
                total_sx="0D",
                total_sy="0D",
                total_sxx="regr_sxx(y_value, x_value)",
                total_syy="regr_syy(y_value, x_value)",
                total_sxy="regr_sxy(y_value, x_value)",
            ),
        )
    )
    cluster_sums = (
        points.join(F.broadcast(pair_stats), "pair")
        .selectExpr(
            "pair", cluster_col, "x_value - x_mean AS dx", "y_value - y_mean AS dy"
        )
        .groupBy("pair", cluster_col)
        .agg(*agg_exprs(**{name: f"sum({term})" for name, term in SUM_EXPRS.items()}))
    )
    return pair_stats, cluster_sums


def correlation_from_sums(x_scale: str = "sxx", y_scale: str = "syy") -> Column:
    """Compute Pearson's r from the `SUM_EXPRS` sums.

    Returns null if either variable's variance is only rounding error relative to its scale.
    """
    sxx = F.expr("sxx - try_divide(sx * sx, n)")
    syy = F.expr("syy - try_divide(sy * sy, n)")
    has_variance = (sxx > 1e-12 * F.col(x_scale)) & (syy > 1e-12 * F.col(y_scale))
    sxy = F.expr("sxy - try_divide(sx * sy, n)")
    return F.when(has_variance, correlation_from_moments(sxy, sxx, syy))


def compute_leave_one_out(points: DataFrame, cluster_col: str) -> DataFrame:
    """Return `n_rows`, the pair's `r` and leave-one-out `r_without` per cluster, where defined."""
    pair_stats, cluster_sums = compute_cluster_sums(points, cluster_col)
    remaining_sums = [f"total_{name} - {name} AS {name}" for name in SUM_EXPRS]
    r_without = correlation_from_sums("total_sxx", "total_syy").alias("r_without")
    return (
        cluster_sums.join(F.broadcast(pair_stats), "pair")
        .selectExpr(
            "pair",
            cluster_col,
            "bigint(n) AS n_rows",
            "r",
            "total_sxx",
            "total_syy",
            *remaining_sums,
        )
        .select("pair", cluster_col, "n_rows", "r", r_without)
        .dropna()
    )


def _compute_period_moments(points: DataFrame, period_col: str) -> DataFrame:
    """Sum the deviations of x and y from the pair's overall means, per pair and period.

    `dx` and `dy` sum the deviations, and `sxx`, `syy` and `sxy` their products. `dt` is the
    centred period. Each pair's periods share one window partition, which is safe as they are few.
    """
    period_stats = (
        filter_complete_points(points)
        .groupBy("pair", period_col)
        .agg(
            *agg_exprs(
                n="count(*)",
                x="avg(x_value)",
                y="avg(y_value)",
                var_x="var_pop(x_value)",
                var_y="var_pop(y_value)",
                cov="covar_pop(x_value, y_value)",
                x_min="min(x_value)",
                x_max="max(x_value)",
            )
        )
    )
    weighted_mean = (
        "sum(n * {}) OVER (PARTITION BY pair) / sum(n) OVER (PARTITION BY pair)"
    )
    return period_stats.selectExpr(
        "*",
        f"{weighted_mean.format('x')} AS x_mean",
        f"{weighted_mean.format('y')} AS y_mean",
        f"{period_col} - {weighted_mean.format(period_col)} AS dt",
    ).selectExpr(
        "*",
        "n * (x - x_mean) AS dx",
        "n * (y - y_mean) AS dy",
        "n * (var_x + pow(x - x_mean, 2)) AS sxx",
        "n * (var_y + pow(y - y_mean, 2)) AS syy",
        "n * (cov + (x - x_mean) * (y - y_mean)) AS sxy",
    )


def compute_detrended_tests(points: DataFrame, period_col: str) -> DataFrame:
    """Compute `r`, `p` and `n` after linearly detrending x and y over `period_col`."""
    residual_moment = (
        "sum({}) - try_divide(sum({} * dt) * sum({} * dt), sum(n * dt * dt))"
    )
    residuals = (
        _compute_period_moments(points, period_col)
        .groupBy("pair")
        .agg(
            *agg_exprs(
                n="sum(n)",
                n_periods="count(*)",
                sxx=residual_moment.format("sxx", "dx", "dx"),
                syy=residual_moment.format("syy", "dy", "dy"),
                sxy=residual_moment.format("sxy", "dx", "dy"),
            )
        )
    )
    is_testable = F.expr(
        f"n >= 4 AND n_periods >= 3 AND least(sxx, syy) / n > {MIN_RESIDUAL**2}"
    )
    r = correlation_from_moments(F.col("sxy"), F.col("sxx"), F.col("syy"))
    return residuals.select("pair", "n", F.when(is_testable, r).alias("r")).withColumn(
        "p", correlation_p_value(F.col("r"), F.col("n") - 3)
    )


def fit_clustered_ols(points: DataFrame, period_col: str) -> DataFrame:
    """Fit the OLS `slope` and `intercept`, with `std_error` clustered by `period_col`."""
    pair_window = "OVER (PARTITION BY pair)"
    slope = (
        f"IF(max(x_max) {pair_window} - min(x_min) {pair_window} > {CONSTANT_TOLERANCE}, "
        f"try_divide(sum(sxy) {pair_window}, sum(sxx) {pair_window}), NULL)"
    )
    score_variance = "sum(pow(sxy - slope * sxx, 2)) * count(*) / (count(*) - 1)"
    return (
        _compute_period_moments(points, period_col)
        .selectExpr("*", f"{slope} AS slope")
        .groupBy("pair")
        .agg(
            *agg_exprs(
                n="sum(n)",
                n_periods="count(*)",
                slope="max(slope)",
                intercept="max(y_mean - slope * x_mean)",
                std_error=f"IF(count(*) >= 3, try_divide(sqrt({score_variance}), sum(sxx)), NULL)",
            )
        )
    )
