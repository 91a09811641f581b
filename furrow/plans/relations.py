"""Statistical tests of the nine relations of adoption to erosion, pesticide intensity and yield.

All states share one national adoption rate per year, so the panel's rows are not independent
and unadjusted p-values overstate significance. The clustered, detrended and bootstrap variants
quantify this effect.
"""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import correlation
from furrow.operators.bootstrap import bootstrap_intervals
from furrow.operators.columns import create_literal_df
from furrow.operators.huber import fit_huber_regression
from furrow.operators.sampling import get_top_n_per_group
from furrow.plans.series import lag_years_sql
from furrow.study import EROSION, INTENSITY, MEASURES, YIELD
from furrow.workspace import materialize


class Relation(NamedTuple):
    """An adoption column `x` and an outcome column `y`, within one crop."""

    crop: str
    x: str
    y: str


RELATIONS = [
    Relation(crop, adoption, outcome)
    for crop, adoption in [
        ("corn", "ir_pct"),
        ("corn", "ht_pct"),
        ("soybeans", "ht_pct"),
    ]
    for outcome in [EROSION, INTENSITY, YIELD]
]
RELATION_SCHEMA = "crop STRING, x STRING, y STRING"


def relation_points(
    panel: DataFrame, *passthrough_cols: str, relations: Sequence[Relation] = RELATIONS
) -> DataFrame:
    """Explode the panel into (x, y) points, with the index of their relation as `pair`."""
    pairs = [(f"IF(crop = '{crop}', {x}, NULL)", y) for crop, x, y in relations]
    return correlation.explode_pairs(panel, pairs, *passthrough_cols)


def create_pair_labels(
    spark: SparkSession,
    labels: Sequence[tuple] = RELATIONS,
    schema: str = RELATION_SCHEMA,
) -> DataFrame:
    """Create a lookup table that maps each `pair` index to its label."""
    indexed_labels = [(index, *label) for index, label in enumerate(labels)]
    return create_literal_df(spark, indexed_labels, f"pair INT, {schema}")


def join_results_to_labels(labels: DataFrame, results: DataFrame) -> DataFrame:
    """Left join results to labels, preserving label order. Pairs with no points get counts of 0."""
    count_cols = [name for name, dtype in results.dtypes if dtype == "bigint"]
    return (
        labels.coalesce(1)
        .join(F.broadcast(results), "pair", "left")
        .fillna(0, count_cols)
    )


def _build_report(results: DataFrame, *columns: str) -> DataFrame:
    labelled = join_results_to_labels(create_pair_labels(results.sparkSession), results)
    return labelled.selectExpr("crop", "x", "y", *columns)


def pearson_report(panel: DataFrame) -> DataFrame:
    """Compute Pearson's r and its p-value for each relation, over all states and years."""
    points = correlation.filter_complete_points(relation_points(panel))
    return _build_report(correlation.compute_pearson_tests(points), "r", "p", "n")


def compute_pearson_by_area(panel: DataFrame) -> DataFrame:
    """Compute Pearson's r and its p-value per state and relation, for the crops grown there."""
    labels = F.broadcast(create_pair_labels(panel.sparkSession))
    crop_points = relation_points(panel, "state", "crop").join(
        labels, ["pair", "crop"], "left_semi"
    )
    results = correlation.compute_pearson_tests(crop_points, "state")
    return results.join(labels, "pair").select("state", "crop", "x", "y", "r", "p", "n")


def compute_correlation_matrix(
    panel: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute Pearson's r for each pair of measures, per crop."""
    pairs = list(combinations(sorted(measures), 2))
    results = correlation.compute_pearson_tests(
        correlation.explode_pairs(panel, pairs, "crop"), "crop"
    )
    labels = create_pair_labels(panel.sparkSession, pairs, "x STRING, y STRING")
    return results.join(F.broadcast(labels), "pair").select("crop", "x", "y", "r", "n")


def build_spearman_report(panel: DataFrame) -> DataFrame:
    """Compute Spearman's rho for each relation. Values equal to six decimals are ranked as ties."""
    points = correlation.filter_complete_points(relation_points(panel)).selectExpr(
        "pair", "round(x_value, 6) AS x_value", "round(y_value, 6) AS y_value"
    )
    return _build_report(correlation.compute_spearman(materialize(points)), "rho", "n")


def build_lagged_report(panel: DataFrame, max_lag: int = 3) -> DataFrame:
    """Compute Pearson's r of each outcome with its series' adoption lagged 0 to `max_lag` years."""
    labels = [(*relation, lag) for relation in RELATIONS for lag in range(max_lag + 1)]
    lag_exprs = {f"{x}_{lag}": lag_years_sql(x, lag) for _, x, _, lag in labels}
    points = relation_points(
        panel.selectExpr(
            "*", *[f"{expr} AS {name}" for name, expr in lag_exprs.items()]
        ),
        relations=[Relation(crop, f"{x}_{lag}", y) for crop, x, y, lag in labels],
    )
    results = correlation.compute_pearson_tests(
        correlation.filter_complete_points(points)
    )
    pair_labels = create_pair_labels(
        panel.sparkSession, labels, f"{RELATION_SCHEMA}, lag_years INT"
    )
    return join_results_to_labels(pair_labels, results).select(
        "crop", "x", "y", "lag_years", "r", "n"
    )


def build_detrended_report(panel: DataFrame) -> DataFrame:
    """Run the correlation tests after removing each variable's linear time trend."""
    results = correlation.compute_detrended_tests(
        relation_points(panel, "year"), "year"
    )
    return _build_report(results, "r", "p", "n")


def fit_clustered_slopes(panel: DataFrame) -> DataFrame:
    """Fit an OLS regression for each relation, with standard errors clustered by year."""
    fits = correlation.fit_clustered_ols(relation_points(panel, "year"), "year")
    return _build_report(
        fits, "n", "int(n_periods) AS n_years", "slope", "intercept", "std_error"
    )


def fit_robust_slopes(panel: DataFrame) -> DataFrame:
    """Fit a Huber regression per relation, robust to outliers from digit errors and tiny areas."""
    return _build_report(
        fit_huber_regression(relation_points(panel)), "n", "delta", "slope", "intercept"
    )


def _prepare_points_by_state(panel: DataFrame) -> DataFrame:
    """Build points from a materialized projection of the panel, so they are cheap to read twice."""
    measure_cols = sorted(
        {column for relation in RELATIONS for column in (relation.x, relation.y)}
    )
    return relation_points(
        materialize(panel.select("state", "crop", *measure_cols)), "state"
    )


def build_bootstrap_report(
    panel: DataFrame, resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Compute a 95% confidence interval for each correlation with a cluster bootstrap by state."""
    intervals = bootstrap_intervals(
        _prepare_points_by_state(panel), "state", resamples, seed=seed
    )
    return _build_report(
        intervals, "n", "n_clusters AS n_states", "r", "r_low", "r_high"
    )


def find_influential_states(panel: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` states per relation whose removal changes the correlation the most."""
    leave_one_out = correlation.compute_leave_one_out(
        _prepare_points_by_state(panel), "state"
    )
    order_by = [F.expr("round(abs(r_without - r), 9)").desc(), "state"]
    return (
        get_top_n_per_group(leave_one_out, ["pair"], order_by, top_n)
        .join(F.broadcast(create_pair_labels(panel.sparkSession)), "pair")
        .select("crop", "x", "y", "position", "state", "n_rows", "r", "r_without")
    )
