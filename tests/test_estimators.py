"""Test the estimators against dense NumPy solutions and optimality conditions."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.operators.bootstrap import (
    bootstrap_intervals,
    poisson_quantiles,
    random_words,
)
from furrow.operators.clustering import cluster_profiles
from furrow.operators.columns import create_literal_df
from furrow.operators.correlation import compute_spearman
from furrow.operators.curves import fit_block
from furrow.operators.fixed_effects import TwoWayModel
from furrow.operators.huber import fit_huber_regression
from tests import dense
from tests.support import assert_same_rows, collect_rows

POINTS_SCHEMA = "pair INT, x_value DOUBLE, y_value DOUBLE"
CURVE_BOUNDS = np.array([0.0, 0, 1980]), np.array([100.0, 2, 2040])


def make_points_df(spark, samples):
    rows = [
        (pair, float(x), float(y))
        for pair, xy in enumerate(samples)
        for x, y in zip(*xy)
    ]
    return create_literal_df(spark, [*rows, (0, None, None)], POINTS_SCHEMA)


@pytest.mark.parametrize("max_group_rows", [5, 1000])
def test_spearman_uses_average_ranks_for_ties(spark, max_group_rows):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 8, 300)
    y = (x + rng.normal(0, 5, 300)).round()
    rho = compute_spearman(
        make_points_df(spark, [(x, y), ([1, 1, 1], [1, 2, 3])]), max_group_rows
    )
    expected = float(pd.Series(x).rank().corr(pd.Series(y).rank()))
    assert_same_rows(rho, [(0, 300, expected), (1, 3, None)])


def test_huber_fit_is_optimal_with_ties_and_heavy_tailed_noise(spark):
    rng, samples = np.random.default_rng(1), []
    for size in [3, 4, 5, 6, 9, 20, 500] * 4:
        x = np.r_[0, 50, rng.choice([0, 50, 50, rng.uniform(0, 100)], size - 2)]
        noise = rng.standard_cauchy(size) * rng.choice([1e-3, 1, 1e3])
        samples.append((x, rng.choice([0, 2, 500]) * x + noise))
    fits = collect_rows(fit_huber_regression(make_points_df(spark, samples)))
    assert len(fits) == len(samples)
    for pair, n, delta, slope, intercept in fits:
        assert n == len(samples[pair][0])
        dense.assert_huber_optimal(*samples[pair], delta, slope, intercept)


def test_huber_fit_is_optimal_with_extreme_outlier(spark):
    rng, samples = np.random.default_rng(5), []
    for outlier in [1e12, -1e18, 1e100] * 10:
        x = np.repeat(
            rng.uniform(0, 100, rng.choice([2, 3, 6])), rng.choice([3, 4, 30])
        )
        y = rng.choice([0, 2, 50]) * x + rng.standard_cauchy(len(x))
        samples.append((x, np.r_[outlier, y[1:]]))
    for pair, _, *params in collect_rows(
        fit_huber_regression(make_points_df(spark, samples))
    ):
        dense.assert_huber_optimal(*samples[pair], *params)


def test_huber_fit_is_null_for_degenerate_samples(spark):
    samples = [([1, 2], [1, 5]), ([1, 1, 1], [1, 2, 3]), ([1, 2, 3], [4, 4, 9])]
    expected = [
        (0, 2, 4.0, None, None),
        (1, 3, 2.0, None, None),
        (2, 3, 0.0, None, None),
    ]
    assert_same_rows(fit_huber_regression(make_points_df(spark, samples)), expected)


def test_bootstrap_weights_are_independent_poisson_counts():
    weights = poisson_quantiles()[random_words(np.arange(-200, 200), 1001)]
    assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=0.01)
    assert np.abs(np.corrcoef(weights) - np.eye(400)).max() < 0.2


def test_bootstrap_requires_five_clusters_and_is_partition_invariant(spark):
    rng = np.random.default_rng(2)
    rows = [
        (p, *rng.normal(size=2), n % k)
        for p, k in enumerate([4, 30])
        for n in range(90)
    ]
    points = create_literal_df(spark, rows, f"{POINTS_SCHEMA}, farm INT")
    few_clusters, many_clusters = sorted(
        collect_rows(bootstrap_intervals(points, "farm"))
    )
    assert few_clusters[1:3] == (90, 4) and few_clusters[4:] == (None, None)
    assert many_clusters[4] < many_clusters[3] < many_clusters[5]
    assert_same_rows(
        bootstrap_intervals(points.repartition(5), "farm"),
        [few_clusters, many_clusters],
    )


def test_two_way_fit_handles_disconnected_and_chained_panel(spark):
    rng = np.random.default_rng(3)
    cells = [(f"chain{year}", year + step) for year in range(8) for step in (0, 1)]
    cells += [
        (f"block{n}", year) for n in range(6) for year in (10, 11, 13) if n + year != 13
    ]
    cells += [("single", 15), ("lone", 11)]
    rows = [(g, unit, year, rng.normal(100, 20)) for g in "ab" for unit, year in cells]
    df = create_literal_df(spark, rows, "g STRING, state STRING, year INT, y DOUBLE")
    fitted = TwoWayModel("state", "year", range(17), ["y"]).fit(df, ["g"]).toPandas()
    for _, group in fitted.groupby("g"):
        assert np.allclose(
            group.y - group.y_fit, dense.compute_two_way_residuals(group, "y")
        )


def test_two_way_prediction_is_null_for_disconnected_unit_and_period(spark):
    rows = [
        ("a", 0, 1.0, True),
        ("a", 1, 3.0, True),
        ("b", 0, 10.0, True),
        ("b", 1, 0.0, False),
        ("b", 2, 0.0, False),
        ("c", 0, 0.0, False),
    ]
    df = create_literal_df(spark, rows, "u STRING, t INT, y DOUBLE, train BOOLEAN")
    model = TwoWayModel("u", "t", range(3), ["y"])
    summarized = model.summarize(df.selectExpr("*", "0 AS g"), ["g"], "train")
    predicted = model.predict(summarized, ["g"])
    assert_same_rows(
        predicted.where("NOT train").select("u", "t", "y_fit"),
        [("b", 1, 12.0), ("b", 2, None), ("c", 0, None)],
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    years=st.sets(st.integers(2000, 2019), min_size=8),
    curve=st.tuples(st.floats(-10, 130), st.floats(-0.5, 3), st.floats(1975, 2045)),
    noise=st.sampled_from([0, 0.5, 5, 40]),
    seed=st.integers(0, 1000),
)
def test_logistic_fit_is_no_worse_than_grid_search(years, curve, noise, seed):
    times, (ceiling, rate, midpoint) = np.array(sorted(years)), curve
    values = ceiling / (1 + np.exp(-rate * (times - midpoint)))
    values += noise * np.random.default_rng(seed).standard_t(2, len(times))
    *params, rmse = fit_block(times, values[None], *CURVE_BOUNDS)[0]
    dense.assert_good_logistic_fit(times, values, *params, rmse)


@pytest.mark.parametrize("curve", [(100, 0.01, 1985), (90, 0.002, 2030), (60, 0, 2000)])
def test_logistic_fit_handles_nearly_flat_curves(curve):
    times, (ceiling, rate, midpoint) = np.arange(2000, 2020), curve
    values = ceiling / (1 + np.exp(-rate * (times - midpoint)))
    assert fit_block(times, values[None], *CURVE_BOUNDS)[0, 3] < 0.01


def make_profiles_df(spark, profiles):
    rows = [
        (owner, f, float(v))
        for owner, p in enumerate(profiles)
        for f, v in enumerate(p)
        if v
    ]
    return create_literal_df(spark, rows, "owner INT, feature INT, value DOUBLE")


def test_clustering_recovers_true_clusters_and_is_partition_invariant(spark):
    rng = np.random.default_rng(4)
    profiles_df = make_profiles_df(
        spark, [np.eye(5)[n % 3] + rng.uniform(0, 0.05, 5) for n in range(60)]
    )
    clusters = cluster_profiles(profiles_df, 3).toPandas()
    assert clusters.groupby(clusters.owner % 3).cluster.nunique().tolist() == [1, 1, 1]
    assert set(clusters.cluster) == {0, 1, 2}
    repartitioned_clusters = cluster_profiles(profiles_df.repartition(7), 3)
    assert_same_rows(repartitioned_clusters, clusters.itertuples(index=False), 0)


@pytest.mark.parametrize("distinct", [1, 4, 7])
def test_cluster_count_is_capped_by_distinct_profiles(spark, distinct):
    profiles = [[1, 10.0**-n] for n in range(distinct)] + [[1, 1]] * 50
    clusters = cluster_profiles(make_profiles_df(spark, profiles), 6).toPandas()
    assert set(clusters.cluster) == set(range(min(distinct, 6)))


def test_clustering_converges_on_nearly_identical_profiles(spark):
    profiles = 0.2 + np.random.default_rng(6).normal(0, 1e-5, (300, 5))
    clusters = (
        cluster_profiles(make_profiles_df(spark, profiles), 6)
        .toPandas()
        .sort_values("owner")
    )
    centroids = np.array(
        [profiles[clusters.cluster == cluster].mean(axis=0) for cluster in range(6)]
    )
    nearest = np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == clusters.cluster).mean() >= 0.99


def test_clustering_is_stable_under_floating_point_noise(spark):
    profiles = np.random.default_rng(7).random((80, 6))
    original, perturbed = (
        cluster_profiles(make_profiles_df(spark, profiles + e), 6) for e in (0, 1e-15)
    )
    assert_same_rows(original, perturbed)


def test_clustering_uses_rare_features(spark):
    shared_features = spark.range(2 * 100_001).selectExpr(
        "id % 2 AS owner", "id DIV 2 AS feature", "1e-9 AS value"
    )
    rare_features = spark.range(6).selectExpr(
        "id AS owner", "-1 - id AS feature", "1D AS value"
    )
    assert set(
        cluster_profiles(shared_features.union(rare_features), 6).toPandas().cluster
    ) == set(range(6))
