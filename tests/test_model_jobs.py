"""Test jobs with no SQL equivalent against brute force, held-out rows and known ground truth."""

import re

import numpy as np
import pandas as pd
import pytest

from furrow.cli import all_jobs
from furrow.operators.columns import create_literal_df
from furrow.plans import effects, predictions, relations, suspects
from furrow.plans.suspects import ERROR_FACTORS, score_reports
from furrow.study import EROSION, INTENSITY, KEY_COLUMNS, KEY_SCHEMA, YIELD
from furrow.workspace import materialize
from tests import dense
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_reference_sql,
)

JOBS = all_jobs()


@pytest.fixture(params=["awkward_data", "small_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["awkward_data", "medium_data"])
def few_or_many_states(request):
    return request.getfixturevalue(request.param)


def run_job(spark, job: str, data_dir: str) -> pd.DataFrame:
    return JOBS[job](spark, data_dir).toArrow().to_pandas()


def table(data_dir: str, name: str) -> pd.DataFrame:
    return run_reference_sql(data_dir, name).to_pandas()


def make_keyed_df(spark, rows, *measures):
    return create_literal_df(
        spark, rows, KEY_SCHEMA + "".join(f", {name} DOUBLE" for name in measures)
    )


@pytest.mark.parametrize(
    "job, rows",
    {
        "two_way_yield_effects": 0,
        "adoption_fixed_effects": 4,
        "adoption_causal_effect": 9,
        "robust_adoption_slopes": 9,
        "bootstrap_correlation_intervals": 9,
        "fit_adoption_curves": 0,
        "cluster_compound_profiles": 0,
        "forecast_yield": 0,
        "impute_pesticide_intensity": 0,
        "score_suspect_pesticide_reports": 0,
    }.items(),
)
def test_row_count_for_empty_input(spark, empty_data, job, rows):
    assert len(run_job(spark, job, empty_data)) == rows


@pytest.mark.parametrize(
    "job, column",
    {
        "forecast_yield": "predicted_yield",
        "impute_pesticide_intensity": "estimate",
        "score_suspect_pesticide_reports": "score",
        "adoption_causal_effect": "effect",
    }.items(),
)
def test_estimates_are_finite_and_deterministic_on_dirty_data(
    spark, awkward_data, job, column
):
    first_run, second_run = (JOBS[job](spark, awkward_data).toArrow() for _ in range(2))
    has_estimate = [row.get("basis") != "unscored" for row in first_run.to_pylist()]
    assert (
        any(has_estimate)
        and np.isfinite(first_run[column].to_numpy()).tolist() == has_estimate
    )
    assert_same_rows(first_run, second_run)


def test_two_way_yield_effects(spark, data_dir):
    fitted = run_job(spark, "two_way_yield_effects", data_dir)
    assert len(fitted) == len(table(data_dir, "collapse_panel"))
    for _, rows in fitted.groupby("crop"):
        assert np.allclose(
            rows[YIELD] - rows.expected_yield,
            dense.compute_two_way_residuals(rows, YIELD),
        )


def test_adoption_fixed_effects(spark, data_dir):
    local_adoption = table(data_dir, "ingest_local_adoption").rename(
        columns={"ht_pct": "x"}
    )
    panel = table(data_dir, "collapse_panel").merge(local_adoption, on=KEY_COLUMNS)
    for fit in run_job(spark, "adoption_fixed_effects", data_dir).itertuples():
        rows = panel[panel.crop == fit.crop].dropna(subset=["x", fit.y])
        x = dense.compute_two_way_residuals(rows, "x")
        y = dense.compute_two_way_residuals(rows, fit.y)
        assert (fit.n, fit.n_states) == (len(rows), rows.state.nunique())
        assert fit.coefficient == pytest.approx(x @ y / (x @ x), abs=1e-9)


def test_coefficient_is_null_when_adoption_is_collinear_with_year(spark):
    rows = [
        (2000 + t, s, "corn", 1.0 * t * t, 9.0 * t, 5.0 * t)
        for t in range(4)
        for s in "ab"
    ]
    panel = make_keyed_df(spark, rows, INTENSITY, YIELD, "ht_pct")
    fits = effects.adoption_fixed_effects(panel.drop("ht_pct"), panel).where(
        "crop = 'corn'"
    )
    assert (
        collect_rows(fits.select("n", "n_states", "coefficient")) == [(8, 2, None)] * 2
    )


def test_robust_adoption_slopes(spark, data_dir):
    points = table(data_dir, "relation_points").groupby(["crop", "x", "y"])
    for fit in run_job(spark, "robust_adoption_slopes", data_dir).itertuples():
        rows = points.get_group((fit.crop, fit.x, fit.y))
        assert fit.n == len(rows)
        dense.assert_huber_optimal(
            rows.x_value, rows.y_value, fit.delta, fit.slope, fit.intercept
        )


def test_bootstrap_correlation_intervals(spark, data_dir):
    points = table(data_dir, "relation_points").groupby(["crop", "x", "y"])
    for fit in run_job(spark, "bootstrap_correlation_intervals", data_dir).itertuples():
        rows = points.get_group((fit.crop, fit.x, fit.y))
        assert (fit.n, fit.n_states) == (len(rows), rows.state.nunique())
        assert fit.r == pytest.approx(rows.x_value.corr(rows.y_value), abs=1e-9)
        if fit.n_states < 5:
            assert pd.isna(fit.r_low) and pd.isna(fit.r_high)
        else:
            bounds = np.quantile(
                dense.bootstrap_correlations(rows), [0.01, 0.045, 0.955, 0.99]
            )
            assert (
                bounds[0] <= fit.r_low <= bounds[1]
                and bounds[2] <= fit.r_high <= bounds[3]
            )


def test_fit_adoption_curves(spark, data_dir):
    local_adoption = table(data_dir, "ingest_local_adoption").dropna(subset="ht_pct")
    series = local_adoption.groupby(["state", "crop"])
    curves = run_job(spark, "fit_adoption_curves", data_dir)
    assert len(curves) == (series.size() >= 8).sum() > 0
    for state, crop, n_years, *curve in curves.itertuples(index=False):
        rows = series.get_group((state, crop))
        assert n_years == len(rows)
        dense.assert_good_logistic_fit(rows.year.values, rows.ht_pct.values, *curve)


def test_cluster_compound_profiles(spark, data_dir):
    usage = table(data_dir, "compound_use")
    kg = usage.pivot_table("pesticide_kg", "state", "compound", "sum", fill_value=0)
    profiles = kg.div(kg.sum(axis=1), axis=0)[(kg > 0).sum(axis=1) >= 5]
    result = (
        run_job(spark, "cluster_compound_profiles", data_dir)
        .set_index("state")
        .sort_index()
    )
    assert result.n_compounds.to_dict() == (profiles > 0).sum(axis=1).to_dict()
    assert set(result.cluster) == set(range(6))

    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        result.distance, distances[range(len(result)), result.cluster], atol=1e-8
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.98
    assert (result.distance**2).sum() <= 0.95 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_approx_panel_quantiles(spark, few_or_many_states):
    values = table(few_or_many_states, "panel_values").query(
        "measure in (@INTENSITY, @YIELD)"
    )
    groups = values.groupby(["year", "crop", "measure"]).value
    result = run_job(spark, "approx_panel_quantiles", few_or_many_states)
    assert len(result) == len(groups)
    for year, crop, measure, n, *quantiles in result.itertuples(index=False):
        sorted_values = np.sort(groups.get_group((year, crop, measure)))
        assert n == len(sorted_values)
        for probability, value in zip([0.05, 0.25, 0.5, 0.75, 0.95], quantiles):
            ranks = np.flatnonzero(np.isclose(sorted_values, value, rtol=1e-12)) + 1
            assert np.abs(ranks - probability * n).min() <= 0.001 * n + 1


def test_approx_compound_reach(spark, data_dir):
    usage = table(data_dir, "compound_use")
    keys = ["compound", "crop", "year"]
    exact = (
        pd.concat([usage, usage.assign(year=0)])
        .groupby(keys)
        .state.agg(["size", "nunique"])
    )
    approx = run_job(spark, "approx_compound_reach", data_dir).fillna({"year": 0})
    joined = approx.merge(exact, on=keys, how="outer")
    assert (joined.n_rows == joined["size"]).all()
    assert np.allclose(joined.n_states, joined["nunique"], rtol=0.05)


def test_in_season_forecast_errors(spark, data_dir):
    keys = [*KEY_COLUMNS, "metric"]
    estimates = table(data_dir, "survey_figures").query("2000 <= year <= 2019")
    estimates = estimates.sort_values(["load_time", "estimate"], na_position="first")
    latest = estimates.groupby([*keys, "ref_period"], as_index=False).estimate.last()
    finals = latest.query("ref_period == 'YEAR' and estimate > 0")
    joined = latest.query("ref_period != 'YEAR'").merge(
        finals, on=keys, suffixes=("", "_final")
    )
    joined["error"] = 100 * (joined.estimate / joined.estimate_final - 1)

    def summarize_errors(errors):
        median = np.quantile(errors, 0.5, method="inverted_cdf")
        p90_abs_error = np.quantile(errors.abs(), 0.9, method="inverted_cdf")
        return len(errors), (errors > 0).mean(), median, p90_abs_error

    groups = joined.groupby(["crop", "metric", "ref_period"]).error
    expected = [(*group, *summarize_errors(errors)) for group, errors in groups]
    assert_same_rows(JOBS["in_season_forecast_errors"](spark, data_dir), expected)


def test_sample_scatter_points(spark, few_or_many_states):
    points = table(few_or_many_states, "collapse_panel").dropna(
        subset=["ht_pct", INTENSITY]
    )
    sample = run_job(spark, "sample_scatter_points", few_or_many_states)
    sizes = points.groupby(["year", "crop"]).size()
    sample_strata = sample.groupby(["year", "crop"])
    assert sample_strata.state.nunique().to_dict() == sizes.clip(upper=25).to_dict()
    assert np.allclose(sample_strata.weight.sum(), sizes)
    original = sample[KEY_COLUMNS].merge(points, on=KEY_COLUMNS)
    assert np.allclose(original[["ht_pct", INTENSITY]], sample[["ht_pct", INTENSITY]])


def test_forecasts_outperform_series_mean_on_held_out_years(spark, medium_data):
    panel = table(medium_data, "collapse_panel")
    forecasts = run_job(spark, "forecast_yield", medium_data)
    assert len(forecasts) == (panel.year > 2016).sum()
    for crop, rows in forecasts.groupby("crop"):
        train = panel[(panel.year <= 2016) & (panel.crop == crop)]
        means = rows.state.map(train.groupby("state")[YIELD].mean()).fillna(
            train[YIELD].mean()
        )
        assert np.allclose(rows.baseline_yield, means)
        errors = (
            rows[["predicted_yield", "baseline_yield"]].sub(rows[YIELD], axis=0).abs()
        )
        assert (
            errors.predicted_yield.mean(skipna=False)
            < 0.75 * errors.baseline_yield.mean()
        )


def test_forecasts_ignore_future_yields_and_cover_unseen_states(spark):
    cases = [("old", "corn"), ("new", "corn"), ("old", "rye"), ("old", "oats")]

    def forecast(future_yield):
        rows = [(year, "old", "corn", year - 1900.0) for year in (2010, 2012, 2016)]
        rows += [(2016, "old", "rye", 0.0)]
        rows += [(2018, state, crop, future_yield) for state, crop in cases]
        panel = make_keyed_df(spark, rows, YIELD)
        return predictions.forecast_yield(panel).select(
            "state", "crop", "predicted_yield"
        )

    expected = [(*case, value) for case, value in zip(cases, [118, 118, 0, None])]
    assert_same_rows(forecast(1.0), expected)
    assert_same_rows(forecast(9e9), expected)


def test_imputation_outperforms_yearly_median_on_held_out_rows(spark, medium_data):
    result = run_job(spark, "impute_pesticide_intensity", medium_data)
    assert len(result) == len(table(medium_data, "collapse_panel"))
    assert (result.estimate >= 0).all() and (
        result.imputed == result[INTENSITY].isna()
    ).all()
    for _, rows in result[~result.imputed].groupby("crop"):
        yearly_median = rows.groupby("year")[INTENSITY].transform("median")
        baseline_mae = (yearly_median - rows[INTENSITY]).abs().mean()
        assert (rows.estimate - rows[INTENSITY]).abs().mean() < 0.7 * baseline_mae


def imputed(spark, rows) -> dict:
    panel = make_keyed_df(spark, rows, INTENSITY)
    return {
        row[:3]: row.estimate for row in predictions.impute_intensity(panel).collect()
    }


def test_imputation_excludes_row_from_its_own_estimate(spark):
    target_key = (2003, "s0", "corn")
    rows = [
        (2000 + t, f"s{n}", "corn", 1.0 + n + t) for n in range(9) for t in range(4)
    ]
    other_rows = [row for row in rows if row[:3] != target_key]
    low, high = (
        imputed(spark, [(*target_key, value), *other_rows]) for value in (-2.0, 1e6)
    )
    assert low[target_key] == high[target_key]
    assert low != high


def test_estimate_is_null_only_when_no_other_row_is_observed(spark):
    rows = [
        (2000, "seen", "corn", 2.0),
        (2001, "seen", "corn", None),
        (2000, "seen", "rye", None),
    ]
    rows += [(2000, f"s{n}", "corn", None) for n in range(40)]
    expected = {row[:3]: 2.0 for row in rows} | {rows[0][:3]: None, rows[2][:3]: None}
    assert imputed(spark, rows) == expected


def test_injected_unit_and_digit_errors_rank_first(spark):
    rng = np.random.default_rng(7)
    keys = [(year, f"s{n}", "corn") for n in range(12) for year in range(2000, 2015)]
    injected_errors = {
        keys[5]: "grams_for_kg",
        keys[40]: "digit_added",
        keys[77]: "two_digits_lost",
    }
    injected_errors[keys[120]] = "pounds_for_kg"
    reports = []
    for key in keys:
        true_kg = 100 * len(key[1]) * 1.01 ** (key[0] - 2000) * rng.uniform(0.95, 1.05)
        reports.append(
            (*key, "a", true_kg * ERROR_FACTORS.get(injected_errors.get(key), 1))
        )
    reports += [reports[5], (*keys[5], "A", 2500.0), (*keys[5], "A", 2.0)]
    reports[30:31] = [(*keys[30], "A", 1.0), (*keys[30], "A", 2.0)]
    reports += [(*keys[9], "A", 3.0), (*keys[10], None, 1e9), (*keys[11], "A", -4.0)]
    reports = create_literal_df(
        spark, reports, f"{KEY_SCHEMA}, compound STRING, pesticide_kg DOUBLE"
    )
    areas = [(*key, 500.0 if key == keys[20] else 50.0) for key in keys]
    scored = score_reports(
        reports.selectExpr("*", "'kg' AS units"),
        make_keyed_df(spark, areas, "hectares"),
    )
    assert sum(row.n_copies for row in scored.collect()) == reports.count()
    assert_same_rows(
        scored.dropna(subset="position").select(
            "position", *KEY_COLUMNS, "likely_error", "n_copies"
        ),
        [
            (1, *keys[5], "grams_for_kg", 2),
            (2, *keys[77], "two_digits_lost", 1),
            (3, *keys[5], "digit_added", 1),
            (4, *keys[40], "digit_added", 1),
            (5, *keys[120], "pounds_for_kg", 1),
        ],
    )


def test_scores_short_series_and_reports_with_missing_area(spark):
    amounts = {(2000, f"peer{n}"): 100.0 + n for n in range(9)}
    amounts |= {
        (2001 + n, "short"): kg for n, kg in enumerate([100.0, 102.0, 101_000.0, 99.0])
    }
    amounts |= {(2001 + n, "no area"): kg for n, kg in enumerate([5.0, 500.0, 5.1])}
    amounts |= {(2000, "once"): 1040.0, (2010, "alone"): 7.0}
    reports = make_keyed_df(
        spark, [(*key, "corn", kg) for key, kg in amounts.items()], "pesticide_kg"
    )
    areas = make_keyed_df(
        spark,
        [(*key, "corn", 50.0) for key in amounts if key[1] != "no area"],
        "hectares",
    )
    scored = score_reports(
        reports.selectExpr("*", "'A' AS compound", "'kg' AS units"), areas
    )
    assert scored.count() == len(amounts)
    assert_same_rows(
        scored.where("position > 0 OR score IS NULL").select(
            "position", "state", "basis", "likely_error"
        ),
        [
            (1, "short", "series", "grams_for_kg"),
            (2, "no area", "series", "two_digits_added"),
            (3, "once", "peers", "digit_added"),
            (None, "alone", "unscored", None),
        ],
    )


def make_skewed_reports(spark):
    """Return reports and areas for six states, one skewed with duplicate and invalid reports."""
    rng = np.random.default_rng(9)
    keys = [(year, f"s{n}", "corn") for n in range(6) for year in range(2000, 2006)]
    reports = [(*key, "A", "kg", rng.uniform(90, 110)) for key in keys + keys[:4] * 10]
    reports += [(*key, "B", "kg", rng.uniform(5, 6)) for key in keys[::6]]
    reports += [(*keys[1], "A", units, 9000.0) for units in ("kg", "kg", "lb", None)]
    reports += [
        (*keys[2], name, "kg", kg)
        for name in ("A", "C", None)
        for kg in (0.0, -1.0, None)
    ]
    reports += [(*keys[3], None, "kg", 7.0)]
    schema = f"{KEY_SCHEMA}, compound STRING, units STRING, pesticide_kg DOUBLE"
    areas = make_keyed_df(spark, [(*key, 50.0) for key in keys], "hectares")
    return create_literal_df(spark, reports, schema), areas


@pytest.mark.parametrize("max_rows", [1, 20])
def test_splitting_skewed_series_preserves_scores(spark, max_rows):
    tables = make_skewed_reports(spark)
    assert_same_rows(score_reports(*tables, max_rows=max_rows), score_reports(*tables))


def test_only_national_aggregation_shuffles_by_compound(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(suspects, "materialize", materialize_spy)
    monkeypatch.setattr("furrow.operators.joins.materialize", materialize_spy)
    score_reports(*make_skewed_reports(spark))
    plan_text = re.sub(r"#\d+", "", "".join(plans))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan_text)
    assert [key for key in shuffle_keys if "compound" in key] == [
        "year, crop, compound"
    ]


def test_causal_estimate_recovers_true_effect_despite_selection_and_trend(spark):
    rng, rows = np.random.default_rng(8), []
    for area in range(240):
        adoption_year = [1990, 2003, 2006, 2009, 2030][area % 5]
        for year in range(2000, 2012):
            event_time = year - adoption_year
            baseline = 3000 - adoption_year + 3 * (year - 2000) + rng.normal(0, 1)
            effect = (5 + event_time) * (event_time >= 0) + 1000 * (area == 1) * year
            rate = 90.0 * (event_time >= 0)
            rows.append(
                (year, f"a{area}", "corn", baseline + effect, 2.0, None, rate, None)
            )
    panel = make_keyed_df(spark, rows, YIELD, INTENSITY, EROSION, "ht_pct", "ir_pct")
    area_register = panel.selectExpr("state AS area_name").where("area_name != 'a1'")
    result = effects.adoption_causal_effect(panel, panel, area_register).toPandas()

    assert result.years_since_adoption.isna().sum() == 9
    result = result[result.n > 0]
    assert set(result.x) == {"ht_pct"} and set(result.y) == {YIELD, INTENSITY}
    assert np.allclose(result[result.y == INTENSITY].effect, 0)
    yields = result[result.y == YIELD]
    by_year = yields.dropna()
    overall = yields[yields.years_since_adoption.isna()]
    assert sorted(by_year.years_since_adoption) == list(range(-3, 9))
    true_effect = (5 + by_year.years_since_adoption) * (
        by_year.years_since_adoption >= 0
    )
    assert ((by_year.effect - true_effect).abs() < 3.5 * by_year.std_error).all()
    assert by_year.std_error.between(0.05, 0.4).all()
    assert overall[["n_areas", "n"]].values.tolist() == [
        [143, 47 * 9 + 48 * 6 + 48 * 3]
    ]


def estimate_effects_by_year(spark, outcome, reports) -> dict:
    """Estimate yield effects by event time for five adoption cohorts and never-treated areas."""
    rows = [
        (
            year,
            f"a{area}",
            "corn",
            area + 2.0 * year + outcome(year - adoption_year),
            None,
            None,
            rate,
            None,
        )
        for area in range(126)
        for adoption_year in [[2005, 2006, 2008, 2010, 2011, 2030, 2030][area % 7]]
        for year in range(2000, 2014)
        for rate in [90.0 * (year >= adoption_year) if reports(area, year) else None]
    ]
    panel = make_keyed_df(spark, rows, YIELD, INTENSITY, EROSION, "ht_pct", "ir_pct")
    result = effects.adoption_causal_effect(
        panel, panel, panel.selectExpr("state AS area_name")
    )
    return {
        row.years_since_adoption: row.effect for row in result.where("n > 0").collect()
    }


def test_attrition_and_late_entry_do_not_bias_effect(spark):
    estimates = estimate_effects_by_year(
        spark,
        outcome=lambda event_time: 10 * (event_time >= 0),
        reports=lambda area, year: [True, year < 2004, year > 2008][area % 3],
    )
    assert (estimates[None], estimates[-1]) == pytest.approx((10, 0), abs=1e-6)


def test_lead_estimates_recover_full_pre_trend(spark):
    estimates = estimate_effects_by_year(
        spark, lambda event_time: max(event_time + 4, 0), lambda area, year: True
    )
    assert [estimates[lead] for lead in (-3, -2, -1)] == pytest.approx([1, 2, 3])


def test_outlier_state_is_most_influential(spark):
    points = [("a", 1.0, 1.0), ("b", 2.0, 2.0), ("c", 3.0, 3.0), ("d", 4.0, 0.0)]
    rows = [(2000, state, "corn", x, y, None, None, None) for state, x, y in points]
    panel = make_keyed_df(spark, rows, "ht_pct", YIELD, "ir_pct", INTENSITY, EROSION)
    top_state = relations.find_influential_states(panel, 1).where(
        f"x = 'ht_pct' AND y = '{YIELD}'"
    )
    assert_same_rows(top_state.select("state", "r", "r_without"), [("d", -0.2, 1.0)])
