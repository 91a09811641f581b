"""Modelling jobs: effect estimation, adoption curves, forecasts, imputation and anomaly scoring."""

from pyspark.sql import DataFrame, SparkSession

from furrow.jobs import inputs
from furrow.plans import cleaning, effects, panel, predictions, suspects
from furrow.sources.exports import AREA_REGISTER, read_exports, read_table
from furrow.sources.layouts import (
    ADOPTION_RELEASE,
    PANEL_INPUTS,
    PESTICIDE_EXPORT,
    SURVEYS,
)
from furrow.study import Scope


def two_way_yield_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yields with those predicted by state and year effects to show local deviations."""
    scope = inputs.study_scope(spark, data_dir)
    return effects.compute_expected_yields(inputs.collapsed(spark, data_dir), scope)


def adoption_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress pesticide intensity and yield on local adoption with state and year fixed effects."""
    exports = read_exports(
        spark, data_dir, ADOPTION_RELEASE, PESTICIDE_EXPORT, *SURVEYS
    )
    local_adoption_df = cleaning.get_local_adoption(exports.pop(ADOPTION_RELEASE))
    return effects.adoption_fixed_effects(
        panel.collapsed_panel(exports), local_adoption_df
    )


def adoption_causal_effect(
    spark: SparkSession, data_dir: str, adoption_pct: float = 50.0
) -> DataFrame:
    """Estimate intensity, yield and erosion without adoption, using later adopters as controls."""
    exports = read_exports(spark, data_dir, AREA_REGISTER, *PANEL_INPUTS)
    areas_df = exports.pop(AREA_REGISTER)
    local_adoption_df = cleaning.get_local_adoption(exports.pop(ADOPTION_RELEASE))
    outcomes_df = panel.collapsed_panel(exports, Scope(erosion_areas=areas_df))
    return effects.adoption_causal_effect(
        outcomes_df, local_adoption_df, areas_df, adoption_pct
    )


def fit_adoption_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ceiling, growth rate and midpoint year of each area's herbicide-tolerant adoption."""
    release_df = read_table(spark, data_dir, ADOPTION_RELEASE)
    return effects.adoption_curves(cleaning.get_local_adoption(release_df))


def forecast_yield(
    spark: SparkSession, data_dir: str, last_training_year: int = 2016
) -> DataFrame:
    """Train a yield model on the earlier panel years and forecast later years for every state."""
    return predictions.forecast_yield(
        inputs.collapsed(spark, data_dir), last_training_year
    )


def impute_pesticide_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing pesticide intensity and produce held-out predictions for observed values."""
    return predictions.impute_intensity(
        inputs.collapsed(spark, data_dir, PESTICIDE_EXPORT)
    )


def score_suspect_pesticide_reports(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Score every pesticide report for anomalies and rank likely unit or digit errors."""
    return suspects.score_reports(
        inputs.pesticides(spark, data_dir), inputs.collapsed(spark, data_dir), threshold
    )
