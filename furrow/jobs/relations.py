"""Correlation and regression jobs relating adoption to erosion, pesticide intensity and yield."""

from pyspark.sql import DataFrame, SparkSession

from furrow.jobs import inputs
from furrow.jobs.inputs import ALL_SOURCES
from furrow.plans import relations


def correlation_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Run nine Pearson tests of adoption against erosion, pesticide intensity and yield."""
    panel_df = inputs.load_published_panel(
        spark, data_dir, out_dir, (first_year, last_year)
    )
    return relations.pearson_report(panel_df)


def correlation_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine Pearson tests for each state, across years."""
    return relations.compute_pearson_by_area(
        inputs.collapsed(spark, data_dir, *ALL_SOURCES)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between panel measures for each crop."""
    return relations.compute_correlation_matrix(
        inputs.collapsed(spark, data_dir, *ALL_SOURCES)
    )


def rank_correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine tests with Spearman rank correlation, which is robust to outliers."""
    return relations.build_spearman_report(
        inputs.collapsed(spark, data_dir, *ALL_SOURCES)
    )


def lagged_correlations(
    spark: SparkSession, data_dir: str, max_lag: int = 3
) -> DataFrame:
    """Run the nine correlation tests with outcomes measured up to `max_lag` years after adoption."""
    return relations.build_lagged_report(
        inputs.collapsed(spark, data_dir, *ALL_SOURCES), max_lag
    )


def detrended_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine correlation tests after removing the time trend from both variables."""
    return relations.build_detrended_report(
        inputs.collapsed(spark, data_dir, *ALL_SOURCES)
    )


def clustered_adoption_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each outcome on adoption, clustering standard errors as there is one rate per year."""
    return relations.fit_clustered_slopes(
        inputs.collapsed(spark, data_dir, *ALL_SOURCES)
    )


def robust_adoption_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the nine relationships with regressions robust to data entry errors and tiny areas."""
    return relations.fit_robust_slopes(inputs.collapsed(spark, data_dir, *ALL_SOURCES))


def bootstrap_correlation_intervals(
    spark: SparkSession, data_dir: str, resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Bootstrap 95% confidence intervals for the nine correlations by resampling whole states."""
    panel_df = inputs.collapsed(spark, data_dir, *ALL_SOURCES)
    return relations.build_bootstrap_report(panel_df, resamples, seed)


def influential_states(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find the most influential states for each of the nine correlations."""
    return relations.find_influential_states(
        inputs.collapsed(spark, data_dir, *ALL_SOURCES), count
    )
