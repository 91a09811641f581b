"""Time series analysis jobs, with one series per state and crop."""

from pyspark.sql import DataFrame, SparkSession

from furrow.jobs import inputs
from furrow.plans import cleaning, series
from furrow.sources.exports import read_exports
from furrow.sources.layouts import PESTICIDE_EXPORT, get_survey_names_for_metric


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year change and five-year moving averages of yield and pesticide intensity."""
    return series.compute_year_over_year(
        inputs.collapsed(spark, data_dir, PESTICIDE_EXPORT)
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive missing years within each series."""
    return series.gaps(inputs.collapsed(spark, data_dir))


def fill_erosion_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample the five-yearly erosion surveys to annual values by forward fill and interpolation."""
    return series.fill_erosion_years(inputs.load_registered_erosion(spark, data_dir))


def yield_trend_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear yield trend for each state and crop."""
    return series.fit_yield_trends(inputs.collapsed(spark, data_dir))


def yield_outliers(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Find outliers in each series of reported yields, before averaging masks them."""
    exports = read_exports(spark, data_dir, *get_survey_names_for_metric("yield"))
    return series.find_yield_outliers(
        cleaning.standardize_survey(exports, "yield"), threshold
    )


def intensity_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year of the strongest level shift in pesticide intensity for each series."""
    return series.find_intensity_change_points(
        inputs.collapsed(spark, data_dir, PESTICIDE_EXPORT)
    )
