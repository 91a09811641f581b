"""Jobs that report yearly trends in adoption, pesticide use, yield and erosion."""

from pyspark.sql import DataFrame, SparkSession

from furrow.jobs import inputs
from furrow.jobs.inputs import ALL_SOURCES
from furrow.plans import trends
from furrow.sources.exports import AREA_REGISTER, STATE_REGISTER, read_exports
from furrow.sources.layouts import ADOPTION_RELEASE, EROSION_EXPORT, PESTICIDE_EXPORT


def trend_by_year_crop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Build the main report: mean adoption, pesticide intensity, yield and erosion by crop and year."""
    return trends.compute_yearly_means(
        inputs.load_published_panel(spark, data_dir, out_dir, (first_year, last_year))
    )


def trend_series(
    spark: SparkSession,
    data_dir: str,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Return the data for the five time series charts in long format."""
    panel_df = inputs.collapsed(
        spark, data_dir, *ALL_SOURCES, years=(first_year, last_year)
    )
    return trends.chart_series(panel_df)


def erosion_by_year(
    spark: SparkSession,
    data_dir: str,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Compute mean sheet-and-rill erosion per survey year, across both crops."""
    panel_df = inputs.collapsed(
        spark, data_dir, EROSION_EXPORT, years=(first_year, last_year)
    )
    return trends.erosion_by_year(panel_df)


def adoption_intensity_pairs(
    spark: SparkSession,
    data_dir: str,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Return scatter points of herbicide-tolerant adoption vs. pesticide intensity by crop and year."""
    sources = ADOPTION_RELEASE, PESTICIDE_EXPORT
    panel_df = inputs.collapsed(
        spark, data_dir, *sources, years=(first_year, last_year)
    )
    return trends.adoption_intensity_pairs(panel_df)


def adoption_erosion_path(
    spark: SparkSession,
    data_dir: str,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Return insect-resistant adoption vs. erosion for corn in each survey year."""
    sources = ADOPTION_RELEASE, EROSION_EXPORT
    panel_df = inputs.collapsed(
        spark, data_dir, *sources, years=(first_year, last_year)
    )
    return trends.adoption_erosion_path(panel_df)


def sample_scatter_points(
    spark: SparkSession, data_dir: str, count: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a balanced, weighted sample of states, small enough to plot adoption vs. intensity."""
    panel_df = inputs.collapsed(spark, data_dir, ADOPTION_RELEASE, PESTICIDE_EXPORT)
    return trends.scatter_sample(panel_df, count, seed)


def approx_panel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantile bands of yield and pesticide intensity across states for the trend charts."""
    return trends.compute_quantile_bands(
        inputs.collapsed(spark, data_dir, PESTICIDE_EXPORT)
    )


def balanced_panel_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trends over the states present in every year, to avoid composition effects."""
    panel_df = inputs.collapsed(spark, data_dir, *ALL_SOURCES)
    return trends.compute_balanced_means(panel_df, inputs.study_scope(spark, data_dir))


def area_weighted_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly production, yield and pesticide intensity, weighting states by area."""
    return trends.compute_area_weighted_means(
        inputs.collapsed(spark, data_dir, PESTICIDE_EXPORT)
    )


def district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up district acreage and production to state, farm region and national level."""
    registers = read_exports(spark, data_dir, AREA_REGISTER, STATE_REGISTER)
    return trends.roll_up_districts(
        inputs.collapsed(spark, data_dir), *registers.values()
    )


def intensity_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each year's intensity change into usage changes and acreage shifts between states."""
    return trends.decompose_intensity_change(
        inputs.collapsed(spark, data_dir, PESTICIDE_EXPORT)
    )
