"""Jobs that analyse pesticide use by crop and compound."""

from pyspark.sql import DataFrame, SparkSession

from furrow.jobs import inputs
from furrow.plans import compounds, panel
from furrow.sources.exports import read_table
from furrow.sources.layouts import ADOPTION_RELEASE, PESTICIDE_EXPORT


def sum_pesticide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum pesticide kilograms by year, state and crop, including keys absent from the panel."""
    return panel.pesticide_totals(inputs.pesticides(spark, data_dir))


def pesticide_totals_all_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum kilograms by year and state for every crop column, not only corn and soybeans."""
    return compounds.compute_all_crop_totals(
        read_table(spark, data_dir, PESTICIDE_EXPORT)
    )


def top_compounds(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the most used compounds for each state and crop over the study period."""
    return compounds.get_top_compounds(inputs.pesticides(spark, data_dir), count)


def compound_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated pesticide use is among compounds, by year, state and crop."""
    return compounds.compute_concentration(inputs.pesticides(spark, data_dir))


def compound_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify substitutions between compounds for each crop, which overall totals do not show."""
    return compounds.compute_substitutions(inputs.pesticides(spark, data_dir))


def approx_compound_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct states using each compound, per year and overall."""
    return compounds.estimate_state_counts(inputs.pesticides(spark, data_dir))


def compound_adoption_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each compound's use with the adoption of herbicide-tolerant crops."""
    return compounds.compute_adoption_correlations(
        inputs.pesticides(spark, data_dir),
        inputs.collapsed(spark, data_dir, ADOPTION_RELEASE),
    )


def similar_compound_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of states with nearly identical compound sets, for peer comparison."""
    return compounds.find_similar_compound_sets(inputs.pesticides(spark, data_dir))


def cluster_compound_profiles(
    spark: SparkSession, data_dir: str, count: int = 6
) -> DataFrame:
    """Cluster states by each compound's share of their pesticide use."""
    return compounds.cluster_states_by_usage(inputs.pesticides(spark, data_dir), count)
