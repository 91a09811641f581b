"""Data quality reports: rows changed or dropped by cleaning, and keys lost or duplicated by joins."""

from pyspark.sql import DataFrame, SparkSession

from furrow.jobs import inputs
from furrow.plans import cleaning, quality
from furrow.sources.exports import AREA_REGISTER, read_exports, read_table
from furrow.sources.layouts import (
    ADOPTION_EXPORT,
    EROSION_EXPORT,
    PESTICIDE_EXPORT,
    SURVEYS,
)
from furrow.sources.stages import StageFolder

QUARANTINE = "survey_quarantine"


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw state label with the standardized name used as its join key."""
    return quality.profile_state_labels(
        read_exports(spark, data_dir, PESTICIDE_EXPORT, *SURVEYS)
    )


def parse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct survey value as numeric, suppressed, blank or unparsable."""
    return quality.profile_raw_values(read_exports(spark, data_dir, *SURVEYS))


def coerce_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export's distinct raw year values and flag those within the study period."""
    names = [ADOPTION_EXPORT, PESTICIDE_EXPORT, *SURVEYS, EROSION_EXPORT]
    return quality.profile_raw_years(read_exports(spark, data_dir, *names))


def classify_adoption_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each adoption label's keyword-derived crop and trait, to help spot misclassifications."""
    return quality.profile_adoption_labels(read_table(spark, data_dir, ADOPTION_EXPORT))


def quarantine_survey_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the survey rows dropped by cleaning to a quarantine table, with the reason for each.

    The table is Parquet because CSV cannot distinguish an empty string from null.
    """
    dropped_df = quality.find_dropped_survey_rows(
        read_exports(spark, data_dir, *SURVEYS)
    )
    return StageFolder.at(spark, out_dir, "parquet").write(QUARANTINE, dropped_df)


def erosion_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the erosion rows removed by each cleaning rule."""
    return quality.compute_erosion_funnel(read_table(spark, data_dir, EROSION_EXPORT))


def unmatched_survey_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys dropped from the panel because they have area but no yield, or vice versa."""
    estimates_df = cleaning.survey_figures(read_exports(spark, data_dir, *SURVEYS))
    return quality.find_unmatched_survey_keys(estimates_df)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicate panel key, the source causing the fan-out and the spread of its values."""
    exports = read_exports(spark, data_dir, EROSION_EXPORT, *SURVEYS)
    erosion_df = cleaning.clean_erosion(exports[EROSION_EXPORT])
    return quality.find_duplicate_keys(cleaning.survey_figures(exports), erosion_df)


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each joined measure's coverage of the panel, by key count and by area."""
    return quality.compute_coverage(
        inputs.collapsed(spark, data_dir, *inputs.ALL_SOURCES)
    )


def reconcile_pesticide_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total pesticide kilograms: included in the panel, lost in the join, or uncertain."""
    exports = read_exports(spark, data_dir, PESTICIDE_EXPORT, *SURVEYS)
    pesticides_df = cleaning.clean_pesticides(exports[PESTICIDE_EXPORT])
    return quality.reconcile_pesticide_totals(
        pesticides_df, cleaning.survey_figures(exports)
    )


def match_unregistered_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match state labels missing from the register to their likely intended names."""
    exports = read_exports(spark, data_dir, AREA_REGISTER, PESTICIDE_EXPORT, *SURVEYS)
    areas_df = exports.pop(AREA_REGISTER)
    return quality.find_unregistered_labels(exports, areas_df)
