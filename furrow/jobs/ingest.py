"""Jobs that ingest and clean the raw exports."""

from pyspark.sql import DataFrame, SparkSession

from furrow.jobs import inputs
from furrow.operators.columns import agg_exprs
from furrow.plans import build, cleaning
from furrow.sources import stages
from furrow.sources.exports import read_exports, read_table
from furrow.sources.layouts import (
    ADOPTION_RELEASE,
    EROSION_EXPORT,
    PANEL_INPUTS,
    SURVEYS,
    get_survey_names_for_metric,
)
from furrow.sources.stages import StageFolder


def _ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None, stage: str, *sources: str
) -> DataFrame:
    stage_df = build.build_stage(stage, read_exports(spark, data_dir, *sources))
    return StageFolder.at(spark, out_dir).write(stage, stage_df)


def ingest_adoption(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the national herbicide-tolerant and insect-resistant percentages by year and crop."""
    return _ingest(spark, data_dir, out_dir, stages.ADOPTION_STAGE, ADOPTION_RELEASE)


def ingest_pesticides(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot the wide pesticide export and write kilograms by year, state, compound and crop."""
    pesticides_df = inputs.pesticides(spark, data_dir)
    return StageFolder.at(spark, out_dir).write(stages.PESTICIDE_STAGE, pesticides_df)


def ingest_acreage_yield(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join area and yield records on year, state and crop, and write every matching pair."""
    return _ingest(spark, data_dir, out_dir, stages.ACREAGE_YIELD_STAGE, *SURVEYS)


def ingest_erosion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the total sheet-and-rill erosion rates for the 50 states, sorted by year and state."""
    return _ingest(spark, data_dir, out_dir, stages.EROSION_STAGE, EROSION_EXPORT)


def materialize_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Run all four ingest jobs and return a summary of the written stages."""
    stage_folder = StageFolder.at(spark, out_dir, file_format)
    build.write_stages(read_exports(spark, data_dir, *PANEL_INPUTS), stage_folder)
    return build.describe_stages(stage_folder)


def standardize_area_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return harvested area for both crops and all years, in acres and hectares."""
    return cleaning.standardize_survey(
        read_exports(spark, data_dir, *get_survey_names_for_metric("area")), "area"
    )


def standardize_yield_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yields for both crops and all years, in bushels per acre and per hectare."""
    return cleaning.standardize_survey(
        read_exports(spark, data_dir, *get_survey_names_for_metric("yield")), "yield"
    )


def ingest_erosion_registered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return erosion rates for all registered areas instead of the default 50 states."""
    return inputs.load_registered_erosion(spark, data_dir)


def ingest_local_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return local adoption percentages from the rows that the national job filters out."""
    return cleaning.get_local_adoption(read_table(spark, data_dir, ADOPTION_RELEASE))


def reload_stage_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test a storage round trip: write the pesticide stage twice, then reload and aggregate it.

    The per-compound totals match the source data only if the second write overwrote the first and
    all quotes, line breaks and numeric precision were preserved.
    """
    stage_folder = StageFolder.at(spark, out_dir)
    pesticides_df = inputs.pesticides(spark, data_dir)
    for _ in range(2):
        stage_folder.write(stages.PESTICIDE_STAGE, pesticides_df)
    return (
        stage_folder.read(stages.PESTICIDE_STAGE)
        .groupBy("compound", "crop")
        .agg(
            *agg_exprs(
                n_rows="count(*)",
                n_states="count(DISTINCT state)",
                first_year="min(year)",
                last_year="max(year)",
                pesticide_kg="sum(pesticide_kg)",
            )
        )
    )
