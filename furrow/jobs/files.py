"""Jobs for raw files with mixed encodings and layouts, stored in one directory per field office."""

from pyspark.sql import DataFrame, SparkSession

from furrow.plans import build, intake
from furrow.sources.layouts import (
    EROSION_LAYOUT,
    PESTICIDE_LAYOUT,
    SURVEY_LAYOUT,
    Exports,
    Layout,
)
from furrow.sources.small_files import read_files
from furrow.sources.stages import COMPRESSED_CSV, StageFolder
from furrow.workspace import materialize, new_run_folder, scratch_folder

REJECTED_FILES = "rejected_files"
FOLDERS_WITHOUT_RELEASE = "folders_without_release"


def _load_files_for_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None, layout: Layout
) -> DataFrame:
    """Load and validate the files for `layout`, writing a rejected-files report to `out_dir`."""
    validated_df = intake.filter_by_kind(
        intake.validate_files(read_files(spark, data_dir)), layout
    )
    StageFolder.at(spark, out_dir).write(
        REJECTED_FILES, intake.get_rejected_files(validated_df)
    )
    return validated_df


def detect_file_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding and delimiter of each file."""
    return intake.dialects(read_files(spark, data_dir))


def scan_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file's columns with their missing-value counts."""
    return intake.profile_file_columns(read_files(spark, data_dir))


def validate_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each header against its source's required columns and report rejected files."""
    validated_df = intake.validate_files(read_files(spark, data_dir))
    results_df = materialize(validated_df.select(*intake.VALIDATION_COLUMNS))
    StageFolder.at(spark, out_dir).write(
        REJECTED_FILES, intake.get_rejected_files(results_df)
    )
    return results_df.select("file_id", "kind", "status", "missing")


def check_raw_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all seven panel inputs are present and valid in each directory."""
    return intake.check_folder_readiness(read_files(spark, data_dir))


def scan_preferred_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read one adoption release per directory and report directories without a usable release."""
    files_df = read_files(spark, data_dir)
    releases_df = intake.select_releases(files_df)
    validated_df = intake.validate_files(files_df)
    missing_release_df = intake.folders_without_release(releases_df, validated_df)
    StageFolder.at(spark, out_dir).write(FOLDERS_WITHOUT_RELEASE, missing_release_df)
    return intake.read_adoption_records(releases_df, validated_df)


def scan_survey_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read all area and yield files using column aliases and report files with missing columns."""
    return intake.read_survey_records(
        _load_files_for_layout(spark, data_dir, out_dir, SURVEY_LAYOUT)
    )


def scan_pesticide_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot all pesticide files to one row per non-empty crop cell and report invalid files."""
    return intake.read_pesticide_records(
        _load_files_for_layout(spark, data_dir, out_dir, PESTICIDE_LAYOUT)
    )


def scan_erosion_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read all erosion files into one table and report files missing required columns."""
    return intake.read_erosion_records(
        _load_files_for_layout(spark, data_dir, out_dir, EROSION_LAYOUT)
    )


def build_panel_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh: bool = False,
    file_format: str = COMPRESSED_CSV,
) -> DataFrame:
    """Build the stages and panels from all valid files and return the collapsed panel."""
    out_dir = out_dir or new_run_folder(spark, "panel")
    with scratch_folder(spark, "decoded") as scratch_dir:

        def load_exports() -> Exports:
            validated_df = intake.write_partitioned_by_kind(
                intake.validate_files(read_files(spark, data_dir)), scratch_dir
            )
            StageFolder(spark, out_dir).write(
                REJECTED_FILES, intake.get_rejected_files(validated_df)
            )
            return intake.combine_exports(validated_df)

        options = {"refresh": refresh, "file_format": file_format}
        return build.build_panels(spark, load_exports, out_dir, **options).collapsed
