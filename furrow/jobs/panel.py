"""Jobs that build and inspect the panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from furrow.jobs import inputs
from furrow.operators.keys import count_distinct_values
from furrow.plans import build, cleaning, findings, panel, quality
from furrow.sources.exports import AREA_REGISTER, read_exports, read_table
from furrow.sources.layouts import (
    ADOPTION_RELEASE,
    PANEL_INPUTS,
    PESTICIDE_EXPORT,
    SURVEYS,
)
from furrow.sources.stages import COLLAPSED_PANEL, COMPRESSED_CSV, PANEL, StageFolder
from furrow.study import KEY_COLUMNS, Scope
from furrow.workspace import new_run_folder


def build_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh: bool = False,
    file_format: str = COMPRESSED_CSV,
) -> DataFrame:
    """Build the stages and both panels from the raw exports, and return the full panel.

    Stages and the full panel are written to `out_dir/processed`, and the collapsed panel to
    `out_dir/analysis`. Completed stages from a previous run are reused unless `refresh` is set.
    """
    return build.build_panels(
        spark,
        lambda: read_exports(spark, data_dir, *PANEL_INPUTS),
        out_dir or new_run_folder(spark, "panel"),
        refresh=refresh,
        file_format=file_format,
    ).panel


def collapse_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Write the collapsed panel used for analysis, with one row per year, state and crop.

    This is cheaper than a full build: it skips stage writes and avoids join fan-out on duplicates.
    """
    collapsed_df = panel.collapsed_panel(read_exports(spark, data_dir, *PANEL_INPUTS))
    return StageFolder.at(spark, out_dir, file_format).write(
        COLLAPSED_PANEL, collapsed_df
    )


def build_panel_custom_scope(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_year: int = 1998,
    last_year: int = 2022,
    erosion_areas: Sequence[str] | DataFrame | None = None,
) -> DataFrame:
    """Write a collapsed panel for custom years and erosion areas (default: all registered)."""
    if erosion_areas is None:
        erosion_areas = read_table(spark, data_dir, AREA_REGISTER)
    scope = Scope(first_year, last_year, erosion_areas)
    collapsed_df = panel.collapsed_panel(
        read_exports(spark, data_dir, *PANEL_INPUTS), scope
    )
    return StageFolder.at(spark, out_dir).write(COLLAPSED_PANEL, collapsed_df)


def audit_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check the stored panel's shape, null keys and duplicate keys, before and after collapsing.

    If `data_dir` has no full panel, first build one and write it to `out_dir` as Parquet.
    """
    stored_df = inputs.read_stored_panel(spark, data_dir, PANEL)
    if stored_df is None:
        panel_df = panel.full_panel(read_exports(spark, data_dir, *PANEL_INPUTS))
        stored_df = StageFolder.at(spark, out_dir, "parquet").write(PANEL, panel_df)
    return quality.audit_panel(stored_df)


def publish_study_findings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the study end to end: rebuild and audit the panels, then publish all findings together.

    Findings are written to `out_dir/findings` and returned in long format, one row per value.
    A panel that fails its audit is not analysed.
    """
    out_dir = out_dir or new_run_folder(spark, "study")
    panels = build.build_panels(
        spark,
        lambda: read_exports(spark, data_dir, *PANEL_INPUTS),
        out_dir,
        refresh=True,
    )
    return findings.unpivot_findings(
        findings.publish_findings(panels, StageFolder(spark, f"{out_dir}/findings"))
    )


def repair_unregistered_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelt labels to registered names and return the collapsed panel with each change."""
    exports = read_exports(spark, data_dir, AREA_REGISTER, *PANEL_INPUTS)
    exports_to_check = {name: exports[name] for name in (PESTICIDE_EXPORT, *SURVEYS)}
    corrections_df = quality.find_unregistered_labels(
        exports_to_check, exports[AREA_REGISTER]
    )
    return panel.build_repaired_panel(exports, corrections_df)


def preview_panel(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first rows of the full panel, sorted by key."""
    return panel.preview(read_exports(spark, data_dir, *PANEL_INPUTS), rows)


def distinct_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the panel's distinct years, states and crops in sorted order, with their key counts."""
    value_counts_df = count_distinct_values(
        inputs.collapsed(spark, data_dir), KEY_COLUMNS
    )
    return value_counts_df.selectExpr(
        "dimension", "label", "n_rows AS n_keys", "position"
    )


def adopted_area_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hectares per trait from local adoption rates, falling back to the national rate."""
    exports = read_exports(spark, data_dir, ADOPTION_RELEASE, *SURVEYS)
    local_adoption_df = cleaning.get_local_adoption(exports[ADOPTION_RELEASE])
    return panel.compute_local_adopted_area(
        panel.collapsed_panel(exports), local_adoption_df
    )
