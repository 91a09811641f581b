"""Restartable batch pipeline that builds stage tables and panels from raw exports."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.keys import average_by_key, union_by_name
from furrow.plans import cleaning, panel
from furrow.session import map_concurrently
from furrow.sources.layouts import (
    ADOPTION_RELEASE,
    EROSION_EXPORT,
    PESTICIDE_EXPORT,
    Exports,
    check_panel_inputs,
)
from furrow.sources.stages import (
    ACREAGE_YIELD_STAGE,
    ADOPTION_STAGE,
    COLLAPSED_PANEL,
    COMPRESSED_CSV,
    EROSION_STAGE,
    PANEL,
    PESTICIDE_STAGE,
    StageFolder,
)
from furrow.study import DEFAULT_SCOPE, EROSION, KEY_COLUMNS, Scope

log = logging.getLogger(__name__)

# Maps each of the four stages to the measure column that is summed as its checksum.
STAGE_MEASURES = {
    PESTICIDE_STAGE: "pesticide_kg",
    ACREAGE_YIELD_STAGE: "acres_harvested",
    ADOPTION_STAGE: "ht_pct",
    EROSION_STAGE: EROSION,
}


def build_stage(
    stage: str, exports: Exports, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the DataFrame for one stage. `exports` only needs that stage's inputs."""
    if stage == ADOPTION_STAGE:
        return cleaning.get_national_adoption(exports[ADOPTION_RELEASE], scope)
    if stage == PESTICIDE_STAGE:
        return cleaning.clean_pesticides(exports[PESTICIDE_EXPORT], scope)
    if stage == ACREAGE_YIELD_STAGE:
        return panel.acreage_yield(exports, scope)
    if stage == EROSION_STAGE:
        # A global sort samples its input, so shuffle first to avoid scanning the export twice.
        # Using the rate as the last sort key spreads a hot (year, state) key across tasks.
        rates = cleaning.clean_erosion(exports[EROSION_EXPORT], scope)
        return rates.hint("rebalance").orderBy("year", "state", EROSION)
    raise ValueError(f"there is no stage {stage!r}")


def write_stages(
    exports: Exports, processed: StageFolder, scope: Scope = DEFAULT_SCOPE
) -> None:
    """Overwrite all four stages, validating every input before the first write."""

    def write_stage(stage: str) -> None:
        processed.write(stage, build_stage(stage, exports, scope))

    check_panel_inputs(exports)
    with processed.replacing_set():
        map_concurrently(processed.spark, write_stage, STAGE_MEASURES)


def describe_stages(processed: StageFolder) -> DataFrame:
    """Return one row per stored stage with its shape, year range and main measure total."""
    stage_dfs = {stage: processed.read(stage) for stage in STAGE_MEASURES}
    return union_by_name(
        df.selectExpr(
            f"'{stage}' AS stage",
            "count(*) AS n_rows",
            f"{len(df.columns)} AS n_columns",
            "min(year) AS first_year",
            "max(year) AS last_year",
            f"sum({STAGE_MEASURES[stage]}) AS measure_sum",
        )
        for stage, df in stage_dfs.items()
    )


@dataclass(frozen=True)
class PanelBuildResult:
    """The panels written by a build and the number of stages rebuilt."""

    panel: DataFrame
    collapsed: DataFrame
    stages_rebuilt: int


def build_panels(
    spark: SparkSession,
    load_exports: Callable[[], Exports],
    path: str,
    scope: Scope = DEFAULT_SCOPE,
    refresh: bool = False,
    file_format: str = COMPRESSED_CSV,
) -> PanelBuildResult:
    """Write stages and full panel to `path/processed`, and the collapsed panel to `path/analysis`.

    If all four stages are complete, they are reused regardless of age and the exports are not
    loaded. If a stage is missing or partially written, a rebuild was interrupted, or `refresh` is
    set, all four are rebuilt so they come from the same source snapshot. Widening the scope
    requires a refresh.

    Both panels are rewritten on every run and are large as text, so CSV is gzipped by default.
    """
    processed = StageFolder(spark, f"{path}/processed", file_format)
    analysis = StageFolder(spark, f"{path}/analysis", file_format)
    needs_rebuild = refresh or not processed.has_set(STAGE_MEASURES)
    log.info(
        "%s the stages in %s",
        "Rebuilding" if needs_rebuild else "Reusing",
        processed.path,
    )
    if needs_rebuild:
        write_stages(load_exports(), processed, scope)
    joined_df = panel.join_stages(
        processed.read(ACREAGE_YIELD_STAGE).where(scope.covers_year),
        processed.read(ADOPTION_STAGE),
        processed.read(EROSION_STAGE),
        panel.pesticide_totals(processed.read(PESTICIDE_STAGE)),
    )
    panel_df = processed.write(PANEL, joined_df)
    collapsed_df = analysis.write(
        COLLAPSED_PANEL, average_by_key(panel_df, KEY_COLUMNS)
    )
    return PanelBuildResult(
        panel_df, collapsed_df, len(STAGE_MEASURES) if needs_rebuild else 0
    )
