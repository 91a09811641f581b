"""Input loaders shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow import filesystem
from furrow.operators.columns import require_columns
from furrow.plans import cleaning, panel
from furrow.plans.incremental import IncrementalPanel
from furrow.sources.exports import AREA_REGISTER, read_exports, read_table
from furrow.sources.layouts import (
    ADOPTION_RELEASE,
    EROSION_EXPORT,
    PESTICIDE_EXPORT,
    SURVEYS,
)
from furrow.sources.plain import load_table
from furrow.sources.stages import COLLAPSED_PANEL, SCHEMAS, StageFolder
from furrow.study import DEFAULT_SCOPE, KEY_COLUMNS, Scope

# Exports that enrich the panel's base area and yield data with additional columns.
ALL_SOURCES = (ADOPTION_RELEASE, PESTICIDE_EXPORT, EROSION_EXPORT)

# Inclusive year range. None means unbounded for a stored panel, and the study default otherwise.
YearRange = tuple[int | None, int | None]
_UNBOUNDED_YEARS = (None, None)


def read_stored_panel(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read the full or collapsed panel from `data_dir`, or return None if there is none.

    Try batch output first, then an incremental panel (collapsed only), then a plain `<name>.csv`.
    """
    if stage_folder := StageFolder.holding(spark, data_dir, name):
        return stage_folder.read(name)
    if (
        name == COLLAPSED_PANEL
        and (incremental_panel := IncrementalPanel(spark, data_dir)).panel.deliveries()
    ):
        return incremental_panel.read().drop("change_type")
    if filesystem.exists(spark, path := f"{data_dir}/{name}.csv"):
        csv_df = load_table(spark, path)
        require_columns(csv_df, KEY_COLUMNS, path)
        schema_fields = [
            field
            for field in StructType.fromDDL(SCHEMAS[name])
            if field.name in csv_df.columns
        ]
        return csv_df.withColumns(
            {
                field.name: F.col(field.name).cast(field.dataType)
                for field in schema_fields
            }
        )
    return None


def collapsed(
    spark: SparkSession,
    data_dir: str,
    *sources: str,
    years: YearRange = _UNBOUNDED_YEARS,
) -> DataFrame:
    """Load the collapsed panel from `data_dir`, or compute it from the exports if none is stored.

    When computing it, only the surveys and the given `sources` are read.
    """
    stored_df = read_stored_panel(spark, data_dir, COLLAPSED_PANEL)
    return (
        _compute_collapsed_panel(spark, data_dir, sources, years)
        if stored_df is None
        else _filter_years(stored_df, years)
    )


def load_published_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    years: YearRange = _UNBOUNDED_YEARS,
) -> DataFrame:
    """Load the collapsed panel from storage so that findings can be traced to a stored table.

    If `data_dir` has no collapsed panel, first build one and write it to `out_dir` as Parquet.
    """
    stored_df = read_stored_panel(spark, data_dir, COLLAPSED_PANEL)
    if stored_df is not None:
        return _filter_years(stored_df, years)
    stage_folder = StageFolder.at(spark, out_dir, "parquet")
    return stage_folder.write(
        COLLAPSED_PANEL, _compute_collapsed_panel(spark, data_dir, ALL_SOURCES, years)
    )


def study_scope(spark: SparkSession, data_dir: str) -> Scope:
    """Return the stored collapsed panel's year scope, or the default if it is missing or empty."""
    stored_df = read_stored_panel(spark, data_dir, COLLAPSED_PANEL)
    if stored_df is None or stored_df.isEmpty():
        return DEFAULT_SCOPE
    return Scope(*stored_df.selectExpr("min(year)", "max(year)").first())


def _filter_years(df: DataFrame, years: YearRange) -> DataFrame:
    first_year, last_year = (F.col("year") if year is None else year for year in years)
    return (
        df
        if years == _UNBOUNDED_YEARS
        else df.where(F.col("year").between(first_year, last_year))
    )


def _compute_collapsed_panel(
    spark: SparkSession, data_dir: str, sources: tuple[str, ...], years: YearRange
) -> DataFrame:
    scope = Scope(
        years[0] or DEFAULT_SCOPE.first_year, years[1] or DEFAULT_SCOPE.last_year
    )
    return panel.collapsed_panel(
        read_exports(spark, data_dir, *sources, *SURVEYS), scope
    )


def pesticides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the pesticide records within the study scope."""
    return cleaning.clean_pesticides(read_table(spark, data_dir, PESTICIDE_EXPORT))


def load_registered_erosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load erosion rates for all registered areas, including districts."""
    tables = read_exports(spark, data_dir, EROSION_EXPORT, AREA_REGISTER)
    scope = Scope(erosion_areas=tables[AREA_REGISTER])
    return cleaning.clean_erosion(tables[EROSION_EXPORT], scope)
