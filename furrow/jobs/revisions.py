"""Jobs that keep stored tables up to date as estimates are revised and new rows are delivered."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.columns import require_columns
from furrow.plans import cleaning, panel, revisions
from furrow.plans.incremental import IncrementalPanel
from furrow.sources.exports import has_export, read_exports, read_table
from furrow.sources.layouts import (
    ADOPTION_EXPORT,
    ADOPTION_RELEASE,
    EROSION_EXPORT,
    PANEL_INPUTS,
    PESTICIDE_EXPORT,
    SURVEYS,
)
from furrow.sources.stages import StageFolder
from furrow.workspace import new_run_folder

HISTORY = "estimate_history"
DEFAULT_CUTOFF = "2015-01-01"


def _read_timestamped_exports(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named exports, requiring a `load_time` publication timestamp column in each."""
    exports = read_exports(spark, data_dir, *names)
    for name, export_df in exports.items():
        require_columns(export_df, ["load_time"], name)
    return exports


def _build_delivery_filters(name: str | None, cutoff: str) -> dict[str, Column]:
    """Map delivery names to row filters.

    A named delivery includes all rows. Otherwise, rows are split into two deliveries: those
    loaded before `cutoff` (or with a null `load_time`), then the rest.
    """
    if name is not None:
        return {name: F.lit(True)}
    since_cutoff = F.col("load_time") >= F.lit(cutoff).cast("timestamp_ntz")
    return {
        f"before {cutoff}": ~since_cutoff | F.col("load_time").isNull(),
        f"from {cutoff}": since_cutoff,
    }


def _read_adoption_releases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    releases_df = read_table(spark, data_dir, ADOPTION_EXPORT)
    return releases_df, revisions.list_release_names(releases_df)


def upsert_latest_estimates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Upsert the latest area and yield estimate per key and return the updated table.

    With a `delivery` name, `data_dir` holds new rows for the table in `out_dir`. Otherwise it
    holds the full history, which is merged in two batches: rows before `cutoff`, then the rest.
    """
    table = revisions.open_latest_estimates_table(
        spark, out_dir or new_run_folder(spark, "estimates")
    )
    estimates_df = cleaning.survey_figures(
        _read_timestamped_exports(spark, data_dir, *SURVEYS), scope=None
    )
    for name, row_filter in _build_delivery_filters(delivery, cutoff).items():
        table.merge(name, estimates_df.where(row_filter))
    return table.read()


def estimate_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every published version of each area and yield estimate with its validity interval."""
    estimates_df = cleaning.survey_figures(
        _read_timestamped_exports(spark, data_dir, *SURVEYS), scope=None
    )
    history_df = revisions.estimate_history(estimates_df)
    return StageFolder.at(spark, out_dir, "parquet").write(HISTORY, history_df)


def panel_as_of(
    spark: SparkSession, data_dir: str, moment: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Return a point-in-time snapshot of area, yield and pesticide use per key.

    Uses only the latest area and yield estimate, whereas the collapsed panel averages them all.
    """
    exports = _read_timestamped_exports(spark, data_dir, PESTICIDE_EXPORT, *SURVEYS)
    reports_df = exports[PESTICIDE_EXPORT].where(revisions.is_published_as_of(moment))
    estimates_df = revisions.get_estimates_as_of(
        cleaning.survey_figures(exports), moment
    )
    return panel.collapse_estimates(estimates_df, cleaning.clean_pesticides(reports_df))


def in_season_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the in-season estimates, which the panel averages include, with the final values."""
    return revisions.compute_forecast_errors(
        cleaning.survey_figures(_read_timestamped_exports(spark, data_dir, *SURVEYS))
    )


def merge_adoption_releases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert unprocessed adoption releases into a stored table, keeping the latest value per key."""
    table = revisions.open_adoption_table(
        spark, out_dir or new_run_folder(spark, "adoption")
    )
    releases_df, names = _read_adoption_releases(spark, data_dir)
    averages_df = revisions.average_release_values(releases_df)
    for release in names:
        table.merge(release, averages_df.where(F.col("file_name") == release))
    return table.read()


def compare_adoption_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that each adoption release added, removed or revised."""
    return revisions.diff_releases(*_read_adoption_releases(spark, data_dir))


def refresh_panel_incrementally(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Merge new rows into a stored collapsed panel, marking each key inserted, updated or kept.

    With a `delivery` name, `data_dir` holds new rows for the panel in `out_dir`. Otherwise it
    holds the full history: rows before `cutoff` form the initial load, and the rest are merged in.
    """
    stored_panel = IncrementalPanel(
        spark, out_dir or new_run_folder(spark, "incremental")
    )
    _apply_deliveries(stored_panel, data_dir, _build_delivery_filters(delivery, cutoff))
    return stored_panel.read()


def retract_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery: str | None = None,
    load_year: int = 2015,
) -> DataFrame:
    """Retract a bad delivery from a stored panel and its totals, and return the change per key.

    With a `delivery` name, `data_dir` is the output directory of `refresh_panel_incrementally`.
    Otherwise it holds the full history, which is first loaded into `out_dir` as three deliveries:
    rows published before, during and after `load_year`. The middle delivery is then retracted.
    """
    if delivery is None:
        stored_panel = IncrementalPanel(
            spark, out_dir or new_run_folder(spark, "incremental")
        )
        year = F.year("load_time")
        delivery = f"in {load_year}"
        delivery_filters = {
            f"before {load_year}": (year < load_year) | year.isNull(),
            delivery: year == load_year,
            f"after {load_year}": year > load_year,
        }
        _apply_deliveries(stored_panel, data_dir, delivery_filters)
    else:
        stored_panel = IncrementalPanel(spark, data_dir)
    stored_panel.retract(delivery)
    return stored_panel.last_change()


def revise_shared_inputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    revision: str | None = None,
) -> DataFrame:
    """Apply a new adoption release or erosion survey to a stored panel and mark the updated rows.

    With a `revision` name, `data_dir` holds either or both inputs for the panel in `out_dir`.
    Otherwise it holds the full history: the panel is built from the oldest release, then revised
    to the preferred one.
    """
    stored_panel = IncrementalPanel(
        spark, out_dir or new_run_folder(spark, "incremental")
    )
    if revision is None:
        exports = read_exports(spark, data_dir, *PANEL_INPUTS)
        releases_df, names = _read_adoption_releases(spark, data_dir)
        oldest_release_df = releases_df.where(F.col("file_name") == names[0])
        stored_panel.apply(
            f"with {names[0]}", exports | {ADOPTION_RELEASE: oldest_release_df}
        )
        stored_panel.revise(
            "to the preferred release", {ADOPTION_RELEASE: exports[ADOPTION_RELEASE]}
        )
    else:
        stored_panel.revise(revision, _read_shared_inputs(spark, data_dir))
    return stored_panel.read()


def _read_shared_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the adoption release and erosion export, skipping any missing from `data_dir`."""
    names = [
        name
        for name in (ADOPTION_RELEASE, EROSION_EXPORT)
        if has_export(spark, data_dir, name)
    ]
    return read_exports(spark, data_dir, *names)


def _apply_deliveries(
    stored_panel: IncrementalPanel, data_dir: str, delivery_filters: dict[str, Column]
) -> None:
    """Apply one delivery per filter. Only the first includes any adoption and erosion data."""
    shared_inputs = _read_shared_inputs(stored_panel.spark, data_dir)
    exports = _read_timestamped_exports(
        stored_panel.spark, data_dir, PESTICIDE_EXPORT, *SURVEYS
    )
    for name, row_filter in delivery_filters.items():
        stored_panel.apply(
            name,
            shared_inputs
            | {table: df.where(row_filter) for table, df in exports.items()},
        )
        shared_inputs = {}
