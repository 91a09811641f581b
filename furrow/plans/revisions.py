"""Revision tracking for survey estimates and adoption releases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.stats import CONSTANT_TOLERANCE
from furrow.functions.text import clean_label, normalize_label
from furrow.operators.columns import agg_exprs, require_columns
from furrow.operators.ordered import MAX_GROUP_ROWS, OrderedGroups
from furrow.plans import cleaning
from furrow.sources import layouts
from furrow.sources.deliveries import UpsertTable
from furrow.study import KEY_COLUMNS
from furrow.workspace import materialize

ESTIMATE_KEY = [*KEY_COLUMNS, "metric"]
CELL_KEY = ["table_title", "attribute", "state", "year"]
# Releases appear about once a year, so exceeding this limit means `file_name` is corrupt.
MAX_RELEASES = 10_000
# The `ref_period` of a full-season estimate; all others are in-season estimates.
FINAL_PERIOD = "YEAR"

_LATEST_ESTIMATE_SQL = "max(struct(load_time, estimate))"


def open_latest_estimates_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of latest estimates per key and metric, for upserting `survey_figures` rows.

    Keeps the row with the latest `load_time` (nulls count as oldest), breaking ties by the largest
    estimate. Upserts are therefore order-independent and idempotent, even if a delivery is replayed
    under a new name.
    """
    return UpsertTable(
        spark,
        path,
        "year INT, state STRING, crop STRING, metric STRING, estimate DOUBLE, "
        "load_time TIMESTAMP_NTZ",
        ESTIMATE_KEY,
        {
            "estimate": f"{_LATEST_ESTIMATE_SQL}.estimate",
            "load_time": f"{_LATEST_ESTIMATE_SQL}.load_time",
        },
    )


def estimate_history(
    estimates: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history, each version valid from `load_time` until the value changes."""
    published = (
        estimates.where("load_time IS NOT NULL")
        .groupBy(*ESTIMATE_KEY, F.col("load_time").alias("valid_from"))
        .agg(F.max("estimate").alias("estimate"))
    )
    versions = (
        OrderedGroups.of(published, ESTIMATE_KEY, ["valid_from"], max_group_rows)
        .lag("previous", "estimate")
        .where("previous IS DISTINCT FROM estimate")
        .row_number("version")
        .lead("valid_to", "valid_from")
    )
    return versions.rows().selectExpr(
        *ESTIMATE_KEY, "int(version) AS version", "estimate", "valid_from", "valid_to"
    )


def get_estimates_as_of(estimates: DataFrame, as_of: str) -> DataFrame:
    """Return each key's latest area and yield estimates published at or before `as_of`."""
    return (
        estimates.where(is_published_as_of(as_of))
        .groupBy(*ESTIMATE_KEY)
        .agg(*agg_exprs(estimate=f"{_LATEST_ESTIMATE_SQL}.estimate"))
    )


def is_published_as_of(as_of: str) -> Column:
    """Return a predicate for rows with a known `load_time` at or before a date or timestamp."""
    return F.col("load_time") <= F.lit(as_of).cast("timestamp_ntz")


def compute_forecast_errors(estimates: DataFrame) -> DataFrame:
    """Compute the percentage error of in-season estimates against the final value, by period.

    Uses the latest estimate for each key and period. Errors are reported as approximate quantiles,
    since a few digit errors would dominate a mean.
    """
    require_columns(estimates, ["ref_period"], "the survey export")
    period = F.upper(clean_label("ref_period")).alias("ref_period")
    latest = materialize(
        estimates.groupBy(*ESTIMATE_KEY, period).agg(
            *agg_exprs(estimate=f"{_LATEST_ESTIMATE_SQL}.estimate")
        )
    )
    final_estimates = latest.where(f"ref_period = '{FINAL_PERIOD}' AND estimate > 0")
    error_pct = "100 * (estimate - final) / final"
    return (
        latest.where(f"ref_period != '{FINAL_PERIOD}'")
        .join(
            final_estimates.selectExpr(*ESTIMATE_KEY, "estimate AS final"), ESTIMATE_KEY
        )
        .groupBy("crop", "metric", "ref_period")
        .agg(
            *agg_exprs(
                n="count(*)",
                share_too_high="avg(int(estimate > final))",
                median_error_pct=f"percentile_approx({error_pct}, 0.5)",
                p90_abs_error_pct=f"percentile_approx(abs({error_pct}), 0.9)",
            )
        )
    )


def list_release_names(export: DataFrame) -> list[str]:
    """Return the names of the adoption releases, oldest first."""
    rows = (
        export.select("file_name")
        .where(layouts.is_release())
        .distinct()
        .take(MAX_RELEASES + 1)
    )
    if len(rows) > MAX_RELEASES:
        raise ValueError(f"the adoption export names more than {MAX_RELEASES} releases")
    return sorted(row.file_name for row in rows)


def _parse_release_values(export: DataFrame) -> DataFrame:
    df = layouts.RELEASES_LAYOUT.bind(export).where(layouts.is_release())
    return cleaning.with_number(cleaning.with_year(df, scope=None), "pct").select(
        normalize_label("table_title").alias("table_title"),
        normalize_label("attribute_raw").alias("attribute"),
        normalize_label("state_raw").alias("state"),
        "year",
        "pct",
        "file_name",
    )


def average_release_values(export: DataFrame) -> DataFrame:
    """Average the numeric values for each release and cell key."""
    return (
        _parse_release_values(export)
        .groupBy(*CELL_KEY, "file_name")
        .agg(F.avg("pct").alias("pct"))
    )


def open_adoption_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of latest values per cell key, for upserting `average_release_values` rows.

    A release restates nearly every cell, so each merge writes a full snapshot.
    """
    latest_sql = "max(struct(file_name, pct))"
    return UpsertTable(
        spark,
        path,
        "table_title STRING, attribute STRING, state STRING, year INT, pct DOUBLE, "
        "file_name STRING",
        CELL_KEY,
        {"pct": f"{latest_sql}.pct", "file_name": f"{latest_sql}.file_name"},
        max_deltas=0,
    )


def diff_releases(export: DataFrame, releases: list[str]) -> DataFrame:
    """Return the cells added, removed or revised by each release, relative to the previous one.

    Each value is exploded into two comparisons, as the new value for its own release and the old
    value for the next, so all releases are compared in a single aggregation.
    """
    release_names = F.lit(releases).cast("array<string>")
    exploded = (
        _parse_release_values(export)
        .withColumn(
            "own", F.array_position(release_names, F.col("file_name")).cast("int")
        )
        .selectExpr(*CELL_KEY, "pct", "own", "explode(array(own, own + 1)) AS newer")
        .where(F.col("newer").between(2, F.size(release_names)))
    )
    change_type_sql = (
        "CASE WHEN old_pct IS NULL THEN 'added' WHEN new_pct IS NULL THEN 'removed' "
        f"WHEN abs(new_pct - old_pct) > {CONSTANT_TOLERANCE} THEN 'revised' END AS change_type"
    )
    return (
        exploded.groupBy("newer", *CELL_KEY)
        .agg(
            *agg_exprs(
                old_pct="avg(IF(own < newer, pct, NULL))",
                new_pct="avg(IF(own = newer, pct, NULL))",
            )
        )
        .withColumn("file_name", F.element_at(release_names, F.col("newer")))
        .selectExpr("file_name", *CELL_KEY, change_type_sql, "old_pct", "new_pct")
        .where("change_type IS NOT NULL")
    )
