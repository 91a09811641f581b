"""Time series analysis per state and crop.

Each series in the deduplicated panel has at most one row per study year, so window partitions stay
small regardless of skew in the raw data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.stats import CONSTANT_TOLERANCE
from furrow.operators.columns import agg_exprs
from furrow.operators.joins import lookup_join
from furrow.operators.ordered import compute_median_and_mad
from furrow.study import (
    DEFAULT_SCOPE,
    EROSION,
    INTENSITY,
    KEY_COLUMNS,
    SERIES_KEY,
    YIELD,
    Scope,
)
from furrow.workspace import materialize

YEAR_WINDOW_SPEC = "PARTITION BY state, crop ORDER BY year"
OVER_SERIES = "OVER (PARTITION BY state, crop)"

# The median absolute deviation of a standard normal distribution.
NORMAL_MAD = 0.6745
# Candidate change points whose costs are within this tolerance are treated as ties.
_COST_TOLERANCE = 1e-9


def lag_years_sql(column: str, years: int) -> str:
    """Return SQL that lags `column` by `years` calendar years; null if that year is missing."""
    return f"max({column}) OVER ({YEAR_WINDOW_SPEC} RANGE BETWEEN {years} PRECEDING AND {years} PRECEDING)"


def compute_year_over_year(panel: DataFrame) -> DataFrame:
    """Compute year-over-year ratios and 5-year rolling means of yield and pesticide intensity."""
    window_5y = f"OVER ({YEAR_WINDOW_SPEC} RANGE 4 PRECEDING)"
    return panel.selectExpr(
        *KEY_COLUMNS,
        f"try_divide({YIELD}, {lag_years_sql(YIELD, 1)}) AS yield_ratio",
        f"try_divide({INTENSITY}, {lag_years_sql(INTENSITY, 1)}) AS intensity_ratio",
        f"int(count(*) {window_5y}) AS n_years_5y",
        f"avg({YIELD}) {window_5y} AS yield_mean_5y",
        f"avg({INTENSITY}) {window_5y} AS intensity_mean_5y",
    )


def gaps(panel: DataFrame) -> DataFrame:
    """Return the ranges of missing years between consecutive observations of each series."""
    return (
        panel.selectExpr(
            *SERIES_KEY,
            f"lag(year) OVER ({YEAR_WINDOW_SPEC}) + 1 AS first_missing",
            "year - 1 AS last_missing",
        )
        .selectExpr("*", "last_missing - first_missing + 1 AS n_years")
        .where("n_years > 0")
    )


def fill_erosion_years(erosion: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Forward-fill and interpolate the erosion rate for every year from an area's first survey."""
    state_window = "OVER (PARTITION BY state ORDER BY year)"
    elapsed_fraction = "(year - survey_year) / (next_year - survey_year)"
    return (
        erosion.where(scope.covers_year)
        .groupBy("state", "year")
        .agg(F.avg(EROSION).alias("carried"))
        .selectExpr(
            "state",
            "year AS survey_year",
            "carried",
            f"lead(year) {state_window} AS next_year",
            f"lead(carried) {state_window} AS next_rate",
        )
        .selectExpr(
            "*",
            f"explode(sequence(survey_year, nvl(next_year - 1, {scope.last_year}))) AS year",
        )
        .selectExpr(
            "state",
            "year",
            "survey_year",
            "carried",
            f"carried + IF(year = survey_year, 0, (next_rate - carried) * {elapsed_fraction})"
            " AS interpolated",
        )
    )


def fit_yield_trends(
    panel: DataFrame, base_year: int = 2000, min_years: int = 3
) -> DataFrame:
    """Fit an OLS yield trend per series, returning its slope, level in `base_year` and RMSE."""
    year_offset = f"year - {base_year}"
    slope = f"try_divide(covar_pop(year, {YIELD}) {OVER_SERIES}, var_pop(year) {OVER_SERIES})"
    detrended = panel.selectExpr(*KEY_COLUMNS, YIELD, f"{slope} AS slope").selectExpr(
        "*", f"{YIELD} - slope * ({year_offset}) AS level"
    )
    return (
        detrended.groupBy(*SERIES_KEY)
        .agg(
            *agg_exprs(
                n_years="int(count(*))",
                slope="max(slope)",
                **{f"level_{base_year}": "avg(level)"},
                rmse="stddev_pop(level)",
            )
        )
        .where(F.col("n_years") >= min_years)
    )


def find_yield_outliers(
    yields: DataFrame, threshold: float = 3.5, min_rows: int = 5
) -> DataFrame:
    """Return the yields whose absolute modified z-score within their series exceeds `threshold`.

    The input is raw estimates, so the number of rows per series is unbounded.
    """
    yields = materialize(yields.select(*KEY_COLUMNS, YIELD))
    series_stats = compute_median_and_mad(yields, SERIES_KEY, YIELD).where(
        f"n >= {min_rows} AND mad > {CONSTANT_TOLERANCE}"
    )
    return (
        lookup_join(yields, series_stats, SERIES_KEY)
        .selectExpr(
            *KEY_COLUMNS,
            YIELD,
            "median AS median_yield",
            "mad",
            f"try_divide({NORMAL_MAD}D * ({YIELD} - median), mad) AS score",
        )
        .where(F.abs("score") > threshold)
    )


def find_intensity_change_points(
    panel: DataFrame, min_years: int = 8, min_segment_size: int = 3
) -> DataFrame:
    """Find the least-squares change point in mean pesticide intensity for each series."""
    before_window = (
        f"OVER ({YEAR_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    after_window = (
        f"OVER ({YEAR_WINDOW_SPEC} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    )
    candidates = (
        panel.where(f"{INTENSITY} IS NOT NULL")
        .selectExpr(
            *KEY_COLUMNS,
            f"count(*) {before_window} AS n_before",
            f"count(*) {after_window} AS n_after",
            f"avg({INTENSITY}) {before_window} AS mean_before",
            f"avg({INTENSITY}) {after_window} AS mean_after",
            f"var_pop({INTENSITY}) {before_window} AS var_before",
            f"var_pop({INTENSITY}) {after_window} AS var_after",
        )
        .where(
            f"least(n_before, n_after) >= {min_segment_size} AND n_before + n_after >= {min_years}"
        )
        .selectExpr("*", "n_before * var_before + n_after * var_after AS cost")
    )
    return (
        candidates.selectExpr("*", f"min(cost) {OVER_SERIES} AS least_cost")
        .where(f"cost <= least_cost + {_COST_TOLERANCE}")
        .groupBy(*SERIES_KEY)
        .agg(
            *agg_exprs(
                n_years="int(max(n_before + n_after))",
                change_year="min(year)",
                mean_before="min_by(mean_before, year)",
                mean_after="min_by(mean_after, year)",
            )
        )
    )
