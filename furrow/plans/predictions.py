"""Forecast yields and impute missing pesticide intensity.

Each model combines a pattern shared by all states with a state-specific level, so training takes
one aggregation and one window over short series. Results are rounded so that floating-point
summation order across tasks does not change them between runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.columns import agg_exprs
from furrow.operators.sampling import get_top_n_per_group
from furrow.plans.series import OVER_SERIES
from furrow.study import INTENSITY, KEY_COLUMNS, YIELD
from furrow.workspace import materialize

# Relative yields are clipped to within this fraction of the series median before fitting.
_YIELD_CLIP = 0.2
# Ridge penalty on state-specific drift; it halves the drift of a series of about 15 years.
_DRIFT_PENALTY = 300

_FOLDS = 10
# Offset in kg/ha added before the log transform to avoid log(0).
_INTENSITY_FLOOR = 0.05
# Exponential decay of an observation's weight per year of distance from the target year.
_YEARLY_DECAY = 0.8
# Weight of the prior that shrinks a state's offset towards zero.
_PRIOR_WEIGHT = 0.2


def forecast_yield(panel: DataFrame, last_training_year: int = 2016) -> DataFrame:
    """Forecast yields after `last_training_year`, with each series' training mean as a baseline.

    A forecast is the crop's linear trend times the state's yield relative to the crop mean, which
    may drift slowly. States with no training data fall back to the crop's trend.
    """
    df = materialize(
        panel.selectExpr(
            *KEY_COLUMNS,
            YIELD,
            f"IF(year <= {last_training_year}, {YIELD}, NULL) AS known",
            f"year - {last_training_year} AS t",
        )
    )
    relative_yields = _with_relative_yield(
        df.join(F.broadcast(_fit_crop_trends(df)), ["crop", "t"])
    )
    slope = (
        f"regr_sxy(standing, t) {OVER_SERIES}"
        f" / (regr_sxx(standing, t) {OVER_SERIES} + {_DRIFT_PENALTY})"
    )
    fitted_ratio = f"avg(standing) {OVER_SERIES} + {slope} * (t - regr_avgx(standing, t) {OVER_SERIES})"
    return relative_yields.selectExpr(
        *KEY_COLUMNS,
        YIELD,
        f"round(coalesce(avg(known) {OVER_SERIES}, crop_mean), 10) AS baseline_yield",
        f"round(coalesce(trend, crop_mean) * coalesce({fitted_ratio}, 1), 4) AS predicted_yield",
    ).where(F.col("year") > last_training_year)


def _fit_crop_trends(df: DataFrame) -> DataFrame:
    """Compute the yearly mean, overall mean and linear trend of each crop's training yields."""
    over_crop = "OVER (PARTITION BY crop)"
    return (
        df.groupBy("crop", "t")
        .agg(*agg_exprs(n="count(known)", year_mean="avg(known)"))
        .selectExpr(
            "crop",
            "t",
            "year_mean",
            f"try_divide(sum(n * year_mean) {over_crop}, sum(n) {over_crop}) AS crop_mean",
            f"regr_intercept(year_mean, t) {over_crop} + t * regr_slope(year_mean, t) {over_crop} AS trend",
        )
    )


def _with_relative_yield(df: DataFrame) -> DataFrame:
    """Add each known yield's ratio to its year's mean, clipped around the series' median ratio."""
    margin = f"{_YIELD_CLIP} * abs(usual)"
    clipped = f"least(greatest(ratio, usual - {margin}), usual + {margin})"
    return (
        df.selectExpr("*", "try_divide(known, year_mean) AS ratio")
        .selectExpr("*", f"median(ratio) {OVER_SERIES} AS usual")
        .selectExpr("*", f"nvl2(ratio, {clipped}, NULL) AS standing")
    )


def impute_intensity(panel: DataFrame) -> DataFrame:
    """Compute an out-of-sample `estimate` of pesticide intensity for every row.

    On a log scale, the estimate is the yearly mean plus the state's average offset from that mean,
    weighted towards nearby years. States are hashed into folds, and the yearly means are computed
    out of fold. The offset uses only the series' other years. A row's own value never leaks into
    its estimate, so errors on observed rows are a fair measure of imputation error.
    """
    df = materialize(
        panel.selectExpr(
            *KEY_COLUMNS,
            INTENSITY,
            f"nvl2({INTENSITY}, ln(greatest({INTENSITY}, 0) + {_INTENSITY_FLOOR}), NULL) AS known",
            f"int(pmod(xxhash64(state), {_FOLDS})) AS fold",
        )
    )
    df = df.join(F.broadcast(_compute_out_of_fold_means(df)), ["crop", "year", "fold"])
    df = df.join(F.broadcast(_get_fallback_rows(df)), "crop", "left")

    series = (
        f"collect_list(nvl2(known, struct(year, known, level), NULL)) {OVER_SERIES}"
    )
    weighted_sum = (
        "aggregate(others, 0D, (total, other) -> "
        f"total + pow({_YEARLY_DECAY}, abs(other.year - year)) * ({{}}))"
    ).format
    model_estimate = f"level + {weighted_sum('other.known - other.level')} / (weight + {_PRIOR_WEIGHT})"
    # With no out-of-fold mean, fall back to the series' weighted mean, then to another row.
    series_mean = f"try_divide({weighted_sum('other.known')}, weight)"
    fallback_value = (
        "get(filter(stand_ins, s -> s.state != state OR s.year != year), 0).known"
    )
    return (
        df.selectExpr("*", f"{series} AS series")
        .selectExpr("*", "filter(series, other -> other.year != year) AS others")
        .selectExpr("*", f"{weighted_sum(1)} AS weight")
        .selectExpr(
            "*",
            f"exp(coalesce({model_estimate}, {series_mean}, {fallback_value})) AS lifted",
        )
        .selectExpr(
            *KEY_COLUMNS,
            INTENSITY,
            f"{INTENSITY} IS NULL AS imputed",
            f"nvl2(lifted, round(greatest(lifted - {_INTENSITY_FLOOR}, 0), 6), NULL) AS estimate",
        )
    )


def _compute_out_of_fold_means(df: DataFrame) -> DataFrame:
    """Compute the out-of-fold mean per crop, year and fold, pooling all years as a fallback."""
    over_all_years = "OVER (PARTITION BY crop, fold)"
    return (
        df.groupBy("crop", "year", F.col("fold").alias("source"))
        .agg(*agg_exprs(total="sum(known)", n="count(known)"))
        .selectExpr("*", f"explode(sequence(0, {_FOLDS - 1})) AS fold")
        .groupBy("crop", "year", "fold")
        .agg(
            *agg_exprs(
                total="sum(total) FILTER (WHERE source != fold)",
                n="sum(n) FILTER (WHERE source != fold)",
            )
        )
        .selectExpr(
            "crop",
            "year",
            "fold",
            "coalesce(try_divide(total, n), "
            f"try_divide(sum(total) {over_all_years}, sum(n) {over_all_years})) AS level",
        )
    )


def _get_fallback_rows(df: DataFrame) -> DataFrame:
    """Collect two observed rows per crop, so that every row has a fallback other than itself."""
    first_two = get_top_n_per_group(
        df.where("known IS NOT NULL"), ["crop"], ["year", "state"], 2
    )
    return first_two.groupBy("crop").agg(
        F.expr("sort_array(collect_list(struct(year, state, known))) AS stand_ins")
    )
