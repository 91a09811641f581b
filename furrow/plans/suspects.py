"""Outlier detection for pesticide reports with likely unit or digit errors.

Doses are compared as the natural log of kilograms per hectare, which makes these errors additive.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.columns import agg_exprs
from furrow.operators.joins import broadcast_if_small, lookup_join
from furrow.operators.keys import union_by_name
from furrow.operators.ordered import (
    MAX_GROUP_ROWS,
    split_by_group_size,
    with_row_number,
)
from furrow.plans.series import NORMAL_MAD
from furrow.study import KEY_COLUMNS, SERIES_KEY
from furrow.workspace import materialize, store

# Ratio of the reported amount to the true amount for each error type.
ERROR_FACTORS = {
    "tonnes_for_kg": 0.001,
    "two_digits_lost": 0.01,
    "digit_lost": 0.1,
    "pounds_for_kg": 2.20462,
    "digit_added": 10,
    "two_digits_added": 100,
    "grams_for_kg": 1000,
}

_USE = [*KEY_COLUMNS, "compound"]
_REPORT = [*_USE, "units", "pesticide_kg"]
_IS_USABLE = "compound IS NOT NULL AND pesticide_kg > 0"
# Minimum number of years for a series median, and of other states for a peer comparison.
_MIN_YEARS = 3
_MIN_PEERS = 3
# Prior weight, in years, for shrinking a short series' spread towards its compound's spread.
_BORROWED_YEARS = 10
# Lower bound on the spread of log doses.
_MIN_SPREAD = 0.05


def score_reports(
    pesticides: DataFrame,
    panel: DataFrame,
    threshold: float = 3.5,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add a robust z-`score` of each report's dose and rank outliers in `position`, highest first.

    `basis` is the source of `expected_kg`: the report's own 'series' over time, its 'peers' in
    other states if the series is too short, or 'unscored' if neither is available. Reports without
    a compound or a positive amount are also 'unscored'. A below-expected amount that shares its key
    and compound with a different amount is a 'supplement', which is naturally small and scores 0.

    `likely_error` is the error type that best explains an outlier's `ratio` of reported to expected
    kilograms. Identical reports are deduplicated and counted in `n_copies`.

    A skewed state and crop with more than about `max_rows` reports is split across several tasks,
    which does not affect the scores.
    """
    normalized = pesticides.withColumn("compound", F.upper("compound")).select(*_REPORT)
    is_supplement = "ratio < 1 AND least_kg < largest_kg"
    scored = materialize(
        _deduplicate_with_baselines(store(normalized, "reports"), panel, max_rows)
        .selectExpr(
            "*",
            "IF(pesticide_kg > 0, try_divide(pesticide_kg, expected_kg), NULL) AS ratio",
        )
        .selectExpr(
            *_REPORT,
            f"CASE WHEN ratio IS NULL THEN 'unscored' WHEN {is_supplement} THEN 'supplement' "
            "ELSE basis END AS basis",
            "round(expected_kg, 3) AS expected_kg",
            "round(ratio, 6) AS ratio",
            f"IF({is_supplement}, 0, round(abs(ln(ratio)) / spread, 4)) AS score",
            f"{_classify_error_sql('ln(ratio)')} AS likely_error",
            "n_copies",
        )
    )
    is_outlier = F.coalesce(F.col("score") >= threshold, F.lit(False))
    outliers = scored.where(is_outlier).selectExpr("*", "-score AS innocence")
    ranked = with_row_number(outliers, "position", ["innocence", *_REPORT])
    non_outliers = scored.where(~is_outlier).drop("likely_error")
    return ranked.select("position", *scored.columns).unionByName(
        non_outliers, allowMissingColumns=True
    )


def _deduplicate_with_baselines(
    reports: DataFrame, panel: DataFrame, max_rows: int
) -> DataFrame:
    """Deduplicate reports, adding `n_copies` and the columns from `_with_expected_amounts`.

    One shuffle by state and crop is reused for the counts, the area join and every window. For a
    skewed series, only the maximum and minimum amount per key and compound enter that shuffle, as
    placeholder rows with `n_copies` = 0. Their baselines are then joined back to its reports.
    """
    non_skewed, skewed = split_by_group_size(reports, SERIES_KEY, max_rows)
    df = non_skewed.withColumn("n_copies", F.lit(1))
    if skewed is not None:
        extremes = F.array(F.max("pesticide_kg"), F.min("pesticide_kg")).alias(
            "extremes"
        )
        group_extremes = skewed.where(_IS_USABLE).groupBy(*_USE).agg(extremes)
        placeholders = group_extremes.selectExpr(
            *_USE, "explode(extremes) AS pesticide_kg", "0 AS n_copies"
        )
        df = union_by_name([df, placeholders])
    deduplicated = (
        df.repartition(*SERIES_KEY)
        .groupBy(*_REPORT)
        .agg(F.sum("n_copies").alias("n_copies"))
    )
    enriched = _with_expected_amounts(deduplicated, panel)
    if skewed is None:
        return enriched

    baselines = enriched.where("n_copies = 0 AND leads").drop(
        "units", "pesticide_kg", "n_copies"
    )
    skewed_counts = skewed.groupBy(*_REPORT).agg(F.count("*").alias("n_copies"))
    return union_by_name(
        [
            enriched.where("n_copies > 0"),
            lookup_join(skewed_counts, baselines, _USE, "left"),
        ]
    )


def _classify_error_sql(log_ratio: str) -> str:
    candidates_sql = ", ".join(
        f"struct(abs({log_ratio} - {math.log(factor)}) AS misfit, '{name}' AS name)"
        for name, factor in ERROR_FACTORS.items()
    )
    return f"least({candidates_sql}).name"


def _with_hectares(reports: DataFrame, panel: DataFrame) -> DataFrame:
    """Add each key's `hectares`; null if the panel has no area for its state and crop in any year.

    Falls back to the series median if the area is missing or differs from the median by more than
    a factor of two, which suggests a digit error in the area itself.
    """
    areas = (
        panel.where("hectares > 0")
        .groupBy(*SERIES_KEY)
        .agg(
            *agg_exprs(
                by_year="map_from_entries(collect_list(struct(year, hectares)))",
                usual="median(hectares)",
            )
        )
    )
    hectares_sql = (
        "IF(by_year[year] / usual BETWEEN 0.5 AND 2, by_year[year], usual) AS hectares"
    )
    return lookup_join(reports, areas, SERIES_KEY, "left").selectExpr(
        *reports.columns, hectares_sql
    )


def _with_expected_amounts(reports: DataFrame, panel: DataFrame) -> DataFrame:
    """Add `basis`, `expected_kg` and the typical `spread` of the log dose, where available.

    The baseline dose is the median per state, crop and compound, adjusted by the compound's
    national level for that year. A series with no area uses kilograms instead, and a short series
    falls back to the mean dose of the other states. The dose for each key and compound comes from
    its largest report, flagged by `leads`; only that report contributes to the medians and means.
    """
    usage_spec = "PARTITION BY state, crop, compound, year ORDER BY pesticide_kg DESC"
    usage_window = (
        f"OVER ({usage_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    series_window = "OVER (PARTITION BY state, crop, compound)"
    doses = materialize(
        _with_hectares(reports, panel)
        .selectExpr(
            "*",
            f"max(IF({_IS_USABLE}, pesticide_kg, NULL)) {usage_window} AS largest_kg",
            f"min(IF({_IS_USABLE}, pesticide_kg, NULL)) {usage_window} AS least_kg",
            f"row_number() OVER ({usage_spec}) = 1 AND {_IS_USABLE} AS leads",
        )
        .selectExpr("*", "ln(largest_kg / coalesce(hectares, 1)) AS dose")
        .selectExpr(
            "*",
            f"dose - median(IF(leads, dose, NULL)) {series_window} AS excess",
            f"count_if(leads) {series_window} AS n_years",
        )
        .selectExpr(
            "*",
            f"median(IF(leads, abs(excess), NULL)) {series_window} / {NORMAL_MAD} AS own_spread",
        )
    )
    clip_bound = f"2 * greatest(own_spread, {_MIN_SPREAD})"
    years_filter = f"FILTER (WHERE n_years >= {_MIN_YEARS})"
    area_filter = "FILTER (WHERE hectares > 0)"
    national_stats = (
        doses.where("leads")
        .groupBy("year", "crop", "compound")
        .agg(
            *agg_exprs(
                # Clip and shrink towards zero so that outliers cannot dominate the national level.
                shift=f"sum(least(greatest(excess, -{clip_bound}), {clip_bound})) {years_filter}"
                f" / (count(*) {years_filter} + 2)",
                shared_spread=f"avg(own_spread) {years_filter}",
                n_peers=f"count(*) {area_filter} - 1",
                dose_sum=f"sum(dose) {area_filter}",
                square_sum=f"sum(dose * dose) {area_filter}",
            )
        )
    )
    pooled_spread = (
        f"(n_years * own_spread + {_BORROWED_YEARS} * shared_spread)"
        f" / (n_years + {_BORROWED_YEARS})"
    )
    peer_dose = "(dose_sum - dose) / n_peers"
    peer_variance = (
        f"greatest((square_sum - dose * dose) / n_peers - pow({peer_dose}, 2), 0)"
    )
    peer_spread = f"sqrt({peer_variance} * (n_peers + 1) / (n_peers - 1))"
    baseline_sql = f"""CASE
        WHEN state IS NULL THEN NULL
        WHEN n_years >= {_MIN_YEARS} THEN struct(
            'series' AS basis,
            largest_kg * exp(shift - excess) AS expected_kg,
            greatest({pooled_spread}, own_spread, {_MIN_SPREAD}) AS spread
        )
        WHEN hectares > 0 AND n_peers >= {_MIN_PEERS} THEN struct(
            'peers' AS basis,
            hectares * exp({peer_dose}) AS expected_kg,
            greatest({peer_spread}, {_MIN_SPREAD}) AS spread
        )
    END"""
    joined = doses.join(
        broadcast_if_small(national_stats), ["year", "crop", "compound"], "left"
    )
    return joined.selectExpr(
        *reports.columns,
        "leads",
        "largest_kg",
        "least_kg",
        f"inline(array({baseline_sql}))",
    )
