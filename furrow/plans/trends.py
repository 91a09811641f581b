"""Aggregations of the deduplicated panel by year and crop, used for the study's charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.columns import agg_exprs, mean_exprs
from furrow.operators.sampling import stratified_sample
from furrow.plans.series import lag_years_sql
from furrow.study import DEFAULT_SCOPE, EROSION, INTENSITY, KEY_COLUMNS, YIELD, Scope

TREND_MEASURES = ["ht_pct", "ir_pct", INTENSITY, YIELD, EROSION]
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000

_PLOTTABLE_FILTER = f"ht_pct IS NOT NULL AND {INTENSITY} IS NOT NULL"


def compute_yearly_means(panel: DataFrame) -> DataFrame:
    """Average adoption, intensity, yield and erosion by year and crop, weighting states equally."""
    return (
        panel.groupBy("year", "crop")
        .agg(*mean_exprs(TREND_MEASURES))
        .orderBy("crop", "year")
    )


def erosion_by_year(panel: DataFrame) -> DataFrame:
    """Compute mean erosion per survey year. A state counts once for each crop that it grows."""
    surveyed = panel.where(f"{EROSION} IS NOT NULL")
    return surveyed.groupBy("year").agg(*mean_exprs([EROSION])).orderBy("year")


def chart_series(panel: DataFrame) -> DataFrame:
    """Return the data for the five time series charts: erosion across crops, the rest per crop.

    The `ir_pct` series is omitted for crops without insect-resistant seed.
    """
    grouped = panel.groupingSets([["year", "crop"], ["year"]], "year", "crop")
    return (
        grouped.agg(*mean_exprs(TREND_MEASURES))
        .unpivot(["crop", "year"], TREND_MEASURES, "metric", "value")
        .where(f"value IS NOT NULL AND (crop IS NULL) = (metric = '{EROSION}')")
        .selectExpr("*", "sum(value) OVER (PARTITION BY metric, crop) AS line_total")
        .where("metric != 'ir_pct' OR line_total != 0")
        .select("metric", "crop", "year", "value")
    )


def adoption_intensity_pairs(panel: DataFrame) -> DataFrame:
    """Return mean herbicide-tolerant adoption and pesticide intensity per year and crop."""
    return (
        panel.groupBy("year", "crop")
        .agg(*mean_exprs(["ht_pct", INTENSITY]))
        .where(_PLOTTABLE_FILTER)
    )


def adoption_erosion_path(panel: DataFrame, crop: str = "corn") -> DataFrame:
    """Return a crop's mean insect-resistant adoption and erosion for each survey year."""
    return (
        panel.where((F.col("crop") == crop) & F.col(EROSION).isNotNull())
        .groupBy("year")
        .agg(*agg_exprs(ir_pct="avg(ir_pct)", erosion=f"avg({EROSION})"))
        .orderBy("year")
    )


def scatter_sample(panel: DataFrame, sample_size: int = 25, seed: int = 0) -> DataFrame:
    """Sample states per year and crop, with weights, for plotting adoption against intensity."""
    points = panel.where(_PLOTTABLE_FILTER).select(*KEY_COLUMNS, "ht_pct", INTENSITY)
    sample = stratified_sample(points, ["year", "crop"], "state", sample_size, seed)
    return sample.select(*points.columns, "weight")


def compute_quantile_bands(panel: DataFrame) -> DataFrame:
    """Compute approximate quantiles of pesticide intensity and yield across states."""
    levels = ", ".join(map(str, QUANTILES.values()))
    quantiles_sql = f"percentile_approx(value, array({levels}), {QUANTILE_ACCURACY})"
    return (
        panel.unpivot(["year", "crop"], [INTENSITY, YIELD], "measure", "value")
        .where("value IS NOT NULL")
        .groupBy("year", "crop", "measure")
        .agg(*agg_exprs(n="count(*)", bands=quantiles_sql))
        .selectExpr(
            "*", *[f"bands[{index}] AS {name}" for index, name in enumerate(QUANTILES)]
        )
        .drop("bands")
    )


def compute_balanced_means(panel: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compute yearly means over the balanced panel: the series observed in every study year."""
    return (
        panel.where(scope.covers_year)
        .selectExpr("*", "count(*) OVER (PARTITION BY state, crop) AS n_years")
        .where(F.col("n_years") == len(scope.years))
        .groupBy("year", "crop")
        .agg(F.count("*").alias("n_states"), *mean_exprs(TREND_MEASURES))
    )


def compute_area_weighted_means(panel: DataFrame) -> DataFrame:
    """Compute production and area-weighted yield and pesticide intensity per year and crop."""
    production = f"sum(acres_harvested * {YIELD})"
    pesticide_filter = "FILTER (WHERE pesticide_kg_total IS NOT NULL AND hectares > 0)"
    aggregations = {
        "hectares": "sum(hectares)",
        "production_bu": production,
        YIELD: f"try_divide({production}, sum(acres_harvested))",
        INTENSITY: f"sum(pesticide_kg_total) {pesticide_filter} / sum(hectares) {pesticide_filter}",
    }
    return panel.groupBy("year", "crop").agg(*agg_exprs(**aggregations))


def roll_up_districts(
    panel: DataFrame, areas: DataFrame, states: DataFrame
) -> DataFrame:
    """Roll up district acreage and production to state, farm region and national level.

    State-level rows are excluded because they are not sums of their districts. A district name
    registered more than once is deduplicated to the lowest `state_id`.
    """
    districts = (
        areas.where("area_kind = 'district'")
        .join(states, "state_id", "left_semi")
        .groupBy(F.col("area_name").alias("state"))
        .agg(F.min("state_id").alias("state_id"))
    )
    state_totals = (
        panel.join(districts, "state")
        .groupBy("state_id", "year", "crop")
        .agg(
            *agg_exprs(
                n="count(*)",
                acres="sum(acres_harvested)",
                bushels=f"sum(acres_harvested * {YIELD})",
            )
        )
    )
    levels_sql = "stack(3, 'state', state_name, 'region', farm_region, 'all', 'all') AS (level, name)"
    return (
        state_totals.join(states, "state_id")
        .selectExpr("*", levels_sql)
        .groupBy("level", "name", "year", "crop")
        .agg(
            *agg_exprs(
                n_districts="sum(n)",
                acres_harvested="sum(acres)",
                production_bu="sum(bushels)",
                **{YIELD: "try_divide(sum(bushels), sum(acres))"},
            )
        )
    )


def decompose_intensity_change(panel: DataFrame) -> DataFrame:
    """Decompose yearly change in area-weighted intensity into within-state and area-shift effects.

    Weighting each year's intensity by each year's area gives four means, and both effects are
    differences of these. A single aggregation is therefore enough, with no weights to join back.
    """
    year_pairs = (
        panel.where(f"hectares > 0 AND {INTENSITY} IS NOT NULL")
        .selectExpr(
            "year",
            "crop",
            f"{lag_years_sql('hectares', 1)} AS area0",
            f"{lag_years_sql(INTENSITY, 1)} AS use0",
            "hectares AS area1",
            f"{INTENSITY} AS use1",
        )
        .where("area0 IS NOT NULL")
    )
    mean_sql = "(sum(use{use} * area{area}) / sum(area{area}))".format
    total_change = f"{mean_sql(use=1, area=1)} - {mean_sql(use=0, area=0)}"
    cross_difference = f"({mean_sql(use=1, area=0)} - {mean_sql(use=0, area=1)})"
    return year_pairs.groupBy("year", "crop").agg(
        *agg_exprs(
            n_states="count(*)",
            previous_kg_per_ha=mean_sql(use=0, area=0),
            current_kg_per_ha=mean_sql(use=1, area=1),
            within_change=f"({total_change} + {cross_difference}) / 2",
            shift_change=f"({total_change} - {cross_difference}) / 2",
        )
    )
