"""Pesticide use by crop and compound."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.numbers import is_suppressed, parse_number
from furrow.functions.stats import CONSTANT_TOLERANCE, correlation_from_moments, varies
from furrow.operators.clustering import cluster_profiles
from furrow.operators.columns import agg_exprs, with_computed_columns
from furrow.operators.sampling import get_top_n_per_group
from furrow.operators.similarity import find_similar_sets
from furrow.plans import cleaning
from furrow.study import DEFAULT_SCOPE, KEY_COLUMNS, SERIES_KEY, Scope
from furrow.workspace import materialize

# Minimum number of compounds for a state's usage profile to be meaningful.
MIN_COMPOUNDS = 5
# 2^13 HyperLogLog registers give a standard error of about 1.2%.
SKETCH_PRECISION = 13
# Share changes within this tolerance are treated as rounding error.
CONSTANT_SHARE_TOLERANCE = 1e-9


def compound_use(pesticides: DataFrame) -> DataFrame:
    """Filter to rows with a positive amount and a non-null compound, and uppercase the compound."""
    usage_df = with_computed_columns(
        pesticides.where("pesticide_kg > 0"), name=F.upper("compound")
    )
    return (
        usage_df.where("name IS NOT NULL")
        .drop("compound")
        .withColumnRenamed("name", "compound")
    )


def _sum_kg_by_compound(usage_df: DataFrame, *keys: str) -> DataFrame:
    return usage_df.groupBy(*keys, "compound").agg(
        F.sum("pesticide_kg").alias("pesticide_kg")
    )


def compute_substitutions(pesticides: DataFrame) -> DataFrame:
    """Compute the usage share that shifted between compounds per crop, summed over states.

    Each state and crop is compared with the previous calendar year, if both years have usage. A
    compound's lost share is allocated to the compounds that gained, in proportion to their gains.
    `net_share` subtracts the reverse flow. Compound pairs are aggregated map-side, so only the
    totals are shuffled.
    """
    shares = (
        _sum_kg_by_compound(compound_use(pesticides), *KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(
            *agg_exprs(
                kg="map_from_entries(collect_list(struct(compound, pesticide_kg)))",
                total="sum(pesticide_kg)",
            )
        )
        .selectExpr(
            *KEY_COLUMNS,
            "transform_values(kg, (compound, amount) -> amount / total) AS now",
        )
    )
    window_sql = "OVER (PARTITION BY state, crop ORDER BY year)"
    changes_sql = "map_zip_with(before, now, (compound, old, new) -> zeroifnull(new) - zeroifnull(old))"
    flows = (
        shares.selectExpr(
            "*",
            f"lag(now) {window_sql} AS before",
            f"lag(year) {window_sql} AS last_year",
        )
        .where("last_year = year - 1")
        .selectExpr("crop", f"map_entries({changes_sql}) AS changes")
        .selectExpr(
            "*",
            f"filter(changes, change -> change.value > {CONSTANT_SHARE_TOLERANCE}) AS gainers",
        )
        .selectExpr(
            "*",
            "aggregate(gainers, 0D, (total, gainer) -> total + gainer.value) AS gains",
        )
        .selectExpr("crop", "gainers", "gains", "inline(changes) AS (loser, change)")
        .where(f"change < -{CONSTANT_SHARE_TOLERANCE}")
        .selectExpr(
            "crop",
            "loser",
            "-change / gains AS rate",
            "inline(gainers) AS (gainer, gain)",
        )
        .groupBy(
            "crop",
            F.col("loser").alias("from_compound"),
            F.col("gainer").alias("to_compound"),
        )
        .agg(*agg_exprs(n_comparisons="count(*)", share_moved="sum(rate * gain)"))
    )
    pair_sql = "from_compound, to_compound"
    gross_flow_sql = f"sum(share_moved) OVER (PARTITION BY crop, least({pair_sql}), greatest({pair_sql}))"
    return flows.selectExpr("*", f"2 * share_moved - {gross_flow_sql} AS net_share")


def compute_all_crop_totals(
    raw_df: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sum kilograms and count suppressed cells per year and state for every crop column."""
    unpivoted_df = cleaning.unpivot_pesticides(raw_df, scope, all_crops=True)
    return (
        with_computed_columns(unpivoted_df, kg=parse_number("value_raw"))
        .where(F.col("kg").isNotNull() | is_suppressed("value_raw"))
        .groupBy(*KEY_COLUMNS)
        .agg(
            *agg_exprs(
                pesticide_kg_total="sum(kg)",
                n_values="count(kg)",
                n_suppressed="count(*) - count(kg)",
            )
        )
    )


def get_top_compounds(pesticides: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` most used compounds per state and crop, with their share of total usage."""
    usage_df = _sum_kg_by_compound(compound_use(pesticides), *SERIES_KEY)
    totals = usage_df.groupBy(*SERIES_KEY).agg(F.sum("pesticide_kg").alias("total"))
    # Round so that totals differing only by floating-point summation order are tied.
    order = [F.round("pesticide_kg", 3).desc(), "compound"]
    return (
        get_top_n_per_group(usage_df, SERIES_KEY, order, n)
        .join(totals, SERIES_KEY)
        .withColumn("share", F.expr("pesticide_kg / total"))
        .select(*SERIES_KEY, "position", "compound", "pesticide_kg", "share")
    )


def compute_concentration(pesticides: DataFrame) -> DataFrame:
    """Compute the top compound's share and the Herfindahl index of all shares per key."""
    return (
        _sum_kg_by_compound(compound_use(pesticides), *KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(
            *agg_exprs(
                n_compounds="count(*)",
                top_share="max(pesticide_kg) / sum(pesticide_kg)",
                concentration="try_divide(sum(pow(pesticide_kg, 2)), pow(sum(pesticide_kg), 2))",
            )
        )
    )


def estimate_state_counts(pesticides: DataFrame) -> DataFrame:
    """Estimate distinct states per compound and crop, by year and overall (null `year`).

    The overall count merges the yearly HyperLogLog sketches, so rows are read and shuffled once.
    """
    yearly_sketches = (
        compound_use(pesticides)
        .groupBy("compound", "crop", "year")
        .agg(
            *agg_exprs(
                n="count(*)", sketch=f"hll_sketch_agg(state, {SKETCH_PRECISION})"
            )
        )
    )
    return (
        yearly_sketches.withColumn("year", F.expr("explode(array(year, NULL))"))
        .groupBy("compound", "crop", "year")
        .agg(
            *agg_exprs(
                n_rows="sum(n)", n_states="hll_sketch_estimate(hll_union_agg(sketch))"
            )
        )
    )


def compute_adoption_correlations(pesticides: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute each compound's mean dose and its correlation with herbicide-tolerant adoption.

    For panel rows with pesticide data, missing compounds count as a zero dose. These zeros are
    handled analytically rather than generated as rows. `panel` does not need any pesticide
    columns.
    """
    eligible_df = panel.where("hectares > 0 AND ht_pct IS NOT NULL")
    doses = materialize(
        _sum_kg_by_compound(
            pesticides.withColumn("compound", F.upper("compound")), *KEY_COLUMNS
        )
        .join(eligible_df, KEY_COLUMNS, "left")
        .selectExpr(
            *KEY_COLUMNS, "compound", "ht_pct", "pesticide_kg / hectares AS dose"
        )
    )
    crop_stats = (
        doses.select(*KEY_COLUMNS, "ht_pct")
        .distinct()
        .groupBy("crop")
        .agg(
            varies("ht_pct").alias("x_varies"),
            *agg_exprs(
                n="count(ht_pct)", x_mean="avg(ht_pct)", x_var="var_pop(ht_pct)"
            ),
        )
    )
    return _compute_zero_filled_correlations(
        _compute_dose_moments(doses).join(F.broadcast(crop_stats), "crop")
    )


def _compute_dose_moments(doses: DataFrame) -> DataFrame:
    """Compute dose moments per crop and compound, using only rows that report the compound."""
    return (
        doses.where("compound IS NOT NULL")
        .groupBy("crop", "compound")
        .agg(
            *agg_exprs(
                used="count(dose)",
                mean="avg(dose)",
                var="var_pop(dose)",
                low="min(dose)",
                high="max(dose)",
                x_where_used="avg(ht_pct)",
                cov="covar_pop(ht_pct, dose)",
            )
        )
    )


def _compute_zero_filled_correlations(moments: DataFrame) -> DataFrame:
    """Compute correlations over all `n` rows using the laws of total variance and covariance."""
    covariance = F.expr("share * (cov + mean * (x_where_used - x_mean))")
    variance = F.expr("share * (var + (1 - share) * mean * mean)")
    both_vary = F.expr(
        f"x_varies AND greatest(high, zero) - least(low, zero) > {CONSTANT_TOLERANCE}"
    )
    r = F.when(
        both_vary, correlation_from_moments(covariance, F.col("x_var"), variance)
    )
    return (
        moments.selectExpr(
            "*", "try_divide(used, n) AS share", "IF(used < n, 0D, NULL) AS zero"
        )
        .withColumn("r", r)
        .selectExpr(
            "crop", "compound", "n", "share * zeroifnull(mean) AS mean_kg_per_ha", "r"
        )
    )


def find_similar_compound_sets(
    pesticides: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Find all state pairs whose compound sets have a Jaccard similarity of at least `threshold`."""
    memberships = compound_use(pesticides).selectExpr(
        "state AS owner", "compound AS item"
    )
    return find_similar_sets(memberships, threshold, MIN_COMPOUNDS).selectExpr(
        "owner_a AS state_a",
        "owner_b AS state_b",
        "n_shared",
        "n_union",
        "n_shared / n_union AS similarity",
    )


def cluster_states_by_usage(pesticides: DataFrame, n_clusters: int = 6) -> DataFrame:
    """Cluster states with k-means on each compound's share of the state's total kilograms."""
    usage_df = _sum_kg_by_compound(compound_use(pesticides), "state")
    state_totals = usage_df.groupBy("state").agg(
        *agg_exprs(total="sum(pesticide_kg)", n="count(*)")
    )
    # Round away summation-order differences so identical profiles compare equal on every run.
    shares = usage_df.join(
        state_totals.where(f"n >= {MIN_COMPOUNDS}"), "state"
    ).selectExpr(
        "state AS owner",
        "compound AS feature",
        "round(pesticide_kg / total, 10) AS value",
    )
    return cluster_profiles(shares, n_clusters).toDF(
        "state", "n_compounds", "cluster", "distance"
    )
