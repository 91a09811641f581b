"""Two-way fixed effects models (state and year) and logistic adoption curves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.columns import agg_exprs
from furrow.operators.correlation import filter_complete_points
from furrow.operators.curves import fit_logistic_curves
from furrow.operators.fixed_effects import TwoWayModel
from furrow.plans.relations import (
    RELATIONS,
    Relation,
    join_results_to_labels,
    create_pair_labels,
    relation_points,
)
from furrow.study import (
    CROPS,
    DEFAULT_SCOPE,
    INTENSITY,
    KEY_COLUMNS,
    SERIES_KEY,
    TRAITS,
    YIELD,
    Scope,
)

# Minimum RMS of adoption, net of state and year effects, for its coefficient to be identifiable.
MIN_RESIDUAL_ADOPTION = 1e-3
JACKKNIFE_GROUPS = 20
LEAD_YEARS = 3
_FULL_SAMPLE_REPLICATE = -1
# Sentinel adoption year for areas with no observed adoption.
_UNKNOWN_YEAR = 9999


def compute_expected_yields(
    panel: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each row's yield and its least-squares fit from state and year fixed effects."""
    model = TwoWayModel("state", "year", scope.years, [YIELD])
    fitted = model.fit(
        panel.where(scope.covers_year).select(*KEY_COLUMNS, YIELD), ["crop"]
    )
    return fitted.withColumnRenamed(f"{YIELD}_fit", "expected_yield")


def adoption_fixed_effects(
    panel: DataFrame, local_adoption: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Regress intensity and yield on local herbicide-tolerant adoption with two-way fixed effects.

    By the Frisch-Waugh-Lovell theorem, the coefficient is the slope of the outcome residuals on the
    adoption residuals.
    """
    relations = [
        Relation(crop, "local_pct", y) for crop in CROPS for y in (INTENSITY, YIELD)
    ]
    joined = panel.where(scope.covers_year).join(
        local_adoption.selectExpr(*KEY_COLUMNS, "ht_pct AS local_pct"), KEY_COLUMNS
    )
    points = filter_complete_points(
        relation_points(joined, "state", "year", relations=relations)
    )
    is_first_year = "year = min(year) OVER (PARTITION BY pair, state) AS is_first"
    model = TwoWayModel("state", "year", scope.years, ["x_value", "y_value"])
    slopes = (
        model.fit(points.selectExpr("*", is_first_year), ["pair"])
        .selectExpr("*", "x_value - x_value_fit AS dx", "y_value - y_value_fit AS dy")
        .groupBy("pair")
        .agg(
            *agg_exprs(
                n="count(*)",
                n_states="count_if(is_first)",
                coefficient=f"IF(sqrt(avg(dx * dx)) >= {MIN_RESIDUAL_ADOPTION}, "
                "sum(dx * dy) / sum(dx * dx), NULL)",
            )
        )
    )
    report = join_results_to_labels(
        create_pair_labels(panel.sparkSession, relations), slopes
    )
    return report.select("crop", "y", "n", "n_states", "coefficient")


def adoption_causal_effect(
    panel: DataFrame,
    local_adoption: DataFrame,
    areas: DataFrame,
    adoption_pct: float = 50.0,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Estimate counterfactual outcomes without trait adoption, and the treatment effect.

    A registered area adopts in the first year in which its own rate reaches `adoption_pct`. State
    and year effects are fitted only to years known to precede adoption, and then predict the
    adopters' outcomes. This is the imputation estimator of Borusyak, Jaravel and Spiess (2024),
    which never uses an early adopter as the control for a late one. It assumes parallel trends
    between early and late adopters.

    An area that stops reporting, or crosses the threshold during a reporting gap, is a control up
    to its last report below the threshold and is excluded afterwards. Areas first observed above
    the threshold are excluded entirely, as are years in which all areas have adopted.

    Returns one row per relation and `years_since_adoption`. Each relation also has a row with null
    `years_since_adoption` that pools all post-adoption years; its `n` is 0 if no comparison is
    possible. The three years before adoption are predicted by a second fit that holds them out: a
    nonzero `effect` there is evidence against parallel trends. `std_error` comes from a
    delete-a-group jackknife over 20 groups of areas.
    """
    registered = local_adoption.join(
        areas.selectExpr("area_name AS state"), "state", "left_semi"
    )
    joined = panel.where(scope.covers_year).join(
        _find_adoption_years(registered, adoption_pct), SERIES_KEY
    )
    relations = [
        Relation(crop, _years_since_adoption_sql(x), y) for crop, x, y in RELATIONS
    ]
    points = filter_complete_points(
        relation_points(joined, "state", "year", relations=relations)
    ).selectExpr(
        "pair",
        "state",
        "year",
        "int(x_value) AS since",
        "y_value AS outcome",
        "explode(array(false, true)) AS for_leads",
    )
    model = TwoWayModel("state", "year", scope.years, ["outcome"])
    replicates = (
        model.summarize(
            points, ["pair", "for_leads"], f"since < IF(for_leads, -{LEAD_YEARS}, 0)"
        )
        .selectExpr(
            "*",
            f"explode(sequence({_FULL_SAMPLE_REPLICATE}, {JACKKNIFE_GROUPS - 1})) AS left_out",
        )
        .where(f"left_out != pmod(xxhash64(state), {JACKKNIFE_GROUPS})")
    )
    predictions = model.predict(replicates, ["pair", "for_leads", "left_out"])
    effects = _compute_jackknife_effects(predictions.where("for_leads = (since < 0)"))

    labels = create_pair_labels(panel.sparkSession)
    estimate_columns = effects.columns[2:]
    padded = effects.unionByName(labels.select("pair"), allowMissingColumns=True)
    return (
        padded.groupBy("pair", "years_since_adoption")
        .agg(*agg_exprs(**{column: f"max({column})" for column in estimate_columns}))
        .fillna(0, ["n_areas", "n"])
        .join(F.broadcast(labels), "pair")
        .select("crop", "x", "y", "years_since_adoption", *estimate_columns)
    )


def _find_adoption_years(local_adoption: DataFrame, adoption_pct: float) -> DataFrame:
    """Find each series' first year reaching the threshold and last earlier report, per trait."""
    year_exprs = {}
    for rate_column in [f"{trait}_pct" for trait in TRAITS]:
        adoption_year = (
            f"min(IF({rate_column} >= {adoption_pct}, year, {_UNKNOWN_YEAR}))"
        )
        years_below = f"collect_list(IF({rate_column} < {adoption_pct}, year, NULL))"
        year_exprs[f"{rate_column}_reached"] = adoption_year
        year_exprs[f"{rate_column}_below"] = (
            f"array_max(filter({years_below}, seen -> seen < {adoption_year}))"
        )
    return local_adoption.groupBy(*SERIES_KEY).agg(*agg_exprs(**year_exprs))


def _years_since_adoption_sql(rate_column: str) -> str:
    """Build SQL for the years since adoption.

    The result is null if treatment status is unknown, and a large negative for control-only areas.
    """
    return (
        f"CASE WHEN {rate_column}_reached = {rate_column}_below + 1 THEN year - {rate_column}_reached "
        f"WHEN year <= {rate_column}_below THEN year - {_UNKNOWN_YEAR} END"
    )


def _compute_jackknife_effects(predictions: DataFrame) -> DataFrame:
    """Compute the full-sample estimates and the effect's jackknife standard error."""
    estimate_exprs = {
        "n_areas": f"count(DISTINCT IF(left_out = {_FULL_SAMPLE_REPLICATE}, state, NULL))",
        "n": "count(*)",
        "observed": "avg(outcome)",
        "without_adoption": "avg(outcome_fit)",
        "effect": "avg(outcome) - avg(outcome_fit)",
    }
    horizons = "IF(since < 0, array(since), array(since, NULL))"
    full_sample_filter, jackknife_filter = (
        f"FILTER (WHERE left_out {op} {_FULL_SAMPLE_REPLICATE})" for op in ("=", "!=")
    )
    std_error = f"sqrt({JACKKNIFE_GROUPS - 1} * var_pop(effect) {jackknife_filter})"
    return (
        predictions.where(f"since >= -{LEAD_YEARS} AND outcome_fit IS NOT NULL")
        .selectExpr("*", f"explode({horizons}) AS years_since_adoption")
        .groupBy("pair", "years_since_adoption", "left_out")
        .agg(*agg_exprs(**estimate_exprs))
        .groupBy("pair", "years_since_adoption")
        .agg(
            *agg_exprs(
                **{
                    column: f"max({column}) {full_sample_filter}"
                    for column in estimate_exprs
                },
                std_error=f"IF(count(*) {jackknife_filter} = {JACKKNIFE_GROUPS}, {std_error}, NULL)",
            )
        )
    )


def adoption_curves(local_adoption: DataFrame, min_years: int = 8) -> DataFrame:
    """Fit a logistic curve to each area's herbicide-tolerant adoption series."""
    curves = fit_logistic_curves(
        local_adoption,
        SERIES_KEY,
        "year",
        "ht_pct",
        ceiling=(0, 100),
        rate=(0, 2),
        midpoint=(1980, 2040),
        min_points=min_years,
    )
    return curves.toDF(
        *SERIES_KEY, "n_years", "ceiling_pct", "rate", "midpoint_year", "rmse"
    )
