"""Join the cleaned sources into the panel, in full or collapsed to one row per key.

A key with A area rows, Y yield rows and E erosion rows has A * Y * max(E, 1) rows in the full
panel, and the collapsed panel holds their means.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators import joins
from furrow.operators.columns import agg_exprs, create_literal_df, mean_exprs
from furrow.operators.keys import get_first_rows, union_by_name
from furrow.operators.sampling import get_top_n_per_group
from furrow.plans import cleaning
from furrow.sources.layouts import (
    ADOPTION_RELEASE,
    EROSION_EXPORT,
    PESTICIDE_EXPORT,
    Exports,
)
from furrow.study import (
    DEFAULT_SCOPE,
    EROSION,
    HECTARES_PER_ACRE,
    INTENSITY,
    KEY_COLUMNS,
    KEY_SCHEMA,
    MEASURES,
    TRAITS,
    YIELD,
    Scope,
)

# Aggregate columns of `key_sums` and their SQL types.
SUM_COLUMN_TYPES = {
    **dict.fromkeys(["n_area", "n_nonzero", "n_yield", "n_reports"], "BIGINT"),
    **dict.fromkeys(["acres", "per_hectare", "bushels", "kg"], "DOUBLE"),
}


def acreage_yield(exports: Exports, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Join area and yield estimates many-to-many by key. The result determines the panel's keys."""
    metrics = "area", "yield"
    surveys = [
        cleaning.standardize_survey(exports, metric, scope) for metric in metrics
    ]
    # To detect hot keys, clean only the key columns of a sample.
    sampled = cleaning.union_surveys(
        {name: joins.sample_for_skew(df) for name, df in exports.items()}
    )
    sampled_keys = cleaning.with_state(cleaning.with_year(sampled, scope))
    samples = [sampled_keys.where(F.col("metric") == metric) for metric in metrics]
    return joins.salted_join(*surveys, KEY_COLUMNS, samples=samples)


def pesticide_totals(pesticides: DataFrame) -> DataFrame:
    """Sum the kilograms of all compounds per key."""
    return pesticides.groupBy(*KEY_COLUMNS).agg(
        F.sum("pesticide_kg").alias("pesticide_kg_total")
    )


def with_adopted_hectares(panel: DataFrame) -> DataFrame:
    """Add the estimated hectares under each trait, from `hectares` and its adoption percentage."""
    return panel.selectExpr(
        "*",
        *[
            f"hectares * ({trait}_pct / 100) AS {trait}_hectares_est"
            for trait in TRAITS
        ],
    )


def _with_adoption(panel: DataFrame, adoption: DataFrame) -> DataFrame:
    # Safe to broadcast: national adoption has one row per study year and crop at any data volume.
    return with_adopted_hectares(
        panel.join(F.broadcast(adoption), ["year", "crop"], "left")
    )


def join_stages(
    acreage: DataFrame, adoption: DataFrame, erosion: DataFrame, totals: DataFrame
) -> DataFrame:
    """Join the cleaned acreage, adoption and erosion with `pesticide_totals` into the full panel.

    Unmatched values are null, never zero.
    """
    joined = _with_adoption(
        joins.lookup_join(acreage.hint("merge"), totals, KEY_COLUMNS, "left"), adoption
    )
    join_keys = ["year", "state"]
    if joins.find_hot_keys(erosion, join_keys, joins.TILE_ROWS).isEmpty():
        joined = joined.join(erosion, join_keys, "left")
    else:
        joined = joins.salted_join(joined, erosion, join_keys, "left")
    joined = joined.withColumn(
        INTENSITY, F.try_divide("pesticide_kg_total", "hectares")
    )
    return joined.select(*KEY_COLUMNS, *MEASURES)


def full_panel(exports: Exports, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Build the full panel from the seven exports without persisting intermediate stages."""
    adoption = cleaning.get_national_adoption(exports[ADOPTION_RELEASE], scope)
    pesticides = cleaning.clean_pesticides(exports[PESTICIDE_EXPORT], scope)
    erosion = cleaning.clean_erosion(exports[EROSION_EXPORT], scope)
    totals = pesticide_totals(pesticides)
    return join_stages(acreage_yield(exports, scope), adoption, erosion, totals)


def preview(
    exports: Exports, limit: int = 5, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the full panel's first `limit` rows, sorted by all columns, without building the rest.

    These can only come from the first `limit` keys and, within a key, from each source's first
    `limit` rows in sort order. Only those rows are joined, and other years are not cleaned.
    """
    keys = collapse_estimates(cleaning.survey_figures(exports, scope)).select(
        *KEY_COLUMNS
    )
    first_keys = keys.orderBy(*KEY_COLUMNS).take(limit)
    keys = F.broadcast(create_literal_df(keys.sparkSession, first_keys, KEY_SCHEMA))
    if first_keys:
        scope = replace(
            scope, first_year=first_keys[0].year, last_year=first_keys[-1].year
        )

    def limit_per_key(df: DataFrame, join_keys: list[str]) -> DataFrame:
        matched = df.join(keys, join_keys, "left_semi")
        return get_top_n_per_group(matched, join_keys, df.columns, limit).drop(
            "position"
        )

    area, yields = (
        limit_per_key(cleaning.standardize_survey(exports, metric, scope), KEY_COLUMNS)
        for metric in ("area", "yield")
    )
    pesticides = cleaning.clean_pesticides(exports[PESTICIDE_EXPORT], scope)
    joined = join_stages(
        area.join(yields, KEY_COLUMNS),
        cleaning.get_national_adoption(exports[ADOPTION_RELEASE], scope),
        limit_per_key(
            cleaning.clean_erosion(exports[EROSION_EXPORT], scope), ["year", "state"]
        ),
        pesticide_totals(pesticides.join(keys, KEY_COLUMNS, "left_semi")),
    )
    return get_first_rows(joined, limit)


def key_sums(estimates: DataFrame, pesticides: DataFrame | None = None) -> DataFrame:
    """Compute the per-key aggregates in `SUM_COLUMN_TYPES`, from which collapsed rows are derived.

    The aggregates are additive across inputs. The sources are unioned and aggregated in a single
    shuffle, and map-side aggregation reduces a hot key to one row per task. Without `pesticides`,
    `kg` and `n_reports` are omitted.
    """
    facts = estimates.selectExpr(
        *KEY_COLUMNS,
        "IF(metric = 'area', estimate, NULL) AS acres",
        "IF(metric = 'yield', estimate, NULL) AS bushels",
    )
    sum_exprs = {
        "n_area": "count(acres)",
        "acres": "sum(acres)",
        "n_nonzero": "count_if(acres != 0)",
        "per_hectare": f"sum(try_divide(1, acres * {HECTARES_PER_ACRE}D))",
        "n_yield": "count(bushels)",
        "bushels": "sum(bushels)",
    }
    if pesticides is not None:
        facts = union_by_name([pesticides.select(*KEY_COLUMNS, "pesticide_kg"), facts])
        sum_exprs |= {"n_reports": "count(pesticide_kg)", "kg": "sum(pesticide_kg)"}
    return facts.groupBy(*KEY_COLUMNS).agg(*agg_exprs(**sum_exprs))


def collapse_sums(sums: DataFrame) -> DataFrame:
    """Convert `key_sums` output (one row per key) to collapsed rows, preserving extra columns.

    Within a key every area row appears equally often in the full panel, and so does every yield
    row. The mean over the pairs is therefore the mean over each side alone, and the mean of the
    ratios kg / ha is kg times the mean of 1 / ha.
    """
    measure_exprs = [
        "acres / n_area AS acres_harvested",
        f"acres / n_area * {HECTARES_PER_ACRE}D AS hectares",
        f"bushels / n_yield AS {YIELD}",
        f"bushels / n_yield / {HECTARES_PER_ACRE}D AS yield_bu_per_ha",
    ]
    if "kg" in sums.columns:
        intensity = f"kg * try_divide(per_hectare, n_nonzero) AS {INTENSITY}"
        measure_exprs += ["kg AS pesticide_kg_total", intensity]
    extra_columns = [
        column
        for column in sums.columns
        if column not in (*KEY_COLUMNS, *SUM_COLUMN_TYPES)
    ]
    return sums.where("n_area > 0 AND n_yield > 0").selectExpr(
        *KEY_COLUMNS, *measure_exprs, *extra_columns
    )


def has_panel_row_sql(predicate: str) -> str:
    """Build a SQL aggregate that checks whether a key belongs in the panel.

    The key's `key_sums` rows that match `predicate` must include both area and yield estimates.
    """
    return (
        f"bool_or({predicate} AND n_area > 0) AND bool_or({predicate} AND n_yield > 0)"
    )


def collapse_estimates(
    estimates: DataFrame, pesticides: DataFrame | None = None
) -> DataFrame:
    """Compute the collapsed area, yield and pesticide columns in one shuffle, without a join."""
    return collapse_sums(key_sums(estimates, pesticides))


def with_shared_measures(
    collapsed: DataFrame,
    adoption: DataFrame | None,
    erosion: DataFrame | None,
    scope: Scope,
) -> DataFrame:
    """Add national adoption and mean erosion, if provided, and put the columns in panel order."""
    if adoption is not None:
        collapsed = _with_adoption(collapsed, adoption)
    if erosion is not None:
        mean_erosion = erosion.groupBy("year", "state").agg(*mean_exprs([EROSION]))
        areas = scope.erosion_areas
        max_broadcast_areas = joins.MAX_BROADCAST_ROWS // len(scope.years)
        if not isinstance(areas, DataFrame) and len(areas) <= max_broadcast_areas:
            mean_erosion = F.broadcast(mean_erosion)
        collapsed = collapsed.join(mean_erosion, ["year", "state"], "left")
    columns = collapsed.columns
    return collapsed.select(
        *[c for c in dict.fromkeys([*KEY_COLUMNS, *MEASURES, *columns]) if c in columns]
    )


def collapsed_panel(exports: Exports, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return one row per key, equivalent to collapsing the full panel but without building it.

    `exports` must contain the four surveys. The pesticide export, the erosion export and one
    adoption release are optional, and each adds its columns.
    """
    pesticides = adoption = erosion = None
    if PESTICIDE_EXPORT in exports:
        pesticides = cleaning.clean_pesticides(exports[PESTICIDE_EXPORT], scope)
    if ADOPTION_RELEASE in exports:
        adoption = cleaning.get_national_adoption(exports[ADOPTION_RELEASE], scope)
    if EROSION_EXPORT in exports:
        erosion = cleaning.clean_erosion(exports[EROSION_EXPORT], scope)
    collapsed = collapse_estimates(cleaning.survey_figures(exports, scope), pesticides)
    return with_shared_measures(collapsed, adoption, erosion, scope)


def build_repaired_panel(
    exports: Exports, renames: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the collapsed panel after mapping each `state` in `renames` to its `suggested_name`.

    Survey and pesticide rows are remapped before matching, so an area row with a misspelt state
    can still match its yield row. `n_repaired` counts the rows remapped to a key, and
    `merged_labels` lists their original labels. `change_type` is 'recovered' for a key that is new
    to the panel, otherwise 'merged' or 'kept'.
    """
    pesticides = cleaning.clean_pesticides(exports[PESTICIDE_EXPORT], scope)
    sums = key_sums(cleaning.survey_figures(exports, scope), pesticides)
    is_renamed = "suggested_name IS NOT NULL"
    repaired = (
        joins.lookup_join(
            sums, renames.select("state", "suggested_name"), ["state"], "left"
        )
        .withColumns(
            {"label": F.col("state"), "state": F.coalesce("suggested_name", "state")}
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            *agg_exprs(
                **{column: f"sum({column})" for column in SUM_COLUMN_TYPES},
                n_repaired=f"sum(IF({is_renamed}, n_area + n_yield + n_reports, 0))",
                merged_labels=f"array_join(sort_array(collect_set(IF({is_renamed}, label, NULL))), '|')",
                change_type=f"CASE WHEN NOT ({has_panel_row_sql('suggested_name IS NULL')}) "
                f"THEN 'recovered' WHEN bool_or({is_renamed}) THEN 'merged' ELSE 'kept' END",
            )
        )
    )
    adoption = cleaning.get_national_adoption(exports[ADOPTION_RELEASE], scope)
    erosion = cleaning.clean_erosion(exports[EROSION_EXPORT], scope)
    return with_shared_measures(collapse_sums(repaired), adoption, erosion, scope)


def compute_local_adopted_area(
    panel: DataFrame, local_adoption: DataFrame
) -> DataFrame:
    """Estimate the hectares under each trait from local rates, falling back to national rates.

    `<trait>_source` records which rate was used.
    """
    local_rates = local_adoption.selectExpr(
        *KEY_COLUMNS, *[f"{trait}_pct AS own_{trait}" for trait in TRAITS]
    )
    rate_exprs = []
    for trait in TRAITS:
        rate_exprs += [
            f"coalesce(own_{trait}, {trait}_pct) AS {trait}_pct",
            f"nvl2(own_{trait}, 'local', nvl2({trait}_pct, 'national', 'none')) AS {trait}_source",
        ]
    adopted_area = with_adopted_hectares(
        panel.join(local_rates, KEY_COLUMNS, "left").selectExpr(
            *KEY_COLUMNS, "hectares", *rate_exprs
        )
    )
    suffixes = ("pct", "source", "hectares_est")
    return adopted_area.select(
        *KEY_COLUMNS,
        "hectares",
        *[f"{trait}_{suffix}" for trait in TRAITS for suffix in suffixes],
    )
