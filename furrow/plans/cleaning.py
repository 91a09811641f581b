"""Clean raw exports into typed tables using source-specific rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.numbers import parse_number, parse_year
from furrow.functions.text import (
    clean_label,
    contains_all,
    first_matching_label,
    quote_literals,
    standard_name,
)
from furrow.operators.columns import (
    agg_exprs,
    select_by_position,
    with_computed_columns,
)
from furrow.operators.joins import lookup_join
from furrow.operators.keys import union_by_name
from furrow.sources import layouts
from furrow.sources.layouts import Exports
from furrow.study import (
    DEFAULT_SCOPE,
    EROSION,
    HECTARES_PER_ACRE,
    KEY_COLUMNS,
    TRAITS,
    YIELD,
    Scope,
)

# Matches lowercase national-level labels: "all" or "total" alone, "united states" anywhere, or
# "us" or "u.s" as a whole word.
NATIONAL_PATTERN = r"(?U)\A\s*(?:all|total)\s*\z|united states|u(?<![\p{L}\p{N}_]u)\.?s(?![\p{L}\p{N}_])"


def with_year(df: DataFrame, scope: Scope | None) -> DataFrame:
    """Parse `year` and filter to the study period, or to non-null years if `scope` is None."""
    df = with_computed_columns(df, year=parse_year("year_raw"))
    return df.where(scope.covers_year if scope else "year IS NOT NULL")


def with_state(df: DataFrame) -> DataFrame:
    """Add the standardized `state` name and drop rows where it is null."""
    return with_computed_columns(df, state=standard_name("state_raw")).where(
        "state IS NOT NULL"
    )


def with_number(df: DataFrame, name: str) -> DataFrame:
    """Parse `value_raw` into the numeric column `name` and drop rows where it is null."""
    df = with_computed_columns(df, **{name: parse_number("value_raw")})
    return df.where(f"{name} IS NOT NULL")


def union_surveys(exports: Exports) -> DataFrame:
    """Union the raw surveys in `exports`, adding `source`, `crop` and `metric` columns."""
    return union_by_name(
        layouts.SURVEY_LAYOUT.bind(exports[name]).selectExpr(
            "*", f"'{name}' AS source", f"'{crop}' AS crop", f"'{metric}' AS metric"
        )
        for name, (crop, metric) in layouts.find_surveys(exports).items()
    )


def survey_figures(exports: Exports, scope: Scope | None = DEFAULT_SCOPE) -> DataFrame:
    """Return valid survey rows with `year`, `state`, `crop`, `metric` and a numeric `estimate`."""
    return with_state(with_number(with_year(union_surveys(exports), scope), "estimate"))


def standardize_survey(
    exports: Exports, metric: str, scope: Scope | None = None
) -> DataFrame:
    """All crops' 'area' or 'yield' figures, in acres and in hectares. Repeats all stay."""
    surveys = {
        name: exports[name]
        for name in layouts.get_survey_names_for_metric(metric, exports)
    }
    return to_panel_units(survey_figures(surveys, scope), metric)


def to_panel_units(survey_df: DataFrame, metric: str) -> DataFrame:
    """Convert one metric's survey estimates to the panel's units and column names."""
    factor = f"{HECTARES_PER_ACRE}D"
    exprs_by_metric = {
        "area": ["estimate AS acres_harvested", f"estimate * {factor} AS hectares"],
        "yield": [f"estimate AS {YIELD}", f"estimate / {factor} AS yield_bu_per_ha"],
    }
    return survey_df.where(F.col("metric") == metric).selectExpr(
        *KEY_COLUMNS, *exprs_by_metric[metric]
    )


def unpivot_pesticides(
    raw_df: DataFrame, scope: Scope = DEFAULT_SCOPE, all_crops: bool = False
) -> DataFrame:
    """Unpivot to one row per non-null crop cell, with `year`, `state`, `crop` and `value_raw`.

    A column is included if its trimmed, lowercased name is a crop in scope; with `all_crops`,
    every non-identifier column is. Other crop columns are not read, and labels are cleaned once
    per row, before the unpivot.
    """
    id_positions = layouts.PESTICIDE_LAYOUT.locate(raw_df)
    crop_columns = layouts.crop_columns(raw_df)
    if not all_crops:
        crop_columns = {pos: name.strip().lower() for pos, name in crop_columns.items()}
        crop_columns = {
            pos: crop
            for pos, crop in crop_columns.items()
            if crop in scope.crop_keywords
        }

    cell_positions = {f"cell_{pos}": pos for pos in crop_columns}
    any_not_null = " OR ".join(
        [f"{cell} IS NOT NULL" for cell in cell_positions] or ["false"]
    )
    wide_df = select_by_position(raw_df, id_positions | cell_positions).where(
        any_not_null
    )
    wide_df = with_state(with_year(wide_df, scope))
    return (
        wide_df.selectExpr(
            "*",
            f"posexplode(CAST(array({', '.join(cell_positions)}) AS ARRAY<STRING>)) AS (at, value_raw)",
        )
        .where("value_raw IS NOT NULL")
        .selectExpr(
            "*",
            f"CAST(array({quote_literals(*crop_columns.values())})[at] AS STRING) AS crop",
        )
        .drop("at", *cell_positions)
    )


def clean_pesticides(
    raw_df: DataFrame, scope: Scope = DEFAULT_SCOPE, keep: Sequence[str] = ()
) -> DataFrame:
    """Return kilograms by year, state, compound and crop, plus any raw columns in `keep`.

    Suppressed cells are dropped. Amounts are not converted, regardless of `units`.
    """
    return with_number(unpivot_pesticides(raw_df, scope), "pesticide_kg").select(
        "year",
        "state",
        clean_label("compound").alias("compound"),
        clean_label("units").alias("units"),
        "pesticide_kg",
        "crop",
        *keep,
    )


def is_national(label: str) -> Column:
    """Check whether the `label` column denotes the national level. Returns false for null."""
    return F.expr(
        f"lower(coalesce({label}, '')) RLIKE {quote_literals(NATIONAL_PATTERN)}"
    )


def with_crop_and_trait(df: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Add `crop` and `trait` to adoption rows by keyword matching, or null if nothing matches."""
    return with_computed_columns(
        df,
        crop=first_matching_label(scope.crop_keywords, "table_title", "attribute_raw"),
        trait=first_matching_label(scope.trait_keywords, "attribute_raw"),
    )


def get_national_adoption(raw_df: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return the national `ht_pct` and `ir_pct` per year and crop."""
    national_df = layouts.ADOPTION_LAYOUT.bind(raw_df).where(is_national("state_raw"))
    return _pivot_traits(_parse_trait_percentages(national_df, scope), ["year", "crop"])


def get_local_adoption(raw_df: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return `ht_pct` and `ir_pct` per year, state and crop, excluding national rows."""
    adoption_df = _parse_trait_percentages(layouts.ADOPTION_LAYOUT.bind(raw_df), scope)
    return _pivot_traits(
        with_state(adoption_df.where(~is_national("state_raw"))), KEY_COLUMNS
    )


def _parse_trait_percentages(df: DataFrame, scope: Scope) -> DataFrame:
    labeled_df = with_crop_and_trait(with_year(df, scope), scope)
    return with_number(
        labeled_df.where("crop IS NOT NULL AND trait IS NOT NULL"), "pct"
    )


def _pivot_traits(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot traits into columns, averaging duplicates.

    Conditional aggregation needs one shuffle, whereas `pivot` needs two.
    """
    trait_aggs = {
        f"{trait}_pct": f"avg(IF(trait = '{trait}', pct, NULL))" for trait in TRAITS
    }
    return df.groupBy(*keys).agg(*agg_exprs(**trait_aggs))


def parse_erosion_fields(raw_df: DataFrame) -> DataFrame:
    """Parse `year` and the rate for every erosion row, and add the trimmed area label as `state`.

    Unlike the other exports, label case is preserved and numbers containing commas are invalid.
    """
    return with_computed_columns(
        layouts.EROSION_LAYOUT.bind(raw_df).withColumn(
            "state", clean_label("area_raw")
        ),
        year=parse_year("year_raw"),
        **{EROSION: parse_number("estimate_raw", allow_commas=False)},
    )


def build_erosion_filters(scope: Scope) -> dict[str, Column]:
    """Build the named filters for `parse_erosion_fields` output, excluding the area allowlist."""
    keyword_filters = {
        name: contains_all(name, keywords)
        for name, keywords in scope.erosion_keywords.items()
    }
    return {
        "year": scope.covers_year,
        **keyword_filters,
        "estimate": F.col(EROSION).isNotNull(),
    }


def with_allowed_flag(df: DataFrame, areas: Sequence[str] | DataFrame) -> DataFrame:
    """Add an `allowed` flag that is true where `state` exactly matches one of `areas`."""
    if not isinstance(areas, DataFrame):
        return df.selectExpr(
            "*", f"state IN ({quote_literals(*areas) or 'NULL'}) AS allowed"
        )
    allowlist_df = areas.selectExpr("area_name AS state", "true AS allowed").distinct()
    return lookup_join(df, allowlist_df, ["state"], "left")


def clean_erosion(raw_df: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return the total sheet-and-rill erosion rate by year and allowed area, keeping duplicates."""
    df = parse_erosion_fields(raw_df)
    for condition in build_erosion_filters(scope).values():
        df = df.where(condition)
    columns = ["year", "state", EROSION]
    return (
        with_allowed_flag(df.select(columns), scope.erosion_areas)
        .where("allowed")
        .select(columns)
    )
