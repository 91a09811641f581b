"""Data quality reports on raw value cleaning and on rows dropped or duplicated by joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.numbers import (
    is_suppressed,
    number_status,
    parse_number,
    parse_year,
)
from furrow.functions.text import clean_label, standard_name
from furrow.operators.columns import agg_exprs, with_computed_columns
from furrow.operators.fuzzy import find_nearest_names
from furrow.operators.keys import audit_keys, average_by_key, union_by_name
from furrow.plans import cleaning
from furrow.sources import layouts
from furrow.sources.layouts import Exports
from furrow.study import DEFAULT_SCOPE, EROSION, INTENSITY, KEY_COLUMNS, Scope
from furrow.workspace import materialize

JOINED_MEASURES = ["ht_pct", "ir_pct", EROSION, INTENSITY]


def _count_by(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("n_rows"))


def _union_raw_column(exports: Exports, column: str) -> DataFrame:
    """Union one raw column across all exports, with the export name as `source`."""
    return union_by_name(
        layouts.LAYOUT_BY_EXPORT[name]
        .bind(export)
        .selectExpr(f"'{name}' AS source", column)
        for name, export in exports.items()
    )


def profile_state_labels(exports: Exports) -> DataFrame:
    """Return each distinct raw state label with its standardized name and row count."""
    label_counts = _count_by(
        _union_raw_column(exports, "state_raw").dropna(), "state_raw"
    )
    standardized = with_computed_columns(label_counts, state=standard_name("state_raw"))
    return standardized.select("state_raw", "state", "n_rows")


def profile_raw_values(exports: Exports) -> DataFrame:
    """Return each distinct raw value with its parse status, parsed number and row count."""
    value_counts = _count_by(
        _union_raw_column(exports, "value_raw").dropna(), "value_raw"
    )
    raw_col = "value_raw"
    return value_counts.select(
        raw_col,
        number_status(raw_col).alias("status"),
        parse_number(raw_col).alias("number"),
        "n_rows",
    )


def profile_raw_years(exports: Exports, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return each export's distinct raw years with the parsed year and whether it is in scope."""
    year_counts = _count_by(
        _union_raw_column(exports, "year_raw"), "source", "year_raw"
    )
    in_range = F.coalesce(scope.covers_year, F.lit(False)).alias("in_range")
    return year_counts.withColumn("year", parse_year("year_raw")).select(
        "source", "year_raw", "year", in_range, "n_rows"
    )


def profile_adoption_labels(export: DataFrame) -> DataFrame:
    """Return each distinct adoption table title and attribute with its mapped crop and trait."""
    label_counts = (
        layouts.ADOPTION_LAYOUT.bind(export)
        .groupBy("table_title", "attribute_raw")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(cleaning.is_national("state_raw").cast("long")).alias("n_national"),
        )
    )
    return cleaning.with_crop_and_trait(label_counts).select(
        "table_title", "attribute_raw", "crop", "trait", "n_rows", "n_national"
    )


def find_dropped_survey_rows(exports: Exports) -> DataFrame:
    """Return the raw survey rows dropped by cleaning, each with the first applicable reason."""
    surveys = cleaning.union_surveys(exports)
    if "load_time" not in surveys.columns:
        surveys = surveys.selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS load_time")
    reason = (
        F.when(parse_year("year_raw").isNull(), "bad_year")
        .when(clean_label("state_raw").isNull(), "no_state")
        .when(parse_number("value_raw").isNotNull(), None)
        .when(is_suppressed("value_raw"), "suppressed")
        .otherwise("bad_value")
    )
    return (
        with_computed_columns(surveys, reason=reason)
        .where("reason IS NOT NULL")
        .select("source", "year_raw", "state_raw", "value_raw", "load_time", "reason")
    )


def compute_erosion_funnel(
    export: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the input rows and dropped rows at each erosion filter step."""
    rules = {"state": F.col("allowed"), **cleaning.build_erosion_filters(scope)}
    outcomes = [*rules, "kept"]
    failures = [
        F.when(rule, None).otherwise(step)
        for step, rule in enumerate(rules.values(), 1)
    ]
    df = cleaning.with_allowed_flag(
        cleaning.parse_erosion_fields(export), scope.erosion_areas
    )
    df = with_computed_columns(
        df, last_step=F.coalesce(*failures, F.lit(len(outcomes)))
    )
    steps_sql = ", ".join(
        f"struct({step} AS step, '{outcome}' AS outcome, count_if(last_step = {step}) AS n_rows, "
        f"count_if(last_step >= {step}) AS n_reaching)"
        for step, outcome in enumerate(outcomes, 1)
    )
    return df.selectExpr(f"array({steps_sql}) AS steps").selectExpr("inline(steps)")


def summarize_survey_keys(estimates: DataFrame) -> DataFrame:
    """Compute the count, minimum and maximum of the area and yield estimates for each key."""
    acres_sql, yield_sql = (
        f"IF(metric = '{metric}', estimate, NULL)" for metric in ("area", "yield")
    )
    return estimates.groupBy(*KEY_COLUMNS).agg(
        *agg_exprs(
            area_rows=f"count({acres_sql})",
            yield_rows=f"count({yield_sql})",
            min_acres=f"min({acres_sql})",
            max_acres=f"max({acres_sql})",
            min_yield=f"min({yield_sql})",
            max_yield=f"max({yield_sql})",
        )
    )


def find_unmatched_survey_keys(estimates: DataFrame) -> DataFrame:
    """Return the keys dropped from the panel because they have only area or only yield."""
    return (
        summarize_survey_keys(estimates)
        .where("area_rows = 0 OR yield_rows = 0")
        .selectExpr(
            *KEY_COLUMNS,
            "IF(area_rows = 0, 'area', 'yield') AS missing_side",
            "area_rows + yield_rows AS n_rows",
        )
    )


def find_duplicate_keys(estimates: DataFrame, erosion: DataFrame) -> DataFrame:
    """Find duplicate panel keys and the sources of the join fan-out, using only row counts."""
    erosion_counts = erosion.groupBy("year", "state").agg(
        F.count("*").alias("erosion_rows")
    )
    return (
        summarize_survey_keys(estimates)
        .join(erosion_counts, ["year", "state"], "left")
        .selectExpr(
            *KEY_COLUMNS,
            "area_rows",
            "yield_rows",
            "zeroifnull(erosion_rows) AS erosion_rows",
            "area_rows * yield_rows * coalesce(erosion_rows, 1) AS panel_rows",
            "min_acres",
            "max_acres",
            "min_yield",
            "max_yield",
        )
        .where("panel_rows > 1")
    )


def audit_panel(panel: DataFrame) -> DataFrame:
    """Return a one-row audit of shape, null keys and duplicates, before and after deduplication."""
    # Deduplication leaves one row per group counted by the audit, so a single pass covers both.
    return audit_keys(panel, KEY_COLUMNS).selectExpr(
        "*",
        "n_rows - duplicate_rows AS collapsed_rows",
        f"{len(average_by_key(panel, KEY_COLUMNS).columns)} AS collapsed_columns",
        "0L AS collapsed_duplicate_rows",
    )


def compute_coverage(panel: DataFrame) -> DataFrame:
    """Compute each joined measure's non-null coverage per year and crop, by keys and hectares."""
    return (
        panel.unpivot(["year", "crop", "hectares"], JOINED_MEASURES, "measure", "value")
        .groupBy("year", "crop", "measure")
        .agg(
            *agg_exprs(
                n_keys="count(*)",
                n_present="count(value)",
                hectare_share="try_divide(sum(nvl2(value, hectares, 0)), sum(hectares))",
            )
        )
    )


def reconcile_pesticide_totals(
    pesticides: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Sum the kilograms per year and crop that are in the panel, unmatched or questionable."""
    amounts = pesticides.selectExpr(
        *KEY_COLUMNS,
        "pesticide_kg",
        "IF(lower(units) = 'kg', 0, pesticide_kg) AS other_units",
        "nvl2(compound, 0, pesticide_kg) AS no_compound",
    )
    totals_by_key = (
        union_by_name([amounts, estimates.select(*KEY_COLUMNS, "metric")])
        .groupBy(*KEY_COLUMNS)
        .agg(
            *agg_exprs(
                kg="sum(pesticide_kg)",
                other_units="sum(other_units)",
                no_compound="sum(no_compound)",
                in_panel="bool_or(metric = 'area') AND bool_or(metric = 'yield')",
            )
        )
    )
    return (
        totals_by_key.where("kg IS NOT NULL")
        .groupBy("year", "crop")
        .agg(
            *agg_exprs(
                kg_total="sum(kg)",
                kg_in_panel="sum(IF(in_panel, kg, 0))",
                kg_unmatched="sum(IF(in_panel, 0, kg))",
                kg_other_units="sum(other_units)",
                kg_no_compound="sum(no_compound)",
            )
        )
    )


def find_unregistered_labels(exports: Exports, areas: DataFrame) -> DataFrame:
    """Find standardized names missing from `areas`, with the best match within edit distance 2."""
    names = areas.selectExpr("area_name AS name")
    labels = (
        profile_state_labels(exports)
        .where("state IS NOT NULL")
        .withColumnRenamed("state", "label")
    )
    unmatched = materialize(
        labels.groupBy("label")
        .agg(F.sum("n_rows").alias("n_rows"))
        .join(names, F.col("label") == F.col("name"), "left_anti")
    )
    return unmatched.join(
        find_nearest_names(unmatched, names), "label", "left"
    ).selectExpr("label AS state", "n_rows", "name AS suggested_name", "distance")
