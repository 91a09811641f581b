"""Validate delivered files against their layouts and parse the valid ones into raw exports.

Parameters named `validated_files` take the output of `validate_files`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow import filesystem
from furrow.functions import delimited
from furrow.functions.text import normalize_label, quote_literals
from furrow.operators.columns import agg_exprs, with_computed_columns
from furrow.operators.joins import broadcast_if_small
from furrow.sources import layouts, small_files
from furrow.sources.layouts import FILE_NAMES, SURVEYS, Layout
from furrow.study import CROPS

VALIDATION_COLUMNS = ["file_id", "folder", "file_name", "kind", "status", "missing"]


def matches_layout(layout: Layout) -> Column:
    """Return a predicate matching `file_name` to this layout's exports. Supports pushdown."""
    if layout is layouts.ADOPTION_LAYOUT:
        return layouts.is_release()
    file_names = [
        FILE_NAMES[export]
        for export, export_layout in layouts.LAYOUT_BY_EXPORT.items()
        if export_layout is layout
    ]
    return F.expr(f"file_name IN ({quote_literals(*file_names)})")


def dialects(files: DataFrame) -> DataFrame:
    """Detect each file's size in bytes, byte order mark, encoding and delimiter."""
    return small_files.with_delimiter(small_files.with_encoding(files)).select(
        "file_id",
        F.length("file_bytes").cast("long").alias("n_bytes"),
        delimited.detect_bom_encoding("file_bytes").isNotNull().alias("has_bom"),
        "encoding",
        delimited.delimiter_name("delimiter").alias("delimiter"),
    )


def profile_file_columns(files: DataFrame) -> DataFrame:
    """Count the data records and missing values for each column of each file."""
    decoded = small_files.with_header(small_files.with_encoding(files))
    records = small_files.explode_records(decoded, "file_id", "header")
    is_data = F.col("record_number") > 0
    return (
        records.selectExpr(
            "file_id", "record_number", "cells", "posexplode(header) AS (at, name)"
        )
        .groupBy("file_id", "at", "name")
        .agg(
            F.count_if(is_data).alias("n_records"),
            F.count_if(is_data & small_files.cell_at("at").isNull()).alias("n_missing"),
        )
        .selectExpr(
            "file_id", "at + 1 AS position", "name AS header", "n_records", "n_missing"
        )
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Decode the files and add their `kind`, validation `status` and `missing` required headers."""
    files = small_files.with_header(small_files.with_encoding(files))
    kind_exprs = [
        F.when(matches_layout(layout), layout.kind) for layout in layouts.LAYOUTS
    ]
    files = with_computed_columns(files, kind=F.coalesce(*kind_exprs, F.lit("other")))
    header_checks = [
        f"WHEN '{layout.kind}' THEN {_missing_headers_sql(layout)}"
        for layout in layouts.LAYOUTS
    ]
    crop_headers = (
        f"array_except(header, array({quote_literals(*layouts.PESTICIDE_ID_HEADERS)}))"
    )
    return files.selectExpr(
        "*", f"CASE kind {' '.join(header_checks)} ELSE '' END AS missing"
    ).selectExpr(
        "*",
        f"""CASE
            WHEN kind = 'other' THEN 'ignored'
            WHEN missing != '' THEN 'missing_columns'
            WHEN kind = 'pesticide' AND size({crop_headers}) = 0 THEN 'no_crop_columns'
            ELSE 'ok'
        END AS status""",
    )


def _missing_headers_sql(layout: Layout) -> str:
    header_checks = [
        f"IF(arrays_overlap(header, array({quote_literals(*aliases)})), NULL, {quote_literals(aliases[0])})"
        for aliases in sorted(layout.headers.values())
    ]
    return f"concat_ws(',', {', '.join(header_checks)})"


def get_rejected_files(validated_files: DataFrame) -> DataFrame:
    """Return the files that failed validation, with reasons. Unrecognized files are ignored."""
    return validated_files.where("status NOT IN ('ok', 'ignored')").select(
        *VALIDATION_COLUMNS
    )


def write_partitioned_by_kind(validated_files: DataFrame, folder: str) -> DataFrame:
    """Write the recognized files to a new folder, partitioned by `kind`, and read them back.

    Deliveries mix all kinds, so without partitioning every reader of one kind would scan them all.
    """
    decoded = validated_files.select(*VALIDATION_COLUMNS, "delimiter", "header", "text")
    decoded.where("kind != 'other'").write.partitionBy("kind").parquet(folder)
    return validated_files.sparkSession.read.schema(decoded.schema).parquet(
        filesystem.escape_glob(folder)
    )


def select_releases(files: DataFrame) -> DataFrame:
    """Select each folder's adoption release by name only. `file_name` is null if there is none."""
    return files.groupBy("folder").agg(layouts.best_release().alias("file_name"))


def check_folder_readiness(files: DataFrame) -> DataFrame:
    """Report each folder's chosen release and how many of its seven inputs are absent or invalid."""
    inputs = (
        validate_files(files)
        .groupBy("folder", "file_name", "kind")
        .agg(F.expr("int(bool_or(status != 'ok')) AS invalid"))
    )
    has_fixed_name = "kind NOT IN ('adoption', 'other')"
    release_rank = f"IF(kind = 'adoption', (file_name = '{layouts.PREFERRED_RELEASE}', file_name), NULL)"
    present_count = f"count_if({has_fixed_name}) + int(bool_or(kind = 'adoption'))"
    invalid_count = f"count_if({has_fixed_name} AND invalid = 1) + zeroifnull(max_by(invalid, {release_rank}))"
    count_exprs = agg_exprs(
        n_absent=f"int({len(FILE_NAMES)} - ({present_count}))",
        n_invalid=f"int({invalid_count})",
    )
    return (
        inputs.groupBy("folder")
        .agg(layouts.best_release().alias("chosen_release"), *count_exprs)
        .selectExpr("*", "n_absent = 0 AND n_invalid = 0 AS ready")
    )


def folders_without_release(
    selected_releases: DataFrame, validated_files: DataFrame
) -> DataFrame:
    """Return folders from `select_releases` whose release is absent or invalid, with the reason."""
    adoption_files = filter_by_kind(validated_files, layouts.ADOPTION_LAYOUT)
    return (
        selected_releases.join(adoption_files, ["folder", "file_name"], "left")
        .selectExpr(
            "folder", "file_name", "coalesce(status, 'absent') AS status", "missing"
        )
        .where("status != 'ok'")
    )


def filter_by_kind(validated_files: DataFrame, layout: Layout) -> DataFrame:
    """Return the files of the layout's kind.

    The file name filter avoids decoding other files; the `kind` filter enables partition pruning.
    """
    return validated_files.where(matches_layout(layout)).where(
        f"kind = '{layout.kind}'"
    )


def _filter_valid_files(validated_files: DataFrame, layout: Layout) -> DataFrame:
    return filter_by_kind(validated_files, layout).where("status = 'ok'")


def read_adoption_records(
    selected_releases: DataFrame, validated_files: DataFrame
) -> DataFrame:
    """Read the releases from `select_releases`. Invalid ones are skipped, with no fallback."""
    layout = layouts.ADOPTION_LAYOUT
    join_keys = ["folder", "file_name"]
    releases = _filter_valid_files(validated_files, layout).join(
        broadcast_if_small(selected_releases), join_keys, "left_semi"
    )
    return small_files.read_columns(releases, layout, *join_keys).drop("cells")


def read_survey_records(validated_files: DataFrame) -> DataFrame:
    """Read the records of all valid survey files, deriving crop and metric from the file name."""
    layout = layouts.SURVEY_LAYOUT
    when_clauses = " ".join(
        f"WHEN '{FILE_NAMES[name]}' THEN struct('{crop}' AS crop, '{metric}' AS metric)"
        for name, (crop, metric) in SURVEYS.items()
    )
    tagged = _filter_valid_files(validated_files, layout).selectExpr(
        "*", f"inline(array(CASE file_name {when_clauses} END))"
    )
    return small_files.read_columns(tagged, layout, "file_id", "crop", "metric").drop(
        "cells"
    )


def read_erosion_records(validated_files: DataFrame) -> DataFrame:
    """Read the records of all valid erosion files."""
    layout = layouts.EROSION_LAYOUT
    return small_files.read_columns(
        _filter_valid_files(validated_files, layout), layout, "file_id"
    ).drop("cells")


def read_pesticide_records(validated_files: DataFrame) -> DataFrame:
    """Unpivot valid pesticide files to one row per non-null crop value. Crops may vary by file."""
    layout = layouts.PESTICIDE_LAYOUT
    crop_columns = F.expr(
        "filter(transform(header, (name, at) -> struct(name AS crop_raw, at AS at)), "
        f"column -> column.crop_raw NOT IN ({quote_literals(*layouts.PESTICIDE_ID_HEADERS)}))"
    )
    pesticide_files = with_computed_columns(
        _filter_valid_files(validated_files, layout), crop_columns=crop_columns
    )
    return (
        small_files.read_columns(pesticide_files, layout, "file_id", "crop_columns")
        .select("file_id", *layout.headers, "cells", F.inline("crop_columns"))
        .withColumn("value_raw", small_files.cell_at("at"))
        .where("value_raw IS NOT NULL")
        .drop("cells", "at")
    )


def combine_exports(validated_files: DataFrame) -> dict[str, DataFrame]:
    """Combine the valid files from all folders into the panel's seven inputs."""
    pesticides = with_computed_columns(
        read_pesticide_records(validated_files), crop=normalize_label("crop_raw")
    )
    amount_exprs = [f"IF(crop = '{crop}', value_raw, NULL) AS {crop}" for crop in CROPS]
    surveys = {
        name: read_survey_records(
            validated_files.where(F.col("file_name") == FILE_NAMES[name])
        )
        for name in SURVEYS
    }
    return {
        layouts.ADOPTION_RELEASE: read_adoption_records(
            select_releases(validated_files), validated_files
        ),
        layouts.PESTICIDE_EXPORT: pesticides.selectExpr(
            *layouts.PESTICIDE_LAYOUT.headers, *amount_exprs
        ),
        **surveys,
        layouts.EROSION_EXPORT: read_erosion_records(validated_files),
    }
