"""Read delimited exports of unknown dialect, of any size and with any number of part files.

One distributed pass detects each file's dialect and header. Spark's CSV reader then loads all
records, with one scan per distinct dialect. For many small files with differing headers, use
`small_files` instead.
"""

from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from furrow import filesystem
from furrow.functions import delimited
from furrow.operators.columns import select_by_position, with_computed_columns
from furrow.operators.keys import union_by_name
from furrow.sources.small_files import with_header
from furrow.workspace import materialize

# Matches a blank line in any supported encoding: only a BOM, carriage returns or NUL bytes.
_BLANK_LINE_PATTERN = r"\A(?:\xEF\xBB\xBF|\xFF\xFE|\xFE\xFF)?[\r\x00]*\z"
_MAX_BLANK_LINE_BYTES = 5

# Lines are split on byte 0x0A. In UTF-16, that is a line feed only if the paired byte is zero.
_ENCODING_CASE_TEMPLATE = (
    "CASE encoding WHEN 'UTF-16LE' THEN {} WHEN 'UTF-16BE' THEN {} ELSE {} END"
)
_LINE_FEED_SQL = _ENCODING_CASE_TEMPLATE.format("X'0A00'", "X'000A'", "X'0A'")
_IS_LINE_BOUNDARY_SQL = _ENCODING_CASE_TEMPLATE.format(
    "startswith(line, X'00')", "endswith(line, X'00')", "true"
)
_HAS_SPLIT_CHARACTERS_SQL = _ENCODING_CASE_TEMPLATE.format(
    "nonzero_starts > 1", "NOT endswith(top.line, X'00')", "false"
)


class Dialect(NamedTuple):
    """CSV format properties that files must share to be read in a single scan."""

    encoding: str
    delimiter: str
    header: tuple[str, ...]
    # Whether blank lines precede the header.
    late_header: bool
    # UTF-16 and multiline fields make a file non-splittable for the CSV reader.
    needs_one_task: bool


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Read a delimited file or folder with headers as untrimmed strings; missing values become null.

    Records end with LF or CRLF, which may be mixed within a file. Part files may differ in encoding,
    delimiter and columns, and are unioned by exact header name. A carriage return at the very end
    of a record is treated as part of the line ending, even if it is quoted.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"there is no file or folder {path}")
    paths_by_dialect = _group_paths_by_dialect(detect_dialects(spark, path), path)
    if not paths_by_dialect:
        return spark.range(0).select()

    # Alias columns by their position in the combined header; restore the names after the union.
    column_names = dict.fromkeys(
        name for dialect in paths_by_dialect for name in dialect.header
    )
    aliases = {name: f"c{index}" for index, name in enumerate(column_names)}
    dfs = []
    for dialect, paths in paths_by_dialect.items():
        positions = {
            aliases[name]: dialect.header.index(name) for name in dialect.header
        }
        dfs.append(select_by_position(_scan(spark, dialect, paths), positions))
    return union_by_name(dfs).toDF(*column_names)


def detect_dialects(spark: SparkSession, path: str) -> DataFrame:
    """Return one row of `Dialect` fields for each `file` at `path` that has a header.

    Without a BOM, a NUL byte in the header line indicates UTF-16. Spark silently replaces
    undecodable bytes, so every line is validated to distinguish UTF-8 from Latin-1.
    """
    lines_df = _read_raw_lines(spark, path)
    stats_df = lines_df.groupBy("file").agg(
        F.expr("min_by(struct(line, filled), place) AS first_line"),
        F.expr("min_by(struct(line, open), IF(filled, place, NULL)) AS top"),
        F.expr("bool_or(open) AS any_open"),
        F.expr("count_if(NOT startswith(line, X'00')) AS nonzero_starts"),
        # Including collect_set makes Spark use hash aggregation instead of sorting the lines.
        F.expr("NOT array_contains(collect_set(valid), false) AS all_valid"),
    )
    fallback_encoding = delimited.infer_encoding_without_bom(
        delimited.has_zero_byte("top.line"), F.col("all_valid")
    )
    encoding = F.coalesce(
        delimited.detect_bom_encoding("first_line.line"), fallback_encoding
    )
    files_df = materialize(
        stats_df.where("top IS NOT NULL").withColumn("encoding", encoding)
    )

    header_sql = "IF(first_line.filled, top.line, first_line.line || X'0A' || top.line)"
    ambiguous_df = files_df.where(f"top.open OR {_HAS_SPLIT_CHARACTERS_SQL}")
    if not ambiguous_df.isEmpty():
        files_df = files_df.join(
            _extend_header_bytes(lines_df, ambiguous_df), "file", "left"
        )
        header_sql = f"coalesce(head, {header_sql})"
    # A UTF-16BE line retains the first byte of its line feed, unless the file ends without one.
    suffix_sql = (
        f"IF(encoding = 'UTF-16BE' AND length({header_sql}) % 2 = 1, X'0A', X'')"
    )
    headers_df = with_header(
        with_computed_columns(
            files_df,
            file_bytes=F.expr(f"{header_sql} || {suffix_sql} || {_LINE_FEED_SQL}"),
        )
    )
    return headers_df.selectExpr(
        "file",
        "encoding",
        "delimiter",
        "header",
        "NOT first_line.filled AS late_header",
        "any_open OR encoding LIKE 'UTF-16%' AS needs_one_task",
    )


def _read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines, flagged as `filled` (non-blank), `valid` (UTF-8) and `open` (odd quote count)."""
    byte_length = F.octet_length("value")
    latin1_text = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    return spark.read.text(filesystem.escape_glob(path), lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.col("value").cast("binary").alias("line"),
        (
            (byte_length > _MAX_BLANK_LINE_BYTES)
            | ~latin1_text.rlike(_BLANK_LINE_PATTERN)
        ).alias("filled"),
        F.is_valid_utf8("value").alias("valid"),
        ((byte_length - F.octet_length(F.replace("value", F.lit('"')))) % 2 == 1).alias(
            "open"
        ),
    )


def _extend_header_bytes(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Concatenate each file's leading lines into `head`, for headers that may span a 0x0A byte."""
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sorted_lines_sql = (
        "sort_array(collect_list(struct(place, string(line) AS line))).line"
    )
    return (
        lines_df.where("place.file_block_start = 0")
        .join(files_df.select("file", "encoding"), "file")
        .withColumn("quotes", F.count_if("open").over(preceding_window))
        .withColumn(
            "real_lines",
            F.count_if(F.expr(f"filled AND {_IS_LINE_BOUNDARY_SQL}")).over(
                preceding_window
            ),
        )
        .where("real_lines < 2 OR quotes = 1")
        .groupBy("file")
        .agg(F.expr(rf"binary(array_join({sorted_lines_sql}, '\n')) AS head"))
    )


def _group_paths_by_dialect(files_df: DataFrame, path: str) -> dict[Dialect, list[str]]:
    """Map each dialect to its input paths. Files are listed individually only if dialects differ."""
    grouped = files_df.groupBy(*Dialect._fields)
    dialect_paths = [(row, [path]) for row in grouped.count().collect()]
    if len(dialect_paths) > 1:
        dialect_rows = grouped.agg(F.collect_list("file")).collect()
        dialect_paths = [(row, sorted(map(unquote, row[-1]))) for row in dialect_rows]
    return {
        Dialect(*row[:-1])._replace(header=tuple(row.header)): paths
        for row, paths in sorted(dialect_paths, key=lambda group: group[1])
    }


def _scan(spark: SparkSession, dialect: Dialect, paths: list[str]) -> DataFrame:
    """Read files that share a dialect, returning the columns in header order."""
    header = dialect.header
    aliases = [f"_{position}" for position in range(len(header))]
    # Spark warns if the schema differs from the header, but rejects duplicates like `Year` and `year`.
    field_names = (
        header if len({name.lower() for name in header}) == len(header) else aliases
    )
    raw_df = spark.read.csv(
        [filesystem.escape_glob(path) for path in paths],
        StructType([StructField(name, StringType()) for name in field_names]),
        header=True,
        sep=dialect.delimiter,
        encoding=dialect.encoding,
        escape='"',
        # By default, the reader assumes a single line ending style for the whole file.
        lineSep="\n",
        multiLine=dialect.needs_one_task,
    )
    if (
        dialect.needs_one_task
        and len(raw_df.inputFiles()) < spark.sparkContext.defaultParallelism
    ):
        raw_df = raw_df.hint("rebalance")

    # Splitting on LF leaves the CR of a CRLF in the last field unless it is quoted, so strip it.
    not_null_sql = ", ".join(f"{column} IS NOT NULL" for column in reversed(aliases))
    last_non_null_index = F.expr(
        f"{len(aliases)} - array_position(array({not_null_sql}), true)"
    )
    records_df = with_computed_columns(
        raw_df.toDF(*aliases), last_filled=last_non_null_index
    )
    records_df = records_df.where(r"last_filled != 0 OR _0 != '\r'").selectExpr(
        *[
            rf"IF(last_filled = {index} AND endswith({column}, '\r'), "
            f"left({column}, length({column}) - 1), {column}) AS {column}"
            for index, column in enumerate(aliases)
        ]
    )
    if dialect.late_header:
        # The reader may have treated a blank line as the header, and the real header as data.
        records_df = records_df.where(
            F.array_join(F.array(*aliases), "\n", "") != "\n".join(header)
        )
    return records_df.select(*map(delimited.null_if_missing, aliases))
