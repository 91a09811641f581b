"""Read any number of small source files, each with its own dialect and column order.

A file table has the columns `file_id`, `folder`, `file_name` and `file_bytes`. All parsing runs as
column expressions on the executors, so contents and headers are never collected to the driver.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import filesystem
from furrow.functions import delimited
from furrow.functions.text import quote_literals
from furrow.operators.columns import create_literal_df, with_computed_columns
from furrow.sources.layouts import Layout
from furrow.sources.parquet import find_table

FILE_TABLE = "export_files"


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of files `export_files.parquet`, or else all real files below `data_dir`.

    Hidden files are left out. An empty real file has no `modified_at`.
    """
    parquet_df = find_table(spark, data_dir, FILE_TABLE)
    if parquet_df is not None:
        return parquet_df
    binary_df = spark.read.load(
        filesystem.escape_glob(data_dir), "binaryFile", recursiveFileLookup=True
    )
    # Spark lists empty files in inputFiles() but returns no rows for them.
    placeholder_rows = [
        (unquote(uri).replace(":///", ":/", 1), b"") for uri in binary_df.inputFiles()
    ]
    empty_files_df = create_literal_df(
        spark, placeholder_rows, "path STRING, content BINARY"
    ).join(binary_df, "path", "anti")
    return binary_df.unionByName(empty_files_df, allowMissingColumns=True).selectExpr(
        "xxhash64(path) AS file_id",
        "regexp_replace(path, '/[^/]*$', '') AS folder",
        "substring_index(path, '/', -1) AS file_name",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS modified_at",
        "content AS file_bytes",
    )


def with_encoding(files_df: DataFrame) -> DataFrame:
    """Add each file's detected `encoding`."""
    return with_computed_columns(
        files_df, encoding=delimited.detect_encoding("file_bytes")
    )


def with_delimiter(files_df: DataFrame) -> DataFrame:
    """Add the decoded `text` and detected `delimiter`. Requires an `encoding` column."""
    files_df = with_computed_columns(
        files_df, text=delimited.decode_text("file_bytes", "encoding")
    )
    files_df = with_computed_columns(
        files_df, line=F.regexp_extract("text", r"[^\n]*+", 0)
    )
    return with_computed_columns(
        files_df, delimiter=delimited.detect_delimiter("line")
    ).drop("line")


def with_header(files_df: DataFrame) -> DataFrame:
    """Add `text`, `delimiter` and the `header` array. Requires an `encoding` column."""
    files_df = with_computed_columns(
        with_delimiter(files_df), first=delimited.first_record("text", "delimiter")
    )
    files_df = files_df.withColumn("names", delimited.split_cells("first", "delimiter"))
    header_sql = f"IF(first = '', array(), transform(names, name -> {delimited.unquote_sql('name')}))"
    return with_computed_columns(files_df, header=F.expr(header_sql)).drop(
        "first", "names"
    )


def count_data_records() -> Column:
    """Count the data records in each file. Assumes the first record is a header."""
    return F.size(delimited.split_records("text", "delimiter")) - 1


def explode_records(files_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode files into one row per record, with raw `cells` and `record_number` (0 for the header)."""
    exploded = F.posexplode(delimited.split_records("text", "delimiter"))
    records_df = files_df.select(
        *keep_columns, "delimiter", exploded.alias("record_number", "record")
    )
    cells_df = with_computed_columns(
        records_df, cells=delimited.split_cells("record", "delimiter")
    )
    return cells_df.drop("delimiter", "record")


def cell_at(index: str) -> Column:
    """Return the unquoted cell at zero-based `index`, or null if absent or a missing-value marker."""
    return delimited.null_if_missing(delimited.unquote_sql(f"get(cells, {index})"))


def read_columns(files_df: DataFrame, layout: Layout, *keep_columns: str) -> DataFrame:
    """Parse files into one row per data record. Files must have all of `layout`'s required columns.

    The result has `keep_columns`, the layout's columns under canonical names, and the raw `cells`.
    """
    index_exprs = {}
    for name, headers in layout.headers.items():
        candidates = [
            f"nullifzero(array_position(header, {quote_literals(header)}))"
            for header in headers
        ]
        index_exprs[f"{name}_at"] = F.expr(
            f"int(coalesce({', '.join(candidates)})) - 1"
        )
    records_df = explode_records(
        with_computed_columns(files_df, **index_exprs), *keep_columns, *index_exprs
    )
    value_exprs = [cell_at(f"{name}_at").alias(name) for name in layout.headers]
    return records_df.where("record_number > 0").select(
        *keep_columns, *value_exprs, "cells"
    )
