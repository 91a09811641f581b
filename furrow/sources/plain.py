"""Load and profile plain CSV tables written by other tools, with no schema or completion marker."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.numbers import parse_number
from furrow.functions.text import quote_literals
from furrow.operators.columns import create_literal_df
from furrow.sources.large_files import read_delimited

_PROFILE_SCHEMA = (
    "position INT, column_name STRING, inferred_type STRING, "
    "n_rows BIGINT, n_null BIGINT, total DOUBLE, n_labels BIGINT"
)
# Ordered from narrowest to widest. A column gets the widest type required by any of its values.
# Irregular floats, such as whitespace-padded values, need parsing rather than a plain cast.
_INTEGER, _FLOAT, _IRREGULAR_FLOAT, _STRING = range(4)
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
# Matches have too few digits to overflow, so they are known to be numeric without a cast.
_SHORT_DECIMAL_PATTERN = r"\A[+-]?\d{1,30}+\.\d++(?:[eE][+-]?\d{1,2})?\z"
_TYPE_NAMES = {"bigint": "integer", "double": "float", "string": "string"}


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Load a CSV file or folder of part files with headers, inferring the schema from all rows.

    Columns of 64-bit integers with no nulls become longs. Other columns with only numbers and nulls
    become doubles. The rest are strings, as are all columns of an empty table.
    """
    raw_df = read_delimited(spark, path)
    positional_df = raw_df.toDF(
        *[f"_{position}" for position in range(len(raw_df.columns))]
    )
    if not raw_df.columns:
        return raw_df

    type_exprs = [
        F.coalesce(F.max(_infer_cell_type(column)), F.lit(_STRING))
        for column in positional_df.columns
    ]
    inferred_types = positional_df.agg(*type_exprs).first()
    return positional_df.select(
        *map(_cast_column, positional_df.columns, inferred_types)
    ).toDF(*raw_df.columns)


def _infer_cell_type(column: str) -> Column:
    """Infer the narrowest type for each value. Cheap checks run first and resolve most values."""
    text = F.col(column)
    return (
        F.when(text.isNull(), _FLOAT)
        # A number cannot start with a letter or any other character in this range.
        .when(text.between(":", "~"), _STRING)
        .when(text.rlike(_SHORT_DECIMAL_PATTERN), _FLOAT)
        .when(
            text.rlike(_INTEGER_PATTERN) & text.try_cast("long").isNotNull(), _INTEGER
        )
        .when(parse_number(column, allow_commas=False).isNotNull(), _IRREGULAR_FLOAT)
        .otherwise(_STRING)
    )


def _cast_column(column: str, kind: int) -> Column:
    """Cast a column to its inferred type."""
    if kind == _IRREGULAR_FLOAT:
        return parse_number(column, allow_commas=False)
    return F.col(column).try_cast(
        {_INTEGER: "long", _FLOAT: "double", _STRING: "string"}[kind]
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per loaded column with its type, row and null counts, and sum or distinct count."""
    profile_exprs = []
    for position, (name, dtype) in enumerate(df.dtypes):
        column = f"_{position}"
        is_string = dtype == "string"
        sum_sql = "NULL" if is_string else f"sum(double({column}))"
        distinct_count_sql = f"count(DISTINCT {column})" if is_string else "NULL"
        profile_exprs.append(
            f"struct({position + 1}, {quote_literals(name, _TYPE_NAMES[dtype])}, count(*), "
            f"count(*) - count({column}), double({sum_sql}), bigint({distinct_count_sql}))"
        )
    if not profile_exprs:
        return create_literal_df(df.sparkSession, [], _PROFILE_SCHEMA)
    positional_df = df.toDF(*[f"_{position}" for position in range(len(profile_exprs))])
    array_sql = f"CAST(array({', '.join(profile_exprs)}) AS ARRAY<STRUCT<{_PROFILE_SCHEMA}>>) AS profiles"
    return positional_df.selectExpr(array_sql).selectExpr("inline(profiles)")
