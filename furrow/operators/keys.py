"""Union, aggregation, audit and preview helpers for keyed tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from furrow.operators.columns import agg_exprs, mean_exprs
from furrow.operators.ordered import OrderedGroups


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is no table to stack")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def average_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and average the remaining numeric columns. Other columns are dropped."""
    numeric_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in keys
    ]
    if not numeric_columns:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(*mean_exprs(numeric_columns))


def audit_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with counts of rows, columns, nulls per key column and duplicate-key rows."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("copies"))
    return key_counts.agg(
        *agg_exprs(
            n_rows="zeroifnull(sum(copies))",
            n_columns=str(len(df.columns)),
            **{
                f"null_{key}": f"zeroifnull(sum(IF({key} IS NULL, copies, 0)))"
                for key in keys
            },
            duplicate_rows="zeroifnull(sum(copies - 1))",
        )
    )


def get_first_rows(df: DataFrame, n: int) -> DataFrame:
    """Return the first `n` rows by all columns (ascending, nulls last), numbered in `position`."""
    head_df = df.orderBy(*[F.asc_nulls_last(column) for column in df.columns]).limit(n)
    sort_key = ", ".join(f"{column} IS NULL, {column}" for column in df.columns)
    entries = head_df.selectExpr(
        f"struct(struct({sort_key}) AS sort_key, struct(*) AS row) AS entry"
    )
    return (
        entries.agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .selectExpr("posexplode(entries)")
        .selectExpr("pos + 1 AS position", "col.row.*")
    )


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values as strings, with counts and sort positions."""
    value_counts = (
        df.select(*[F.col(column).cast("string") for column in columns])
        .unpivot([], list(columns), "dimension", "label")
        .where("label IS NOT NULL")
        .groupBy("dimension", "label")
        .agg(F.count("*").alias("n_rows"))
    )
    return (
        OrderedGroups.of(value_counts, ["dimension"], ["label"])
        .row_number("position")
        .rows()
    )
