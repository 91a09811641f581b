"""Helpers for resolving raw headers to canonical column names and adding computed columns."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class MissingColumns(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str]) -> None:
        self.missing = sorted(missing)
        super().__init__(f"{source} lacks required columns: {', '.join(self.missing)}")


def locate_columns(
    header: Sequence[str], aliases: Mapping[str, Sequence[str]], source: str
) -> dict[str, int]:
    """Return each required column's position, trying its name and then its aliases in order.

    Matching is exact, and duplicate headers resolve to the leftmost one. Raises `MissingColumns`
    listing every column that is not found.
    """
    positions, missing = {}, []
    for name, alt_names in aliases.items():
        matches = [
            header.index(alias) for alias in (name, *alt_names) if alias in header
        ]
        if matches:
            positions[name] = matches[0]
        else:
            missing.append(
                f"{name} (or {' / '.join(alt_names)})" if alt_names else name
            )
    if missing:
        raise MissingColumns(source, missing)
    return positions


def select_by_position(frame: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Select and rename columns by position, since Spark resolves names case-insensitively."""
    indexed_df = frame.toDF(*[f"_{position}" for position in range(len(frame.columns))])
    return indexed_df.selectExpr(
        *[f"_{position} AS {name}" for name, position in positions.items()]
    )


def require_columns(frame: DataFrame, names: Iterable[str], source: str) -> None:
    """Raise `MissingColumns` if any required columns are absent, listing all of them."""
    locate_columns(frame.columns, dict.fromkeys(names, ()), source)


def with_computed_columns(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter that references it. A single-row
    generator prevents this without breaking whole-stage code generation.
    """
    row = F.struct(*[column.alias(name) for name, column in columns.items()])
    return frame.select("*", F.inline(F.array(row)))


def agg_exprs(**expressions: str) -> list[Column]:
    """Build aliased SQL aggregate expressions, e.g. `agg(*agg_exprs(n="count(*)"))`."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def mean_exprs(columns: Iterable[str]) -> list[Column]:
    """Build a mean aggregate for each column, keeping its name and ignoring nulls."""
    return agg_exprs(**{column: f"avg({column})" for column in columns})


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
