"""Test helpers for comparing results and running reference SQL queries."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from furrow.jobs.sql import load_query

Rows = DataFrame | pa.Table | Iterable[Sequence]


def collect_rows(result: Rows) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*[column.to_pylist() for column in result.columns]))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> list:
    """Build a sort key, scaling and rounding floats so floating-point error does not reorder rows."""
    return [
        (
            (True, 0)
            if v is None
            else (False, float(f"{v * math.pi:.9g}") if type(v) is float else v)
        )
        for v in row
    ]


def assert_same_rows(actual: Rows, expected: Rows, abs_tol: float = 1e-9) -> None:
    """Assert that rows match in any order, with floats within 1e-9 (relative) or `abs_tol`."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=abs_tol)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return connection.sql(query).to_arrow_table()


def run_reference_sql(data_dir: str | Path, query_name: str) -> pa.Table:
    """Run one of the library's reference SQL queries by name."""
    return run_sql(data_dir, load_query(query_name))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
