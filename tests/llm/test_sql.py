import pytest

from furrow.llm import jobs, sql
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "near_duplicate_classes", "repeated_passages"]
)
def test_job_matches_reference_sql(spark, small_data, name):
    actual = getattr(jobs, name)(spark, small_data).toArrow()
    expected = run_sql(small_data, getattr(sql, name.upper()))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
