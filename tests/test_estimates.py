"""Compare sketch-based approximate counts with exact counts."""

import pytest

from revtide.plain_sql import load_plain_sql
from revtide.plans.estimates import approx_paying_customers, approx_source_profile
from revtide.sources.schemas import LOADED_TABLES
from tests.support import run_sql, to_tuples, write_source


@pytest.fixture(params=["sample_source", "messy_source", "empty"])
def source(request, tmp_path):
    if request.param == "empty":
        return write_source(tmp_path)
    return request.getfixturevalue(request.param)


def assert_estimates(approx_df, exact_table, num_estimated_columns):
    """Assert that the leading key columns match and the estimates are within 5% or +/-2."""
    actual, expected = (
        {
            row[:-num_estimated_columns]: row[-num_estimated_columns:]
            for row in to_tuples(table)
        }
        for table in (approx_df, exact_table)
    )
    assert actual.keys() == expected.keys()
    for key, counts in expected.items():
        assert actual[key] == pytest.approx(
            counts, rel=0.05, abs=2 if any(counts) else 0
        ), key


def test_paying_customers(spark, source):
    exact_table = run_sql(load_plain_sql("paying_customers"), source)
    assert_estimates(approx_paying_customers(spark, source), exact_table, 2)


def test_source_profile(spark, source):
    exact_query = f"""SELECT * EXCLUDE text_length FROM ({load_plain_sql("source_profile")})
                WHERE table_name IN {LOADED_TABLES}"""
    assert_estimates(
        approx_source_profile(spark, source), run_sql(exact_query, source), 1
    )
