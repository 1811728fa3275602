"""Tests that loading and profiling keep write and shuffle volume low relative to the input size."""

from revtide.operators.profiles import compute_exact_profile
from revtide.plans.loading import load_source_files
from tests.support import assert_matches_sql, assert_rows_equal, make_df, write_source
from tests.usage import measured


def test_load_writes_fewer_bytes_than_plain_text_size(spark, tmp_path):
    payments = [(n, n, "2024-01-10", 30, "Debit", "success") for n in range(20_000)]
    source = write_source(tmp_path, payments=payments)
    with measured(spark) as metrics:
        profile_df = load_source_files(spark, source)
    assert_matches_sql(profile_df, "load_source_files", source)
    assert 0 < metrics.written_bytes < 40 * len(payments)


def test_profile_shuffles_few_rows_for_consecutive_ids(spark):
    with measured(spark) as metrics:
        profile_df = compute_exact_profile({"t": spark.range(-5_000, 5_000)})
        assert_rows_equal(profile_df, [("t", "id", 10_000, 0, 10_000, None)])
    assert 0 < metrics.shuffled_rows < 500


def test_profile_distinct_count_is_exact_for_boundary_and_adjacent_ids(spark):
    ids = [-(2**63), -(2**63) + 1, -65, -64, -1, 0, 31, 32, 63, 64, 2**40, 2**63 - 1]
    df = make_df(spark, "id bigint", [(n,) for n in [*ids, *ids, None]])
    assert_rows_equal(compute_exact_profile({"t": df}), [("t", "id", 25, 1, 12, None)])
