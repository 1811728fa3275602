"""Tests that skew-handling operators distribute hot keys across tasks without changing results."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from revtide.jobs import discover_jobs
from revtide.operators import skew
from revtide.operators.ordered import with_lag_lead, with_running_total
from revtide.operators.rows import expand_occurrences
from revtide.storage.scratch import materialize
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    get_physical_plan,
    create_isolated_session,
    to_tuples,
)


@pytest.fixture(scope="module")
def rows(skewed_spark):
    """Return a skewed DataFrame split equally among key 0, null keys, and unique keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return skewed_spark.range(0, 600, numPartitions=4).selectExpr("id", key_expr)


def largest_partition_share(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_hot_keys_include_null(rows):
    _, hot_df = skew.find_hot_keys(rows, ["key"]).split(rows)
    assert_rows_equal(hot_df.select("key").distinct(), [(0,), (None,)])
    assert skew.find_hot_keys(rows, ["id"]) is None


def test_hot_key_is_detected_with_small_sample_fraction(spark):
    df = spark.range(3_000_000).selectExpr("IF(id % 3 = 0, -1, id) AS key")
    assert skew.find_hot_keys(df, ["key"]).split(df)[1].count() == 1_000_000


def test_many_hot_keys_are_all_split_across_partitions(spark):
    session = create_isolated_session(
        spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "16"}
    )
    df = session.range(0, 90_000, numPartitions=2).selectExpr("id", "id % 1500 AS key")
    joined_df = skew.lookup(df, session.range(1_500).toDF("key"), ["key"])
    partition_ids_df = joined_df.select("key", F.spark_partition_id().alias("task"))
    distribution_df = partition_ids_df.groupBy("key").agg(
        F.count("*"), F.countDistinct("task") > 2
    )
    assert_rows_equal(distribution_df, [(key, 60, True) for key in range(1_500)])


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_aqe_splits_left_join_skewed_on_either_side(spark, hot_side):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    session = create_isolated_session(spark, LARGE_DATA_CONF | small_partition_conf)
    skewed_df = session.range(0, 20_000, numPartitions=8).selectExpr(
        "id", "id DIV 20000 AS key"
    )
    aggregated_df = session.range(9).groupBy(F.expr("id % 3 AS key")).count()
    join_sides = (
        (skewed_df, aggregated_df) if hot_side == "left" else (aggregated_df, skewed_df)
    )
    joined_df = skew.skew_safe_left_join(*join_sides, ["key"])
    assert largest_partition_share(joined_df.filter("hash(id, count) != 0")) < 0.5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(skewed_spark, rows, how):
    lookup_df = make_df(
        skewed_spark, "key int, tag string", [(0, "a"), (0, "b"), (4, "c"), (None, "d")]
    )
    assert_rows_equal(
        skew.lookup(rows, lookup_df, ["key"], how),
        to_tuples(rows.join(lookup_df, "key", how)),
    )


def test_lookup_distributes_duplicates_and_single_partition_input_across_tasks(spark):
    session = create_isolated_session(
        spark,
        {
            skew.HOT_KEY_ROWS_SETTING: "100",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    )
    duplicates_df = session.range(0, 8_000, numPartitions=8).selectExpr(
        "id DIV 8000 AS key"
    )
    lookup_df = session.range(5).toDF("key")
    single_partition_df = session.range(0, 8_000, numPartitions=1).selectExpr(
        "id", "id DIV 8000 AS key"
    )
    for df in (duplicates_df, single_partition_df):
        assert largest_partition_share(df.join(lookup_df, "key")) == 1
        assert largest_partition_share(skew.lookup(df, lookup_df, ["key"])) <= 0.5


def test_lookup_rejects_join_types_incompatible_with_salting(rows):
    with pytest.raises(ValueError, match="full"):
        skew.lookup(rows, rows, ["key"], "full")


def test_left_join_handles_hot_keys_on_either_side(skewed_spark, rows):
    right_df = make_df(
        skewed_spark, "key bigint, n int", zip([0, 4, 5, None] * 9 + [7], range(37))
    )
    assert_rows_equal(
        skew.skew_safe_left_join(rows, right_df, ["key"]),
        to_tuples(rows.join(right_df, "key", "left")),
    )


@pytest.mark.parametrize("limit, broadcast", [(1 << 20, True), (10, False)])
def test_only_small_tables_are_broadcast(
    skewed_spark, rows, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    joined_df = skew.join_lookup_table(
        rows, materialize(skewed_spark.range(2).toDF("key")), ["key"]
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast
    assert joined_df.count() == 201


@pytest.mark.parametrize(
    "name", ["mrr_rollup", "discount_code_cost", "stream_mrr_movements"]
)
def test_jobs_match_reference_sql_with_broadcast_disabled(
    skewed_spark, messy_source, monkeypatch, name
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(
        discover_jobs()[name](skewed_spark, messy_source), name, messy_source
    )


@pytest.mark.parametrize("hot_rows", [7, 200])
def test_window_functions_are_correct_across_hot_key_range_boundaries(
    skewed_spark, hot_rows
):
    rng = random.Random(hot_rows)
    group_sizes = {1: hot_rows, 2: 3, 3: hot_rows + 2, 4: 1}
    groups = {
        key: [rng.randint(-9, 9) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    input_rows = [
        (key, *entry) for key, amounts in groups.items() for entry in enumerate(amounts)
    ]
    rng.shuffle(input_rows)
    df = make_df(skewed_spark, "key int, turn int, amount bigint", input_rows)
    hot_keys = skew.find_hot_keys(df, ["key"])

    offsets = {"three_back": ("amount", -3), "next": ("amount", 1)}
    result_df = with_lag_lead(df, ["key"], ["turn"], offsets, hot_keys)
    result_df = with_running_total(
        result_df, ["key"], ["turn"], F.col("amount"), "total", hot_keys
    )

    def build_expected_row(key, index, amount):
        padded = [None] * 3 + groups[key] + [None]
        return (
            key,
            index,
            amount,
            padded[index],
            padded[index + 4],
            [*accumulate(groups[key])][index],
        )

    assert_rows_equal(result_df, [build_expected_row(*row) for row in input_rows])


def test_large_counts_are_expanded_exactly_across_partitions(skewed_spark):
    counts = [(1, 1), (2, 10), (3, 11), (4, 1_000), (5, 0)]
    expanded_df = expand_occurrences(
        make_df(skewed_spark, "id int, occurrences bigint", counts), chunk=10
    )
    assert_rows_equal(expanded_df.groupBy("id").count(), counts[:-1])
    assert largest_partition_share(expanded_df) < 0.5
