"""Test top-k search against brute-force scoring of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from revtide.llm.plain_sql import NEAREST_EMBEDDINGS
from revtide.llm.queries import nearest_embeddings
from revtide.llm.search.impact_index import ImpactIndex
from revtide.llm.search.top_k import exact_top_k
from tests.llm.support import read_column, run_sql, write_table
from tests.support import assert_rows_equal

VECTOR_TYPE = pa.list_(pa.float32())


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        ranked_ids = sorted(
            set(range(len(vectors))) - {query_id}, key=lambda i: (-scores[i], i)
        )
        yield from (
            (query_id, rank, i, scores[i])
            for rank, i in enumerate(ranked_ids[:k], start=1)
        )


def embeddings(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, VECTOR_TYPE),
    }
    return spark.createDataFrame(pa.table(columns | {"score": columns["vec_id"]}))


@pytest.mark.parametrize("spread", [0, 0.5, 8, 300, 10**7])
@pytest.mark.parametrize("rows", [1, 4, 700])
def test_index_search_matches_brute_force(rows, spread):
    vectors = np.random.default_rng(rows).normal(0, spread, (rows, 12)).astype(np.int64)
    vectors[::3], vectors[2::50] = vectors[0], 0
    query_ids = np.arange(0, rows, 2)
    batches = ImpactIndex(np.arange(rows), vectors).search(
        query_ids, vectors[query_ids], 5
    )
    actual = [match for batch in batches for match in zip(*batch, strict=True)]
    assert actual == [
        (q, i, score) for q, _, i, score in brute_force_top_k(vectors, query_ids, 5)
    ]


def test_index_scan_terminates_early_on_score_bounds():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-4, 5, (2_000, 100))
    vectors[np.arange(2_000), np.arange(2_000) % 100] = 63 * 4
    index = ImpactIndex(np.arange(2_000), vectors)
    candidate_mask, levels_read = index.possible_members(np.arange(9), vectors[:9], 10)
    assert levels_read < len(index.levels) and candidate_mask.sum() == 9 * 19


def test_sharded_and_batched_search_matches_brute_force_with_duplicates(spark):
    vectors = np.random.default_rng(0).integers(-9, 10, (300, 6))
    vectors[::3] = 9
    df = embeddings(spark, range(300), list(vectors / 64))
    result_df = exact_top_k(
        df.filter("vec_id % 7 = 0"), df, 20, shard_rows=70, block_queries=16
    )
    assert_rows_equal(result_df, brute_force_top_k(vectors, range(0, 300, 7), 20))


def test_sample_with_invalid_vectors_matches_reference_sql(
    spark, sample_source, tmp_path
):
    vectors = read_column(sample_source, "embeddings", "embedding")
    for i, invalid_value in enumerate([None, np.nan, np.inf, -np.inf]):
        vectors[20 * i][3] = vectors[20 * i + 1][0] = invalid_value
    vectors[100] = vectors[101] = None
    data_dir = write_table(
        tmp_path,
        "embeddings",
        vec_id=range(len(vectors)),
        embedding=pa.array(vectors, VECTOR_TYPE),
    )
    assert_rows_equal(
        nearest_embeddings(spark, data_dir),
        run_sql(NEAREST_EMBEDDINGS, data_dir, "embeddings"),
    )


def test_handles_edge_case_ids_and_vector_lengths(spark):
    df = embeddings(
        spark, [1, 1, 2, 3, None, 4], [[1, -0.001], [1, -0.001], [2], [], [5], [1e30]]
    )
    assert_rows_equal(
        exact_top_k(df.filter("vec_id = 1"), df, 9), [(1, 1, 2, 8192), (1, 2, 3, 0)]
    )


def test_empty_input_returns_empty_result(spark):
    empty_df = embeddings(spark, [], [])
    assert exact_top_k(empty_df, empty_df, 3).toArrow().to_pydict() == dict.fromkeys(
        ["query_id", "rank", "vec_id", "score"], []
    )
