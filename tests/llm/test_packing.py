import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revtide.llm.packing.patterns import (
    complete_plan,
    fit_patterns,
    non_negative_least_squares,
)
from revtide.llm.packing.pieces import tokenize_into_pieces
from revtide.llm.packing.sequences import assemble_sequences, pack_pieces
from revtide.llm.queries import PACKING_TOKENIZER, packed_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_column,
    write_table,
)
from tests.support import assert_rows_equal, make_df, to_tuples


def expected_pieces(tokenizer_file, texts, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def count_valid_sequences(packed_df, capacity):
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        to_tuples(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert max(seq_lengths.values()) <= capacity and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    return len(seq_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


def test_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    for _ in range(50):
        matrix = rng.integers(0, 3, (12, 30)).astype(float)
        target = rng.integers(0, 99, 12)
        solution = non_negative_least_squares(matrix, target)
        neg_grad = (target - matrix @ solution) @ matrix
        assert (
            solution.min() >= 0
            and neg_grad.max() < 1e-5
            and abs(neg_grad @ solution) < 1e-4
        )


def test_pattern_fitting_outperforms_best_fit_decreasing():
    lengths = np.array([23, 26, 27, 51])
    counts = np.array([12, 6, 6, 6]) * 10**8
    histogram = np.zeros(101, np.int64)
    histogram[lengths] = counts
    plan = complete_plan(histogram, fit_patterns(lengths, counts, 100).items())
    assert sum(repeats for _, repeats in plan) <= 9 * 10**8 + 1
    assert best_fit_decreasing(np.repeat(lengths, counts // 10**8), 100) == 11


def test_query_packs_all_document_pieces(spark, sample_data, tokenizers, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "a " * 4095, "a " * 4096, generate_text(20_000)]
    texts += read_column(sample_data / "sf0.001", "documents", "text")
    packed_df = packed_pieces(
        spark, write_table(tmp_path, "documents", doc_id=range(len(texts)), text=texts)
    )
    pieces = list(expected_pieces(tokenizers / PACKING_TOKENIZER, texts, 4096))
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in pieces]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        count_valid_sequences(packed_df, 4096)
        <= best_fit_decreasing([p[3] for p in pieces], 4096) + 1
    )


@pytest.mark.parametrize("capacity", [4096, 1000, 3])
def test_packing_is_near_optimal_with_skewed_lengths(skewed_spark, capacity):
    lengths = np.random.default_rng(0).lognormal(np.log(capacity / 6), 0.9, 20_000)
    lengths = lengths.astype(int).clip(1, capacity)
    lengths[::3] = capacity // 3
    pieces_df = make_df(
        skewed_spark, "doc_id bigint, length bigint", enumerate(lengths)
    )
    packed_df = pack_pieces(pieces_df, capacity, keys=["doc_id"]).cache()
    assert_rows_equal(packed_df.select("doc_id", "length"), enumerate(lengths.tolist()))
    assert (
        count_valid_sequences(packed_df, capacity)
        <= 1.002 * lengths.sum() / capacity + 1
    )


def test_sequences_match_ids_from_whitespace_preserving_tokenizer(spark, tokenizers):
    texts = [generate_text(n, n).replace("a", "  a") for n in range(40)]
    tokenizer_file = tokenizers / "byte_bpe_50k.json"
    docs_df = documents(spark, texts).withColumns(
        dict.fromkeys(["ids", "piece", "offset"], F.lit("x"))
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, tokenizer_file, capacity=64, end_id=1), 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            r.doc_id,
            r.piece,
            r.start,
            r.length,
            sequences[r.sequence_id][4 * r.offset :][: 4 * r.length],
        )
        for r in packed_df.collect()
    ]
    assert sorted(actual) == list(expected_pieces(tokenizer_file, texts, 64))


def test_packs_duplicate_rows_and_leaves_invalid_lengths_unassigned(spark):
    rows = [(1, 0, 5, "r")] * 3 + [
        (None, None, 5, None),
        (2, 0, 0, "a"),
        (3, 0, 11, "b"),
        (4, 0, None, "c"),
    ]
    packed_df = pack_pieces(
        make_df(spark, "doc_id bigint, piece int, length int, rank string", rows), 10
    )
    assert Counter(to_tuples(packed_df.drop("sequence_id", "offset"))) == Counter(rows)
    assert count_valid_sequences(packed_df.filter("length = 5"), 10) == 2
    assert packed_df.filter("sequence_id IS NULL").count() == 3


def test_empty_input_returns_no_packed_pieces(spark, tokenizers):
    pieces_df = tokenize_into_pieces(
        documents(spark, []), tokenizers / PACKING_TOKENIZER, 8, 1
    )
    assert pack_pieces(pieces_df, 8).isEmpty()
