"""Test encoding, decoding and token counting against the SentencePiece library."""

import struct
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from revtide.llm import words
from revtide.llm.queries import PIECE_MODEL, encoded_documents, token_counts
from revtide.llm.subwords.counting import count_pieces, count_tokens
from revtide.llm.subwords.encoding import decode_pieces, encode_pieces
from revtide.llm.subwords.maxplus import (
    Transfer,
    find_boundary_states,
    split_into_chunks,
)
from revtide.llm.subwords.model import PieceModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    generate_text,
    read_column,
)
from tests.support import assert_rows_equal, get_physical_plan

# A synthetic unigram vocabulary where many segmentations tie on score but differ in piece count.
TIED_SCORES = {
    "▁": -1,
    "a": -1,
    "b": -1,
    "ab": -2,
    "ba": -2,
    "aaa": -3,
    "bb": -1.5,
    "abab": -4,
}
TIED_SCORES |= {"▁a": -2, "▁▁": -2, "baaab": -5}


def message(field_number, payload):
    return bytes([8 * field_number + 2, len(payload)]) + payload


def build_unigram_model(scores, collapse_spaces=False, last_kind=1):
    def serialize_piece(piece, score, kind):
        return message(
            1,
            message(1, piece.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, kind),
        )

    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(*entry, 1) for entry in scores.items()),
    ]
    return b"".join(
        [
            *pieces,
            serialize_piece("z", -9, last_kind),
            message(3, bytes([0x20, collapse_spaces])),
        ]
    )


def generate_tied_texts(count, alphabet="aaabb ?"):
    rng = Random(1)
    alphabets = (rng.choice([alphabet, alphabet[:5], "a"]) for _ in range(count))
    return ["".join(rng.choices(chars, k=rng.randint(1, 90))) for chars in alphabets]


@pytest.fixture(scope="module", params=["bpe", "unigram", "unigram_across_words"])
def model_file(request, tokenizers, tmp_path_factory):
    if request.param == "bpe":
        return tokenizers / PIECE_MODEL
    spans_words = request.param == "unigram_across_words"
    path = tmp_path_factory.mktemp("models") / "tied.model"
    path.write_bytes(
        build_unigram_model(
            TIED_SCORES | ({"a▁b": -3} if spans_words else {}), spans_words
        )
    )
    return path


def test_maxplus_scan_splits_at_token_boundaries(model_file):
    model = PieceModel(model_file.read_bytes())
    for text in [*generate_tied_texts(150, "aaabb "), " " * 99, "a" + " " * 70 + "b"]:
        normalized = model.normalize(pa.array([text]))[0].as_py()
        expected = model.processor.encode(text)
        assert count_pieces(model, normalized) == len(expected)
        for chunk_chars in (1, 7, 23):
            chunks = split_into_chunks(model, normalized, chunk_chars)
            states = find_boundary_states([chunk.transfer(model) for chunk in chunks])
            spans = [
                chunk.window[
                    chunk.entries(model)[entry_state]
                    .end : chunk.exits(model)[exit_state]
                    .end
                ]
                for chunk, entry_state, exit_state in zip(
                    chunks, states, states[1:], strict=False
                )
            ]
            assert [
                token_id for span in spans for token_id in model.encode(span)
            ] == expected, text


def test_transfer_composition_is_associative_including_tie_breaks():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a, b, c = (
            Transfer(
                rng.integers(2, size=(4, 4)).astype(float),
                rng.random((4, 4)).argsort(0),
            )
            for _ in range(3)
        )
        left = a.then(b)[0].then(c)[0]
        right = a.then(b.then(c)[0])[0]
        assert (left.weights == right.weights).all() and (
            left.ranks == right.ranks
        ).all()


def test_edge_case_and_chunked_texts_match_sentencepiece(spark, model_file):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(400),
        generate_text(400),
        "?" * 200 + "a??",
        *generate_tied_texts(30),
    ]
    texts = [text and text[:3_000] for text in texts]
    processor = SentencePieceProcessor(model_file=str(model_file))
    expected = processor.encode([text or "" for text in texts])

    encoded_df = encode_pieces(
        documents(spark, texts).coalesce(1), model_file, chunk_chars=40
    )
    result = (
        count_tokens(decode_pieces(encoded_df, model_file), model_file)
        .toArrow()
        .sort_by("doc_id")
    )

    assert result["ids"].to_pylist() == expected
    assert result["n_tokens"].to_pylist() == [len(ids) for ids in expected]
    assert result["decoded"].to_pylist() == [processor.decode(ids) for ids in expected]


def test_large_documents_round_trip(spark, tokenizers):
    model_path = tokenizers / PIECE_MODEL
    texts = [generate_text(60_000), "x" * 40_000]
    result = decode_pieces(
        encode_pieces(documents(spark, texts), model_path), model_path
    )
    result = count_tokens(result, model_path).toArrow().sort_by("doc_id")
    expected = SentencePieceProcessor(model_file=str(model_path)).encode(texts)
    assert (
        result["ids"].to_pylist() == expected and result["decoded"].to_pylist() == texts
    )
    assert result["n_tokens"].to_pylist() == [len(ids) for ids in expected]


def test_single_pass_round_trip_handles_unchunked_and_chunked_texts(spark, tokenizers):
    texts = ["", "  short 汉🙂\n", generate_text(200)]
    docs_df = documents(spark, texts).coalesce(1)
    result_df = encode_pieces(
        docs_df, tokenizers / PIECE_MODEL, chunk_chars=99, decode_again=True
    )
    assert collect_column_by_id(result_df, "decoded") == texts


def test_sample_documents_match_sentencepiece(spark, sample_data, tokenizers):
    data_dir = str(sample_data / "sf0.001")
    processor = SentencePieceProcessor(model_file=str(tokenizers / PIECE_MODEL))
    expected_ids = processor.encode(read_column(data_dir, "documents", "text"))
    expected_rows = [
        (doc_id, ids, len(ids), True) for doc_id, ids in enumerate(expected_ids)
    ]
    assert_rows_equal(encoded_documents(spark, data_dir), expected_rows)
    counts_df = token_counts(spark, data_dir)
    assert collect_column_by_id(counts_df, "n_tokens") == [
        len(ids) for ids in expected_ids
    ]
    assert "Exchange" not in get_physical_plan(counts_df)


def test_decodes_special_and_invalid_token_ids(spark, tokenizers):
    processor = SentencePieceProcessor(model_file=str(tokenizers / PIECE_MODEL))
    hello_ids = processor.encode("Hello")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *hello_ids, *hello_ids, 2],
        [*hello_ids, -1, None, 10**6],
        [lead_byte_id],
        [1],
    ]
    df = spark.createDataFrame(
        pa.table({"doc_id": range(len(id_lists)), "ids": id_lists})
    )
    decoded = collect_column_by_id(
        decode_pieces(df.coalesce(1), tokenizers / PIECE_MODEL), "decoded"
    )
    assert decoded == ["", "", "Hello Hello", "Hello" + " ⁇ " * 3, "\ufffd", ""]


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(build_unigram_model(TIED_SCORES, last_kind=4))


def test_word_cache_returns_correct_results_after_eviction(monkeypatch):
    monkeypatch.setattr(words, "CACHE_BYTES", 3_000)
    cache = words.WordCache(lambda batch: [word[::-1] for word in batch], pa.string())
    for seed in range(9):
        vocabulary = sorted(set(generate_text(60, seed).split()))
        assert cache.results(pa.array(vocabulary)).to_pylist() == [
            w[::-1] for w in vocabulary
        ]
