"""Count SentencePiece tokens without materializing them."""

from collections import deque
from functools import lru_cache, partial
from math import inf
from os import PathLike

import pyarrow as pa
from pyspark.sql import DataFrame

from revtide.llm.batches import Columns, sanitize_text, with_computed_columns
from revtide.llm.subwords.model import UNKNOWN, PieceModel, ship_model, shipped_model
from revtide.llm.words import CACHED_SLICE_BYTES, WordCache


def count_tokens(
    docs: DataFrame, model_file: str | PathLike, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the exact number of token ids the tokenizer produces for the text.

    BOS and EOS tokens are excluded, so null or empty text has a count of 0. Ties between paths of
    different lengths are broken the same way as in the tokenizer. No shuffle is required.
    """
    count_fn = partial(_count_tokens_batch, ship_model(docs.sparkSession, model_file))
    return with_computed_columns(
        docs, sanitize_text(text_column), "n_tokens long", count_fn, CACHED_SLICE_BYTES
    )


def count_pieces(model: PieceModel, text: str) -> int:
    """Count pieces with a forward-only Viterbi pass that stores no backpointers.

    Each position tracks its best path's weight and piece count, in a sliding window the size of the
    longest piece. The last piece is also stored because it determines which pieces may follow in a
    BPE model and whether unknown characters merge.
    """
    states = deque(maxlen=model.longest)
    may_follow, position = model.may_follow, -1
    best_weight, best_count, best_piece = 0.0, 0, ""
    for end, (piece, length, weight) in model.edges(text):
        if end != position:
            states.append((best_weight, best_count, best_piece))
            position, best_weight = end, -inf
        prev_weight, prev_count, prev_piece = states[-length]
        if prev_weight + weight > best_weight and may_follow(prev_piece, piece):
            n_added = (
                len(model.unknown_ids(text[end], prev_piece)) if piece == UNKNOWN else 1
            )
            best_weight = prev_weight + weight
            best_count = prev_count + n_added
            best_piece = piece
    return best_count


def _count_tokens_batch(name: str, texts: pa.Array) -> Columns:
    model = shipped_model(name)
    words = model.words(model.normalize(texts))
    return {
        "n_tokens": words.total(
            _get_token_count_cache(name).results(words.vocabulary).to_numpy()
        )
    }


@lru_cache(maxsize=1)
def _get_token_count_cache(name: str) -> WordCache:
    model = shipped_model(name)
    return WordCache(
        lambda words: [count_pieces(model, word) for word in words], pa.int64()
    )
