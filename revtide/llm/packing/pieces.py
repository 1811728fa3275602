"""Tokenizing documents and cutting them into pieces that fit a sequence."""

import os
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revtide.llm import ragged
from revtide.llm.batches import (
    Columns,
    sanitize_text,
    unique_column_name,
    with_computed_columns,
)
from revtide.llm.shipping import ship_file, get_shipped_file
from revtide.llm.words import CACHED_SLICE_BYTES, WordCache, Words

ID_BYTES = 4
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WHITESPACE_PROBE = " It's a  test,\tof 12 3\r\nwords .\n\n\x0b\x0cNew York e ́ - - "


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    capacity: int,
    end_id: int,
    text_column: str = "text",
) -> DataFrame:
    """One row per piece, with ``piece``, ``start``, ``length`` and ``ids`` in place of the text.

    A document is its ids by a ``tokenizers`` file, without added special tokens, and then
    ``end_id``; a null or empty text is that id alone. Only documents longer than ``capacity`` are
    cut. ``ids`` holds little-endian unsigned 32-bit integers, as a data loader maps them.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer = ship_file(docs.sparkSession, Path(tokenizer_file).read_bytes())
    cut = partial(_tokenize_and_split, tokenizer, capacity, end_id)
    whole = with_computed_columns(
        docs, sanitize_text(text_column), "ids array<binary>", cut, CACHED_SLICE_BYTES
    )
    own_ids = unique_column_name(whole, "ids")
    return (
        whole.drop(text_column, "piece")
        .select("*", F.posexplode("ids").alias("piece", own_ids))
        .withColumn("start", F.col("piece").cast("long") * capacity)
        .withColumn("length", (F.octet_length(own_ids) / ID_BYTES).cast("long"))
        .withColumn("ids", F.col(own_ids))
        .drop(own_ids)
    )


class _Encoder:
    """Encodes each distinct word once if the tokenizer drops white space, else whole texts."""

    def __init__(self, file: Path):
        # A task has one core; by default the library starts a thread, and a heap, for every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(str(file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        whole, *words = self._encode([_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()])
        by_word = whole == [token for word in words for token in word]
        self._cache = WordCache(self._encode, _TOKEN_IDS_TYPE) if by_word else None

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._cache is None:
            return pa.array(
                (self._encode([text.as_py()])[0] for text in texts), _TOKEN_IDS_TYPE
            )
        words = Words.split(texts)
        return words.concatenate(self._cache.results(words.vocabulary))

    def _encode(self, texts: list[str]) -> list[list[int]]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encoded]


@lru_cache(maxsize=1)
def _load_encoder(tokenizer: str) -> _Encoder:
    return _Encoder(get_shipped_file(tokenizer))


def _tokenize_and_split(
    tokenizer: str, capacity: int, end_id: int, texts: pa.Array
) -> Columns:
    ids, offsets = ragged.from_lists(_load_encoder(tokenizer)(texts))
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    offsets += np.arange(len(offsets))
    counts = -(-np.diff(offsets) // capacity)
    numbers = ragged.concat_ranges(np.zeros_like(counts), counts)
    bounds = np.append(np.repeat(offsets[:-1], counts) + capacity * numbers, len(ids))
    buffers = [None, pa.py_buffer(bounds * ID_BYTES), pa.py_buffer(ids)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(numbers), buffers).cast(
        pa.binary()
    )
    return {"ids": ragged.to_lists(pieces, ragged.lengths_to_offsets(counts))}
