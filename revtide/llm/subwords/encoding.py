"""SentencePiece encoding and decoding, with large documents chunked across tasks."""

from collections.abc import Iterator
from functools import lru_cache, partial
from os import PathLike

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.llm import ragged
from revtide.llm.batches import (
    Columns,
    slice_by_size,
    sanitize_text,
    with_computed_columns,
)
from revtide.llm.subwords.maxplus import (
    Chunk,
    Transfer,
    find_boundary_states,
    split_into_chunks,
)
from revtide.llm.subwords.model import SPACE_MARK, UNKNOWN, ship_model, shipped_model
from revtide.llm.words import CACHED_SLICE_BYTES, WordCache
from revtide.operators.skew import splittable_join
from revtide.storage.scratch import materialize

CHUNK_CHARS = 32_768

_DECODED_SCHEMA = "decoded binary"
_CHUNKS_SCHEMA = "chunks array<struct<window string, lead int, trail int>>"
_MATRICES_SCHEMA = (
    "digest binary, chunk int, weights array<array<double>>, ranks array<array<long>>"
)


def encode_pieces(
    docs: DataFrame,
    model_file: str | PathLike,
    text_column: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    decode_again: bool = False,
) -> DataFrame:
    """Add ``ids``, the text's token ids without BOS or EOS tokens; empty for null or empty text.

    A text of up to ``chunk_chars`` characters is encoded as a single chunk, without a shuffle.
    Longer texts are split into chunks, deduplicated and distributed across the cluster. The ids do
    not depend on ``chunk_chars``, even when segmentations tie.

    ``decode_again`` also adds the ``decoded`` column of :func:`decode_pieces`, avoiding a second
    Python worker and its copy of the model in every task.
    """
    model_name = ship_model(docs.sparkSession, model_file)
    text = sanitize_text(text_column)
    is_large = (F.octet_length(text) > chunk_chars) & (F.length(text) > chunk_chars)
    encode = partial(_encode_texts, model_name, decode_again)
    added_schema = (
        f"ids array<int>, {_DECODED_SCHEMA}" if decode_again else "ids array<int>"
    )
    small_encoded = with_computed_columns(
        docs.filter(~is_large), text, added_schema, encode, CACHED_SLICE_BYTES
    )

    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    large_docs = docs.filter(is_large)
    ids_by_digest = _encode_in_chunks(
        large_docs.select(digest, text.alias("text")), model_name, chunk_chars
    )
    keyed_rows = large_docs.withColumn("ids", digest).select(
        F.col("ids").alias("digest"), F.struct("*").alias("row")
    )
    joined = splittable_join(keyed_rows, ids_by_digest, ["digest"])
    large_encoded = joined.select(
        F.col("row").withField("ids", F.col("ids")).alias("row")
    )
    if not decode_again:
        return small_encoded.unionByName(large_encoded.select("row.*"))
    large_decoded = with_computed_columns(
        large_encoded.select("row.*"),
        F.col("ids"),
        _DECODED_SCHEMA,
        partial(_decode_batch, model_name),
    )
    return small_encoded.unionByName(large_decoded).withColumn(
        "decoded", sanitize_text("decoded")
    )


def decode_pieces(
    df: DataFrame, model_file: str | PathLike, ids_column: str = "ids"
) -> DataFrame:
    """Add ``decoded``, the text decoded from the token ids; empty for a null or empty list.

    Control ids are skipped, null or out-of-vocabulary ids decode as the model's unknown token, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decode = partial(_decode_batch, ship_model(df.sparkSession, model_file))
    decoded = with_computed_columns(df, F.col(ids_column), _DECODED_SCHEMA, decode)
    return decoded.withColumn("decoded", sanitize_text("decoded"))


def _encode_in_chunks(texts: DataFrame, model: str, chunk_chars: int) -> DataFrame:
    """Encode (digest, text) rows as (digest, ids). The scan groups only small transfer matrices."""
    chunks = materialize(
        with_computed_columns(
            texts,
            F.col("text"),
            _CHUNKS_SCHEMA,
            partial(_split_texts, model, chunk_chars),
        )
        .select("digest", F.posexplode("chunks").alias("chunk", "content"))
        .distinct()
    )
    states = (
        chunks.mapInArrow(partial(_compute_transfer_matrices, model), _MATRICES_SCHEMA)
        .groupBy("digest")
        .applyInArrow(
            _scan_boundary_states, "digest binary, chunk int, entry long, exit long"
        )
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    return (
        chunks.join(states, ["digest", "chunk"])
        .mapInArrow(
            partial(_backtrack, model), "digest binary, chunk int, ids array<int>"
        )
        .groupBy("digest")
        .agg(F.flatten(sorted_chunks["ids"]).alias("ids"))
    )


def _split_texts(name: str, chunk_chars: int, texts: pa.Array) -> Columns:
    model = shipped_model(name)
    chunks_per_text = (
        split_into_chunks(model, text.as_py(), chunk_chars)
        for text in model.normalize(texts)
    )
    return {"chunks": [[vars(chunk) for chunk in chunks] for chunks in chunks_per_text]}


def _compute_transfer_matrices(
    name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        model = shipped_model(name)
        transfers = [
            Chunk(**content.as_py()).transfer(model) for content in batch["content"]
        ]
        keys = batch.select(["digest", "chunk"])
        with_weights = keys.append_column(
            "weights", [transfer.weights.tolist() for transfer in transfers]
        )
        yield with_weights.append_column(
            "ranks", [transfer.ranks.tolist() for transfer in transfers]
        )


def _scan_boundary_states(matrices: pa.Table) -> pa.Table:
    matrices = matrices.sort_by("chunk")
    pairs = zip(matrices["weights"], matrices["ranks"], strict=True)
    states = find_boundary_states(
        [Transfer(*(np.array(matrix.as_py()) for matrix in pair)) for pair in pairs]
    )
    keys = matrices.select(["digest", "chunk"])
    return keys.append_column("entry", [states[:-1]]).append_column(
        "exit", [states[1:]]
    )


def _backtrack(
    name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode the span between each chunk's entry and exit states.

    Both ends lie on the best path, so encoding the span independently gives the same pieces.
    """
    for batch in batches:
        model = shipped_model(name)
        sizes = pc.binary_length(batch["content"].field("window")).to_numpy()
        for start, stop in slice_by_size(sizes, CACHED_SLICE_BYTES):
            spans = []
            for row in batch[start:stop].to_pylist():
                chunk = Chunk(**row["content"])
                entry = chunk.entries(model)[row["entry"]]
                end = chunk.exits(model)[row["exit"]].end
                span = chunk.window[entry.end : end]
                spans.append(
                    model.after_unknown(span) if entry.piece == UNKNOWN else span
                )
            ids = _encode_normalized(name, pa.array(spans, pa.string()))
            yield batch[start:stop].select(["digest", "chunk"]).append_column(
                "ids", ids
            )


def _encode_texts(name: str, decode_again: bool, texts: pa.Array) -> Columns:
    ids = _encode_normalized(name, shipped_model(name).normalize(texts))
    return {"ids": ids, **(_decode_batch(name, ids) if decode_again else {})}


def _encode_normalized(name: str, normalized: pa.Array) -> pa.ListArray:
    words = shipped_model(name).words(normalized)
    return words.concatenate(_get_token_id_cache(name).results(words.vocabulary))


@lru_cache(maxsize=1)
def _get_token_id_cache(name: str) -> WordCache:
    encode = shipped_model(name).encode
    return WordCache(lambda words: list(map(encode, words)), pa.list_(pa.int32()))


def _decode_batch(name: str, lists: pa.Array) -> Columns:
    model, (surface_forms, initial_form_indices) = shipped_model(
        name
    ), _get_surface_forms(name)
    offsets = ragged.lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    ids = lists.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(initial_form_indices)), ids, model.processor.unk_id()
    )
    nonempty_indices = np.flatnonzero(
        (pc.binary_length(surface_forms).to_numpy() > 0)[ids]
    )
    first_indices = np.searchsorted(nonempty_indices, offsets[:-1])
    first_indices = nonempty_indices[
        first_indices[first_indices < len(nonempty_indices)]
    ]
    ids[first_indices] = initial_form_indices[ids[first_indices]]
    return {
        "decoded": pc.binary_join(
            ragged.to_lists(surface_forms.take(ids), offsets), b""
        )
    }


@lru_cache(maxsize=1)
def _get_surface_forms(name: str) -> tuple[pa.Array, np.ndarray]:
    """Return a lookup table of bytes by token id, and the index of each id's start-of-text form."""
    model = shipped_model(name)
    initial_forms = [
        model.processor.decode([token_id]).encode()
        for token_id in range(len(model.processor))
    ]
    for byte, token_id in model.byte_ids.items():
        initial_forms[token_id] = bytes([byte])
    regular_forms = initial_forms.copy()
    for piece, token_id in model.ids.items():
        regular_forms[token_id] = piece.replace(SPACE_MARK, " ").encode()
    return pa.array(regular_forms + initial_forms), len(regular_forms) + np.arange(
        len(regular_forms)
    )
