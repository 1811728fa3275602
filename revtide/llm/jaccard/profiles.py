"""Compute shingle document frequencies and build per-document profiles for similarity matching.

Texts are read once, in blocks. Each block sends its distinct shingles to the hash buckets that
count them, so even a shingle in a third of all documents adds only one entry per block to its
bucket. Buckets respond only for shingles in two or more documents, since no others can contribute
to an intersection. Entries are shuffled in arrays, at ten bytes each.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.llm import ragged
from revtide.llm.batches import parse_arrow_schema, build_record_batch, slice_by_size
from revtide.llm.jaccard.prefixes import signatures
from revtide.llm.shipping import ship_library
from revtide.llm.words import Words, window_hashes
from revtide.operators.rows import get_shuffle_partitions

# Bytes of text per block, and per bucket.
BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 12 << 20
MAX_BLOCK_ROWS = np.iinfo(np.int16).max

# A message is a request from a block to a bucket, or the response. For each token, ``holders`` is
# the index within the block of the only document containing it, or the negated document count if
# several do. The block record, which has ``doc_ids`` and ``sizes``, lists the postings of those
# multi-document tokens and is passed back to the block unchanged.
_MESSAGE_SCHEMA = """bucket int, block long, tokens array<long>, holders array<short>, bands array<byte>,
    doc_ids array<long>, sizes array<long>"""
_PROFILE_SCHEMA = """row long, doc_id long, size long, shared long, twins binary, rarity double,
    tokens array<long>, signatures array<long>"""


def build_document_profiles(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Build a profile for each (doc_id, text), with a unique ``row`` id and shingle set ``size``.

    ``shared`` counts the shingles that also occur in other documents. If there are too few for any
    match, ``twins`` is null; otherwise it is a digest of those shingles and the size. Documents
    with the same digest are equally similar to any other document, so only the first in each block
    stores the shared ``tokens``, the ``signatures`` and ``rarity``, which is lowest for the most
    representative document in a group of near duplicates.
    """
    ship_library(texts.sparkSession)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(get_shuffle_partitions(texts), text_bytes // BUCKET_BYTES)
    message_schema = parse_arrow_schema(_MESSAGE_SCHEMA)
    profile_schema = parse_arrow_schema(_PROFILE_SCHEMA)

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_sizes = (
                pc.binary_length(batch["text"]).to_numpy()
                + BLOCK_BYTES // MAX_BLOCK_ROWS
                + 1
            )
            for start, stop in slice_by_size(row_sizes, BLOCK_BYTES):
                yield from _build_frequency_requests(
                    batch[start:stop], shingle_words, num_buckets, message_schema
                )

    # Sort so that a retried task produces the same block boundaries.
    return (
        texts.sortWithinPartitions("doc_id", "text")
        .withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(generate_requests, _MESSAGE_SCHEMA)
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda messages: _build_frequency_responses(messages, message_schema),
            _MESSAGE_SCHEMA,
        )
        .groupBy("block")
        .applyInArrow(
            lambda messages: _build_block_profiles(messages, threshold, profile_schema),
            _PROFILE_SCHEMA,
        )
    )


def build_shingle_postings(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, document index) pairs, ordered by hash."""
    words = Words.split(pc.ascii_lower(texts))
    hashes = words.hashes()
    window_counts = np.maximum(words.counts - shingle_words + 1, 0)
    short_docs = np.flatnonzero((window_counts == 0) & (words.counts > 0))
    short_doc_hashes = (
        hashes[words.offsets[i] : words.offsets[i + 1]] for i in short_docs
    )
    windows = window_hashes(hashes, shingle_words)[
        ragged.concat_ranges(words.offsets[:-1], window_counts)
    ]
    tokens = np.concatenate(
        [
            windows,
            *(
                window_hashes(doc_hashes, len(doc_hashes))
                for doc_hashes in short_doc_hashes
            ),
        ]
    )
    doc_indices = np.concatenate(
        [np.repeat(np.arange(len(texts)), window_counts), short_docs]
    )

    order = np.argsort(tokens)
    offsets = ragged.run_offsets(tokens := tokens[order])
    packed_pairs = ragged.distinct(
        (ragged.parent_indices(offsets) << 16) + doc_indices[order]
    )
    return tokens[offsets[packed_pairs >> 16]], packed_pairs.astype(np.int16)


def _build_frequency_requests(
    block: pa.RecordBatch, shingle_words: int, num_buckets: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    block_id = block["row"][0].as_py()
    tokens, doc_indices = build_shingle_postings(block["text"], shingle_words)
    offsets = ragged.run_offsets(tokens)
    run_starts = offsets[:-1]
    doc_counts = np.diff(offsets)
    bucket_ids = (
        (tokens[run_starts] >> np.uint64(32)) * np.uint64(num_buckets)
    ) >> np.uint64(32)
    bucket_offsets = ragged.run_offsets(bucket_ids)
    tokens = tokens.view(np.int64)
    holders = np.where(
        doc_counts > 1, -doc_counts.astype(np.int16), doc_indices[run_starts]
    )
    # Sort by document within each bucket, since runs of equal values compress well in the shuffle.
    order = np.lexsort((holders, bucket_ids))
    yield _build_message_batch(
        schema,
        bucket=bucket_ids[bucket_offsets[:-1]],
        block=np.full(len(bucket_offsets) - 1, block_id),
        tokens=ragged.to_lists(tokens[run_starts[order]], bucket_offsets),
        holders=ragged.to_lists(holders[order], bucket_offsets),
    )
    in_multiple_docs = np.repeat(doc_counts > 1, doc_counts)
    yield _build_message_batch(
        schema,
        bucket=[xxhash.xxh32_intdigest(str(block_id).encode()) % num_buckets],
        block=[block_id],
        tokens=[tokens[in_multiple_docs]],
        holders=[doc_indices[in_multiple_docs]],
        doc_ids=[block["doc_id"].to_pylist()],
        sizes=[np.bincount(doc_indices, minlength=len(block))],
    )


def _build_frequency_responses(messages: pa.Table, schema: pa.Schema) -> pa.Table:
    """Count one bucket's tokens and return the frequency bands of each block's shared tokens."""
    block_records, requests = _split_block_records(messages)
    tokens, offsets = ragged.from_lists(requests["tokens"])
    holders, _ = ragged.from_lists(requests["holders"])
    order = np.argsort(tokens)
    run_offsets = ragged.run_offsets(tokens[order])
    doc_counts = np.empty(len(tokens), np.int64)
    doc_counts[order] = np.repeat(
        ragged.segment_sums(np.maximum(-holders, 1)[order], run_offsets),
        np.diff(run_offsets),
    )
    is_shared = doc_counts > 1
    response_offsets = ragged.lengths_to_offsets(is_shared)[offsets]
    responses = _build_message_batch(
        schema,
        block=requests["block"].to_numpy(),
        tokens=ragged.to_lists(tokens[is_shared], response_offsets),
        holders=ragged.to_lists(holders[is_shared], response_offsets),
        bands=ragged.to_lists(
            (np.frexp(doc_counts[is_shared])[1] - 1).astype(np.int8), response_offsets
        ),
    )
    return pa.concat_tables(
        [
            block_records.cast(schema),
            pa.table(responses.filter(np.diff(response_offsets) > 0)),
        ]
    )


def _build_block_profiles(
    messages: pa.Table, threshold: Fraction, schema: pa.Schema
) -> pa.Table:
    block_record, responses = _split_block_records(messages)
    sizes, _ = ragged.from_lists(block_record["sizes"])
    doc_indices, tokens, bands = _get_shared_postings(block_record, responses)
    shared_counts = np.bincount(doc_indices, minlength=len(sizes))
    offsets = ragged.lengths_to_offsets(shared_counts)
    is_candidate = (sizes > 0) & (
        threshold.denominator * shared_counts >= threshold.numerator * sizes
    )

    columns = {
        name: [None] * len(sizes)
        for name in ("twins", "rarity", "tokens", "signatures")
    }
    seen_digests = set()
    for i in np.flatnonzero(is_candidate):
        doc_slice = slice(offsets[i], offsets[i + 1])
        size = int(sizes[i])
        columns["twins"][i] = digest = xxhash.xxh3_128_digest(
            tokens[doc_slice].tobytes(), seed=size
        )
        if digest not in seen_digests:
            seen_digests.add(digest)
            tie_break = int.from_bytes(digest[:4]) * 2.0**-52
            rarity = (
                size - shared_counts[i] + (0.5 ** bands[doc_slice].astype(float)).sum()
            ) / size
            columns["rarity"][i] = rarity + tie_break
            columns["tokens"][i] = tokens[doc_slice]
            columns["signatures"][i] = signatures(
                tokens[doc_slice], bands[doc_slice], size, threshold
            )
    columns["row"] = block_record["block"][0].as_py() + np.arange(len(sizes))
    columns |= {
        "doc_id": block_record["doc_ids"][0].values,
        "size": sizes,
        "shared": shared_counts,
    }
    return pa.table(build_record_batch(columns, schema))


def _get_shared_postings(
    block_record: pa.Table, responses: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return (document, token, band) for a block's shared tokens, ordered by document and token."""
    tokens, holders, bands = (
        ragged.from_lists(responses[c])[0] for c in ("tokens", "holders", "bands")
    )
    multi_doc_tokens, multi_doc_holders = (
        ragged.from_lists(block_record[c])[0] for c in ("tokens", "holders")
    )
    order = np.argsort(tokens)
    tokens = tokens[order]
    holders = holders[order]
    bands = bands[order]
    single_doc_positions = np.flatnonzero(holders >= 0)
    doc_indices = np.concatenate(
        [holders[single_doc_positions], multi_doc_holders]
    ).astype(np.int64)
    packed_pairs = np.sort(
        (doc_indices << 32)
        + np.concatenate(
            [single_doc_positions, np.searchsorted(tokens, multi_doc_tokens)]
        )
    )
    token_indices = packed_pairs & 0xFFFFFFFF
    return packed_pairs >> 32, tokens[token_indices], bands[token_indices]


def _split_block_records(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    sizes = messages["sizes"]
    return messages.filter(sizes.is_valid()), messages.filter(sizes.is_null())


def _build_message_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["block"]), field.type) for field in schema
    }
    return build_record_batch(null_columns | columns, schema)
