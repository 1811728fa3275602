"""Text quality rules based on word statistics and Zstandard compression ratios.

The compression ratio of prose depends mostly on its length. Text far below that ratio is
repetitive; text far above it is encoded data or noise. The ratio is computed for the whole document
and for fixed-size chunks, since a repetitive half and a random half can average to a normal ratio.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.llm import ragged
from revtide.llm.batches import Columns, sanitize_text, with_computed_columns
from revtide.llm.words import HASH_MULTIPLIER, Words, window_hashes

SYMBOLS = b"#*$%&|<>"

# (length in bytes, min accepted ratio, max accepted ratio), where ratio = compressed / raw size.
COMPRESSION_BANDS = (
    (32, 0.60, 9.00),
    (128, 0.48, 1.10),
    (256, 0.43, 0.92),
    (512, 0.37, 0.80),
    (1024, 0.30, 0.73),
    (4096, 0.22, 0.68),
    (16384, 0.16, 0.66),
    (65536, 0.12, 0.65),
)
# Multibyte scripts compress less well, so their upper limit is raised by up to this amount.
MULTIBYTE_ALLOWANCE = 0.3

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    compression_ratio double, compression_band string, n_chunks long, n_bad_chunks long"""
_BAND_NAMES = np.array(["repetitive", "normal", "incompressible"])


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = COMPRESSION_BANDS
    chunk_bytes: int = 2048
    max_bad_chunk_percent: int = 30
    compression_level: int = 3


def judge_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add quality metrics, ``base_failed``, the rejection ``reason`` and ``kept`` to each document.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an n-gram that occurs more than once.
    - ``compression_ratio``, ``compression_band``: computed over the whole text.
    - ``n_chunks``, ``n_bad_chunks``: total chunks, and those outside the band for their length.

    A text fails the base rules if it is too short or has too many repeated words. A value exactly
    at a limit passes. A null or empty text has counts of 0 and a ratio of 1, and is too short.
    """
    docs_with_metrics = with_computed_columns(
        docs,
        sanitize_text(text_column),
        _METRICS_SCHEMA,
        partial(_compute_metrics, rules),
    )
    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    too_many_bad_chunks = 100 * F.col(
        "n_bad_chunks"
    ) > rules.max_bad_chunk_percent * F.col("n_chunks")
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(F.col("compression_band") != "normal", F.col("compression_band"))
        .when(too_many_bad_chunks, "bad_chunks")
    )
    result_columns = {
        "base_failed": too_short | too_many_repeats,
        "reason": reason,
        "kept": reason.isNull(),
    }
    return docs_with_metrics.withColumns(result_columns)


def _compute_metrics(rules: QualityRules, texts: pa.Array) -> Columns:
    words = Words.split(texts)
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary).to_numpy()),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded_texts],
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        **_compression(encoded_texts, rules),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, ngram_size: int) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram.

    Sorting by hash makes a text's equal n-grams adjacent; comparing words rules out collisions.
    """
    doc_indices = ragged.parent_indices(words.offsets)
    starts = ragged.concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - ngram_size + 1, 0)
    )
    doc_word_keys = ((doc_indices << 32) + words.codes).astype(np.uint64)
    hashes = window_hashes(doc_word_keys * HASH_MULTIPLIER, ngram_size)[starts]
    order = np.argsort(hashes)
    hash_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    left_starts = starts[order[hash_matches]]
    right_starts = starts[order[hash_matches + 1]]
    is_match = np.all(
        [
            doc_word_keys[left_starts + i] == doc_word_keys[right_starts + i]
            for i in range(ngram_size)
        ],
        axis=0,
    )
    repeat_starts = np.concatenate([left_starts[is_match], right_starts[is_match]])
    is_repeated = np.zeros(len(doc_indices), bool)
    for i in range(ngram_size):
        is_repeated[repeat_starts + i] = True
    return ragged.segment_sums(is_repeated, words.offsets)


def _compression(texts: list[bytes], rules: QualityRules) -> Columns:
    ratios, band_codes = _classify_compression(texts, rules)
    chunks_per_doc = [_split_into_chunks(text, rules.chunk_bytes) for text in texts]
    offsets = ragged.lengths_to_offsets([len(chunks) for chunks in chunks_per_doc])
    _, chunk_band_codes = _classify_compression(
        [chunk for chunks in chunks_per_doc for chunk in chunks], rules
    )
    return {
        "compression_ratio": ratios,
        "compression_band": _BAND_NAMES[band_codes + 1],
        "n_chunks": np.diff(offsets),
        "n_bad_chunks": ragged.segment_sums(chunk_band_codes != 0, offsets),
    }


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    """Split text into full-size chunks; the last may overlap. Return [] if it fits in one chunk."""
    if len(text) <= size:
        return []
    return [
        text[start : start + size] for start in range(0, len(text) - size, size)
    ] + [text[-size:]]


def _classify_compression(
    texts: list[bytes], rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's compression ratio and band code: below (-1), within (0) or above (1)."""
    compress = zstandard.ZstdCompressor(level=rules.compression_level).compress
    continuation_bytes = bytes(range(0x80, 0xC0))
    sizes = np.array([len(text) or 1 for text in texts])
    ratios = np.array([len(compress(text)) if text else 1 for text in texts]) / sizes
    char_counts = np.array(
        [len(text.translate(None, continuation_bytes)) for text in texts]
    )
    band_lengths, min_ratios, max_ratios = np.array(rules.bands).T
    lower_bounds, upper_bounds = (
        np.interp(np.log(sizes), np.log(band_lengths), limits)
        for limits in (min_ratios, max_ratios)
    )
    upper_bounds += MULTIBYTE_ALLOWANCE * (1 - char_counts / sizes)
    return ratios, (ratios > upper_bounds).astype(int) - (ratios < lower_bounds)
