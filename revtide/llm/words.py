"""Dictionary-encoded words for a batch of texts, so each distinct word is processed only once."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from revtide.llm import ragged

# The 64-bit golden ratio constant. It is odd, so multiplying by it is a bijection on the hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CACHE_BYTES = 64 << 20
# The cache is scanned once per slice of text, so callers use larger slices to amortize the cost.
CACHED_SLICE_BYTES = 3 << 20


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into non-empty words on ASCII whitespace (space and U+0009 to U+000D)."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = cls.of_lists(word_lists)
        empty_code = words.vocabulary.index("").as_py()
        if empty_code < 0:
            return words
        non_empty = words.codes != empty_code
        return cls(
            words.vocabulary,
            words.codes[non_empty],
            ragged.lengths_to_offsets(non_empty)[words.offsets],
        )

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> "Words":
        encoded = word_lists.flatten().dictionary_encode()
        offsets = ragged.lengths_to_offsets(word_lists.value_lengths().to_numpy())
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across machines."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, one integer per vocabulary entry, over each text's words."""
        return ragged.segment_sums(word_values[self.codes], self.offsets)

    def concatenate(self, word_values: pa.ListArray) -> pa.ListArray:
        """Concatenate ``word_values``, one list per vocabulary entry, over each text's words."""
        lengths = self.total(word_values.value_lengths().to_numpy())
        return ragged.to_lists(
            word_values.take(self.codes).flatten(), ragged.lengths_to_offsets(lengths)
        )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes, indexed by start position."""
    windows = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for offset in range(width):
        windows ^= hashes[offset : offset + len(windows)]
        windows *= HASH_MULTIPLIER
        windows ^= windows >> np.uint64(29)
    return windows


class WordCache:
    """Memoizes an expensive per-word function, using up to about ``CACHE_BYTES`` of memory.

    Entries are stored in Arrow chunks, which use a fifth of the memory of a dict and are never
    copied as the cache grows. When it is full, all words outside the latest request are evicted.
    """

    def __init__(self, compute: Callable[[list[str]], list], result_type: pa.DataType):
        self._compute = compute
        self._entries = pa.schema(
            {"word": pa.string(), "result": result_type}
        ).empty_table()

    def results(self, vocabulary: pa.Array) -> pa.Array:
        """Return the result for each of the distinct words, computing any cache misses."""
        vocab_indices = pc.index_in(self._entries["word"], vocabulary)
        hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        new_entries = self._learn(vocabulary.take(miss_indices))
        cached_results = self._entries["result"].filter(vocab_indices.is_valid())
        order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        results = pa.concat_arrays(
            [*cached_results.chunks, *new_entries["result"].chunks]
        ).take(order)
        self._entries = pa.concat_tables(
            [self._entries, new_entries] if len(miss_indices) else [self._entries]
        )
        if self._entries.nbytes > CACHE_BYTES:
            self._entries = pa.table([vocabulary, results], schema=self._entries.schema)
        return results

    def _learn(self, words: pa.Array, batch_size: int = 1024) -> pa.Table:
        schema = self._entries.schema
        chunks = (
            words[start : start + batch_size]
            for start in range(0, len(words), batch_size)
        )
        batches = (
            pa.record_batch([chunk, self._compute(chunk.to_pylist())], schema)
            for chunk in chunks
        )
        return pa.Table.from_batches(batches, schema).combine_chunks()
