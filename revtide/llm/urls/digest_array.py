"""A read-only map from strings to small codes, stored as a sorted array of 64-bit xxhash digests.

Executors memory-map the index files, so all workers on a machine share one copy. Even with many
millions of entries, only the pages accessed by lookups are loaded.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.llm.shipping import ship_library, get_shipped_file
from revtide.storage.files import SharedPath
from revtide.storage.scratch import create_scratch_folder

ABSENT = 0
MAX_INDEX_BYTES = 16 << 30
WRITTEN_AT_ONCE_BYTES = 32 << 20

# The seed of Spark's xxhash64 function.
_SEED = 42
_INDEX_FILES = ("digests", "codes", "offsets", "strings")
_FIXED_BYTES_PER_ENTRY = 17


@dataclass(frozen=True)
class DigestArray:
    name: str
    entries: int
    digest_bits: int

    @classmethod
    def build(
        cls, entries: DataFrame, max_bytes: int = MAX_INDEX_BYTES, digest_bits: int = 64
    ) -> "DigestArray":
        """Build an index from (key, code) rows, keeping the highest code for each key.

        Keys must be non-empty and codes must be between 1 and 127.

        Spark hashes and sorts the keys; the result is streamed to shared storage one partition at
        a time. Every executor fetches the index, so one larger than ``max_bytes`` is rejected
        before anything is written. Reducing ``digest_bits`` increases hash collisions but does not
        change lookup results.
        """
        spark = entries.sparkSession
        ship_library(spark)
        deduplicated = entries.groupBy("key").agg(
            F.max("code").cast("byte").alias("code")
        )
        entry_bytes = F.octet_length("key") + _FIXED_BYTES_PER_ENTRY
        count, size = deduplicated.agg(
            F.count("*"), F.coalesce(F.sum(entry_bytes), F.lit(0))
        ).first()
        if size > max_bytes:
            raise ValueError(
                f"the index would take {size} bytes; the limit is {max_bytes}"
            )
        packed_batches = (
            deduplicated.withColumn(
                "digest", F.shiftright(F.xxhash64("key"), 64 - digest_bits)
            )
            .repartitionByRange(1 + size // WRITTEN_AT_ONCE_BYTES, "digest")
            .sortWithinPartitions("digest")
            .mapInArrow(
                _pack_batches, ", ".join(f"{file} binary" for file in _INDEX_FILES)
            )
        )
        name = f"revtide-{uuid.uuid4().hex}"
        scratch_dir = create_scratch_folder(spark)
        paths = [
            SharedPath(spark, f"{scratch_dir}/{name}.{file}") for file in _INDEX_FILES
        ]
        _write(packed_batches.toLocalIterator(prefetchPartitions=True), paths)
        for path in paths:
            spark.sparkContext.addFile(str(path))
        return cls(name, count, digest_bits)

    def probe(self, keys: Sequence[str]) -> np.ndarray:
        """Return each key's code, or ``ABSENT``. Stored keys are compared to resolve collisions."""
        results = np.full(len(keys), ABSENT, np.int8)
        if not self.entries:
            return results
        digests, codes, stored_keys = self._mapped()
        encoded_keys = [key.encode() for key in keys]
        hashes = np.array(
            [xxhash.xxh64_intdigest(key, _SEED) for key in encoded_keys], np.uint64
        )
        query_digests = hashes.view(np.int64) >> (64 - self.digest_bits)
        query_keys = pa.array(encoded_keys, pa.large_binary())
        positions, ends = (
            np.searchsorted(digests, query_digests, side) for side in ("left", "right")
        )
        while len(pending := np.flatnonzero(positions < ends)):
            is_match = pc.equal(
                stored_keys.take(positions[pending]), query_keys.take(pending)
            )
            matched = pending[is_match.to_numpy(zero_copy_only=False)]
            results[matched] = codes[positions[matched]]
            positions += 1
        return results

    def _mapped(self) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        files = (get_shipped_file(f"{self.name}.{file}") for file in _INDEX_FILES)
        digests, codes, offsets, strings = (
            np.memmap(file, np.int8, "r") for file in files
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(strings)]
        stored_keys = pa.Array.from_buffers(pa.large_binary(), self.entries, buffers)
        return digests.view("<i8"), codes, stored_keys


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch as one row of raw arrays, with batch-relative string end offsets."""
    for batch in batches:
        keys = batch["key"].cast(pa.large_binary()).to_pylist()
        end_offsets = np.cumsum([len(key) for key in keys], dtype="<i8")
        arrays = (
            batch["digest"].to_numpy().astype("<i8"),
            batch["code"].to_numpy(),
            end_offsets,
        )
        buffers = [*(array.tobytes() for array in arrays), b"".join(keys)]
        yield pa.record_batch(
            [[buffer] for buffer in buffers], names=list(_INDEX_FILES)
        )


def _write(
    packed_batches: Iterator[Sequence[bytes]], paths: Sequence[SharedPath]
) -> None:
    with ExitStack() as stack:
        write_digests, write_codes, write_offsets, write_strings = (
            stack.enter_context(path.create()) for path in paths
        )
        base_offset = 0
        write_offsets(bytes(8))
        for digests, codes, end_offsets, strings in packed_batches:
            write_digests(digests)
            write_codes(codes)
            write_offsets((np.frombuffer(end_offsets, "<i8") + base_offset).tobytes())
            write_strings(strings)
            base_offset += len(strings)
