"""A large string lookup table that tasks can query without loading it into memory.

Spark sorts the strings by their 64-bit xxhash and writes them to files in the shared folder. Each
executor fetches the files once and memory-maps them, so all its tasks share the pages. A lookup
does a binary search over the digests and then compares the stored string, so a hash collision can
never produce a false match.

Each file holds one shard: the shard number, entry count, digests, values and string offsets, all as
little-endian 64-bit integers, followed by the string data.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.llm.arrays import (
    from_binary,
    lengths_to_group_ids,
    concat_ranges,
    to_binary,
)
from railreach.operators.scratch import new_scratch_path
from railreach.operators.sizing import MeasuredFrame
from railreach.sources import folders

NOT_FOUND = -1
# Must match the seed of Spark's `xxhash64`.
_SEED = 42
_INT_DTYPE = np.dtype("<i8")


@dataclass(frozen=True)
class DigestArray:
    """A handle to the published shard files, so that tasks serialize file names instead of data."""

    files: tuple[str, ...]
    shards: int

    def lookup(self, keys: pa.Array) -> np.ndarray:
        """Return the value for each key, or `NOT_FOUND` if it is missing."""
        encoded = keys.cast(pa.large_binary()).dictionary_encode()
        unique_keys = encoded.dictionary
        hashes = (xxhash.xxh64_intdigest(key, _SEED) for key in unique_keys.to_pylist())
        digests = np.fromiter(hashes, np.uint64, len(unique_keys)).view(np.int64)
        shard_ids = digests % self.shards
        values = np.full(len(unique_keys), NOT_FOUND)
        for shard in self._mapped:
            key_idx = np.flatnonzero(shard_ids == shard.number)
            values[key_idx] = shard.lookup(digests[key_idx], unique_keys.take(key_idx))
        return values[encoded.indices.to_numpy()]

    @cached_property
    def _mapped(self) -> list[Shard]:
        return [
            Shard(np.memmap(SparkFiles.get(name), np.uint8, "r")) for name in self.files
        ]


class Shard:
    """Zero-copy views into one shard file. Data is read lazily, as lookups access it."""

    def __init__(self, content: np.ndarray) -> None:
        self.number, count = np.frombuffer(content, _INT_DTYPE, 2)
        integers = np.frombuffer(content, _INT_DTYPE, 3 * count + 3)
        self.digests, self.values, offsets = np.split(integers[2:], [count, 2 * count])
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(content[integers.nbytes :]),
        ]
        self.strings = pa.Array.from_buffers(pa.large_binary(), count, buffers)

    def lookup(self, digests: np.ndarray, keys: pa.Array) -> np.ndarray:
        """Return the value for each key, or `NOT_FOUND`, checking all entries with its digest."""
        low, high = (
            np.searchsorted(self.digests, digests, side) for side in ("left", "right")
        )
        key_idx = lengths_to_group_ids(high - low)
        entry_idx = concat_ranges(low, high - low)
        is_match = np.asarray(
            pc.equal(keys.take(key_idx), self.strings.take(entry_idx))
        )
        values = np.full(len(digests), NOT_FOUND)
        values[key_idx[is_match]] = self.values[entry_idx[is_match]]
        return values


def publish(entries: MeasuredFrame) -> DigestArray:
    """Build the array from distinct `key` strings and integer `value`s, and ship it to executors.

    Every executor stores a copy on local disk, so the caller should check the measured size first.
    """
    spark = entries.frame.sparkSession
    output_dir = new_scratch_path(spark, "digests")
    # The text writer preserves raw bytes, works on any file system and is safe under task retries.
    (
        entries.frame.withColumn("digest", F.xxhash64("key"))
        .withColumn("shard", F.pmod("digest", F.lit(entries.tasks)))
        .groupBy("shard")
        .applyInArrow(encode_shard, "content binary")
        .select(F.col("content").cast("string"))
        .write.options(maxRecordsPerFile=1, compression="none")
        .text(output_dir)
    )
    part_files = folders.glob_paths(spark, f"{output_dir}/part-*")
    shard_files = [path for path in part_files if folders.size_bytes(spark, path)]
    for path in shard_files:
        spark.sparkContext.addFile(path)
    return DigestArray(
        tuple(path.rpartition("/")[2] for path in shard_files), entries.tasks
    )


def encode_shard(entries: pa.Table) -> pa.Table:
    """Serialize the `key`, `value` and `digest` rows of one `shard` into its file's `content`."""
    entries = entries.sort_by("digest")
    key_bytes, offsets = from_binary(entries["key"].combine_chunks())
    header = [entries["shard"][0].as_py(), len(entries)]
    integers = np.concatenate(
        [header, entries["digest"], entries["value"], offsets], dtype=_INT_DTYPE
    )
    content = np.concatenate([integers.view(np.uint8), key_bytes])
    blob = to_binary(content, np.array([0, len(content)]))
    return pa.table({"content": blob.cast(pa.binary())})
