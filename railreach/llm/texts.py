"""Utilities for tokenizing texts and passing them to vectorized code in size-bounded chunks."""

from __future__ import annotations

import ctypes
import platform
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railreach.functions import ColumnOrName
from railreach.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    lengths_to_group_ids,
    to_binary,
)

# Vectorized code needs tens of bytes of working memory per byte of input text.
CHUNK_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 256
_SPACE = ord(" ")


def _build_translation_table(separators: Iterable[int], lower: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytearray(range(256))
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table.lower() if lower else table)


_WHITESPACE = b" \t\n\v\f\r"
#: Words are runs of ASCII letters, digits and non-ASCII characters; A-Z is lowercased.
ALPHANUMERIC_TABLE = _build_translation_table(
    (code for code in range(128) if not chr(code).isalnum()), lower=True
)
#: Words are split on ASCII whitespace; A-Z is lowercased.
WHITESPACE_LOWERCASE_TABLE = _build_translation_table(_WHITESPACE, lower=True)
#: Words are split on ASCII whitespace; case is preserved.
WHITESPACE_CASED_TABLE = _build_translation_table(_WHITESPACE, lower=False)


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Normalize text for all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_chunks(
    texts: pa.Array, limit: int = CHUNK_BYTES, *other_columns: pa.Array
) -> Iterator[slice]:
    """Yield row slices of at most `limit` bytes, counting any text in `other_columns` too.

    A row that exceeds the limit is never split and gets a chunk of its own.
    """
    text_columns = (
        column for column in (texts, *other_columns) if column.type == texts.type
    )
    offsets = lengths_to_offsets(
        sum(pc.binary_length(column).to_numpy() for column in text_columns)
        + _ROW_OVERHEAD_BYTES
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def stretches(
    texts: pa.Array, translation_table: bytes, limit: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split a single oversized text into segments of about `limit` bytes; yield other chunks as is.

    Each segment ends at a `translation_table` separator or the end of the text, so no word is split.
    """
    if not is_oversized_text(texts, limit):
        yield texts
        return
    separators = bytes(code for code in range(256) if translation_table[code] == _SPACE)
    data = from_binary(texts)[0]
    separator_pattern = re.compile(b"[%s]" % re.escape(separators))
    start = 0
    while start < len(data):
        match = separator_pattern.search(data.data, start + limit)
        stop = match.end() if match else len(data)
        yield to_binary(data, np.array([start, stop]))
        start = stop


def is_oversized_text(texts: pa.Array, limit: int) -> bool:
    """Return whether the chunk is a single text larger than `limit` bytes."""
    return len(texts) == 1 and pc.binary_length(texts)[0].as_py() > limit


def apply_text_udf(
    kernel: Callable[..., pa.Array],
    return_type: str,
    *other_columns: ColumnOrName,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `kernel(texts, *other_columns)` to chunks of `text` as an Arrow UDF of `return_type`.

    Only those columns are sent to the Python workers, and no shuffle is needed.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = iter_chunks(columns[0], chunk_bytes, *columns[1:])
        result = pa.concat_arrays(
            [kernel(*(column[rows] for column in columns)) for rows in chunks]
        )
        _release_unused_memory()
        return result

    # Mark the UDF nondeterministic, or Spark would re-evaluate it for every filter on its result.
    text_udf = F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()
    return text_udf(text_or_empty(), *other_columns)


def _release_unused_memory() -> None:
    """Return unused memory to the OS.

    Python workers are reused across stages, and each allocator would otherwise hold on to its peak
    allocation indefinitely.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def concat_with_terminator(
    texts: pa.Array, terminator: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each followed by `terminator`, and return the bytes and text offsets."""
    empty, terminator = (
        pa.scalar(value, pa.large_binary()) for value in (b"", terminator)
    )
    return from_binary(
        pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, terminator)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts in order, dictionary-encoded as `ids` into `vocabulary`.

    Text i contains the words from `bounds[i]` to `bounds[i + 1]`. `offsets` holds the starting byte
    offset of each word, as if the texts were joined with a one-byte separator.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = ALPHANUMERIC_TABLE
    ) -> TokenizedTexts:
        """Tokenize texts using one of this module's translation tables."""
        data, text_bounds = concat_with_terminator(texts, b" ")
        translated = np.frombuffer(
            data.tobytes().translate(translation_table), np.uint8
        )
        word_boundaries = np.flatnonzero(np.diff(translated != _SPACE, prepend=False))
        words_and_separators = to_binary(
            translated, np.append(word_boundaries, len(translated))
        )
        encoded = words_and_separators.take(
            np.arange(0, len(word_boundaries), 2)
        ).dictionary_encode()
        offsets = word_boundaries[::2].copy()
        ids = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary, ids, np.searchsorted(offsets, text_bounds), offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_group_ids(self.counts)

    def digests(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each vocabulary entry."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))

    def ids_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in another vocabulary, or -1 if it is missing."""
        local_ids = pc.index_in(vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        id_mapping = np.full(len(self.vocabulary), -1)
        id_mapping[local_ids[local_ids >= 0]] = np.flatnonzero(local_ids >= 0)
        return id_mapping[self.ids]
