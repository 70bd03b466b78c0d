"""Encode texts as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import os
from array import array
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from railreach.llm.arrays import from_binary, to_binary
from railreach.llm.texts import (
    WHITESPACE_CASED_TABLE,
    TokenizedTexts,
    apply_text_udf,
    concat_with_terminator,
)

_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 4096
# UTF-8 lead byte of U+00C0 to U+00FF, which are all letters except U+00D7 and U+00F7.
_LATIN_UTF8_LEAD_BYTE = 0xC3
# Synthetic text covering every kind of boundary that word-level encoding splits on.
_PROBE_TEXT = " It's  one,two.\tThree... 4.5 café,\r\n\nend.) \v\fI "


class Encoder:
    """Encodes a text as token ids, without special tokens, and appends `end_id`.

    With `by_word`, each worker caches the ids of individual words, which is several times faster.
    This is only correct for tokenizers that discard whitespace and never merge a letter with a
    following comma or period. A tokenizer that fails this check on a probe text is rejected.
    """

    def __init__(
        self, vocabulary_file: str, end_id: int, by_word: bool = False
    ) -> None:
        tokenizer = Tokenizer.from_str(
            Path(vocabulary_file).read_text(encoding="utf-8")
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self._by_word = by_word
        self._definition = tokenizer.to_str()
        max_id = max(end_id, *tokenizer.get_vocab().values())
        #: The smallest little-endian integer type that fits every id.
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
        if by_word:
            probe = pa.array([_PROBE_TEXT])
            expected_ids = _encode_texts(tokenizer, self.dtype, probe.to_pylist())
            if (
                _encode_by_word(tokenizer, self.dtype, {}, probe).to_pylist()
                != expected_ids
            ):
                raise ValueError(
                    "This tokenizer gives other ids when texts are encoded by word."
                )

    def ids(self, spark: SparkSession) -> Column:
        """Return the token ids of `text` as a binary column of `dtype` integers. Null is treated as empty."""
        # Workers reuse a broadcast value across tasks, so anything cached in this dict is reused too.
        state = spark.sparkContext.broadcast({"definition": self._definition})
        return apply_text_udf(
            partial(_encode_batch, state, self.dtype, self.end_id, self._by_word),
            "binary",
        )


def _encode_batch(
    state: Broadcast, dtype: np.dtype, end_id: int, by_word: bool, texts: pa.Array
) -> pa.Array:
    worker_state = state.value
    if "tokenizer" not in worker_state:
        # Spark allocates one core per task, so tokenizer threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        worker_state.update(
            tokenizer=Tokenizer.from_str(worker_state["definition"]), words={}
        )
    if by_word:
        ids = _encode_by_word(
            worker_state["tokenizer"], dtype, worker_state["words"], texts
        )
    else:
        ids = pa.array(
            _encode_texts(worker_state["tokenizer"], dtype, texts.to_pylist()),
            pa.binary(),
        )
    return to_binary(
        *concat_with_terminator(ids, np.array(end_id, dtype).tobytes())
    ).cast(pa.binary())


def _encode_texts(
    tokenizer: Tokenizer, dtype: np.dtype, texts: list[str]
) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [array(dtype.char, encoding.ids).tobytes() for encoding in encodings]


def _encode_by_word(
    tokenizer: Tokenizer, dtype: np.dtype, cache: dict[bytes, bytes], texts: pa.Array
) -> pa.Array:
    words = TokenizedTexts.of(
        _normalize_for_word_reuse(texts, _ignores_initial_case(tokenizer)),
        WHITESPACE_CASED_TABLE,
    )
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    encoded = list(map(cache.get, vocabulary))
    cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
    for start in range(0, len(cache_misses), _WORDS_PER_CALL):
        indices = cache_misses[start : start + _WORDS_PER_CALL]
        new_ids = _encode_texts(
            tokenizer, dtype, [word.decode() for word in vocabulary[indices]]
        )
        for index, ids in zip(indices, new_ids):
            encoded[index] = ids
        if len(cache) < _WORD_CACHE_SIZE:
            cache.update(
                pair for pair in zip(vocabulary[indices], new_ids) if len(pair[0]) <= 32
            )
    ids, offsets = from_binary(pa.array(encoded, pa.large_binary()).take(words.ids))
    return to_binary(ids, offsets[words.bounds])


def _ignores_initial_case(tokenizer: Tokenizer) -> bool:
    """Return True if the case of a word's first letter does not affect its token ids."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    lowercases = (
        tokenizer.normalizer is not None
        and tokenizer.normalizer.normalize_str("Ab") == "ab"
    )
    return lowercases and not any(
        token.content.lstrip()[:1].isalpha() for token in added_tokens
    )


def _normalize_for_word_reuse(texts: pa.Array, lowercase_initials: bool) -> pa.Array:
    """Normalize texts to raise the word cache hit rate without changing their token ids.

    Inserts a space between a letter and a following comma or period. With `lowercase_initials`, a
    word-initial A-Z is lowercased, but only if a letter follows: before a combining accent,
    lowercasing could change how the two compose.
    """
    data, offsets = concat_with_terminator(texts, b"  ")
    if lowercase_initials:
        data, capitals = data.copy(), np.flatnonzero(
            (data >= ord("A")) & (data <= ord("Z"))
        )
        following = capitals + 1 + (data[capitals + 1] == _LATIN_UTF8_LEAD_BYTE)
        data[
            capitals[
                (data[capitals - 1] <= ord(" "))
                & _is_last_byte_of_letter(data, following)
            ]
        ] |= 0x20
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    punctuation = punctuation[_is_last_byte_of_letter(data, punctuation - 1)]
    return to_binary(
        np.insert(data, punctuation, ord(" ")),
        offsets + np.searchsorted(punctuation, offsets),
    )


def _is_last_byte_of_letter(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that hold the last byte of an ASCII or Latin-1 letter."""
    last_byte = data[positions] | 0x20
    is_latin = (data[positions - 1] == _LATIN_UTF8_LEAD_BYTE) & (
        last_byte != "÷".encode()[1]
    )
    return is_latin | ((last_byte >= ord("a")) & (last_byte <= ord("z")))
