"""Test text chunking and tokenization against plain Python equivalents."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from railreach.llm.texts import (
    ALPHANUMERIC_TABLE,
    WHITESPACE_LOWERCASE_TABLE,
    TokenizedTexts,
    iter_chunks,
    stretches,
)
from tests.llm.support import lower, tokenize


def split(texts: list[str], translation_table: bytes) -> list[list[str]]:
    tokenized = TokenizedTexts.of(
        pa.array(["sliced off", *texts])[1:], translation_table
    )
    tokens = [
        word.decode() for word in tokenized.vocabulary.take(tokenized.ids).to_pylist()
    ]
    return [
        tokens[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ9 _\n\x00\x1cÉ\u00a0😀"), max_size=5))
def test_tokenization_matches_regex_reference(texts):
    assert split(texts, ALPHANUMERIC_TABLE) == [tokenize(text) for text in texts]
    assert split(texts, WHITESPACE_LOWERCASE_TABLE) == [
        re.findall(r"[^ \t-\r]+", lower(text)) for text in texts
    ]


def test_chunks_contain_each_row_once_without_splitting_texts():
    texts = pa.array(["a", "b" * 5000, "", "c", "d" * 900])
    assert [texts[row_slice].to_pylist() for row_slice in iter_chunks(texts, 1200)] == [
        ["a"],
        ["b" * 5000],
        ["", "c"],
        ["d" * 900],
    ]


@settings(deadline=None, database=None)
@given(st.text("aZ9 _]^\n\x00É😀", max_size=60), st.integers(1, 9))
def test_segments_cover_full_text_without_splitting_words(text, limit):
    for translation_table in (ALPHANUMERIC_TABLE, WHITESPACE_LOWERCASE_TABLE):
        segments = stretches(
            pa.array(["sliced off", text])[1:], translation_table, limit
        )
        segment_texts = [
            segment.cast(pa.large_string())[0].as_py() for segment in segments
        ]
        assert "".join(segment_texts) == text
        assert [sum(split(segment_texts, translation_table), [])] == split(
            [text], translation_table
        )
