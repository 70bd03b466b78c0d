"""Detect licence notices with an exact set containment join between text blocks and templates.

The first pass computes the corpus frequency of each template word, giving the ordering that the
join's filters require. The second pass joins each block to the templates map-side, so no text is
shuffled. Words outside the template vocabulary cannot add to an overlap and are dropped from the
sets. Templates too large to broadcast together are split into chunks, with both passes run per chunk.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A block ends
at a line that ends a sentence or has no words, so a line-wrapped notice stays in one block. A long
block can contain a short template's words by chance, so they must also be close together: each
match is verified with a sliding window 1.5 times the length of the template. A multi-block
template, such as a full licence, is matched against each whole document as a single block.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railreach.llm.arrays import to_list_array, lengths_to_group_ids, to_struct_array
from railreach.llm.containment import TemplateIndex
from railreach.llm.license_notices import (
    LICENSE_NAMES,
    NOTICE_TEMPLATES,
    FULL_LICENSE_TEXTS,
)
from railreach.llm.texts import (
    TokenizedTexts,
    iter_chunks,
    apply_text_udf,
    concat_with_terminator,
    text_or_empty,
)
from railreach.operators.scratch import written
from railreach.operators.sizing import BROADCAST_BYTES_KEY, get_size_limit

Templates = Sequence[tuple[str, str]]

# Upper bound on the index size, in bytes per byte of template text.
_INDEX_MEMORY_FACTOR = 8
_SCAN_RESULT_SCHEMA = (
    "struct<n_words: long, mentions: array<struct<word: long, label: string>>, notices: "
    "array<struct<start_word: long, end_word: long, label: string, containment: double>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Templates = NOTICE_TEMPLATES + FULL_LICENSE_TEXTS,
    threshold: float = 0.9,
    names: Mapping[str, str] = LICENSE_NAMES,
) -> DataFrame:
    """Detect the licences declared in each document. Return `doc_id`, `n_words` and these columns:

    - `notices`: every block, from `start_word` to `end_word` (exclusive), in which some window
      contains at least a `threshold` fraction of a template's distinct words, with the template's
      `label` and the highest such fraction as `containment`.
    - `mentions`: every `word` offset at which one of `names` starts, with its `label`.
    - `labels`: the sorted, distinct labels from notices and mentions.
    - `score`: the highest containment among the notices, or 0 if there are none.

    `templates` are (label, text) pairs; a template without words never matches. A null or empty
    document yields a word count of zero and empty lists.
    """
    first_chunk, *other_chunks = _parts(
        templates,
        get_size_limit(docs.sparkSession, BROADCAST_BYTES_KEY) // _INDEX_MEMORY_FACTOR,
    )
    result_df = docs.select(
        "doc_id",
        "text",
        _build_scan_column(docs, first_chunk, threshold, names).alias("found"),
    )
    for chunk in other_chunks:
        merged_result = F.col("found").withField(
            "notices", F.concat("found.notices", "more.notices")
        )
        scanned_df = written(result_df).withColumn(
            "more", _build_scan_column(docs, chunk, threshold, {})
        )
        result_df = scanned_df.withColumn("found", merged_result).drop("more")
    return (
        result_df.select("doc_id", "found.*")
        .withColumn("notices", F.sort_array("notices"))
        .withColumn(
            "labels", F.array_sort(F.array_union("mentions.label", "notices.label"))
        )
        .withColumn("score", F.coalesce(F.array_max("notices.containment"), F.lit(0.0)))
    )


def _parts(templates: Templates, max_bytes: int) -> Iterator[Templates]:
    """Yield one or more chunks of at most `max_bytes`. An oversized template gets its own chunk."""
    chunk, remaining_bytes = [], max_bytes
    for label, text in templates:
        size = len(text.encode())
        if chunk and size > remaining_bytes:
            yield chunk
            chunk, remaining_bytes = [], max_bytes
        chunk.append((label, text))
        remaining_bytes -= size
    yield chunk


def _build_scan_column(
    docs: DataFrame, templates: Templates, threshold: float, names: Mapping[str, str]
) -> Column:
    texts = pa.array([text for _, text in templates], pa.string())
    words = TokenizedTexts.of(texts)
    labels = [label for label, _ in templates]
    is_multi_block = (
        np.diff(np.searchsorted(_find_block_offsets(texts, words), words.bounds)) > 1
    )
    frequencies = _compute_word_frequencies(docs, words.vocabulary)
    scanner = _LicenseScanner(
        words, labels, is_multi_block, frequencies, threshold, names
    )
    return apply_text_udf(scanner.scan, _SCAN_RESULT_SCHEMA)


def _compute_word_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Count the occurrences of each vocabulary word in the corpus."""
    totals = (
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(partial(_count_words, vocabulary), "word long, occurrences long")
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    return np.bincount(
        totals["word"].to_numpy(), totals["occurrences"].to_numpy(), len(vocabulary)
    )


def _count_words(
    vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(vocabulary), np.int64)
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            word_ids = TokenizedTexts.of(batch["text"][chunk]).ids_in(vocabulary)
            counts += np.bincount(word_ids[word_ids >= 0], minlength=len(counts))
    yield pa.record_batch(
        {"word": np.flatnonzero(counts), "occurrences": counts[counts > 0]}
    )


class _LicenseScanner:
    """Matches texts against indexed templates and licence names. Serialized to every task."""

    def __init__(
        self,
        templates: TokenizedTexts,
        labels: Sequence[str],
        is_multi_block: np.ndarray,
        frequencies: np.ndarray,
        threshold: float,
        names: Mapping[str, str],
    ) -> None:
        rarest_first = np.argsort(frequencies, kind="stable")
        ranks = np.argsort(rarest_first)[templates.ids]
        ranks_by_template = [
            ranks[start:end]
            for start, end in zip(templates.bounds, templates.bounds[1:])
        ]
        self.vocabulary = templates.vocabulary.take(rarest_first)

        def build_index(mask: np.ndarray) -> TemplateIndex:
            # Keep unselected templates as empty sets so that template IDs match in both indexes.
            word_sets = [
                words if is_selected else words[:0]
                for words, is_selected in zip(ranks_by_template, mask)
            ]
            return TemplateIndex(word_sets, len(self.vocabulary), threshold)

        self.for_blocks = build_index(~is_multi_block)
        self.for_texts = build_index(is_multi_block)
        self.stretches = templates.counts * 3 // 2
        self.labels = pa.array(labels, pa.string())
        self.names = TokenizedTexts.of(pa.array(list(names), pa.string()))
        self.name_labels = pa.array(list(names.values()), pa.string())

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts.of(texts)
        notices = self._notices(words, _find_block_offsets(texts, words))
        return to_struct_array(
            n_words=words.counts, mentions=self._mentions(words), notices=notices
        )

    def _notices(
        self, words: TokenizedTexts, block_offsets: np.ndarray
    ) -> pa.ListArray:
        ranks = words.ids_in(self.vocabulary)
        block_matches = self._matches(self.for_blocks, ranks, block_offsets)
        doc_matches = self._matches(self.for_texts, ranks, words.bounds)
        starts, ends, template_ids, containment = map(
            np.concatenate, zip(block_matches, doc_matches)
        )
        doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
        notices = to_struct_array(
            start_word=starts - words.bounds[doc_indices],
            end_word=ends - words.bounds[doc_indices],
            label=self.labels.take(template_ids),
            containment=containment,
        )
        return to_list_array(
            notices.take(np.argsort(doc_indices, kind="stable")),
            doc_indices,
            len(words.counts),
        )

    def _matches(
        self, index: TemplateIndex, ranks: np.ndarray, block_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end, template ID and containment of each window-verified match.

        A window can only match if its whole block does, so the block-level join finds all candidates.
        """
        candidates = index.join(
            lengths_to_group_ids(np.diff(block_offsets))[ranks >= 0], ranks[ranks >= 0]
        )
        starts = block_offsets[candidates.sets]
        ends = block_offsets[candidates.sets + 1]
        overlaps = np.zeros(len(starts), np.int64)
        for i, (start, end, template_id) in enumerate(
            zip(starts, ends, candidates.templates)
        ):
            template_words = index.words[index.starts[template_id] :][
                : index.sizes[template_id]
            ]
            overlaps[i] = _max_distinct_in_window(
                ranks[start:end], template_words, self.stretches[template_id]
            )
        is_match = overlaps >= index.needed[candidates.templates]
        sizes = index.sizes[candidates.templates]
        return (
            starts[is_match],
            ends[is_match],
            candidates.templates[is_match],
            (overlaps / sizes)[is_match],
        )

    def _mentions(self, words: TokenizedTexts) -> pa.ListArray:
        word_ids = words.ids_in(self.names.vocabulary)
        word_to_doc = words.owners()
        matches = [np.empty((0, 2), np.int64)]
        for name_id in np.flatnonzero(self.names.counts):
            name_words = self.names.ids[
                self.names.bounds[name_id] : self.names.bounds[name_id + 1]
            ]
            starts = np.flatnonzero(word_ids == name_words[0])
            starts = starts[
                starts + len(name_words) <= words.bounds[word_to_doc[starts] + 1]
            ]
            starts = starts[
                (
                    word_ids[starts[:, None] + np.arange(len(name_words))] == name_words
                ).all(axis=1)
            ]
            matches.append(np.column_stack([starts, np.full(len(starts), name_id)]))
        starts, name_ids = np.unique(np.concatenate(matches), axis=0).T
        doc_indices = word_to_doc[starts]
        mentions = to_struct_array(
            word=starts - words.bounds[doc_indices],
            label=self.name_labels.take(name_ids),
        )
        return to_list_array(mentions, doc_indices, len(words.counts))


def _max_distinct_in_window(
    block: np.ndarray, template_words: np.ndarray, window_size: int
) -> int:
    """Return the maximum number of distinct template words in any sliding window over a block."""
    positions = np.flatnonzero(np.isin(block, template_words))
    positions = positions[np.argsort(block[positions], kind="stable")]
    # An occurrence counts in windows ending at or after it, until it repeats or leaves the window.
    expiry_positions = positions + window_size
    repeat_indices = np.flatnonzero(np.diff(block[positions]) == 0)
    expiry_positions[repeat_indices] = np.minimum(
        expiry_positions[repeat_indices], positions[repeat_indices + 1]
    )
    expired_counts = np.searchsorted(
        np.sort(expiry_positions), np.sort(positions), "right"
    )
    return int((np.arange(1, len(positions) + 1) - expired_counts).max())


def _find_block_offsets(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Return the index of each block's first word, followed by the total word count."""
    text_bytes = concat_with_terminator(texts, b" ")[0]
    newline_offsets = np.flatnonzero(text_bytes == ord("\n"))
    line_end_bytes = text_bytes[
        newline_offsets - 1 - (text_bytes[newline_offsets - 1] == ord("\r"))
    ]
    next_word = np.searchsorted(words.offsets, newline_offsets)
    ends_block = np.isin(line_end_bytes, list(b".!?")) | (
        np.diff(next_word, prepend=0) == 0
    )
    return np.union1d(words.bounds, next_word[ends_block])
