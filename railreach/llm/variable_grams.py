"""Variable-length grams (VGRAM; Li, Wang and Yang 2007) and the effect of a single edit on them.

The gram at each position starts at the minimum length and is extended while the dictionary marks it
as frequent. Common substrings therefore produce long grams and rare ones short grams, which keeps
most inverted lists short. A gram that ends no later than the previous gram is subsumed and dropped.

A gram thus depends only on its own characters and the preceding one, so edits elsewhere leave it
unchanged. This bounds the set of grams in each word that an edit can affect.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railreach.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_binary,
    to_list_array,
    is_run_start,
    lengths_to_group_ids,
    concat_ranges,
    to_struct_array,
    mix64,
)

INDEX_ENTRY_SCHEMA = "struct<grams: long, affected: int, lists: array<long>>"

# Sentinel placed before and after each word. It is outside the Unicode code point range.
_BOUNDARY_MARKER = 0x110000


@dataclass(frozen=True)
class GramSettings:
    """Index tuning parameters. They affect the cost of a join but never its result.

    Grams are `shortest` to `longest` characters long. A gram is frequent if its count exceeds
    `frequent_share` times the number of words. A merge intersects `merged_lists` inverted lists.
    """

    shortest: int = 2
    longest: int = 4
    frequent_share: float = 0.1
    merged_lists: int = 5
    dictionary_size: int = 2**18


class _CodePointBuffer:
    """A flat array of the code points of a batch of words, with boundary markers around each word."""

    def __init__(self, words: pa.Array) -> None:
        self.sizes = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
        self.bounds, self.owners = lengths_to_offsets(self.sizes), lengths_to_group_ids(
            self.sizes
        )
        self.word_ends = self.bounds[1:][self.owners]
        utf32_bytes = from_binary(words)[0].tobytes().decode().encode("utf-32-le")
        self.points = np.full(len(self.owners), _BOUNDARY_MARKER, np.uint64)
        self.points[concat_ranges(self.bounds[:-1] + 1, self.sizes - 2)] = (
            np.frombuffer(utf32_bytes, "<u4")
        )

    def fixed_grams(
        self, settings: GramSettings
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each allowed length, yield the hash and end offset of the gram at every position."""
        padded = np.concatenate([self.points, np.zeros(settings.longest, np.uint64)])
        hashes = np.ones_like(self.points)
        starts = np.arange(len(self.points))
        for length in range(1, settings.longest + 1):
            hashes = hashes * GOLDEN_GAMMA + padded[length - 1 :][: len(hashes)]
            if length >= settings.shortest:
                yield hashes, starts + length


def count_grams(words: pa.Array, settings: GramSettings) -> pa.RecordBatch:
    """Count the grams of every allowed length in `words`, returning each `gram` hash and its `count`."""
    buffer = _CodePointBuffer(words)
    hashes_by_length = [
        hashes[ends <= buffer.word_ends]
        for hashes, ends in buffer.fixed_grams(settings)
    ]
    grams, counts = np.unique(np.concatenate(hashes_by_length), return_counts=True)
    return pa.record_batch({"gram": grams.view(np.int64), "count": counts})


class PositionalGrams(NamedTuple):
    """The grams of a batch of words in order, with their offsets in the code point buffer."""

    owners: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class GramDictionary:
    """Counts of the most frequent grams in a vocabulary of size `words`. Other grams count as zero."""

    def __init__(
        self, gram_counts: pa.Table, words: int, settings: GramSettings
    ) -> None:
        grams = np.append(gram_counts["gram"].to_numpy(), -1).view(np.uint64)
        order = np.argsort(grams)
        self._grams = grams[order]
        self._counts = np.append(gram_counts["count"].to_numpy(), 0)[order]
        self._frequent = settings.frequent_share * words
        self.settings = settings

    def decompose(self, words: pa.Array) -> PositionalGrams:
        """Decompose words into variable-length grams."""
        return self._decomposed(_CodePointBuffer(words))

    def entries(self, words: pa.Array) -> pa.StructArray:
        """Build each word's index entry, following `INDEX_ENTRY_SCHEMA`.

        `grams` is a bitmask of the word's grams, and `affected` is the maximum number of grams that
        one edit can destroy. `lists` holds the keys of the inverted list merges containing the word:
        for each edit, the merge of the rarest unaffected grams. Two words within one edit of each
        other share at least one key.
        """
        buffer = _CodePointBuffer(words)
        grams = self._decomposed(buffer)
        bitmasks = np.zeros(len(words), np.uint64)
        np.bitwise_or.at(
            bitmasks, grams.owners, np.uint64(1) << mix64(grams.hashes) % 64
        )

        edits = _EditPositions(buffer, grams)
        max_affected = np.zeros(len(words), np.int64)
        np.maximum.at(max_affected, edits.owners, edits.beyond - edits.first)
        merge_keys = self._merges(buffer, grams, edits)
        order = np.lexsort((merge_keys, edits.owners))
        distinct = order[is_run_start(edits.owners[order], merge_keys[order])]
        keys_by_word = to_list_array(
            pa.array(merge_keys[distinct]), edits.owners[distinct], len(words)
        )
        return to_struct_array(
            grams=bitmasks.view(np.int64),
            affected=max_affected.astype(np.int32),
            lists=keys_by_word,
        )

    def _count(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._grams, hashes)
        return np.where(self._grams[indices] == hashes, self._counts[indices], 0)

    def _decomposed(self, buffer: _CodePointBuffer) -> PositionalGrams:
        active = np.arange(len(buffer.points))
        hashes = np.zeros_like(buffer.points)
        ends = np.zeros_like(active)
        for candidate_hashes, candidate_ends in buffer.fixed_grams(self.settings):
            active = active[candidate_ends[active] <= buffer.word_ends[active]]
            hashes[active], ends[active] = (
                candidate_hashes[active],
                candidate_ends[active],
            )
            active = active[self._count(hashes[active]) > self._frequent]
        starts = np.flatnonzero(np.diff(ends, prepend=0) > 0)
        return PositionalGrams(
            buffer.owners[starts], hashes[starts], starts, ends[starts]
        )

    def _merges(
        self, buffer: _CodePointBuffer, grams: PositionalGrams, edits: _EditPositions
    ) -> np.ndarray:
        """Return a merge key for each edit: a hash of the rarest grams it leaves unaffected.

        The inverted lists are positional. Grams before the edit keep their distance from the start
        of the word and grams after it their distance from the end, so positions are measured in the
        longer of the two words.
        """
        by_rarity = np.lexsort((grams.hashes, self._count(grams.hashes), grams.owners))
        offsets = lengths_to_offsets(
            np.bincount(grams.owners, minlength=len(buffer.sizes))
        )
        positions = (grams.starts - buffer.bounds[grams.owners]).view(np.uint64)
        list_keys = np.stack(
            [mix64(mix64(grams.hashes) + positions + shift) for shift in (0, 1)]
        )

        merge_keys = mix64((buffer.sizes[edits.owners] + edits.inserts).view(np.uint64))
        remaining = np.full(len(merge_keys), self.settings.merged_lists)
        rank = offsets[edits.owners]
        end_rank = offsets[edits.owners + 1]
        pending = np.flatnonzero(rank < end_rank)
        while len(pending):
            gram_indices = by_rarity[rank[pending]]
            is_after = gram_indices >= edits.beyond[pending]
            is_unaffected = is_after | (gram_indices < edits.first[pending])
            merge_keys[pending] += (
                list_keys[edits.inserts[pending] * is_after, gram_indices]
                * is_unaffected
            )
            remaining[pending] -= is_unaffected
            rank[pending] += 1
            pending = pending[
                (remaining[pending] > 0) & (rank[pending] < end_rank[pending])
            ]
        return merge_keys.view(np.int64)


class _EditPositions:
    """All possible edit positions: each character (substitution or deletion) and each gap (insertion).

    An edit can affect the grams in the range [`first`, `beyond`). Adjacent positions that affect the
    same grams are deduplicated.
    """

    def __init__(self, buffer: _CodePointBuffer, grams: PositionalGrams) -> None:
        char_positions, gap_positions = (
            concat_ranges(buffer.bounds[:-1] + 1, buffer.sizes - n) for n in (2, 1)
        )
        positions = np.concatenate([char_positions, gap_positions])
        is_insert = np.repeat([0, 1], [len(char_positions), len(gap_positions)])
        gram_start = np.searchsorted(grams.ends, positions, "right")
        gram_end = np.searchsorted(grams.starts, positions + 1 - is_insert, "right")
        columns = buffer.owners[positions], is_insert, gram_start, gram_end
        is_distinct = is_run_start(*columns)
        self.owners, self.inserts, self.first, self.beyond = (
            column[is_distinct] for column in columns
        )
