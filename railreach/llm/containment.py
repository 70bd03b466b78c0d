"""Exact set containment join between word sets and templates (based on Xiao et al. 2008).

A set matches a template if it contains at least a `threshold` fraction of the template's words.
With words ordered globally, rarest first, a matching pair must share a word in their prefixes. Only
prefixes are indexed (prefix filtering), so common words generate no candidates and no match is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from railreach.llm.arrays import (
    lengths_to_offsets,
    lengths_to_group_ids,
    concat_ranges,
    runs,
)


class TemplateMatches(NamedTuple):
    """Sorted (set, template) pairs, with the fraction of the template contained in the set."""

    sets: np.ndarray
    templates: np.ndarray
    containment: np.ndarray


class TemplateIndex:
    """An inverted index of templates, each a set of word ranks from 0 (rarest) to `vocabulary_size` - 1."""

    def __init__(
        self, templates: Sequence[np.ndarray], vocabulary_size: int, threshold: float
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold is a share above 0, up to 1.")
        word_sets = [np.unique(template) for template in templates]
        self.width = max(vocabulary_size, 1)
        self.sizes = np.array([len(template) for template in word_sets], np.int64)
        self.words = np.concatenate([np.empty(0, np.int64), *word_sets])
        self.starts = lengths_to_offsets(self.sizes)[:-1]
        self.needed = np.maximum(np.ceil(threshold * self.sizes - 1e-9), 1).astype(
            np.int64
        )

        prefix_lengths = self.sizes - self.needed + 1
        prefix_words = self.words[concat_ranges(self.starts, prefix_lengths)]
        word_order = np.argsort(prefix_words, kind="stable")
        self.posted_templates = lengths_to_group_ids(prefix_lengths)[word_order]
        self.posted_positions = concat_ranges(0, prefix_lengths)[word_order]
        self.postings = lengths_to_offsets(
            np.bincount(prefix_words, minlength=self.width)
        )

    def join(self, set_ids: np.ndarray, words: np.ndarray) -> TemplateMatches:
        """Return all template matches for sets given as (set id, word rank) pairs."""
        member_keys = np.sort(set_ids * self.width + words)
        member_keys = member_keys[runs(member_keys)[0]]
        set_ids, template_ids = self.candidates(*np.divmod(member_keys, self.width))

        sizes = self.sizes[template_ids]
        probe_keys = np.repeat(set_ids, sizes) * self.width
        probe_keys += self.words[concat_ranges(self.starts[template_ids], sizes)]
        is_present = (
            member_keys[np.searchsorted(member_keys, probe_keys, "right") - 1]
            == probe_keys
        )
        overlap = np.bincount(lengths_to_group_ids(sizes), is_present, len(set_ids))
        is_match = overlap >= self.needed[template_ids]
        return TemplateMatches(
            set_ids[is_match],
            template_ids[is_match],
            overlap[is_match] / sizes[is_match],
        )

    def candidates(
        self, set_ids: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (set, template) pairs that pass the length, prefix and positional filters.

        The input pairs must be distinct and sorted by set id and word rank.
        """
        set_sizes = runs(set_ids)[1]
        hit_counts = np.diff(self.postings)[words]
        probe = lengths_to_group_ids(hit_counts)
        posting = concat_ranges(self.postings[words], hit_counts)
        size = np.repeat(set_sizes, set_sizes)[probe]
        position = concat_ranges(0, set_sizes)[probe]
        template = self.posted_templates[posting]

        is_long_enough = size >= self.needed[template]
        is_in_prefix = position <= size - self.needed[template]
        passed = np.flatnonzero(is_long_enough & is_in_prefix)
        passed = passed[np.lexsort((template[passed], set_ids[probe[passed]]))]

        # Positional filter: past the last shared prefix word, the shorter suffix bounds the overlap.
        first, prefix_overlap = runs(set_ids[probe[passed]], template[passed])
        last = passed[first + prefix_overlap - 1]
        template_remaining = (
            self.sizes[template[last]] - self.posted_positions[posting[last]]
        )
        max_overlap = (
            prefix_overlap
            + np.minimum(size[last] - position[last], template_remaining)
            - 1
        )
        last = last[max_overlap >= self.needed[template[last]]]
        return set_ids[probe[last]], template[last]
