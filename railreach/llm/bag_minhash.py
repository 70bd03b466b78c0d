"""Bags (multisets) of word shingles, and two sketches of their weighted Jaccard similarity.

The similarity of two bags is the sum of their per-shingle minimum counts divided by the sum of the
maximum counts. BagMinHash signatures (Ertl 2018) match in each slot with exactly that probability.
Parity bitmaps (Sandes, Teodoro and Melo 2020) give a guaranteed upper bound on it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from railreach.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    lengths_to_group_ids,
    concat_ranges,
    runs,
    mix64,
)
from railreach.llm.texts import TokenizedTexts

# The text index and shingle hash are packed into one 64-bit key, so a single sort counts all bags.
_HASH_BITS = np.uint64(48)
_MAX_TEXTS_PER_BATCH = 2**16
# Arrival times are integer ticks, so they do not depend on how many steps are summed per batch.
_TICKS_PER_UNIT = 2.0**40
_INFINITE_TIME = np.iinfo(np.int64).max
_BITMAP_WORDS_PER_BATCH = 2**20


@dataclass(frozen=True)
class Bags:
    """Shingle bags stored as sorted, distinct (text index, shingle hash) pairs with their counts."""

    texts: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Bags:
        """Build bags of `shingle_size`-word shingles. Shorter or empty texts yield one shingle."""
        if len(texts) > _MAX_TEXTS_PER_BATCH:
            raise ValueError(
                f"At most {_MAX_TEXTS_PER_BATCH} texts can be taken at once."
            )
        tokens = TokenizedTexts.of(texts)
        padded = np.insert(
            tokens.digests()[tokens.ids], np.repeat(tokens.bounds[1:], shingle_size), 0
        )
        hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            hashes = hashes * GOLDEN_GAMMA + padded[offset : offset + len(hashes)]
        text_starts = tokens.bounds[:-1] + shingle_size * np.arange(len(texts))
        for text_id in np.flatnonzero(tokens.counts == 0):
            hashes[text_starts[text_id]] = xxhash.xxh3_64_intdigest(
                texts[text_id].as_buffer()
            )

        sizes = np.maximum(tokens.counts - shingle_size + 1, 1)
        hashes = (
            mix64(hashes[concat_ranges(text_starts, sizes)])
            >> np.uint64(64) - _HASH_BITS
        )
        keys = np.sort(
            lengths_to_group_ids(sizes).astype(np.uint64) << _HASH_BITS | hashes
        )
        run_starts, counts = runs(keys)
        text_ids, shingles = np.divmod(keys[run_starts], np.uint64(1) << _HASH_BITS)
        return cls(text_ids.astype(np.int64), shingles, counts, sizes)

    def similarities(self, other: Bags) -> np.ndarray:
        """Compute the exact weighted Jaccard similarity to the bag at the same index in `other`."""
        left_keys, right_keys = (
            bags.texts.view(np.uint64) << _HASH_BITS | bags.shingles
            for bags in (self, other)
        )
        match_idx = np.searchsorted(right_keys, left_keys, "right") - 1
        min_counts = np.minimum(self.counts, other.counts[match_idx]) * (
            right_keys[match_idx] == left_keys
        )
        intersection = np.bincount(self.texts, min_counts, len(self.sizes))
        return intersection / (self.sizes + other.sizes - intersection)

    def signatures(self, num_slots: int) -> np.ndarray:
        """Compute BagMinHash signatures: the earliest relevant Poisson point per bag and slot.

        Each shingle has a rate-1 Poisson process for each weight level 1, 2, 3, ..., seeded by its
        hash, whose points are assigned to random slots. A point is relevant if its level does not
        exceed the shingle's count. Levels are grouped into ranges (1, 2, 3-4, 5-8, ...), each
        sampled as one process with the combined rate, and a point's level is found by bisecting the
        range with its random bits. A count of n therefore needs O(log n) processes. Each process
        stops once it passes the maximum time in the bag's signature, usually at its first point.
        """
        num_ranges = np.frexp(self.counts - 1)[1] + 1
        shingle_idx = lengths_to_group_ids(num_ranges)
        range_idx = concat_ranges(0, num_ranges)
        level_offsets = 1 << range_idx >> 1
        rates = np.maximum(level_offsets, 1)
        relevant_levels = self.counts[shingle_idx] - level_offsets
        seeds = mix64(
            self.shingles[shingle_idx] | range_idx.astype(np.uint64) << _HASH_BITS
        )
        bag_ids = self.texts[shingle_idx]
        last_times = np.zeros(len(shingle_idx), np.int64)

        min_times = np.full((len(self.sizes), num_slots), _INFINITE_TIME)
        num_drawn = 0
        while len(seeds):
            steps = np.arange(
                num_drawn, num_drawn + 1 + num_drawn // 3, dtype=np.uint64
            )
            num_drawn += len(steps)
            draws = mix64(seeds[:, None] + steps * GOLDEN_GAMMA)
            intervals = (
                -np.log(((draws >> np.uint64(12)) + 0.5) * 2.0**-52)
                * (_TICKS_PER_UNIT / rates)[:, None]
            )
            times = last_times[:, None] + np.cumsum(intervals.astype(np.int64), axis=1)

            process, step = np.nonzero(times < min_times.max(axis=1)[bag_ids, None])
            random_bits = (mix64(draws[process, step]) >> np.uint64(1)).astype(np.int64)
            is_relevant = (random_bits & (rates[process] - 1)) < relevant_levels[
                process
            ]
            flat_idx = bag_ids[process] * num_slots + (random_bits >> 32) % num_slots
            np.minimum.at(
                min_times.ravel(),
                flat_idx[is_relevant],
                times[process, step][is_relevant],
            )

            active = np.flatnonzero(times[:, -1] < min_times.max(axis=1)[bag_ids])
            seeds = seeds[active]
            rates = rates[active]
            relevant_levels = relevant_levels[active]
            bag_ids = bag_ids[active]
            last_times = times[active, -1]
        return min_times

    def bitmaps(self) -> ParityBitmaps:
        """Build parity bitmaps with 4 to 8 bits per shingle occurrence; each flips one hashed bit."""
        widths = 1 << np.frexp((self.sizes - 1) // 16 | 1)[1].astype(np.int64)
        offsets = lengths_to_offsets(widths)
        text_ids = np.repeat(self.texts, self.counts)
        occurrence_idx = concat_ranges(0, self.counts).astype(np.uint64)
        hashes = mix64(
            np.repeat(self.shingles, self.counts) + occurrence_idx * GOLDEN_GAMMA
        ).view(np.int64)
        bit_positions = 64 * offsets[text_ids] + (hashes & (64 * widths[text_ids] - 1))
        flip_counts = np.bincount(bit_positions, minlength=64 * offsets[-1])
        return ParityBitmaps(
            np.packbits(flip_counts & 1).view(np.uint64), offsets, self.sizes
        )


@dataclass(frozen=True)
class ParityBitmaps:
    """Parity bitmaps for bags of the given `sizes`. Each spans a power-of-two number of `words`."""

    words: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray

    def ceilings(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute an upper bound on the similarity of each pair of bags.

        Shared occurrences cancel under XOR, so each differing bit implies an occurrence present in
        only one bag. The longer bitmap is first XOR-folded to the length of the shorter one.
        """
        widths = np.diff(self.bounds)
        pair_widths = np.minimum(widths[left], widths[right])
        min_diff = np.abs(self.sizes[left] - self.sizes[right])
        for width in np.unique(widths):
            pair_idx = np.flatnonzero(pair_widths == width)
            if len(pair_idx) == 0:
                continue
            foldable = np.flatnonzero(widths >= width)
            blocks = self.words[
                concat_ranges(self.bounds[foldable], widths[foldable])
            ].reshape(-1, width)
            folded = np.bitwise_xor.reduceat(
                blocks, lengths_to_offsets(widths[foldable] // width)[:-1]
            )
            row_idx = np.cumsum(widths >= width) - 1
            for batch in np.array_split(
                pair_idx, 1 + len(pair_idx) * width // _BITMAP_WORDS_PER_BATCH
            ):
                popcounts = np.bitwise_count(
                    folded[row_idx[left[batch]]] ^ folded[row_idx[right[batch]]]
                )
                min_diff[batch] = np.maximum(
                    min_diff[batch], popcounts.sum(axis=1, dtype=np.int64)
                )
        total_size = self.sizes[left] + self.sizes[right]
        return (total_size - min_diff) / (total_size + min_diff)


def hash_bands(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH bucket key per signature and band. Keys match if all slots in the band do."""
    band_slots = signatures.view(np.uint64).reshape(len(signatures), num_bands, -1)
    keys = np.arange(num_bands, dtype=np.uint64)
    for slot in range(band_slots.shape[2]):
        keys = mix64(keys) + band_slots[:, :, slot]
    return keys.view(np.int64)
