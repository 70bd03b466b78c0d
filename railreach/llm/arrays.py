"""NumPy and Arrow array helpers for executor-side code."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_group_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the lengths of consecutive groups."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def to_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Build a list array with one list per group. `values` must be sorted by group id."""
    offsets = lengths_to_offsets(np.bincount(group_ids, minlength=num_groups))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary view of `data`, split at `offsets` (in elements, not bytes)."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(values: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets of a string or binary array without nulls; inverts `to_binary`."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    data = np.frombuffer(data_buffer[byte_offsets[0] : byte_offsets[-1]], dtype)
    return data, (byte_offsets - byte_offsets[0]) // data.itemsize
