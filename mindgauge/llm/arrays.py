"""NumPy idioms for the ragged arrays and hashes that tasks work on."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all others."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start when laid end to end, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of rows with these lengths, its row and its place in that row."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, np.arange(len(rows)) - lengths_to_offsets(lengths)[rows]


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of a ragged array of integers or flags; an empty row gives 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=np.int64)
    return sums


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Flag the elements that differ from their predecessor in any of the keys."""
    heads = np.ones(len(keys[0]), bool)
    heads[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return heads


def ranges_to_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Flag the positions below `size` that lie in any of the half-open ranges."""
    bounds = np.maximum.accumulate(
        np.column_stack([np.sort(starts), np.sort(stops)]).ravel()
    )
    return np.repeat(
        np.arange(len(bounds) + 1) % 2 == 1, np.diff(bounds, prepend=0, append=size)
    )


def find(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indices of the wanted values that occur among the keys, and where they first do."""
    if not len(sorted_keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = np.searchsorted(sorted_keys, wanted)
    found = np.flatnonzero(sorted_keys.take(places, mode="clip") == wanted)
    return found, places[found]


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, without a copy, and the offsets of the strings."""
    strings = strings.cast(pa.large_binary())
    _, bounds, data = strings.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """Cut bytes into strings at these offsets; the inverse of `bytes_of`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def lists_from_offsets(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Cut values into lists at these offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """The offsets of Arrow lists into their flattened values; a null list is empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def concatenate_lists(lists: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Merge the consecutive lists between each two offsets into one."""
    return lists_from_offsets(lists.flatten(), list_offsets(lists)[offsets])
