"""Tokenize each distinct chunk of text once per task.

Text is split before each run of whitespace, and between an ASCII letter and a comma or period.
The byte-level BPE split pattern never matches or looks ahead across these boundaries, so chunks
can be encoded independently. Most chunks are duplicates and cost only one hash lookup.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mindgauge.llm.arrays import (
    strings_to_buffers,
    concatenate_lists,
    lists_from_offsets,
    lengths_to_offsets,
    strings_from_buffers,
)
from mindgauge.llm.words import is_ascii_space

CHUNKED_BLOCK_SIZE = 2 * 2**20
_CHUNKS_PER_RUN = 256

# Possible second-to-last bytes in the UTF-8 encoding of a non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

Encoder = Callable[[pa.Array], pa.ListArray]


class CachedEncoder:
    """Caches an encoder's output per string, clearing the cache once it exceeds `capacity`."""

    def __init__(self, encode: Encoder, capacity: int = 500_000):
        self._encode = encode
        self._capacity = capacity
        self._forget()

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        if len(self._strings) > self._capacity:
            self._forget()
        dict_array = strings.dictionary_encode()
        # Probe the block's smaller dictionary with the cached strings to keep the hash table small.
        matches = (
            pc.index_in(self._strings, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(dict_array.dictionary), -1)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = np.flatnonzero(cache_idx < 0)
        if len(cache_misses):
            cache_idx[cache_misses] = len(self._strings) + np.arange(len(cache_misses))
            new_strings = dict_array.dictionary.take(cache_misses)
            self._strings = pa.concat_arrays([self._strings, new_strings])
            self._ids = pa.concat_arrays([self._ids, self._encode(new_strings)])
        return self._ids.take(cache_idx[dict_array.indices.to_numpy()])

    def _forget(self) -> None:
        self._strings = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))


def make_chunked_encoder(encode_chunks: Encoder) -> Encoder:
    """Return a text encoder that calls `encode_chunks` only on uncached chunks."""
    cached_encoder = CachedEncoder(encode_chunks)

    def encode(texts: pa.Array) -> pa.ListArray:
        chunks, offsets = _split_into_chunks(texts)
        return concatenate_lists(cached_encoder(chunks), offsets)

    return encode


def make_batched_encoder(encode_texts: Encoder, token_lengths: np.ndarray) -> Encoder:
    """Return an encoder that concatenates chunks into long strings to amortize per-call overhead.

    Chunks are concatenated only where they form a valid chunk boundary. `token_lengths`, the byte
    length of each token, is then used to find where each chunk's ids begin.
    """

    def encode(chunks: pa.Array) -> pa.ListArray:
        data, offsets = strings_to_buffers(chunks)
        is_run_start = ~_chunk_boundary_mask(data)[offsets] | (
            np.arange(len(offsets)) % _CHUNKS_PER_RUN == 0
        )
        ids = encode_texts(strings_from_buffers(data, offsets[is_run_start])).flatten()
        return lists_from_offsets(
            ids, lengths_to_offsets(token_lengths[ids.to_numpy()]).searchsorted(offsets)
        )

    return encode


def is_single_chunk(text: str) -> bool:
    """Return whether the text has no internal chunk boundary."""
    return not _chunk_boundary_mask(np.frombuffer(text.encode(), np.uint8)).any()


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, text_offsets = strings_to_buffers(texts)
    is_boundary = _chunk_boundary_mask(data)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return strings_from_buffers(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


def _chunk_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that are valid chunk boundaries; both ends are False."""
    is_boundary = np.zeros(len(data) + 1, bool)
    lowercased = data[:-1] | 0x20
    next_bytes = data[1:]
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary[1:-1] = is_letter & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    is_space = is_ascii_space(data)
    space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    is_boundary[space_starts] = (data[space_starts - 1] < 0x80) | ~np.isin(
        data[space_starts - 2], _WIDE_SPACE_BYTES
    )
    return is_boundary
