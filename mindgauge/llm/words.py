"""Vectorized tokenization, shingling and hashing for blocks of texts."""

import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mindgauge.llm.arrays import (
    GOLDEN_GAMMA,
    strings_to_buffers,
    mix64,
    lengths_to_offsets,
    ragged_indices,
)

LETTER, UPPER, MARK, DIGIT, SPACE = 1, 2, 4, 8, 16
ALPHANUMERIC = LETTER | MARK | DIGIT

_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


class Shingles(NamedTuple):
    """Word n-grams, each stored as a text index and a half-open range of word indices."""

    texts: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray

    def hashes(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return a 64-bit polynomial rolling hash of each shingle, computed from prefix sums."""
        size = len(word_hashes) + 1
        prefix_sums = np.zeros(size, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(size - 1, GOLDEN_GAMMA)),
            out=prefix_sums[1:],
        )
        inv_powers = np.cumprod(np.full(size, _GOLDEN_GAMMA_INVERSE))
        return mix64(
            (prefix_sums[self.stops] - prefix_sums[self.firsts])
            * inv_powers[self.firsts]
        )


@dataclass(frozen=True)
class Words:
    """Word `i` is `units[starts[i]:ends[i]]`, and text `t` has words `offsets[t]:offsets[t+1]`."""

    units: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        units: np.ndarray,
        word_mask: np.ndarray,
        text_offsets: np.ndarray,
        split_points: np.ndarray | None = None,
    ) -> "Words":
        """Tokenize into maximal runs of `word_mask`, split at text bounds and `split_points`."""
        continues_word = np.zeros(len(units) + 1, bool)
        np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
        continues_word[text_offsets] = False
        if split_points is not None:
            continues_word[split_points] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return cls(
            units, word_mask, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize the UTF-8 bytes of each text on ASCII whitespace."""
        data, offsets = strings_to_buffers(texts)
        return cls.of(data, ~is_ascii_space(data), offsets)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def texts(self) -> np.ndarray:
        """Return the text index of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.units, self.starts, self.ends, seed)

    def shingles(self, length: int, at_least_one: bool = False) -> Shingles:
        """Return all shingles of `length` words. With `at_least_one`, a shorter text yields one."""
        text_idx, positions = ragged_indices(
            np.maximum(self.counts() - length + 1, int(at_least_one))
        )
        starts = self.offsets[text_idx] + positions
        return Shingles(
            text_idx, starts, np.minimum(starts + length, self.offsets[1:][text_idx])
        )

    def joined(self) -> tuple[bytes, np.ndarray]:
        """Return a byte buffer of all words, each followed by a space, and their offsets in it."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        word_mask = np.ones(offsets[-1], bool)
        word_mask[offsets[1:] - 1] = False
        data = np.full(offsets[-1], ord(" "), np.uint8)
        data[word_mask] = self.units[self.inside]
        return data.tobytes(), offsets


@dataclass(frozen=True)
class Characters:
    """Lowercased code points for a block of texts, with the original character class flags."""

    folded: np.ndarray
    flags: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        """Decode the texts, classifying each distinct character once."""
        codes = np.frombuffer(
            str(strings_to_buffers(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
        codes = codes.astype(np.intp)
        counts = np.bincount(codes)
        folded = np.zeros(len(counts), np.uint32)
        flags = np.zeros(len(counts), np.uint8)
        for code in np.flatnonzero(counts).tolist():
            folded[code], flags[code] = ord(chr(code).lower()[0]), _character_flags(
                chr(code)
            )
        return cls(
            folded[codes],
            flags[codes],
            lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
        )

    def having(self, flags: int) -> np.ndarray:
        """Return a mask of the characters that belong to any class in `flags`."""
        return (self.flags & flags) != 0

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the positions that match any of a small set of `characters`."""
        return np.logical_or.reduce(
            [self.folded == ord(character) for character in characters]
        )

    def words(
        self,
        word_mask: np.ndarray | None = None,
        split_points: np.ndarray | None = None,
    ) -> Words:
        """Tokenize into lowercased runs of `word_mask`, which defaults to alphanumerics."""
        word_mask = self.having(ALPHANUMERIC) if word_mask is None else word_mask
        return Words.of(self.folded, word_mask, self.offsets, split_points)


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_ranges(
    units: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of each non-empty range of `units`, reading eight bytes at a time."""
    padded = np.concatenate([units.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    n_bytes = (ends - starts) * units.itemsize
    range_idx, lanes = ragged_indices((n_bytes + 7) >> 3)
    values = uint64_view[(starts * units.itemsize)[range_idx] + 8 * lanes]
    values &= _LOW_BYTE_MASKS[np.minimum(n_bytes[range_idx] - 8 * lanes, 8)]
    lane_keys = mix64(np.arange(lanes.max(initial=0) + 1) + (seed << 32))
    sums = np.add.reduceat(mix64(values ^ lane_keys[lanes]), np.flatnonzero(lanes == 0))
    return sums + n_bytes.astype(np.uint64)


def hash_words(text: str) -> np.ndarray:
    """Tokenize `text` with `Characters.words` and return the word hashes in order."""
    return Characters.of(pa.array([text])).words().hashes()


def _character_flags(character: str) -> int:
    return (
        LETTER * character.isalpha()
        | UPPER * character.isupper()
        | MARK * unicodedata.category(character).startswith("M")
        | DIGIT * character.isdecimal()
        | SPACE * character.isspace()
    )
