"""One-permutation MinHash fingerprints for estimating the Jaccard similarity of documents.

Each shingle is hashed once, and the hash determines its bin (Li, Owen and Zhang 2012). An empty bin
copies the first non-empty bin in its own random probe sequence, following the optimal
densification of Shrivastava (2017). Only the lowest bits of each bin are kept (Li and König 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    when,
    zip_with,
)

from mindgauge.llm.arrays import lists_from_offsets, mix64
from mindgauge.llm.blocks import add_columns, sanitize_text
from mindgauge.llm.words import Words

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBES_PER_BATCH = 2**20


@dataclass(frozen=True)
class MinHash:
    """A b-bit MinHash over word shingles, with `bins` minimum hashes of `bits` bits each."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16, 32) or self.bins * self.bits % 64:
            raise ValueError(
                "bits must be a power of two, and the bins must fill 64-bit words"
            )

    def fingerprint(
        self,
        docs_df: DataFrame,
        input_column: str = "text",
        output_column: str = "fingerprint",
    ) -> DataFrame:
        """Add a column with each text's fingerprint, packed into an array of 64-bit integers.

        Text is lowercased and split on whitespace. A text with too few words forms one shingle,
        so all null, empty and blank texts match each other and nothing else. All rows and other
        columns are preserved; an existing `output_column` is overwritten.
        """
        return add_columns(
            docs_df,
            f"`{output_column}` array<bigint>",
            self._sketch,
            sanitize_text(input_column),
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts from their fingerprints, from 0 to 1.

        The fraction of matching bins is corrected for collisions caused by truncating the hashes.
        """
        mismatch_counts = zip_with(left, right, self._unequal_bins)
        mismatch_rate = (
            aggregate(mismatch_counts, lit(0), lambda total, count: total + count)
            / self.bins
        )
        estimate = 1 - mismatch_rate / (1 - 2.0**-self.bits)
        return when(estimate < 0, 0.0).otherwise(estimate)

    def _unequal_bins(self, left: Column, right: Column) -> Column:
        diff_bits = left.bitwiseXOR(right)
        if self.bits == 1:
            return bit_count(diff_bits)
        for step in range(self.bits.bit_length() - 1):
            diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, 2**step))
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))
        return bit_count(diff_bits.bitwiseAND(low_bit_mask))

    def _sketch(self, texts: pa.Array) -> list[pa.Array]:
        words = Words.between_spaces(pc.utf8_lower(texts))
        shingles = words.shingles(self.shingle_words, at_least_one=True)
        hashes = shingles.hashes(words.hashes(self.seed)) >> 1
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN)
        bins = ((hashes >> 31) * self.bins >> 32).astype(np.int64)
        np.minimum.at(min_hashes, shingles.texts * self.bins + bins, hashes)
        # Mix in the bin index so that bins copied from the same source collide independently.
        values = mix64(
            self._densify(min_hashes).reshape(-1, self.bins)
            ^ mix64(np.arange(self.bins))
        )
        lanes = (values & (2**self.bits - 1)).reshape(-1, 64 // self.bits)
        packed = np.bitwise_or.reduce(
            lanes << np.arange(0, 64, self.bits, dtype=np.uint64), axis=1
        )
        offsets = np.arange(len(texts) + 1) * (self.bins * self.bits // 64)
        return [lists_from_offsets(packed.view(np.int64), offsets)]

    def _densify(self, min_hashes: np.ndarray) -> np.ndarray:
        is_filled = min_hashes != _EMPTY_BIN
        densified = min_hashes.copy()
        pending = np.flatnonzero(~is_filled)
        n_attempts = 0
        while len(pending):
            n_probes = max(
                1,
                min(n_attempts + 1, _PROBES_PER_BATCH // max(len(pending), self.bins)),
            )
            probe_keys = (np.arange(self.bins)[:, None] << 32) + np.arange(
                n_attempts, n_attempts + n_probes
            )
            probes = (mix64(mix64(probe_keys) + self.seed) % self.bins).astype(np.int64)
            bins = pending % self.bins
            candidate_idx = (pending - bins)[:, None] + probes[bins]
            source_idx = candidate_idx[
                np.arange(len(pending)), is_filled[candidate_idx].argmax(axis=1)
            ]
            densified[pending] = min_hashes[source_idx]
            pending = pending[~is_filled[source_idx]]
            n_attempts = n_attempts + n_probes
        return densified


def to_hex64(value: Column) -> Column:
    """Format a 64-bit integer as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(value)), 16, "0")
