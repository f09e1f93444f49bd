"""Detect license text in a corpus in a single pass, without a shuffle.

The word trigrams of each template are winnowed (Schleimer, Wilkerson and Aiken 2003) into an
inverted index, which is shipped to executors in the task closure. Each matching trigram in a text
votes for a template and an alignment diagonal, and only diagonals with enough votes within their
band are aligned.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from mindgauge.llm.arrays import find, ragged_indices
from mindgauge.llm.blocks import add_columns
from mindgauge.llm.licenses.alignment import Alignment, align
from mindgauge.llm.licenses.templates import LicenseTemplate
from mindgauge.llm.words import Characters, Words, hash_words

MAX_TEMPLATE_BYTES = 32 * 2**20

_NGRAM_SIZE = 3
_MAX_WINDOW = 4
_MAX_BAND = 24
_MATCHES_SCHEMA = "licenses array<struct<license: string, coverage: double, start: bigint, end: bigint>>"


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct indices of the rightmost minimum hash in each sliding window."""
    windows = sliding_window_view(hashes, window_size)[:, ::-1]
    return np.unique(np.arange(len(windows)) + window_size - 1 - windows.argmin(axis=1))


class LicenseScanner:
    """Detects licenses using an inverted index of templates, each at least three words long."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        texts = pa.array([template.text for template in templates], pa.string())
        if not templates or texts.nbytes > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"templates must hold from 1 to {MAX_TEMPLATE_BYTES} bytes"
            )
        words = Characters.of(texts).words()
        if words.counts().min() < _NGRAM_SIZE:
            raise ValueError(f"a template needs at least {_NGRAM_SIZE} words")
        self._templates = list(templates)
        self._words = [
            part.tolist() for part in np.split(words.hashes(), words.offsets[1:-1])
        ]
        self._required = [
            set(hash_words(template.required).tolist()) for template in templates
        ]
        self._bands = np.clip(words.counts() // 3, 1, _MAX_BAND)

        ngrams = words.shingles(_NGRAM_SIZE)
        hashes = ngrams.hashes(words.hashes())
        starts = np.searchsorted(ngrams.texts, np.arange(len(templates)))
        # Short notices have few trigrams, so use a smaller window to retain more fingerprints.
        selected = np.concatenate(
            [
                start
                + winnow(
                    template_hashes, min(_MAX_WINDOW, 1 + len(template_hashes) // 12)
                )
                for start, template_hashes in zip(starts, np.split(hashes, starts[1:]))
            ]
        )
        selected = selected[np.argsort(hashes[selected], stable=True)]
        self._fingerprints = hashes[selected]
        self._owners = ngrams.texts[selected]
        self._places = selected - starts[self._owners]
        # A single changed word invalidates three trigrams.
        min_hit_rates = np.array(
            [template.min_coverage**_NGRAM_SIZE for template in templates]
        )
        self._votes_needed = np.maximum(
            1, np.floor(np.bincount(self._owners) * min_hit_rates)
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add `licenses`: the `license`, `coverage`, `start` and `end` of each match in `text`.

        Coverage is the fraction of the template's words that matched, ignoring case and
        punctuation. Positions are code point offsets (end exclusive), and matches are sorted by
        position. Overlaps are resolved by highest alignment score, then highest coverage, then
        template order. A null or empty text has no matches. The row count is preserved, and other
        columns pass through unless they are named `licenses`.
        """
        return add_columns(docs, _MATCHES_SCHEMA, self._scan_block)

    def _scan_block(self, texts: pa.Array) -> list[list]:
        characters = Characters.of(texts)
        words = characters.words()
        is_covered = np.zeros(len(words.starts), bool)
        matches = [[] for _ in range(len(texts))]
        for _, neg_coverage, template_idx, text_idx, alignment in sorted(
            self._alignments(words)
        ):
            if not is_covered[alignment.start : alignment.stop].any():
                is_covered[alignment.start : alignment.stop] = True
                base = characters.offsets[text_idx]
                span = (
                    words.starts[alignment.start] - base,
                    words.ends[alignment.stop - 1] - base,
                )
                matches[text_idx].append(
                    (self._templates[template_idx].license, -neg_coverage, *span)
                )
        return [
            [
                sorted(text_matches, key=lambda match: match[2])
                for text_matches in matches
            ]
        ]

    def _alignments(
        self, words: Words
    ) -> Iterator[tuple[int, float, int, int, Alignment]]:
        """Yield (-score, -coverage, template index, text index, alignment) for each valid match."""
        hashes = words.hashes()
        for template_idx, text_idx, diagonal in self._candidates(
            words, hashes
        ).tolist():
            template_words, band = self._words[template_idx], int(
                self._bands[template_idx]
            )
            start = max(diagonal - band, int(words.offsets[text_idx]))
            stop = min(
                diagonal + len(template_words) + band, words.offsets[text_idx + 1]
            )
            window_words = hashes[start:stop].tolist()
            if not self._required[template_idx].issubset(window_words):
                continue
            match = align(template_words, window_words, diagonal - start, band)
            matched_words = [
                word for i, word in enumerate(template_words) if match.matched >> i & 1
            ]
            coverage = len(matched_words) / len(template_words)
            meets_min_coverage = coverage >= self._templates[template_idx].min_coverage
            if meets_min_coverage and self._required[template_idx].issubset(
                matched_words
            ):
                match = match._replace(
                    start=start + match.start, stop=start + match.stop
                )
                yield -match.score, -coverage, template_idx, text_idx, match

    def _candidates(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Return candidate rows of (template index, text index, diagonal).

        The diagonal is the word index at which the template would start.
        """
        ngrams = words.shingles(_NGRAM_SIZE)
        probes = ngrams.hashes(hashes)
        hits, starts = find(self._fingerprints, probes)
        hit_idx, offsets = ragged_indices(
            self._fingerprints.searchsorted(probes[hits], "right") - starts
        )
        postings = starts[hit_idx] + offsets
        hits = hits[hit_idx]
        diagonals = ngrams.firsts[hits] - self._places[postings]
        # Encode votes as integer keys, spaced so that a band never spans two (template, text) pairs.
        stride = 2 * (len(hashes) + max(map(len, self._words)) + _MAX_BAND)
        pair_ids = self._owners[postings] * len(words.offsets) + ngrams.texts[hits]
        votes = np.sort(pair_ids * stride + diagonals + stride // 2)
        keys = np.unique(votes)
        pair_ids, diagonals = np.divmod(keys, stride)
        template_indices, text_indices = np.divmod(pair_ids, len(words.offsets))
        bands = self._bands[template_indices]
        vote_counts = votes.searchsorted(keys + bands, "right") - votes.searchsorted(
            keys - bands
        )
        candidates = np.column_stack(
            [template_indices, text_indices, diagonals - stride // 2]
        )
        return candidates[vote_counts >= self._votes_needed[template_indices]]
