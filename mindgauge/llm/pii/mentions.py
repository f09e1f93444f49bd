"""Build the conditional random field (CRF) input graph for a block of texts.

A token is an alphanumeric run, a number with grouped digits, or a pattern match. Plain lowercase
tokens are always treated as non-PII. They provide context but get no graph node, so inference only
runs on about a tenth of the tokens.
"""

from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa

from mindgauge.llm.arrays import ranges_to_mask, find, mix64, row_sums, ragged_indices
from mindgauge.llm.pii.crf import CHAIN, NO_FEATURE, Graph
from mindgauge.llm.pii.patterns import (
    PATTERN_KINDS,
    extract_digits,
    is_card_number,
    find_pattern_spans,
)
from mindgauge.llm.words import (
    ALPHANUMERIC,
    DIGIT,
    LETTER,
    UPPER,
    Characters,
    Words,
    hash_words,
)

LABELS = ("other", *PATTERN_KINDS, "name", "secret", "account")

# Cue words that precede PII in English, German, French and Spanish, grouped by category.
CUES = {
    "title": "mr mrs ms miss dr prof sir herr frau monsieur madame mme sr sra señor señora",
    "name": "name named dear signed regards sincerely author patient nom nombre",
    "phone": "phone tel telephone call mobile fax telefon téléphone teléfono",
    "secret": "password passwd token secret key apikey passwort contraseña",
    "account": "ssn passport iban account konto compte cuenta",
}
# Words allowed between a cue and the PII value.
LINKING_WORDS = "is was ist est es by number no nr nummer numéro número"


class TokenShape(IntEnum):
    """Token shape category. A common word also appears in lowercase in the same text."""

    MATCH = 0
    CARD_NUMBER = 1
    SHORT_NUMBER = 2
    MEDIUM_NUMBER = 3
    LONG_NUMBER = 4
    SHORT_CODE = 5
    LONG_CODE = 6
    CAPITALS = 7
    COMMON_WORD = 8
    PROPER_WORD = 9


# Feature dimensions: cue category (or none), sentence-start flag, and token shape or pattern kind.
_FEATURE_DIMS = len(CUES) + 1, 2, len(TokenShape) + len(PATTERN_KINDS)
N_FEATURES = 1 + int(np.prod(_FEATURE_DIMS))

_SIMILAR_DIGITS = 7


@dataclass(frozen=True)
class Mentions:
    """Graph nodes of a block, with code point offsets `starts` and `ends` in its concatenated text.

    `matches` has one (label, start, end) row per pattern match, and `matched` flags their nodes.
    """

    text_offsets: np.ndarray
    matches: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    matched: np.ndarray
    graph: Graph

    @classmethod
    def of(cls, texts: pa.Array) -> "Mentions":
        """Extract pattern matches, nodes, features and edges from a block of texts."""
        characters = Characters.of(texts)
        matches = _find_matches(texts, characters)
        nodes = _CandidateTokens(characters, matches)
        shapes, keys = nodes.shapes_and_keys()
        is_first = np.zeros(len(keys), bool)
        is_first[np.unique(keys, return_index=True)[1]] = True
        features = nodes.features(shapes, is_first)
        graph = Graph(nodes.owners[nodes.chosen], features, nodes.neighbours(keys))
        matched = shapes == TokenShape.MATCH
        return cls(
            characters.offsets, matches, nodes.starts, nodes.ends, matched, graph
        )

    def spans(self, labels: np.ndarray) -> np.ndarray:
        """Merge adjacent same-label nodes into (label, start, end) rows, excluding pattern matches."""
        labels = np.where(self.matched, 0, labels)
        prev_nodes, next_nodes = self.graph.neighbours[2 * CHAIN : 2 * CHAIN + 2]
        is_start = (labels > 0) & ((prev_nodes < 0) | (labels[prev_nodes] != labels))
        is_end = (labels > 0) & ((next_nodes < 0) | (labels[next_nodes] != labels))
        return np.column_stack(
            [labels[is_start], self.starts[is_start], self.ends[is_end]]
        )


class _CandidateTokens:
    """Tokens with an uppercase letter, digit or pattern match; `chosen` holds their indices."""

    def __init__(self, characters: Characters, matches: np.ndarray):
        self.characters = characters
        self.tokens = tokens = _tokenize(characters, matches)
        self.hashes = tokens.hashes()
        self.owners = tokens.texts()
        match_labels = np.zeros(len(self.hashes), np.int64)
        for label, start, end in matches:
            match_labels[slice(*tokens.starts.searchsorted([start, end]))] = label
        n_digits, n_upper = (
            _count(tokens, characters.having(flag)) for flag in (DIGIT, UPPER)
        )
        self.is_node = (match_labels > 0) | (n_digits > 0) | (n_upper > 0)
        self.chosen = indices = np.flatnonzero(self.is_node)
        self.starts = tokens.starts[indices]
        self.ends = tokens.ends[indices]
        self.digits = n_digits[indices]
        self.capitals = n_upper[indices]
        self.match_labels = match_labels[indices]
        self.tokens_before = indices - tokens.offsets[self.owners[indices]]
        self.gap_starts = tokens.ends[indices - 1]

    def shapes_and_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's `TokenShape` and a key that groups similar tokens within a text.

        Words are similar if they differ only in case, and numbers if they end in the same digits.
        """
        salts = mix64(np.arange(len(self.tokens.offsets)))[self.owners]
        all_keys = self.hashes + salts
        keys = all_keys[self.chosen]
        lengths = self.ends - self.starts
        is_common, is_number, is_card = np.zeros((3, len(keys)), bool)
        is_common[find(np.sort(all_keys[~self.is_node]), keys)[0]] = True
        for node in np.flatnonzero(self.digits):
            span = slice(self.starts[node], self.ends[node])
            is_number[node] = not (self.characters.flags[span] & LETTER).any()
            if is_number[node] and self.digits[node] >= _SIMILAR_DIGITS:
                digits = extract_digits(
                    self.characters.folded[span].tobytes().decode("utf-32-le")
                )
                keys[node] = salts[self.chosen[node]] ^ np.uint64(
                    digits[-_SIMILAR_DIGITS:] or 0
                )
                is_card[node] = is_card_number(digits)
        conditions = {
            TokenShape.MATCH: self.match_labels > 0,
            TokenShape.CARD_NUMBER: is_card,
            TokenShape.SHORT_NUMBER: is_number & (self.digits < _SIMILAR_DIGITS),
            TokenShape.MEDIUM_NUMBER: is_number & (self.digits <= 12),
            TokenShape.LONG_NUMBER: is_number,
            TokenShape.SHORT_CODE: (self.digits > 0) & (lengths < 7),
            TokenShape.LONG_CODE: self.digits > 0,
            TokenShape.CAPITALS: self.capitals == lengths,
            TokenShape.COMMON_WORD: is_common,
        }
        return (
            np.select(
                list(conditions.values()), list(conditions), TokenShape.PROPER_WORD
            ),
            keys,
        )

    def features(self, shapes: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return the shape feature and context feature of each node.

        Among similar tokens, only the first gets a shape feature, so repetition alone is not
        evidence for or against PII. Pattern matches always get their own shape feature.
        """
        breaks = np.flatnonzero(self.characters.among(".!?\n|"))
        after_break = breaks.searchsorted(self.starts) > breaks.searchsorted(
            self.gap_starts
        )
        starts_sentence = after_break | (self.tokens_before == 0)
        matched = self.match_labels > 0
        shape_ids = np.where(matched, len(TokenShape) - 1 + self.match_labels, shapes)
        lookback = 1 + np.isin(self.hashes[self.chosen - 1], hash_words(LINKING_WORDS))
        cues = _lookup_cue_ids(self.hashes[np.maximum(self.chosen - lookback, 0)])
        cues *= self.tokens_before >= lookback
        feature_ids = [
            np.ravel_multi_index((cue, starts_sentence, shape_ids), _FEATURE_DIMS)
            for cue in (0, cues)
        ]
        return np.where(
            [is_first | matched, cues > 0], np.add(feature_ids, 1), NO_FEATURE
        )

    def neighbours(self, keys: np.ndarray) -> np.ndarray:
        """Build chain edges (across one space, hyphen or apostrophe) and skip edges (same key)."""
        has_separator = np.isin(
            self.characters.folded[self.starts - 1], [ord(char) for char in " -'’"]
        )
        follows_node = (self.tokens_before > 0) & self.is_node[self.chosen - 1]
        chained = np.flatnonzero(
            follows_node & has_separator & (self.starts - self.gap_starts == 1)
        )
        order = np.argsort(keys, stable=True)
        _, ranks = ragged_indices(np.unique(keys, return_counts=True)[1])
        edges = [(chained - 1, chained)]
        for parity in (1, 0):
            children = np.flatnonzero((ranks > 0) & (ranks % 2 == parity))
            edges.append((order[children - ranks[children] // 2 - 1], order[children]))
        neighbours = np.full((2 * len(edges), len(keys)), -1)
        for edge_type, (src, dst) in enumerate(edges):
            neighbours[2 * edge_type, dst], neighbours[2 * edge_type + 1, src] = (
                src,
                dst,
            )
        return neighbours


def _find_matches(texts: pa.Array, characters: Characters) -> np.ndarray:
    trigger_counts = row_sums(
        characters.having(DIGIT) | characters.among("@"), characters.offsets
    )
    rows = [
        (
            LABELS.index(kind),
            characters.offsets[text_idx] + start,
            characters.offsets[text_idx] + end,
        )
        for text_idx in np.flatnonzero(trigger_counts).tolist()
        for kind, start, end in find_pattern_spans(texts[text_idx].as_py())
    ]
    return np.array(rows, np.int64).reshape(-1, 3)


def _tokenize(characters: Characters, matches: np.ndarray) -> Words:
    token_mask = characters.having(ALPHANUMERIC)
    token_mask |= ranges_to_mask(len(token_mask), matches[:, 1], matches[:, 2])
    boundaries = np.union1d(matches[:, 1:], characters.offsets)
    runs = characters.words(characters.having(DIGIT))
    separators = [ord(char) for char in " ().-"]
    # Merge digit runs with one or two separators between them, unless the gap ends a sentence or
    # either run is long enough to be a card number.
    gap_first = runs.ends[:-1]
    gap_last = runs.starts[1:] - 1
    is_group = runs.ends - runs.starts < 12
    should_merge = (
        (gap_last - gap_first < 2)
        & (is_group[:-1] & is_group[1:])
        & np.isin(characters.folded[gap_first], separators)
        & np.isin(characters.folded[gap_last], separators)
        & ((gap_first == gap_last) | (characters.folded[gap_first] != ord(".")))
        & (
            boundaries.searchsorted(gap_first)
            == boundaries.searchsorted(gap_last + 1, "right")
        )
    )
    token_mask[gap_first[should_merge]] = token_mask[gap_last[should_merge]] = True
    return characters.words(token_mask, boundaries)


def _count(tokens: Words, mask: np.ndarray) -> np.ndarray:
    """Count the characters selected by `mask` in each token."""
    token_indices = (
        tokens.starts.searchsorted(np.flatnonzero(mask & tokens.inside), "right") - 1
    )
    return np.bincount(token_indices, minlength=len(tokens.starts))


def _lookup_cue_ids(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its 1-based `CUES` category index, or 0 if it is not a cue."""
    cue_hashes = hash_words(" ".join(CUES.values()))
    groups = np.repeat(
        np.arange(len(CUES)) + 1, [len(words.split()) for words in CUES.values()]
    )
    cue_ids = np.zeros(len(hashes), np.int64)
    found, positions = find(np.sort(cue_hashes), hashes)
    cue_ids[found] = groups[np.argsort(cue_hashes)][positions]
    return cue_ids
