"""Term extraction and dense lexicon-based features for toxicity classification."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from mindgauge.llm.arrays import find, mix64, row_sums, run_start_mask
from mindgauge.llm.words import (
    ALPHANUMERIC,
    DIGIT,
    LETTER,
    SPACE,
    UPPER,
    Characters,
    Words,
    hash_ranges,
    hash_words,
)

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves u ur du dich dir dein deine euch "
    "tu toi ton ta tes vous votre vos tú te ti tus usted ustedes vosotros"
)
# Leetspeak substitutions used in obfuscated words.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

STEM_LENGTHS = range(3, 8)
WEIGHT_TIERS = (0.5, 0.6, 0.7, 0.8, 0.9)
NEARBY_WORDS = 4

FEATURES = [
    *(f"{metric}_{tier}" for tier in WEIGHT_TIERS for metric in ("density", "variety")),
    "weighted_density",
    "second_person_rate",
    "addressed_density",
    "second_person_proximity",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "disguise_rate",
    "stretch_rate",
]


@dataclass(frozen=True)
class Reading:
    """A tokenized block of texts, with leetspeak characters normalized to letters.

    `types[i]` is the index of word `i` in the block's vocabulary. Each word type yields terms for
    the full word and its stems, so a lexicon can match inflections. `terms[j]` belongs to word
    type `term_types[j]`.
    """

    characters: Characters
    disguised: np.ndarray
    words: Words
    types: np.ndarray
    type_hashes: np.ndarray
    terms: np.ndarray
    term_types: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Reading":
        """Normalize and tokenize a block of texts, and extract its terms."""
        characters, is_obfuscated = _deobfuscate(Characters.of(texts))
        words = characters.words(characters.having(ALPHANUMERIC) | is_obfuscated)
        encoded = pa.array(words.hashes()).dictionary_encode()
        types = encoded.indices.to_numpy()
        type_hashes = encoded.dictionary.to_numpy()
        type_to_word = np.zeros(len(type_hashes), np.int64)
        type_to_word[types] = np.arange(len(types))
        starts = words.starts[type_to_word]
        ends = words.ends[type_to_word]
        stem_types, length_idx = np.nonzero(
            (ends - starts)[:, None] >= np.array(STEM_LENGTHS)
        )
        stem_ends = starts[stem_types] + length_idx + STEM_LENGTHS.start
        terms = np.append(
            type_hashes, mix64(hash_ranges(words.units, starts[stem_types], stem_ends))
        )
        term_types = np.append(np.arange(len(type_hashes)), stem_types)
        return cls(
            characters, is_obfuscated, words, types, type_hashes, terms, term_types
        )

    def features(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute one row of `FEATURES` per text from a lexicon's sorted terms and weights."""
        offsets = self.words.offsets
        text_idx = self.words.texts()
        n_texts = len(offsets) - 1
        n_words = np.maximum(self.words.counts(), 1)
        matched, lexicon_idx = find(terms, self.terms)
        type_weights = np.zeros(len(self.type_hashes))
        np.maximum.at(type_weights, self.term_types[matched], weights[lexicon_idx])
        hits = np.flatnonzero((type_weights > 0)[self.types])
        hit_text_idx = text_idx[hits]
        hit_weights = type_weights[self.types[hits]]
        is_first_hit = np.zeros(len(hits), bool)
        is_first_hit[
            np.unique(hit_text_idx << 32 | self.types[hits], return_index=True)[1]
        ] = True

        def sum_hits(values: np.ndarray) -> np.ndarray:
            return np.bincount(hit_text_idx, values, n_texts)

        def count_chars(mask: np.ndarray) -> np.ndarray:
            return row_sums(mask, self.characters.offsets)

        columns = []
        for tier in WEIGHT_TIERS:
            meets_tier = hit_weights >= tier
            columns += [
                sum_hits(meets_tier) / n_words,
                sum_hits(meets_tier & is_first_hit) / np.sqrt(n_words),
            ]

        is_pronoun = np.isin(self.type_hashes, hash_words(SECOND_PERSON))[self.types]
        # Offset each text by 2**32 so that pronouns in other texts never count as nearby.
        positions = np.arange(len(text_idx)) + (text_idx << 32)
        distances = _distance_to_nearest(positions[hits], positions[is_pronoun])
        proximity = np.zeros(n_texts)
        np.maximum.at(
            proximity, hit_text_idx, np.where(distances < 2**31, 1 / (1 + distances), 0)
        )

        characters = self.characters
        is_letter = self.characters.having(LETTER)
        is_repeat = (
            is_letter & ~run_start_mask(characters.folded) & ~_text_starts(characters)
        )
        columns += [
            sum_hits(hit_weights**4) / n_words,
            row_sums(is_pronoun, offsets) / n_words,
            sum_hits(distances <= NEARBY_WORDS) / n_words,
            proximity,
            count_chars(characters.having(UPPER))
            / np.maximum(count_chars(is_letter), 1),
            count_chars(characters.among("!?")) / n_words,
            count_chars(~characters.having(ALPHANUMERIC | SPACE)) / n_words,
            count_chars(self.disguised) / n_words,
            count_chars(is_repeat & np.roll(is_repeat, 1)) / n_words,
        ]
        return np.column_stack(columns)


def _text_starts(characters: Characters) -> np.ndarray:
    is_start = np.zeros(len(characters.folded) + 1, bool)
    is_start[characters.offsets] = True
    return is_start[:-1]


def _deobfuscate(characters: Characters) -> tuple[Characters, np.ndarray]:
    """Flag digits next to a letter and symbols between letters, and apply `LOOKALIKES` to them."""
    is_letter = characters.having(LETTER)
    not_start = ~_text_starts(characters)
    after_letter = np.roll(is_letter, 1) & not_start
    before_letter = np.roll(is_letter & not_start, -1)
    is_obfuscated = characters.having(DIGIT) & (after_letter | before_letter)
    is_obfuscated |= characters.among("@$*#") & after_letter & before_letter
    folded = characters.folded.copy()
    positions = np.flatnonzero(is_obfuscated)
    for lookalike, letter in LOOKALIKES.items():
        folded[positions[folded[positions] == ord(lookalike)]] = ord(letter)
    return replace(characters, folded=folded), is_obfuscated


def _distance_to_nearest(
    positions: np.ndarray, sorted_targets: np.ndarray
) -> np.ndarray:
    targets = np.concatenate([[-(2**61)], sorted_targets, [2**61]])
    next_idx = np.searchsorted(targets, positions)
    return np.minimum(targets[next_idx] - positions, positions - targets[next_idx - 1])
