"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva 2016).

Each letter has a random vector of +1 and -1. An n-gram's vector is the element-wise product of its
letter vectors, each rotated by its position. A text's profile sums its n-gram vectors, and a
language's prototype sums its text profiles. The prototype with the highest cosine similarity
determines the predicted language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mindgauge.llm.arrays import mix64, row_sums, run_start_mask
from mindgauge.llm.blocks import add_columns, sum_over_blocks, sanitize_text
from mindgauge.llm.words import LETTER, MARK, Characters
from mindgauge.operators.bounded import collect_distinct_levels

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_TRIGRAMS_PER_TILE = 512


@dataclass(frozen=True)
class VectorSpace:
    """The random vector space in which profiles are compared."""

    dimensions: int = 2048
    seed: int = 0

    def profiles(
        self, characters: Characters, groups: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Compute one profile per group of texts, where text `i` belongs to `groups[i]`.

        A trigram is weighted by floor(log2(count)) + 1 within each text, so that repeated lines
        cannot dominate the profile and all sums are exact.
        """
        alphabet, trigrams, text_idx, counts = _count_trigrams(characters)
        is_run_start = run_start_mask(trigrams)
        # Keep trigrams unique to one text adjacent so that their tiles span few groups.
        run_starts = np.flatnonzero(is_run_start)
        is_shared = np.diff(run_starts, append=len(trigrams)) > 1
        order = np.argsort(
            np.where(is_shared, -1, text_idx[run_starts])[np.cumsum(is_run_start) - 1],
            stable=True,
        )
        trigrams = trigrams[order]
        is_run_start = is_run_start[order]
        rows = groups[text_idx[order]]
        weights = np.frexp(counts[order])[1]
        columns = np.cumsum(is_run_start) - 1
        letters = np.unravel_index(trigrams[is_run_start], (len(alphabet),) * 3)

        vectors = self._letter_vectors(alphabet)
        rotated = [np.roll(vectors, shift, axis=1) for shift in (2, 1, 0)]
        profiles = np.zeros((n_groups, self.dimensions))
        for tile_start in range(0, len(run_starts), _TRIGRAMS_PER_TILE):
            tile = slice(tile_start, tile_start + _TRIGRAMS_PER_TILE)
            a, b, c = (table[letter[tile]] for table, letter in zip(rotated, letters))
            entries = slice(*np.searchsorted(columns, [tile.start, tile.stop]))
            flat_idx = rows[entries] * len(a) + columns[entries] - tile_start
            tile_weights = np.bincount(
                flat_idx, weights[entries], n_groups * len(a)
            ).reshape(n_groups, -1)
            active_rows = slice(rows[entries].min(), rows[entries].max() + 1)
            profiles[active_rows] += tile_weights[active_rows].astype(np.float32) @ (
                a * b * c
            ).astype(np.float32)
        return profiles

    def _letter_vectors(self, alphabet: np.ndarray) -> np.ndarray:
        lanes = np.arange(-(-self.dimensions // 64), dtype=np.uint64)
        hashes = mix64(mix64(alphabet + (self.seed << 32))[:, None] + lanes)
        bits = np.unpackbits(hashes.view(np.uint8), axis=1, count=self.dimensions)
        return 2 * bits.view(np.int8) - 1


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with sorted labels and one unit-length prototype per label."""

    space: VectorSpace
    languages: list[str]
    prototypes: np.ndarray

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Add `lang_pred`, the language of `text`, and `score`, its cosine similarity from 0 to 1.

        Null texts and texts without letters get `und` with score 0, as do all texts if the model
        has no languages. Ties go to the language that sorts first. All rows and other columns are
        preserved; existing `lang_pred` and `score` columns are overwritten.
        """
        return add_columns(
            docs_df, "lang_pred string, score double", self._identify_block
        )

    def _identify_block(self, texts: pa.Array) -> list:
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        characters = Characters.of(texts)
        profiles = self.space.profiles(characters, np.arange(len(texts)), len(texts))
        similarities = (_normalize_rows(profiles) @ self.prototypes.T).round(12)
        has_letters = row_sums(characters.having(LETTER), characters.offsets) > 0
        label_idx = np.where(
            has_letters, similarities.argmax(axis=1), len(self.languages)
        )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(label_idx)
        return [predictions, similarities.max(axis=1).clip(0, 1) * has_letters]


def fit_language_model(
    labelled_df: DataFrame, space: VectorSpace = VectorSpace()
) -> LanguageModel:
    """Fit one prototype per language from the `text` of all rows with a non-null `lang`.

    Each task pre-aggregates its texts, so only a few vectors per task are shuffled regardless of
    language skew. Raises an error if there are more than `MAX_LANGUAGES` languages.
    """
    train_df = labelled_df.select(
        sanitize_text().alias("text"), col("lang").cast("string")
    )
    train_df = train_df.where("lang IS NOT NULL")
    languages = collect_distinct_levels(train_df, "lang", MAX_LANGUAGES)
    language_to_idx = {language: idx for idx, language in enumerate(languages)}

    def accumulate_profiles(sums: np.ndarray, block: pa.RecordBatch) -> None:
        groups = np.array(
            [language_to_idx[language] for language in block["lang"].to_pylist()]
        )
        sums += space.profiles(Characters.of(block["text"]), groups, len(languages))

    prototypes = sum_over_blocks(
        train_df, (len(languages), space.dimensions), accumulate_profiles
    )
    return LanguageModel(space, languages, _normalize_rows(prototypes))


def _count_trigrams(characters: Characters) -> tuple[np.ndarray, ...]:
    """Count letter-centred trigrams per text; return (alphabet, trigrams, text indices, counts).

    Characters other than letters and marks map to one separator, the alphabet's first entry. Each
    trigram is encoded as a three-digit number whose digits are its letters' alphabet indices.
    """
    code_points = np.insert(
        characters.folded * characters.having(LETTER | MARK), characters.offsets, 0
    )
    is_present = np.bincount(code_points) > 0
    alphabet = np.flatnonzero(is_present)
    letter_idx = (np.cumsum(is_present) - 1)[code_points]
    trigrams = (letter_idx[:-2] * len(alphabet) + letter_idx[1:-1]) * len(
        alphabet
    ) + letter_idx[2:]
    n_texts = len(characters.offsets) - 1
    text_idx = np.repeat(np.arange(n_texts), np.diff(characters.offsets) + 1)[:-1]
    keys, counts = np.unique(
        (trigrams * n_texts + text_idx)[code_points[1:-1] > 0], return_counts=True
    )
    return alphabet, *np.divmod(keys, n_texts), counts


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1.0)
