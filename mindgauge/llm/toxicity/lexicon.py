"""Learn a lexicon of toxic words and stems from a materialized sample of labelled texts.

Within a text, a term is counted once per distinct word that yields it. Repeating a word therefore
has no effect, while a stem with many inflections in a few toxic texts is detected even with little
labelled data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from mindgauge.llm.arrays import (
    find,
    lengths_to_offsets,
    run_start_mask,
    ragged_indices,
)
from mindgauge.llm.blocks import sum_over_blocks, iter_text_blocks
from mindgauge.llm.toxicity.features import WEIGHT_TIERS, Reading

# Smoothing pseudocount added to each term's non-toxic occurrences.
_PRIOR_COUNT = 4


@dataclass(frozen=True)
class TermCounts:
    """Occurrence counts for the sorted `terms`, indexed as `counts[term, fold, label]`."""

    terms: np.ndarray
    counts: np.ndarray

    def lexicon(self, without_fold: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms that occur mostly in toxic texts, each with a weight of at most 1.

        The weight is the fraction of occurrences in toxic texts, shrunk towards 0 for rare terms.
        """
        fold_mask = np.arange(self.counts.shape[1]) != without_fold
        clean_counts, toxic_counts = self.counts[:, fold_mask].sum(axis=1).T
        # Upweight the non-toxic class when more than 20% of all occurrences are toxic.
        clean_counts = clean_counts * max(
            1.0, 4 * toxic_counts.sum() / max(clean_counts.sum(), 1)
        )
        weights = toxic_counts / (toxic_counts + clean_counts + _PRIOR_COUNT)
        in_lexicon = weights >= WEIGHT_TIERS[0]
        return self.terms[in_lexicon], weights[in_lexicon]


def count_terms(sample: DataFrame, n_folds: int, max_terms: int) -> TermCounts:
    """Count the `max_terms` terms most frequent in toxic texts, over (text, toxic, fold) rows."""

    def count_toxic_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            tokenized = Reading.of(block["text"])
            terms = _distinct(tokenized.terms)
            counts = np.bincount(
                _find_term_occurrences(tokenized, terms)[1], minlength=len(terms)
            )
            yield pa.record_batch({"term": terms.view(np.int64), "uses": counts})

    candidates = (
        sample.where("toxic = 1")
        .mapInArrow(count_toxic_terms, "term bigint, uses bigint")
        .groupBy("term")
        .agg(F.sum("uses").alias("uses"))
        .where(col("uses") >= _PRIOR_COUNT)
        .orderBy(desc("uses"), "term")
        .limit(max_terms)
    )
    terms = np.sort(candidates.toArrow()["term"].to_numpy().view(np.uint64))

    def update_counts(counts: np.ndarray, block: pa.RecordBatch) -> None:
        text_idx, term_idx = _find_term_occurrences(Reading.of(block["text"]), terms)
        folds, labels = (block[name].to_numpy()[text_idx] for name in ("fold", "toxic"))
        np.add.at(counts.ravel(), (term_idx * n_folds + folds) * 2 + labels, 1.0)

    return TermCounts(
        terms, sum_over_blocks(sample, (len(terms), n_folds, 2), update_counts)
    )


def _find_term_occurrences(
    tokenized: Reading, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term index of each occurrence of the sorted `terms`."""
    matched, term_idx = find(terms, tokenized.terms)
    matched_types = tokenized.term_types[matched]
    term_idx = term_idx[np.argsort(matched_types, stable=True)]
    terms_per_type = np.bincount(matched_types, minlength=len(tokenized.type_hashes))
    text_idx, type_idx = np.divmod(
        _distinct(tokenized.words.texts() << 32 | tokenized.types), 2**32
    )
    pair_idx, positions = ragged_indices(terms_per_type[type_idx])
    return (
        text_idx[pair_idx],
        term_idx[lengths_to_offsets(terms_per_type)[type_idx[pair_idx]] + positions],
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]
