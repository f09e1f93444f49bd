"""Train the toxicity classifier on a bounded sample and use it to score a corpus."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod

from mindgauge.llm.arrays import lists_from_offsets, run_start_mask
from mindgauge.llm.blocks import (
    add_columns,
    iter_text_blocks,
    temp_column_name,
    sanitize_text,
)
from mindgauge.llm.tables import bounded_sample
from mindgauge.llm.toxicity.boosting import (
    TreeEnsemble,
    fit_boosted_trees,
    fit_isotonic,
)
from mindgauge.llm.toxicity.features import FEATURES, Reading
from mindgauge.llm.toxicity.lexicon import count_terms
from mindgauge.llm.words import Words
from mindgauge.sources.scratch import stash

THRESHOLD = 0.5

_FOLDS = 10
_ENSEMBLES = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, tree ensembles whose margins are averaged, and isotonic calibration knots."""

    lexicon: tuple[np.ndarray, np.ndarray]
    ensembles: list[TreeEnsemble]
    calibration: tuple[np.ndarray, np.ndarray]

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a toxicity probability computed solely from each row's full `text`.

        Null text is scored as an empty string. The row count and other columns are preserved,
        except that an existing `output_col` is replaced.
        """
        return add_columns(docs, f"`{output_col}` double", self._score_block)

    def reject(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Drop rows scoring at or above `threshold`, leaving the remaining rows unchanged."""
        score_col = temp_column_name()
        return (
            self.score(docs, score_col)
            .where(col(score_col) < threshold)
            .drop(score_col)
        )

    def _score_block(self, texts: pa.Array) -> list[np.ndarray]:
        X = Reading.of(texts).features(*self.lexicon)
        margins = np.mean([ensemble.margins(X) for ensemble in self.ensembles], axis=0)
        return [np.interp(margins, *self.calibration)]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Train on at most `max_examples` documents that `labels` marks as `toxic` (1) or not (0).

    The lexicon is selected from `max_terms` candidates. To avoid target leakage, training features
    use out-of-fold lexicons and calibration uses out-of-fold margins. Null labels and ids are
    ignored, documents with conflicting labels count as toxic, and every score is 0 if there are no
    toxic examples.
    """
    sample = stash(_sample_distinct_examples(docs, labels, max_examples))
    term_counts = count_terms(sample, _FOLDS, max_terms)
    lexicons = [term_counts.lexicon(without_fold=fold) for fold in range(_FOLDS)]

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(lexicons):
                for block in iter_text_blocks(
                    [batch.filter(batch["fold"].to_numpy() == fold)]
                ):
                    X = Reading.of(block["text"]).features(*lexicon)
                    X = lists_from_offsets(
                        X.ravel(), np.arange(len(block) + 1) * len(FEATURES)
                    )
                    yield block.select(["family", "toxic"]).append_column("features", X)

    features_df = sample.mapInArrow(
        featurize, "family bigint, toxic int, features array<double>"
    )
    table = features_df.toArrow().sort_by(
        [("family", "ascending"), ("toxic", "ascending")]
    )
    X = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    y = table["toxic"].to_numpy()
    splits = table["family"].to_numpy() % _ENSEMBLES
    ensembles = [
        fit_boosted_trees(X[splits != split], y[splits != split])
        for split in range(_ENSEMBLES)
    ]
    oof_margins = np.choose(splits, [ensemble.margins(X) for ensemble in ensembles])
    return ToxicityModel(term_counts.lexicon(), ensembles, fit_isotonic(oof_margins, y))


def _sample_distinct_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, deduplicate them by MinHash and label, and assign folds.

    Without deduplication, every word of a repeated toxic text would enter the lexicon.
    """
    doc_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    doc_labels = stash(doc_labels.join(docs.select("doc_id").distinct(), "doc_id"))
    sampled_labels = broadcast(bounded_sample(doc_labels, max_examples, "doc_id"))
    examples = docs.join(
        sampled_labels.toDF("doc_id", label_col := temp_column_name()), "doc_id"
    )
    examples = examples.select(
        sanitize_text().alias("text"), col(label_col).alias("toxic")
    )
    minhash_groups = add_columns(examples, "family bigint", _min_shingle_hash).groupBy(
        "family", "toxic"
    )
    fold = pmod("family", lit(_FOLDS)).cast("int")
    return minhash_groups.agg(F.min("text").alias("text")).withColumn("fold", fold)


def _min_shingle_hash(texts: pa.Array) -> list[np.ndarray]:
    words = Words.between_spaces(texts)
    shingles = words.shingles(13, at_least_one=True)
    text_starts = np.flatnonzero(run_start_mask(shingles.texts))
    return [
        np.minimum.reduceat(shingles.hashes(words.hashes()).view(np.int64), text_starts)
    ]
