"""Train the PII detector and use it to find or mask PII in a corpus."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, octet_length

from mindgauge.llm.arrays import lists_from_offsets
from mindgauge.llm.blocks import add_columns, temp_column_name, sanitize_text
from mindgauge.llm.pii.crf import CrfModel, fit_crf
from mindgauge.llm.pii.mentions import LABELS, N_FEATURES, Mentions
from mindgauge.llm.pii.surrogates import inject_surrogates
from mindgauge.llm.tables import bounded_sample

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)


@dataclass(frozen=True)
class Detector:
    """Detects PII by combining all pattern matches with the spans predicted by a CRF."""

    field: CrfModel

    @classmethod
    def fit(cls, annotated: DataFrame, max_examples: int = 2_000) -> "Detector":
        """Train on at most `max_examples` rows of `text` and `spans` (kind, start, end).

        Each kind must be in `LABELS`. Pattern matches do not need to be annotated.
        """
        examples = annotated.select(sanitize_text().alias("text"), "spans")
        return cls._fit(bounded_sample(examples, max_examples, "text").collect())

    @classmethod
    def bootstrap(
        cls, docs: DataFrame, n_examples: int = 200, max_bytes: int = 3_000
    ) -> "Detector":
        """Train without annotations by injecting surrogate PII into a sample of the corpus.

        Samples `n_examples` complete texts of at most `max_bytes` bytes each. Any shortfall is
        filled with surrogate-only examples, so even an empty corpus yields a working detector.
        """
        short_docs = docs.where(octet_length("text") <= max_bytes).select("text")
        sample = bounded_sample(short_docs, n_examples, "text").select(sanitize_text())
        texts = sorted({text for (text,) in sample.collect()})
        return cls._fit(
            [
                inject_surrogates(text)
                for text in [*texts, *map(str, range(len(texts), n_examples))]
            ]
        )

    @classmethod
    def _fit(cls, examples: Sequence[tuple[str, Sequence | None]]) -> "Detector":
        mentions = Mentions.of(pa.array([text for text, _ in examples], pa.string()))
        annotations = [
            (LABELS.index(kind), offset + start, offset + end)
            for offset, (_, spans) in zip(mentions.text_offsets, examples)
            for kind, start, end, *_ in spans or ()
        ]
        labels = np.zeros(len(mentions.starts), np.int64)
        for label, start, end in [*annotations, *mentions.matches]:
            labels[slice(*mentions.starts.searchsorted([start, end]))] = label
        return cls(fit_crf(mentions.graph, labels, len(LABELS), N_FEATURES))

    def find(self, docs: DataFrame) -> DataFrame:
        """Add `spans`: the `kind`, `start`, `end` and `by_pattern` flag of each detected PII span.

        Positions are code point offsets into the full `text` (end exclusive). Spans are sorted by
        start, then by kind in `LABELS` order. A null or empty text has no spans. The row count is
        preserved, and other columns pass through unless they are named `spans`.
        """
        return add_columns(docs, _SPANS_SCHEMA, lambda texts: [self._spans(texts)])

    def mask(self, docs: DataFrame) -> DataFrame:
        """Replace the PII in `text` with placeholders such as `[EMAIL]`.

        Overlapping spans are merged and use the first span's placeholder. Null texts, texts without
        PII and all other columns are left unchanged.
        """
        masked_col = temp_column_name()
        with_masked = add_columns(docs, f"{masked_col} string", self._mask_block)
        return with_masked.withColumn("text", coalesce(masked_col, "text")).drop(
            masked_col
        )

    def _spans(self, texts: pa.Array) -> pa.ListArray:
        mentions = Mentions.of(texts)
        predicted_spans = mentions.spans(self.field.decode(mentions.graph))
        spans = np.vstack([mentions.matches, predicted_spans])
        order = np.lexsort((spans[:, 0], spans[:, 1]))
        labels, starts, ends = spans[order].T
        offsets = starts.searchsorted(mentions.text_offsets)
        text_starts = np.repeat(mentions.text_offsets[:-1], np.diff(offsets))
        columns = {
            "kind": pa.array(LABELS).take(labels),
            "start": starts - text_starts,
            "end": ends - text_starts,
            "by_pattern": order < len(mentions.matches),
        }
        return lists_from_offsets(pa.record_batch(columns).to_struct_array(), offsets)

    def _mask_block(self, texts: pa.Array) -> list[list[str | None]]:
        spans = self._spans(texts)
        masked = [None] * len(texts)
        for row_idx in pc.unique(spans.value_parent_indices()).to_pylist():
            text = texts[row_idx].as_py()
            parts = []
            cursor = 0
            for span in spans[row_idx].as_py():
                if span["start"] >= cursor:
                    parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
                cursor = max(cursor, span["end"])
            masked[row_idx] = "".join(parts) + text[cursor:]
        return [masked]
