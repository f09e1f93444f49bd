"""Exact substring deduplication by compacting the De Bruijn graph of a corpus.

Each k-word window is an edge from the node for its first k - 1 words to the node for its last
k - 1 words, so a document is a walk through the graph. The algorithm has three steps:

1. Group edges by hash. An edge that also occurs in an earlier document is a *duplicate*, and is
   tagged with that source document's id and position.
2. Join duplicate edges on shared nodes to compact them into paths. A path ends where the graph
   branches, i.e. where the document and its source enter or leave a node by different edges.
3. Verify each path against its source span, so that a hash collision never removes text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    floor,
    isnull,
    lead,
    lit,
    octet_length,
    struct,
)

from mindgauge.llm import arrays
from mindgauge.llm.blocks import (
    add_columns,
    iter_block_slices,
    iter_text_blocks,
    temp_column_name,
    sanitize_text,
)
from mindgauge.llm.tables import (
    deduplicate_by_key,
    salted_join,
    get_shuffle_partitions,
    materialize_and_clean_shuffle,
)
from mindgauge.llm.words import Words

_BLOCK_BYTES = 2 * 2**20
_TEXT_BYTES_PER_BUCKET = 4 * 2**20
_EDGES_AT_ONCE = 2**20
_SPANS_PER_ROW = 50_000

_SEGMENT_COLUMNS = ["doc_id", "source_id", "shift", "start", "stop"]
_SEGMENT_SCHEMA = ", ".join(f"{name} bigint" for name in _SEGMENT_COLUMNS)
_PAYLOAD_SCHEMA = "bucket bigint, edges binary, segments binary"


@dataclass(frozen=True)
class DuplicateSubstringFinder:
    """Finds windows of `window_words` words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. The result is exact for
    any `seed`, `hash_bits` and `filter_bits`, which only affect the number of retries and how many
    windows each retry processes.
    """

    window_words: int = 13
    hash_bits: int = 64
    filter_bits: int = 24
    seed: int = 0

    def remove_repeats(self, docs: DataFrame, with_counts: bool = True) -> DataFrame:
        """Remove duplicate windows from `text`, optionally adding `n_words` and `n_removed`.

        Duplicates are detected on the original input, and repeats within one document are kept.
        Each word is removed with its trailing whitespace, leaving the rest of the text unchanged.
        A null text stays null and has no words. Duplicate ids resolve to the row with the greatest
        text. Rows with a null id are kept but excluded from matching. Other columns pass through
        unless an output column has the same name.
        """
        docs = deduplicate_by_key(docs, "doc_id", "text")
        id_col = temp_column_name()
        spans_col = temp_column_name()
        spans_by_doc = self.repeated_paths(docs).groupBy(col("doc_id").alias(id_col))
        spans_by_doc = spans_by_doc.agg(
            collect_list(struct("start", "stop")).alias(spans_col)
        )
        docs_with_spans = docs.join(spans_by_doc, col("doc_id") == col(id_col), "left")
        input_col = struct(
            sanitize_text().alias("text"), spans_col, isnull("text").alias("is_null")
        )
        schema = "text string" + ", n_words bigint, n_removed bigint" * with_counts
        remove_spans = (
            _remove_block_spans
            if with_counts
            else lambda block: _remove_block_spans(block)[:1]
        )
        return add_columns(docs_with_spans, schema, remove_spans, input_col).drop(
            id_col, spans_col
        )

    def repeated_paths(self, docs: DataFrame) -> DataFrame:
        """Return the verified duplicate paths in `docs`, which must have unique ids.

        Words `start` to `stop` (exclusive) of `doc_id` match the same range offset by `shift` in
        `source_id`, which is always a smaller id. Every duplicate window is covered by a path.
        """
        docs = docs.where("doc_id IS NOT NULL")
        docs = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        buckets = max(
            text_bytes // _TEXT_BYTES_PER_BUCKET, 4 * get_shuffle_partitions(docs)
        )
        paths = self._checked_paths(docs, self._repeated_edges(docs, buckets))
        verified, finder = paths.where("verified"), self
        # A hash collision can hide the real source, so retry documents that fail verification.
        # Limit retries to those, or new collisions in a large corpus would prevent convergence.
        while not (
            failed_ids := paths.where("NOT verified").select("doc_id")
        ).isEmpty():
            finder = replace(
                finder, hash_bits=min(finder.hash_bits + 2, 64), seed=finder.seed + 1
            )
            hash_filter = finder._window_filter(
                docs.join(failed_ids, "doc_id", "left_semi")
            )
            segments = finder._repeated_edges(docs, buckets, hash_filter)
            paths = finder._checked_paths(
                docs, segments.join(failed_ids, "doc_id", "left_semi")
            )
            verified = verified.union(paths.where("verified")).distinct()
        return verified.drop("verified")

    def _checked_paths(self, docs: DataFrame, segments: DataFrame) -> DataFrame:
        paths = materialize_and_clean_shuffle(
            _compact_segments(
                materialize_and_clean_shuffle(segments), self.window_words - 1
            )
        )
        return materialize_and_clean_shuffle(_verify_paths(paths, docs))

    def _window_filter(self, docs: DataFrame) -> np.ndarray:
        """Build a fixed-size, single-hash Bloom filter over the windows in `docs`."""

        def compute_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches):
                yield pa.record_batch({"slot": self._filter_slots(self._edges(block))})

        hash_filter = np.zeros(2**self.filter_bits, bool)
        hash_filter[
            docs.mapInArrow(compute_slots, "slot int")
            .distinct()
            .toArrow()["slot"]
            .to_numpy()
        ] = True
        return hash_filter

    def _filter_slots(self, edges: "_Edges") -> np.ndarray:
        lowest_bits = edges.hashes >> (64 - self.hash_bits) & (2**self.filter_bits - 1)
        return lowest_bits.astype(np.int32)

    def _repeated_edges(
        self, docs: DataFrame, buckets: int, hash_filter: np.ndarray | None = None
    ) -> DataFrame:
        """Return segments of duplicate edges, each from node `start` to node `stop` of a document.

        Duplicates within a block are combined map-side, so even a passage in a third of all
        documents shuffles one edge per block and window. Remaining edges are shuffled as packed
        binary payloads.
        """

        def emit_payloads(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, _BLOCK_BYTES):
                edges = self._edges(block)
                if hash_filter is not None:
                    edges = edges.take(hash_filter[self._filter_slots(edges)])
                if len(edges.hashes):
                    yield _build_bucket_payloads(*edges.settle(), buckets)

        return (
            docs.mapInArrow(emit_payloads, _PAYLOAD_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(_reduce_bucket, _SEGMENT_SCHEMA)
        )

    def _edges(self, block: pa.RecordBatch) -> "_Edges":
        words = Words.between_spaces(block["text"])
        windows = words.shingles(self.window_words)
        hashes = windows.hashes(words.hashes(self.seed)) << (64 - self.hash_bits)
        positions = windows.firsts - words.offsets[windows.texts]
        return _Edges(
            hashes.view(np.int64), block["doc_id"].to_numpy()[windows.texts], positions
        )


class _Edges(NamedTuple):
    hashes: np.ndarray
    docs: np.ndarray
    places: np.ndarray

    def take(self, selection: np.ndarray) -> "_Edges":
        return _Edges(*(column[selection] for column in self))

    def settle(self) -> tuple["_Edges", np.ndarray]:
        """Split into source edges, sorted by hash, and segments of duplicate edges.

        The source of each hash is the document with the smallest id.
        """
        hashes, doc_ids, positions = edges = self.take(np.argsort(self.hashes))
        is_group_start = arrays.run_start_mask(hashes)
        group_starts = np.flatnonzero(is_group_start)
        group_ids = np.cumsum(is_group_start) - 1
        source_ids = np.minimum.reduceat(doc_ids, group_starts)[group_ids]
        is_duplicate = doc_ids != source_ids
        source_positions = np.minimum.reduceat(
            np.where(is_duplicate, 2**62, positions), group_starts
        )
        doc_ids = doc_ids[is_duplicate]
        source_ids = source_ids[is_duplicate]
        positions = positions[is_duplicate]
        shifts = source_positions[group_ids[is_duplicate]] - positions
        matches = np.stack([doc_ids, source_ids, shifts, positions])[
            :, np.lexsort((positions, doc_ids))
        ]
        starts = np.flatnonzero(
            arrays.run_start_mask(*matches[:3], matches[3] - np.arange(len(doc_ids)))
        )
        stops = matches[3, starts] + np.diff(starts, append=len(doc_ids))
        return edges.take(~is_duplicate), np.vstack([matches[:, starts], stops])


def _iter_byte_plane_indices(
    sizes: np.ndarray, n_rows: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (row, byte, indices) per byte plane, with each column's index in the packed buffer."""
    starts = np.repeat(arrays.lengths_to_offsets(sizes)[:-1], sizes)
    strides = np.repeat(sizes, sizes)
    indices = np.arange(len(starts)) + (8 * n_rows - 1) * starts
    for row, byte in np.ndindex(n_rows, 8):
        yield row, byte, indices
        indices += strides


def _pack_byte_planes(rows: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split a 64-bit integer matrix into chunks of `sizes` columns and pack each as a binary value.

    Bytes of equal significance are stored contiguously in planes to improve shuffle compression.
    """
    row_bytes = np.ascontiguousarray(rows).view(np.uint8)
    data = np.zeros(rows.nbytes, np.uint8)
    used_bits = np.bitwise_or.reduce(rows, axis=1).view(np.uint8).reshape(-1, 8)
    for row, byte, indices in _iter_byte_plane_indices(sizes, len(rows)):
        if used_bits[row, byte]:
            data[indices] = row_bytes[row, byte::8]
    return arrays.strings_from_buffers(
        data, 8 * len(rows) * arrays.lengths_to_offsets(sizes), pa.binary()
    )


def _unpack_byte_planes(packed: pa.Array, n_rows: int) -> np.ndarray:
    """Unpack binary values and concatenate their columns; the inverse of `_pack_byte_planes`."""
    data, offsets = arrays.strings_to_buffers(packed)
    row_bytes = np.empty((n_rows, len(data) // n_rows), np.uint8)
    for row, byte, indices in _iter_byte_plane_indices(
        np.diff(offsets) // (8 * n_rows), n_rows
    ):
        row_bytes[row, byte::8] = data.take(indices)
    return row_bytes.view(np.int64)


def _build_bucket_payloads(
    edges: _Edges, segments: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack hash-sorted edges into one row per bucket, attaching all segments to a single row.

    Avoids looping over payloads, since a large corpus has more buckets than a block has edges.
    """
    bucket_ids = ((edges.hashes >> 33) + 2**30) * buckets >> 31
    starts = np.flatnonzero(arrays.run_start_mask(bucket_ids))
    segment_counts = np.zeros(len(starts), np.int64)
    segment_counts[edges.docs[0] % len(starts)] = segments.shape[1]
    return pa.record_batch(
        {
            "bucket": bucket_ids[starts],
            "edges": _pack_byte_planes(
                np.stack(edges), np.diff(starts, append=len(bucket_ids))
            ),
            "segments": _pack_byte_planes(segments, segment_counts),
        }
    )


def _reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate segments incrementally, keeping only source edges as state."""
    buffer, n_pending = [], 0
    for batch in batches:
        yield pa.record_batch(
            list(_unpack_byte_planes(batch["segments"], 5)), _SEGMENT_COLUMNS
        )
        for rows in iter_block_slices(batch["edges"]):
            buffer.append(_unpack_byte_planes(batch["edges"][rows], 3))
            if (n_pending := n_pending + buffer[-1].shape[1]) >= _EDGES_AT_ONCE:
                source_edges, segments = _Edges(*np.hstack(buffer)).settle()
                buffer, n_pending = [np.stack(source_edges)], 0
                yield pa.record_batch(list(segments), _SEGMENT_COLUMNS)
    yield pa.record_batch(
        list(_Edges(*np.hstack(buffer)).settle()[1]), _SEGMENT_COLUMNS
    )


def _compact_segments(segments: DataFrame, words_per_node: int) -> DataFrame:
    """Merge adjacent segments that share a node into paths, returned as word ranges."""
    path_keys = ["doc_id", "source_id", "shift"]
    outgoing = segments.select(
        *path_keys, col("start").alias("node"), lit(True).alias("leaves")
    )
    incoming = segments.select(
        *path_keys, col("stop").alias("node"), lit(True).alias("enters")
    )
    nodes = outgoing.join(incoming, [*path_keys, "node"], "full")
    branches = nodes.where("leaves IS NULL OR enters IS NULL")
    next_branch = lead("node").over(Window.partitionBy(*path_keys).orderBy("node"))
    paths = branches.withColumn("stop", next_branch + words_per_node).where("leaves")
    return paths.select(*path_keys, col("node").alias("start"), "stop")


def _verify_paths(paths: DataFrame, docs: DataFrame) -> DataFrame:
    """Add a `verified` column that is true when a path and its source have the same SHA-256."""
    target_span = col("doc_id"), col("start"), col("stop")
    source_span = col("source_id"), expr("start + shift"), expr("stop + shift")
    spans = paths.select(*target_span).union(paths.select(*source_span)).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("start", "stop")
    )
    span_batches = (
        spans.withColumn("part", floor(row_number / _SPANS_PER_ROW))
        .groupBy("doc_id", "part")
        .agg(collect_list(struct("start", "stop")).alias("spans"))
    )
    schema = "doc_id bigint, start bigint, stop bigint, digest binary"
    digests = materialize_and_clean_shuffle(
        docs.join(span_batches, "doc_id").mapInArrow(_digest_spans, schema)
    )
    join_keys = ["source_id", "source_start", "source_stop"]
    keyed_paths = paths.withColumns(dict(zip(join_keys, source_span)))
    # Salt the join: all copies of a passage point to one source span, which makes it a hot key.
    joined = salted_join(
        keyed_paths, digests.toDF(*join_keys, "source_digest"), join_keys
    )
    joined = joined.join(digests, ["doc_id", "start", "stop"])
    return joined.selectExpr(*paths.columns, "digest = source_digest AS verified")


def _spans_to_word_ranges(words: Words, spans: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return each span's text index and its start and stop word offsets within the block."""
    text_indices, _ = arrays.ragged_indices(np.diff(arrays.list_offsets(spans)))
    starts, stops = (
        bound.to_numpy() + words.offsets[text_indices]
        for bound in spans.flatten().flatten()
    )
    return text_indices, starts, stops


def _digest_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = Words.between_spaces(block["text"])
        text_indices, starts, stops = _spans_to_word_ranges(words, block["spans"])
        data, offsets = words.joined()
        ranges = zip(offsets[starts].tolist(), offsets[stops].tolist())
        digests = pa.array(
            [sha256(data[start:stop]).digest() for start, stop in ranges]
        )
        columns = [
            block["doc_id"].take(text_indices),
            *block["spans"].flatten().flatten(),
            digests,
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "stop", "digest"])


def _remove_block_spans(block: pa.StructArray) -> list:
    texts, spans, is_null = block.flatten()
    data, offsets = arrays.strings_to_buffers(texts)
    words = Words.between_spaces(texts)
    text_indices, starts, stops = _spans_to_word_ranges(words, spans)
    is_removed = arrays.ranges_to_mask(len(words.starts), starts, stops)
    byte_stops = np.minimum(
        np.append(words.starts, len(data))[stops], offsets[text_indices + 1]
    )
    keep_mask = ~arrays.ranges_to_mask(len(data), words.starts[starts], byte_stops)
    cleaned_texts = arrays.strings_from_buffers(
        data[keep_mask], arrays.lengths_to_offsets(arrays.row_sums(keep_mask, offsets))
    )
    n_removed = arrays.row_sums(is_removed, words.offsets)
    return [pc.if_else(is_null, None, cleaned_texts), words.counts(), n_removed]
