"""Approximate nearest neighbors by inner product, using an IVF index and adaptive dimension scan.

Centroids are fitted on a bounded sample, and each vector is assigned to the inverted list of its
nearest centroid. A search first scans each query's nearest lists, then uses the k-th best score as
a threshold to prune most candidates in the remaining probed lists early. The number of probes is
tuned against brute force on a sample of queries, and recall is measured on a held-out sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
)

from mindgauge.llm.arrays import (
    list_offsets,
    lists_from_offsets,
    lengths_to_offsets,
    ragged_indices,
)
from mindgauge.llm.blocks import add_columns, iter_row_blocks
from mindgauge.llm.dimension_scan import Vectors, merge_top_k, scan
from mindgauge.llm.tables import bounded_sample, deduplicate_by_key
from mindgauge.sources.scratch import stash

TILE_ROWS = 2048

_TARGET_PROBE_RECALL = 0.97


@dataclass(frozen=True)
class SearchResult:
    """Result rows (query_id, rank, vec_id, score), measured recall and number of lists probed."""

    neighbours: DataFrame
    recall: float
    probes: int


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of (vec_id, embedding, list_id), with each list's centroid and size."""

    entries: DataFrame
    centroids: np.ndarray
    sizes: np.ndarray
    rotation: np.ndarray
    block_width: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_sample: int = 32_768,
        block_width: int = 16,
        seed: int = 0,
    ) -> "VectorIndex":
        """Index all valid rows, fitting the centroids on at most `max_sample` of them.

        Rows are dropped if `vec_id` is null, or if `embedding` is null, all zeros, or has a null or
        non-finite component. Rows are deduplicated by id, keeping the greatest embedding. Shorter
        vectors are zero-padded, and other columns are ignored.
        """
        vectors = _clean_vectors(vectors)
        count, dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
        dim = ceil((dim or 1) / block_width) * block_width
        sample = bounded_sample(vectors, max_sample, "vec_id", seed=seed).toArrow()
        centroids = _spherical_k_means(
            _to_matrix(sample["embedding"], dim), isqrt(count)
        )

        def assign_lists(embeddings: pa.Array) -> list[np.ndarray]:
            return [(_to_matrix(embeddings, dim) @ centroids.T).argmax(axis=1)]

        entries = stash(
            add_columns(vectors, "list_id int", assign_lists, col("embedding"))
        )
        rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))
        return cls(
            entries,
            centroids,
            _count_list_sizes(entries, len(centroids)),
            rotation,
            block_width,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        min_recall: float = 0.93,
        query_sample_size: int = 512,
        sigmas: float = 2.8,
    ) -> SearchResult:
        """Return the approximate top `k` for each valid query, or all candidates if there are fewer.

        Queries have the same columns as the indexed vectors and never match their own id. Scores
        are exact, in double precision, with ties broken by the smaller id. Up to
        `query_sample_size` queries are sampled, and half are used to tune the number of probes. If
        recall on the other half is below `min_recall`, the search is retried with more probes and
        more conservative pruning, eventually becoming exact.
        """
        queries = stash(_clean_vectors(queries).withColumnRenamed("vec_id", "query_id"))
        sample = bounded_sample(queries, query_sample_size, "query_id").toArrow()
        true_scores, true_list_ids = self._brute_force(sample, k)
        tuning = slice(len(sample) // 2)
        holdout = slice(len(sample) // 2, None)
        list_ranks = np.argsort(
            _rank_centroids(sample["embedding"], self.centroids), axis=1
        )
        true_ranks = np.take_along_axis(list_ranks, true_list_ids, 1)[tuning][
            true_scores[tuning] > -np.inf
        ]
        n_probes = (
            1 + ceil(np.quantile(true_ranks, _TARGET_PROBE_RECALL))
            if len(true_ranks)
            else 1
        )
        while True:
            top_k = self._search(queries, k, n_probes, sigmas)
            recall = _compute_recall(
                top_k, sample["query_id"].to_pylist()[holdout], true_scores[holdout]
            )
            is_exhaustive = n_probes >= len(self.sizes) and sigmas >= len(self.rotation)
            if recall >= min_recall or is_exhaustive:
                return SearchResult(top_k, recall, min(n_probes, len(self.sizes)))
            n_probes, sigmas = 2 * n_probes, 2 * sigmas

    def _search(
        self, queries: DataFrame, k: int, n_probes: int, sigmas: float
    ) -> DataFrame:
        centroids, sizes = self.centroids, self.sizes

        def select_probe_lists(embeddings: pa.Array) -> list[pa.Array]:
            order = _rank_centroids(embeddings, centroids)
            ranks = np.arange(len(sizes))
            min_cutoff_rank = (np.cumsum(sizes[order], axis=1) <= k).sum(
                axis=1, keepdims=True
            )
            is_near = ranks <= np.maximum(min_cutoff_rank, n_probes // 8)
            masks = is_near, ~is_near & (ranks < n_probes)
            return [
                lists_from_offsets(order[mask], lengths_to_offsets(mask.sum(axis=1)))
                for mask in masks
            ]

        schema = "near array<int>, far array<int>"
        routed = stash(
            add_columns(queries, schema, select_probe_lists, col("embedding"))
        )
        unbounded = routed.withColumn("floor", lit(-np.inf))
        near_hits = stash(_select_top_k(self._scan(unbounded, "near", k, sigmas), k))
        thresholds = near_hits.where(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        far_hits = self._scan(routed.join(thresholds, "query_id"), "far", k, sigmas)
        return stash(_select_top_k(near_hits.drop("rank").unionByName(far_hits), k))

    def _scan(
        self, queries: DataFrame, lists_col: str, k: int, sigmas: float
    ) -> DataFrame:
        """Scan each query's lists in `lists_col`, in tiles with bounded query and entry counts."""
        rotation = self.rotation
        block_width = self.block_width

        def to_vectors(table: pa.Table, id_col: str) -> Vectors:
            embeddings = _to_matrix(table["embedding"], len(rotation))
            return Vectors.of(
                table[id_col].to_numpy(), embeddings, rotation, block_width
            )

        def scan_tile(query_rows: pa.Table, entry_rows: pa.Table) -> pa.Table:
            query_vectors = to_vectors(query_rows, "query_id")
            thresholds = query_rows["floor"].to_numpy()
            candidates = to_vectors(entry_rows.sort_by("vec_id"), "vec_id")
            scores, ids = scan(query_vectors, thresholds, candidates, k, sigmas)
            is_hit = scores > -np.inf
            query_ids = np.repeat(query_vectors.ids, is_hit.sum(axis=1))
            return pa.table(
                {"query_id": query_ids, "vec_id": ids[is_hit], "score": scores[is_hit]}
            )

        probes = queries.select(
            "query_id", "embedding", "floor", explode(lists_col).alias("list_id")
        )
        row_splits = _num_list_splits(_count_list_sizes(probes, len(self.sizes)))
        col_splits = _num_list_splits(self.sizes)
        probes = probes.withColumn("row", pmod(F.hash("query_id"), row_splits))
        probes = probes.withColumn("column", explode(sequence(lit(0), col_splits - 1)))
        entries = self.entries.withColumn(
            "row", explode(sequence(lit(0), row_splits - 1))
        )
        entries = entries.withColumn("column", pmod(F.hash("vec_id"), col_splits))
        tile_keys = "list_id", "row", "column"
        tiles = probes.groupBy(*tile_keys).cogroup(entries.groupBy(*tile_keys))
        return tiles.applyInArrow(
            scan_tile, "query_id bigint, vec_id bigint, score double"
        )

    def _brute_force(
        self, query_sample: pa.Table, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact top `k` scores and their list ids for a small sample of queries."""
        dim = len(self.rotation)
        query_ids = query_sample["query_id"].to_numpy()
        query_matrix = _to_matrix(query_sample["embedding"], dim)
        shape = (len(query_sample), k)

        def compute_partition_top_k(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scores = np.full(shape, -np.inf)
            list_ids = np.zeros(shape, np.int64)
            for block in iter_row_blocks(batches, TILE_ROWS):
                products = query_matrix @ _to_matrix(block["embedding"], dim).T
                products[query_ids[:, None] == block["vec_id"].to_numpy()] = -np.inf
                scores, list_ids = merge_top_k(
                    scores, list_ids, products, block["list_id"].to_numpy()
                )
            is_hit = scores > -np.inf
            columns = [np.nonzero(is_hit)[0], list_ids[is_hit], scores[is_hit]]
            yield pa.record_batch(columns, names=["query_id", "list_id", "score"])

        schema = "query_id bigint, list_id bigint, score double"
        top_k = _select_top_k(
            self.entries.mapInArrow(compute_partition_top_k, schema), k, "list_id"
        ).toArrow()
        query_idx, rank, list_id, score = (
            column.to_numpy() for column in top_k.columns
        )
        scores = np.full(shape, -np.inf)
        list_ids = np.zeros(shape, np.int64)
        scores[query_idx, rank - 1], list_ids[query_idx, rank - 1] = score, list_id
        return scores, list_ids


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    non_null = vectors.select(col("vec_id").cast("bigint"), "embedding").dropna()
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = F.size(array_compact("embedding")) == F.size("embedding")
    valid_vectors = non_null.where((max_abs > 0) & (max_abs < np.inf) & has_no_nulls)
    return deduplicate_by_key(valid_vectors, "vec_id", "embedding")


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padding or truncating each row to `dim`.

    Truncation does not affect scores, because every indexed vector is zero beyond `dim`.
    """
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    lengths = np.diff(list_offsets(embeddings))
    values = embeddings.flatten().to_numpy().astype(np.float64)
    if (lengths == dim).all():
        return values.reshape(-1, dim)
    matrix = np.zeros((len(lengths), max(dim, lengths.max())))
    matrix[ragged_indices(lengths)] = values
    return matrix[:, :dim]


def _spherical_k_means(sample: np.ndarray, n_lists: int, steps: int = 8) -> np.ndarray:
    if not len(sample):
        return np.ones((1, sample.shape[1]))
    points = (sample / np.linalg.norm(sample, axis=1, keepdims=True)).astype(np.float32)
    centroids = points[: max(1, min(n_lists, len(points) // 8))]
    for _ in range(steps):
        sums = 1e-3 * centroids
        for block in np.array_split(points, ceil(len(points) / TILE_ROWS)):
            np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids.astype(np.float64)


def _rank_centroids(embeddings: pa.Array, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(
        -_to_matrix(embeddings, centroids.shape[1]) @ centroids.T, axis=1, stable=True
    )


def _count_list_sizes(df: DataFrame, n_lists: int) -> np.ndarray:
    sizes = np.zeros(n_lists, np.int64)
    for list_id, size in df.groupBy("list_id").count().collect():
        sizes[list_id] = size
    return sizes


def _num_list_splits(sizes: np.ndarray) -> Column:
    """Return the number of splits for each row's `list_id`, given the size of every list."""
    split_counts = ", ".join(map(str, sizes // TILE_ROWS + 1))
    return expr(f"array({split_counts})[list_id]")


def _select_top_k(found: DataFrame, k: int, item: str = "vec_id") -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), item)
    )
    return found.select("query_id", rank.alias("rank"), item, "score").where(
        col("rank") <= k
    )


def _compute_recall(
    found: DataFrame, query_ids: list[int], true_scores: np.ndarray
) -> float:
    """Return the fraction of true neighbors retrieved, counting ties with the last one as hits."""
    is_valid = true_scores > -np.inf
    thresholds = dict(
        zip(query_ids, np.where(is_valid, true_scores, np.inf).min(axis=1))
    )
    rows = (
        found.where(col("query_id").isin(query_ids))
        .select("query_id", "score")
        .collect()
    )
    n_hits = sum(
        score + 1e-9 * abs(score) >= thresholds[query_id] for query_id, score in rows
    )
    return float(n_hits / is_valid.sum()) if is_valid.any() else 1.0
