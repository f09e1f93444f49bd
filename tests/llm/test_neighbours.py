import numpy as np
import pytest

from mindgauge.llm import neighbours, queries
from mindgauge.llm.dimension_scan import Vectors, prune_candidates
from mindgauge.llm.neighbours import VectorIndex
from tests.builders import make_df, read_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def recall_against_brute_force(rows, matrix, k):
    dot_products = matrix @ matrix.T
    np.fill_diagonal(dot_products, -np.inf)
    query_ids, hits = range(0, len(matrix), 20), 0
    for query_id in query_ids:
        query_results = sorted(row[1:4] for row in rows if row["query_id"] == query_id)
        ranks, ids, scores = map(list, zip(*query_results))
        assert ranks == list(range(1, k + 1)) and scores == sorted(scores, reverse=True)
        np.testing.assert_allclose(scores, dot_products[query_id, ids], rtol=1e-12)
        hits += len(
            set(ids)
            & set(np.argsort(-dot_products[query_id].round(9), stable=True)[:k])
        )
    return hits / (k * len(query_ids))


def test_embedding_search_has_high_recall_and_exact_scores(spark, data_dir):
    embedding_rows = sorted(
        read_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    matrix = np.array([row["embedding"] for row in embedding_rows])
    rows = queries.nearest_neighbours(spark, data_dir).collect()
    assert (
        recall_against_brute_force(rows, matrix, 20)
        >= 0.9
        <= rows[0]["measured_recall"]
    )


def test_tiled_search_of_skewed_clusters_has_high_recall_without_probing_all_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 30)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(12, 24))[rng.integers(12, size=1_800)]
    matrix = (matrix + 0.2 * rng.normal(size=matrix.shape)) * rng.uniform(
        1, 2, (1_800, 1)
    )
    matrix[::3] = 2 * matrix[0]
    vectors = make_df(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    index = VectorIndex.build(vectors, block_width=8)
    result = index.search(vectors.where("vec_id % 20 = 0"), k=5)
    assert index.sizes.sum() == len(matrix) and result.probes < len(index.sizes)
    assert recall_against_brute_force(result.neighbours.collect(), matrix, 5) >= 0.9


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (2, [3.0, 1.0]),
        (2, [3.0, 1.0]),
        (1, [3.0]),
        (3, [-1.0, 0.0, 5.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_embeddings, 20)]
    vectors = make_df(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "0 AS list_id", "0 AS query_id"
    )
    neighbours_df = (
        VectorIndex.build(vectors)
        .search(vectors.where("vec_id % 20 = 0"), k=20)
        .neighbours
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 1, 3),
        (0, 2, 2, 3),
        (0, 3, 3, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors = make_df(spark, rows, VECTORS_SCHEMA)
    assert VectorIndex.build(vectors).search(vectors, k=3).neighbours.collect() == []


def test_pruning_rarely_drops_true_neighbours_unless_margin_is_zero():
    rng = np.random.default_rng(0)
    rotation = np.linalg.qr(rng.normal(size=(64, 64))).Q
    matrix = rng.normal(size=(900, 64))
    vectors = Vectors.of(np.arange(900), matrix, rotation, 16)
    thresholds = np.sort(matrix[:100] @ matrix[100:].T)[:, -20]
    retained_counts = [
        len(prune_candidates(vectors[:100], thresholds, vectors[100:], sigmas)[0])
        for sigmas in (2.8, 0)
    ]
    assert (
        0.99 * 2_000 <= retained_counts[0] <= 1.01 * 2_000
        and retained_counts[1] < 0.7 * 2_000
    )
