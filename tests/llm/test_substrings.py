import random
from hashlib import sha256
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from mindgauge.llm import queries, substrings
from mindgauge.llm.substrings import DuplicateSubstringFinder
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, column, documents


def deduplicate_substrings_brute_force(texts, size):
    """Yield each text's original word count and the words remaining after deduplication."""
    seen = set()
    for text in texts:
        words = (text or "").encode().split()
        windows = [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]
        duplicate_starts = [
            start for start, window in enumerate(windows) if window in seen
        ]
        removed = {
            pos for start in duplicate_starts for pos in range(start, start + size)
        }
        seen.update(windows)
        yield len(words), [word for pos, word in enumerate(words) if pos not in removed]


def generate_random_texts():
    rng = random.Random(4)
    return [" ".join(rng.choices("abcde", k=rng.randint(0, 25))) for _ in range(50)]


def assert_matches_brute_force(spark, finder, texts):
    actual = column(finder.remove_repeats(documents(spark, texts)), "text")
    expected = [
        words
        for _, words in deduplicate_substrings_brute_force(texts, finder.window_words)
    ]
    assert [text.encode().split() for text in actual] == expected


def test_repeated_passages_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.REPEATED_PASSAGES_SQL).fetchall()
    assert_same_rows(queries.repeated_passages(spark, data_dir).collect(), expected)


def test_repeated_passages_matches_brute_force_on_edge_cases(spark, texts, tmp_path):
    corpus = [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "\n".join(texts)]
    documents(spark, corpus).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(remaining),
            sha256(b" ".join(remaining)).hexdigest(),
        )
        for doc_id, (n_words, remaining) in enumerate(
            deduplicate_substrings_brute_force(corpus, 13)
        )
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, str(tmp_path)).collect()))
        == expected
    )


def test_skewed_branching_graph_matches_brute_force_with_small_blocks(
    spark, monkeypatch, no_broadcasts
):
    for name, size in {
        "_BLOCK_BYTES": 2_000,
        "_EDGES_AT_ONCE": 3,
        "_SPANS_PER_ROW": 2,
    }.items():
        monkeypatch.setattr(substrings, name, size)
    texts = generate_random_texts()
    assert_matches_brute_force(
        spark, DuplicateSubstringFinder(4), texts + [texts[7]] * 25
    )


def test_hash_collisions_cause_no_false_positives_or_negatives(spark):
    assert_matches_brute_force(
        spark, DuplicateSubstringFinder(4, hash_bits=9), generate_random_texts()
    )


def test_unresolved_documents_decrease_each_pass_despite_collisions(spark, monkeypatch):
    unresolved_per_pass = []
    window_filter = DuplicateSubstringFinder._window_filter

    def window_filter_spy(finder, docs):
        unresolved_per_pass.append({row["doc_id"] for row in docs.collect()})
        return window_filter(finder, docs)

    monkeypatch.setattr(DuplicateSubstringFinder, "_window_filter", window_filter_spy)
    texts = [f"word{n % 1_500}" for n in range(2_000)]
    assert_matches_brute_force(
        spark, DuplicateSubstringFinder(1, hash_bits=12, filter_bits=0), texts
    )
    assert len(unresolved_per_pass) > 1
    assert all(
        current < previous for previous, current in pairwise(unresolved_per_pass)
    )


@pytest.mark.parametrize("buckets", [1, 7, 25_000_000])
def test_edges_resolve_to_source_document_for_any_bucket_count(monkeypatch, buckets):
    monkeypatch.setattr(substrings, "_EDGES_AT_ONCE", 60)
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 50)
    positions = np.arange(50)
    doc_edges = [
        substrings._Edges(hashes, np.full(50, doc_id), positions)
        for doc_id in (-3, 2**40, 8)
    ]
    payloads = [
        substrings._build_bucket_payloads(*edges.settle(), buckets)
        for edges in doc_edges
    ]
    actual = pa.Table.from_batches(
        list(substrings._reduce_bucket(iter(payloads)))
    ).sort_by("doc_id")
    segments = [tuple(row.values()) for row in actual.to_pylist()]
    assert segments == [(8, -3, 0, 0, 50), (2**40, -3, 0, 0, 50)]


def test_shared_passage_compacts_to_single_path(spark):
    passage = " ".join(f"w{n}" for n in range(200))
    docs_df = documents(spark, [f"a b c {passage} d"]).union(
        make_df(spark, [(5, f"x {passage} y z")], DOCUMENTS_SCHEMA)
    )
    assert list(
        map(tuple, DuplicateSubstringFinder().repeated_paths(docs_df).collect())
    ) == [(5, 0, 2, 1, 201)]


def test_remove_repeats_preserves_whitespace_extra_columns_and_null_id_rows(spark):
    rows = [
        (1, "a b a b", "first"),
        (2, " x\n\na  b\ty\n", "cut"),
        (2, " x\n\na  b\ty\n", "cut"),
    ]
    rows += [(None, "a b", "no id"), (3, None, "null")]
    deduped_df = DuplicateSubstringFinder(2).remove_repeats(
        make_df(spark, rows, f"{DOCUMENTS_SCHEMA}, start string")
    )
    assert sorted(map(tuple, deduped_df.collect()), key=lambda row: row[2]) == [
        (2, " x\n\ny\n", "cut", 4, 2),
        (1, "a b a b", "first", 4, 0),
        (None, "a b", "no id", 2, 0),
        (3, None, "null", 0, 0),
    ]
