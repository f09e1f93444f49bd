import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mindgauge.llm import packing, queries
from mindgauge.llm.bin_packing import count_bins, plan_bins
from mindgauge.llm.tables import resolve_tokenizer_path
from tests.builders import make_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, column, documents


def compute_reference_token_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*token_ids, 2], "<u4") for token_ids in encoded]


def assert_packed(rows, ids_by_document, capacity):
    expected = []
    for doc_id, ids in ids_by_document:
        starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
        for piece_index, (start, piece) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append(
                (doc_id, piece_index, start, len(piece), crc32(piece.tobytes()))
            )
    assert Counter(row[:5] for row in rows) == Counter(expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths.values()) / capacity + 2


def test_corpus_packing_is_lossless_and_efficient(
    spark, data_dir, texts, tokenizer_path
):
    rows = queries.packed_pieces(spark, data_dir).collect()
    assert_packed(
        rows, enumerate(compute_reference_token_ids(tokenizer_path, texts)), 1024
    )


def test_packs_edge_case_and_duplicate_rows(spark, tokenizer_path):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        " a" * 31,
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*range(len(texts) - 3), 99, 99, None]
    docs_df = make_df(spark, list(zip(doc_ids, texts)), DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 ids", "2 length"
    )
    rows = packing.pack_documents(docs_df, tokenizer_path, capacity=16).collect()
    assert_packed(
        rows, zip(doc_ids, compute_reference_token_ids(tokenizer_path, texts)), 16
    )


def test_chunked_tokenization_matches_reference(spark, tokenizer_path):
    rng = random.Random(0)
    parts = [*"  \n\t\u00a0\u2003'sé中1.,’", "ab", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3_000)]
    actual = column(
        packing.tokenize(documents(spark, texts, 1), tokenizer_path, 2), "ids"
    )
    assert actual == [
        ids.tobytes() for ids in compute_reference_token_ids(tokenizer_path, texts)
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    actual = column(
        packing.tokenize(documents(spark, EDGE_CASE_TEXTS, 1), path, 2), "ids"
    )
    assert actual == [
        ids.tobytes() for ids in compute_reference_token_ids(path, EDGE_CASE_TEXTS)
    ]


def test_assemble_sequences_places_each_piece_at_its_offset(spark):
    rows = [(n, bytes([n, 0, 0, 0]) * n) for n in (1, 2, 3, 5, 6, 7)]
    pieces_df = packing.split_into_pieces(
        make_df(spark, rows, "doc_id int, ids binary"), 8
    )
    sequences = packing.assemble_sequences(packing.pack(pieces_df, 8)).collect()
    actual = sorted((list(row["ids"][::4]), row["offsets"]) for row in sequences)
    assert actual == [([n] * n + [8 - n] * (8 - n), [0, n]) for n in (5, 6, 7)]


def test_pack_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack(make_df(spark, [(9,)], "length bigint"), 8)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 9) | st.integers(1, 10**11)))
def test_plan_bins_preserves_item_counts(histogram):
    packed_counts = Counter()
    for bins in plan_bins(histogram, 64):
        assert (
            0
            <= bins.free
            == 64 - sum(length * per_bin for length, per_bin in bins.runs)
            < 64
        )
        for length, per_bin in bins.runs:
            packed_counts[length] += bins.count * per_bin
    assert packed_counts == histogram


def test_plan_bins_is_near_optimal_on_best_fit_decreasing_worst_case():
    scale = 10**9
    histogram = {520: 6 * scale, 264: 6 * scale, 260: 6 * scale, 244: 12 * scale}
    assert count_bins(plan_bins(histogram, 1024)) <= 9.002 * scale
