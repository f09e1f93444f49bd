import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from mindgauge.llm import bpe, queries
from tests.builders import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents


def make_tiktoken_encoder(vocabulary):
    ranks = {row["spelling"]: row["token"] for row in vocabulary.tokens.to_pylist()}
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def expected(vocabulary):
    return make_tiktoken_encoder(vocabulary)


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe.BpeCodec(vocabulary)


def test_corpus_matches_tiktoken_and_round_trips(spark, data_dir, texts, expected):
    rows = sorted(queries.bpe_round_trip(spark, data_dir).collect())
    for row, text in zip(rows, texts, strict=True):
        ids = expected(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == sha256(text.encode()).hexdigest()


def test_edge_case_texts_round_trip(spark, vocabulary, expected):
    rows = bpe.decode(
        bpe.encode(documents(spark, EDGE_CASE_TEXTS), vocabulary), vocabulary
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for _, text, ids, decoded in rows:
        assert (ids, decoded) == (expected(text or ""), (text or "").encode())


@settings(max_examples=30, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(" \n\t  　\x1c'stlé中1.’", max_size=20), min_size=1))
def test_whitespace_splitting_matches_tiktoken(codec, expected, samples):
    assert codec.encode(pa.array(samples)).to_pylist() == list(map(expected, samples))


def test_unicode_character_classes_match_tiktoken():
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    for pattern in (r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"):
        options = {
            "pat_str": pattern,
            "mergeable_ranks": byte_ranks,
            "special_tokens": {},
        }
        encoding = tiktoken.Encoding("sieve", **options)
        matched_chars = encoding.decode(encoding.encode_ordinary("".join(characters)))
        assert bpe.make_word_splitter()(matched_chars) == [matched_chars]


def test_recently_assigned_code_points_match_tiktoken(codec, expected):
    samples = [
        f"a{chr(code)}'s 1{chr(code)}'ll" for code in (0x88F, 0xA7CE, 0x11DE0, 0x323B0)
    ]
    assert codec.encode(pa.array(samples)).to_pylist() == list(map(expected, samples))


def test_very_long_words_match_tiktoken(codec, expected):
    letters = "".join(random.Random(1).choices("abcdeinst", k=20_000))
    for text in (
        letters,
        "x " + "a" * 50_001,
        "-" * 9_001 + "=" * 700,
        " " * 9_000,
        "é中" * 999,
    ):
        assert codec.encode(pa.array([text]))[0].as_py() == expected(text)


@pytest.mark.parametrize("seed", range(3))
def test_arbitrary_ranks_merge_one_leftmost_pair_at_a_time(seed):
    rng = random.Random(seed)
    multibyte_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
    vocabulary = bpe.Vocabulary.of({token: rank for rank, token in enumerate(tokens)})
    words = ["".join(rng.choices("ab", k=size)) for size in [*range(1, 40), 700, 1_500]]
    actual = bpe.BpeCodec(vocabulary).encode(pa.array(words)).to_pylist()
    assert actual == list(map(make_tiktoken_encoder(vocabulary), words))


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [[64, 65], None, [], [64, 10**6], [None, 64], [127]]
    encoded = make_df(
        spark, list(enumerate(id_lists)), "doc_id int, ids array<int>"
    ).coalesce(1)
    decoded = column(bpe.decode(encoded, vocabulary), "decoded")
    assert decoded == [b"ab", b"", b"", None, None, b"\xc3"]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary.of({b"a": 0})
