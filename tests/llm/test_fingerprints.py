import numpy as np
import pytest

from mindgauge.llm.fingerprints import MinHash
from tests.builders import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, generate_text


def jaccard(*texts):
    shingles_a, shingles_b = (
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    )
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


def likeness(spark, minhash, pairs):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    pairs_df = make_df(spark, rows, "doc_id int, a string, b string")
    fingerprints_df = minhash.fingerprint(
        minhash.fingerprint(pairs_df, "a", "x"), "b", "y"
    )
    return np.array(
        column(fingerprints_df.withColumn("near", minhash.likeness("x", "y")), "near")
    )


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("n_words", [20, 2_000])
def test_jaccard_estimate_is_unbiased_even_with_mostly_empty_bins(spark, bits, n_words):
    pairs = [
        [
            f"{generate_text(seed, n_words)} {generate_text(multiplier * seed + 999, n_words // 4)}"
            for multiplier in (999, 9999)
        ]
        for seed in range(1, 101)
    ]
    errors = likeness(spark, MinHash(bits=bits), pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.065


def test_similarity_is_low_for_unrelated_texts_and_one_for_equivalent_texts(spark):
    unrelated = [
        (generate_text(1, 300), generate_text(2, 300)),
        ("", "x"),
        *((f"{n}", f"{n}.") for n in range(60)),
    ]
    equivalent = [(None, ""), ("", " \n"), ("Same  Words\n", "same words")]
    similarities = likeness(spark, MinHash(), unrelated + equivalent)
    assert (0 <= similarities[: len(unrelated)]).all() and (
        similarities[: len(unrelated)] < 0.08
    ).all()
    assert (similarities[len(unrelated) :] == 1).all()


def test_fingerprints_are_independent_of_row_order_and_partitioning(spark):
    def collect_fingerprints(texts, n_partitions):
        return column(
            MinHash().fingerprint(documents(spark, texts, n_partitions)), "fingerprint"
        )

    assert (
        collect_fingerprints(EDGE_CASE_TEXTS, 1)
        == collect_fingerprints(EDGE_CASE_TEXTS[::-1], 7)[::-1]
    )


def test_bins_must_fill_whole_64_bit_words():
    with pytest.raises(ValueError, match="64-bit"):
        MinHash(bins=10)
