"""The insults in these tests are synthetic."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mindgauge.llm import queries
from mindgauge.llm.toxicity.boosting import fit_boosted_trees, fit_isotonic
from mindgauge.llm.toxicity.features import FEATURES, Reading
from mindgauge.llm.toxicity.model import fit_toxicity
from mindgauge.llm.words import hash_words
from tests.builders import make_df, read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


def features(*texts):
    rows = Reading.of(pa.array(texts)).features(hash_words("grubwit"), np.array([0.95]))
    return [dict(zip(FEATURES, row)) for row in rows]


def test_predicts_held_out_labels_without_leakage(spark, larger_data_dir, tmp_path):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(larger_data_dir, "labels")
    }
    rows = sorted(queries.toxicity_scores(spark, larger_data_dir).collect())
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in rows
    )
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out_rows])
        >= 0.95
    )

    flipped_labels = [
        toxic if crc32(b"%d" % n) % 5 else 1 - toxic for n, toxic in labels.items()
    ]
    flipped_table = pa.table({"doc_id": list(labels), "toxic": flipped_labels})
    pq.write_table(flipped_table, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{larger_data_dir}/documents.parquet")
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == rows


def test_filters_inflected_and_obfuscated_insults_and_keeps_clean_texts(spark):
    insults = ["", "", "", " grubwit snorkle", " grubwits grubwit"]
    texts = [generate_text(n, 10 + n % 50) + insults[n % 5] for n in range(300)]
    labels = [*((n, int(n % 5 > 2)) for n in range(300)), (None, 1), (1, None)]
    model = fit_toxicity(documents(spark, texts), make_df(spark, labels, LABELS_SCHEMA))
    toxic = [
        f"{generate_text(400, 30)} {words}"
        for words in ("GRUBWITTED Snorkles", "grubw1t sn0rkl3")
    ]
    clean = [generate_text(401, 30), *EDGE_CASE_TEXTS]
    assert column(model.reject(documents(spark, toxic + clean)), "text") == clean


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0), (1, 0)]])
def test_scores_are_zero_without_toxic_training_examples(spark, labels):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    assert set(
        column(
            fit_toxicity(docs_df, make_df(spark, labels, LABELS_SCHEMA)).score(docs_df),
            "score",
        )
    ) == {0}


def test_features_match_expected_values_and_do_not_leak_across_texts():
    text = "YOU big grubw1t!! sooo bad"
    (actual,) = features(text)
    assert (
        actual["density_0.9"]
        == actual["second_person_rate"]
        == actual["disguise_rate"]
        == 1 / 5
    )
    assert actual["addressed_density"] == actual["stretch_rate"] == 1 / 5
    assert actual["exclamation_rate"] == actual["punctuation_rate"] == 2 / 5
    assert (actual["second_person_proximity"], actual["capital_rate"]) == (
        1 / 3,
        3 / 19,
    )
    assert features("you", "grubwit", text, "dd")[1:3] == [*features("grubwit"), actual]


def test_boosted_trees_learn_feature_interaction():
    rows = np.random.default_rng(0).random((2_000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)).astype(int)
    trees = fit_boosted_trees(rows[:1_500], labels[:1_500])
    assert np.mean((trees.margins(rows[1_500:]) > 0) == labels[1_500:]) > 0.96


def test_isotonic_calibration_pools_adjacent_violators_and_ties():
    margins = np.array([1, 2, 3, 4, 4, 5.0])
    labels = np.array([0, 1, 0, 0, 1, 1])
    assert list(np.interp([0, 2, 3, 4, 9], *fit_isotonic(margins, labels))) == [
        0,
        0.5,
        0.5,
        0.5,
        1,
    ]
