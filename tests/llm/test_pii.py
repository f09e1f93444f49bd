"""All names, numbers and credentials in these tests are synthetic."""

import re
from hashlib import sha256
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from mindgauge.llm import queries
from mindgauge.llm.pii.crf import CrfModel, Graph
from mindgauge.llm.pii.detector import Detector
from mindgauge.llm.pii.patterns import find_pattern_spans
from tests.builders import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, generate_text

PATTERN_PARTS = [*"a_@.+- (", "b.c", "0", "25.", "256", "4111", "1111"]


def find_pii_with_reference_patterns(text):
    def get_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(value):
        doubled = "".join(str(2 * digit) for digit in get_digits(value)[-2::-2])
        return (sum(get_digits(value)[::-2]) + sum(get_digits(doubled))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) < 256,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 11 < len(get_digits(value)) < 20 and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 < len(get_digits(value)) < 16,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(PATTERN_PARTS), max_size=25))
def test_pattern_search_matches_reference_regexes(parts):
    text = "".join(parts)
    assert list(find_pattern_spans(text)) == find_pii_with_reference_patterns(text)


def test_pattern_search_is_linear_on_long_character_runs():
    text = "a" * 400_000 + " @ " + "0" * 400_000 + ".1.1.1 " + "7" * 400_000
    assert [kind for kind, _, _ in find_pattern_spans(text)] == ["ip"]


def test_pii_query_reports_pattern_matches_without_false_positive_names(
    spark, data_dir, texts
):
    rows = sorted(queries.detect_document_pii(spark, data_dir).collect())
    for row, text in zip(rows, texts, strict=True):
        spans = sorted(find_pii_with_reference_patterns(text), key=lambda span: span[1])
        serialized = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == sha256(",".join(serialized).encode()).hexdigest()
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
        assert (
            set(serialized) <= set(row["spans"].split(","))
            and "name" not in row["spans"]
        )
    assert sum(row["n_email"] for row in rows) > 0


def test_labels_propagate_to_similar_mentions_within_document_only(spark, detector):
    filler = generate_text(1, 2_000)
    cases = {
        f"We met Dr. Ada Quill in Boston. {filler}. Quill left Boston.": (
            f"We met Dr. [NAME] in Boston. {filler}. [NAME] left Boston."
        ),
        "Quill ran. " * 300 + "Ask Mr Quill": "[NAME] ran. " * 300 + "Ask Mr [NAME]",
        "We met Ada Quill in Boston. Quill left.": "We met Ada Quill in Boston. Quill left.",
        "🙂 +1 (017) 555-7713 or just 555-7713, never 555-0000": (
            "🙂 [PHONE] or just [PHONE], never 555-0000"
        ),
        "xq7Lm2pz9 leaked, so password: xq7Lm2pz9 and build b7c9d1e2f": (
            "[SECRET] leaked, so password: [SECRET] and build b7c9d1e2f"
        ),
        "order 123456 4111111111111111 paid": "order 123456 [CARD] paid",
        "4111111111111111@pay.example, not 4111111111111112": "[EMAIL], not 4111111111111112",
    }
    assert column(detector.mask(documents(spark, cases, 1)), "text") == list(
        cases.values()
    )


def test_mask_preserves_clean_texts_with_repeated_capitalised_lines(spark, detector):
    texts = [
        *EDGE_CASE_TEXTS,
        "Grand Central Station.\n" * 20_000,
        "Quill ran. " * 50_000,
    ]
    assert column(detector.mask(documents(spark, texts)), "text") == texts


def test_labels_do_not_propagate_to_unrelated_tokens_in_cyclic_graphs(spark, detector):
    texts = [
        generate_text(1, 5_000).title(),
        "Grand Central Station.\n" * 2_000,
        "Again " * 2_000,
    ]
    masked_df = detector.mask(
        documents(spark, [f"a@b.example or {text}" for text in texts])
    )
    assert column(masked_df, "text") == [f"[EMAIL] or {text}" for text in texts]


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(0)
    model = CrfModel(rng.normal(size=(4, 3)), 0.7 * rng.normal(size=(2, 3, 3)))
    chain_edges = [[-1, 0, -1, 2], [1, -1, 3, -1]]
    skip_edges = [[-1, -1, 0, 1], [2, 3, -1, -1]]
    neighbours = np.array([*chain_edges, *skip_edges, [-1] * 4, [-1] * 4])
    exact = np.zeros((4, 3))
    for labels in map(np.array, product(range(3), repeat=4)):
        edge_scores = model.pairwise[
            [0, 0, 1, 1], labels[[0, 2, 0, 1]], labels[[1, 3, 2, 3]]
        ]
        exact[range(4), labels] += np.exp(
            model.unary[range(4), labels].sum() + edge_scores.sum()
        )
    actual, _ = model.marginals(Graph(np.zeros(4), np.arange(4)[None], neighbours))
    np.testing.assert_allclose(
        actual, exact / exact.sum(axis=1, keepdims=True), atol=0.02
    )


def test_detector_learns_from_annotations(spark):
    rows = [
        (f"patient {n}{n}{n}777 of {n}00", [("account", 8, 17)]) for n in range(10, 40)
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = Detector.fit(make_df(spark, [*rows, (None, None)], schema))
    (spans,) = column(
        model.find(documents(spark, ["ward 300, patient 123456789"])), "spans"
    )
    assert [tuple(span) for span in spans] == [("account", 18, 27, False)]
