import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from mindgauge.llm.pii.patterns import find_pattern_spans
from tests.builders import make_df, read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.llm.test_packing import assert_packed, compute_reference_token_ids
from tests.llm.test_substrings import deduplicate_substrings_brute_force

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_full_output_of_previous_stage(
    spark, larger_data_dir, tmp_path, tokenizer_path
):
    pieces = corpus_pipeline.run(spark, larger_data_dir, str(tmp_path)).collect()

    def read_stage(name):
        table = pq.read_table(tmp_path / name).sort_by("doc_id")
        assert table.column_names == [
            field.split()[0] for field in DOCUMENTS_SCHEMA.split(", ")
        ]
        assert all(row["n_chars"] == len(row["text"]) for row in table.to_pylist())
        return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))

    non_toxic, doc_deduped, substring_deduped, masked = (
        read_stage(name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    labels = read_rows(larger_data_dir, "labels")
    clean_ids, toxic_ids = (
        {row["doc_id"] for row in labels if row["toxic"] == n} for n in (0, 1)
    )
    assert len(clean_ids & non_toxic.keys()) > 0.98 * len(clean_ids)
    assert len(toxic_ids & non_toxic.keys()) < 0.3 * len(toxic_ids)

    assert doc_deduped.items() < non_toxic.items()
    assert (
        len(set(doc_deduped.values()))
        == len(doc_deduped)
        > 0.95 * len(set(non_toxic.values()))
    )
    assert doc_deduped.keys() == substring_deduped.keys() == masked.keys()
    expected = [
        words
        for _, words in deduplicate_substrings_brute_force(doc_deduped.values(), 13)
    ]
    assert [text.encode().split() for text in substring_deduped.values()] == expected

    assert any(any(find_pattern_spans(text)) for text in substring_deduped.values())
    assert not any(any(find_pattern_spans(text)) for text in masked.values())
    assert len(masked.items() & substring_deduped.items()) > 0.9 * len(
        substring_deduped
    )
    assert_packed(
        pieces,
        zip(masked, compute_reference_token_ids(tokenizer_path, masked.values())),
        1024,
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_empty_tables_nulls_duplicates_and_column_name_collisions(
    spark, data_dir, name, stage, texts
):
    rows = [{"doc_id": n or None, "text": text} for n, text in enumerate(texts)] * 2
    colliding_cols = (
        "score",
        "toxic",
        "fingerprint",
        "n_words",
        "spans",
        "count",
        "ids",
        "length",
    )
    docs_df = make_df(
        spark,
        rows,
        ", ".join([DOCUMENTS_SCHEMA, *(f"{col} date" for col in colliding_cols)]),
    )
    result_df = stage(spark, docs_df, data_dir)
    assert bool(result_df.collect()) == bool(texts)
    assert result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
