"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory, and its
result is persisted. All but the last preserve the input columns and keep `n_chars` up to date.
Null text stays null and is treated as empty, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from mindgauge.llm.packing import pack_documents
from mindgauge.llm.pii.detector import Detector
from mindgauge.llm.queries import TOKENIZER_FILE
from mindgauge.llm.simhash import SimHash
from mindgauge.llm.substrings import DuplicateSubstringFinder
from mindgauge.llm.tables import (
    held_out,
    read_documents,
    read_table,
    resolve_tokenizer_path,
)
from mindgauge.llm.toxicity.model import fit_toxicity
from mindgauge.session import build_session
from mindgauge.sources.stages import StageStore


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    train_labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return fit_toxicity(read_documents(spark, sf_dir), train_labels).reject(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate group, and all rows with a null ID."""
    return SimHash().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, keeping the remaining text however short."""
    return _update_char_counts(
        DuplicateSubstringFinder().remove_repeats(docs, with_counts=False)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders without dropping any rows."""
    return _update_char_counts(Detector.bootstrap(docs).mask(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks into sequences of 1,024 tokens."""
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks.

    Each stage's output is written as Parquet and read back by the next stage. If `out_dir` is set,
    outputs are stored there by stage name, and a rerun resumes at the first incomplete stage.
    """
    store = StageStore(spark, out_dir, data=sf_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store.stage(name, partial(stage, spark, docs, sf_dir))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the stages; a rerun resumes"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data, args.out)
