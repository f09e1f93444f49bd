"""Run each corpus operator on a full table from a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    inline_outer,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from mindgauge.llm import bpe
from mindgauge.llm.blocks import sanitize_text
from mindgauge.llm.fingerprints import to_hex64
from mindgauge.llm.language import fit_language_model
from mindgauge.llm.licenses.scanner import LicenseScanner
from mindgauge.llm.licenses.templates import standard_templates
from mindgauge.llm.neighbours import VectorIndex
from mindgauge.llm.packing import pack_documents
from mindgauge.llm.pii.detector import Detector
from mindgauge.llm.pii.patterns import PATTERN_KINDS
from mindgauge.llm.simhash import SimHash
from mindgauge.llm.substrings import DuplicateSubstringFinder
from mindgauge.llm.tables import (
    held_out,
    read_documents,
    read_table,
    resolve_tokenizer_path,
)
from mindgauge.llm.toxicity.model import THRESHOLD, fit_toxicity

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

# DuckDB reference implementation of `repeated_passages`.
REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
words AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
  SELECT *, list(word) OVER (in_order ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
  FROM words WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)),
judged AS (
  SELECT *, len(ahead) = 13 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS repeats
  FROM windows),
marked AS (
  SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
  FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
  sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests to verify a lossless round trip."""
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    return bpe.encode_and_decode(read_documents(spark, sf_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def predict_document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 20% holdout set."""
    docs = read_documents(spark, sf_dir)
    predictions = fit_language_model(docs.where(~held_out())).identify(docs)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def detect_document_pii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its pattern matches."""
    docs = read_documents(spark, sf_dir)
    matches = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        kind_matches = F.filter(matches, lambda span: span["kind"] == kind)
        return size(kind_matches).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    detections = Detector.bootstrap(docs).find(docs)
    return detections.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on all but the 20% holdout set."""
    docs = read_documents(spark, sf_dir)
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clusters = SimHash().group(read_documents(spark, sf_dir))
    return clusters.withColumn("fingerprint", to_hex64(col("fingerprint")))


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding and report the measured recall."""
    vectors = read_table(spark, sf_dir, "embeddings")
    result = VectorIndex.build(vectors).search(vectors.where("vec_id % 20 = 0"), k=20)
    return result.neighbours.withColumn("measured_recall", lit(result.recall))


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenized documents into training sequences of 1,024 tokens."""
    path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    return pack_documents(read_documents(spark, sf_dir), path)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones and hash the remaining text."""
    deduplicated = DuplicateSubstringFinder().remove_repeats(
        read_documents(spark, sf_dir)
    )
    normalized_text = trim(
        regexp_replace(sanitize_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per licence match, or one row with null match fields if a document has none."""
    scanned = LicenseScanner(standard_templates()).scan(read_documents(spark, sf_dir))
    return scanned.select("doc_id", inline_outer("licenses"))
