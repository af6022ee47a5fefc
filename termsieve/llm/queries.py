"""Queries that run each operator with production settings on a data directory's ``documents`` table.

Vocabulary files are loaded from the directory set by the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.llm.attention import GatedAttention
from termsieve.llm.exact_dedup import DedupIndex
from termsieve.llm.examples import encode_examples
from termsieve.llm.jaccard_join import find_near_duplicate_components
from termsieve.llm.language_id import identify_languages, fit_language_profiles
from termsieve.llm.license_scan import detect_licenses, summarize_licenses
from termsieve.llm.packing import Limits, pack_examples
from termsieve.llm.quality_classifier import (
    KEEP_THRESHOLD,
    fit_quality_model,
    score_quality,
)
from termsieve.llm.quality_rules import (
    BASE_POLICY,
    apply_policy,
    materialize_quality_metrics,
)
from termsieve.llm.sentence_pieces import round_trip_pieces
from termsieve.llm.token_counts import count_tokens
from termsieve.llm.token_store import read_token_store, write_token_store
from termsieve.llm.tokenizer_files import resolve_tokenizer_path
from termsieve.session import new_scratch_path
from termsieve.sources.tables import read_table, get_table_path

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_LIMIT = 2048

# Every token of a plain document contributes to the loss, so the loss limit equals the token limit.
SEQUENCE_LIMITS = Limits(tokens=4096, segments=256, loss_tokens=4096)
MAX_PADDING = 16
PACKING_END_ID = 2
STORE_END_ID = 1


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on a two-thirds training split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, n_folds=3)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document and duplicate group size for each document."""
    index = DedupIndex(
        spark, get_table_path(data_dir, "documents"), new_scratch_path(spark, "dedup")
    )
    digest = F.translate(F.hex("digest"), "ABCDEF", "abcdef").alias("text_sha256")
    return (
        index.catch_up()
        .decisions()
        .select("doc_id", "keep_id", "group_size", "kept", digest)
    )


EXACT_DUPLICATES_SQL = f"""
WITH folded AS (
    SELECT doc_id,
           translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS t
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY t) AS keep_id,
       count(*) OVER (PARTITION BY t) AS group_size,
       row_number() OVER (PARTITION BY t ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(t) AS text_sha256
FROM folded
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_components(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and its highest-attention passage."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        _is_in_fold(0, n_folds=5).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_THRESHOLD).cast("int").alias("predicted"),
        "n_passages",
        "top_passage",
        "top_attention",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses and other reuse terms mentioned in each document."""
    return summarize_licenses(detect_licenses(read_table(spark, data_dir, "documents")))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return round_trip_pieces(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE), add_end=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, failure bitmask and result under the standard policy."""
    metrics_df = materialize_quality_metrics(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark, "ledger")
    )
    return apply_policy(metrics_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps(F.col("failed"))).alias("base_failed"),
        "kept",
        "policy",
        "failed",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store and return each stored document's offset and checksum."""
    docs = read_table(spark, data_dir, "documents")
    path = new_scratch_path(spark, "tokens")
    write_token_store(
        docs, path, resolve_tokenizer_path(WORD_TOKENIZER_FILE), STORE_END_ID
    )
    stored_df = read_token_store(spark, path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> GatedAttention:
    """Train the quality model on a data directory, holding out one fifth of the labels."""
    train_labels = read_table(spark, data_dir, "labels").where(
        ~_is_in_fold(0, n_folds=5)
    )
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack documents for pre-training and return each chunk's position and checksum."""
    examples = encode_examples(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), PACKING_END_ID
    )
    return pack_examples(examples, SEQUENCE_LIMITS, most_padding=MAX_PADDING).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold; a null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
