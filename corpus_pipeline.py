"""From raw documents to packed training sequences: filter, deduplicate, pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and
``labels`` tables. All stages but the last return the retained rows with the ``documents`` schema;
any other columns are dropped, regardless of name. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.llm.exact_dedup import DedupIndex
from termsieve.llm.jaccard_join import drop_near_duplicates
from termsieve.llm.quality_classifier import KEEP_THRESHOLD, score_quality
from termsieve.llm.quality_rules import apply_policy, compute_quality_metrics
from termsieve.llm.queries import packing_layout, train_quality_model
from termsieve.session import build_session, new_scratch_path
from termsieve.sources.filesystem import FileSystem
from termsieve.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return (
        apply_policy(compute_quality_metrics(docs, keep=COLUMNS))
        .where("kept")
        .select(COLUMNS)
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that score below the threshold, treating null text as empty.

    The model is trained on the unfiltered table because the rules leave few negative examples.
    """
    scored = score_quality(docs, train_quality_model(spark, sf_dir), keep=COLUMNS)
    return scored.where(F.col("score") >= KEEP_THRESHOLD).select(COLUMNS)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null text is treated as empty."""
    index = DedupIndex.of_table(docs, new_scratch_path(spark, "dedup"))
    return index.catch_up().kept_rows(docs.select(COLUMNS).schema)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate group, plus all rows with no words or a null ID."""
    return drop_near_duplicates(docs.select(COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token IDs into sequences. Null or empty text yields only the end token."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is written as Parquet to the shared scratch directory and deleted once the
    next stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    fs = FileSystem(spark)
    previous_path = None
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        stage_path = fs.reserve(new_scratch_path(spark, name))
        result.write.parquet(stage_path)
        if previous_path:
            fs.remove_own_folder(previous_path)
        docs = spark.read.schema(result.schema).parquet(stage_path)
        previous_path = stage_path
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or ``spark-submit`` and write the result."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the layout of the sequences, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
