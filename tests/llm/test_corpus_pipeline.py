"""Tests that each pipeline stage drops exactly the documents it should."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from termsieve.session import checkpoint
from termsieve.sources.tables import read_table
from tests.comparison import assert_rows_equal
from tests.llm.made_up_texts import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    generate_prose,
)
from tests.made_up_tables import write_tables


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = {doc_id: generate_prose(rng, 120) for doc_id in range(40)}
    # Synthetic bad texts: the first set fails a rule; only the labels identify the second.
    rule_violations = {100: None, 101: "too short", 102: clean[0].upper()}
    low_quality = {
        200 + n: generate_prose(rng, 120).replace(" ", "!! ") for n in range(20)
    }
    duplicates = {300: clean[1].lower(), 301: clean[2] + " One more sentence."}
    texts = clean | rule_violations | low_quality | duplicates
    docs = [(*row, "xx", None, None) for row in texts.items()]
    labels = [(doc_id, int(doc_id in clean), 0) for doc_id in [*clean, *low_quality]]
    data_dir = write_tables(tmp_path, documents=docs, labels=labels)

    df, expected_ids = read_table(spark, data_dir, "documents"), {
        row[0] for row in docs
    }
    dropped_by_stage = [rule_violations, low_quality, [1], [301], []]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_by_stage, strict=True
    ):
        assert df.columns == corpus_pipeline.COLUMNS
        df = df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit(0)))
        df = checkpoint(stage(spark, df, data_dir))
        expected_ids.difference_update(dropped_ids)
        assert {row.doc_id for row in df.collect()} == expected_ids, name


def test_each_stage_handles_edge_case_rows_in_isolation(spark, odd_documents_dir):
    docs_df = read_table(spark, odd_documents_dir, "documents")
    n_rows = len(make_edge_case_rows())
    counts = {
        name: stage(spark, docs_df, odd_documents_dir).count()
        for name, stage in corpus_pipeline.STAGES
    }
    assert (
        counts["quality_rules"]
        == 0
        < counts["quality_classifier"]
        < n_rows
        < counts["packing"]
    )
    assert (counts["exact_dedup"], counts["jaccard_join"]) == (n_rows - 3, n_rows - 1)


def test_output_is_empty_when_first_stage_drops_all_rows(
    spark, odd_documents_dir, tmp_path
):
    corpus_pipeline.main([odd_documents_dir, f"{tmp_path}/layout"])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/layout"), [])
