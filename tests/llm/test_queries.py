"""Tests for the built-in queries on empty and edge-case input tables."""

from collections import Counter

import pytest

from termsieve.llm import queries
from tests.comparison import assert_rows_equal
from tests.llm.made_up_texts import make_edge_case_rows

PER_DOCUMENT_QUERIES = [
    queries.predict_languages,
    queries.exact_duplicates,
    queries.near_duplicate_components,
    queries.quality_scores,
    queries.license_labels,
    queries.token_counts,
    queries.sentencepiece_round_trip,
    queries.quality_rule_verdicts,
    queries.stored_token_ids,
]


@pytest.mark.parametrize("query", [*PER_DOCUMENT_QUERIES, queries.packed_pieces])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert_rows_equal(query(spark, empty_dir), [])


@pytest.mark.parametrize("query", [queries.predict_languages, queries.quality_scores])
def test_classifiers_score_every_edge_case_row(spark, odd_documents_dir, query):
    rows = query(spark, odd_documents_dir).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in rows)
