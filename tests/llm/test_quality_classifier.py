"""Tests for the attention model's gradients, training on document-level labels, and accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from termsieve.llm import quality_classifier
from termsieve.llm.attention import GatedAttention
from termsieve.llm.passages import extract_passage_features
from termsieve.llm.quality_classifier import fit_quality_model, score_quality
from termsieve.llm.queries import quality_scores
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    read_column_by_doc_id,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)
from tests.made_up_tables import write_tables

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weights.shape for weights in GatedAttention.untrained(5, rng)]
    model = GatedAttention(*(rng.normal(0, 0.3, shape) for shape in shapes))
    features = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(param_name: str, delta: np.ndarray) -> float:
        perturbed_model = model._replace(
            **{param_name: getattr(model, param_name) + delta}
        )
        return -np.log(
            abs(1 - labels - perturbed_model.forward(features, offsets).scores)
        ).mean()

    for param_name, gradient in (
        model.gradients(features, offsets, labels)._asdict().items()
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        central_diff = (
            compute_loss(param_name, delta) - compute_loss(param_name, -delta)
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(central_diff, rel=1e-4)


def test_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "x y z x y z",
        "z x y z x y z",
    ] * 2
    batch_features, _ = extract_passage_features(pa.array(texts))
    per_text_features = [
        extract_passage_features(pa.array([text]))[0] for text in texts
    ]
    np.testing.assert_array_equal(batch_features, np.concatenate(per_text_features))


def test_attention_identifies_trailing_spam_passage(spark):
    rng = random.Random(0)
    # Add synthetic spam to the last passage of every second document.
    texts = [
        generate_prose(rng, 400) + " BUY$$$ NOW###" * 20 * (doc_id % 2)
        for doc_id in range(120)
    ]
    labels_df = make_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(80)], LABEL_SCHEMA
    )
    docs_df = make_documents_df(spark, enumerate(texts))
    model = fit_quality_model(docs_df, labels_df, n_steps=300)
    for row in score_quality(docs_df.where("doc_id >= 80"), model).collect():
        assert (row.score < 0.5) == row.doc_id % 2
        if row.doc_id % 2:
            assert row.top_passage == row.n_passages - 1 and row.top_attention > 0.5


@pytest.mark.parametrize(
    ("bound", "n_bags"), [({"most_documents": 5}, 5), ({"most_passages": 7}, 3)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, n_bags):
    monkeypatch.setattr(quality_classifier, "train", lambda bags, *_: bags)
    docs_df = make_documents_df(spark, [(i % 20, "x" * 600) for i in range(40)])
    labels_df = make_df(spark, [(i % 20, 1) for i in range(40)], LABEL_SCHEMA)
    assert (
        list(map(len, fit_quality_model(docs_df, labels_df, **bound))) == [2] * n_bags
    )


def test_held_out_recall_meets_threshold_per_class(spark, sample_dir):
    true_labels = read_column_by_doc_id(sample_dir, "quality", "labels")
    rows = [row for row in quality_scores(spark, sample_dir).collect() if row.held_out]
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if true_labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [(*row, None, None, None) for row in make_edge_case_rows()]
    scored_df = quality_scores(
        spark, write_tables(tmp_path, documents=docs, labels=[(12, 0, 0)])
    )
    assert_rows_equal(scored_df.where("doc_id = 12").select("held_out"), [(True,)])
    assert_rows_equal(
        scored_df.select("doc_id", "score"), [(row[0], 0.5) for row in docs]
    )
