"""Document quality classifier using attention-based multiple instance learning.

Labels are per document, but often only part of a document is low quality. The model therefore
treats each document as a bag of passages and learns an attention weight for each passage.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsieve.llm.attention import GatedAttention, train
from termsieve.llm.batches import to_binary_array, map_texts
from termsieve.llm.passages import N_FEATURES, PASSAGE_BYTES, extract_passage_features
from termsieve.session import checkpoint

KEEP_THRESHOLD = 0.3
MOST_DOCUMENTS = 8_000
MOST_PASSAGES = 60_000
TRAINING_STEPS = 1_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    most_documents: int = MOST_DOCUMENTS,
    most_passages: int = MOST_PASSAGES,
    n_steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> GatedAttention:
    """Train the model on documents that have a ``quality`` of 0 or 1 in ``labels``.

    Training uses a seeded sample of up to ``most_documents`` whole documents and ``most_passages``
    passages in total. Their features (about 550 bytes per passage) are collected to the driver.
    Rows are deduplicated, conflicting labels are averaged, and null ids or labels are ignored.
    With no labels, the model scores every text 0.5.
    """
    mean_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    texts = docs.select(
        "doc_id", "text", F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    )
    n_passages = F.greatest(F.ceil(F.octet_length("text") / PASSAGE_BYTES), F.lit(1))
    sample = checkpoint(
        texts.select("doc_id", "draw", n_passages.alias("n_passages"))
        .where(F.col("n_passages") <= most_passages)
        .distinct()
        .join(mean_labels, "doc_id")
        .orderBy("draw")
        .limit(most_documents)
        .withColumn("so_far", F.sum("n_passages").over(Window.orderBy("draw")))
        .where(F.col("so_far") <= most_passages)
    )
    sampled_docs = texts.join(F.broadcast(sample), ["doc_id", "draw"])
    doc_features = map_texts(
        sampled_docs, _pack_features, "features binary", keep=["draw", "quality"]
    )
    training_table = doc_features.distinct().toArrow().sort_by("draw")
    bags = [
        np.frombuffer(features.as_buffer(), np.float16).reshape(-1, N_FEATURES)
        for features in training_table["features"]
    ]
    return train(bags, training_table["quality"].to_numpy(), N_FEATURES, n_steps, seed)


def score_quality(
    docs: DataFrame, model: GatedAttention, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and a ``score``, the predicted probability of label 1.

    Also returns ``n_passages``, the zero-based index of the passage with the highest attention
    weight (``top_passage``, the first on ties) and that weight (``top_attention``). A null or empty
    text is scored as one empty passage.
    """

    def score_batch(texts: pa.StringArray) -> list:
        features, offsets = extract_passage_features(texts)
        result = model.forward(features, offsets)
        top_passages = np.array(
            [result.attention[start:stop].argmax() for start, stop in pairwise(offsets)]
        )
        return [
            result.scores,
            np.diff(offsets),
            top_passages,
            result.attention[offsets[:-1] + top_passages],
        ]

    output_schema = (
        "score double, n_passages bigint, top_passage bigint, top_attention double"
    )
    return map_texts(docs, score_batch, output_schema, keep=keep)


def _pack_features(texts: pa.StringArray) -> list[pa.BinaryArray]:
    features, offsets = extract_passage_features(texts)
    return [to_binary_array(features.astype(np.float16).ravel(), offsets * N_FEATURES)]
