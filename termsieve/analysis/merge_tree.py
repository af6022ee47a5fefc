"""Agglomerative clustering of the categories, to suggest coarser labels.

A cluster's profile is the sum of its members' profiles, so the dot products of merged clusters are
sums of earlier dot products. The vocabulary is therefore scanned only once, and clustering needs
just one value per category pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.analysis.categories import (
    compute_profile_dot_products,
    with_cosine_similarity,
)
from termsieve.operators.counting import Counts
from termsieve.operators.joins import SideTable, fits_in_memory
from termsieve.session import checkpoint

# Cosine similarities are compared at this precision; ties are broken by category name.
_COSINE_DECIMALS = 9
_BYTES_PER_PRODUCT = 32

_STEP_SCHEMA = pa.schema(
    {
        "step_no": pa.int32(),
        "kept": pa.int64(),
        "absorbed": pa.int64(),
        "cosine": pa.float64(),
        "n_categories": pa.int32(),
        "n_reviews": pa.int64(),
    }
)


class _Merge(NamedTuple):
    """A merge of two clusters, each identified by its lowest category number."""

    kept: int
    absorbed: int
    cosine: float


def category_merge_tree(counts: Counts) -> DataFrame:
    """Merge the two most similar clusters until one remains, returning one row per ``step_no``.

    ``group_a`` and ``group_b`` are named after their first category in sort order.
    ``n_categories`` and ``n_reviews`` describe the merged cluster.
    """
    categories = counts.numbered_labels()
    merges = _merges(
        compute_profile_dot_products(counts, categories), categories.n_rows
    )
    steps = pa.Table.from_pylist(
        list(_with_group_sizes(merges, categories)), _STEP_SCHEMA
    )
    category_names = categories.for_join("category_no", "category")
    return (
        counts.pairs.sparkSession.createDataFrame(steps)
        .join(category_names.toDF("kept", "group_a"), "kept")
        .join(category_names.toDF("absorbed", "group_b"), "absorbed")
        .select("step_no", "group_a", "group_b", "cosine", "n_categories", "n_reviews")
    )


def _merges(dot_products: DataFrame, n_categories: int) -> Iterator[_Merge]:
    """Yield merges, computing them on Spark until the dot product matrix fits in driver memory."""
    cluster_ids = list(range(n_categories))
    while len(cluster_ids) > 1:
        if fits_in_memory(
            dot_products.sparkSession, len(cluster_ids) ** 2 * _BYTES_PER_PRODUCT
        ):
            yield from _agglomerate_in_memory(dot_products.toArrow(), cluster_ids)
            return
        merge = _find_closest_pair(dot_products) or _Merge(
            cluster_ids[0], cluster_ids[1], 0.0
        )
        yield merge
        cluster_ids.remove(merge.absorbed)
        dot_products = checkpoint(_apply_merge(dot_products, merge))


def _find_closest_pair(dot_products: DataFrame) -> _Merge | None:
    similar_pairs = with_cosine_similarity(dot_products).where(F.col("cosine") > 0)
    closest = similar_pairs.orderBy(
        F.round("cosine", _COSINE_DECIMALS).desc(), "i", "j"
    ).first()
    return _Merge(closest.i, closest.j, closest.cosine) if closest else None


def _apply_merge(dot_products: DataFrame, merge: _Merge) -> DataFrame:
    # The dot product of the two clusters counts twice in the merged cluster's squared norm.
    is_cross_term = (F.col("i") == merge.kept) & (F.col("j") == merge.absorbed)
    return (
        dot_products.withColumn(
            "dot", F.col("dot") * F.when(is_cross_term, 2).otherwise(1)
        )
        .replace(merge.absorbed, merge.kept, ["i", "j"])
        .groupBy(F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"))
        .agg(F.sum("dot").alias("dot"))
    )


def _agglomerate_in_memory(
    dot_products: pa.Table, cluster_ids: list[int]
) -> Iterator[_Merge]:
    i, j = (
        np.searchsorted(cluster_ids, dot_products[column].to_numpy())
        for column in ("i", "j")
    )
    gram_matrix = np.zeros((len(cluster_ids), len(cluster_ids)))
    gram_matrix[i, j] = gram_matrix[j, i] = dot_products["dot"].to_numpy()
    while len(cluster_ids) > 1:
        norms = np.sqrt(
            np.where(gram_matrix.diagonal() > 0, gram_matrix.diagonal(), 1.0)
        )
        cosines = np.minimum(gram_matrix / np.outer(norms, norms), 1.0)
        cosines[np.tri(len(cluster_ids), dtype=bool)] = -1.0
        a, b = np.unravel_index(cosines.round(_COSINE_DECIMALS).argmax(), cosines.shape)
        yield _Merge(cluster_ids[a], cluster_ids.pop(b), float(cosines[a, b]))
        gram_matrix[a] += gram_matrix[b]
        gram_matrix[:, a] += gram_matrix[:, b]
        gram_matrix = np.delete(np.delete(gram_matrix, b, axis=0), b, axis=1)


def _with_group_sizes(
    merges: Iterable[_Merge], categories: SideTable
) -> Iterator[dict]:
    n_reviews = dict(categories.rows.select("category_no", "n_c").collect())
    n_members = dict.fromkeys(n_reviews, 1)
    for step_no, merge in enumerate(merges, start=1):
        n_reviews[merge.kept] += n_reviews.pop(merge.absorbed)
        n_members[merge.kept] += n_members.pop(merge.absorbed)
        sizes = {
            "n_categories": n_members[merge.kept],
            "n_reviews": n_reviews[merge.kept],
        }
        yield {"step_no": step_no, **merge._asdict(), **sizes}
