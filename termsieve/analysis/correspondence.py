"""Correspondence analysis: project categories and dictionary terms onto two shared axes.

See Greenacre, "Correspondence Analysis in Practice". Spark reduces the contingency table to a
category-by-category Gram matrix. The axes are the leading eigenvectors of that matrix, and each
term is then placed at the weighted mean of the categories that use it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.analysis.categories import compute_category_dot_products
from termsieve.operators.counting import Counts
from termsieve.operators.dictionary import Dictionary
from termsieve.operators.joins import SideTable, fits_in_memory
from termsieve.operators.ranking import with_global_row_number
from termsieve.session import checkpoint

AXES = ("x", "y")

_BYTES_PER_PRODUCT = 32
_NO_INERTIA = 1e-13
_RESIDUAL_TOLERANCE = 1e-10


def category_map(counts: Counts, dictionary: Dictionary) -> DataFrame:
    """Compute the ``mass`` and principal coordinates of each category and dictionary term.

    ``point_kind`` is 'category' or 'term'. The dictionary must have been selected from ``counts``.
    """
    pairs = checkpoint(
        counts.pairs.join(dictionary.terms.for_join("term", "n_t"), "term")
    )
    row_sums = pairs.groupBy("category").agg(F.sum("n_tc").alias("row_sum"))
    categories = SideTable(
        with_global_row_number(row_sums, ["category"], "category_no"),
        is_stored=True,
        total=F.sum("row_sum"),
    )
    normalized_count = F.col("n_tc") / F.sqrt(
        F.col("row_sum").cast("double") * F.col("n_t")
    )
    with_sums = pairs.join(categories.for_join("category", "row_sum"), "category")
    dot_products = compute_category_dot_products(
        with_sums, categories, normalized_count
    )
    inertias, standard_coords = _compute_principal_axes(dot_products, categories)
    category_coords = categories.rows.join(standard_coords, "category_no")

    total = F.lit(categories.summary.total)
    category_points = category_coords.select(
        F.lit("category"),
        "category",
        F.col("row_sum") / total,
        *(
            F.col(axis) * inertia**0.5
            for axis, inertia in zip(AXES, inertias, strict=True)
        ),
    )
    term_points = (
        pairs.join(
            categories.hint(category_coords.select("category", *AXES)), "category"
        )
        .groupBy("term", "n_t")
        .agg(
            *(
                F.sum(F.col(axis) * F.col("n_tc") / F.col("n_t")).alias(axis)
                for axis in AXES
            )
        )
        .select(F.lit("term"), "term", F.col("n_t") / total, *AXES)
    )
    return category_points.union(term_points).toDF(
        "point_kind", "point_name", "mass", *AXES
    )


def _compute_principal_axes(
    dot_products: DataFrame, categories: SideTable
) -> tuple[list[float], DataFrame]:
    """Return the inertia of each axis and the standard coordinates per ``category_no``."""
    spark = dot_products.sparkSession
    size = categories.n_rows
    sums = (
        categories.rows.select("category_no", "row_sum")
        .toArrow()
        .sort_by("category_no")
    )
    # The square roots of the masses form a trivial axis, which is subtracted from the matrix.
    trivial_axis = np.sqrt(
        sums["row_sum"].to_numpy() / (categories.summary.total or 1)
    )[:, None]

    if fits_in_memory(spark, size**2 * _BYTES_PER_PRODUCT):
        eigenvalues, eigenvectors = np.linalg.eigh(
            _to_dense_matrix(dot_products, size) - trivial_axis @ trivial_axis.T
        )
    else:
        matmul = _make_distributed_matmul(checkpoint(dot_products))
        eigenvalues, eigenvectors = _block_lanczos(
            lambda x: matmul(x) - trivial_axis @ (trivial_axis.T @ x), size
        )

    inertias = [0.0] * len(AXES)
    coords = np.zeros((size, len(AXES)))
    for axis, index in enumerate(np.argsort(-eigenvalues)[: len(AXES)]):
        if eigenvalues[index] > _NO_INERTIA:
            vector = eigenvectors[:, index]
            # An eigenvector's sign is arbitrary; normalize it to keep maps comparable across runs.
            coords[:, axis] = vector * np.sign(vector[np.abs(vector).argmax()])
            inertias[axis] = float(eigenvalues[index])
    return inertias, spark.createDataFrame(
        _to_arrow_table(coords / trivial_axis, "category_no")
    )


def _to_dense_matrix(dot_products: DataFrame, size: int) -> np.ndarray:
    entries = dot_products.toArrow()
    i, j, values = (entries[name].to_numpy() for name in ("i", "j", "dot"))
    matrix = np.zeros((size, size))
    matrix[i, j] = matrix[j, i] = values
    return matrix


def _to_arrow_table(block: np.ndarray, index_col: str) -> pa.Table:
    return pa.table(
        {index_col: np.arange(len(block)), **dict(zip(AXES, block.T, strict=False))}
    )


def _make_distributed_matmul(
    dot_products: DataFrame,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that multiplies a symmetric matrix by a block of vectors using a join.

    ``dot_products`` holds the matrix's upper triangle.
    """
    lower_triangle = dot_products.where(F.col("i") < F.col("j")).select("j", "i", "dot")
    entries = dot_products.select("i", "j", "dot").union(lower_triangle)

    def matmul(block: np.ndarray) -> np.ndarray:
        block_df = dot_products.sparkSession.createDataFrame(
            _to_arrow_table(block, "j")
        )
        sums = (F.sum(F.col("dot") * F.col(axis)) for axis in AXES[: block.shape[1]])
        result = (
            entries.join(block_df, "j").groupBy("i").agg(*sums).toArrow().sort_by("i")
        )
        return np.column_stack([column.to_numpy() for column in result.columns[1:]])

    return matmul


def _block_lanczos(
    matmul: Callable[[np.ndarray], np.ndarray], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leading eigenvalues and eigenvectors with matrix-free block Lanczos iteration."""
    basis = a_basis = np.empty((size, 0))
    residuals = np.random.default_rng(0).standard_normal((size, min(size, len(AXES))))
    while True:
        basis_size = basis.shape[1]
        new_block = np.linalg.qr(np.hstack([basis, residuals]))[0][:, basis_size:]
        basis, a_basis = np.hstack([basis, new_block]), np.hstack(
            [a_basis, matmul(new_block)]
        )
        ritz_values, ritz_coeffs = (
            part[..., -len(AXES) :] for part in np.linalg.eigh(basis.T @ a_basis)
        )
        residuals = a_basis @ ritz_coeffs - basis @ ritz_coeffs * ritz_values
        residuals = residuals[
            :, np.linalg.norm(residuals, axis=0) > _RESIDUAL_TOLERANCE
        ]
        if residuals.size == 0 or basis.shape[1] == size:
            return ritz_values, basis @ ritz_coeffs
