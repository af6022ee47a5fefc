"""Connected components by star contraction.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.session import checkpoint
from termsieve.sources.filesystem import Materializer


def find_connected_components(
    input_edges: DataFrame,
    src_col: str,
    dst_col: str,
    materialize: Materializer = checkpoint,
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row."""
    directed_edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = materialize(_clean_edges(directed_edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = edges.join(min_neighbours, "root", "left")
    return joined_df.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = _get_min_neighbours(edges)
    neighbour_edges = edges.join(min_neighbours, "node").select("root", "smallest")
    return _clean_edges(min_neighbours.union(neighbour_edges).toDF("node", "root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select("node", F.lit(1).alias("points")).union(
        edges.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("points").alias("out"), F.count("*").alias("all")
    )
    return degrees.where((F.col("out") > 0) & (F.col("all") > 1)).isEmpty()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _clean_edges(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("node") != F.col("root")).distinct()
