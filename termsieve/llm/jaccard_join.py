"""Exact Jaccard self-join on word shingles using signature trees, reduced to connected components.

A single tree over the whole corpus would prune nothing, because its upper bitmaps would saturate.
The sets are therefore partitioned into size-bounded tiles, and the trees join each tile's own nodes
(the build side) with the nodes that probe it.

1. Texts with identical shingle sets collapse into one node. Nodes with too many exclusive shingles
   to reach the similarity threshold are pruned.
2. Prefix filtering: with frequent shingles ordered last, similar sets share a prefix shingle
   (Chaudhuri et al., 2006). Each node is assigned to a tile of its most frequent prefix shingle.
3. Each node probes its own tile and one tile per prefix shingle. This is enough to connect clusters
   of near-duplicates, at a cost linear in their size.
4. Two nodes that share a shingle can only remain disconnected if one is outside that shingle's
   largest component. Those nodes probe all of the shingle's tiles, so no edge is missed.

Shingles are compared as 64-bit hashes, and whole sets as 128-bit digests.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.llm.batches import to_list_array, map_texts
from termsieve.llm.shingles import count_exclusive_shingles, build_shingle_sets
from termsieve.llm.signature_tree import merge_similar_sets
from termsieve.operators.components import find_connected_components
from termsieve.operators.joins import SideTable, salted_join
from termsieve.session import checkpoint
from termsieve.sources.filesystem import Materializer, temporary_tables

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
SHINGLES_PER_TILE = 400_000

# Minimum tile capacity used by a set, to account for its bitmap.
_MIN_WEIGHT = 64

# Shingles in at most this many sets are ordered by hash only. The order does not affect results.
_RARE_SHINGLE_THRESHOLD = 8


def find_near_duplicate_components(
    docs: DataFrame,
    *,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    tile_shingles: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's min id).

    Text is ASCII-lowercased and split on spaces and ASCII characters 9 to 13. A text with fewer
    than ``width`` words forms one shingle; a text that is null or has no words has no shingles and
    matches nothing. Two texts match if their exact Jaccard similarity is at least ``percent``
    percent. Rows with a null id match like any other, but never supply the component id.
    ``tile_shingles`` bounds task memory and does not affect results. ``docs`` is read three times.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "The width must be positive, and the percentage from 1 to 100."
        )

    def summarize_sets(texts: pa.StringArray) -> list:
        sets = build_shingle_sets(texts, width)
        return [np.diff(sets.offsets), sets.digests, sets.owners]

    # Ids may be null or duplicated, so use a hash of the id and text as the join key.
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    schema = "size bigint, digest binary, owner bigint"
    summaries = checkpoint(
        map_texts(docs, summarize_sets, schema, keep=["doc_id", "row_key"])
    )
    with temporary_tables(docs.sparkSession, "jaccard") as materialize:
        nodes = materialize(_build_nodes(docs, summaries, width, percent))
        # Use a checkpoint: hashes do not compress, and checkpoints are read one row at a time.
        sets = checkpoint(_recompute_shingle_sets(docs, nodes.where("may_link"), width))
        members = _with_root(
            nodes, _TiledJoin(sets, percent, tile_shingles, materialize).roots()
        )
        components = members.groupBy("root").agg(
            F.min("first_id").alias("component_id"), _count_occurrences()
        )
        labels = _look_up(members, materialize(components), "root")
        labels = checkpoint(
            labels.select("digest", "component_id", F.col("n_rows").alias("n_uses"))
        )

    labelled = _look_up(summaries, labels, "digest", spread_by="row_key", how="left")
    return labelled.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the rows of ``docs`` that have the smallest id in a component, preserving all columns.

    Rows that share an id are kept or dropped together. Rows with a null id are always kept.
    """
    duplicates = (
        find_near_duplicate_components(docs, **options)
        .groupBy("doc_id")
        .agg(F.bool_and(F.col("component_id") != F.col("doc_id")).alias("is_copy"))
        .where("is_copy")
    )
    duplicate_ids = SideTable(duplicates.select("doc_id")).for_join()
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_nodes(
    docs: DataFrame, summaries: DataFrame, width: int, percent: int
) -> DataFrame:
    """Assign node ids to distinct sets that occur in multiple rows or may match another set."""
    n_shingles = summaries.agg(F.sum("size")).first()[0] or 0
    n_shared = F.col("size") - F.coalesce("n_private", F.lit(0))
    return (
        summaries.where(F.col("size") > 0)
        .groupBy("digest", "owner", "size")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min("row_key").alias("row_key"),
            F.count("*").alias("n_rows"),
        )
        .join(count_exclusive_shingles(docs, width, n_shingles), "owner", "left")
        .withColumn("may_link", 100 * n_shared >= percent * F.col("size"))
        .where(F.col("may_link") | (F.col("n_rows") > 1))
        .select("digest", "first_id", "row_key", "n_rows", "may_link")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _recompute_shingle_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Recompute the ``shingles`` of each ``node`` from one of its source rows."""

    def compute_shingles(texts: pa.StringArray) -> list:
        sets = build_shingle_sets(texts, width)
        return [sets.digests, to_list_array(sets.shingles, sets.offsets)]

    node_lookup = SideTable(nodes.select("node", "row_key", "digest"), is_stored=True)
    texts = docs.join(node_lookup.for_join(), "row_key")
    result_schema = "found binary, shingles array<bigint>"
    sets = map_texts(texts, compute_shingles, result_schema, keep=["node", "digest"])
    # Source rows may be duplicated, and row keys may collide.
    verified = sets.where(F.col("found") == F.col("digest"))
    return verified.select("node", "shingles").dropDuplicates(["node"])


@dataclass(frozen=True)
class _TiledJoin:
    """Implements steps 2 to 4 of the module docstring on the materialized ``sets``."""

    sets: DataFrame
    percent: int
    tile_shingles: int
    store: Materializer

    def roots(self) -> DataFrame:
        """Map each matched ``node`` to the ``root`` of its connected component."""
        node_tiles = self.store(self._homes(self.store(self._prefix_postings())))
        cross_tile = self.store(self._in_several_tiles(node_tiles))

        next_tile = _assign_tile("main_district", "main_n_tiles", step=1)
        local_probes = node_tiles.select("node", "size", "tile")
        probes = local_probes.union(cross_tile.select("node", "size", next_tile))
        roots = self._components(self._meet(node_tiles, probes, None))
        new_edges = self._meet(
            node_tiles, self._remaining_visits(cross_tile, roots), roots
        )
        return (
            roots if new_edges.isEmpty() else self._components(roots.union(new_edges))
        )

    def _prefix_postings(self) -> DataFrame:
        """Return one posting for each ``shingle`` in a node's prefix.

        ``rest`` counts the node's shingles from this position onward. It is an upper bound on the
        overlap with any node for which this is the first shared shingle.
        """
        occurrences = self.sets.select("node", F.explode("shingles").alias("shingle"))
        counts = (
            occurrences.groupBy("shingle")
            .agg(_count_occurrences())
            .where(F.col("n_uses") > _RARE_SHINGLE_THRESHOLD)
        )
        sorted_shingles = F.sort_array(F.collect_list(F.struct("n_uses", "shingle")))[
            "shingle"
        ]
        frequent_shingles = (
            occurrences.join(
                SideTable(self.store(counts), is_stored=True).for_join(), "shingle"
            )
            .repartition("node")
            .groupBy("node")
            .agg(sorted_shingles.alias("common"))
        )
        suffix = F.coalesce("common", F.array())
        prefix_length = F.expr(f"size - ({self.percent} * size + 99) div 100 + 1")
        prefix = F.slice(
            F.concat(F.array_except("shingles", suffix), suffix), 1, prefix_length
        )
        return (
            self.sets.join(frequent_shingles, "node", "left")
            .withColumn("size", F.size("shingles").cast("bigint"))
            .select("node", "size", F.posexplode(prefix).alias("place", "shingle"))
            .select(
                "shingle",
                "node",
                "size",
                (F.col("size") - F.col("place")).alias("rest"),
            )
        )

    def _homes(self, postings: DataFrame) -> DataFrame:
        """Assign each node a ``tile`` and collect its shared ``prefix`` shingles.

        ``district`` is the blocking key, the node's most frequent prefix shingle. Each block is
        split into ``n_tiles`` tiles.
        """
        counts = postings.groupBy("shingle").agg(
            _count_occurrences(), self._n_parts().alias("n_tiles")
        )
        return (
            _look_up(postings, self.store(counts.where(F.col("n_uses") > 1)), "shingle")
            .repartition("node")
            .groupBy("node", "size")
            .agg(
                F.max(F.struct("n_uses", "shingle", "n_tiles")).alias("most"),
                F.collect_list(F.struct("shingle", "rest")).alias("prefix"),
            )
            .select("node", "size", "prefix", "most.shingle", "most.n_tiles")
            .withColumnRenamed("shingle", "district")
            .withColumn("tile", _assign_tile("district", "n_tiles"))
        )

    def _in_several_tiles(self, node_tiles: DataFrame) -> DataFrame:
        """Return the postings of shingles that may span multiple tiles, which are usually few.

        Each includes ``main_district``, the block containing the most nodes with that shingle.
        """
        postings = node_tiles.select("*", F.inline("prefix")).drop("prefix")
        block_cols = [
            F.col(name).alias(f"main_{name}") for name in ("district", "n_tiles")
        ]
        shingle_stats = (
            postings.groupBy("shingle", "district", "n_tiles")
            .count()
            .groupBy("shingle")
            .agg(
                F.sum("count").alias("n_uses"),
                F.max(F.struct("count", *block_cols)).alias("most"),
            )
            .select("shingle", "n_uses", "most.*")
            .where((F.col("count") < F.col("n_uses")) | (F.col("main_n_tiles") > 1))
        )
        return _look_up(postings, self.store(shingle_stats), "shingle").drop(
            "count", "n_uses"
        )

    def _remaining_visits(self, cross_tile: DataFrame, roots: DataFrame) -> DataFrame:
        """Return the additional tiles to probe for nodes outside a shingle's largest component."""
        postings = _with_root(
            cross_tile.select("shingle", "node", "size", "rest", "tile"), roots
        )
        largest = (
            postings.groupBy("shingle", "root")
            .count()
            .groupBy("shingle")
            .agg(
                F.sum("count").alias("n_uses"),
                F.max(F.struct("count", "root")).alias("most"),
            )
            .where(F.col("most.count") < F.col("n_uses"))
        )
        disconnected = _look_up(postings, self.store(largest), "shingle").where(
            "root != most.root"
        )

        # Positional filter: a node's remaining shingles bound the size of any set it can match.
        max_size = (
            (100 + self.percent) * F.col("rest") - self.percent * F.col("size")
        ) / self.percent
        tile_bounds = cross_tile.groupBy("shingle", F.col("tile").alias("host")).agg(
            F.min("size").alias("smallest"), F.max(max_size).alias("reach")
        )
        return (
            disconnected.join(tile_bounds, "shingle")
            .where(F.col("tile") != F.col("host"))
            .where((F.col("smallest") <= max_size) & (F.col("size") <= F.col("reach")))
            .select("node", "size", F.col("host").alias("tile"))
        )

    def _meet(
        self, node_tiles: DataFrame, probes: DataFrame, roots: DataFrame | None
    ) -> DataFrame:
        """Join each tile with its probes in size-bounded batches and return the new edges."""
        percent = self.percent

        def join_group(group: pa.Table) -> pa.Table:
            shingles = group["shingles"].combine_chunks()
            offsets = shingles.offsets.to_numpy() - shingles.offsets[0].as_py()
            sides = [
                np.flatnonzero(group[flag].to_numpy()) for flag in ("visits", "resides")
            ]
            before = group["root"].to_numpy()
            after = merge_similar_sets(
                shingles.flatten().to_numpy(), offsets, sides, before, percent
            )
            return pa.table(
                {"node": before[before != after], "root": after[before != after]}
            )

        probes = self.store(probes.distinct())
        batch_counts = self.store(
            probes.groupBy("tile").agg(self._n_parts().alias("n_parties"))
        )
        batch_counts = SideTable(batch_counts, is_stored=True).for_join()
        probe_side = probes.join(batch_counts, "tile").select(
            "node", "tile", F.pmod(F.xxhash64("node", "tile"), "n_parties"), F.lit(True)
        )
        build_side = node_tiles.join(batch_counts, "tile").select(
            "node",
            "tile",
            F.explode(F.sequence(F.lit(0), F.col("n_parties") - 1)),
            F.lit(False),
        )
        members = (
            probe_side.union(build_side)
            .toDF("node", "tile", "party", "visits")
            .repartition("node")
            .groupBy("node", "tile", "party")
            .agg(
                F.bool_or("visits").alias("visits"),
                F.bool_or(~F.col("visits")).alias("resides"),
            )
        )
        groups = self.sets.join(_with_root(members, roots), "node").groupBy(
            "tile", "party"
        )
        return self.store(groups.applyInArrow(join_group, "node bigint, root bigint"))

    def _components(self, edges: DataFrame) -> DataFrame:
        return find_connected_components(edges, "node", "root", self.store)

    def _n_parts(self) -> Column:
        return F.ceil(
            F.sum(F.greatest("size", F.lit(_MIN_WEIGHT))) / self.tile_shingles
        )


def _look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str = "node",
    how: str = "inner",
) -> DataFrame:
    salt = F.xxhash64(spread_by)
    return salted_join(
        df, lookup_df, join_key, n_uses="n_uses", spread_by=salt, how=how
    )


def _count_occurrences() -> Column:
    return F.count("*").alias("n_uses")


def _with_root(df: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return df.withColumn("root", F.col("node"))
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _assign_tile(block_col: str, n_tiles: str, step: int = 0) -> Column:
    """Hash a node to a tile within a block, offset by ``step`` tiles with wraparound."""
    return F.xxhash64(
        block_col, (F.pmod(F.xxhash64("node"), n_tiles) + step) % F.col(n_tiles)
    )
