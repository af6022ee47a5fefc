"""Signature trees and a dual-tree traversal for Jaccard similarity joins.

Each leaf represents a set. Every node stores the bitwise OR of its sets' token bitmaps and their
size range, which bound the overlap between any two sets from a pair of subtrees. See Mamoulis et
al., "Similarity Search in Sets and Categorical Data Using the Signature Tree" (2003).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

FANOUT = 4
MOST_BITS = 4096

_PAIRS_PER_STEP = 1024


class TreeLevel(NamedTuple):
    """The nodes at one level of a tree.

    ``spare`` and ``shared`` are maxima over the sets in a node's subtree. ``spare`` counts a set's
    tokens that collide with a bit it already set, and ``shared`` counts those found in other sets.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    spare: np.ndarray
    shared: np.ndarray

    def parents(self) -> TreeLevel:
        """Build the parent level, with one node per ``FANOUT`` consecutive children."""
        starts = np.arange(0, len(self.smallest), FANOUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.maximum)
        return TreeLevel(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )


class SignatureTree:
    """A tree built bottom-up over the sets in ``members``, sorted to keep similar sets adjacent."""

    def __init__(self, leaves: TreeLevel, members: np.ndarray, height: int) -> None:
        size_buckets = np.log2(leaves.smallest[members]).astype(int)
        order = np.lexsort(
            (leaves.bitmaps[members, 0], leaves.shared[members], size_buckets)
        )
        self.members = members[order]
        self.levels = [TreeLevel(*(values[self.members] for values in leaves))]
        for _ in range(height):
            self.levels.append(self.levels[-1].parents())

    def sole_classes(self, height: int, labels: np.ndarray) -> np.ndarray:
        """Return the cluster label shared by all sets under each node, or -1 if they differ."""
        member_labels = labels[self.members]
        starts = np.arange(0, len(self.members), FANOUT**height)
        min_labels = np.minimum.reduceat(member_labels, starts)
        return np.where(
            min_labels == np.maximum.reduceat(member_labels, starts), min_labels, -1
        )


def merge_similar_sets(
    tokens: np.ndarray,
    offsets: np.ndarray,
    join_sides: tuple,
    labels: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Merge the clusters of similar sets across the two ``join_sides`` and return the new labels.

    Set ``i`` is the sorted, non-empty ``tokens[offsets[i]:offsets[i + 1]]``, and each join side is
    an array of set indices. Node pairs are pruned if they cannot reach the similarity threshold or
    if all their sets are already in one cluster. The traversal is depth-first, so a group of near
    duplicates merges into one cluster early and its remaining pairs are skipped.
    """
    labels, height = labels.copy(), 0
    if not all(map(len, join_sides)):
        return labels
    while FANOUT**height < max(map(len, join_sides)):
        height += 1
    leaves = build_leaf_signatures(tokens, offsets)
    left_tree, right_tree = (
        SignatureTree(leaves, members, height) for members in join_sides
    )

    def merge_if_similar(left_index: int, right_index: int) -> None:
        left_set, right_set = (
            tokens[offsets[i] : offsets[i + 1]] for i in (left_index, right_index)
        )
        overlap = np.count_nonzero(
            right_set.take(right_set.searchsorted(left_set), mode="clip") == left_set
        )
        if 100 * overlap >= percent * (len(left_set) + len(right_set) - overlap):
            min_label, max_label = sorted((labels[left_index], labels[right_index]))
            labels[labels == max_label] = min_label

    stack = [(height, np.zeros((2, 1), int))]
    while stack:
        height, pairs = stack.pop()
        left_labels = left_tree.sole_classes(height, labels)[pairs[0]]
        pairs = pairs[
            :,
            (left_labels < 0)
            | (left_labels != right_tree.sole_classes(height, labels)[pairs[1]]),
        ]
        pairs = pairs[
            :,
            may_be_similar(
                left_tree.levels[height], right_tree.levels[height], pairs, percent
            ),
        ]
        if height:
            child_pairs = _expand_child_pairs(
                pairs, left_tree.levels[height - 1], right_tree.levels[height - 1]
            )
            starts = range(0, child_pairs.shape[1], _PAIRS_PER_STEP)
            stack += [
                (height - 1, child_pairs[:, start : start + _PAIRS_PER_STEP])
                for start in starts
            ]
            continue
        for left_index, right_index in zip(
            left_tree.members[pairs[0]], right_tree.members[pairs[1]]
        ):
            if labels[left_index] != labels[right_index]:
                merge_if_similar(left_index, right_index)
    return labels


def build_leaf_signatures(tokens: np.ndarray, offsets: np.ndarray) -> TreeLevel:
    """Build the leaf level. Only tokens in multiple sets get a bit; bits wrap at ``MOST_BITS``."""
    sizes = np.diff(offsets).astype(np.int64)
    token_codes = pa.array(tokens).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(token_codes) > 1
    n_bits = min(64 * (np.count_nonzero(is_shared) // 64 + 1), MOST_BITS)
    shared_positions = np.flatnonzero(is_shared[token_codes])
    set_indices = np.searchsorted(offsets, shared_positions, "right") - 1

    bits = np.zeros((len(sizes), n_bits), bool)
    bits[set_indices, is_shared.cumsum()[token_codes[shared_positions]] % n_bits] = True
    bitmaps = np.packbits(bits, axis=1).view(np.uint64)
    shared_counts = np.bincount(set_indices, minlength=len(sizes))
    return TreeLevel(
        bitmaps, sizes, sizes, shared_counts - _popcount(bitmaps), shared_counts
    )


def may_be_similar(
    one: TreeLevel, other: TreeLevel, pairs: np.ndarray, percent: int
) -> np.ndarray:
    """Return whether each node pair's upper bound on Jaccard similarity reaches ``percent``."""
    one, other = (
        TreeLevel(*(values[nodes] for values in level))
        for level, nodes in zip((one, other), pairs)
    )
    bitmap_bound = _popcount(one.bitmaps & other.bitmaps) + np.minimum(
        one.spare, other.spare
    )
    max_overlap = np.minimum.reduce(
        [bitmap_bound, one.shared, other.shared, one.largest, other.largest]
    )
    union_size = (
        np.maximum(one.smallest, max_overlap)
        + np.maximum(other.smallest, max_overlap)
        - max_overlap
    )
    return 100 * max_overlap >= percent * union_size


def _expand_child_pairs(
    pairs: np.ndarray, one: TreeLevel, other: TreeLevel
) -> np.ndarray:
    child_offsets = np.indices((FANOUT, FANOUT)).reshape(2, 1, -1)
    children = (pairs[:, :, None] * FANOUT + child_offsets).reshape(2, -1)
    return children[
        :, (children[0] < len(one.smallest)) & (children[1] < len(other.smallest))
    ]


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
