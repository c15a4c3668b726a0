"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, with many small trees stored in shared flat arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from trackyard.llm.arrays import lengths_to_offsets, concat_ranges

_NUM_DISTANCES = 65
_PROBES_PER_BATCH = 512


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(nodes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Insert each tree's nodes in order and return each node's parent index within its tree, or -1 for the root.

    A node has at most one child at each distance. All trees are built together, one level at a time.
    """
    roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    parents = roots.copy()
    is_root = roots == np.arange(len(nodes))
    pending = np.flatnonzero(~is_root)
    while len(pending):
        parent_indices = parents[pending]
        edges = parent_indices * _NUM_DISTANCES + hamming(
            nodes[pending], nodes[parent_indices]
        )
        _, first_indices, edge_indices = np.unique(
            edges, return_index=True, return_inverse=True
        )
        edge_children = pending[first_indices][edge_indices]
        has_collision = edge_children != pending
        pending = pending[has_collision]
        parents[pending] = edge_children[has_collision]
    return np.where(is_root, -1, parents - roots)


class BKForest:
    """A searchable collection of prebuilt BK-trees, with edges sorted by parent and distance."""

    def __init__(self, nodes: np.ndarray, parents: np.ndarray, sizes: np.ndarray):
        self.nodes = nodes
        self.roots = lengths_to_offsets(sizes)[:-1]
        children = np.flatnonzero(parents >= 0)
        parent_indices = (parents + np.repeat(self.roots, sizes))[children]
        edges = parent_indices * _NUM_DISTANCES + hamming(
            nodes[children], nodes[parent_indices]
        )
        order = np.argsort(edges)
        self.edges = edges[order]
        self.children = children[order]

    def within(
        self, probes: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, node) pairs, matching each probe to all nodes in its tree within ``radius``.

        By the triangle inequality, only edges within ``radius`` of the probe-to-node distance can lead to a match.
        """
        for batch_start in range(0, len(probes), _PROBES_PER_BATCH):
            batch = slice(batch_start, batch_start + _PROBES_PER_BATCH)
            queries, frontier, matches = probes[batch], self.roots[tree_ids[batch]], []
            while len(frontier):
                distances = hamming(queries, self.nodes[frontier])
                is_match = distances <= radius
                matches.append((queries[is_match], self.nodes[frontier[is_match]]))
                low, high = np.maximum(distances - radius, 0), np.minimum(
                    distances + radius + 1, _NUM_DISTANCES
                )
                starts, ends = (
                    np.searchsorted(self.edges, frontier * _NUM_DISTANCES + bound)
                    for bound in (low, high)
                )
                queries, frontier = (
                    np.repeat(queries, ends - starts),
                    self.children[concat_ranges(starts, ends - starts)],
                )
            yield tuple(map(np.concatenate, zip(*matches)))
