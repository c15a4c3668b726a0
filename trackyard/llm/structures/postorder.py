"""A Merkle tree stored as a post-order log, in which each parent immediately follows its last child."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class TreeShape:
    """A tree layout in which each group of ``arity`` consecutive nodes shares a parent. The last group may be smaller."""

    leaves: int
    arity: int

    @property
    def height(self) -> int:
        """The level of the root. Leaves are on level 0."""
        return next(level for level in range(64) if self.width(level) <= 1)

    def width(self, level: int) -> int:
        return -(-self.leaves // self.arity**level)

    def subtree_size(self, level: int, index: int) -> int:
        """Count a node and its descendants. Only the last subtree on a level can be incomplete."""
        num_leaves = min(self.arity**level, self.leaves - index * self.arity**level)
        return sum(
            -(-num_leaves // self.arity**node_level) for node_level in range(level + 1)
        )

    def subtree_start(self, level: int, index: int) -> int:
        """Return the log position of a node's first leaf, which is the total size of the full subtrees to its left."""
        first_leaf = index * self.arity**level
        return sum(
            first_leaf // self.arity**node_level
            for node_level in range(first_leaf.bit_length())
        )

    def position(self, level: int, index: int) -> int:
        return self.subtree_start(level, index) + self.subtree_size(level, index) - 1

    def run_positions(self, level: int, parent_index: int) -> list[int]:
        """Return the log positions of a parent's children. Each is offset from the previous by its own subtree size."""
        first = parent_index * self.arity
        last = min(first + self.arity, self.width(level)) - 1
        start = self.position(level, first)
        stride = self.subtree_size(level, first)
        return [
            *range(start, start + (last - first) * stride, stride),
            self.position(level, last),
        ]


def append_nodes(
    shape: TreeShape, levels: range, start_index: int, digests: Sequence[str]
) -> Iterator[tuple[int, str]]:
    """Yield the log position and digest of each node of an aligned subtree in post-order, ending with its root.

    ``digests`` holds the nodes on the lowest of ``levels``, starting at ``start_index``. Siblings on each of ``levels``
    are hashed into their parent. Nodes below that range are built separately, so their log positions are skipped.
    """
    position = shape.subtree_start(levels.start, start_index) - 1
    pending_by_level: dict[int, list[str]] = {level: [] for level in levels}
    for index, digest in enumerate(digests, start_index):
        position += shape.subtree_size(levels.start, index)
        yield position, digest
        for siblings in pending_by_level.values():
            siblings.append(digest)
            if len(siblings) < shape.arity and index < start_index + len(digests) - 1:
                break
            position = position + 1
            digest = hashlib.sha256("".join(siblings).encode()).hexdigest()
            siblings.clear()
            yield position, digest
