"""Decision trees as node arrays, in the layout stored in the registry."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Node 0 is the root. A split selects ``low_child`` when the feature is at most ``threshold``.
NODE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("low_child", "i4"),
        ("high_child", "i4"),
        ("leaf_value", "f8"),
    ]
)
LEAF = -1

# (row, tree) pairs per batch: enough to amortise NumPy call overhead, few enough to fit in the CPU cache.
TRAVERSALS_PER_BATCH = 1 << 14


def new_leaves(count: int) -> np.ndarray:
    nodes = np.zeros(count, NODE)
    nodes["feature"] = LEAF
    return nodes


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` at half the cost of bounds-checked indexing. Indices must be in range."""
    return values.take(indices, axis=0, mode="clip")


class Forest:
    """Trees concatenated into flat arrays for vectorised, level-by-level traversal of a batch of rows."""

    def __init__(self, trees: Sequence[np.ndarray]) -> None:
        nodes = np.frombuffer(b"".join(tree.tobytes() for tree in trees), NODE)
        sizes = np.array([len(tree) for tree in trees], dtype=np.intp)
        is_leaf = nodes["feature"] == LEAF
        self._roots = sizes.cumsum() - sizes
        children = (
            np.column_stack([nodes["low_child"], nodes["high_child"]])
            + self._roots.repeat(sizes)[:, None]
        )
        # Leaves point to themselves, so further traversal steps are no-ops once a row reaches a leaf.
        children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
        self._children, self._depth = children.ravel(), _depth(
            self._roots, children, is_leaf
        )
        self._features = np.maximum(nodes["feature"], 0).astype(np.intp)
        self._thresholds = nodes["threshold"].copy()
        self._values = nodes["leaf_value"].copy()

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's leaf index for every tree, with shape (trees, rows)."""
        values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        nodes = self._roots[:, None]
        for _ in range(self._depth):
            is_high = gather(
                values, row_offsets + gather(self._features, nodes)
            ) > gather(self._thresholds, nodes)
            nodes = gather(self._children, 2 * nodes + is_high)
        return np.broadcast_to(nodes, (len(self._roots), len(rows)))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values in tree order, so that identical rows get identical margins."""
        margins = np.zeros(len(rows))
        if len(self._roots):
            batch_size = max(1, TRAVERSALS_PER_BATCH // len(self._roots))
            for start in range(0, len(rows), batch_size):
                leaf_values = self._values.take(
                    self.leaves(rows[start : start + batch_size])
                )
                margins[start : start + batch_size] = leaf_values.cumsum(axis=0)[-1]
        return margins


def _depth(roots: np.ndarray, children: np.ndarray, is_leaf: np.ndarray) -> int:
    """Return the number of splits on the longest root-to-leaf path."""
    frontier = roots
    for depth in range(len(is_leaf) + 1):
        level_mask = np.zeros_like(is_leaf)
        level_mask[frontier] = True
        frontier = children[level_mask & ~is_leaf]
        if not frontier.size:
            return depth
    raise ValueError("a tree has a path that never reaches a leaf")
