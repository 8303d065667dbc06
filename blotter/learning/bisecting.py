"""Bisecting k-means: split clusters in two, level by level, starting with the largest.

MLlib's estimator ranks clusters by row count rather than weight, so it cannot use deduplicated points,
and it must be refitted for every k. This implementation builds one tree for the largest k, whose first k - 1
splits form the model for any smaller k. All splits at the same level share each pass over the data.
"""

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from blotter.functions.draws import SEED
from blotter.functions.geometry import compute_safe_scale, squared_distance
from blotter.learning.clustering import (
    MAX_ITERATIONS,
    Clustering,
    Point,
    weighted_mean,
    with_center_arrays,
)
from blotter.operators.columns import evaluate_once

_ROOT = 1

# Maps each node ID to its center, in creation order. Node n has children 2n and 2n + 1.
Tree = dict[int, Point]


class _Leaf(NamedTuple):
    weight: int
    mean: Point
    extent: float


@dataclass(frozen=True)
class _TreeClustering(Clustering):
    """A model that assigns points by tree traversal. ``tree`` lists the leaves first, in the order of ``centers``."""

    tree: Tree

    def scaled(self, factor: float) -> Self:
        tree = {node: (x * factor, y * factor) for node, (x, y) in self.tree.items()}
        return replace(super().scaled(factor), tree=tree)

    def _with_cluster(self, points: DataFrame) -> DataFrame:
        return _assign_leaves(points, self.tree)


def fit_bisecting(
    weighted: DataFrame, ks: Sequence[int], seed: int = SEED
) -> list[Clustering]:
    """Fit a model on ``weighted_points`` for each k in ``ks``. Each split assigns points to the nearer child center."""
    tree = _build_tree(weighted, max(ks), random.Random(seed))
    return [_as_clustering(dict(list(tree.items())[: 2 * k - 1])) for k in ks]


def _build_tree(weighted: DataFrame, k: int, rng: random.Random) -> Tree:
    leaves = _summarize(weighted, {_ROOT: (0.0, 0.0)})
    tree = {node: leaf.mean for node, leaf in leaves.items()}
    while True:
        divisible = sorted(
            (node for node in leaves if leaves[node].extent > 0),
            key=lambda n: (-leaves[n].weight, n),
        )
        parents = divisible[: k - (len(tree) + 1) // 2]
        if not parents:
            return tree
        for parent in parents:
            tree[2 * parent], tree[2 * parent + 1] = _init_child_centers(
                leaves[parent], rng.uniform(0, math.pi)
            )
        leaves = _refine_child_centers(
            weighted, tree, [2 * parent + side for parent in parents for side in (0, 1)]
        )


def _init_child_centers(leaf: _Leaf, angle: float) -> tuple[Point, Point]:
    """Return two initial centers that split a cluster along a line through its mean."""
    (x, y), dx, dy = (
        leaf.mean,
        leaf.extent / 4 * math.cos(angle),
        leaf.extent / 4 * math.sin(angle),
    )
    return (x - dx, y - dy), (x + dx, y + dy)


def _refine_child_centers(
    weighted: DataFrame, tree: Tree, children: Sequence[int]
) -> dict[int, _Leaf]:
    """Run k-means on the new ``children``, updating ``tree`` in place, and return their final summaries."""
    for _ in range(MAX_ITERATIONS):
        leaves = {
            node: leaf
            for node, leaf in _summarize(weighted, tree).items()
            if node in children
        }
        has_converged = all(leaf.mean == tree[node] for node, leaf in leaves.items())
        tree.update({node: leaf.mean for node, leaf in leaves.items()})
        if has_converged:
            break
    return leaves


def _summarize(weighted: DataFrame, tree: Tree) -> dict[int, _Leaf]:
    extent_expr = expr("greatest(max(x) - min(x), max(y) - min(y))")
    by_leaf = _assign_leaves(weighted, tree).groupBy("cluster")
    summaries = by_leaf.agg(
        F.sum("weight"), weighted_mean("x"), weighted_mean("y"), extent_expr
    ).collect()
    nodes = list(tree)
    return {
        nodes[index]: _Leaf(weight, (x, y), extent)
        for index, weight, x, y, extent in summaries
    }


def _assign_leaves(points: DataFrame, tree: Tree) -> DataFrame:
    """Add ``cluster``, the index of each point's leaf in ``tree``."""
    leaf_expr = _build_traversal_sql(
        list(tree), compute_safe_scale(chain(*tree.values()))
    )
    return evaluate_once(
        with_center_arrays(points, list(tree.values())), cluster=leaf_expr
    )


def _build_traversal_sql(nodes: list[int], scale: float, node: int = _ROOT) -> str:
    """Build SQL that traverses the tree from ``node`` and returns the index of the point's leaf in ``nodes``."""
    left, right = 2 * node, 2 * node + 1
    if left not in nodes:
        return str(nodes.index(node))
    goes_left = f"{squared_distance(nodes.index(left), scale)} <= {squared_distance(nodes.index(right), scale)}"
    return f"IF({goes_left}, {_build_traversal_sql(nodes, scale, left)}, {_build_traversal_sql(nodes, scale, right)})"


def _as_clustering(tree: Tree) -> Clustering:
    if not tree:
        return Clustering([])
    leaves = {
        node: tree[node] for node in sorted(tree, key=tree.get) if 2 * node not in tree
    }
    return _TreeClustering(list(leaves.values()), leaves | tree)
