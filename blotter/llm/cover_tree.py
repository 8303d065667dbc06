"""Cover trees over blocks of integer vectors, with dual-tree maximum inner product search (MIPS)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from blotter.llm.arrays import counts_to_offsets, concat_ranges

LEAF_SIZE = 128
_MAX_CHILDREN = 32
_ROUNDING_TOLERANCE = 1e-9
_LONG = np.iinfo(np.int64)


class CoverTree(NamedTuple):
    """A cover tree in flat arrays. Node ``i`` holds ``size[i]`` points starting at ``start[i]``; the root is node 0.

    A node's first point is its center (nesting: it is also the center of the first child), and all its points lie
    within ``radius`` of the center (covering). Sibling centers are at least as far apart as any of their radii
    (separation). ``top_norm`` is the maximum vector norm in the node.
    """

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    top_norm: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray


class Matches(NamedTuple):
    """Scored pairs, sorted by query, descending score and candidate."""

    queries: np.ndarray
    candidates: np.ndarray
    scores: np.ndarray


def build_tree(
    ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE
) -> CoverTree:
    """Build a tree from non-empty ``points``. Nodes with at most ``leaf_size`` points or zero radius are not split."""
    order = np.arange(len(ids))
    coordinates = points.astype(float)
    norms = np.linalg.norm(coordinates, axis=1)
    spans, nodes = [(0, len(ids))], []
    for start, size in spans:
        members = order[start : start + size]
        radius = _distances(coordinates[members], 0).max()
        max_norm = norms[members].max()
        first_child = len(spans)
        if size > leaf_size and radius > 0:
            centers, assignments = _select_farthest_centers(
                coordinates[members],
                radius / 2,
                min(_MAX_CHILDREN, 2 * size // leaf_size),
            )
            members[:] = members[
                np.lexsort([~np.isin(np.arange(size), centers), assignments])
            ]
            child_sizes = np.bincount(assignments)
            spans.extend(zip(start + counts_to_offsets(child_sizes), child_sizes))
        nodes.append(
            (start, size, radius, max_norm, first_child, len(spans) - first_child)
        )
    return CoverTree(ids[order], points[order], *map(np.array, zip(*nodes)))


def _distances(points: np.ndarray, center_index: int) -> np.ndarray:
    return np.linalg.norm(points - points[center_index], axis=1)


def _select_farthest_centers(
    points: np.ndarray, radius: float, max_centers: int
) -> tuple[list[int], np.ndarray]:
    """Select up to ``max_centers`` by farthest-first traversal, until every point is within ``radius`` of one."""
    centers = [0]
    assignments = np.zeros(len(points), int)
    distances = _distances(points, 0)
    while distances.max() > radius and len(centers) < max_centers:
        centers.append(int(distances.argmax()))
        new_distances = _distances(points, centers[-1])
        assignments[new_distances < distances] = len(centers) - 1
        distances = np.minimum(distances, new_distances)
    return centers, assignments


def search_trees(
    query_tree: CoverTree, ref_tree: CoverTree, k: int
) -> Iterator[Matches]:
    """Yield each query's top ``k`` candidates in ``ref_tree`` by dual-tree traversal, excluding its own id.

    Each query node tracks its remaining reference nodes and a threshold, a lower bound on the kth score of all its
    queries. A reference node whose upper bound is below the threshold is pruned for all of those queries.
    """
    dtype = _select_exact_dtype(query_tree, ref_tree)
    query_tree, ref_tree = (
        tree._replace(points=tree.points.astype(dtype))
        for tree in (query_tree, ref_tree)
    )
    stack = [(0, np.zeros(1, int), -np.inf)]
    while stack:
        node, ref_nodes, threshold = stack.pop()
        ref_nodes, upper_bounds, threshold = _prune_and_expand(
            query_tree, node, ref_tree, ref_nodes, threshold, k
        )
        if n_children := query_tree.n_children[node]:
            stack.extend(
                (query_tree.first_child[node] + child, ref_nodes, threshold)
                for child in range(n_children)
            )
        else:
            order = np.argsort(-upper_bounds)
            stop = query_tree.start[node] + query_tree.size[node]
            for start in range(query_tree.start[node], stop, LEAF_SIZE):
                batch = slice(start, min(start + LEAF_SIZE, stop))
                yield _scan_leaves(
                    query_tree.ids[batch],
                    query_tree.points[batch],
                    ref_tree,
                    ref_nodes[order],
                    upper_bounds[order],
                    k,
                )


def _prune_and_expand(
    query_tree: CoverTree,
    node: int,
    ref_tree: CoverTree,
    ref_nodes: np.ndarray,
    threshold: float,
    k: int,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Prune and expand reference nodes down to the query node's radius, or to leaves if the query node is a leaf.

    Returns the remaining nodes, their score upper bounds, and the threshold tightened using their centers.
    """
    bounds = _score_bounds(query_tree, node, ref_tree, ref_nodes)
    radius = query_tree.radius[node] if query_tree.n_children[node] else 0
    while True:
        if len(ref_nodes) > k:
            threshold = max(threshold, np.partition(bounds[0], -k - 1)[-k - 1])
        is_candidate = bounds[1] >= threshold
        should_expand = (
            is_candidate
            & (ref_tree.n_children[ref_nodes] > 0)
            & (ref_tree.radius[ref_nodes] >= radius)
        )
        children = concat_ranges(
            ref_tree.first_child[ref_nodes[should_expand]],
            ref_tree.n_children[ref_nodes[should_expand]],
        )
        ref_nodes = ref_nodes[is_candidate & ~should_expand]
        bounds = bounds[:, is_candidate & ~should_expand]
        if not len(children):
            return ref_nodes, bounds[1], threshold
        ref_nodes = np.append(ref_nodes, children)
        bounds = np.hstack(
            [bounds, _score_bounds(query_tree, node, ref_tree, children)]
        )


def _score_bounds(
    query_tree: CoverTree, node: int, ref_tree: CoverTree, ref_nodes: np.ndarray
) -> np.ndarray:
    """Return score bounds against ``node`` per reference node: lower for its center, upper for all its points."""
    query_center = query_tree.points[query_tree.start[node]].astype(float)
    ref_centers = ref_tree.points[ref_tree.start[ref_nodes]].astype(float)
    query_radius = query_tree.radius[node]
    ref_radii = ref_tree.radius[ref_nodes]
    query_max_norm = query_tree.top_norm[node]
    ref_max_norms = ref_tree.top_norm[ref_nodes]
    products = ref_centers @ query_center
    max_deviation = query_radius * np.linalg.norm(ref_centers, axis=1)
    min_distances = np.maximum(
        np.linalg.norm(ref_centers - query_center, axis=1) - query_radius - ref_radii, 0
    )
    upper_bounds = np.minimum.reduce(
        [
            products + max_deviation + ref_radii * query_max_norm,
            (query_max_norm**2 + ref_max_norms**2 - min_distances**2) / 2,
            query_max_norm * ref_max_norms,
        ]
    )
    tolerance = _ROUNDING_TOLERANCE * (query_max_norm + ref_max_norms) ** 2
    return np.clip(
        [products - max_deviation - tolerance, upper_bounds + tolerance],
        _LONG.min,
        _LONG.max,
    )


def _scan_leaves(
    query_ids: np.ndarray,
    points: np.ndarray,
    ref_tree: CoverTree,
    leaves: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> Matches:
    """Score leaves best-first in growing batches, until no remaining leaf can reach the lowest kth score."""
    top_k = Matches(*np.empty((3, 0), np.int64))
    kth_scores = None
    n_scanned = 0
    while len(leaf_batch := leaves[n_scanned : 2 * n_scanned + 1]):
        members = concat_ranges(ref_tree.start[leaf_batch], ref_tree.size[leaf_batch])
        scores = exact_products(points, ref_tree.points.take(members, axis=0))
        thresholds = kth_scores
        if thresholds is None:
            # Keep k + 1 candidates, since a query may match itself.
            thresholds = np.sort(scores, axis=1)[:, [max(len(members) - k - 1, 0)]]
        rows, columns = np.divmod(np.flatnonzero(scores >= thresholds), len(members))
        new_matches = np.stack(
            [
                query_ids[rows],
                ref_tree.ids[members[columns]],
                scores[rows, columns].astype(np.int64),
            ]
        )
        top_k = _select_top_k(
            Matches(
                *np.hstack([top_k, new_matches[:, new_matches[0] != new_matches[1]]])
            ),
            k,
        )
        if len(top_k.scores) == k * len(query_ids):
            kth_scores = top_k.scores[
                np.searchsorted(top_k.queries, query_ids) + k - 1, None
            ].astype(scores.dtype)
            leaves = leaves[: np.count_nonzero(upper_bounds >= float(kth_scores.min()))]
        n_scanned += len(leaf_batch)
    return top_k


def _select_top_k(matches: Matches, k: int) -> Matches:
    order = np.lexsort([matches.candidates, ~matches.scores, matches.queries])
    query_ids = matches.queries[order]
    top_k_indices = order[
        np.arange(len(order)) - np.searchsorted(query_ids, query_ids) < k
    ]
    return Matches(*(column[top_k_indices] for column in matches))


def _select_exact_dtype(query_tree: CoverTree, ref_tree: CoverTree) -> type:
    """Return the fastest dtype that exactly represents every component and every partial sum of an inner product."""
    max_product = max(query_tree.top_norm[0], 1) * max(ref_tree.top_norm[0], 1)
    return next(
        (
            dtype
            for dtype in (np.float32, np.float64)
            if max_product < 2 ** np.finfo(dtype).nmant
        ),
        object,
    )


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the pairwise inner products of two sets of vectors, clipped to the int64 range."""
    products = left @ right.T
    return (
        np.clip(products, _LONG.min, _LONG.max)
        if products.dtype == object
        else products
    )
