"""Distributed connected components using star contraction.

Each task contracts its edges into stars rooted at their smallest node. Rounds of pointer jumping (replacing each
parent with the grandparent), repartitioning by node and contracting repeat until each component is a single star.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from blotter.operators.joins import shuffle_lookup_join
from blotter.workspace import materialize

LINK_SCHEMA = "node long, parent long"
_LINK_BATCH_SIZE = 2**19


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given undirected edges ``(node, parent)``, set each node's ``parent`` to the smallest node in its component.

    The smallest node itself has no output row. Edges are never grouped by parent, so a component that covers
    most of the graph does not cause partition skew.
    """
    while True:
        stars_df = materialize(
            edges_df.repartition("node").mapInArrow(_contract_batches, LINK_SCHEMA),
            "stars",
        )
        updates_df = materialize(_find_unconverged_nodes(stars_df), "moves")
        if updates_df.isEmpty():
            return stars_df
        joined_df = shuffle_lookup_join(stars_df, updates_df, ["parent"])
        edges_df = joined_df.select(
            "node", coalesce("higher", "parent").alias("parent")
        )


def _find_unconverged_nodes(stars_df: DataFrame) -> DataFrame:
    """Return the nodes that still belong to multiple stars, each with its smallest parent as ``higher``."""
    children_df = stars_df.select(
        col("node").alias("parent"), col("parent").alias("higher")
    )
    memberships_df = children_df.unionByName(
        stars_df.select("parent"), allowMissingColumns=True
    )
    n_stars = count("higher") + F.max(col("higher").isNull().cast("int"))
    counts_df = memberships_df.groupBy("parent").agg(
        F.min("higher").alias("higher"), n_stars.alias("n_stars")
    )
    return counts_df.filter(col("n_stars") > 1).drop("n_stars")


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_links(
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    )


def contract_links(edge_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract a stream of edge arrays of shape (2, n) into stars, preserving connectivity."""
    buffer, n_buffered = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        n_buffered += edges.shape[1]
        if n_buffered >= _LINK_BATCH_SIZE:
            yield _build_stars(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_stars(np.hstack(buffer))


def _build_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes[children], "parent": nodes[parents[children]]}
    )
