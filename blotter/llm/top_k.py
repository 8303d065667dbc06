"""Exact top-k maximum inner product search, using cover trees over both the queries and the data.

Queries and data are hash-partitioned by id into blocks of bounded size, so duplicate vectors do not cause skew.
Each block is indexed once. Every pair of a query tree and a data tree is then searched independently, and Spark
merges the per-pair results into a global top k.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from blotter.llm.arrays import flatten_lists, list_array, parent_indices, concat_ranges
from blotter.llm.cover_tree import CoverTree, build_tree, search_trees
from blotter.workspace import materialize

BLOCK_VALUES = 2**20
_ROW_VALUES = 8
_TREE_SCHEMA = ", ".join(
    f"{name} array<{'double' if name in ('radius', 'top_norm') else 'long'}>"
    for name in CoverTree._fields
)


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x). Return null for a null vector or a null, NaN or infinite component."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return when(
        is_finite, transform(vector, lambda value: floor(value.cast("double") * scale))
    )


def top_k(
    queries: DataFrame, data: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return up to ``k`` matches per query, by highest inner product, as ``(query_id, rank, vec_id, score)``.

    Both inputs have ``vec_id`` and an integer ``vector``, and a query never matches its own id. Ties are broken by
    ascending ``vec_id``. Scores are exact, but are clamped to the range of a long. Rows with a null id, vector or
    component are skipped, duplicate ids keep only their lexicographically smallest vector, and shorter vectors are
    zero-padded. Other columns are ignored. Each block holds about ``block_values`` components.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_trees, n_query_blocks = _index_blocks(queries, block_values)
    data_trees, n_data_blocks = _index_blocks(data, block_values)

    def group_by_block_pair(
        trees: DataFrame, block_col: str, other_block_col: str, n_other_blocks: int
    ) -> GroupedData:
        replicated = trees.withColumn(
            other_block_col, explode(sequence(lit(0), lit(n_other_blocks - 1)))
        )
        return replicated.withColumnRenamed("block", block_col).groupBy(
            "query_block", "data_block"
        )

    candidates = (
        group_by_block_pair(query_trees, "query_block", "data_block", n_data_blocks)
        .cogroup(
            group_by_block_pair(data_trees, "data_block", "query_block", n_query_blocks)
        )
        .applyInArrow(
            lambda left, right: _search_block_pair(left, right, k),
            "query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _index_blocks(vectors: DataFrame, block_values: int) -> tuple[DataFrame, int]:
    """Return a materialized DataFrame with one cover tree row per block, and the number of blocks."""
    valid_vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).filter(
        col("vec_id").isNotNull() & forall("vector", lambda value: value.isNotNull())
    )
    n_blocks = ceil(
        (valid_vectors.agg(F.sum(size("vector") + _ROW_VALUES)).first()[0] or 1)
        / block_values
    )
    deduplicated = valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = deduplicated.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
    ).groupBy("block")
    return (
        materialize(
            blocks.applyInArrow(_build_tree_row, f"block int, {_TREE_SCHEMA}"),
            "cover-trees",
        ),
        n_blocks,
    )


def _build_tree_row(block: pa.Table) -> pa.Table:
    block = block.sort_by("vec_id")
    values, lengths = flatten_lists(block["vector"].combine_chunks())
    points = np.zeros((len(block), lengths.max()), np.int64)
    points[parent_indices(lengths), concat_ranges(0, lengths)] = values.to_numpy()
    tree = build_tree(block["vec_id"].to_numpy(), points)
    arrays = {
        name: list_array(array.ravel(), [array.size])
        for name, array in tree._asdict().items()
    }
    return pa.table({"block": block["block"][:1]} | arrays)


def _deserialize_tree(row: pa.Table) -> CoverTree:
    tree = CoverTree(*(row[name][0].values.to_numpy() for name in CoverTree._fields))
    return tree._replace(points=tree.points.reshape(len(tree.ids), -1))


def _pad_tree(tree: CoverTree, n_dims: int) -> CoverTree:
    return tree._replace(
        points=np.pad(tree.points, [(0, 0), (0, n_dims - tree.points.shape[1])])
    )


def _search_block_pair(query_row: pa.Table, data_row: pa.Table, k: int) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if len(query_row) and len(data_row):
        trees = [_deserialize_tree(query_row), _deserialize_tree(data_row)]
        n_dims = max(tree.points.shape[1] for tree in trees)
        matches.extend(search_trees(*(_pad_tree(tree, n_dims) for tree in trees), k))
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )
