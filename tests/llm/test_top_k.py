"""Test that dual-tree search matches brute-force search while scoring fewer pairs."""

from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col

from blotter.llm import cover_tree
from blotter.llm.cover_tree import build_tree, search_trees
from blotter.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from blotter.llm.top_k import quantize, top_k
from blotter.workspace import create_local_dataframe
from tests.llm.support import assert_equals_sql
from tests.support import tuples


def brute_force_top_k(queries, data, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), neighbor_id)
            for neighbor_id, vector in data
            if neighbor_id != query_id
        ]
        results += [
            (query_id, rank, neighbor_id, -score)
            for rank, (score, neighbor_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def make_vectors_df(spark, rows):
    return create_local_dataframe(
        spark,
        [(*row, "clash") for row in rows],
        "vec_id long, vector array<long>, block string",
    )


def generate_clustered_points(n_points):
    rng = np.random.default_rng(0)
    centers = rng.normal(0, 200, (40, 8))
    return (
        centers[rng.integers(40, size=n_points)] + rng.normal(0, 5, (n_points, 8))
    ).astype(np.int64)


def test_nearest_embeddings_matches_sql(spark, medium_dir):
    assert_equals_sql(
        nearest_embeddings(spark, medium_dir), NEAREST_EMBEDDINGS_SQL, medium_dir
    )


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = build_tree(np.arange(2000), generate_clustered_points(2000), leaf_size=8)
    assert sorted(tree.ids) == list(range(2000))
    for start, size, radius, first_child, n_children in zip(
        tree.start, tree.size, tree.radius, tree.first_child, tree.n_children
    ):
        node_points = tree.points[start : start + size]
        assert np.linalg.norm(
            node_points - node_points[0], axis=1
        ).max() == pytest.approx(radius)
        children = slice(first_child, first_child + n_children)
        assert not n_children or (
            tree.start[first_child],
            tree.size[children].sum(),
        ) == (start, size)
        for left, right in combinations(tree.points[tree.start[children]], 2):
            assert np.linalg.norm(left - right) >= tree.radius[children].max() - 1e-9


@pytest.mark.parametrize("spread", [1, 3, 1000])
@pytest.mark.parametrize("leaf_size", [1, 16])
def test_search_is_exact_with_ties_and_duplicates(spread, leaf_size):
    points = np.random.default_rng(spread).integers(-spread, spread + 1, (400, 3))
    ids = np.arange(400)
    rows = list(enumerate(points.tolist()))
    results = search_trees(
        build_tree(ids[::5], points[::5], leaf_size),
        build_tree(ids, points, leaf_size),
        5,
    )
    expected = [
        (query_id, neighbor_id, score)
        for query_id, _, neighbor_id, score in brute_force_top_k(rows[::5], rows, 5)
    ]
    assert sorted(row for matches in results for row in zip(*matches)) == sorted(
        expected
    )


def test_search_prunes_most_pairs_on_clustered_data():
    ids = np.arange(8000)
    points = generate_clustered_points(8000)
    with patch.object(
        cover_tree, "exact_products", wraps=cover_tree.exact_products
    ) as products_spy:
        list(
            search_trees(
                build_tree(ids[::10], points[::10], 16), build_tree(ids, points, 16), 5
            )
        )
    assert (
        sum(
            len(call.args[0]) * len(call.args[1])
            for call in products_spy.call_args_list
        )
        < 0.1 * 800 * 8000
    )


def test_top_k_with_multiple_blocks_and_skewed_vectors(spark):
    rows = [
        (vec_id, [900] * 8 if vec_id % 3 == 0 else point)
        for vec_id, point in enumerate(generate_clustered_points(600).tolist())
    ]
    result_df = top_k(
        make_vectors_df(spark, rows[::4]),
        make_vectors_df(spark, rows),
        5,
        block_values=1000,
    )
    assert sorted(tuples(result_df)) == brute_force_top_k(rows[::4], rows, 5)


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [2**30 + 1, 3]),
        (2, [2**30 + 1, 4]),
        (3, []),
        (4, [1]),
        (5, [0, 0, 7]),
    ]
    df = make_vectors_df(
        spark,
        [*valid_rows, (4, [1]), (4, [9]), (6, None), (7, [1, None]), (None, [5, 5])],
    )
    assert sorted(tuples(top_k(df, df, 9, block_values=12))) == brute_force_top_k(
        valid_rows, valid_rows, 9
    )


def test_overflowing_scores_are_clamped_to_long_range(spark):
    df = make_vectors_df(spark, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)])])
    assert tuples(top_k(df.filter("vec_id = 1"), df, 2)) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, -(2**63)),
    ]


def test_quantize_rounds_down_and_rejects_non_finite_values(spark):
    embeddings = [[0.999, -0.001], [float("nan")], [float("-inf")], [1.0, None], None]
    df = create_local_dataframe(spark, zip(embeddings), "embedding array<float>")
    assert tuples(df.select(quantize(col("embedding"), 256))) == [
        ([255, -1],),
        *[(None,)] * 4,
    ]


def test_empty_tables(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        tuples(top_k(single_row_df, empty_df, 3))
        == tuples(top_k(empty_df, single_row_df, 3))
        == tuples(top_k(single_row_df, single_row_df, 3))
        == []
    )
