"""Test SimHash fingerprints and connected components against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from blotter.llm.components import LINK_SCHEMA, connected_components
from blotter.llm.queries import simhash_components
from blotter.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicates
from blotter.workspace import create_local_dataframe
from tests.llm.support import sort_by_repr, corpus, make_edge_case_rows, generate_text
from tests.support import executed_plans, settings, read_table_rows, tuples

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_reachable_nodes(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def group_by_hamming_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return find_reachable_nodes(
        fingerprints,
        (
            (left, right)
            for left, right in pairs
            if ((left ^ right) % 2**64).bit_count() <= max_distance
        ),
    )


def expected_components(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    components = group_by_hamming_distance(set(fingerprints), 4)
    doc_hashes = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            simhash,
            min(
                (
                    other_id
                    for other_id, value in doc_hashes
                    if value in components[simhash]
                ),
                default=None,
            ),
        )
        for (doc_id, _), simhash in zip(rows, fingerprints)
    ]


def make_near_duplicates():
    words = generate_text(1, 400).split()
    return [
        (10 + i, " ".join([*words[: 9 * i], "Edit", *words[9 * i + 1 :]]))
        for i in range(40)
    ]


def test_query_matches_brute_force(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(medium_dir, "documents")
    ]
    expected = [
        (doc_id, f"{simhash:016x}", component)
        for doc_id, simhash, component in expected_components(rows)
    ]
    assert sorted(tuples(simhash_components(spark, medium_dir))) == sorted(expected)


def test_handles_edge_cases_and_near_duplicates_without_broadcast(spark, no_broadcast):
    rows = [
        *make_edge_case_rows(),
        *make_near_duplicates(),
        (1, "Two  WORDS"),
        (2, "two\nwords"),
        (None, "two words"),
    ]
    actual = [
        (doc_id, simhash % 2**64, component)
        for doc_id, simhash, component in tuples(near_duplicates(corpus(spark, rows)))
    ]
    assert sort_by_repr(actual) == sort_by_repr(expected_components(rows))


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(0, 8), (1, 8), (4, 8192), (4, 3), (7, 8)]
)
def test_fingerprint_links_preserve_connectivity_across_tile_sizes(
    spark, distance, tile_size
):
    rng = random.Random(distance)
    fingerprints = {0, -1}
    for _ in range(30):
        center = rng.getrandbits(64)
        for _ in range(12):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, distance + 1))
            )
            fingerprints.add((center ^ flip_mask) - 2**63)
    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    edges = tuples(fingerprint_links(fingerprints_df, distance, tile_size))
    assert find_reachable_nodes(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_dense_cluster_does_not_generate_all_pairs(spark):
    fingerprints = [1 << low | 1 << high for low, high in combinations(range(50), 2)]
    edges = tuples(
        fingerprint_links(
            create_local_dataframe(spark, zip(fingerprints), "fingerprint long")
        )
    )
    assert len(find_reachable_nodes(fingerprints, edges)[3]) == len(fingerprints)
    assert len(edges) < 8 * len(fingerprints)


def test_connected_components_handles_long_chains_and_large_stars_across_partitions(
    spark,
):
    chain = random.Random(0).sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300)),
        (7000, 7000),
    ]
    with settings(spark, NO_COALESCE_SETTINGS):
        actual = tuples(
            connected_components(create_local_dataframe(spark, edges, LINK_SCHEMA))
        )
    assert sorted(actual) == [(node, 0) for node in [*range(1, 300), 500]] + [
        (node, 1000) for node in range(1001, 1200)
    ]


def test_keeps_one_row_per_component(spark):
    text = generate_text(5, 50)
    docs_df = corpus(
        spark,
        [
            *make_edge_case_rows(),
            (3, text.upper().replace("É", "é")),
            (4, text),
            (None, text),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sort_by_repr(row[0] for row in tuples(deduped_df)) == [
        3,
        900,
        903,
        904,
        905,
        906,
        907,
        907,
        None,
    ]


def get_variant_join_strategies(spark, operator):
    """Return the join strategies used for the variants when the auto-broadcast threshold is at its maximum."""
    docs_df = corpus(spark, make_near_duplicates()[:5])
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(2**63 - 1)}
    ), executed_plans(spark) as plans:
        operator(docs_df)
    return set(re.findall(r"(\w+Join) \[signature", "".join(plans)))


def test_drop_near_duplicates_does_not_broadcast_variants(spark):
    assert get_variant_join_strategies(spark, drop_near_duplicates) == {"SortMergeJoin"}


def test_near_duplicates_does_not_broadcast_variants(spark):
    assert get_variant_join_strategies(spark, near_duplicates) == {"SortMergeJoin"}


def test_star_edges_and_components_are_not_broadcast(spark):
    chain_df = create_local_dataframe(
        spark, [(node, node + 1) for node in range(4)], LINK_SCHEMA
    )
    broadcast_settings = NO_COALESCE_SETTINGS | {
        "spark.sql.autoBroadcastJoinThreshold": str(2**63 - 1)
    }
    with settings(spark, broadcast_settings), executed_plans(spark) as plans:
        near_duplicates(corpus(spark, make_near_duplicates()[:5])).collect()
        connected_components(chain_df)
    # The first FileScan below each BroadcastExchange identifies the broadcast table.
    broadcast_tables = re.findall(
        r"BroadcastExchange.*?FileScan.*?/blotter-(\w+)", "".join(plans), re.DOTALL
    )
    assert set(broadcast_tables) == {"crowded", "hot"}


def test_handles_empty_input(spark):
    assert not tuples(near_duplicates(corpus(spark, [])))
