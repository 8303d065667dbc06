"""Tests for distributed operators, including code paths used only for large or skewed data."""

import math
import re
from collections import Counter

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import desc, spark_partition_id

from blotter.learning.classifiers import repartition_by_content
from blotter.learning.features import with_features
from blotter.operators import sampling
from blotter.operators.columns import (
    fill_nulls,
    cast_booleans_to_double,
    normalize_names,
)
from blotter.operators.counting import get_top_n_counts
from blotter.operators.dictionaries import Dictionaries
from blotter.operators.joins import BROADCAST_SETTING, lookup_join
from blotter.operators.numbering import with_row_index
from blotter.operators.sampling import exact_sample, sample_per_group
from blotter.plans.preparation.shaping import sample_exact, train_test_split
from blotter.workspace import create_local_dataframe
from tests.brute_force import is_about_one_fifth
from tests.support import (
    collect_dicts,
    get_executed_plan,
    settings,
    read_table_rows,
    tuples,
    write_tables,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    return spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS key"
    )


def make_squares_df(spark):
    return spark.range(900).selectExpr("id AS key", "id * id AS square")


def assert_squares_found(rows):
    assert sorted(row["id"] for row in rows) == list(range(9000))
    assert all(
        row["square"] == (row["key"] ** 2 if row["key"] in range(900) else None)
        for row in rows
    )


def test_lookup_join_broadcasts_small_table(spark, skewed):
    joined_df = lookup_join(skewed, make_squares_df(spark), ["key"])
    assert "hashpartitioning" not in get_executed_plan(joined_df)
    assert_squares_found(collect_dicts(joined_df))


def test_lookup_join_distributes_hot_and_null_keys_across_partitions(
    spark, skewed, no_broadcast
):
    with settings(spark, NO_COALESCE_SETTINGS | {"spark.sql.shuffle.partitions": "32"}):
        rows = collect_dicts(
            lookup_join(skewed, make_squares_df(spark), ["key"]).withColumn(
                "task", spark_partition_id()
            )
        )
    assert_squares_found(rows)
    assert max(Counter(row["task"] for row in rows).values()) < len(rows) / 8


def test_row_index_has_no_gaps_across_partitions(spark):
    with settings(spark, NO_COALESCE_SETTINGS):
        indexed_df = with_row_index(
            spark.range(0, 7000, 7).repartition(5), [desc("id")]
        )
    assert sorted(tuples(indexed_df)) == list(enumerate(range(6993, -1, -7)))


def test_row_index_within_groups_that_span_partitions(spark):
    df = spark.range(1000).selectExpr("greatest(id div 100, 6) AS part", "id")
    with settings(spark, NO_COALESCE_SETTINGS):
        indexed_rows = collect_dicts(with_row_index(df, ["id"], within=["part"]))
    assert len(indexed_rows) == 1000
    assert all(
        row["row_index"] == (row["id"] if row["part"] == 6 else row["id"] % 100)
        for row in indexed_rows
    )


@pytest.mark.parametrize("n", [0, 1, 777, 20_000, 20_001])
def test_exact_sample_size(spark, n):
    assert exact_sample(spark.range(20_000), ["id"], n).count() == min(n, 20_000)


def test_exact_sample_is_independent_of_partitioning_and_search_depth(
    spark, monkeypatch
):
    df = spark.range(50_000).selectExpr("string(id % 7) AS file", "id")
    expected = sorted(tuples(exact_sample(df, ["file", "id"], 1234)))
    monkeypatch.setattr(sampling, "MAX_RANKED_ROWS", 1)
    assert (
        sorted(tuples(exact_sample(df.repartition(3), ["file", "id"], 1234)))
        == expected
    )
    assert sorted(tuples(exact_sample(df, ["file", "id"], 1234, seed=1))) != expected


def test_sample_per_group_applies_group_limit_before_shuffle(spark):
    sample_df = sample_per_group(
        spark.range(1003).selectExpr("id div 1000 AS part", "id"), ["part"], ["id"], 5
    )
    assert Counter(row["part"] for row in collect_dicts(sample_df)) == {0: 5, 1: 3}
    assert "row_number(), 5, Partial" in get_executed_plan(sample_df)


def test_sample_exact_returns_uniform_five_percent_sample(spark, medium_dir):
    incidents = {
        row["incident_id"]: row for row in read_table_rows(medium_dir, "incidents")
    }
    sample = sorted(
        collect_dicts(sample_exact(spark, medium_dir)),
        key=lambda row: row["incident_id"],
    )
    assert [row.pop("row_index") for row in sample] == list(
        range(math.ceil(len(incidents) / 20))
    )
    assert all(row.items() <= incidents[row["incident_id"]].items() for row in sample)
    for key_fn in (
        lambda row: row["primary_type"],
        lambda row: row["beat"],
        lambda row: row["incident_id"] // 999,
    ):
        sample_counts = Counter(map(key_fn, sample))
        for key, size in Counter(map(key_fn, incidents.values())).items():
            assert abs(sample_counts[key] - size / 20) <= 5 * math.sqrt(size / 20) + 5


def test_split_holds_out_one_fifth_and_depends_only_on_incident_id(
    spark, medium_dir, tmp_path
):
    split_rows = collect_dicts(train_test_split(spark, medium_dir))
    for key_fn in (
        lambda row: 0,
        lambda row: row["primary_type"],
        lambda row: row["incident_id"] % 5,
    ):
        test_counts = Counter(key_fn(row) for row in split_rows if row["is_test"])
        assert all(
            is_about_one_fifth(test_counts[key], size)
            for key, size in Counter(map(key_fn, split_rows)).items()
        )

    subset_dir = write_tables(
        tmp_path, incidents=read_table_rows(medium_dir, "incidents")[::-50]
    )
    is_test_by_id = {row["incident_id"]: row["is_test"] for row in split_rows}
    assert all(
        row["is_test"] == is_test_by_id[row["incident_id"]]
        for row in collect_dicts(train_test_split(spark, subset_dir))
    )


@pytest.fixture
def categories(spark):
    return spark.range(600).selectExpr(
        "id", "int(id * id % 23) AS ward", "concat('p', id * id % 101) AS place"
    )


def assert_codes_equal_string_indexer(df):
    dictionaries = Dictionaries.build(df, ["ward", "place"], by_frequency=True)
    for column in ("ward", "place"):
        indexed_df = (
            StringIndexer(inputCol=column, outputCol="index").fit(df).transform(df)
        )
        rows = collect_dicts(
            dictionaries.decode(
                dictionaries.encode(indexed_df, column, "code"), column, "code", "text"
            )
        )
        assert len(rows) == 600
        assert all(
            row["code"] == row["index"] and row["text"] == str(row[column])
            for row in rows
        )


def test_frequency_codes_match_string_indexer(categories):
    assert_codes_equal_string_indexer(categories)


def test_frequency_codes_match_string_indexer_without_broadcast(
    spark, categories, no_broadcast
):
    with settings(spark, NO_COALESCE_SETTINGS):
        assert_codes_equal_string_indexer(categories)


def test_dictionaries_share_one_broadcast_budget(spark):
    df = spark.range(100).selectExpr("id AS a", "id + 100 AS b", "id % 2 AS c")
    with settings(
        spark, {BROADCAST_SETTING: "8000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        plan = get_executed_plan(
            with_features(df, Dictionaries.build(df, df.columns), df.columns)
        )
    assert re.findall(r"SortMergeJoin \[(\w)#", plan) == ["b"]


def test_top_n_counts_distributes_long_tail_of_one_group_across_partitions(
    spark, no_broadcast
):
    counts_df = spark.range(6000).selectExpr(
        "0 AS beat", "id AS block", "IF(id = 0, 5L, 1L) AS n_incidents"
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        rows = collect_dicts(
            get_top_n_counts(counts_df, ["beat"], 2).withColumn(
                "task", spark_partition_id()
            )
        )
    assert Counter(row["count_rank"] for row in rows) == {1: 1, 2: 5999}
    assert max(Counter(row["task"] for row in rows).values()) < len(rows) / 4


def test_repartition_by_content_is_deterministic_and_distributes_duplicates(spark):
    df = spark.range(30_000).selectExpr(
        "array(double(IF(id % 3 = 0, 0, id))) AS features", "1 AS label"
    )
    partitioned_dfs = (
        repartition_by_content(input_df, 8).withColumn("task", spark_partition_id())
        for input_df in (df, df.repartition(3))
    )
    first_rows, second_rows = map(tuples, partitioned_dfs)
    assert first_rows == second_rows
    assert sorted(row[:2] for row in first_rows) == sorted(tuples(df))
    assert (
        len(
            {
                partition_id
                for features, _, partition_id in first_rows
                if features == [0]
            }
        )
        > 3
    )


def test_normalizes_names_fills_nulls_and_casts_booleans(spark):
    df = create_local_dataframe(
        spark,
        [(None,) * 5],
        "`A b` int, `X Y` double, Text string, flag boolean, kept string",
    )
    clean_df = cast_booleans_to_double(
        fill_nulls(normalize_names(df), ["a_b", "x_y", "text", "flag"])
    )
    assert collect_dicts(clean_df) == [
        {"a_b": 0, "x_y": 0.0, "text": "0", "flag": 0.0, "kept": None}
    ]
    assert dict(clean_df.dtypes)["flag"] == "double"
