"""Tests that results are unchanged after executor loss or with broadcast joins disabled."""

from unittest.mock import patch

import pytest

from blotter.catalog import jobs
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    simulate_executor_loss,
)

JOBS = jobs()


@pytest.mark.parametrize(
    "name", ["clean_export", "sample_exact", "kmeans_clusters", "district_silhouettes"]
)
def test_results_are_unchanged_by_executor_loss_after_each_collect(
    spark, small_dir, name
):
    expected = collect_dicts(JOBS[name](spark, small_dir))
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect

    def collect_with_executor_loss(df):
        rows = original_collect(df)
        simulate_executor_loss(spark)
        return rows

    with patch.object(dataframe_cls, "collect", collect_with_executor_loss):
        result_df = JOBS[name](spark, small_dir)
    simulate_executor_loss(spark)
    assert_same_rows(collect_dicts(result_df), expected)


@pytest.mark.parametrize(
    "name",
    [
        "check_offense_codes",
        "dictionary_encode",
        "merge_feed",
        "top_blocks_per_beat",
        "stream_classify_feed",
    ],
)
def test_job_matches_sql_with_shuffle_joins(spark, odd_dir, no_broadcast, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), name, odd_dir)
