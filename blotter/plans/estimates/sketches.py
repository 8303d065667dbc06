"""Approximate aggregations using mergeable sketches: a single scan, with shuffle size independent of row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    theta_sketch_estimate,
    theta_union_agg,
)

from blotter.operators.counting import totals_per_column
from blotter.operators.prepare import dated, points, filter_reportable
from blotter.sources.tables import read_incidents
from blotter.workspace import create_local_dataframe

CATEGORY_COLUMNS = (
    "case_number",
    "date_text",
    "block",
    "iucr",
    "primary_type",
    "description",
    "location_description",
    "beat",
    "district",
    "ward",
    "community_area",
    "fbi_code",
)
PERCENTILES = (1, 25, 50, 75, 99)

# 2**14 entries give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# With this many values per level, the quantile rank error is at most about 0.07%.
_QUANTILE_SKETCH_SIZE = 4_096
# Merge sketches in groups first so that no single task has to merge one from every input split.
_MERGE_GROUPS = 256


def _hash_expr(column: str) -> str:
    """Return a SQL expression that hashes non-null values, since sketches would otherwise skip empty strings."""
    return f"IF({column} IS NULL, NULL, xxhash64({column}))"


def approx_level_counts(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Estimate the cardinality of each categorical column, to size dictionaries before building them.

    Theta sketches keep the lowest hashes, so an estimate depends only on the set of values.
    """
    sketches_sql = ", ".join(
        f"struct('{name}' AS column_name, count({name}) AS n_filled, "
        f"theta_sketch_agg({_hash_expr(name)}, {_SKETCH_BITS}) AS sketch)"
        for name in columns
    )
    return (
        read_incidents(spark, data_dir)
        .select(*columns)
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(expr(f"array({sketches_sql})").alias("sketches"))
        .select(inline("sketches"))
        .groupBy("column_name")
        .agg(
            F.sum("n_filled").alias("n_filled"),
            theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS)).alias(
                "approx_levels"
            ),
        )
        .transform(totals_per_column, columns)
    )


def approx_blocks_by_type_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly and cumulative number of distinct blocks for each offense type."""
    yearly_sketches = (
        dated(read_incidents(spark, data_dir).filter(col("block").isNotNull()))
        .select(
            "primary_type", "incident_year", expr(_hash_expr("block")).alias("block")
        )
        .groupBy("primary_type", "incident_year", spark_partition_id() % _MERGE_GROUPS)
        .agg(
            count("*").alias("n_incidents"),
            hll_sketch_agg("block", _SKETCH_BITS).alias("blocks"),
        )
        .groupBy("primary_type", "incident_year")
        .agg(
            F.sum("n_incidents").alias("n_incidents"),
            hll_union_agg("blocks").alias("blocks"),
        )
    )
    cumulative_sketch = hll_union_agg("blocks").over(
        Window.partitionBy("primary_type").orderBy("incident_year")
    )
    estimates = {
        "approx_blocks": hll_sketch_estimate("blocks"),
        "approx_blocks_to_date": hll_sketch_estimate(cumulative_sketch),
    }
    return yearly_sketches.withColumns(estimates).drop("blocks")


def approx_coordinate_quantiles(
    spark: SparkSession, data_dir: str, *, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate x and y percentiles for each district, giving its median point and its extent excluding outliers."""
    probabilities = lit([percentile / 100 for percentile in percentiles])
    sketches = (
        kll_sketch_agg_double(axis, _QUANTILE_SKETCH_SIZE).alias(axis) for axis in "xy"
    )
    merged_sketches = {
        axis: kll_merge_agg_double(axis, _QUANTILE_SKETCH_SIZE) for axis in "xy"
    }
    return (
        points(read_incidents(spark, data_dir))
        .select("district", "x", "y")
        .groupBy("district", spark_partition_id() % _MERGE_GROUPS)
        .agg(count("*").alias("n_points"), *sketches)
        .groupBy("district")
        .agg(
            F.sum("n_points").alias("n_points"),
            *(
                kll_sketch_get_quantile_double(
                    merged_sketches[axis], probabilities
                ).alias(axis)
                for axis in "xy"
            ),
        )
        .withColumn("pct", lit(list(percentiles)))
        .select("district", "n_points", inline(arrays_zip("pct", "x", "y")))
        .select("district", "pct", "n_points", "x", "y")
    )


def approx_busiest_blocks(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Return the heavy-hitter blocks that account for at least ``1 / one_in`` of incidents, with estimated counts.

    Counts are never underestimated, and are overestimated by less than half the threshold. There are
    therefore no false negatives, and no block below half the threshold is reported.
    """
    max_items_tracked = 10 * one_in
    blocks = (
        filter_reportable(read_incidents(spark, data_dir))
        .select("block")
        .filter("block IS NOT NULL")
    )
    # Spark cannot combine zero sketches, so add a null block to keep the input non-empty.
    return (
        blocks.union(create_local_dataframe(spark, [(None,)], "block string"))
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            count("block").alias("n_total"),
            expr(f"approx_top_k_accumulate(block, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "sum(n_total) AS n_total",
            f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * one_in})) AS (block, approx_incidents)",
            "n_total",
        )
        .filter(f"block IS NOT NULL AND approx_incidents * {one_in} >= n_total")
    )
