"""Assign consecutive row indices without moving a whole table or group into a single partition.

Rows are split into ordered runs of bounded size. A row's index is its position within its run plus an offset that
depends only on the sizes of the preceding runs. Positions are either materialized or derived deterministically from
row values, so they stay consistent with the offsets across task retries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from blotter.operators.joins import lookup_join
from blotter.workspace import create_local_dataframe, materialize, pin

MAX_LOCAL_RUNS = 1_000_000


def with_row_index(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "row_index",
    within: Sequence[str] = (),
) -> DataFrame:
    """Sort by ``order_by``, which must have no ties, and prepend a zero-based row index.

    If ``within`` is given, the index restarts for each group. The ``within`` columns must not contain nulls.
    """
    position_exprs = {
        "_run": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    materialized_df = materialize(
        rows.orderBy(*within, *order_by).withColumns(position_exprs), "runs"
    )
    runs_df = _summarize_runs(materialized_df, [*within, "_run"])
    if within:
        offset = (
            F.sum("size").over(Window.partitionBy(*within).orderBy("_run"))
            - col("size")
            - col("start")
        )
        offsets_df = materialize(
            runs_df.select(*within, "_run", offset.alias("_offset")), "offsets"
        )
        joined_df = lookup_join(materialized_df, offsets_df, [*within, "_run"])
    else:
        joined_df = materialized_df.join(_compute_partition_offsets(runs_df), "_run")
    return joined_df.select(
        (col("_position") + col("_offset")).alias(output_col), *rows.columns
    )


def with_row_index_by_run(
    materialized_df: DataFrame, run_keys: Sequence[str], output_col: str = "row_index"
) -> DataFrame:
    """Prepend a zero-based index ordered by ``run_keys``, then ``_position`` (consecutive per run), without a shuffle."""
    return _apply_run_offsets(
        materialized_df,
        _summarize_runs(materialized_df, run_keys),
        run_keys,
        output_col,
    )


def with_row_index_by_bucket(
    rows: DataFrame, bucket: Sequence[str], order_by: str, output_col: str = "row_index"
) -> DataFrame:
    """Prepend a zero-based index ordered by ``bucket``, then ``order_by``. Buckets must be of bounded size."""
    sizes_df = rows.groupBy(*bucket).agg(
        count("*").alias("size"), lit(1).alias("start")
    )
    position = row_number().over(Window.partitionBy(*bucket).orderBy(order_by))
    return _apply_run_offsets(
        rows.withColumn("_position", position), sizes_df, bucket, output_col
    )


def _summarize_runs(rows: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*run_keys).agg(
        count("*").alias("size"), F.min("_position").alias("start")
    )


def _compute_partition_offsets(runs_df: DataFrame) -> DataFrame:
    """Compute the ``_offset`` of each ``_run`` on the driver. Collecting is safe, as there is one run per partition."""
    sorted_runs = sorted(runs_df.collect())
    ends = accumulate(size for _, size, _ in sorted_runs)
    offsets = [
        (run_id, end - size - start)
        for (run_id, size, start), end in zip(sorted_runs, ends)
    ]
    return broadcast(
        create_local_dataframe(
            runs_df.sparkSession, offsets, "_run int, _offset bigint"
        )
    )


def _apply_run_offsets(
    rows: DataFrame, runs_df: DataFrame, run_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Index rows using a prefix sum of run sizes, computed in one task for few runs and per sorted partition otherwise."""
    pinned_runs = pin(runs_df, MAX_LOCAL_RUNS)
    if pinned_runs.local is None:
        partitioned_df = materialize(
            pinned_runs.table.orderBy(*run_keys).withColumn(
                "_run", spark_partition_id()
            ),
            "run-sizes",
        )
        partitioned_df = partitioned_df.join(
            _compute_partition_offsets(
                partitioned_df.groupBy("_run").agg(F.sum("size"), lit(0))
            ),
            "_run",
        )
    else:
        partitioned_df = pinned_runs.table.coalesce(1).withColumns(
            {"_run": spark_partition_id(), "_offset": lit(0)}
        )
    end = col("_offset") + F.sum("size").over(
        Window.partitionBy("_run").orderBy(*run_keys)
    )
    offsets_df = partitioned_df.select(
        *run_keys, (end - col("size") - col("start")).alias("_offset")
    )
    joined_df = lookup_join(rows, offsets_df, run_keys, n_bytes=pinned_runs.n_bytes)
    return joined_df.select(
        (col("_position") + col("_offset")).alias(output_col),
        *rows.drop("_position").columns,
    )
