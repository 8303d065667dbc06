"""Grouped counts, count ranking, and multi-column value counts in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    desc_nulls_first,
    explode,
    get,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from blotter.operators.joins import join_null_safe

_TIE_SALTS = 4096


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count the rows in each group as ``n_incidents``. Null keys form their own group."""
    return df.groupBy(*keys).agg(count("*").alias("n_incidents"))


def roll_up_counts(counts_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``n_incidents`` to the coarser grain given by ``keys``."""
    return counts_df.groupBy(*keys).agg(F.sum("n_incidents").alias("n_incidents"))


def largest_first(counts_df: DataFrame) -> DataFrame:
    """Sort by count descending, then by key, and add ``count_rank``. Tied counts share a rank.

    Only distinct counts are ranked, partitioned into bands by bit length. Each row also contributes to a
    null-count entry sorted first in every lower band, which provides that band's rank offset.
    """
    count_band = length(F.bin("n_incidents"))
    band_window = Window.partitionBy("band").orderBy(desc_nulls_first("n_incidents"))
    ranks_df = (
        counts_df.withColumn("band", explode(sequence(lit(1), count_band)))
        .groupBy(
            "band",
            when(col("band") == count_band, col("n_incidents")).alias("n_incidents"),
        )
        .agg(count("*").alias("n_tied"))
        .select("n_incidents", _count_rank(band_window))
        .filter(col("n_incidents").isNotNull())
    )
    keys = [name for name in counts_df.columns if name != "n_incidents"]
    # Safe to broadcast: counts summing to N have under sqrt(2N) distinct values (1.4 million for a trillion incidents).
    return join_null_safe(counts_df, broadcast(ranks_df), ["n_incidents"]).orderBy(
        "count_rank", *keys
    )


def get_top_n_counts(
    counts_df: DataFrame, group_keys: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows by count per group, including ties, with ``count_rank`` and ``share``.

    Window functions run only over a group's distinct counts, which are few even in large groups. Long-tail rows
    share one count and would skew the join, so it is salted, with each rank replicated only to the salts in use.
    """
    salted_df = counts_df.withColumn(
        "_salt", pmod(F.hash(*counts_df.columns), lit(_TIE_SALTS))
    )
    group_window = Window.partitionBy(*group_keys)
    rank = _count_rank(group_window.orderBy(desc("n_incidents")))
    share = col("n_incidents") / F.sum(col("n_incidents") * col("n_tied")).over(
        group_window
    )
    top_counts_df = (
        salted_df.groupBy(*group_keys, "n_incidents")
        .agg(count("*").alias("n_tied"), collect_set("_salt").alias("_salt"))
        .select(*group_keys, "n_incidents", "_salt", rank, share.alias("share"))
        .filter(col("count_rank") <= n)
        .withColumn("_salt", explode("_salt"))
    )
    return join_null_safe(
        salted_df, top_counts_df, [*group_keys, "n_incidents", "_salt"]
    ).drop("_salt")


def _count_rank(descending_window: WindowSpec) -> Column:
    return (
        (F.sum("n_tied").over(descending_window) - col("n_tied") + 1)
        .cast("int")
        .alias("count_rank")
    )


def weighted_mode(value_col: str, count_col: str = "n_incidents") -> Column:
    """Aggregate pre-counted values to the most frequent non-null value. Ties go to the smallest value."""
    return F.min(
        when(col(value_col).isNotNull(), struct(-col(count_col), col(value_col)))
    )[value_col]


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the values of several columns in one scan, returning ``column_name``, ``category``, ``by`` and ``n_rows``.

    ``category`` is the value as a string, or null. Values are grouped in their native type, so only
    distinct values are cast to string.
    """
    dtypes = dict(df.dtypes)
    value_cols_by_type = {
        data_type: f"_{data_type}"
        for data_type in sorted({dtypes[name] for name in columns})
    }
    stack_args = []
    for index, name in enumerate(columns):
        stack_args.append(str(index))
        stack_args.extend(
            name if dtypes[name] == data_type else f"CAST(NULL AS {data_type})"
            for data_type in value_cols_by_type
        )
    unpivot_expr = f"stack({len(columns)}, {', '.join(stack_args)}) AS (_index, {', '.join(value_cols_by_type.values())})"
    return (
        df.selectExpr(*by, unpivot_expr)
        .groupBy("_index", *value_cols_by_type.values(), *by)
        .agg(count("*").alias("n_rows"))
        .select(
            get(lit(list(columns)), "_index").alias("column_name"),
            coalesce(
                *(
                    col(value_col).cast("string")
                    for value_col in value_cols_by_type.values()
                )
            ).alias("category"),
            *by,
            "n_rows",
        )
    )


def totals_per_column(figures: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum all metrics by ``column_name``. Each of ``columns`` gets a row, zero-filled if absent from ``figures``."""
    names_df = figures.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns)))
    )
    metric_cols = [name for name in figures.columns if name != "column_name"]
    return (
        figures.unionByName(names_df.toDF("column_name"), allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in metric_cols))
    )
