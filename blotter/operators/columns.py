"""Column-level DataFrame transformations."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blotter.schema import normalize_name

MISSING_TEXT = "0"

_EXPRESSIONS_PER_GENERATOR = 8


def with_expressions(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add new columns from SQL expressions."""
    return rows.selectExpr(
        "*", *(f"{expression} AS {name}" for name, expression in expressions.items())
    )


def evaluate_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns from expensive SQL expressions, using single-row generators to avoid re-evaluation.

    Catalyst inlines a projected expression into every filter that references it, and collapses projections
    into methods too large for the JVM to compile. A generator prevents both, while still allowing
    predicate pushdown on other columns.
    """
    for batch in batched(expressions.items(), _EXPRESSIONS_PER_GENERATOR):
        struct_fields = ", ".join(
            f"{expression} AS {name}" for name, expression in batch
        )
        rows = rows.selectExpr("*", f"inline(array(struct({struct_fields})))")
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def normalize_names(rows: DataFrame) -> DataFrame:
    """Lowercase all column names and replace spaces with underscores."""
    return rows.toDF(*map(normalize_name, rows.columns))


def fill_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in ``columns`` with the default for their type: 0, ``'0'`` or false."""
    subset = list(columns)
    return rows.fillna(0, subset).fillna(MISSING_TEXT, subset).fillna(False, subset)


def cast_booleans_to_double(rows: DataFrame) -> DataFrame:
    """Cast every boolean column to double (1.0 or 0.0)."""
    boolean_columns = [
        name for name, data_type in rows.dtypes if data_type == "boolean"
    ]
    return rows.withColumns(
        {name: col(name).cast("double") for name in boolean_columns}
    )
