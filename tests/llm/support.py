"""Helpers for building small test corpora. All texts are synthetic."""

import random
from itertools import product

import duckdb
import pyarrow as pa

from blotter.workspace import create_local_dataframe
from tests.support import assert_same_rows

SYLLABLES = ["ba", "de", "fi", "go", "ku", "la", "me", "ni", "po", "ru", "sa", "té"]
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "doc",
    "variant",
    "row",
    "fingerprint",
    "position",
    "term",
    "start",
    "score",
    "label",
    "n_words",
    "_found",
]


def generate_text(seed, n_words, vocabulary=VOCABULARY):
    return " ".join(random.Random(str(seed)).choices(vocabulary, k=n_words))


def corpus(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs, adding columns that collide with internal names."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, "
    schema += ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
    records = [
        (doc_id, text, None, "web", text and len(text) or None, *CONFLICTING_COLUMNS)
        for doc_id, text in rows
    ]
    return create_local_dataframe(spark, records, schema)


def make_edge_case_rows():
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a reused ID and null IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "Él ÉL\u00a0él \x00 \U0001f600 İ"),
        (904, generate_text(904, 120_000)),
        (905, "x" * 200_000),
        (906, generate_text(906, 60)),
        (906, generate_text(906, 60)),
        (907, generate_text(907, 60)),
        (907, generate_text(908, 60)),
        (None, generate_text(909, 60)),
        (None, None),
    ]


def sort_by_repr(rows):
    return sorted(rows, key=repr)


def assert_equals_sql(result_df, query, data_dir):
    """Assert that the DataFrame has the same types and rows as the DuckDB query, ignoring extra trailing columns."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(query))
    actual = result_df.toArrow().select(range(expected.num_columns))
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
