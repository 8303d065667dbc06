"""Test passage deduplication with super-k-mer partitioning against a brute-force sliding-window reference."""

import random
import re

import pytest

from blotter.llm.queries import REMOVED_REPEATS_SQL, removed_repeats
from blotter.llm.substrings import drop_repeated_passages, deduplicate_passages
from tests.llm.support import (
    assert_equals_sql,
    sort_by_repr,
    corpus,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_executed_plan, settings, tuples

PASSAGE = generate_text("passage", 55)


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = tokenize(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        results[doc_id, text] = (
            doc_id,
            remaining_words,
            len(words),
            sorted(removed_positions),
        )
    return sort_by_repr(results[row] for row in rows)


def found(docs_df, **options):
    rows = tuples(deduplicate_passages(docs_df, **options))
    assert all(
        row[3] == sum(span["stop"] - span["start"] for span in row[4]) for row in rows
    )
    return sort_by_repr(
        (
            doc_id,
            tokenize(text),
            n_words,
            [pos for span in spans for pos in range(*span.values())],
        )
        for doc_id, text, n_words, _, spans in rows
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_equals_sql(
        removed_repeats(spark, medium_dir), REMOVED_REPEATS_SQL, medium_dir
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, f"{PASSAGE} between {PASSAGE}"),
        (2, PASSAGE.replace(" ", "\t \n")),
        (3, PASSAGE.upper()),
        (4, " ".join(PASSAGE.split()[:19])),
        (5, " ".join(PASSAGE.split()[7:27])),
        (6, "ha " * 500),
        (7, "ho " * 21),
        (8, "tick tock " * 11),
        (None, f"last {PASSAGE}"),
    ]
    assert found(corpus(spark, rows)) == brute_force_dedup(rows, 20)


@pytest.mark.parametrize(
    ("window", "bucket_runs"), [(1, 512), (5, 2), (12, 512), (20, 2)]
)
def test_matches_brute_force_with_split_buckets_and_small_vocabulary(
    spark, no_broadcast, window, bucket_runs
):
    rng = random.Random(window)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, rng.randint(0, 90), 'ab')} {PASSAGE * (doc_id % 3 == 0)} {generate_text(-doc_id, 9)}",
        )
        for doc_id in rng.sample(range(1000), 150)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert found(
            corpus(spark, rows), window=window, bucket_runs=bucket_runs
        ) == brute_force_dedup(rows, window)


def test_preserves_whitespace_and_schema(spark):
    texts = [
        PASSAGE,
        f" Title\n\n{PASSAGE}  More\ttext\n",
        f"Intro\n{PASSAGE}",
        f"{PASSAGE}\nRest",
        PASSAGE,
        None,
        " ",
    ]
    docs_df = corpus(spark, enumerate(texts))
    deduped_df = drop_repeated_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (0, PASSAGE),
        (1, " Title\n\nMore\ttext\n"),
        (2, "Intro"),
        (3, "Rest"),
        (5, None),
        (6, " "),
    ]
    assert sorted(tuples(deduped_df.select("doc_id", "text"))) == expected


def test_texts_are_shuffled_once(spark, small_dir, no_broadcast):
    plan = get_executed_plan(removed_repeats(spark, small_dir))
    assert re.search(r"ReusedExchange \[.*text#", plan)


def test_handles_empty_input(spark):
    assert not found(corpus(spark, []))
