"""Test benchmark decontamination and the positional index against a brute-force scan."""

import random
import re
from itertools import combinations

import pytest

from blotter.llm.decontamination import detect_contamination, drop_contaminated
from blotter.llm.positional_index import PositionalIndex
from blotter.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from blotter.workspace import create_local_dataframe
from tests.llm.support import (
    assert_equals_sql,
    sort_by_repr,
    corpus,
    make_edge_case_rows,
    generate_text,
)
from tests.support import tuples

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"


def items(spark, rows):
    return create_local_dataframe(
        spark,
        [(*row, "clash") for row in rows],
        "item_id long, text string, words string",
    )


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def find_contamination(text, benchmark):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark:
        item_words = tokenize(item_text)
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids - {None})


def test_query_matches_reference_sql(spark, medium_dir):
    assert_equals_sql(
        benchmark_overlap(spark, medium_dir), BENCHMARK_OVERLAP_SQL, medium_dir
    )


def test_handles_edge_cases_in_corpus_and_benchmark_without_broadcast(
    spark, no_broadcast
):
    benchmark = [
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (2, "Él"),
        (3, None),
        (4, "?!"),
        (5, "ba ba"),
    ]
    benchmark.append((None, generate_text(907, 12)))
    rows = [
        *make_edge_case_rows(),
        (1, f"Before: {BENCHMARK_ITEM.upper().replace(' ', '_')}, after"),
        (2, " ".join(BENCHMARK_ITEM.split()[:9])),
        (3, "ba ba ba él"),
        (4, generate_text(4, 5000) + " " + " ".join(BENCHMARK_ITEM.split()[2:])),
    ]
    actual = tuples(
        detect_contamination(corpus(spark, rows), items(spark, benchmark)).drop(
            "near_item_ids"
        )
    )
    assert sort_by_repr(actual) == sort_by_repr(
        (doc_id, *find_contamination(text, benchmark)) for doc_id, text in rows
    )


def test_inserted_words_produce_only_near_matches(spark):
    rows = [
        (gap, BENCHMARK_ITEM.replace("six", "six" + " filler" * gap))
        for gap in range(4)
    ]
    actual = tuples(
        detect_contamination(
            corpus(spark, rows), items(spark, [(7, BENCHMARK_ITEM)])
        ).drop("n_words")
    )
    assert sorted(actual) == [
        (0, 12, [7], []),
        (1, 0, [], [7]),
        (2, 0, [], [7]),
        (3, 0, [], []),
    ]


@pytest.mark.parametrize("slop", [0, 2])
def test_saved_index_finds_phrases_of_high_frequency_terms(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts = [rng.choices("abcd", [6, 3, 2, 1], k=12) for _ in range(40)]
    phrases = [rng.choices("abcd", k=rng.randint(1, 5)) for _ in range(25)]
    PositionalIndex.build(
        corpus(spark, enumerate(map(" ".join, texts))), path=str(tmp_path / "index")
    )
    phrases_df = create_local_dataframe(
        spark, enumerate(phrases), "phrase long, terms array<string>"
    )
    matches_df = PositionalIndex.load(spark, str(tmp_path / "index")).search(
        phrases_df, slop
    )
    actual = set(tuples(matches_df.select("phrase", "doc", "first", "last", "n_gaps")))
    all_matches = {
        (
            phrase_id,
            doc_id,
            positions[0],
            positions[-1],
            positions[-1] - positions[0] + 1 - len(phrase),
        )
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, text in enumerate(texts)
        for positions in combinations(range(len(text)), len(phrase))
        if positions[-1] - positions[0] < len(phrase) + slop
        and [text[pos] for pos in positions] == phrase
    }
    assert {match for match in all_matches if match[4] == 0} <= actual <= all_matches
    assert {match[:2] for match in actual} == {match[:2] for match in all_matches}


def test_drops_only_contaminated_rows(spark):
    docs_df = corpus(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, "clean"),
            (2, None),
            (None, BENCHMARK_ITEM),
            (3, BENCHMARK_ITEM.replace("six", "six and")),
        ],
    )
    clean_df = drop_contaminated(docs_df, items(spark, [(0, BENCHMARK_ITEM)]))
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted(tuples(clean_df.select("doc_id", "n_chars"))) == [
        (1, 5),
        (2, None),
        (3, len(BENCHMARK_ITEM) + 4),
    ]


def test_handles_empty_inputs(spark):
    assert not tuples(
        detect_contamination(corpus(spark, []), items(spark, [(0, BENCHMARK_ITEM)]))
    )
    assert tuples(
        detect_contamination(corpus(spark, [(1, BENCHMARK_ITEM)]), items(spark, []))
    ) == [(1, 12, 0, [], [])]
