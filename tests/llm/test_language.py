"""Test code lengths against a byte-level PPM reference, and language identification on held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm.language import identify_languages, train_language_model
from blotter.llm.queries import predicted_languages
from blotter.workspace import create_local_dataframe
from tests.llm.support import (
    VOCABULARY,
    sort_by_repr,
    corpus,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_dicts, read_table_rows, tuples

# Training data for two synthetic languages.
OTHER_WORDS = ["zwör", "xyst", "quox", "wyz", "öx"]
TRAINING_ROWS = [
    ("ba", generate_text(1, 300)),
    ("ba", generate_text(2, 50)),
    ("zw", generate_text(3, 200, OTHER_WORDS)),
    ("zw", ""),
]


def train_model(spark, rows=TRAINING_ROWS, **options):
    docs_df = create_local_dataframe(
        spark, [*rows, (None, "no language"), ("xx", None)], "lang string, text string"
    )
    return train_language_model(docs_df, **options)


def ppm_bits(training_texts, text, order):
    context_counts = defaultdict(Counter)
    for padded in (b"\xff" * order + sample.encode() for sample in training_texts):
        for pos in range(order, len(padded)):
            for depth in range(order + 1):
                context_counts[padded[pos - depth : pos]][padded[pos]] += 1
    padded = b"\xff" * order + text.encode()
    bits = 0.0
    for pos in range(order, len(padded)):
        excluded = set()
        for depth in range(order, -1, -1):
            if counts := context_counts[padded[pos - depth : pos]]:
                total = sum(
                    count for byte, count in counts.items() if byte not in excluded
                ) + len(counts)
                bits -= math.log2(counts.get(padded[pos], len(counts)) / total)
                if padded[pos] in counts:
                    break
                excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    rows = collect_dicts(predicted_languages(spark, medium_dir))
    assert len(rows) == len(true_labels)
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(spark, order):
    texts = [generate_text(9, 30), "", "q", "zwör bade \x00 Ünseen \U0001f600", ""]
    expected = [
        [
            ppm_bits(
                [text for lang, text in TRAINING_ROWS if lang == target], sample, order
            )
            for target in ("ba", "zw")
        ]
        for sample in texts
    ]
    assert train_model(spark, order=order).code_lengths(
        pa.array(texts)
    ) == pytest.approx(np.array(expected))


def test_shards_respect_max_cells_and_probabilities_sum_to_one(spark):
    model = train_model(spark, max_cells=800)
    assert (
        max(model.shard(shard_id).bits.size for shard_id in range(len(model.shards)))
        <= 800
    )
    lengths = model.code_lengths(
        pa.array([b"bade", *(b"bade" + bytes([byte]) for byte in range(256))])
    )
    assert np.exp2(lengths[0] - lengths[1:]).sum(axis=0) == pytest.approx([1, 1])


def test_sharding_preserves_results_for_similar_imbalanced_languages(spark):
    # Synthetic languages: the rare one uses a small subset of the dominant one's vocabulary.
    rare_words = VOCABULARY[200::150]
    training_rows = [
        ("hot", generate_text(1, 20_000)),
        ("rare", generate_text(2, 60, rare_words)),
    ]
    texts = [
        generate_text(3, 40),
        generate_text(4, 40, rare_words),
        generate_text(5, 40, rare_words) + " Ünseen",
    ]
    expected = np.array(
        [[ppm_bits([sample], text, 3) for _, sample in training_rows] for text in texts]
    )
    for model in (
        train_model(spark, training_rows),
        train_model(spark, training_rows, max_cells=800),
    ):
        actual = sorted(
            tuples(identify_languages(corpus(spark, list(enumerate(texts))), model))
        )
        assert [row[1] for row in actual] == ["hot", "rare", "rare"]
        bits = [row[3] * len(text.encode()) for row, text in zip(actual, texts)]
        assert bits == pytest.approx(expected.min(axis=1), rel=1e-12)
        assert model.code_lengths(pa.array(texts)) == pytest.approx(expected, rel=1e-12)


def test_sharding_preserves_results_for_edge_cases_and_ties(spark):
    training_rows = [("b", generate_text(1, 40)), ("a", generate_text(1, 40))]
    docs_df = corpus(spark, make_edge_case_rows())
    unsharded = train_model(spark, training_rows)
    sharded = train_model(spark, training_rows, max_cells=512)
    expected, actual = (
        sort_by_repr(tuples(identify_languages(docs_df, model)))
        for model in (unsharded, sharded)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])
    assert {row[1:3] for row in actual} == {("a", 0.5), ("und", 0.0)}
    assert len(unsharded.shards) == 1 < len(sharded.shards)


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "123 ?!"),
        (2, generate_text(5, 300) + " " + generate_text(6, 3000, OTHER_WORDS)),
    ]
    actual = tuples(identify_languages(corpus(spark, rows), train_model(spark)))
    assert [row[0] for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row[1] for row in actual if row[0] != 903] == ["und"] * 3 + ["ba", "zw"] + [
        "ba"
    ] * 5 + ["und", "und", "zw"]
    assert all(
        score == 0 if language == "und" else 0.5 <= score <= 1
        for _, language, score, _ in actual
    )


def test_breaks_ties_alphabetically(spark):
    model = train_model(spark, [("b", "same"), ("a", "same")])
    assert tuples(identify_languages(corpus(spark, [(1, "same")]), model))[0][1:3] == (
        "a",
        0.5,
    )


def test_handles_empty_inputs(spark):
    model = train_model(spark, [])
    assert tuples(identify_languages(corpus(spark, [(1, "text")]), model)) == [
        (1, "und", 0.0, None)
    ]
    assert not tuples(identify_languages(corpus(spark, []), model))
