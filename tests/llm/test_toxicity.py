"""Test the network's gradients and its detection of toxic passages at any position in unseen text."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm.gru import ForwardPass, init_weights
from blotter.llm.queries import toxicity_scores
from blotter.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from blotter.llm.toxicity_network import WINDOW_WORDS, Passages
from blotter.workspace import create_local_dataframe
from tests.llm.support import corpus, make_edge_case_rows, generate_text
from tests.support import collect_dicts, read_table_rows, tuples

# Synthetic insults that share a stem.
INSULTS = ["zworkish", "zworkling", "zworker"]


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def network(spark):
    def make_text(doc_id):
        return f"{generate_text(doc_id, doc_id % 70)} {INSULTS[doc_id % 3] * (doc_id % 4 == 0)} {generate_text(-doc_id, doc_id % 50)}"

    docs_df = corpus(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(600)),
            *make_edge_case_rows(),
        ],
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    labels += [
        (0, 1),
        (1, 1),
        (900, 1),
        (901, 0),
        (905, 0),
        (906, 0),
        (907, None),
        (None, 1),
    ]
    return train_toxicity(
        docs_df,
        make_labels_df(spark, labels),
        TrainingConfig(max_clean=400, max_toxic=120),
    )


def find_docs_with_toxic_words(data_dir, labels):
    """Return the IDs of documents containing a word associated with toxicity. Text corruption leaves some toxic documents without one."""
    words_by_doc = {
        row["doc_id"]: set(re.findall(r"\w+", row["text"].lower()))
        for row in read_table_rows(data_dir, "documents")
    }
    clean_counts, toxic_counts = (
        Counter(
            word for key in labels if labels[key] == label for word in words_by_doc[key]
        )
        for label in (0, 1)
    )
    toxic_words = {
        word
        for word, count in toxic_counts.items()
        if count >= 5 and count > 3 * clean_counts[word]
    }
    return {doc_id for doc_id in words_by_doc if words_by_doc[doc_id] & toxic_words}


def test_held_out_accuracy(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_dir, "labels")
    }
    rows = [
        row
        for row in collect_dicts(toxicity_scores(spark, large_dir))
        if row["held_out"] and row["doc_id"] in labels
    ]
    correct_by_doc = {
        row["doc_id"]: row["predicted"] == labels[row["doc_id"]] for row in rows
    }
    assert np.mean(list(correct_by_doc.values())) > 0.98
    assert (
        np.mean(
            [
                is_correct
                for doc_id, is_correct in correct_by_doc.items()
                if not labels[doc_id]
            ]
        )
        > 0.99
    )
    detectable_ids = (
        find_docs_with_toxic_words(large_dir, labels) & correct_by_doc.keys()
    )
    assert (
        np.mean([correct_by_doc[doc_id] for doc_id in detectable_ids if labels[doc_id]])
        > 0.95
    )


def test_detects_single_insult_at_any_position_and_with_unseen_spelling(spark, network):
    texts = [
        f"{generate_text(1, offset)} zworker {generate_text(2, 9000 - offset)}"
        for offset in (0, 31, 32, 4444, 9000)
    ]
    results = collect_dicts(
        score_toxicity(
            corpus(spark, enumerate([*texts, f"{generate_text(3, 50)} ZWORKFACE!"])),
            network,
        )
    )
    assert all(row["score"] > 0.5 and "zwork" in row["passage"] for row in results)


def test_edge_case_rows(spark, network):
    results = tuples(score_toxicity(corpus(spark, make_edge_case_rows()), network))
    assert [row[0] for row in results] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert [row[1:] for row in results[:3]] == [(0.0, 0, None)] * 3
    assert all(0 <= row[1] < 0.5 for row in results)


def test_empty_tables(spark, network):
    assert not tuples(score_toxicity(corpus(spark, []), network))
    assert train_toxicity(corpus(spark, []), make_labels_df(spark, [])) is None
    assert (
        train_toxicity(corpus(spark, [(1, "fine")]), make_labels_df(spark, [(1, 0)]))
        is None
    )
    assert tuples(score_toxicity(corpus(spark, [(1, "fine")]), None)) == [
        (1, 0.0, 1, None)
    ]


def test_windows_overlap_and_cover_every_word():
    sizes = [0, 1, 32, 33, 56, 57, 500]
    passages = Passages(
        pa.array([generate_text(size, size) for size in sizes] + ["x" * 65])
    )
    covered_positions = set().union(
        *map(range, passages.starts, passages.starts + passages.lengths)
    )
    assert covered_positions == set(range(sum(sizes) + 3))
    assert np.diff(passages.starts[passages.texts == 6]).max() < WINDOW_WORDS


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, array.shape)
        for name, array in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    sequence_mask = np.arange(5)[:, None] < [5, 1, 3, 5]
    gradients, d_inputs = ForwardPass(
        weights, inputs, sequence_mask, for_training=True
    ).gradients(d_logits)
    for array, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(array.shape):
            baseline = ForwardPass(weights, inputs, sequence_mask).logits @ d_logits
            array[index] += 1e-7
            numerical_gradient = (
                ForwardPass(weights, inputs, sequence_mask).logits @ d_logits - baseline
            ) / 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)
