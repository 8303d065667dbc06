"""Test that co-training classifies held-out documents and that each view learns from the other's pseudo-labels."""

import numpy as np
import pytest

from blotter.llm.logistic import LinearModel, calibrate, fit_logistic, sigmoid
from blotter.llm.quality import CoTrainingConfig, drop_low_quality, score_quality
from blotter.llm.queries import quality_scores
from blotter.workspace import create_local_dataframe
from tests.llm.support import sort_by_repr, corpus, make_edge_case_rows, generate_text
from tests.support import collect_dicts, read_table_rows, tuples

ONE_ROUND = CoTrainingConfig(rounds=1)


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


def generate_corrupted_text(seed):
    """Generate deliberately low-quality text, in uppercase and with excessive punctuation."""
    return generate_text(seed, 60).upper().replace(" ", "!!! ")


def make_mixed_quality_rows():
    return [
        (
            doc_id,
            (
                generate_text(doc_id, 60)
                if doc_id % 2
                else generate_corrupted_text(doc_id)
            ),
        )
        for doc_id in range(120)
    ]


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    rows = [
        row
        for row in collect_dicts(quality_scores(spark, medium_dir))
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["keep"] == label
                    for row in rows
                    if true_labels[row["doc_id"]] == label
                ]
            )
            > 0.9
        )


def test_content_view_learns_unlabeled_vocabulary_from_metadata_view(spark):
    vocabularies = [
        ["ab", "cd", "ef"],
        ["gh", "ij", "kl"],
        ["mn", "op", "qr"],
        ["st", "uv", "wx"],
    ]
    rows = [
        (
            doc_id,
            generate_text(doc_id, 80, vocabularies[doc_id % 4]),
            f"site-{doc_id % 2}",
        )
        for doc_id in range(400)
    ]
    docs_df = create_local_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )
    labels_df = make_labels_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200) if doc_id % 4 < 2]
    )

    def compute_mae(rounds):
        scores = collect_dicts(
            score_quality(
                docs_df, labels_df, CoTrainingConfig(tags=["source"], rounds=rounds)
            )
        )
        return np.mean(
            [
                abs(row["content_score"] - row["doc_id"] % 2)
                for row in scores
                if row["doc_id"] % 4 >= 2
            ]
        )

    assert compute_mae(rounds=0) > 0.3
    assert compute_mae(rounds=2) < 0.1


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = corpus(
        spark,
        [
            *make_mixed_quality_rows(),
            *make_edge_case_rows(),
            (None, generate_corrupted_text(1)),
        ],
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)]
    labels += [(1, 1), (2, 1), (61, None), (None, 0), (5000, 1), (900, 1)]
    scores = tuples(
        score_quality(docs_df, make_labels_df(spark, labels), ONE_ROUND).select(
            "doc_id", "score"
        )
    )
    assert sort_by_repr(doc_id for doc_id, _ in scores) == sort_by_repr(
        row[0] for row in tuples(docs_df)
    )
    assert [score for doc_id, score in scores if doc_id in (900, 901, 902)] == [0, 0, 0]

    filtered_df = drop_low_quality(
        docs_df.repartition(5), make_labels_df(spark, labels), ONE_ROUND
    )
    assert filtered_df.dtypes == docs_df.dtypes
    retained_ids = sort_by_repr(row[0] for row in tuples(filtered_df))
    assert retained_ids == sort_by_repr(
        doc_id for doc_id, score in scores if score >= 0.5
    )
    non_outlier_ids = [
        doc_id for doc_id in retained_ids if doc_id not in (903, 904, 905)
    ]
    assert non_outlier_ids == sort_by_repr(
        [*range(1, 120, 2), 906, 906, 907, 907, None]
    )


def test_keeps_non_empty_documents_when_labels_have_one_class(spark):
    scores_df = score_quality(
        corpus(spark, [(1, "text"), (2, None)]), make_labels_df(spark, [(1, 0)])
    )
    assert sorted(tuples(scores_df.select("doc_id", "score", "keep"))) == [
        (1, 0.5, True),
        (2, 0.0, False),
    ]


def test_handles_empty_input(spark):
    assert not tuples(score_quality(corpus(spark, []), make_labels_df(spark, [])))


def test_solver_and_calibration_recover_known_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(1, 2, (20_000, 2))
    labels = (rng.random(len(features)) < sigmoid(features @ [1, -0.5] + 0.3)).astype(
        int
    )
    overconfident = LinearModel(np.array([5, -2.5]), 4.0)
    for model in (
        fit_logistic(features, labels, 0.01),
        calibrate(overconfident, overconfident(features), labels),
    ):
        assert [*model.weights, model.bias] == pytest.approx([1, -0.5, 0.3], abs=0.06)
