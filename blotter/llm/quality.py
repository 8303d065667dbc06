"""A semi-supervised quality classifier, co-trained from a small labelled set.

Both feature views of every document are materialized once, and one logistic regression per view is trained on a
bounded sample of the labels. In each round, both models score all unlabelled documents, and a sample of each model's
confident predictions is added to the other's training set as pseudo-labels. Finally, the models are calibrated on
out-of-fold predictions for the ground-truth labels, and combined.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    greatest,
    inline,
    lit,
    pmod,
    struct,
)

from blotter.llm.arrays import binary_array, flatten_bytes, slice_batches
from blotter.llm.corpus import (
    DOC_KEY,
    clean_binary_labels,
    key_columns,
    map_texts,
    anti_join_keys,
)
from blotter.llm.logistic import LinearModel, calibrate, fit_logistic, sigmoid
from blotter.llm.page_views import (
    TAG_BUCKETS,
    extract_content_features,
    build_metadata_features,
    compute_page_stats,
)
from blotter.operators.sampling import exact_sample
from blotter.workspace import materialize

VIEWS = ("content", "metadata")
_RIDGE_PENALTIES = (50.0, 0.5)
_FOLDS = 3
_BOTH_VIEWS = -1


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. Each view is trained on at most ``max_labelled + rounds * per_round`` rows."""

    tags: Sequence[str] = ("source", "lang")
    max_labelled: int = 8000
    rounds: int = 3
    per_round: int = 1500
    confidence: float = 0.9


class _Examples(NamedTuple):
    """Training data for both views. ``pupil`` is the view trained on a row, or ``_BOTH_VIEWS`` for ground truth."""

    content: np.ndarray
    metadata: np.ndarray
    label: np.ndarray
    pupil: np.ndarray


class _Model(NamedTuple):
    """Calibrated models for the log-odds of good quality: one per view, and one that combines their outputs."""

    views: list[LinearModel]
    combined: LinearModel


def score_quality(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Train on ``labels(doc_id, quality)`` and score every row of ``docs(doc_id, text, <tags>)``.

    Returns ``doc_id``, the probabilities of good quality ``content_score``, ``metadata_score`` and ``score``, and
    ``keep`` (``score`` is at least 0.5). Null, empty and blank texts score 0; long texts are not truncated. A null
    tag is treated as its own category. Null and conflicting labels are ignored. If either class has fewer than
    three labelled texts, all texts that contain words score 0.5. Rows are scored independently, so ids may be null
    or duplicated. Other columns are ignored.
    """
    return _co_train_and_score(docs, labels, settings).drop(*DOC_KEY)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` flags as ``keep``, preserving all columns.

    If a row is rejected, all rows with the same id and text are dropped.
    """
    rejected = (
        _co_train_and_score(docs, labels, settings)
        .filter(~col("keep"))
        .select(*DOC_KEY)
    )
    return anti_join_keys(docs, materialize(rejected, "low-quality"))


def _co_train_and_score(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingConfig
) -> DataFrame:
    views = _materialize_views(docs, settings.tags)
    non_empty = views.filter("has_words")
    labelled = non_empty.select("doc_id", *DOC_KEY).join(
        clean_binary_labels(labels, "quality"), "doc_id"
    )
    labelled = materialize(
        labelled.select(*DOC_KEY, "label", lit(_BOTH_VIEWS).alias("pupil")).distinct(),
        "quality-labels",
    )
    train_set = _sample_views(non_empty, labelled, settings.max_labelled, seed=0)
    if np.bincount(train_set["label"].to_numpy(), minlength=2).min() < _FOLDS:
        return _scores(views, None)

    model = _fit(_build_examples(train_set))
    for round_num in range(1, settings.rounds + 1):
        unlabelled = _scores(non_empty, model).join(labelled, DOC_KEY, "left_anti")
        pseudo_labels = materialize(
            _select_pseudo_labels(unlabelled, settings.confidence), "pseudo-labels"
        )
        train_set = pa.concat_tables(
            [
                train_set,
                _sample_views(
                    non_empty, pseudo_labels, settings.per_round, round_num
                ).cast(train_set.schema),
            ]
        )
        model = _fit(_build_examples(train_set))
    return _scores(views, model)


def _materialize_views(docs: DataFrame, tags: Sequence[str]) -> DataFrame:
    buckets = (
        pmod(F.hash(lit(name), col(name).cast("string")), lit(TAG_BUCKETS))
        for name in tags
    )
    hashed_tags = array(*buckets).cast("array<int>").alias("tags")
    texts = docs.select(col("doc_id").cast("long"), *key_columns(), hashed_tags, "text")
    schema = "doc_id long, doc long, variant int, tags array<int>, has_words boolean, content binary, measures binary"
    return materialize(map_texts(texts, _extract_views, schema), "page-views")


def _extract_views(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        content = extract_content_features(batch["text"])
        page_stats = compute_page_stats(batch["text"])
        views = batch.drop_columns("text").append_column(
            "has_words", pa.array(content.any(axis=1))
        )
        for name, matrix in (("content", content), ("measures", page_stats)):
            offsets = np.arange(len(batch) + 1) * matrix[0].nbytes
            views = views.append_column(name, binary_array(matrix.ravel(), offsets))
        yield views


def _build_view_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    content = flatten_bytes(batch["content"])[0].reshape(len(batch), -1)
    page_stats = (
        flatten_bytes(batch["measures"])[0].view(np.float32).reshape(len(batch), -1)
    )
    return content, build_metadata_features(
        page_stats, batch["tags"].flatten().to_numpy().reshape(len(batch), -1)
    )


def _sample_views(views: DataFrame, labels: DataFrame, n: int, seed: int) -> pa.Table:
    """Sample up to ``n`` rows of ``labels`` and collect their features, in an order independent of partitioning."""
    key_cols = [*DOC_KEY, "pupil", "label"]
    sampled_keys = exact_sample(labels, key_cols, n, seed).select(*key_cols)
    min_row = F.min(struct("tags", "content", "measures")).alias("row")
    sampled_views = (
        views.join(broadcast(sampled_keys), DOC_KEY).groupBy(*key_cols).agg(min_row)
    )
    return (
        sampled_views.select(*key_cols, "row.*")
        .toArrow()
        .sort_by([(name, "ascending") for name in key_cols])
    )


def _build_examples(train_set: pa.Table) -> _Examples:
    (batch,) = train_set.combine_chunks().to_batches()
    return _Examples(
        *_build_view_features(batch),
        batch["label"].to_numpy(),
        batch["pupil"].to_numpy(),
    )


def _fit(examples: _Examples) -> _Model:
    """Fit each view once per fold of the ground truth, average the models, and calibrate on the held-out folds."""
    labelled_idx = np.flatnonzero(examples.pupil == _BOTH_VIEWS)
    labelled_idx = labelled_idx[np.argsort(examples.label[labelled_idx], kind="stable")]
    labels = examples.label[labelled_idx]
    folds = np.arange(len(labelled_idx)) % _FOLDS
    view_models = []
    log_odds = np.zeros((len(labelled_idx), len(VIEWS)))
    for view_idx, (features, penalty) in enumerate(
        zip((examples.content, examples.metadata), _RIDGE_PENALTIES)
    ):
        fold_models, margins = [], np.zeros(len(labelled_idx))
        for fold in range(_FOLDS):
            train_idx = np.concatenate(
                [
                    labelled_idx[folds != fold],
                    np.flatnonzero(examples.pupil == view_idx),
                ]
            )
            fold_models.append(
                fit_logistic(features[train_idx], examples.label[train_idx], penalty)
            )
            margins[folds == fold] = fold_models[-1](
                features[labelled_idx[folds == fold]]
            )
        calibrator = calibrate(LinearModel(np.ones(1), 0.0), margins, labels)
        weights, bias = (np.mean(params, axis=0) for params in zip(*fold_models))
        view_models.append(
            LinearModel(calibrator.weights * weights, calibrator(np.array([bias])))
        )
        log_odds[:, view_idx] = calibrator(margins[:, None])
    mean_model = LinearModel(np.full(len(VIEWS), 1 / len(VIEWS)), 0.0)
    return _Model(view_models, calibrate(mean_model, mean_model(log_odds), labels))


def _select_pseudo_labels(scores: DataFrame, min_confidence: float) -> DataFrame:
    """Return each view's confident predictions as pseudo-labels, with ``pupil`` set to the other view."""
    predictions = (
        struct(col(f"{view}_score").alias("chance"), lit(1 - view_idx).alias("pupil"))
        for view_idx, view in enumerate(VIEWS)
    )
    prob = col("chance")
    confident = scores.select(*DOC_KEY, inline(array(*predictions))).filter(
        greatest(prob, 1 - prob) >= min_confidence
    )
    return confident.select(
        *DOC_KEY, (prob > 0.5).cast("int").alias("label"), "pupil"
    ).distinct()


def _scores(views: DataFrame, model: _Model | None) -> DataFrame:
    schema = "doc_id long, doc long, variant int, content_score double, metadata_score double, score double"
    return views.mapInArrow(partial(_score_batches, model), schema).withColumn(
        "keep", col("score") >= 0.5
    )


def _score_batches(
    model: _Model | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "content"):
        log_odds = np.zeros((len(batch), len(VIEWS) + 1))
        if model:
            log_odds[:, :-1] = np.column_stack(
                [
                    view_model(features)
                    for view_model, features in zip(
                        model.views, _build_view_features(batch)
                    )
                ]
            )
            log_odds[:, -1] = model.combined(log_odds[:, :-1])
        probs = sigmoid(log_odds.T) * batch["has_words"].to_numpy(zero_copy_only=False)
        names = ["doc_id", *DOC_KEY, *(f"{view}_score" for view in VIEWS), "score"]
        yield pa.record_batch(
            [*batch.select(names[:3]).columns, *map(np.ascontiguousarray, probs)], names
        )
