"""Toxicity scoring with a bidirectional GRU and attention pooling over sliding windows of each text.

A text's score is the maximum over its windows. Labels are document-level, so training alternates between two steps:
Spark selects each document's highest-scoring window under the current network, and NumPy fits the network to them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    greatest,
    lit,
    log,
    lower,
    make_valid_utf8,
    rtrim,
    xxhash64,
)

from blotter.functions.draws import SEED
from blotter.llm.arrays import parent_indices, find_run_starts, slice_batches
from blotter.llm.corpus import DOC_KEY, clean_binary_labels, key_columns, map_texts
from blotter.llm.logistic import sigmoid
from blotter.llm.toxicity_network import Passages, ToxicityNetwork
from blotter.operators.sampling import exact_sample
from blotter.workspace import materialize

_PRIOR_COUNT = 4
_MIN_COUNT = 2
_EVIDENCE_SCALE = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_clean`` and ``max_toxic`` cap the distinct texts sampled per class."""

    max_clean: int = 12_000
    max_toxic: int = 4_000
    vocabulary_size: int = 50_000
    rounds: int = 3
    steps_per_round: int = 120
    seed: int = SEED


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityNetwork | None:
    """Train on ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``. Return None if a class has no text with words.

    Null and conflicting labels are ignored. The trained network is independent of input partitioning.
    """
    sample_df = _sample_training_data(
        docs, clean_binary_labels(labels, "toxic"), config
    )
    network = ToxicityNetwork(
        *_vocabulary(sample_df, config.vocabulary_size), config.seed
    )
    for _ in range(config.rounds):
        top_windows = (
            _score_most_toxic_windows(sample_df, network)
            .dropna()
            .select("label", "passage")
            .toArrow()
            .sort_by("passage")
        )
        clean, toxic = (
            top_windows["passage"]
            .filter(pc.equal(top_windows["label"], label))
            .combine_chunks()
            for label in (0, 1)
        )
        if not (len(clean) and len(toxic)):
            return None
        network.train(clean, toxic, config.steps_per_round)
    return network


def score_toxicity(docs: DataFrame, network: ToxicityNetwork | None) -> DataFrame:
    """Return a ``score`` in [0, 1], ``n_windows`` and the most toxic ``passage`` per row of ``docs(doc_id, text)``.

    Ties go to the first window. Null texts and texts without words get a score of 0 and a null passage, as do
    all texts when ``network`` is None. Long texts are not truncated. Rows are scored independently, so ids may be
    null or duplicated. Other columns are ignored.
    """
    scored_df = _score_most_toxic_windows(
        docs.select(col("doc_id").cast("long"), lower("text").alias("text")), network
    )
    return scored_df.withColumn(
        "passage", rtrim(make_valid_utf8(col("passage").cast("string")))
    )


def _score_most_toxic_windows(
    texts_df: DataFrame, network: ToxicityNetwork | None
) -> DataFrame:
    """Replace ``text`` with ``n_windows`` and the ``score`` and ``passage`` of its highest-scoring window."""
    schema = f"{texts_df.drop('text').schema.toDDL()}, score double, n_windows long, passage binary"
    return map_texts(texts_df, partial(_score_batches, network), schema)


def _score_batches(
    network: ToxicityNetwork | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        passages = Passages(batch["text"])
        scores = np.zeros(len(batch))
        passage_texts = pa.nulls(len(batch), pa.binary())
        if network:
            logits = network.logits(passages)
            has_words = passages.n_windows > 0
            top_windows = passages.highest(logits)
            scores[has_words] = sigmoid(logits[top_windows])
            passage_texts = pc.replace_with_mask(
                passage_texts, has_words, passages.wording(top_windows)
            )
        passthrough = batch.drop_columns("text")
        names = [*passthrough.column_names, "score", "n_windows", "passage"]
        yield pa.record_batch(
            [*passthrough.columns, scores, passages.n_windows, passage_texts], names
        )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Deduplicate texts, sample each class uniformly, and materialize the ``label`` and lowercased ``text``."""
    keyed_df = docs.select("doc_id", *key_columns(), "text").dropna()
    labeled_df = keyed_df.select(
        "doc_id", *DOC_KEY, xxhash64("text").alias("digest")
    ).join(labels, "doc_id")
    deduped_df = (
        labeled_df.groupBy("digest", "variant", "label")
        .agg(F.min("doc").alias("doc"))
        .drop("digest")
    )
    deduped_df = materialize(deduped_df, "toxicity-labels")
    clean_df, toxic_df = (
        exact_sample(
            deduped_df.filter(col("label") == label), DOC_KEY, max_rows, config.seed
        )
        for label, max_rows in enumerate((config.max_clean, config.max_toxic))
    )
    texts_df = keyed_df.join(broadcast(clean_df.union(toxic_df)), DOC_KEY).select(
        "label", lower("text").alias("text")
    )
    return materialize(texts_df.distinct(), "toxicity-sample")


def _vocabulary(sample_df: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and evidence of the top ``size`` words and n-grams, ranked by evidence and frequency.

    Evidence is a feature's toxic-to-clean log-count ratio, adjusted for class size and clipped at zero.
    Additive smoothing keeps it near zero for rare features.
    """
    counts_df = map_texts(
        sample_df, _count_features, "feature long, clean double, toxic double"
    )
    counts_df = counts_df.groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    counts_df = materialize(
        counts_df.filter(col("clean") + col("toxic") >= _MIN_COUNT), "toxicity-counts"
    )
    total_clean, total_toxic = (
        total or 1 for total in counts_df.agg(F.sum("clean"), F.sum("toxic")).first()
    )

    def compute_evidence(held_out_clean: int, held_out_toxic: int) -> Column:
        toxic = (
            greatest(col("toxic") - held_out_toxic, lit(0)) * total_clean / total_toxic
        )
        clean = greatest(col("clean") - held_out_clean, lit(0))
        prior = _PRIOR_COUNT * total_clean / total_toxic
        return _EVIDENCE_SCALE * greatest(
            log((toxic + prior) / (clean + prior)), lit(0)
        )

    feature_score = compute_evidence(1, 0) + log(col("clean") + col("toxic")) / 25
    top_df = counts_df.orderBy(feature_score.desc(), "feature").limit(size)
    table = top_df.select(
        "feature",
        array(
            compute_evidence(1, 0), compute_evidence(0, 1), compute_evidence(0, 0)
        ).alias("evidence"),
    ).toArrow()
    return (
        table["feature"].to_numpy(),
        table["evidence"].combine_chunks().flatten().to_numpy().reshape(-1, 3).T,
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each word's document frequency per class. An n-gram's count is summed over the words containing it."""
    for batch in slice_batches(batches, "text"):
        passages = Passages(batch["text"])
        packed_pairs = np.sort(
            parent_indices(passages.n_words) << 32 | passages.numbers
        )
        text_ids, word_ids = np.divmod(
            packed_pairs[find_run_starts(packed_pairs)], 2**32
        )
        is_toxic, columns = batch["label"].to_numpy()[text_ids] == 1, {}
        for name, class_word_ids in (
            ("clean", word_ids[~is_toxic]),
            ("toxic", word_ids[is_toxic]),
        ):
            counts = np.bincount(
                class_word_ids, minlength=len(passages.n_grams)
            ).astype(float)
            columns[name] = np.concatenate(
                [counts, np.repeat(counts, passages.n_grams)]
            )
        features = pa.table(
            {"feature": np.concatenate([passages.word_hashes, passages.gram_hashes])}
            | columns
        )
        sums = features.group_by("feature", use_threads=False).aggregate(
            [(name, "sum") for name in columns]
        )
        yield from sums.select(["feature", "clean_sum", "toxic_sum"]).rename_columns(
            features.column_names
        ).to_batches()
