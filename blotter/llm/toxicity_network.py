"""The toxicity network: word and character inputs, overlapping windows, and the training step."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from blotter.llm.arrays import (
    NOT_ALPHANUMERIC,
    SpanHasher,
    TokenizedTexts,
    binary_array,
    extract_byte_spans,
    factorize,
    flatten_bytes,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from blotter.llm.gru import Adam, ForwardPass, init_weights
from blotter.llm.logistic import sigmoid

WINDOW_WORDS = 32
STRIDE_WORDS = 24
MAX_WORD_BYTES = 32
NGRAM_BYTES = (3, 4, 5)
EMBEDDING_SIZE = 4
HIDDEN_SIZE = 8
_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.5


class Passages:
    """Texts as ``numbers`` of their distinct words, cut into overlapping windows that cover every word.

    A word of over ``MAX_WORD_BYTES`` counts as several. Each distinct word has one of the ``word_hashes`` and
    ``n_grams`` of the ``gram_hashes``, for its character n-grams. Window i has ``lengths[i]`` words from
    ``starts[i]`` on, and belongs to text ``texts[i]``.
    """

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        n_parts = (np.diff(words.offsets) + MAX_WORD_BYTES - 2) // MAX_WORD_BYTES
        part_starts = np.repeat(
            words.offsets[:-1], n_parts
        ) + MAX_WORD_BYTES * concat_ranges(0, n_parts)
        self._data = words.data
        self._offsets = np.append(part_starts, len(words.data))
        self.numbers, distinct = factorize(binary_array(self._data, self._offsets))
        self._hash(distinct)

        bounds = counts_to_offsets(n_parts)[np.append(words.firsts, len(words))]
        self.n_words = np.diff(bounds)
        overhang = np.maximum(self.n_words - WINDOW_WORDS, 0)
        self.n_windows = (self.n_words > 0) + (
            overhang + STRIDE_WORDS - 1
        ) // STRIDE_WORDS
        self.texts = parent_indices(self.n_windows)
        self.starts = bounds[self.texts] + np.minimum(
            STRIDE_WORDS * concat_ranges(0, self.n_windows), overhang[self.texts]
        )
        self.lengths = np.minimum(self.n_words, WINDOW_WORDS)[self.texts]

    def _hash(self, distinct: pa.Array) -> None:
        data, offsets = flatten_bytes(distinct, before=b" ")
        hasher, sizes = SpanHasher(data), np.diff(offsets)
        self.word_hashes = ~hasher(offsets[:-1], offsets[1:])
        counts = np.maximum(sizes[:, None] - NGRAM_BYTES + 1, 0)
        starts = concat_ranges(
            np.repeat(offsets[:-1], len(NGRAM_BYTES)), counts.ravel()
        )
        self.gram_hashes = hasher(
            starts, starts + np.repeat(np.tile(NGRAM_BYTES, len(sizes)), counts.ravel())
        )
        self.n_grams = counts.sum(axis=1)

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Some windows at a time: the numbers of their words, shaped (steps, windows), and which steps are real."""
        steps = np.arange(WINDOW_WORDS)[:, None]
        for first in range(0, len(self.starts), _INFERENCE_BATCH_SIZE):
            some = slice(first, first + _INFERENCE_BATCH_SIZE)
            yield self.numbers.take(
                self.starts[some] + steps, mode="clip"
            ), steps < self.lengths[some]

    def highest(self, scores: np.ndarray) -> np.ndarray:
        """For each text that has words, the window with the highest of ``scores``; the first on ties."""
        return np.lexsort([-scores, self.texts])[
            counts_to_offsets(self.n_windows)[:-1][self.n_windows > 0]
        ]

    def wording(self, windows: np.ndarray) -> pa.Array:
        """The words of some windows, as byte strings."""
        starts = self.starts[windows]
        return extract_byte_spans(
            self._data,
            self._offsets[starts],
            self._offsets[starts + self.lengths[windows]],
        )


class ToxicityNetwork:
    """Scores windows of words. A word enters as its own vector and as the pooled vectors of its character n-grams.

    The vocabulary is given by ``hashes``; anything else has the vector zero. A vector is a learned embedding and
    one fixed value, the feature's ``evidence`` of toxicity from counts. The three rows of ``evidence`` apply to
    clean training texts, toxic training texts and new texts: a training text must not see its own count.
    """

    def __init__(self, hashes: np.ndarray, evidence: np.ndarray, seed: int):
        self._random = np.random.default_rng(seed)
        self._vocabulary = pd.Index(hashes)
        self._evidence = np.pad(evidence, [(0, 0), (0, 1)]).astype(np.float32)
        self._embeddings = np.zeros((EMBEDDING_SIZE, len(hashes) + 1), np.float32)
        self._weights = init_weights(
            2 * (EMBEDDING_SIZE + 1), HIDDEN_SIZE, self._random
        )
        self._is_trained = False

    def _rows(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        return self._vocabulary.get_indexer(
            passages.word_hashes
        ), self._vocabulary.get_indexer(passages.gram_hashes)

    def _vectors(self, passages: Passages, evidence: np.ndarray) -> np.ndarray:
        """The input of each distinct word, shaped (words, features)."""
        words, grams = self._rows(passages)
        starts = counts_to_offsets(passages.n_grams)[:-1]
        pooled = [
            np.add.reduceat(row[grams], starts) / passages.n_grams
            for row in self._embeddings
        ]
        strongest = np.maximum.reduceat(evidence[grams], starts)
        return np.column_stack(
            [*self._embeddings[:, words], *pooled, evidence[words], strongest]
        ).astype(np.float32)

    def logits(self, passages: Passages) -> np.ndarray:
        """Every window's log-odds of being toxic. Before any training, its strongest evidence stands in."""
        vectors = self._vectors(passages, self._evidence[-1])
        found = [np.empty(0)]
        for numbers, is_real in passages.blocks():
            inputs = _embed_sequences(vectors, numbers, is_real)
            found.append(
                ForwardPass(self._weights, inputs, is_real).logits
                if self._is_trained
                else inputs.max(axis=(0, 1))
            )
        return np.concatenate(found)

    def train(self, clean: pa.Array, toxic: pa.Array, n_steps: int) -> None:
        """Learn to tell two sets of single windows apart, at a rate that falls to zero."""
        optimizer = Adam(self._weights)
        half = _TRAINING_BATCH_SIZE // 2
        labels = np.repeat(np.float32([0, 1]), half)
        shares = np.repeat(np.float32([len(clean), len(toxic)]), half) / (
            half * (len(clean) + len(toxic))
        )
        for pace in np.linspace(1, 0, n_steps, endpoint=False).tolist():
            halves = [
                Passages(texts.take(self._random.integers(len(texts), size=half)))
                for texts in (clean, toxic)
            ]
            blocks = [next(passages.blocks()) for passages in halves]
            vectors = map(self._vectors, halves, self._evidence)
            inputs = np.concatenate(
                [_embed_sequences(own, *block) for own, block in zip(vectors, blocks)],
                axis=2,
            )
            run = ForwardPass(
                self._weights,
                inputs,
                np.hstack([is_real for _, is_real in blocks]),
                for_training=True,
            )
            gradients, d_inputs = run.gradients(shares * (sigmoid(run.logits) - labels))
            optimizer.step(gradients, pace * _LEARNING_RATE)
            for passages, block, d_own in zip(
                halves, blocks, np.split(d_inputs, 2, axis=2)
            ):
                self._move_embeddings(
                    passages, *block, pace * _EMBEDDING_LEARNING_RATE * d_own
                )
        self._is_trained = True

    def _move_embeddings(
        self,
        passages: Passages,
        numbers: np.ndarray,
        is_real: np.ndarray,
        steps: np.ndarray,
    ) -> None:
        per_word = np.zeros((len(passages.n_grams), steps.shape[1]), np.float32)
        np.add.at(per_word, numbers[is_real], steps.transpose(0, 2, 1)[is_real])
        words, grams = self._rows(passages)
        for own, pooled, row in zip(
            per_word.T, per_word.T[EMBEDDING_SIZE:], self._embeddings
        ):
            np.subtract.at(row, words, own)
            np.subtract.at(
                row,
                grams,
                np.repeat(pooled / passages.n_grams, passages.n_grams).astype(
                    np.float32
                ),
            )
        self._embeddings[:, -1] = 0


def _embed_sequences(
    vectors: np.ndarray, numbers: np.ndarray, is_real: np.ndarray
) -> np.ndarray:
    return np.multiply(
        vectors.take(numbers, axis=0).transpose(0, 2, 1), is_real[:, None], order="C"
    )
