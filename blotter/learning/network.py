"""Compute a softmax network's log loss and gradient over all training rows, with one Spark job per evaluation.

Rows are packed once into cached blocks. Each task runs its blocks through the network using matrix multiplication
and returns one vector of partial sums. Without hidden layers the network is multinomial logistic regression.

Large inputs saturate most first-layer units at exactly 0 or 1. A saturated unit has zero gradient and acts as a bias
on the next layer, so a slice of similar rows needs matrix multiplication only for the unsaturated units.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from blotter.learning.lbfgs import Objective

# Pickle this module's functions by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Task startup costs about 0.1 s on every pass, so size tasks to run for several seconds.
NETWORK_ROWS_PER_TASK = 1_000_000
REGRESSION_ROWS_PER_TASK = 4_000_000

# Slices are sized so that the activations of all layers fit in a core's CPU cache.
_NETWORK_SLICE_ROWS = 768
_REGRESSION_SLICE_ROWS = 2048
_ROWS_PER_BLOCK = 2**17
_MAX_SUMS_AT_ONCE = 128
_CACHE_LINE_BYTES = 64
# For logits up to this magnitude, exponentials and their ratios stay within the normal float64 range.
_MAX_SAFE_LOGIT = 300

# Per-feature (center, factor), applied as (x - center) * factor.
Scaling = tuple[np.ndarray, np.ndarray]
# One matrix for each layer.
Layers = list[np.ndarray]


@dataclass(frozen=True)
class TrainingBlocks:
    """Training data as ``blocks``: matrices with one column per example, holding its features and then its label."""

    blocks: RDD
    n_rows: int
    n_features: int

    def mean(self, sum_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum the per-block vectors from ``sum_block`` with a tree reduction and divide by the row count."""
        depth = max(
            math.ceil(math.log(self.blocks.getNumPartitions(), _MAX_SUMS_AT_ONCE)), 1
        )
        return self.blocks.map(sum_block).treeReduce(np.add, depth) / self.n_rows

    def scaling(self, standardize: bool) -> Scaling:
        """Return z-score scaling if ``standardize`` is set (constant features map to 0), otherwise the identity."""
        if not standardize:
            return np.zeros(self.n_features), np.ones(self.n_features)
        center = self.mean(lambda block: block[:-1].sum(axis=1, dtype=np.float64))
        variance = self.mean(
            lambda block: np.square(block[:-1] - center[:, None]).sum(axis=1)
        )
        stddev = np.sqrt(variance * self.n_rows / (self.n_rows - 1))
        return center, 1 / np.where(stddev > 1e-13 * np.abs(center), stddev, np.inf)


@contextmanager
def packed(
    rows: DataFrame,
    n_rows: int,
    n_features: int,
    rows_per_task: int = NETWORK_ROWS_PER_TASK,
) -> Iterator[TrainingBlocks]:
    """Persist ``features`` and ``label`` as blocks, using an RDD to avoid query planning on every pass.

    Partitions are coalesced to the smallest multiple of the core count that ``rows_per_task`` allows.
    """
    packed_df = rows.mapInArrow(
        partial(_pack_blocks, n_features), "kind string, cells binary"
    )
    blocks = packed_df.rdd.map(
        lambda row: np.frombuffer(row.cells, row.kind).reshape(n_features + 1, -1)
    )
    n_cores = blocks.context.defaultParallelism
    blocks = blocks.coalesce(
        n_cores * max(math.ceil(n_rows / (n_cores * rows_per_task)), 1)
    )
    try:
        yield TrainingBlocks(
            blocks.persist(StorageLevel.MEMORY_AND_DISK), n_rows, n_features
        )
    finally:
        blocks.unpersist()


def unpack_weights(layers: Sequence[int], weights: np.ndarray) -> list[np.ndarray]:
    """Unpack a weight vector in MLlib's order. Each matrix row holds one unit's input weights, then its bias."""
    shapes = [(n_in + 1, n_out) for n_in, n_out in pairwise(layers)]
    parts = np.split(weights, np.cumsum([math.prod(shape) for shape in shapes]))
    return [part.reshape(shape).T for part, shape in zip(parts, shapes)]


def fold_scaling_into_weights(
    layers: Sequence[int], weights: np.ndarray, scaling: Scaling
) -> np.ndarray:
    """Return equivalent network weights with the feature scaling folded into the first layer."""
    (center, factor), (first, *rest) = scaling, unpack_weights(layers, weights)
    return _flatten_weights(
        [first @ _build_affine_matrix(factor, -center * factor), *rest]
    )


def loss_and_gradient(
    examples: TrainingBlocks,
    layers: Sequence[int],
    scaling: Scaling,
    precision: type,
    weights: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the mean log loss and gradient of a network with sigmoid hidden layers and a softmax output.

    Blocks are computed in ``precision`` and summed in float64.
    """
    # sigmoid(z) = (1 + tanh(z / 2)) / 2. With the constants folded into the weights, a layer is one matmul and a tanh.
    affines = [
        np.eye(layers[0] + 1),
        *(_build_affine_matrix(np.full(n, 0.5), np.full(n, 0.5)) for n in layers[1:-1]),
    ]
    transforms = [*(t / 2 for t in affines[:-1]), affines[-1]]
    matrices = [
        (matrix @ t).astype(precision)
        for matrix, t in zip(unpack_weights(layers, weights), transforms)
    ]
    means = examples.mean(partial(_backpropagate, matrices, scaling))
    return means[0], _flatten_weights(
        [grad @ t.T for grad, t in zip(unpack_weights(layers, means[1:]), transforms)]
    )


def regression_objective(
    examples: TrainingBlocks, layers: Sequence[int], scaling: Scaling
) -> Objective:
    """Build a float64 objective equivalent to ``loss_and_gradient`` for a network without hidden layers.

    The loss depends on the labels only through the per-label input sums, so these are computed once and reused.
    """
    observed = examples.mean(partial(_label_sums, layers[-1], scaling))

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        expected = examples.mean(
            partial(_softmax_sums, *unpack_weights(layers, weights), scaling)
        )
        return expected[0] - weights @ observed, expected[1:] - observed

    return objective


def predict_top_class(
    layers: Sequence[int], weights: np.ndarray, features: Column
) -> Column:
    """Return a struct of the most likely class (``output``) and its ``probability``, computed in slices of rows."""
    *hidden_layers, output_layer = unpack_weights(layers, weights)

    @arrow_udf("output int, probability double")
    def predict_batch(vectors: pa.Array) -> pa.Array:
        rows = vectors.flatten().to_numpy().reshape(len(vectors), layers[0])
        outputs = np.empty(len(rows), np.int32)
        probabilities = np.empty(len(rows))
        for start in range(0, len(rows), _NETWORK_SLICE_ROWS):
            row_slice = slice(start, start + _NETWORK_SLICE_ROWS)
            activations = rows[row_slice]
            for matrix in hidden_layers:
                activations = (
                    1 + np.tanh((activations @ matrix[:, :-1].T + matrix[:, -1]) / 2)
                ) / 2
            logits = activations @ output_layer[:, :-1].T + output_layer[:, -1]
            outputs[row_slice] = logits.argmax(axis=1)
            probabilities[row_slice] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [outputs, probabilities], ["output", "probability"]
        )

    return predict_batch(features)


def _build_affine_matrix(factor: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """Build the matrix that maps ``[x, 1]`` to ``[factor * x + shift, 1]``."""
    matrix = np.diag(np.append(factor, 1.0))
    matrix[:-1, -1] = shift
    return matrix


def _flatten_weights(matrices: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([matrix.T.ravel() for matrix in matrices], dtype=np.float64)


def _pack_blocks(
    n_features: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Combine batches into blocks, each using the narrowest dtype that represents its values losslessly."""
    buffer, n_buffered = [], 0
    for batch in batches:
        features = (
            batch["features"].flatten().to_numpy().reshape(len(batch), n_features)
        )
        chunk = np.vstack([features.T, batch["label"].to_numpy()])
        if not np.isfinite(chunk).all():
            raise ValueError("Features must be finite numbers.")
        with np.errstate(all="ignore"):
            dtype = next(
                dtype
                for dtype in ("<u2", "<f4", "<f8")
                if np.array_equal(chunk.astype(dtype), chunk)
            )
        buffer.append(chunk.astype(dtype, order="C"))
        n_buffered += len(batch)
        if n_buffered >= _ROWS_PER_BLOCK:
            yield _sort_block(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _sort_block(np.hstack(buffer))


def _sort_block(block: np.ndarray) -> pa.RecordBatch:
    """Sort a block by the feature with the largest range, so that adjacent examples saturate the same units."""
    order = np.argsort(block[np.ptp(block[:-1], axis=1).argmax()], kind="stable")
    return pa.record_batch(
        {"kind": [block.dtype.str], "cells": [block.take(order, axis=1).tobytes()]}
    )


def _find_saturated_activations(
    matrix: np.ndarray, scaling: Scaling, block: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """For each slice and first-layer tanh unit, return 1 or -1 if it saturates at that value on all rows, else 0."""
    center, factor = scaling
    low, high = (
        (op.reduceat(block[:-1], starts, axis=1).T - center) * factor
        for op in (np.minimum, np.maximum)
    )
    midpoint = (low + high) / 2 @ matrix[:, :-1].T + matrix[:, -1]
    radius = np.abs(high - low) / 2 @ np.abs(matrix[:, :-1].T)
    is_saturated = (
        np.abs(midpoint) - radius > 3 - np.log(np.finfo(matrix.dtype).eps) / 2
    )
    return np.where(is_saturated, np.sign(midpoint), 0)


def _backpropagate(matrices: Layers, scaling: Scaling, block: np.ndarray) -> np.ndarray:
    """Return a block's total loss for a tanh network, followed by its gradient. Buffers are reused across slices."""
    (center, factor), precision = scaling, matrices[0].dtype
    loss, gradients, width = (
        0.0,
        [np.zeros(matrix.shape[::-1], precision) for matrix in matrices],
        0,
    )
    starts = np.arange(0, block.shape[1], _NETWORK_SLICE_ROWS)
    for start, saturated in zip(
        starts, _find_saturated_activations(matrices[0], scaling, block, starts)
    ):
        block_slice = block[:, start : start + _NETWORK_SLICE_ROWS]
        if block_slice.shape[1] != width:
            width = block_slice.shape[1]
            inputs = [
                _aligned_ones(matrix.shape[1], width, precision) for matrix in matrices
            ]
            scratch = _aligned_ones(max(map(len, matrices)), width, precision)
        inputs[0][:-1] = (block_slice[:-1] - center[:, None]) * factor[:, None]
        run_slice = (
            partial(_run_unsaturated_units, saturated)
            if len(matrices) > 1 and saturated.any()
            else _run
        )
        loss += run_slice(
            matrices, inputs, scratch, block_slice[-1].astype(np.intp), gradients
        )
    return np.append(loss, _flatten_weights(gradient.T for gradient in gradients))


def _aligned_ones(height: int, width: int, precision: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned matrix of ones. With NumPy's default alignment, wide SIMD loads span two lines."""
    buffer = np.ones(height * width + _CACHE_LINE_BYTES, precision)
    start = -buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize
    return buffer[start : start + height * width].reshape(height, width)


def _run(
    matrices: Layers,
    inputs: Layers,
    spare: np.ndarray,
    labels: np.ndarray,
    gradients: Layers,
) -> float:
    """Run the forward and backward passes on the slice in ``inputs[0]`` and return its loss.

    Accumulates into the transposed ``gradients``. The backward pass overwrites each layer's activations with its
    deltas to reduce CPU cache usage.
    """
    for matrix, (layer_input, layer_output) in zip(matrices, pairwise(inputs)):
        activations = layer_output[:-1]
        np.tanh(np.matmul(matrix, layer_input, out=activations), out=activations)
    deltas = np.matmul(matrices[-1], inputs[-1], out=spare[: len(matrices[-1])])
    loss = _softmax_cross_entropy_inplace(deltas, labels)
    for layer in reversed(range(len(matrices))):
        gradients[layer] += inputs[layer] @ deltas.T
        if layer:
            derivatives = inputs[layer][:-1]
            np.subtract(1, np.square(derivatives, out=derivatives), out=derivatives)
            derivatives *= np.matmul(
                matrices[layer][:, :-1].T,
                deltas,
                out=spare[len(spare) - len(derivatives) :],
            )
            deltas = derivatives
    return loss


def _run_unsaturated_units(
    pinned: np.ndarray,
    matrices: Layers,
    inputs: Layers,
    spare: np.ndarray,
    labels: np.ndarray,
    gradients: Layers,
) -> float:
    """Equivalent to ``_run``, but with the saturated (``pinned``) units folded into the second layer's biases."""
    unsaturated = np.flatnonzero(pinned == 0)
    fixed_activations = np.append(pinned, 1).astype(matrices[1].dtype)
    first_layer = matrices[0][unsaturated]
    second_layer = matrices[1].T[np.append(unsaturated, -1)].T
    second_layer[:, -1] = matrices[1] @ fixed_activations
    sub_grads = [
        np.zeros(matrix.shape[::-1], matrix.dtype)
        for matrix in (first_layer, second_layer)
    ]
    sub_inputs = [inputs[0], inputs[1][-len(unsaturated) - 1 :], *inputs[2:]]
    loss = _run(
        [first_layer, second_layer, *matrices[2:]],
        sub_inputs,
        spare,
        labels,
        [*sub_grads, *gradients[2:]],
    )
    gradients[0][:, unsaturated] += sub_grads[0]
    gradients[1][unsaturated] += sub_grads[1][:-1]
    gradients[1] += np.outer(fixed_activations, sub_grads[1][-1])
    return loss


def _softmax_cross_entropy_inplace(logits: np.ndarray, labels: np.ndarray) -> float:
    """Overwrite ``logits`` with their softmax minus the one-hot labels, and return the total log loss."""
    flat_logits = logits.reshape(-1)
    label_indices = labels * len(labels) + np.arange(len(labels))
    logits -= logits.max(axis=0)
    loss = -flat_logits[label_indices].sum(dtype=np.float64)
    # Probabilities far below machine epsilon do not affect the sums. Clip them to avoid very slow subnormal numbers.
    np.exp(
        np.clip(logits, 2 * np.log(np.finfo(logits.dtype).eps), 0, out=logits),
        out=logits,
    )
    denominators = logits.sum(axis=0)
    logits *= 1 / denominators
    flat_logits[label_indices] -= 1
    return loss + np.log(denominators).sum(dtype=np.float64)


def _label_sums(n_labels: int, scaling: Scaling, block: np.ndarray) -> np.ndarray:
    """Return the per-label sums of each scaled feature, followed by those of the constant bias input."""
    labels = block[-1].astype(np.intp)
    sums = [
        np.bincount(labels, (row - center) * factor, n_labels)
        for row, center, factor in zip(block, *scaling)
    ]
    return np.concatenate([*sums, np.bincount(labels, minlength=n_labels)])


def _softmax_sums(
    matrix: np.ndarray, scaling: Scaling, block: np.ndarray
) -> np.ndarray:
    """Return a block's total log-sum-exp, followed by the expected ``_label_sums`` under the softmax."""
    center, factor = (part[:, None] for part in scaling)
    feature_ranges = np.column_stack([block[:-1].min(axis=1), block[:-1].max(axis=1)])
    logit_bounds = np.abs(matrix) @ np.append(
        np.abs((feature_ranges - center) * factor).max(axis=1), 1
    )
    is_safe, total, sums, width = (
        logit_bounds.max() <= _MAX_SAFE_LOGIT,
        0.0,
        np.zeros(matrix.shape[::-1]),
        0,
    )
    for start in range(0, block.shape[1], _REGRESSION_SLICE_ROWS):
        block_slice = block[:-1, start : start + _REGRESSION_SLICE_ROWS]
        if block_slice.shape[1] != width:
            width = block_slice.shape[1]
            scores, inputs = (
                _aligned_ones(height, width, matrix.dtype) for height in matrix.shape
            )
            features = inputs[:-1]
            centers = center.repeat(width, axis=1)
            factors = factor.repeat(width, axis=1)
        features[:], inputs[-1] = block_slice, 1
        features -= centers
        features *= factors
        np.matmul(matrix, inputs, out=scores)
        if not is_safe:
            max_scores = scores.max(axis=0)
            total += max_scores.sum()
            np.clip(
                np.subtract(scores, max_scores, out=scores),
                -_MAX_SAFE_LOGIT,
                0,
                out=scores,
            )
        denominators = np.ones(len(scores)) @ np.exp(scores, out=scores)
        total += np.log(denominators).sum()
        inputs *= 1 / denominators
        sums += inputs @ scores.T
    return np.append(total, sums)
