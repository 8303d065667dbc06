"""Language identification using prediction by partial matching (PPM, method C, with exclusion).

For each language, Spark counts the bytes that follow each context of up to ``order`` bytes in all training texts.
A context predicts a previously seen byte with probability count / (total + distinct bytes). For an unseen byte it
escapes to the next shorter context, excluding the bytes already ruled out, and finally falls back to all 256 bytes.
The counts are fixed after training, and each text is assigned the language that encodes it in the fewest bits.

Counts are never pruned. The code length of a byte is 8 bits plus a weight for each of its contexts and n-grams seen
in the language, so a text's code length is a sum that can be aggregated in any grouping. A model too large for one
task is therefore split into shards, each of which requires one pass over the texts.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    log2,
    pmod,
    shiftright,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from blotter.llm.arrays import (
    SLICE_BYTES,
    factorize,
    flatten_bytes,
    list_array,
    find_run_starts,
    slice_batches,
)
from blotter.llm.corpus import map_texts
from blotter.operators.joins import lookup_join
from blotter.workspace import materialize

ORDER = 3
MAX_CELLS = 2**21
UNDETERMINED = "und"
_MAX_ORDER = 6
_ALPHABET = 256
# This byte never occurs in UTF-8, so it can pad the context at the start of a text.
_PAD = 0xFF
# An n-gram packs a context and the next byte, with that byte in the lowest bits. A feature is a context or an
# n-gram, with its kind and depth in the high bits.
_FEATURE_KIND_STRIDE = _ALPHABET ** (_MAX_ORDER + 1)
_PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, bits_per_byte double"


class _Shard(NamedTuple):
    """The weights that one task holds in memory. ``bounds`` delimits the parts and ``rows`` indexes ``features``."""

    order: int
    features: np.ndarray
    rows: np.ndarray
    bits: np.ndarray
    bounds: list[int]

    def sums(self, texts: pa.Array) -> np.ndarray:
        """Return the bits that each part adds to each text's code length, with shape (texts, parts)."""
        ngrams, offsets = _pack_ngrams(texts, self.order)
        codes, unique_ngrams = factorize(pa.array(ngrams))
        feature_indices = [
            _find(self.features, features)
            for features in _extract_features(unique_ngrams.to_numpy(), self.order)
        ]
        part_sums = np.zeros((len(texts), len(self.bounds) - 1))
        weights = np.zeros(len(self.features) + 1)
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        for part, (start, stop) in enumerate(pairwise(self.bounds)):
            weights[self.rows[start:stop]] = self.bits[start:stop]
            ngram_bits = sum(weights.take(indices) for indices in feature_indices)
            part_sums[non_empty_rows, part] = np.add.reduceat(
                ngram_bits.take(codes), offsets[non_empty_rows]
            )
            weights[self.rows[start:stop]] = 0
        return part_sums


class LanguageModel(NamedTuple):
    """Static per-language context trees, stored in a scratch table ``weights(lang, part, feature, bits)``.

    ``shards`` lists every ``(lang, part)`` in sorted order, in groups small enough for one task.
    """

    order: int
    weights: DataFrame
    shards: list[list[tuple[str, int]]]

    @property
    def part_languages(self) -> list[str]:
        """The language of each part, across all shards."""
        return [language for parts in self.shards for language, _ in parts]

    @property
    def languages(self) -> list[str]:
        """The languages in sorted order."""
        return list(dict.fromkeys(self.part_languages))

    def shard(self, shard_id: int) -> _Shard:
        """Load the weights of one shard."""
        first_key, last_key = (
            struct(lit(language).alias("lang"), lit(part).alias("part"))
            for language, part in (self.shards[shard_id][0], self.shards[shard_id][-1])
        )
        shard_weights = self.weights.filter(
            struct("lang", "part").between(first_key, last_key)
        ).toArrow()
        shard_weights = shard_weights.sort_by(
            [(name, "ascending") for name in ("lang", "part", "feature")]
        )
        part_starts = find_run_starts(
            factorize(shard_weights["lang"].combine_chunks())[0],
            shard_weights["part"].to_numpy(),
        )
        features, feature_indices = np.unique(
            shard_weights["feature"].to_numpy(), return_inverse=True
        )
        return _Shard(
            self.order,
            features,
            feature_indices.astype(np.int32),
            shard_weights["bits"].to_numpy(),
            [*part_starts, len(shard_weights)],
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's code length in bits under each language, with shape (texts, languages)."""
        shard_sums = [
            np.zeros((len(texts), 0)),
            *(self.shard(shard_id).sums(texts) for shard_id in range(len(self.shards))),
        ]
        return _compute_code_lengths(
            self.part_languages,
            np.hstack(shard_sums),
            pc.binary_length(texts).fill_null(0).to_numpy(),
        )


def train_language_model(
    docs: DataFrame, order: int = ORDER, max_cells: int = MAX_CELLS
) -> LanguageModel:
    """Train on the full text of every row of ``docs(text, lang)`` where both columns are non-null.

    ``max_cells`` is the number of weights that a task holds in memory. It determines the number of scoring passes
    and does not affect code lengths.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {_MAX_ORDER}.")
    if max_cells < _ALPHABET:
        raise ValueError(f"max_cells must be at least {_ALPHABET}.")
    highest_order_counts = (
        map_texts(
            docs.select("lang", "text").dropna(),
            partial(_count_ngrams, order),
            "lang string, gram long, n long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    counts = (
        highest_order_counts.withColumn("depth", explode(lit(list(range(order + 1)))))
        .groupBy(
            "lang",
            "depth",
            expr("gram & (shiftleft(256L, 8 * depth) - 1)").alias("gram"),
        )
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "mass",
            F.sum(col("n") + 1).over(
                Window.partitionBy(shiftright("gram", 8), "depth", "lang")
            ),
        )
    )
    weights = _partition_weights(
        materialize(_weights(materialize(counts, "context-counts")), "context-weights"),
        max_cells,
    )
    return LanguageModel(
        order,
        weights,
        _pack_shards(weights.groupBy("lang", "part").count().collect(), max_cells),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``lang_pred``, ``score`` and ``bits_per_byte`` for each row of ``docs(doc_id, text)``.

    ``score`` is the language's posterior probability under a uniform prior, and ties go to the language that sorts
    first. The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Long texts are never truncated. Rows are scored independently, so ids may be null or duplicated.
    Other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    if not model.shards:
        undetermined_exprs = (
            f"'{UNDETERMINED}' AS lang_pred",
            "0D AS score",
            "double(NULL) AS bits_per_byte",
        )
        return texts.selectExpr("doc_id", *undetermined_exprs)
    if len(model.shards) == 1:
        return map_texts(
            texts,
            partial(_identify_batches, model.part_languages, model.shard(0)),
            _PREDICTION_SCHEMA,
        )

    keyed_texts = texts.withColumn(
        "key", expr("unhex(sha2(concat(coalesce(string(doc_id), ''), ':', text), 256))")
    )
    shard_scores = [
        _score_shard(keyed_texts, model, shard_id)
        for shard_id in range(len(model.shards))
    ]
    part_sums = (
        reduce(DataFrame.unionByName, shard_scores)
        .dropDuplicates(["key", "shard"])
        .groupBy("key")
        .agg(
            flatten(sort_array(collect_list(struct("shard", "sums")))["sums"]).alias(
                "sums"
            )
        )
    )
    scored_docs = shard_scores[0].drop("shard", "sums").join(part_sums, "key")
    return map_texts(
        scored_docs,
        partial(_predict_from_scores, model.part_languages),
        _PREDICTION_SCHEMA,
    )


def _score_shard(
    keyed_texts: DataFrame, model: LanguageModel, shard_id: int
) -> DataFrame:
    """Materialize one shard's partial sums for each text, and destroy its broadcast before the next is loaded."""
    shard = keyed_texts.sparkSession.sparkContext.broadcast(model.shard(shard_id))
    schema = (
        "doc_id long, key binary, n_bytes int, has_letter boolean, sums array<double>"
    )
    try:
        scored_docs = materialize(
            map_texts(keyed_texts, partial(_score_batches_broadcast, shard), schema),
            "shard-sums",
        )
    finally:
        shard.destroy()
    return scored_docs.withColumn("shard", lit(shard_id))


def _identify_batches(
    part_languages: list[str], shard: _Shard, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _predict_from_scores(part_languages, _score_batches(shard, batches))


def _score_batches_broadcast(
    shard: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _score_batches(shard.value, batches)


def _score_batches(
    shard: _Shard, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        part_sums = shard.sums(batch["text"])
        yield (
            batch.drop_columns("text")
            .append_column("n_bytes", pc.binary_length(batch["text"]).cast(pa.int32()))
            .append_column(
                "has_letter", pc.match_substring_regex(batch["text"], r"\pL")
            )
            .append_column(
                "sums",
                list_array(
                    part_sums.ravel(), np.full(len(part_sums), part_sums.shape[1])
                ),
            )
        )


def _predict_from_scores(
    part_languages: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([*dict.fromkeys(part_languages), UNDETERMINED])
    for batch in batches:
        n_bytes = batch["n_bytes"].to_numpy()
        has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
        code_lengths = _compute_code_lengths(
            part_languages,
            batch["sums"].flatten().to_numpy().reshape(-1, len(part_languages)),
            n_bytes,
        )
        min_lengths = code_lengths.min(axis=1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(
                    np.where(has_letter, code_lengths.argmin(axis=1), len(labels) - 1)
                ),
                "score": has_letter
                / np.exp2(min_lengths[:, None] - code_lengths).sum(axis=1),
                "bits_per_byte": pa.array(
                    min_lengths / np.maximum(n_bytes, 1), mask=~has_letter
                ),
            }
        )


def _compute_code_lengths(
    part_languages: list[str], part_sums: np.ndarray, n_bytes: np.ndarray
) -> np.ndarray:
    """Aggregate the part sums by language and add the baseline cost of 8 bits per byte."""
    language_starts = find_run_starts(np.array(part_languages, object))
    return (
        np.add.reduceat(part_sums, language_starts, axis=1)
        + np.log2(_ALPHABET) * n_bytes[:, None]
    )


def _pack_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte with the preceding ``order`` bytes, and return these n-grams with the offset of each text."""
    data, offsets = flatten_bytes(texts, before=bytes([_PAD]) * order)
    ngrams = np.zeros(len(data), np.int64)
    for lag in range(order, -1, -1):
        ngrams <<= 8
        ngrams[lag:] |= data[: len(data) - lag]
    padding_indices = (offsets[:-1, None] + np.arange(order)).ravel()
    return np.delete(ngrams, padding_indices), offsets - order * np.arange(len(offsets))


def _last_bytes(ngrams: np.ndarray, n: int) -> np.ndarray:
    return ngrams & (_ALPHABET**n - 1)


def _extract_features(ngrams: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield the context features and then the n-gram features for each depth."""
    for depth in range(order + 1):
        suffixes = _last_bytes(ngrams, depth + 1)
        yield 2 * depth * _FEATURE_KIND_STRIDE + (suffixes >> 8)
        yield (2 * depth + 1) * _FEATURE_KIND_STRIDE + suffixes


def _find(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_array``, or ``len(sorted_array)`` if it is missing."""
    codes, unique_values = factorize(pa.array(values))
    indices = np.searchsorted(sorted_array, unique_values.to_numpy())
    return np.where(
        sorted_array.take(indices, mode="clip") == unique_values.to_numpy(),
        indices,
        len(sorted_array),
    ).take(codes)


def _count_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in slice_batches(
                [batch.filter(pc.equal(batch["lang"], language))],
                "text",
                2 * SLICE_BYTES,
            ):
                ngrams, counts = pc.value_counts(
                    pa.array(_pack_ngrams(chunk["text"], order)[0])
                ).flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


def _weights(counts: DataFrame) -> DataFrame:
    """Compute the ``bits`` that each context and n-gram of a language adds relative to the next shorter context.

    A context adds its escape cost. An n-gram subtracts that cost and the lower-order code length, and adds its own.
    Exclusion rescales the shorter context by the probability it assigns to bytes unseen in the longer context.
    That factor depends only on the longer context, so it is included in that context's escape cost.
    """
    lower_order_counts = counts.selectExpr(
        "lang",
        "depth + 1 AS depth",
        "gram AS suffix",
        "n AS short_n",
        "mass AS short_mass",
    )
    joined_counts = (
        counts.withColumn("suffix", expr("gram & (shiftleft(1L, 8 * depth) - 1)"))
        .join(lower_order_counts, ["lang", "depth", "suffix"], "left")
        .fillna({"short_n": 1, "short_mass": _ALPHABET})
        .withColumn("context", shiftright("gram", 8))
    )
    context_window = Window.partitionBy("lang", "depth", "context")
    non_excluded_prob = greatest(
        col("short_mass") - F.sum("short_n").over(context_window), lit(1)
    ) / col("short_mass")
    escape_bits = log2(
        non_excluded_prob * col("mass") / count("*").over(context_window)
    )
    ngrams = joined_counts.withColumns(
        {
            "escape": escape_bits,
            "is_first": col("gram") == F.min("gram").over(context_window),
        }
    )
    ngram_bits = log2(
        col("short_n") / col("short_mass") * col("mass") / col("n")
    ) - col("escape")
    depth_offset = 2 * col("depth") * _FEATURE_KIND_STRIDE
    context_feature = when(col("is_first"), depth_offset + col("context"))
    stacked_features = stack(
        lit(2),
        context_feature,
        col("escape"),
        depth_offset + _FEATURE_KIND_STRIDE + col("gram"),
        ngram_bits,
    )
    return ngrams.select("lang", stacked_features.alias("feature", "bits")).filter(
        col("feature").isNotNull()
    )


def _partition_weights(weights: DataFrame, max_cells: int) -> DataFrame:
    """Hash-partition each language's weights into parts averaging at most half a shard, to allow for hash skew."""
    part_counts = weights.groupBy("lang").agg(
        ceil(2 * count("*") / max_cells).alias("n_parts")
    )
    joined_weights = lookup_join(
        weights, materialize(part_counts, "language-sizes"), ["lang"]
    )
    return joined_weights.select(
        "lang",
        pmod(xxhash64("feature"), "n_parts").cast("int").alias("part"),
        "feature",
        "bits",
    )


def _pack_shards(
    part_sizes: list[tuple[str, int, int]], max_cells: int
) -> list[list[tuple[str, int]]]:
    """Greedily pack consecutive parts into shards, given ``(language, part, size)`` tuples."""
    shards, remaining_capacity = [], 0
    for language, part, size in sorted(part_sizes):
        if size > remaining_capacity:
            shards.append([])
            remaining_capacity = max_cells
        shards[-1].append((language, part))
        remaining_capacity -= size
    return shards
