"""Feature extraction for two separate views of a document: text content and page metadata."""

import zlib

import numpy as np
import pyarrow as pa

from blotter.llm.arrays import (
    TokenizedTexts,
    as_bytes,
    flatten_bytes,
    parent_indices,
    find_run_starts,
)

TRIGRAM_BUCKETS = 512
WORD_BUCKETS = 256
TAG_BUCKETS = 64
_CLASS_TESTS = (
    str.islower,
    str.isupper,
    str.isdigit,
    "\n".__eq__,
    str.isspace,
    ".,;:?'\"()-".__contains__,
)
_SYMBOL = len(_CLASS_TESTS)
_NOT_ASCII = len(_CLASS_TESTS) + 1
_BYTE_CLASSES = bytes(
    next(
        (
            class_id
            for class_id, predicate in enumerate(_CLASS_TESTS)
            if predicate(chr(code))
        ),
        _SYMBOL,
    )
    for code in range(128)
) + bytes([_NOT_ASCII] * 128)


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Return hashed byte trigram frequencies, hashed word frequencies and word repetition rates, quantized to uint8."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    word_rows = parent_indices(words.counts)
    byte_values = words.data.astype(np.uint32)
    trigrams = (
        byte_values[:-2] | byte_values[1:-1] << 8 | byte_values[2:] << 16
    ) * np.uint32(0x9E3779B1) >> 16
    byte_rows = parent_indices(
        words.offsets[words.firsts + words.counts] - words.offsets[words.firsts]
    )
    is_same_row = byte_rows[:-2] == byte_rows[2:]

    n_runs = np.bincount(
        word_rows[find_run_starts(hashes, word_rows)], minlength=len(texts)
    )
    row_word_keys = np.sort(word_rows << 40 | hashes & (2**40 - 1))
    n_distinct = np.bincount(
        row_word_keys[find_run_starts(row_word_keys)] >> 40, minlength=len(texts)
    )
    repetition_rates = (words.counts - np.stack([n_runs, n_distinct])) / np.maximum(
        words.counts, 1
    )
    rates = [
        _bucket_frequencies(
            byte_rows[2:][is_same_row],
            trigrams[is_same_row] & (TRIGRAM_BUCKETS - 1),
            len(texts),
            TRIGRAM_BUCKETS,
        ),
        _bucket_frequencies(
            word_rows, hashes >> 32 & (WORD_BUCKETS - 1), len(texts), WORD_BUCKETS
        ),
        repetition_rates.T,
    ]
    return np.rint(255 * np.sqrt(np.hstack(rates))).astype(np.uint8)


def compute_page_stats(texts: pa.Array) -> np.ndarray:
    """Compute per-page features for size, compression ratio and character class frequencies."""
    data, offsets = flatten_bytes(texts)
    sizes = np.diff(offsets)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    compressed_sizes = np.array(
        [len(zlib.compress(text, 1)) for text in as_bytes(texts).to_pylist()]
    )
    class_features = np.sqrt(
        _bucket_frequencies(
            parent_indices(sizes), byte_classes, len(texts), _NOT_ASCII + 1
        )
    )
    return np.column_stack(
        [np.log1p(sizes), np.log(compressed_sizes / (sizes + 16)), class_features]
    ).astype(np.float32)


def build_metadata_features(page_stats: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Concatenate the ``compute_page_stats`` features, their pairwise products and hashed tag indicators (e.g. source)."""
    left, right = np.triu_indices(page_stats.shape[1])
    indicators = (tags[:, :, None] == np.arange(TAG_BUCKETS)).any(axis=1)
    return np.hstack(
        [page_stats, page_stats[:, left] * page_stats[:, right], indicators]
    )


def _bucket_frequencies(
    rows: np.ndarray, buckets: np.ndarray, n_rows: int, n_buckets: int
) -> np.ndarray:
    counts = np.bincount(
        rows * n_buckets + buckets, minlength=n_rows * n_buckets
    ).reshape(n_rows, n_buckets)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
