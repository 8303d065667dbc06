"""Executor-side NumPy and Arrow helpers for batch slicing, ragged arrays, word tokenization and hashing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20
WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
SPACE = ord(" ")

_ROW_BYTES = 256
_HASH_BASE = 0x9E3779B97F4A7C15


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges whose total size, excluding the last item, is below ``limit``."""
    return pairwise(
        [*find_run_starts(counts_to_offsets(sizes)[:-1] // limit).tolist(), len(sizes)]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``limit`` bytes in ``column`` to bound memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        for start, stop in chunk_ranges(sizes, limit):
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened ragged array."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def as_bytes(texts: pa.Array) -> pa.Array:
    """Cast texts to UTF-8 bytes, replacing nulls with empty byte strings."""
    return texts.cast(pa.binary()).fill_null(b"")


def flatten_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``before`` and ``after``, and return the concatenated bytes and their offsets."""
    wrapped = pc.binary_join_element_wise(before, as_bytes(texts), after, b"")
    offsets = counts_to_offsets(pc.binary_length(wrapped).to_numpy())
    return np.frombuffer(wrapped.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View ``data`` as the byte strings between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_byte_spans(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Copy spans of ``data``, which may overlap, into byte strings."""
    buffer = data.tobytes()
    return pa.array(
        [buffer[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
        pa.binary(),
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the length of each list, treating null lists as empty."""
    return lists.flatten(), pc.list_value_length(lists).fill_null(0).to_numpy().astype(
        np.int64
    )


def list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """Group ``values`` into lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def factorize(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values`` and return the indices and the distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


class SpanHasher:
    """Hashes any span of a byte buffer in constant time, using the prefix sums of a polynomial rolling hash."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            np.full(len(data), _HASH_BASE, np.uint64).cumprod() * data,
            out=self._sums[1:],
        )
        self._inverse_powers = np.full(
            len(data) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return well-mixed signed 64-bit hashes that depend only on the bytes of each span."""
        hashes = (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]
        for _ in range(2):
            hashes = (hashes ^ (hashes >> 32)) * np.uint64(_HASH_BASE)
        return hashes.view(np.int64)


class TokenizedTexts:
    """A batch of texts split into words, indexed across the batch. A word is a run of bytes not in ``separators``.

    ``data`` holds every word followed by one space, and ``offsets`` holds each word's start offset in ``data``.
    Text ``i`` has ``counts[i]`` words, starting at word index ``firsts[i]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        raw, self._text_offsets = flatten_bytes(texts, after=b" ")
        cleaned = np.frombuffer(
            raw.tobytes().translate(
                bytes.maketrans(separators, b" " * len(separators))
            ),
            np.uint8,
        )
        in_word = cleaned != SPACE
        is_word_end = np.roll(in_word, 1) & ~in_word
        self._raw_ends = np.flatnonzero(is_word_end)
        self.data = cleaned[in_word | is_word_end]
        self.offsets = np.concatenate([[0], np.flatnonzero(self.data == SPACE) + 1])
        bounds = np.searchsorted(self._raw_ends, self._text_offsets)
        self.firsts = bounds[:-1]
        self.counts = np.diff(bounds)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, n: int = 1) -> np.ndarray:
        """Hash every word n-gram, including those that cross text boundaries."""
        return SpanHasher(self.data)(self.offsets[:-n], self.offsets[n:])

    def spans(self, start_indices: np.ndarray, counts: np.ndarray | int) -> pa.Array:
        """Return spans of consecutive words as byte strings, with a space after every word."""
        return extract_byte_spans(
            self.data, self.offsets[start_indices], self.offsets[start_indices + counts]
        )

    def locate(
        self, word_indices: np.ndarray, texts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each given word's start and stop byte offsets in its original text, whose index is in ``texts``."""
        stops = self._raw_ends[word_indices] - self._text_offsets[texts]
        return (
            stops - (self.offsets[word_indices + 1] - self.offsets[word_indices] - 1),
            stops,
        )
