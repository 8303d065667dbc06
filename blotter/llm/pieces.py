"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback, in Arrow batches.

Pieces never cross a word boundary, so each batch is split into words and each distinct word is encoded once.
The sentencepiece library loads the model and normalizes text. It is also used to validate the output: the ids of
every distinct word in each batch, and the full encoding and decoding of the batch's first text.
"""

import codecs
import os
from collections.abc import Iterable, Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col
from sentencepiece import SentencePieceProcessor

from blotter.llm.arrays import (
    SLICE_BYTES,
    SPACE,
    as_bytes,
    binary_array,
    chunk_ranges,
    factorize,
    flatten_bytes,
    flatten_lists,
    list_array,
    counts_to_offsets,
    slice_batches,
)
from blotter.llm.corpus import map_texts
from blotter.llm.merges import NO_SYMBOL, MergeTable

MODEL_FILE = "piece_bpe_32k.model"
_SPACE_MARK = "▁"
# Appending this protobuf field to a model disables its character map, dummy prefix and whitespace trimming.
_NO_NORMALIZER = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


def get_default_model_path() -> str:
    """Return the path of the default tokenizer model in the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Set TOKENIZER_DIR to the folder that holds {MODEL_FILE}, or name a model file."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def tokenize(docs: DataFrame, model_path: str, packed: bool = False) -> DataFrame:
    """Encode and decode each row of ``docs(doc_id, text)``, returning ``(doc_id, n_tokens, token_ids, decoded)``.

    ``token_ids`` includes the BOS and EOS ids. It is an array or, if ``packed``, binary little-endian 32-bit integers.
    Null texts are treated as empty, and texts are never truncated. Rows are encoded independently, so ``doc_id`` may
    be null or duplicated. Other columns are ignored. The task fails if validation against sentencepiece finds a mismatch.
    """
    model_proto = Path(model_path).read_bytes()

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_proto)
        for batch in slice_batches(batches, "text", 2 * SLICE_BYTES):
            id_lists = codec.encode(batch["text"])
            decoded = codec.decode(id_lists)
            codec.check_text(
                as_bytes(batch["text"][:1])[0].as_py(),
                id_lists[0].as_py(),
                decoded[0].as_py(),
            )
            ids, counts = flatten_lists(id_lists)
            token_ids = (
                binary_array(
                    ids.to_numpy().astype("<u4"), 4 * counts_to_offsets(counts)
                )
                if packed
                else id_lists
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": counts,
                    "token_ids": token_ids,
                    "decoded": decoded,
                }
            )

    schema = f"doc_id long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}, decoded string"
    return map_texts(
        docs.select(col("doc_id").cast("long"), "text"), encode_batches, schema
    )


def detokenize(tokenized_docs: DataFrame, model_path: str) -> DataFrame:
    """Decode each row of ``tokenized_docs(doc_id, token_ids)`` into ``(doc_id, text)``.

    Null arrays decode to an empty string, null token ids are skipped, and out-of-vocabulary ids raise an error.
    """
    model_proto = Path(model_path).read_bytes()

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_proto)
        for batch in batches:
            for start, stop in chunk_ranges(
                flatten_lists(batch["token_ids"])[1], SLICE_BYTES
            ):
                chunk = batch[start:stop]
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": codec.decode(chunk["token_ids"]),
                    }
                )

    compacted_docs = tokenized_docs.select(
        col("doc_id").cast("long"), array_compact("token_ids").alias("token_ids")
    )
    return compacted_docs.mapInArrow(decode_batches, "doc_id long, text string")


class PieceCodec:
    """Encodes and decodes Arrow columns with the vocabulary of a serialized SentencePiece model.

    A symbol is a piece id or, for an out-of-vocabulary character, its code point plus the vocabulary size.
    """

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        self._verbatim = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALIZER
        )
        self._size = processor.vocab_size()
        all_ids = list(range(self._size))
        self._is_byte = np.array(processor.is_byte(all_ids))
        self._is_control = np.array(processor.is_control(all_ids))
        if not self._is_byte.any():
            raise ValueError("The vocabulary must have byte fallback.")
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )

        pieces = [
            piece.replace(_SPACE_MARK, " ") for piece in processor.id_to_piece(all_ids)
        ]
        regular_ids = np.flatnonzero(~self._is_byte & ~self._is_control).tolist()
        self._ids = {
            pieces[piece_id]: piece_id
            for piece_id in regular_ids
            if piece_id != processor.unk_id()
        }
        self._merges = MergeTable(dict(self._splits()), processor.get_score(all_ids))
        self._stops_at_words = not any(" " in piece.lstrip(" ") for piece in self._ids)

        surfaces = [b""] * self._size
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        initial_surfaces = list(surfaces)
        dummy_prefix = " " if processor.normalize("a").startswith(_SPACE_MARK) else ""
        for piece, piece_id in self._ids.items():
            surfaces[piece_id], initial_surfaces[piece_id] = (
                piece.encode(),
                piece.removeprefix(dummy_prefix).encode(),
            )
        # The second half is used for a text's first piece, and omits the leading space added during encoding.
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())

    def _symbol(self, text: str) -> int | None:
        return self._ids.get(text, self._size + ord(text) if len(text) == 1 else None)

    def _splits(self) -> Iterator[tuple[tuple[int, int], int]]:
        for piece, piece_id in self._ids.items():
            for split_idx in range(1, len(piece)):
                pair = self._symbol(piece[:split_idx]), self._symbol(piece[split_idx:])
                if None not in pair:
                    yield pair, piece_id

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids, including BOS and EOS."""
        space_marker = _SPACE_MARK.encode()
        normalized = [
            self._library.normalize(text).replace(space_marker, b" ")
            for text in as_bytes(texts).to_pylist()
        ]
        data, text_offsets = flatten_bytes(pa.array(normalized, pa.binary()))
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (
            (data[1:] == SPACE) & (data[:-1] != SPACE) & self._stops_at_words
        )
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)

        word_indices, unique_words = factorize(binary_array(data, word_offsets))
        ids, counts = flatten_lists(
            self._encode_words(unique_words.view(pa.string())).take(word_indices)
        )
        token_offsets = counts_to_offsets(counts)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        bos_eos_ids = np.tile(
            [self._library.bos_id(), self._library.eos_id()], len(texts)
        )
        return list_array(
            np.insert(ids.to_numpy(), np.repeat(token_offsets, 2)[1:-1], bos_eos_ids),
            np.diff(token_offsets) + 2,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        lengths = pc.utf8_length(words).to_numpy()
        char_indices, code_points = factorize(
            pa.array(np.frombuffer("".join(word_list).encode("utf-32-le"), "<u4"))
        )
        symbols = np.array(
            [self._symbol(chr(code_point)) for code_point in code_points.to_pylist()],
            np.int32,
        )[char_indices]
        merged = self._merges.merge(symbols, lengths)

        is_oov = merged >= self._size
        n_ids = (merged != NO_SYMBOL).astype(np.int64)
        oov_code_points = (merged[is_oov] - self._size).astype("<u4")
        n_ids[is_oov] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], oov_code_points, "right"
        )
        ids = np.repeat(merged, n_ids)
        ids[ids >= self._size] = self._byte_ids[
            np.frombuffer(
                oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
            )
        ]
        id_lists = list_array(
            ids, np.diff(counts_to_offsets(n_ids)[counts_to_offsets(lengths)])
        )
        if word_list and not id_lists.equals(
            pa.array(self._verbatim.encode(word_list, num_threads=1), id_lists.type)
        ):
            raise ValueError(
                "The sentencepiece library splits a word differently. Is this a plain BPE vocabulary?"
            )
        return id_lists

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        values, counts = flatten_lists(id_lists)
        ids = values.to_numpy()
        offsets = counts_to_offsets(counts)
        if len(ids) and not 0 <= ids.min() <= ids.max() < self._size:
            raise ValueError(f"Token ids must lie between 0 and {self._size - 1}.")
        non_control_positions = np.append(
            np.flatnonzero(~self._is_control[ids]), len(ids)
        )
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        surface_indices = ids.copy()
        surface_indices[first_positions[first_positions < offsets[1:]]] += self._size
        surfaces = self._surfaces.take(surface_indices)
        texts = pc.binary_join(list_array(surfaces, counts), b"").to_pylist()

        # A control token ends a run of byte tokens, so it can split a multi-byte character.
        is_byte = self._is_byte[ids]
        run_breaks = np.flatnonzero(self._is_control[ids[:-1]] & is_byte[1:])
        for row in np.unique(np.searchsorted(offsets, run_breaks, "right") - 1):
            runs = groupby(range(offsets[row], offsets[row + 1]), is_byte.item)
            texts[row] = b"".join(
                _replace_invalid_utf8(b"".join(surfaces[idx].as_py() for idx in run))
                for _, run in runs
            )
        return pa.array(map(_replace_invalid_utf8, texts), pa.binary()).view(
            pa.string()
        )

    def check_text(self, text: bytes, ids: list[int], decoded: str) -> None:
        """Raise ``ValueError`` unless sentencepiece also encodes ``text`` to ``ids`` and decodes them to ``decoded``."""
        if ids != self._library.encode(
            text, add_bos=True, add_eos=True
        ) or decoded != self._library.decode(ids):
            raise ValueError(
                "The sentencepiece library encodes or decodes a text differently."
            )


def _replace_invalid_utf8(text: bytes) -> bytes:
    """Replace each byte that is not part of a valid UTF-8 sequence with U+FFFD."""
    try:
        codecs.utf_8_decode(text, "strict", True)
    except UnicodeDecodeError:
        return (
            text.decode(errors="surrogateescape")
            .translate(dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD))
            .encode()
        )
    return text
