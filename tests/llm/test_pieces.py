"""Test encoding and decoding of full texts against the SentencePiece library."""

import struct
from hashlib import sha256
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from blotter.llm.merges import MergeTable
from blotter.llm.pieces import PieceCodec, get_default_model_path, detokenize, tokenize
from blotter.llm.queries import token_digests
from blotter.workspace import create_local_dataframe
from tests.llm.support import corpus, make_edge_case_rows
from tests.support import read_table_rows, tuples

FRAGMENTS = [
    " ",
    " " * 17,
    "▁",
    "\n",
    "the",
    "ing",
    "a" * 40,
    "<s>",
    "<0x41>",
    "é",
    "日本",
    "\U0001f9ea",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25
).map("".join)
TOKEN_IDS_STRATEGY = st.lists(
    st.integers(0, 300)
    | st.integers(0, 31_999)
    | st.sampled_from([0, 1, 2, 172, 198, 28705]),
    max_size=8,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_default_model_path())


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(Path(get_default_model_path()).read_bytes())


def test_query_matches_sentencepiece(spark, medium_dir, library):
    expected = []
    for row in read_table_rows(medium_dir, "documents"):
        ids = library.encode(row["text"], add_bos=True, add_eos=True)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = library.decode(ids).encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256(packed).hexdigest(),
                sha256(decoded).hexdigest(),
            )
        )
    assert sorted(tuples(token_digests(spark, medium_dir))) == sorted(expected)


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY, max_size=6))
def test_encode_matches_sentencepiece(codec, library, texts):
    expected = [library.encode(text, add_bos=True, add_eos=True) for text in texts]
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(lists=st.lists(TOKEN_IDS_STRATEGY, max_size=6))
def test_decode_matches_sentencepiece(codec, library, lists):
    expected = [library.decode(ids) or "" for ids in lists]
    assert codec.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == expected


def test_edge_case_rows_round_trip(spark, library):
    tokens_df = tokenize(corpus(spark, make_edge_case_rows()), get_default_model_path())
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    encoded = [library.encode(text, add_bos=True, add_eos=True) for _, text in texts]
    assert tuples(tokens_df) == [
        (doc_id, len(ids), ids, text) for (doc_id, text), ids in zip(texts, encoded)
    ]
    assert tuples(detokenize(tokens_df, get_default_model_path())) == texts


def test_detokenize_ignores_null_token_ids(spark):
    tokens_df = create_local_dataframe(
        spark, [(1, None), (2, [None, 264])], "doc_id long, token_ids array<int>"
    )
    assert tuples(detokenize(tokens_df, get_default_model_path())) == [
        (1, ""),
        (2, "a"),
    ]


def test_raises_on_incorrect_merges_and_out_of_range_ids(codec):
    noop_merge_patch = patch.object(
        MergeTable, "merge", lambda _, symbols, lengths: symbols
    )
    with noop_merge_patch, pytest.raises(ValueError, match="library"):
        codec.encode(pa.array(["unmerged"]))
    with pytest.raises(ValueError, match="between 0 and"):
        codec.decode(pa.array([[32_000]]))


def test_handles_empty_input(spark):
    assert not tuples(tokenize(corpus(spark, []), get_default_model_path()))
