"""Tests for SentencePiece encoding and decoding, using the sentencepiece library as the reference."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, digest, make_df, collect_column
from tests.support import assert_rows_equal
from wearwatch.errors import UsageError
from wearwatch.llm import piece_codec, queries
from wearwatch.llm.arrays import Ragged
from wearwatch.llm.blocks import TextBlock
from wearwatch.llm.piece_codec import Decoder, Encoder, decode, encode
from wearwatch.llm.piece_model import parse_piece_model


@pytest.fixture(scope="module")
def model():
    return queries.load_default_piece_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE))
    )


@pytest.fixture(scope="module")
def codec(model):
    return Encoder(model), Decoder(model)


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    return encoder.encode(TextBlock(pa.array(texts))).to_arrow().to_pylist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.text("ab =-.▁\n\r", max_size=80), min_size=1, max_size=4)
)
def test_encode_matches_sentencepiece(codec, library, texts):
    assert encode_texts(codec[0], texts) == library.encode(texts)


def test_encode_matches_sentencepiece_on_concatenated_pieces_and_merge_ties(
    model, library, monkeypatch
):
    monkeypatch.setattr(piece_codec, "CHUNK_CACHE_BYTES", 10_000)
    monkeypatch.setattr(piece_codec, "PAIR_CACHE_ENTRIES", 1_000)
    rng, pieces = random.Random(1), list(model.ids)
    texts = ["".join(rng.choices(pieces, k=6)) for _ in range(5_000)]
    texts += [char * length + "x" for char in " =-*a." for length in range(70)]
    assert encode_texts(Encoder(model), texts) == library.encode(texts)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 35, 259, 272, 28705, 229, 153, 132])
        | st.integers(0, 31_999),
        max_size=8,
    )
)
def test_decode_matches_sentencepiece(codec, library, ids):
    assert codec[1].decode(Ragged(np.array(ids, np.int32), np.array([0, len(ids)])))[
        0
    ].as_py() == library.decode(ids)


def test_piece_tokens_query_matches_sentencepiece(
    spark, sample_dir, sample_texts, library
):
    ids_by_doc = {doc_id: library.encode(text) for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(ids), digest(ids), digest([library.decode(ids)]))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert_rows_equal(queries.piece_tokens(spark, sample_dir), expected)


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs, model, library):
    decoded_df = decode(encode(odd_docs, model), model).select(
        "doc_id", "token_ids", "decoded_text", "kept"
    )
    expected_ids = [
        (doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        decoded_df,
        [(doc_id, ids, library.decode(ids), "mine") for doc_id, ids in expected_ids],
    )
    assert decode(encode(no_docs, model), model).collect() == []
    invalid_df = make_df(
        spark,
        [(1, None), (2, [None]), (3, [-1, 32_000])],
        "doc_id long, token_ids array<int>",
    )
    assert collect_column(decode(invalid_df, model), "decoded_text") == [
        "",
        library.decode([0]),
        library.decode([0, 0]),
    ]


def test_rejects_non_bpe_model():
    with pytest.raises(UsageError, match="a type other than BPE"):
        parse_piece_model(b"")
