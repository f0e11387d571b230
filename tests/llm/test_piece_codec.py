"""Tests for SentencePiece encoding and decoding against the reference library."""

from __future__ import annotations

import hashlib
import random
import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lurescope.llm import queries, recipe
from lurescope.llm.pair_merging import ABSORBED, WINDOW_SIZE, MergeTable
from lurescope.llm.piece_codec import (
    decode_texts,
    decode_token_ids,
    encode_documents,
    encode_texts,
)
from lurescope.llm.piece_model import PieceModel
from lurescope.llm.tokenizing import tokenizer_file
from tests.helpers import make_df, physical_plan, records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_prose,
    count_rows_by,
)

FRAGMENTS = [
    " ",
    "  ",
    " " * 15,
    "▁",
    "\n",
    "\t",
    "the",
    "in",
    "a",
    "aa",
    "ab",
    "=",
    "--",
    "<s>",
    "é",
    "日",
    "𐍈",
    "\0",
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.from_file(tokenizer_file(recipe.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(recipe.PIECE_MODEL))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def apply_merges_sequentially(word, merges):
    word = list(word)
    while candidates := [
        (merges[pair][0], i)
        for i in range(len(word))
        if (pair := tuple(word[i : i + 2])) in merges
    ]:
        _, i = min(candidates)
        word[i : i + 2] = [merges[word[i], word[i + 1]][1]]
    return word


@pytest.mark.parametrize("seed", range(12))
def test_batched_and_windowed_merges_match_sequential_merges(seed):
    # Random ranks produce ties, and a merge often creates a pair with higher priority than the one just merged.
    rng = random.Random(seed)
    pieces = sorted(
        {
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(40)),
        }
    )
    merges = {
        (left_id, right_id): (rng.randrange(6), pieces.index(left_piece + right_piece))
        for left_id, left_piece in enumerate(pieces)
        for right_id, right_piece in enumerate(pieces)
        if left_piece + right_piece in pieces
    }
    texts = [
        rng.choices("ab", k=length)
        for length in (1, 2, 3, 17, WINDOW_SIZE, WINDOW_SIZE + 1, 3 * WINDOW_SIZE)
    ]
    words = [
        list(map(pieces.index, text))
        for text in (*texts, "b" + "a" * 700, "aab" * 250 + "b")
    ]
    merged = MergeTable.of(merges).merge(
        np.concatenate(words), np.array(list(map(len, words)))
    )
    assert merged[merged != ABSORBED].tolist() == [
        piece for word in words for piece in apply_merges_sequentially(word, merges)
    ]


def test_last_symbol_of_long_word_can_change_first_piece():
    length = 3 * WINDOW_SIZE
    merges = {
        (symbol, symbol + 1): (length - symbol, 2 * length + symbol)
        for symbol in range(length)
    }
    for word in (np.arange(length), np.arange(length + 1)):
        merged = MergeTable.of(merges).merge(word, np.array([len(word)]))
        assert merged[merged != ABSORBED].tolist() == apply_merges_sequentially(
            word, merges
        )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_matches_sentencepiece(model, library, texts):
    assert encode_texts(model, pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize(
    "unit",
    [
        " ",
        "x",
        "=",
        "ab",
        "the",
        "-=-",
        "日本",
        generate_prose(1, 9_000).replace(" ", ""),
    ],
    ids=len,
)
def test_long_word_encoding_matches_sentencepiece(model, library, unit):
    texts = [
        prefix + unit * (50_000 // len(unit)) + "end" for prefix in ("", "q", "a b")
    ]
    assert encode_texts(model, pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=300, deadline=None)
@given(st.data())
def test_decoding_matches_sentencepiece(model, library, data):
    byte_ids = model.byte_ids[list("▁ é𐍈".encode())].tolist()
    edge_case_ids = [
        0,
        1,
        2,
        *library.encode("  a"),
        library.piece_to_id("▁"),
        *byte_ids,
    ]
    id_strategy = (
        st.sampled_from(edge_case_ids)
        | st.integers(0, 258)
        | st.integers(0, model.size - 1)
    )
    id_lists = data.draw(
        st.lists(st.lists(id_strategy, max_size=12), min_size=1, max_size=5)
    )
    assert decode_texts(
        model, pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist() == list(map(library.decode, id_lists))


@pytest.mark.parametrize(("add_begin", "add_end"), [(False, True), (True, False)])
def test_edge_case_rows_round_trip(
    spark, model, library, tiny_batches, add_begin, add_end
):
    encoded_df = encode_documents(
        make_corpus_df(spark, EDGE_CASE_ROWS),
        model,
        add_begin=add_begin,
        add_end=add_end,
    )
    rows = records(encoded_df.withColumn("text", decode_token_ids("token_ids", model)))
    assert Counter(
        (row["doc_id"], tuple(row["token_ids"]), row["text"]) for row in rows
    ) == Counter(
        (
            doc_id,
            tuple(library.encode(text or "", add_bos=add_begin, add_eos=add_end)),
            text or "",
        )
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_20mb_text_round_trips(spark, model):
    text = (generate_prose(2, 30_000) + "\n") * 100 + "x" * 2**20 + " " * 2**20
    encoded_df = encode_documents(make_corpus_df(spark, [(1, text)]), model)
    [decoded_row] = records(
        encoded_df.select(decode_token_ids("token_ids", model).alias("text"))
    )
    assert len(text) > 20e6 and sha256(decoded_row["text"]) == sha256(text)


def test_handles_empty_input_and_null_ids(spark, model, library):
    assert records(encode_documents(make_corpus_df(spark, []), model)) == []
    ids_df = make_df(
        spark,
        [(None,), ([],), ([None],), ([None, *library.encode("a b"), None],)],
        "ids array<bigint>",
    )
    assert [
        text for (text,) in ids_df.select(decode_token_ids("ids", model)).collect()
    ] == ["", "", "", "a b"]


@pytest.mark.parametrize("stray", [-1, 32_000])
def test_rejects_out_of_range_token_id(model, stray):
    with pytest.raises(ValueError, match="from 0 to 31999"):
        decode_texts(model, pa.array([[5, stray]]))


def encode_protobuf_field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


@pytest.mark.parametrize(
    ("amendment", "objection"),
    [
        (encode_protobuf_field(2, b"\x18\x01"), "unigram"),
        (encode_protobuf_field(3, b"\x20\x01"), "normalises"),
        (
            encode_protobuf_field(
                1,
                encode_protobuf_field(1, "of▁the".encode())
                + b"\x15"
                + struct.pack("<f", -5),
            ),
            "span words",
        ),
        (
            b"".join(
                encode_protobuf_field(1, encode_protobuf_field(1, tag) + b"\x18\x04")
                for tag in (b"<a>", b"<b>")
            ),
            "user-defined",
        ),
    ],
)
def test_rejects_unsupported_models(tmp_path, amendment, objection):
    # Append synthetic protobuf fields that override or extend those in the real model file.
    (tmp_path / "other.model").write_bytes(
        Path(tokenizer_file(recipe.PIECE_MODEL)).read_bytes() + amendment
    )
    with pytest.raises(ValueError, match=objection):
        PieceModel.from_file(str(tmp_path / "other.model"))


def test_query_hashes_match_sentencepiece_output(spark, small_data, library):
    expected = Counter()
    for row in records(recipe.table(spark, small_data, "documents")):
        ids = library.encode(row["text"] or "", add_eos=True)
        expected[
            row["doc_id"],
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(library.decode(ids)),
        ] += 1
    result_df = queries.piece_round_trips(spark, small_data)
    assert count_rows_by(result_df, *result_df.columns) == expected
    assert (
        physical_plan(queries.piece_round_trips(spark, small_data)).count("in_slices(")
        == 1
    )
