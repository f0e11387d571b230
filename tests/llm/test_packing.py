"""Tests for sequence packing: token preservation, padding overhead and Karmarkar-Karp bin balancing."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lurescope.llm import packing, queries, recipe
from lurescope.llm.differencing import balance_bins, pack_bins
from lurescope.llm.packing import (
    PackingSettings,
    pack_documents,
    explode_pieces,
    plan_sequences,
)
from lurescope.llm.tokenizing import Encoder, WordEncoder, tokenizer_file
from tests.helpers import collect_by_key, physical_plan, records
from tests.helpers import settings as session_settings
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, generate_prose


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder.from_file(tokenizer_file(recipe.PACKING_TOKENIZER))


def expected_token_ids(encoder, text):
    return [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_balance_bins_matches_textbook_partitions():
    assert [load for load, _ in balance_bins([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [load for load, _ in balance_bins([8, 7, 6, 5, 4], 3)] == [8, 11, 11]


@pytest.mark.parametrize("window_count", [2, 3, 7, 40])
def test_balance_bins_matches_naive_tuple_merging(window_count):
    sizes = random.Random(window_count).sample(range(1, 10**9), 90)
    tuples = [[0] * (window_count - 1) + [size] for size in sizes]
    while len(tuples) > 1:
        tuples.sort(key=lambda loads: loads[-1] - loads[0])
        tuples.append(
            sorted(map(sum, zip(tuples.pop(), reversed(tuples.pop()), strict=True)))
        )
    bins = balance_bins(sizes, window_count)
    assert (
        [load for load, _ in bins]
        == [sum(sizes[item] for item in items) for _, items in bins]
        == tuples[0]
    )


def test_pack_bins_adds_bins_until_all_items_fit():
    assert [load for load, _ in pack_bins([8, 7, 6, 5, 4], capacity=16)] == [14, 16]
    assert [load for load, _ in pack_bins([8, 7, 6, 5, 4], capacity=15)] == [8, 11, 11]
    assert pack_bins([8, 7, 6, 5, 4], capacity=15, max_windows=2) is None


@settings(deadline=None)
@given(st.lists(st.integers(1, 200), max_size=40), st.integers(1, 64))
def test_plan_covers_each_token_exactly_once(lengths, capacity):
    plan = plan_sequences(lengths, capacity, max_padding=0.01)
    assert all(0 < sum(piece.length for piece in pieces) <= capacity for pieces in plan)
    covered_positions = [
        (doc, start + offset)
        for pieces in plan
        for doc, start, length in pieces
        for offset in range(length)
    ]
    assert sorted(covered_positions) == [
        (doc, position)
        for doc, length in enumerate(lengths)
        for position in range(length)
    ]


@pytest.mark.parametrize(
    "lengths",
    [[2100] * 200, [1400] * 300, random.Random(1).choices(range(1, 6000), k=500)],
)
def test_padding_is_bounded_for_hard_to_pack_lengths(lengths):
    assert len(plan_sequences(lengths, 4096, max_padding=0.01)) <= math.ceil(
        sum(lengths) / 4096 / 0.99
    )


def test_documents_are_not_split_unnecessarily():
    assert (
        sum(map(len, plan_sequences([1024, 3072, 2048, 2048], 4096, max_padding=0.01)))
        == 4
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text(
            st.sampled_from(" \t\n\x0b\x85 ́'sdAΣİ1.") | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_word_encoder_matches_tokenizer(encoder, texts):
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [
        expected_token_ids(encoder, text)[:-1] for text in texts
    ]


def test_word_encoder_matches_tokenizer_on_latin_letters(encoder):
    text = " ".join(
        f"A{chr(code)}?. {chr(code)}Z <|ENDOFTEXT|>" for code in range(0x21, 0x250)
    )
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == expected_token_ids(encoder, text)[:-1]
    )


def test_word_encoder_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="case or white space"):
        WordEncoder.from_file(tokenizer_file("byte_bpe_50k.json"))


@pytest.mark.parametrize(
    ("file", "kind"),
    [(recipe.PACKING_TOKENIZER, WordEncoder), ("byte_bpe_50k.json", Encoder)],
)
def test_sequences_unpack_to_original_documents(spark, tiny_batches, file, kind):
    rows = [*EDGE_CASE_ROWS, *((i, generate_prose(i, i * 3)) for i in range(60))]
    encoder = kind.from_file(tokenizer_file(file))
    packed_df = pack_documents(
        make_corpus_df(spark, rows),
        encoder,
        PackingSettings(2, pad_id=7, capacity=256, pool_sequences=32),
    )

    actual = Counter()
    for piece in records(explode_pieces(packed_df)):
        ids = np.frombuffer(piece["token_ids"], "<u4").tolist()
        actual.update(
            (piece["doc_id"], piece["doc_tokens"], *indexed_token)
            for indexed_token in enumerate(ids, piece["start"])
        )
    encoded = [(doc_id, expected_token_ids(encoder, text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )

    sequences = records(packed_df)
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        padding = np.frombuffer(sequence["token_ids"], "<u4")[sequence["n_tokens"] :]
        assert padding.tolist() == [7] * sequence["n_padding"]


@pytest.mark.parametrize(("rows", "padding"), [(0, []), (4, [0]), (5, [4091])])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, encoder, rows, padding
):
    packed_df = pack_documents(
        make_corpus_df(spark, [(1, None)] * rows), encoder, PackingSettings(2)
    )
    assert [sequence["n_padding"] for sequence in records(packed_df)] == padding


def test_packing_is_independent_of_file_layout_row_order_and_parallelism(
    spark, encoder, tmp_path, monkeypatch
):
    rows = [(i, generate_prose(i, 20 + i)) for i in range(120)] + EDGE_CASE_ROWS[:-2]

    def write_and_pack(name, documents):
        documents.write.parquet(str(tmp_path / name))
        small_pool_settings = PackingSettings(2, capacity=128, pool_sequences=16)
        return collect_by_key(
            pack_documents(
                spark.read.parquet(str(tmp_path / name)), encoder, small_pool_settings
            ),
            "sequence_id",
        )

    single_file_sequences = write_and_pack(
        "one", make_corpus_df(spark, rows).coalesce(1)
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "2k",
    }
    with session_settings(
        spark, large_input_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    ):
        assert (
            write_and_pack("many", make_corpus_df(spark, rows[::-1]).repartition(7))
            == single_file_sequences
        )
    assert len({sequence_id >> 32 for sequence_id in single_file_sequences}) > 8


def test_duplicate_rows_are_numbered_and_distributed_across_pools(
    spark, encoder, monkeypatch
):
    monkeypatch.setattr(packing, "_COPIES_PER_TASK", 16)
    rows = [(i, generate_prose(i, 30)) for i in range(200)]
    small_pool_settings = PackingSettings(2, capacity=128, pool_sequences=16)
    assert (
        physical_plan(
            pack_documents(make_corpus_df(spark, rows), encoder, small_pool_settings)
        ).count("Exchange")
        == 1
    )
    pieces_df = explode_pieces(
        pack_documents(
            make_corpus_df(spark, rows + rows[:1] * 99), encoder, small_pool_settings
        )
    )
    copies = collect_by_key(pieces_df.filter("doc_id = 0 AND start = 0"), "copy")
    assert sorted(copies) == list(range(100))
    assert (
        max(Counter(piece["sequence_id"] >> 32 for piece in copies.values()).values())
        < 25
    )


def test_query_returns_contiguous_pieces_with_checksums(spark, small_data, encoder):
    token_ids_by_doc = {
        row["doc_id"]: expected_token_ids(encoder, row["text"])
        for row in records(recipe.table(spark, small_data, "documents"))
    }
    sequence_lengths = defaultdict(int)
    for piece in records(queries.packed_pieces(spark, small_data).orderBy("offset")):
        expected_ids = token_ids_by_doc[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4"))
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert (sum(sequence_lengths.values()), len(sequence_lengths)) == (
        total_tokens,
        math.ceil(total_tokens / 4096),
    )
    assert max(sequence_lengths.values()) <= 4096
