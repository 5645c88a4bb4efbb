"""Tests that sequence packing preserves all tokens, respects capacity and is near-optimal."""

from collections import Counter
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickmill.llm.configurations import (
    Knapsack,
    pack_best_fit_decreasing,
    plan_packing,
)
from clickmill.llm.packing import assemble_sequences, pack_pieces
from clickmill.llm.steps import pack_documents
from clickmill.llm.tokens import (
    ChunkEncoder,
    tokenize_and_split,
    default_tokenizer_file,
)
from tests.builders import make_df, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns

PIECE_SCHEMA = "doc_id long, piece int, length long"
TEXT_FRAGMENTS = [
    *" \n\t\r\xa0\x85\x1c\u2003\u3000'sdéß1.<😀",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder() -> ChunkEncoder:
    return ChunkEncoder(Path(default_tokenizer_file()).read_text(encoding="utf-8"))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_chunk_encoder_matches_tokenizer(tokenizer, encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer, as_on_a_cluster
):
    rng = Random(0)
    boundary_texts = [" a" * num_tokens for num_tokens in (1022, 1023, 1024, 2047)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *(prose(rng, rng.randint(1, 500)) for _ in range(150)),
    ]
    docs = add_conflicting_columns(documents(spark, texts), "length", "offset", "ids")
    packed_df = pack_documents(docs)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    restored = [b""] * len(texts)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        piece_bytes = sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
        assert (crc32(piece_bytes), 4 * row.start) == (
            row.ids_crc32,
            len(restored[row.doc_id]),
        )
        assert row.piece == 0 or row.length == 1024
        restored[row.doc_id] += piece_bytes
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in restored] == expected
    assert max(map(len, sequences.values())) <= 4 * 1024
    assert len(sequences) <= 1.05 * sum(map(len, expected)) / 1024


def test_packs_duplicate_rows_and_null_ids(spark):
    pieces_df = make_df(spark, [(1, 0, 3)] * 40 + [(None, None, 4)] * 20, PIECE_SCHEMA)
    packed_df = pack_pieces(
        add_conflicting_columns(pieces_df, "lane", "rank", "sequence_id"), capacity=10
    )
    assert values(packed_df, "sequence_id", "offset") == [
        (n, offset) for n in range(20) for offset in (0, 4, 7)
    ]
    assert set(values(packed_df, "lane", "rank")) == {("mine", "mine")}


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            make_df(spark, [(1, 0, length), (2, 0, 5)], PIECE_SCHEMA), capacity=10
        )


def test_empty_input(spark):
    assert pack_documents(documents(spark, [])).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark):
    word_bpe_path = Path(default_tokenizer_file()).with_name("word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_split(
            documents(spark, []), str(word_bpe_path), end_id=2, capacity=8
        )


def test_knapsack_matches_dynamic_programming_reference():
    rng = np.random.default_rng(0)
    for capacity in (1, 2, 3, 7, 50, 200):
        lengths = np.arange(capacity + 1)
        prices = lengths * rng.random(capacity + 1) * (rng.random(capacity + 1) < 0.4)
        best_values, knapsack = [0.0], Knapsack(prices)
        for limit in range(1, capacity + 1):
            best_values.append(
                max(prices[n] + best_values[limit - n] for n in range(1, limit + 1))
            )
            assert sum(knapsack.content(limit)) <= limit
            assert prices[knapsack.content(limit)].sum() == pytest.approx(
                best_values[limit]
            )


@pytest.mark.parametrize("pieces", [10**3, 10**12])
def test_plan_beats_best_fit_decreasing_on_its_worst_case(pieces):
    # Perfect packings are 51+26+23 and 27+27+23+23; best-fit decreasing uses 11/9 as many bins.
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * pieces
    plan = plan_packing(demand)
    packed_counts = np.zeros_like(demand)
    for lengths, count in plan.items():
        np.add.at(packed_counts, list(lengths), count)
    assert packed_counts.tolist() == demand.tolist() and max(map(sum, plan)) <= 100
    assert sum(plan.values()) <= 9.1 * pieces
    assert pack_best_fit_decreasing(Counter(), demand.tolist()).total() == 11 * pieces
