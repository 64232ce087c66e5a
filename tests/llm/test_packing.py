"""Tests for bin packing against a list-based reference, and for pack/unpack token round trips."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinrisk.llm import queries
from kinrisk.llm.packing import assemble_sequences, pack_documents
from kinrisk.llm.packing.bins import BestFitPacker
from kinrisk.llm.packing.tokens import (
    DEFAULT_FILE,
    build_encoder,
    read_tokenizer_definition,
)
from tests.llm.corpus import documents, generate_text, with_colliding_columns

EDGE_CASE_FRAGMENTS = [
    "'s",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\u3000",
    " 12",
    "<|endoftext|>",
]


def reference_encoder(path=None, escape_special=False):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(path))
    tokenizer.encode_special_tokens = escape_special
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoders():
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )

    def reference_encode(text):
        return reference_tokenizer.encode(text or "", add_special_tokens=False).ids

    return build_encoder(read_tokenizer_definition()), reference_encode


@settings(deadline=None)
@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_best_fit_packer_matches_linear_search(lengths, max_open):
    packer = BestFitPacker(12, max_open)
    free_spaces = []
    bin_loads = Counter()
    for length in lengths:
        best_fit = min((free for free in free_spaces if free >= length), default=12)
        if best_fit < 12:
            free_spaces.remove(best_fit)
        if best_fit > length:
            if len(free_spaces) == max_open:
                free_spaces.remove(min(free_spaces))
            free_spaces.append(best_fit - length)
        bin_id, offset = packer.place(length)
        assert offset == 12 - best_fit == bin_loads[bin_id]
        bin_loads[bin_id] += length


@settings(deadline=None)
@given(st.lists(st.text() | st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
def test_fast_encoder_matches_reference_tokenizer(encoders, text):
    assert encoders[0](text).tolist() == encoders[1](text)


def test_encoder_handles_long_whitespace_and_other_tokenizer_types(encoders):
    padded_text = " " * 1_100_000 + "x"
    assert encoders[0](padded_text).tolist() == encoders[1](padded_text)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Two Words"
    assert build_encoder(read_tokenizer_definition(path))(
        text
    ).tolist() == reference_encoder(path)(text)


def test_literal_special_token_maps_to_special_id_unless_escaped(encoders):
    text = "a <|endoftext|> b"
    assert encoders[0](text).tolist() == [64, 220, 50256, 275]
    escaped_ids = build_encoder(read_tokenizer_definition(), escape_special=True)(
        text
    ).tolist()
    assert (
        escaped_ids == reference_encoder(escape_special=True)(text)
        and 50256 not in escaped_ids
    )


def test_duplicates_get_distinct_copy_ids_and_rarely_share_a_sequence(spark):
    rows = [
        (i, generate_text(i, 5 + 7 * i % 150)) for i in range(400) for _ in range(2)
    ]
    pieces = pack_documents(documents(spark, rows).coalesce(1)).collect()
    assert len({(piece.copy_id, piece.piece) for piece in pieces}) == len(pieces) == 800
    assert len({(piece.doc_id, piece.sequence_id) for piece in pieces}) >= 796


def test_packed_sequences_round_trip_to_document_tokens(spark, encoders):
    texts = [
        None,
        "",
        "x" + " x" * 30,
        "x" + " x" * 31,
        "x" + " x" * 62,
        generate_text(0, 9000),
    ]
    rows = [
        *enumerate([*texts, *(generate_text(i, i % 23) for i in range(200))]),
        (None, "no id"),
    ]
    pieces_df = pack_documents(
        with_colliding_columns(documents(spark, rows)), capacity=32, open_bins=8
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    assert all(len(row.ids) == 4 * row.length <= 4 * 32 for row in sequences.values())

    unpacked = defaultdict(list)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.piece):
        assert piece.start == len(unpacked[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 32
        )
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        unpacked[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert unpacked == {doc_id: [*encoders[1](text), 2] for doc_id, text in rows}


def test_packing_preserves_duplicates_and_is_order_independent(spark):
    rows = [(i % 40, generate_text(i % 40, i % 40)) for i in range(60)]
    forward_df, reversed_df = (
        documents(spark, ordered_rows).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    packed = pack_documents(forward_df).collect()
    assert len(packed) == 60 and packed == pack_documents(reversed_df).collect()
    assert pack_documents(documents(spark, [])).isEmpty()


def test_query_packing_overhead_is_under_one_percent(spark, larger_sample, encoders):
    rows = queries.read_corpus(spark, larger_sample).select("doc_id", "text").collect()
    token_ids = {
        doc_id: np.array([*encoders[1](text), 2], "<u4") for doc_id, text in rows
    }
    pieces = queries.packed_pieces(spark, larger_sample).collect()
    assert all(
        zlib.crc32(token_ids[p.doc_id][p.start : p.start + p.length]) == p.ids_crc32
        for p in pieces
    )
    assert (
        len({piece.sequence_id for piece in pieces})
        < 1.01 * sum(map(len, token_ids.values())) / 1024
    )
