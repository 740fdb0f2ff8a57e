"""Tests for sequence packing that reconstruct each document from the packed sequences."""

from collections import Counter, defaultdict
from math import ceil
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from editwake.llm.pack_patterns import plan_slots
from editwake.llm.packing import assemble_sequences, pack_documents
from editwake.llm.queries import TOKENIZER, packed_pieces
from editwake.llm.tokens import build_encoder, tokenizer_path
from tests.llm.support import documents, prose, run_sql
from tests.support.session import force_large_table_paths


def encode_token_ids(text: str | None, tokenizer: Tokenizer) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_path(TOKENIZER)))


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = tokenizer_path(name).read_text(encoding="utf-8")
    encode = build_encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    edge_cases = st.sampled_from(
        [" ", "  ", "\n", " ", "\x1c", "'s", "'LL", "<|endoftext|>", "42"]
    )

    @settings(max_examples=300, deadline=None)
    @given(st.lists(edge_cases | st.text(max_size=6)).map("".join))
    def assert_same_token_ids(text):
        assert list(encode(text)) == encode_token_ids(text, reference)

    assert_same_token_ids()


def test_encoder_handles_long_whitespace_run(tokenizer):
    text = " " * 1_100_000 + "end"
    assert list(build_encoder(tokenizer.to_str())(text)) == encode_token_ids(
        text, tokenizer
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 16), st.integers(1, 30)),
    st.sampled_from([0.0, 0.05, 1.0]),
)
def test_slots_cover_each_token_once_without_gaps(histogram, max_padding):
    sequences = defaultdict(list)
    pieces = defaultdict(list)
    for slot in plan_slots(histogram, 16, max_padding):
        assert max_padding < 1 or slot.length == slot.piece_length
        for i in range(slot.count):
            sequences[slot.first_sequence + i] += range(
                slot.offset, slot.offset + slot.length
            )
            piece = slot.piece_length, slot.first_rank + i
            pieces[piece] += range(slot.skip, slot.skip + slot.length)
    assert all(
        sorted(positions) == list(range(len(positions)))[:16]
        for positions in sequences.values()
    )
    assert {piece: sorted(positions) for piece, positions in pieces.items()} == {
        (length, rank): list(range(length))
        for length, n in histogram.items()
        for rank in range(n)
    }
    assert max_padding or len(sequences) == ceil(sum(map(len, pieces.values())) / 16)


def test_plan_assigns_longest_piece_to_shortest_pack_first():
    slots = plan_slots({7: 1, 6: 1, 3: 1, 2: 1}, capacity=10, most_padding=1.0)
    placements = [(slot.length, slot.first_sequence, slot.offset) for slot in slots]
    assert placements == [(7, 0, 0), (6, 1, 0), (3, 1, 6), (2, 0, 7)]


def test_plan_size_is_bounded_for_large_counts():
    counts = np.random.default_rng(0).integers(1, 10**10, 1024).tolist()
    assert len(plan_slots(dict(enumerate(counts, start=1)), 1024, 0.0)) < 50_000


def test_packing_round_trips_edge_case_rows(spark, tokenizer):
    rows = [(n, prose(n, 3 * n)) for n in range(30)] + [(30, prose(30, 20_000))]
    rows += [
        (31, None),
        (None, "no id"),
        (32, "twice"),
        (32, "twice"),
        (33, "\n\n😀 <|endoftext|>"),
    ]
    with force_large_table_paths(spark):
        pieces_df = pack_documents(
            documents(spark, rows), tokenizer_path(TOKENIZER), capacity=48
        )
        sequences = assemble_sequences(pieces_df, capacity=48, pad_id=7).collect()
    actual = Counter()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        padding = 0 if sequence.tokens.bit_count() == 1 else 48 - sequence.tokens
        assert token_ids[sequence.tokens :] == [7] * padding
        for offset, length, doc_id, start in sequence.pieces:
            actual.update(
                (doc_id, start + n, token_ids[offset + n]) for n in range(length)
            )
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*encode_token_ids(text, tokenizer), 0])
    )


def test_power_of_two_length_sequence_is_not_padded(spark):
    pieces_df = pack_documents(
        documents(spark, [(1, "a b c")]), tokenizer_path(TOKENIZER)
    )
    assert [len(row.ids) for row in assemble_sequences(pieces_df).collect()] == [4 * 4]


def test_packs_all_sample_tokens_with_low_padding(spark, sample_dir, tokenizer):
    texts = run_sql(sample_dir, "SELECT doc_id, text FROM documents")
    token_ids = {
        doc_id: np.array([*encode_token_ids(text, tokenizer), 0], "<u4")
        for doc_id, text in texts
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert checksum == crc32(token_ids[doc_id][start : start + length])
        assert doc_tokens == len(token_ids[doc_id])
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, token_ids.values()))
    assert total_tokens >= 0.99 * 1024 * len({piece.sequence_id for piece in pieces})


def test_empty_table(spark):
    assert (
        pack_documents(documents(spark, []), tokenizer_path(TOKENIZER)).collect() == []
    )
