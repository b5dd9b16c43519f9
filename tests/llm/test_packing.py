"""Test that every token is packed exactly once and that sequences need little padding."""

import itertools
import zlib
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    tokenize_to_bytes,
    add_conflicting_columns,
)
from wearwatch.llm import packing, queries
from wearwatch.llm.packing import OpenWindows, Piece, repack_partial_windows


def make_pieces(lengths):
    return [
        Piece(doc_id, 0, length, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]


def get_piece_lengths(windows):
    return [[piece.length for piece in window] for window in windows]


def get_sequence_lengths(pieces_df):
    """Return the sorted sequence lengths, asserting that each sequence's pieces are contiguous and non-empty."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and length > 0
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


def test_uses_best_fit_placement_and_evicts_fullest_window():
    windows = OpenWindows(capacity=10, limit=2, max_padding=10)
    assert get_piece_lengths(windows.place_all(make_pieces([5, 7, 2, 6, 4]))) == [
        [7, 2],
        [6, 4],
    ]
    assert get_piece_lengths(windows.close()) == [[5]]


def test_window_exceeding_max_padding_is_filled_before_eviction():
    windows = OpenWindows(capacity=10, limit=1, max_padding=1)
    assert get_piece_lengths(windows.place_all(make_pieces([8, 5, 6, 4]))) == [
        [8, 2],
        [3, 6],
    ]


@given(st.lists(st.integers(1, 70)), st.integers(1, 4), st.integers(0, 5))
def test_packing_preserves_all_tokens_and_respects_max_padding(
    lengths, max_open_windows, max_padding
):
    windows = OpenWindows(20, max_open_windows, max_padding)
    packed_windows, partial_windows = (
        list(windows.place_all(make_pieces(lengths))),
        windows.close(),
    )
    assert len(partial_windows) <= max_open_windows
    packed_windows += repack_partial_windows(
        itertools.chain(*partial_windows), 20, max_padding
    )
    token_positions = sorted(
        (piece.doc_id, piece.start + i)
        for window in packed_windows
        for piece in window
        for i in range(piece.length)
    )
    assert token_positions == [
        (doc_id, i) for doc_id, length in enumerate(lengths) for i in range(length)
    ]
    sequence_lengths = sorted(map(sum, get_piece_lengths(packed_windows)))
    assert all(n_tokens <= 20 for n_tokens in sequence_lengths) and all(
        n_tokens >= 20 - max_padding for n_tokens in sequence_lengths[1:]
    )


def test_edge_case_rows_are_packed_and_padded(spark):
    rows = make_edge_case_rows() + [
        (n, generate_text(n, n % 40)) for n in range(100, 200)
    ]
    pieces_df = packing.pack_documents(
        add_conflicting_columns(make_documents_df(spark, rows)),
        queries.get_tokenizer_path(),
        2,
        100,
        4,
        3,
    )
    actual_tokens = Counter()
    expected_tokens = Counter()
    for doc_id, n_tokens, start, token_ids in collect_sorted_rows(
        pieces_df, "doc_id", "doc_tokens", "start", "ids"
    ):
        actual_tokens.update(
            (doc_id, n_tokens, *entry)
            for entry in enumerate(np.frombuffer(token_ids, "<u4").tolist(), start)
        )
    for doc_id, text, *_ in rows:
        token_ids = np.frombuffer(tokenize_to_bytes(text, 2), "<u4").tolist()
        expected_tokens.update(
            (doc_id, len(token_ids), *entry) for entry in enumerate(token_ids)
        )
    assert actual_tokens == expected_tokens
    sequence_lengths = get_sequence_lengths(pieces_df)
    assert sequence_lengths[1] >= 97 and sequence_lengths[-1] == 100

    unpadded_sequences = {}
    for sequence_id, _, token_ids in collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "ids"
    ):
        unpadded_sequences[sequence_id] = (
            unpadded_sequences.get(sequence_id, b"") + token_ids
        )
    for sequence_id, n_tokens, token_ids in collect_sorted_rows(
        packing.assemble_sequences(pieces_df, 9, 100), "sequence_id", "n_tokens", "ids"
    ):
        assert token_ids == unpadded_sequences.pop(sequence_id) + b"\x09\0\0\0" * (
            0 if n_tokens.bit_count() == 1 else 100 - n_tokens
        )
    assert not unpadded_sequences


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    pieces_df = packing.pack_documents(
        make_documents_df(spark, [(n, None) for n in range(4)]),
        queries.get_tokenizer_path(),
        2,
    )
    assert collect_sorted_rows(
        packing.assemble_sequences(pieces_df, 0), "piece_offsets", "ids"
    ) == [([0, 1, 2, 3], b"\2\0\0\0" * 4)]


def test_empty_corpus_returns_no_pieces(spark):
    assert packing.pack_documents(
        make_documents_df(spark, []), queries.get_tokenizer_path(), 2
    ).isEmpty()


def test_packed_pieces_query_covers_every_document(spark, small_data):
    docs = collect_sorted_rows(
        queries.read_documents(spark, small_data), "doc_id", "text"
    )
    encoded_docs = {doc_id: tokenize_to_bytes(text, 2) for doc_id, text in docs}
    token_counts = Counter()
    pieces_df = queries.packed_pieces(spark, small_data)
    for doc_id, start, length, checksum, n_tokens, *_ in collect_sorted_rows(pieces_df):
        assert (start, 4 * n_tokens) == (
            token_counts[doc_id],
            len(encoded_docs[doc_id]),
        )
        assert checksum == zlib.crc32(
            encoded_docs[doc_id][4 * start : 4 * (start + length)]
        )
        token_counts[doc_id] += length
    assert token_counts == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in encoded_docs.items()
    }
    sequence_lengths = get_sequence_lengths(pieces_df)
    assert sequence_lengths[1] >= 4080 and sequence_lengths[-1] <= 4096
