"""Tests for sequence packing: each token is packed exactly once, with little padding."""

import struct
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmloom.llm.differencing import pack_windows, partition
from filmloom.llm.packing import assemble_sequences, pack_documents
from filmloom.llm.queries import packed_pieces
from tests.llm.support import documents, edge_case_documents, edge_case_rows
from tests.support import assert_same_rows, read_rows, collect_sorted_rows


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def group_contiguous_pieces(pieces, key_col: str, offset_col: str) -> dict:
    """Group pieces by document or sequence, asserting each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        expected_offsets = accumulate(
            (piece["length"] for piece in group[:-1]), initial=0
        )
        assert [piece[offset_col] for piece in group] == list(expected_offsets)
    return groups


def sequence_lengths(pieces) -> list[int]:
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    return [sum(piece["length"] for piece in sequence) for sequence in sequences]


def test_differencing_matches_textbook_examples():
    assert sorted(load for load, _ in partition([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in partition([8, 7, 6, 5, 4], 3)) == [8, 11, 11]


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=40), st.integers(1, 9))
def test_differencing_matches_naive_implementation(lengths, num_windows):
    partials = [
        (index, [0] * (num_windows - 1) + [length])
        for index, length in enumerate(lengths)
    ]
    while len(partials) > 1:
        partials.sort(key=lambda entry: (entry[1][0] - entry[1][-1], entry[0]))
        (index, first), (_, second), *rest = partials
        partials = [
            (index, sorted(map(sum, zip(first, reversed(second), strict=True)))),
            *rest,
        ]
    loads = sorted(load for load, _ in partition(lengths, num_windows))
    assert loads == [load for load in partials[0][1] if load]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_pack_windows_assigns_each_item_once_within_capacity(lengths):
    windows = pack_windows(lengths, 20)
    assert sorted(index for window in windows for index in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[index] for index in window) <= 20 for window in windows)


def test_pack_windows_adds_windows_until_items_fit():
    assert len(pack_windows([5] * 6, 10)) == 3
    assert len(pack_windows([4] * 50, 10)) == 25
    assert len(pack_windows([4] * 50, 10, most=25)) == 25
    assert pack_windows([4] * 50, 10, most=24) is None
    with pytest.raises(ValueError, match="fits no window"):
        pack_windows([11], 10)


def test_edge_case_rows_are_split_only_at_max_length(
    spark, tokenizer, library_ids, as_if_large
):
    pieces = pack_documents(
        edge_case_documents(spark), tokenizer, 64, 9, 1, pieces_per_group=4
    ).collect()
    expected = []
    for doc_id, text in edge_case_rows():
        ids = [*library_ids(text), 9]
        starts = range(0, len(ids), 64)
        expected += [
            (doc_id, start, len(ids), pack_token_ids(ids[start : start + 64]))
            for start in starts
        ]
    assert_same_rows(
        [(p.doc_id, p.start, p.doc_tokens, p.ids) for p in pieces], expected
    )
    assert max(sequence_lengths(pieces)) == 64


@pytest.mark.parametrize("n_tokens", [33, 45, 61])
def test_splits_equal_length_documents_to_avoid_underfilled_sequences(
    spark, tokenizer, library_ids, n_tokens
):
    text = "".join(f" {i}" for i in range(n_tokens - 1))
    ids = [*library_ids(text), 0]
    pieces = pack_documents(documents(spark, [text] * 300), tokenizer, 64).collect()
    by_document = group_contiguous_pieces(pieces, "doc_id", "start").values()
    assert [
        b"".join(piece.ids for piece in doc_pieces) for doc_pieces in by_document
    ] == [pack_token_ids(ids)] * 300
    lengths = sequence_lengths(pieces)
    assert len(ids) == n_tokens and max(lengths) <= 64
    assert sum(lengths) >= 0.97 * 64 * (len(lengths) - 1)


def test_sequences_are_padded_unless_length_is_power_of_two(spark, tokenizer):
    pieces = pack_documents(
        documents(spark, [" a" * 11, " a" * 5, ""]), tokenizer, 8, 0, 0.5
    )
    assert collect_sorted_rows(
        assemble_sequences(pieces, 8, pad_id=7), "n_tokens", "offsets", "ids"
    ) == [
        (5, [0, 4], pack_token_ids([257, 257, 257, 0, 0, 7, 7, 7])),
        (6, [0], pack_token_ids([257] * 5 + [0, 7, 7])),
        (8, [0], pack_token_ids([257] * 8)),
    ]
    unpadded = assemble_sequences(pieces.filter("length = 4"), 8)
    assert collect_sorted_rows(unpadded, "ids") == [
        (pack_token_ids([257, 257, 257, 0]),)
    ]


def test_empty_input_returns_no_pieces(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer).collect() == []


def test_sample_is_packed_losslessly_with_little_padding(
    spark, sample_dir, library_ids
):
    pieces = packed_pieces(spark, sample_dir).collect()
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    for row in read_rows(sample_dir, "documents"):
        ids, doc_pieces = [*library_ids(row["text"]), 0], by_document[row["doc_id"]]
        assert (
            sum(piece.length for piece in doc_pieces)
            == doc_pieces[0].doc_tokens
            == len(ids)
        )
        assert all(
            p.ids_crc32 == zlib.crc32(pack_token_ids(ids[p.start :][: p.length]))
            for p in doc_pieces
        )
        assert len(doc_pieces) == 1 or len(ids) > 1024
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 1024 and sum(lengths) > 0.98 * 1024 * len(lengths)
