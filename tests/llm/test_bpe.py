"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import hashlib
import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmloom.llm import bpe
from filmloom.llm.merges import REMOVED_ID, MergeRules
from filmloom.llm.queries import bpe_round_trip
from filmloom.llm.tokenizer_file import TokenizerFile
from filmloom.session import create_small_df
from tests.llm.support import edge_case_documents, edge_case_rows
from tests.support import assert_same_rows, physical_plan, read_rows

FRAGMENTS = [
    *"ab '\n\t1.stlrevmdé漢\xa0\x85",
    "  ",
    "'ll",
    "'s",
    " the",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join))

# The third rule has higher priority than the rule that produces its left symbol.
MERGE_RULES = {(0, 0): 3, (1, 2): 4, (5, 1): 6, (0, 1): 5, (3, 3): 7, (4, 0): 8}


def naive_bpe_merge(symbols: list[int]) -> list[int]:
    ranks = {pair: rank for rank, pair in enumerate(MERGE_RULES)}
    while candidates := [
        (ranks[p], i, p) for i, p in enumerate(pairwise(symbols)) if p in ranks
    ]:
        _, i, pair = min(candidates)
        symbols = [*symbols[:i], MERGE_RULES[pair], *symbols[i + 2 :]]
    return symbols


def test_merges_leftmost_lowest_rank_pair_in_short_and_long_pieces():
    lengths = np.array([*range(1, 70), 255, 256, 257, 600] * 2)
    symbols = np.random.default_rng(1).choice([0, 0, 1, 2], lengths.sum())
    pieces = np.split(symbols, np.cumsum(lengths)[:-1])
    expected = [naive_bpe_merge(piece.tolist()) for piece in pieces]
    MergeRules(MERGE_RULES).apply(symbols, lengths)
    assert [piece[piece != REMOVED_ID].tolist() for piece in pieces] == expected


def test_cache_eviction_does_not_change_token_ids(tokenizer, library_ids, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 40)
    model = bpe.ByteBpe(tokenizer)
    rng = np.random.default_rng(2)
    for size in rng.integers(30, size=200):
        text = "".join(rng.choice([*FRAGMENTS, "x" * 50], size))
        assert model.encode(pa.array([text]))[0].tolist() == library_ids(text)


@settings(deadline=None, max_examples=150)
@given(st.lists(TEXTS, min_size=1))
def test_encoding_matches_reference_and_round_trips(tokenizer, library_ids, texts):
    model = bpe.load_bpe(tokenizer)
    ids, offsets = model.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == list(
        map(library_ids, texts)
    )
    assert model.decode(ids, offsets).to_pylist() == texts


def test_edge_case_rows_round_trip_without_shuffle(spark, tokenizer, library_ids):
    encoded = edge_case_documents(spark).withColumn(
        "ids", bpe.encode("text", tokenizer)
    )
    decoded = encoded.select("doc_id", "ids", bpe.decode("ids", tokenizer))
    assert_same_rows(
        decoded.collect(),
        [(doc_id, library_ids(t), t or "") for doc_id, t in edge_case_rows()],
    )
    assert "Exchange" not in physical_plan(decoded)
    assert decoded.filter("false").collect() == []


def test_decoding_partial_special_and_invalid_ids_matches_reference(
    spark, tokenizer, library
):
    partial_emoji_ids = library.encode("😀").ids[:1]
    id_lists = [partial_emoji_ids + [64], [50256, 64], [64, 99_999, 65]]
    df = create_small_df(
        spark, [[ids] for ids in (*id_lists, [None, -5, 64], None)], "ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [text for (text,) in df.select(bpe.decode("ids", tokenizer)).collect()] == [
        *expected,
        "a",
        "",
    ]


def test_invalid_utf8_encodes_as_replacement_character(spark, tokenizer, library_ids):
    malformed_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert malformed_df.select(bpe.encode("text", tokenizer)).first()[0] == library_ids(
        "a\ufffdb"
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_non_byte_level_tokenizers(name):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode("text", TokenizerFile.read(name))


def test_sample_digests_match_reference(spark, sample_dir, library_ids):
    def build_expected_row(row):
        ids = library_ids(row["text"])
        payloads = (struct.pack(f"<{len(ids)}I", *ids), row["text"].encode())
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    rows = read_rows(sample_dir, "documents")
    assert_same_rows(
        bpe_round_trip(spark, sample_dir).collect(), map(build_expected_row, rows)
    )
