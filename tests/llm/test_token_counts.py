"""Tests that token counts match the tokenizer libraries and each text is encoded only once."""

import hashlib

import pytest
from pyspark.sql.functions import lower
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from filmloom.llm.queries import document_token_counts
from filmloom.llm.token_counts import CACHE_SCHEMA, count_tokens
from filmloom.llm.tokenizer_file import TokenizerFile
from filmloom.session import create_small_df
from tests.llm.support import documents, edge_case_documents, edge_case_rows
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def cache(tmp_path):
    return str(tmp_path / "cache")


def test_edge_case_counts_match_tokenizer_library(spark, tokenizer, library_ids, cache):
    output_columns = ("doc_id", "a.b", "carried", "n_tokens")
    counts_df = count_tokens(
        edge_case_documents(spark), tokenizer, cache, output_columns
    )
    assert counts_df.columns == list(output_columns)
    expected = [
        (doc_id, "a.b", "carried", len(library_ids(text)))
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(counts_df.collect(), expected)


def test_only_distinct_cache_misses_are_appended(
    spark, tokenizer, cache, without_broadcasts
):
    cache_sizes = []
    for texts in (["a b", "a b", None, ""], ["a b", "a b c", "a b c"], ["a b c"]):
        counts_df = count_tokens(documents(spark, texts), tokenizer, cache)
        assert collect_sorted_rows(counts_df) == [
            (i, len((t or "").split())) for i, t in enumerate(texts)
        ]
        cache_sizes.append(spark.read.parquet(cache).count())
    assert cache_sizes == [2, 3, 3]


def test_cache_hit_requires_same_content_and_tokenizer(spark, tokenizer, cache):
    # Seed the cache with deliberately wrong counts to detect cache hits. One entry is duplicated.
    fake_counts = [(b"a b", 77, tokenizer.version_digest)] * 2 + [
        (b"c d", 88, "another")
    ]
    entries = [(hashlib.sha256(text).digest(), *rest) for text, *rest in fake_counts]
    create_small_df(spark, entries, CACHE_SCHEMA).write.parquet(
        cache, partitionBy="tokenizer_digest"
    )
    counts_df = count_tokens(
        documents(spark, ["A b", "C d"]), tokenizer, cache, normalise=lower
    )
    assert collect_sorted_rows(counts_df) == [(0, 77), (1, 2)]


def test_shared_cache_isolates_entries_by_tokenizer(spark, cache):
    texts = ["", "Größe  matters <s> <|endoftext|>\n😀"]
    word_bpe, piece_bpe = map(
        TokenizerFile.read, ("word_bpe_49k.json", "piece_bpe_32k.model")
    )
    expected = {
        word_bpe: Tokenizer.from_buffer(word_bpe.content).encode_batch(
            texts, add_special_tokens=False
        ),
        piece_bpe: SentencePieceProcessor(model_proto=piece_bpe.content).encode(texts),
    }
    for tokenizer, encoded in expected.items():
        counts_df = count_tokens(documents(spark, texts), tokenizer, cache)
        assert collect_sorted_rows(counts_df) == list(enumerate(map(len, encoded)))


def test_empty_input_returns_no_counts(spark, tokenizer, cache):
    assert count_tokens(documents(spark, []), tokenizer, cache).collect() == []


def test_token_limit_is_inclusive(spark, tmp_path):
    documents(spark, [" a" * 512, " a" * 513, None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(document_token_counts(spark, str(tmp_path))) == [
        (0, 1024, 512, False),
        (1, 1026, 513, True),
        (2, 0, 0, False),
    ]
