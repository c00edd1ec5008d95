"""Cached token counting, so that each distinct text is tokenized only once."""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, make_valid_utf8, sha2, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from filmloom.llm.bpe import ENCODING_SLICE_BYTES, is_byte_bpe, load_bpe
from filmloom.llm.carry import PASSTHROUGH_COLUMN, pack_passthrough, unpack_passthrough
from filmloom.llm.tasks import map_slices
from filmloom.llm.tokenizer_file import TokenizerFile
from filmloom.llm.words import null_to_empty
from filmloom.operators import joins
from filmloom.session import ROW_INDEX_COL, has_data, materialize, create_small_df

CACHE_SCHEMA = "content_digest binary, n_tokens bigint, tokenizer_digest string"


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    keep: tuple[str, ...] = ("doc_id",),
    normalise: Callable[[Column], Column] = make_valid_utf8,
) -> DataFrame:
    """Return each row's `keep` columns and `n_tokens`, the token count of its normalised `text`.

    `cache_dir` stores counts keyed by the digests of the normalised content and the tokenizer
    version. Each distinct uncached text is encoded once and its count is appended to the cache. No
    special tokens are added and nothing is truncated. The default `normalise` only replaces invalid
    UTF-8 bytes; a more aggressive one lets more texts share a cache entry.

    Null text is treated as empty and has no tokens. Duplicate rows are preserved, empty input gives
    empty output, and `n_tokens` overwrites a `keep` column of the same name. Interrupted or
    concurrent runs can leave missing or duplicate cache entries, but neither affects the counts.
    """
    spark = docs.sparkSession
    version = tokenizer.version_digest
    content = normalise(null_to_empty("text"))
    digest = unhex(sha2(content, 256))
    keyed_df = materialize(pack_passthrough(docs, keep, content_digest=digest))
    digests_df = keyed_df.select("content_digest").distinct()
    misses_df = materialize(
        digests_df.join(
            _read_cache(spark, cache_dir, version), "content_digest", "left_anti"
        )
    )

    if miss_count := misses_df.count():
        texts_df = docs.select(digest.alias("content_digest"), content.alias("content"))
        n_tokens = map_slices(
            lambda batch: _make_token_counter(tokenizer)(batch),
            "content",
            "bigint",
            ENCODING_SLICE_BYTES,
        )
        use_broadcast = miss_count <= min(joins.BROADCAST_ROWS, keyed_df.count() / 2)
        entries_df = _select_cache_miss_texts(
            texts_df, misses_df, use_broadcast
        ).select(
            "content_digest",
            n_tokens.alias("n_tokens"),
            lit(version).alias("tokenizer_digest"),
        )
        entries_df.write.parquet(
            cache_dir, mode="append", partitionBy="tokenizer_digest"
        )

    counts_df = _read_cache(spark, cache_dir, version).distinct()
    joined_df = joins.salted_join(
        keyed_df, counts_df, ["content_digest"], spread_by=ROW_INDEX_COL
    )
    return unpack_passthrough(
        joined_df.select(PASSTHROUGH_COLUMN, "n_tokens"), "n_tokens"
    )


def _read_cache(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    if not has_data(spark, cache_dir):
        return create_small_df(spark, [], CACHE_SCHEMA).drop("tokenizer_digest")
    entries_df = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    return entries_df.filter(col("tokenizer_digest") == version).drop(
        "tokenizer_digest"
    )


def _select_cache_miss_texts(
    texts_df: DataFrame, misses_df: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Return one text per cache miss, deduplicating within each task before any text is shuffled.

    With `use_broadcast`, the misses are broadcast so that cache-hit texts are not shuffled at all.
    """
    join_keys = ["content_digest"]
    if use_broadcast:
        return texts_df.join(
            broadcast(misses_df), join_keys, "left_semi"
        ).dropDuplicates(join_keys)
    return texts_df.dropDuplicates(join_keys).join(misses_df, join_keys, "left_semi")


@lru_cache(maxsize=2)
def _make_token_counter(tokenizer: TokenizerFile) -> Callable[[pa.Array], pa.Array]:
    if is_byte_bpe(tokenizer):
        return lambda texts: pa.array(np.diff(load_bpe(tokenizer).encode(texts)[1]))
    if tokenizer.library == "sentencepiece":
        model, options = SentencePieceProcessor(model_proto=tokenizer.content), {}
    else:
        model, options = Tokenizer.from_buffer(tokenizer.content), {
            "add_special_tokens": False
        }
        model.no_truncation()
        model.no_padding()
    return lambda texts: pa.array(
        len(model.encode(text, **options)) for text in texts.to_pylist()
    )
