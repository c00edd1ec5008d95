"""Queries that run the corpus operators with production settings on a directory of input tables.

The directory contains `documents` (doc_id, text, source), `labels` (doc_id, toxic) and `pages`
(page_id, url, html), each stored as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
)

from filmloom.llm import bpe
from filmloom.llm.language_model import score_texts, train_language_model
from filmloom.llm.minmax import SimilarityConfig
from filmloom.llm.near_duplicates import cluster_near_duplicates
from filmloom.llm.packing import pack_documents
from filmloom.llm.quality import evaluate_quality
from filmloom.llm.token_counts import count_tokens
from filmloom.llm.tokenizer_file import TokenizerFile
from filmloom.llm.toxicity import ToxicityModel, train_toxicity_model
from filmloom.llm.warc import read_warc, write_warc
from filmloom.llm.words import null_to_empty
from filmloom.session import create_scratch_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    tokenizer = TokenizerFile.read(TOKENIZER_FILE)
    token_ids = bpe.encode("text", tokenizer, packed=True)
    encoded_df = read_corpus(spark, data_dir).select("doc_id", token_ids.alias("ids"))
    return encoded_df.select(
        "doc_id",
        (length("ids") / bpe.ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode("ids", tokenizer), 256).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to `output_dir` or a scratch directory and return record metadata."""
    warc_dir = output_dir or create_scratch_dir(spark, "warc")
    write_warc(read_corpus(spark, data_dir, "pages"), warc_dir)
    digest = coalesce(sha1("payload"), "payload_digest").alias("payload_digest")
    records_df = read_warc(spark, warc_dir)
    return records_df.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, using the cache in `cache_dir` or a new one."""
    n_bytes = octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes")
    counts_df = count_tokens(
        read_corpus(spark, data_dir).select("doc_id", "text", n_bytes),
        TokenizerFile.read(TOKENIZER_FILE),
        cache_dir or create_scratch_dir(spark, "token-counts"),
        keep=("doc_id", "n_bytes"),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on six of seven folds."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", _is_held_out(folds=7, fold=2)
    )
    model = train_language_model(docs.filter(~col("held_out")))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model, keep=("doc_id", "held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether its text and source pass the checks.

    `base_failed` flags texts that are too short or too repetitive, regardless of the other rules.
    """
    base_rules = lit(["too_short", "repeated_words"])
    return evaluate_quality(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        "host_failure_rate",
        "host_blocked",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    return pack_with_checksums(read_corpus(spark, data_dir)).drop("ids")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.85."""
    return cluster_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on four of five folds."""
    score = toxicity_model(spark, data_dir).score("text").alias("score")
    scored_df = read_corpus(spark, data_dir).select(
        "doc_id", _is_held_out(folds=5, fold=0), score
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the `labels` table, holding out a fifth for evaluation."""
    labels = read_corpus(spark, data_dir, "labels").filter(
        ~_is_held_out(folds=5, fold=0)
    )
    return train_toxicity_model(read_corpus(spark, data_dir), labels)


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents into 1024-token sequences, returning chunks with token ids and their CRC-32."""
    chunks_df = pack_documents(docs, TokenizerFile.read(TOKENIZER_FILE))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether a row's `doc_id` hashes to the given fold. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )
