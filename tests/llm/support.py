"""Synthetic documents and pure-Python reference implementations for the operator tests."""

import random
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from filmloom.session import create_small_df
from tests.support import assert_same_rows

# Covers null and blank text, unusual whitespace and scripts, a special token literal, a very long
# word and a very long document.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "ÉTÉ été\N{NO-BREAK SPACE}x\N{IDEOGRAPHIC SPACE} 漢字 😀\x00 \x1c\x85 ²\r\n",
    "It's  <|endoftext|> they'll ''re 'D 12,5\n\n end  ",
    "ab" * 3000,
    " ".join(f"w{i * i % 9973}" for i in range(30_000)),
]

# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "carried row row_no file file_id host kept score node text_hash n_tokens length _metadata"
    " a.b a`b"
).split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate a deterministic pseudo-random word sequence that differs for each seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("bcdfgh", k=2)) + rng.choice("aeiou")
        for _ in range(num_words)
    )
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def documents(spark, texts: list, doc_ids: list | None = None) -> DataFrame:
    rows = zip(range(len(texts)) if doc_ids is None else doc_ids, texts, strict=True)
    return create_small_df(spark, list(rows), "doc_id bigint, text string").coalesce(3)


def edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate ID and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(1)),
        (20, generate_text(1)),
        (20, generate_text(2)),
        (None, generate_text(3)),
    ]


def edge_case_documents(spark) -> DataFrame:
    doc_ids, texts = zip(*edge_case_rows(), strict=True)
    return with_conflicting_columns(documents(spark, texts, doc_ids))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_matches_corpus_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    expected = connection.sql(sql)
    assert_same_rows(df.select(*expected.columns).collect(), expected.fetchall())
