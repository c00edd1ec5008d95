"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the landed tables directory, and processes
the full output of the previous stage. Every stage except the last only filters `docs`, leaving its
columns unchanged. All stages accept empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from filmloom.llm.near_duplicates import drop_near_duplicates
from filmloom.llm.packing import assemble_sequences
from filmloom.llm.quality import drop_low_quality
from filmloom.llm.queries import pack_with_checksums, read_corpus, toxicity_model
from filmloom.llm.toxicity import drop_toxic
from filmloom.session import build_session, materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, fail a quality rule or come from a blocked source."""
    return drop_low_quality(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the landed labels. No-op without labels."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the lowest id."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into 1024-token sequences, returning segments with their ids."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the landed documents, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a directory of landed tables and write the sequences to a new one."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True)
    parser.add_argument("--output", required=True)
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
