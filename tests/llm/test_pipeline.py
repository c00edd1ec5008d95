"""End-to-end tests that each pipeline stage takes effect and preserves clean documents."""

from pyspark.sql.functions import col, lit, nullif

import corpus_pipeline
from filmloom.session import materialize, create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def write_corpus(spark, folder, texts: list, doc_ids: list, labels: list[tuple]) -> str:
    source = nullif(col("doc_id") % 3, lit(0))
    docs = documents(spark, texts, doc_ids).withColumn("source", source)
    with_conflicting_columns(docs).write.parquet(f"{folder}/documents.parquet")
    create_small_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path, library_ids):
    # The toxic examples are synthetic test data.
    clean = {i: generate_text(i) for i in range(40)} | {
        40: generate_text(40, 20_000),
        None: generate_text(41),
    }
    toxic = {i: f"{generate_text(i)} you stupid idiot" for i in range(100, 130)}
    duplicates = {
        200: generate_text(1),
        201: generate_text(2).upper(),
        202: generate_text(3) + " more",
    }
    low_quality = dict(enumerate(EDGE_CASE_TEXTS, 300))
    rows = [*(clean | toxic | duplicates | low_quality).items(), (5, generate_text(5))]
    labels = [
        (doc_id, int(doc_id in toxic)) for doc_id in (*range(30), *range(100, 120))
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [text for _, text in rows],
        [doc_id for doc_id, _ in rows],
        labels,
    )

    docs = raw_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = [doc_id for doc_id, _ in rows]
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, (low_quality, toxic, [*duplicates, 5]), strict=True
    ):
        docs = materialize(stage(spark, docs, data_dir))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs.dtypes == raw_docs.dtypes
        assert sorted(
            str(doc_id) for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        ) == sorted(map(str, remaining_ids))

    token_counts = packing_stage(spark, docs, data_dir).groupBy("doc_id").sum("length")
    assert dict(token_counts.collect()) == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in clean.items()
    }


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    pieces = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert "sequence_id" in pieces.columns and pieces.collect() == []
