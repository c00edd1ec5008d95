"""Tests for text quality metrics, rule thresholds and host blocking."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count_if, expr, lit, md5

from filmloom.llm.quality import (
    MEASURES,
    fit_beta_prior,
    drop_low_quality,
    evaluate_quality,
    url_host,
)
from filmloom.llm.queries import quality_verdicts
from filmloom.session import create_small_df
from filmloom.statements import load_statement
from tests.llm.support import (
    assert_matches_corpus_sql,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import physical_plan, collect_sorted_rows

NULL_HOST_SQL = "CAST(NULL AS string)"


def make_numbered_words(count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_computes_quality_metrics(spark):
    eight_words = make_numbered_words(8)
    cases = {
        None: (0, 0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0, 0),
        "é😀\xa0x <b>#\x0bz": (3, 9, 3, 1, 0, 0),
        "a\n\na\n \n \na \nA\na": (5, 5, 0, 5, 2, 0),
        "x " * 8: (8, 8, 0, 1, 0, 0),
        "x " * 9: (9, 9, 0, 1, 0, 9),
        f"{eight_words} gap {eight_words} end": (18, 38, 0, 1, 0, 16),
        f"{make_numbered_words(7)} a {make_numbered_words(7)} b": (16, 30, 0, 1, 0, 0),
        f"{eight_words}\n{eight_words.upper()}": (16, 32, 0, 2, 0, 0),
    }
    evaluated = evaluate_quality(documents(spark, list(cases)), expr(NULL_HOST_SQL))
    assert [
        row[1:] for row in collect_sorted_rows(evaluated, "doc_id", *MEASURES)
    ] == list(cases.values())


def test_thresholds_are_inclusive(spark):
    repeated_phrase = f"{make_numbered_words(15)} gap {make_numbered_words(15)} "
    cases = {
        make_numbered_words(20): [],
        make_numbered_words(19): ["too_short"],
        repeated_phrase + make_numbered_words(69, "v"): [],
        repeated_phrase + make_numbered_words(68, "v"): ["repeated_words"],
        make_numbered_words(20) + "#####": [],
        make_numbered_words(20) + "######": ["symbols"],
        make_numbered_words(20) + "\nx" * 3: [],
        make_numbered_words(20) + "\nx" * 4: ["repeated_lines"],
    }
    evaluated = evaluate_quality(documents(spark, list(cases)), expr(NULL_HOST_SQL))
    actual = [
        row[1:]
        for row in collect_sorted_rows(evaluated, "doc_id", "failed_rules", "kept")
    ]
    assert actual == [
        (failed_rules, not failed_rules) for failed_rules in cases.values()
    ]


def test_blocks_only_hosts_with_confidently_high_failure_rate(spark):
    page_counts = {f"fine{i}": (27, 3) for i in range(12)} | {
        "spam": (5, 45),
        "unlucky": (1, 2),
    }
    rows = [
        (f"https://WWW.{host}.example/{i}", generate_text(i, 30 if i < n_good else 5))
        for host, (n_good, n_bad) in page_counts.items()
        for i in range(n_good + n_bad)
    ]
    rows += [("http://fine0.example/missing", "Not found")] * 200 + [
        ("no address", generate_text(1))
    ]
    docs = create_small_df(spark, rows, "url string, text string").withColumn(
        "site", url_host("url")
    )
    evaluated = evaluate_quality(docs, "site", keep=("site",))
    host_stats = evaluated.groupBy("site", "host_blocked", "host_failure_rate").agg(
        count_if("kept")
    )
    actual = {site: stats for site, *stats in host_stats.collect()}
    assert [site for site, (blocked, _, _) in actual.items() if blocked] == [
        "spam.example"
    ]
    assert actual["spam.example"][2] == 0 and actual["fine0.example"][2] == 27
    assert (
        0.2 < actual["unlucky.example"][1] < 0.5 and actual["unlucky.example"][2] == 1
    )
    assert actual[None] == [False, None, 1]
    assert collect_sorted_rows(
        drop_low_quality(docs, "site"), "site"
    ) == collect_sorted_rows(evaluated.filter("kept"), "site")


def test_text_is_not_shuffled_when_hosts_exceed_broadcast_threshold(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "8kb"})
    source = md5(col("id").cast("string")).alias("source")
    filtered = drop_low_quality(
        spark.range(2000).select(source, lit(make_numbered_words(20)).alias("text"))
    )
    assert (
        "Exchange hashpartitioning" not in physical_plan(filtered)
        and filtered.count() == 2000
    )


def test_fit_beta_prior_recovers_parameters_from_simulated_hosts(spark):
    rng = np.random.default_rng(3)
    text_counts = rng.integers(1, 40, 5000)
    failure_counts = rng.binomial(text_counts, rng.beta(2, 8, len(text_counts)))
    rows = np.column_stack([text_counts, failure_counts]).tolist()
    prior = fit_beta_prior(
        create_small_df(spark, rows, "texts bigint, failures bigint")
    )
    assert prior == pytest.approx((0.2, 10), rel=0.15)


def test_drop_low_quality_preserves_schema_and_passing_rows(spark):
    docs = edge_case_documents(spark).withColumn("source", lit("one"))
    filtered = drop_low_quality(docs)
    assert filtered.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered) == collect_sorted_rows(
        docs.filter("doc_id = 20 OR doc_id IS NULL")
    )
    assert drop_low_quality(docs.filter("false")).collect() == []


def test_sample_metrics_match_reference_sql_and_high_quality_texts_are_kept(
    spark, sample_dir
):
    evaluated = quality_verdicts(spark, sample_dir)
    assert_matches_corpus_sql(evaluated, load_statement("text_measures"), sample_dir)
    labelled = evaluated.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rates_df = labelled.groupBy("base_failed", "quality").agg(
        avg(col("kept").cast("int"))
    )
    pass_rates = {row[:2]: row[2] for row in pass_rates_df.collect()}
    assert (
        pass_rates[False, 1] > 0.99
        and pass_rates[False, 0] < 0.1
        and pass_rates[True, 0] == 0
    )
