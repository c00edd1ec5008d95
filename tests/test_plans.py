"""Tests that physical plans scale to large tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from filmloom.audits.matches import title_disagreements
from filmloom.plans import queries
from filmloom.reports.films import top_films_per_genre
from filmloom.session import CHECKPOINT_DIR_KEY, materialize, create_scratch_dir
from tests.support import physical_plan


@pytest.fixture(autouse=True)
def whole_plans(settings, without_broadcasts):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture
def plans_of(spark, sample_dir, monkeypatch):
    """Return a function that concatenates the physical plans of a query and its intermediate writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return lambda query: "".join([physical_plan(query(spark, sample_dir)), *plans])


def test_movies_with_ratings_runs_in_jvm_and_parses_each_record_once(plans_of):
    plan = plans_of(queries.movies_with_ratings)
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast|SinglePartition", plan)
    assert plan.count("from_json") == 1
    for source in ("infoboxes", "film_catalog", "film_ratings"):
        assert plan.count(f"{source}.parquet") == 1


def test_partial_limits_and_aggregates_run_before_shuffle(plans_of):
    plan = plans_of(top_films_per_genre)
    for key, operator_pattern in [
        ("imdb_id", "WindowGroupLimit .* Partial"),
        ("genre", "WindowGroupLimit .* Partial"),
        ("movie_id", "HashAggregate.*partial_sum"),
    ]:
        assert re.search(
            rf"Exchange hashpartitioning\({key}#.*\n.*{operator_pattern}", plan
        ), key


def test_scans_use_column_pruning_and_predicate_pushdown(plans_of):
    assert "rated_epoch" not in plans_of(queries.rating_counts)
    plan = plans_of(title_disagreements)
    assert "overview" not in plan
    assert re.search(r"PushedFilters: \[.*EqualTo\(adult,False\)", plan)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "stage")
