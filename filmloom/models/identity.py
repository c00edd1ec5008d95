"""Entity resolution: find rows that refer to the same film even though their ids do not match."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from filmloom.functions.cells import as_string, cell
from filmloom.functions.text import normalize_title
from filmloom.operators.components import connected_components
from filmloom.operators.joins import salted_join
from filmloom.operators.records import RECORD_COL
from filmloom.operators.similarity import similarity_join
from filmloom.plans.catalog import clean_catalog
from filmloom.plans.infoboxes import extract_imdb_id
from filmloom.plans.queries import read_catalog, read_history, read_records
from filmloom.session import materialize

MIN_TITLE_SIMILARITY = Fraction(7, 10)


def identity_clusters(catalog: DataFrame) -> DataFrame:
    """Assign each `id` in the cleaned catalog to a cluster of ids linked by shared `imdb_id`s."""
    id_pairs = materialize(
        catalog.select("id", "imdb_id").dropna(subset="id").distinct()
    )
    non_null_pairs = id_pairs.dropna()
    # Link each id to the smallest id with the same imdb_id (its anchor) to avoid an all-pairs join.
    anchors = non_null_pairs.groupBy("imdb_id").agg(F.min("id").alias("anchor"))
    edges = salted_join(non_null_pairs, anchors, ["imdb_id"], spread_by="id").select(
        "id", "anchor"
    )
    components = connected_components(edges).toDF("id", "component")

    # Count each imdb_id only at its anchor, so that it is counted once per cluster.
    anchor_counts = anchors.groupBy(col("anchor").alias("id")).agg(
        count("*").alias("imdb_ids")
    )
    members = materialize(
        id_pairs.select("id")
        .distinct()
        .join(anchor_counts, "id", "left")
        .join(components, "id", "left")
        .withColumns({"component": coalesce("component", "id")})
        .fillna(0, subset="imdb_ids")
    )
    clusters = members.groupBy("component").agg(
        F.min("id").alias("cluster_id"),
        count("*").alias("id_count"),
        F.sum("imdb_ids").alias("imdb_id_count"),
    )
    labelled = salted_join(
        members.drop("imdb_ids"), clusters, ["component"], spread_by="id"
    )
    return labelled.drop("component")


def propose_title_matches(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return (`record_no`, `row_no`, `similarity`) title matches for records unmatched by id."""
    record_titles = materialize(
        records.select(
            "record_no",
            extract_imdb_id().alias("imdb_id"),
            normalize_title(as_string(cell(RECORD_COL, "title"))).alias("text"),
        )
    )
    catalog_ids = catalog.select("imdb_id").distinct()
    left = salted_join(
        record_titles, catalog_ids, ["imdb_id"], "left_anti", spread_by="record_no"
    )
    right = catalog.select("row_no", normalize_title(col("title")).alias("text"))
    matches = similarity_join(left, right, MIN_TITLE_SIMILARITY)

    for df, text_col, id_col in (
        (left, "left_text", "record_no"),
        (right, "right_text", "row_no"),
    ):
        titles = df.select(id_col, col("text").alias(text_col))
        matches = salted_join(titles, matches, [text_col], spread_by=id_col)
    return matches.select("record_no", "row_no", "similarity")


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster catalog ids that refer to the same film, across the initial load and all uploads."""
    history = read_history(spark, data_dir, "film_catalog", "catalog_uploads")
    return identity_clusters(clean_catalog(history))


def fuzzy_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose catalog matches by title similarity for infoboxes with no match on `imdb_id`."""
    return propose_title_matches(
        read_records(spark, data_dir), read_catalog(spark, data_dir)
    )


QUERIES = (film_identity_clusters, fuzzy_title_matches)
