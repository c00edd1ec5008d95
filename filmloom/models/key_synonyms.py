"""Suggest which unknown infobox keys are synonyms of the known keys used in cleaning.

Candidates are scored on three signals: name similarity, value similarity, and how rarely a record
has conflicting values under the two keys. Unknown keys are compared only with the fixed list of
known keys, so the cost scales with the number of records rather than the number of key pairs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    isnotnull,
    lit,
    lower,
    map_filter,
    regexp_extract_all,
    sqrt,
    transform_values,
    try_element_at,
    xxhash64,
)

from filmloom.functions.arrays import collection_literal
from filmloom.functions.cells import as_list
from filmloom.functions.text import jaccard, normalize_title, text_shape, trigrams
from filmloom.operators.aggregates import dedupe_keep_first, pivot_aggregates
from filmloom.operators.records import (
    RECORD_COL,
    explode_keys,
    merge_synonym_keys,
    parse_records,
)
from filmloom.plans.infoboxes import (
    ALTERNATE_TITLE_KEYS,
    FIELDS,
    SYNONYMS,
    film_records,
)
from filmloom.plans.queries import read_history
from filmloom.session import materialize

KNOWN_KEYS = tuple(FIELDS.values())

# Weights for key name, value word and value shape similarity. The maximum score is 1.
WEIGHTS = {"name_similarity": 0.4, "word_similarity": 0.3, "shape_similarity": 0.3}

# Pseudo-count of conflicting records added to every key, so that rare keys score lower.
PRIOR_CONFLICTS = 2

MIN_SCORE = 0.3


def propose_synonyms(records: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return each unknown `key_name`'s best `known_key` and metrics, if it reaches `min_score`."""
    list_values = transform_values(RECORD_COL, lambda _, value: as_list(value))
    filtered_record = map_filter(
        list_values,
        lambda key, value: isnotnull(value) & ~key.isin(*ALTERNATE_TITLE_KEYS),
    )
    normalized = materialize(
        merge_synonym_keys(records, SYNONYMS).select(filtered_record.alias(RECORD_COL))
    )

    pair_cols = ["key_name", "known_key"]
    name_trigrams = [trigrams(normalize_title(col(key))) for key in pair_cols]
    similarity = sum(col(name) * weight for name, weight in WEIGHTS.items())
    record_count = col("record_count")
    non_conflict_rate = (record_count - col("conflict_count")) / (
        record_count + PRIOR_CONFLICTS
    )
    scored = (
        _count_conflicts(normalized)
        .join(_value_similarity(normalized), pair_cols, "left")
        .withColumn("name_similarity", jaccard(*name_trigrams))
        .fillna(0.0, subset=list(WEIGHTS))
        .withColumn("score", similarity * non_conflict_rate)
    )
    best_matches = dedupe_keep_first(scored, ["key_name"], [desc("score"), "known_key"])
    return best_matches.filter(col("score") >= min_score).select(
        *pair_cols, "score", *WEIGHTS, "record_count", "conflict_count"
    )


def suggest_key_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose additions to the synonym rules from the film records of all loads."""
    records = parse_records(
        read_history(spark, data_dir, "infoboxes", "infobox_uploads")
    )
    return propose_synonyms(film_records(records))


def _is_known_key() -> Column:
    return col("key_name").isin(*KNOWN_KEYS)


def _count_conflicts(records: DataFrame) -> DataFrame:
    """Count each unknown key's records and, per known key, those where the two values differ."""
    known_value = try_element_at("whole", "known_key")
    return (
        explode_keys(records.withColumn("whole", col(RECORD_COL)))
        .filter(~_is_known_key())
        .withColumn(
            "known_key", explode(collection_literal(KNOWN_KEYS, "array<string>"))
        )
        .groupBy("key_name", "known_key")
        .agg(
            count("*").alias("record_count"),
            count_if(known_value != col("cell")).alias("conflict_count"),
        )
    )


def _value_similarity(records: DataFrame) -> DataFrame:
    """Compute cosine similarities of value word and shape counts per (unknown, known) key pair."""
    value_text = array_join("cell", " ")
    features_by_view = create_map(
        *(
            lit("word_similarity"),
            regexp_extract_all(lower(value_text), lit(r"\p{L}+"), 0),
        ),
        *(lit("shape_similarity"), array(text_shape(value_text))),
    )
    counts = materialize(
        explode_keys(records)
        .select("key_name", explode(features_by_view).alias("view", "features"))
        .withColumn("feature", explode("features"))
        .groupBy("key_name", "view", xxhash64("feature").alias("feature"))
        .agg(count("*").cast("double").alias("weight"))
    )
    norms = counts.groupBy("key_name", "view").agg(
        sqrt(F.sum(F.pow("weight", 2))).alias("norm")
    )
    known_counts = counts.filter(_is_known_key()).toDF(
        "known_key", "view", "feature", "known_weight"
    )
    known_norms = norms.filter(_is_known_key()).toDF("known_key", "view", "known_norm")
    cosine = col("product") / (col("norm") * col("known_norm"))
    return (
        counts.filter(~_is_known_key())
        .join(known_counts, ["view", "feature"])
        .groupBy("key_name", "known_key", "view")
        .agg(F.sum(col("weight") * col("known_weight")).alias("product"))
        .join(norms, ["key_name", "view"])
        .join(known_norms, ["known_key", "view"])
        .groupBy("key_name", "known_key")
        .agg(*pivot_aggregates("view", cosine, ["word_similarity", "shape_similarity"]))
    )


QUERIES = (suggest_key_synonyms,)
