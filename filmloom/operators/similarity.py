"""Exact Jaccard similarity join on trigram sets.

When each text's trigrams are sorted by ascending frequency, two similar texts must share two
trigrams in their prefixes (prefix filtering: Xiao, Wang, Lin and Yu, WWW 2008; Wang, Li and Feng,
SIGMOD 2012). These pairs of rare trigrams form the join key, which stays selective even when the
tables are much larger than a language's few thousand trigrams. The filter has no false negatives,
and every candidate pair is then verified against the full trigram sets.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    bool_or,
    ceil,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from filmloom.functions.generators import pushdown_barrier
from filmloom.functions.text import jaccard, trigrams
from filmloom.operators.columns import prefix_columns
from filmloom.operators.joins import Salting, salted_join
from filmloom.session import materialize

# Larger sets would generate too many trigram pairs, so they join each other on single trigrams.
LARGE_SET_SIZE = 64


def similarity_join(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (`left_text`, `right_text`, `similarity`) where Jaccard similarity >= `threshold`.

    Both inputs must have a `text` column. Texts are deduplicated, so each pair appears once.
    """
    combined = left.select("text", lit(True).alias("is_left")).unionByName(
        right.select("text", lit(False).alias("is_left"))
    )
    texts = materialize(
        combined.groupBy("text")
        .agg(
            bool_or("is_left").alias("on_left"),
            (~bool_and("is_left")).alias("on_right"),
        )
        .withColumns(
            {"id": monotonically_increasing_id(), "grams": trigrams(col("text"))}
        )
    )
    signatures = _build_signatures(
        materialize(_rarest_trigrams(texts, threshold)), threshold
    )
    candidates = id_pairs = materialize(_find_candidate_pairs(signatures, threshold))
    for side, other_side in (("left", "right"), ("right", "left")):
        side_df = _select_side(texts, side, "id", "text", "grams")
        join_key = f"{side}_id"
        salting = Salting.measure(id_pairs, join_key)
        candidates = salted_join(
            candidates,
            side_df,
            [join_key],
            spread_by=f"{other_side}_id",
            salting=salting,
        )
    similarity = jaccard(col("left_grams"), col("right_grams"))
    return candidates.select(
        "left_text", "right_text", pushdown_barrier(similarity).alias("similarity")
    ).filter(col("similarity") >= float(threshold))


def _select_side(
    df: DataFrame, side: str, *cols: str, shared: Sequence[str] = ()
) -> DataFrame:
    """Select one join side's rows, prefixing `cols` with the side name but not `shared` columns."""
    return prefix_columns(
        df.filter(f"on_{side}").select(*shared, *cols), f"{side}_", exclude=shared
    )


def _min_overlap(ratio: Fraction, size: Column) -> Column:
    """Return `ceil(ratio * size)` as an integer."""
    return ceil(size * ratio.numerator / ratio.denominator).cast("int")


def _rarest_trigrams(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each text's set `size` and `rare` prefix: as many trigrams as a match may lack, plus two."""
    size = array_size("grams").alias("size")
    gram = explode("grams").alias("gram")
    grams = texts.select("id", "on_left", "on_right", size, gram)
    grams_with_counts = salted_join(
        grams, grams.groupBy("gram").count(), ["gram"], spread_by="id"
    )
    sorted_grams = sort_array(collect_list(struct("count", "gram")))["gram"]
    prefix_length = col("size") - _min_overlap(threshold, col("size")) + 2
    return grams_with_counts.groupBy("id", "on_left", "on_right", "size").agg(
        F.slice(sorted_grams, 1, prefix_length).alias("rare")
    )


def _build_signatures(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate one signature per pair of prefix trigrams; a self-pair represents a single trigram.

    `reach` is an upper bound on the overlap with another text if these are their first common trigrams.
    """
    size = col("size")
    first_idx = col("first")
    second_idx = col("second")
    last_idx = array_size("rare") - 1
    needs_singles = (size > LARGE_SET_SIZE) | (_min_overlap(threshold, size) < 2)
    needs_pairs = _min_overlap(threshold, size) <= LARGE_SET_SIZE
    second_indices = sequence(
        first_idx, when(needs_pairs, last_idx).otherwise(first_idx)
    )
    return (
        texts.withColumn("first", explode(sequence(lit(0), last_idx)))
        .withColumn("second", explode(second_indices))
        .filter((first_idx < second_idx) | needs_singles)
        .withColumn(
            "signature", xxhash64(get("rare", first_idx), get("rare", second_idx))
        )
        .withColumn("reach", size - second_idx + (first_idx < second_idx).cast("int"))
    )


def _find_candidate_pairs(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the id pairs that share a signature and can still meet the threshold.

    The overlap must cover a larger fraction of the smaller set, so that set needs fewer signatures.
    This prevents the many titles of one series from joining on their common words.
    """
    overlap_ratio = threshold / (1 + threshold)
    can_be_smaller = col("reach") >= _min_overlap(overlap_ratio, 2 * col("size"))

    def build_join_side(side: str, other_side: str) -> DataFrame:
        smaller_sides = when(can_be_smaller, lit([side, other_side])).otherwise(
            lit([other_side])
        )
        exploded = signatures.withColumn("smaller", explode(smaller_sides))
        return _select_side(
            exploded, side, "id", "size", "reach", shared=["signature", "smaller"]
        )

    # Hint a sort-merge join to avoid a broadcast: Spark's size estimates ignore the signature fan-out.
    left = build_join_side("left", "right").hint("merge")
    right = build_join_side("right", "left")
    required_overlap = _min_overlap(overlap_ratio, col("left_size") + col("right_size"))
    return (
        salted_join(right, left, ["signature", "smaller"], spread_by="right_id")
        .filter(least("left_reach", "right_reach") >= required_overlap)
        .select("left_id", "right_id")
        .distinct()
    )
