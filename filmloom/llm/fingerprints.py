"""Weighted MinHash fingerprints (consistent weighted sampling, Ioffe, ICDM 2010) in pure Spark SQL.

A text is a bag of lowercased words, each weighted by its count. For every sample, each word draws r
and c from Gamma(2, 1) and b from Uniform(0, 1), seeded independently of the text. For weight w:

    t = floor(ln w / r + b)        ln a = ln c - r (t - b + 1)

The sample is the (word, t) that minimizes a. The probability that two texts share a sample equals
their weighted Jaccard similarity: the sum of the minimum weights over the sum of the maximum ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    expr,
    get,
    inline,
    lit,
    log,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from filmloom.functions.names import column
from filmloom.llm.words import bind_once, null_to_empty, split_words

# The minimum a identifies its (word, t), and is stored as a hash of this many bytes.
SAMPLE_BYTES = 2

# The minimum a times the text's total weight is exponentially distributed with mean 1. It exceeds
# this threshold in one in ten billion samples, so words whose lower bound is higher are pruned
# without computing logarithms.
_PRUNING_THRESHOLD = 23


def weighted_fingerprints(
    docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), samples: int = 64
) -> DataFrame:
    """Return the `keep` columns plus the `text_sha256` and `fingerprint` of each row's full `text`.

    Both outputs are binary. Words are counted within the row and sampled map-side, so only one
    small row per document is shuffled. The `keep` columns become grouping keys, so pass only a few.

    Identical texts have identical fingerprints, and null is treated as an empty string. All texts
    without words share one fingerprint. Duplicate rows are preserved, empty input yields an empty
    result, and the two outputs replace any `keep` columns of the same name.
    """
    keep = [name for name in keep if name.lower() not in ("text_sha256", "fingerprint")]
    key_aliases = {f"key_{i}": name for i, name in enumerate(keep)}
    bags_df = docs.select(
        *(column(name).alias(alias) for alias, name in key_aliases.items()),
        unhex(sha2(null_to_empty("text"), 256)).alias("text_sha256"),
        inline(array(_bag_of_words("text"))),
    ).withColumn("task", spark_partition_id())
    # Count duplicate rows per partition so that no group grows larger than one partition.
    group_keys = [*key_aliases, "text_sha256", "task"]
    run_start = coalesce(get("run_ends", col("place") - 1), lit(0))
    weight = col("run_end") - run_start
    terms_df = bags_df.select(
        "*", posexplode_outer("run_ends").alias("place", "run_end")
    ).select(
        *group_keys,
        "place",
        element_at("terms", col("run_end")).alias("term"),
        log(weight).alias("log_weight"),
        (_PRUNING_THRESHOLD * weight.cast("double") / size("terms")).alias("hopeless"),
    )
    min_log_a = array(
        *(expr(f"min({_log_a_sql(sample_idx)})") for sample_idx in range(samples))
    )
    sampled_df = terms_df.groupBy(*group_keys).agg(
        count_if(col("place") == 0).alias("copies"), min_log_a.alias("least")
    )
    hex_hashes = transform("least", lambda log_a, i: _hex_digits(xxhash64(i, log_a)))
    return sampled_df.select("*", explode(sequence(lit(1), "copies"))).select(
        *(col(alias).alias(name) for alias, name in key_aliases.items()),
        "text_sha256",
        unhex(array_join(hex_hashes, "")).alias("fingerprint"),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""
    sample_pattern = lit("." * 2 * SAMPLE_BYTES)
    samples = (
        regexp_extract_all(F.hex(fingerprint), sample_pattern, 0)
        for fingerprint in (left, right)
    )
    matches = zip_with(*samples, lambda x, y: x == y)
    return bind_once(
        matches,
        lambda flags: array_size(array_remove(flags, False)) / array_size(flags),
    )


def _bag_of_words(text_col: str) -> Column:
    """Return the sorted word hashes and the end position of each run of equal hashes.

    A text without words is treated as a single empty word.
    """

    def with_run_ends(terms: Column) -> Column:
        positions = sequence(lit(1), size(terms))
        run_ends = F.filter(
            positions, lambda pos: ~get(terms, pos - 1).eqNullSafe(get(terms, pos))
        )
        return struct(terms.alias("terms"), run_ends.alias("run_ends"))

    def hash_and_sort(words: Column) -> Column:
        non_empty_words = when(size(words) > 0, words).otherwise(array(lit("")))
        return sort_array(transform(non_empty_words, lambda word: xxhash64(word)))

    return bind_once(
        bind_once(split_words(lower(text_col)), hash_and_sort), with_run_ends
    )


def _log_a_sql(sample_idx: int) -> str:
    """Build the SQL for a term's ln a in one sample, which is null if the term is pruned.

    If p is the product of two uniforms, -ln p is a gamma variate. Logarithms dominate the cost, so
    two log-free lower bounds on a are checked first. Both rely on c >= 1 - exp(-c).

    - Since t + 1 - b is at most ln w / r + 1, a is at least c exp(-r) / w.
    - Most terms have w = 1, and so t = 0. With s = exp(r / 4), a is then c / (s ^ (1 - b)) ^ 4, and
      s ^ (1 - b) is at most 1 + (1 - b) (s - 1).
    """

    def uniform_pair_sql(draw_idx: int) -> list[str]:
        hash_sql = f"xxhash64({3 * sample_idx + draw_idx}, term)"
        halves = (f"shiftrightunsigned({hash_sql}, 32)", f"({hash_sql} & {2**32 - 1}L)")
        return [f"(({half} + 0.5D) * {2.0**-32}D)" for half in halves]

    exp_minus_r, exp_minus_c = (
        " * ".join(uniform_pair_sql(draw_idx)) for draw_idx in (0, 1)
    )
    r = f"(-ln({exp_minus_r}))"
    c = f"(-ln({exp_minus_c}))"
    b = uniform_pair_sql(2)[0]
    s = f"1 / sqrt(sqrt({exp_minus_r}))"
    return f"""float(CASE
        WHEN {exp_minus_r} * (1 - {exp_minus_c}) > hopeless THEN NULL
        WHEN log_weight > 0 THEN ln({c}) - {r} * (floor(log_weight / {r} + {b}) - {b} + 1)
        WHEN sqrt(sqrt((1 - {exp_minus_c}) / hopeless)) > 1 + (1 - {b}) * ({s} - 1) THEN NULL
        ELSE ln({c}) - {r} * (1 - {b})
    END)"""


def _hex_digits(hash_col: Column) -> Column:
    return lpad(
        F.hex(shiftrightunsigned(hash_col, 64 - 8 * SAMPLE_BYTES)),
        2 * SAMPLE_BYTES,
        "0",
    )
