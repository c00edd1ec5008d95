"""Document quality rules and host-level blocking, implemented in pure Spark SQL.

A host that mostly serves low-quality content is blocked, so its pages are dropped even if they
pass the rules. Each host's failure rate is first shrunk towards the mean across hosts, so that a
small host is not blocked because of a few bad pages.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_parse_url,
    var_pop,
    when,
    xxhash64,
)

from filmloom.llm.carry import PASSTHROUGH_COLUMN, pack_passthrough, unpack_passthrough
from filmloom.llm.words import WORD_PATTERN, bind_once, null_to_empty, split_words
from filmloom.operators.joins import salted_join
from filmloom.session import ROW_INDEX_COL, materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Lower and upper bounds on the prior's weight, as an equivalent number of documents.
PRIOR_WEIGHT_BOUNDS = (2.0, 10_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds.

    Symbol and repeat limits are percentages of the word count. The duplicate line limit is a
    percentage of the line count.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 25
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5

    def failed(self) -> Column:
        """Return the names of the rules that a row fails, based on its `MEASURES` columns."""
        n_words = col("n_words")
        n_lines = col("n_lines")
        checks = {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * col("n_symbols") > self.max_symbol_percent * n_words,
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * n_lines,
        }
        return array_compact(
            array(*(when(check, name) for name, check in checks.items()))
        )


def evaluate_quality(
    docs: DataFrame,
    host: Column | str = "source",
    keep: tuple[str, ...] = ("doc_id",),
    rules: QualityRules | None = None,
) -> DataFrame:
    """Return each row's `keep` columns, the `MEASURES` of its full `text`, and its quality results.

    The result columns are `failed_rules`, `host_failure_rate`, `host_blocked` and `kept`, which is
    true if the text passes every rule and its host is not blocked. For web pages, pass
    `url_host("url")` as `host`.

    Null or empty text has all-zero metrics and fails as too short. A value equal to a threshold
    passes. A row with a null host is evaluated on its text only. Duplicate rows are preserved,
    empty input gives empty output, and result columns overwrite `keep` columns of the same name.
    """
    rules = rules or QualityRules()
    metrics_df = materialize(_compute_quality_metrics(docs, host, keep, rules))
    hosts_df = materialize(evaluate_hosts(metrics_df, rules.max_host_failure_rate))
    is_blocked = coalesce("host_blocked", lit(False))
    result_df = salted_join(
        metrics_df, hosts_df, ["host"], "left", spread_by=ROW_INDEX_COL
    ).withColumns(
        {"host_blocked": is_blocked, "kept": (size("failed_rules") == 0) & ~is_blocked}
    )
    return unpack_passthrough(
        result_df,
        *MEASURES,
        "failed_rules",
        "host_failure_rate",
        "host_blocked",
        "kept",
    )


def drop_low_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules | None = None
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all columns unchanged.

    Only rows that pass the rules are materialized in full while hosts are evaluated, and they are
    anti-joined against just the blocked hosts. No text is shuffled as long as the blocked hosts are
    few enough for Spark to broadcast.
    """
    rules = rules or QualityRules()
    packed_df = docs.select(struct("*"), host, "text").toDF("row", "host", "text")
    passes_rules = size("failed_rules") == 0
    metrics_df = materialize(
        _compute_quality_metrics(packed_df, "host", ("row",), rules).select(
            when(passes_rules, col(PASSTHROUGH_COLUMN)["row"]).alias("row"),
            "host",
            "text_hash",
            "failed_rules",
        )
    )
    hosts_df = evaluate_hosts(metrics_df, rules.max_host_failure_rate)
    blocked_hosts_df = materialize(hosts_df.filter("host_blocked").select("host"))
    valid_df = salted_join(
        metrics_df.filter(passes_rules),
        blocked_hosts_df,
        ["host"],
        "left_anti",
        spread_by=ROW_INDEX_COL,
    )
    return valid_df.select("row.*")


def evaluate_hosts(metrics_df: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return each host's smoothed failure rate and whether the host is blocked.

    A host is blocked if its rate is more than two standard deviations above both `max_failure_rate`
    and the mean rate across hosts. Texts are deduplicated per host, so that one error page served a
    million times does not dominate the host's rate.
    """
    has_failed = (size("failed_rules") > 0).alias("failed")
    host_counts_df = materialize(
        metrics_df.filter(col("host").isNotNull())
        .select("host", "text_hash", has_failed)
        .distinct()
        .groupBy("host")
        .agg(F.count("*").alias("texts"), count_if("failed").alias("failures"))
    )
    prior_mean, prior_weight = fit_beta_prior(host_counts_df)
    posterior_weight = col("texts") + prior_weight
    rate = (col("failures") + prior_mean * prior_weight) / posterior_weight
    lower_bound = rate - 2 * sqrt(rate * (1 - rate) / (posterior_weight + 1))
    is_blocked = lower_bound > max(max_failure_rate, prior_mean)
    return host_counts_df.select(
        "host", rate.alias("host_failure_rate"), is_blocked.alias("host_blocked")
    )


def fit_beta_prior(counts_df: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the hosts' true failure rates by the method of moments.

    Returns the mean m and the weight w (alpha + beta). The observed rate of a host with n texts has
    variance m (1 - m) (1/n + (1 - 1/n) / (w + 1)). If sampling noise explains all the variance, the
    maximum weight is used.
    """
    rate = col("failures") / col("texts")
    mean, variance, mean_inverse_n = counts_df.agg(
        avg(rate), var_pop(rate), avg(1 / counts_df.texts)
    ).first()
    min_weight, max_weight = PRIOR_WEIGHT_BOUNDS
    if not variance or mean_inverse_n == 1:
        return mean or 0.0, max_weight
    overdispersion = (variance / (mean * (1 - mean)) - mean_inverse_n) / (
        1 - mean_inverse_n
    )
    return mean, (
        min(max(1 / overdispersion - 1, min_weight), max_weight)
        if overdispersion > 0
        else max_weight
    )


def url_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host without a leading `www.`, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def measure(text: Column) -> Column:
    """Compute the `MEASURES` of a non-null text as a struct.

    `word_chars` counts the code points in words, `n_lines` the lines containing a word,
    `n_dup_lines` those lines that duplicate an earlier one, and `n_repeat_words` the words covered
    by any sliding window of `WINDOW_WORDS` words that occurs more than once.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            size(lines),
            size(lines) - size(array_distinct(lines)),
            when(
                size(words) > WINDOW_WORDS,
                bind_once(_hash_windows(words), _count_repeated_words),
            ).otherwise(0),
        )
        named_values = zip(MEASURES, values, strict=True)
        return struct(
            *(value.cast("bigint").alias(name) for name, value in named_values)
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        lines_with_words,
        lambda lines: bind_once(split_words(text), partial(build_metrics, lines=lines)),
    )


def _compute_quality_metrics(
    docs: DataFrame, host: Column | str, keep: tuple[str, ...], rules: QualityRules
) -> DataFrame:
    text = null_to_empty("text")
    host = col(host) if isinstance(host, str) else host
    return (
        pack_passthrough(
            docs, keep, host=host, text_hash=xxhash64(text), measures=measure(text)
        )
        .select("*", inline(array("measures")))
        .drop("measures")
        .withColumn("failed_rules", rules.failed())
    )


def _hash_windows(words: Column) -> Column:
    """Return a 64-bit hash of each sliding window of `WINDOW_WORDS` words."""
    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)
    return transform(
        starts,
        lambda start: xxhash64(concat_ws(" ", F.slice(words, start, WINDOW_WORDS))),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes equal hashes adjacent. Most texts have no duplicate windows and skip the sort.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_windows, i + offset)["hash"] for offset in (-1, 1)
            )
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(WINDOW_WORDS))
        )

    indexed_windows = transform(
        windows, lambda h, i: struct(h.alias("hash"), i.alias("start"))
    )
    count = bind_once(
        bind_once(sort_array(indexed_windows), find_duplicate_starts),
        count_covered_words,
    )
    return when(size(array_distinct(windows)) < size(windows), count).otherwise(0)
