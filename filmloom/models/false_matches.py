"""Detect matched pairs that are different films, including those the date rule misses.

Each pair is reduced to agreement levels on five fields. The pairs are modelled as a mixture of true
and false matches, each class with its own per-field agreement probabilities (Fellegi and Sunter,
JASA 1969), and the mixture is fitted by expectation maximisation (EM). The fit needs only the pair
count per agreement pattern, and there are only about two thousand patterns.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    get,
    greatest,
    least,
    lit,
    regexp_replace,
    try_element_at,
    when,
    year,
)

from filmloom.functions.arrays import collection_literal
from filmloom.functions.text import jaccard, normalize_title, trigrams
from filmloom.plans.movies import (
    AMOUNT_COLUMN_PAIRS,
    COMPARED_FIELDS,
    has_date_conflict,
)
from filmloom.plans.queries import match_sources
from filmloom.session import materialize

AGREEMENT_LEVELS = ("agrees", "near", "differs")

# Priors: the false match rate, and each field's probabilities of the three levels given a true and
# a false match. Many false matches are remakes, which share the title. The priors initialise EM,
# prevent label switching, and carry the weight of PRIOR_PAIRS pseudo-observations.
PRIOR_FALSE_MATCH_RATE = 0.02
PRIOR_LEVEL_PROBABILITIES = {
    "title_level": ((0.90, 0.05, 0.05), (0.45, 0.10, 0.45)),
    "year_level": ((0.97, 0.029, 0.001), (0.04, 0.06, 0.90)),
    "runtime_level": ((0.80, 0.15, 0.05), (0.15, 0.25, 0.60)),
    "budget_level": ((0.80, 0.15, 0.05), (0.15, 0.25, 0.60)),
    "revenue_level": ((0.80, 0.15, 0.05), (0.15, 0.25, 0.60)),
}
PRIOR_PAIRS = 20

EM_ITERATIONS = 200


@dataclass(frozen=True)
class MatchModel:
    """Log odds of a false match: a base value plus an additive weight per field and level."""

    base: float
    evidence: dict[str, list[float]]

    def probability(self) -> Column:
        """Return a pair's false match probability from its levels. Null levels are ignored."""
        log_odds = lit(self.base)
        for field, weights in self.evidence.items():
            weight_by_level = collection_literal(
                dict(zip(AGREEMENT_LEVELS, weights, strict=True)), "map<string,double>"
            )
            log_odds += coalesce(try_element_at(weight_by_level, field), lit(0.0))
        return 1 / (1 + exp(-log_odds))


def agreement_levels() -> dict[str, Column]:
    """Return a column per compared field: one of AGREEMENT_LEVELS, or null if a side is missing."""
    # Strip the disambiguation suffix from page titles, e.g. "Heat (1995 film)".
    wiki_trigrams = trigrams(
        normalize_title(regexp_replace("title_wiki", r"\([^()]*\)\z", ""))
    )
    title_similarities = [
        jaccard(wiki_trigrams, trigrams(normalize_title(col(name))))
        for name in ("title_kaggle", "original_title")
    ]
    year_diff = F.abs(year("release_date_wiki") - year("release_date_kaggle"))
    return {
        "title_level": _distance_to_level(
            1 - greatest(*title_similarities), agrees=0.2, near=0.6
        ),
        "year_level": _distance_to_level(year_diff, agrees=1, near=4),
        "runtime_level": _distance_to_level(
            _max_min_ratio(*AMOUNT_COLUMN_PAIRS["runtime"]), agrees=1.03, near=1.1
        ),
        "budget_level": _distance_to_level(
            _max_min_ratio(*AMOUNT_COLUMN_PAIRS["budget"]), agrees=1.25, near=2
        ),
        "revenue_level": _distance_to_level(
            _max_min_ratio(*AMOUNT_COLUMN_PAIRS["revenue"]), agrees=1.25, near=2
        ),
    }


def fit_match_model(comparisons: DataFrame) -> MatchModel:
    """Fit the mixture model to the agreement level columns of all pairs.

    Pairs with a `date_conflict` are known false matches and serve as labelled examples.
    """
    fields = list(PRIOR_LEVEL_PROBABILITIES)
    patterns = comparisons.groupBy(*fields, "date_conflict").count().collect()
    pair_counts = np.array([row["count"] for row in patterns], dtype=float)
    known_false = np.array([row.date_conflict for row in patterns], dtype=bool)
    # one_hot[pattern, field, level] is 1 where the pattern has that level in that field.
    one_hot = np.array(
        [
            [[row[field] == level for level in AGREEMENT_LEVELS] for field in fields]
            for row in patterns
        ],
        dtype=float,
    ).reshape(len(patterns), len(fields), len(AGREEMENT_LEVELS))
    prior_if_true, prior_if_false = np.array(
        list(PRIOR_LEVEL_PROBABILITIES.values())
    ).swapaxes(0, 1)

    def estimate_log_probs(class_counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
        level_counts = (
            np.einsum("p,pfl->fl", class_counts, one_hot) + PRIOR_PAIRS * prior
        )
        return np.log(level_counts / level_counts.sum(axis=1, keepdims=True))

    false_counts = np.zeros_like(pair_counts)
    true_counts = np.zeros_like(pair_counts)
    for _ in range(EM_ITERATIONS):
        total = false_counts.sum() + true_counts.sum()
        false_rate = (false_counts.sum() + PRIOR_PAIRS * PRIOR_FALSE_MATCH_RATE) / (
            total + PRIOR_PAIRS
        )
        base_log_odds = np.log(false_rate / (1 - false_rate))
        weights = estimate_log_probs(false_counts, prior_if_false) - estimate_log_probs(
            true_counts, prior_if_true
        )
        posterior = 1 / (
            1 + np.exp(-base_log_odds - np.einsum("pfl,fl->p", one_hot, weights))
        )
        false_counts = pair_counts * np.where(known_false, 1, posterior)
        true_counts = pair_counts - false_counts
    return MatchModel(
        float(base_log_odds), dict(zip(fields, weights.tolist(), strict=True))
    )


def score_matches(pairs: DataFrame) -> DataFrame:
    """Return each pair with its agreement levels, false match probability and `is_false_match`.

    A pair with a `date_conflict` under the fixed date rule is always flagged as a false match.
    """
    levels = agreement_levels()
    comparisons = materialize(
        pairs.select(
            "row_no",
            "record_no",
            "imdb_id",
            "title_wiki",
            "title_kaggle",
            *(level.alias(name) for name, level in levels.items()),
            has_date_conflict().eqNullSafe(True).alias("date_conflict"),
        )
    )
    probability = fit_match_model(comparisons).probability()
    is_false_match = col("date_conflict") | (probability > 0.5)
    return comparisons.withColumns(
        {"false_match_probability": probability, "is_false_match": is_false_match}
    )


def detect_false_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every matched pair by the probability that it links two different films."""
    return score_matches(match_sources(spark, data_dir, COMPARED_FIELDS))


def _distance_to_level(distance: Column, agrees: float, near: float) -> Column:
    level_index = (distance > agrees).cast("int") + (distance > near).cast("int")
    return get(collection_literal(AGREEMENT_LEVELS, "array<string>"), level_index)


def _max_min_ratio(left: str, right: str) -> Column:
    """Divide the larger amount by the smaller. Null unless both are known, i.e. positive."""
    both_positive = (col(left) > 0) & (col(right) > 0)
    return when(both_positive, greatest(left, right) / least(left, right))


QUERIES = (detect_false_matches,)
