"""Toxicity scoring with gradient-boosted trees over dense features.

The lexicon combines a short fixed list with toxic words and stems learned from the labels. It is
cross-fitted: one variant is learned per fold, with that fold's training texts held out. Features
for a training text come from its out-of-fold variant, so that the trees learn how reliable the
lexicon is on unseen texts.
"""

import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count_if,
    crc32,
    explode,
    lit,
    log,
    make_valid_utf8,
    pmod,
    transform,
    when,
    xxhash64,
    zip_with,
)

from filmloom.llm.abuse_features import Lexicon, PlainWords, compute_dense_features
from filmloom.llm.boosting import CalibratedTrees
from filmloom.llm.tasks import map_slices
from filmloom.llm.words import null_to_empty
from filmloom.session import materialize

# A text's fold is its checksum modulo this. The lexicon variant at this index uses all folds.
LEXICON_FOLDS = 5

# Log-likelihood ratio thresholds for including a term in the lexicon and for giving it full weight.
LIKELY, SURE = 4.0, 12.0

# Multiple forms of a stem in one text add evidence, but are capped so no single text dominates.
MAX_FORMS = 6

# Excludes common words, for which even a slight excess of toxic texts is statistically significant.
MIN_LIFT = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon and the calibrated trees trained on its features."""

    lexicon: Lexicon
    trees: CalibratedTrees

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. The score depends only on the text.

        Null is treated as empty text, whose features are all 0. No shuffle is needed, and rows,
        including duplicates, and their other columns are left unchanged.
        """
        return map_slices(self._score_slice, make_valid_utf8(text), "double")

    def _score_slice(self, texts: pa.Array) -> pa.Array:
        fold_ids = np.full(len(texts), LEXICON_FOLDS)
        return pa.array(
            self.trees.predict(_build_feature_matrix(texts, self.lexicon, fold_ids))
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, max_terms: int = 50_000
) -> ToxicityModel:
    """Train a model on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1.

    At most `max_rows` labelled ids are sampled by hash, and only their features are collected to
    the driver. The lexicon keeps the `max_terms` most informative terms. The model does not depend
    on partitioning.

    Null labels and ids are ignored. Rows are deduplicated by id, keeping the minimum text, and then
    by text; conflicting labels resolve to toxic. If no training text is toxic, every score is 0,
    and if all are toxic, every score is 1.
    """
    sample_df = materialize(_sample_labelled_docs(docs, labels, max_rows))
    lexicon = _learn_lexicon(sample_df, max_terms)
    features = map_slices(
        partial(_training_features, lexicon=lexicon), "text", "array<double>"
    )
    table = sample_df.select(
        xxhash64("text").alias("turn"), "toxic", features.alias("features")
    )
    table = table.toArrow().sort_by("turn")
    feature_matrix = (
        pc.list_flatten(table["features"]).to_numpy().reshape(max(len(table), 1), -1)
    )
    return ToxicityModel(
        lexicon, CalibratedTrees.fit(feature_matrix, table["toxic"].to_numpy())
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose `text` scores below `threshold`, with all columns unchanged."""
    return docs.where(model.score("text") < threshold)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    labelled_df = labels.select("doc_id", (col("toxic") == 1).alias("toxic")).dropna()
    labelled_df = materialize(
        labelled_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    # Pre-filter by hash so that each task does not send its own top `max_rows` ids to the limit.
    sample_key = pmod(xxhash64("doc_id"), lit(max(labelled_df.count(), 1)))
    sampled_df = (
        labelled_df.where(sample_key < 2 * max_rows)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_df), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min(make_valid_utf8(null_to_empty("text"))).alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _learn_lexicon(sample_df: DataFrame, max_terms: int) -> Lexicon:
    fold, folds = col("fold"), range(LEXICON_FOLDS)
    folds_df = sample_df.withColumn("fold", crc32("text") % LEXICON_FOLDS)
    fold_counts = [
        array(*(count_if((fold == i) & condition) for i in folds), lit(0)).alias(name)
        for name, condition in (("toxic", col("toxic")), ("total", lit(True)))
    ]
    n_toxic, n_texts = map(sum, folds_df.agg(*fold_counts).first())
    base_rate = (n_toxic + 1) / (n_texts + 2)

    def count_out_of_fold(name: str) -> Column:
        return transform(
            name, lambda fold_count: sum(col(name)[i] for i in folds) - fold_count
        )

    ratios = zip_with(
        count_out_of_fold("toxic"),
        count_out_of_fold("total"),
        lambda k, n: _log_likelihood_ratio(k, n, base_rate),
    )
    terms_df = folds_df.withColumn(
        "terms", map_slices(_extract_terms, "text", "array<bigint>")
    )
    top_terms = (
        terms_df.select("fold", "toxic", explode("terms").alias("term"))
        .groupBy("term")
        .agg(*fold_counts)
        .where(array_max("toxic") > 0)
        .select("term", ratios.alias("ratios"))
        .where(array_max("ratios") >= LIKELY)
        .orderBy(array_max("ratios").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    ratios = (
        pc.list_flatten(top_terms["ratios"]).to_numpy().reshape(-1, LEXICON_FOLDS + 1).T
    )
    weights = np.where(ratios >= LIKELY, np.minimum(ratios / SURE, 1) ** 2, 0)
    return Lexicon(pd.Index(top_terms["term"].to_numpy()), weights)


def _log_likelihood_ratio(n_toxic: Column, n_total: Column, base_rate: float) -> Column:
    """Return the log-likelihood ratio that a term occurs in toxic texts more often than by chance.

    The result is 0 unless at least two occurrences are toxic and the toxic rate closes at least
    `MIN_LIFT` of the gap between `base_rate` and 1.
    """
    n_clean = n_total - n_toxic
    ratio = n_toxic * log(n_toxic / (n_total * base_rate)) + when(
        n_clean > 0, n_clean * log(n_clean / (n_total * (1 - base_rate)))
    ).otherwise(0)
    min_toxic_rate = base_rate + MIN_LIFT * (1 - base_rate)
    return when((n_toxic > 1) & (n_toxic >= n_total * min_toxic_rate), ratio).otherwise(
        0.0
    )


def _extract_terms(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words, plus each stem once per form, up to `MAX_FORMS` times."""
    plain_words = PlainWords.of(texts)
    terms_per_text = []
    for terms in np.split(
        np.column_stack(plain_words.terms()), plain_words.words.bounds[1:-1]
    ):
        _, unique_indices = np.unique(terms[:, 0], return_index=True)
        sorted_terms = np.sort(terms[unique_indices], axis=None)
        head = sorted_terms[:MAX_FORMS]
        tail = sorted_terms[MAX_FORMS:]
        terms_per_text.append(np.append(head, tail[tail != sorted_terms[:-MAX_FORMS]]))
    return pa.array(terms_per_text, pa.list_(pa.int64()))


def _training_features(texts: pa.Array, lexicon: Lexicon) -> pa.Array:
    fold_ids = (
        np.array([zlib.crc32(text.encode()) for text in texts.to_pylist()])
        % LEXICON_FOLDS
    )
    return pa.array(list(_build_feature_matrix(texts, lexicon, fold_ids)))


def _build_feature_matrix(
    texts: pa.Array, lexicon: Lexicon, fold_ids: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        list(compute_dense_features(texts, lexicon, fold_ids).values())
    )
