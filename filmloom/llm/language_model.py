"""Score texts with a hashed maximum-entropy language model trained on the corpus.

    P(word | context) = P(class | context) * (word count + 1) / (class mass)

The first factor is computed by `maxent.ClassTree`. Word counts are exact and cover the full
vocabulary: a bounded number of frequent words is broadcast, and the rest are joined from a
table. Words are identified by a 64-bit hash.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from filmloom.llm.carry import PASSTHROUGH_COLUMN, pack_passthrough, unpack_passthrough
from filmloom.llm.maxent import NUM_CLASSES, ClassTree, Tokens
from filmloom.llm.tasks import (
    unflatten_bytes,
    map_partitions,
    map_slices,
    struct_array,
    iter_text_slices,
)
from filmloom.llm.words import sizes_to_bounds, segment_sum
from filmloom.operators.joins import salted_join
from filmloom.session import materialize

# Class shared by all rare and out-of-vocabulary words.
RARE_CLASS = NUM_CLASSES - 1

# A task flushes its partial counts once it has buffered this many tokens.
_COUNT_FLUSH_TOKENS = 4 << 20

# Weight deltas are aggregated in this many blocks, so that no single task receives them all.
_NUM_WEIGHT_BLOCKS = 1024

# A task emits a delta for every weight row, so it should train on this many tokens per row.
_TOKENS_PER_WEIGHT_ROW = 4

# Initial AdaGrad accumulator value. Prevents a row seen only once from taking a full step.
_INITIAL_SQUARED_GRADIENT = 8.0


@dataclass(frozen=True)
class FrequentWords:
    """Frequent-word lookup indexed by hash. Each array ends with an entry for all other words."""

    index: pd.Index
    classes: np.ndarray
    log_counts: np.ndarray
    class_mass: np.ndarray

    @classmethod
    def binned(
        cls, word_hashes: np.ndarray, counts: np.ndarray, total_mass: int
    ) -> "FrequentWords":
        """Bin words by frequency: half the classes hold one top word each, the rest equal mass."""
        order = np.lexsort([word_hashes, -counts])
        mass = counts[order] + 1
        num_singletons = NUM_CLASSES // 2
        cum_mass = sizes_to_bounds(mass[num_singletons:])
        shared_classes = num_singletons + (
            cum_mass[:-1] / max(cum_mass[-1], 1) * (RARE_CLASS - num_singletons)
        ).astype(int)
        classes = np.concatenate(
            [np.arange(len(mass[:num_singletons])), shared_classes, [RARE_CLASS]]
        )
        class_mass = np.bincount(classes, np.append(mass, total_mass - mass.sum()))
        log_counts = np.append(np.log10(mass), 0)
        return cls(
            pd.Index(word_hashes[order]),
            classes.astype(np.int16),
            log_counts,
            class_mass,
        )

    def places(self, tokens: Tokens) -> np.ndarray:
        """Return each token's index, or -1 (the last entry) if it is not a frequent word."""
        return self.index.get_indexer(tokens.hashes.view(np.int64))


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `total_mass` sums the add-one smoothed counts, unknown word included."""

    frequent: Broadcast[FrequentWords]
    rare_counts: DataFrame
    tree: ClassTree
    train_tokens: int
    total_mass: int


def train_language_model(
    docs: DataFrame,
    hash_bits: int = 18,
    updates: int = 2,
    rate: float = 0.3,
    max_frequent_words: int = 1 << 20,
) -> LanguageModel:
    """Count all tokens in the `text` column and train the weights for one epoch.

    The corpus is split by hash into `updates` shards, one per round. In each round, all tasks start
    from the same weights and take gradient steps on their own partition; the deltas are then
    averaged, weighted by token count (McDonald, Hall and Mann, NAACL 2010). The weights therefore
    depend slightly on the partitioning.

    Tokens are the ASCII-lowercased words plus one end token per text. Null texts are treated as
    empty, and duplicate rows are counted each time. Empty input yields a model that contains only
    the unknown word.
    """
    texts = docs.select("text")
    partial_counts = map_partitions(texts, _count_tokens, "word bigint, count bigint")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    count_bits = length(F.bin("count"))
    histogram = sorted(
        counts.groupBy(count_bits).agg(count("*"), F.sum("count")).collect()
    )
    train_tokens = sum(num_tokens for _, _, num_tokens in histogram)
    remaining_words = sum(num_words for _, num_words, _ in histogram)
    total_mass = train_tokens + remaining_words + 1
    max_rare_bits = 0
    for bits, num_words, _ in histogram:
        if remaining_words > max_frequent_words:
            remaining_words = remaining_words - num_words
            max_rare_bits = bits

    top_counts = counts.where(count_bits > max_rare_bits).toArrow()
    frequent_words = FrequentWords.binned(
        top_counts["word"].to_numpy(), top_counts["count"].to_numpy(), total_mass
    )
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_words)
    tree = ClassTree.untrained(frequent_words.class_mass, hash_bits)
    num_partitions = 1 + train_tokens // (
        max(updates, 1) * _TOKENS_PER_WEIGHT_ROW << hash_bits
    )
    for round_idx in range(updates):
        shard = texts.where(pmod(xxhash64("text"), lit(updates)) == round_idx)
        tree = _run_training_round(
            tree,
            frequent,
            shard.coalesce(num_partitions),
            rate / math.sqrt(1 + round_idx),
        )
    rare_counts = counts.where(count_bits <= max_rare_bits)
    return LanguageModel(frequent, rare_counts, tree, train_tokens, total_mass)


def score_texts(
    docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns, `n_tokens`, `n_known`, `base_score` and `score` for each row.

    `score` is the log10 probability of the full `text` under the model. `base_score` is the same
    under the add-one unigram model that training starts from. `n_known` counts the tokens seen in
    training.

    A null or empty text consists of just the end token. Duplicate rows are preserved, empty input
    returns no rows, and output columns overwrite `keep` columns of the same name.
    """
    frequent, tree = model.frequent, model.tree
    partial_scores = map_slices(
        lambda texts: _compute_partial_scores(texts, frequent.value, tree),
        "text",
        "n_tokens bigint, log_counts double, log_classes double, others array<bigint>",
    )
    scored = materialize(
        pack_passthrough(docs, keep, sums=partial_scores).select(
            PASSTHROUGH_COLUMN, "sums.*", monotonically_increasing_id().alias("row_no")
        )
    )
    rare_tokens = scored.select("row_no", explode("others").alias("word"))
    rare_scores = (
        salted_join(rare_tokens, model.rare_counts, ["word"], spread_by="row_no")
        .groupBy("row_no")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
        )
    )
    n_tokens = col("n_tokens")
    log_counts = col("log_counts") + zeroifnull("log_rare")
    output_columns = {
        "n_known": col("n_frequent") + zeroifnull("n_rare"),
        "base_score": log_counts - n_tokens * math.log10(model.total_mass),
        "score": log_counts + col("log_classes"),
    }
    joined = scored.withColumn("n_frequent", n_tokens - size("others")).join(
        rare_scores, "row_no", "left"
    )
    return unpack_passthrough(
        joined.withColumns(output_columns), "n_tokens", *output_columns
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_count_batch(hashes: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(
            np.concatenate(hashes).view(np.int64), return_counts=True
        )
        return pa.record_batch({"word": words, "count": counts})

    buffer = []
    for texts in iter_text_slices(batches):
        buffer.append(Tokens.of(texts).hashes)
        if sum(map(len, buffer)) >= _COUNT_FLUSH_TOKENS:
            yield build_count_batch(buffer)
            buffer = []
    if buffer:
        yield build_count_batch(buffer)


def _run_training_round(
    tree: ClassTree, frequent: Broadcast, texts: DataFrame, rate: float
) -> ClassTree:
    schema = "block bigint, tokens bigint, change binary"
    deltas = map_partitions(
        texts,
        partial(_train_partition, tree=tree, frequent=frequent, rate=rate),
        schema,
    )
    weights = tree.weights.copy()
    for block, _, delta in map_partitions(
        deltas.repartition("block"), _average_weight_deltas, schema
    ).collect():
        weights.reshape(_NUM_WEIGHT_BLOCKS, -1)[block] += np.frombuffer(
            delta, np.float16
        )
    return replace(tree, weights=weights)


def _train_partition(
    batches: Iterable[pa.RecordBatch], tree: ClassTree, frequent: Broadcast, rate: float
) -> Iterator[pa.RecordBatch]:
    local_tree = replace(tree, weights=tree.weights.copy())
    num_tokens = 0
    squared_gradients = np.full(
        len(local_tree.weights), _INITIAL_SQUARED_GRADIENT, np.float32
    )
    for tokens in map(Tokens.of, iter_text_slices(batches)):
        classes = frequent.value.classes[frequent.value.places(tokens)]
        local_tree.learn(tokens.features(), classes, squared_gradients, rate)
        num_tokens += len(tokens.hashes)
    if num_tokens:
        delta = (
            (local_tree.weights - tree.weights)
            .astype(np.float16)
            .reshape(-1)
            .view(np.uint8)
        )
        blocks = unflatten_bytes(
            delta,
            np.arange(_NUM_WEIGHT_BLOCKS + 1) * (len(delta) // _NUM_WEIGHT_BLOCKS),
        )
        yield pa.record_batch(
            {
                "block": np.arange(_NUM_WEIGHT_BLOCKS),
                "tokens": np.full(_NUM_WEIGHT_BLOCKS, num_tokens),
                "change": blocks,
            }
        )


def _average_weight_deltas(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Average deltas per block by token count. Running sums keep memory independent of task count."""
    weighted_sums = defaultdict(float)
    token_counts = defaultdict(int)
    for batch in batches:
        for block, num_tokens, delta in zip(*batch.to_pydict().values(), strict=True):
            weighted_sums[block] += num_tokens * np.frombuffer(
                delta, np.float16
            ).astype(np.float64)
            token_counts[block] += num_tokens
    if token_counts:
        means = [
            (weighted_sums[block] / token_counts[block]).astype(np.float16).tobytes()
            for block in token_counts
        ]
        yield pa.record_batch(
            {
                "block": [*token_counts],
                "tokens": [*token_counts.values()],
                "change": means,
            }
        )


def _compute_partial_scores(
    texts: pa.Array, frequent: FrequentWords, tree: ClassTree
) -> pa.Array:
    """Compute each text's score terms, except the rare-word counts, which are joined later."""
    tokens = Tokens.of(texts)
    word_indices = frequent.places(tokens)
    classes = frequent.classes[word_indices]
    is_rare = word_indices < 0
    class_log_probs = tree.log10_probabilities(tokens.features(), classes)
    rare_hashes = tokens.hashes[is_rare].view(np.int64)
    return struct_array(
        n_tokens=np.diff(tokens.bounds),
        log_counts=segment_sum(frequent.log_counts[word_indices], tokens.bounds),
        log_classes=segment_sum(
            class_log_probs - np.log10(frequent.class_mass[classes]), tokens.bounds
        ),
        others=pa.ListArray.from_arrays(
            sizes_to_bounds(is_rare)[tokens.bounds], rare_hashes
        ),
    )
