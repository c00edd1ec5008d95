"""NumPy implementation of a hashed maximum-entropy model with a class-factored softmax.

Word classes are the leaves of a tree. Each internal node is a softmax over its children, so a token
costs `NUM_LEVELS` small softmaxes instead of one over the vocabulary. A node's logits are the log
priors of its children in the training data, plus one weight row per context feature. The row index
is a hash of the feature and the node (Mikolov et al., ASRU 2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from filmloom.llm.words import (
    Words,
    sizes_to_bounds,
    combine_hashes,
    mix64,
    segment_positions,
)

BRANCHING_FACTOR = 16
NUM_LEVELS = 3
NUM_CLASSES = BRANCHING_FACTOR**NUM_LEVELS

BATCH_TOKENS = 4096
SUFFIX_BYTES = 3

# Sentinel hashes for the end token and for context positions before the start of a text.
END, BEFORE_TEXT = np.uint64(0), np.uint64(1)

# Nodes are numbered in level order. These tables hold each class's path: node and child per level.
_LEVEL_INDICES = np.arange(NUM_LEVELS)
_PREFIXES = np.arange(NUM_CLASSES)[:, None] // BRANCHING_FACTOR ** (
    NUM_LEVELS - 1 - _LEVEL_INDICES
)
_NODES = (BRANCHING_FACTOR**_LEVEL_INDICES - 1) // (
    BRANCHING_FACTOR - 1
) + _PREFIXES // BRANCHING_FACTOR
_CHILDREN = _PREFIXES % BRANCHING_FACTOR
_NODE_HASHES = mix64(_NODES.astype(np.uint64) + 1).astype(np.uint32)

_ONES = np.ones(BRANCHING_FACTOR, np.float32)
_ROW_DTYPE = np.dtype((np.void, _ONES.nbytes))


@dataclass(frozen=True)
class Tokens:
    """Lowercased word hashes for a batch of texts, with an end token after each text."""

    hashes: np.ndarray
    bounds: np.ndarray
    words: Words

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize `texts`. A null or empty text yields just the end token."""
        words = Words.lower_cased(texts)
        hashes = np.insert(words.hashes(), words.bounds[1:], END)
        return cls(hashes, sizes_to_bounds(words.counts + 1), words)

    def features(self) -> np.ndarray:
        """Hash each token's context: previous word, bigram, skip word and previous word's suffix."""
        words = self.words
        positions = segment_positions(np.diff(self.bounds))
        suffix_lengths = np.minimum(words.lengths, SUFFIX_BYTES)
        suffixes = Words(
            words.data,
            words.starts + words.lengths - suffix_lengths,
            suffix_lengths,
            words.bounds,
        )
        suffixes = np.insert(suffixes.hashes(), words.bounds[1:], END)

        def lag(values: np.ndarray, offset: int) -> np.ndarray:
            return np.where(positions >= offset, np.roll(values, offset), BEFORE_TEXT)

        prev_word = lag(self.hashes, 1)
        skip_word = lag(self.hashes, 2)
        contexts = (
            prev_word,
            combine_hashes(skip_word, prev_word),
            skip_word,
            lag(suffixes, 1),
        )
        return np.array(
            [
                combine_hashes(hashes, feature_idx)
                for feature_idx, hashes in enumerate(contexts)
            ],
            np.uint32,
        )


@dataclass(frozen=True)
class ClassTree:
    """Hierarchical softmax for P(class | context). With zero weights it equals the class prior."""

    log_shares: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, class_mass: np.ndarray, hash_bits: int) -> "ClassTree":
        """Create a tree with 2 ** `hash_bits` weight rows. Zero-mass classes are never predicted."""
        subtree_masses = (
            class_mass.reshape(BRANCHING_FACTOR**level, BRANCHING_FACTOR, -1)
            for level in range(NUM_LEVELS)
        )
        mass = np.concatenate([leaves.sum(axis=2) for leaves in subtree_masses])
        priors = mass / np.maximum(mass.sum(axis=1, keepdims=True), 1)
        log_priors = np.log(priors, out=np.full(mass.shape, -np.inf), where=mass > 0)
        return cls(
            log_priors.astype(np.float32),
            np.zeros((1 << hash_bits, BRANCHING_FACTOR), np.float32),
        )

    def log10_probabilities(
        self, features: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each token's class given its features."""
        batches = self._batches(features, classes)
        target_probs = np.concatenate(
            [
                exp_logits.take(targets) / (exp_logits @ _ONES)
                for _, exp_logits, targets in batches
            ]
        )
        return (
            np.log10(target_probs, dtype=np.float64).reshape(-1, NUM_LEVELS).sum(axis=1)
        )

    def learn(
        self,
        features: np.ndarray,
        classes: np.ndarray,
        squares: np.ndarray,
        rate: float,
    ) -> None:
        """Apply a sparse AdaGrad update per batch. `squares` holds one accumulator per weight row."""
        for rows, exp_logits, targets in self._batches(features, classes):
            errors = exp_logits / (exp_logits @ _ONES)[:, None]
            errors.reshape(-1)[targets] -= 1
            active_rows, gradients = _sum_by_row(rows, errors)
            squares[active_rows] += np.einsum("ij,ij->i", gradients, gradients)
            gradients *= (-rate / np.sqrt(squares[active_rows]))[:, None]
            gradients += self.weights.take(active_rows, axis=0)
            self.weights.view(_ROW_DTYPE).put(active_rows, gradients.view(_ROW_DTYPE))

    def _batches(
        self, features: np.ndarray, classes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of weight row indices, exp(logits) and flat target indices per token and level."""
        for start in range(0, len(classes), BATCH_TOKENS):
            batch_classes = classes[start : start + BATCH_TOKENS]
            hashes = features[:, start : start + BATCH_TOKENS].repeat(
                NUM_LEVELS, axis=1
            )
            rows = (hashes ^ _NODE_HASHES.take(batch_classes, axis=0).ravel()) & (
                len(self.weights) - 1
            )
            logits = self.log_shares.take(
                _NODES.take(batch_classes, axis=0).ravel(), axis=0
            )
            for feature_rows in rows:
                logits += self.weights.take(feature_rows, axis=0)
            targets = (
                BRANCHING_FACTOR * np.arange(len(logits))
                + _CHILDREN.take(batch_classes, axis=0).ravel()
            )
            yield rows, np.exp(logits, out=logits), targets


def _sum_by_row(rows: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group errors by weight row, and return the distinct rows and their error sums."""
    sorted_keys = np.sort(
        (rows.astype(np.int64) << 32 | np.arange(len(errors))).reshape(-1)
    )
    sorted_rows = sorted_keys >> 32
    error_indices = sorted_keys & 0xFFFFFFFF
    is_last = np.append(sorted_rows[1:] != sorted_rows[:-1], True)
    sums = errors.take(error_indices[is_last], axis=0)
    # Most rows occur once. For repeated rows, add the earlier occurrences using prefix sums.
    earlier_errors = errors.take(error_indices[~is_last], axis=0)
    np.cumsum(
        complex_view := earlier_errors.view(np.complex64), axis=0, out=complex_view
    )
    cum_earlier_counts = np.flatnonzero(is_last) - np.arange(len(sums))
    repeated = np.flatnonzero(np.diff(cum_earlier_counts, prepend=0))
    prefix_sums = earlier_errors.take(cum_earlier_counts[repeated] - 1, axis=0)
    sums[repeated] += np.diff(prefix_sums, axis=0, prepend=np.float32(0))
    return sorted_rows[is_last], sums
