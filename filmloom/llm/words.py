"""Words: runs of anything but ASCII white space. As columns, and as hashes inside tasks."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, regexp_extract_all, transform

from filmloom.llm.tasks import flatten_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def null_to_empty(text: Column | str) -> Column:
    """The text, with null as the empty text."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """The words of a text in order. Null has none."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once even if `use` mentions it for every element."""
    return transform(array(value), lambda bound: use(bound))[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """A hash of two hashes in their order."""
    return mix64(first * _HASH_INCREMENT + second)


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Which bytes lie in a range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each of some consecutive runs."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def segment_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of values, 0 for an empty run."""
    filled = np.diff(bounds) > 0
    totals = np.add.reduceat(values, bounds[:-1][filled])
    sums = np.zeros(len(filled), totals.dtype)
    sums[filled] = totals
    return sums


@dataclass(frozen=True)
class Words:
    """The words of some texts, as spans of their bytes. `bounds` divides them among the texts."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def lower_cased(cls, texts: pa.Array) -> "Words":
        """The words between white space, with A to Z in lower case. Null has none."""
        data, text_bounds = flatten_bytes(texts)
        data = data | (is_between(data, "A", "Z").view(np.uint8) << 5)
        return cls.marked(
            data, text_bounds, (data != ord(" ")) & ~is_between(data, "\t", "\r")
        )

    @classmethod
    def marked(
        cls, data: np.ndarray, text_bounds: np.ndarray, in_word: np.ndarray
    ) -> "Words":
        """The runs of bytes that `in_word` marks. No run reaches into the next text."""
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = in_word[1:] & in_word[:-1]
        joined[text_bounds] = False
        starts = np.flatnonzero(in_word & ~joined[:-1])
        lengths = np.flatnonzero(in_word & ~joined[1:]) + 1 - starts
        return cls(data, starts, lengths, np.searchsorted(starts, text_bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its stem. Words are read eight bytes at a time."""
        lengths = (
            self.lengths if stem_bytes is None else np.minimum(self.lengths, stem_bytes)
        )
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_from = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def read(starts: np.ndarray, left: np.ndarray) -> np.ndarray:
            value = eight_from[starts] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            return combine_hashes(left.astype(np.uint64), value)

        hashes = read(self.starts, lengths)
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * segment_positions(further) + 8
        np.add.at(
            hashes, word, read(self.starts[word] + skipped, lengths[word] - skipped)
        )
        return hashes
