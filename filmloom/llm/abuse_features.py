"""Dense text features for toxicity classification."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from filmloom.llm.tasks import flatten_bytes
from filmloom.llm.words import Words, is_between, segment_sum

# Common English insults and profanity. Terms in other languages are learned from the labels.
INSULTS = """
    asshole bastard bitch cretin dumb dumbass fuck fucking idiot idiots imbecile jerk loser losers
    moron morons pathetic scum shit stupid worthless
"""

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves u ur du dich dir dein deine euch euer tu toi ton tes vous
    votre tú tus usted ustedes vosotros
"""

# Leetspeak digits and symbols used to evade filters, and the letters they map to.
STAND_INS, STOOD_FOR = b"013457@$!", b"oieastasi"

# Each word is matched in full and by these prefix lengths, to cover inflections and compounds.
STEM_BYTES = (None, 6, 4)

# An insult within this many words of a second-person pronoun is considered targeted.
PROXIMITY_WORDS = 5


@dataclass(frozen=True)
class Lexicon:
    """Learned terms indexed by hash, with one row of weights in [0, 1] per edition."""

    terms: pd.Index
    weights: np.ndarray


@dataclass(frozen=True)
class PlainWords:
    """Normalized words: lowercased, stripped of punctuation, with leetspeak mapped to letters."""

    words: Words
    text_bounds: np.ndarray
    is_letter: np.ndarray
    is_disguised: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "PlainWords":
        """Normalize the texts and split them into words. A null text yields no words."""
        lowercased = pc.utf8_lower(
            pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
        )
        data, offsets = flatten_bytes(lowercased)
        is_letter = is_between(data, "a", "z") | (data >= 0x80)
        in_word = is_letter | is_between(data, "0", "9")
        symbol_idx = np.flatnonzero(_byte_mask(data, STAND_INS + b"*"))
        symbol_idx = symbol_idx[
            ~(np.isin(symbol_idx, offsets) | np.isin(symbol_idx + 1, offsets))
        ]
        interior_idx = symbol_idx[in_word[symbol_idx - 1] & in_word[symbol_idx + 1]]
        in_word[interior_idx] = True
        is_obfuscated = np.zeros(len(data), bool)
        is_obfuscated[interior_idx] = (
            is_letter[interior_idx - 1] | is_letter[interior_idx + 1]
        )
        normalized = data.tobytes().translate(bytes.maketrans(STAND_INS, STOOD_FOR))
        words = Words.marked(np.frombuffer(normalized, np.uint8), offsets, in_word)
        return cls(words, offsets, is_letter, is_obfuscated)

    def terms(self) -> list[np.ndarray]:
        """Return one array of word hashes per `STEM_BYTES` entry, with whole words first."""
        hash_arrays = (
            self.words.hashes(prefix_len) + np.uint64(prefix_len or 0)
            for prefix_len in STEM_BYTES
        )
        return [hashes.view(np.int64) for hashes in hash_arrays]


def compute_dense_features(
    texts: pa.Array, lexicon: Lexicon, editions: np.ndarray
) -> dict[str, np.ndarray]:
    """Return per-text feature arrays by name. `editions` selects each text's lexicon weight row.

    All features are normalized by word count, so length alone does not make a text score as toxic.
    """
    normalized = PlainWords.of(texts)
    words = normalized.words
    terms = normalized.terms()
    text_ids = np.repeat(np.arange(len(texts)), words.counts)

    def per_word_rate(
        values: np.ndarray, offsets: np.ndarray = words.bounds
    ) -> np.ndarray:
        nonzero_idx = np.flatnonzero(values)
        totals = segment_sum(values[nonzero_idx], np.searchsorted(nonzero_idx, offsets))
        return totals / np.maximum(words.counts, 1)

    is_insult, is_second_person = (
        np.isin(terms[0], _hash_words(word_list))
        for word_list in (INSULTS, SECOND_PERSON_PRONOUNS)
    )
    features = {"listed_insults": per_word_rate(is_insult)}
    for prefix_len, hashes in zip(STEM_BYTES, terms, strict=True):
        lexicon_idx = lexicon.terms.get_indexer(hashes)
        weights = np.zeros(len(hashes))
        matched_idx = np.flatnonzero(lexicon_idx >= 0)
        weights[matched_idx] = lexicon.weights[
            editions[text_ids[matched_idx]], lexicon_idx[matched_idx]
        ]
        suffix = f"stems_{prefix_len}" if prefix_len else "words"
        features |= {
            f"likely_{suffix}": per_word_rate(weights),
            f"sure_{suffix}": per_word_rate(weights == 1),
        }
        is_insult |= weights == 1

    distances = _nearest_distances(
        np.flatnonzero(is_insult), np.flatnonzero(is_second_person), text_ids
    )
    proximity = np.zeros(len(is_insult))
    proximity[is_insult] = 1 / np.maximum(distances, 1)
    raw_bytes, raw_offsets = flatten_bytes(texts)
    is_uppercase = is_between(raw_bytes, "A", "Z")
    is_repeated_letter = normalized.is_letter & (words.data == np.roll(words.data, 1))
    is_repeated_letter[
        normalized.text_bounds[normalized.text_bounds < len(words.data)]
    ] = False
    return features | {
        "all_insults": per_word_rate(is_insult),
        "second_person": per_word_rate(is_second_person),
        "second_person_nearness": per_word_rate(proximity),
        "aimed_insults": per_word_rate(proximity >= 1 / PROXIMITY_WORDS),
        "capitals": per_word_rate(is_uppercase, raw_offsets),
        "capital_runs": per_word_rate(
            _consecutive_mask(is_uppercase, raw_offsets), raw_offsets
        ),
        "exclamations": per_word_rate(raw_bytes == ord("!"), raw_offsets),
        "questions": per_word_rate(raw_bytes == ord("?"), raw_offsets),
        "masking_signs": per_word_rate(_byte_mask(raw_bytes, b"#$%&*@"), raw_offsets),
        "disguised_letters": per_word_rate(
            normalized.is_disguised, normalized.text_bounds
        ),
        "stretched_letters": per_word_rate(
            _consecutive_mask(is_repeated_letter, normalized.text_bounds),
            normalized.text_bounds,
        ),
        "spaced_letters": per_word_rate(
            _consecutive_mask(words.lengths == 1, words.bounds)
        ),
    }


@cache
def _hash_words(listed: str) -> np.ndarray:
    return PlainWords.of(pa.array([listed])).terms()[0]


def _byte_mask(data: np.ndarray, target_bytes: bytes) -> np.ndarray:
    lookup_table = bytes(byte in target_bytes for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _consecutive_mask(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag positions where `mask` is set for both the element and its predecessor in the text."""
    is_consecutive = mask & np.roll(mask, 1)
    is_consecutive[offsets[offsets < len(mask)]] = False
    return is_consecutive


def _nearest_distances(
    positions: np.ndarray, targets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each position's distance to the nearest target in its text, or infinity if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    next_idx = np.searchsorted(targets, positions)
    neighbors = targets.take([next_idx - 1, next_idx], mode="clip")
    return np.where(
        text_ids[neighbors] == text_ids[positions], abs(neighbors - positions), np.inf
    ).min(axis=0)
