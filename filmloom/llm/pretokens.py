"""Pre-tokenization for byte-level BPE. Merges never cross a pre-token boundary.

A pre-token is a run of letters, digits or other symbols with an optional leading space; a run of
whitespace; or an English contraction such as 'll.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# One example per class: letter, digit, symbol. A character that groups with none is whitespace.
_CHAR_CLASS_EXAMPLES = "a1."
_WHITESPACE_CLASS = len(_CHAR_CLASS_EXAMPLES)


def pretoken_bounds(
    data: np.ndarray,
    text_bounds: np.ndarray,
    atomic_spans: Sequence[tuple[int, int]] = (),
) -> np.ndarray:
    """Return pre-token byte offsets for UTF-8 texts. Each of `atomic_spans` is one pre-token."""
    char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    num_chars = len(char_starts) - 1
    padded = np.append(data, np.zeros(4, np.uint8))
    lead_bytes = padded[char_starts]
    char_classes = _classify_chars(padded, char_starts[:-1], lead_bytes[:-1])

    char_spans = np.searchsorted(char_starts, np.array(atomic_spans, np.int64))
    is_hard_boundary = np.zeros(num_chars + 1, bool)
    is_hard_boundary[np.searchsorted(char_starts, text_bounds)] = is_hard_boundary[
        char_spans
    ] = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:num_chars] |= char_classes[1:] != char_classes[:-1]

    is_whitespace = char_classes == _WHITESPACE_CLASS
    whitespace_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:num_chars]
    )
    is_boundary[whitespace_ends] = True
    is_boundary[whitespace_ends + 1] = lead_bytes[whitespace_ends] != ord(" ")

    apostrophes = np.flatnonzero((lead_bytes == ord("'")) & is_boundary)
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (lead_bytes[matches + offset] == letter)
                & ~is_hard_boundary[matches + offset]
            ]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True

    for start, end in char_spans:
        is_boundary[start + 1 : end] = False
    return char_starts[is_boundary]


def _classify_chars(
    data: np.ndarray, char_starts: np.ndarray, lead_bytes: np.ndarray
) -> np.ndarray:
    ascii_lookup = bytes(_classify_char(chr(code)) for code in range(128)) + bytes(128)
    char_classes = np.frombuffer(
        bytearray(lead_bytes).translate(ascii_lookup), np.uint8
    )
    multibyte = np.flatnonzero(lead_bytes >= 0x80)
    byte_lengths = (
        2
        + (lead_bytes[multibyte] >= 0xE0).astype(np.int64)
        + (lead_bytes[multibyte] >= 0xF0)
    )
    uint32_windows = np.ndarray(len(data) - 3, "<u4", data, strides=1)
    unique_codes, inverse = np.unique(
        uint32_windows[char_starts[multibyte]] & (1 << 8 * byte_lengths) - 1,
        return_inverse=True,
    )
    characters = (
        code.to_bytes(4, "little").rstrip(b"\0").decode()
        for code in unique_codes.tolist()
    )
    char_classes[multibyte] = np.fromiter(map(_classify_char, characters), np.uint8)[
        inverse
    ]
    return char_classes


@cache
def _classify_char(character: str) -> int:
    """Classify a character via the `tokenizers` library, so both use the same Unicode version."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        len(pre_tokenize(example + character)) == 1 for example in _CHAR_CLASS_EXAMPLES
    )
    return next(
        (char_class for char_class, is_match in enumerate(matches) if is_match),
        _WHITESPACE_CLASS,
    )
