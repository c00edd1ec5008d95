"""Byte-level BPE encoding and decoding that matches the output of the tokenizers library.

Both are column functions that need no shuffle, so duplicate rows and other columns are preserved.
A task encodes each distinct pre-token in a slice of texts only once, and keeps the token ids of
recent pre-tokens in an LRU cache.
"""

import json
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from filmloom.llm.merges import REMOVED_ID, MergeRules
from filmloom.llm.pretokens import pretoken_bounds
from filmloom.llm.tasks import unflatten_bytes, flatten_bytes, map_slices
from filmloom.llm.tokenizer_file import TokenizerFile
from filmloom.llm.words import sizes_to_bounds

# Packed ids are little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Larger slices contain more duplicate pre-tokens, which are encoded only once.
ENCODING_SLICE_BYTES = 2 << 20

# Maximum total size of the pre-tokens cached per process.
REMEMBERED_BYTES = 2 << 20

# The vocabulary maps these bytes to themselves, and all others to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(
    text: Column | str, tokenizer: TokenizerFile, packed: bool = False
) -> Column:
    """Encode the full text as token ids, returned as an array or, if `packed`, as binary.

    Null is treated as an empty string and yields no ids. No special tokens are added, but any that
    appear in the text are encoded as their ids. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    load_bpe(tokenizer)

    def encode_slice(texts: pa.Array) -> pa.Array:
        ids, offsets = load_bpe(tokenizer).encode(texts)
        return (
            pack_ids(ids, offsets) if packed else pa.ListArray.from_arrays(offsets, ids)
        )

    result_type = "binary" if packed else "array<int>"
    return map_slices(
        encode_slice, make_valid_utf8(text), result_type, ENCODING_SLICE_BYTES
    )


def decode(ids: Column | str, tokenizer: TokenizerFile) -> Column:
    """Decode an array of token ids or packed ids to text, including special tokens.

    Null input yields an empty string. Null and unknown ids are skipped, and incomplete multi-byte
    characters are replaced with U+FFFD.
    """
    load_bpe(tokenizer)

    def decode_slice(sequences: pa.Array) -> pa.Array:
        if pa.types.is_nested(sequences.type):
            flat_ids = sequences.flatten().fill_null(-1).to_numpy()
            offsets = sizes_to_bounds(
                pc.list_value_length(sequences).fill_null(0).to_numpy()
            )
        else:
            data, byte_offsets = flatten_bytes(sequences)
            flat_ids = data.view(ID_TYPE)
            offsets = byte_offsets // ID_TYPE.itemsize
        return load_bpe(tokenizer).decode(flat_ids, offsets)

    return map_slices(decode_slice, ids, "string")


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each id sequence delimited by `offsets` into a binary value."""
    return unflatten_bytes(
        ids.astype(ID_TYPE).view(np.uint8), offsets * ID_TYPE.itemsize
    )


def is_byte_bpe(tokenizer: TokenizerFile) -> bool:
    """Return whether the file defines plain byte-level BPE, with no options that affect the ids."""
    if tokenizer.library != "tokenizers":
        return False
    config = json.loads(tokenizer.content)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(model.get(option) for option in _MODEL_OPTIONS)
        and not any(
            token[key] for token in config["added_tokens"] for key in _TOKEN_OPTIONS
        )
        and all(char in model["vocab"] for char in _byte_alphabet())
    )


class ByteBpe:
    """A byte-level BPE tokenizer that encodes and decodes texts in batches."""

    def __init__(self, tokenizer: TokenizerFile):
        if not is_byte_bpe(tokenizer):
            raise ValueError("the tokenizer is not plain byte-level BPE")
        config = json.loads(tokenizer.content)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self._merges = MergeRules(
            {(vocab[left], vocab[right]): vocab[left + right] for left, right in pairs}
        )
        self._byte_ids = np.array([vocab[char] for char in _byte_alphabet()], np.int32)

        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._special_texts = pa.array(list(special_tokens), pa.large_binary())
        self._special_ids = np.fromiter(special_tokens.values(), np.int32)

        byte_decoder = {ord(char): byte for byte, char in enumerate(_byte_alphabet())}
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in special_tokens.items()}
        self._texts = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            "large_binary",
        )
        self._remembered = pa.array([], pa.large_binary()), pa.array(
            [], pa.large_list(pa.int32())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        special_matches = (
            self._special.finditer(data, *span)
            for span in pairwise(text_offsets.tolist())
        )
        pretoken_offsets = pretoken_bounds(
            data,
            text_offsets,
            [match.span() for matches in special_matches for match in matches],
        )
        pretokens = unflatten_bytes(data, pretoken_offsets).dictionary_encode()
        ids = self._recall_or_encode(pretokens.dictionary).take(pretokens.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(pretoken_offsets, text_offsets)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence delimited by `offsets` into a string."""
        unknown_id = len(self._texts) - 1
        data, token_offsets = flatten_bytes(
            self._texts.take(np.where(ids < 0, unknown_id, ids.clip(0, unknown_id)))
        )
        texts = unflatten_bytes(data, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _recall_or_encode(self, pretokens: pa.Array) -> pa.LargeListArray:
        """Return the ids of distinct pre-tokens, encoding misses and updating the LRU cache."""
        cache_keys, cache_values = self._remembered
        input_idx = pc.index_in(cache_keys, pretokens).fill_null(-1).to_numpy()
        cache_idx = np.full(len(pretokens), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        miss_idx = np.flatnonzero(cache_idx < 0)
        cache_idx[miss_idx] = len(cache_keys) + np.arange(len(miss_idx))
        new_pretokens = pretokens.take(miss_idx)
        cache_keys = pa.concat_arrays([cache_keys, new_pretokens])
        cache_values = pa.concat_arrays(
            [cache_values, self._encode_pieces(new_pretokens)]
        )

        most_recent_first = np.concatenate([cache_idx, np.flatnonzero(input_idx < 0)])
        sizes = pc.binary_length(cache_keys).to_numpy()[most_recent_first]
        retained_idx = most_recent_first[np.cumsum(sizes) <= REMEMBERED_BYTES]
        self._remembered = cache_keys.take(retained_idx), cache_values.take(
            retained_idx
        )
        return cache_values.take(cache_idx)

    def _encode_pieces(self, pretokens: pa.Array) -> pa.LargeListArray:
        data, offsets = flatten_bytes(pretokens)
        symbols = self._byte_ids[data]
        lengths = np.diff(offsets)
        special_idx = (
            pc.index_in(pretokens, self._special_texts).fill_null(-1).to_numpy()
        )
        symbols[np.repeat(special_idx >= 0, lengths)] = REMOVED_ID
        symbols[offsets[:-1][special_idx >= 0]] = self._special_ids[
            special_idx[special_idx >= 0]
        ]
        self._merges.apply(symbols, lengths)
        keep_mask = symbols != REMOVED_ID
        return pa.LargeListArray.from_arrays(
            sizes_to_bounds(keep_mask)[offsets], symbols[keep_mask]
        )


@lru_cache(maxsize=2)
def load_bpe(tokenizer: TokenizerFile) -> ByteBpe:
    """Parse a tokenizer and cache it per process. Raises if it is not plain byte-level BPE."""
    return ByteBpe(tokenizer)


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte value."""
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(fallback_code_points))
        for byte in range(256)
    ]
