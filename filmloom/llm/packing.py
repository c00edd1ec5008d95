"""Pack tokenized documents into training sequences with little padding."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    rpad,
    struct,
    substring,
    when,
    xxhash64,
)

from filmloom.llm.bpe import ENCODING_SLICE_BYTES, ID_TYPE, load_bpe, pack_ids
from filmloom.llm.differencing import pack_windows
from filmloom.llm.tasks import map_groups, map_slices, struct_array
from filmloom.llm.tokenizer_file import TokenizerFile
from filmloom.llm.words import sizes_to_bounds, segment_positions
from filmloom.operators.joins import lookup_join
from filmloom.session import materialize

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "ids",
)


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int = 1024,
    end_id: int = 0,
    filler_share: float = 0.25,
    pieces_per_group: int = 4096,
    max_padding: float = 0.03,
) -> DataFrame:
    """Split documents into pieces and bin-pack them into sequences of at most `capacity` tokens.

    Each document is the token ids of its full `text`, followed by `end_id`. A document longer than
    `capacity` fills dedicated sequences, and its remainder is split into filler pieces of at most
    `filler_share` of a sequence, which fill gaps in other sequences. Short pieces are hashed into
    groups of about `pieces_per_group`, and each group is packed by Karmarkar-Karp differencing.

    A document that fits in one sequence is not split, unless its group's padding would exceed the
    fraction `max_padding` plus one sequence, e.g. with many copies of a text just over half a
    sequence long. The group's longest pieces are then split ever smaller until the bound is met.

    Returns `PIECE_COLUMNS`. `start` is the piece's token offset in its document, `offset` is its
    token offset in its sequence, and `ids` uses the packed format of `bpe.encode`. Sequence ids are
    unique but not consecutive. Both they and the groups depend on the partitioning of `docs`.

    A null or empty text yields just `end_id`. Every row is treated as a document, including
    duplicates and rows with a null `doc_id`. Ties in piece length are broken by `doc_id`. Other
    columns are ignored, and empty input returns no rows.
    """
    load_bpe(tokenizer)
    filler = math.ceil(capacity * min(filler_share, 1))
    pieces_col = map_slices(
        partial(
            _split_into_pieces,
            tokenizer=tokenizer,
            capacity=capacity,
            filler=filler,
            end_id=end_id,
        ),
        make_valid_utf8("text"),
        "array<struct<start bigint, length bigint, doc_tokens bigint, ids binary>>",
        ENCODING_SLICE_BYTES,
    )
    pieces = materialize(
        docs.select("doc_id", pieces_col.alias("pieces"))
        .select("doc_id", inline("pieces"))
        .withColumn("piece_no", monotonically_increasing_id())
    )
    is_full = col("length") == capacity
    full_placement = {"sequence_id": col("piece_no"), "offset": lit(0).cast("bigint")}
    short_pieces = pieces.filter(~is_full)
    placements = materialize(
        _assign_placements(short_pieces, capacity, pieces_per_group, max_padding)
    )
    split_offset = col("skip")
    bytes_per_id = ID_TYPE.itemsize
    ids = substring(
        "ids", split_offset * bytes_per_id + 1, col("length") * bytes_per_id
    )
    packed = lookup_join(
        short_pieces.drop("length"), placements, ["piece_no"], spread_by="piece_no"
    )
    packed = packed.withColumns(
        {"start": col("start") + split_offset, "ids": ids}
    ).drop("skip")
    return (
        pieces.filter(is_full)
        .withColumns(full_placement)
        .unionByName(packed)
        .select(*PIECE_COLUMNS)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, piece `offsets` and packed `ids`.

    Sequences are padded to `capacity`, unless their length is a power of two, in which case they
    can be batched without padding.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded_ids = rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding)
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, padded_ids.alias("ids"))


def _split_into_pieces(
    texts: pa.Array, tokenizer: TokenizerFile, capacity: int, filler: int, end_id: int
) -> pa.Array:
    ids, bounds = load_bpe(tokenizer).encode(texts)
    ids = np.insert(ids, bounds[1:], end_id)
    doc_lengths = np.diff(bounds) + 1
    num_full = doc_lengths // capacity
    piece_counts = np.where(
        num_full > 0, num_full - (-(doc_lengths % capacity) // filler), 1
    )
    piece_idx = segment_positions(piece_counts)
    num_full = np.repeat(num_full, piece_counts)
    starts = capacity * np.minimum(piece_idx, num_full) + filler * np.maximum(
        piece_idx - num_full, 0
    )
    piece_bounds = np.append(
        np.repeat(sizes_to_bounds(doc_lengths)[:-1], piece_counts) + starts, len(ids)
    )
    pieces = struct_array(
        start=starts,
        length=np.diff(piece_bounds),
        doc_tokens=np.repeat(doc_lengths, piece_counts),
        ids=pack_ids(ids, piece_bounds),
    )
    return pa.ListArray.from_arrays(sizes_to_bounds(piece_counts), pieces)


def _assign_placements(
    short_pieces: DataFrame, capacity: int, pieces_per_group: int, max_padding: float
) -> DataFrame:
    """Assign a sequence and offset to each split of each short piece, without shuffling token ids."""
    num_groups = max(math.ceil(short_pieces.count() / pieces_per_group), 1)
    group = pmod(xxhash64("piece_no"), lit(num_groups)).alias("group")
    return map_groups(
        short_pieces.select(group, "doc_id", "length", "piece_no"),
        ["group"],
        partial(_pack_group, capacity=capacity, max_padding=max_padding),
        "piece_no bigint, skip bigint, length bigint, sequence_id bigint, offset bigint",
    )


def _pack_group(pieces: pa.Table, capacity: int, max_padding: float) -> pa.Table:
    """Pack one group. Sequences never outnumber pieces, so they reuse `piece_no` values as ids."""
    pieces = pieces.sort_by([("doc_id", "ascending"), ("piece_no", "ascending")])
    piece_numbers = pieces["piece_no"].to_numpy()
    piece_lengths = pieces["length"].to_numpy()
    min_fill = max(capacity * (1 - max_padding), 1)
    max_sequences = min(int(piece_lengths.sum() / min_fill) + 1, len(piece_numbers))
    for num_halvings in range(capacity.bit_length()):
        max_length = capacity >> num_halvings
        split_counts = -(-piece_lengths // max_length)
        split_offsets = segment_positions(split_counts) * max_length
        lengths = np.minimum(
            np.repeat(piece_lengths, split_counts) - split_offsets, max_length
        )
        if sequences := pack_windows(lengths.tolist(), capacity, max_sequences):
            break
    order = np.concatenate(sequences)
    sizes = [len(sequence) for sequence in sequences]
    group_offsets = sizes_to_bounds(lengths[order])[:-1]
    return pa.table(
        {
            "piece_no": np.repeat(piece_numbers, split_counts)[order],
            "skip": split_offsets[order],
            "length": lengths[order],
            "sequence_id": np.repeat(piece_numbers[: len(sequences)], sizes),
            "offset": group_offsets
            - np.repeat(group_offsets[sizes_to_bounds(sizes)[:-1]], sizes),
        }
    )
