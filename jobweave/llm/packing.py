"""Pack documents into token sequences using shortest-pack-first histogram packing (Krell et al., 2021).

Documents are split into pieces no longer than one sequence. The packing plan is computed from the histogram of piece
lengths, whose size depends only on the sequence length. Each piece is then assigned a position based on its rank
among pieces of the same length.
"""

import heapq
from collections.abc import Callable, Mapping
from functools import cached_property
from itertools import count
from struct import pack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobweave.llm.documents import map_chunks, select_texts
from jobweave.llm.kernels.arrays import (
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
)
from jobweave.llm.kernels.lexicon import Encoded
from jobweave.llm.kernels.token_ids import ID_TYPE, make_id_encoder
from jobweave.llm.stages import with_row_number
from jobweave.sources.scratch import materialize

SEQUENCE_TOKENS = 2048


class PackingPattern(NamedTuple):
    """A layout shared by `sequences` sequences. `contents` lists its (piece length, piece count) pairs in order."""

    sequences: int
    contents: tuple[tuple[int, int], ...]


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into pieces (doc_id, start, length, doc_tokens, ids).

    Every piece except a document's last has `capacity` tokens. `ids` is encoded as little-endian uint32. Each row
    is treated as a document, even if its doc_id is null or duplicated. Null or empty text yields only `eos_id`.
    Other columns are ignored.
    """
    encoder = _Encoder(documents.sparkSession, tokenizer)

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        ids, token_counts = encoder.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(token_counts), eos_id)
        token_counts = token_counts + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
        return [
            batch["doc_id"].take(doc_indices),
            starts,
            lengths,
            token_counts[doc_indices],
            to_binary_array(ids, counts_to_offsets(lengths)),
        ]

    return map_chunks(
        select_texts(documents),
        tokenize_batch,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assign_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a `sequence_id` (contiguous from 0) and an `offset` in that sequence, based on its `length`.

    Pieces of equal length are ranked by a hash of their columns, so the result is independent of input row order.
    Duplicate rows each get their own position. Existing sequence_id and offset columns are overwritten.
    """
    row = F.struct("*")
    row_id = F.monotonically_increasing_id().alias("serial")
    hashed_df = materialize(
        pieces.select(row.alias("row"), "length", F.xxhash64(row).alias("draw"), row_id)
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(hashed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces do not have 1 to {capacity} tokens")
    # Small enough to broadcast: at most 2 * capacity patterns, each with at most sqrt(2 * capacity) lengths.
    placements_df = F.broadcast(
        pieces.sparkSession.createDataFrame(
            _places(shortest_pack_first(histogram, capacity))
        )
    )
    joined_df = with_row_number(hashed_df, ["length"], ["draw", "serial"], "rank").join(
        placements_df, "length"
    )
    output_row = (
        F.col("row")
        .withField(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) div pieces")
        )
        .withField(
            "offset", F.expr("first_offset + (rank - first_rank) % pieces * length")
        )
    )
    return (
        joined_df.filter("first_rank <= rank AND rank < end_rank")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def build_packed_sequences(
    assigned_pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate assigned pieces into one row (sequence_id, ids, doc_ids, lengths) per sequence.

    A sequence is padded to `capacity` unless its length is a power of two. `lengths` gives the attention boundaries.
    """
    grouped_df = assigned_pieces.groupBy("sequence_id").agg(
        F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
        ).alias("pieces"),
        F.sum("length").alias("tokens"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_ids = F.rpad(ids, capacity * ID_TYPE.itemsize, F.lit(pack("<I", pad_id)))
    return grouped_df.select(
        "sequence_id",
        F.when(F.bit_count("tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces, longest first, into the shortest sequences with room, opening new sequences when none fit."""
    heap: list[tuple[int, int, PackingPattern]] = []
    tiebreaker = count()

    def push_pattern(used_tokens: int, num_sequences: int, contents: tuple) -> None:
        if num_sequences and used_tokens:
            heapq.heappush(
                heap,
                (
                    used_tokens,
                    next(tiebreaker),
                    PackingPattern(num_sequences, contents),
                ),
            )

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and heap and heap[0][0] + length <= capacity:
            used_tokens, _, (num_sequences, contents) = heapq.heappop(heap)
            num_packed = min(num_sequences, remaining)
            new_contents = dict(contents)
            new_contents[length] = new_contents.get(length, 0) + 1
            push_pattern(used_tokens + length, num_packed, tuple(new_contents.items()))
            push_pattern(used_tokens, num_sequences - num_packed, contents)
            remaining -= num_packed
        pieces_per_sequence = capacity // length
        push_pattern(
            pieces_per_sequence * length,
            remaining // pieces_per_sequence,
            ((length, pieces_per_sequence),),
        )
        push_pattern(
            remaining % pieces_per_sequence * length,
            1,
            ((length, remaining % pieces_per_sequence),),
        )
    return [pattern for _, _, pattern in sorted(heap, reverse=True)]


def _places(patterns: list[PackingPattern]) -> pa.Table:
    """Build a lookup table that maps each piece length and rank range to its sequences and offsets."""
    rows, next_rank, first_sequence = [], {}, 0
    for num_sequences, contents in patterns:
        offset = 0
        for length, num_pieces in contents:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + num_sequences * num_pieces
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    num_pieces,
                    first_sequence,
                    offset,
                )
            )
            offset += length * num_pieces
        first_sequence += num_sequences
    column_names = [
        "length",
        "first_rank",
        "end_rank",
        "pieces",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T),
        names=column_names,
    )


class _Encoder:
    """Wraps a broadcast tokenizer. Each task lazily builds its own encoder from it."""

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer):
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._special_tokens_are_text = tokenizer.encode_special_tokens

    @cached_property
    def encode(self) -> Callable[[pa.Array], Encoded]:
        # Restore this setting, which is lost when the tokenizer is pickled.
        self._tokenizer.value.encode_special_tokens = self._special_tokens_are_text
        return make_id_encoder(self._tokenizer.value)
