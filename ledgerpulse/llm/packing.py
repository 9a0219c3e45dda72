"""Pack tokenized documents into training sequences using large-item matching and best fit.

Pieces of the same length are interchangeable, so one global plan is built from a histogram of piece
lengths. The plan's size depends only on the capacity. Each piece is then placed by its rank among
pieces of that length, which avoids the wasted space of packing each partition separately.
Placements are joined back to the token ids, which are shuffled only when sequences are assembled.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpulse.llm.arrays import (
    as_binary,
    as_lists,
    as_structs,
    sizes_to_offsets,
    concat_ranges,
)
from ledgerpulse.llm.parking import StagedRows
from ledgerpulse.llm.runtime import apply_text_udf
from ledgerpulse.llm.vocabularies import Vocabulary
from ledgerpulse.operators.ranking import add_cumulative_counts
from ledgerpulse.operators.skew import get_shuffle_partitions
from ledgerpulse.sources.workspace import create_small_dataframe

_PIECES_SCHEMA = "array<struct<piece int, start long, length long, ids binary>>"


class PackingRun(NamedTuple):
    """Consecutively ranked pieces of one `length`, with `each` pieces assigned per sequence."""

    length: int
    first_rank: int
    pieces: int
    each: int
    first_sequence: int
    first_offset: int


class PackingPlan:
    """Bin-packing plan for a length histogram: placement `runs` and the number of `sequences`."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        if not all(0 < length <= capacity for length in counts):
            raise ValueError(f"every piece must have from 1 to {capacity} tokens")
        self.runs: list[PackingRun] = []
        self.sequences = 0
        self._capacity = capacity
        self._counts = counts
        self._left = Counter(counts)
        self._gaps: list[int] = []
        self._with_gap: dict[int, list[range]] = {}

        self._match(sorted(length for length in counts if 3 * length > capacity))
        for length in sorted(counts, reverse=True):
            self._best_fit(length)

    def _match(self, large_lengths: list[int]) -> None:
        """Greedily pair the longest piece with the longest that fits. No three fit together."""
        while large_lengths:
            length = large_lengths[-1]
            search_end = len(large_lengths) - (self._left[length] == 1)
            num_fitting = bisect_right(
                large_lengths, self._capacity - length, hi=search_end
            )
            pair = Counter(
                [length, large_lengths[num_fitting - 1]] if num_fitting else [length]
            )
            sequences = self._open(
                min(
                    self._left[size] // per_sequence
                    for size, per_sequence in pair.items()
                )
            )
            free_space = self._capacity
            for size, per_sequence in pair.items():
                free_space = self._put(size, per_sequence, sequences, free_space)
                if not self._left[size]:
                    del large_lengths[bisect_left(large_lengths, size)]
            self._offer(sequences, free_space)

    def _best_fit(self, length: int) -> None:
        """Place the remaining pieces of `length` in the sequences with the least sufficient space.

        A sequence that receives a piece remains the best fit for as long as another piece fits.
        """
        while remaining := self._left[length]:
            if not self._gaps or self._gaps[-1] < length:
                self._offer(
                    self._open(-(-remaining // (self._capacity // length))),
                    self._capacity,
                )
            index = bisect_left(self._gaps, length)
            free_space = self._gaps[index]
            sequences = self._with_gap[free_space].pop()
            if not self._with_gap[free_space]:
                del self._gaps[index], self._with_gap[free_space]
            per_sequence = min(free_space // length, remaining)
            used = sequences[: remaining // per_sequence]
            unused = sequences[remaining // per_sequence :]
            self._offer(used, self._put(length, per_sequence, used, free_space))
            self._offer(unused, free_space)

    def _open(self, count: int) -> range:
        self.sequences += count
        return range(self.sequences - count, self.sequences)

    def _put(
        self, length: int, per_sequence: int, sequences: range, free_space: int
    ) -> int:
        rank = self._counts[length] - self._left[length]
        num_pieces = per_sequence * len(sequences)
        self.runs.append(
            PackingRun(
                length,
                rank,
                num_pieces,
                per_sequence,
                sequences.start,
                self._capacity - free_space,
            )
        )
        self._left[length] -= num_pieces
        return free_space - per_sequence * length

    def _offer(self, sequences: range, free_space: int) -> None:
        if sequences and free_space:
            if free_space not in self._with_gap:
                insort(self._gaps, free_space)
            self._with_gap.setdefault(free_space, []).append(sequences)


def _tokenise_and_split(
    vocabulary: Vocabulary, capacity: int, end_id: int, texts: pa.Array
) -> pa.Array:
    tokens = vocabulary.encode(texts)
    doc_lengths = np.diff(tokens.bounds) + 1
    piece_counts = -(-doc_lengths // capacity)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(
        np.repeat(doc_lengths, piece_counts) - piece_indices * capacity, capacity
    )
    ids = as_binary(
        np.insert(tokens.ids, tokens.bounds[1:], end_id), sizes_to_offsets(lengths)
    )
    pieces = as_structs(
        piece=piece_indices, start=piece_indices * capacity, length=lengths, ids=ids
    )
    return as_lists(pieces, sizes_to_offsets(piece_counts))


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Returns one row per piece: `doc_id`, `piece`, `start`, `length`, `ids`, `sequence_id`, `offset`.

    `end_id` is appended to each document's tokens. Only documents longer than `capacity` are split,
    into full-length pieces and a remainder. `ids` holds a piece's tokens as little-endian unsigned
    32-bit integers. Sequences are numbered from 0 and filled contiguously from offset 0. The result
    does not depend on how the input is partitioned.

    A null text is treated as empty and yields a piece containing only `end_id`. Every row is packed
    regardless of its id, including duplicates. Other columns are not read, and empty input gives
    empty output.
    """
    pieces_col = apply_text_udf(
        partial(_tokenise_and_split, vocabulary, capacity, end_id),
        _PIECES_SCHEMA,
        "text",
    )
    pieces = docs.select("doc_id", pieces_col.alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )
    # Use zstd: half of every token id is zero bytes, which only entropy coding removes.
    staged = StagedRows(pieces, "zstd")
    placements = _assign_placements(
        staged.select("doc_id", "piece", "length"), capacity
    )
    packed, placement_col = staged.attach(placements, F.struct("sequence_id", "offset"))
    return packed.select(*pieces.columns, f"{placement_col}.*")


def _assign_placements(pieces: DataFrame, capacity: int) -> DataFrame:
    plan = PackingPlan(dict(pieces.groupBy("length").count().collect()), capacity)
    schema = ", ".join(f"{name} long" for name in PackingRun._fields)
    runs = F.broadcast(create_small_dataframe(pieces.sparkSession, plan.runs, schema))

    # Rank by hash to randomize corpus order and spread skewed lengths evenly across tasks.
    hashed = pieces.withColumns(
        {"draw": F.xxhash64("doc_id", "piece"), "count": F.lit(1)}
    )
    bucket = F.floor(F.col("draw") / 2.0**64 * get_shuffle_partitions(pieces))
    ranked = add_cumulative_counts(
        hashed, ["length"], ["draw", "doc_id", "piece", "ticket"], bucket
    )
    rank_in_run = F.col("below") - F.col("first_rank")
    return (
        ranked.join(runs, "length")
        .where((rank_in_run >= 0) & (rank_in_run < F.col("pieces")))
        .select(
            "ticket",
            (F.col("first_sequence") + F.floor(rank_in_run / F.col("each"))).alias(
                "sequence_id"
            ),
            (
                F.col("first_offset") + rank_in_run % F.col("each") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `doc_ids`, `lengths` and concatenated `ids`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            token_ids.alias("ids"),
        )
    )
