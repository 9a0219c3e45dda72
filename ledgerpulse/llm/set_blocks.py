"""Serialize blocks of document shingle sets for a shuffle and compare them pairwise."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerpulse.llm import cells
from ledgerpulse.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from ledgerpulse.llm.runtime import iter_text_slices
from ledgerpulse.llm.signatures import SIGNATURE_LENGTH, shingle_sets, signature_entries
from ledgerpulse.llm.words import Words

# `gaps` delta-encodes the nonzero positions of a document-by-shingle matrix, which has one column
# per `dictionary` entry.
PACKED_BLOCK_SCHEMA = (
    "struct<components binary, sizes binary, dictionary binary, gaps binary>"
)

# Values shared by more than one in this many pairs are counted by matrix multiplication.
_FREQUENCY_THRESHOLD = 256
_ENTRY_BATCH_SIZE = 2**21

RaggedArray = tuple[np.ndarray, np.ndarray]


class SetBlock(NamedTuple):
    """Each document's current component label and its `shingles`, delimited by `bounds` offsets."""

    components: np.ndarray
    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, docs: pa.Table, shingle_words: int) -> SetBlock:
        """Build a block from a table with `component_id` and `text` columns."""
        shingles, sizes = [np.zeros(0, np.uint64)], []
        for _, texts in iter_text_slices(docs["text"].combine_chunks()):
            slice_shingles, offsets = shingle_sets(
                Words(pc.ascii_lower(texts)), shingle_words
            )
            shingles.append(slice_shingles)
            sizes += np.diff(offsets).tolist()
        return cls(
            docs["component_id"].to_numpy(),
            np.concatenate(shingles),
            sizes_to_offsets(sizes),
        )

    def pack(self) -> pa.StructArray:
        """Serialize the block to a single `PACKED_BLOCK_SCHEMA` value.

        Shingles are dictionary-encoded, so shared boilerplate takes little space.
        """
        distinct, codes, counts = np.unique(
            self.shingles, return_inverse=True, return_counts=True
        )
        frequency_order = np.argsort(-counts, kind="stable")
        positions = np.sort(
            offsets_to_row_indices(self.bounds) * len(distinct)
            + np.argsort(frequency_order)[codes]
        )
        fields = {
            "components": cells.pack(self.components),
            "sizes": cells.pack(np.diff(self.bounds)),
            "dictionary": pa.array([distinct[frequency_order].tobytes()]),
            "gaps": cells.pack(np.diff(positions, prepend=0)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    @classmethod
    def unpack(cls, packed: pa.StructArray) -> SetBlock:
        """Deserialize a block from a single `PACKED_BLOCK_SCHEMA` value."""
        components, sizes, dictionary, gaps = packed.flatten()
        distinct = np.frombuffer(dictionary[0].as_py(), np.uint64)
        shingles = distinct[cells.unpack(gaps)[0].cumsum() % len(distinct)]
        return cls(
            cells.unpack(components)[0],
            shingles,
            sizes_to_offsets(cells.unpack(sizes)[0]),
        )

    def links(
        self, other: SetBlock, min_collisions: int, min_similarity: Fraction
    ) -> Iterator[pa.Table]:
        """Yield enough edges to connect the components of all similar documents across two blocks.

        Candidate pairs need at least `min_collisions` signature collisions, and are then verified
        by the exact Jaccard similarity of their shingle sets.
        """
        signatures = other._signatures()
        sizes = np.diff(other.bounds)
        for chunk in self._slices(max(1, _ENTRY_BATCH_SIZE // len(sizes))):
            collisions = intersection_sizes(
                signatures if chunk is other else chunk._signatures(), signatures
            )
            components_differ = chunk.components[:, None] != other.components
            left_rows, right_rows = np.nonzero(
                components_differ & (collisions >= min_collisions) & (sizes > 0)
            )
            if len(left_rows):
                overlap_sizes = intersection_sizes(chunk[1:], other[1:])[
                    left_rows, right_rows
                ]
                union_sizes = (
                    np.diff(chunk.bounds)[left_rows] + sizes[right_rows] - overlap_sizes
                )
                is_similar = (
                    overlap_sizes * min_similarity.denominator
                    >= union_sizes * min_similarity.numerator
                )
                left_rows = left_rows[is_similar]
                right_rows = right_rows[is_similar]
            yield _spanning_links(
                chunk.components[left_rows], other.components[right_rows]
            )

    def _signatures(self) -> RaggedArray:
        entries = signature_entries(self.shingles, self.bounds)
        return entries.ravel(), np.arange(len(self.bounds)) * SIGNATURE_LENGTH

    def _slices(self, size: int) -> Iterator[SetBlock]:
        for start in range(0, len(self.components), size):
            offsets = self.bounds[start : start + size + 1]
            shingles = self.shingles[offsets[0] : offsets[-1]]
            chunk = SetBlock(
                self.components[start : start + size], shingles, offsets - offsets[0]
            )
            yield self if size >= len(self.components) else chunk


def intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the intersection size for every pair of a left set and a right set.

    Short posting lists are merged pair by pair; long ones are counted by matrix multiplication.
    """
    encoded = pa.array(np.concatenate([left[0], right[0]])).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), [len(left[0])])
    rows = (offsets_to_row_indices(left[1]), offsets_to_row_indices(right[1]))
    shape = (len(left[1]) - 1, len(right[1]) - 1)
    left_freq, right_freq = (
        np.bincount(side_codes, minlength=len(encoded.dictionary))
        for side_codes in codes
    )
    is_frequent = left_freq * right_freq * _FREQUENCY_THRESHOLD > shape[0] * shape[1]
    counts = np.zeros(shape, np.int64)

    columns = np.where(is_frequent, is_frequent.cumsum() - 1, -1)
    n_frequent = is_frequent.sum()
    width = _ENTRY_BATCH_SIZE // max(shape) + 1
    for first_column in range(0, n_frequent, width):
        matrices = [
            np.zeros((size, min(width, n_frequent - first_column)), np.float32)
            for size in shape
        ]
        for matrix, side_rows, side_codes in zip(matrices, rows, codes):
            local_columns = columns[side_codes] - first_column
            in_batch = (local_columns >= 0) & (local_columns < width)
            matrix[side_rows[in_batch], local_columns[in_batch]] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)

    lengths = np.where(is_frequent, 0, right_freq)[codes[0]]
    if lengths.any():
        postings = rows[1][np.argsort(codes[1])]
        starts = sizes_to_offsets(right_freq)[codes[0]]
        splits = np.flatnonzero(np.diff(lengths.cumsum() // _ENTRY_BATCH_SIZE))
        for left_rows, start, length in zip(
            *(np.split(a, splits) for a in (rows[0], starts, lengths))
        ):
            pairs = (
                np.repeat(left_rows * shape[1], length)
                + postings[concat_ranges(start, length)]
            )
            counts += np.bincount(pairs, minlength=counts.size).reshape(shape)
    return counts


def _spanning_links(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return an edge from each non-root label to the smallest label in its connected component."""
    labels = np.union1d(src, dst)
    src = np.searchsorted(labels, src)
    dst = np.searchsorted(labels, dst)
    parents = np.arange(len(labels))
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[src] != parents[dst]
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
    is_non_root = labels != labels[parents]
    return pa.table({"one": labels[is_non_root], "other": labels[parents][is_non_root]})
