"""Packing of integers into binary cells, so a shuffle moves one row per cell instead of per value.

Encoding and decoding are vectorised over the whole batch, so small cells add no extra overhead.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerpulse.llm.arrays import (
    as_binary,
    as_lists,
    sizes_to_offsets,
    run_start_mask,
    string_bytes,
)

Cells = pa.Array | pa.ChunkedArray
Keys = Sequence[np.ndarray]

_CONTINUATION_BIT = 0x80


def pack(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.BinaryArray:
    """Varint-encode 64-bit values (7 bits per byte): a cell per row, or one cell if no offsets."""
    values = values.view(np.uint64)
    sizes = np.ones(len(values), np.uint8)
    continuations = []
    pending = np.flatnonzero(values >= _CONTINUATION_BIT)
    remaining_bits = values[pending]
    while len(pending):
        remaining_bits >>= np.uint64(7)
        sizes[pending] += 1
        continuations.append(
            (pending, remaining_bits.astype(np.uint8) | _CONTINUATION_BIT)
        )
        has_more = remaining_bits >= _CONTINUATION_BIT
        pending = pending[has_more]
        remaining_bits = remaining_bits[has_more]
    starts = sizes_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    data[starts[:-1]] = values.astype(np.uint8) & (_CONTINUATION_BIT - 1)
    for byte_index, (pending, encoded_bytes) in enumerate(continuations, start=1):
        data[starts[pending] + byte_index] = encoded_bytes
    return as_binary(data, starts[[0, -1] if offsets is None else offsets])


def unpack(cells: Cells) -> tuple[np.ndarray, np.ndarray]:
    """Decode cells into a flat array of signed integers and the cell offsets."""
    combined = cells.combine_chunks() if isinstance(cells, pa.ChunkedArray) else cells
    data, byte_offsets = string_bytes(combined.cast(pa.binary()))
    starts = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[starts].astype(np.int64)
    sizes = np.diff(starts, append=len(data))
    pending, byte_index = np.flatnonzero(sizes > 1), 1
    while len(pending):
        values[pending] |= (
            data[starts[pending] + byte_index] ^ _CONTINUATION_BIT
        ).astype(np.int64) << 7 * byte_index
        byte_index += 1
        pending = pending[sizes[pending] > byte_index]
    return values, np.searchsorted(starts, byte_offsets)


def unpack_floats(cells: Cells) -> np.ndarray:
    """Decode cells that were packed from doubles."""
    return unpack(cells)[0].view(np.float64)


def pack_keys(keys: Keys, offsets: np.ndarray) -> pa.ListArray:
    """Pack composite keys using delta and zigzag encoding, which is most compact on sorted keys."""

    def encode_deltas(column: np.ndarray) -> np.ndarray:
        deltas = np.diff(column, prepend=0)
        deltas[offsets[:-1]] = column[offsets[:-1]]
        return (deltas << 1) ^ (deltas >> 63)

    num_columns = len(keys)
    num_cells = len(offsets) - 1
    packed_columns = pa.concat_arrays(
        [pack(encode_deltas(column), offsets) for column in keys]
    )
    cell_order = (
        np.arange(num_columns * num_cells).reshape(num_columns, num_cells).T.ravel()
    )
    return as_lists(
        packed_columns.take(cell_order), np.arange(num_cells + 1) * num_columns
    )


def unpack_keys(cells: Cells, num_columns: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode the output of `pack_keys` into key columns and cell offsets."""
    keys = []
    for column_index in range(num_columns):
        zigzag, offsets = unpack(pc.list_element(cells, column_index))
        prefix_sums = sizes_to_offsets(
            (zigzag.view(np.uint64) >> np.uint64(1)).view(np.int64) ^ -(zigzag & 1)
        )
        keys.append(
            prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
        )
    return keys, offsets


def _encode_sort_keys(keys: Keys) -> np.ndarray:
    """Encode non-negative key columns as one order-preserving integer per row."""
    codes = keys[0]
    for column in keys[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * radix >= 2**63:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * radix + column
    return codes


def distinct(keys: Keys) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct keys in ascending order, and each input row's index into them."""
    codes = _encode_sort_keys(keys)
    order = np.argsort(codes)
    is_first = run_start_mask(codes[order])
    inverse = np.empty(len(codes), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    unique_indices = order[is_first]
    return [column[unique_indices] for column in keys], inverse


def find(lookup_keys: Keys, sorted_keys: Keys) -> np.ndarray:
    """Return each lookup key's index in `sorted_keys` (distinct, ascending), or -1 if absent."""
    codes = _encode_sort_keys(
        [np.concatenate(pair) for pair in zip(sorted_keys, lookup_keys)]
    )
    sorted_codes, lookup_codes = np.split(codes, [len(sorted_keys[0])])
    indices = np.searchsorted(sorted_codes, lookup_codes)
    return np.where(np.append(sorted_codes, -1)[indices] == lookup_codes, indices, -1)


class ShardedKeys(NamedTuple):
    """Distinct `keys` by shard, with shard offsets in `bounds` and inverse indices in `which`."""

    shards: np.ndarray
    bounds: np.ndarray
    keys: list[np.ndarray]
    which: np.ndarray


def partition_keys(keys: Keys, shards: np.ndarray) -> ShardedKeys:
    """Deduplicate and sort keys, grouping them into one cell per shard."""
    (shards, *keys), inverse = distinct([shards, *keys])
    starts = np.flatnonzero(run_start_mask(shards))
    return ShardedKeys(shards[starts], np.append(starts, len(shards)), keys, inverse)


def cell_table(**columns: pa.Array | np.ndarray | int) -> pa.Table:
    """Build an Arrow table, expanding each scalar integer into a constant long column."""
    num_rows = max(
        len(column) for column in columns.values() if not isinstance(column, int)
    )
    return pa.table(
        {
            name: np.full(num_rows, column) if isinstance(column, int) else column
            for name, column in columns.items()
        }
    )
