"""An FM-index over token IDs, with vectorised search for batches of patterns.

The Burrows-Wheeler transform is stored only as a Huffman-shaped wavelet tree in level-wise layout
(Claude, Navarro and Ordóñez, 2015), so the average code length is within one bit of the entropy.
Each suffix has an age (smaller means earlier), and a search checks whether a pattern has an earlier
occurrence. Neither the text nor its suffix array is stored, and for typical prose the whole index
is smaller than the UTF-8 text.
"""

import numpy as np

from ledgerpulse.llm.arrays import sizes_to_offsets, concat_ranges, run_start_mask

SEPARATOR = 0
# Suffixes per block minimum. Partial blocks at either end of a query range are scanned linearly.
SAMPLE_SUFFIXES = 32

_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
_WORDS_PER_SPAN = 1024


def suffix_array(symbols: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, using `alphabet` as the symbol sort order.

    Each separator is treated as unique, so comparisons never cross one.
    """
    size, step = len(symbols), 1
    keys = np.argsort(alphabet)[symbols] << 32 | np.where(
        symbols == SEPARATOR, np.arange(size), 0
    )
    while True:
        order = np.argsort(keys)
        ranks = np.empty(size, np.int64)
        ranks[order] = np.cumsum(run_start_mask(keys[order]))
        if ranks[order[-1]] == size:
            return order
        keys = ranks << 32
        keys[:-step] |= ranks[step:]
        step *= 2


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Return each symbol's Huffman code length, or 0 if it is absent or the only symbol.

    Each pass pairs up all nodes whose weight is at most the sum of the two smallest weights.
    """
    nodes = np.flatnonzero(counts)
    n_nodes = len(counts)
    merges = []
    weights = counts[nodes]
    while len(nodes) > 1:
        order = np.argsort(weights, kind="stable")
        nodes, weights = nodes[order], weights[order]
        n_paired = np.searchsorted(weights, weights[0] + weights[1], "right") // 2 * 2
        parents = np.arange(n_nodes, n_nodes := n_nodes + n_paired // 2)
        merges.append((nodes[:n_paired], parents))
        nodes = np.append(nodes[n_paired:], parents)
        weights = np.append(
            weights[n_paired:], weights[:n_paired:2] + weights[1:n_paired:2]
        )
    depths = np.zeros(n_nodes, np.int8)
    for children, parents in reversed(merges):
        depths[children] = np.repeat(depths[parents], 2) + 1
    return depths[: len(counts)].copy()


class BitVector:
    """A bit vector packed into 64-bit words, with a two-level popcount index for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        ranks = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(ranks[-1])
        self._spans = ranks[:-1:_WORDS_PER_SPAN].copy()
        relative_ranks = (
            ranks[:-1] - np.repeat(self._spans, _WORDS_PER_SPAN)[: len(self._words)]
        )
        self._within = relative_ranks.astype(np.uint16)
        self.nbytes = self._words.nbytes + self._spans.nbytes + self._within.nbytes

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word = positions >> 6
        rank_in_word = np.bitwise_count(
            self._words.take(word) & _LOW_BITS.take(positions & 63)
        )
        return self._spans.take(word // _WORDS_PER_SPAN) + (
            self._within.take(word) + rank_in_word
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per bit position of the Huffman codes.

    Codes that end at a level occupy its last nodes, so their symbols are truncated from the
    sequence and the next level needs no pointers. The levels therefore sort symbols by descending
    code length, then by value. Codes are derived from `lengths` and are not stored.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self._lengths = lengths
        self._levels: list[BitVector] = []
        codes, bit_lengths = self.encode(symbols)
        for level, count in enumerate(_count_longer_than(bit_lengths)):
            codes = codes[:count]
            is_set = codes & (1 << level) > 0
            self._levels.append(BitVector(is_set))
            codes = np.concatenate([codes.compress(~is_set), codes.compress(is_set)])
        self.nbytes = sum(part.nbytes for part in (*self._levels, lengths))

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return codes (LSB first) and their lengths. Unknown symbols encode as `SEPARATOR`."""
        codes = np.zeros(len(self._lengths), np.int64)
        internal_nodes = np.zeros(1, np.int64)
        for level in range(self._lengths.max()):
            leaves = np.flatnonzero(self._lengths == level + 1)
            nodes = np.append(internal_nodes, internal_nodes | 1 << level)
            internal_nodes, codes[leaves] = np.split(nodes, [len(nodes) - len(leaves)])
        is_known = np.append(self._lengths > 0, False).take(symbols, mode="clip")
        indices = np.where(is_known, symbols, SEPARATOR)
        return (
            codes.astype(np.min_scalar_type(codes.max()))[indices],
            self._lengths[indices],
        )

    def sorted_place(
        self, codes: np.ndarray, lengths: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Apply the LF mapping to each row of `positions`.

        Each result counts the symbols that sort earlier, plus equal symbols before the position.
        """
        order = np.argsort(-lengths, kind="stable")
        codes = codes[order]
        cursors = positions.take(order, axis=1)
        for level, (bits, count) in enumerate(
            zip(self._levels, _count_longer_than(lengths))
        ):
            active = cursors[:, :count]
            ones = bits.ones_before(active)
            active -= ones
            active += (codes[:count] >> level & 1).astype(np.int8) * (
                ones + bits.zeros - active
            )
        result = np.empty_like(cursors)
        for result_row, cursor_row in zip(result, cursors):
            result_row[order] = cursor_row
        return result


def _count_longer_than(lengths: np.ndarray) -> np.ndarray:
    """Count the lengths greater than k, for each k in `range(max(lengths))`."""
    return len(lengths) - np.bincount(lengths).cumsum()[:-1]


class RangeMinimumIndex:
    """Bit-packed integers up to `max_value`, with a tree of block minima for range queries."""

    def __init__(self, values: np.ndarray, max_value: int):
        self._ceiling = max_value
        self._width = max_value.bit_length()
        as_bytes = values.astype("<u4").view(np.uint8).reshape(-1, 4)
        bits = np.unpackbits(as_bytes, axis=1, bitorder="little")[:, : self._width]
        self._packed = np.append(
            np.packbits(bits, bitorder="little"), np.zeros(8, np.uint8)
        )
        block_minima = np.minimum.reduceat(
            values, np.arange(0, len(values), SAMPLE_SUFFIXES)
        )
        self._tree = [block_minima.astype(np.int32)]
        while len(top_level := self._tree[-1]) > 1:
            self._tree.append(np.minimum(top_level[:-1:2], top_level[1::2]))
        self.nbytes = self._packed.nbytes + sum(level.nbytes for level in self._tree)

    def smallest(
        self, low: np.ndarray, high: np.ndarray, stop_below: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the minimum of each range [low, high), or `max_value` for an empty range.

        May stop early and return any value in the range that is less than `stop_below`.
        """
        first = -(-low // SAMPLE_SUFFIXES)
        last = high // SAMPLE_SUFFIXES
        head_end = np.minimum(first * SAMPLE_SUFFIXES, high)
        tail_start = np.maximum(last * SAMPLE_SUFFIXES, head_end)
        result = np.full(len(low), self._ceiling)
        active = np.arange(len(low))
        for minima in self._tree:
            non_empty = first < last
            active = active[non_empty]
            first = first[non_empty]
            last = last[non_empty]
            if not len(active):
                break
            edge_minima = np.minimum(minima[first], minima[last - 1])
            result[active] = np.minimum(result[active], edge_minima)
            first, last = (first + 1) >> 1, last >> 1
        for start, end in ((low, head_end), (tail_start, high)):
            to_scan = np.flatnonzero((start < end) & (result >= stop_below))
            result[to_scan] = np.minimum(
                result[to_scan], self._scan(start[to_scan], end[to_scan])
            )
        return result

    def _scan(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        bit_offsets = concat_ranges(low, high - low) * self._width
        unaligned_words = np.ndarray(
            len(self._packed) - 7, "<i8", self._packed, strides=(1,)
        )
        values = (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )
        return np.minimum.reduceat(values, sizes_to_offsets(high - low)[:-1])


class FmIndex:
    """An FM-index over passages of positive symbols, each terminated by a `SEPARATOR`.

    `ages` has one value per symbol and increases by one at each step within a passage. Ages are
    stored as dense ranks, with a small run-length encoded mapping from age to rank.

    Attributes:
        nbytes: Total size of the index in bytes.
    """

    def __init__(self, symbols: np.ndarray, ages: np.ndarray):
        lengths = code_lengths(np.bincount(symbols))
        suffixes = suffix_array(symbols, np.argsort(-lengths, kind="stable"))
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffixes - 1], lengths)
        distinct_ages, ranks = np.unique(ages, return_inverse=True)
        run_starts = np.flatnonzero(
            run_start_mask(distinct_ages - np.arange(len(distinct_ages)))
        )
        self._run_ages = distinct_ages[run_starts]
        self._run_ranks = np.append(run_starts, len(distinct_ages)).astype(np.int32)
        ranks[symbols == SEPARATOR] = len(distinct_ages)
        self._ranks = RangeMinimumIndex(ranks[suffixes], len(distinct_ages))
        parts = self._transform, self._ranks, self._run_ages, self._run_ranks
        self.nbytes = sum(part.nbytes for part in parts)

    def matching_statistics(
        self, symbols: np.ndarray, ends: np.ndarray, ages: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match ending just before each of `ends`.

        Only indexed occurrences with a smaller age count. `symbols` has the same format as the
        indexed passages, and `ages` gives the age at each end position.
        """
        match_lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        intervals = np.repeat([[0], [self._size]], len(ends), axis=1)
        (codes, bit_lengths), length = self._transform.encode(symbols), 0
        while len(active):
            length += 1
            pos = ends[active] - length
            intervals = self._transform.sorted_place(
                codes[pos], bit_lengths[pos], intervals
            )
            query_ranks = self._older_than(ages[active] - length)
            has_earlier = self._ranks.smallest(*intervals, query_ranks) < query_ranks
            active = active[has_earlier]
            intervals = intervals.compress(has_earlier, axis=1)
            match_lengths[active] = length
        return match_lengths

    def _older_than(self, ages: np.ndarray) -> np.ndarray:
        """Count the distinct indexed ages that are smaller than each of `ages`."""
        run = np.maximum(np.searchsorted(self._run_ages, ages, "right") - 1, 0)
        start_rank = self._run_ranks[run]
        end_rank = self._run_ranks[run + 1]
        return np.clip(ages - self._run_ages[run] + start_rank, start_rank, end_rank)
