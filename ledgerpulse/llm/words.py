"""Vectorized word splitting and hashing for text batches, without a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from ledgerpulse.llm.arrays import (
    GOLDEN_GAMMA,
    as_binary,
    sizes_to_offsets,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    string_bytes,
)

# Regex character class for word separators: the space, and tab through carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# Words up to this length are hashed in vectorized 8-byte blocks; longer ones individually.
_LONG_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """The words in a batch of texts, split on `WHITESPACE_PATTERN` and indexed across the batch.

    Attributes:
        data, text_bounds: The concatenated UTF-8 bytes, and each text's byte offsets.
        in_word: Whether each byte belongs to a word.
        starts, ends: Each word's byte offsets in `data`.
        bounds: Each text's word offsets.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = string_bytes(texts)
        self.in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        after = np.append(self.in_word, False)
        before = np.insert(self.in_word, 0, False)
        is_edge = after != before
        is_edge[self.text_bounds] = True
        self.starts = np.flatnonzero(is_edge & after)
        self.ends = np.flatnonzero(is_edge & before)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_row_indices(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A platform-independent 64-bit hash of each word."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        first_block = blocks[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(first_block + sizes.view(np.uint64) * GOLDEN_GAMMA)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            mask = _PREFIX_BYTE_MASKS[np.minimum(sizes[pending] - offset, 8)]
            hashes[pending] = mix64(
                hashes[pending] + (blocks[self.starts[pending] + offset] & mask)
            )
            pending = pending[sizes[pending] > offset + 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes

    def spellings(self) -> pa.BinaryArray:
        """Return the bytes of each word."""
        return as_binary(
            self.data[self.in_word], sizes_to_offsets(self.ends - self.starts)
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `size`-word window within a text, and per-text offsets."""
        counts = np.maximum(self.counts - (size - 1), 0)
        return concat_ranges(self.bounds[:-1], counts), sizes_to_offsets(counts)

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash the `size`-word n-gram starting at each word, truncated at the end of its text."""
        ngrams = self.hashes.copy()
        for step in range(1, size):
            shifted = np.zeros_like(ngrams)
            shifted[:-step] = self.hashes[step:]
            pad_counts = np.minimum(self.counts, step)
            shifted[concat_ranges(self.bounds[1:] - pad_counts, pad_counts)] = 0
            ngrams *= GOLDEN_GAMMA
            ngrams += shifted
        return mix64(ngrams)
