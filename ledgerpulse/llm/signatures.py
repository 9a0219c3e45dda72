"""Compute word shingles and MinHash signatures for a batch of texts."""

import math
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerpulse.llm.arrays import (
    GOLDEN_GAMMA,
    as_lists,
    as_structs,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    row_sums,
    run_start_mask,
)
from ledgerpulse.llm.words import Words

# Must be a power of two and a multiple of 64, so one bit per coordinate fills `MASK_WORDS` longs.
SIGNATURE_LENGTH = 128
MASK_WORDS = SIGNATURE_LENGTH // 64
SKETCH_WORDS = 4 * MASK_WORDS

# Each entry of `signature` is a coordinate-value pair, with the coordinate in its lowest bits.
# `sketch` holds four bitmasks, marking the coordinates whose values end in bits 00, 01, 10 and 11.
SIGNATURE_SCHEMA = (
    "n_shingles long, fingerprint string, signature array<long>, sketch array<long>"
)

_COORDINATE_INDICES = np.arange(SIGNATURE_LENGTH, dtype=np.uint64)
_PERMUTATIONS = mix64((_COORDINATE_INDICES + np.uint64(1)) * GOLDEN_GAMMA) | np.uint64(
    1
)
_SHINGLES_IN_CACHE = 32_768


def match_threshold(similarity: float, miss_probability: float) -> int:
    """Return the highest collision threshold with a false negative rate within `miss_probability`.

    The rate applies to sets with the given Jaccard `similarity`. The result is always at least 1.
    """
    binomial_pmf = (
        math.comb(SIGNATURE_LENGTH, k)
        * similarity**k
        * (1 - similarity) ** (SIGNATURE_LENGTH - k)
        for k in range(SIGNATURE_LENGTH)
    )
    return max(1, sum(cdf <= miss_probability for cdf in accumulate(binomial_pmf)))


def shingle_sets(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes and the offsets that delimit them.

    A text with at least one word but fewer than `shingle_words` produces a single shingle.
    """
    counts = np.maximum(words.counts - (shingle_words - 1), np.minimum(words.counts, 1))
    shingles = words.gram_hashes(shingle_words)[
        concat_ranges(words.bounds[:-1], counts)
    ]
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = run_start_mask(shingles)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return shingles[is_first_occurrence], sizes_to_offsets(
        row_sums(is_first_occurrence, offsets)
    )


def _compute_minhashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    minhashes = np.full(
        (SIGNATURE_LENGTH, len(offsets) - 1), np.iinfo(np.uint64).max, np.uint64
    )
    for chunk_start in range(0, len(shingles), _SHINGLES_IN_CACHE):
        chunk = shingles[chunk_start : chunk_start + _SHINGLES_IN_CACHE]
        chunk_offsets = np.clip(offsets - chunk_start, 0, len(chunk))
        text_indices = np.flatnonzero(np.diff(chunk_offsets))
        starts, batch_size = chunk_offsets[text_indices], _SHINGLES_IN_CACHE // len(
            chunk
        )
        chunk_minima = [
            np.minimum.reduceat(
                _PERMUTATIONS[i : i + batch_size, None] * chunk, starts, axis=1
            )
            for i in range(0, SIGNATURE_LENGTH, batch_size)
        ]
        minhashes[:, text_indices] = np.minimum(
            minhashes[:, text_indices], np.vstack(chunk_minima)
        )
    return np.ascontiguousarray(minhashes.T)


def signature_entries(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of packed MinHash coordinate-value pairs per shingle set."""
    return (
        mix64(_compute_minhashes(shingles, offsets)) * np.uint64(SIGNATURE_LENGTH)
        + _COORDINATE_INDICES
    )


def sign(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute a `SIGNATURE_SCHEMA` struct per text; equal shingle sets share a `fingerprint`."""
    shingles, offsets = shingle_sets(Words(pc.ascii_lower(texts)), shingle_words)
    entries = signature_entries(shingles, offsets)
    low_bits = entries // np.uint64(SIGNATURE_LENGTH) & np.uint64(3)
    masks = np.hstack([low_bits == pattern for pattern in range(4)])

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return as_lists(
            matrix.ravel().view(np.int64), np.arange(len(offsets)) * matrix.shape[1]
        )

    sets = (shingles[start:end] for start, end in pairwise(offsets.tolist()))
    return as_structs(
        n_shingles=np.diff(offsets),
        fingerprint=pa.array(map(xxhash.xxh3_128_hexdigest, sets), pa.string()),
        signature=to_list_array(entries),
        sketch=to_list_array(np.packbits(masks, axis=1, bitorder="little").view("<u8")),
    )
