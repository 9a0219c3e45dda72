"""Latent semantic analysis of passages: TF-IDF weights and a randomised SVD, both fitted on Spark.

The SVD uses the subspace iteration of Halko, Martinsson and Tropp (2011). Passages stay on the
executors; only fixed-size (terms x rank) matrices are collected to the driver.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpulse.llm.arrays import (
    as_binary,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    string_bytes,
)
from ledgerpulse.llm.runtime import (
    freeing_shuffles,
    apply_text_udf,
    returning_memory,
    ship_library,
)
from ledgerpulse.llm.words import Words

# A passage is a sliding window of two strides that advances one stride at a time.
STRIDE_WORDS = 16
PASSAGE_WORDS = 2 * STRIDE_WORDS
# Number of hash buckets for words. Term 0 is reserved for padding a text's last passage.
NUM_TERMS = 2**18

_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_SUM_BYTES_PER_TASK = 64 * 1024 * 1024
_ROWS_IN_CACHE = 4096
_PASSAGE_BATCH_SIZE = 16_384

_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]+|([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
_PUNCTUATION_TO_SPACES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

Batches = Iterable[pa.RecordBatch]


def normalise_and_tokenise(texts: pa.Array) -> Words:
    """Lowercase, strip punctuation and tokenise. Scripts without spaces are split by character."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts), _SEPARATORS, r" \1 ")
    _, offsets, data = spaced.buffers()
    cleaned = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACES))
    return Words(
        pa.Array.from_buffers(pa.string(), len(spaced), [None, offsets, cleaned])
    )


class Passages:
    """Overlapping passages that fully cover each text in a batch.

    Attributes:
        strides: Term IDs, one row per stride.
        first_stride, first_word: The index of each passage's first stride and first word.
        bounds, text_of: The passage offsets of each text, and the text index of each passage.
    """

    def __init__(self, texts: pa.Array):
        self.words = words = normalise_and_tokenise(texts)
        stride_counts = np.where(
            words.counts > 0, np.maximum(-(-words.counts // STRIDE_WORDS), 2), 0
        )
        stride_offsets = sizes_to_offsets(stride_counts)
        self.strides = np.zeros((stride_offsets[-1], STRIDE_WORDS), np.int32)
        terms = np.maximum(words.hashes & np.uint64(NUM_TERMS - 1), 1)
        self.strides.reshape(-1)[
            concat_ranges(stride_offsets[:-1] * STRIDE_WORDS, words.counts)
        ] = terms

        passage_counts = np.maximum(stride_counts - 1, 0)
        self.bounds = sizes_to_offsets(passage_counts)
        self.text_of = offsets_to_row_indices(self.bounds)
        self.first_stride = concat_ranges(stride_offsets[:-1], passage_counts)
        padding_shift = words.bounds - stride_offsets * STRIDE_WORDS
        self.first_word = self.first_stride * STRIDE_WORDS + padding_shift[self.text_of]

    def __len__(self) -> int:
        return len(self.first_stride)

    def terms(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the term IDs of the selected passages, one row per passage."""
        starts = self.first_stride[selection]
        return np.hstack([self.strides[starts], self.strides[starts + 1]])

    def sketches(self, n_bits: int, margin: int = 0) -> np.ndarray:
        """Build a single-hash Bloom filter of each passage's terms, `n_bits` wide.

        Includes terms in `margin` strides on either side. An unset bit guarantees a term is absent.
        """
        bitsets = np.zeros((len(self.strides) + 2 * margin, n_bits // 64), np.int64)
        flat = bitsets.ravel()
        starts = (np.arange(len(self.strides)) + margin) * bitsets.shape[1]
        for terms in self.strides.T.copy():
            # NumPy has SIMD support for integer division, but not for modulo.
            bit = terms - terms // (n_bits - 1) * (n_bits - 1)
            flat[starts + (bit >> 6)] |= (terms > 0).astype(np.int64) << (bit & 63)
        window = (
            bitsets.take(self.first_stride + step, axis=0)
            for step in range(2 + 2 * margin)
        )
        return reduce(np.bitwise_or, window).view(np.uint64)

    def add_up(self, per_stride: np.ndarray) -> np.ndarray:
        """Sum the values of each passage's two strides."""
        return (per_stride[:-1] + per_stride[1:]).take(self.first_stride, axis=0)


def extract_terms(texts: DataFrame) -> DataFrame:
    """Return the stride `terms` of each `text`, packed as int32. Drops texts with no words."""
    terms_df = texts.select(
        apply_text_udf(_pack_terms, "binary", "text").alias("terms")
    )
    return terms_df.where(passage_count() > 0)


def passage_count() -> Column:
    """Return the number of passages in a row produced by `extract_terms`."""
    return (F.octet_length("terms") / (4 * STRIDE_WORDS)).cast("long") - 1


def _pack_terms(texts: pa.Array) -> pa.Array:
    passages = Passages(texts)
    counts = np.diff(passages.bounds)
    return as_binary(
        passages.strides.ravel(), sizes_to_offsets(counts + (counts > 0)) * STRIDE_WORDS
    )


def _unpack_strides(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or list `terms` column into strides and per-row stride offsets."""
    terms = batch["terms"]
    if pa.types.is_list(terms.type):
        values = terms.flatten().to_numpy()
        offsets = sizes_to_offsets(terms.value_lengths().to_numpy())
    else:
        data, byte_offsets = string_bytes(terms.cast(pa.binary()))
        values = data.view(np.int32)
        offsets = byte_offsets // 4
    return values.reshape(-1, STRIDE_WORDS), offsets // STRIDE_WORDS


def _iter_stride_chunks(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of strides with the weight of the passage starting at each stride (0 if none).

    Chunks span batch boundaries, so batch size does not affect floating-point rounding of sums.
    """
    strides = np.zeros((0, STRIDE_WORDS), np.int32)
    weights = np.zeros(0)
    for batch in batches:
        batch_strides, offsets = _unpack_strides(batch)
        batch_weights = np.repeat(batch["weight"].to_numpy(), np.diff(offsets))
        batch_weights[offsets[1:] - 1] = 0
        strides = np.vstack([strides, batch_strides])
        weights = np.append(weights, batch_weights)
        while len(strides) > _PASSAGE_BATCH_SIZE:
            yield strides[: _PASSAGE_BATCH_SIZE + 1], weights[:_PASSAGE_BATCH_SIZE]
            strides = strides[_PASSAGE_BATCH_SIZE:]
            weights = weights[_PASSAGE_BATCH_SIZE:]
    if len(strides) > 1:
        yield strides, weights[:-1]


def _sum_indexed_vectors(
    vectors: np.ndarray, index_tiles: list[np.ndarray]
) -> np.ndarray:
    """Sum the vectors indexed by each tile column, in order.

    Reuses one small buffer regardless of column length.
    """
    sums = np.empty(
        (sum(tile.shape[1] for tile in index_tiles), vectors.shape[1]), np.float32
    )
    buffer = np.empty((_ROWS_IN_CACHE, vectors.shape[1]), np.float32)
    offset = 0
    for tile in index_tiles:
        tile_sums = sums[offset : offset + tile.shape[1]]
        step = _ROWS_IN_CACHE // tile.shape[1]
        for start in range(0, len(tile), step):
            indices = tile[start : start + step]
            gathered = buffer[: indices.size].reshape(len(indices), *tile_sums.shape)
            # In its default mode, `take` would write to a temporary copy of the buffer first.
            vectors.take(indices, axis=0, out=gathered, mode="clip")
            if start:
                gathered[0] += tile_sums
            np.add.reduce(gathered, out=tile_sums)
        offset += len(tile_sums)
    return sums


def _gather_sum(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each stride, sum the vectors indexed by its entries in `rows`."""
    step = _ROWS_IN_CACHE // STRIDE_WORDS
    return _sum_indexed_vectors(
        vectors, [rows[i : i + step].T for i in range(0, len(rows), step)]
    )


def _scatter_add(totals: np.ndarray, rows: np.ndarray, vectors: np.ndarray) -> None:
    """Add each stride's vector to its `rows` of `totals`, batching rows of similar frequency.

    `vectors` must end with an extra zero vector, used to pad the index lists of less frequent rows.
    """
    counts = np.bincount(rows.ravel())
    stride_ids = np.append(
        np.argsort(rows.ravel(), kind="stable") // STRIDE_WORDS, len(rows)
    )
    order = np.argsort(-counts)[: np.count_nonzero(counts)]
    starts = sizes_to_offsets(counts)
    tiles, offset = [], 0
    while offset < len(order):
        positions = np.arange(counts[order[offset]])[:, None]
        tile_rows = order[offset : offset + max(_ROWS_IN_CACHE // len(positions), 1)]
        tiles.append(
            stride_ids.take(
                np.where(
                    positions < counts[tile_rows], starts[tile_rows] + positions, -1
                )
            )
        )
        offset += len(tile_rows)
    sums = _sum_indexed_vectors(vectors, tiles)
    for start in range(0, len(order), _ROWS_IN_CACHE):
        chunk = slice(start, start + _ROWS_IN_CACHE)
        sums[chunk] += totals.take(order[chunk], axis=0)
        totals[order[chunk]] = sums[chunk]


@dataclass(frozen=True)
class LatentSpace:
    """Term embeddings in the space spanned by the leading singular vectors.

    Attributes:
        idf: The IDF weight of each term.
        row_of: Each term's row in `vectors`. Terms not seen during fitting map to the zero row 0.
        vectors: The singular vectors, scaled by the term weights.
        max_idf: The IDF of the rarest term, before averaging over terms that share a row.
    """

    idf: np.ndarray
    row_of: np.ndarray
    vectors: np.ndarray
    max_idf: float

    def project(self, passages: Passages) -> np.ndarray:
        """Project the passages' TF-IDF vectors into this space, one row per passage."""
        return passages.add_up(
            _gather_sum(self.vectors, self.row_of.take(passages.strides))
        )

    def lengths(self, terms: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each row's TF-IDF vector before projection."""
        term_counts = sum(
            (terms == column[:, None]).view(np.uint8) for column in terms.T
        )
        return np.sqrt((self.idf[terms] ** 2 * term_counts).sum(axis=1))

    def least_lengths(self, passages: Passages) -> np.ndarray:
        """Return a cheap lower bound on `lengths`, which is exact if no term is repeated."""
        weights = self.idf.take(passages.strides)
        return np.sqrt(passages.add_up(np.einsum("ij,ij->i", weights, weights)))


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the IDF of every term, treating each stride as a document.

    Accepts a DataFrame with a `text` column, or the output of `extract_terms`.
    """
    terms_df = extract_terms(texts) if "text" in texts.columns else texts
    counts = _tree_aggregate(terms_df, _count_strides, (NUM_TERMS,), np.int64)
    idf = np.log((counts[0] + 2) / (counts + 1)).astype(np.float32)
    idf[0] = 0
    return idf


def _count_strides(counts: np.ndarray, batches: Batches) -> None:
    """Count the strides containing each term. `counts[0]` accumulates the total stride count."""
    for strides, _ in map(_unpack_strides, batches):
        for start in range(0, len(strides), _PASSAGE_BATCH_SIZE):
            chunk = np.sort(strides[start : start + _PASSAGE_BATCH_SIZE], axis=1)
            np.add.at(counts, chunk[np.diff(chunk, prepend=0) > 0], 1)
        counts[0] += len(strides)


def _add_term_weights(totals: np.ndarray, batches: Batches) -> None:
    """Add each passage's weight to the total for each of its terms."""
    for strides, weights in _iter_stride_chunks(batches):
        np.add.at(
            totals,
            strides.ravel(),
            np.repeat(np.convolve(weights, [1, 1]), STRIDE_WORDS),
        )
    totals[0] = 0


def fit_space(
    passages: DataFrame, idf: np.ndarray, rank: int, max_terms: int
) -> LatentSpace:
    """Compute the leading right singular vectors of the passages' TF-IDF matrix.

    Each row of `passages` has the `terms` of two or more strides, as binary or an array, and a
    `weight` giving the squared norm of each of its passages. The input is scanned several times.
    Each observed term maps to one of `max_terms` matrix rows. If there are more terms than rows,
    half of the rows are dedicated to the highest-weighted terms and the other terms share the rest.
    """
    # Round to float32 so that summation order does not affect tie-breaking.
    weights = _tree_aggregate(
        passages, _add_term_weights, (NUM_TERMS,), np.float64
    ).astype(np.float32)
    terms = np.argsort(-weights, kind="stable")[: np.count_nonzero(weights)]
    positions = np.arange(len(terms))
    n_dedicated = max_terms // 2
    term_to_row = np.zeros(NUM_TERMS, np.min_scalar_type(max_terms))
    term_to_row[terms] = rows = 1 + np.minimum(
        positions, n_dedicated + (positions - n_dedicated) % (max_terms - n_dedicated)
    )
    row_idf = np.bincount(rows, idf[terms], 1) / np.maximum(
        np.bincount(rows, minlength=1), 1
    )
    row_idf = row_idf.astype(np.float32)

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        weighted_basis = basis * row_idf[:, None]
        broadcast = passages.sparkSession.sparkContext.broadcast(
            (row_idf, term_to_row, weighted_basis)
        )
        try:
            seq_op = partial(_add_gram_product, broadcast)
            return (
                _tree_aggregate(passages, seq_op, basis.shape, np.float32)
                * row_idf[:, None]
            )
        finally:
            broadcast.destroy()

    shape = len(row_idf), min(rank + _OVERSAMPLING, len(row_idf))
    product = multiply_by_gram(
        np.random.default_rng(0).standard_normal(shape, np.float32)
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(product).Q
        product = multiply_by_gram(basis)
    rotation = np.linalg.eigh(basis.T @ product).eigenvectors[:, ::-1][:, :rank]
    vectors = np.linalg.qr(product @ rotation).Q * row_idf[:, None]
    return LatentSpace(
        np.where(term_to_row > 0, row_idf[term_to_row], idf),
        term_to_row,
        vectors,
        idf.max(),
    )


def _add_gram_product(shared: Broadcast, product: np.ndarray, batches: Batches) -> None:
    """Accumulate `A.T @ A @ basis`, where A holds passage term counts scaled to their weights."""
    row_idf, term_to_row, basis = shared.value
    projected, stride_updates = np.zeros(
        (2, _PASSAGE_BATCH_SIZE + 3, basis.shape[1]), np.float32
    )
    for strides, weights in _iter_stride_chunks(batches):
        rows = term_to_row.take(strides)
        size = len(strides)
        sums = _gather_sum(basis, rows)
        scales = weights / np.maximum(_squared_norms(rows, row_idf), 1e-12)
        np.add(sums[:-1], sums[1:], out=projected[1:size])
        projected[1:size] *= scales.astype(np.float32)[:, None]
        projected[size : size + 2] = 0
        np.add(
            projected[: size + 1],
            projected[1 : size + 2],
            out=stride_updates[: size + 1],
        )
        _scatter_add(product, rows, stride_updates[: size + 1])


def _squared_norms(rows: np.ndarray, row_idf: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of the TF-IDF vector of each pair of adjacent strides."""
    sorted_rows = np.sort(
        np.hstack([rows[:-1], rows[1:]], dtype=np.int32), axis=1
    ).T.copy()
    # Square the counts incrementally: n**2 is the sum of the first n odd numbers.
    increments = np.ones(sorted_rows.shape, np.uint8)
    for i in range(1, PASSAGE_WORDS):
        increments[i] += (sorted_rows[i] == sorted_rows[i - 1]) * (
            increments[i - 1] + 1
        )
    return ((row_idf**2).take(sorted_rows) * increments).sum(axis=0)


def _tree_aggregate(
    df: DataFrame,
    seq_op: Callable[[np.ndarray, Batches], None],
    shape: tuple,
    dtype: type,
) -> np.ndarray:
    """Accumulate each partition into a zeroed array with `seq_op`, then sum by tree reduction."""
    ship_library(df.sparkSession)

    def aggregate_partition(
        accumulate: Callable, batches: Batches
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        with returning_memory():
            accumulate(total, batches)
        if total.any():
            yield pa.record_batch({"total": [total.tobytes()]})

    def merge(total: np.ndarray, batches: Batches) -> None:
        for batch in batches:
            for partial_sum in batch["total"]:
                total += np.frombuffer(partial_sum.as_buffer(), dtype).reshape(shape)

    totals = df.mapInArrow(partial(aggregate_partition, seq_op), "total binary")
    result = np.zeros(shape, dtype)
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > 1:
        n_partitions = -(-n_partitions // max(2, _SUM_BYTES_PER_TASK // result.nbytes))
        totals = totals.repartition(n_partitions).mapInArrow(
            partial(aggregate_partition, merge), "total binary"
        )
    with freeing_shuffles(df.sparkSession):
        merge(result, totals.toArrow().to_batches())
    return result
