import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from ledgerpulse.llm.latent import (
    STRIDE_WORDS,
    Passages,
    _add_gram_product,
    _gather_sum,
    _scatter_add,
)
from tests.llm.corpora import TextGenerator

NUM_ROWS = 5000


def zipf_strides(count: int) -> np.ndarray:
    """Return `count` strides of Zipf-distributed row indices, mimicking word frequencies."""
    return (
        NUM_ROWS ** np.random.default_rng(count).random((count, STRIDE_WORDS))
    ).astype(np.uint16)


def random_vectors(count: int, dim: int) -> np.ndarray:
    """Return `count` random vectors followed by a zero padding vector."""
    vectors = np.random.default_rng(1).standard_normal((count, dim), np.float32)
    return np.pad(vectors, [(0, 1), (0, 0)])


@pytest.mark.parametrize(
    "rows", [*map(zipf_strides, (0, 1, 257, 9000)), np.full((600, 16), 3)]
)
def test_gather_and_scatter_add_each_term_once_in_order(rows):
    term_vectors = random_vectors(NUM_ROWS, 5)
    stride_vectors = random_vectors(len(rows), 5)
    assert np.array_equal(
        _gather_sum(term_vectors, rows), sum(term_vectors[column] for column in rows.T)
    )

    totals = term_vectors.copy()
    expected_delta = np.zeros_like(term_vectors)
    _scatter_add(totals, rows, stride_vectors)
    np.add.at(expected_delta, rows, stride_vectors[:-1, None])
    assert np.array_equal(totals, term_vectors + expected_delta)


def test_gather_and_scatter_fetch_vectors_in_large_batches():
    batch_sizes = []

    class SpyArray(np.ndarray):
        def take(self, indices, **kwargs):
            batch_sizes.append(indices.size)
            return np.asarray(self).take(indices, **kwargs)

    rows = zipf_strides(16_000)
    vectors = random_vectors(16_000, 4).view(SpyArray)
    _gather_sum(vectors, rows)
    _scatter_add(np.zeros((NUM_ROWS, 4), np.float32), rows, vectors)
    assert 2 * rows.size <= sum(batch_sizes) < 2.2 * rows.size
    assert np.mean(batch_sizes) > 2000


def test_scatter_add_peak_memory_is_bounded_for_frequent_term():
    rows = np.ones((16_000, STRIDE_WORDS), np.uint16)
    vectors = random_vectors(16_000, 144)
    tracemalloc.start()
    try:
        _scatter_add(np.zeros((2, 144), np.float32), rows, vectors)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 2 * vectors.nbytes


def test_gram_product_of_large_partition_equals_sum_over_documents():
    broadcast = SimpleNamespace(
        value=(
            np.ones(NUM_ROWS + 1, np.float32),
            np.arange(NUM_ROWS),
            random_vectors(NUM_ROWS, 6),
        )
    )

    def compute_gram_product(*texts: bytes) -> np.ndarray:
        total = np.zeros((NUM_ROWS + 1, 6), np.float32)
        batches = [
            pa.record_batch({"terms": [terms], "weight": [1.0]}) for terms in texts
        ]
        _add_gram_product(broadcast, total, batches)
        return total

    texts = [
        zipf_strides(count).astype(np.int32).tobytes() for count in (9000, 8000, 2)
    ]
    assert np.allclose(
        compute_gram_product(*texts),
        sum(map(compute_gram_product, texts)),
        rtol=1e-4,
        atol=1e-3,
    )


@pytest.mark.parametrize(("bits", "margin"), [(256, 0), (1024, 1)])
def test_sketch_bits_match_terms_in_passage_and_margin(bits, margin):
    passages = Passages(
        pa.array([TextGenerator(1).prose(200), "", "alone", TextGenerator(2).prose(33)])
    )
    for start, sketch in zip(
        passages.first_stride, passages.sketches(bits, margin), strict=True
    ):
        terms = passages.strides[max(start - margin, 0) : start + 2 + margin]
        expected = sum({1 << term % (bits - 1) for term in terms[terms > 0].tolist()})
        assert int.from_bytes(sketch.astype("<u8").tobytes(), "little") == expected
