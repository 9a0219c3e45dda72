"""An inverted file (IVF) index that groups vectors by nearest centroid for approximate search."""

import math
from collections.abc import Iterator

import numpy as np

# Target number of vectors per inverted list.
LIST_SIZE = 128
# Each query probes about PROBES_PER_ROOT * sqrt(number of lists) lists.
PROBES_PER_ROOT = 2

_K_MEANS_ITERATIONS = 8


class InvertedFile:
    """An index that partitions all input vectors into inverted lists using spherical k-means.

    The fraction of vectors scanned per query scales as 1 / sqrt(number of vectors).
    """

    def __init__(self, vectors: np.ndarray):
        unit_vectors = _l2_normalise(vectors)
        centroids, labels = unit_vectors[::LIST_SIZE], np.zeros(0, np.intp)
        for _ in range(_K_MEANS_ITERATIONS if len(vectors) else 0):
            _, labels = np.unique(
                (unit_vectors @ centroids.T).argmax(axis=1), return_inverse=True
            )
            order = np.argsort(labels, kind="stable")
            starts = np.flatnonzero(np.diff(labels[order], prepend=-1))
            centroids = _l2_normalise(np.add.reduceat(unit_vectors[order], starts))
        self._centroids = centroids
        self._members = [
            np.flatnonzero(labels == label) for label in range(len(centroids))
        ]
        self._lists = [
            np.ascontiguousarray(vectors[members].T) for members in self._members
        ]
        self.probes = min(
            len(centroids), math.ceil(PROBES_PER_ROOT * math.sqrt(len(centroids)))
        )

    def search(
        self, queries: np.ndarray, min_similarity: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query indices, vector indices, dot products) for the matches in each list.

        A probed pair matches if its dot product is at least `min_similarity`.
        """
        if not self.probes:
            return
        scores = queries @ self._centroids.T
        cutoff = np.partition(scores, -self.probes, axis=1)[:, -self.probes, None]
        for members, vectors, probe_mask in zip(
            self._members, self._lists, (scores >= cutoff).T
        ):
            query_indices = np.flatnonzero(probe_mask)
            dot_products = (queries.take(query_indices, axis=0) @ vectors).ravel()
            matches = np.flatnonzero(dot_products >= min_similarity)
            rows = matches // len(members)
            yield query_indices[rows], members[
                matches - rows * len(members)
            ], dot_products[matches]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
