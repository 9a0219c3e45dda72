"""K-means on integer vectors, using lookup tables to compute distances.

Quantised components have low cardinality, so the squared difference to every centroid is computed
once per distinct value in a dimension. A vector's distances are the sum of its table rows. All
arithmetic is on integers, which makes the result independent of partitioning.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpulse.llm.runtime import checkpoint, ship_library

# Upper limit on clusters * dimensions, because the centroids are broadcast to every task.
MAX_CENTROID_VALUES = 2**24
# Batches are sliced so that no lookup table or distance matrix exceeds this many entries.
TABLE_ENTRIES = 2**18


class ClusteringResult(NamedTuple):
    """Final `centroids` (one per row) and assigned `members` (`vec_id`, `cluster`, `distance`)."""

    centroids: np.ndarray
    members: DataFrame

    def inertia(self) -> list[int]:
        """Return the sum of squared distances for each cluster."""
        decimal_sum = F.sum(F.col("distance").cast("decimal(38, 0)"))
        sums = dict(self.members.groupBy("cluster").agg(decimal_sum).collect())
        return [int(sums.get(cluster, 0)) for cluster in range(len(self.centroids))]


def cluster_embeddings(
    embeddings: DataFrame,
    clusters: int = 16,
    iterations: int = 3,
    dimensions: int = 64,
    scale: int = 64,
    seed: int = 1,
) -> ClusteringResult:
    """Cluster rows of `vec_id` and `embedding`, quantising each component x to floor(`scale` * x).

    Only vectors with exactly `dimensions` finite, non-null components are included. The initial
    centroids are the vectors with the smallest SHA-256 of `<seed>:<vec_id>`; with fewer vectors
    than `clusters`, there is one per vector. Each iteration updates a centroid to the floored mean
    of its assigned vectors, if it has any. Distance ties go to the lowest cluster index.

    Duplicate rows are all counted. During initialisation, null ids sort last and duplicate ids are
    ordered by vector. Other columns are not read. Raises `ValueError` if a component is large
    enough that a squared distance could overflow 64 bits; use a smaller scale in that case.
    """
    if not 0 < clusters * dimensions <= MAX_CENTROID_VALUES:
        raise ValueError(
            f"clusters times dimensions must be from 1 to {MAX_CENTROID_VALUES}"
        )
    ship_library(embeddings.sparkSession)
    broadcast = embeddings.sparkSession.sparkContext.broadcast
    vectors = _quantise(embeddings, dimensions, scale)

    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    seed_rows = (
        vectors.withColumn("lot", id_hash)
        .orderBy(F.asc_nulls_last("lot"), "vector")
        .take(clusters)
    )
    centroids = np.array([row.vector for row in seed_rows], np.int64).reshape(
        -1, dimensions
    )
    for _ in range(iterations):
        centroids = _update_centroids(vectors, centroids)

    centroids_bc = broadcast(centroids)
    assignments = vectors.mapInArrow(
        lambda batches: _assign_clusters(batches, centroids_bc.value),
        "vec_id long, cluster int, distance long",
    )
    return ClusteringResult(centroids, checkpoint(assignments))


def nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid and the squared distance to it."""
    distances = np.zeros((len(vectors), len(centroids)), np.int64)
    for components, centroid_components in zip(
        np.ascontiguousarray(vectors.T), centroids.T
    ):
        encoded = pa.array(components).dictionary_encode()
        lookup_table = np.square(
            encoded.dictionary.to_numpy()[:, None] - centroid_components
        )
        distances += lookup_table.take(encoded.indices.to_numpy(), axis=0)
    return distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)


def _quantise(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_valid = (F.size(embedding) == dimensions) & F.forall(
        embedding, lambda x: F.abs(x) < math.inf
    )
    limit = math.isqrt((2**63 - 1) // dimensions) // 2 - 1
    in_range = (
        F.greatest(F.array_max(embedding), -F.array_min(embedding)) * scale <= limit
    )
    vector = F.when(
        in_range, F.transform(embedding, lambda x: F.floor(x * scale).cast("int"))
    )
    vectors = checkpoint(
        embeddings.where(is_valid).select(
            F.col("vec_id").cast("long"), vector.alias("vector")
        )
    )
    if num_out_of_range := vectors.where(F.isnull("vector")).count():
        raise ValueError(
            f"{num_out_of_range} vectors exceed {limit} once scaled; lower the scale"
        )
    return vectors


def _slices(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        chunk_size = max(1, TABLE_ENTRIES // len(centroids))
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk, chunk["vector"].flatten().to_numpy().reshape(
                chunk.num_rows, -1
            )


def _assign_clusters(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for chunk, vectors in _slices(batches, centroids):
        columns = [chunk["vec_id"], *nearest_centroids(vectors, centroids)]
        yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])


def _partial_cluster_sums(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition by cluster and dimension, so large clusters do not skew the shuffle."""
    sums = np.zeros_like(centroids)
    sizes = np.zeros(len(centroids), np.int64)
    for _, vectors in _slices(batches, centroids):
        labels, _ = nearest_centroids(vectors, centroids)
        order = np.argsort(labels)
        cluster_ids, starts, counts = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        sums[cluster_ids] += np.add.reduceat(vectors[order], starts, dtype=np.int64)
        sizes[cluster_ids] += counts
    cluster, dimension = np.nonzero(np.broadcast_to(sizes[:, None], sums.shape))
    columns = [cluster, dimension, sums[cluster, dimension], sizes[cluster]]
    yield pa.record_batch(columns, ["cluster", "dimension", "total", "size"])


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
    partial_sums = vectors.select("vector").mapInArrow(
        lambda batches: _partial_cluster_sums(batches, centroids_bc.value),
        "cluster long, dimension long, total long, size long",
    )
    total = F.sum(F.col("total").cast("decimal(38, 0)"))
    size = F.sum("size")
    mean = F.call_function("div", total - F.pmod(total, size), size)
    means = partial_sums.groupBy("cluster", "dimension").agg(mean).toArrow()
    centroids_bc.destroy()
    cluster, dimension, value = (column.to_numpy() for column in means)
    updated_centroids = centroids.copy()
    updated_centroids[cluster, dimension] = value
    return updated_centroids
