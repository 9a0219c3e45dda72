"""Test lookup-table clustering against a pure Python reference implementation of k-means."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from ledgerpulse.llm import queries
from ledgerpulse.llm.centroids import cluster_embeddings, nearest_centroids
from ledgerpulse.sources.workspace import create_small_dataframe
from tests.llm.corpora import with_clashing_columns
from tests.support import sample_folder

SCHEMA = "vec_id long, embedding array<double>"


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(
    rows: list[tuple], num_clusters: int, dimensions: int
) -> tuple[list, list[tuple]]:
    """Return the centroids after three iterations and each valid row's id, cluster and distance."""
    quantized = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    candidates = sorted(
        (vec_id is None, sha256_hex(f"1:{vec_id}"), vector)
        for vec_id, vector in quantized
    )
    centroids = [vector for *_, vector in candidates[:num_clusters]]

    def find_nearest(vector: list[int]) -> tuple[int, int]:
        distances = [
            sum((x - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(3):
        labels = [find_nearest(vector)[0] for _, vector in quantized]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(quantized, labels)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids, [(vec_id, *find_nearest(vector)) for vec_id, vector in quantized]


def test_matches_reference_with_invalid_vectors_ties_and_skew(spark):
    rng = random.Random(0)
    values = [-2, -1, -0.001, 0, 1, 2]
    rows = [(n, [rng.choice(values) / 64 for _ in range(3)]) for n in range(200)]
    rows += [(n, [0.5, 0.5, -0.5]) for n in range(200, 320)] + [rows[0]] * 3
    rows += [(None, [1.0, 2.0, 3.0]), (None, [0.0, 0.0, 0.0]), (7, [9e6, -9e6, 0.0])]
    invalid_vectors = [None, [], [0.0] * 2, [0.0] * 4]
    invalid_vectors += [[0.0, 0.0, x] for x in (None, math.nan, -math.inf)]
    rows += list(enumerate(invalid_vectors, start=400))
    input_df = with_clashing_columns(
        create_small_dataframe(spark, rows, SCHEMA), "vector", "cluster", "lot"
    )
    result = cluster_embeddings(input_df.repartition(5), clusters=9, dimensions=3)

    centroids, members = reference_kmeans(rows, 9, 3)
    assert result.centroids.tolist() == centroids
    assert Counter(map(tuple, result.members.collect())) == Counter(members)
    assert len({cluster for _, cluster, _ in members}) < 9


def test_matches_reference_on_sample_embeddings(spark):
    embeddings = queries.read_table(spark, sample_folder(), "embeddings").select(
        "vec_id", "embedding"
    )
    centroids, members = reference_kmeans(embeddings.collect(), 16, 64)
    inertia = [
        sum(d for _, label, d in members if label == cluster) for cluster in range(16)
    ]
    digests = [sha256_hex(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertia[row[1]], sum(inertia), digests[row[1]]) for row in members
    ]
    assert sorted(
        queries.embedding_clusters(spark, sample_folder()).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_vectors_than_clusters(spark, tmp_path, count):
    rows = [(n, [n / 2] * 64) for n in range(count)] + [(9, None)]
    create_small_dataframe(spark, rows, SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result = queries.embedding_clusters(spark, str(tmp_path))
    metrics = result.select("cluster", "distance", "inertia")
    assert sorted(metrics.collect()) == [(cluster, 0, 0) for cluster in range(count)]


def test_rejects_components_that_would_overflow(spark):
    with pytest.raises(ValueError, match="lower the scale"):
        cluster_embeddings(
            create_small_dataframe(spark, [(1, [3e38, 0.0])], SCHEMA), dimensions=2
        )


def test_nearest_centroids_matches_brute_force_squared_distances():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-(10**8), 10**8, (300, 5))
    centroids = rng.integers(-9, 9, (7, 5))
    distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    labels, min_distances = nearest_centroids(vectors.astype(np.int32), centroids)
    assert (labels == distances.argmin(axis=1)).all() and (
        min_distances == distances.min(axis=1)
    ).all()
