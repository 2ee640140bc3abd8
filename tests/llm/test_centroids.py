"""Centroid clustering against plain rounds over whole distance matrices, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from framewise.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_rounds(x: np.ndarray, centers: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    for done in range(rounds + 1):
        distances = ((x[:, None] - centers) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if done < rounds:
            centers = np.array([x[nearest == k].sum(axis=0) // max(1, (nearest == k).sum()) if (nearest == k).any() else c for k, c in enumerate(centers)])
    return nearest, distances.min(axis=1), centers


@pytest.mark.parametrize("rounds", [0, 1, 6])
def test_clusters_equal_plain_rounds(spark, rounds):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 5)) + rng.integers(0, 3, size=(300, 1))
    x[40:60] = x[40]  # repeated vectors, among them two that start as centroids
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)]
    odd = [(900, None, None), (901, [1.0] * 4, None), (902, [1.0, None, 1.0, 1.0, 1.0], None), (903, [float("nan")] * 5, None), (904, [float("-inf")] * 5, None), (905, [], None)]
    order = F.when(F.col("vec_id").between(40, 41), -1).otherwise(F.col("vec_id"))
    assigned, described = centroids.clustered(spark.createDataFrame(rows + odd, SCHEMA), order, size=5, clusters=4, rounds=rounds)
    whole = np.floor(x * 1024).astype(np.int64)
    nearest, distance, centers = plain_rounds(whole, whole[[40, 41, 0, 1]], rounds)
    assert sorted(map(tuple, assigned.collect())) == list(zip(range(300), nearest.tolist(), distance.tolist(), strict=True))
    assert [(r.centroid, r.vectors, r.inertia) for r in described.orderBy("cluster").collect()] == [
        (c.tolist(), int((nearest == k).sum()), int(distance[nearest == k].sum())) for k, c in enumerate(centers)]


def test_few_vectors_null_ids_and_no_rows(spark):
    rows = [(None, [1.0, 2.0], None), (7, [1.0, 2.0], None), (7, [-3.0, 0.5], None)]
    assigned, described = centroids.clustered(spark.createDataFrame(rows, SCHEMA), F.col("vec_id"), size=2)
    assert sorted(map(str, map(tuple, assigned.collect()))) == ["(7, 0, 0)", "(7, 1, 0)", "(None, 1, 0)"]
    assert described.count() == 3
    none = centroids.clustered(spark.createDataFrame([], SCHEMA), F.col("vec_id"))
    assert [part.count() for part in none] == [0, 0]


def test_components_that_would_lose_exactness_stop_the_job(spark):
    far = spark.createDataFrame([(1, [1e300, 0.0], None)], SCHEMA)
    with pytest.raises(Exception, match="beyond"):
        centroids.clustered(far, F.col("vec_id"), size=2)
