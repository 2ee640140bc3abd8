"""Centroid clustering of vectors in exact integers, with distances kept up to date instead of computed anew.

Every vector keeps its dot product with each centroid. When a centroid moves, only its changed
components times the vector's own are added, and the nearest centroid is chosen again: a
squared distance is the vector's own square, minus twice the dot product, plus the centroid's
square. All numbers are integers, so the sums are exact in any order and on any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm.storage import discard, stored

#: Components may reach this far from 0 after scaling; squared distances of some hundred components then fit in 64 bits.
LARGEST = 1 << 26


def whole_components(vector: Column, size: int, scale: int) -> Column:
    """floor(scale * x) of each component; null for a vector of another size or with a null or non-finite component.

    A component beyond LARGEST stops the job, since its distances would not be exact.
    """
    v = vector.cast("array<double>")
    usable = (F.size(v) == size) & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    too_large = F.raise_error(F.lit(f"a component lies beyond {LARGEST // scale}"))
    return F.when(usable, F.transform(v, lambda x: F.when(F.abs(x * scale) < LARGEST, F.floor(x * scale).cast("int")).otherwise(too_large.cast("int"))))


def reassigned(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """``state`` with dot products, nearest cluster and distance for the centroids ``after``; its dot products are those for ``before``."""
    moves = [(np.flatnonzero(step), step[step != 0]) for step in after - before]
    squares = (after * after).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            dots = batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1).copy()
            for k, (changed, by) in enumerate(moves):
                if len(changed):
                    dots[:, k] += x[:, changed] @ by
            distances = (x * x).sum(axis=1)[:, None] - 2 * dots + squares
            nearest = distances.argmin(axis=1)  # of equal distances, the smallest number
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * len(moves), pa.int32()), pa.array(dots.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], lists, pa.array(nearest, pa.int32()), pa.array(distances[np.arange(len(x)), nearest])], names=batch.schema.names)

    return state.mapInArrow(run, state.schema)


def clustered(vectors: DataFrame, first: Column, *, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64, scale: int = 1024,
              clusters: int = 8, rounds: int = 10) -> tuple[DataFrame, DataFrame]:
    """Assign every usable vector to the nearest of ``clusters`` centroids after ``rounds`` rounds.

    Returns (id, cluster, distance) for each vector and (cluster, centroid, vectors, inertia) for
    each centroid, both in components scaled and floored to integers. Centroids start as the
    vectors that come first by ``first``, an expression over the columns of ``vectors``, nulls last; ties go by components. Each
    round gives every vector to its nearest centroid (of equal ones the smaller number) and then
    moves each centroid to the floor of its vectors' mean; one without vectors stays. Rounds
    that would change nothing are skipped.

    Vectors that are null, of another size, or have a null or non-finite component are left out.
    A null id and repeated rows count like any other vector, and other columns are ignored. Fewer
    vectors than clusters give one centroid each, and no vectors give two empty tables.
    """
    usable = vectors.select(F.col(id_col).alias("id"), whole_components(F.col(vector_col), size, scale).alias("x"), first.alias("first")).where("x is not null")
    starts = usable.orderBy(F.asc_nulls_last("first"), "x").limit(clusters).collect()
    centroids = np.array([r.x for r in starts], dtype=np.int64).reshape(-1, size)
    empty = F.array_repeat(F.lit(0).cast("long"), len(starts))
    state = usable.select("id", "x", empty.alias("dots"), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    before, kept = np.zeros_like(centroids), None
    if starts:
        for done in range(rounds + 1):
            state = stored(reassigned(state, before, centroids), "assignments")
            if kept is not None:
                discard(kept)
            before, kept = centroids, state
            if done < rounds:
                centroids = moved(state, centroids)
                if (centroids == before).all():
                    break
    numbered = vectors.sparkSession.createDataFrame([(k, c) for k, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    totals = state.groupBy("cluster").agg(F.count("*").alias("vectors"), F.sum("distance").alias("inertia"))
    zero = F.lit(0).cast("long")
    described = numbered.join(totals, "cluster", "left").select("cluster", "centroid", F.coalesce("vectors", zero).alias("vectors"), F.coalesce("inertia", zero).alias("inertia"))
    return state.select(F.col("id").alias(id_col), "cluster", "distance"), described


def moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; the sums are combined before the shuffle."""
    sums = [F.sum(F.col("x")[i].cast("long")) for i in range(centroids.shape[1])]
    after = centroids.copy()
    for row in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
        after[row[0]] = [total // row[1] for total in row[2:]]
    return after


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding with its cluster, its squared distance, the summed distances, and a checksum of its centroid."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    assigned, centroids = clustered(vectors, F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256))
    inertia = centroids.agg(F.coalesce(F.sum("inertia"), F.lit(0)).alias("inertia"))
    facts = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")).crossJoin(inertia)
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")  # one row per cluster
