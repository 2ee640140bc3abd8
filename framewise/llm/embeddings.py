"""Near-duplicate embeddings: random-hyperplane sign hashing in several tables, then exact cosine similarity.

The signs of a vector's products with random directions form its key in each table; vectors
at a small angle agree in some table with high probability. The number of bits grows with
the number of vectors, so buckets keep their size, and the number of tables with it, so the
chance of missing a link keeps too. Equal vectors are one from the start. Two vectors are
counted in the first table where they meet, so no pair is ever written down: a bucket gives
each vector's count of new links and the first vector it is connected with there.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm.components import connected_components
from framewise.llm.storage import stored

#: Vectors in a bucket that the number of bits aims at, the chance to miss a link at the threshold, and vectors compared at once.
BUCKET_VECTORS = 128
MISSED = 0.002
BLOCK_VECTORS = 2048


def table_plan(vectors: int, least: float) -> tuple[int, int]:
    """(tables, bits) for so many vectors."""
    bits = max(6, min(30, math.ceil(math.log2(max(vectors, 1) / BUCKET_VECTORS + 1))))
    meet = (1 - math.acos(least) / math.pi) ** bits
    return math.ceil(math.log(MISSED) / math.log(1 - meet)), bits


def joined(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Groups of rows, each named by its first row, after row i[k] was linked with row j[k] for every k."""
    while True:
        one, two = root[i], root[j]
        apart = one != two
        if not apart.any():
            return root
        i, j, one, two = i[apart], j[apart], one[apart], two[apart]
        root = root.copy()
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while (root != root[root]).any():
            root = root[root]


def bucket_links(x: np.ndarray, copies: np.ndarray, keys: np.ndarray, table: int, one: np.ndarray, two: np.ndarray, same: bool, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For two sets of rows: links each row gains (copies counted), and the first row it is connected with (itself if none)."""
    gained, first = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
    for a in range(0, len(one), 512):
        rows = one[a:a + 512]
        linked = x[rows] @ x[two].T >= least
        r, c = np.nonzero(linked)
        i, j = rows[r], two[c]
        new = (i < j) if same else np.ones(len(i), dtype=bool)
        i, j = i[new], j[new]
        first = joined(first, i, j)
        unseen = ~(keys[i, :table] == keys[j, :table]).any(axis=1)
        np.add.at(gained, i[unseen], copies[j[unseen]])
        np.add.at(gained, j[unseen], copies[i[unseen]])
    return gained, first


def near_duplicate_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95, seed: int = 11) -> DataFrame:
    """(id, n_links, component_id, kept) for each row: links with a cosine similarity of ``least`` or more.

    A vector that is null, empty, all zero or has a null or non-finite component links with
    nothing and is its own component. Vectors of different lengths never link. Repeated rows
    each count as a vector; other columns are ignored, and no rows give none.
    """
    v = F.col(vector_col).cast("array<double>")
    bad = F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = F.coalesce(~bad & F.exists(v, lambda c: c != 0), F.lit(False))
    rows = stored(vectors.select(F.col(id_col), F.when(usable, v).alias("v")).withColumn("key", F.when(F.col("v").isNotNull(), F.xxhash64("v"))), "vectors")
    classes = stored(rows.where("v is not null").groupBy("key").agg(F.min(id_col).alias("smallest"), F.count("*").alias("copies"), F.first("v").alias("v")), "vector-classes")
    tables, bits = table_plan(classes.count(), least)

    def keyed(batches):
        for batch in batches:
            lists = batch.column(2)
            at = lists.offsets.to_numpy()
            flat = lists.values.to_numpy()
            out = np.zeros((batch.num_rows, tables), dtype=np.int64)
            sizes = np.diff(at)
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                x = flat[at[own][:, None] + np.arange(size)]
                planes = np.random.default_rng((seed, size)).normal(size=(size, tables * bits))
                signs = (x @ planes > 0).reshape(len(own), tables, bits)
                out[own] = signs @ (1 << np.arange(bits, dtype=np.int64)) + (size << 32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * tables, pa.int32()), pa.array(out.ravel()))],
                                             names=["key", "copies", "v", "keys"])

    hashed = stored(classes.select("key", "copies", "v").mapInArrow(keyed, "key long, copies long, v array<double>, keys array<long>"), "vector-keys")
    places = hashed.select("*", F.posexplode("keys").alias("table", "bucket"))
    sizes = hashed.select(F.posexplode("keys").alias("table", "bucket")).groupBy("table", "bucket").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK_VECTORS).cast("int")
    spread = (places.join(sizes, ["table", "bucket"]).withColumn("own", F.pmod(F.xxhash64("key"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("table", "bucket", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "own", "key", "copies", "v", "keys"))

    def compared(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("key")
        table, first_block, second_block = (group[c][0].as_py() for c in ("table", "one", "two"))
        n, own = len(group), group["own"].to_numpy()
        x = group["v"].combine_chunks().flatten().to_numpy().reshape(n, -1)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        keys = group["keys"].combine_chunks().flatten().to_numpy().reshape(n, -1)
        gained, first = bucket_links(x, group["copies"].to_numpy(), keys, table, np.flatnonzero(own == first_block), np.flatnonzero(own == second_block), first_block == second_block, least)
        found = np.flatnonzero((gained > 0) | (first != np.arange(n)))
        key = group["key"].to_numpy()
        return pa.table({"key": key[found], "gained": gained[found], "first": key[first[found]]})

    links = stored(spread.groupBy("table", "bucket", "one", "two").applyInArrow(compared, "key long, gained long, first long"), "vector-links")
    counts = links.groupBy("key").agg(F.sum("gained").alias("gained"))
    components = connected_components(links.select("key", "first")).toDF("key", "class")
    named = classes.select("key", "smallest", "copies").join(counts, "key", "left").join(components, "key", "left").withColumn("class", F.coalesce("class", "key"))
    smallest = named.groupBy("class").agg(F.min("smallest").alias("component_id"))
    known = named.join(smallest, "class").select("key", (F.coalesce("gained", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.select(id_col, "key").join(known, "key", "left")
    component = F.coalesce("component_id", F.col(id_col))
    return out.select(id_col, F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col(id_col), F.lit(False)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and its group."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
