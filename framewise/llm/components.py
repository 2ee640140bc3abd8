"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.llm.storage import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; component is the smallest node reachable.

    ``links`` has two columns of one orderable type; rows with a null and links of a node to
    itself are ignored, repeated links count once, and no links give an empty table. Each
    round hangs every node's larger and then smaller neighbours under its smallest neighbour,
    until only stars remain; this takes about log(n) rounds. Rounds are written to the shared
    folder, and a node with very many links is only ever aggregated or joined, never gathered.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    links, before = stored(links, "links"), None
    while (state := _fingerprint(links)) != before:
        before, old = state, links
        links = stored(_hang_smaller(_hang_larger(links)), "links")
        discard(old)
    roots = links.select(F.col("to").alias("node")).distinct()
    return links.select("node", F.col("to").alias("component")).unionByName(roots.withColumn("component", F.col("node")))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and all its neighbours."""
    both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = both.groupBy("node").agg(F.min("to").alias("root")).select("node", F.least("node", "root").alias("root"))
    larger = links.select(F.col("to").alias("node"), F.col("node").alias("other"))
    return larger.join(smallest, "node").select(F.col("other").alias("node"), F.col("root").alias("to")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("to").alias("root"))
    moved = links.join(smallest, "node").where(F.col("to") != F.col("root")).select(F.col("to").alias("node"), F.col("root").alias("to"))
    return moved.unionByName(smallest.select("node", F.col("root").alias("to"))).distinct()
