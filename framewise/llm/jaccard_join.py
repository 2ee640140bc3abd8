"""Groups of near-identical texts: documents whose word shingle sets have a high Jaccard similarity.

Two sets of which one has n elements can only reach the similarity if they share one of the
n - ceil(t n) + 1 elements that come first in any fixed global order of all shingles. The
join uses several such orders. The first runs over the whole corpus: every set offers its
first shingles by hash, with some to spare, and of these the ones that fewest sets offer. Most
shingles occur in one text only, so most texts have no partner left at this point. The others
fall into groups that share an offered shingle, and only texts of one group meet. There a pair
must also share early shingles under each further order before the exact sets are compared.

Groups are formed within bands of set sizes, as linked sets are of similar size. Otherwise
passages that many texts quote would chain most of a large corpus into one group.

Equal sets are one class throughout, so copies never multiply. A large group is cut into
blocks and each pair of blocks is its own task; texts already known to be connected are not
compared again, so tightly connected groups take few comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm.components import connected_components
from framewise.llm.shingles import mix, shingle_sets
from framewise.llm.storage import discard, stored

#: Shingles and texts that one block of a large group holds at most, about.
BLOCK_SHINGLES = 4_000_000
BLOCK_TEXTS = 8192

#: Width of a band of set sizes, in steps of the largest ratio that linked sets can have.
BAND_STEPS = 2

#: Salts of the further orders that candidates must agree on before verification.
ORDERS = (1, 2)


def offered(n: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many first shingles a set of n offers, and how many of the rarest of these it must keep.

    Linked sets have ``need`` shingles in common among those they offer, so leaving out any
    ``need - 1`` of them still leaves a common one.
    """
    def first(n):
        return n - (percent * n + 99) // 100 + 1

    def common(n):
        return 1 + first(n) // 2

    count = np.minimum(n, first(n) - 1 + common(n))
    return count, np.minimum(count, count - common((percent * n + 99) // 100) + 1)


def shingled(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """Each row's id, set size, set key (a hash of the whole set) and offered shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, offers, at = [], [], [], [0]
            for hashes in shingle_sets(batch.column(1), words):
                n = len(hashes)
                count = int(offered(np.int64(n), percent)[0]) if n else 0
                keys.append(set_key(hashes))
                sizes.append(n)
                offers.append(hashes[:count])
                at.append(at[-1] + count)
            offers = np.concatenate(offers) if offers else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(offers.view(np.int64)))],
                names=[id_col, "n_shingles", "set", "offers"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, f"`{id_col}` {id_type}, n_shingles long, set long, offers array<long>")


def set_key(hashes: np.ndarray) -> int:
    """A 64-bit key of a whole shingle set; equal sets have equal keys."""
    with np.errstate(over="ignore"):
        total = mix(hashes, 7).sum(dtype=np.uint64) + np.uint64(len(hashes))
    return int(mix(np.array([total]), 8).view(np.int64)[0])


def in_bands(sets: DataFrame, percent: int) -> DataFrame:
    """Give each set the bands of sizes it is compared in, one or two, and its key ``member`` there.

    Two sets that can reach the similarity have at least one band in common.
    """
    step = 1.001 * math.log(100 / min(percent, 99))  # a little wide, so that rounding parts no pair
    size = F.log("n_shingles") / step
    bands = F.array_distinct(F.array(*[F.floor((size + more) / BAND_STEPS) for more in (0, 1)]))
    return sets.withColumn("band", F.explode(bands)).withColumn("member", F.xxhash64("set", "band"))


def sharing_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(member, group) for sets that share one of their rarest offered shingles with another set of their band."""
    offers = sets.select("set", "n_shingles", F.explode("offers").alias("shingle"))
    shared = offers.groupBy("shingle").agg(F.count("*").alias("sharers")).where("sharers > 1")
    ranked = (offers.join(shared, "shingle").groupBy("set", "n_shingles")
              .agg(F.sort_array(F.collect_set(F.struct("sharers", "shingle"))).alias("common")))

    n = F.col("n_shingles")
    first = lambda n: n - F.ceil(n * percent / 100) + 1
    common = lambda n: 1 + F.floor(first(n) / 2)
    count = F.least(n, first(n) - 1 + common(n))
    keep = F.least(count, count - common(F.ceil(n * percent / 100)) + 1)
    left = keep - (count - F.size("common"))  # what no other set offers comes first in the order
    kept = ranked.where(left > 0).withColumn("common", F.slice("common", F.lit(1), left.cast("int")))
    rarest = stored(in_bands(kept, percent).select("member", "band", F.explode("common.shingle").alias("shingle")), "rarest-shingles")
    heads = (rarest.groupBy("shingle", "band").agg(F.min("member").alias("head"), F.max("member").alias("tail"))
             .where("head < tail").drop("tail"))
    groups = connected_components(rarest.join(heads, ["shingle", "band"]).select("member", "head")).toDF("member", "group")
    discard(rarest)
    return groups


def in_blocks(members: DataFrame) -> DataFrame:
    """Give each member the pairs of blocks (one, two) in which its group is compared."""
    sizes = members.groupBy("group").agg(F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)).alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))).alias("other")
    return (members.join(sizes, "group").select("*", own.alias("own"), other)
            .select(*members.columns, F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")))


def linked_labels(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The lowest position each set is connected with by links among ``sets`` (sorted by size)."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    label = np.arange(n)
    if n < 2:
        return label
    _, tokens, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    at = np.concatenate(([0], np.cumsum(sizes)))
    early = sizes - (percent * sizes + 99) // 100 + 1
    owner = np.repeat(np.arange(n), sizes)
    indexes = []
    for salt in ORDERS:
        order = np.lexsort((mix(tokens.astype(np.uint64), salt), counts[tokens], owner))
        ranked = tokens[order]
        chosen = np.arange(len(ranked)) - at[owner] < early[owner]
        prefix, holder = ranked[chosen], owner[chosen]
        by_token = np.argsort(prefix, kind="stable")
        indexes.append((prefix, np.concatenate(([0], np.cumsum(early))), holder[by_token], np.searchsorted(prefix[by_token], np.arange(len(counts) + 1))))
    present = np.zeros(len(counts), dtype=bool)
    for x in range(1, n):
        candidate = label[:x] != label[x]
        candidate &= sizes[:x] * 100 >= percent * sizes[x]
        for prefix, begin, holders, start in indexes:
            if not candidate.any():
                break
            mine = prefix[begin[x]:begin[x + 1]]
            shares = np.zeros(n, dtype=bool)
            for t in mine[counts[mine] > 1].tolist():
                shares[holders[start[t]:start[t + 1]]] = True
            candidate &= shares[:x]
        found = np.flatnonzero(candidate)
        if not len(found):
            continue
        present[tokens[at[x]:at[x + 1]]] = True
        for y in found[::-1].tolist():
            if label[y] != label[x]:
                both = int(np.count_nonzero(present[tokens[at[y]:at[y + 1]]]))
                if both * 100 >= percent * (sizes[x] + sizes[y] - both):
                    low, high = sorted((label[x], label[y]))
                    label[label == high] = low
        present[tokens[at[x]:at[x + 1]]] = False
    return label


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, and component_id, the smallest id connected with it.

    Two texts link when their sets of ``words``-word shingles (A to Z lower-cased; a shorter
    text is one shingle) have a Jaccard similarity of ``percent`` / 100 or more; 60 to 100.
    A null or wordless text has an empty set and links with nothing, so its component is its
    own id. Repeated rows stay and share a component; rows without an id have the component
    of their text. Extra columns of ``docs`` are ignored; no rows give no rows.
    """
    if not 60 <= percent <= 100:
        raise ValueError("percent must be from 60 to 100")
    rows = stored(shingled(docs, id_col, text_col, words, percent), "shingle-sets")
    filled = rows.where("n_shingles > 0")
    groups = sharing_groups(filled, percent)
    chosen = filled.groupBy("set", "n_shingles").agg(F.min(id_col).alias(id_col))
    chosen = in_bands(chosen, percent).join(groups, "member").drop("member", "band")
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text")).join(in_blocks(chosen), id_col)

    def run(table: pa.Table) -> pa.Table:
        sets = {}
        for hashes, key in zip(shingle_sets(table["text"].combine_chunks(), words), table["set"].to_pylist(), strict=True):
            if set_key(hashes) == key:  # another text may carry the same id
                sets[key] = hashes
        keys = sorted(sets, key=lambda k: (len(sets[k]), k))
        label = linked_labels([sets[k] for k in keys], percent)
        joined = np.flatnonzero(label != np.arange(len(keys))).tolist()
        return pa.table({"set": pa.array([keys[i] for i in joined], pa.int64()), "other": pa.array([keys[label[i]] for i in joined], pa.int64())})

    links = texts.groupBy("group", "one", "two").applyInArrow(run, "set long, other long")
    classes = connected_components(links).toDF("set", "class")
    out = rows.select(id_col, "n_shingles", "set").join(classes, "set", "left").withColumn("class", F.coalesce("class", "set"))
    smallest = out.where("n_shingles > 0").groupBy("class").agg(F.min(id_col).alias("smallest"))
    own: Column = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col(id_col))
    return out.join(smallest, "class", "left").select(id_col, "n_shingles", own.alias("component_id"))


def near_identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by 3-word shingle sets of Jaccard similarity 0.9 or more."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=90)
