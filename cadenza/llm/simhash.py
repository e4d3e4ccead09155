"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority over the hashes of a text's word shingles. Two fingerprints that
differ in at most r bits agree in one of r + 1 equal parts, so each goes to r + 1 shards, one for each part's
value. In a shard, fingerprints form a BK-tree: a node's children are keyed by their Hamming distance to it, and a
search follows only the edges within the radius of its own distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.arrow_text import append_columns
from cadenza.llm.components import connected_components
from cadenza.session import new_run_dir

SHARD_QUERIES = 20_000
PAIRS_AT_ONCE = 2_000_000


def fingerprints(texts: pa.Array, shingle_words: int, seed: int = 42) -> np.ndarray:
    """A 64-bit fingerprint for each text: A-Z in lower case, words between ASCII white space, shingles joined by
    one space. Fewer words than a shingle has: one shingle of them all. No words: zero."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))
    data = b" ".join([t.encode() for t in pc.binary_join(lists, " ").to_pylist()])
    n_words = np.diff(lists.offsets.to_numpy().astype(np.int64))
    sizes = pc.binary_length(lists.flatten()).to_numpy().astype(np.int64)
    ends = np.cumsum(sizes + 1) - 1
    begins = ends - sizes
    span = np.minimum(n_words, shingle_words)
    n_shingles = n_words - span + 1
    stops = np.cumsum(n_shingles)
    first = np.arange(stops[-1] if len(stops) else 0) + np.repeat(np.cumsum(n_words) - n_words - stops + n_shingles, n_shingles)
    last = first + np.repeat(span, n_shingles) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], seed) for a, b in zip(begins[first].tolist(), ends[last].tolist(), strict=True)), np.uint64, len(first))
    out = np.zeros(len(texts), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    for i, (stop, n) in enumerate(zip(stops.tolist(), n_shingles.tolist(), strict=True)):
        out[i] = np.packbits(2 * bits[stop - n:stop].sum(0, dtype=np.int64) > n, bitorder="little").view(np.uint64)[0]
    out[pc.equal(pc.binary_length(pc.binary_join(lists, "")), 0).to_numpy(zero_copy_only=False)] = 0
    return out


class BKForest:
    """One BK-tree for each group of distinct fingerprints; ``groups`` are sorted."""

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        self.values = values
        first = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1))
        self.root = np.repeat(first, np.diff(np.append(first, len(groups))))
        waiting = np.setdiff1d(np.arange(len(values)), first, assume_unique=True)
        at = self.root[waiting]
        edges, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(waiting):
            edge = at * 65 + np.bitwise_count(values[waiting] ^ values[at])
            new, index, inverse = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(new)
            children.append(waiting[index])
            stay = np.ones(len(waiting), bool)
            stay[index] = False
            at, waiting = waiting[index][inverse[stay]], waiting[stay]
        order = np.argsort(np.concatenate(edges), kind="stable")
        self.edges, self.children = np.concatenate(edges)[order], np.concatenate(children)[order]

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, neighbour) of places whose fingerprints differ in at most ``radius`` bits."""
        work = [(queries, self.root[queries])]
        while work:
            query, node = work.pop()
            if len(query) > PAIRS_AT_ONCE:
                half = len(query) // 2
                work += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
            n = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), "right") - low
            ends = np.cumsum(n)
            if len(ends) and ends[-1]:
                step = np.arange(ends[-1]) + np.repeat(low - ends + n, n)
                work.append((np.repeat(query, n), self.children[step]))


def join_pairs(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merges the sets of each pair; ``root`` names each place's set by its smallest member."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root, up := root[root]):
            root = up


def link_fingerprints(prints: DataFrame, radius: int, column: str = "fingerprint") -> DataFrame:
    """Links ``(a, b)`` between distinct 64-bit fingerprints that connect all pairs within ``radius`` bits.

    Not every pair is listed: within a shard each fingerprint is linked to one of its set. A shard of many
    fingerprints is searched by several tasks, each with the whole tree and a part of the queries.
    """
    parts = radius + 1
    bounds = [64 * k // parts for k in range(parts + 1)]
    value = F.col(column)
    shards = F.array(*[F.struct(F.lit(k).alias("part"), F.shiftrightunsigned(F.shiftleft(value, 64 - bounds[k + 1]), 64 - bounds[k + 1] + bounds[k]).alias("value"))
                       for k in range(parts)])
    placed = prints.select(value.alias("p"), F.explode(shards).alias("s")).select(
        F.col("p"), (F.col("s.value") * parts + F.col("s.part")).alias("shard") if parts > 1 else F.lit(0).cast("long").alias("shard"))
    large = placed.groupBy("shard").count().where(F.col("count") > SHARD_QUERIES).select(
        "shard", F.ceil(F.col("count") / SHARD_QUERIES).cast("int").alias("n"))
    spread = placed.join(large, "shard", "left").withColumn("n", F.coalesce("n", F.lit(1)))
    spread = spread.select("p", "shard", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("split"))
    spread = spread.select("p", "shard", "split", (F.pmod(F.xxhash64("p"), F.col("n")) == F.col("split")).alias("asks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(values: np.ndarray, groups: np.ndarray, asks: np.ndarray) -> pa.RecordBatch:
            forest, root = BKForest(values, groups), np.arange(len(values))
            for a, b in forest.within(np.flatnonzero(asks), radius):
                root = join_pairs(root, a, b)
            linked = np.flatnonzero(root != np.arange(len(values)))
            return pa.RecordBatch.from_arrays([pa.array(values[linked].view(np.int64)), pa.array(values[root[linked]].view(np.int64))], names=["a", "b"])

        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            shard, split = batch["shard"].to_numpy(), batch["split"].to_numpy()
            held.append((batch["p"].to_numpy().view(np.uint64), shard, split, batch["asks"].to_numpy(zero_copy_only=False)))
            p, shard, split, asks = (np.concatenate(x) for x in zip(*held, strict=True))
            new = (np.diff(shard, prepend=shard[:1]) != 0) | (np.diff(split, prepend=split[:1]) != 0)
            cut = int(np.flatnonzero(new)[-1]) if new.any() else 0
            if cut:
                yield solve(p[:cut], np.cumsum(new[:cut]), asks[:cut])
            held = [(p[cut:], shard[cut:], split[cut:], asks[cut:])]
        if held and len(held[0][0]):
            yield solve(held[0][0], np.zeros(len(held[0][0]), np.int64), held[0][3])

    return spread.repartition("shard", "split").sortWithinPartitions("shard", "split", "p").mapInArrow(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, ``fingerprint`` (64-bit, as a signed long) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; ``component_id`` is the smallest
    id that links reach. Null and wordless texts have fingerprint zero and are linked like any others. Rows with
    a null id take part, but never name a component that has another id.
    """
    spark = docs.sparkSession
    fields = T.StructType([T.StructField("fingerprint", T.LongType())])
    found = append_columns(docs, text_col, fields, lambda: lambda texts: [pa.array(fingerprints(texts, shingle_words).view(np.int64))], [id_col])
    path = new_run_dir(spark, "fingerprints")
    found.write.parquet(path)
    found = spark.read.parquet(path)
    prints = found.groupBy("fingerprint").agg(F.min(id_col).alias("least")).checkpoint()
    sets = connected_components(link_fingerprints(prints, radius))
    named = prints.join(sets.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = named.join(least, "component").select("fingerprint", "component_id")
    return found.join(names, "fingerprint", "left").select(id_col, "fingerprint", "component_id")
