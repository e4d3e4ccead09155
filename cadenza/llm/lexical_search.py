"""The documents that match each search item best, by weighted terms.

Documents and items are points with one coordinate for each term of the items. Both are put into trees whose nodes hold
the largest value of each coordinate below them. The product of two nodes is then at least the score of any document
with any item below them: where it is less than the weakest score on every such item's list of best documents, none of
these pairs needs to be scored. Trees are walked from the roots down, a level at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.arrow_text import slices
from cadenza.session import new_run_dir

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
LEAF, FAN_OUT = 8, 4
EXACT = 2**53


def split_terms(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters; only A-Z are lower-cased."""
    return (text or "").encode().translate(_LOWER).split()


def _levels(points: np.ndarray, leaf: int) -> list[np.ndarray]:
    """The largest coordinates of leaves of ``leaf`` neighbours, then of ``FAN_OUT`` nodes at a time up to one root."""
    found = [np.maximum.reduceat(points, np.arange(0, len(points), leaf), axis=0)]
    while len(found[-1]) > 1:
        found.append(np.maximum.reduceat(found[-1], np.arange(0, len(found[-1]), FAN_OUT), axis=0))
    return found


class ItemTree:
    """Items as columns of term weights, with similar items side by side."""

    def __init__(self, weights: np.ndarray):
        self.order = np.lexsort((weights.sum(1), weights.argmax(1)))
        self.weights = weights[self.order]
        self.leaf = 4
        self.levels = _levels(self.weights, self.leaf)

    def pairs(self, docs: np.ndarray, weakest: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The leaves of ``docs`` and, for each, the items that may take one of its documents. ``weakest`` has the score
        to reach for each item."""
        doc_levels = _levels(docs, LEAF)
        least = [np.minimum.reduceat(weakest, np.arange(0, len(weakest), self.leaf))]
        while len(least[-1]) > 1:
            least.append(np.minimum.reduceat(least[-1], np.arange(0, len(least[-1]), FAN_OUT)))
        d, i = len(doc_levels) - 1, len(self.levels) - 1
        open_pairs = np.ones((1, 1), bool)
        while True:
            rows, columns = np.flatnonzero(open_pairs.any(1)), np.flatnonzero(open_pairs.any(0))
            if not len(rows):
                return
            bound = doc_levels[d][rows] @ self.levels[i][columns].T
            open_pairs[np.ix_(rows, columns)] &= (bound >= least[i][columns]) & (bound > 0)
            if not d and not i:
                break
            if d:
                d -= 1
                open_pairs = np.repeat(open_pairs, FAN_OUT, axis=0)[:len(doc_levels[d])]
            if i:
                i -= 1
                open_pairs = np.repeat(open_pairs, FAN_OUT, axis=1)[:, :len(self.levels[i])]
        for leaf in np.flatnonzero(open_pairs.any(1)).tolist():
            yield leaf, np.flatnonzero(np.repeat(open_pairs[leaf], self.leaf)[:len(weakest)])


def _best(rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of each item: highest score, then smallest document."""
    rows = rows.take(pc.sort_indices(rows, sort_keys=[("item", "ascending"), ("score", "descending"), ("doc", "ascending")]))
    item = rows["item"].to_numpy()
    return rows.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < k))


def rank_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                   item_text_col: str = "text", k: int = 20, block_bytes: int = 1 << 17) -> DataFrame:
    """The ``k`` documents of highest ``score`` for each item, as rows (item id, ``rank``, id, ``score``).

    A term adds its weight (high for terms that few documents have) times a share that grows with its number of places
    in the document, less so in long documents. Only scores above 0 count, so an item may have fewer documents or none;
    equal scores are ordered by id. Null and empty texts have no terms. Every row of ``items`` is ranked for itself.
    Document ids must be numbers or strings that differ; rows with a null id come last among equals.

    Items are sent to the tasks in blocks of about ``block_bytes`` of text; each block is compared with all documents.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "lexical_search")
    source = docs.select(docs[id_col].alias("doc"), docs[text_col].cast("string").alias("text"))
    wanted = items.select(items[item_id_col].alias("item"), items[item_text_col].cast("string").alias("text"))
    n_blocks = int(wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    kind = docs.schema[id_col].dataType
    count_type = T.StructType([T.StructField("doc", kind), T.StructField("n", T.LongType()), T.StructField("terms", T.ArrayType(T.IntegerType())),
                               T.StructField("times", T.ArrayType(T.LongType()))])
    found = None
    for block in range(n_blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).toArrow()
        texts = [split_terms(text) for text in rows["text"].to_pylist()]
        vocabulary = {term: i for i, term in enumerate(sorted({term for text in texts for term in text}))}
        shared = spark.sparkContext.broadcast(vocabulary)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            place = shared.value.get
            for batch in slices(batches, "text"):
                sizes, terms, times, cuts = [], [], [], [0]
                for text in batch["text"].to_pylist():
                    words = split_terms(text)
                    own, many = np.unique(np.fromiter((p for w in words if (p := place(w)) is not None), np.int32), return_counts=True)
                    sizes.append(len(words))
                    terms.append(own)
                    times.append(many)
                    cuts.append(cuts[-1] + len(own))
                lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.concatenate(x).astype(t))) for x, t in ((terms, np.int32), (times, np.int64))]
                yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(sizes, pa.int64()), *lists], names=count_type.names)

        source.mapInArrow(count, count_type).where("n > 0").write.parquet(f"{path}/{block}")
        counted = spark.read.parquet(f"{path}/{block}")
        n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()

        def documents_with(batches: Iterator[pa.RecordBatch], size=len(vocabulary)) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size, np.int64)
            for batch in batches:
                total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=size)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["term", "n"])

        weight = np.zeros(len(vocabulary), np.int64)
        for term, n in counted.select("terms").mapInArrow(documents_with, "term int, n long").groupBy("term").agg(F.sum("n")).collect():
            weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        weights = np.zeros((len(texts), max(1, len(vocabulary))), np.int64)
        for i, text in enumerate(texts):
            np.add.at(weights[i], [vocabulary[term] for term in text], 1)
        weights[:, :len(weight)] *= weight
        # A term's share of a document is at most a million, so the products below stay exact in floating point.
        if len(weights) and weights.sum(1).max() * 10**6 < EXACT:
            weights = weights.astype(np.float64)
        tree = spark.sparkContext.broadcast(ItemTree(weights) if len(texts) else None)

        def search(batches: Iterator[pa.RecordBatch], tree=tree, n_docs=n_docs, n_terms=n_terms) -> Iterator[pa.RecordBatch]:
            items = tree.value
            if items is None:
                return
            n_items, size = items.weights.shape
            best, weakest = None, np.ones(n_items, items.weights.dtype)
            step = max(LEAF, (1 << 22) // size)
            for whole in batches:
                for start in range(0, whole.num_rows, step):
                    batch = whole.slice(start, step)
                    cuts = batch["terms"].offsets.to_numpy()
                    owner = np.repeat(np.arange(batch.num_rows), np.diff(cuts))
                    times = batch["times"].flatten().to_numpy()
                    length = 75 + 25 * batch["n"].to_numpy() * n_docs // n_terms
                    shares = np.zeros((batch.num_rows, size), items.weights.dtype)
                    shares[owner, batch["terms"].flatten().to_numpy()] = 10**9 * times // (1000 * times + 12 * length[owner])
                    # Documents that may match the same items are put side by side, which keeps their nodes tight.
                    near = shares @ items.levels[0].T
                    order = np.lexsort((-near.max(1), near.argmax(1)))
                    shares = shares[order]
                    places, columns, scores = [], [], []
                    for leaf, columns_open in items.pairs(shares, weakest):
                        score = shares[leaf * LEAF:(leaf + 1) * LEAF] @ items.weights[columns_open].T
                        row, column = np.nonzero(score >= weakest[columns_open])
                        places.append(order[leaf * LEAF + row])
                        columns.append(columns_open[column])
                        scores.append(score[row, column])
                    if not places:
                        continue
                    new = pa.table({"item": np.concatenate(columns), "score": np.concatenate(scores).astype(np.int64), "doc": batch["doc"].take(pa.array(np.concatenate(places)))})
                    best = _best(new if best is None else pa.concat_tables([best, new]), k)
                    item = best["item"].to_numpy()
                    last = np.flatnonzero(np.diff(item, append=-1))
                    full = last[last - np.searchsorted(item, item[last]) == k - 1]
                    weakest[item[full]] = best["score"].to_numpy()[full]
            if best is not None:
                best = best.set_column(0, "item", pa.array(items.order[best["item"].to_numpy()].astype(np.int32)))
                yield from best.select(["item", "doc", "score"]).combine_chunks().to_batches()

        result_type = T.StructType([T.StructField("item", T.IntegerType()), T.StructField("doc", kind), T.StructField("score", T.LongType())])
        ranked = counted.where(F.size("terms") > 0).mapInArrow(search, result_type)
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc")))).where(F.col("rank") <= k)
        names = spark.createDataFrame(pa.table({"item": pa.array(np.arange(len(rows), dtype=np.int32)), "name": rows["item"]}))
        part = ranked.join(F.broadcast(names), "item").select(F.col("name").alias(item_id_col), "rank", F.col("doc").alias(id_col), "score")
        found = part if found is None else found.union(part)
    return found
