"""Benchmark items found inside documents.

Items are short and documents long, so a document's MinHash signature says little about an item. Documents are
therefore cut into blocks, and items are sorted into size classes (powers of two of their number of shingles): an
item is looked for among the signatures of blocks as large as its class. A shared minimum makes a candidate, and
the candidate's containment is then computed from all shingles of the item and of the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.arrow_text import Words, hash_strings, keep_words, shingle_hashes, slices, split_words

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”„‘’…–—¿¡"
FILTER_BITS = 20


def text_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of each text, and their offsets. Words are in lower case and without
    punctuation at their ends; a text of fewer words has one shingle of them all, one without words has none."""
    words = split_words(texts)
    plain = pc.utf8_trim(pc.utf8_lower(words.unique), characters=PUNCTUATION)
    words = keep_words(words, pc.greater(pc.binary_length(plain), 0).to_numpy(zero_copy_only=False))
    hashes = hash_strings(plain)
    n = np.diff(words.starts)
    short = np.flatnonzero((n > 0) & (n < size))
    if len(short):
        # Words of nothing are added so that a short text has exactly one shingle.
        extra = size - n[short]
        at = np.repeat(words.starts[short + 1], extra)
        added = np.zeros(len(n), np.int64)
        added[short] = extra
        words = Words(np.insert(words.codes, at, len(plain)), words.starts + np.concatenate([[0], np.cumsum(added)]), words.unique)
        hashes = np.append(hashes, np.uint64(0))
    return shingle_hashes(words, hashes, size)


class ItemIndex:
    """Signatures of benchmark items by size class."""

    def __init__(self, texts: pa.Array, size: int, n_hashes: int):
        hashes, offsets = text_shingles(texts, size)
        self.shingles = [np.unique(hashes[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)]
        self.factors = (np.random.default_rng(3).integers(1, 2**31, n_hashes, dtype=np.uint32) * np.uint32(2) + np.uint32(1))
        found: dict[int, list[tuple[np.ndarray, int]]] = {}
        for i, own in enumerate(self.shingles):
            if len(own):
                level = int(len(own) - 1).bit_length()
                low = own.astype(np.uint32)
                found.setdefault(level, []).append(((low[:, None] * self.factors).min(0), i))
        self.levels = {}
        for level, rows in sorted(found.items()):
            values = np.concatenate([v for v, _ in rows]).astype(np.uint64) | np.tile(np.arange(n_hashes, dtype=np.uint64) << np.uint64(32), len(rows))
            order = np.argsort(values, kind="stable")
            rough = np.zeros((n_hashes, 1 << FILTER_BITS), bool) if n_hashes * len(rows) > 1 << 17 else np.zeros((1, 1 << FILTER_BITS), bool)
            rough[(values >> np.uint64(32)).astype(np.int64) % len(rough), (values & np.uint64(0xFFFFFFFF)) >> np.uint64(32 - FILTER_BITS)] = True
            self.levels[level] = (values[order], np.repeat([i for _, i in rows], n_hashes)[order], rough)

    def candidates(self, hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (text, item) that share a minimum in a block of the item's size class."""
        n = np.diff(offsets)
        top = max(self.levels, default=0)
        width = 1 << top
        padded = -(-n // width) * width
        ends = np.cumsum(padded)
        if not len(ends) or not ends[-1] or not self.levels:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Each text fills whole blocks of the largest class; its last shingle is repeated, which changes no minimum.
        place = np.arange(ends[-1]) - np.repeat(ends - padded, padded)
        place = np.minimum(place, np.repeat(n - 1, padded)) + np.repeat(offsets[:-1], padded)
        low = hashes[place].astype(np.uint32)
        block_text = np.repeat(np.arange(len(n)), padded // width)
        texts, items = [], []
        for k, factor in enumerate(self.factors):
            least = low * factor
            for level in range(top + 1):
                if level:
                    least = np.minimum(least[0::2], least[1::2])
                if level not in self.levels:
                    continue
                values, owners, rough = self.levels[level]
                hit = np.flatnonzero(rough[k % len(rough)][least >> np.uint32(32 - FILTER_BITS)])
                wanted = least[hit].astype(np.uint64) | np.uint64(k << 32)
                first, last = np.searchsorted(values, wanted), np.searchsorted(values, wanted, "right")
                many = last - first
                stops = np.cumsum(many)
                if len(stops) and stops[-1]:
                    items.append(owners[np.arange(stops[-1]) + np.repeat(first - stops + many, many)])
                    texts.append(np.repeat(block_text[hit >> (top - level)], many))
        if not texts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        pairs = np.unique(np.concatenate(texts) * len(self.shingles) + np.concatenate(items))
        return pairs // len(self.shingles), pairs % len(self.shingles)


def find_contained(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                   item_text_col: str = "text", shingle_words: int = 5, threshold: float = 0.8, n_hashes: int = 32,
                   block_items: int = 20_000) -> DataFrame:
    """Rows (id, item id, ``containment``) where a document holds at least ``threshold`` of an item's shingles.

    Items are sent to the tasks in blocks of about ``block_items``; each block is compared with all documents, so
    any number of items can be given. Null and wordless items and documents match nothing. Equal rows each count.
    An item whose shingles the document holds is missed with a chance below 1 in 1,000.
    """
    spark = docs.sparkSession
    n_blocks = -(-max(1, items.count()) // block_items)
    source = docs.select(docs[id_col].alias("doc"), docs[text_col].cast("string").alias("text"))
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField(item_id_col, items.schema[item_id_col].dataType),
                           T.StructField("containment", T.DoubleType())])
    wanted = items.select(items[item_id_col].alias("item"), items[item_text_col].cast("string").alias("text"))
    found = None
    for block in range(n_blocks):
        part = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).toArrow().combine_chunks()
        names = part.column("item").combine_chunks()
        shared = spark.sparkContext.broadcast((names, ItemIndex(part.column("text").combine_chunks(), shingle_words, n_hashes)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, index = shared.value
            for batch in slices(batches, "text"):
                hashes, offsets = text_shingles(batch.column(1), shingle_words)
                texts, candidates = index.candidates(hashes, offsets)
                shares = np.zeros(len(texts))
                own, last = hashes[:0], -1
                for i, text in enumerate(texts.tolist()):
                    if text != last:
                        own, last = np.sort(hashes[offsets[text]:offsets[text + 1]]), text
                    if len(own):
                        asked = index.shingles[candidates[i]]
                        shares[i] = (own[np.minimum(np.searchsorted(own, asked), len(own) - 1)] == asked).mean()
                good = shares >= threshold
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(texts[good])), names.take(pa.array(candidates[good])), pa.array(shares[good])], names=schema.names)

        rows = source.mapInArrow(search, schema)
        found = rows if found is None else found.union(rows)
    return found
