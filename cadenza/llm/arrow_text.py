"""Working on text columns batch by batch: byte-bounded slices, words as integer codes, appended columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each slice holds about ``max_bytes`` of text (one row at least)."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(sizes, dtype=np.int64) - 1) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """The words of many texts: ``codes[starts[i]:starts[i + 1]]`` index ``unique`` for text ``i``."""

    codes: np.ndarray
    starts: np.ndarray
    unique: pa.Array

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def keep_words(words: Words, keep_unique: np.ndarray) -> Words:
    """Only the words whose unique form is kept."""
    keep = keep_unique[words.codes]
    before = np.concatenate([[0], np.cumsum(keep)])
    return Words(words.codes[keep], before[words.starts], words.unique)


def split_words(texts: pa.Array) -> Words:
    """Splits on runs of space, tab, line feed, vertical tab, form feed and carriage return; null has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    starts = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    words = Words(coded.indices.to_numpy(), starts - starts[0], coded.dictionary)
    empty = pc.index(words.unique, "").as_py()
    if empty >= 0:
        words = keep_words(words, np.arange(len(words.unique)) != empty)
    return words


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """XXH64 of each string's UTF-8 bytes."""
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(s, seed) for s in strings.cast(pa.large_binary()).to_pylist()), np.uint64, len(strings))


def shingle_hashes(words: Words, word_hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each run of ``size`` words within one text, and the offsets of each text's hashes."""
    n_words = np.diff(words.starts)
    n_shingles = np.maximum(n_words - size + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(n_shingles)])
    first = np.arange(offsets[-1]) + np.repeat(words.starts[:-1] - offsets[:-1], n_shingles)
    hashed = word_hashes[words.codes]
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
        total += hashed[first + k]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    total ^= total >> np.uint64(32)
    return total, offsets


def append_columns(df: DataFrame, text_col: str, fields: StructType, start: Callable[[], Callable[[pa.Array], list]],
                   keep: list[str] | None = None, max_bytes: int = SLICE_BYTES) -> DataFrame:
    """``df`` (or its columns ``keep``) with columns computed from its texts.

    ``start`` runs once per task and returns the function from an array of texts to the new arrays. As with
    ``withColumn``, a new column replaces one of the same name.
    """
    new = {f.name for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    source = df.select(*[df[c].alias(f"k{i}") for i, c in enumerate(kept)], df[text_col].cast("string").alias("text"))
    schema = StructType([*(StructField(f"k{i}", df.schema[c].dataType) for i, c in enumerate(kept)), *(
        StructField(f"n{i}", f.dataType) for i, f in enumerate(fields))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for part in slices(batches, "text", max_bytes):
            compute = compute or start()
            arrays = [part.column(i) for i in range(len(kept))] + compute(part.column(len(kept)))
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return source.mapInArrow(run, schema).toDF(*kept, *fields.names)
