"""Removing passages that repeat within and across documents.

Texts are cut into lines, and lines into sentences, so that a passage pasted into a longer line is found too. Each
piece and what follows it, up to ``min_words`` words, make a window, and each window selects the smallest hash among its
pieces. Equal windows select equal pieces, so only windows whose selected piece stands in two places or more can repeat.
These are compared by the hash of all their pieces. The first place of a window (by document id, then position) is the one
that stays. Later places are matched with it, and the match is extended both ways over equal pieces. Blank lines do
not count as pieces here; they go with the piece before them.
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

from cadenza.llm.arrow_text import slices
from cadenza.session import new_run_dir

_CLASS = np.zeros(256, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = 1
_CLASS[[33, 46, 63]] = 2


def cut_pieces(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All text bytes, where each piece begins (and the last ends), each text's first piece, and words per piece.

    A piece ends after a line feed, or after a white space that follows ``.``, ``!`` or ``?``."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    data = b"".join(texts.to_pylist())
    raw = np.frombuffer(data, np.uint8)
    kind = _CLASS[raw]
    space = kind == 1
    ends = np.zeros(len(raw) + 1, bool)
    ends[1:] = raw == 10
    ends[2:] |= space[1:] & (kind[:-1] == 2)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    ends[bounds] = True
    begins = np.flatnonzero(ends)
    word = ~space
    word[1:] &= space[:-1] | ends[1:-1]
    counts = np.concatenate([[0], np.cumsum(word, dtype=np.int32)])
    return data, begins, np.searchsorted(begins, bounds), np.diff(counts[begins])


def piece_hashes(data: bytes, begins: np.ndarray) -> np.ndarray:
    """XXH64 of each piece without the white space around it."""
    digest, at = xxhash.xxh64_intdigest, begins.tolist()
    return np.fromiter((digest(data[a:b].strip()) for a, b in zip(at, at[1:], strict=False)), np.uint64, max(len(at) - 1, 0))


def select_pieces(hashes: np.ndarray, words: np.ndarray, firsts: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces from which a text has ``min_words`` words or more: each window's first piece, its hash, and the piece
    it selects (the first of equal ones). All pieces have words."""
    before = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    stop = np.searchsorted(before, before[:-1] + min_words)
    places = np.flatnonzero(stop <= np.repeat(firsts[1:], np.diff(firsts)))
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    key, chosen = np.zeros(len(places), np.uint64), places.copy()
    for step in range(int((stop[places] - places).max()) if len(places) else 0):
        on = np.flatnonzero(places + step < stop[places])
        key[on] = (key[on] ^ mixed[places[on] + step]) * np.uint64(0xD6E8FEB86659FD93)
        key[on] ^= key[on] >> np.uint64(29)
        less = on[mixed[places[on] + step] < mixed[chosen[on]]]
        chosen[less] = places[less] + step
    return places, key, chosen


def _extend(own: np.ndarray, other: np.ndarray, places: np.ndarray, others: np.ndarray, same: bool) -> list[tuple[int, int]]:
    """Ranges of ``own`` around the matched places that equal ``other``; in the same text only what lies later."""
    runs: list[tuple[int, int]] = []
    done: dict[int, int] = {}
    for p, q in zip(places.tolist(), others.tolist(), strict=True):
        if done.get(p - q, -1) > p or same and p <= q:
            continue
        room = min(len(own) - p, len(other) - q)
        unlike = np.flatnonzero(own[p:p + room] != other[q:q + room])
        stop = p + (int(unlike[0]) if len(unlike) else room)
        room = min(p, q)
        unlike = np.flatnonzero(own[p - room:p][::-1] != other[q - room:q][::-1])
        runs.append((p - (int(unlike[0]) if len(unlike) else room), stop))
        done[p - q] = stop
    return runs


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts, and ``removed_words``.

    Runs of pieces with at least ``min_words`` words stay where they come first and go everywhere later, also
    within one text. Passages of ``min_words`` words, plus those of the pieces at their two ends, are always
    found; shorter ones never are, so that a stock phrase does not count. Null texts stay null, texts that repeat
    nothing stay as they are, and a text that only repeats others becomes empty. Rows with a null id, or with one that
    other rows have too, are left as they are and not compared. An own column ``removed_words`` is replaced.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "line_dedup")
    source = docs.select(docs[id_col].alias("doc"), docs[text_col].cast("string").alias("text")).where("doc is not null")
    kind = docs.schema[id_col].dataType
    piece_type = T.StructType([T.StructField("doc", kind), T.StructField("pieces", T.BinaryType()), T.StructField("places", T.ArrayType(T.IntegerType())),
                               T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("chosen", T.ArrayType(T.IntegerType())), T.StructField("grams", T.ArrayType(T.LongType()))])

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, begins, firsts, words = cut_pieces(batch.column(1))
            full = words > 0
            hashes, firsts = piece_hashes(data, begins)[full], np.concatenate([[0], np.cumsum(full)])[firsts]
            places, keys, chosen = select_pieces(hashes, words[full], firsts, min_words)
            cuts = np.searchsorted(places, firsts)
            of = np.repeat(firsts[:-1], np.diff(cuts))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer((8 * firsts).astype(np.int32)), pa.py_buffer(hashes)]),
                *(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values) for values in (
                    pa.array(places - of, pa.int32()), pa.array(keys.view(np.int64)), pa.array(chosen - of, pa.int32()), pa.array(hashes[chosen].view(np.int64))))], names=piece_type.names)

    source.mapInArrow(fingerprint, piece_type).write.parquet(f"{path}/pieces")
    pieces = spark.read.parquet(f"{path}/pieces")
    pieces.groupBy("doc").count().where("count > 1").select("doc").write.parquet(f"{path}/shared_ids")
    pieces = pieces.join(spark.read.parquet(f"{path}/shared_ids"), "doc", "left_anti")
    marks = pieces.select("doc", F.explode(F.arrays_zip("places", "keys", "chosen", "grams")).alias("m")).select("doc", F.col("m.places").alias("place"), F.col("m.keys").alias("key"), "m.chosen", F.col("m.grams").alias("gram"))
    spot = F.struct("doc", "chosen")
    marks.groupBy("gram").agg(F.min(spot).alias("one"), F.max(spot).alias("other")).where("one != other").select("gram").write.parquet(f"{path}/grams")
    repeated = spark.read.parquet(f"{path}/grams")
    marks.select("doc", "place", "key", "gram").join(repeated, "gram", "left_semi").drop("gram").write.parquet(f"{path}/marks")
    marks = spark.read.parquet(f"{path}/marks")
    # As with the repeated pieces: written first, so that the join reads two shuffles and the places of a very common
    # passage can be split.
    first = marks.groupBy("key").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n")).where("n > 1")
    first.select("key", "first").write.parquet(f"{path}/first")
    first = spark.read.parquet(f"{path}/first")
    later = marks.join(first, "key").where(F.struct("doc", "place") > F.col("first"))
    pairs = later.groupBy("doc", F.col("first.doc").alias("other")).agg(F.sort_array(F.collect_list(F.struct("place", F.col("first.place").alias("at")))).alias("matches"))
    texts = pieces.select("doc", "pieces")
    pairs = pairs.join(texts, "doc").join(texts.select(F.col("doc").alias("other"), F.col("pieces").alias("other_pieces")), "other")
    run_type = T.StructType([T.StructField("doc", kind), T.StructField("runs", T.ArrayType(T.IntegerType()))])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = []
            for doc, other, matches, own, others in zip(*(batch[c].to_pylist() for c in ("doc", "other", "matches", "pieces", "other_pieces")), strict=True):
                place, at = np.array([(m["place"], m["at"]) for m in matches]).T
                runs.append([x for run in _extend(np.frombuffer(own, np.uint64), np.frombuffer(others, np.uint64), place, at, doc == other) for x in run])
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(runs, pa.list_(pa.int32()))], names=run_type.names)

    runs = pairs.select("doc", "other", "matches", "pieces", "other_pieces").mapInArrow(extend, run_type)
    runs.groupBy("doc").agg(F.flatten(F.collect_list("runs")).alias("runs")).write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs").toDF("repeat_doc", "repeat_runs")
    names = [c for c in docs.columns if c != "removed_words"]
    joined = docs.select(*names).join(runs, docs[id_col] == runs["repeat_doc"], "left").drop("repeat_doc")
    out_type = T.StructType([*(docs.schema[c] for c in names), T.StructField("removed_words", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            runs = batch["repeat_runs"]
            texts, removed = batch[text_col], np.zeros(batch.num_rows, np.int64)
            hit = np.flatnonzero(runs.is_valid())
            if len(hit):
                data, begins, firsts, words = cut_pieces(texts.take(pa.array(hit)))
                kept = []
                for i, spans in enumerate(runs.take(pa.array(hit)).to_pylist()):
                    keep = np.ones(firsts[i + 1] - firsts[i], bool)
                    edges = [0, *np.flatnonzero(words[firsts[i]:firsts[i + 1]])[1:], len(keep)]
                    for a, b in zip(spans[::2], spans[1::2], strict=True):
                        keep[edges[a]:edges[b]] = False
                    own = begins[firsts[i]:firsts[i + 1] + 1].tolist()
                    kept.append(b"".join(data[own[j]:own[j + 1]] for j in np.flatnonzero(keep)).decode())
                    removed[hit[i]] = words[firsts[i]:firsts[i + 1]][~keep].sum()
                mask = np.zeros(batch.num_rows, bool)
                mask[hit] = True
                texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(kept, texts.type))
            yield pa.RecordBatch.from_arrays([texts if c == text_col else batch[c] for c in names] + [pa.array(removed)], names=out_type.names)

    return joined.mapInArrow(cut, out_type)
