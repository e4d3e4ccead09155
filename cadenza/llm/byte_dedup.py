"""Removing every string of bytes that has an earlier copy, in the same or another document.

All strings of ``length`` bytes that start at one place are judged together with those that start nearby: of the
32-byte strings inside, each picks the one with the smallest hash, its anchor. Equal strings pick equal anchors, so only
strings with a common anchor need to be compared. Neighbouring strings that pick the same anchor make up a stretch.

A stretch whose anchor stands nowhere else is kept, and one that equals an earlier stretch as a whole is removed. That
decides most of them by hashes alone. For stretches that share an anchor but differ, the strings themselves are sorted as
in a suffix array: where neighbours in that order are equal, the one that starts later has an earlier match.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.arrow_text import slices
from cadenza.session import new_run_dir

ANCHOR = 32
PLACE_BITS = 22
SORTED_AT_ONCE = 400_000
WIDE = 10_000


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each place."""
    words = np.ndarray((max(0, len(data) - 7),), "<u8", np.ascontiguousarray(data), strides=(1,))
    n = max(0, len(data) - ANCHOR + 1)
    found = np.zeros(n, np.uint64)
    for k in range(0, ANCHOR, 8):
        found ^= words[k:k + n]
        found *= np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ found >> np.uint64(29)


def find_stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where stretches start, how many strings of ``length`` bytes start in each, and their anchors' hashes.

    ``ends`` has the end of each text in ``data``; no string reaches over them."""
    span = length - ANCHOR + 1
    starts, sizes, anchors = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    step = (1 << PLACE_BITS) - length
    low = np.uint64((1 << PLACE_BITS) - 1)
    for base in range(0, len(data) - length + 1, step):
        hashes = anchor_hashes(data[base:base + step + length - 1])
        # The place in the low bits makes the first of equal hashes the smallest.
        least = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[:width - span], least[span - width:])
        place = (least & low).astype(np.int64)
        crossing = np.zeros(len(place) + 1, np.int32)
        np.add.at(crossing, np.clip(ends - length + 1 - base, 0, len(place)), 1)
        np.add.at(crossing, np.clip(ends - base, 0, len(place)), -1)
        whole = np.cumsum(crossing[:-1]) == 0
        new = whole.copy()
        new[1:] &= (place[1:] != place[:-1]) | ~whole[:-1]
        new = np.flatnonzero(new)
        if len(new):
            starts.append(base + new)
            sizes.append(np.add.reduceat(whole, new, dtype=np.int64))
            anchors.append(hashes[place[new]])
    return np.concatenate(starts), np.concatenate(sizes), np.concatenate(anchors)


def earlier_matches(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and place of each string of ``length`` bytes that also starts in a text before, or earlier in the same one.

    All strings are sorted, equal ones by place. The nearest smaller place among a string's equals is then its neighbour."""
    strings = np.concatenate([np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), length) for text in texts])
    strings = np.ascontiguousarray(strings).view(f"S{length}").ravel()
    order = np.argsort(strings, kind="stable")
    found = np.sort(order[1:][strings[order[1:]] == strings[order[:-1]]])
    ends = np.cumsum([len(text) - length + 1 for text in texts])
    text = np.searchsorted(ends, found, "right")
    return text, found - np.concatenate([[0], ends])[text]


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs), and the bytes ``kept``.

    A byte is removed if a string of ``length`` bytes around it also starts earlier: in a document with a smaller id, or
    before in the same one. Strings are judged on the texts as given, not on what is left of them. Cuts can fall inside
    a character, so ``kept`` is binary. A null text counts as empty. Rows that are equal in id and text are one document,
    and each gets its result; among equal ids with different texts the order is open but the same for all strings.
    Other columns are not read. ``length`` is at least 40.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "byte_dedup")
    source = docs.select(docs[id_col].alias("doc"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    source = source.withColumn("mark", F.hash("text"))
    kind = docs.schema[id_col].dataType
    own = [T.StructField("doc", kind), T.StructField("mark", T.IntegerType())]
    stretch_type = T.StructType([*own, T.StructField("start", T.IntegerType()), T.StructField("size", T.IntegerType()), T.StructField("anchor", T.LongType()),
                                 T.StructField("content", T.LongType()), T.StructField("repeated", T.BooleanType())])

    def cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            batch = batch.take(pc.sort_indices(batch, sort_keys=[("doc", "ascending"), ("mark", "ascending")], null_placement="at_start"))
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            raw = "".join(batch["text"].to_pylist()).encode()
            start, size, anchor = find_stretches(np.frombuffer(raw, np.uint8), ends, length)
            digest = xxhash.xxh3_64_intdigest
            content = np.fromiter((digest(raw[a:b]) for a, b in zip(start.tolist(), (start + size + length - 1).tolist(), strict=True)), np.uint64, len(start))
            # What a batch repeats of itself need not be compared with other batches.
            _, first = np.unique(content ^ anchor * np.uint64(31), return_index=True)
            repeated = np.ones(len(start), bool)
            repeated[first] = False
            text = np.searchsorted(ends, start, "right")
            joins = repeated[1:] & repeated[:-1] & (text[1:] == text[:-1]) & (start[1:] == start[:-1] + size[:-1])
            head = np.flatnonzero(np.concatenate([np.ones(min(1, len(start)), bool), ~joins]))
            size = np.add.reduceat(size, head) if len(head) else size
            text = text[head]
            yield pa.RecordBatch.from_arrays([batch["doc"].take(pa.array(text)), batch["mark"].take(pa.array(text)), pa.array((start[head] - np.concatenate([[0], ends])[text]).astype(np.int32)),
                                              pa.array(size.astype(np.int32)), pa.array(anchor[head].view(np.int64)), pa.array(content[head].view(np.int64)), pa.array(repeated[head])],
                                             names=stretch_type.names)

    stretches = source.select("doc", "mark", "text").mapInArrow(cut_stretches, stretch_type)
    same = Window.partitionBy("anchor", "repeated")
    earlier = F.lag("content").over(same.orderBy("content", "doc", "mark", "start"))
    judged = stretches.select("doc", "mark", "start", "size", "anchor", (F.col("repeated") | F.coalesce(earlier == F.col("content"), F.lit(False))).alias("repeated"),
                              (F.min("content").over(same) != F.max("content").over(same)).alias("varied"))
    judged.where("repeated or varied").drop("varied").write.parquet(f"{path}/judged")
    judged = spark.read.parquet(f"{path}/judged")
    open_ones = judged.where("not repeated")
    wide = open_ones.groupBy("anchor").count().where(F.col("count") > WIDE).select("anchor", F.lit(True).alias("wide"))
    places = open_ones.join(wide, "anchor", "left").groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "size", "anchor", "wide")).alias("places"))
    part_type = T.StructType([*own, T.StructField("start", T.IntegerType()), T.StructField("key", T.LongType()), T.StructField("string", T.BinaryType())])

    def with_places(places: DataFrame, how: str) -> DataFrame:
        found = places.select(F.col("doc").alias("other"), F.col("mark").alias("other_mark"), "places")
        return source.join(found, F.col("doc").eqNullSafe(F.col("other")) & (F.col("mark") == F.col("other_mark")), how).select("doc", "mark", "text", "places")

    def cut_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows, starts, keys, strings = [], [], [], []
            for row, (text, found) in enumerate(zip(batch["text"].to_pylist(), batch["places"].to_pylist(), strict=True)):
                raw = text.encode()
                for place in found:
                    start, size = place["start"], place["size"]
                    # Strings of an anchor that very many stretches share are spread by what they contain.
                    for a, n in ((start + i, 1) for i in range(size)) if place["wide"] else ((start, size),):
                        string = raw[a:a + n + length - 1]
                        rows.append(row)
                        starts.append(a)
                        strings.append(string)
                        keys.append(xxhash.xxh3_64_intdigest(string) - 2**63 if place["wide"] else place["anchor"])
            rows = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays([batch["doc"].take(rows), batch["mark"].take(rows), pa.array(starts, pa.int32()), pa.array(keys, pa.int64()), pa.array(strings, pa.binary())],
                                             names=part_type.names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if held is None or not len(held):
                continue
            keys = held["key"].to_numpy()
            # Rows of one key stay together: the last key may go on in the next batch.
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), *([len(keys)] if batch is None else [])]
            at, before = 0, np.concatenate([[0], np.cumsum(pc.binary_length(held["string"]).to_numpy() - length + 1)])
            for cut, after in zip(cuts[1:], [*cuts[2:], None], strict=False):
                if after is None or before[after] - before[at] > SORTED_AT_ONCE:
                    yield from matches(held.slice(at, cut - at))
                    at = cut
            held = held.slice(at)

    def matches(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.take(pc.sort_indices(rows, sort_keys=[("doc", "ascending"), ("mark", "ascending"), ("start", "ascending")], null_placement="at_start")).combine_chunks()
        text, place = earlier_matches(rows["string"].to_pylist(), length)
        head = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 1))
        own = pa.array(text[head])
        yield pa.RecordBatch.from_arrays([rows["doc"].combine_chunks().take(own), rows["mark"].combine_chunks().take(own), pa.array((rows["start"].to_numpy()[text[head]] + place[head]).astype(np.int32)),
                                          pa.array(np.diff(head, append=len(text)).astype(np.int32))], names=stretch_type.names[:4])

    strings = with_places(places, "inner").mapInArrow(cut_strings, part_type)
    strings.repartition("key").sortWithinPartitions("key").mapInArrow(compare, T.StructType(stretch_type.fields[:4])).write.parquet(f"{path}/matches")
    removed = judged.where("repeated").select("doc", "mark", "start", "size").union(spark.read.parquet(f"{path}/matches"))
    removed = removed.groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "size")).alias("places"))
    out_type = T.StructType([T.StructField("doc", kind), *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            figures, kept = [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["places"], strict=True):
                raw = np.frombuffer(text.encode(), np.uint8)
                change = np.zeros(len(raw) + 1, np.int32)
                if spans.is_valid:
                    start, size = (spans.values.field(c).to_numpy() for c in ("start", "size"))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + size + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                figures.append((len(raw), int(gone.sum()), int((np.diff(gone.view(np.int8), prepend=0) == 1).sum())))
                kept.append(raw[~gone].tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc"], *(pa.array(x, pa.int64()) for x in zip(*figures, strict=True)), pa.array(kept, pa.binary())], names=out_type.names)

    return with_places(removed, "left").mapInArrow(cut, out_type).withColumnRenamed("doc", id_col)
