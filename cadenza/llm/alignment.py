"""Two tokenizers compared: where their tokens of one text overlap, and which tokens usually go together.

Each task lines up both tokenizers' tokens of a batch of texts by their byte offsets. The overlapping pairs of a batch,
with the documents that have them, are sorted by the second tokenizer's id, divided among a fixed number of parts by
that id, and written as one compressed run for each part. The runs of a part are merged with a heap, which counts each
pair in the whole corpus and finds each id's most frequent partner. The counts are then streamed past the runs again,
and each document gets the sums over its own pairs. Runs hold each pair once, so a very common id costs no more than
its number of partners, and the runs of a part can be read by any number of tasks.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import itertools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.arrow_text import slices
from cadenza.llm.tokens import TokenEncoder, encoder, gather, read_tokenizer
from cadenza.session import new_run_dir

DOC_BITS = ID_BITS = 20
MERGED_AT_ONCE = 64
SLICE_BYTES = 2 << 20


def read_pieces(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class PieceEncoder(TokenEncoder):
    """SentencePiece ids of whole texts. Words are encoded once and remembered, as no piece joins two words; texts
    with spaces side by side, or at an end, are encoded whole."""

    def __init__(self, model: bytes, max_words: int = 150_000):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.by_word = not any("▁" in piece.lstrip("▁") for piece in self.pieces)
        self.max_words = max_words
        self.keys = pa.array([], pa.large_string())
        self.ids, self.lengths, self.used, self.clock = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64), 0

    def _encode_words(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = self.model.encode(keys.to_pylist(), num_threads=1)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the offsets of each text's ids; null counts as empty. ``end_id`` closes each text."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        words = pc.split_pattern(texts, " ")
        starts = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        codes, unique = coded.indices.to_numpy(), coded.dictionary
        blank = pc.equal(unique, "").to_numpy(zero_copy_only=False)[codes]
        whole = np.add.reduceat(blank, starts[:-1], dtype=np.int64) > 0 if len(texts) else np.zeros(0, bool)
        if not self.by_word:
            whole[:] = True
        places = self._lookup(unique)
        whole_ids, whole_lengths = self._encode_words(texts.filter(pa.array(whole)))
        closing = np.array([] if end_id is None else [end_id], np.uint32)
        pool, lengths = np.concatenate([self.ids, whole_ids, closing]), np.concatenate([self.lengths, whole_lengths, [len(closing)]])
        # A text's runs of ids: one for each word, or one for a text encoded whole, and the closing id.
        ends = np.cumsum(np.where(whole, 1, np.diff(starts)) + 1)
        runs = np.full(int(ends[-1]) if len(ends) else 0, -1)
        runs[ends - 1] = len(lengths) - 1
        runs[(ends - 2)[whole]] = len(self.lengths) + np.arange(int(whole.sum()))
        runs[runs < 0] = places[codes[~np.repeat(whole, np.diff(starts))]]
        ids, run_lengths = gather(pool, np.cumsum(lengths) - lengths, lengths, runs)
        return ids, np.concatenate([[0], np.cumsum(run_lengths)[ends - 1]]).astype(np.int64)


def _pool(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


class Aligner:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, spec: str, model: bytes):
        self.first, self.second = encoder(spec), PieceEncoder(model)
        byte_of = {letter: byte for byte, letter in self.first.letter_of_byte.items()} | {"Ċ": 10}
        self.first_bytes = _pool([bytes(byte_of.get(c, 0) for c in token) for token in self.first.tokens])
        processor = self.second.model
        self.second_bytes = _pool([bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode()
                                   for i, piece in enumerate(self.second.pieces)])
        size = max(len(self.first.tokens), len(self.second.pieces))
        self.size = size
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(size)]

    def align(self, texts: pa.Array) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts of each text, its groups, and the text, second and first id of each overlapping pair of tokens."""
        n = len(texts)
        full = pc.fill_null(pc.greater(pc.binary_length(texts), 0), False)
        spaced = pc.if_else(full, pc.binary_join_element_wise("", pc.fill_null(texts, ""), " "), "")
        sides = []
        raw = np.frombuffer("".join(spaced.to_pylist()).encode(), np.uint8)
        bounds = np.concatenate([[0], np.cumsum(pc.binary_length(spaced).to_numpy())]).astype(np.int64)
        good = full.to_numpy(zero_copy_only=False)
        for tokenizer, (pool, starts, lengths), given in ((self.first, self.first_bytes, spaced), (self.second, self.second_bytes, pc.if_else(full, texts, ""))):
            ids, at = tokenizer.encode(given)
            data, sizes = gather(pool, starts, lengths, ids)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            own = ends[at]
            same = np.diff(own) == np.diff(bounds)
            for i in np.flatnonzero(same & good):
                same[i] = np.array_equal(data[own[i]:own[i + 1]], raw[bounds[i]:bounds[i + 1]])
            good &= same
            sides.append((ids, at, sizes))
        # From here on only texts that both tokenizers give back exactly: their tokens share one line of bytes.
        kept = []
        for ids, at, sizes in sides:
            use = np.repeat(good, np.diff(at))
            kept.append((ids[use], np.cumsum(sizes[use]), np.where(good, np.diff(at), 0)))
        (a, a_end, n_a), (b, b_end, n_b) = kept
        total = int(a_end[-1]) if len(a_end) else 0
        a_stop, b_stop = np.zeros((2, total + 1), bool)
        a_stop[a_end], b_stop[b_end] = True, True
        both = a_stop & b_stop
        stops = np.flatnonzero(a_stop | b_stop)
        text_end = np.cumsum(np.where(good, np.diff(bounds), 0))
        of = np.searchsorted(text_end, stops)
        link_a = np.cumsum(a_stop, dtype=np.int32)[stops] - a_stop[stops]
        link_b = np.cumsum(b_stop, dtype=np.int32)[stops] - b_stop[stops]
        counts = {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(of[both[stops]], minlength=n), "n_links": np.bincount(of, minlength=n)}

        # Tokens in the order in which groups are written: those of the first side of a group, then those of the second.
        closed = np.flatnonzero(both)
        a_upto, b_upto = np.searchsorted(a_end, closed, "right"), np.searchsorted(b_end, closed, "right")
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(np.concatenate([[0], b_upto[:-1]])[:len(closed)], np.diff(a_upto, prepend=0))] = a + np.where(both[a_end], self.size, 0)
        order[np.arange(len(b)) + np.repeat(a_upto, np.diff(b_upto, prepend=0))] = b + np.where(both[b_end], 2 * self.size, 0)
        cuts = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        word = self.written.__getitem__
        groups = ["".join(map(word, order[i:j].tolist()))[:-1] for i, j in zip(cuts, cuts[1:], strict=False)]
        return counts, groups, of, b[link_b].astype(np.uint64), a[link_a].astype(np.uint64)


@functools.lru_cache(maxsize=1)
def _aligner(spec: str, model: bytes) -> Aligner:
    return Aligner(spec, model)


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers in one compressed string."""
    return zstandard.compress(b"".join(len(a).to_bytes(8, "little") + a.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes() for a in arrays), 3)


def unpack(data: bytes) -> list[np.ndarray]:
    raw, found, at = zstandard.decompress(data), [], 0
    while at < len(raw):
        n = int.from_bytes(raw[at:at + 8], "little")
        found.append(np.ascontiguousarray(np.frombuffer(raw, np.uint8, 8 * n, at + 8).reshape(8, n).T).view("<u8").ravel())
        at += 8 + 8 * n
    return found


def merge_runs(runs: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merges runs of (sorted pairs, counts) with a heap and adds up the counts of equal pairs."""
    pairs, counts, last = [], [], None
    for pair, count in heapq.merge(*(zip(p.tolist(), c.tolist(), strict=True) for p, c in runs)):
        if pair == last:
            counts[-1] += count
        else:
            pairs.append(pair)
            counts.append(count)
            last = pair
    return np.array(pairs, np.uint64), np.array(counts, np.uint64)


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One merged run for each part among rows sorted by part; at most ``MERGED_AT_ONCE`` runs are held at a time."""
    part, held = None, []

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([pack(*merge_runs(held))], pa.binary())], names=["part", "pairs"])

    for batch in batches:
        for new, data in zip(batch["part"].to_pylist(), batch["pairs"], strict=True):
            if new != part and held:
                yield row()
                held = []
            part = new
            held.append(tuple(unpack(data.as_py())))
            if len(held) == MERGED_AT_ONCE:
                held = [merge_runs(held)]
    if held:
        yield row()


def align_tokenizers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, pieces: str | None = None,
                     digest: bool = False, n_parts: int = 16, runs_per_task: int = 64) -> DataFrame:
    """Per document: how the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) line up.

    ``n_a`` and ``n_b`` are its tokens, ``n_groups`` the stretches between places where tokens of both end, ``n_links``
    the pairs of tokens that share bytes. ``count_sum`` adds up, over these pairs, how often the two ids are paired in
    all documents; ``n_best`` counts the pairs that are the most frequent ones of their B id, ties included. ``groups``
    lists the ids as ``a1,a2|b1;a3|b2,b3``, or has the SHA-256 of that text if ``digest`` is set. A reads each text with
    a space before it. Texts that are null, empty, or not given back byte for byte by both have no tokens: zeros and an
    empty ``groups``. Every row counts, also those with equal or missing ids; other columns are not read.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "alignment")
    shared = spark.sparkContext.broadcast((read_tokenizer(tokenizer), read_pieces(pieces)))
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    schema = T.StructType([T.StructField("run", T.LongType()), T.StructField("doc", T.IntegerType()), T.StructField("id", docs.schema[id_col].dataType),
                           *(T.StructField(c, T.LongType()) for c in numbers), T.StructField("groups", T.StringType()),
                           T.StructField("part", T.IntegerType()), T.StructField("pairs", T.BinaryType()), T.StructField("owners", T.BinaryType())])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", SLICE_BYTES):
            for start in range(0, batch.num_rows, 1 << DOC_BITS):
                piece = batch.slice(start, 1 << DOC_BITS)
                n = piece.num_rows
                counts, groups, of, b, a = _aligner(*shared.value).align(piece.column(1))
                if digest:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                nothing = [pa.nulls(n, t) for t in (pa.int32(), pa.binary(), pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, run)), pa.array(np.arange(n, dtype=np.int32)), piece.column(0),
                                                  *(pa.array(counts[c].astype(np.int64)) for c in numbers), pa.array(groups, pa.string()), *nothing], names=schema.names)
                rows, many = np.unique((b << np.uint64(ID_BITS) | a) << np.uint64(DOC_BITS) | of.astype(np.uint64), return_counts=True)
                pair = rows >> np.uint64(DOC_BITS)
                part = ((pair >> np.uint64(ID_BITS)) % np.uint64(n_parts)).astype(np.int64)
                found = []
                for p in np.unique(part).tolist():
                    own = part == p
                    first = np.flatnonzero(np.diff(pair[own], prepend=np.uint64(2**64 - 1)))
                    found.append((p, pack(pair[own][first], np.add.reduceat(many[own], first)),
                                  pack(np.diff(first, append=own.sum()), rows[own] & np.uint64((1 << DOC_BITS) - 1), many[own])))
                if found:
                    nothing = [pa.nulls(len(found), schema_type) for schema_type in (pa.int32(), piece.schema[0].type, *[pa.int64()] * 4, pa.string())]
                    yield pa.RecordBatch.from_arrays([pa.array([run] * len(found)), *nothing, pa.array([f[0] for f in found], pa.int32()),
                                                      *(pa.array([f[k] for f in found], pa.binary()) for k in (1, 2))], names=schema.names)
                run += 1

    docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text")).mapInArrow(align, schema).write.parquet(f"{path}/aligned")
    aligned = spark.read.parquet(f"{path}/aligned")
    runs = aligned.where("part is not null")

    # Runs are merged in groups first, so that no task reads all runs of a part.
    share = F.pmod(F.xxhash64("run"), F.lit(max(1, runs.count() // n_parts // runs_per_task + 1))).cast("int")
    merged = runs.select("part", "pairs", share.alias("share")).repartition("part", "share").sortWithinPartitions("part", "share")
    merged = merged.select("part", "pairs").mapInArrow(_merge_parts, "part int, pairs binary")
    merged = merged.repartition("part").sortWithinPartitions("part").mapInArrow(_merge_parts, "part int, pairs binary")
    merged.write.parquet(f"{path}/counts")

    def give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = counts = best = None
        for batch in batches:
            for run, own_pairs, owners in zip(batch["run"].to_pylist(), batch["pairs"], batch["owners"], strict=True):
                if run is None:
                    pairs, counts = unpack(own_pairs.as_py())
                    first = np.flatnonzero(np.diff(pairs >> np.uint64(ID_BITS), prepend=np.uint64(2**64 - 1)))
                    best = counts == np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(pairs)))
                    continue
                many, doc, links = (x.astype(np.int64) for x in unpack(owners.as_py()))
                place = np.repeat(np.searchsorted(pairs, unpack(own_pairs.as_py())[0]), many)
                sums = np.zeros((2, int(doc.max()) + 1), np.int64)
                np.add.at(sums[0], doc, links * best[place])
                np.add.at(sums[1], doc, links * counts[place].astype(np.int64))
                has = np.flatnonzero(sums[1])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(has), run)), pa.array(has.astype(np.int32)), pa.array(sums[0][has]), pa.array(sums[1][has])],
                                                 names=["run", "doc", "n_best", "count_sum"])

    n_shares = max(1, runs.count() // n_parts // runs_per_task + 1)
    counts = spark.read.parquet(f"{path}/counts").select("part", F.explode(F.sequence(F.lit(0), F.lit(n_shares - 1))).alias("share"), F.lit(None).cast("long").alias("run"), "pairs",
                                                         F.lit(None).cast("binary").alias("owners"))
    every = counts.union(runs.select("part", share.alias("share"), "run", "pairs", "owners")).repartition("part", "share").sortWithinPartitions("part", "share", F.asc_nulls_first("run"))
    sums = every.select("run", "pairs", "owners").mapInArrow(give_back, "run long, doc int, n_best long, count_sum long")
    sums = sums.groupBy("run", "doc").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    found = aligned.where("part is null").join(sums, ["run", "doc"], "left")
    return found.select(F.col("id").alias(id_col), *numbers, F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups")
