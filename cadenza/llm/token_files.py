"""Token ids stored in compressed, independently readable blocks.

All blocks share one table of id frequencies and are coded with a range asymmetric numeral system. Ids are dealt
over lanes that advance together. Each block keeps its lanes' states at fixed steps (checkpoints), from which
decoding can start, and a checksum of its ids. Blocks are rows of a Parquet table, in ascending order of their
documents; ``start`` says how many ids come before a block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.arrow_text import slices
from cadenza.llm.tokens import encoder, read_tokenizer

LANES = 1024
SCALE = 18
CHECKPOINT_STEPS = 256
BLOCK_IDS = 1 << 20
LOW = np.uint64(1 << 31)


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to ``2 ** SCALE``; every id that occurs has at least 1."""
    share = np.where(counts > 0, np.maximum(1, np.floor(counts / max(1, counts.sum()) * (1 << SCALE))), 0).astype(np.int64)
    if not share.any():
        share[0] = 1
    over = int(share.sum()) - (1 << SCALE)
    for i in np.argsort(-share, kind="stable"):
        change = min(over, int(share[i]) - 1)
        share[i] -= change
        over -= change
        if over <= 0:
            break
    return share


def encode_ids(ids: np.ndarray, share: np.ndarray) -> tuple[bytes, bytes]:
    """The coded words of a block, and its checkpoints: 1 + LANES numbers each, the first says where its words begin."""
    steps = -(-len(ids) // LANES)
    rows = np.full(steps * LANES, int(share.argmax()), np.int64)
    rows[: len(ids)] = ids
    rows = rows.reshape(steps, LANES)
    frequency, below = share.astype(np.uint64), (np.cumsum(share) - share).astype(np.uint64)
    state, out, kept, n = np.full(LANES, LOW), [], [], 0
    for t in range(steps - 1, -1, -1):
        f = frequency[rows[t]]
        full = state >= f << np.uint64(63 - SCALE)
        words = state[full].astype(np.uint32)
        state[full] >>= np.uint64(32)
        out.append(words)
        n += len(words)
        whole = state // f
        state = (whole << np.uint64(SCALE)) + (state - whole * f) + below[rows[t]]
        if t % CHECKPOINT_STEPS == 0:
            kept.append(np.append(np.uint64(n), state))
    for point in kept:
        point[0] = n - int(point[0])
    coded = np.concatenate(out[::-1]) if out else np.zeros(0, np.uint32)
    return coded.astype("<u4").tobytes(), b"".join(p.astype("<u8").tobytes() for p in kept[::-1])


def decode_ids(coded: bytes, points: bytes, n_ids: int, share: np.ndarray, id_of_slot: np.ndarray, first_point: int = 0, n_points: int | None = None) -> np.ndarray:
    """The ids from a checkpoint on, up to ``n_points`` checkpoints further or the end."""
    words = np.frombuffer(coded, "<u4").astype(np.uint64)
    point = np.frombuffer(points, "<u8").reshape(-1, LANES + 1)[first_point] if n_ids else np.zeros(LANES + 1, np.uint64)
    at, state = int(point[0]), point[1:].astype(np.uint64)
    begin = first_point * CHECKPOINT_STEPS
    end = -(-n_ids // LANES)
    end = end if n_points is None else min(end, begin + n_points * CHECKPOINT_STEPS)
    frequency, below = share.astype(np.uint64), (np.cumsum(share) - share).astype(np.uint64)
    out = np.empty((max(0, end - begin), LANES), np.uint32)
    for t in range(end - begin):
        slot = state & np.uint64((1 << SCALE) - 1)
        found = id_of_slot[slot]
        out[t] = found
        state = frequency[found] * (state >> np.uint64(SCALE)) + slot - below[found]
        low = np.flatnonzero(state < LOW)
        state[low] = state[low] << np.uint64(32) | words[at:at + len(low)]
        at += len(low)
    return out.ravel()[: n_ids - begin * LANES]


def write_token_files(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
                      end_id: int = 0) -> None:
    """Writes the ids of all texts, each closed by ``end_id``, below ``path``: ``blocks`` and ``frequencies``.

    Documents are in ascending order of their ids (null first, equal ids in any order). Null and empty texts have
    only ``end_id``. Documents are not split between blocks.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    kind = docs.schema[id_col].dataType
    ordered = docs.select(docs[id_col].alias("doc"), docs[text_col].cast("string").alias("text")).repartitionByRange(F.col("doc")).sortWithinPartitions("doc")
    row = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("doc", kind), T.StructField("start", T.LongType()),
                        T.StructField("n_ids", T.LongType()), T.StructField("ids", T.BinaryType()), T.StructField("counts", T.BinaryType())])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        tokens, part, start = encoder(spec.value), TaskContext.get().partitionId(), 0
        width = np.dtype("<u2" if len(tokens.tokens) <= 1 << 16 else "<u4")
        for batch in slices(batches, "text"):
            ids, offsets = tokens.encode(batch.column(1), end_id)
            counts = np.bincount(ids, minlength=len(tokens.tokens)).astype("<i8").tobytes()
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n, part, np.int32)), batch.column(0), pa.array(start + offsets[:-1]), pa.array(np.diff(offsets)),
                pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((width.itemsize * offsets).astype(np.int32)), pa.py_buffer(ids.astype(width))]),
                pa.array([counts] + [None] * (n - 1), pa.binary())], names=row.names)
            start += int(offsets[-1])

    ordered.mapInArrow(tokenize, row).write.option("compression", "zstd").parquet(f"{path}/ids")
    rows = spark.read.parquet(f"{path}/ids")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for counts in batch.column(0).drop_null().to_pylist():
                total = np.frombuffer(counts, "<i8") + (0 if total is None else total)
        if total is not None:
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    rows.select("counts").where("counts is not null").mapInArrow(add, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).write.parquet(f"{path}/frequencies")
    share = _shares(spark.read.parquet(f"{path}/frequencies"))
    sizes = {r[0]: r[1] for r in rows.groupBy("part").agg(F.sum("n_ids")).collect()}
    before = dict(zip(sorted(sizes), np.cumsum([0, *[sizes[p] for p in sorted(sizes)]]).tolist(), strict=False))
    shared = spark.sparkContext.broadcast((share, before))
    block = T.StructType([T.StructField("start", T.LongType()), T.StructField("n_ids", T.LongType()), T.StructField("docs", T.ArrayType(kind)),
                          T.StructField("doc_ids", T.ArrayType(T.LongType())), T.StructField("coded", T.BinaryType()), T.StructField("checkpoints", T.BinaryType()),
                          T.StructField("crc32", T.LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, before = shared.value
        width = "<u2" if len(share) <= 1 << 16 else "<u4"
        held: list[tuple] = []

        def close() -> pa.RecordBatch:
            docs, starts, sizes, data = zip(*held, strict=True)
            ids = np.frombuffer(b"".join(data), width).astype("<u4")
            coded, points = encode_ids(ids, share)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([starts[0]]), pa.array([len(ids)]), pa.array([docs], pa.list_(doc_type)), pa.array([sizes]),
                                               pa.array([coded]), pa.array([points]), pa.array([zlib.crc32(ids)])], names=block.names)

        size = 0
        for batch in batches:
            doc_type = batch["doc"].type
            for part, doc, start, n, ids in zip(*(batch[c].to_pylist() for c in ("part", "doc", "start", "n_ids", "ids")), strict=True):
                start += before[part]
                if held and (size + n > BLOCK_IDS or held[-1][1] + held[-1][2] != start):
                    yield close()
                    size = 0
                held.append((doc, start, n, ids))
                size += n
        if held:
            yield close()

    rows.select("part", "doc", "start", "n_ids", "ids").mapInArrow(encode, block).write.option("compression", "none").parquet(f"{path}/blocks")


def _shares(frequencies: DataFrame) -> np.ndarray:
    found = frequencies.toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"]] = found["n"]
    return scale_frequencies(np.pad(counts, (0, max(0, 257 - len(counts)))))


def read_token_files(blocks: DataFrame, frequencies: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Each document's id, ``start`` (ids before it), ``n_tokens`` and ``token_ids`` (little-endian 32-bit ids).
    A block whose ids differ from its checksum fails."""
    share = _shares(frequencies)
    shared = blocks.sparkSession.sparkContext.broadcast((share, np.repeat(np.arange(len(share), dtype=np.uint32), share)))
    row = T.StructType([T.StructField(id_col, blocks.schema["docs"].dataType.elementType), T.StructField("start", T.LongType()),
                        T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, id_of_slot = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                start, n, coded, points, crc = (batch[c][i].as_py() for c in ("start", "n_ids", "coded", "checkpoints", "crc32"))
                ids = decode_ids(coded, points, n, share, id_of_slot)
                if zlib.crc32(ids) != crc:
                    raise ValueError(f"the block at {start} is damaged")
                docs, sizes = batch["docs"][i].values, batch["doc_ids"][i].values.to_numpy()
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                yield pa.RecordBatch.from_arrays([docs, pa.array(start + offsets[:-1]), pa.array(sizes),
                                                  pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids)])], names=row.names)

    return blocks.mapInArrow(decode, row)
