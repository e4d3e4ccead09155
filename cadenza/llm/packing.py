"""Packing documents into token sequences of a fixed length.

The tokens of a task's documents form one stream, in the order of the rows. Dynamic programming picks where the
stream is cut into sequences: at document ends for free, at sentence ends for a small cost, and inside long
stretches without sentence ends for a larger one. It minimises those costs plus padding. A sliding minimum over
the places that one sequence can reach back to makes this linear in the number of places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cadenza.llm.arrow_text import slices
from cadenza.llm.tokens import encoder, read_tokenizer

SENTENCE_COST = 4
INSIDE_COST = 48
SEQUENCE_COST = 16
STRETCH = 128
BLOCK_BYTES = 5 << 20


def choose_cuts(places: np.ndarray, costs: np.ndarray, length: int, unpadded: tuple[int, ...] = ()) -> list[int]:
    """The cheapest places, from ``places[0]`` to ``places[-1]``, that are at most ``length`` apart.

    Each sequence costs ``SEQUENCE_COST``, the cost of its last place, and its padding to ``length``; sequences
    whose length is in ``unpadded`` are not padded. No two neighbouring places may be over ``length`` apart.
    """
    n = len(places)
    exact: dict[int, list[int]] = {}
    for size in unpadded:
        found = np.searchsorted(places, places - size)
        for j in np.flatnonzero(places[np.minimum(found, n - 1)] == places - size).tolist():
            exact.setdefault(j, []).append(int(found[j]))
    at, cost = places.tolist(), costs.tolist()
    best, back = [0.0] * n, [0] * n
    queue, values, head = [0], [at[0]], 0
    for j in range(1, n):
        p = at[j]
        while at[queue[head]] < p - length:
            head += 1
        least, source = values[head] + length - p, queue[head]
        for i in exact.get(j, ()):
            if best[i] < least:
                least, source = best[i], i
        least += cost[j] + SEQUENCE_COST
        best[j], back[j] = least, source
        value = least + p
        while len(queue) > head and values[-1] >= value:
            queue.pop()
            values.pop()
        queue.append(j)
        values.append(value)
    cuts = [n - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return [at[i] for i in reversed(cuts)]


def cut_places(ids: np.ndarray, ends: np.ndarray, sentence_end: np.ndarray, line_end: np.ndarray,
               word_start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream of tokens may be cut, and what each cut costs. ``ends``: where documents end. The other
    arrays say of each id whether it can end a sentence, ends a line, or begins a word or line."""
    stretch = min(STRETCH, length)
    after = np.flatnonzero(line_end[ids[:-1]] | sentence_end[ids[:-1]] & word_start[ids[1:]]) + 1
    cost = np.full(len(ids) + 1, -1, np.int16)
    cost[after] = SENTENCE_COST
    cost[ends] = 0
    cost[[0, len(ids)]] = 0
    places = np.flatnonzero(cost >= 0)
    gaps = np.diff(places)
    wide = np.flatnonzero(gaps > stretch)
    if len(wide):
        step = max(1, stretch // 2)
        inner = (gaps[wide] - 1) // step
        first = np.repeat(places[wide] - step * (np.cumsum(inner) - inner), inner)
        cost[first + step * (1 + np.arange(int(inner.sum())))] = INSIDE_COST
        places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def pack_documents(docs: DataFrame, length: int = 1024, id_col: str = "doc_id", text_col: str = "text",
                   tokenizer: str | None = None, end_id: int = 0, unpadded: tuple[int, ...] | None = None,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``length`` tokens.

    A document's tokens are its text's ids and ``end_id``; null and empty texts have only ``end_id``. Each token
    lies in one piece. Columns: the id, ``start`` (the document's tokens before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and ``token_ids`` (little-endian 32-bit ids).
    ``unpadded`` are sequence lengths that need no padding, by default the powers of two. Texts are tokenised
    ``block_bytes`` at a time: fewer need less memory.
    Rows with equal or null ids are packed like any others; an empty table gives no rows. Documents are never
    shuffled: each task packs its own rows, and at most one sequence of a task is cut short.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    if unpadded is None:
        unpadded = tuple(2**k for k in range(5, 30) if 2**k < length)
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
        T.StructField("token_ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(spec.value)
        text = [t.rstrip("\"')]»”") for t in tokens.tokens]
        sentence_end = np.array([t.endswith((".", "!", "?")) for t in text])
        line_end = np.array([t.endswith("Ċ") for t in tokens.tokens])
        word_start = np.array([t.startswith(("Ġ", "Ċ")) for t in tokens.tokens])
        sequence = TaskContext.get().partitionId() << 40
        open_ids = np.zeros(0, np.uint32)
        open_docs: pa.Array | None = None
        open_ends = open_sizes = open_starts = np.zeros(0, np.int64)

        def cut(last: bool) -> Iterator[pa.RecordBatch]:
            """Gives out the stream's sequences; the last one stays open unless ``last``."""
            nonlocal sequence, open_ids, open_docs, open_ends, open_sizes, open_starts
            places, costs = cut_places(open_ids, open_ends, sentence_end, line_end, word_start, length)
            cuts = np.array(choose_cuts(places, costs, length, unpadded))
            if not last:
                cuts = cuts[:-1]
            stop = int(cuts[-1])
            if stop:
                bounds = np.union1d(cuts, open_ends[open_ends <= stop])
                bounds = bounds if bounds[0] == 0 else np.append(0, bounds)
                begin, size = bounds[:-1], np.diff(bounds)
                doc = np.searchsorted(open_ends, begin, "right")
                window = np.searchsorted(cuts, begin, "right") - 1
                doc_begin = np.append(0, open_ends[:-1])
                data = np.ascontiguousarray(open_ids[:stop], "<u4")
                token_ids = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([open_docs.take(pa.array(doc)), *map(pa.array, (
                    open_starts[doc] + begin - doc_begin[doc], size, open_sizes[doc], sequence + window, begin - cuts[window])), token_ids], names=schema.names)
                sequence += len(cuts) - 1
            left = int(np.searchsorted(open_ends, stop, "right"))
            if left < len(open_ends):
                open_starts = open_starts[left:].copy()
                open_starts[0] += stop - (open_ends[left - 1] if left else 0)
            open_ids, open_docs = open_ids[stop:], open_docs.slice(left)
            open_ends, open_sizes = open_ends[left:] - stop, open_sizes[left:]
            open_starts = open_starts[: len(open_ends)]

        for part in slices(batches, "text", block_bytes):
            ids, offsets = tokens.encode(part.column(1), end_id)
            open_ends = np.concatenate([open_ends, offsets[1:] + len(open_ids)])
            open_ids = np.concatenate([open_ids, ids])
            open_docs = part.column(0) if open_docs is None else pa.concat_arrays([open_docs, part.column(0)])
            open_sizes = np.concatenate([open_sizes, np.diff(offsets)])
            open_starts = np.concatenate([open_starts, np.zeros(part.num_rows, np.int64)])
            yield from cut(last=False)
        if len(open_ids):
            yield from cut(last=True)

    return docs.select(docs[id_col], docs[text_col].cast("string").alias("text")).mapInArrow(run, schema)
