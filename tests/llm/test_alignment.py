"""Tokenizer alignment against pairs listed one by one. All texts are made up."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from cadenza.llm import alignment, tokens

TEXTS = [None, "", " ", "a", "Hello world", "Hello  world ", "née à 東京 😀 done.", "stop\n\n\tnow <s> </s> <|endoftext|> x", "low▁line", "nul\0byte",
         "don't 12345 can't", " lead", "trail ", "the the the the", "the the the the", "x" * 3000]


def spans(pieces):
    at = 0
    for token, data in pieces:
        yield token, at, at + len(data)
        at += len(data)


def expected(texts):
    """The same figures from token spans compared one by one."""
    first = tokens.encoder(tokens.read_tokenizer())
    letters = {letter: byte for byte, letter in first.letter_of_byte.items()} | {"Ċ": 10}
    second = alignment.PieceEncoder(alignment.read_pieces()).model
    lined = []
    for text in texts:
        a = [(i, bytes(letters[c] for c in first.tokens[i])) for i in first.whole.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)] if text else []
        if not text or {b"".join(x for _, x in a), b"".join(x for _, x in b)} != {(" " + text).encode()}:
            lined.append(([], [], [], ""))
            continue
        a, b = list(spans(a)), list(spans(b))
        links = [(i, j) for i, s, e in a for j, t, u in b if s < u and t < e]
        stops = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [",".join(str(i) for i, _, e in a if low < e <= high) + "|" + ",".join(str(i) for i, _, e in b if low < e <= high)
                  for low, high in zip([0, *stops], stops, strict=False)]
        lined.append((a, b, links, ";".join(groups)))
    counts = Counter(link for *_, links, _ in lined for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [(len(a), len(b), g.count(";") + 1 if g else 0, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), g) for a, b, links, g in lined]


def test_aligned_tokens_equal_spans_compared_one_by_one(spark):
    rng = random.Random(3)
    parts = ["a", "b ", " ", "\n", ".", "é", "1", "'s", " the", " river", "stone", "東", "!!"]
    texts = TEXTS + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, run int").repartition(3)
    for settings in ({}, {"n_parts": 3, "runs_per_task": 1}):
        found = alignment.align_tokenizers(docs, **settings)
        assert [tuple(r)[1:] for r in found.orderBy("doc_id").collect()] == expected(texts)
    short = alignment.align_tokenizers(docs, digest=True).join(found.select("doc_id", F.col("groups").alias("whole")), "doc_id")
    assert short.where("groups != if(whole = '', '', sha2(whole, 256))").count() == 0


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(docs).count() == 0


def test_runs_are_merged_in_steps():
    def rows(*runs):
        return iter([pa.RecordBatch.from_arrays([pa.array([p for p, _ in runs], pa.int32()), pa.array([alignment.pack(*map(alignment.np.array, zip(*r, strict=True))) for _, r in runs])], names=["part", "pairs"])])

    many = [(4, [(1, 2), (7, 1)])] * (2 * alignment.MERGED_AT_ONCE + 3)
    found = [(b["part"][0].as_py(), [x.tolist() for x in alignment.unpack(b["pairs"][0].as_py())]) for b in alignment._merge_parts(rows((2, [(9, 1)]), *many))]
    assert found == [(2, [[9], [1]]), (4, [[1, 7], [2 * len(many), len(many)]])]
