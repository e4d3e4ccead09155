"""Removal of repeated bytes against a dictionary of all strings. All texts are made up."""

import random

import pytest

from cadenza.llm import byte_dedup


def expected(rows, length):
    seen, found = set(), []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            string = raw[i:i + length]
            if string in seen:
                gone[i:i + length] = bytes([1]) * length
            seen.add(string)
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        found.append((doc, len(raw), sum(gone), bytes([0, *gone]).count(b"\0\1"), kept))
    return found


@pytest.mark.parametrize("wide", [10_000, 3])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, wide):
    monkeypatch.setattr(byte_dedup, "WIDE", wide)
    rng = random.Random(6)

    def prose(n):
        return " ".join(rng.choice(["river", "stone", "été", "copper", "a", "lantern"]) + str(rng.randint(0, 9999)) for _ in range(n))

    passages = [prose(n) for n in (8, 12, 15, 40)]
    texts = [None, "", "short", "a" * 500, "ab" * 150, "a" * 99, "a" * 100, "\0" * 130, prose(3000)]
    for _ in range(80):
        texts.append(" ".join(rng.choice([prose(rng.randint(1, 20)), rng.choice(passages), rng.choice(passages)[7:]]) for _ in range(rng.randint(1, 6))))
    texts += texts[8:20]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(5)
    found = byte_dedup.remove_repeated_bytes(docs)
    assert [(r[0], r[1], r[2], r[3], bytes(r[4])) for r in found.orderBy("doc_id").collect()] == expected(rows, 100)


def test_odd_rows(spark):
    text = "one line that is a little longer than a hundred bytes, so that a copy of it in a later place has to go away"
    docs = spark.createDataFrame([(None, text), (None, None), (1, text), (1, text), (2, "x" + text)], "doc_id long, text string")
    found = byte_dedup.remove_repeated_bytes(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (0, 0), (1, len(text)), (1, len(text)), (2, len(text))]
    assert byte_dedup.remove_repeated_bytes(docs.limit(0)).count() == 0


def test_long_texts_are_cut_into_blocks(monkeypatch):
    monkeypatch.setattr(byte_dedup, "PLACE_BITS", 8)
    data = byte_dedup.np.frombuffer(random.Random(1).randbytes(2000), byte_dedup.np.uint8)
    start, size, _ = byte_dedup.find_stretches(data, byte_dedup.np.array([50, 900, 2000]), 100)
    assert [p for s, n in zip(start, size) for p in range(s, s + n)] == [*range(50, 801), *range(900, 1901)]
