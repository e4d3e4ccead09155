"""Ranked search against every document scored for every item. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np

from cadenza.llm.lexical_search import LEAF, ItemTree, rank_documents


def expected(docs, items, k):
    terms = {i: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in docs}
    counts = {i: Counter(t) for i, t in terms.items() if t}
    total = sum(map(len, terms.values()))
    df = Counter(w for c in counts.values() for w in c)
    found = []
    for item, text in items:
        asked = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        scores = []
        for i, own in counts.items():
            m = 100 - 25 + 25 * len(terms[i]) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 12 * m)) for w in asked)
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_ranking_equals_scoring_every_pair(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["Été", "été", "X-ray", "a_b", "naïve"]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(n):
        return rng.choice([" ", "\n", ", "]).join(rng.choices(words, weights, k=n))

    docs = [None, "", "?!", text(20_000), *(text(rng.randint(1, 80)) for _ in range(500))]
    docs = list(enumerate(docs + docs[10:40]))
    items = [(1, text(5)), (1, text(30)), (2, None), (3, "unseen"), (4, docs[50][1]), (5, "w0 w0 W0"), *((i, text(12)) for i in range(6, 40))]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for settings in ({}, {"block_bytes": 400}):
        found = rank_documents(frame, asked, k=7, **settings)
        assert sorted(tuple(r) for r in found.collect()) == expected(docs, items, 7)
    assert rank_documents(frame.limit(0), asked).count() == rank_documents(frame, asked.limit(0)).count() == 0


def test_pairs_below_the_weakest_score_are_skipped():
    rng = np.random.default_rng(2)
    topic = np.repeat(np.eye(8), 10, axis=1)
    items, docs = (rng.integers(0, 50, (n, 80)) * topic[np.sort(rng.integers(0, 8, n))] for n in (60, 500))
    tree = ItemTree(items * 1.0)
    scores = docs @ tree.weights.T
    weakest = np.sort(scores, axis=0)[-5]
    opened = np.zeros(scores.shape, bool)
    for leaf, columns in tree.pairs(docs, weakest):
        opened[leaf * LEAF:(leaf + 1) * LEAF, columns] = True
    assert opened[(scores >= weakest) & (scores > 0)].all() and opened.mean() < 0.5
