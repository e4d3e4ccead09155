"""Toxicity scores from a bidirectional gated recurrent network with attention.

A word enters as its own embedding and the mean embedding of its character n-grams. Two gated recurrent layers read
a window of words forwards and backwards; attention pools their states into one logit. A text's score comes from its
highest window. Windows of 32 words start at every 16th word: each run of up to 17 words lies whole in one, a longer
one may not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.hashing import uniform
from cadenza.llm.arrow_text import Words, append_columns, hash_strings, slices, split_words
from cadenza.llm.contamination import PUNCTUATION
from cadenza.llm.language import ngram_buckets, sum_runs
from cadenza.session import new_run_dir

WINDOW, STRIDE, HIDDEN, WORD_DIM, CHAR_DIM = 32, 16, 12, 6, 12
BUCKETS = 1 << 15
NGRAMS = (4, 6, 8)


@dataclass
class ToxicityModel:
    """``weights`` by name; ``shift`` is added to the highest window's logit."""

    weights: dict[str, np.ndarray]
    shift: float = 0.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * (np.tanh(np.float32(0.5) * x) + np.float32(1))


def _features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Each word's bucket, its number of n-grams, and the n-grams' buckets. Case and outer punctuation are dropped."""
    plain = pc.utf8_trim(pc.utf8_lower(words), characters=PUNCTUATION)
    grams = list(ngram_buckets(plain, BUCKETS, NGRAMS))
    return (hash_strings(plain) % np.uint64(BUCKETS)).astype(np.int64), sum(n for _, n in grams), grams


def _embed(weights: dict[str, np.ndarray], features: tuple) -> np.ndarray:
    word, n, grams = features
    chars = sum(sum_runs(weights["char"][found], sizes) for found, sizes in grams)
    return np.hstack([weights["word"][word], chars / np.maximum(n, 1)[:, None]]).astype(np.float32)


def _windows(codes: np.ndarray, starts: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, and the text of each. The last word of a short window is followed by ``pad``."""
    n = np.diff(starts)
    many = np.maximum(0, -(-(n - WINDOW) // STRIDE)) + 1
    text = np.repeat(np.arange(len(n)), many)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)) * STRIDE
    place = first[:, None] + np.arange(WINDOW)
    codes = np.append(codes, pad)
    return codes[np.where(place < n[text][:, None], place + starts[text][:, None], len(codes) - 1)], text


def _project(weights: dict[str, np.ndarray], x: np.ndarray, way: str) -> np.ndarray:
    """What each word adds to the gates; the last row is padding, which leaves a state as it is."""
    return np.vstack([x @ weights["in" + way] + weights["bias" + way], np.array([[30.0] * HIDDEN + [0.0] * 2 * HIDDEN])]).astype(np.float32)


def _run(weights: dict[str, np.ndarray], gates: np.ndarray, windows: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
    """A layer's state at each word of each window."""
    states = np.empty((WINDOW, len(windows), HIDDEN), np.float32)
    h = np.zeros((len(windows), HIDDEN), np.float32)
    for t in range(WINDOW) if way == "F" else range(WINDOW - 1, -1, -1):
        p, u = gates[windows[:, t]], h @ weights["loop" + way]
        zr = _sigmoid(p[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
        z, r, inner = zr[:, :HIDDEN], zr[:, HIDDEN:], u[:, 2 * HIDDEN:]
        new = np.tanh(p[:, 2 * HIDDEN:] + r * inner)
        if trace is not None:
            trace.append((t, h, z, r, inner, new))
        h = new + z * (h - new)
        states[t] = h
    return states


def _attend(weights: dict[str, np.ndarray], states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    e = np.where(real.T, states @ weights["attend"], -30)
    share = np.exp(e - e.max(0))
    share /= share.sum(0)
    pooled = np.einsum("tb,tbh->bh", share, states)
    return pooled @ weights["out"] + weights["last"][0], share, pooled


def window_logits(weights: dict[str, np.ndarray], x: np.ndarray, windows: np.ndarray) -> np.ndarray:
    gates = [_project(weights, x, way) for way in "FB"]
    out = [np.zeros(0, np.float32)]
    for part in np.array_split(windows, -(-len(windows) // 4096)) if len(windows) else []:
        states = np.concatenate([_run(weights, g, part, way) for g, way in zip(gates, "FB", strict=True)], axis=2)
        out.append(_attend(weights, states, part < len(x))[0])
    return np.concatenate(out)


def _gradients(weights: dict[str, np.ndarray], x: np.ndarray, windows: np.ndarray, label: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the mean log loss by weight, and by word input."""
    traces: dict[str, list] = {"F": [], "B": []}
    states = np.concatenate([_run(weights, _project(weights, x, way), windows, way, traces[way]) for way in "FB"], axis=2)
    logit, share, pooled = _attend(weights, states, windows < len(x))
    error = ((_sigmoid(logit) - label) / len(label)).astype(np.float32)
    grad = {"out": error @ pooled, "last": np.array([error.sum()])}
    d_pooled = error[:, None] * weights["out"]
    d_share = np.einsum("bh,tbh->tb", d_pooled, states)
    d_e = share * (d_share - (share * d_share).sum(0))
    grad["attend"] = np.einsum("tb,tbh->h", d_e, states)
    d_states = share[:, :, None] * d_pooled + d_e[:, :, None] * weights["attend"]
    d_x = np.zeros((len(x) + 1, x.shape[1]), np.float32)
    for k, way in enumerate("FB"):
        loop, d_loop = weights["loop" + way], np.zeros_like(weights["loop" + way])
        d_gates = np.zeros((len(x) + 1, 3 * HIDDEN), np.float32)
        carry = np.zeros((len(windows), HIDDEN), np.float32)
        for t, h, z, r, inner, new in reversed(traces[way]):
            d = carry + d_states[t][:, k * HIDDEN:(k + 1) * HIDDEN]
            d_new = d * (1 - z) * (1 - new * new)
            d_z, d_r = d * (h - new) * z * (1 - z), d_new * inner * r * (1 - r)
            np.add.at(d_gates, windows[:, t], np.hstack([d_z, d_r, d_new]))
            d_u = np.hstack([d_z, d_r, d_new * r])
            d_loop += h.T @ d_u
            carry = d * z + d_u @ loop.T
        grad |= {"loop" + way: d_loop, "in" + way: x.T @ d_gates[:-1], "bias" + way: d_gates[:-1].sum(0)}
        d_x[:-1] += d_gates[:-1] @ weights["in" + way].T
    return grad, d_x[:-1]


def sample_texts(docs: DataFrame, labels: DataFrame | None, id_col: str, text_col: str, label_col: str, sample_rows: int, seed: int) -> DataFrame:
    """``label``, ``held`` (a fifth, kept back from training) and the whole ``text`` of about ``sample_rows`` rows of each label.

    The sample is drawn from the labels alone, so that only its own texts are fetched; it is small enough to broadcast."""
    labelled = docs if labels is None else labels
    rows = labelled.where(F.col(label_col).isin(0, 1))
    counts = {r[0]: r[1] for r in rows.groupBy(F.col(label_col).cast("int")).count().collect()}
    wanted = F.lit(False)
    draw = uniform(seed, *([c for c in docs.columns if c != text_col] if labels is None else [id_col]))
    for label, n in counts.items():
        wanted = wanted | ((F.col(label_col) == label) & (draw < sample_rows / n))
    picked = rows.where(wanted).withColumn("held", F.pmod(F.floor(draw * 2**40), F.lit(5)) == 0).withColumn("label", F.col(label_col).cast("int"))
    if labels is not None:
        picked = docs.select(id_col, text_col).join(F.broadcast(picked.select(id_col, "label", "held")), id_col)
    path = new_run_dir(docs.sparkSession, "toxicity_sample")
    picked.where(F.col(text_col).isNotNull()).select("label", "held", F.col(text_col).alias("text")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _grams_by_text(words: Words, features: tuple) -> np.ndarray:
    """``text * BUCKETS + bucket`` for every n-gram bucket that a text has."""
    of_word, found = words.text_of_word(), []
    used = np.unique(of_word * len(words.unique) + words.codes)
    text, word = used // max(1, len(words.unique)), used % max(1, len(words.unique))
    for grams, sizes in features[2]:
        n = sizes[word]
        ends = np.cumsum(n)
        place = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat((np.cumsum(sizes) - sizes)[word] - ends + n, n)
        found.append(np.unique(np.repeat(text, n) * BUCKETS + grams[place].astype(np.int64)))
    return np.unique(np.concatenate(found))


def count_texts(sample: DataFrame) -> np.ndarray:
    """For each bucket, the toxic and the other texts with one of its n-grams, and all texts with one of its words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, BUCKETS), np.int64)
        for batch in slices(batches, "text"):
            words, label = split_words(batch["text"]), batch["label"].to_numpy()
            features = _features(words.unique)
            pairs = _grams_by_text(words, features)
            for k in (0, 1):
                total[k] += np.bincount(pairs[label[pairs // BUCKETS] == 1 - k] % BUCKETS, minlength=BUCKETS)
            total[2] += np.bincount(np.unique(words.text_of_word() * BUCKETS + features[0][words.codes]) % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(t[used]) for t in total)], names=["bucket", "toxic", "other", "word"])

    rows = sample.mapInArrow(count, "bucket long, toxic long, other long, word long").groupBy("bucket").agg(F.sum("toxic"), F.sum("other"), F.sum("word")).collect()
    total = np.zeros((3, BUCKETS), np.int64)
    for bucket, *n in rows:
        total[:, bucket] = n
    return total


def telling_windows(sample: DataFrame, ratio: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Windows of whole texts: up to four of each with the n-grams that speak most for toxicity, and two others of harmless
    texts. Gives their labels, how strongly each speaks, and their words, each cut to 100 characters."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, label = split_words(batch["text"]), batch["label"].to_numpy()
            evidence = np.full(len(words.unique) + 1, -9.0)
            for grams, sizes in _features(words.unique)[2]:
                np.maximum.at(evidence, np.repeat(np.arange(len(sizes)), sizes), ratio[grams])
            windows, text = _windows(words.codes, words.starts, len(words.unique))
            strength = evidence[windows].max(1)
            rng = np.random.default_rng([seed, len(text), len(words.codes)])
            found = []
            for order, many in ((np.lexsort((-strength, text)), np.full(len(label), 4)), (np.lexsort((rng.random(len(text)), text)), 2 * (label == 0))):
                rank = np.arange(len(order)) - np.searchsorted(text[order], text[order])
                found.append(order[rank < many[text[order]]])
            chosen = np.concatenate(found)
            known = [w[:100] for w in words.unique.to_pylist()] + [""]
            texts = [" ".join(known[c] for c in row).rstrip(" ") for row in windows[chosen].tolist()]
            yield pa.RecordBatch.from_arrays([batch["label"].take(pa.array(text[chosen])), pa.array(strength[chosen]), pa.array(texts, pa.string())], names=["label", "strength", "text"])

    found = sample.mapInArrow(choose, "label int, strength double, text string").toPandas().sort_values(["label", "strength", "text"])
    return found["label"].to_numpy(np.int64), found["strength"].to_numpy(), found["text"].tolist()


def place_limit(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The logit that best parts toxic texts from others, a false alarm costing as much as three misses."""
    order = np.argsort(logits)
    logits, toxic = logits[order], toxic[order]
    missed, alarms = np.cumsum(toxic)[:-1] / toxic.sum(), 1 - np.cumsum(~toxic)[:-1] / (~toxic).sum()
    gap = np.diff(logits)
    best = np.lexsort((-gap, np.round(missed + 3 * alarms, 9)))[0]
    return float(logits[best] + gap[best] / 2)


def train_toxicity_model(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                         sample_rows: int = 2000, epochs: int = 3, rate: float = 0.05, min_texts: int = 6, seed: int = 11) -> ToxicityModel:
    """Trains on windows of a bounded sample of whole texts (``sample_texts``). Labels are a column of ``docs``, or a table of their own.

    Labels are of whole texts, while a toxic text has mostly harmless windows. The windows to learn from are therefore
    those with the n-gram that speaks most for toxicity (by its share of toxic against other texts); harmless texts give
    such windows too, and others at random. ``shift`` is set on the whole texts held back, so that a score of 0.7 lies between both kinds.
    Without texts of both labels, every score is near zero.
    """
    rng = np.random.default_rng(seed)
    size = 3 * HIDDEN
    weights = {"word": np.zeros((BUCKETS, WORD_DIM)), "char": np.zeros((BUCKETS, CHAR_DIM)), "attend": rng.normal(0, 0.3, 2 * HIDDEN), "out": rng.normal(0, 0.3, 2 * HIDDEN), "last": np.zeros(1)}
    for way in "FB":
        weights |= {"in" + way: rng.normal(0, 0.5, (WORD_DIM + CHAR_DIM, size)), "loop" + way: rng.normal(0, 0.2, (HIDDEN, size)), "bias" + way: np.zeros(size)}
    weights = {k: v.astype(np.float32) for k, v in weights.items()}
    sample = sample_texts(docs, labels, id_col, text_col, label_col, sample_rows, seed)
    n = {r[0]: r[1] for r in sample.where("not held").groupBy("label").count().collect()}
    if len(n) < 2:
        return ToxicityModel(weights, -10.0)

    toxic, other, with_word = count_texts(sample.where("not held"))
    share = n[1] / (n[0] + n[1])
    ratio = np.log((toxic + 4 * share) / share) - np.log((other + 4 * (1 - share)) / (1 - share))
    labels_of, strength, texts = telling_windows(sample.where("not held"), ratio, seed)
    use = np.flatnonzero((labels_of == 0) | (strength > 2))
    labels_of = labels_of[use]
    words = split_words(pa.array([texts[i] for i in use], pa.string()))
    features = _features(words.unique)
    windows, _ = _windows(words.codes, words.starts, len(words.unique))

    squares = {k: np.full_like(v, 1e-6) for k, v in weights.items()}
    for k, many in (("word", with_word), ("char", toxic + other)):
        squares[k][many < min_texts] = np.inf  # what few texts have is not learned, and stays zero
    word_bucket, n_grams, grams = features
    starts = [np.cumsum(sizes) - sizes for _, sizes in grams]
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(windows)), len(windows) // 64 + 1):
            used, local = np.unique(windows[part], return_inverse=True)
            own = used[used < len(words.unique)]
            picked = [(found[np.concatenate([np.arange(s, s + n) for s, n in zip(start[own], sizes[own], strict=True)]).astype(np.int64)] if len(own) else found[:0], sizes[own])
                      for (found, sizes), start in zip(grams, starts, strict=True)]
            grad, d_x = _gradients(weights, _embed(weights, (word_bucket[own], n_grams[own], picked)), local.reshape(-1, WINDOW), labels_of[part])
            for k, g in grad.items():
                squares[k] += g * g
                weights[k] -= rate * g / np.sqrt(squares[k])
            d_chars = d_x[:, WORD_DIM:] / np.maximum(n_grams[own], 1)[:, None]
            rows = {"word": (word_bucket[own], d_x[:, :WORD_DIM]),
                    "char": (np.concatenate([f for f, _ in picked]), np.concatenate([np.repeat(d_chars, n, axis=0) for _, n in picked]))}
            for k, (places, g) in rows.items():
                changed, at = np.unique(places, return_inverse=True)
                total = np.zeros((len(changed), g.shape[1]), np.float32)
                np.add.at(total, at, g)
                squares[k][changed] += total * total
                weights[k][changed] -= rate * total / np.sqrt(squares[k][changed])

    held = score_toxicity(sample.where("held"), ToxicityModel(weights), keep=["label"]).toPandas()
    if held["label"].nunique() < 2:
        held = score_toxicity(sample, ToxicityModel(weights), keep=["label"]).toPandas()
    chance = np.clip(held["score"].to_numpy(), 1e-12, 1 - 1e-12)
    return ToxicityModel(weights, float(np.log(0.7 / 0.3)) - place_limit(np.log(chance / (1 - chance)), held["label"].to_numpy() == 1))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, 0 to 1. Null and wordless texts are scored as one window of padding."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        words, weights = split_words(texts), shared.value.weights
        windows, text = _windows(words.codes, words.starts, len(words.unique))
        logits = window_logits(weights, _embed(weights, _features(words.unique)), windows)
        highest = np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(texts)))).astype(np.float64)
        return [pa.array(1 / (1 + np.exp(-np.clip(highest + shared.value.shift, -50, 50))))]

    return append_columns(docs, text_col, T.StructType([T.StructField("score", T.DoubleType())]), lambda: score, keep, 2 << 20)
