"""Language identification with averaged subword embeddings.

Each word's byte n-grams are hashed to rows of an embedding table. A text's vector is the mean over all its
n-grams; a linear layer and softmax turn it into language probabilities. Once trained, table and layer collapse
into one score per n-gram and language, so that whole texts are scored by sums over their distinct words.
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
from cadenza.llm.arrow_text import Words, append_columns, split_words

UNKNOWN = "und"
NGRAMS = (1, 2, 3, 4)


@dataclass(frozen=True)
class LanguageModel:
    """``scores``: what each n-gram bucket adds to each language. Below ``threshold`` a prediction is rejected."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float


def ngram_buckets(words: pa.Array, n_buckets: int, ngrams: tuple[int, ...] = NGRAMS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the hash buckets of the n-grams of all words and how many each word has.

    Words are taken in lower case and with a space after them."""
    padded = pc.binary_join_element_wise(pa.scalar(""), pc.utf8_lower(words), pa.scalar(""), pa.scalar(" "))
    sizes = pc.binary_length(padded).to_numpy(zero_copy_only=False)
    data = np.frombuffer("".join(padded.to_pylist()).encode(), np.uint8).astype(np.uint32)
    left = np.repeat(np.cumsum(sizes, dtype=np.int32), sizes) - np.arange(len(data), dtype=np.int32)
    value = np.zeros(len(data), np.uint32)
    for n in range(1, max(ngrams) + 1):
        many = max(0, len(data) - n + 1)
        value[:many] = value[:many] * np.uint32(257) + data[n - 1:][:many] + np.uint32(1)
        if n in ngrams:
            yield (value[left >= n] * np.uint32(2654435761) ^ np.uint32(n * 40503)) % np.uint32(n_buckets), np.maximum(sizes - n + 1, 0)


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of rows; an empty run gives zeros."""
    out = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    full = np.flatnonzero(lengths)
    if len(full):
        out[full] = np.add.reduceat(values, (np.cumsum(lengths) - lengths)[full], axis=0)
    return out


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def sample_windows(labelled: DataFrame, text_col: str, label_col: str, sample_rows: int, least_rows: int,
                   seed: int) -> tuple[list[str], list[str]]:
    """Word windows of about ``sample_rows`` labelled texts, equally many for each language but at least ``least_rows``.

    Each text gives up to three windows of 3 to 60 words from anywhere in it, and words are cut to 200 characters, so
    that what reaches the driver is bounded whatever the length of the texts.
    """
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    if not counts:
        return [], []
    each = max(least_rows, sample_rows / len(counts))
    shares = labelled.sparkSession.createDataFrame([(lang, each / n) for lang, n in counts.items()], "label string, share double")
    key = F.xxhash64(*[c for c in labelled.columns if c not in (text_col, label_col)])
    picked = rows.select(F.col(label_col).alias("label"), F.col(text_col).alias("text"), uniform(seed, key).alias("draw"))
    picked = picked.join(F.broadcast(shares), "label").where("draw < share").select("label", "text")

    def cut(batches):
        for batch in batches:
            labels, windows = [], []
            for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = text.split()
                rng = np.random.default_rng([seed, len(text), len(words)])
                for size in (60, 15, 3):
                    start = int(rng.integers(0, max(1, len(words) - size + 1)))
                    if words:
                        windows.append(" ".join(w[:200] for w in words[start:start + size]))
                        labels.append(label)
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.string()), pa.array(windows, pa.string())], names=["label", "text"])

    found = picked.mapInArrow(cut, "label string, text string").toPandas()
    found = found.sort_values(["label", "text"])
    return found["label"].tolist(), found["text"].tolist()


def train_language_model(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", sample_rows: int = 6000,
                         least_rows: int = 30, n_buckets: int = 1 << 16, dim: int = 16, epochs: int = 4,
                         learning_rate: float = 0.1, right_share: float = 0.98, seed: int = 7) -> LanguageModel:
    """Trains on a bounded sample of every label's texts (``sample_windows``) by stochastic gradient descent.

    A fifth of the sample is held back: it sets the temperature of the probabilities, and the confidence (at
    least 0.4) from which ``right_share`` of the accepted predictions are right. Rows without text or label are
    left out; without any labelled row the model knows no language.
    """
    labels, texts = sample_windows(labelled, text_col, label_col, sample_rows, least_rows, seed)
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((n_buckets, 1), np.float32), np.zeros(1, np.float32), 1.0, 0.0)
    rng = np.random.default_rng(seed)
    target = np.searchsorted(languages, labels)
    words = split_words(pa.array(texts, pa.string()))
    parts = list(ngram_buckets(words.unique, n_buckets))
    per_word = sum(n for _, n in parts)
    owner = np.concatenate([np.repeat(np.arange(len(n)), n) for _, n in parts])
    grams = np.concatenate([found for found, _ in parts])[np.argsort(owner, kind="stable")]
    gram_start = np.cumsum(per_word) - per_word
    embed = rng.normal(0, 0.1, (n_buckets, dim)).astype(np.float32)
    layer, bias = np.zeros((dim, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    order = rng.permutation(len(texts))
    held, train = order[: len(order) // 5], order[len(order) // 5:]

    def features(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes = [words.codes[words.starts[i]:words.starts[i + 1]] for i in rows]
        flat = np.concatenate(codes)
        n = per_word[flat]
        ends = np.cumsum(n)
        found = grams[np.arange(ends[-1]) + np.repeat(gram_start[flat] - ends + n, n)]
        before = np.concatenate([[0], ends])
        return found, np.diff(before[np.cumsum([0, *map(len, codes)])])

    batch, step = 16, 0
    total = epochs * (len(train) // batch + 1)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(train), len(train) // batch + 1):
            rate = learning_rate * (1 - step / total)
            step += 1
            if not len(part):
                continue
            found, n = features(part)
            mean = sum_runs(embed[found], n) / np.maximum(n, 1)[:, None]
            error = _softmax(mean @ layer + bias)
            error[np.arange(len(part)), target[part]] -= 1
            back = (rate * error @ layer.T / np.sqrt(np.maximum(n, 1))[:, None]).astype(np.float32)
            layer -= (rate * mean.T @ error).astype(np.float32)
            bias -= (rate / 100 * error.sum(0)).astype(np.float32)
            by = np.argsort(found, kind="stable")
            changed, at = np.unique(found[by], return_index=True)
            embed[changed] -= np.add.reduceat(np.repeat(back, n, axis=0)[by], at, axis=0)

    scores = embed @ layer
    seen = np.zeros(n_buckets, bool)
    seen[grams] = True
    scores[~seen] = 0
    held = held if len(held) else train
    found, n = features(held)
    logits = sum_runs(scores[found], n) / np.maximum(n, 1)[:, None] + bias
    truth = target[held]
    loss = {t: -np.log(_softmax(logits / t)[np.arange(len(held)), truth] + 1e-12).mean() for t in np.geomspace(0.05, 5, 40)}
    temperature = float(min(loss, key=loss.get))
    chance = _softmax(logits / temperature)
    sure, right = chance.max(1), chance.argmax(1) == truth
    threshold = next((t for t in np.arange(0.4, 0.9, 0.02) if right[sure >= t].mean() >= right_share), 0.9) if len(languages) > 1 else 0.0
    return LanguageModel(languages, scores.astype(np.float32), bias, temperature, float(threshold))


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the calibrated probability, 0 to 1) and ``accepted``.

    Texts that are null or have no letter are ``und`` with score 0 and not accepted. Every word of a text counts.
    A model that knows no language calls everything ``und`` and accepts all.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("accepted", T.BooleanType())])

    def start():
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)

        def score(texts: pa.Array) -> list[pa.Array]:
            if not known.languages:
                return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts))), pa.array(np.ones(len(texts), bool))]
            words: Words = split_words(texts)
            by_word = np.zeros((len(words.unique), len(known.languages) + 2), np.float32)
            for grams, per_word in ngram_buckets(words.unique, len(known.scores)):
                by_word[:, :-2] += sum_runs(known.scores[grams], per_word)
                by_word[:, -2] += per_word
            by_word[:, -1] = pc.match_substring_regex(words.unique, r"\pL")
            sums = sum_runs(by_word[words.codes], np.diff(words.starts)).astype(np.float64)
            chance = _softmax((sums[:, :-2] / np.maximum(sums[:, -2:-1], 1) + known.bias) / known.temperature)
            best, lettered = chance.argmax(1), sums[:, -1] > 0
            sure = np.where(lettered, chance.max(1), 0.0)
            return [pa.array(names[np.where(lettered, best, len(known.languages))], pa.string()), pa.array(sure),
                    pa.array(lettered & (sure >= known.threshold))]

        return score

    return append_columns(docs, text_col, fields, start, keep, 2 << 20)
